"""Jobs: each public job takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``company_reports``   flagged companies, top companies by stated total,
                      company growth, funding change, stated totals
``investor_reports``  top investors, investor growth, totals, funding change
``loads``             model tables written as Parquet, seed selection,
                      investor routing
``pipeline``          the whole job from seed lists to all reports
``staged``            legacy staging tables: cleanup, answers, export
``market``            yearly and cumulative funding, syndicates, leaders,
                      co-investor pairs, investor reach
``quality``           validation, key collisions, audits, reconciliation
``feed_jobs``         response-feed ingestion, document merge, outcomes,
                      lateness
``approx``            sketches and description near-duplicates
``network``           components, PageRank, hops, portfolio similarity,
                      anchor investors, cohorts
``models``            next-year raise forecast and investor clusters
``recommendations``   companies an investor may back next
``refresh``           growth ranking after new documents, funding known over time
``round_details``     rounds in dollars, shares, waits for the next round
``round_sources``     rounds of two sources merged into one table
``portfolio_links``   companies behind portfolio names, misspelled ones too
``response_fields``   fields and types of the raw responses
``search``            word search over descriptions
``migration``         legacy staging rows back into documents
``building_blocks``   single flattening and flagging steps as jobs

Beside the modules, ``<name>.sql`` files state the result of many jobs in
plain SQL (see ``reference_sql``).
"""
