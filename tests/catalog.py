"""Jobs of the library paired with the reference SQL that states their
result, for the comparison tests."""

from fundlens.plans import (
    approx,
    building_blocks,
    company_reports,
    feed_jobs,
    investor_reports,
    loads,
    market,
    migration,
    pipeline,
    portfolio_links,
    refresh,
    round_details,
    round_sources,
    search,
    staged,
)
from fundlens.streaming import feed_streams

# (job, reference SQL name)
WITH_SQL = {
    "report_flagged_companies": (company_reports.report_flagged_companies, "flagged_companies"),
    "report_top_companies": (company_reports.report_top_companies, "top_companies_by_stated_total"),
    "report_company_growth": (company_reports.report_company_growth, "company_growth"),
    "company_funding_change": (company_reports.company_funding_change, "company_funding_change"),
    "parse_total_money_raised": (company_reports.parse_total_money_raised, "stated_totals"),
    "report_top_investors": (investor_reports.report_top_investors, "top_investors"),
    "report_investor_growth": (investor_reports.report_investor_growth, "investor_growth"),
    "investor_totals": (investor_reports.investor_totals, "investor_totals"),
    "investor_funding_change": (investor_reports.investor_funding_change, "investor_funding_change"),
    "load_company_profiles": (loads.load_company_profiles, "company_profiles"),
    "load_company_funding": (loads.load_company_funding, "company_funding"),
    "discover_investors": (loads.discover_investors, "discovered_investors"),
    "load_investor_profiles": (loads.load_investor_profiles, "investor_profiles"),
    "load_investor_portfolios": (loads.load_investor_portfolios, "investor_portfolios"),
    "build_funding_by_year": (loads.build_funding_by_year, "funding_by_year"),
    "select_seed_documents": (loads.select_seed_documents, "seed_documents"),
    "route_investor_documents": (loads.route_investor_documents, "routed_investors"),
    "clean_staged_company_rows": (staged.clean_staged_company_rows, "staged_company_profiles"),
    "clean_staged_funding_rows": (staged.clean_staged_funding_rows, "staged_company_funding"),
    "clean_staged_investor_rows": (staged.clean_staged_investor_rows, "staged_investor_profiles"),
    "clean_staged_portfolio_rows": (staged.clean_staged_portfolio_rows, "staged_investor_funding"),
    "staged_company_growth": (staged.staged_company_growth, "staged_company_growth"),
    "staged_top_investors": (staged.staged_top_investors, "staged_top_investors"),
    "staged_investor_growth": (staged.staged_investor_growth, "staged_investor_growth"),
    "staged_flagged_companies": (staged.staged_flagged_companies, "staged_flagged_companies"),
    "staged_discover_investors": (staged.staged_discover_investors, "staged_investors"),
    "company_yearly_funding": (market.company_yearly_funding, "company_yearly_funding"),
    "company_cumulative_by_year": (market.company_cumulative_by_year, "company_cumulative_by_year"),
    "funding_by_round_year": (market.funding_by_round_year, "funding_by_round_year"),
    "syndicate_size_distribution": (market.syndicate_size_distribution, "syndicate_sizes"),
    "funding_by_employee_band": (market.funding_by_employee_band, "funding_by_employee_band"),
    "founding_to_first_round_lag": (market.founding_to_first_round_lag, "founding_lag"),
    "company_round_counts": (market.company_round_counts, "company_round_counts"),
    "first_round_per_company": (market.first_round_per_company, "first_rounds"),
    "top_companies_per_round_year": (market.top_companies_per_round_year, "top_companies_per_year"),
    "collapsed_duplicate_rounds": (market.collapsed_duplicate_rounds, "collapsed_rounds"),
    "investor_kind_mix_by_year": (market.investor_kind_mix_by_year, "investor_kind_mix"),
    "investor_reach": (market.investor_reach, "investor_reach"),
    "follow_on_investments": (market.follow_on_investments, "follow_on_investments"),
    "coinvestor_pairs": (market.coinvestor_pairs, "coinvestor_pairs"),
    "top_investors_per_year": (market.top_investors_per_year, "top_investors_per_year"),
    "institution_funding": (market.institution_funding, "institution_funding"),
    "ingest_doc_feed": (feed_jobs.ingest_doc_feed, "feed_outcomes"),
    "upsert_company_documents": (feed_jobs.upsert_company_documents, "company_document_merge"),
    "feed_fetch_outcomes_by_key": (feed_jobs.feed_fetch_outcomes_by_key, "fetch_outcomes_by_key"),
    "feed_late_arrivals": (feed_jobs.feed_late_arrivals, "late_arrivals"),
    "stream_current_documents": (feed_streams.stream_current_documents, "current_feed_documents"),
    "feed_hourly_fetch_counts": (feed_streams.feed_hourly_fetch_counts, "hourly_fetch_counts"),
    "stream_company_round_totals": (feed_streams.stream_company_round_totals, "company_round_totals"),
    "explode_funding_rounds": (building_blocks.explode_funding_rounds, "funding_rounds"),
    "flatten_person_profiles": (building_blocks.flatten_person_profiles, "person_profiles"),
    "flatten_org_profiles": (building_blocks.flatten_org_profiles, "org_profiles"),
    "flag_rows": (building_blocks.flag_rows, "flagged_company_table"),
    "seed_to_reports_run": (pipeline.seed_to_reports_run, "seed_run_report_lines"),
    "export_staged_funding_cells": (staged.export_staged_funding_cells, "staged_funding_cells"),
    "approx_heavy_investors": (approx.approx_heavy_investors, "heavy_investors"),
    "approx_round_amount_quantiles": (approx.approx_round_amount_quantiles, "round_amount_quantiles"),
    "investor_capital_in_dollars": (round_details.investor_capital_in_dollars, "investor_capital"),
    "round_participation_shares": (round_details.round_participation_shares, "participation_shares"),
    "time_to_next_round_curve": (round_details.time_to_next_round_curve, "next_round_curve"),
    "link_portfolio_entries": (portfolio_links.link_portfolio_entries, "portfolio_links"),
    "match_misspelled_portfolio_names": (portfolio_links.match_misspelled_portfolio_names, "misspelled_portfolio_names"),
    "round_values_in_dollars": (round_details.round_values_in_dollars, "round_values"),
    "refresh_growth_ranking": (refresh.refresh_growth_ranking, "refreshed_growth"),
    "funding_known_over_time": (refresh.funding_known_over_time, "known_funding"),
    "merge_round_sources": (round_sources.merge_round_sources, "merged_rounds"),
    "migrate_staged_companies": (migration.migrate_staged_companies, "migrated_companies"),
    "stream_new_round_alerts": (feed_streams.stream_new_round_alerts, "new_round_alerts"),
    "feed_fetch_bursts": (feed_streams.feed_fetch_bursts, "fetch_bursts"),
    "search_descriptions": (search.search_descriptions, "description_search"),
    "funding_totals_by_level": (market.funding_totals_by_level, "funding_levels"),
}
