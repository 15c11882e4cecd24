"""fundlens: company and investor funding analytics on Spark.

The package turns landed entity documents (companies, persons, financial
organizations), a raw API response feed and legacy JSON-wrapped staging
tables into typed model tables, and answers ranking, market, graph and
data-quality questions about them.  Every job is a DataFrame plan built from
native Spark expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and keeps the work inside whole-stage code generation.

Layout
------
``schemas``      declared schemas of documents, model tables and reports
``sources``      readers, current-document selection, the feed parser, sinks
``functions``    column-level helpers (money, dates, JSON cells, names)
``operators``    DataFrame-to-DataFrame building blocks (flatten, clean,
                 metrics, sketches, graph algorithms, quality checks)
``plans``        the jobs: each takes ``(spark, data_dir)`` and returns a
                 DataFrame
``streaming``    Structured Streaming jobs over the response feed
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]
