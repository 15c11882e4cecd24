"""Run reference SQL in DuckDB over a data folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLE_NAMES = [
    "company_docs",
    "person_docs",
    "finorg_docs",
    "doc_feed",
    "seed_lists",
    "staged_company_rows",
    "staged_funding_rows",
    "staged_investor_rows",
    "staged_portfolio_rows",
]


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, data_dir: str, sql: str, ordered_by: str | None = None) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the rows of ``sql``; column names and
    the multiset of rows must agree."""
    cols, drows = duck_rows(data_dir, sql)
    srows = spark_df.collect()
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark={spark_df.columns} sql={cols}"
    a, b = norm_rows(srows), norm_rows(drows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:5]
    only_d = [r for r in b if r not in sa][:5]
    return False, f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {only_s}\n only sql: {only_d}"
