"""What the legacy text cleanup did to staging cells, against proper decoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.json_cells import unwrap_decimal, unwrap_string
from fundlens.functions.legacy_text import left_right, sentinel_to_empty, sentinel_to_null, strip_tokens
from fundlens.sources.tables import read_table

NUMBERS = {
    "staged_company_rows": {"number_of_employees", "founded_day", "founded_month", "founded_year"},
    "staged_funding_rows": {"raised_amount", "funded_year"},
    "staged_investor_rows": {"number_of_employees"},
    "staged_portfolio_rows": {"investment_amt", "investment_year"},
}
INVESTOR_KEYS = {"person_permalink", "comp_permalink", "fin_permalink"}
NULLED = {"homepage_url", "blog_url", "description", "number_of_employees", "investment_amt"}


def _cleaned(table: str, column: str) -> Column:
    """The cell as the legacy cleanup left it."""
    cell, number = F.col(column), column in NUMBERS[table]
    if table in ("staged_investor_rows", "staged_portfolio_rows"):
        kept = sentinel_to_null(cell, "[null]") if column in NULLED else cell
        return strip_tokens(kept, ["[", "]"] if number else ['["', '"]'])
    if table == "staged_company_rows" and number:
        cell = sentinel_to_empty(cell, "[null]")
    elif column in INVESTOR_KEYS:
        cell = sentinel_to_empty(cell, "false")
    first, last = left_right(cell, 1 if number else 2)
    return F.replace(F.replace(cell, first, F.lit("")), last, F.lit(""))


def _both_ways(table: str, column: str) -> list[Column]:
    """The column as the legacy cleanup left it ('' as null), and decoded."""
    unwrapped = unwrap_decimal if column in NUMBERS[table] else unwrap_string
    return [
        F.nullif(_cleaned(table, column), F.lit("")).alias(f"cleaned_{column}"),
        unwrapped(F.col(column)).alias(f"decoded_{column}"),
    ]


def _damage(table: str, column: str) -> Column:
    """(column_name, cells, damaged, null_as_text) of one column, aggregated."""
    old, decoded = F.col(f"cleaned_{column}"), F.col(f"decoded_{column}")
    if column in NUMBERS[table]:
        value = old.try_cast("decimal(38,10)")
        damaged = ~value.eqNullSafe(decoded) | (old.isNotNull() & value.isNull())
    else:
        damaged = ~old.eqNullSafe(F.nullif(decoded, F.lit("")))
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if(damaged).alias("damaged"),
        F.count_if(damaged & decoded.isNull()).alias("null_as_text"),
    )


def legacy_cleanup_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column, how many cells the legacy cleanup damaged, and how
    many of those turned an absent value into text. One pass per table."""
    reports = []
    for table in NUMBERS:
        cells = read_table(spark, data_dir, table)
        # A step of its own, so that each cell is cleaned and decoded once for all counts.
        values = cells.select(*(value for column in cells.columns for value in _both_ways(table, column)))
        columns = values.agg(F.array(*(_damage(table, column) for column in cells.columns)).alias("columns"))
        reports.append(columns.select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)
