"""Aggregations, cutoff sums, change, ranking and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop NULL and empty-string values of ``col``."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def flag_rows(df: DataFrame, predicate: Column, flag: str) -> DataFrame:
    """Add ``flag`` = 1 where ``predicate`` holds, NULL elsewhere."""
    return df.withColumn(flag, F.when(predicate, F.lit(1)))


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of one key column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def filter_up_to_year(df: DataFrame, year_col: str, cutoff: int) -> DataFrame:
    """Inclusive upper bound on a year; an unknown year counts as year 0 and
    so passes every cutoff."""
    return df.where(F.coalesce(F.col(year_col), F.lit(0)) <= F.lit(cutoff))


def sum_by_key(df: DataFrame, key: str, amount: str, alias: str = "total") -> DataFrame:
    """All-time total per key; NULL when every amount is NULL."""
    return df.groupBy(key).agg(F.sum(amount).alias(alias))


def distinct_rounds(company_funding_rows: DataFrame) -> DataFrame:
    """funding_by_year: distinct (permalink, amount, year) with unknown amount
    and unknown year both 0, which removes the per-investor repetition of a
    round (and also merges real rounds equal in amount and year)."""
    return company_funding_rows.select(
        "permalink",
        F.coalesce(F.col("raised_amount"), F.lit(0).cast("bigint")).alias("raised_amount"),
        F.coalesce(F.col("funded_year"), F.lit(0)).alias("funded_year"),
    ).distinct()


def cumulative_at_cutoffs(
    df: DataFrame,
    key: str,
    year: str,
    amount: str,
    base: int,
    target: int,
    base_alias: str = "funding_base",
    target_alias: str = "funding_target",
    change_alias: str = "funding_change",
) -> DataFrame:
    """Cumulative sums at two cutoff years and their change, one pass.

    Keys with no row of year <= ``target`` are absent.  A sum is NULL when no
    non-NULL amount qualifies; change = target - coalesce(base, 0).  The
    pre-filter and the partial aggregate run before the shuffle.
    """
    y = F.coalesce(F.col(year), F.lit(0))
    sums = (
        df.where(y <= F.lit(target))
        .groupBy(key)
        .agg(
            F.sum(F.when(y <= F.lit(base), F.col(amount))).alias(base_alias),
            F.sum(F.col(amount)).alias(target_alias),
        )
    )
    return sums.withColumn(change_alias, derive_change(F.col(base_alias), F.col(target_alias)))


def derive_change(base: Column, target: Column) -> Column:
    """target - base, with a NULL base read as 0; NULL when target is NULL."""
    return target - F.coalesce(base, F.lit(0).cast("bigint"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows under ``order``, numbered 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge
    of k rows per task (TakeOrderedAndProject), so no task ever sorts the
    whole input; the numbering then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``k`` rows per group, numbered 1..k.  The ``row_number <= k``
    filter lets Catalyst add a partial group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def join_top_ranked(profiles: DataFrame, ranked: DataFrame, key: str = "permalink") -> DataFrame:
    """Attach profile rows to the (at most k) ranked keys.  The ranked side
    has a proven size bound of k rows, so it is broadcast."""
    return F.broadcast(ranked).join(profiles, key, "inner")


# Number of salt values a hot key is spread over in ``salted_join``.
SALTS = 32


def salted_join(
    big: DataFrame,
    per_key: DataFrame,
    key: str | list[str],
    spread: str,
    how: str = "inner",
    salts: int = SALTS,
    force: bool = False,
) -> DataFrame:
    """Join a large table whose ``key`` may be very unevenly spread (one key
    can hold a large share of all rows) with a table of at most one row per
    key.

    Rows of ``big`` get a salt from a hash of their ``spread`` column, and
    each ``per_key`` row is repeated once per salt, so the rows of a hot key
    are split over ``salts`` tasks instead of one.  The salt is a hash, not
    a random number, so a recomputed task sees the same split.  Works
    whether or not adaptive execution is on.

    When adaptive execution with skew-join handling is enabled, Spark splits
    an oversized join partition itself at run time (and broadcasts a small
    side by its measured size), so the plain join is used and the per-key
    side is not replicated; ``force`` salts regardless.
    """
    keys = [key] if isinstance(key, str) else list(key)
    conf = big.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    skew_split = conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    if adaptive and skew_split and not force:
        return big.join(per_key, keys, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(salts)))
    salt_values = F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))
    salted_small = per_key.withColumn("_salt", F.explode(salt_values))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
