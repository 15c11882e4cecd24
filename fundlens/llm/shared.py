"""What several corpus operators need: stored intermediate tables, text
normal forms, and salts that spread frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import ensure_checkpoint_dir, release_unused

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A key with more than one row in so many is spread over several tasks.
SHARES = 1024


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder,
    so that neither a second use nor a lost executor computes them again. Files
    of earlier steps that nothing uses any more are released."""
    ensure_checkpoint_dir(rows.sparkSession)
    release_unused(rows.sparkSession)
    return rows.checkpoint()


def without_white_space(text: Column) -> Column:
    """The text's characters other than ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def frequent_keys(rows: DataFrame, key: str, shares: int = SHARES) -> DataFrame:
    """(key, salts) for each key that holds more than one in ``shares`` of all
    rows: at most ``shares`` keys, so the table can be broadcast at any scale.
    A key gets one salt for each such share it holds."""
    share = max(1.0, rows.count() / shares)
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > share) & F.col(key).isNotNull())
        .select(key, F.ceil(F.col("rows") / share).cast("int").alias("salts"))
    )


def salted(rows: DataFrame, frequent: DataFrame, key: str, spread: str) -> DataFrame:
    """Add salts (1 for a rare key) and salt, a number below it that follows
    from the column ``spread``, so a repeated task deals rows out alike."""
    return (
        rows.join(F.broadcast(frequent), key, "left")
        .withColumn("salts", F.coalesce("salts", F.lit(1)))
        .withColumn("salt", F.pmod(F.xxhash64(F.col(spread)), F.col("salts")).cast("int"))
    )


def id_checksum(doc_id: Column) -> Column:
    """crc32 of an id written as text: divides documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary"))


def bounded_sample(labelled: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` of the rows, the same ones each time: those whose id
    has the least hash. Small enough to broadcast."""
    return F.broadcast(labelled.orderBy(F.xxhash64(F.col(id_col)), id_col).limit(limit))
