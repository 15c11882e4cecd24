"""Table sinks.

Jobs write their model tables as Parquet and hand back what they read from
the written files, which also cuts the lineage of the plan that produced
them.  ``overwrite`` replaces a table on rerun; ``append`` is only used
where rows are meant to accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundlens.session import output_root


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name; missing columns
    become typed NULLs (an insert of a column subset)."""
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def table_exists(spark: SparkSession, name: str, root: str | None = None) -> bool:
    """Whether the table has been written: Spark leaves its marker last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{table_location(spark, name, root)}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    schema: StructType | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as table ``name`` (overwrite) and return it read back."""
    spark = df.sparkSession
    if schema is not None:
        df = conform(df, schema)
    path = table_location(spark, name, root)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(spark, path, df.schema)


def append_rows(df: DataFrame, name: str, root: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Append ``df`` to table ``name``; missing columns are NULL."""
    spark = df.sparkSession
    if schema is not None:
        df = conform(df, schema)
    path = table_location(spark, name, root)
    df.write.mode("append").parquet(path)
    return read_back(spark, path, df.schema)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# ---- tables that are merged into --------------------------------------------
#
# Each commit writes only the rows that it adds or replaces, to
# ``<path>/state=changed/commit=<n>``. Readers take the newest row of each key.
# Once these changes outweigh the rows they build on, or are many, the whole
# table is written to ``<path>/state=whole/commit=<n>``, and later changes build
# on that. A merge therefore costs in proportion to what it changes. It never
# overwrites what it reads, and a repeated commit writes the same folders again.

CHANGES_KEPT = 50


def _parts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(commit, folder) of the last whole state and the changes since, in order.
    A folder without the marker that Spark writes last is unfinished and does
    not count."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/state=*/commit=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    folders = [status.getPath().getParent() for status in found or []]
    parts = [(int(f.getName().removeprefix("commit=")), f.getParent().getName().removeprefix("state=")) for f in folders]
    whole = max((commit for commit, state in parts if state == "whole"), default=-1)
    live = [(commit, state) for commit, state in parts if commit > whole or (commit, state) == (whole, "whole")]
    return [(commit, f"{path}/state={state}/commit={commit}") for commit, state in sorted(live)]


def _size(spark: SparkSession, folder: str) -> int:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def latest_commit(spark: SparkSession, path: str) -> int | None:
    """Number of the last finished commit to the table at ``path``, or None."""
    return max((commit for commit, _ in _parts(spark, path)), default=None)


def merged_table(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The table at ``path`` as of its last commit: the newest row of each key
    (unknown key values equal each other). No rows if nothing was committed."""
    parts = _parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("commit", LongType())])
    rows = spark.read.schema(stored).option("basePath", path).parquet(*(folder for _, folder in parts))
    values = [name for name in schema.names if name not in keys]
    if len(parts) > 1:
        rows = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "commit").alias("newest")).select(*keys, "newest.*")
    return rows.select(*schema.names)


def commit_changes(
    changes: DataFrame, path: str, commit: int, keys: list[str], partition_by: list[str] | None = None
) -> None:
    """Add ``changes``, one row per key, to the table at ``path``."""
    spark = changes.sparkSession
    _write_state(changes, f"{path}/state=changed/commit={commit}", partition_by)
    (_, oldest), *later = _parts(spark, path)
    if len(later) > CHANGES_KEPT or sum(_size(spark, folder) for _, folder in later) > _size(spark, oldest):
        commit_whole(merged_table(spark, path, keys, changes.schema), path, commit, partition_by)


def commit_whole(rows: DataFrame, path: str, commit: int, partition_by: list[str] | None = None) -> None:
    """Replace all rows of the table at ``path``."""
    _write_state(rows, f"{path}/state=whole/commit={commit}", partition_by)


def _write_state(rows: DataFrame, folder: str, partition_by: list[str] | None) -> None:
    rows.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(folder)


def create_table(spark: SparkSession, name: str, schema: StructType, root: str | None = None) -> DataFrame:
    """Declare an empty table with a fixed schema (replacing any earlier one)."""
    return write_table(spark.createDataFrame([], schema), name, root, schema)
