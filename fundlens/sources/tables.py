"""Read landed tables with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its declared schema.

    A file whose physical types disagree with the declaration fails the read
    instead of being coerced silently.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
