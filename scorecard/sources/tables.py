"""Input tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The feeds the report reads.
INPUT_TABLES = (
    "submissions",
    "memberships",
    "networks",
    "list_sizes",
    "system_suppliers",
    "org_lookup",
    "measure_dictionary",
    "scheme_rules",
    "projection_rules",
    "national_counts",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    """Lazily opened tables (schemas only are read here)."""
    return {n: read_table(spark, folder, n) for n in names}
