"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecard.runtime import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared folder and read it back.

    This cuts the lineage: after the loss of an executor, later stages restart from the files.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
