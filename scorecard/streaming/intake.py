"""Append newly landed extract files to the submission history, exactly once.

The checkpoint records which files each micro-batch read. A batch is stored as a load of the
history named after the stream and the batch, so a batch that is replayed after a stop replaces
its own rows. Other writers can add to the same history at any time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorecard.config import SchemeConfig
from scorecard.operators.submissions import scope_submissions
from scorecard.sources.files import HISTORY_COLUMNS, read_history, store_load

# Declared schema of landed extract files (Parquet, the raw submission columns).
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("quality_service", T.StringType()),
        T.StructField("practice_nm", T.StringType()),
        T.StructField("org_code", T.StringType()),
        T.StructField("ach_date", T.IntegerType()),
        T.StructField("src_code", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("default_values_used", T.StringType()),
        T.StructField("submit_user_id", T.StringType()),
        T.StructField("submit_date", T.StringType()),
        T.StructField("submit_time", T.StringType()),
        T.StructField("last_submission", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)


def landed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Extract files under ``source`` (a folder or a glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_intake(
    spark: SparkSession,
    source: str,
    history: str,
    checkpoint: str,
    cfg: SchemeConfig | None = None,
    max_files: int | None = None,
    once: bool = True,
):
    """Starts the intake. With ``once`` it processes everything landed so far and stops
    (``availableNow``); otherwise it keeps running and returns the streaming query."""
    rows = scope_submissions(landed_stream(spark, source, max_files), cfg or SchemeConfig()).select(
        *HISTORY_COLUMNS
    )
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def store(batch: DataFrame, number: int) -> None:
        store_load(batch, history, f"stream-{stream}-{number}")

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def intake_history(spark: SparkSession, history: str) -> DataFrame:
    """The history written by the intake, with its declared schema."""
    return read_history(spark, history)
