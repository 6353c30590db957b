"""Practice cell totals kept current as submissions arrive, late rows included.

A streaming aggregation keeps one state row per (period, practice, code) in the state store;
with ``update`` output each micro-batch emits the cells it changed, with their new totals.
Each micro-batch is stored in a partition of its own, and the latest total of a cell counts.
No stored row is ever read to write another, so a batch that is replayed after a failure
replaces its own partition and nothing else, and a stopped job resumes where it left off.

No watermark is set: a row may arrive for any old period and must still update its cell, so
the state holds every cell seen. Spark's default state store keeps it in executor memory; for
many cells set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig
from scorecard.operators.submissions import CELL_KEYS, counted_rows, pivot_measures, scope_submissions
from scorecard.streaming.intake import landed_stream

TOTALS = ("num", "den", "pca")
STORED = "ach_date int, org_code string, src_code string, num double, den double, pca double, batch long"


def store_totals(changed: DataFrame, table: str, batch: int) -> None:
    """Stores the new totals of the cells that a micro-batch changed, in place of what an
    earlier attempt at the same batch left."""
    (
        changed.select(*CELL_KEYS, *TOTALS, F.lit(batch).cast("long").alias("batch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(table)
    )


def stored_cells(spark: SparkSession, table: str) -> DataFrame:
    """The latest total of every cell."""
    latest = F.max_by(F.struct(*TOTALS), "batch").alias("latest")
    stored = spark.read.schema(STORED).parquet(table)
    return stored.groupBy(*CELL_KEYS).agg(latest).select(*CELL_KEYS, "latest.*")


def compact_cells(spark: SparkSession, table: str, snapshot: str) -> DataFrame:
    """Writes the latest totals to the new folder ``snapshot``, where the stopped stream can go
    on with its own checkpoint: its batches are all later than the snapshot."""
    store_totals(stored_cells(spark, table), snapshot, -1)
    return stored_cells(spark, snapshot)


def run_cell_totals(
    spark: SparkSession,
    source: str,
    dictionary: DataFrame,
    table: str,
    checkpoint: str,
    cfg: SchemeConfig | None = None,
    max_files: int | None = None,
    once: bool = True,
):
    """Keeps the stored cell table equal to the clean cells of everything landed so far. A table
    belongs to one checkpoint."""
    cfg = cfg or SchemeConfig()
    scoped = scope_submissions(landed_stream(spark, source, max_files), cfg)
    totals = pivot_measures(counted_rows(scoped, dictionary, cfg), cfg)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changed, batch: store_totals(changed, table, batch))
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
