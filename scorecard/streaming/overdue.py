"""Alerts for practices whose monthly counts are overdue, raised and closed as submissions stream in.

The clock is the latest day on which anything was sent, by whomever: once it has passed a deadline,
the counts that didn't come in time are overdue, so no alert waits for another row of its practice.
Each micro-batch stores what arrived, its clock and the alerts it changed in partitions of its own.
It reads only those of earlier batches, so a batch that runs again after a stop replaces its own
entries, and nothing is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig
from scorecard.functions import int_to_date
from scorecard.operators.reviews import denominators_sent, sent_on
from scorecard.operators.submissions import scope_submissions
from scorecard.streaming.intake import landed_stream

KEYS = ["practice_cd", "ind_code", "ach_date"]
CELL = "practice_cd string, ind_code string, ach_date int, "
TABLES = {
    "arrivals": CELL + "sent int, batch long",
    "clock": "day int, batch long",
    "alerts": CELL + "deadline int, arrived_on int, status string, batch long",
}


def _write(df: DataFrame, store: str, table: str, batch: int) -> None:
    rows = df.withColumn("batch", F.lit(batch).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{store}/{table}")


def _read(spark: SparkSession, store: str, table: str, to: int) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(f"{store}/{table}").where(F.col("batch") <= to)


def update_alerts(rows: DataFrame, batch: int, due: DataFrame, dictionary: DataFrame, scheme: DataFrame, cfg: SchemeConfig, store: str) -> None:
    """Take in one batch of submissions. ``due`` has the ``deadline`` of each practice, indicator and period."""
    spark = rows.sparkSession
    if not batch:
        for name, schema in TABLES.items():
            spark.createDataFrame([], schema).write.mode("append").partitionBy("batch").parquet(f"{store}/{name}")
    sent = denominators_sent(scope_submissions(rows, cfg), dictionary, scheme, cfg)
    new = sent.groupBy(F.col("org_code").alias("practice_cd"), "ind_code", "ach_date").agg(F.min(sent_on("submit_date")).alias("sent"))
    _write(new, store, "arrivals", batch)
    _write(rows.agg(F.max(sent_on("submit_date")).alias("day")), store, "clock", batch)

    clock = _read(spark, store, "clock", batch)
    before, now = clock.agg(F.max(F.when(F.col("batch") < batch, F.col("day"))), F.max("day")).first()
    arrivals = _read(spark, store, "arrivals", batch)
    passed = F.col("deadline") < F.lit(now)
    newly = passed & F.coalesce(F.col("deadline") >= F.lit(before), F.lit(True))
    came = arrivals.groupBy(*KEYS).agg(F.min("sent").alias("arrived_on"), F.max("batch").alias("_last"))
    status = (
        F.when(F.col("arrived_on") <= F.col("deadline"), "withdrawn").when(F.col("_last").isNotNull(), "closed").otherwise("open")
    )
    changed = due.where(passed).join(came, KEYS, "left").where(newly | (F.col("_last") == batch)).withColumn("status", status)
    changed = changed.where(~(newly & (F.col("status") == "withdrawn")))  # came in time: there was no alert
    _write(changed.select(*KEYS, "deadline", "arrived_on", "status"), store, "alerts", batch)


def standing_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that stand now: ``open`` ones, and those that a late submission closed."""
    alerts = spark.read.schema(TABLES["alerts"]).parquet(f"{store}/alerts")
    latest = alerts.groupBy(*KEYS).agg(F.max_by(F.struct("deadline", "arrived_on", "status"), "batch").alias("_now")).select(*KEYS, "_now.*")
    late = F.datediff(int_to_date("arrived_on"), int_to_date("deadline")).alias("days_late")
    return latest.where(F.col("status") != "withdrawn").select(*KEYS, "deadline", "arrived_on", late, "status")


def run_overdue_alerts(
    spark: SparkSession,
    source: str,
    due: DataFrame,
    dictionary: DataFrame,
    scheme: DataFrame,
    store: str,
    checkpoint: str,
    cfg: SchemeConfig | None = None,
    max_files: int | None = None,
    once: bool = True,
):
    """Keep the alerts in ``store`` up to date with the extract files that land under ``source``. A
    store belongs to one checkpoint."""

    def take(rows: DataFrame, batch: int) -> None:
        rows.persist()
        update_alerts(rows, batch, due, dictionary, scheme, cfg or SchemeConfig(), store)
        rows.unpersist()

    writer = landed_stream(spark, source, max_files).writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
