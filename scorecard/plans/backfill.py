"""Historical backfill: the performance facts as they stood at each past report date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorecard.config import SchemeConfig
from scorecard.pipeline import Scorecard
from scorecard.sources.files import by_partition


def backfill(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_path: str,
    dates: Sequence[int] | None = None,
    cfg: SchemeConfig | None = None,
) -> DataFrame:
    """Writes the performance facts for each past report date (by default every period of
    the clean history) into one table partitioned by ``as_of`` and returns it read back.

    All dates are one plan keyed by ``as_of``: the raw extract is cleaned once (and
    checkpointed), each clean cell joins the organisation of every report date on or after
    its period, and each date's rows see only its own periods, its own organisation and
    projections from its own latest periods. A rerun replaces the dates it recomputes.
    """
    cfg = cfg or SchemeConfig()
    card = Scorecard(spark, tables, cfg, materialize=True, report_dates=dates, every_period=dates is None)
    (
        by_partition(card.performance_by_date, "as_of")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(out_path)
    )
    return spark.read.parquet(out_path)
