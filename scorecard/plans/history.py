"""The monthly report built from the stored submission history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecard.config import SchemeConfig
from scorecard.pipeline import Scorecard
from scorecard.sources.files import read_history


def report_on_history(
    spark: SparkSession, tables: dict[str, DataFrame], history: str, cfg: SchemeConfig | None = None
) -> Scorecard:
    """The report of what the history holds now; its latest period is the report date."""
    return Scorecard(spark, tables | {"submissions": read_history(spark, history)}, cfg)
