"""The period calendar: offsets from the latest period and fiscal labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecard.functions import (
    fiscal_month,
    fiscal_year,
    month_label,
    months_to_year_end,
    year_month,
    year_month_label,
)

CALENDAR_COLUMNS = (
    "ach_date",
    "fiscal_year",
    "ym",
    "y_m",
    "offset",
    "fiscal_month",
    "month_nm",
    "months_to_ye",
)


def period_offsets(periods: DataFrame) -> DataFrame:
    """Numbers the distinct periods 0, -1, -2, ... from the latest, counting periods present.

    The window has no partition key, so it must only ever see distinct periods: the input is
    reduced to distinct values first (at most a few dozen rows).
    """
    distinct = periods.select(F.col("ach_date").cast("int").alias("ach_date")).distinct()
    return distinct.select(
        "ach_date", (F.lit(1) - F.row_number().over(Window.orderBy(F.desc("ach_date")))).alias("offset")
    )


def calendar(periods: DataFrame, start_month: int = 4) -> DataFrame:
    """One row per distinct period with offset, fiscal month and year, labels and months left."""
    p = F.col("ach_date")
    return period_offsets(periods).select(
        "ach_date",
        fiscal_year(p, start_month).alias("fiscal_year"),
        year_month(p).alias("ym"),
        year_month_label(p).alias("y_m"),
        F.col("offset").cast("int").alias("offset"),
        fiscal_month(p, start_month).alias("fiscal_month"),
        month_label(p).alias("month_nm"),
        months_to_year_end(p, start_month).alias("months_to_ye"),
    )


def latest_periods(df: DataFrame, n: int) -> DataFrame:
    """The top ``n`` distinct periods, newest first (planned as a top-k)."""
    return df.select("ach_date").distinct().orderBy(F.desc("ach_date")).limit(n)


def calendar_as_of(spark: SparkSession, dates: Sequence[int], periods: Sequence[int], start_month: int = 4) -> DataFrame:
    """For each report date ``as_of``: its periods (those up to it) with offset, fiscal month
    and months left. The window is partitioned by report date and sees at most one row per
    period."""
    listed = ", ".join(str(int(p)) for p in periods) or "CAST(NULL AS INT)"
    base = spark.createDataFrame([(int(d),) for d in dates], "as_of int")
    pairs = base.select(
        "as_of", F.explode(F.expr(f"filter(array({listed}), p -> p <= as_of)")).alias("ach_date")
    ).withColumn("ach_date", F.col("ach_date").cast("int"))
    w = Window.partitionBy("as_of").orderBy(F.desc("ach_date"))
    p = F.col("ach_date")
    return pairs.select(
        "as_of",
        "ach_date",
        (F.lit(1) - F.row_number().over(w)).cast("int").alias("offset"),
        fiscal_month(p, start_month).alias("fiscal_month"),
        months_to_year_end(p, start_month).alias("months_to_ye"),
    )
