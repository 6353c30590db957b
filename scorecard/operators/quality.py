"""Data-quality facts: which practices sent which counts in the latest periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.operators.panel import expand_axis

QUALITY_COLUMNS = (
    "network_cd",
    "network_nm",
    "practice_cd",
    "practice_nm",
    "ind_code",
    "offset",
    "ach_date",
    "num",
    "den",
    "pca",
    "num_zero",
    "num_null",
    "den_zero",
    "den_null",
)


def quality_flags(df: DataFrame) -> DataFrame:
    """Zero and NULL flags for num and den; never NULL (a missing value is not zero)."""
    return df.withColumns(
        {
            "num_zero": F.col("num").eqNullSafe(0),
            "num_null": F.col("num").isNull(),
            "den_zero": F.col("den").eqNullSafe(0),
            "den_null": F.col("den").isNull(),
        }
    )


def quality_facts(
    cells: DataFrame,
    org: DataFrame,
    recent: Sequence[tuple[int, int]],
    codes: Sequence[tuple[str, str | None]],
) -> DataFrame:
    """Every organisation row x each indicator seen in the recent periods x those periods,
    with the practice's counts for that (period, code) or NULLs.

    ``recent`` holds (period, offset) pairs; ``codes`` holds (src_code, ind_code) pairs.
    """
    axis = [(p, o, s, i) for p, o in recent for s, i in codes]
    grid = expand_axis(
        org.select("network_cd", "network_nm", "practice_cd", "practice_nm"),
        axis,
        [("ach_date", "int"), ("offset", "int"), ("src_code", "string"), ("ind_code", "string")],
    )
    facts = cells.where(F.col("ach_date").isin(*[p for p, _ in recent])).select(
        "ach_date", F.col("org_code").alias("practice_cd"), "src_code", "num", "den", "pca"
    )
    joined = grid.join(facts, ["ach_date", "practice_cd", "src_code"], "left")
    return quality_flags(joined).select(*QUALITY_COLUMNS)


def quality_summary(facts: DataFrame) -> DataFrame:
    """Row count and flag counts per (period, network, indicator)."""
    def count_true(c):
        return F.count(F.when(F.col(c), F.lit(1))).alias(c)

    return facts.groupBy("ach_date", "network_cd", "ind_code").agg(
        F.count(F.lit(1)).alias("rows"),
        count_true("num_null"),
        count_true("num_zero"),
        count_true("den_null"),
        count_true("den_zero"),
    )


def missing_submissions(units: DataFrame, org: DataFrame) -> DataFrame:
    """Per (period, network, indicator): member practices and those without a den."""
    members = org.where(F.col("practice_cd").isNotNull()).select("practice_cd", "network_cd").distinct()
    cells = (
        units.where(F.col("practice_cd").isNotNull())
        .select("ach_date", "practice_cd", "ind_code", "submit_status")
        .distinct()
        .join(members, "practice_cd", "inner")
    )
    return cells.groupBy("ach_date", "network_cd", "ind_code").agg(
        F.count_distinct("practice_cd").alias("practices"),
        F.count_distinct(F.when(~F.col("submit_status"), F.col("practice_cd"))).alias("missing"),
    )
