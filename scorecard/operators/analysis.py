"""Analyses over the published national counts and the built facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.functions import parse_formatted, ratio
from scorecard.operators.panel import indicator_codes
from scorecard.runtime import bounded_broadcast


def parse_national_counts(counts: DataFrame) -> DataFrame:
    """Published counts from padded, comma-grouped text to numbers."""
    return counts.select(
        "ind_code",
        F.col("ach_date").cast("int").alias("ach_date"),
        parse_formatted("num").alias("num"),
        parse_formatted("den").alias("den"),
        parse_formatted("pca").alias("pca"),
    )


def exception_rates(df: DataFrame) -> DataFrame:
    """Adds achievement with and without exceptions and the exception share:
    ach = num/den, ach_prepca = num/(den+pca), p_pca = pca/(den+pca)."""
    n, d, p = (F.col(c).cast("double") for c in ("num", "den", "pca"))
    return df.withColumns(
        {"ach": ratio(n, d), "ach_prepca": ratio(n, d + p), "p_pca": ratio(p, d + p)}
    )


def national_exception_rates(counts: DataFrame) -> DataFrame:
    return exception_rates(parse_national_counts(counts)).select(
        "ind_code", "ach_date", "ach", "ach_prepca", "p_pca"
    )


def practice_exception_rates(cells: DataFrame, scheme: DataFrame) -> DataFrame:
    """The three rates pooled from practice cells per (indicator, period)."""
    codes = bounded_broadcast(indicator_codes(scheme), scheme)
    pooled = (
        cells.join(codes, "src_code", "left")
        .groupBy("ind_code", "ach_date")
        .agg(F.sum("num").alias("num"), F.sum("den").alias("den"), F.sum("pca").alias("pca"))
    )
    return exception_rates(pooled)


def achievement_by_level(panel: DataFrame, org_dim: DataFrame, level: str) -> DataFrame:
    """Pooled rate per (period, level code, indicator) over submitted network cells."""
    mapping = org_dim.select("network_cd", level).distinct()
    return (
        panel.where(F.col("submit_status"))
        .join(mapping, "network_cd", "left")
        .groupBy("ach_date", level, "ind_code")
        .agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
        .withColumn("rate", ratio("num", "den"))
    )


def payout_by_level(payouts: DataFrame, org_dim: DataFrame, level: str) -> DataFrame:
    """Earned, projected and budgeted money per (period, level code, indicator)."""
    mapping = org_dim.select("network_cd", level).distinct()
    return (
        payouts.join(bounded_broadcast(mapping), "network_cd", "left")
        .groupBy("ach_date", level, "ind_code")
        .agg(
            F.count_distinct("network_cd").alias("networks"),
            F.sum("payout").alias("payout"),
            F.sum("payout_proj").alias("payout_proj"),
            F.sum("budget").alias("budget"),
        )
    )


def score_band_histogram(payouts: DataFrame) -> DataFrame:
    """Network cells per (period, indicator, score band)."""
    return payouts.groupBy("ach_date", "ind_code", "band").agg(F.count(F.lit(1)).alias("cells"))


def growth_factor_calibration(trend: DataFrame, year_start: int, year_end: int, months=range(5, 13), start_month: int = 4) -> DataFrame:
    """Growth factors implied by a past fiscal year: the year-end national rate over the rate
    in each month. ``trend`` has (ach_date, ind_code, rate)."""
    from scorecard.functions import fiscal_month

    year = trend.where((F.col("ach_date") >= year_start) & (F.col("ach_date") <= year_end))
    closing = year.where(F.col("ach_date") == year_end).select("ind_code", F.col("rate").alias("_close"))
    monthly = year.withColumn("fiscal_month", fiscal_month("ach_date", start_month)).where(
        F.col("fiscal_month").isin(*months)
    )
    return monthly.join(closing, "ind_code", "left").select(
        "ind_code",
        "fiscal_month",
        F.when(F.col("rate") != 0, F.col("_close") / F.col("rate")).alias("factor"),
    )


def projection_backtest(projected: DataFrame, start_month: int = 4) -> DataFrame:
    """Each report date's projected year-end rate per network and indicator against the rate
    that the network reached in the last period of that fiscal year, as reported on that date.

    ``projected`` holds the report-date-keyed projection (rows at offset 0 carry it). Networks
    that have closed or changed members since keep the rate of the time. Report dates whose
    year end is no report date have no row.
    """
    from scorecard.functions import fiscal_year, fiscal_year_end

    made = projected.where(F.col("offset") == 0).select(
        "as_of",
        fiscal_year("as_of", start_month).alias("fiscal_year"),
        fiscal_year_end("as_of", start_month).alias("year_end"),
        "network_cd",
        "ind_code",
        "rule",
        "proj",
        "proj_uncapped",
    )
    reached = projected.where(F.col("ach_date") == F.col("as_of")).select(
        F.col("ach_date").alias("year_end"), "network_cd", "ind_code", F.col("rate").alias("actual")
    )
    return made.join(reached, ["year_end", "network_cd", "ind_code"], "inner").select(
        "as_of",
        "fiscal_year",
        "year_end",
        "network_cd",
        "ind_code",
        "rule",
        "proj",
        "actual",
        (F.col("proj") - F.col("actual")).alias("error"),
    )


def supplier_quality_summary(quality: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Quality flags per (period, clinical system supplier, indicator): practices, rows and
    the rows whose numerator or denominator is missing or zero."""
    systems = suppliers.select("practice_cd", "supplier_nm").distinct()

    def count_true(c):
        return F.count(F.when(F.col(c), F.lit(1))).alias(c)

    return (
        quality.where(F.col("practice_cd").isNotNull())
        .join(systems, "practice_cd", "left")
        .groupBy("ach_date", "supplier_nm", "ind_code")
        .agg(
            F.count_distinct("practice_cd").alias("practices"),
            F.count(F.lit(1)).alias("rows"),
            count_true("num_null"),
            count_true("num_zero"),
            count_true("den_null"),
            count_true("den_zero"),
        )
    )


def network_payout_trend(performance: DataFrame) -> DataFrame:
    """Money per network and period, summed over indicators, with the running total of the
    fiscal year to date. The running totals come from a window partitioned by (network,
    fiscal year), which holds at most one row per month."""
    from pyspark.sql import Window

    monthly = performance.groupBy("network_cd", "fiscal_year", "ach_date").agg(
        F.sum("payout").alias("payout"),
        F.sum("payout_proj").alias("payout_proj"),
        F.sum("budget").alias("budget"),
    )
    ytd = Window.partitionBy("network_cd", "fiscal_year").orderBy("ach_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumns(
        {"payout_ytd": F.sum("payout").over(ytd), "budget_ytd": F.sum("budget").over(ytd)}
    )
