"""Size and prevalence adjustments and the money they earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig
from scorecard.functions import positive_ratio, ratio, score_band
from scorecard.operators.panel import PANEL_KEYS
from scorecard.runtime import bounded_broadcast, broadcast_bounded


def group_sizes(members: DataFrame, list_sizes: DataFrame, dates: int) -> DataFrame:
    """Per (report date, network): its list -- the sum over its members' list size rows (any
    sex or age, repeats counted), NULL when none is known -- and the mean list over the
    networks of that date with a known list. ``dates`` bounds the per-date means, which are
    broadcast back. List sizes that have an ``as_of`` of their own count for that date only."""
    keys = [c for c in ("as_of", "practice_cd") if c in list_sizes.columns]
    sizes = list_sizes.select(*keys, F.col("patients").cast("long").alias("list_size"))
    lists = (
        members.join(sizes, keys, "left")
        .groupBy("as_of", "network_cd")
        .agg(F.sum("list_size").cast("long").alias("network_list"))
    )
    means = lists.groupBy("as_of").agg(F.avg("network_list").alias("mean_list"))
    return lists.join(broadcast_bounded(means, dates), "as_of", "left")


def list_adjustment(sizes: DataFrame) -> DataFrame:
    """Network list relative to the mean; 0 unless both are above 0."""
    keys = [c for c in ("as_of", "network_cd") if c in sizes.columns]
    return sizes.select(*keys, positive_ratio("network_list", "mean_list", 0.0).alias("list_adj"))


def national_prevalence(panel: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pooled den over pooled network list per (report date, period, indicator), over networks
    whose den is not NULL (a zero den counts as submitted)."""
    return (
        panel.where(F.col("den").isNotNull())
        .join(sizes.select("as_of", "network_cd", "network_list"), ["as_of", "network_cd"], "left")
        .groupBy("as_of", "ach_date", "ind_code")
        .agg(F.sum("den").alias("prev_num"), F.sum("network_list").cast("long").alias("prev_den"))
        .withColumn("national_prev", ratio("prev_num", "prev_den"))
    )


def with_adjustments(cells: DataFrame, sizes: DataFrame, prevalence: DataFrame, axis_cells: int) -> DataFrame:
    """Adds network_list, mean_list, network and national prevalence and both adjustment
    factors. Cells whose (period, indicator) has no national prevalence are dropped.

    National prevalence has one row per (report date, period, indicator), at most
    ``axis_cells`` rows, and is broadcast; the per-network sizes grow with the organisation and are left to the planner.
    """
    nat = broadcast_bounded(prevalence.select("as_of", "ach_date", "ind_code", "national_prev"), axis_cells)
    net = sizes.select("as_of", "network_cd", "network_list", "mean_list")
    den, lst, nprev = F.col("den"), F.col("network_list"), F.col("national_prev")
    network_prev = F.when((den > 0) & (lst > 0), den / lst).otherwise(nprev)
    return (
        cells.join(nat, ["as_of", "ach_date", "ind_code"], "inner")
        .join(net, ["as_of", "network_cd"], "left")
        .withColumn("network_prev", network_prev)
        .withColumns(
            {
                "list_adj": positive_ratio("network_list", "mean_list", 0.0),
                "prev_adj": positive_ratio("network_prev", "national_prev", 0.0),
            }
        )
    )


def with_payouts(df: DataFrame, scheme: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Adds payout, projected payout, budget and the score band.

    base = points x list_adj x prev_adj x point_value; payout = score x base,
    payout_proj = score_proj x base, budget = budget_share x base. ``base`` stays, and
    ``worth`` = points x point_value, the money before both adjustments.
    """
    pts = bounded_broadcast(
        scheme.select(
            "ind_code",
            F.col("points").cast("double").alias("_points"),
            F.col("point_value").cast("double").alias("_point_value"),
        ).distinct(),
        scheme,
    )
    base = F.col("_points") * F.col("list_adj") * F.col("prev_adj") * F.col("_point_value")
    return (
        df.join(pts, "ind_code", "left")
        .withColumns({"base": base, "worth": F.col("_points") * F.col("_point_value")})
        .withColumns(
            {
                "payout": F.col("score") * F.col("base"),
                "payout_proj": F.col("score_proj") * F.col("base"),
                "budget": F.lit(cfg.budget_share) * F.col("base"),
                "band": score_band("score"),
            }
        )
        .drop("_points", "_point_value")
    )


PAYOUT_COLUMNS = (*PANEL_KEYS, "payout", "payout_proj", "budget", "band")
