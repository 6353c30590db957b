"""What the figures mean for networks and practices: ranges, other thresholds and comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecard.functions import achievement_rate, threshold_score
from scorecard.operators.achievement import scheme_thresholds
from scorecard.operators.panel import expand_axis
from scorecard.runtime import bounded_broadcast


def reached_by(rows: DataFrame, key: str, value: str, percents: Mapping[str, int]) -> DataFrame:
    """For each name in ``percents``, the smallest value that at least so many percent of the key's
    values don't exceed; also their number ``n``. NULL doesn't count. Keys are indicators, whose
    window sees one row for each network."""
    over = Window.partitionBy(key)
    ranked = rows.where(F.col(value).isNotNull()).select(
        key, value, F.row_number().over(over.orderBy(value)).alias("_rank"), F.count("*").over(over).alias("_n")
    )
    found = [F.min(F.when(F.col("_rank") * 100 >= F.col("_n") * p, F.col(value))).alias(name) for name, p in percents.items()]
    return ranked.groupBy(key).agg(F.count("*").alias("n"), *found)


def year_end_range(priced: DataFrame, projected_then: DataFrame, reached: DataFrame, latest: int | None) -> DataFrame:
    """Each network's projected year-end rate and payout, with the range that last year's errors suggest.

    ``projected_then`` has the projections of a year ago and ``reached`` the rates at that year's
    end. The middle 80 % of the errors of an indicator, over all networks, make its range.
    """
    keys = ["network_cd", "ind_code"]
    errors = projected_then.select(*keys, "proj").join(reached.select(*keys, "rate"), keys).withColumn("error", F.col("rate") - F.col("proj"))
    spread = reached_by(errors, "ind_code", "error", {"low": 10, "high": 90})

    def held(error: str) -> Column:
        rate = F.col("proj") + F.col(error)
        return F.when(rate.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), rate)))

    rows = priced.where(F.col("ach_date") == F.lit(latest)).join(spread, "ind_code", "left")
    rows = rows.withColumns({"_low": held("low"), "_high": held("high")})
    return rows.select(
        *keys,
        F.coalesce("n", F.lit(0)).cast("long").alias("errors"),
        "proj",
        F.round("_low", 6).alias("proj_low"),
        F.round("_high", 6).alias("proj_high"),
        "payout_proj",
        F.round(threshold_score("_low", "lt", "ut") * F.col("base"), 6).alias("payout_low"),
        F.round(threshold_score("_high", "lt", "ut") * F.col("base"), 6).alias("payout_high"),
    )


#: Scenarios by the percent of networks that would not exceed the lower and the upper threshold.
SCENARIOS = {"30-70": (30, 70), "40-80": (40, 80), "50-90": (50, 90)}


def threshold_scenarios(priced: DataFrame, scheme: DataFrame, scenarios: Mapping[str, tuple[int, int]] = SCENARIOS) -> DataFrame:
    """What the cells of ``priced`` would have cost under thresholds at other shares of the networks' rates."""
    percents = {f"{side}_{name}": p for name, pair in scenarios.items() for side, p in zip(("lower", "upper"), pair)}
    today = scheme_thresholds(scheme).select("ind_code", F.col("lt").alias("lower_current"), F.col("ut").alias("upper_current"))
    known = today.join(reached_by(priced, "ind_code", "rate", percents), "ind_code", "left")
    rules = [
        F.struct(F.lit(name).alias("scenario"), F.col(f"lower_{name}").alias("lower"), F.col(f"upper_{name}").alias("upper"))
        for name in ("current", *scenarios)
    ]
    thresholds = known.select("ind_code", F.inline(F.array(*rules)))
    cells = priced.select("ind_code", "rate", "base")
    scored = thresholds.join(cells, "ind_code", "left").withColumn("_score", threshold_score("rate", "lower", "upper"))
    return scored.groupBy("scenario", "ind_code", "lower", "upper").agg(
        F.count_if(F.col("_score") == 1).alias("full"),
        F.count_if(F.col("_score") == 0).alias("none"),
        F.coalesce(F.sum(F.col("_score") * F.col("base")), F.lit(0.0)).alias("cost"),
    )


def practice_benchmarks(
    facts: DataFrame,
    organisation: DataFrame,
    networks: DataFrame,
    areas: DataFrame,
    national: DataFrame,
    scheme: DataFrame,
    indicators: Sequence[str],
    latest: int | None,
) -> DataFrame:
    """Each practice's rate in the latest period beside those of its network, area and country.

    ``facts`` are practice counts, once for each organisation row of the practice, as the network's
    figures add them up. ``score_effect`` is the network's score less what it would be without the
    practice. The window sees one row for each practice of a network.
    """
    now = F.col("ach_date") == F.lit(latest)
    keys, counts = ["network_cd", "practice_cd", "ind_code"], ("num", "den")
    members = organisation.where(F.col("practice_cd").isNotNull())
    grid = expand_axis(members.select("network_cd", "practice_cd").distinct(), [(i,) for i in indicators], [("ind_code", "string")])
    own = facts.where(now).groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in counts],  # each row of a practice has the same counts
        *[F.sum(c).alias(f"_{c}") for c in counts],
        *[F.count(c).alias(f"_n_{c}") for c in counts],
    )
    network = Window.partitionBy("network_cd", "ind_code")

    def others(c: str) -> Column:
        """What the other practices of the network add up to; NULL if none has a count."""
        left = F.sum(f"_{c}").over(network) - F.coalesce(f"_{c}", F.lit(0.0))
        return F.when(F.sum(f"_n_{c}").over(network) > F.coalesce(f"_n_{c}", F.lit(0)), left)

    rows = grid.join(own, keys, "left").withColumn("rate", achievement_rate("num", "den"))
    rows = rows.withColumns(
        {
            "place": F.when(F.col("rate").isNotNull(), F.rank().over(network.orderBy(F.col("rate").desc_nulls_last()))).cast("long"),
            "rate_without": achievement_rate(others("num"), others("den")),
        }
    )
    area = areas.where(now).select(F.col("area_cd").alias("_area"), F.col("ind_code").alias("_ind"), F.col("rate").alias("area_rate"))
    thresholds = bounded_broadcast(scheme_thresholds(scheme).select("ind_code", "lt", "ut"), scheme)
    found = (
        members.select("network_cd", "area_cd", "practice_cd").distinct()
        .join(rows, ["network_cd", "practice_cd"])
        .join(networks.where(now).select("network_cd", "ind_code", F.col("rate").alias("network_rate")), ["network_cd", "ind_code"], "left")
        .join(national.where(now).select("ind_code", F.col("rate").alias("national_rate")), "ind_code", "left")
        .join(thresholds, "ind_code", "left")
    )
    found = found.join(area, found["area_cd"].eqNullSafe(F.col("_area")) & (found["ind_code"] == F.col("_ind")), "left")
    effect = threshold_score("network_rate", "lt", "ut") - threshold_score("rate_without", "lt", "ut")
    return found.select(
        "network_cd", "area_cd", "practice_cd", "ind_code", "num", "den", "rate", "network_rate", "area_rate", "national_rate",
        "place", "rate_without", F.round(effect, 6).alias("score_effect"),
    )
