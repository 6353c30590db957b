"""Rates, national references, imputation of missing months and year-end projection.

National figures are aggregated per (period, indicator) -- a result bounded by the calendar and
the scheme, not by the data -- and broadcast back, so no window ever gathers every network of an
indicator into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig
from scorecard.functions import achievement_rate, cap, null_token, ratio, row_mean, threshold_score
from scorecard.operators.panel import PANEL_KEYS
from scorecard.runtime import bounded_broadcast, broadcast_bounded


def group_achievement(panel: DataFrame) -> DataFrame:
    """Actual rate of each network cell (exceptions are not used)."""
    return panel.select(*PANEL_KEYS, "num", "den", achievement_rate("num", "den").alias("rate"))


def pooled_rates(panel: DataFrame, keys=("ach_date", "ind_code")) -> DataFrame:
    """Sum(num) / sum(den) over submitted cells, not capped; NULL on a zero den sum."""
    return (
        panel.where(F.col("submit_status"))
        .groupBy(*keys)
        .agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
        .select(*keys, "num", "den", ratio("num", "den").alias("rate"))
    )


def national_rates(panel: DataFrame, calendar: DataFrame, lookback: int, calendar_rows: int) -> DataFrame:
    """National pooled rate per (report date, period, indicator) for each report date's last
    ``lookback`` periods. ``calendar_rows`` bounds the calendar, which is broadcast."""
    recent = broadcast_bounded(
        calendar.where(F.col("offset") > -lookback).select("as_of", "ach_date", "offset"), calendar_rows
    )
    return pooled_rates(
        panel.join(recent, ["as_of", "ach_date"], "inner"), ("as_of", "ach_date", "ind_code", "offset")
    ).select("as_of", "ach_date", "ind_code", F.col("offset").cast("int").alias("offset"), "rate")


def lag_columns(df: DataFrame, keys, value: str, n: int, prefix: str) -> DataFrame:
    """Pivots offsets 0..-(n-1) of ``value`` into ``prefix0..prefix{n-1}`` per key, in one
    conditional aggregate."""
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col("offset") == -i, F.col(value))).alias(f"{prefix}{i}") for i in range(n)]
    )


def impute_lags(lags: DataFrame, n: int) -> DataFrame:
    """Fills f0..f{n-1}: an observed m_i is kept; a missing one takes the mean of the row's
    other observed lags; when all are missing, each takes the national rate of its offset.
    Imputed values never feed each other (all are computed from the observed m)."""
    ms = [F.col(f"m{i}") for i in range(n)]
    all_missing = None
    for m in ms:
        all_missing = m.isNull() if all_missing is None else all_missing & m.isNull()
    filled = []
    for i in range(n):
        others = row_mean(*[ms[j] for j in range(n) if j != i])
        filled.append(
            F.when(all_missing, F.col(f"n{i}")).otherwise(F.coalesce(ms[i], others)).alias(f"f{i}")
        )
    return lags.select("*", *filled)


def typed_rules(projection_rules: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """The projection lookup with its growth factor as a double; null tokens become NULL."""
    growth = null_token("growth", cfg.null_tokens)
    return projection_rules.select(
        "ind_code",
        F.col("fiscal_month").cast("int").alias("fiscal_month"),
        "rule",
        F.trim(growth).try_cast("double").alias("growth"),
    )


def trend_projection(cfg: SchemeConfig, months_left) -> F.Column:
    """f0 + months_left x weighted mean of the last month-on-month changes of the filled lags."""
    w = cfg.trend_weights
    slope = None
    for i, wi in enumerate(w):
        term = F.lit(float(wi)) * (F.col(f"f{i}") - F.col(f"f{i + 1}"))
        slope = term if slope is None else slope + term
    return slope / F.lit(float(sum(w))) * months_left + F.col("f0")


def rule_lookup(rules: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """(indicator, fiscal month) -> rule and growth factor; copies collapse."""
    return (
        typed_rules(rules, cfg)
        .select("ind_code", "fiscal_month", "rule", F.col("growth").alias("growth_factor"))
        .distinct()
    )


def with_projections(df: DataFrame, rules: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Adds both candidate year-end projections from the filled lags f0.. and
    ``months_to_ye``, with the rule of the row's (indicator, fiscal month). Capped forms keep
    NULL; there is no floor."""
    lookup = bounded_broadcast(rule_lookup(rules, cfg), rules)
    trend = trend_projection(cfg, F.col("months_to_ye"))
    return (
        df.join(lookup, ["ind_code", "fiscal_month"], "left")
        .withColumns({"trend": trend, "growth": F.col("f0") * F.col("growth_factor")})
        .withColumns({"trend_capped": cap("trend"), "growth_capped": cap("growth")})
    )


AUDIT_PROJECTION_COLUMNS = (
    "fiscal_month",
    "trend",
    "trend_capped",
    "growth_factor",
    "growth",
    "growth_capped",
    "rule",
)


def projection_audit(
    imputed: DataFrame, rules: DataFrame, fiscal_month: int, months_left: int, cfg: SchemeConfig
) -> DataFrame:
    """Both candidate projections per network and indicator for one report month."""
    df = imputed.withColumns(
        {"fiscal_month": F.lit(fiscal_month).cast("int"), "months_to_ye": F.lit(months_left).cast("int")}
    )
    return with_projections(df, rules, cfg).select("network_cd", "ind_code", *AUDIT_PROJECTION_COLUMNS)


def rule_choice(cfg: SchemeConfig) -> tuple[F.Column, F.Column]:
    """(capped, uncapped) projection picked by the row's rule: the growth rule takes the
    growth projection, the trend rule the trend projection; any other rule gives NULL."""
    rule = F.col("rule")
    capped = F.when(rule == cfg.growth_rule, F.col("growth_capped")).when(
        rule == cfg.trend_rule, F.col("trend_capped")
    )
    uncapped = F.when(rule == cfg.growth_rule, F.col("growth")).when(rule == cfg.trend_rule, F.col("trend"))
    return capped, uncapped


def chosen_projection(audit: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """The rule's projection per network and indicator, capped and uncapped."""
    capped, uncapped = rule_choice(cfg)
    return audit.select("network_cd", "ind_code", capped.alias("proj"), uncapped.alias("proj_uncapped"))


def project_panel(
    panel: DataFrame,
    calendar: DataFrame,
    rules: DataFrame,
    cfg: SchemeConfig,
    calendar_rows: int,
    national_rows: int,
) -> DataFrame:
    """Every panel cell with its rate and calendar position, and -- on the latest period of
    each report date -- the observed, national and filled lags, both candidate projections,
    the chosen projection and the projected counts.

    The lags come from one window partitioned by (report date, network, indicator): a
    partition holds one row per period, and no aggregate has to be joined back. National
    lags have one row per (report date, indicator) and are broadcast.
    """
    n = cfg.lags
    cal = broadcast_bounded(calendar, calendar_rows)
    rated = panel.join(cal, ["as_of", "ach_date"], "inner").withColumn("rate", achievement_rate("num", "den"))
    w = Window.partitionBy("as_of", "network_cd", "ind_code")
    lagged = rated.withColumns(
        {f"m{i}": F.max(F.when(F.col("offset") == -i, F.col("rate"))).over(w) for i in range(n)}
    )
    national = lag_columns(
        national_rates(panel, calendar, n, calendar_rows), ("as_of", "ind_code"), "rate", n, "n"
    )
    filled = impute_lags(lagged.join(broadcast_bounded(national, national_rows), ["as_of", "ind_code"], "left"), n)
    projected = with_projections(filled, rules, cfg)
    latest = F.col("offset") == 0
    chosen, chosen_raw = rule_choice(cfg)
    out = projected.withColumns(
        {"proj": F.when(latest, chosen), "proj_uncapped": F.when(latest, chosen_raw)}
    )
    has = F.col("proj_uncapped").isNotNull() & F.col("den").isNotNull()
    return out.withColumns(
        {"num_proj": F.when(has, F.col("den") * F.col("proj_uncapped")), "den_proj": F.when(has, F.col("den"))}
    )


def scheme_thresholds(scheme: DataFrame) -> DataFrame:
    return scheme.select(
        "ind_code",
        F.col("lower").cast("double").alias("lt"),
        F.col("upper").cast("double").alias("ut"),
        F.col("points").cast("int").alias("points"),
        F.col("point_value").cast("int").alias("point_value"),
    ).distinct()


def with_scores(df: DataFrame, scheme: DataFrame) -> DataFrame:
    """Adds thresholds and the share of points for the actual rate (``rate``) and the
    projected rate (``proj``) of each cell."""
    lims = bounded_broadcast(scheme_thresholds(scheme).select("ind_code", "lt", "ut"), scheme)
    return df.join(lims, "ind_code", "left").withColumns(
        {
            "score": threshold_score("rate", "lt", "ut"),
            "score_proj": threshold_score("proj", "lt", "ut"),
        }
    )
