"""Reviews of the report: checks of its counts, restated figures and what moved the money."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig
from scorecard.functions import achievement_rate, ratio
from scorecard.operators import payment
from scorecard.operators import submissions as subs
from scorecard.operators.panel import PANEL_KEYS, expand_axis, indicator_codes, roll_up
from scorecard.runtime import bounded_broadcast


def sent_on(c: str) -> Column:
    """A ``dd/mm/yyyy`` text as a ``yyyymmdd`` integer; NULL if it is no such date."""
    day = F.when(F.col(c).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(F.col(c), "dd/MM/yyyy"))
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def national_reconciliation(published: DataFrame, submitted: DataFrame) -> DataFrame:
    """Published national counts beside those pooled from practices, per indicator and period."""
    counts = ("num", "den", "pca")

    def side(df: DataFrame, name: str) -> DataFrame:
        named = [F.col(c).alias(f"{name}_{c}") for c in counts]
        return df.where(F.col("ind_code").isNotNull()).select("ind_code", "ach_date", *named, F.lit(True).alias(name))

    both = side(published, "published").join(side(submitted, "submitted"), ["ind_code", "ach_date"], "full")
    equal = F.lit(True)
    for c in counts:
        equal = equal & F.col(f"published_{c}").eqNullSafe(F.col(f"submitted_{c}"))
    status = (
        F.when(F.col("submitted").isNull(), "only published")
        .when(F.col("published").isNull(), "only submitted")
        .when(equal, "equal")
        .otherwise("differs")
    )
    return both.select(
        "ind_code",
        "ach_date",
        *[f"{side}_{c}" for side in ("published", "submitted") for c in counts],
        ratio("submitted_den", "published_den").alias("den_share"),
        status.alias("status"),
    )


def suspicious_counts(cells: DataFrame, times: float = 3, least_periods: int = 4) -> DataFrame:
    """Practice cells whose numerator is above the denominator, or whose denominator is over
    ``times`` times its median over the practice's periods, or as far below it. The window sees
    one row a period."""
    over = Window.partitionBy("org_code", "src_code")
    den, usual = F.col("den"), F.col("usual_den")
    jump = (F.col("_known") >= least_periods) & ((den > times * usual) | (times * den < usual))
    return (
        cells.where(F.col("org_code").isNotNull())
        .withColumns({"usual_den": F.median("den").over(over), "_known": F.count("den").over(over)})
        .withColumn("problem", F.when(F.col("num") > den, "num above den").when(jump, "den jump"))
        .where(F.col("problem").isNotNull())
        .select(*subs.CELL_KEYS, "num", "den", "usual_den", "problem")
    )


def patients_to_target(priced: DataFrame, latest: int | None) -> DataFrame:
    """The further patients that bring each network to the lower and the upper threshold in the
    latest period, its denominator unchanged, and the money that is still open."""
    num, den = F.col("num"), F.col("den")

    def missing(threshold: str) -> Column:
        lacking = F.greatest(F.col(threshold) * den - num, F.lit(0.0))
        return F.when(num.isNotNull() & (den > 0), F.round(lacking, 6))

    return priced.where(F.col("ach_date") == F.lit(latest)).select(
        "network_cd",
        "ind_code",
        "num",
        "den",
        missing("lt").alias("to_start"),
        missing("ut").alias("to_full"),
        ((1 - F.col("score")) * F.col("base")).alias("money_open"),
        ((1 - F.col("score_proj")) * F.col("base")).alias("money_open_proj"),
    )


def denominators_sent(scoped: DataFrame, dictionary: DataFrame, scheme: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """The submissions that count as such: rows with a denominator, whether accepted or not, with their indicator."""
    labels = bounded_broadcast(subs.measure_lookup(dictionary, ("DEN",)), dictionary)
    sent = scoped.where(F.col("value").isNotNull()).join(labels, ["src_code", "field_name"])
    sent = subs.recode(subs.exclude_labels(sent, cfg.excluded_labels), cfg)
    return sent.join(bounded_broadcast(indicator_codes(scheme), scheme), "src_code")


def submission_punctuality(
    scoped: DataFrame,
    dictionary: DataFrame,
    scheme: DataFrame,
    members: DataFrame,
    extracts: DataFrame,
    indicators: Sequence[str],
    report_date: int | None,
    cfg: SchemeConfig,
) -> DataFrame:
    """Per practice and indicator: the periods whose denominator came in time for the period's
    first extract, later, or never. Each period's rows are pre-aggregated before the shuffle."""
    due = extracts.where(F.col("report_date") <= F.lit(report_date))
    periods = due.count()
    on_time = F.coalesce(sent_on("submit_date") <= F.col("taken_on"), F.lit(False))
    found = (
        denominators_sent(scoped, dictionary, scheme, cfg)
        .join(bounded_broadcast(due.withColumnRenamed("report_date", "ach_date"), extracts), "ach_date")
        .groupBy(F.col("org_code").alias("practice_cd"), "ind_code", "ach_date")
        .agg(F.max(on_time).alias("on_time"))
        .groupBy("practice_cd", "ind_code")
        .agg(F.count_if("on_time").alias("on_time"), F.count_if(~F.col("on_time")).alias("late"))
    )
    practices = members.where(F.col("practice_cd").isNotNull()).select("practice_cd").distinct()
    grid = expand_axis(practices, [(i,) for i in indicators], [("ind_code", "string")])
    on, late = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("on_time", "late"))
    return grid.join(found, ["practice_cd", "ind_code"], "left").select(
        "practice_cd",
        "ind_code",
        F.lit(periods).cast("long").alias("periods"),
        on.alias("on_time"),
        late.alias("late"),
        (F.lit(periods) - on - late).cast("long").alias("never"),
    )


def sizes_as_of(history: DataFrame, dates: Sequence[int]) -> DataFrame:
    """The list sizes known on each date: the rows of the latest extract up to it, with the date
    as ``as_of``. There is one extract date for each extract taken, so these are read first."""
    taken = sorted(r[0] for r in history.select("extract_date").distinct().collect())
    known = [(d, max(t for t in taken if t <= d)) for d in dates if taken and taken[0] <= d]
    axis = expand_axis(history, known, [("as_of", "int"), ("_taken", "int")], keep="c._taken = extract_date")
    return axis.select("as_of", "practice_cd", "patients")


def year_end_settlement(priced: DataFrame, members: DataFrame, year_end: int) -> DataFrame:
    """What each network of the year end earned, out of what full scores would have earned.
    ``priced`` and ``members`` are those of a report made for the year end."""
    money = (
        priced.where((F.col("as_of") == year_end) & (F.col("ach_date") == year_end))
        .groupBy("network_cd")
        .agg(F.count("score").alias("scored"), F.sum("payout").alias("earned"), F.sum("base").alias("available"))
    )
    networks = members.where(F.col("as_of") == year_end).select("network_cd").distinct()
    return networks.join(money, "network_cd", "left").select(
        "network_cd",
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
        F.coalesce("earned", F.lit(0.0)).alias("earned"),
        F.coalesce("available", F.lit(0.0)).alias("available"),
    )


def payout_change_drivers(
    scored: DataFrame,
    panel: DataFrame,
    members: DataFrame,
    history: DataFrame,
    scheme: DataFrame,
    periods: Sequence[int],
    indicators: Sequence[str],
    cfg: SchemeConfig,
) -> DataFrame:
    """Each network's change in payout since the period before, split into the effects of score,
    list size and prevalence, with the list sizes known in each period.

    ``members`` is today's organisation; it and the cells are keyed by their period here, so the
    adjustments of all periods are one plan. The window sees one row a period.
    """
    periods = sorted(periods)
    keyed = expand_axis(members.drop("as_of"), [(p,) for p in periods], [("as_of", "int")])
    sizes = payment.group_sizes(keyed, sizes_as_of(history, periods), len(periods))
    prevalence = payment.national_prevalence(panel.withColumn("as_of", F.col("ach_date")), sizes)
    cells = scored.withColumn("as_of", F.col("ach_date"))
    adjusted = payment.with_adjustments(cells, sizes, prevalence, len(periods) * len(indicators))
    priced = payment.with_payouts(adjusted, scheme, cfg)
    values = ("ach_date", "payout", "score", "list_adj", "prev_adj")
    over = Window.partitionBy("network_cd", "ind_code").orderBy("ach_date")
    rows = priced.withColumn("_before", F.lag(F.struct(*values)).over(over))
    was = {c: F.col(f"_before.{c}") for c in values}
    s, size, prev, worth = F.col("score"), F.col("list_adj"), F.col("prev_adj"), F.col("worth")
    effects = {
        "change": F.col("payout") - was["payout"],
        "score_effect": (s - was["score"]) * was["list_adj"] * was["prev_adj"] * worth,
        "list_effect": s * (size - was["list_adj"]) * was["prev_adj"] * worth,
        "prevalence_effect": s * size * (prev - was["prev_adj"]) * worth,
    }
    scored_twice = s.isNotNull() & was["score"].isNotNull()
    follows = F.lit(False)
    for q, p in zip(periods, periods[1:]):
        follows = follows | ((F.col("ach_date") == p) & (was["ach_date"] == q))
    return rows.where(follows).select(
        *PANEL_KEYS, *[F.when(scored_twice, F.round(e, 6)).alias(name) for name, e in effects.items()]
    )


def first_accepted(scoped: DataFrame, dictionary: DataFrame, extracts: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """The clean cells as each period's first extract had them: with the rows sent by its day."""
    taken = bounded_broadcast(extracts.withColumnRenamed("report_date", "ach_date"), extracts)
    held = F.coalesce(sent_on("submit_date") <= F.col("taken_on"), F.lit(False))
    loads = scoped.join(taken, "ach_date").withColumn("load", F.when(held, 1).otherwise(2))
    return roll_up(accepted_by_load(loads, dictionary, cfg).where(F.col("since") == 1), subs.CELL_KEYS)


def accepted_by_load(scoped: DataFrame, dictionary: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """The clean cells in parts, each with the loads in which it counted.

    ``scoped`` has the number of the ``load`` that brought each row; what was sent later never came
    in an earlier load. A part counts from load ``since`` on, up to the one before ``until`` (NULL:
    it still does). Where the row that is now the last submission of a practice, period, code and
    label came in a later load, the latest ones by then were the last submission until it did.
    Equal submissions are summed before the window, which therefore sees one row for each time that
    a practice sent a count. One shuffle serves both.
    """
    keys = ["ach_date", "org_code", "src_code", "field_name"]
    flags = {
        "_accepted": subs.is_accepted(cfg),
        "_last": F.col("last_submission").eqNullSafe("Y"),
        "_earlier": F.col("last_submission").eqNullSafe("N"),
    }
    rest = ("measure_type", *flags, "load", "_sent", "submit_time")
    sent = (
        subs.classify_measures(scoped.where(F.col("org_code").isNotNull()), dictionary, cfg)
        .withColumns(flags | {"_sent": sent_on("submit_date")})
        .select(*keys, *rest, "value")
        .repartition(*keys)
        .groupBy(*keys, *rest)
        .agg(F.sum("value").alias("value"))
    )
    # The window leaves the measure type out: a label may have several, each with the same rows.
    over = Window.partitionBy(*keys).orderBy("load")
    every = over.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    load, earlier, instant = F.col("load"), F.col("_earlier"), F.struct("_sent", "submit_time")
    sent = sent.withColumns(
        {
            "_last_came": F.min(F.when(F.col("_last"), load)).over(every),
            "_latest": F.max(F.when(earlier, instant)).over(over.rangeBetween(0, 0)),
            "_next": F.min(F.when(earlier, load)).over(over.rangeBetween(1, Window.unboundedFollowing)),
        }
    )
    was_last = earlier & (instant == F.col("_latest")) & (load < F.col("_last_came"))
    until = F.when(~F.col("_accepted"), F.least("_last_came", "_next"))
    kept = sent.where(F.col("_accepted") | was_last).withColumns({"since": load, "until": until})
    kept = subs.recode(subs.exclude_labels(kept, cfg.excluded_labels), cfg)
    return subs.pivot_measures(kept.where(F.col("src_code").isin(*cfg.scored_codes)), cfg, (*subs.CELL_KEYS, "since", "until"))


def restated_figures(panel: DataFrame, first: DataFrame, extracts: DataFrame) -> DataFrame:
    """Network counts and rates now beside those of the period's first extract (``first``, per
    panel cell)."""
    had = first.select(*PANEL_KEYS, F.col("num").alias("num_first"), F.col("den").alias("den_first"))
    dates = bounded_broadcast(extracts.select(F.col("report_date").alias("ach_date")), extracts)
    same = F.col("num_first").eqNullSafe(F.col("num")) & F.col("den_first").eqNullSafe(F.col("den"))
    late = F.col("den_first").isNull() & F.col("den").isNotNull()
    return (
        panel.join(dates, "ach_date", "left_semi")
        .join(had, list(PANEL_KEYS), "left")
        .select(
            *PANEL_KEYS,
            "num_first",
            "den_first",
            achievement_rate("num_first", "den_first").alias("rate_first"),
            F.col("num").alias("num_now"),
            F.col("den").alias("den_now"),
            achievement_rate("num", "den").alias("rate_now"),
            F.when(same, "same").when(late, "late").otherwise("changed").alias("status"),
        )
    )
