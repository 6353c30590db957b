"""Which network a practice belonged to and when, and which practice an unknown submitter may be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecard.functions import int_to_date
from scorecard.runtime import cut_lineage


def _as_number(day: str) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("int")


def _runs(periods: DataFrame, keys: list[str]) -> DataFrame:
    """The longest unbroken runs of days (``first``, ``last``) that ``periods`` cover; NULL ``last`` is open."""
    over = Window.partitionBy(*keys).orderBy("first", F.col("last").asc_nulls_last())
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    ends = F.coalesce("last", F.lit("9999-12-31").cast("date"))
    reached = F.max(ends).over(before)
    new = F.coalesce(F.col("first") > F.date_add(reached, 1), F.lit(True))
    numbered = periods.withColumn("_new", new).withColumn("_run", F.count_if("_new").over(over))
    last = F.when(F.count_if(F.col("last").isNull()) == 0, F.max("last")).alias("last")
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), last).drop("_run")


def membership_timeline(memberships: DataFrame) -> DataFrame:
    """Each practice's runs of days in each network, and the gaps in which it was in none.

    Memberships of a network that overlap or follow on the next day are one run. Rows with an
    impossible date, or that end before they start, are left out. Repeated rows are dropped first,
    so a window sees each membership of a practice once.
    """
    first, last = int_to_date("start_rel"), int_to_date("end_rel")
    usable = F.col("first").isNotNull() & F.when(F.col("end_rel").isNull(), True).otherwise(F.col("last") >= F.col("first"))
    periods = (
        memberships.withColumns({"first": first, "last": last})
        .where(usable)
        .select("practice_cd", "network_cd", "first", "last")
        .distinct()
    )
    runs = _runs(periods, ["practice_cd", "network_cd"])
    covered = _runs(runs.drop("network_cd"), ["practice_cd"])
    following = F.lead("first").over(Window.partitionBy("practice_cd").orderBy("first"))
    gaps = covered.select("practice_cd", F.date_add("last", 1).alias("first"), F.date_sub(following, 1).alias("last"))
    none = F.lit(None).cast("string").alias("network_cd")
    both = runs.select("practice_cd", F.lit("member").alias("kind"), "network_cd", "first", "last").unionByName(
        gaps.where(F.col("first").isNotNull()).select("practice_cd", F.lit("gap").alias("kind"), none, "first", "last")
    )
    return both.select(
        "practice_cd",
        "kind",
        "network_cd",
        _as_number("first").alias("first_day"),
        _as_number("last").alias("last_day"),
        (F.datediff("last", "first") + 1).cast("long").alias("days"),
    )


def _plain(text: Column) -> Column:
    """Text without regard to case, outer white space and the width of inner white space."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def similar_names(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of ``left_name`` and ``right_name`` whose ``similarity`` is at least ``least``.

    The similarity is the share of three-character sequences that both names have among those of
    either. Two names can only be that similar if they share one of their rarest sequences: with
    ``n`` of them, any ``n - ceil(least * n) + 1``. Only names that share one of these meet.
    Names are few bytes but much work, so the tasks that compare them have a fixed number.
    """
    width = F.greatest(F.length("name") - 2, F.lit(0))
    pieces = F.array_distinct(F.transform(F.slice(F.sequence(F.lit(0), width), 1, width), lambda i: F.substring("name", i + 1, F.lit(3))))

    def split(names: DataFrame) -> DataFrame:
        return names.where(F.col("name").isNotNull()).select("name").distinct().withColumn("pieces", pieces)

    sides = {"left": split(left), "right": split(right)}
    one = sides["left"].select(F.explode("pieces").alias("piece")).unionByName(sides["right"].select(F.explode("pieces").alias("piece")))
    frequency = one.groupBy("piece").agg(F.count("*").alias("n"))

    def keyed(side: str) -> DataFrame:
        ranked = (
            sides[side].select("name", "pieces", F.explode("pieces").alias("piece"))
            .join(frequency, "piece")
            .groupBy("name")
            .agg(F.first("pieces").alias("pieces"), F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("order"))
        )
        size = F.size("order")
        rare = F.slice("order", 1, (size - F.ceil(F.lit(least) * size - 1e-9) + 1).cast("int"))
        return ranked.select(F.col("name").alias(f"{side}_name"), F.col("pieces").alias(f"{side}_pieces"), F.explode(rare["piece"]).alias("piece"))

    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = F.size(F.array_intersect("left_pieces", "right_pieces"))
    similarity = both / (F.size("left_pieces") + F.size("right_pieces") - both)
    return (
        keyed("left").repartition(tasks, "piece").join(keyed("right").repartition(tasks, "piece"), "piece")
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= least)
        .select("left_name", "right_name", "similarity")
        .distinct()
    )


def submitter_matches(submitters: DataFrame, scoped: DataFrame, organisation: DataFrame, cells: DataFrame, least: float = 0.7) -> DataFrame:
    """The practices that each submitter without a network may be.

    A practice with the same code, apart from case and outer white space, is the match; failing
    that, those with the most similar name. ``submitters`` has ``org_code`` and its number of
    ``cells``; a submitter without a match keeps one row. The submitters' names are looked up in
    ``scoped`` once, and the most similar names are chosen before their practices are listed.
    """
    code = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    members = organisation.where(F.col("practice_cd").isNotNull())
    practices = members.select("practice_cd", code("practice_cd").alias("code")).distinct()
    unknown = submitters.select("org_code", "cells", code("org_code").alias("code"))
    by_code = unknown.join(practices, "code").select("org_code", "practice_cd", F.lit("code").alias("basis"), F.lit(1.0).alias("similarity"))

    left = unknown.join(by_code, "org_code", "left_anti").select("org_code")
    names = scoped.join(left, "org_code", "left_semi").select("org_code", "practice_nm").distinct()
    sent = cut_lineage(names.select("org_code", _plain(F.col("practice_nm")).alias("name")).distinct())
    named = members.select("practice_cd", _plain(F.col("practice_nm")).alias("name")).distinct()
    pairs = similar_names(sent, named, least)
    best = Window.partitionBy("org_code")
    by_name = (
        sent.join(pairs, sent["name"] == pairs["left_name"]).drop("name")
        .withColumn("_best", F.max("similarity").over(best))
        .where(F.col("similarity") == F.col("_best"))
        .select("org_code", "right_name", "similarity")
        .distinct()
        .join(named, F.col("right_name") == named["name"])
        .select("org_code", "practice_cd", F.lit("name").alias("basis"), "similarity")
        .distinct()
    )
    counts = cells.where(F.col("org_code").isNotNull()).groupBy(F.col("org_code").alias("practice_cd")).agg(F.count("*").alias("_cells"))
    found = by_code.unionByName(by_name).join(counts, "practice_cd", "left")
    known = F.col("practice_cd").isNotNull()
    return submitters.select("org_code", "cells").join(found, "org_code", "left").select(
        "org_code",
        "practice_cd",
        F.coalesce("basis", F.lit("none")).alias("basis"),
        "similarity",
        F.col("cells").cast("long").alias("cells"),
        F.when(known, F.coalesce("_cells", F.lit(0))).cast("long").alias("practice_cells"),
    )
