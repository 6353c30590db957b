"""Network figures that are kept up to date as extracts arrive, with a log of what each one changed.

The log is the store: a load adds the figures that it changed, with those before, in a partition of
its own, and the last entry of a cell has its current figures. Submissions are read once: what they
add to a network cell is stored with the loads in which it counts, and a load computes again only
the cells where something begins or ceases to count. A load that is applied again replaces what it
wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig
from scorecard.functions import achievement_rate
from scorecard.operators import panel, reviews
from scorecard.operators.panel import PANEL_KEYS

FIGURES = ("num", "den", "pca")
CHANGES = "ach_date int, network_cd string, ind_code string, " + ", ".join(f"{c}{s} double" for s in ("_before", "") for c in FIGURES) + ", load int"


def current_figures(spark: SparkSession, log: str, before: int | None = None) -> DataFrame:
    """The figures of each cell that any load (or any earlier than ``before``) has changed."""
    entries = spark.read.schema(CHANGES).parquet(log)
    if before is not None:
        entries = entries.where(F.col("load") < before)
    return entries.groupBy(*PANEL_KEYS).agg(*[F.max_by(c, "load").alias(c) for c in FIGURES])


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < 1e-6, F.lit(False))


def counts_by_load(history: DataFrame, members: DataFrame, dictionary: DataFrame, scheme: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """What submissions add to each network cell, from load ``since`` on and before load ``until``.

    ``history`` has the scoped submissions and the ``load`` that brought each; ``members`` has the
    organisation's networks and practices. A cell has one row for each pair of such loads.
    """
    cells = reviews.accepted_by_load(history, dictionary, cfg)
    facts = panel.labelled_facts(cells, scheme, members, "since", "until").where(F.col("ind_code").isNotNull())
    return panel.roll_up(facts, (*PANEL_KEYS, "since", "until"))


def apply_load(counts: DataFrame, load: int, log: str) -> None:
    """Bring the figures in ``log`` up to date with one load of ``counts``."""
    since, until = F.col("since"), F.col("until")
    holds = until.isNull() | (until > load)
    now = (
        counts.where((since <= load) & (holds | (until == load)))
        .groupBy(*PANEL_KEYS)
        .agg(*[F.sum(F.when(holds, F.col(c))).alias(c) for c in FIGURES], F.max((since == load) | ~holds).alias("_touched"))
        .where("_touched")
    )
    before = current_figures(counts.sparkSession, log, load).select(*PANEL_KEYS, *[F.col(c).alias(f"{c}_before") for c in FIGURES])
    same = reduce(Column.__and__, [_same(F.col(f"{c}_before"), F.col(c)) for c in FIGURES])
    changed = now.drop("_touched").join(before, list(PANEL_KEYS), "left").where(~same).withColumn("load", F.lit(load))
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(log)


def replay_loads(
    scoped: DataFrame, extracts: DataFrame, members: DataFrame, dictionary: DataFrame, scheme: DataFrame, cfg: SchemeConfig, store: str
) -> DataFrame:
    """Apply the submissions in the order in which extracts brought them, and return the log.

    Each day on which an extract was taken is a load, with the rows sent by then and not before the
    last one; one more load brings all others. There are as many loads as extracts.
    """
    spark, log = scoped.sparkSession, f"{store}/figures"
    days = sorted(r[0] for r in extracts.select("taken_on").distinct().collect())
    dated, sent = scoped.withColumn("_day", reviews.sent_on("submit_date")), F.col("_day")  # read from the text once
    number = F.lit(len(days) + 1)
    for i, day in reversed(list(enumerate(days, 1))):
        number = F.when(sent <= day, F.lit(i)).otherwise(number)
    counts_by_load(dated.withColumn("load", number), members, dictionary, scheme, cfg).write.parquet(f"{store}/counts")
    counts = spark.read.parquet(f"{store}/counts")
    spark.createDataFrame([], CHANGES).write.partitionBy("load").parquet(log)
    for load in range(1, len(days) + 2):
        apply_load(counts, load, log)
    entries = spark.read.schema(CHANGES).parquet(log)
    rate = {"rate_before": achievement_rate("num_before", "den_before"), "rate": achievement_rate("num", "den")}
    return entries.withColumns(rate).select("load", *PANEL_KEYS, *[f"{c}_before" for c in (*FIGURES, "rate")], *FIGURES, "rate")
