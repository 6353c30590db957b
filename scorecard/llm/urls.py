"""URL filtering against host and path rules by hashed expressions.

Every URL is expanded into the (host suffix, path prefix) expressions that a rule could be
written as. A short hash prefix of each expression is joined with the rules; the full digest
confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecard.runtime import bounded_broadcast

#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (which has a ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's path. Of the rules that fit, the longest (host and
    path together) decides, then the one with the longer host; of repeated rules, ``block``
    beats ``allow``. Where none fits, ``rule`` is null and ``verdict`` is ``default``.

    URLs that are null, empty or lack ``://`` have an empty host and path, which no rule with a
    host fits. Repeated pages are judged each for itself; an empty table gives an empty result.
    Other columns of ``pages`` are kept, except those named like the four results.
    Rules with a null host or path are ignored.
    """
    result = ("host", "path", "rule", "verdict")
    rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", F.size(F.split("host", r"\.")))
        .withColumn("chars", F.length("path"))
    )
    # One entry for each (number of host labels, length of path) that rules use: a bounded set.
    shapes = rules.select("labels", "chars").distinct().collect()
    listed = rules.select(
        F.substring(_digest(F.col("host"), F.col("path")), 1, PREFIX_DIGITS).alias("_prefix"),
        _digest(F.col("host"), F.col("path")).alias("_full"),
        F.struct(
            (F.length("host") + F.col("chars")).alias("length"),
            F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("_fit"),
    )
    kept = [c for c in pages.columns if c not in result]
    judged = (
        pages.select(
            F.struct(*kept).alias("_page"),
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
        )
        # Pages may repeat, so each row gets a number of its own; it is set at the scan, where
        # a task that runs again meets the same rows.
        .withColumn("_row", F.monotonically_increasing_id())
    )
    expressions = [
        _digest(F.substring_index("host", ".", -r.labels), F.substring("path", 1, r.chars)) for r in shapes
    ]
    digests = F.array_distinct(F.array(*expressions).cast("array<string>"))
    return (
        judged.withColumn("_digest", F.explode_outer(digests))
        .withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))
        .join(bounded_broadcast(listed), "_prefix", "left")
        .withColumn("_fit", F.when(F.col("_digest") == F.col("_full"), F.col("_fit")))
        .groupBy("_row")
        .agg(*[F.first(c).alias(c) for c in ("_page", "host", "path")], F.max("_fit").alias("_fit"))
        .select(
            "_page.*",
            "host",
            "path",
            F.col("_fit.rule").alias("rule"),
            F.coalesce("_fit.verdict", F.lit(default)).alias("verdict"),
        )
    )
