"""From the raw extract to clean practice cells.

The extract is the only table that grows with the number of submissions. Every step here is a
filter, a broadcast lookup or a map-side-combined aggregate, so a practice that submits a large
share of all rows never lands whole in one task: partial sums are formed in every map task
before the shuffle, and the shuffle carries one row per (period, practice, code) per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorecard.config import SchemeConfig
from scorecard.functions import flag_or_number
from scorecard.runtime import bounded_broadcast

# The twelve extract columns kept in the history, in extract order.
SUBMISSION_COLUMNS = (
    "quality_service",
    "practice_nm",
    "org_code",
    "ach_date",
    "src_code",
    "field_name",
    "value",
    "default_values_used",
    "submit_user_id",
    "submit_date",
    "submit_time",
    "last_submission",
)

CELL_KEYS = ("ach_date", "org_code", "src_code")


def scope_submissions(raw: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Typed, scoped history: allow-listed codes and periods (exact text), columns by name,
    the value parsed by :func:`flag_or_number` unless it is a number already, as in a stored
    history. Repeated rows stay repeated.

    Both filters are ``IN`` lists on plain columns, so they reach the Parquet scan as pushed
    filters (and prune partitions when the history is partitioned by period).
    """
    value = F.col("value")
    if not isinstance(raw.schema["value"].dataType, NumericType):
        value = flag_or_number(value)
    cols = [value.cast("double").alias("value") if c == "value" else F.col(c) for c in SUBMISSION_COLUMNS]
    return raw.where(
        F.col("src_code").isin(*cfg.ingest_codes) & F.col("ach_date").isin(*cfg.ingest_periods)
    ).select(*cols)


def is_accepted(cfg: SchemeConfig):
    """Flagged as the last submission, or sent by a trusted loader. NULL flags fail."""
    return F.col("last_submission").eqNullSafe("Y") | F.coalesce(
        F.col("submit_user_id").isin(*cfg.trusted_users), F.lit(False)
    )


def measure_lookup(dictionary: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """(src_code, field label) -> measure type, for the given types. Repeated dictionary rows
    collapse: the dictionary is a set of facts about labels, not a multiplier."""
    return (
        dictionary.where(F.col("measure_type").isin(*types))
        .select("src_code", F.col("measure").alias("field_name"), "measure_type")
        .distinct()
    )


def classify_measures(df: DataFrame, dictionary: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Rows whose (src_code, field_name) is a counted label, with its measure type."""
    types = tuple(t for t, _ in cfg.measure_columns)
    lookup = bounded_broadcast(measure_lookup(dictionary, types), dictionary)
    return df.join(lookup, ["src_code", "field_name"], "inner")


def label_measures(df: DataFrame, dictionary: DataFrame, types: tuple[str, ...] = ("NUM", "DEN", "PCA")) -> DataFrame:
    """Adds ``is_measure``: whether the dictionary lists the row's code and label as a count."""
    listed = measure_lookup(dictionary, types).select("src_code", "field_name", F.lit(True).alias("_listed")).distinct()
    joined = df.join(bounded_broadcast(listed, dictionary), ["src_code", "field_name"], "left")
    return joined.select(*df.columns, F.coalesce("_listed", F.lit(False)).alias("is_measure"))


def exclude_labels(df: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Drops known-bad labels by exact, null-safe comparison."""
    if not labels:
        return df
    return df.where(~F.coalesce(F.col("field_name").isin(*labels), F.lit(False)))


def recode(df: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Rewrites retired codes to their successors for periods up to the cutoff."""
    code = F.col("src_code")
    expr = None
    for old, new in cfg.recodes:
        cond = (code == old) & (F.col("ach_date") <= cfg.recode_until)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    if expr is None:
        return df
    return df.withColumn("src_code", expr.otherwise(code))


def pivot_measures(df: DataFrame, cfg: SchemeConfig, keys=CELL_KEYS) -> DataFrame:
    """Long to wide in one conditional aggregate: per cell, the sum of each measure type.
    A type with no row, or only NULL values, gives NULL (not 0)."""
    aggs = [
        F.sum(F.when(F.col("measure_type") == t, F.col("value"))).alias(name)
        for t, name in cfg.measure_columns
    ]
    return df.groupBy(*keys).agg(*aggs)


def counted_rows(scoped: DataFrame, dictionary: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Accepted, classified rows with the bad label dropped and retired codes recoded,
    restricted to the scored codes: the rows that feed every count of the report."""
    df = scoped.where(is_accepted(cfg)).select("ach_date", "org_code", "src_code", "field_name", "value")
    df = classify_measures(df, dictionary, cfg)
    df = exclude_labels(df, cfg.excluded_labels)
    df = recode(df, cfg)
    return df.where(F.col("src_code").isin(*cfg.scored_codes))


def clean_measures(scoped: DataFrame, dictionary: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """One row per (ach_date, org_code, src_code) with num, den and pca."""
    return pivot_measures(counted_rows(scoped, dictionary, cfg), cfg)


def filter_period(rows: DataFrame, period: int | None = None) -> DataFrame:
    """The rows of one period, or all rows when no period is given."""
    return rows if period is None else rows.where(F.col("ach_date") == period)


def report_date(scoped: DataFrame) -> DataFrame:
    """One row: the latest period of the scoped history, whatever its flags or values."""
    return scoped.agg(F.max("ach_date").cast("int").alias("report_date"))


def report_date_value(scoped: DataFrame) -> int | None:
    """The report date as a Python integer (a single aggregate value)."""
    return report_date(scoped).first()["report_date"]
