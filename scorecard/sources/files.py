"""CSV extracts in, history store and published tables out."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecard.config import SchemeConfig
from scorecard.functions import null_token
from scorecard.operators.submissions import scope_submissions
from scorecard.runtime import open_partitions

# Typed history schema: the twelve extract columns with the value parsed.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("quality_service", T.StringType()),
        T.StructField("practice_nm", T.StringType()),
        T.StructField("org_code", T.StringType()),
        T.StructField("ach_date", T.IntegerType()),
        T.StructField("src_code", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("default_values_used", T.StringType()),
        T.StructField("submit_user_id", T.StringType()),
        T.StructField("submit_date", T.StringType()),
        T.StructField("submit_time", T.StringType()),
        T.StructField("last_submission", T.StringType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)

# Rows that a file of the history holds in memory before it writes them; a task has one open per period.
OPEN_FILE_BYTES = 32 * 1024 * 1024

# Raw extract as text: the twelve history columns plus free-text comments.
EXTRACT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in HISTORY_SCHEMA.fields]
    + [T.StructField("comments", T.StringType())]
)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             null_tokens: Sequence[str] = ("", "NULL", "n/a")) -> DataFrame:
    """Headered CSV with doubled-quote escaping. Without a schema every column is read as text
    and null tokens become NULL; with one, values are typed by it. An empty field is always NULL; a
    quoted empty one is empty text, unless that is a null token. Repeated headers get numbers."""
    reader = spark.read.options(header=True, escape='"', multiLine=True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    # Spark reads fields equal to ``nullValue`` as NULL, quoted ones too, so it must be no real text.
    df = reader.options(nullValue="\0", emptyValue="").csv(path)
    if not null_tokens:
        return df
    return df.select(*[null_token(df[c], null_tokens).alias(c) for c in df.columns])


def select_positions(df: DataFrame, positions: dict[int, str]) -> DataFrame:
    """Picks columns by position (0-based) and renames them, to conform feeds whose headers
    differ or repeat. Positions are read from the DataFrame's column order."""
    numbered = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return numbered.select(*[F.col(f"_{i}").alias(name) for i, name in sorted(positions.items())])


def read_extract_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw submission extracts read as text and matched **by column name**: extra columns are
    ignored and missing ones come back NULL, whatever the column order in each file."""
    df = read_csv_by_name(spark, path, EXTRACT_SCHEMA.fieldNames())
    return df.withColumn("ach_date", F.trim("ach_date").try_cast("int"))


def read_csv_by_name(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The named columns, as text, of headered CSV files that may each have another column order.

    Spark takes the header of one file for all that it reads together, so files are read in
    groups of equal headers; finding these takes one small read for each file. An empty field
    is NULL and a quoted empty one is empty text. Without files the result is empty.
    """
    # Spark reads fields equal to ``nullValue`` as NULL, quoted ones too, so it must be no real text.
    reader = spark.read.options(header=True, escape='"', multiLine=True, nullValue="\0", emptyValue="")
    files = spark.read.format("binaryFile").load(path).select("path").collect()  # lists, reads no content
    alike: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(f.path for f in files):
        alike.setdefault(tuple(reader.csv(file).columns), []).append(file)
    out = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    for header, group in alike.items():
        df = reader.csv(group)
        out = out.unionByName(df.select(*[df[c] if c in header else F.lit(None).cast("string").alias(c) for c in columns]))
    return out


def by_partition(df: DataFrame, *cols: str) -> DataFrame:
    """Rows grouped for a write partitioned by ``cols``: the rebalance hint lets adaptive
    execution size the write tasks (splitting a heavy partition value, merging light ones),
    so each output partition gets a few right-sized files instead of one per scan task."""
    return df.hint("rebalance", *cols)


def write_periods(df: DataFrame, path: str, load: str, mode: str) -> None:
    """Writes typed rows as one load, partitioned by period.

    Every task keeps one file open for each period it meets, so rows are neither shuffled nor
    sorted, however large the load; :func:`compact_history` joins the files of many small loads.
    """
    with open_partitions(df.sparkSession):
        (
            df.select(*HISTORY_COLUMNS)
            .withColumn("load", F.lit(load))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", OPEN_FILE_BYTES)
            .partitionBy("ach_date", "load")
            .parquet(path)
        )


def store_load(df: DataFrame, history: str, load: str) -> None:
    """Stores typed rows in the history as one load, partitioned by period; creates it when
    absent. Storing a load again replaces its own rows and no others."""
    write_periods(df, history, load, "overwrite")


def append_submissions(df: DataFrame, history: str) -> None:
    """Appends typed rows to the history as a load of their own; every appended row is kept."""
    store_load(df, history, f"batch-{uuid.uuid4().hex}")


def load_extracts(spark: SparkSession, path: str | Sequence[str], history: str, cfg: SchemeConfig | None = None) -> None:
    """Appends the scoped, typed rows of CSV extracts to the history."""
    append_submissions(scope_submissions(read_extract_csv(spark, path), cfg or SchemeConfig()), history)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The stored history with its declared schema, columns in extract order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history).select(*HISTORY_COLUMNS)


def refresh_after(history: DataFrame, incoming: DataFrame, cutoff: int) -> DataFrame:
    """History up to ``cutoff`` plus the incoming extract after it. Every stored row after the
    cutoff is replaced, including periods the new extract lacks; applying the same refresh
    to its own result changes nothing."""
    kept = history.where(F.col("ach_date") <= cutoff).select(*HISTORY_COLUMNS)
    new = incoming.where(F.col("ach_date") > cutoff).select(*HISTORY_COLUMNS)
    return kept.unionByName(new)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Writes a complete new history snapshot (never in place over the one being read)."""
    write_periods(df, path, "snapshot", "errorifexists")


def store_refreshed(spark: SparkSession, history: str, incoming: DataFrame, cutoff: int, snapshot: str) -> None:
    """Writes the history as :func:`refresh_after` has it as a new snapshot.

    Periods that stay are copied one by one; only the incoming rows are dealt out by period.
    """
    kept = read_history(spark, history).where(F.col("ach_date") <= cutoff)
    store_load(incoming.where(F.col("ach_date") > cutoff), snapshot, "snapshot")
    for period in sorted(r[0] for r in kept.select("ach_date").distinct().collect()):
        rows = kept.where(F.col("ach_date") == period).drop("ach_date")
        rows.write.mode("errorifexists").parquet(f"{snapshot}/ach_date={period}/load=snapshot")


def compact_history(spark: SparkSession, history: str, snapshot: str) -> DataFrame:
    """Rewrites a history (for example one appended to by many stream micro-batches, each
    leaving small files per period) as a new snapshot with right-sized files per period, and
    returns the snapshot. The old history is left in place for readers still using it."""
    write_snapshot(by_partition(read_history(spark, history), "ach_date"), snapshot)
    return read_history(spark, snapshot)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replaces the stored table at ``path`` and returns it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence | None = None) -> None:
    """Replaces a headered CSV export: NULL is empty, quotes are doubled, lines end in CRLF.
    With ``order_by`` the rows are range-partitioned and written in that order."""
    out = df
    for c, t in ((f.name, f.dataType) for f in df.schema.fields):
        if isinstance(t, T.BooleanType):
            out = out.withColumn(c, F.upper(F.col(c).cast("string")))
    if order_by:
        out = out.orderBy(*order_by)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
