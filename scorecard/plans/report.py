"""The monthly report: three facts and five dimensions, stored and exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.pipeline import Scorecard
from scorecard.sources import files

# Output table -> what it holds.
REPORT_TABLES = {
    "fact_practice_counts": "dense practice counts per period and indicator, with submit status",
    "fact_performance": "rates, projections, scores, adjustments and payouts per network cell",
    "fact_data_quality": "zero and NULL flags per practice, indicator and recent period",
    "dim_dates": "calendar of the report's periods, newest first",
    "dim_organisation": "network-level hierarchy rows",
    "dim_practice_mapping": "practice-level hierarchy rows",
    "dim_scheme": "scheme indicators with thresholds, points and budget",
    "dim_system_suppliers": "clinical system supplier per practice",
}

# Tables written in a defined order: the column they are written newest first by.
NEWEST_FIRST = {"dim_dates": "ach_date"}


def _order(name: str):
    return [F.desc(NEWEST_FIRST[name])] if name in NEWEST_FIRST else None


def report_tables(card: Scorecard) -> dict[str, DataFrame]:
    """The eight output tables of one report run, as lazy DataFrames."""
    return {
        "fact_practice_counts": card.unit_facts,
        "fact_performance": card.performance,
        "fact_data_quality": card.quality_facts,
        "dim_dates": card.date_dimension,
        "dim_organisation": card.organisation_dimension,
        "dim_practice_mapping": card.practice_mapping_dimension,
        "dim_scheme": card.scheme_dimension,
        "dim_system_suppliers": card.system_suppliers_dimension,
    }


def build_report(card: Scorecard, out_dir: str) -> dict[str, str]:
    """Writes every output table as Parquet under ``out_dir`` (replacing earlier copies) and
    returns table -> path."""
    paths = {}
    for name, df in report_tables(card).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        if name in NEWEST_FIRST:
            df = df.orderBy(*_order(name)).coalesce(1)
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def export_report(spark: SparkSession, paths: dict[str, str], csv_dir: str) -> dict[str, str]:
    """Writes each stored table as headered CSV under ``csv_dir``, replacing the previous
    export; booleans become ``TRUE``/``FALSE`` and NULL an empty field."""
    out = {}
    for name, path in paths.items():
        target = f"{csv_dir.rstrip('/')}/{name}"
        files.write_csv(spark.read.parquet(path), target, _order(name))
        out[name] = target
    return out


def manifest(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per written table: its name, row count (read back from storage) and path."""
    frames = []
    for name, path in paths.items():
        reader = spark.read
        if fmt == "csv":
            reader = reader.options(header=True, multiLine=True, escape='"')
        df = reader.format(fmt).load(path)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows", F.lit(path).alias("path")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
