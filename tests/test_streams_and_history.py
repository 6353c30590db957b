"""Streams give the batch result whatever the batch boundaries and restarts; the history
refresh is rerunnable; the report export replaces its files."""

import os
import tempfile

from pyspark.sql import functions as F

from scorecard import jobs
from scorecard.config import SchemeConfig
from scorecard.operators.submissions import scope_submissions
from scorecard.plans import report
from scorecard.pipeline import Scorecard
from scorecard.runtime import open_partitions
from scorecard.sources import files
from scorecard.streaming import cell_totals, intake
from tests.conftest import assert_same_rows, data_root, rows_of_spark


def source(name="sf0.001"):
    return os.path.join(data_root(), name)


def land(spark, folder, df, parts):
    """Writes ``df`` as ``parts`` new files in ``folder`` (one write, several files)."""
    staging = tempfile.mkdtemp(prefix="landing-")
    df.repartition(parts).write.mode("overwrite").parquet(f"{staging}/batch")
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(sorted(n for n in os.listdir(f"{staging}/batch") if n.endswith(".parquet"))):
        os.replace(f"{staging}/batch/{name}", f"{folder}/{os.path.basename(staging)}-{i}.parquet")


def test_intake_restarts_without_loss_or_doubles(spark):
    raw = spark.read.parquet(f"{source()}/submissions.parquet")
    early, late = raw.where("ach_date <= 20230331"), raw.where("ach_date > 20230331")
    base = tempfile.mkdtemp(prefix="intake-")
    landing, history, checkpoint = f"{base}/landing", f"{base}/history", f"{base}/checkpoint"
    land(spark, landing, late, 3)
    intake.run_intake(spark, landing, history, checkpoint, max_files=1)
    # Older periods land after the newer ones, and the job is restarted from its checkpoint.
    land(spark, landing, early, 2)
    intake.run_intake(spark, landing, history, checkpoint, max_files=2)
    intake.run_intake(spark, landing, history, checkpoint)
    expected = scope_submissions(raw, SchemeConfig())
    assert_same_rows(rows_of_spark(intake.intake_history(spark, history)), rows_of_spark(expected))


def test_cell_totals_match_batch_cells_with_late_rows(spark):
    raw = spark.read.parquet(f"{source('odd')}/submissions.parquet")
    dictionary = spark.read.parquet(f"{source('odd')}/measure_dictionary.parquet")
    first = raw.where(F.xxhash64("org_code", "field_name", "value", "submit_time") % 3 != 0)
    later = raw.where(F.xxhash64("org_code", "field_name", "value", "submit_time") % 3 == 0)
    base = tempfile.mkdtemp(prefix="cells-")
    landing, table, checkpoint = f"{base}/landing", f"{base}/cells", f"{base}/checkpoint"
    land(spark, landing, first, 2)
    cell_totals.run_cell_totals(spark, landing, dictionary, table, checkpoint, max_files=1)
    land(spark, landing, later, 2)
    cell_totals.run_cell_totals(spark, landing, dictionary, table, checkpoint)
    batch = Scorecard.from_folder(spark, source("odd")).cells
    assert_same_rows(rows_of_spark(cell_totals.stored_cells(spark, table)), rows_of_spark(batch))


def test_refresh_replaces_after_cutoff_and_is_rerunnable(spark):
    history = jobs.read_history_of(spark, source())
    incoming = history.where(F.col("last_submission") == "Y").where("ach_date <> 20230930")
    once = files.refresh_after(history, incoming, 20230331)
    twice = files.refresh_after(once, incoming, 20230331)
    assert_same_rows(rows_of_spark(once), rows_of_spark(twice))
    # A period the new extract lacks is gone after the refresh.
    assert once.where("ach_date = 20230930").count() == 0
    assert once.where("ach_date <= 20230331").count() == history.where("ach_date <= 20230331").count()


def test_stored_refresh_equals_the_refresh(spark):
    rows = jobs.read_history_of(spark, source())
    base = tempfile.mkdtemp(prefix="refresh-")
    files.append_submissions(rows, f"{base}/history")
    incoming = rows.where("last_submission = 'Y' and ach_date <> 20230930")
    files.store_refreshed(spark, f"{base}/history", incoming, 20230331, f"{base}/once")
    files.store_refreshed(spark, f"{base}/once", incoming, 20230331, f"{base}/twice")
    want = rows_of_spark(files.refresh_after(rows, incoming, 20230331))
    for name in ("once", "twice"):
        assert_same_rows(rows_of_spark(files.read_history(spark, f"{base}/{name}")), want)


def test_append_creates_then_grows_history(spark):
    path = f"{tempfile.mkdtemp(prefix='history-')}/submissions"
    rows = jobs.read_history_of(spark, source())
    files.append_submissions(rows, path)
    files.append_submissions(rows.where("ach_date = 20231031"), path)
    stored = files.read_history(spark, path)
    assert stored.count() == rows.count() + rows.where("ach_date = 20231031").count()
    assert stored.columns == list(files.HISTORY_COLUMNS)


def test_loads_and_snapshots_are_written_without_a_shuffle(spark):
    base, sc = tempfile.mkdtemp(prefix="history-"), spark.sparkContext
    rows = jobs.read_history_of(spark, source())
    sc.setJobGroup(base, "history writes")
    try:
        files.append_submissions(rows, f"{base}/history")
        files.write_snapshot(rows, f"{base}/snapshot")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(base)]
    assert stages and set(stages) == {1}
    for name in ("history", "snapshot"):
        assert_same_rows(rows_of_spark(files.read_history(spark, f"{base}/{name}")), rows_of_spark(rows))


def test_more_partitions_than_open_files(spark):
    path, name = f"{tempfile.mkdtemp(prefix='open-')}/rows", "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(0, 1000, 1, 2).withColumn("part", F.col("id") % 7)
    with open_partitions(spark, 3):
        rows.write.partitionBy("part").parquet(path)
    assert spark.conf.get(name) == before
    assert_same_rows(rows_of_spark(spark.read.parquet(path).select("id", F.col("part").cast("long"))), rows_of_spark(rows))


def test_report_export_replaces_previous_files(spark):
    card = Scorecard.from_folder(spark, source(), materialize=True)
    out = tempfile.mkdtemp(prefix="report-")
    paths = report.build_report(card, f"{out}/tables")
    assert set(paths) == set(report.REPORT_TABLES)
    report.export_report(spark, paths, f"{out}/csv")
    report.export_report(spark, paths, f"{out}/csv")
    fact = spark.read.option("header", True).csv(f"{out}/csv/fact_performance")
    assert fact.count() == spark.read.parquet(paths["fact_performance"]).count()
    dates = spark.read.option("header", True).csv(f"{out}/csv/dim_dates").collect()
    assert [r["ach_date"] for r in dates] == sorted((r["ach_date"] for r in dates), reverse=True)
    text = open(next(os.path.join(f"{out}/csv/fact_practice_counts", n) for n in sorted(os.listdir(f"{out}/csv/fact_practice_counts")) if n.endswith(".csv")), newline="").read()
    assert "\r\n" in text and ("TRUE" in text or "FALSE" in text)


def test_backfill_latest_date_equals_current_report(spark):
    from scorecard.plans.backfill import backfill
    from scorecard.sources.tables import read_tables

    tables = read_tables(spark, source())
    current = Scorecard(spark, tables)
    latest, previous = current.periods[0], current.periods[1]
    out = backfill(spark, tables, f"{tempfile.mkdtemp(prefix='backfill-')}/facts", dates=[previous, latest])
    cols = [c for c in out.columns if c != "as_of"]
    now = out.where(F.col("as_of") == latest).select(*cols)
    assert_same_rows(rows_of_spark(now), rows_of_spark(current.performance.select(*cols)))
    # A past report date sees only its own periods and projects from its own latest period.
    past = out.where(F.col("as_of") == previous)
    assert past.agg(F.max("ach_date")).first()[0] == previous
    assert past.where(F.col("proj").isNotNull() & (F.col("ach_date") != previous)).count() == 0


def test_projection_backtest_agrees_with_backfill_and_actual_rates(spark):
    from scorecard.operators import analysis
    from scorecard.sources.tables import read_tables

    tables = read_tables(spark, source())
    current = Scorecard(spark, tables)
    past = [p for p in current.periods if p <= 20230331][:3]
    history = Scorecard(spark, tables, report_dates=past)
    test = analysis.projection_backtest(history.projected).collect()
    assert test, "dates before the closed year end must have rows"
    proj = {
        (r["as_of"], r["network_cd"], r["ind_code"]): r["proj"]
        for r in history.performance_by_date.where(F.col("ach_date") == F.col("as_of")).collect()
    }
    actual = {
        (r["network_cd"], r["ind_code"]): r["rate"]
        for r in Scorecard(spark, tables, report_dates=[20230331])
        .performance_by_date.where(F.col("ach_date") == 20230331)
        .collect()
    }
    for r in test:
        assert r["year_end"] == 20230331 and r["fiscal_year"] == "22/23"
        assert r["proj"] == proj[(r["as_of"], r["network_cd"], r["ind_code"])]
        assert r["actual"] == actual[(r["network_cd"], r["ind_code"])]
        if r["proj"] is not None and r["actual"] is not None:
            assert abs(r["error"] - (r["proj"] - r["actual"])) < 1e-12


def test_compaction_keeps_rows_and_reduces_files(spark):
    raw = spark.read.parquet(f"{source()}/submissions.parquet")
    base = tempfile.mkdtemp(prefix="compact-")
    landing, history, checkpoint = f"{base}/landing", f"{base}/history", f"{base}/checkpoint"
    land(spark, landing, raw, 6)
    intake.run_intake(spark, landing, history, checkpoint, max_files=1)

    def parquet_files(path):
        return sum(1 for _, _, names in os.walk(path) for n in names if n.endswith(".parquet"))

    compacted = files.compact_history(spark, history, f"{base}/snapshot")
    assert_same_rows(rows_of_spark(compacted), rows_of_spark(intake.intake_history(spark, history)))
    assert parquet_files(f"{base}/snapshot") < parquet_files(history)


def test_batches_and_streams_share_one_history(spark):
    base = tempfile.mkdtemp(prefix="shared-")
    landing, history = f"{base}/landing", f"{base}/history"
    raw = spark.read.parquet(f"{source()}/submissions.parquet")
    rows = jobs.read_history_of(spark, source())
    n = rows.count()
    files.append_submissions(rows, history)
    raw.write.parquet(landing)
    intake.run_intake(spark, landing, history, f"{base}/checkpoint")
    assert files.read_history(spark, history).count() == 2 * n
    files.append_submissions(rows.where("ach_date = 20231031"), history)
    intake.run_intake(spark, landing, history, f"{base}/checkpoint")
    assert files.read_history(spark, history).count() == 2 * n + rows.where("ach_date = 20231031").count()
