"""Figures and alerts that follow the submissions agree with reports made at once."""

import tempfile

from pyspark.sql import functions as F

from scorecard import jobs
from scorecard.config import SchemeConfig
from scorecard.pipeline import Scorecard
from scorecard.plans import updates
from scorecard.streaming import overdue
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_streams_and_history import land, source


def test_updates_lead_to_the_report(spark):
    log = jobs.report_updates(spark, source()).cache()
    cell = lambda r: (r.ach_date, r.network_cd, r.ind_code)
    figures, at_load = {}, {}
    for r in sorted(log.collect(), key=lambda r: r.load):
        before = figures.get(cell(r), (None, None, None))
        assert (r.num_before, r.den_before, r.pca_before) == before != (r.num, r.den, r.pca)
        figures[cell(r)] = (r.num, r.den, r.pca)
        at_load.setdefault(cell(r), []).append((r.load, r.num, r.den, r.rate))
    want = {cell(r): (r.num, r.den, r.pca) for r in jobs.group_panel(spark, source()).collect()}
    assert {k: v for k, v in figures.items() if v != (None, None, None)} == {k: v for k, v in want.items() if v != (None, None, None)}
    extracts = spark.read.parquet(f"{source()}/extracts.parquet").collect()
    load = {r.report_date: sorted(e.taken_on for e in extracts).index(r.taken_on) + 1 for r in extracts}
    for r in jobs.restated_figures(spark, source()).collect():
        then = [x for x in at_load.get(cell(r), []) if x[0] <= load[r.ach_date]]
        assert (then[-1][1:] if then else (None, None, None)) == (r.num_first, r.den_first, r.rate_first)


def test_a_load_needs_the_stored_counts_only(spark):
    counts = spark.createDataFrame(
        [
            (20230430, "N1", "I", 1, None, 4.0, 10.0, None),
            (20230430, "N1", "I", 1, 3, 1.0, 2.0, None),
            (20230430, "N1", "I", 3, None, 2.0, 2.0, None),
            (20230430, "N2", "I", 2, 3, 5.0, 6.0, None),
        ],
        "ach_date int, network_cd string, ind_code string, since int, until int, num double, den double, pca double",
    )
    log = f"{tempfile.mkdtemp(prefix='updates-')}/log"
    spark.createDataFrame([], updates.CHANGES).write.partitionBy("load").parquet(log)
    for load in (1, 2, 3, 3):  # a load that is applied again changes nothing
        updates.apply_load(counts, load, log)
    got = spark.read.schema(updates.CHANGES).parquet(log).collect()
    assert sorted((r.load, r.network_cd, r.num_before, r.den_before, r.num, r.den) for r in got) == [
        (1, "N1", None, None, 5.0, 12.0),
        (2, "N2", None, None, 5.0, 6.0),
        (3, "N1", 5.0, 12.0, 6.0, 12.0),
        (3, "N2", 5.0, 6.0, None, None),
    ]


def test_alerts_do_not_depend_on_the_order_of_arrival(spark):
    raw = spark.read.parquet(f"{source('odd')}/submissions.parquet")
    card = Scorecard.from_folder(spark, source("odd"))
    dictionary, scheme = card.tables["measure_dictionary"], card.tables["scheme_rules"]
    want = jobs.overdue_alerts(spark, source("odd"))
    extracts = spark.read.parquet(f"{source('odd')}/extracts.parquet").where(F.col("report_date") <= card.report_date)
    practices = card.member_rows.where("practice_cd is not null").select("practice_cd").distinct()
    due = practices.crossJoin(scheme.select("ind_code").distinct()).crossJoin(
        extracts.select(F.col("report_date").alias("ach_date"), F.col("taken_on").alias("deadline"))
    ).cache()
    base = tempfile.mkdtemp(prefix="overdue-")
    later = F.xxhash64("org_code", "field_name", "value", "submit_time") % 3 == 0
    for rows in (raw.where(~F.coalesce(later, F.lit(False))), raw.where(F.coalesce(later, F.lit(False)))):
        land(spark, f"{base}/landing", rows, 2)
        overdue.run_overdue_alerts(spark, f"{base}/landing", due, dictionary, scheme, f"{base}/store", f"{base}/checkpoint", max_files=1)
    assert_same_rows(rows_of_spark(overdue.standing_alerts(spark, f"{base}/store")), rows_of_spark(want))


def test_an_alert_is_raised_withdrawn_and_closed(spark):
    cell = "practice_cd string, ind_code string, ach_date int, deadline int"
    due = spark.createDataFrame([(p, "I", 20230430, 20230520) for p in ("P1", "P2", "P3")], cell)
    dictionary = spark.createDataFrame([("QX101", "den", "DEN")], "src_code string, measure string, measure_type string")
    scheme = spark.createDataFrame([("QX101", "I")], "src_code string, ind_code string")
    store = tempfile.mkdtemp(prefix="alerts-")
    names = "ach_date int, org_code string, submit_date string, src_code string, field_name string, value string"
    others = ("quality_service", "practice_nm", "default_values_used", "submit_user_id", "submit_time", "last_submission")

    def take(batch, *rows):
        sent = spark.createDataFrame([(20230430, p, day, "QX101", "den", "5") for p, day in rows], names)
        sent = sent.withColumns({c: F.lit(None).cast("string") for c in others})
        overdue.update_alerts(sent, batch, due, dictionary, scheme, SchemeConfig(), store)
        return sorted((r.practice_cd, r.status, r.days_late) for r in overdue.standing_alerts(spark, store).collect())

    assert take(0, ("P1", "20/05/2023")) == []
    for _ in range(2):  # a batch that runs again changes nothing
        assert take(1, ("elsewhere", "21/05/2023")) == [("P2", "open", None), ("P3", "open", None)]
    assert take(2, ("P2", "19/05/2023"), ("P3", "01/06/2023")) == [("P3", "closed", 12)]
    assert take(3, ("P3", None)) == [("P3", "closed", 12)]
