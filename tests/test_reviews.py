"""Reviews and storage on small rows made up for the test, with the answers written out."""

from scorecard import jobs
from scorecard.config import SchemeConfig
from scorecard.operators import analysis, reviews
from scorecard.sources import files
from scorecard.streaming import cell_totals
from tests.test_streams_and_history import source

CELL = "ach_date int, org_code string, src_code string, num double, den double, pca double"


def test_suspicious_counts(spark):
    dens = [100.0, 100.0, 110.0, 400.0, None]
    rows = [(20230101 + i, "P1", "A", 1.0, d, None) for i, d in enumerate(dens)]
    rows += [(20230101, "P2", "A", 5.0, 4.0, None), (20230102, "P2", "A", 4.0, 400.0, None), (20230101, None, "A", 9.0, 1.0, None)]
    got = reviews.suspicious_counts(spark.createDataFrame(rows, CELL)).collect()
    assert sorted((r.org_code, r.ach_date, r.usual_den, r.problem) for r in got) == [
        ("P1", 20230104, 105.0, "den jump"),
        ("P2", 20230101, 202.0, "num above den"),
    ]


def test_first_extract_takes_the_last_submission_of_its_time(spark):
    scoped = spark.createDataFrame(
        [
            (20230430, "P1", "QX101", "den", 10.0, "05/05/2023", "10:00:00", "N", "u"),
            (20230430, "P1", "QX101", "den", 11.0, "06/05/2023", "10:00:00", "N", "u"),
            (20230430, "P1", "QX101", "den", 12.0, "06/06/2023", "10:00:00", "Y", "u"),
            (20230430, "P2", "QX101", "den", 20.0, "05/05/2023", "10:00:00", "N", "u"),
            (20230430, "P2", "QX101", "den", 21.0, "06/05/2023", "10:00:00", "Y", "u"),
            (20230430, "P3", "QX101", "den", 30.0, "31/02/2023", "10:00:00", "Y", "u"),
        ],
        "ach_date int, org_code string, src_code string, field_name string, value double, submit_date string, "
        "submit_time string, last_submission string, submit_user_id string",
    )
    dictionary = spark.createDataFrame([("QX101", "den", "DEN")], "src_code string, measure string, measure_type string")
    extracts = spark.createDataFrame([(20230430, 20230520)], "report_date int, taken_on int")
    got = reviews.first_accepted(scoped, dictionary, extracts, SchemeConfig()).collect()
    assert sorted((r.org_code, r.den) for r in got) == [("P1", 11.0), ("P2", 21.0)]


def test_effects_add_up_to_the_change(spark):
    rows = jobs.payout_change_drivers(spark, source()).where("change is not null").collect()
    assert rows
    for r in rows:
        assert abs(r.change - r.score_effect - r.list_effect - r.prevalence_effect) < 1e-5


def test_settlement_never_pays_more_than_is_available(spark):
    rows = jobs.year_end_settlement(spark, source()).collect()
    assert rows and all(0 <= r.earned <= r.available + 1e-9 for r in rows)


def test_backtest_keeps_networks_that_closed_since(spark):
    rows = [(20230228, 20230228, "N1", 0, 0.5, 0.7), (20230331, 20230331, "N1", 0, 0.6, 0.6), (20230430, 20230331, "N2", -1, 0.9, None)]
    projected = spark.createDataFrame(
        [(*r[:3], "I", *r[3:], "W_GROWTH", r[5]) for r in rows],
        "as_of int, ach_date int, network_cd string, ind_code string, offset int, rate double, proj double, rule string, proj_uncapped double",
    )
    got = {r.as_of: (r.proj, r.actual) for r in analysis.projection_backtest(projected).collect()}
    assert got == {20230228: (0.7, 0.6), 20230331: (0.6, 0.6)}


def test_a_replayed_batch_replaces_its_own_totals(spark, tmp_path):
    table = str(tmp_path / "cells")
    store = lambda rows, batch: cell_totals.store_totals(spark.createDataFrame(rows, CELL), table, batch)
    store([(1, "P1", "A", 1.0, 2.0, None), (1, None, "A", 3.0, 4.0, None)], 0)
    for _ in range(2):
        store([(1, "P1", "A", None, 5.0, 1.0)], 1)
    want = [(1, "P1", "A", None, 5.0, 1.0), (1, None, "A", 3.0, 4.0, None)]
    cells = cell_totals.stored_cells(spark, table)
    assert sorted(map(tuple, cells.collect()), key=str) == sorted(want, key=str)
    compact = cell_totals.compact_cells(spark, table, str(tmp_path / "snapshot"))
    assert sorted(map(tuple, compact.collect()), key=str) == sorted(want, key=str)


def test_files_with_other_column_orders_are_read_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('org_code,src_code,value\nP1,A,"1\n2"\n')
    (tmp_path / "b.csv").write_text('value,more,src_code,org_code\n"",x,B,P2\n,y,C,P3\n')
    got = files.read_csv_by_name(spark, str(tmp_path), ["org_code", "src_code", "value"])
    assert sorted(map(tuple, got.collect())) == [("P1", "A", "1\n2"), ("P2", "B", ""), ("P3", "C", None)]


def test_a_report_without_submissions_is_empty(spark):
    none = SchemeConfig(ingest_periods=(19990131,))
    assert jobs.performance_facts(spark, source(), none).count() == 0
