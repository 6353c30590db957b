"""The physical plans keep the properties the design relies on at scale."""

import os

from scorecard.pipeline import Scorecard
from scorecard.sources.tables import read_tables
from tests.conftest import data_root


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def card(spark):
    return Scorecard(spark, read_tables(spark, os.path.join(data_root(), "sf0.001")))


def test_submission_scan_is_pruned_and_filtered(spark, capsys):
    text = plan_text(card(spark).counted, capsys)
    scan = next(line for line in text.splitlines() if "submissions.parquet" in line)
    assert "PushedFilters: [In(src_code" in scan
    assert "In(ach_date" in scan
    assert "comments" not in scan and "practice_nm" not in scan


def test_flagship_has_no_product_joins_and_uses_a_window(spark, capsys):
    text = plan_text(card(spark).performance, capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Window [" in text
    assert "BroadcastHashJoin" in text


def test_every_report_date_in_one_plan_without_product_joins(spark, capsys):
    c = card(spark)
    past = Scorecard(spark, c.tables, report_dates=c.periods)
    text = plan_text(past.performance_by_date, capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_clean_cells_aggregate_before_the_shuffle(spark, capsys):
    text = plan_text(card(spark).cells, capsys)
    assert "partial_sum" in text
