"""Scoring, projection and parsing rules on small hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig, month_ends, previous_fiscal_year
from scorecard.functions import (
    achievement_rate,
    cap,
    fiscal_month,
    fiscal_year,
    flag_or_number,
    month_label,
    months_to_year_end,
    parse_formatted,
    score_band,
    threshold_score,
)
from scorecard.operators import achievement, audits, payment

CFG = SchemeConfig()


def one_col(spark, values, expr, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_flag_or_number(spark):
    values = ["Y", "N", "y", " 12", "7.0", "1,204", "n/k", "-", "", None, "3"]
    got = one_col(spark, values, flag_or_number, "v string")
    assert got == [1.0, 0.0, None, 12.0, 7.0, None, None, None, None, None, 3.0]


def test_parse_formatted(spark):
    got = one_col(spark, [" 1,234 ", " - ", "", None, "12"], parse_formatted, "v string")
    assert got == [1234, None, None, None, 12]


def test_calendar_labels(spark):
    periods = [20230331, 20230430, 20240229, 20231031, 20240131]
    df = spark.createDataFrame([(p,) for p in periods], "p int")
    rows = df.select(
        fiscal_year("p"), fiscal_month("p"), months_to_year_end("p"), month_label("p")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("22/23", 12, 0, "MAR"),
        ("23/24", 1, 11, "APR"),
        ("23/24", 11, 1, "FEB"),
        ("23/24", 7, 5, "OCT"),
        ("23/24", 10, 2, "JAN"),
    ]


def test_month_ends_follow_the_calendar():
    ends = month_ends(20230101, 20240331)
    assert 20240229 in ends and 20230228 in ends and len(ends) == 15
    assert previous_fiscal_year(20231031) == (20220401, 20230331)


def test_cap_keeps_null_and_rate_rules(spark):
    df = spark.createDataFrame(
        [(None, None), (5.0, 0.0), (None, 10.0), (12.0, 10.0), (3.0, 4.0)], "num double, den double"
    )
    rates = [r[0] for r in df.select(achievement_rate("num", "den")).collect()]
    assert rates == [None, 0.0, None, 1.0, 0.75]
    capped = one_col(spark, [None, 1.5, 0.5, -2.0], cap, "x double")
    assert capped == [None, 1.0, 0.5, -2.0]


def test_threshold_score_and_bands(spark):
    df = spark.createDataFrame(
        [(None,), (0.5,), (0.6,), (0.7,), (0.8,), (0.95,)], "x double"
    )
    scores = [r[0] for r in df.select(threshold_score("x", F.lit(0.6), F.lit(0.8))).collect()]
    assert scores[0] is None
    assert scores[1:] == pytest.approx([0.0, 0.0, 0.5, 1.0, 1.0])
    equal = [r[0] for r in df.select(threshold_score("x", F.lit(0.7), F.lit(0.7))).collect()]
    assert equal == [None, 0.0, 0.0, 1.0, 1.0, 1.0]
    bands = one_col(spark, [None, 0.0, 0.05, 0.1, 0.1999, 0.8999999, 0.9, 1.0], score_band, "s double")
    assert bands == [-1, 0, 1, 2, 2, 9, 10, 10]


# Worked example: October (five months left), national lags 0.5, 0.45, 0.4, 0.35.
IMPUTATION_CASES = [
    ("complete", "W_GROWTH", None, (0.6, 0.55, 0.52, 0.5), (0.6, 0.55, 0.52, 0.5), 0.791667, 0.791667),
    ("latest missing", "W_GROWTH", None, (None, 0.6, 0.5, 0.4), (0.5, 0.6, 0.5, 0.4), 0.5, 0.5),
    ("two missing", "W_GROWTH", None, (0.6, None, None, 0.4), (0.6, 0.5, 0.5, 0.4), 0.933333, 0.933333),
    ("all missing", "W_GROWTH", None, (None, None, None, None), (0.5, 0.45, 0.4, 0.35), 0.75, 0.75),
    ("overshoot", "W_GROWTH", None, (0.9, 0.8, 0.7, 0.6), (0.9, 0.8, 0.7, 0.6), 1.4, 1.0),
    ("decline", "W_GROWTH", None, (0.1, 0.3, 0.5, 0.7), (0.1, 0.3, 0.5, 0.7), -0.9, -0.9),
    ("growth", "C_GROWTH", "1.9", (0.5, 0.1, 0.0, 0.0), (0.5, 0.1, 0.0, 0.0), 0.95, 0.95),
    ("no rule", None, None, (0.5, 0.5, 0.5, 0.5), (0.5, 0.5, 0.5, 0.5), None, None),
]


def test_imputation_and_projection_examples(spark):
    rows = [(name, "I", *m, 0.5, 0.45, 0.4, 0.35) for name, _, _, m, *_ in IMPUTATION_CASES]
    schema = "network_cd string, ind_code string, m0 double, m1 double, m2 double, m3 double, n0 double, n1 double, n2 double, n3 double"
    lags = spark.createDataFrame(rows, schema)
    imputed = achievement.impute_lags(lags, 4)
    # Each case gets its own indicator so that it can have its own rule.
    imputed = imputed.withColumn("ind_code", F.col("network_cd"))
    rules = spark.createDataFrame(
        [(name, 7, rule, growth) for name, rule, growth, *_ in IMPUTATION_CASES if rule is not None],
        "ind_code string, fiscal_month int, rule string, growth string",
    )
    audit = achievement.projection_audit(imputed, rules, 7, 5, CFG)
    chosen = {r["network_cd"]: r for r in achievement.chosen_projection(audit, CFG).collect()}
    filled = {r["network_cd"]: r for r in imputed.collect()}
    for name, _, _, _, f, uncapped, capped in IMPUTATION_CASES:
        got = filled[name]
        assert [got[f"f{i}"] for i in range(4)] == pytest.approx(list(f)), name
        row = chosen[name]
        if uncapped is None:
            assert row["proj"] is None and row["proj_uncapped"] is None, name
        else:
            assert row["proj_uncapped"] == pytest.approx(uncapped, abs=1e-6), name
            assert row["proj"] == pytest.approx(capped, abs=1e-6), name


def test_score_and_payout_example(spark):
    # One period and indicator: thresholds 0.6 and 0.8, 10 points at 100 each; C did not submit.
    panel = spark.createDataFrame(
        [
            (20231031, 20231031, "A", "I", 75.0, 100.0),
            (20231031, 20231031, "B", "I", 660.0, 600.0),
            (20231031, 20231031, "C", "I", None, None),
            (20231031, 20231031, "D", "I", 0.0, 0.0),
        ],
        "as_of int, ach_date int, network_cd string, ind_code string, num double, den double",
    )
    members = spark.createDataFrame(
        [(20231031, n, f"P{n}") for n in "ABCD"], "as_of int, network_cd string, practice_cd string"
    )
    list_sizes = spark.createDataFrame(
        [("PA", 10000), ("PB", 30000), ("PC", 20000), ("PD", 20000)], "practice_cd string, patients long"
    )
    sizes = payment.group_sizes(members, list_sizes, 1)
    prevalence = payment.national_prevalence(panel, sizes)
    scheme = spark.createDataFrame(
        [("I", 0.6, 0.8, 10, 100)], "ind_code string, lower double, upper double, points int, point_value int"
    )
    scored = achievement.with_scores(
        panel.select("*", achievement_rate("num", "den").alias("rate"), F.lit(None).cast("double").alias("proj")),
        scheme,
    )
    out = payment.with_payouts(payment.with_adjustments(scored, sizes, prevalence, 1), scheme, CFG)
    got = {r["network_cd"]: r for r in out.collect()}
    expect = {
        "A": (0.75, 0.5, 0.857143, 321.428571, 385.714286, 8),
        "B": (1.0, 1.5, 1.714286, 2571.428571, 2314.285714, 10),
        "C": (None, 1.0, 1.0, None, 900.0, -1),
        "D": (0.0, 1.0, 1.0, 0.0, 900.0, 0),
    }
    for k, (score, ladj, padj, pay, budget, band) in expect.items():
        r = got[k]
        assert (r["score"] is None) == (score is None) and (score is None or r["score"] == pytest.approx(score))
        assert r["list_adj"] == pytest.approx(ladj)
        assert r["prev_adj"] == pytest.approx(padj, abs=1e-6)
        assert (r["payout"] is None) == (pay is None) and (pay is None or r["payout"] == pytest.approx(pay, abs=1e-5))
        assert r["budget"] == pytest.approx(budget, abs=1e-5)
        assert r["band"] == band


def test_select_positions_with_repeated_headers(spark):
    from scorecard.sources import files

    df = spark.createDataFrame([("x", "y", "z")], "a string, b string, c string").toDF("code", "na.me", "code")
    picked = files.select_positions(df, {2: "last", 0: "first", 1: "name"})
    assert [r.asDict() for r in picked.collect()] == [{"first": "x", "name": "y", "last": "z"}]


def test_select_positions_and_csv_by_name(spark, tmp_path):
    from scorecard.sources import files

    # Made-up extract: columns out of order, one extra, one missing, quotes and commas in text.
    text = (
        'ach_date,extra,org_code,src_code,field_name,value,last_submission,comments\r\n'
        '20231031,x,A1,QX101,"Label, with comma",12,Y,"said ""hi"""\r\n'
        '20231031,x,A2,QX101,Label,,N,\r\n'
    )
    path = tmp_path / "extract.csv"
    path.write_text(text)
    df = files.read_extract_csv(spark, str(path))
    rows = df.orderBy("org_code").collect()
    assert df.columns == files.EXTRACT_SCHEMA.fieldNames()
    assert rows[0]["field_name"] == "Label, with comma" and rows[0]["comments"] == 'said "hi"'
    assert rows[0]["ach_date"] == 20231031 and rows[0]["submit_user_id"] is None
    picked = files.select_positions(df, {4: "code", 2: "practice"})
    assert picked.columns == ["practice", "code"]


def test_latest_periods(spark):
    from scorecard.operators.periods import latest_periods

    df = spark.createDataFrame([(p,) for p in (20230131, 20231031, 20230930, 20231031, None)], "ach_date int")
    assert [r[0] for r in latest_periods(df, 2).collect()] == [20231031, 20230930]


def test_read_csv_null_tokens_and_quotes(spark, tmp_path):
    from scorecard.sources import files

    # Made-up lookup rows: quoted commas and doubled quotes, CRLF line ends, null tokens.
    text = (
        'ind_code,ind_desc,budget,prev_code\r\n'
        'AP-01,"Share of ""eligible"" patients, monthly","7,480,000",n/a\r\n'
        'CR-02,Plain,,NULL\r\n'
    )
    path = tmp_path / "scheme.csv"
    path.write_text(text)
    rows = files.read_csv(spark, str(path)).orderBy("ind_code").collect()
    assert rows[0]["ind_desc"] == 'Share of "eligible" patients, monthly'
    assert rows[0]["budget"] == "7,480,000" and rows[0]["prev_code"] is None
    assert rows[1]["budget"] is None and rows[1]["prev_code"] is None


def test_known_bad_labels_are_no_revisions(spark):
    bad = SchemeConfig().excluded_labels[0]
    rows = [(20230430, "P1", "QX101", label, "Y", "u") for label in (bad, bad, "den", "den")]
    scoped = spark.createDataFrame(rows, "ach_date int, org_code string, src_code string, field_name string, last_submission string, submit_user_id string")
    dictionary = spark.createDataFrame([("QX101", bad, "DEN"), ("QX101", "den", "DEN")], "src_code string, measure string, measure_type string")
    got = audits.accepted_revisions(scoped, dictionary, SchemeConfig()).collect()
    assert [(r.field_name, r.accepted, r.superseded) for r in got] == [("den", 2, 0)]
