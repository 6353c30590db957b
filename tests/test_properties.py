"""Properties of the rules and the panel, checked on generated rows and on the tables."""

import math
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorecard.functions import flag_or_number, threshold_score
from scorecard.operators import achievement
from scorecard.pipeline import Scorecard
from tests.conftest import assert_same_rows, data_root, rows_of_spark

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
rate = st.one_of(st.none(), st.floats(min_value=-0.5, max_value=1.5, allow_nan=False))


@SETTINGS
@given(
    st.floats(min_value=0.0, max_value=0.95),
    st.floats(min_value=0.0, max_value=0.5),
    st.lists(st.floats(min_value=-0.5, max_value=1.5, allow_nan=False), min_size=1, max_size=30),
)
def test_score_is_monotone_and_bounded(spark, lower, width, xs):
    upper = lower + width
    df = spark.createDataFrame([(x,) for x in sorted(xs)], "x double")
    scores = [r[0] for r in df.select(threshold_score("x", F.lit(lower), F.lit(upper))).collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert all(a <= b for a, b in zip(scores, scores[1:]))


@SETTINGS
@given(st.lists(st.tuples(rate, rate, rate, rate), min_size=1, max_size=20))
def test_imputation_keeps_observed_lags(spark, rows):
    df = spark.createDataFrame(
        [(i, *m, 0.5, 0.4, 0.3, 0.2) for i, m in enumerate(rows)],
        "k int, m0 double, m1 double, m2 double, m3 double, n0 double, n1 double, n2 double, n3 double",
    )
    out = {r["k"]: r for r in achievement.impute_lags(df, 4).collect()}
    for i, m in enumerate(rows):
        seen = [v for v in m if v is not None]
        for j, v in enumerate(m):
            f = out[i][f"f{j}"]
            if v is not None:
                assert f == v
            elif not seen:
                assert f == (0.5, 0.4, 0.3, 0.2)[j]
            else:
                others = [w for t, w in enumerate(m) if t != j and w is not None]
                assert math.isclose(f, sum(others) / len(others), rel_tol=1e-12)


def python_value(text):
    if text == "Y":
        return 1.0
    if text == "N":
        return 0.0
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789.,+-YNnk/ae", max_size=6)), min_size=1, max_size=40))
def test_value_parser_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(flag_or_number("v")).collect()]
    assert got == [python_value(t) for t in texts]


def card(spark, name="odd"):
    return Scorecard.from_folder(spark, os.path.join(data_root(), name))


def test_panel_is_the_product_of_its_axes(spark):
    c = card(spark)
    networks = c.organisation.select("network_cd").distinct().count()
    assert c.group_panel.count() == len(c.periods) * networks * len(c.indicators)
    assert c.group_panel.select("ach_date", "network_cd", "ind_code").distinct().count() == c.group_panel.count()


def test_roll_up_conserves_mapped_sums(spark):
    c = card(spark)
    rows = c.organisation.where(F.col("practice_cd").isNotNull()).groupBy("practice_cd").count()
    codes = c.tables["scheme_rules"].select("src_code").distinct()
    mapped = (
        c.cells.join(codes, "src_code")
        .join(rows, F.col("org_code") == F.col("practice_cd"))
        .agg(F.sum(F.col("den") * F.col("count")).alias("den"))
        .first()["den"]
    )
    panel = c.group_panel.agg(F.sum("den")).first()[0]
    assert math.isclose(mapped, panel, rel_tol=1e-9)


def test_results_do_not_depend_on_partitioning(spark):
    c = card(spark)
    shuffled = dict(c.tables)
    shuffled["submissions"] = c.tables["submissions"].repartition(7, "field_name")
    other = Scorecard(spark, shuffled)
    assert_same_rows(rows_of_spark(other.performance), rows_of_spark(c.performance))


def test_release_keeps_results_valid(spark):
    c = card(spark, "sf0.001")
    before = rows_of_spark(c.performance)
    c.release()
    assert not c.cells.is_cached
    assert_same_rows(rows_of_spark(c.performance), before)
