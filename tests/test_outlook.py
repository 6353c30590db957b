"""Ranges and other thresholds on the shared tables and on small rows made up for the test."""

from pyspark.sql import functions as F

from scorecard import jobs
from scorecard.operators import memberships, outlook
from scorecard.pipeline import Scorecard
from tests.test_streams_and_history import source


def test_values_reached_by_shares(spark):
    rows = [("A", float(v)) for v in range(10)] + [("A", None), ("B", 5.0), ("C", None)]
    got = outlook.reached_by(spark.createDataFrame(rows, "k string, v double"), "k", "v", {"low": 10, "high": 90}).collect()
    assert sorted(map(tuple, got)) == [("A", 10, 0.0, 8.0), ("B", 1, 5.0, 5.0)]


def test_year_end_range(spark):
    cells = [(20231031, n, "I", p, 10.0, 0.4, 0.6, 100.0) for n, p in (("N1", 0.5), ("N2", 0.95), ("N3", None))]
    priced = spark.createDataFrame(cells, "ach_date int, network_cd string, ind_code string, proj double, payout_proj double, lt double, ut double, base double")
    keyed = "network_cd string, ind_code string, "
    then = spark.createDataFrame([("N1", "I", 0.5), ("N2", "I", 0.5), ("N4", "I", None)], keyed + "proj double")
    reached = spark.createDataFrame([("N1", "I", 0.45), ("N2", "I", 0.6), ("N4", "I", 0.5)], keyed + "rate double")
    got = {r.network_cd: tuple(r)[2:] for r in outlook.year_end_range(priced, then, reached, 20231031).collect()}
    assert got == {
        "N1": (2, 0.5, 0.45, 0.6, 10.0, 25.0, 100.0),
        "N2": (2, 0.95, 0.9, 1.0, 10.0, 100.0, 100.0),
        "N3": (2, None, None, None, 10.0, None, None),
    }


def test_range_comes_from_what_was_known_a_year_ago(spark):
    now = Scorecard.from_folder(spark, source())
    early = now.tables["submissions"].where("ach_date <= 20221031")
    then = Scorecard(spark, now.tables | {"submissions": early})
    then.members = now.members.withColumn("as_of", F.lit(20221031))
    cell = lambda r: (r.network_cd, r.ind_code)
    proj = {cell(r): r.proj for r in then.year_end_projection.where("proj is not null").collect()}
    rates = {cell(r): r.rate for r in now.group_achievement.where("ach_date = 20230331 and rate is not null").collect()}
    errors = {}
    for k in proj.keys() & rates.keys():
        errors.setdefault(k[1], []).append(rates[k] - proj[k])
    rows = jobs.year_end_range(spark, source()).collect()
    assert rows and errors
    for r in rows:
        known = sorted(errors.get(r.ind_code, []))
        assert r.errors == len(known)
        if r.proj is not None and known:
            low, high = known[-(-len(known) // 10) - 1], known[-(-9 * len(known) // 10) - 1]
            assert abs(r.proj_low - min(1, max(0, r.proj + low))) < 2e-6 and abs(r.proj_high - min(1, max(0, r.proj + high))) < 2e-6


def test_scenarios_of_the_closed_year(spark):
    rows = jobs.threshold_scenarios(spark, source()).collect()
    cost = {s: sum(r.cost for r in rows if r.scenario == s) for s in ("current", "30-70", "40-80", "50-90")}
    earned = sum(r.earned for r in jobs.year_end_settlement(spark, source()).collect())
    assert len(rows) == 20 and abs(cost["current"] - earned) < 1e-6 * max(1, earned)
    assert cost["50-90"] <= cost["40-80"] <= cost["30-70"]


def test_timeline_of_odd_memberships(spark):
    rows = [
        ("P", "A", 20230101, 20230131), ("P", "A", 20230201, 20230210), ("P", "A", 20230105, 20230107), ("P", "B", 20230205, 20230228),
        ("P", "A", 20230401, None), ("P", "A", 20230230, None), ("P", "C", 20230301, 20230201), ("Q", "A", 20240101, 20240101),
    ]
    table = spark.createDataFrame(rows * 2, "practice_cd string, network_cd string, start_rel int, end_rel int")
    assert sorted(map(tuple, memberships.membership_timeline(table).collect()), key=str) == [
        ("P", "gap", None, 20230301, 20230331, 31),
        ("P", "member", "A", 20230101, 20230210, 41),
        ("P", "member", "A", 20230401, None, None),
        ("P", "member", "B", 20230205, 20230228, 24),
        ("Q", "gap", None, 20240102, None, None),
        ("Q", "member", "A", 20240101, 20240101, 1),
    ]


def test_similar_names_equal_brute_force(spark):
    names = ["river side surgery", "riverside surgery", "the riverside surgery", "hill", "hill road", "hill road practice", "ab", "", None, "hill road practise"]
    table = spark.createDataFrame([(n,) for n in names], "name string")
    cut = lambda n: {n[i : i + 3] for i in range(len(n) - 2)}
    known = [n for n in names if n is not None]
    share = lambda a, b: len(cut(a) & cut(b)) / len(cut(a) | cut(b)) if cut(a) | cut(b) else 0.0
    for least in (0.3, 0.7, 1.0):
        got = {(r.left_name, r.right_name): r.similarity for r in memberships.similar_names(table, table, least).collect()}
        assert got == {(a, b): share(a, b) for a in known for b in known if share(a, b) >= least}


def test_submitted_names_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    submitters = spark.createDataFrame([("X1", 3), ("X2", 4)], "org_code string, cells long")
    sent = spark.createDataFrame([("X1", "Oak Surgery"), ("X2", "Nowhere")], "org_code string, practice_nm string")
    practices = [("P1", "Oak  surgery"), ("P2", "OAK SURGERY"), ("P3", "Oak Surgeries")]
    organisation = spark.createDataFrame(practices, "practice_cd string, practice_nm string")
    cells = spark.createDataFrame([("P1",)], "org_code string")
    got = memberships.submitter_matches(submitters, sent.withColumn("practice_nm", counted("practice_nm")), organisation, cells)
    assert sorted((r.org_code, r.practice_cd or "", r.basis, r.practice_cells) for r in got.collect()) == [
        ("X1", "P1", "name", 1),
        ("X1", "P2", "name", 0),
        ("X2", "", "none", None),
    ]
    assert read.value == 2
