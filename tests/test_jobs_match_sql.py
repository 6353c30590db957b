"""Each job's result equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from scorecard import jobs
from scorecard.sql import names, query_sql
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark

# Products whose SQL describes another job's result rather than a job of the same name.
NOT_JOBS = {"streaming_submission_intake", "streaming_clean_measures"}
FOLDERS = ["sf0.001", "odd"]


def folders():
    return [f for f in FOLDERS if os.path.isdir(os.path.join(data_root(), f))]


@pytest.fixture(scope="module", params=folders())
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", [n for n in names() if n not in NOT_JOBS])
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    df = getattr(jobs, name)(spark, path)
    expected_cols = [d[0] for d in con.execute(query_sql(name) + " LIMIT 0").description]
    assert df.columns == expected_cols
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, query_sql(name)))
