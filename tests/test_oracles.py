"""Jobs with reference SQL return exactly what the SQL returns, on two table sets."""

from __future__ import annotations

import os

import pytest

from chainloom import jobs
from chainloom.oracles import ORACLE_SQL
from tests.compare import duckdb_rows, spark_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duckdb_rows(path, ORACLE_SQL[name], cols)
    assert len(got) == len(want)
    assert got == want
