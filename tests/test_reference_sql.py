"""Every job equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

import helpers
from ridegauge.plans import jobs, oracle

NAMES = sorted(oracle.REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    got = helpers.spark_rows(getattr(jobs, name)(spark, sf001))
    want = helpers.duckdb_rows(sf001, oracle.REFERENCE_SQL[name])
    assert got == want, helpers.diff(got, want)


# Tables with NULLs in every column, repeated rows and repeated keys.
ODD_JOBS = [n for n in NAMES if not n.startswith(("stream_", "incremental_"))]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    got = helpers.spark_rows(getattr(jobs, name)(spark, odd))
    want = helpers.duckdb_rows(odd, oracle.REFERENCE_SQL[name])
    assert got == want, helpers.diff(got, want)
