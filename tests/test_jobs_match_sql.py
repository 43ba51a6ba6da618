"""Check that jobs with reference SQL match it exactly on recorded, edge-case and empty tables.

The edge-case tables are shuffled and split across three files, so streaming jobs read them in
three micro-batches.
"""

from __future__ import annotations

import pytest

from queuemill.plans.catalog import expected_sql, jobs
from tests.support import as_multiset, query_duckdb, run_concurrently

JOBS = {name: job for name, job in jobs().items() if expected_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_job(test):
        params = test.callspec.params
        result_df = JOBS[params["name"]](spark, data_dirs[params["data"]])
        return result_df.columns, as_multiset(result_df)

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["small", "odd", "empty"])
def test_job_output_matches_reference_sql(request, results, data_dirs, data, name):
    columns, rows = results[request.node].result()
    expected_columns, expected_rows = query_duckdb(
        data_dirs[data], expected_sql(JOBS[name])
    )
    assert columns == expected_columns
    assert rows == as_multiset(expected_rows)
    assert (
        rows or data != "odd"
    ), "the odd tables must give every job something to return"
