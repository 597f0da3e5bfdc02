"""Tests comparing each job with its SQL spec on sample data, edge cases and empty tables."""

import pytest

from tests.support import assert_same_table, submit_selected_jobs, run_sql
from worthline.jobs import JOBS
from worthline.specs import load_spec, list_spec_names

JOBS_WITH_SQL_SPEC = sorted(set(JOBS) & list_spec_names())


@pytest.fixture(scope="module")
def results(spark, request):
    yield from submit_selected_jobs(spark, request, JOBS)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_job_matches_sql_spec(request, results, folder, name):
    expected = run_sql(load_spec(name), request.getfixturevalue(folder))
    assert_same_table(results[name, folder].result(), expected)
    assert (
        expected.num_rows or folder == "sample_dir"
    ), "the odd rows should give every job something to do"


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_job_handles_empty_tables(empty_dir, results, folder, name):
    expected_count = (
        run_sql(load_spec(name), empty_dir).num_rows
        if name in JOBS_WITH_SQL_SPEC
        else 0
    )
    assert results[name, folder].result().num_rows == expected_count
