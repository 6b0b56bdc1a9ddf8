"""Compare each job's output with its reference SQL query, where one exists."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from eventshare.plans.catalog import get_all_jobs, load_expected_sql
from tests.support import assert_matches_sql, get_physical_plan, write_tables

JOBS = {name: job for name, job in get_all_jobs().items() if load_expected_sql(job)}

# Matches cross joins, row-at-a-time Python UDFs and unpartitioned windows (which run in one task).
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|BatchEvalPython"
    r"|windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))"
)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, awkward_tables, empty_tables):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {
        "sample": sample_tables,
        "awkward": awkward_tables,
        "empty": empty_tables,
    }

    def compare(job_name: str, dataset: str) -> None:
        result_df = JOBS[job_name](spark, data_dirs[dataset])
        row_count = assert_matches_sql(
            result_df, data_dirs[dataset], load_expected_sql(JOBS[job_name])
        )
        if dataset == "sample":
            assert row_count > 0
            assert not re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(result_df))

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["sample", "awkward", "empty"], ids="{}_tables".format
)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", sorted(get_all_jobs().keys() - JOBS.keys() - {"ingest_and_report"})
)
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_tables, name):
    assert get_all_jobs()[name](spark, empty_tables).collect() == []
