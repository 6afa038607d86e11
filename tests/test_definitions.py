"""Test that jobs match their SQL definitions, where available, and that every job handles empty input."""

import pytest

from cityreach.catalog import get_all_jobs
from cityreach.definitions import has_sql_definition
from tests.support import (
    assert_same_rows,
    frame,
    started_jobs,
    reference_sql_result,
    write_tables,
)

JOBS = get_all_jobs()


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    with started_jobs(
        request, lambda name: frame(JOBS[name](spark, tables))
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def results_of_nothing(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    jobs_with_dir_arg = (
        "publish_unfinished_cities",
        "update_published_cities",
        "import_archive",
    )
    job_args = {
        name: [str(tmp_path_factory.mktemp("folder"))] for name in jobs_with_dir_arg
    }
    with started_jobs(
        request,
        lambda name: JOBS[name](spark, empty_dir, *job_args.get(name, [])).collect(),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(tables, results, name):
    expected = reference_sql_result(tables, name)
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(results_of_nothing, name):
    assert results_of_nothing[name].result() == []
