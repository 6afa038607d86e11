"""Test that jobs expressible in SQL exactly match their reference queries."""

import pytest

from cityreach.llm import definitions, queries
from cityreach.llm.corpus import read_table
from tests.llm.support import sort_rows, run_reference_sql


def all_chat_digests(spark, data_dir):
    return queries.chat_digests(read_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            queries.without_boilerplate,
            definitions.WITHOUT_BOILERPLATE,
            id="boilerplate",
        ),
        pytest.param(queries.exact_copies, definitions.EXACT_COPIES, id="copies"),
        pytest.param(
            queries.benchmark_contamination,
            definitions.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            definitions.NEAR_DUPLICATE_GROUPS,
            id="groups",
        ),
        pytest.param(all_chat_digests, definitions.CHAT_DIGESTS, id="chats"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert sort_rows(map(tuple, job(spark, sample_dir).collect())) == run_reference_sql(
        sample_dir, sql
    )
