"""Tests that operators return the same rows when shuffle output is lost mid-job."""

import pytest

from shelfcast.llm import queries
from tests.support import assert_same_rows


@pytest.mark.slow
@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_groups,
        queries.secret_findings,
        queries.source_mix,
        queries.packed_documents,
        queries.repeated_substrings,
        queries.nearest_embeddings,
    ],
)
def test_stage_retries_do_not_change_results(spark, data_dir, request, job):
    expected = job(spark, data_dir).toArrow()
    request.getfixturevalue("losing_shuffle_output")
    assert_same_rows(job(spark, data_dir), expected)
