"""Results stay exact when shuffle output is lost, as happens after an executor failure."""

import pytest

from shelfcast.plans import encoding, features, inputs
from tests.support import assert_same_rows, run_sql
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB, job_name

# These jobs cover row numbers, running totals, salted joins, range-narrowed medians and key counts.
JOBS = (
    inputs.tagged_union,
    features.price_rank_in_outlet,
    encoding.label_statistics,
    encoding.label_leakage_report,
)


@pytest.mark.slow
@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_stage_retries_do_not_drop_or_duplicate_rows(spark, odd_dir, job):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL_BY_JOB[job]))
