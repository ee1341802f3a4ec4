"""Test jobs on degenerate inputs: empty, all-null and constant-valued tables."""

import pytest

from shelfcast.plans import (
    encoding,
    features,
)
from shelfcast.schema import IMPORTED_MODELS, TABLE_SCHEMAS
from tests.support import assert_same_rows, run_sql, write_tables
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB, job_name

PREDICTIONS = dict.fromkeys(IMPORTED_MODELS, 2.0)
ONE_LISTING = {
    "item_id": "A",
    "list_price": 3.0,
    "outlet_id": "S",
    "outlet_type": "Kiosk",
}
CASES = {
    "no_rows": {},
    "only_nulls": {
        "train_rows": [{"row_id": 1}, {"row_id": 2}],
        "test_rows": [{"row_id": 1}],
        "submission_template": [{"row_id": 3, "y": 0.0}],
        "imported_oof": [{"row_id": 1, "fold": 0, **PREDICTIONS}],
        "manual_weights": [{"model_name": "net_1"}],
        "blend_candidates": [{"candidate_id": 1, "model_name": "net_1", "weight": 1.0}],
    },
    "one_value": {
        "train_rows": [
            {"row_id": row_id, "target": 0.1, **ONE_LISTING} for row_id in range(7)
        ],
        "test_rows": [{"row_id": 1, **ONE_LISTING}],
        "submission_template": [{"row_id": 1, "y": 0.0}],
        "csv_lines": [{"file_name": "", "line_no": 0, "line_text": ""}],
        "imported_oof": [
            {"row_id": row_id, "fold": 0, **PREDICTIONS} for row_id in range(7)
        ],
        "imported_test": [{"row_id": 1, **PREDICTIONS}],
        "manual_weights": [{"model_name": "net_1", "weight": 0.0}],
    },
}


@pytest.fixture(scope="module", params=CASES)
def degenerate_dir(request, tmp_path_factory):
    tables = {name: CASES[request.param].get(name, []) for name in TABLE_SCHEMAS}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.mark.slow
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_job_matches_sql_reference(spark, degenerate_dir, job):
    assert_same_rows(
        job(spark, degenerate_dir), run_sql(degenerate_dir, REFERENCE_SQL_BY_JOB[job])
    )
