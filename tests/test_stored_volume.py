"""Jobs on large inputs do not materialize intermediate copies of their wide feature rows."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from shelfcast.plans import features, linear_models
from shelfcast.session import BROADCAST_BYTES
from shelfcast.storage.folders import Folder
from tests.support import assert_same_rows, session_settings

N_LISTINGS, N_LABELLED = 3_000, 1_800


@pytest.fixture(scope="module")
def many_products_dir(spark, tmp_path_factory):
    """Write synthetic listings with high item cardinality, so only item lookups are large."""
    data_dir = tmp_path_factory.mktemp("many_products")
    df = spark.range(0, N_LISTINGS, 1, 1).selectExpr(
        "id AS row_id",
        "concat('FD', nullif(id % 997, 0)) AS item_id",
        "1D * nullif(id % 13, 0) AS item_weight",
        "IF(id % 3 = 0, 'LF', 'Regular') AS fat_label",
        "id % 17 / 100D AS visibility",
        "concat('type ', id % 7) AS item_type",
        "5D * nullif(id % 23, 0) AS list_price",
        "concat('outlet ', nullif(id % 4, 0)) AS outlet_id",
        "CAST(2000 + id % 4 AS INT) AS opened_year",
        "IF(id % 8 < 3, 'Small', NULL) AS outlet_size",
        "'Tier 1' AS outlet_tier",
        "'Grocery Store' AS outlet_type",
        "IF(id % 10 = 0, NULL, id % 23 + sin(id)) AS target",
    )
    df.filter("row_id < 2000").write.parquet(f"{data_dir}/train_rows.parquet")
    df.filter("row_id >= 2000").drop("target").write.parquet(
        f"{data_dir}/test_rows.parquet"
    )
    return str(data_dir)


@contextmanager
def stored_listings(spark):
    """Capture DataFrames with `row_id` and `list_price` checkpointed or written in the block."""
    df_class, stored = type(spark.range(0)), []
    with (
        patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as checkpoint_spy,
        patch.object(
            Folder, "write", autospec=True, side_effect=Folder.write
        ) as write_spy,
    ):
        yield stored
    dfs = [
        call.args[-1]
        for call in checkpoint_spy.call_args_list + write_spy.call_args_list
    ]
    stored += [df for df in dfs if {"row_id", "list_price"} <= {*df.columns}]


def test_feature_tables_are_stored_once(spark, odd_dir):
    with stored_listings(spark) as stored:
        result = features.build_feature_tables(spark, odd_dir)
    assert sum(df.count() for df in stored) == result.count()


def assert_stores_narrow_rows(job, spark, data_dir, n_rows):
    """Assert the job gives the same result with large lookups, storing `n_rows` narrow rows."""
    expected = job(spark, data_dir)
    with (
        session_settings(spark, {BROADCAST_BYTES.key: 20_000}),
        stored_listings(spark) as stored,
    ):
        assert_same_rows(job(spark, data_dir), expected, 1e-6)
    assert [("price_log" in df.columns, df.count()) for df in stored] == [
        (False, n_rows)
    ]


def test_prediction_matrix_stores_narrow_rows(spark, many_products_dir):
    assert_stores_narrow_rows(
        linear_models.prediction_matrix, spark, many_products_dir, N_LISTINGS
    )


def test_ridge_validation_stores_narrow_rows(spark, many_products_dir):
    assert_stores_narrow_rows(
        linear_models.ridge_oof, spark, many_products_dir, N_LISTINGS
    )


def test_fold_scores_store_only_narrow_labelled_rows(spark, many_products_dir):
    job = linear_models.ridge_fold_scores
    assert_stores_narrow_rows(job, spark, many_products_dir, N_LABELLED)


def test_ridge_fit_stores_only_narrow_labelled_rows(spark, many_products_dir):
    job = linear_models.ridge_coefficients
    assert_stores_narrow_rows(job, spark, many_products_dir, N_LABELLED)


def test_penalty_search_stores_only_narrow_labelled_rows(spark, many_products_dir):
    job = linear_models.search_ridge_penalty
    assert_stores_narrow_rows(job, spark, many_products_dir, N_LABELLED)


def test_saved_model_scoring_stores_only_narrow_labelled_rows(spark, many_products_dir):
    job = linear_models.saved_model_scoring
    assert_stores_narrow_rows(job, spark, many_products_dir, N_LABELLED)
