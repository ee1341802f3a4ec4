"""Ridge jobs build, join and scan their wide feature rows once."""

from unittest.mock import patch

import pytest
from shelfcast.models.ridge import Ridge
from shelfcast.operators.scoring import regression_scores
from shelfcast.plans import linear_models, preparation
from shelfcast.plans.matrix import ModelMatrix
from tests.support import assert_same_rows, column


def make_sample_rows(spark):
    """Build a DataFrame with 60 labelled rows in six folds and 20 test rows."""
    return spark.range(0, 80, 1, 1).selectExpr(
        "IF(id < 60, 'train', 'test') AS split",
        "id AS row_id",
        "IF(id < 60, CAST(id % 6 AS INT), NULL) AS fold",
        "IF(id < 60, 2D * id, NULL) AS target",
        "1D * id AS x",
    )


def test_leakage_report_fits_preparation_once_and_matches_separate_fit(spark, odd_dir):
    with patch.object(
        preparation, "fit_weights", wraps=preparation.fit_weights
    ) as fit_spy:
        report = linear_models.ridge_leakage_report(spark, odd_dir)
    assert fit_spy.call_count == 1
    settings = preparation.FeatureSettings(hold_out_labels=True)
    fitted = preparation.fit_preparation(
        preparation.read_listings(spark, odd_dir), settings
    )
    data = ModelMatrix.of(fitted).checkpointed().in_folds()
    expected = regression_scores(Ridge(5.0).fit_folds(data).predict(data.labelled))
    actual = report.filter("label_statistics = 'held_out'").drop("label_statistics")
    assert_same_rows(actual, expected, 1e-6)
