"""Tests for tree learners on small datasets and the held-out accuracy of tree model jobs."""

import random
from dataclasses import replace

import numpy as np
import pytest
from shelfcast.models.training import Design, TrainingData
from shelfcast.models.tuning import draw_booster_trials
from tests import brute_force
from tests.brute_force import (
    assert_close,
    index_by_row_key,
    mean_absolute_error,
    median_baseline_mae,
    rank_correlation,
)
from tests.support import table_with_row_ids


def make_training_data(spark, target_scale=1.0, n_levels=4):
    """Build three training folds and a test split whose target depends on `x` and `level`."""
    rng, rows = random.Random(1), []
    for i in range(330):
        x = rng.random()
        level = rng.choice([0, 1, 2, 3, None])
        target = target_scale * (3 * x + 2 * (level == 2) + rng.gauss(0, 0.1))
        train_fields = ("train", i % 3, target if i % 50 else None)
        rows.append(
            (*(train_fields if i < 300 else ("test", None, None)), x, 7.0, level)
        )
    schema = (
        "split string, fold int, target double, x double, constant double, level int"
    )
    design = Design(("x", "constant"), {"level": n_levels})
    return TrainingData(table_with_row_ids(spark, schema, rows), design)


def assert_accurate(predictions, data_dir):
    """Assert that predictions cover the same rows as the ridge baseline and are accurate.

    MAE must be well below the median baseline's, and test predictions must have a high rank
    correlation with the ridge predictions.
    """
    predictions = index_by_row_key(predictions)
    baseline = brute_force.ridge_predictions(data_dir)
    assert_close(predictions[["fold", "target"]], baseline[["fold", "target"]], 0)
    assert np.isfinite(predictions["prediction"]).all()
    assert mean_absolute_error(predictions) <= 0.7 * median_baseline_mae(predictions)
    test_predictions = predictions["prediction"]["test"], baseline["prediction"]["test"]
    assert rank_correlation(*test_predictions) >= 0.85


def test_trials_are_reproducible_distinct_and_in_range():
    trials = draw_booster_trials()
    assert trials == draw_booster_trials() != draw_booster_trials(seed=1)
    assert len(set(trials)) == 40
    for trial in trials:
        assert 0.005 <= trial.learning_rate <= 0.05 and 31 <= trial.max_leaves <= 255
        assert 4 <= trial.max_depth <= 9 and 10 <= trial.min_leaf_rows <= 50
        assert 0.6 <= trial.row_share <= 1 and 0.4 <= trial.feature_share <= 0.8
