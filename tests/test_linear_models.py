"""Compare the ridge jobs with a reference least-squares solution."""

from pathlib import Path

import numpy as np
import pytest
from shelfcast.models.ridge import Ridge
from shelfcast.models.training import Design, TrainingData
from shelfcast.models.tuning import FoldScores, best_trial
from shelfcast.plans import encoding_sql, ensembles_sql, linear_models, matrix_sql
from shelfcast.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    assert_close,
    index_by_row_key,
    to_feature_matrix,
    mean_absolute_error,
)
from tests.support import snapshot_file_mtimes, table_with_row_ids, run_sql


def make_single_feature_data(spark, records):
    df = table_with_row_ids(
        spark, "split string, fold int, x double, target double", records
    )
    return TrainingData(df, Design(("x",)))


def fold_errors(data_dir, alpha):
    held_out = brute_force.ridge_predictions(data_dir, alpha, n_folds=5).loc["train"]
    return (held_out["target"] - held_out["prediction"]).abs().groupby(held_out["fold"])


def test_penalty_is_unscaled_and_excludes_intercept(spark):
    data = make_single_feature_data(
        spark, [("train", 0, x, 2.0 * x) for x in (1.0, 2.0, 3.0, 4.0)]
    )
    assert Ridge(5.0).fit(data).coefficients == pytest.approx((2.5, 1.0))


def test_fit_is_numerically_stable_with_large_feature_offset(spark):
    data = make_single_feature_data(
        spark, [("train", 0, 1e9 + x, 2.0 * x) for x in (1.0, 2.0, 3.0, 4.0)]
    )
    assert Ridge(5.0).fit(data).coefficients[1] == pytest.approx(1.0, abs=1e-12)


def test_trials_are_compared_by_unweighted_fold_mean():
    uneven_folds = FoldScores([0, 1], [3, 1], [1.0, 5.0])
    assert (uneven_folds.cv_mae, uneven_folds.pooled_mae) == (3.0, 2.0)
    near_tie = FoldScores([0], [4], [3.0 - 1e-8])
    assert best_trial([FoldScores([0], [4], [None]), uneven_folds, near_tie]) == 2
    assert best_trial([uneven_folds, near_tie], decimals=6) == 0


def test_coefficients(spark, data_dir):
    train, _ = brute_force.matrix_rows(data_dir)
    expected = brute_force.fit_ridge(to_feature_matrix(train), train["target"], 5.0)
    indexes, actual = zip(
        *sorted(linear_models.ridge_coefficients(spark, data_dir).collect())
    )
    assert list(indexes) == list(range(-1, len(expected) - 1))
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-7)


def test_out_of_fold_predictions(spark, odd_dir, out):
    predictions = index_by_row_key(linear_models.ridge_oof(spark, odd_dir, out.path))
    expected = brute_force.ridge_predictions(odd_dir)
    assert_close(predictions, expected[["fold", "target", "prediction"]])
    report = out.read_report("out_of_fold_errors")
    assert report["mae"] == pytest.approx(mean_absolute_error(expected))


def test_fold_scores(spark, odd_dir):
    scores = (
        linear_models.ridge_fold_scores(spark, odd_dir).toPandas().set_index("fold")
    )
    errors = fold_errors(odd_dir, 5.0)
    assert_close(scores["n_rows"], errors.size())
    assert_close(scores["fold_mae"], errors.mean())
    np.testing.assert_allclose(scores["cv_mae"], errors.mean().mean())
    np.testing.assert_allclose(
        scores["pooled_mae"], errors.sum().sum() / errors.size().sum()
    )


def test_leakage_report(spark, odd_dir):
    in_sample_sql = matrix_sql.MODEL_MATRIX
    held_out_sql = in_sample_sql.replace(
        encoding_sql.SELECT_LABEL_STATISTICS,
        encoding_sql.SELECT_HELD_OUT_LABEL_STATISTICS,
    )
    expected = {
        name: mean_absolute_error(
            brute_force.ridge_predictions(odd_dir, statement=statement)
        )
        for name, statement in (
            ("in_sample", in_sample_sql),
            ("held_out", held_out_sql),
        )
    }
    report = linear_models.ridge_leakage_report(spark, odd_dir).collect()
    assert {row.label_statistics: row.mae for row in report} == pytest.approx(expected)


def test_penalty_search(spark, data_dir):
    trials = linear_models.search_ridge_penalty(spark, data_dir).toPandas()
    expected = [fold_errors(data_dir, alpha).mean().mean() for alpha in trials["alpha"]]
    np.testing.assert_allclose(trials["cv_mae"], expected, rtol=1e-8)
    [best] = trials[trials["is_best"]].itertuples()
    assert best.trial == np.argmin(np.round(expected, 6))
    tuned_mae = mean_absolute_error(brute_force.ridge_predictions(data_dir, best.alpha))
    assert trials["tuned_mae"].dropna().to_dict() == pytest.approx(
        {best.trial: tuned_mae}
    )


def test_prediction_matrix(spark, data_dir, out):
    matrix = index_by_row_key(
        linear_models.prediction_matrix(spark, data_dir, out.path)
    )
    stored = (out / "predictions").read()
    for alpha in (5, 1000, 100000):
        name = f"ridge_a{alpha}"
        assert_close(
            matrix[name], brute_force.ridge_predictions(data_dir, alpha)["prediction"]
        )
        assert_close(
            index_by_row_key(stored.where(f"model_name = '{name}'"))["prediction"],
            matrix[name],
            0,
        )


def test_interrupted_cross_validation_resumes_from_saved_folds(spark, odd_dir, out):
    # Simulate partial output left by an interrupted write.
    partial_dir = Path(out.path, "validation", "fold_6", "v000001")
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-00000.parquet").write_text("cut short")

    resumed = index_by_row_key(
        linear_models.resume_cross_validation(spark, odd_dir, out.path)
    )
    assert_close(
        resumed["prediction"], brute_force.ridge_predictions(odd_dir)["prediction"]
    )
    assert list(resumed["attempt"]) == [
        1 if fold < 4 else 2 for fold in resumed["fold"]
    ]

    mtimes_before = snapshot_file_mtimes(out.path)
    assert index_by_row_key(
        linear_models.resume_cross_validation(spark, odd_dir, out.path)
    ).equals(resumed)
    assert snapshot_file_mtimes(out.path) == mtimes_before


def test_saved_model_scores_any_subset_without_training_data(spark, odd_dir, out):
    train, test = brute_force.matrix_rows(odd_dir)
    coefficients = brute_force.fit_ridge(to_feature_matrix(train), train["target"], 5.0)
    expected = test.assign(
        prediction=brute_force.predict(coefficients, to_feature_matrix(test))
    )[["prediction"]]
    assert_close(
        index_by_row_key(linear_models.saved_model_scoring(spark, odd_dir, out.path)),
        expected,
    )

    subset = read_table(spark, odd_dir, "test_rows").where("row_id < 40")
    scored = linear_models.score_with_saved_model(subset, out / "model")
    assert all(out.path in path or "test_rows" in path for path in scored.inputFiles())
    assert_close(index_by_row_key(scored), expected[expected.index < 40])


def test_pseudo_labelling(spark, odd_dir):
    train, test = brute_force.matrix_rows(odd_dir)
    blend = index_by_row_key(run_sql(odd_dir, ensembles_sql.WEIGHTED_BLEND).to_pandas())
    pseudo_labels = blend.loc["test"]["prediction"].dropna()
    refined = index_by_row_key(linear_models.pseudo_label_ridge(spark, odd_dir))
    assert_close(refined["base"], pseudo_labels)

    test_features = to_feature_matrix(test.loc[pseudo_labels.index])
    features = np.vstack([to_feature_matrix(train), test_features])
    for iteration in (1, 2):
        coefficients = brute_force.fit_ridge(
            features, np.append(train["target"], pseudo_labels), 5.0
        )
        predictions = brute_force.predict(coefficients, test_features)
        np.testing.assert_allclose(
            refined[f"model_r{iteration}"], predictions, atol=1e-7
        )
        pseudo_labels = 0.9 * pseudo_labels + 0.1 * predictions
        assert_close(refined[f"pseudo_r{iteration}"], pseudo_labels)
