"""Test stacking, blending and submissions against brute-force references."""

from functools import partial
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from shelfcast.models.simplex import minimise_quadratic
from shelfcast.plans import diagnostics, ensembles
from shelfcast.sources.submissions import write_submissions
from tests import brute_force
from tests.brute_force import (
    MODELS,
    assert_close,
    index_by_row_key,
    mean_absolute_error,
)
from tests.support import assert_same_rows, read_submission, table

MEMBERS = [*MODELS, "stack"]


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def optimal_blend_mae(data_dir):
    oof = brute_force.stacked_rows(data_dir).loc["train"]
    return brute_force.min_blend_mae(
        oof[["target"]].to_numpy() - oof[MEMBERS].to_numpy()
    )


def test_stack_matches_brute_force(spark, any_dir):
    predictions = index_by_row_key(ensembles.stack_ridge(spark, any_dir))
    assert_close(
        predictions,
        brute_force.stacked_rows(any_dir)[["fold", "target", "stack"]],
        1e-9,
    )


def test_average_includes_stack_predictions(spark, odd_dir, out):
    stacked = brute_force.stacked_rows(odd_dir)
    expected = stacked.assign(prediction=stacked[MEMBERS].mean(axis=1))
    predictions = index_by_row_key(ensembles.simple_average(spark, odd_dir, out.path))
    assert_close(predictions["prediction"], expected["prediction"])
    report = out.read_report("out_of_fold_errors")
    assert report["mae"] == pytest.approx(mean_absolute_error(expected))


def test_leaderboard_keeps_model_order_on_ties(spark, odd_dir):
    oof = brute_force.stacked_rows(odd_dir).loc["train"]
    expected = sorted(MEMBERS, key=lambda name: mean_absolute_error(oof, name))
    leaderboard = sorted(
        ensembles.leaderboard(spark, odd_dir).collect(), key=lambda row: row.place
    )
    assert [(row.place, row.model_name) for row in leaderboard] == list(
        enumerate(expected, 1)
    )
    assert [row.is_best for row in leaderboard] == [True] + [False] * 12
    for row in leaderboard:
        mse = ((oof["target"] - oof[row.model_name]) ** 2).mean()
        assert row.mae == pytest.approx(mean_absolute_error(oof, row.model_name))
        assert row.rmse == pytest.approx(mse**0.5)
        assert row.r2 == pytest.approx(1 - mse / oof["target"].var(ddof=0))


def test_optimised_weights_minimise_mae(spark, any_dir):
    weights = (
        ensembles.optimize_blend(spark, any_dir).toPandas().sort_values("model_order")
    )
    assert list(weights["model_name"]) == MEMBERS
    assert weights["weight"].between(0, 1).all() and weights[
        "weight"
    ].sum() == pytest.approx(1)

    oof = brute_force.stacked_rows(any_dir).loc["train"]
    blended = oof.assign(prediction=oof[MEMBERS] @ weights["weight"].to_numpy())
    np.testing.assert_allclose(
        weights["blend_mae"], mean_absolute_error(blended), rtol=1e-9
    )
    assert (
        1 - 1e-9 <= mean_absolute_error(blended) / optimal_blend_mae(any_dir) <= 1.0001
    )

    top_weights = weights[weights["weight"] > 0.01].sort_values(
        "weight", ascending=False, kind="stable"
    )
    assert list(top_weights["report_rank"]) == list(
        range(1, weights["report_rank"].count() + 1)
    )


@given(st.integers(0, 10_000), st.integers(1, 8), st.integers(1, 12))
def test_quadratic_minimum_has_no_feasible_descent_direction(seed, size, rank):
    rng = np.random.default_rng(seed)
    hessian_factor = rng.normal(size=(rank, size))
    gradient = rng.normal(size=size)
    initial_weights = rng.dirichlet(np.ones(size))
    weights = minimise_quadratic(
        initial_weights, gradient, hessian_factor.T @ hessian_factor
    )
    final_gradient = gradient + hessian_factor.T @ hessian_factor @ (
        weights - initial_weights
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert final_gradient @ weights <= final_gradient.min() + 1e-5


def test_ensemble_comparison_matches_brute_force(spark, odd_dir):
    comparison = (
        ensembles.ensemble_comparison(spark, odd_dir).toPandas().set_index("model_name")
    )
    oof = brute_force.stacked_rows(odd_dir).loc["train"]
    oof = oof.assign(average=oof[MEMBERS].mean(axis=1))
    for name in [*MEMBERS, "average"]:
        assert comparison["mae"][name] == pytest.approx(mean_absolute_error(oof, name))
    assert comparison["mae"]["blend"] == pytest.approx(
        optimal_blend_mae(odd_dir), rel=1e-4
    )
    assert set(comparison[comparison["is_ensemble"]].index) == {
        "stack",
        "average",
        "blend",
    }
    assert_close(
        comparison["ratio_to_blend"], comparison["mae"] / comparison["mae"]["blend"]
    )


def test_writes_blend_and_stack_submissions(spark, data_dir, out):
    result = index_by_row_key(ensembles.ensemble_and_submit(spark, data_dir, out.path))
    expected = brute_force.stacked_rows(data_dir)
    assert_close(result["stacked"], expected["stack"])
    assert_close(result["averaged"], expected[MEMBERS].mean(axis=1))
    assert mean_absolute_error(result, "blended") <= 1.0001 * optimal_blend_mae(
        data_dir
    )
    for name, column in (("blend", "blended"), ("stack", "stacked")):
        assert read_submission(out, name) == list(result[column]["test"].items())
    assert min(out.read_report("blend_weights").values()) > 0.01


def test_skips_submissions_when_predictions_are_missing(spark, odd_dir, out):
    ensembles.ensemble_and_submit(spark, odd_dir, out.path)
    assert out.read_report("submissions")["n_left_only"] > 0
    assert not list(Path(out.path).rglob("*.csv"))


@pytest.mark.parametrize("predicted", [[1, 2], [1, 2, 3, 4], [1, 2, 4]])
def test_skips_submission_with_missing_or_extra_row_ids(spark, out, predicted):
    template = table(
        spark, "row_id bigint, y double", [(row_id, 0.0) for row_id in (1, 2, 3)]
    )
    predictions = table(
        spark, "row_id bigint, model double", [(row_id, 0.5) for row_id in predicted]
    )
    submissions = write_submissions(template, predictions, ["model"], out)
    assert submissions.written == ()
    assert sorted(row.row_id for row in submissions.filled.collect()) == [1, 2, 3]


@pytest.mark.usefixtures("as_if_large")
def test_rerun_replaces_submission_and_sorts_by_row_id(spark, out):
    row_ids = np.random.default_rng(0).permutation(500).tolist()
    template = table(
        spark, "row_id bigint, y double", [(row_id, 0.0) for row_id in row_ids]
    )
    for scale in (1.0, 1e-7 / 3):
        pairs = [(row_id, row_id * scale) for row_id in row_ids]
        write_submissions(
            template, table(spark, "row_id bigint, m double", pairs), ["m"], out
        )
        assert read_submission(out, "m") == sorted(pairs)


def test_rerun_leaves_no_stale_submission_for_failed_model(spark, out):
    template = table(spark, "row_id bigint, y double", [(1, 0.0)])
    for row in [(1, 1.0, 2.0), (1, 3.0, None)]:
        predictions = table(spark, "row_id bigint, sound double, failing double", [row])
        write_submissions(template, predictions, ["sound", "failing"], out)
    assert read_submission(out, "sound") == [(1, 3.0)]
    assert read_submission(out, "failing") == []


def test_diagnostic_tables_match_their_manifest(spark, odd_dir, out):
    manifest = diagnostics.write_diagnostic_tables(spark, odd_dir, out.path).collect()
    assert sorted(row.figure for row in manifest) == [1, 1, 2, 3, 4, 5, 6]
    latest_run = (out / "figures").latest()
    for row in manifest:
        stored = spark.read.parquet((latest_run / row.table_name).path).toPandas()
        sum_column = diagnostics.FIGURE_TABLES[row.table_name][1]
        assert (row.n_rows, row.total) == (
            len(stored),
            pytest.approx(stored[sum_column].sum()),
        )
    box_plot_df = spark.read.parquet((latest_run / "target_box").path)
    assert_same_rows(box_plot_df, diagnostics.target_box(spark, odd_dir))


def test_diagnostic_tables_are_published_atomically(spark, odd_dir, out):
    def make_table_builders(run_id):
        return {
            name: partial(table, spark, f"{sum_column} int", [(run_id,)])
            for name, (_, sum_column) in diagnostics.FIGURE_TABLES.items()
        }

    def read_published_run_ids():
        paths = ((out.latest() / name).path for name in diagnostics.FIGURE_TABLES)
        return {spark.read.parquet(path).first()[0] for path in paths}

    diagnostics.write_figure_tables(odd_dir, out, make_table_builders(1))
    with pytest.raises(ZeroDivisionError):
        diagnostics.write_figure_tables(
            odd_dir, out, make_table_builders(2) | {"target_box": lambda: 1 / 0}
        )
    assert read_published_run_ids() == {1}
    diagnostics.write_figure_tables(odd_dir, out, make_table_builders(3))
    assert read_published_run_ids() == {3}
