"""Sketch-based jobs stay within their rank error bounds, even on groups larger than the sketch."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators.step import Step, apply_steps
from shelfcast.plans import cleaning, diagnostics, features, inputs_sql
from shelfcast.plans.preparation import FeatureSettings, fit_preparation, read_listings
from tests.brute_force import index_by_row_key
from tests.odd_tables import make_edge_case_tables
from tests.support import run_sql, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables plus one hot item/outlet key with a third of its prices tied."""
    tables = make_edge_case_tables()
    rng = np.random.default_rng(5)
    hot_key_rows = [
        {
            "row_id": 10_000 + i,
            "item_id": "HOT1",
            "item_type": "Tea",
            "outlet_id": "S0",
            "item_weight": value if i % 9 else None,
            "list_price": 100 * value if i % 3 else 99.0,
            "target": value,
        }
        for i, value in enumerate(rng.lognormal(size=120_000).tolist())
    ]
    tables["train_rows"] += hot_key_rows
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(scope="module")
def listings(crowded_dir):
    return index_by_row_key(run_sql(crowded_dir, inputs_sql.LISTINGS).to_pandas())


def assert_near_quantile(estimate, values, fraction):
    values = values.dropna()
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (fraction + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (fraction - 0.001) * len(values) - 1


def test_deciles(spark, crowded_dir, listings):
    deciles = sorted(features.approx_price_deciles(spark, crowded_dir).collect())
    prices = listings["list_price"]
    cumulative_count = 0
    assert [row.decile for row in deciles] == list(range(1, 11))
    assert deciles[-1].upper_edge == prices.max()
    for row in deciles:
        assert_near_quantile(row.upper_edge, prices, row.decile / 10)
        cumulative_count += row.n_rows
        assert cumulative_count == (prices <= row.upper_edge).sum()


def test_price_ranks(spark, crowded_dir, listings):
    ranks = index_by_row_key(features.approx_price_rank_in_outlet(spark, crowded_dir))[
        "price_pct_in_outlet"
    ]
    exact_ranks = listings.groupby("outlet_id")["list_price"].rank(pct=True)
    np.testing.assert_allclose(ranks, exact_ranks, rtol=0, atol=0.005)
    ranked = (
        listings.assign(estimate=ranks)
        .dropna(subset="estimate")
        .sort_values("list_price")
    )
    assert ranked["estimate"].between(0, 1).all()
    assert ranked.groupby("outlet_id")["estimate"].is_monotonic_increasing.all()
    assert ranked.groupby(["outlet_id", "list_price"])["estimate"].nunique().max() == 1


def test_box_plot_summaries(spark, crowded_dir, listings):
    boxes = diagnostics.approx_target_box_by_outlet(spark, crowded_dir).collect()
    targets_by_outlet = dict(
        list(listings.dropna(subset="target").groupby("outlet_id")["target"])
    )
    assert sorted(box.outlet_id for box in boxes) == sorted(targets_by_outlet)
    for box in boxes:
        targets = targets_by_outlet[box.outlet_id]
        iqr_margin = 1.5 * (box.q3 - box.q1)
        for estimate, fraction in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
            assert_near_quantile(estimate, targets, fraction)
        inliers = targets[targets.between(box.q1 - iqr_margin, box.q3 + iqr_margin)]
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())
        assert (box.n_rows, box.n_outliers) == (
            len(targets),
            len(targets) - len(inliers),
        )


def test_weight_cascade(spark, crowded_dir, listings):
    imputed = index_by_row_key(cleaning.approx_weight_cascade(spark, crowded_dir))
    weights = listings["item_weight"]
    assert imputed["item_weight"][imputed["filled_from"] == "given"].equals(
        weights.dropna()
    )
    global_key = pd.Series(0, listings.index)
    levels = {
        "item": listings["item_id"],
        "type": listings["item_type"],
        "overall": global_key,
    }
    for level, keys in levels.items():
        impute_mask = weights.isna() & (weights.groupby(keys).transform("count") > 0)
        assert impute_mask.any() and impute_mask.equals(imputed["filled_from"] == level)
        for key, fill_values in imputed["item_weight"][impute_mask].groupby(keys):
            [median] = set(fill_values)
            assert_near_quantile(median, weights[keys == key], 0.5)
        weights = weights.mask(impute_mask, imputed["item_weight"])


def test_sketch_based_features_rank_unseen_price(spark, odd_dir):
    listings = read_listings(spark, odd_dir)
    fitted = fit_preparation(listings, FeatureSettings(sketch_accuracy=10_000))
    outlet_df = listings.where("outlet_id = 'S0' AND list_price IS NOT NULL")
    expected_rank = np.mean([row.list_price < 123.456 for row in outlet_df.collect()])
    repriced = apply_steps(outlet_df, [Step({"list_price": "123.456D"}), *fitted.steps])
    assert repriced.first().price_pct_in_outlet == pytest.approx(
        expected_rank, abs=0.01
    )
