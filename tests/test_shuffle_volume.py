"""Plans minimize shuffles and run them before wide columns are added."""

import pytest

from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranks import (
    fit_indexed_percentile_rank,
    fit_packed_percentile_rank,
    fit_percentile_rank,
)
from shelfcast.operators.step import Step, apply_steps
from shelfcast.session import BROADCAST_BYTES
from tests.support import physical_plan, session_settings


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("n_shops", "n_row_shuffles"), [(7, 1), (701, 2)])
def test_large_lookups_share_an_early_shuffle_across_steps(
    spark, n_shops, n_row_shuffles
):
    key_exprs = (
        "nullif(id % 300, 0) AS item",
        f"CAST(nullif(id % {n_shops}, 1) AS STRING) AS shop",
    )
    df = spark.range(3_000).selectExpr(
        "id AS row_id", *key_exprs, "nullif(id % 11, 0) AS weight"
    )
    fill_lookup = Lookup.of_groups(
        df, ["item"], {"_fill": "max(weight)"}, "weight IS NULL"
    )
    size_lookup = Lookup.of_groups(df, ["item"], {"_size": "count(*)"})
    pair_lookup = Lookup.of_groups(df, ["item", "shop"], {"_first": "min(row_id)"})
    steps = [
        Step({"weight": "coalesce(weight, _fill)"}, (fill_lookup,)),
        Step({"wide": "repeat(shop, 100)"}),
        Step({"size": "_size", "first": "_first"}, (size_lookup, pair_lookup)),
    ]
    result = apply_steps(df, steps)
    plan = physical_plan(result)
    assert plan.count("Exchange") == n_row_shuffles + 3
    assert plan.rindex("repeat(") < plan.index("Exchange")

    expected = df
    for lookup in (fill_lookup, size_lookup, pair_lookup):
        expected = expected.join(lookup.table, list(lookup.keys), "left")
    step_exprs = [sql for step in steps for sql in step.columns.values()]
    expected = expected.selectExpr("row_id", "item", "shop", *step_exprs)
    assert result.columns == [*df.columns, "wide", "size", "first"]
    assert sorted(result.collect()) == sorted(expected.collect())


@pytest.mark.usefixtures("as_if_large")
def test_lookup_runs_after_step_that_updates_its_join_key(spark):
    df = spark.range(500).selectExpr("id AS row_id", "id AS item")
    lookup = Lookup.of(df.selectExpr("item", "2 * item AS _twice"), ["item"])
    steps = [Step({"item": "499 - item"}), Step({"twice": "_twice"}, (lookup,))]
    assert all(
        row.twice == 2 * (499 - row.row_id) for row in apply_steps(df, steps).collect()
    )


def test_packed_ranks_are_exact_and_avoid_a_shuffle(spark):
    df = spark.range(6_000).selectExpr(
        "id AS row_id",
        "CAST(nullif(id % 4, 0) AS STRING) AS shop",
        "IF(id % 97 = 0, double('-0.0'), nullif(id % 701, 5) / 8D) AS price",
    )
    rank_args = df.filter("price != 2"), "price", ["shop"], "rank"
    baseline_step = fit_percentile_rank(*rank_args)
    with session_settings(
        spark, {BROADCAST_BYTES.key: baseline_step.lookups[0].n_bytes // 2}
    ):
        expected = baseline_step.apply(df)
        actual = apply_steps(df, fit_packed_percentile_rank(*rank_args)).select(
            expected.columns
        )
    assert "hashpartitioning" in physical_plan(expected)
    assert "hashpartitioning" not in physical_plan(actual)
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_rank_index_is_broadcast_at_twenty_bytes_per_value(spark):
    df = spark.range(6_000).selectExpr(
        "id AS row_id", "id % 2 AS shop", "id DIV 4 / 8D AS price"
    )
    rank_args = df, "price", ["shop"], "rank"
    expected = fit_percentile_rank(*rank_args).apply(df)
    with session_settings(spark, {BROADCAST_BYTES.key: 20 * 3_000}):
        actual = apply_steps(df, fit_indexed_percentile_rank(*rank_args)).select(
            expected.columns
        )
    assert "hashpartitioning" not in physical_plan(actual)
    assert sorted(actual.collect()) == sorted(expected.collect())
