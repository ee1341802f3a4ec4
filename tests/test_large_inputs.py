"""Strategies for large and skewed inputs give exact results and balance work across partitions."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest

from shelfcast.operators.bloom import BloomFilter
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.operators.ordering import number_rows, running_total
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.splits import assign_equal_folds
from shelfcast.plans import encoding, features, matrix
from shelfcast.session import BROADCAST_BYTES, RECOMMENDED_CONFIG
from tests.support import (
    column,
    table_with_row_ids,
    physical_plan,
    session_settings,
    table,
)

QUANTILE_FRACTIONS = {f"q{k}": Fraction(k, 10) for k in (0, 1, 5, 7, 10)}


@pytest.fixture
def skewed(spark):
    """Build rows with skewed keys: 1/3 share a hot key, 1/3 are null, the rest are unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('key', id) END AS key"
    return spark.range(6_000).selectExpr("id AS row_id", key_expr)


def make_edge_case_groups():
    rng = random.Random(2)
    return {
        "ordinary": [rng.gauss(0, 1) for _ in range(500)],
        "ties": [float(rng.randrange(3)) for _ in range(400)],
        "constant": [4.0] * 50,
        "crowded": [1e12, -1e9, *(1000 + rng.random() * 1e-6 for _ in range(300))],
        "extreme": [
            -1.7e308,
            1.7e308,
            5e-324,
            -0.0,
            0.0,
            *(i * 5e-324 for i in range(20)),
        ],
        "small": [3.0, 1.0],
    }


@pytest.mark.usefixtures("as_if_large")
def test_range_narrowing_gives_exact_quantiles(spark):
    groups = make_edge_case_groups()
    records = [
        (key, x, 1 + i % 3) for key, xs in groups.items() for i, x in enumerate(xs)
    ]
    df = table(
        spark,
        "key string, x double, n int",
        [*records, (None, 1, 1), ("none", None, 1)],
    )
    actual = exact_quantiles(
        df, "x", QUANTILE_FRACTIONS, ["key"], repeats="n"
    ).collect()
    assert {row.key for row in actual} == set(groups)
    for key, *quantiles in actual:
        values = [
            x for record_key, x, n in records if record_key == key for _ in range(n)
        ]
        expected = np.quantile(
            values, [float(fraction) for fraction in QUANTILE_FRACTIONS.values()]
        )
        np.testing.assert_allclose(quantiles, expected, rtol=1e-14, atol=1e-323)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_span_partitions(spark):
    rng = random.Random(4)
    distinct_values = rng.sample(range(9_000), 600)
    records = [(rng.choice("aaaabc"), x, rng.randrange(9)) for x in distinct_values]
    df = table(spark, "key string, x int, weight int", records)
    weights_by_key = defaultdict(list)
    for key, _, weight in sorted(records):
        weights_by_key[key].append(weight)

    assert column(number_rows(df, ["x"]), "position", order="x") == list(range(600))
    positions = [
        row.position for row in sorted(number_rows(df, ["x"], ["key"]).collect())
    ]
    assert positions == [
        i for weights in weights_by_key.values() for i in range(len(weights))
    ]
    totals = [
        row[3:] for row in sorted(running_total(df, "weight", ["x"], ["key"]).collect())
    ]
    assert totals == [
        (prefix_sum, sum(weights))
        for weights in weights_by_key.values()
        for prefix_sum in accumulate(weights[:-1], initial=0)
    ]


def test_small_lookup_is_broadcast(skewed):
    joined = Lookup.of_groups(skewed, ["key"], {"size": "count(*)"}).attach(skewed)
    assert "BroadcastHashJoin" in physical_plan(joined)
    assert "hashpartitioning" not in physical_plan(joined)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("times_the_limit", "is_sorted"), [(2, False), (50, True)])
def test_large_lookup_balances_hot_and_null_keys(
    spark, skewed, times_the_limit, is_sorted
):
    size_lookup = Lookup.of_groups(skewed, ["key"], {"size": "count(*)"})
    with session_settings(
        spark, {BROADCAST_BYTES.key: size_lookup.n_bytes // times_the_limit}
    ):
        joined = size_lookup.attach(skewed)
    assert "Broadcast" not in physical_plan(joined)
    assert ("Sort" in physical_plan(joined)) == is_sorted
    rows = joined.selectExpr("row_id", "size", "spark_partition_id() AS part").collect()
    assert [row.size for row in sorted(rows)] == [2_000, 1, None] * 2_000
    assert max(Counter(row.part for row in rows).values()) < 1.2 * len(rows) / 8


@pytest.mark.parametrize(
    ("n_keys", "max_bytes", "max_false_share"),
    [(0, 0, 0.0), (5_000, 1 << 20, 0.01), (BloomFilter.capacity(7_200), 7_200, 0.45)],
)
def test_bloom_filter_has_no_false_negatives(spark, n_keys, max_bytes, max_false_share):
    bloom_filter = BloomFilter.of(
        spark.range(n_keys), "xxhash64(id)", n_keys, max_bytes
    )
    passed = column(
        bloom_filter.mark(spark.range(n_keys + 10_000), "passed"), "passed", order="id"
    )
    assert all(passed[:n_keys])
    assert np.mean(passed[n_keys:]) <= max_false_share
    assert Lookup.of(bloom_filter.blocks, ["_block"]).n_bytes <= max_bytes


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("limit", "is_filtered"), [(500, False), (10_000, True), (1 << 20, False)]
)
def test_sparse_join_prefilter_does_not_change_results(
    spark, skewed, limit, is_filtered
):
    size_lookup = Lookup.of_groups(
        skewed.filter("row_id < 3000"), ["key"], {"size": "count(*)"}
    )
    with session_settings(spark, {BROADCAST_BYTES.key: limit}):
        joined = size_lookup.attach_sparsely(skewed)
    assert ("Union" in physical_plan(joined)) == is_filtered
    assert joined.columns == ["key", "row_id", "size"]
    assert (
        column(joined, "size") == [1_000, 1, None] * 1_000 + [1_000, None, None] * 1_000
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_and_composite_key_lookups_share_one_shuffle(spark, skewed):
    df = skewed.selectExpr("*", "row_id % 2 AS shop")
    lookups = [
        Lookup.of_groups(df, ["key", "shop"], {"in_shop": "count(*)"}),
        Lookup.of_groups(df, ["key"], {"size": "count(*)"}),
    ]
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with session_settings(spark, {config_key: RECOMMENDED_CONFIG[config_key]}):
        joined = join_lookups(df, lookups)
        assert physical_plan(joined).count("Exchange") == 1 + len(lookups)
        assert column(joined, "in_shop") == [1_000, 1, None] * 2_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_rows", [3, 1_207])
def test_equal_folds_are_balanced_and_independent_of_partitioning(spark, n_rows):
    df = table_with_row_ids(spark, "x int", [(0,)] * n_rows)
    folds = column(assign_equal_folds(df, "row_id", 10), "fold")
    expected_sizes = [n_rows // 10 + (fold < n_rows % 10) for fold in range(10)]
    assert [folds.count(fold) for fold in range(10)] == expected_sizes
    assert column(assign_equal_folds(df.repartition(3), "row_id", 10), "fold") == folds


def test_adjacent_rows_rarely_share_an_equal_size_fold(spark, data_dir):
    folds = column(encoding.equal_size_folds(spark, data_dir), "fold")
    assert 0.05 <= np.mean([left == right for left, right in pairwise(folds)]) <= 0.15


def test_model_matrix_plan_avoids_python_udfs_windows_and_nested_loops(spark, odd_dir):
    plan = physical_plan(matrix.model_matrix(spark, odd_dir))
    for node in ("Python", "Window", "NestedLoop", "Cartesian", "SinglePartition"):
        assert node not in plan


def test_job_prunes_unused_columns(spark, odd_dir):
    plan = physical_plan(features.item_price_stats(spark, odd_dir))
    assert plan.count("ReadSchema: struct<row_id:bigint,item_id:string>") == 2
