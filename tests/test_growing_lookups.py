"""Join partition counts scale with input size so that tasks do not spill."""

import math
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.operators.step import Step, apply_steps_materialized
from shelfcast.session import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from tests.support import column, physical_plan, session_settings

SIZE_LIMIT_BYTES = 1024 * 1024


@pytest.fixture(autouse=True)
def one_small_partition(spark):
    with session_settings(
        spark, {BROADCAST_BYTES.key: SIZE_LIMIT_BYTES, SHUFFLE_PARTITIONS.key: 1}
    ):
        yield


def make_skewed_sales(spark, n_shops=7):
    """Build rows with skewed item keys: 1/6 share a hot key, 1/6 are null, the rest are unique."""
    return spark.range(0, 60_000, 1, 2).selectExpr(
        "id AS row_id",
        "CASE id % 6 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS item",
        f"nullif(id % {n_shops}, 1) AS shop",
    )


@pytest.mark.parametrize(
    ("n_shops", "needs_all_keys", "n_row_shuffles"),
    [(7, True, 1), (701, True, 2), (701, False, 1)],
)
def test_oversized_lookups_still_use_hash_joins(
    spark, n_shops, needs_all_keys, n_row_shuffles
):
    df = make_skewed_sales(spark, n_shops)
    size_lookup = Lookup.of_groups(df, ["item"], {"size": "count(*)"})
    pair_lookup = Lookup.of_groups(df, ["item", "shop"], {"first": "min(row_id)"})
    expected = df.join(size_lookup.table, "item", "left").join(
        pair_lookup.table, ["item", "shop"], "left"
    )
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with session_settings(spark, {config_key: needs_all_keys}):
        joined = join_lookups(df, [size_lookup, pair_lookup])
        plan = physical_plan(joined)
        actual = joined.selectExpr(
            *expected.columns, "spark_partition_id() AS part"
        ).collect()
    assert "Sort" not in plan
    assert plan.count("Exchange") == n_row_shuffles + 2
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, expected.collect())
    )
    partition_sizes = Counter(row.part for row in actual)
    assert len(partition_sizes) == math.ceil(
        (size_lookup.n_bytes + pair_lookup.n_bytes) / SIZE_LIMIT_BYTES
    )
    assert max(partition_sizes.values()) < 1.2 * len(actual) / len(partition_sizes)


def test_constant_join_key_adds_no_extra_shuffle(spark):
    df = spark.range(50_000).selectExpr("id AS row_id", "id AS item", "0L AS origin")
    lookup = Lookup.of_groups(df, ["item", "origin"], {"twice": "2 * max(row_id)"})
    joined = lookup.attach(df)
    assert "Sort" not in physical_plan(joined)
    assert physical_plan(joined).count("Exchange") == 2
    assert joined.columns == ["item", "origin", "row_id", "twice"]
    assert column(joined, "twice") == list(range(0, 100_000, 2))


def test_only_hot_keys_are_replicated_to_added_partitions(spark):
    df = make_skewed_sales(spark)
    plan = physical_plan(
        Lookup.of_groups(df, ["item"], {"size": "count(*)"}).attach(df)
    )
    hashes = df.selectExpr("item", "xxhash64(item)").distinct().collect()
    assert {
        item for item, key_hash in hashes if item is not None and str(key_hash) in plan
    } == {-1}


def test_materialized_rows_are_clustered_by_key_in_bounded_partitions(spark):
    df = spark.range(1_100_000).selectExpr("id AS row_id", "id % 25000 AS item")
    size_lookup = Lookup.of_groups(df, ["item"], {"_size": "count(*)"})
    result = apply_steps_materialized(
        df, [Step({"size": "_size"}, (size_lookup,))], ["row_id", "size"]
    )
    assert result.groupBy("size").count().collect() == [(44, 1_100_000)]
    items_per_file = [
        pq.read_table(path)["item"].to_pylist() for path in result.inputFiles()
    ]
    assert max(map(len, items_per_file)) < 500_000
    assert sum(1 for items in items_per_file for _ in groupby(items)) == 25_000
