"""Test SimHash fingerprints, vantage-point trees and clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import (
    SimHashConfig,
    find_near_duplicates,
    find_near_duplicate_pairs,
)
from shelfcast.llm.vantage_tree import (
    HammingMetric,
    ShardTree,
    find_close_pairs,
    spanning_pairs,
)
from tests.llm.corpora import (
    make_documents,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
)
from tests.support import table


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_clusters(rows):
    """Return (doc_id, fingerprint, cluster's min fingerprint, cluster's min doc_id) per row."""
    fingerprints = [fingerprint(text) for _, text, _ in rows]
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 3
    )
    roots = reference_connected_components(fingerprints, edges)
    min_ids = {}
    for (doc_id, _, _), fp in zip(rows, fingerprints, strict=True):
        if doc_id is not None:
            min_ids[roots[fp]] = min(doc_id, min_ids.get(roots[fp], doc_id))
    return [
        (row[0], fp, roots[fp], min_ids.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


def make_random_walk_fingerprints(n_walks, n_steps):
    """Generate distinct fingerprints, many within a small Hamming distance of each other."""
    rng, values = random.Random(1), set()
    for _ in range(n_walks):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            values.add(value)
    return np.sort(np.array(list(values), np.uint64).view(np.int64))


def brute_force_close_pairs(points, max_distance):
    return {
        (i, i + 1 + int(offset))
        for i, point in enumerate(points)
        for offset in np.flatnonzero(
            np.bitwise_count((points[i + 1 :] ^ point).view(np.uint64)) <= max_distance
        )
    }


def make_near_duplicates():
    words, rows = prose("near", 900).split(), []
    for doc_id in range(100, 160):
        words[doc_id * 37 % 900] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words), "a"))
    return [
        *rows,
        *((doc_id, prose("copied").upper(), "b") for doc_id in range(200, 240)),
    ]


def test_job_matches_brute_force(spark, corpus, tmp_path):
    make_documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.near_duplicate_groups(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, _, min_id in reference_clusters(corpus)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "others", [[], make_edge_case_rows()], ids=["unique_ids", "odd_ids"]
)
def test_deduplication_keeps_one_row_per_cluster(spark, others):
    rows = [*make_near_duplicates(), *others]
    docs = make_documents(spark, rows)
    deduplicated_df = find_near_duplicates(docs).keep_one_per_group()
    assert deduplicated_df.columns == docs.columns
    canonical_ids = {root: min_id for _, _, root, min_id in reference_clusters(rows)}
    assert (
        len(canonical_ids) < len({fp for _, fp, _, _ in reference_clusters(rows)}) - 10
    )
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(zip(canonical_ids.values()))


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_pairs_across_shards_and_tiles(spark):
    # Fingerprints with an identical 32-bit half cannot be partitioned by that half's tree.
    points = np.unique(
        [
            *make_random_walk_fingerprints(150, 12),
            *(make_random_walk_fingerprints(60, 12) << 32),
        ]
    )
    fingerprints_df = table(
        spark, "fingerprint bigint", [(None,), *zip(points.tolist() * 2)]
    )
    actual = (
        find_near_duplicate_pairs(fingerprints_df, SimHashConfig(max_shard_points=300))
        .select("low", "high")
        .collect()
    )
    expected = [
        (points[low], points[high]) for low, high in brute_force_close_pairs(points, 3)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trees_find_every_close_pair(max_distance):
    points = make_random_walk_fingerprints(200, 15)
    metrics = HammingMetric.halves(max_distance)
    batches = [
        batch
        for metric in metrics
        for batch in find_close_pairs(points, metric, max_distance)
    ]
    expected = brute_force_close_pairs(points, max_distance)
    assert {pair for batch in batches for pair in zip(*batch, strict=True)} == expected
    roots = reference_connected_components(range(len(points)), expected)
    low, high = spanning_pairs(len(points), iter(batches))
    assert dict(zip(high, low, strict=True)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_shards_are_balanced_with_bounded_replication():
    points = make_random_walk_fingerprints(20_000, 1)
    tree = ShardTree.fit(HammingMetric.halves(3)[0], points[::16], leaf_points=64)
    sizes = np.bincount(np.concatenate([shards for shards, _ in tree.route(points)]))
    assert sizes.max() < 2 * 16 * 64 and sizes.sum() < 2.5 * len(points)


def test_connected_components_on_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(700, 1100) if leaf != 900),
    ]
    edges += [rng.sample(range(200, 600), 2) for _ in range(250)]
    components_df = connected_components(
        table(spark, "low bigint, high bigint", map(sorted, edges))
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
