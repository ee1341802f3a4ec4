"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact vantage-point tree join.

Fingerprints are deduplicated first, so identical copies become a single point. The top levels of
the trees partition the points into shards that overlap at their boundaries, and each task builds
the subtree for its shard. Finding the edges never shuffles document text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import (
    DOC_ID,
    TEXT_BYTES,
    wrap_rows,
    limit_text_batches,
    unwrap_rows,
    broadcast_model,
)
from shelfcast.llm.vantage_tree import (
    HammingMetric,
    ShardTree,
    find_close_pairs,
    spanning_pairs,
)
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.session import SHUFFLE_PARTITIONS
from shelfcast.storage.scratch import checkpoint, checkpoint_with_count

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_MIN_SHARD_POINTS = 1_024
_SAMPLES_PER_SHARD = 64


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts match if their fingerprints differ in at most `max_distance` bits.

    The last two fields only affect load balancing: `max_shard_points` is the approximate limit on
    fingerprints per task, and `max_sample` caps the sample used to fit the shard boundaries.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_shard_points: int = 2_000_000
    max_sample: int = 2_000_000

    def fingerprint(self, text_bytes: str) -> Column:
        """Compute the fingerprint of a full UTF-8 text as a signed 64-bit integer."""
        width = self.shingle_words

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [_fingerprint(text.as_py(), width) for text in texts], pa.int64()
            )

        return arrow_udf(fingerprint_batch, "bigint")(expr(text_bytes)).alias(
            "fingerprint"
        )


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate groups. `shared` maps fingerprints to groups, for multi-row groups only."""

    docs: DataFrame
    settings: SimHashConfig
    prints: DataFrame
    shared: Lookup

    def membership(self) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` (the group's minimum id) per input row.

        Null ids are ignored, so `component_id` is null only if every id in the group is null.
        """
        return self._labelled(self.prints).select(
            "doc_id", "fingerprint", "component_id"
        )

    def keep_one_per_group(self) -> DataFrame:
        """Return each group's row with the minimum id, unchanged. Only one row is kept on ties."""
        is_canonical = "doc_id <=> component_id"
        aggs = {"n_rows": "count(*)", "leads": f"any({is_canonical})"}
        by_id = aggregate(self._labelled(self.prints), ["doc_id"], aggs)
        # Most ids identify a single retained row, so the lookup only needs the remaining ids.
        flagged_ids = checkpoint(
            by_id.filter("doc_id IS NULL OR n_rows > 1 OR NOT leads")
        )
        wrapped = wrap_rows(self.docs, {"doc_id": "CAST(doc_id AS BIGINT)"})
        joined = Lookup.of(flagged_ids, ["doc_id"]).attach_sparsely(wrapped)
        unflagged = joined.filter("doc_id IS NOT NULL AND leads IS NULL").select("_row")
        if flagged_ids.filter("leads").isEmpty():
            return unwrap_rows(unflagged)
        ambiguous = joined.filter("doc_id IS NULL OR leads").select(
            "_row", "doc_id", "_row.text"
        )
        tied = self._labelled(
            ambiguous.select("*", self.settings.fingerprint(TEXT_BYTES))
        )
        deduped = aggregate(
            tied.filter(is_canonical), ["root"], {"_row": "min_by(_row, to_json(_row))"}
        )
        return unwrap_rows(unflagged.union(deduped.select("_row")))

    def _labelled(self, df: DataFrame) -> DataFrame:
        return self.shared.attach(df).withColumns(
            {
                "root": coalesce("root", "fingerprint"),
                "component_id": coalesce("component_id", "doc_id"),
            }
        )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> NearDuplicates:
    """Group documents into connected components of near-duplicates.

    Words are ASCII-lowercased and shingled, keeping duplicates. A text shorter than the shingle
    width forms a single shingle. Null or blank text has fingerprint 0 and is matched like any
    other. Empty input produces no groups.
    """
    limit_text_batches(docs.sparkSession)
    fingerprints = checkpoint(docs.select(expr(DOC_ID), config.fingerprint(TEXT_BYTES)))
    points, n_points = checkpoint_with_count(
        aggregate(
            fingerprints,
            ["fingerprint"],
            {"first_id": "min(doc_id)", "n_rows": "count(*)"},
        )
    )
    roots = connected_components(_find_edges(points, n_points, config, spanning=True))
    with_roots = points.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = checkpoint(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    aggs = {"component_id": "min(first_id)", "group_rows": "sum(n_rows)"}
    groups = Lookup.of(
        aggregate(members, ["root"], aggs).filter("group_rows > 1"), ["root"]
    )
    duplicates = groups.attach(members).filter("group_rows > 1")
    lookup = Lookup.of(
        duplicates.select("fingerprint", "root", "component_id"), ["fingerprint"]
    )
    return NearDuplicates(docs, config, fingerprints, lookup)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `low`, `high` and `distance` per matching pair of distinct, non-null fingerprints."""
    points, n_points = checkpoint_with_count(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    pairs = _find_edges(points, n_points, config, spanning=False).distinct()
    return pairs.selectExpr("*", "bit_count(low ^ high) AS distance")


def _find_edges(
    points: DataFrame, n_points: int, config: SimHashConfig, spanning: bool
) -> DataFrame:
    """Find matching pairs in each shard. If `spanning`, emit at most one per point and shard."""
    max_distance = config.max_distance
    metrics = HammingMetric.halves(max_distance)

    def search_shard(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        pairs = find_close_pairs(
            values, metrics[shard["tree"][0].as_py()], max_distance
        )
        edges = [spanning_pairs(len(values), pairs)] if spanning else list(pairs)
        low, high = values[np.concatenate([np.empty((2, 0), np.int64), *edges], axis=1)]
        return pa.table({"low": low, "high": high})

    n_tasks = SHUFFLE_PARTITIONS.of(points.sparkSession)
    points_per_task = max(
        _MIN_SHARD_POINTS, math.ceil(len(metrics) * n_points / n_tasks)
    )
    shard_size = min(points_per_task, math.ceil(config.max_shard_points / 2))
    n_samples = min(config.max_sample, _SAMPLES_PER_SHARD * n_points // shard_size)
    sharded = _assign_shards(
        points, metrics, _sample_fingerprints(points, n_samples, n_points)
    )
    tiled = _tile_large_shards(checkpoint(sharded), 2 * shard_size)
    return tiled.groupBy("tree", "shard", "tile").applyInArrow(
        search_shard, "low bigint, high bigint"
    )


def _sample_fingerprints(
    points: DataFrame, n_samples: int, n_points: int
) -> np.ndarray:
    sample = points.filter(
        f"pmod(xxhash64(fingerprint), {max(1, n_points)}L) < {n_samples}"
    )
    return np.sort(
        sample.select("fingerprint").limit(n_samples).toArrow()[0].to_numpy()
    )


def _assign_shards(
    points: DataFrame, metrics: list[HammingMetric], sample: np.ndarray
) -> DataFrame:
    """Assign fingerprints to shards, replicating those near a boundary to the adjacent shards."""
    fitted_trees = [
        ShardTree.fit(metric, sample, _SAMPLES_PER_SHARD) for metric in metrics
    ]
    broadcast_trees = broadcast_model(points.sparkSession, fitted_trees)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(broadcast_trees.value):
                for shards, values in tree.route(batch["fingerprint"].to_numpy()):
                    columns = [np.full(len(values), tree_id, np.int32), shards, values]
                    yield pa.record_batch(columns, ["tree", "shard", "fingerprint"])

    schema = "tree int, shard bigint, fingerprint bigint"
    return points.select("fingerprint").mapInArrow(route_batches, schema)


def _tile_large_shards(sharded: DataFrame, max_points: int) -> DataFrame:
    """Hash-bucket oversized shards the tree could not split, with one `tile` per bucket pair."""
    bucket_count_agg = {"n_parts": f"CAST(ceil(2 * count(*) / {max_points}) AS INT)"}
    oversized = aggregate(sharded, ["tree", "shard"], bucket_count_agg).filter(
        "n_parts > 2"
    )
    joined = Lookup.of(oversized, ["tree", "shard"]).attach(sharded)
    tiles = """transform(array_remove(sequence(0L, n_parts - 1), part),
        other -> least(part, other) * n_parts + greatest(part, other))"""
    return joined.selectExpr(
        "*", "pmod(xxhash64(shard, fingerprint), n_parts) AS part"
    ).selectExpr(
        "tree", "shard", "fingerprint", f"explode(coalesce({tiles}, array(0L))) AS tile"
    )


def _fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    width = min(width, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        columns = (
            words[offset + i : offset + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        shingles = map(b" ".join, zip(*columns, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
