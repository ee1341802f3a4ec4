"""Exact maximum inner product search using dual cover trees over size-bounded blocks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shelfcast.functions.numeric import finite_or_null
from shelfcast.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from shelfcast.session import SHUFFLE_PARTITIONS
from shelfcast.storage.scratch import checkpoint_with_metrics

_MIN_BLOCK_ROWS = 2_048
_EXACT_IN_DOUBLE = 2.0**52
_EXACT_IN_BIGINT = 2.0**63 * (1 - 1e-9)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, the floor of `scale` times each component of `embedding`.

    Integers keep scores and ties exact regardless of summation order. Rows with a null id or
    embedding, or with a null or non-finite component, are dropped.
    """
    component = "CAST(x AS DOUBLE)"
    is_valid = f"vec_id IS NOT NULL AND forall(embedding, x -> {finite_or_null(component)} IS NOT NULL)"
    return embeddings.filter(is_valid).selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"transform(embedding, x -> floor({scale} * {component})) AS vector",
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_bytes: int = 24 << 20
) -> DataFrame:
    """Return up to `k` top candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs come from `quantize` and are hash-partitioned into blocks of up to `block_bytes`.
    Each task indexes a query block and a candidate block, and the per-block results are merged.
    Ties are broken by the smaller id, a query never matches its own id, and duplicate rows count
    once. Shorter vectors are zero-padded. The search fails if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries, query_dim = _stored(queries)
    candidates, n_candidates, candidate_dim = _stored(candidates)
    dim = max(query_dim, candidate_dim)
    block_rows = max(1, block_bytes // (8 * (dim + 2 * k)))
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    # Each block is replicated per block of the other side, so add blocks only to use idle tasks.
    partitions_per_query_block = (
        SHUFFLE_PARTITIONS.of(queries.sparkSession) // n_query_blocks
    )
    n_parallel_blocks = min(partitions_per_query_block, n_candidates // _MIN_BLOCK_ROWS)
    n_blocks = {
        "query_block": n_query_blocks,
        "data_block": max(1, n_parallel_blocks, math.ceil(n_candidates / block_rows)),
    }

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        columns = (
            _search(query_block, data_block, k, dim)
            if query_block and data_block
            else np.empty((3, 0), np.int64)
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    def group_by_block_pair(
        df: DataFrame, block_col: str, replica_col: str
    ) -> GroupedData:
        block_expr = (
            f"pmod(xxhash64(id, components), {n_blocks[block_col]}) AS {block_col}"
        )
        replica_expr = (
            f"explode(sequence(0L, {n_blocks[replica_col] - 1})) AS {replica_col}"
        )
        return df.selectExpr("*", block_expr, replica_expr).groupBy(*n_blocks)

    block_top_k = (
        group_by_block_pair(queries, "query_block", "data_block")
        .cogroup(group_by_block_pair(candidates, "data_block", "query_block"))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return block_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _stored(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Checkpoint the distinct rows and return them with their count and maximum dimension."""
    checkpointed, metrics = checkpoint_with_metrics(
        vectors.selectExpr("vec_id AS id", "vector AS components").distinct(),
        {"n_rows": "count(*)", "width": "coalesce(max(size(components)), 0)"},
    )
    return checkpointed, metrics["n_rows"], metrics["width"]


def _search(
    query_block: pa.Table, data_block: pa.Table, k: int, dim: int
) -> list[np.ndarray]:
    matrices = [
        _as_matrix(block["components"], dim) for block in (query_block, data_block)
    ]
    score_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    if score_bound >= _EXACT_IN_BIGINT:
        raise ValueError(
            "the inner products may exceed 64 bits; quantize with a smaller scale"
        )
    dtype = np.float64 if score_bound < _EXACT_IN_DOUBLE else np.int64
    query_tree, data_tree = (
        CoverTree.build(block["id"].to_numpy(), matrix.astype(dtype))
        for block, matrix in zip((query_block, data_block), matrices, strict=True)
    )
    result = DualTreeSearch(query_tree, data_tree, k)
    has_score = result.scores != NO_SCORE
    return [
        query_tree.ids[np.nonzero(has_score)[0]],
        result.ids[has_score],
        result.scores[has_score],
    ]


def _as_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), dim), np.int64)
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    return matrix
