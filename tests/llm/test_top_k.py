"""Test dual-tree top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.cover_tree import CoverTree, DualTreeSearch
from shelfcast.llm.top_k import quantize, top_inner_products
from tests.llm.corpora import run_sql
from tests.support import assert_same_rows, table


def make_quantized_vectors(spark, rows):
    embeddings = table(spark, "vec_id bigint, embedding array<double>", rows)
    return quantize(embeddings.selectExpr("*", "0 AS vector", "0 AS x", "0 AS score"))


def brute_force_top_k(rows, is_query, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in embedding]
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    for query_id in sorted(filter(is_query, vectors)):
        candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
        neg_scores = [
            -sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in candidate_ids
        ]
        for rank, (neg_score, vec_id) in enumerate(
            sorted(zip(neg_scores, candidate_ids))[:k], 1
        ):
            yield query_id, rank, vec_id, -neg_score


def test_job_matches_sql_reference(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.NEAREST_EMBEDDINGS, "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 4, 400])
def test_handles_ties_and_edge_case_vectors_across_blocks(spark, n_rows):
    rng = np.random.default_rng(0)
    edge_cases = [
        [0.0] * 3,
        [],
        [0.3],
        None,
        [0.1, None],
        [math.nan],
        [-math.inf],
        [1e6 + 0.001] * 3,
    ]
    values = [
        *edge_cases,
        *[[0.5, -0.25, 1e-9]] * 130,
        *(rng.integers(-3, 4, (262, 3)) / 7).tolist(),
    ]
    rows = [*enumerate(values, -7)][:n_rows]
    rows += [*rows[::50], (None, [9.0])]
    vectors = make_quantized_vectors(spark, rows)
    top_k_df = top_inner_products(
        vectors.filter("vec_id % 7 = 0"), vectors, k=5, block_bytes=5_200
    )
    assert sorted(top_k_df.collect()) == list(
        brute_force_top_k(rows, lambda vec_id: vec_id % 7 == 0, 5)
    )


def test_raises_when_scores_overflow_64_bits(spark):
    vectors = make_quantized_vectors(spark, [(0, [1e9]), (1, [1e9])])
    with pytest.raises(PythonException, match="exceed 64 bits"):
        top_inner_products(vectors, vectors).collect()


def test_clustered_vectors_are_mostly_pruned():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    centres *= 2_000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = np.floor(
        centres[rng.integers(60, size=8_000)] + rng.normal(0, 15, (8_000, 16))
    )
    ids = np.arange(len(points))
    data_tree = CoverTree.build(ids, points)
    query_tree = CoverTree.build(ids[::4], points[::4])
    for (start, end), centre, radius in zip(
        data_tree.members, data_tree.centres, data_tree.radii, strict=True
    ):
        assert (
            np.linalg.norm(data_tree.points[start:end] - centre, axis=1).max()
            <= radius + 1e-9
        )

    search = DualTreeSearch(query_tree, data_tree, k=10)
    scores = query_tree.points @ points.T
    scores[np.arange(len(scores)), query_tree.ids] = -np.inf
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :10]).all()
    assert search.n_scored < 0.15 * scores.size
