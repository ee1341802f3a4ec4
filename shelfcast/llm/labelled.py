"""Shared helpers for the two text classifiers: bounded training samples and single-pass scoring."""

from __future__ import annotations

import math
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from shelfcast.llm.corpus import DOC_ID, TEXT, limit_text_batches, broadcast_model
from shelfcast.operators.frames import aggregate

# Selects the 20% of documents held out for evaluating accuracy.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"


class TextModel(Protocol):
    def probability(self, text: str) -> float:
        """Return the probability that the full text has label 1."""


def sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return a seeded sample of up to `max_rows` labelled documents with their full text.

    The output columns are doc_id, draw, label and text. `labels` has `doc_id` and `label`; rows
    with a null id or a label other than 0 or 1 are ignored. Rows are deduplicated by id, keeping
    the maximum label and text. Null text is treated as an empty string.
    """
    valid_labels_df = labels.filter("label IN (0, 1)").selectExpr(
        DOC_ID, "CAST(label AS INT) AS label"
    )
    texts_df = docs.selectExpr(DOC_ID, f"{TEXT} AS text")
    sampled_df = (
        aggregate(valid_labels_df, ["doc_id"], {"label": "max(label)"})
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .selectExpr("*", f"xxhash64({seed}L, doc_id) AS draw")
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    labelled_df = texts_df.join(broadcast(sampled_df), "doc_id")
    return aggregate(labelled_df, ["doc_id", "draw", "label"], {"text": "max(text)"})


def score_documents(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return `doc_id` and `score` per row, including duplicates. Scores depend only on the text."""
    limit_text_batches(docs.sparkSession)
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.probability(text.as_py()) for text in texts], pa.float64()
        )

    return docs.select(
        expr(DOC_ID), arrow_udf(score_batch, "double")(expr(TEXT)).alias("score")
    )
