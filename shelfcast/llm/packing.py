"""Pack examples into training sequences under multiple capacity constraints.

Each example uses capacity in three dimensions: tokens, segments and loss tokens. This is vector
bin packing, solved with the dot-product heuristic (Panigrahy et al., 2011) within fixed-size random
pools, so the work scales linearly and stays balanced regardless of source skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.llm.corpus import (
    DOC_ID,
    TEXT_BYTES,
    wrap_rows,
    limit_text_batches,
    broadcast_model,
)
from shelfcast.llm.tokens import ID_BYTES, Encoder, packed_ids
from shelfcast.operators.frames import aggregate
from shelfcast.storage.scratch import checkpoint_with_count

_PIECE_NUMBERS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_NUMBERS), ("ids", pa.binary())]
)
_SEQUENCE_BITS = 24


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_examples(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits,
    prompt: str = "''",
) -> DataFrame:
    """Tokenize each row into chunks with doc_id, start, length, loss_tokens, doc_tokens and ids.

    An example consists of the tokens of the `prompt` expression, which are masked from the loss,
    followed by the `text` tokens and `eos_id`. It is split only if it exceeds a limit on its own.
    `ids` holds little-endian 32-bit integers, of which the last `loss_tokens` contribute to the
    loss. Null strings are treated as empty, so a row with no prompt or text yields only `eos_id`.
    Duplicate rows produce separate examples, and null ids are preserved.
    """
    limit_text_batches(docs.sparkSession)
    encoder_bc = broadcast_model(docs.sparkSession, Encoder(tokenizer_path))

    def split_example(
        doc_id: int | None, prompt_ids: bytes, text_ids: bytes
    ) -> Iterator[tuple]:
        ids = prompt_ids + text_ids + packed_ids([eos_id])
        n_prompt_tokens = len(prompt_ids) // ID_BYTES
        n_tokens = len(ids) // ID_BYTES
        start = 0
        while start < n_tokens:
            loss_start = max(start, n_prompt_tokens)
            end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
            chunk_ids = ids[start * ID_BYTES : end * ID_BYTES]
            yield doc_id, start, end - start, max(
                0, end - loss_start
            ), n_tokens, chunk_ids
            start = end

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_ids, *text_columns = batch.to_pydict().values()
            examples = zip(
                doc_ids, *map(encoder_bc.value.encode, text_columns), strict=True
            )
            chunks = [
                chunk for example in examples for chunk in split_example(*example)
            ]
            yield pa.record_batch(list(zip(*chunks, strict=True)), _PIECE_SCHEMA)
        pa.default_memory_pool().release_unused()

    prompt_bytes = f"CAST(coalesce({prompt}, '') AS BINARY) AS prompt"
    examples_df = docs.selectExpr(DOC_ID, prompt_bytes, f"{TEXT_BYTES} AS text")
    numeric_fields_ddl = ", ".join(f"{name} bigint" for name in _PIECE_NUMBERS)
    return examples_df.mapInArrow(tokenize, f"{numeric_fields_ddl}, ids binary")


def pack_pieces(
    chunks: DataFrame,
    limits: SequenceLimits,
    pool_size: int = 2048,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    Chunks must have `length` and `loss_tokens` within the limits. Other columns are preserved, and
    existing assignments are overwritten. Chunks are checkpointed and then hashed by row id into
    pools of about `pool_size`, which spreads out duplicate rows and keeps task retries
    deterministic. Ties are broken by lowest row id. Empty input produces empty output.
    """
    temp_columns = {
        "length": "length",
        "loss_tokens": "loss_tokens",
        "serial": "monotonically_increasing_id()",
    }
    checkpointed_df, n_chunks = checkpoint_with_count(
        wrap_rows(chunks.drop("sequence_id", "offset"), temp_columns)
    )
    n_pools = max(1, math.ceil(n_chunks / pool_size))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        demands = np.array(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        bins, offsets = place_by_dot_product(demands, np.array(astuple(limits)))
        sequence_ids = (key[0].as_py() << _SEQUENCE_BITS) + bins
        return pa.table(
            {"_row": pool["_row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType([checkpointed_df.schema["_row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pooled_df = checkpointed_df.selectExpr(
        "*", f"pmod(xxhash64({seed}L, serial), {n_pools}) AS pool"
    )
    packed_df = pooled_df.groupBy("pool").applyInArrow(pack_pool, output_schema)
    return packed_df.select("_row.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to the token limit and ordered `segments`.

    Attention and loss masks can be derived from each segment's offset, length and loss_tokens.
    """
    chunks_agg = "sort_array(collect_list(struct(offset, doc_id, start, length, loss_tokens, ids)))"
    totals = {"n_tokens": "sum(length)", "loss_tokens": "sum(loss_tokens)"}
    ids_expr = "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))"
    n_pad_tokens = f"CAST({limits.tokens} - n_tokens AS INT)"
    segment_expr = (
        "struct(part.offset, part.doc_id, part.start, part.length, part.loss_tokens)"
    )
    return aggregate(
        packed_df, ["sequence_id"], {"parts": chunks_agg, **totals}
    ).selectExpr(
        "sequence_id",
        f"concat({ids_expr}, unhex(repeat('{packed_ids([pad_id]).hex()}', {n_pad_tokens}))) AS ids",
        *totals,
        f"transform(parts, part -> {segment_expr}) AS segments",
    )


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin index and offset in the first dimension.

    `demands` has one row per dimension. Of the items that fit the current bin, the next one chosen
    maximizes the dot product of its demand and the remaining capacity, both normalized by total
    capacity. A new bin is opened when no item fits. A bin that is low on one resource therefore
    favours items that use little of it.
    """
    if not ((demands >= 0) & (demands <= capacity[:, None])).all():
        raise ValueError("a piece exceeds the limits by itself, or its size is missing")
    scaled_demands = demands / capacity[:, None].astype(float) ** 2
    bins, offsets = np.full((2, demands.shape[1]), -1)
    current_bin, remaining = 0, capacity
    for _ in range(len(bins)):
        fits = (bins < 0) & (demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining = capacity
            fits = bins < 0
        best_item = np.where(
            fits, (scaled_demands * remaining[:, None]).sum(axis=0), -1
        ).argmax()
        bins[best_item], offsets[best_item] = current_bin, capacity[0] - remaining[0]
        remaining = remaining - demands[:, best_item]
    return bins, offsets
