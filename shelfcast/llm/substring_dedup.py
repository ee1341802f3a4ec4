"""Exact substring deduplication using two-level prefix-free parsing.

The coarse level runs in Spark. Rolling-hash triggers split each text into long, overlapping
phrases, and a single aggregation builds the corpus dictionary with one entry per distinct phrase.
Every substring of a repeated phrase is a duplicate. Distinct phrases can share a substring only if
they share an anchor, so they are sharded by anchor. Within a shard, the fine level re-parses them
and combines the suffix arrays of the dictionary and the parse into corpus order (`prefix_free`).

If an anchor is too frequent to fit in one shard, its phrases are split again with longer anchors.
The longest anchor is the full substring, so the recursion terminates and no substring is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfcast.functions.sql import to_select_exprs
from shelfcast.llm.corpus import (
    DOC_ID,
    TEXT,
    TEXT_BYTES,
    let,
    limit_text_batches,
    materialize_parquet,
)
from shelfcast.llm.prefix_free import split_long_phrases, unique_start_mask
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.storage.scratch import checkpoint_with_metrics

# Composite key that identifies a text even when ids are null or duplicated.
_TEXT_KEY = {
    "text_id": "coalesce(CAST(doc_id AS BIGINT), 0)",
    "text_hash": f"xxhash64({TEXT})",
}
# A piece is either a full text or the phrase starting at byte offset `origin` within a text.
_PIECE_KEY = (*_TEXT_KEY, "origin")
_PHRASE_COLUMNS = ("start", "n_starts", "anchor", "n_copies")
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_RUN_COLUMNS = (*_TEXT_KEY, "start", "n_starts")
_PIECES_PER_BATCH = 256


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate size in bytes (`length`) and target phrases per shard (`shard_phrases`)."""

    length: int = 400
    shard_phrases: int = 1_000

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError("a repeat must be at least two bytes long")

    @property
    def anchor_lengths(self) -> tuple[int, ...]:
        return self.length // 2, self.length - self.length // 16, self.length


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes for each input row.

    A byte of the UTF-8 text is removed if any `length`-byte substring covering it also occurs
    elsewhere in the input, in the same text or another. All occurrences are removed, including the
    first. Spans are maximal and end-exclusive, and may split a character, so `kept` is binary. Null
    text is treated as empty, texts shorter than `length` are unchanged, and identical rows count as
    duplicates of each other. Phrases are compared by 128-bit hash.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.selectExpr(DOC_ID, "text").selectExpr(
        "doc_id", *to_select_exprs(_TEXT_KEY), "0L AS origin", f"{TEXT_BYTES} AS bytes"
    )
    unique_runs = reduce(
        DataFrame.union, _find_unique_runs(texts, config, config.anchor_lengths)
    )
    with_spans = _find_duplicate_spans(
        texts, unique_runs, config.length
    ).attach_sparsely(texts)
    kept_segments_expr = """zip_with(array_prepend(removed.end, 0L), array_append(removed.start, n_bytes),
        (start, end) -> CAST(substring(bytes, start + 1, end - start) AS STRING))"""
    return with_spans.selectExpr(
        "doc_id",
        "CAST(length(bytes) AS BIGINT) AS n_bytes",
        "coalesce(spans, array()) AS removed",
        "bytes",
    ).selectExpr(
        "* EXCEPT (bytes)",
        f"CAST(array_join({kept_segments_expr}, '') AS BINARY) AS kept",
    )


def _find_unique_runs(
    pieces: DataFrame, config: SubstringDedupConfig, anchor_lengths: Sequence[int]
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs of consecutive offsets at which unique substrings start."""
    anchor_length, *remaining_lengths = anchor_lengths
    dictionary = _build_phrase_dictionary(pieces, config.length, anchor_length)
    anchor_stats = aggregate(
        dictionary, ["anchor"], {"n_phrases": "count(*)", "least": "min(n_copies)"}
    )
    shared_anchors = anchor_stats.filter("n_phrases > 1 AND least = 1").drop("least")
    entries = Lookup.of(shared_anchors, ["anchor"]).attach(dictionary)
    unique_entries = entries.filter("n_phrases IS NULL AND n_copies = 1")
    yield unique_entries.selectExpr(*_TEXT_KEY, "origin + start AS start", "n_starts")

    is_skewed = f"n_phrases > {config.shard_phrases}" if remaining_lengths else "false"
    candidates, metrics = checkpoint_with_metrics(
        entries.filter("n_phrases IS NOT NULL").selectExpr(
            "*", f"{is_skewed} AS crowded"
        ),
        {"n_crowded": "count_if(crowded)", "n_sortable": "count_if(NOT crowded)"},
    )
    phrases = _attach_phrase_bytes(candidates, pieces, config.length)
    if metrics["n_sortable"]:
        n_shards = math.ceil(metrics["n_sortable"] / config.shard_phrases)
        yield _sort_in_shards(phrases.filter("NOT crowded"), config.length, n_shards)
    if metrics["n_crowded"]:
        yield from _find_unique_runs(
            phrases.filter("crowded"), config, remaining_lengths
        )


def _build_phrase_dictionary(
    pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the anchor, occurrence count and one location of each distinct long phrase."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PIECES_PER_BATCH):
                yield _extract_phrases(
                    batch.slice(offset, _PIECES_PER_BATCH), length, anchor_length
                )

    n_copies_expr = "n_copies" if "n_copies" in pieces.columns else "1L AS n_copies"
    parsed = pieces.selectExpr(*_PIECE_KEY, n_copies_expr, "bytes").mapInArrow(
        parse_batches, _bigint_schema([*_PIECE_KEY, *_PHRASE_COLUMNS, *_DIGEST_COLUMNS])
    )
    location_aggs = {
        name: f"first({name})" for name in (*_PIECE_KEY, "start", "n_starts")
    }
    merged = aggregate(
        parsed,
        ["anchor", *_DIGEST_COLUMNS],
        {**location_aggs, "n_copies": "sum(n_copies)"},
    )
    return materialize_parquet(merged.drop(*_DIGEST_COLUMNS), "phrase-dictionary")


def _extract_phrases(
    pieces: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    phrases_by_digest: dict[bytes, list[int]] = {}
    for row, piece in enumerate(pieces.select(["bytes", "n_copies"]).to_pylist()):
        text = piece["bytes"]
        for start, n_starts, anchor_start in split_long_phrases(
            text, length, anchor_length
        ):
            digest = xxhash.xxh3_128_digest(text[start : start + n_starts + length - 1])
            anchor = (
                xxhash.xxh3_64_intdigest(
                    text[anchor_start : anchor_start + anchor_length]
                )
                >> 1
            )
            phrases_by_digest.setdefault(digest, [row, start, n_starts, anchor, 0])[
                -1
            ] += piece["n_copies"]
    rows, *phrase_columns = (
        np.array(list(phrases_by_digest.values()), np.int64)
        .reshape(-1, 1 + len(_PHRASE_COLUMNS))
        .T
    )
    digests = (
        np.frombuffer(b"".join(phrases_by_digest), "<i8")
        .reshape(-1, len(_DIGEST_COLUMNS))
        .T
    )
    keys = [pieces[name].take(rows) for name in _PIECE_KEY]
    return pa.record_batch(
        [*keys, *phrase_columns, *digests],
        [*_PIECE_KEY, *_PHRASE_COLUMNS, *_DIGEST_COLUMNS],
    )


def _attach_phrase_bytes(
    entries: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    """Convert dictionary entries to standalone pieces that include the phrase bytes."""
    phrase_aggs = {
        "phrases": f"collect_list(struct({', '.join(_PHRASE_COLUMNS)}, crowded))"
    }
    phrase_lookup = Lookup.of_groups(entries, _PIECE_KEY, phrase_aggs)
    joined = phrase_lookup.attach_sparsely(pieces.select(*_PIECE_KEY, "bytes"))
    phrases_expr = f"""transform(phrases, own -> struct(
        origin + own.start AS origin, own.anchor, own.n_copies, own.crowded,
        substring(bytes, own.start + 1, own.n_starts + {length - 1}) AS bytes))"""
    phrases = materialize_parquet(
        joined.selectExpr(*_TEXT_KEY, f"inline({phrases_expr})"), "phrases"
    )
    # Duplicate input rows each emit the same phrases, so deduplicate those.
    return phrases.filter("n_copies = 1").union(
        phrases.filter("n_copies > 1").distinct()
    )


def _sort_in_shards(phrases: DataFrame, length: int, n_shards: int) -> DataFrame:
    def find_shard_runs(shard: pa.Table) -> pa.Table:
        texts = shard["bytes"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        is_unique = unique_start_mask(texts, length) & np.repeat(
            shard["n_copies"].to_numpy() == 1, sizes
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(sizes.cumsum(), starts, side="right")
        shifts = shard["origin"].to_numpy() - (sizes.cumsum() - sizes)
        keys = [shard[name].take(rows) for name in _TEXT_KEY]
        return pa.table(
            [*keys, starts + shifts[rows], ends - starts], list(_RUN_COLUMNS)
        )

    sharded = phrases.selectExpr("*", f"pmod(anchor, {n_shards}) AS shard")
    return sharded.groupBy("shard").applyInArrow(
        find_shard_runs, _bigint_schema(_RUN_COLUMNS)
    )


def _find_duplicate_spans(
    texts: DataFrame, unique_runs: DataFrame, length: int
) -> Lookup:
    """Derive duplicate spans from the gaps between unique runs, omitting texts that have none."""
    substring_counts = texts.selectExpr(
        *_TEXT_KEY, f"length(bytes) - {length - 1}L AS n_strings"
    )
    run_ranges = unique_runs.selectExpr(
        *_TEXT_KEY, "struct(start, start + n_starts AS end) AS run"
    )
    runs_by_text = aggregate(
        run_ranges.unionByName(
            substring_counts.filter("n_strings > 0"), allowMissingColumns=True
        ),
        list(_TEXT_KEY),
        {"runs": "sort_array(collect_list(run))", "n_strings": "max(n_strings)"},
    )
    covered_expr = f"""filter(
        zip_with(array_prepend(runs.end, 0L), array_append(runs.start, n_strings),
            (start, end) -> struct(start, end + {length - 1} AS end)),
        span -> span.end - span.start >= {length})"""
    merged_expr = """zip_with(
        filter(covered, (span, i) -> (get(covered, i - 1).end >= span.start) IS NOT TRUE),
        filter(covered, (span, i) -> (span.end >= get(covered, i + 1).start) IS NOT TRUE),
        (opening, closing) -> struct(opening.start, closing.end))"""
    spans_expr = f"explode(array({let('covered', covered_expr, merged_expr)})) AS spans"
    return Lookup.of(
        runs_by_text.selectExpr(*_TEXT_KEY, spans_expr).filter("size(spans) > 0"),
        [*_TEXT_KEY],
    )


def _bigint_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)
