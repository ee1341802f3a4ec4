"""Test suffix array construction and substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.prefix_free import build_suffix_array
from shelfcast.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.corpora import make_documents, to_sorted_tuples, prose

PASSAGES = [prose(seed, 30).encode() for seed in range(3)]


def reference_substring_dedup(rows, length):
    """Yield (doc_id, size in bytes, removed spans, retained bytes) for each row."""
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*PASSAGES, b"ab" * 40, b"\0"]) | st.binary(), max_size=6
        ).map(b"".join),
        max_size=5,
    )
)
def test_suffix_array_matches_sorted_suffixes(texts):
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    assert [suffixes[i] for i in build_suffix_array(texts)] == sorted(suffixes)


def test_job_matches_brute_force(spark, corpus, tmp_path):
    make_documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.repeated_substrings(spark, str(tmp_path)).collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_substring_dedup(corpus, 400)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_common_passages_overlaps_and_boundary_lengths(spark):
    rng = random.Random(3)
    common = prose("common", 7)
    source = prose("source", 60)
    exact = "0123456789" * 3 + "ab"
    short = "ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!"
    texts = [f"{prose(seed, 8)}{common}{prose(-seed, 8)}" for seed in range(100, 160)]
    for _ in range(60):
        starts = [rng.randrange(len(source)) for _ in range(4)]
        texts.append(
            "".join(source[start : start + rng.randint(20, 45)] for start in starts)
        )
    texts += [
        f"<{exact}>",
        f"[{exact}]",
        exact,
        f"<{short}>",
        f"[{short}]",
        short,
        short,
    ]
    texts += [
        "x" * 32,
        "y" * 33,
        "z" * 500,
        f"é{exact}{common}é",
        f"Ā{exact}è",
        "qr" * 17,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    result_rows = remove_duplicate_substrings(
        make_documents(spark, rows), SubstringDedupConfig(length=32, shard_phrases=12)
    ).collect()
    actual = [
        (doc_id, size, list(map(list, spans)), bytes(retained))
        for doc_id, size, spans, retained in result_rows
    ]
    assert sorted(actual) == list(reference_substring_dedup(rows, 32))
