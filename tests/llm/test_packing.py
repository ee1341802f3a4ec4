"""Tests that sequence packing preserves every example's token IDs and respects all limits."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_pieces,
    place_by_dot_product,
    tokenize_examples,
)
from shelfcast.llm.tokens import Encoder, packed_ids, resolve_tokenizer_path
from tests.llm.corpora import make_documents, prose

EDGE_CASE_FRAGMENTS = [
    *"   \n\n\taa1.,é\xa0\x85\x1c 　 ÀÁ😀\x00",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    encoder = Encoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(deadline=None, max_examples=200, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]) == list(
            map(packed_ids, expected)
        )

    assert_matches_tokenizer()


def test_job_packs_every_token_exactly_once(spark, corpus, tmp_path, ids_of):
    make_documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = queries.packed_documents(spark, str(tmp_path)).collect()
    expected = Counter()
    for doc_id, text, _ in corpus:
        ids = [*ids_of(text), 1]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected[
                doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(ids)
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048 + 1


def test_instruction_examples_round_trip_under_all_three_limits(spark, ids_of):
    # Synthetic examples: the text column holds the answer and the source column holds the prompt.
    rows = [
        (i, prose(i, i * 7 % 23), prose(-i, i * 5 % 31) or None) for i in range(150)
    ]
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=40)
    path = resolve_tokenizer_path(queries.TOKENIZER)
    pieces = tokenize_examples(
        make_documents(spark, rows), path, 1, limits, prompt="source"
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "0 AS pool", "0 AS offset"), limits, pool_size=60
    )

    tokens_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed, limits, pad_id=50_256).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == 64 and (ids[sequence.n_tokens :] == 50_256).all()
        assert len(sequence.segments) <= 3 and sequence.loss_tokens <= 40
        for segment in sequence.segments:
            for i in range(segment.length):
                is_loss_token = i >= segment.length - segment.loss_tokens
                tokens_by_doc[segment.doc_id][segment.start + i] = (
                    ids[segment.offset + i],
                    is_loss_token,
                )
    for doc_id, answer, prompt in rows:
        expected = [(token_id, False) for token_id in ids_of(prompt)]
        expected += [(token_id, True) for token_id in [*ids_of(answer), 1]]
        assert tokens_by_doc[doc_id] == dict(enumerate(expected))


def test_bin_packing_picks_item_best_matching_remaining_capacity():
    # After the first item, the second is the longest that fits, but the third has a higher dot
    # product with the remaining capacity.
    demands = np.array([[6, 1, 4], [4, 1, 0], [3, 1, 6]]).T
    bins, offsets = place_by_dot_product(demands, np.array([10, 2, 10]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0], [0, 0, 6])
    with pytest.raises(ValueError, match="exceeds the limits"):
        place_by_dot_product(demands, np.array([10, 2, 5]))
