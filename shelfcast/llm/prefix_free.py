"""Suffix array construction using prefix-free parsing (Boucher et al., 2019).

A rolling hash selects short trigger strings, and each phrase spans from one trigger to the end of
the next. Repetitive text yields few distinct phrases. Phrase suffixes longer than a trigger are
prefix-free, so text suffixes can be sorted by the rank of their phrase suffix in the dictionary's
suffix array, with ties broken by the rank of the remaining phrases in the parse's suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_BASE = 0x9E3779B1
_HASH_RANGE = 1 << 32
_TRIGGER_BYTES = 6
_MEAN_PHRASE_BYTES = 48
_START_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 12


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit polynomial hash for each sliding window of `width` bytes."""

    def combine(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
        return left * np.uint32(pow(_HASH_BASE, span, _HASH_RANGE)) + right

    return _sliding_window_reduce(data * np.uint32(_HASH_BASE), width, combine)


def split_long_phrases(
    text: bytes, length: int, anchor_length: int
) -> Iterator[tuple[int, int, int]]:
    """Split a text into phrases so each `length`-byte window is fully contained in exactly one.

    A window's anchor is its minimizer: the leftmost `anchor_length`-byte substring with the lowest
    rolling hash. Equal windows have equal anchors, and a new phrase starts when the anchor changes.
    Yields (start offset, number of windows starting in the phrase, anchor offset) per phrase.
    """
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, len(data) - length + 1, _START_BATCH_SIZE):
        hashes = rolling_hashes(
            data[offset : offset + _START_BATCH_SIZE + length - 1], anchor_length
        )
        keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_window_reduce(
            keys, length - anchor_length + 1, lambda a, b, _: np.minimum(a, b)
        )
        anchors = min_keys.astype(np.uint32).astype(np.int64)
        bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        columns = offset + bounds[:-1], np.diff(bounds), offset + anchors[bounds[:-1]]
        yield from zip(*(column.tolist() for column in columns), strict=True)


def build_suffix_array(texts: Sequence[bytes], min_length: int = 1) -> np.ndarray:
    """Return the offsets of all suffixes of at least `min_length` bytes, in lexicographic order.

    Offsets index into the concatenated texts, but each suffix stops at the end of its own text.
    """
    corpus = b"".join(texts)
    remaining = _suffix_lengths([len(text) for text in texts])
    hashes = rolling_hashes(np.frombuffer(corpus, np.uint8), _TRIGGER_BYTES)
    within_text = remaining[: len(hashes)] >= _TRIGGER_BYTES
    is_phrase_start = np.diff(remaining, prepend=0) >= 0
    is_phrase_start[: len(hashes)] |= within_text & (
        hashes < _HASH_RANGE // _MEAN_PHRASE_BYTES
    )
    starts = np.flatnonzero(is_phrase_start)
    strides = np.diff(starts, append=len(corpus))
    is_last_phrase = strides == remaining[starts]
    ends = starts + strides + np.where(is_last_phrase, 0, _TRIGGER_BYTES)
    phrases = [
        corpus[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]

    dictionary = {phrase: rank for rank, phrase in enumerate(sorted(set(phrases)))}
    parse = np.array([dictionary[phrase] for phrase in phrases], np.int64)
    phrase_lengths = np.array([len(phrase) for phrase in dictionary], np.int64)
    dict_ranks = suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), phrase_lengths
    )
    parse_ranks = suffix_ranks(
        parse, np.diff(np.flatnonzero(is_last_phrase), prepend=-1)
    )

    offsets = np.flatnonzero(remaining >= min_length)
    phrase_indices = (np.cumsum(is_phrase_start) - 1)[offsets]
    dict_shifts = (np.cumsum(phrase_lengths) - phrase_lengths)[parse] - starts
    next_ranks = np.where(is_last_phrase, 0, np.roll(parse_ranks, -1) + 1)
    keys = (
        dict_ranks[offsets + dict_shifts[phrase_indices]] << 32
        | next_ranks[phrase_indices]
    )
    return offsets[np.argsort(keys)]


def unique_start_mask(texts: Sequence[bytes], length: int) -> np.ndarray:
    """Mark the offsets in the concatenated texts where a unique `length`-byte substring starts.

    Duplicates are adjacent in the suffix array, and hash matches are verified byte by byte.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    suffix_array = build_suffix_array(texts, length)
    is_unique = np.zeros(len(data), bool)
    is_unique[suffix_array] = True
    hash_matches = np.flatnonzero(
        np.diff(rolling_hashes(data, length)[suffix_array]) == 0
    )
    for offset in range(0, len(hash_matches), _COMPARISON_BATCH_SIZE):
        ranks = hash_matches[offset : offset + _COMPARISON_BATCH_SIZE]
        pairs = suffix_array[[ranks, ranks + 1]]
        left, right = sliding_window_view(data, length)[pairs]
        is_unique[pairs[:, (left == right).all(axis=1)]] = False
    return is_unique


def suffix_ranks(symbols: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Compute the inverse suffix array of concatenated sequences. Equal suffixes share a rank.

    Uses prefix doubling, re-sorting only suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    remaining = _suffix_lengths(lengths)
    ranks = np.zeros(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    next_ranks = symbols.astype(np.int64) + 1
    depth = 1
    while len(tied):
        keys = ranks[tied] << 32 | next_ranks
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old_ranks = keys >> 32
        run_starts = _run_start_indices(keys)
        ranks[tied] = old_ranks + run_starts - _run_start_indices(old_ranks)
        has_next = keys != old_ranks << 32
        tied = tied[has_next & (np.bincount(run_starts)[run_starts] > 1)]
        next_ranks = np.where(
            remaining[tied] > depth, ranks.take(tied + depth, mode="clip") + 1, 0
        )
        depth *= 2
    return ranks


def _run_start_indices(sorted_keys: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        np.arange(len(sorted_keys)) * (np.diff(sorted_keys, prepend=0) != 0)
    )


def _suffix_lengths(lengths: Sequence[int]) -> np.ndarray:
    """Return the distance from each offset in concatenated sequences to the end of its sequence."""
    lengths = np.asarray(lengths, np.int64)
    return np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining spans of doubling length."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values
