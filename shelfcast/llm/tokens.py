"""Encode text to token ids using a `tokenizers` file and a per-word cache."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
_MAX_CACHE_BYTES = 20 << 20
_WORDS_PER_CALL = 2_048
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_WHITE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))
_IS_LETTER = np.isin(np.arange(256), [*string.ascii_letters.encode()])
_IS_STOP = np.isin(np.arange(256), [*b".,"])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def packed_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


class Encoder:
    """Encodes texts exactly as the tokenizer does without adding special tokens.

    A plain byte-level tokenizer encodes each word independently. In that case, texts are split into
    words and each worker encodes only its cache misses, which is several times faster. Other
    tokenizers are given the full texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _encodes_words_independently(json.loads(self._definition))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text in `packed_ids` format."""
        joined = b"".join(texts)
        if not (self._by_word and joined):
            return [packed_ids(self._ids(text)) for text in texts]
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = _find_word_boundaries(joined, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        _, id_offsets, ids = self._look_up(words).buffers()
        split_offsets = np.frombuffer(id_offsets, np.int64)[
            word_offsets.searchsorted(text_offsets)
        ]
        return _slice_bytes(ids.to_pybytes(), split_offsets[:-1], split_offsets[1:])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids. Frequent words appear early, so the cache never evicts."""
        cache_indices = pc.index_in(words, self._known_words)
        misses = words.filter(cache_indices.is_null()).dictionary_encode()
        new_ids = pa.array(
            self._encode_words(misses.dictionary.to_pylist()), pa.large_binary()
        )
        new_indices = pc.add(
            misses.indices, pa.scalar(len(self._known_ids), pa.int32())
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if (
            ids.nbytes + self._known_words.nbytes + misses.dictionary.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, misses.dictionary])
            self._known_ids = ids
        return ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in space- or newline-delimited batches to amortize the per-call overhead."""
        encoded, batchable = {}, []
        for word in words:
            unprefixed = word.removeprefix(b" ").decode()
            if unprefixed and unprefixed == unprefixed.strip():
                batchable.append(word)
            else:
                encoded[word] = packed_ids(self._ids(word))
        for offset in range(0, len(batchable), _WORDS_PER_CALL):
            batch = batchable[offset : offset + _WORDS_PER_CALL]
            delimited = [
                word if word.startswith(b" ") else b"\n" + word for word in batch
            ]
            ids = np.array(self._ids(b"".join(delimited)))
            ends = np.cumsum([*map(len, delimited)])
            starts = ends - [*map(len, batch)]
            spans = self._widths[ids].cumsum().searchsorted([starts, ends], "right")
            encoded.update(
                zip(
                    batch, _slice_bytes(packed_ids(ids), *ID_BYTES * spans), strict=True
                )
            )
        return [encoded[word] for word in words]

    def _ids(self, text: bytes) -> list[int]:
        if not text:
            return []
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _widths(self) -> np.ndarray:
        """Number of text bytes per token id. Each character of a token represents one byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(list(vocabulary.values()), list(map(len, vocabulary)))


def _find_word_boundaries(joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus byte offsets that no token can span.

    These offsets fall before a space or newline that follows a visible character, after such a
    newline if a letter follows, and before a period or comma that ends a word.
    """
    data = np.frombuffer(joined, np.uint8)
    separators = (
        np.flatnonzero((data[2:-1] == ord(" ")) | (data[2:-1] == ord("\n"))) + 2
    )
    last_byte = data[separators - 1]
    penultimate_byte = data[separators - 2]
    separators = separators[
        np.where(
            last_byte < 0x80,
            last_byte > ord(" "),
            ~_MAY_BE_WHITE_SPACE[penultimate_byte],
        )
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[separators] = True
    is_boundary[
        separators[(data[separators] == ord("\n")) & _IS_LETTER[data[separators + 1]]]
        + 1
    ] = True
    is_boundary[
        separators[_IS_STOP[data[separators - 1]] & _IS_LETTER[data[separators - 2]]]
        - 1
    ] = True
    return np.flatnonzero(is_boundary)


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(definition["model"].get, unsupported_options))
        and all(
            re.fullmatch(r"[A-Za-z0-9<>|/_\[\]]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )
