"""Toxicity classifier using FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-grams. Per-coordinate learning rates let the model
learn a rare insult from a few examples, and L1 regularization keeps nearly all weights at exactly
zero. Shards of the sample are trained in parallel, and Spark averages their weights. By default an
n-gram can only raise the score, so padding an insult with benign text cannot mask it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.llm.labelled import sigmoid, sample_training_data
from shelfcast.operators.frames import aggregate
from shelfcast.storage.scratch import checkpoint_with_metrics

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_ASCII = bytes(range(128))
_ASCII_SEPARATORS_AS_SPACES = re.sub(rb"\W", b" ", _ASCII) + bytes(range(128, 256))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_lowercase_words(text: str) -> list[bytes]:
    """Split text into lowercase, UTF-8 encoded runs of letters, digits and underscores.

    Splitting bytes is much faster than regex matching, so the regex is applied to the full text
    only if it contains a non-ASCII separator.
    """
    text = text.lower()
    encoded = text.encode()
    if not text.isascii() and _NON_ASCII_SEPARATOR.search(
        encoded.translate(None, _ASCII).decode()
    ):
        encoded = _NON_ASCII_SEPARATOR.sub(" ", text).encode()
    return encoded.translate(_ASCII_SEPARATORS_AS_SPACES).split()


@dataclass(frozen=True)
class HashedNgrams:
    """Hashed n-gram featurizer. Each feature value is sqrt(count), capped at `max_value`.

    A shape lists word offsets from an n-gram's first word: (1,) is a bigram, (1, 2) a trigram and
    (2,) a skip-gram. Unigrams have 2^`bits` dedicated buckets. The far more numerous longer n-grams
    share another 2^`bits` and are scaled by `gram_value`. The last bucket is the intercept.
    """

    bits: int = 22
    shapes: tuple[tuple[int, ...], ...] = ((1,), (2,))
    gram_value: float = 0.1
    max_value: float = 2.0

    @property
    def intercept(self) -> int:
        return 2 << self.bits

    @property
    def n_buckets(self) -> int:
        return self.intercept + 1

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's bucket indices in ascending order, and their feature values."""
        return self.counted(self.occurrences(text))

    def occurrences(self, text: str) -> np.ndarray:
        """Return the bucket of every n-gram, including duplicates, plus the intercept bucket."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, split_lowercase_words(text)), np.uint64
        )
        bucket_arrays = [
            word_hashes >> (64 - self.bits),
            np.array([self.intercept], np.uint64),
        ]
        for shape in self.shapes:
            ngrams = word_hashes[: -shape[-1]]
            for offset in shape:
                ngrams = (
                    (ngrams + offset) * _HASH_MULTIPLIER
                    ^ word_hashes[offset:][: len(ngrams)]
                ) * _HASH_MULTIPLIER
            bucket_arrays.append(ngrams >> (64 - self.bits) | 1 << self.bits)
        return np.concatenate(bucket_arrays).astype(np.int32)

    def counted(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets, counts = np.unique(occurrences, return_counts=True)
        values = np.minimum(np.sqrt(counts, dtype=np.float32), self.max_value)
        values[buckets >> self.bits == 1] *= self.gram_value
        return buckets, values


@dataclass
class ToxicityModel:
    """Sparse model that stores only nonzero weights. Its size is bounded by the bucket count."""

    grams: HashedNgrams
    buckets: np.ndarray
    weights: np.ndarray

    def probability(self, text: str) -> float:
        occurrences = self.grams.occurrences(text)
        buckets, values = self.grams.counted(
            occurrences[self._dense.take(occurrences) != 0]
        )
        return sigmoid((self._dense[buckets] * values).sum(dtype=float))

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(self.grams.n_buckets, np.float32)
        dense[self.buckets] = self.weights
        return dense


@dataclass(frozen=True)
class Ftrl:
    """Online optimizer with per-coordinate learning rate alpha / (beta + norm of past gradients).

    If `monotone` is set, the proximal step keeps all weights except the intercept non-negative.
    """

    grams: HashedNgrams = HashedNgrams()
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 3.0
    l2: float = 0.0
    monotone: bool = True
    epochs: int = 6
    seed: int = DEFAULT_SEED

    def learn(
        self, texts: Iterable[str], labels: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on one shard and return the buckets and values of the nonzero weights."""
        examples = [self.grams.features(text) for text in texts]
        grad_sums, grad_norms = np.zeros((2, self.grams.n_buckets), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                buckets, values = examples[row]
                prev_sums = grad_sums[buckets]
                prev_norms = grad_norms[buckets]
                weights = self._weights(buckets, prev_sums, prev_norms)
                gradient = (sigmoid((weights * values).sum()) - labels[row]) * values
                new_norms = np.sqrt(prev_norms**2 + gradient**2)
                grad_sums[buckets] = (
                    prev_sums
                    + gradient
                    - (new_norms - prev_norms) / self.alpha * weights
                )
                grad_norms[buckets] = new_norms
        active_buckets = np.flatnonzero(
            (grad_sums > self.l1) | (grad_sums < -self.l1)
        ).astype(np.int32)
        weights = self._weights(
            active_buckets, grad_sums[active_buckets], grad_norms[active_buckets]
        )
        return active_buckets[weights != 0], weights[weights != 0]

    def _weights(
        self, buckets: np.ndarray, grad_sums: np.ndarray, grad_norms: np.ndarray
    ) -> np.ndarray:
        """Compute weights from each coordinate's adjusted gradient sum and gradient L2 norm."""
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        if self.monotone:
            np.maximum(
                thresholded, 0, out=thresholded, where=buckets != self.grams.intercept
            )
        return thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityLearner:
    """Trains on a sample of at most `max_rows` texts, in shards of about `shard_bytes`."""

    ftrl: Ftrl = Ftrl()
    max_rows: int = 40_000
    shard_bytes: int = 24 << 20

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit on the output of `sample_training_data`. With no labelled text, all scores are 0.5."""
        ftrl = self.ftrl
        sample, metrics = checkpoint_with_metrics(
            sample_training_data(docs, labels, self.max_rows, ftrl.seed),
            {"n_bytes": "coalesce(sum(octet_length(text)), 0)"},
        )
        n_shards = max(1, math.ceil(metrics["n_bytes"] / self.shard_bytes))

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("doc_id")
            texts = (text.as_py() for text in shard["text"])
            return pa.table(
                [*ftrl.learn(texts, shard["label"].to_pylist())], ["bucket", "weight"]
            )

        shards = sample.selectExpr("*", f"pmod(draw, {n_shards}) AS shard").groupBy(
            "shard"
        )
        shard_weights = shards.applyInArrow(train_shard, "bucket int, weight float")
        mean_agg = {"weight": f"CAST(sum(weight) / {n_shards} AS FLOAT)"}
        averaged = aggregate(shard_weights, ["bucket"], mean_agg).toArrow()
        return ToxicityModel(
            ftrl.grams, averaged["bucket"].to_numpy(), averaged["weight"].to_numpy()
        )
