"""Text quality classifier using a byte-level convolutional network, with no tokenizer required.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and a
hidden layer. The chunk embeddings are then mean- and max-pooled to predict one probability. The
mean captures how much of the text is low quality, and the max captures whether any of it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.llm.labelled import sigmoid, sample_training_data
from shelfcast.operators.ordering import running_total
from shelfcast.storage.scratch import checkpoint

_PADDING = 256
_CHUNK_BATCH_SIZE = 32
_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Overlap exceeds the filter width so no n-gram is lost between chunks."""

    chunk_bytes: int = 128
    overlap: int = 8
    filter_width: int = 5
    n_filters: int = 32
    n_hidden: int = 16

    def chunks(self, text: str) -> np.ndarray:
        """Split a text into overlapping byte chunks, one per row.

        The last chunk is aligned to the end of the text. Only texts shorter than a chunk are padded.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        padded = np.full(max(len(data), self.chunk_bytes), _PADDING, np.uint16)
        padded[: len(data)] = data
        last_start = len(padded) - self.chunk_bytes
        starts = np.append(
            np.arange(0, last_start, self.chunk_bytes - self.overlap), last_start
        )
        return sliding_window_view(padded, self.chunk_bytes)[starts]


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. `filters[tap, byte]` holds each filter's weight for that byte at that tap."""

    architecture: Architecture
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, arch: Architecture, rng: np.random.Generator) -> ByteNetwork:
        weights = {
            "filters": rng.normal(
                0, 0.2, (arch.filter_width, _PADDING + 1, arch.n_filters)
            ),
            "filter_bias": np.full(arch.n_filters, -1.0),
            "hidden": rng.normal(
                0, arch.n_filters**-0.5, (arch.n_filters, arch.n_hidden)
            ),
            "hidden_bias": np.full(arch.n_hidden, 0.1),
            "output": np.zeros(2 * arch.n_hidden + 1),
        }
        return cls(
            arch, {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probability(self, text: str) -> float:
        pooled = [
            batch.max(axis=0)
            for batch in self._responses(self.architecture.chunks(text))
        ]
        return self._combine(np.concatenate(pooled) + self.weights["filter_bias"])[-1]

    def add_gradients(
        self, text: str, label: int, gradients: dict[str, np.ndarray]
    ) -> None:
        """Backpropagate the cross-entropy loss for one text and accumulate into `gradients`."""
        chunks = self.architecture.chunks(text)
        weights = self.weights
        max_indices = np.concatenate(
            [batch.argmax(axis=0) for batch in self._responses(chunks)]
        )
        taps = np.arange(self.architecture.filter_width)[:, None, None]
        window_bytes = chunks[np.arange(len(chunks))[:, None], max_indices + taps]
        weight_indices = np.ravel_multi_index(
            (taps, window_bytes, np.arange(max_indices.shape[1])),
            weights["filters"].shape,
        )
        pooled = (
            weights["filters"].take(weight_indices).sum(axis=0) + weights["filter_bias"]
        )
        hidden, features, probability = self._combine(pooled)

        error = probability - label
        grad_mean, grad_max = np.split(error * weights["output"][:-1], 2)
        grad_hidden = np.tile(grad_mean / len(hidden), (len(hidden), 1))
        grad_hidden[hidden.argmax(axis=0), np.arange(len(grad_max))] += grad_max
        grad_hidden *= hidden > 0
        grad_pooled = grad_hidden @ weights["hidden"].T
        gradients["output"] += error * features
        gradients["hidden"] += pooled.T @ grad_hidden
        gradients["hidden_bias"] += grad_hidden.sum(axis=0)
        gradients["filter_bias"] += grad_pooled.sum(axis=0)
        for tap_indices in weight_indices:
            np.add.at(
                gradients["filters"].reshape(-1),
                tap_indices.ravel(),
                grad_pooled.ravel(),
            )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter) for each batch of chunks."""
        n_positions = self.architecture.chunk_bytes - self.architecture.filter_width + 1
        first_tap, *other_taps = self.weights["filters"]
        for offset in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = np.ascontiguousarray(
                chunks[offset : offset + _CHUNK_BATCH_SIZE].T, np.intp
            )
            responses = first_tap.take(batch[:n_positions], axis=0)
            for tap, tap_weights in enumerate(other_taps, 1):
                responses += tap_weights.take(batch[tap : tap + n_positions], axis=0)
            yield responses

    def _combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        features = np.concatenate([hidden.mean(axis=0), hidden.max(axis=0), [1]])
        return hidden, features, sigmoid(features @ self.weights["output"])


@dataclass(frozen=True)
class QualityLearner:
    """Trains with Adam on a sample of at most `max_rows` texts and `max_bytes` bytes."""

    architecture: Architecture = Architecture()
    steps: int = 400
    batch_rows: int = 32
    learning_rate: float = 0.02
    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    seed: int = DEFAULT_SEED

    def fit(self, docs: DataFrame, labels: DataFrame) -> ByteNetwork:
        """Train on rows from `sample_training_data`. With no labelled text, every score is 0.5."""
        sample = checkpoint(
            sample_training_data(docs, labels, self.max_rows, self.seed)
        )
        sizes = sample.selectExpr("doc_id", "draw", "octet_length(text) AS size")
        eligible = sizes.filter(f"size <= {self.max_bytes}")
        cumulative = running_total(eligible, "size", ["draw", "doc_id"])
        train_ids = cumulative.filter(
            f"weight_before + size <= {self.max_bytes}"
        ).select("doc_id")
        train_data = (
            sample.join(train_ids.hint("broadcast"), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
        return self.learn(
            train_data["text"].to_pylist(), train_data["label"].to_pylist()
        )

    def learn(self, texts: Sequence[str], labels: Sequence[int]) -> ByteNetwork:
        rng = np.random.default_rng(self.seed)
        network = ByteNetwork.untrained(self.architecture, rng)

        def zeros_like_weights() -> dict[str, np.ndarray]:
            return {
                name: np.zeros_like(values) for name, values in network.weights.items()
            }

        exp_avg = zeros_like_weights()
        exp_avg_sq = zeros_like_weights()
        beta1, beta2 = _ADAM_DECAYS
        for step in range(1, self.steps + 1):
            gradients = zeros_like_weights()
            for index in rng.choice(
                len(texts), min(self.batch_rows, len(texts)), replace=False
            ):
                network.add_gradients(texts[index], labels[index], gradients)
            lr = self.learning_rate * (1 - (step - 1) / self.steps)
            lr *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            for name, gradient in gradients.items():
                exp_avg[name] += (1 - beta1) * (gradient - exp_avg[name])
                exp_avg_sq[name] += (1 - beta2) * (gradient**2 - exp_avg_sq[name])
                network.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )
        return network
