"""Seeded shuffling and fold assignment by row key, deterministic across task retries."""

from __future__ import annotations

DEFAULT_SEED = 42


def shuffle_key(key: str, seed: int = DEFAULT_SEED) -> str:
    """Return the first 8 hex digits of the MD5 of "<seed>:<key>" as an unsigned 32-bit integer."""
    digest = f"md5(concat('{seed}:', CAST({key} AS STRING)))"
    return f"CAST(conv(substring({digest}, 1, 8), 16, 10) AS BIGINT)"


def hash_fold(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> str:
    """Hash the key into one of `n_folds` roughly equal folds, independently of other rows."""
    return f"CAST({shuffle_key(key, seed)} % {n_folds} AS INT)"
