"""A split-block Bloom filter (Putze et al., 2007), stored as a table and probed by broadcast join.

A key's hash selects one row (block) of the table, and one bit in each of that row's words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.operators.frames import aggregate
from shelfcast.storage.scratch import checkpoint

# Single-bit mask for each word of a block, positioned by six of the hash's upper bits.
_BITS = {
    f"_word_{i}": f"shiftleft(1L, CAST(shiftright(_hash, {58 - 6 * i}) & 63 AS INT))"
    for i in range(4)
}
# Memory footprint of one block in a join's hash table.
_BLOCK_BYTES = 72
# These loads give false positive rates of about 0.3% and 40%, respectively.
_TARGET_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 100


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most `n_blocks` rows. `key_hash` is the SQL for a key's 64-bit hash."""

    blocks: DataFrame
    n_blocks: int
    key_hash: str

    @staticmethod
    def capacity(max_bytes: int) -> int:
        """Return how many keys fit in `max_bytes` while still rejecting most absent keys."""
        return max_bytes // _BLOCK_BYTES * _MAX_KEYS_PER_BLOCK

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: str, n_keys: int, max_bytes: int
    ) -> BloomFilter:
        n_blocks = max(
            1,
            min(math.ceil(n_keys / _TARGET_KEYS_PER_BLOCK), max_bytes // _BLOCK_BYTES),
        )
        word_exprs = {word: f"bit_or({mask})" for word, mask in _BITS.items()}
        blocks_df = aggregate(
            _with_block(df, key_hash, n_blocks), ["_block"], word_exprs
        )
        return cls(checkpoint(blocks_df), n_blocks, key_hash)

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean key membership column, with few false positives and no false negatives."""
        hashed_df = _with_block(df, self.key_hash, self.n_blocks)
        joined_df = hashed_df.join(self.blocks.hint("broadcast"), "_block", "left")
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BITS.items()
        )
        flagged_df = joined_df.selectExpr(
            "*", f"coalesce({all_bits_set}, false) AS {output_col}"
        )
        return flagged_df.drop("_hash", "_block", *_BITS)


def _with_block(df: DataFrame, key_hash: str, n_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*", f"{key_hash} AS _hash", f"pmod(_hash, {n_blocks}) AS _block"
    )
