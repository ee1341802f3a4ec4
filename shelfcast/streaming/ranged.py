"""Stream-static joins that avoid a full scan or shuffle of a large static table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.session import BROADCAST_BYTES
from shelfcast.storage.folders import Folder

# A batch's IDs are bucketed into at most 2 ** 5 + 1 ranges.
_RANGE_BITS = 5
_BOUNDS = {"low": "min(row_id)", "high": "max(row_id)"}


@dataclass(frozen=True)
class RangeSortedTable:
    """A write-once table sorted by its unique `row_id` to enable Parquet data skipping."""

    table: DataFrame

    @classmethod
    def read_or_write(
        cls, folder: Folder, build: Callable[[], DataFrame]
    ) -> RangeSortedTable:
        return cls(folder.read_or_write(lambda: build().orderBy("row_id")))

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Semi-join the table to `batch_df` on `row_id`, scanning only the batch's ID ranges.

        The batch's IDs are broadcast if within the size limit; otherwise a sort-merge join is used.
        """
        ids = Lookup.of(batch_df.select("row_id"), ["row_id"])
        min_id, max_id = aggregate(ids.table, [], _BOUNDS).first()
        if min_id is None:
            return self.table.limit(0)
        shift = max(0, (max_id - min_id).bit_length() - _RANGE_BITS)
        ranges = aggregate(
            ids.table, [f"shiftright(row_id, {shift})"], _BOUNDS
        ).collect()
        range_filter = " OR ".join(
            f"(row_id >= {row.low}L AND row_id <= {row.high}L)" for row in ranges
        )
        join_hint = (
            "broadcast"
            if ids.n_bytes <= BROADCAST_BYTES.of(batch_df.sparkSession)
            else "merge"
        )
        return self.table.filter(range_filter).join(
            ids.table.hint(join_hint), "row_id", "semi"
        )
