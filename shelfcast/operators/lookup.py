"""Skew-resistant many-to-one joins against lookup tables of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfcast.functions.sql import to_select_exprs, all_not_null, is_one_of, literal
from shelfcast.operators.bloom import BloomFilter
from shelfcast.operators.frames import aggregate, codegen_boundary
from shelfcast.session import (
    REQUIRE_ALL_CLUSTER_KEYS,
    BROADCAST_BYTES,
    SHUFFLE_PARTITIONS,
)
from shelfcast.storage.scratch import checkpoint_with_metrics

# Minimum support accepted by Spark's frequent-items sketch.
_MIN_HOT_SHARE = 1e-4
# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4
_MIN_SALTS = 1_024
# Longer chains of broadcast joins get their own codegen stage.
_MAX_FUSED_JOINS = 5
# Comparing a row with this many lookup entries is cheaper than an extra shuffle.
_MAX_COMPARED_ENTRIES = 100
# Smaller lookup partitions are not worth the task overhead, regardless of the broadcast threshold.
_MIN_PARTITION_BYTES = 1024 * 1024
# Sorting this many rows of a few dozen short columns takes under 200 MB.
_MAX_SORTED_ROWS = 500_000


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with one row per join key, plus its size statistics.

    `needed_where` is an optional SQL predicate selecting the rows that need the lookup's values.
    All other rows skip the shuffle required by a large lookup.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_keys: int
    n_bytes: int
    needed_where: str | None = None

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], needed_where: str | None = None
    ) -> Lookup:
        """Checkpoint a table with unique `keys` and collect its size statistics."""
        checkpointed_df, stats = checkpoint_with_metrics(
            table.filter(all_not_null(keys)),
            {"n_keys": "count(*)", "n_bytes": f"coalesce(sum({_row_bytes(table)}), 0)"},
        )
        return cls(
            checkpointed_df,
            tuple(keys),
            stats["n_keys"],
            stats["n_bytes"],
            needed_where,
        )

    @classmethod
    def of_groups(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, str],
        needed_where: str | None = None,
    ) -> Lookup:
        """Build a lookup of the named aggregates, grouped by `keys`."""
        return cls.of(aggregate(rows, keys, aggregates), keys, needed_where)

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns added by the join."""
        return [name for name in self.table.columns if name not in self.keys]

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the lookup to `rows`; value columns are null for unmatched keys."""
        return join_lookups(rows, [self])

    def attach_sparsely(self, rows: DataFrame) -> DataFrame:
        """Like `attach`, for wide inputs that are cheap to rescan and have many unmatched rows.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast within
        the same threshold, and the rows it rejects skip the shuffle.
        """
        threshold = BROADCAST_BYTES.of(rows.sparkSession)
        if self.n_bytes <= threshold or self.n_keys > BloomFilter.capacity(threshold):
            return self.attach(rows)
        bloom_filter = BloomFilter.of(
            self.table, _key_hash(self), self.n_keys, threshold
        )
        filtered_lookup = replace(self, needed_where="_may_match")
        return filtered_lookup.attach(bloom_filter.mark(rows, "_may_match")).drop(
            "_may_match"
        )


def split_lookups_by_column(
    levels_df: DataFrame, key_types: Mapping[str, str]
) -> dict[str, Lookup]:
    """Split a table keyed by (column_name, level) into one lookup per column.

    The table is checkpointed once, with separate size statistics per lookup. Each lookup's key
    takes the name and type of its column, and its value columns are named `_<column>_<value>`.
    """
    predicates = {column: f"column_name = {literal(column)}" for column in key_types}
    metrics = {}
    for column, predicate in predicates.items():
        metrics[f"keys_{column}"] = f"count_if({predicate})"
        metrics[f"bytes_{column}"] = (
            f"coalesce(sum(IF({predicate}, {_row_bytes(levels_df)}, 0)), 0)"
        )
    checkpointed_df, stats = checkpoint_with_metrics(
        levels_df.filter("level IS NOT NULL"), metrics
    )

    value_cols = [
        name for name in levels_df.columns if name not in ("column_name", "level")
    ]
    lookups = {}
    for column, predicate in predicates.items():
        key_exprs = {column: f"try_cast(level AS {key_types[column]})"}
        value_exprs = {f"_{column}_{value_col}": value_col for value_col in value_cols}
        table = checkpointed_df.filter(predicate).selectExpr(
            *to_select_exprs(key_exprs | value_exprs)
        )
        column_stats = stats[f"keys_{column}"], stats[f"bytes_{column}"]
        lookups[column] = Lookup(table, (column,), *column_stats)
    return lookups


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], min_partitions: int = 0
) -> DataFrame:
    """Left-join several lookups to `rows`, keeping every row exactly once.

    Lookups within the broadcast threshold are broadcast. Larger ones use shuffle joins with salted
    hot keys. These run first, while the rows are still narrow, in order of increasing added width.
    A lookup whose keys are a superset of another's reuses its salts. It also reuses its shuffle
    if the extra keys have low cardinality or `RECOMMENDED_CONFIG` is applied.

    The partition count is at least the session's shuffle partitions and `min_partitions`, and
    scales with lookup size to keep each lookup partition within the threshold. The lookup is the
    build side of a hash join and `rows` is streamed, so wide rows are neither sorted nor spilled.
    Only a threshold below 1 MB can cause a fallback to a sort-merge join.
    """
    if not lookups:
        return rows
    threshold = BROADCAST_BYTES.of(rows.sparkSession)
    shuffle_lookups = [lookup for lookup in lookups if lookup.n_bytes > threshold]
    if shuffle_lookups:
        groups = _group_by_join_keys(shuffle_lookups)
        group_sizes = [sum(lookup.n_bytes for lookup in group) for group in groups]
        required_partitions = math.ceil(
            max(group_sizes) / max(threshold, _MIN_PARTITION_BYTES)
        )
        n_partitions = max(
            SHUFFLE_PARTITIONS.of(rows.sparkSession),
            min_partitions,
            required_partitions,
        )
        hot_hashes_by_group = _find_hot_key_hashes(
            rows, [group[0] for group in groups], n_partitions
        )
        for group, size, hot_hashes in zip(
            groups, group_sizes, hot_hashes_by_group, strict=True
        ):
            strategy = "shuffle_hash" if size <= threshold * n_partitions else "merge"
            rows = _salted_join(rows, group, hot_hashes, n_partitions, strategy)
    broadcast_lookups = [lookup for lookup in lookups if lookup.n_bytes <= threshold]
    if len(broadcast_lookups) <= _MAX_FUSED_JOINS:
        return reduce(_broadcast_join, broadcast_lookups, rows)
    return codegen_boundary(
        reduce(_broadcast_join, broadcast_lookups, codegen_boundary(rows))
    )


def join_lookups_for_write(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Like `join_lookups`, for large lookups and narrow rows that are cheap to count.

    Each partition is sorted by join key, so Parquet can run-length encode the lookup values.
    The partition count scales with the row count to keep each sort in memory.
    """
    joined_df = join_lookups(rows, lookups, math.ceil(rows.count() / _MAX_SORTED_ROWS))
    return joined_df.sortWithinPartitions(*_group_by_join_keys(lookups)[-1][0].keys)


def _group_by_join_keys(lookups: Sequence[Lookup]) -> list[list[Lookup]]:
    """Group lookups under a base lookup whose keys they include and whose filter covers theirs."""
    groups: list[list[Lookup]] = []
    for lookup in sorted(lookups, key=lambda x: (len(x.keys), bool(x.needed_where))):
        for group in groups:
            base_lookup = group[0]
            if base_lookup.needed_where in (None, lookup.needed_where) and {
                *base_lookup.keys
            } <= {*lookup.keys}:
                group.append(lookup)
                break
        else:
            groups.append([lookup])
    return sorted(
        groups, key=lambda members: sum(x.n_bytes / x.n_keys for x in members)
    )


def _broadcast_join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    return rows.join(lookup.table.hint("broadcast"), list(lookup.keys), "left")


def _row_bytes(table: DataFrame) -> str:
    """Return an expression estimating a row's size in bytes in a join's hash table."""
    size_exprs = (
        _variable_length_bytes(field.name, field.dataType) for field in table.schema
    )
    return " + ".join([f"{8 * (len(table.columns) + 4)}L", *filter(None, size_exprs)])


def _variable_length_bytes(expr: str, data_type: DataType) -> str | None:
    """Return an expression for a value's size beyond its 8-byte slot, or None if there is none."""
    if isinstance(data_type, StringType | BinaryType):
        return f"2 * coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        size_exprs = (
            _variable_length_bytes(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
        return " + ".join([f"{8 * (len(data_type) + 1)}", *filter(None, size_exprs)])
    if isinstance(data_type, ArrayType):
        if element_bytes := _variable_length_bytes("item", data_type.elementType):
            return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + 8 + {element_bytes}), 0)"
        return f"8 * (2 + coalesce(array_size({expr}), 0))"
    return None


def _key_hash(lookup: Lookup) -> str:
    dtypes = dict(lookup.table.dtypes)
    return (
        f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in lookup.keys)})"
    )


def _find_hot_key_hashes(
    rows: DataFrame, lookups: Sequence[Lookup], n_partitions: int
) -> list[list[int]]:
    """Return, per lookup, the hashes of keys (including null) that fill a quarter of a partition.

    A single-pass, fixed-size sketch finds them, possibly with a few false positives per partition.
    Each hot key is replicated to every partition, so candidates are verified with exact counts
    when the partition count exceeds the session default.
    """
    hash_exprs = {f"key_{i}": _key_hash(lookup) for i, lookup in enumerate(lookups)}
    predicate = " OR ".join(f"({lookup.needed_where or 'true'})" for lookup in lookups)
    support = max(1 / (4 * n_partitions), _MIN_HOT_SHARE)
    keys_df = rows.filter(predicate).selectExpr(*to_select_exprs(hash_exprs))
    candidates = keys_df.freqItems(list(hash_exprs), support).first()
    if n_partitions <= SHUFFLE_PARTITIONS.of(rows.sparkSession):
        return list(candidates)
    return [
        _filter_by_min_frequency(keys_df, name, hashes, support)
        for name, hashes in zip(hash_exprs, candidates, strict=True)
    ]


def _filter_by_min_frequency(
    rows: DataFrame, column: str, candidates: list[int], support: float
) -> list[int]:
    """Return the candidates whose relative frequency in `column` is at least `support`."""
    values_df = rows.selectExpr(
        f"IF({is_one_of(column, candidates)}, {column}, NULL) AS value"
    )
    counts = dict(aggregate(values_df, ["value"], {"n_rows": "count(*)"}).collect())
    min_count = support * sum(counts.values())
    return [value for value in candidates if counts.get(value, 0) >= min_count]


def _salted_join(
    rows: DataFrame,
    lookups: list[Lookup],
    hot_hashes: list[int],
    n_partitions: int,
    strategy: str,
) -> DataFrame:
    """Left-join lookups, salting hot keys across all partitions and replicating their entries."""
    base_lookup, spark = lookups[0], rows.sparkSession
    n_salts = max(_MIN_SALTS, _SALTS_PER_PARTITION * n_partitions)
    requires_all_keys = spark.conf.get(REQUIRE_ALL_CLUSTER_KEYS).lower() == "true"
    is_hot = is_one_of(_key_hash(base_lookup), sorted(hot_hashes))
    salt_source = "row_id" if "row_id" in rows.columns else "*"
    salt_expr = f"IF({is_hot}, CAST(pmod(xxhash64({salt_source}), {n_salts}) AS INT), 0) AS _salt"
    replicate_expr = f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS _salt"

    def salt_and_join(df: DataFrame) -> DataFrame:
        df = df.selectExpr("*", salt_expr)
        current_partition_expr = None
        for member in lookups:
            lookup_df = member.table.selectExpr("*", replicate_expr)
            extra_keys = [key for key in member.keys if key not in base_lookup.keys]
            residual_keys = (
                extra_keys
                if extra_keys and _has_low_cardinality(member, extra_keys)
                else []
            )
            join_keys = [*member.keys, "_salt"]
            if n_partitions > SHUFFLE_PARTITIONS.of(spark):
                partition_lookup = (
                    member
                    if extra_keys and not residual_keys and requires_all_keys
                    else base_lookup
                )
                partition_expr = f"xxhash64({_key_hash(partition_lookup)}, _salt)"
                if partition_expr != current_partition_expr:
                    df = _repartition_by_hash(df, partition_expr, n_partitions)
                    current_partition_expr = partition_expr
                lookup_df = _repartition_by_hash(
                    lookup_df, partition_expr, n_partitions
                )
                join_keys, residual_keys = [*join_keys, "_slot"], [
                    *residual_keys,
                    *partition_lookup.keys,
                    "_salt",
                ]
            if residual_keys:
                partition_keys = [key for key in join_keys if key not in residual_keys]
                df = _join_on_partition_keys(
                    df, lookup_df.hint(strategy), partition_keys, residual_keys
                )
            else:
                df = df.join(lookup_df.hint(strategy), join_keys, "left")
        reordered_df = df.selectExpr(
            *base_lookup.keys, f"* EXCEPT ({', '.join(base_lookup.keys)})"
        )
        return reordered_df.drop("_salt", "_slot")

    if base_lookup.needed_where is None:
        return salt_and_join(rows)
    passthrough_df = rows.filter(f"({base_lookup.needed_where}) IS NOT TRUE")
    return salt_and_join(rows.filter(base_lookup.needed_where)).unionByName(
        passthrough_df, allowMissingColumns=True
    )


def _repartition_by_hash(
    rows: DataFrame, hash_expr: str, n_partitions: int
) -> DataFrame:
    """Repartition by `hash_expr` and add the hash as `_slot` after the shuffle.

    Joining on `_slot` preserves this partitioning. Joining on the keys themselves may not: the
    optimiser drops constant join keys, and Spark then reshuffles by the remaining ones.
    """
    return rows.repartition(n_partitions, F.expr(hash_expr)).withColumn(
        "_slot", F.expr(hash_expr)
    )


def _has_low_cardinality(lookup: Lookup, keys: Sequence[str]) -> bool:
    cardinality_expr = f"approx_count_distinct(xxhash64({', '.join(keys)}))"
    return lookup.table.selectExpr(cardinality_expr).first()[0] <= _MAX_COMPARED_ENTRIES


def _join_on_partition_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    partition_keys: Sequence[str],
    residual_keys: Sequence[str],
) -> DataFrame:
    """Left-join on both sets of keys while requiring partitioning by `partition_keys` only.

    Spark shuffles by every equi-join key, so `residual_keys` are matched with `>=` and `<=`.
    """
    aliases = {key: f"_entry_{key}" for key in (*partition_keys, *residual_keys)}
    conditions = [f"{key} = {aliases[key]}" for key in partition_keys]
    conditions += [
        f"{key} >= {aliases[key]} AND {key} <= {aliases[key]}" for key in residual_keys
    ]
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), "left"
    )
    return joined_df.drop(*aliases.values())
