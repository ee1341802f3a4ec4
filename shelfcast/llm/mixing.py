"""Mix sources to target weights using capped water-filling and seeded resampling.

The text is scanned once to compute word counts and is never shuffled. No per-source data is
collected to the driver, so any number of sources is supported, even with heavy skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.functions.numeric import finite_or_null
from shelfcast.functions.sql import to_select_exprs, double_array, literal
from shelfcast.llm.corpus import DOC_ID, TEXT, WORD, wrap_rows, unwrap_rows
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ordering import number_rows, running_total
from shelfcast.storage.scratch import checkpoint, checkpoint_with_metrics

# Non-null join key that sorts sources by code point, with nulls last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"
_COPIES = (
    "CAST(whole_epochs + IF(_draw <= last_draw OR _draw = top_up_draw, 1, 0) AS INT)"
)


@dataclass(frozen=True)
class SizedCorpus:
    """Checkpointed `doc_id`, `source`, word count (`size`) and seeded sampling hash of each row.

    Null text has size 0, and a null source is treated as its own source. Rows with the same id and
    text are counted separately but share a hash, so they get the same number of copies.
    """

    rows: DataFrame
    seed: int

    @classmethod
    def of(cls, docs: DataFrame, seed: int = DEFAULT_SEED) -> SizedCorpus:
        size_expr = f"CAST(regexp_count({TEXT}, {WORD}) AS BIGINT) AS size"
        return cls(
            checkpoint(
                docs.selectExpr(
                    DOC_ID, "source", size_expr, *to_select_exprs(_key_exprs(seed))
                )
            ),
            seed,
        )

    def cyclic_weights(self, weights: Sequence[float]) -> DataFrame:
        """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
        numbered_df = number_rows(
            self.rows.select("source", "_source").distinct(), ["_source"]
        )
        weight_expr = f"{double_array(map(literal, weights))}[CAST(position % {len(weights)} AS INT)]"
        return numbered_df.selectExpr("source", f"{weight_expr} AS weight")


@dataclass(frozen=True)
class Mix:
    """Per-source sampling plan: the number of full epochs and the hashes that get an extra copy."""

    corpus: SizedCorpus
    sources: Lookup

    def allotment(self) -> DataFrame:
        """Return each row's size, source size, source target, sampled word count and copy count."""
        return self.sources.attach(self.corpus.rows).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"size * {_COPIES} AS taken",
            f"{_COPIES} AS copies",
            "source",
        )

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Resample the documents the plan was built from, emitting one unchanged row per copy."""
        joined_df = self.sources.attach(wrap_rows(docs, _key_exprs(self.corpus.seed)))
        return unwrap_rows(
            joined_df.selectExpr("_row", f"explode(array_repeat(0, {_COPIES}))")
        )


def plan_mix(
    corpus: SizedCorpus, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0
) -> Mix:
    """Build a sampling plan for `share` times the corpus word count, split by `source_targets`.

    Each document is included once per full epoch of its source. The remaining partial epoch is
    filled in seeded random order until the next document no longer fits, then topped up with the
    document that minimizes the remaining error. Documents are never truncated, and each target is
    met to within half a document.
    """
    targets_df = source_targets(corpus, weights, share, max_epochs).selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) AS whole_epochs",
        "target - whole_epochs * source_size AS rest",
    )
    size_by_hash_df = aggregate(
        corpus.rows, ["_source", "_draw"], {"size": "sum(size)"}
    )
    cumulative_df = running_total(size_by_hash_df, "size", ["_draw"], ["_source"])
    with_targets_df = Lookup.of(targets_df, ["_source"]).attach(cumulative_df)
    within_budget = "rest > 0 AND weight_before + size <= rest"
    cutoff_lookup = Lookup.of_groups(
        with_targets_df,
        ["_source"],
        {
            **{
                name: f"max({name})"
                for name in ("source_size", "target", "whole_epochs")
            },
            "last_draw": f"max(IF({within_budget}, _draw, NULL))",
            "gap": f"max(rest) - sum(IF({within_budget}, size, 0))",
        },
    )
    candidates_df = cutoff_lookup.attach(size_by_hash_df).filter(
        "(_draw <= last_draw) IS NOT TRUE AND size < 2 * gap"
    )
    top_up_agg = {"top_up_draw": "min(struct(abs(size - gap), _draw))._draw"}
    plan_df = cutoff_lookup.table.join(
        aggregate(candidates_df, ["_source"], top_up_agg), "_source", "left"
    )
    return Mix(corpus, Lookup.of(plan_df, ["_source"]))


def source_targets(
    corpus: SizedCorpus, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` word count by water-filling: min(weight * level, cap).

    The cap is `max_epochs` times the source size. Any excess is redistributed to the other sources
    by weight until none exceeds its cap; each iteration runs one aggregation over the sources. If
    all sources are capped, the mix is smaller than requested. `weights` has `source` and `weight`
    columns. Weights are summed per source, and a source with no positive finite weight gets 0.
    """
    if not (0 <= share < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError("share and max_epochs must be finite and not negative")
    keyed_weights_df = weights.selectExpr(
        f"{_SOURCE_KEY} AS _source", "CAST(weight AS DOUBLE) AS weight"
    )
    valid_weights_df = keyed_weights_df.filter(f"{finite_or_null('weight')} > 0")
    sources_df, metrics = checkpoint_with_metrics(
        aggregate(corpus.rows, ["_source"], {"source_size": "sum(size)"})
        .join(
            aggregate(valid_weights_df, ["_source"], {"weight": "sum(weight)"}),
            "_source",
            "left",
        )
        .fillna({"weight": 0.0}),
        {"words": "coalesce(sum(source_size), 0)", "weight": "sum(weight)"},
    )
    cap_expr = f"{literal(float(max_epochs))} * source_size"
    level = 0.0
    capped_words = 0.0
    uncapped_weight = metrics["weight"]
    while (
        uncapped_weight
        and (next_level := (share * metrics["words"] - capped_words) / uncapped_weight)
        > level
    ):
        level = next_level
        is_capped = f"weight * {literal(level)} > {cap_expr}"
        capped_words, uncapped_weight = sources_df.selectExpr(
            f"sum(IF({is_capped}, {cap_expr}, 0D))", f"sum(IF({is_capped}, 0D, weight))"
        ).first()
    target_expr = f"least(weight * {literal(level)}, {cap_expr}) AS target"
    return sources_df.selectExpr("_source", "source_size", target_expr)


def _key_exprs(seed: int) -> dict[str, str]:
    return {
        "_source": _SOURCE_KEY,
        "_draw": f"xxhash64({seed}L, CAST(doc_id AS BIGINT), {TEXT})",
    }
