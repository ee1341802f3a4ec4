"""Detect credentials and classify them by ownership across the corpus.

A value shared by many unrelated owners is assumed to come from documentation. A high-entropy value
with a single owner is probably live. Only hashes of the values are shuffled or stored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, size, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.sql import is_one_of, literal
from shelfcast.llm.corpus import (
    DOC_ID,
    TEXT,
    wrap_rows,
    limit_text_batches,
    unwrap_rows,
)
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup
from shelfcast.storage.scratch import checkpoint

EXAMPLE = "example"
SHARED = "shared"
LIVE = "live"
WEAK = "weak"
_TEXT_KEY = f"sha2({TEXT}, 256)"
_CANDIDATE_SCHEMA = pa.schema(
    {
        "text_key": pa.string(),
        "start": pa.int64(),
        "detector": pa.int32(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "digest": pa.string(),
        "entropy": pa.float64(),
    }
)


@dataclass(frozen=True)
class Detector:
    """A regex whose last group captures the secret. Values below either minimum are dropped.

    A `speculative` detector matches without context, so only values classified as live are reported.
    For a `named` detector, the finding's span starts at the name the value is assigned to.
    """

    kind: str
    pattern: str
    min_length: int = 0
    min_entropy: float = 0.0
    speculative: bool = False
    named: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        named=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{12,})"),
    Detector("hex", r"([0-9a-f]{32,})"),
    # The publicly documented prefixes of widely used access tokens.
    Detector(
        "prefixed",
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,})",
    ),
    Detector("url", r"://[^\s:/@]+:([^\s/@]+)@", min_length=8),
    Detector("random", r"([A-Za-z0-9+_-]{32,})", min_entropy=4.5, speculative=True),
)


@dataclass(frozen=True)
class OwnershipRule:
    """Thresholds for classifying a value by ownership and entropy.

    A value with at least `min_owners` owners and `min_repositories` repositories is an `example`.
    Any other value with multiple owners is `shared`. A single-owner value is `live` if it has at
    least `min_entropy` bits per character, and `weak` (e.g. a placeholder) otherwise.
    """

    min_owners: int = 5
    min_repositories: int = 10
    min_entropy: float = 3.0

    @property
    def verdict(self) -> str:
        return f"""CASE
            WHEN n_owners >= {self.min_owners} AND n_repositories >= {self.min_repositories}
                THEN '{EXAMPLE}'
            WHEN n_owners > 1 THEN '{SHARED}'
            WHEN entropy >= {literal(self.min_entropy)} THEN '{LIVE}'
            ELSE '{WEAK}' END"""


@dataclass(frozen=True)
class SecretScan:
    """Scan results: per-value ownership counts and verdicts in `values`, findings in `by_text`."""

    docs: DataFrame
    values: DataFrame
    by_text: Lookup

    def findings(self) -> DataFrame:
        """Return `doc_id` and a possibly empty `findings` array per input row, keeping duplicates.

        A finding has kind, start, end, verdict, n_owners, n_repositories and value_start. Offsets
        are in code points, with an exclusive end. Findings sort by start, then `DETECTORS` order.
        """
        keyed = self.docs.selectExpr(DOC_ID, f"{_TEXT_KEY} AS text_key")
        findings_expr = "coalesce(findings, array()) AS findings"
        return self.by_text.attach(keyed).selectExpr("doc_id", findings_expr)

    def redact(
        self, allowlist: Sequence[str] = (EXAMPLE,), marker: str = "[SECRET]"
    ) -> DataFrame:
        """Replace detected values with `marker`, unless their verdict is in `allowlist`.

        Overlapping or adjacent values share one marker. All rows are returned. Other columns, and
        texts with nothing to redact (including nulls), are unchanged.
        """

        def redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist(), strict=True)
            redacted = [
                text and _redact_text(text, spans, marker) for text, spans in pairs
            ]
            return pa.array(redacted, texts.type)

        joined = self.by_text.attach_sparsely(
            wrap_rows(self.docs, {"text_key": _TEXT_KEY})
        )
        secrets = expr(
            f"filter(findings, found -> NOT {is_one_of('found.verdict', allowlist)})"
        )
        text = col("_row.text")
        redacted = arrow_udf(redact_batch, "string")(
            when(size(secrets) > 0, text), secrets
        )
        updated_row = col("_row").withField("text", coalesce(redacted, text))
        return unwrap_rows(joined.select(updated_row.alias("_row")))


def scan_secrets(
    docs: DataFrame, repository: str, owner: str, rule: OwnershipRule = OwnershipRule()
) -> SecretScan:
    """Scan each full text for secrets and count the distinct repositories and owners per value.

    `repository` and `owner` are SQL expressions over `docs`, with repositories scoped by owner.
    Nulls count as a single unknown owner or repository, and null text is treated as empty. Both
    counts use staged partial aggregation before each shuffle, so common values do not cause skew.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.selectExpr(
        f"{repository} AS repository", f"{owner} AS owner", f"{TEXT} AS text"
    )
    schema = StructType(
        [*texts.drop("text").schema, *from_arrow_schema(_CANDIDATE_SCHEMA)]
    )
    candidates = checkpoint(texts.mapInArrow(_scan_batches, schema))
    entropy_agg = {"entropy": "max(entropy)"}
    by_repository = aggregate(
        candidates, ["digest", "owner", "repository"], entropy_agg
    )
    by_owner = aggregate(
        by_repository, ["digest", "owner"], {"n_held": "count(*)", **entropy_agg}
    )
    aggs = {"n_owners": "count(*)", "n_repositories": "sum(n_held)", **entropy_agg}
    classified = aggregate(by_owner, ["digest"], aggs).selectExpr(
        "*", f"{rule.verdict} AS verdict"
    )
    by_digest = Lookup.of(classified, ["digest"])

    non_speculative = [
        i for i, detector in enumerate(DETECTORS) if not detector.speculative
    ]
    spans = by_digest.attach(
        candidates.drop("repository", "owner", "entropy").distinct()
    )
    reported = spans.where(
        f"{is_one_of('detector', non_speculative)} OR verdict = '{LIVE}'"
    )
    kinds = ", ".join(literal(detector.kind) for detector in DETECTORS)
    findings_expr = f"""transform(
        sort_array(collect_list(
            struct(start, detector, end, verdict, n_owners, n_repositories, value_start))),
        own -> struct(elt(own.detector + 1, {kinds}) AS kind, own.start, own.end, own.verdict,
            own.n_owners, own.n_repositories, own.value_start))"""
    by_text = Lookup.of_groups(reported, ["text_key"], {"findings": findings_expr})
    return SecretScan(docs, by_digest.table, by_text)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidates with their repository and owner, prefiltering texts in linear time."""
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)
    for batch in batches:
        prefiltered = batch.filter(
            pc.match_substring_regex(batch["text"], combined_pattern)
        )
        texts = enumerate(prefiltered["text"])
        if matches := [
            (i, *match) for i, text in texts for match in _find_candidates(text.as_py())
        ]:
            row_indices, *columns = map(list, zip(*matches, strict=True))
            ownership = prefiltered.drop_columns("text").take(row_indices)
            schema = pa.schema([*ownership.schema, *_CANDIDATE_SCHEMA])
            yield pa.record_batch([*ownership.columns, *columns], schema)
    pa.default_memory_pool().release_unused()


def _find_candidates(text: str) -> list[tuple[str, int, int, int, int, str, float]]:
    """Return a `_CANDIDATE_SCHEMA` tuple per match. `text_key` equals `_TEXT_KEY` in SQL."""
    candidates, text_key = [], _digest(text)
    for i, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value_start, end = match.span(match.lastindex)
            start = match.start() if detector.named else value_start
            value = text[value_start:end]
            entropy = _shannon_entropy(value)
            if len(value) >= detector.min_length and entropy >= detector.min_entropy:
                candidates.append(
                    (text_key, start, i, end, value_start, _digest(value), entropy)
                )
    return candidates


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _shannon_entropy(value: str) -> float:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def _redact_text(text: str, findings: list[dict], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding["value_start"], finding["end"]) for finding in findings
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
