"""Jobs that run each corpus operator on a full table with its default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import is_one_of, literal
from shelfcast.llm import quality_rules, secret_scan
from shelfcast.llm.corpus import read_corpus_table, read_documents
from shelfcast.llm.labelled import HELD_OUT, score_documents
from shelfcast.llm.mixing import Mix, SizedCorpus, plan_mix
from shelfcast.llm.packing import SequenceLimits, pack_pieces, tokenize_examples
from shelfcast.llm.quality_classifier import QualityLearner
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from shelfcast.llm.tokens import resolve_tokenizer_path
from shelfcast.llm.top_k import quantize, top_inner_products
from shelfcast.llm.toxicity import ToxicityLearner

BASE_SECRET_KINDS = ("assign", "access", "hex")
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and outcome under the standard policy."""
    ledger = quality_rules.compute_quality_metrics(read_documents(spark, data_dir))
    evaluated = quality_rules.apply_policy(ledger)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = [
        name for name in evaluated.columns if name not in (*leading_cols, "kept")
    ]
    base_failed = f"NOT {quality_rules.BASE.keeps} AS base_failed"
    return evaluated.selectExpr(*leading_cols, base_failed, "kept", *other_cols)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its group."""
    groups = find_near_duplicates(read_documents(spark, data_dir)).membership()
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of detected secrets in each document, with counts by kind and verdict.

    `spans` lists every finding as kind:start:end, and `base_sha256` hashes that list for the three
    base kinds. An assignment's span covers the full match, from the name to the end of the value.
    """

    def format_spans(findings_expr: str) -> str:
        spans = f"transform({findings_expr}, own -> concat_ws(':', own.kind, own.start, own.end))"
        return f"array_join({spans}, ',')"

    def count_findings(field: str, value: str) -> str:
        matching = f"filter(findings, own -> own.{field} = {literal(value)})"
        return f"CAST(size({matching}) AS BIGINT) AS n_{value}"

    base_findings = (
        f"filter(findings, found -> {is_one_of('found.kind', BASE_SECRET_KINDS)})"
    )
    verdicts = (
        secret_scan.LIVE,
        secret_scan.WEAK,
        secret_scan.SHARED,
        secret_scan.EXAMPLE,
    )
    findings = scan_by_source(read_documents(spark, data_dir)).findings()
    return findings.selectExpr(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_SECRET_KINDS),
        f"sha2({format_spans(base_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        *(count_findings("verdict", verdict) for verdict in verdicts),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation and its source's target under the standard mix."""
    return standard_mix(read_documents(spark, data_dir)).allotment()


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each `vec_id` divisible by 100."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a hash of the result."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a byte-level CNN."""
    return _classify(spark, data_dir, QualityLearner(), "quality", QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a sparse linear model over its words."""
    return _classify(spark, data_dir, ToxicityLearner(), "toxic", TOXICITY_THRESHOLD)


def scan_by_source(docs: DataFrame) -> secret_scan.SecretScan:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    return secret_scan.scan_secrets(docs, repository="doc_id", owner="source")


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix targeting the corpus word count, with source weights 1, 2, 3 and a 3-epoch cap."""
    corpus = SizedCorpus.of(docs)
    return plan_mix(
        corpus, corpus.cyclic_weights(SOURCE_WEIGHT_CYCLE), share=1.0, max_epochs=3.0
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack plain documents without loss masking, replacing each piece's ids with a checksum."""
    limits = SequenceLimits()
    pieces = tokenize_examples(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID, limits
    )
    packed = pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), limits
    )
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed.select(*leading_cols, "loss_tokens")


def _classify(
    spark: SparkSession,
    data_dir: str,
    learner: QualityLearner | ToxicityLearner,
    label: str,
    threshold: float,
) -> DataFrame:
    """Train on one column of `labels`, excluding the 20% holdout set, and score every document."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{label} AS label"
    )
    docs = read_documents(spark, data_dir)
    scored = score_documents(
        docs, learner.fit(docs, labels.filter(f"NOT ({HELD_OUT})"))
    )
    predicted = f"CAST(score >= {literal(threshold)} AS INT) AS predicted"
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", predicted)
