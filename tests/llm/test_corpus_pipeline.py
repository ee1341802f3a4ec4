"""Tests for stage chaining in the corpus pipeline and resuming from a previous run."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents, make_edge_case_rows, prose
from tests.support import snapshot_file_mtimes, physical_plan

# Fake credential for testing.
CREDENTIAL = "Made-up/token.1234"


def write_corpus(spark, rows, folder):
    docs = make_documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS BIGINT) AS n_chars"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def test_applies_stages_in_order(spark, tmp_path, out):
    injected_rows = [
        (100, prose("junk").upper(), "a"),
        (101, prose("junk"), "a"),
        (102, prose("copy"), "rare"),
        (103, prose("copy").capitalize(), "a"),
        (104, f"{prose('leak')} token = '{CREDENTIAL}'", "rare"),
    ]
    docs = write_corpus(spark, [*make_edge_case_rows(), *injected_rows], tmp_path)
    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path), out.path).collect()
    stage_outputs = [(out / name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    clean, deduped, redacted, mixed = (df.collect() for df in stage_outputs)

    assert {row.doc_id for row in clean} & {-3, -2, 100, 101, 102, 103} == {
        101,
        102,
        103,
    }
    assert Counter(row.doc_id for row in clean) - Counter(
        row.doc_id for row in deduped
    ) == Counter([103, 7, 2**62])
    [changed_row] = set(redacted) - set(deduped)
    assert len(redacted) == len(deduped) and changed_row.text.endswith(
        "token = '[SECRET]'"
    )
    assert changed_row.n_chars == len(changed_row.text)
    assert set(mixed) <= set(redacted) and mixed.count(changed_row) == 3
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )

    mtimes_before = snapshot_file_mtimes(out.path)
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path), out.path).count() == len(
        pieces
    )
    assert snapshot_file_mtimes(out.path) == mtimes_before


@pytest.mark.usefixtures("as_if_large")
def test_texts_bypassing_large_join_are_unchanged(spark, tmp_path):
    clean = [(doc_id, prose(doc_id), "a") for doc_id in range(60)]
    with_secrets = [
        (100 + i, f"{prose(100 + i)} token={CREDENTIAL}{i}", "a") for i in range(60)
    ]
    duplicates = [(200 + doc_id, text, source) for doc_id, text, source in clean]
    docs = make_documents(
        spark, [*clean, *with_secrets, *duplicates, (None, None, None)]
    )
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_secrets):
        result = stage(spark, docs, str(tmp_path))
        assert "_block" in physical_plan(result)
        docs = spark.createDataFrame(result.toArrow())
    redacted = [
        (doc_id, f"{prose(doc_id)} token=[SECRET]", source)
        for doc_id, _, source in with_secrets
    ]
    actual = docs.select("doc_id", "text", "source").collect()
    assert Counter(actual) == Counter([*clean, *redacted, (None, None, None)])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, [], tmp_path)
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
