"""Tests for water-filling targets and document copy counts against an exact-fraction reference."""

import re
from collections import Counter
from fractions import Fraction

import pytest

from shelfcast.llm import queries
from shelfcast.llm.mixing import SizedCorpus, plan_mix
from tests.llm.corpora import make_documents, to_sorted_tuples, prose
from tests.support import table


def count_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def water_fill(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: Fraction(remaining * weight, sum(uncapped.values()))
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_valid_mixture(spark, rows):
    docs = make_documents(spark, rows)
    mix = queries.standard_mix(docs)
    allocations = mix.allotment().collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for source, target in water_fill(sizes).items():
        source_rows = [row for row in allocations if row.source == source]
        epochs = target / (sizes[source] or 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert row.taken == row.copies * row.size and abs(row.copies - epochs) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )

    resampled_df = mix.repeat(docs)
    assert resampled_df.columns == docs.columns
    expected_copies = Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )
    assert (
        Counter(row.doc_id for row in resampled_df.select("doc_id").collect())
        == expected_copies
    )
    return allocations


def test_targets_and_copy_counts_match_reference(spark, corpus):
    assert_valid_mixture(spark, corpus)


@pytest.mark.usefixtures("as_if_large")
def test_cascading_caps_are_deterministic_with_skewed_sources(spark):
    counts = {"Z": 150, "a": 2, "é": 30, "ｚ": 9, "🛒": 40, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 40), source)
        for doc_id, source in enumerate(sources)
    ]
    rerun_df = queries.standard_mix(
        make_documents(spark, rows[::-1]).repartition(3)
    ).allotment()
    assert to_sorted_tuples(assert_valid_mixture(spark, rows)) == to_sorted_tuples(
        rerun_df.collect()
    )


def test_infeasible_mix_is_capped(spark):
    rows = [(doc_id, "x y", source) for doc_id, source in enumerate("aaaabc")]
    weights = [("a", 1.0), ("a", 2.0), ("b", float("nan")), ("unknown", 9.0)]
    corpus = SizedCorpus.of(make_documents(spark, rows))
    mix = plan_mix(
        corpus, table(spark, "source string, weight double", weights), 10.0, 2.5
    )
    allocations = mix.allotment().collect()
    assert {row.source: row.target for row in allocations} == {
        "a": 20.0,
        "b": 0.0,
        "c": 0.0,
    }
    assert sorted(row.copies for row in allocations) == [0, 0, 2, 2, 3, 3]


def test_job_covers_every_document(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir).toPandas()
    assert list(mixed.columns[:5]) == [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ]
    assert mixed["taken"].sum() == pytest.approx(mixed["size"].sum(), rel=0.03)
