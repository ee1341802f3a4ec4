"""Test quality metrics against Python and SQL references, and policies on hand-written cases."""

import re
from collections import Counter

from shelfcast.llm import queries, queries_sql
from shelfcast.llm import quality_rules as rules
from tests.llm.corpora import (
    assert_native_plan,
    make_documents,
    to_sorted_tuples,
    make_numbered_documents,
    prose,
    run_sql,
)
from tests.support import assert_same_rows, column, physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Synthetic texts, each paired with the rules it is expected to fail.
QUALITY_CASES = [
    (prose(0), []),
    (prose(1, 50), []),
    (prose(1, 49), ["few_words"]),
    (f"{prose(2, 31)} {prose(3, 58)} {prose(2, 31)}", ["repeated_windows"]),
    (prose(4).replace(" ", "# "), ["many_symbols"]),
    (prose(5).upper(), ["mostly_capitals"]),
    (prose(6, 10).upper(), ["few_words", "mostly_capitals"]),
    (" ".join(map(str, range(100, 200))), ["few_letters"]),
    (
        " ".join(prose(seed, 9).replace(" ", "") for seed in range(60)),
        ["odd_word_length"],
    ),
    (f"menu\n{prose(7)}\nmenu", ["repeated_lines"]),
]


def measure(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark, corpus):
    metrics_df = rules.compute_quality_metrics(make_documents(spark, corpus)).select(
        "doc_id", *METRIC_COLUMNS
    )
    expected = [(doc_id, *measure(text or "")) for doc_id, text, _ in corpus]
    assert to_sorted_tuples(metrics_df.collect()) == to_sorted_tuples(expected)


def test_job_matches_sql_reference(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.QUALITY_LEDGER, "documents")
    assert_same_rows(queries.quality_ledger(spark, data_dir), expected)


def test_policies_and_ablations_need_only_stored_metrics(spark, out):
    metrics_df = out.write(
        rules.compute_quality_metrics(
            make_numbered_documents(spark, [text for text, _ in QUALITY_CASES])
        )
    )
    expected_bits = [
        sum(rules.RULE_BITS[name] for name in failed) for _, failed in QUALITY_CASES
    ]
    assert column(metrics_df, "failure_bits", "doc_id") == expected_bits

    ablations = {row[:2]: row for row in rules.ablate_rules(metrics_df).collect()}
    for policy in rules.POLICIES:
        keep_mask = [
            set(policy.rules).isdisjoint(failed) for _, failed in QUALITY_CASES
        ]
        metrics_df = rules.apply_policy(metrics_df, policy)
        assert column(metrics_df, "kept", "doc_id") == keep_mask
        for rule in rules.RULES:
            n_kept_if_toggled = sum(
                (set(policy.rules) ^ {rule}).isdisjoint(failed)
                for _, failed in QUALITY_CASES
            )
            actual = ablations[policy.version, rule]
            assert (actual.n_kept, actual.n_decided) == (
                sum(keep_mask),
                abs(n_kept_if_toggled - sum(keep_mask)),
            )
    few_words_ablation = ablations[2, "few_words"]
    assert (few_words_ablation.n_failing, few_words_ablation.words_decided) == (2, 49)
    assert few_words_ablation.fails_with == rules.RULE_BITS["mostly_capitals"]


def test_filter_preserves_columns_and_tokenises_once(spark, out):
    docs = out.write(
        make_numbered_documents(spark, [None, *(text for text, _ in QUALITY_CASES)])
    )
    filtered_df = rules.filter_by_policy(docs)
    assert_native_plan(filtered_df)
    assert physical_plan(filtered_df).count("regexp_extract_all") == 1
    assert "Exchange" not in physical_plan(filtered_df)
    assert_same_rows(filtered_df, docs.filter("doc_id IN (1, 2, 10)"))
