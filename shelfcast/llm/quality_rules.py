"""Heuristic quality rules, kept in a ledger of failure bits.

Reading the texts is the costly part, so every rule is evaluated once and stored as one bit, beside
the measurements behind it. A policy is a mask over those bits: applying another version, or asking
what a rule costs, needs only the ledger. All of it is SQL, and measuring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.sql import to_select_exprs, explode_records, literal
from shelfcast.llm.corpus import DOC_ID, TEXT, WORD, wrap_rows, let, unwrap_rows
from shelfcast.operators.frames import aggregate

# When a document fails each rule. A rule's place is its bit in stored ledgers, so only append.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << place for place, name in enumerate(RULES)}
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Policy:
    """A numbered choice of the rules that reject a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    @property
    def keeps(self) -> str:
        """The condition on a ledger row under which its document stays."""
        return f"(failure_bits & {self.mask}L) = 0"


BASE = Policy(1, ("few_words", "repeated_windows"))
# Repeated lines are mostly menus and footers around sound prose, so only STRICT rejects for them.
STANDARD = Policy(
    2,
    (*BASE.rules, "many_symbols", "mostly_capitals", "few_letters", "odd_word_length"),
)
STRICT = Policy(3, (*STANDARD.rules, "repeated_lines"))
POLICIES = (BASE, STANDARD, STRICT)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """One row per input row: `doc_id`, the measurements of its whole text and `failure_bits`.

    A null text is an empty one: it measures 0 throughout and fails `few_words` alone. Rows are
    judged one by one, so repeated rows and null ids stay as they are. A tie with a limit passes.
    """
    return _evaluate_rules(docs.selectExpr(DOC_ID, f"{TEXT} AS text"), "doc_id")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with the verdict `kept` and its `policy_version`, replacing earlier ones."""
    verdict = {"kept": policy.keeps, "policy_version": literal(policy.version)}
    return ledger.drop(*verdict).selectExpr("*", *to_select_exprs(verdict))


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows that the policy keeps, with all their columns unchanged."""
    return unwrap_rows(
        _evaluate_rules(wrap_rows(docs, {"text": TEXT}), "_row").filter(policy.keeps)
    )


def ablate_rules(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """Per policy and rule, what switching that one rule on or off would change.

    `n_kept` is the policy's yield and `n_failing` counts the documents that fail the rule.
    `n_decided` documents with `words_decided` words owe their verdict to it alone, and
    `fails_with` has the bits of all rules that some document fails together with it. The ledger
    is first reduced to one row per pattern of bits. An empty ledger gives no rows.
    """
    patterns = aggregate(
        ledger, ["failure_bits"], {"n_docs": "count(*)", "n_words": "sum(n_words)"}
    )
    cases = [
        {
            "policy_version": literal(policy.version),
            "rule": literal(rule),
            "in_policy": literal(rule in policy.rules),
            "rule_bit": f"{bit}L",
            "policy_mask": f"{policy.mask}L",
        }
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    fails = "(failure_bits & rule_bit) != 0"
    decides = "(failure_bits & (policy_mask | rule_bit)) = rule_bit"
    return aggregate(
        patterns.selectExpr("*", explode_records(cases)),
        ["policy_version", "rule", "in_policy"],
        {
            "n_kept": "sum(IF((failure_bits & policy_mask) = 0, n_docs, 0))",
            "n_failing": f"sum(IF({fails}, n_docs, 0))",
            "n_decided": f"sum(IF({decides}, n_docs, 0))",
            "words_decided": f"sum(IF({decides}, n_words, 0))",
            "fails_with": f"bit_or(IF({fails}, failure_bits ^ rule_bit, 0))",
        },
    )


def _evaluate_rules(rows: DataFrame, carried: str) -> DataFrame:
    """The carried column, the measurements of `text` and the bits of the failed rules."""
    measures = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_chars("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_words_in_repeated_windows("words"),
        "n_lines": "size(lines)",
        "n_letters": _count_chars(r"\p{L}\p{M}"),
        "n_capitals": _count_chars(r"\p{Lu}"),
    }
    fields = to_select_exprs(
        {name: f"CAST({sql} AS BIGINT)" for name, sql in measures.items()}
    )
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {WORD})"
    record = let("lines", lines, f"struct({', '.join(fields)})")
    record = let("words", f"regexp_extract_all(text, {WORD}, 0)", record)
    bits = " | ".join(
        f"IF({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    # A generator keeps the optimiser from copying the measuring into each rule and filter.
    measured = rows.selectExpr(carried, f"inline(array({record}))")
    return measured.selectExpr("*", f"{bits} AS failure_bits")


def _count_chars(character_class: str) -> str:
    return f"length(regexp_replace(text, {literal(f'[^{character_class}]+')}, ''))"


def _count_words_in_repeated_windows(words: str) -> str:
    """How many words lie in a window that occurs twice or more; sorting keeps it at n log n."""
    gram = ", ".join(f"{words}[i + {step}]" for step in range(_WINDOW_WORDS))
    windows = f"""sort_array(transform(slice({words}, {_WINDOW_WORDS}, size({words})),
        (word, i) -> struct(concat_ws(' ', {gram}) AS gram, i AS place)))"""
    places = """sort_array(filter(windows,
        (own, i) -> own.gram IN (get(windows, i - 1).gram, get(windows, i + 1).gram)).place)"""
    covered = f"""aggregate(
        transform(places, (place, i) -> least({_WINDOW_WORDS}, get(places, i + 1) - place)),
        0, (total, count) -> total + count)"""
    return let("places", let("windows", windows, places), covered)
