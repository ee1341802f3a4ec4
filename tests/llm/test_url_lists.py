"""Test effective-dated URL lists with hand-written cases and log replay. All data is synthetic."""

import random
from datetime import date, datetime, time, timedelta

import pytest

from shelfcast.llm.url_lists import (
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from tests.llm.corpora import assert_native_plan
from tests.support import column, table_with_row_ids, table

ENTRY_SCHEMA = (
    "list_name string, allows boolean, pattern string, action string, "
    "effective_on date, expires_on date"
)


def date_from_offset(days):
    return None if days is None else date(2024, 1, 1) + timedelta(days)


def make_intervals(spark, entries):
    rows = [
        (*entry[:4], date_from_offset(entry[4]), date_from_offset(entry[5]))
        for entry in entries
    ]
    return build_validity_intervals(table(spark, ENTRY_SCHEMA, rows))


def make_captures(spark, visits):
    rows = [
        (
            url,
            date_from_offset(day)
            and datetime.combine(date_from_offset(day), time(23, 59)),
        )
        for url, day in visits
    ]
    extra_columns = [
        f"0 AS {name}" for name in ("_row", "day", "labels", "pattern", "blocked")
    ]
    return table_with_row_ids(
        spark, "url string, fetched_at timestamp_ntz", rows
    ).selectExpr("*", *extra_columns)


ENTRIES = [
    ("spam", False, "bad.test", "add", 10, None),
    ("spam", False, "bad.test", "add", 10, None),
    ("spam", False, "BAD.test/", "remove", 20, None),
    ("spam", False, "bad.test", "remove", 30, None),
    ("spam", False, "bad.test", "add", 30, 33),
    ("spam", False, "bad.test", "add", 30, 35),
    ("appeals", True, "bad.test/help", "add", 12, None),
    ("appeals", True, "tie.test", "add", 0, None),
    (None, None, "https://tie.test", "add", 0, None),
    ("spam", False, "stale.test", "add", 5, 5),
    ("spam", False, "undated.test", "add", None, None),
    ("spam", False, None, "add", 0, None),
    ("spam", False, "odd.test", None, 0, None),
]
VISITS = [
    *(
        ("http://bad.test/", day, day in (10, 19, 30, 34))
        for day in (9, 10, 19, 20, 29, 30, 34, 35)
    ),
    (" HTTPS://user:pw@WWW.Bad.Test.:8080/x?y#z", 15, True),
    ("bad.test", 15, True),
    ("bad.test", 15, True),
    ("http://notbad.test/bad.test?@bad.test", 15, False),
    ("http://bad.test@good.test/", 15, False),
    ("http://bad.test/help/me", 11, True),
    ("http://bad.test//help/me", 12, False),
    ("http://bad.test/helpless", 12, True),
    (f"http://{'a.' * 5_000}bad.test{'/b' * 5_000}", 15, True),
    ("http://tie.test", 1, True),
    *(
        (url, 5, False)
        for url in ("stale.test", "undated.test", "odd.test", "", None, "://")
    ),
    ("bad.test", None, False),
]


def test_builds_validity_intervals_from_entries(spark):
    intervals = make_intervals(spark, ENTRIES).select(
        "list_name", "pattern", "valid_from", "valid_to"
    )
    assert sorted(intervals.collect()) == [
        ("", "tie.test", date_from_offset(0), None),
        ("appeals", "bad.test/help", date_from_offset(12), None),
        ("appeals", "tie.test", date_from_offset(0), None),
        ("spam", "bad.test", date_from_offset(10), date_from_offset(20)),
        ("spam", "bad.test", date_from_offset(30), date_from_offset(35)),
    ]


def test_evaluates_captures_as_of_fetch_date(spark):
    captures = make_captures(spark, [visit[:2] for visit in VISITS])
    intervals = make_intervals(spark, ENTRIES)
    evaluated_df = evaluate_captures(captures, intervals)
    allowed_df = drop_blocked(captures, intervals)
    assert_native_plan(evaluated_df)
    assert column(evaluated_df, "blocked") == [blocked for _, _, blocked in VISITS]
    assert allowed_df.columns == captures.columns
    assert column(allowed_df, "url") == [
        url for url, _, blocked in VISITS if not blocked
    ]


def test_handles_empty_lists_and_empty_captures(spark):
    unlisted_df = evaluate_captures(
        make_captures(spark, [("a.test", 1)]), make_intervals(spark, [])
    )
    assert unlisted_df.select("host", "blocked", "n_active").collect() == [
        ("a.test", False, 0)
    ]
    assert (
        evaluate_captures(
            make_captures(spark, []), make_intervals(spark, ENTRIES)
        ).collect()
        == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_active_counts_match_log_replay_with_skewed_hosts(spark):
    rng = random.Random(5)
    hosts = ["hot.test"] * 20 + ["www.hot.test"] * 5 + [f"h{i}.test" for i in range(25)]
    entries = [
        (
            rng.choice("ab"),
            False,
            rng.choice(hosts),
            rng.choice(["add", "remove"]),
            day,
            expiry,
        )
        for day in range(300)
        for expiry in [rng.choice([None, day + 4])]
    ]
    visits = [(rng.choice(hosts), rng.randrange(310)) for _ in range(500)]

    def count_active_entries(host, day):
        latest = {(entry[0], entry[2]): entry for entry in entries if entry[4] <= day}
        return sum(
            f".{host}".endswith(f".{pattern}")
            and action == "add"
            and day < (expiry or 999)
            for _, _, pattern, action, _, expiry in latest.values()
        )

    evaluated_df = evaluate_captures(
        make_captures(spark, visits), make_intervals(spark, entries)
    )
    assert column(evaluated_df, "n_active") == [
        count_active_entries(*visit) for visit in visits
    ]
