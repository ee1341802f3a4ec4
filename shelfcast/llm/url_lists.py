"""Filter web captures against the blocklists and allowlists in effect at fetch time.

Dated entries are converted to validity intervals, and an as-of join finds those active when a
capture was fetched. Entries have daily granularity, so after aggregating by day a pattern's history
is bounded by the number of days, and it is searched once per day rather than once per capture. The
results are joined to captures with a broadcast or salted many-to-one lookup, which tolerates any
host skew in the captures or the entries. Everything is implemented in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.sql import to_select_exprs, literal
from shelfcast.llm.corpus import wrap_rows, unwrap_rows
from shelfcast.operators.frames import aggregate
from shelfcast.operators.lookup import Lookup

# An optional scheme and user, the host, an optional port, and the path without query or fragment.
_URL = literal(
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_VERDICT_COLUMNS = ("host", "blocked", "n_active", "decided_by")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a list change log into the intervals during which each pattern was listed.

    An entry has `list_name`, `allows` (true for an allowlist), `pattern` (a host and its
    subdomains, optionally restricted to a path prefix), `action` ('add' or 'remove'),
    `effective_on` and a nullable `expires_on`. It is valid until it expires or is superseded by the
    list's next entry for that pattern. Among same-day entries, additions take precedence and the
    latest expiry is used. Entries without a host, a date or a known action are dropped, and a null
    `allows` is treated as false.

    The result has `valid_from` and an exclusive `valid_to`, which is null for open intervals.
    """
    valid_entries = entries.selectExpr(
        "coalesce(list_name, '') AS list_name",
        "allows IS TRUE AS allows",
        *to_select_exprs(_parse_url("pattern")),
        "action",
        "CAST(effective_on AS DATE) AS valid_from",
        "CAST(expires_on AS DATE) AS expires_on",
    ).filter(
        "size(labels) > 0 AND valid_from IS NOT NULL AND action IN ('add', 'remove')"
    )
    key_cols = ["list_name", "allows", "pattern"]
    daily_entries = aggregate(
        valid_entries.selectExpr("*", f"{_pattern('labels', 'segments')} AS pattern"),
        [*key_cols, "valid_from"],
        {
            "added": "any(action = 'add')",
            "for_good": "any(action = 'add' AND expires_on IS NULL)",
            "expires_on": "max(IF(action = 'add', expires_on, NULL))",
            "n_labels": "max(size(labels))",
            "n_segments": "max(size(segments))",
        },
    )
    valid_to_expr = "least(replaced_on, IF(for_good, NULL, expires_on)) AS valid_to"
    with_valid_to = _with_next_entry(daily_entries, key_cols).selectExpr(
        "*", valid_to_expr
    )
    intervals = with_valid_to.filter("added AND (valid_to <= valid_from) IS NOT TRUE")
    return intervals.select(
        *key_cols, "valid_from", "valid_to", "n_labels", "n_segments"
    )


def evaluate_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add `host`, `blocked`, `n_active` and `decided_by` to every capture, keeping duplicates.

    Captures must have `url` and `fetched_at`, which is cast to a date in the session time zone.
    Existing columns with the four output names are replaced. The `n_active` matching intervals
    valid on that date take precedence by most host labels, then longest path, then block over
    allow, then last list name in sort order. A capture with no host or fetch time matches nothing.
    """
    evaluated = _judge(captures.drop(*_VERDICT_COLUMNS), intervals)
    return evaluated.select("_row.*", *_VERDICT_COLUMNS)


def drop_blocked(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time and return the rest unchanged."""
    return unwrap_rows(_judge(captures, intervals).filter("NOT blocked"))


def _with_next_entry(daily_entries: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add `replaced_on`, the key's next entry date. Partition by month to split long histories."""

    def next_date_expr(partition_cols: list[str]) -> str:
        return f"lead(valid_from) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY valid_from)"

    month_key = [*key_cols, "month"]
    with_month = daily_entries.selectExpr("*", "trunc(valid_from, 'MONTH') AS month")
    first_per_month = aggregate(
        with_month, month_key, {"valid_from": "min(valid_from)"}
    )
    next_month_dates = first_per_month.selectExpr(
        *month_key, f"{next_date_expr(key_cols)} AS in_later_month"
    )
    replaced_on_expr = (
        f"coalesce({next_date_expr(month_key)}, in_later_month) AS replaced_on"
    )
    return with_month.join(next_month_dates, month_key).selectExpr(
        *daily_entries.columns, replaced_on_expr
    )


def _judge(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    wrapped = wrap_rows(
        captures, {**_parse_url("url"), "day": "CAST(fetched_at AS DATE)"}
    )
    keyed = wrapped.selectExpr("*", f"{_pattern('labels', 'segments')} AS address")
    address_days = keyed.select("address", "day", "labels", "segments").distinct()
    verdict_lookup = Lookup.of_groups(
        _active_entries(address_days, intervals),
        ["address", "day"],
        {"n_active": "sum(n_active)", "decided_by": "max(entry)"},
    )
    host_expr = "nullif(array_join(labels, '.'), '') AS host"
    return verdict_lookup.attach(
        keyed.selectExpr("_row", "address", "day", host_expr)
    ).selectExpr(
        "_row",
        "host",
        "decided_by.blocks IS TRUE AS blocked",
        "coalesce(n_active, 0) AS n_active",
        "decided_by",
    )


def _active_entries(address_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the active interval count and top-priority entry per address, day and pattern."""
    entry_expr = """struct(n_labels, n_segments, NOT allows AS blocks, list_name, pattern,
        valid_from, valid_to)"""
    depth_aggs = {"n_labels": "max(n_labels)", "n_segments": "max(n_segments)"}
    history_lookup = Lookup.of_groups(
        intervals, ["pattern"], {"history": f"collect_list({entry_expr})", **depth_aggs}
    )
    # Cap the candidate depth: patterns deeper than every listed one cannot match.
    max_labels, max_segments = (
        n or 0 for n in aggregate(history_lookup.table, [], depth_aggs).first()
    )
    pattern_expr = _pattern("slice(labels, -1 - n, 1 + n)", "slice(segments, 1, depth)")
    candidates_expr = f"""flatten(transform(slice(labels, 1, {max_labels}), (label, n) ->
        transform(sequence(0, least(size(segments), {max_segments})), depth -> {pattern_expr})))"""
    probes = address_days.selectExpr(
        "address", "day", f"explode({candidates_expr}) AS pattern"
    )
    return _as_of_join(probes, history_lookup).attach(probes).filter("n_active > 0")


def _as_of_join(probes: DataFrame, history_lookup: Lookup) -> Lookup:
    """Run the as-of join once for each distinct pattern and day in `probes`."""
    with_history = history_lookup.attach(probes.select("pattern", "day").distinct())
    active_expr = "filter(history, own -> own.valid_from <= day AND (own.valid_to <= day) IS NOT TRUE)"
    return Lookup.of_groups(
        with_history.selectExpr("pattern", "day", f"explode({active_expr}) AS entry"),
        ["pattern", "day"],
        {"n_active": "count(*)", "entry": "max(entry)"},
    )


def _parse_url(url_col: str) -> dict[str, str]:
    """Return SQL for the lowercase host `labels` and the path `segments`, omitting empty ones."""
    host, path = (
        f"regexp_extract(coalesce({url_col}, ''), {_URL}, {group})" for group in (1, 2)
    )
    return {
        "labels": f"array_remove(split(lower({host}), '[.]'), '')",
        "segments": f"array_remove(split({path}, '/'), '')",
    }


def _pattern(labels: str, segments: str) -> str:
    return f"concat_ws('/', array_join({labels}, '.'), {segments})"
