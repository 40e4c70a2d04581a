"""Tests for point-in-time URL filtering against a replay of the filter list up to each fetch. All hosts are fictitious."""

import random
from datetime import datetime, timedelta

from skyledger.llm.url_filters import ACTIONS, filter_captures, build_validity_intervals
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

CAPTURE_SCHEMA = "id long, url string, fetched_at timestamp_ntz"
FILTER_ENTRY_SCHEMA = "pattern string, action string, category string, listed_at timestamp_ntz, expires_at timestamp_ntz"

# Matching patterns for each URL, ordered from most to least specific.
MATCHING_PATTERNS_BY_URL = {
    "http://site.example": ["site.example"],
    "HTTPS://user:made-up@WWW.Site.Example.:8080/#top": [
        "www.site.example",
        "site.example",
    ],
    "//site.example/a//b/?q=1#part": [
        "site.example/a/b?q=1",
        "site.example/a/b",
        "site.example/a",
        "site.example",
    ],
    "site.example/a/b/c?q=1": ["site.example/a/b", "site.example/a", "site.example"],
    "http://site.example/ab": ["site.example"],
    "http://www.site.example/a": ["www.site.example", "site.example"],
    "http://othersite.example/?to=http://site.example/a": [],
    "http://site.example@elsewhere.example/": [],
    "http://[::1]:80/a": ["[::1]"],
}


def timestamp_at_hour(hour: int | None) -> datetime | None:
    return None if hour is None else datetime(2024, 3, 31) + timedelta(hours=hour)


def verdict(url: str, fetched_at: datetime, entries: list[tuple]) -> tuple:
    for rule in MATCHING_PATTERNS_BY_URL[url]:
        rule_history = [
            entry for entry in entries if entry[0] == rule and entry[3] <= fetched_at
        ]
        if rule_history:
            _, action, _, _, expires_at = max(
                rule_history,
                key=lambda e: (e[3], ACTIONS.index(e[1]), e[4] or datetime.max),
            )
            if action != "remove" and fetched_at < (expires_at or datetime.max):
                return action == "block", rule
    return False, None


def test_applies_rules_in_effect_at_fetch_time(spark, as_if_large):
    rng = random.Random(1)
    patterns = sorted(
        {
            pattern
            for url_patterns in MATCHING_PATTERNS_BY_URL.values()
            for pattern in url_patterns
        }
    )
    entries = [
        (
            pattern,
            rng.choice(ACTIONS),
            "spam",
            timestamp_at_hour(rng.randrange(20)),
            timestamp_at_hour(rng.choice([None, None, 9, 15])),
        )
        for pattern in patterns * 8
    ]
    captures = [
        (hour, url, timestamp_at_hour(hour))
        for url in MATCHING_PATTERNS_BY_URL
        for hour in range(-1, 22)
    ]
    result_df = filter_captures(
        spark.createDataFrame(captures, CAPTURE_SCHEMA),
        spark.createDataFrame(entries * 2, FILTER_ENTRY_SCHEMA),
    )
    expected = [(*capture, *verdict(*capture[1:], entries)) for capture in captures]
    assert {row[3] for row in expected} == {True, False}
    assert_same_rows(
        result_df.select("id", "url", "fetched_at", "blocked", "rule"), expected
    )


def test_builds_disjoint_validity_intervals(spark):
    entries = [
        (
            "https://Site.example/",
            "block",
            "spam",
            timestamp_at_hour(1),
            timestamp_at_hour(30),
        ),
        ("site.example", "remove", None, timestamp_at_hour(3), None),
        ("site.example", "allow", None, timestamp_at_hour(5), None),
        (
            "site.example",
            "block",
            "malware",
            timestamp_at_hour(5),
            timestamp_at_hour(7),
        ),
        ("site.example", "unheard_of", None, timestamp_at_hour(6), None),
        ("site.example", "block", None, None, None),
        (None, "block", None, timestamp_at_hour(1), None),
        ("", "block", None, timestamp_at_hour(1), None),
    ]
    expected = [
        ("site.example", timestamp_at_hour(1), timestamp_at_hour(3), "block", "spam"),
        (
            "site.example",
            timestamp_at_hour(5),
            timestamp_at_hour(7),
            "block",
            "malware",
        ),
    ]
    assert_same_rows(
        build_validity_intervals(spark.createDataFrame(entries, FILTER_ENTRY_SCHEMA)),
        expected,
    )


def test_handles_edge_case_captures_and_empty_input(spark):
    long_url = "http://" + "a." * 20_000 + "site.example" + "/b" * 50_000
    rows = [
        (1, None, timestamp_at_hour(2)),
        (2, "", timestamp_at_hour(2)),
        (3, "site.example", None),
        *[(None, long_url, timestamp_at_hour(2))] * 2,
    ]
    captures_df = with_conflicting_columns(
        spark.createDataFrame(rows, CAPTURE_SCHEMA), "rule", "address"
    )
    entries_df = with_conflicting_columns(
        spark.createDataFrame(
            [("site.example", "block", None, timestamp_at_hour(1), None)],
            FILTER_ENTRY_SCHEMA,
        ),
        "rule",
    )
    result_df = filter_captures(captures_df, entries_df)
    expected = [
        (1, False, None),
        (2, False, None),
        (3, False, None),
        *[(None, True, "site.example")] * 2,
    ]
    assert_same_rows(
        result_df.select("id", "blocked", "rule", "address"),
        [(*row, "extra") for row in expected],
    )
    assert [
        row.blocked
        for row in filter_captures(captures_df, entries_df.limit(0)).collect()
    ] == [False] * len(rows)
    assert filter_captures(captures_df.limit(0), entries_df).collect() == []
