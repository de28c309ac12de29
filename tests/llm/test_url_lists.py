"""Test point-in-time URL blocking by replaying list history per capture. All lists are synthetic."""

import random
from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import url_lists

HOSTS = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.test"]
PATHS = ["", "/en", "/en/news", "/english"]
ACTIONS = ["remove", "allow", "block"]


def create_entries_df(spark, rows: list[tuple]) -> DataFrame:
    schema = "list_name string, pattern string, action string, at long"
    entries_df = spark.createDataFrame(rows, schema)
    return entries_df.withColumn("effective_at", F.timestamp_seconds("at"))


def create_captures_df(spark, rows: list[tuple]) -> DataFrame:
    captures_df = spark.createDataFrame(rows, "url string, moment long")
    return captures_df.withColumn("fetched_at", F.timestamp_seconds("moment"))


def verdict(url: str, fetched_at: int, entries: list[tuple]) -> tuple:
    latest_actions = {}
    parsed_url = urlsplit(url)
    matching_rules = []
    for list_name, pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        if effective_at <= fetched_at:
            latest_actions[list_name, pattern] = action
    for (list_name, pattern), action in latest_actions.items():
        domain, slash, path = pattern.partition("/")
        in_domain = f".{parsed_url.hostname}".endswith(f".{domain}")
        if (
            action != "remove"
            and in_domain
            and f"{parsed_url.path}/".startswith(f"{slash}{path}/")
        ):
            matching_rules.append(
                (len(domain), len(path), action == "block", list_name, pattern)
            )
    return max(matching_rules)[2:] if matching_rules else (False, None, None)


def test_random_lists_match_reference_across_time_scales(spark):
    rng = random.Random(10)
    timestamps = [
        rng.choice([-1, 1]) * int(10 ** (9 * rng.random())) for _ in range(150)
    ]
    patterns = [host + path for host in HOSTS for path in PATHS]
    entries = [
        tuple(map(rng.choice, ("xy", patterns, ["remove", *ACTIONS], timestamps)))
        for _ in range(400)
    ]
    captures = [
        (
            f"https://u@{rng.choice(HOSTS).upper()}:8{rng.choice(PATHS)}/7?q=/en",
            timestamp + offset,
        )
        for timestamp in timestamps * 3
        for offset in (-1, 0, 1)
    ]
    flagged_df = url_lists.flag_blocked_captures(
        create_captures_df(spark, captures), create_entries_df(spark, entries)
    )
    actual = flagged_df.select(
        "url", "moment", "blocked", "rule.list_name", "rule.pattern"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*c, *verdict(*c, entries)) for c in captures
    )


def test_handles_edge_case_entries_and_captures(spark):
    entries = [
        (None, "HTTP://Old.example/", "block", None),
        (None, "old.example", "remove", 10),
        ("x", "new.example", "block", 10),
        ("x", None, "block", 0),
        ("x", "", "block", 0),
        ("x", "fine.example", None, 0),
    ]
    expected = {
        ("old.example", -(10**9)): True,
        ("old.example", None): False,
        ("//new.example./" + "a/" * 50_000, None): True,
        ("new.example", 9): False,
        ("fine.example", 5): False,
        ("", 5): False,
        (None, 5): False,
    }
    captures_df = create_captures_df(spark, list(expected)).withColumns(
        {"rule": F.lit(1), "level": F.lit(2)}
    )
    entries = create_entries_df(spark, entries)
    flagged_rows = url_lists.flag_blocked_captures(captures_df, entries).collect()
    assert {(row.url, row.moment): row.blocked for row in flagged_rows} == expected
    assert (
        url_lists.flag_blocked_captures(captures_df, entries.limit(0))
        .filter("NOT blocked")
        .count()
        == 7
    )
    assert url_lists.flag_blocked_captures(captures_df.limit(0), entries).count() == 0
