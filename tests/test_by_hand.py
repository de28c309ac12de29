"""Test queries on small synthetic inputs against manually computed results."""

from datetime import timedelta

import pytest

from shelfwright.queries import all_queries
from shelfwright.queries.inputs import CACHE_AS_OF
from tests import odd_tables
from tests.compare import assert_same_rows
from tests.frames import NOON, make_listing_row

QUERIES = all_queries()
DAY = NOON.date()
HAND_TOOLS_LINEAGE = ("Tools", "Hand")


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


def before_cache(seconds: float):
    return CACHE_AS_OF - timedelta(seconds=seconds)


def leaf(name: str, brand: str | None = None, url: str | None = None) -> tuple:
    return *HAND_TOOLS_LINEAGE, name, brand, None, url


def task(batch_id: int, state: str, start: float, end: float | None) -> tuple:
    return batch_id, DAY, "Hand", state, at(start), None if end is None else at(end)


def make_priced_listings(*prices: float) -> list[tuple]:
    return [
        make_listing_row(price=str(price), url=f"/{n}")
        for n, price in enumerate(prices)
    ]


CASES = {
    "category_price_rollup": (
        {
            "raw_listings": [
                *make_priced_listings(0, 10),
                make_listing_row(price="10", url="/1", leaf="b"),
                make_listing_row(price="50", url="", sub_category=None),
            ]
        },
        [
            (0, None, None, 3, 2, 1, 0.0, 10.0, 20.0, 50.0),
            (1, "Tools", None, 3, 2, 1, 0.0, 10.0, 20.0, 50.0),
            (2, "Tools", None, 1, 0, 0, 50.0, 50.0, 50.0, 50.0),
            (2, *HAND_TOOLS_LINEAGE, 2, 2, 1, 0.0, 5.0, 5.0, 10.0),
        ],
    ),
    "price_outliers": (
        {"raw_listings": make_priced_listings(0, 9, 10, 100, 200, 1000, 1001)},
        [
            (*HAND_TOOLS_LINEAGE, "Hammer", 0.0, "/0", 100.0, "low"),
            (*HAND_TOOLS_LINEAGE, "Hammer", 9.0, "/1", 100.0, "low"),
            (*HAND_TOOLS_LINEAGE, "Hammer", 1001.0, "/6", 100.0, "high"),
        ],
    ),
    "cheapest_per_leaf": (
        {
            "raw_listings": [
                *make_priced_listings(0, 7, 7, 9, 8, 6, 30),
                make_listing_row("Axe", "1", "/6"),
            ]
        },
        [
            (*HAND_TOOLS_LINEAGE, "claw", 1, "/6", "Axe", 1.0),
            (*HAND_TOOLS_LINEAGE, "claw", 2, "/5", "Hammer", 6.0),
            (*HAND_TOOLS_LINEAGE, "claw", 3, "/1", "Hammer", 7.0),
            (*HAND_TOOLS_LINEAGE, "claw", 4, "/2", "Hammer", 7.0),
            (*HAND_TOOLS_LINEAGE, "claw", 5, "/4", "Hammer", 8.0),
        ],
    ),
    "unit_prices": (
        {
            "raw_listings": [
                make_listing_row(price=text)
                for text in ("₹ 90/ 10 Kg", "500/-", "5/0 m") * 2
            ]
        },
        [
            ("/h", "₹ 90/ 10 Kg", 90.0, 10.0, "kg", 9.0),
            ("/h", "500/-", 500.0, 1.0, None, None),
            ("/h", "5/0 m", 5.0, 0.0, "m", None),
        ],
    ),
    "category_tree": (
        {
            "raw_listings": [
                *make_priced_listings(1, 2),
                make_listing_row(leaf="own", url=""),
                make_listing_row(leaf="x", price=""),
            ],
            "leaf_category_feed": [
                leaf("claw ", url="/c#1"),
                leaf("claw", url="/c"),
                leaf("bare"),
            ],
        },
        [
            (*HAND_TOOLS_LINEAGE, "claw", True, 1, 2),
            (*HAND_TOOLS_LINEAGE, "bare", True, 0, 0),
            (*HAND_TOOLS_LINEAGE, "own", False, 0, 0),
        ],
    ),
    "enrich_products_with_brands": (
        {
            "raw_listings": [
                make_listing_row(),
                make_listing_row(leaf="a, b"),
                make_listing_row(leaf=None, url="/n"),
            ],
            "leaf_category_feed": [
                leaf("claw", "zed"),
                leaf("claw", " zed"),
                leaf("a, b", "Acme"),
                leaf("a", "Other"),
                leaf(None, "Null"),
                leaf("claw", ""),
            ],
        },
        [
            (
                *HAND_TOOLS_LINEAGE,
                "Hammer",
                100.0,
                "/h",
                "a, b, claw",
                2,
                "Acme, zed",
                2,
            ),
            (*HAND_TOOLS_LINEAGE, "Hammer", 100.0, "/n", "", 0, "", 0),
        ],
    ),
    "conflicting_products": (
        {
            "raw_listings": [
                make_listing_row(),
                make_listing_row(leaf="b"),
                make_listing_row(None, "0"),
                make_listing_row(""),
                *make_priced_listings(1),
            ]
        },
        [("/h", 3, 3, 2, 1, 0.0, 100.0)],
    ),
    "profile_listings": (
        {
            "raw_listings": [
                make_listing_row("é ", None, ""),
                make_listing_row("é ", None, "/h"),
                make_listing_row("É", None),
            ]
        },
        [
            (DAY, "category", 3, 0, 0, 0, 1, 5),
            (DAY, "sub_category", 3, 0, 0, 0, 1, 4),
            (DAY, "sub_sub_category", 3, 0, 0, 0, 1, 4),
            (DAY, "product", 3, 0, 0, 2, 2, 2),
            (DAY, "price", 3, 3, 0, 0, 0, None),
            (DAY, "url", 3, 0, 1, 0, 2, 2),
        ],
    ),
    "reconcile_batches": (
        {
            "raw_listings": [
                make_listing_row(),
                make_listing_row(),
                make_listing_row(leaf=None, batch_id=9),
            ],
            "staging_batches": [
                task(1, "success", 0, 1),
                task(2, "success", 0, 1),
                task(3, "success", 0, None),
            ],
        },
        [
            (1, "success", 2, 1, "complete"),
            (2, "success", 0, 0, "empty"),
            (3, "success", 0, 0, "unfinished"),
            (9, None, 1, 0, "unknown"),
        ],
    ),
    "missing_pages": (
        {
            "target_urls": [("/old",), (" /old#a",), ("/fresh",), ("",)],
            "sub_category_feed": [
                (*HAND_TOOLS_LINEAGE, "/failed"),
                ("", "Hand", "/skipped"),
            ],
            "leaf_category_feed": [leaf("claw", url="/later")],
            "fetch_log": [
                (1, "/old", before_cache(3601), 200, ""),
                (2, "/fresh", before_cache(3600), 200, ""),
                (3, "/failed", before_cache(5), 200, "Captcha"),
                (4, "/later", before_cache(-1), 200, ""),
            ],
        },
        [
            (1, "/old", 2, "expired"),
            (2, "/failed", 1, "failed"),
            (3, "/later", 1, "never_fetched"),
        ],
    ),
    "frequent_name_words": (
        {
            "raw_listings": [
                make_listing_row("Tap tap-10"),
                make_listing_row("TAP"),
                make_listing_row("TAP"),
                make_listing_row(None),
            ]
        },
        [("Tools", "tap", 2, 3), ("Tools", "10", 1, 3)],
    ),
    "retry_status": (
        {
            "fetch_log": [(n, "/a", at(n), 503, "") for n in range(6)]
            + [(7, "/b", at(0), 429, "")] * 6
            + [
                (9, "/c", at(0), 200, ""),
                (8, "/c#x", at(0), 500, ""),
                (10, "/d", at(0), 404, ""),
            ]
        },
        [
            ("/a", 6, at(5), "retryable", "gave_up"),
            ("/b", 1, at(0), "blocked", "retry"),
            ("/c", 2, at(0), "ok", "done"),
            ("/d", 1, at(0), "other", "dropped"),
        ],
    ),
    "partition_manifest": (
        {
            "raw_listings": [
                make_listing_row(sub_category=key)
                for key in ("A & B", "a-b", "a-b", "", None)
            ]
        },
        [("A & B", "a_b", 1, 2), ("a-b", "a_b", 2, 2), ("", "", 1, 1)],
    ),
    "union_batches": (
        {
            "listing_files": [
                ("1/_a.json", NOON, "[\n{},\n{}\n]"),
                ("2/_a.json", NOON, "{}\n{"),
                ("2/b.json", NOON, "[{}]"),
            ]
        },
        [("_a", 2, 3), ("b", 1, 1)],
    ),
    "partition_json_records": (
        {
            "leaf_files": [("a", NOON, '[{"z": [1.5],\n  "category": " A b"}, {}]')],
            "listing_files": [
                ("_b", NOON, '[{"category": 7.0}]'),
                ("c", NOON, '{"category": 1}'),
            ],
        },
        [
            (
                "leaf_files",
                "a_b",
                " A b",
                "category,z",
                '{"z": [1.5],"category": " A b"}',
            ),
            ("listing_files", "7_0", "7.0", "category", '{"category": 7.0}'),
        ],
    ),
    "audit_request_pace": (
        {
            "fetch_log": [
                (n, "http://h/", at(seconds), status, "")
                for n, (seconds, status) in enumerate(
                    [(-1, 200), (1, 429), (3.5, 429), (3.5, 200), (59, 200), (61, 200)]
                )
            ]
        },
        [("h", at(-3600), 1, 0, 0, 0, 1), ("h", at(0), 5, 3, 2, 1, 4)],
    ),
    "crawl_run_report": (
        {
            "staging_batches": [
                task(1, "success", 0, 100),
                task(2, "failed", 50, 100),
                task(3, "success", 100, 120.5),
                task(5, "success", 200, 300),
                task(4, "success", 290, 300),
                task(6, "running", -5, None),
            ]
        },
        [(DAY, 6, 2, at(-5), at(300), 4, 220.5, 2)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(QUERIES[name](spark, odd_tables.write(tmp_path, tables)), expected)
