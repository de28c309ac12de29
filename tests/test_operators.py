"""Tests for operator edge cases and non-default parameters."""

from bisect import bisect
from dataclasses import replace
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations
from random import Random

import pytest

from shelfwright.functions.markup import Selector
from shelfwright.layout import DEFAULT_LAYOUT
from shelfwright.operators import (
    bans,
    extraction,
    fetches,
    names,
    page_history,
    prices,
    retries,
    runs,
)
from tests.compare import assert_same_rows, rows
from tests.frames import NOON, fetch_log, create_df, make_listing_row, raw_listings


def test_cache_ttl_bounds_are_inclusive(spark):
    offsets = {"/now": 0, "/hour": -3600, "/older": -3600.000001, "/later": 0.000001}
    responses = [(url, seconds, 200, None) for url, seconds in offsets.items()]
    log = fetch_log(spark, [*responses, ("/hour", -1, 200, "a CAPTCHA")])
    cached_pages = fetches.latest_pages(log, NOON).select("url_key", "html")
    assert rows(cached_pages) == [("/hour", None), ("/now", None)]


def test_retry_chain_ends_after_six_attempts_regardless_of_delay(spark):
    statuses = [429] * 6 + [503] * 5 + [200] + [404] + [403] * 8
    log = fetch_log(
        spark, [("/p", n**3 // 50, status, "") for n, status in enumerate(statuses)]
    )
    assert rows(
        retries.retry_chains(log).select("first_fetch_id", "attempts", "retry_state")
    ) == [
        (1, 6, "gave_up"),
        (7, 6, "done"),
        (13, 1, "dropped"),
        (14, 6, "gave_up"),
        (20, 2, "retry"),
    ]


def test_ban_episode_max_gap_is_inclusive(spark):
    log = fetch_log(
        spark, [("http://h/p", seconds, 429, "") for seconds in (0, 180, 360.000001)]
    )
    episodes = bans.find_ban_episodes(fetches.label_fetches(log))
    assert rows(episodes.select("host", "blocked", "pages")) == [
        ("h", 1, 1),
        ("h", 2, 1),
    ]


def test_ban_recovery_window_excludes_start_and_includes_end(spark):
    responses = [
        ("/p", 0, 200, ""),
        ("/p", 0, 429, ""),
        ("/p", 900, 200, ""),
        ("/p", 900, 200, ""),
    ]
    recoveries = bans.find_ban_recoveries(
        fetches.label_fetches(fetch_log(spark, responses))
    )
    assert rows(recoveries) == [(2, "/p", NOON, 3, NOON + timedelta(seconds=900))]


def test_change_rate_accounts_for_unobserved_changes(spark):
    rng, seconds_per_day = Random(0), 86_400
    change_times = list(accumulate(rng.expovariate(1.5) for _ in range(4000)))
    log = fetch_log(
        spark,
        [
            ("/p", n * seconds_per_day, 200, str(bisect(change_times, n)))
            for n in range(2000)
        ],
    )
    (page,) = page_history.estimate_page_staleness(
        log, NOON + timedelta(days=2000)
    ).collect()
    assert page.versions / page.copies < 0.8
    assert (page.changes_per_day, page.stale_chance) == pytest.approx(
        (1.5, 0.777), rel=0.07
    )


def test_price_corrections_fix_misparsed_prices_and_skip_others(spark):
    expected = {
        "Rs. 500": (500, 500),
        "Rs.500.50": (500.5, 500.5),
        "₹ 50 m²": (50, 50),
        "₹ 50 per 10 kg": (50, 50),
        "₹ 1,000 - ₹ २,000 / Box": (1000, 2000),
        "₹ 1.10 Lakh": (110_000, 110_000),
        "1 to 2 LAKH": (100_000, 200_000),
        "90 lakhs - 1.2 crore": (9_000_000, 12_000_000),
    }
    correctly_parsed = [
        "₹ 1,25,000 / 10 Kg",
        "500/-",
        "-45",
        "2.675",
        ".5",
        "1.",
        "Ask Price",
        "/ 12",
        "",
        None,
    ]
    listings = raw_listings(
        spark, [make_listing_row(price=text) for text in [*expected, *correctly_parsed]]
    )
    assert {
        row[0]: row[3:] for row in rows(prices.find_price_corrections(listings))
    } == expected


def test_single_run_diff_marks_all_offers_as_added(spark):
    assert rows(runs.diff_latest_runs(raw_listings(spark, [make_listing_row()]))) == [
        ("/h", None, 100, "added")
    ]


def test_churn_and_price_index_include_runs_without_prices(spark):
    listings = raw_listings(
        spark,
        [
            make_listing_row(),
            make_listing_row(price="Ask", week=1),
            make_listing_row(week=2),
        ],
    )
    churn = [row[2:] for row in rows(runs.compute_catalog_churn(listings))]
    assert churn == [(1, 1, 0, 0), (0, 0, 0, 1), (1, 0, 1, 0)]
    assert [row[2:] for row in rows(runs.price_index(listings))] == [
        (0, 1.0, 100.0)
    ] * 3


def test_extractors_support_custom_layout(spark):
    layout = replace(
        DEFAULT_LAYOUT,
        state_marker="app['state']",
        leaf_array="kinds",
        leaf_name="title.short",
        card_container=Selector("SECTION"),
        card=Selector("article", "offer"),
        card_name=Selector("b"),
        card_price=Selector("i"),
    )
    html = """<script>app['state'] = {"kinds": [{"title.short": "Taps", "fname": "/t"}]};</script>
        <section><article class=offer><a href=/1><b>Tap</b></a><i>5</i></article></section>"""
    pages_df = fetches.filter_usable_fetches(fetch_log(spark, [("/p", 0, 200, html)]))
    assert rows(extraction.extract_listings(pages_df, layout)) == [
        (1, "Tap", "5", "/1")
    ]
    leaves = extraction.extract_leaf_categories(
        pages_df, "https://a.example/k/", layout
    )
    assert rows(leaves) == [(1, "Taps", None, None, "https://a.example/t.html")]


def test_embedded_json_ignores_scripts_in_comments_styles_and_attributes(spark):
    script = "<script>window.__INITIAL_STATE__ = {};"
    bodies = [
        f"<!-- {script}",
        f"<style>{script}",
        f"<a title='{script}'>",
        f"<!-->{script}",
    ]
    pages_df = fetches.filter_usable_fetches(
        fetch_log(spark, [("/p", 0, 200, body) for body in bodies])
    )
    assert rows(extraction.extract_embedded_json(pages_df)) == [(4, "ok", "{}")]


def test_large_page_is_parsed_without_truncation(spark):
    leaves_json = ", ".join(['{"name": "\\u20b9"}'] * 50_000)
    html = f"<a {'x=1 ' * 50_000}><script>window.__INITIAL_STATE__ = {{\"mcats\": [{leaves_json}]}};"
    pages_df = fetches.filter_usable_fetches(fetch_log(spark, [("/p", 0, 200, html)]))
    assert (
        extraction.extract_leaf_categories(pages_df, "https://a.example/").count()
        == 50_000
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.75", "0.8", "0.9"])
def test_similar_names_match_brute_force_jaccard(spark, threshold):
    rng = Random(0)
    vocabulary = [f"w{i}" for i in range(40)]
    pools = [vocabulary[:size] for size in range(2, 40, 2) for _ in range(8)]
    product_names = {
        " ".join(rng.sample(pool, len(pool) - rng.randrange(3))) for pool in pools
    }
    pairs = (
        (a, b, set(a.split()), set(b.split()))
        for a, b in combinations(sorted(product_names), 2)
    )
    expected = [
        ("Hand", a, b, len(tokens_a & tokens_b) / len(tokens_a | tokens_b))
        for a, b, tokens_a, tokens_b in pairs
        if len(tokens_a & tokens_b) >= Fraction(threshold) * len(tokens_a | tokens_b)
    ]
    df = create_df(
        spark,
        [("Hand", name) for name in product_names],
        "sub_category string, product string",
    )
    assert_same_rows(names.find_similar_product_names(df, float(threshold)), expected)
