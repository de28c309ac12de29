"""Tests for the ML models, evaluated on held-out data."""

import math
from dataclasses import replace
from itertools import product
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from shelfwright.functions.markup import Selector
from shelfwright.functions.text import words
from shelfwright.layout import DEFAULT_LAYOUT
from shelfwright.models import (
    articles,
    block_pages,
    matching,
    placement,
    pricing,
    selectors,
    soft_bans,
)
from shelfwright.operators import extraction, fetches
from shelfwright.queries import models
from shelfwright.queries import sql_parts as sql
from shelfwright.sources.tables import read_table
from tests.compare import rows, run_sql
from tests.frames import make_listing_page, fetch_log, make_listing_row, raw_listings

OFFERS = f"""(
    SELECT *, min(run_date) OVER (PARTITION BY url) = (SELECT max(run_date) FROM raw_listings)
        AS new
    FROM {sql.trim_listings("raw_listings")} WHERE url <> '')"""
ON_LAST_DAY = "reviewed_on = date'2025-07-02'"


def precision_and_recall(outcomes: list[tuple[bool, bool]]) -> tuple[float, float]:
    """Compute precision and recall from (label, prediction) pairs."""
    assert len(outcomes) > 500
    return mean(y for y, pred in outcomes if pred), mean(
        pred for y, pred in outcomes if y
    )


def test_predicts_known_category_for_all_new_or_uncategorized_products(spark, data_dir):
    from_clause = f"FROM {OFFERS} WHERE product <> ''"
    expected_sql = f"SELECT DISTINCT url, product {from_clause} AND (new OR coalesce(category, '') = '')"
    categories = rows(
        run_sql(
            f"SELECT DISTINCT category {from_clause} AND NOT new AND category <> ''",
            data_dir,
        )
    )
    result = rows(models.predict_category(spark, data_dir))
    assert [row[:2] for row in result] == rows(run_sql(expected_sql, data_dir))
    assert all(
        (category,) in categories and 0 <= confidence <= 1
        for *_, category, confidence in result
    )


def test_category_accuracy_on_new_offers_beats_baseline(spark, sample_dir):
    labels = set(
        rows(run_sql(f"SELECT url, category FROM {OFFERS} WHERE new", sample_dir))
    )
    new_urls = {url for url, _ in labels}
    result = rows(models.predict_category(spark, sample_dir))
    assert (
        mean(
            (url, category) in labels
            for url, _, category, _ in result
            if url in new_urls
        )
        > 0.85
    )
    ((majority_class,),) = rows(
        run_sql(f"SELECT mode(category) FROM {OFFERS} WHERE NOT new", sample_dir)
    )
    assert (
        mean((url, majority_class) in labels for url, *_ in result if url in new_urls)
        < 0.85 - 0.4
    )


def test_suggests_top_three_leaf_tags_within_sub_category_per_new_offer(
    spark, data_dir
):
    named_offers_sql = f"(FROM {OFFERS} WHERE product <> '' AND sub_category <> '')"
    known_leaves_sql = f"""
        SELECT DISTINCT sub_category, sub_sub_category AS leaf FROM {named_offers_sql}
        WHERE leaf <> '' AND NOT new"""
    ranks_sql = f"""
        SELECT url, sub_category, row_number() OVER (PARTITION BY url, sub_category) AS place
        FROM (SELECT DISTINCT url, sub_category FROM {named_offers_sql} WHERE new)
        JOIN ({known_leaves_sql}) USING (sub_category) QUALIFY place <= 3"""
    result = rows(models.suggest_leaf_tags(spark, data_dir))
    assert [row[:3] for row in result] == rows(run_sql(ranks_sql, data_dir))
    assert {(group, leaf) for _, group, _, leaf in result} <= set(
        rows(run_sql(known_leaves_sql, data_dir))
    )
    assert len({(url, group, leaf) for url, group, _, leaf in result}) == len(result)


def test_top_leaf_suggestion_accuracy_beats_baseline(spark, sample_dir):
    labels = set(
        rows(
            run_sql(
                f"SELECT url, sub_category, sub_sub_category FROM {OFFERS}", sample_dir
            )
        )
    )
    result = rows(models.suggest_leaf_tags(spark, sample_dir))
    assert (
        mean(
            (url, group, leaf) in labels
            for url, group, rank, leaf in result
            if rank == 1
        )
        > 0.7
    )
    baseline_sql = f"SELECT sub_category, mode(sub_sub_category) FROM {OFFERS} WHERE NOT new GROUP BY 1"
    baseline = dict(rows(run_sql(baseline_sql, sample_dir)))
    gains = (
        ((url, group, leaf) in labels) - ((url, group, baseline[group]) in labels)
        for url, group, rank, leaf in result
        if rank == 1
    )
    assert mean(gains) > 0.2


def test_offer_labels_do_not_leak_into_predictions(spark):
    train_rows = [
        make_listing_row("brass tap", url="/1", category="Pipes", leaf="taps"),
        make_listing_row("claw hammer"),
    ]
    listings = raw_listings(
        spark,
        [
            *train_rows,
            make_listing_row("brass tap", "9", "/new", 1, category="Toys", leaf="own"),
        ],
    )
    assert [row[2] for row in rows(placement.predict_category(listings))] == ["Pipes"]
    assert [row[3] for row in rows(placement.suggest_leaf_tags(listings))] == [
        "taps",
        "claw",
    ]
    assert rows(pricing.estimate_prices(listings)) == [
        ("/new", 9.0, pytest.approx(100))
    ]


def test_models_return_no_rows_without_training_data(spark):
    new_listings = raw_listings(spark, [make_listing_row()])
    for model in (
        placement.predict_category,
        placement.suggest_leaf_tags,
        pricing.estimate_prices,
    ):
        assert rows(model(new_listings)) == []


def test_price_estimates_cover_new_or_unpriced_offers_and_are_deterministic(
    spark, odd_dir
):
    expected_sql = f"""
        SELECT url, min(nullif({sql.price("price")}, 0)) AS listed FROM {OFFERS}
        GROUP BY url, new HAVING new OR listed IS NULL"""
    result = rows(models.estimate_prices(spark, odd_dir))
    assert [row[:2] for row in result] == rows(run_sql(expected_sql, odd_dir))
    assert all(0 < estimate < math.inf for *_, estimate in result)
    assert result == rows(models.estimate_prices(spark, odd_dir))


def test_price_estimates_for_new_offers_beat_median_baseline(spark, sample_dir):
    result = rows(models.estimate_prices(spark, sample_dir))
    errors = [abs(math.log(estimate / price)) for _, price, estimate in result if price]
    train_prices_sql = f"""
        SELECT min(nullif({sql.price("price")}, 0)) AS listed FROM {OFFERS}
        WHERE NOT new GROUP BY url HAVING listed IS NOT NULL"""
    baseline = median(price for (price,) in rows(run_sql(train_prices_sql, sample_dir)))
    baseline_errors = [
        abs(math.log(baseline / price)) for _, price, _ in result if price
    ]
    assert median(errors) < min(0.45, 0.6 * median(baseline_errors))


def test_rare_token_in_any_offer_name_affects_price_estimate(spark):
    train_rows = [
        make_listing_row(f"tap a{n // 2} b{n // 2}", url=f"/{n}") for n in range(1200)
    ]
    train_rows += [
        make_listing_row("zircon tap", "90000", f"/dear{n}") for n in range(2)
    ]
    new_rows = [
        make_listing_row(name, url=url, week=1)
        for name, url in [("tap", "/x"), ("a tap", "/y")]
    ]
    listings = raw_listings(
        spark,
        [*train_rows, *new_rows, make_listing_row("zircon tap", url="/y", week=1)],
    )
    (_, _, base_estimate), (_, _, rare_estimate) = rows(
        pricing.estimate_prices(listings)
    )
    assert (
        base_estimate == pytest.approx(100, rel=0.05)
        and rare_estimate > 1.5 * base_estimate
    )


def test_boosting_shuffles_no_strings_and_deduplicates_features(spark, monkeypatch):
    feature_arrays = []
    original_fn = pricing._pull_by_cues

    def spy(offers, features, *args):
        assert not any(
            "string" in dtype for _, dtype in offers.dtypes + features.dtypes
        )
        feature_arrays.extend(row.cues for row in features.collect())
        return original_fn(offers, features, *args)

    monkeypatch.setattr(pricing, "_pull_by_cues", spy)
    name_variants = [make_listing_row(f"tap model{n}", url="/busy") for n in range(600)]
    pricing.estimate_prices(raw_listings(spark, name_variants), steps=1)
    # 600 model tokens, plus the token shared by all names and the leaf category.
    assert sum(map(len, feature_arrays)) == len(set().union(*feature_arrays)) == 602
    assert max(map(len, feature_arrays)) < 150


def test_matching_ignores_stop_words_learned_from_name_variants(spark):
    name_variants = [
        make_listing_row(name, url=f"/{noun}", week=week)
        for noun in ("saw", "drill", "file", "vice")
        for week, name in enumerate(
            (f"Acme steel {noun} 10", f"Premium Acme steel {noun} 10")
        )
    ]
    unseen = {
        "/a": "Acme steel tap 10",
        "/b": "TAP 10, premium steel (Acme)",
        "/c": "Acme steel tap 12",
    }
    offers = [
        make_listing_row(name, str(100 + 50 * n), url)
        for n, (url, name) in enumerate(unseen.items())
    ]
    result = matching.match_products_across_sellers(
        raw_listings(spark, name_variants + offers)
    )
    assert rows(result.select("url", "article", "offers", "lowest_price", "premium"))[
        :3
    ] == [
        ("/a", "10 acme steel tap", 2, 100.0, 0.0),
        ("/b", "10 acme steel tap", 2, 100.0, 0.5),
        ("/c", "12 acme steel tap", 1, 200.0, 0.0),
    ]


def test_premiums_compare_corrected_prices_with_same_unit(spark):
    raw_prices = [
        "Rs. 500 / Kg",
        "₹ 6,000 / 10 kg",
        "₹ 0.01 Lakh / Kg",
        "₹ 5 - 9 / Piece",
        "0 / Kg",
    ]
    offers = [
        make_listing_row(price=text, url=f"/{n}") for n, text in enumerate(raw_prices)
    ]
    result = matching.match_products_across_sellers(raw_listings(spark, offers))
    assert rows(
        result.select("url", "unit", "lowest_price", F.round("premium", 9))
    ) == [
        ("/0", "kg", 500.0, 0.0),
        ("/1", "kg", 500.0, 0.2),
        ("/2", "kg", 500.0, 1.0),
        ("/3", "piece", 5.0, 0.0),
    ]


def test_names_differing_in_one_attribute_are_not_matched(spark, sample_dir):
    attributes = [
        ("Acme", "Apex"),
        ("Steel", "Brass"),
        ("Valve", "Pump"),
        ("10 mm", "12 mm"),
    ]
    hard_negatives = [
        make_listing_row(" ".join(name), url=f"/near/{name}")
        for name in product(*attributes)
    ]
    listings = read_table(spark, sample_dir, "raw_listings").union(
        raw_listings(spark, hard_negatives)
    )
    matched_df = matching.match_products_across_sellers(listings).filter(
        "url LIKE '/near/%'"
    )
    assert rows(matched_df.select("offers")) == [(1,)] * 16


def test_matches_held_out_name_variants_but_not_unrelated_offers(
    spark, large_sample_dir
):
    # Move a third of the offers to a new URL in later runs to hold out their name variants.
    is_moved = "pmod(hash(trim(url)), 3) = 0 AND run_date > date'2025-05-20'"
    listings = read_table(spark, large_sample_dir, "raw_listings").filter(
        "trim(url) != ''"
    )
    listings = listings.withColumn(
        "url", F.expr(f"if({is_moved}, trim(url) || '#moved', url)")
    )
    matched_df = matching.match_products_across_sellers(listings)
    offers = {
        url: rest
        for url, *rest in rows(matched_df.select("url", "article_id", words("product")))
    }
    pairs = [
        (offers[url], offers[f"{url}#moved"])
        for url in offers
        if f"{url}#moved" in offers
    ]
    match_flags = [old[0] == new[0] for old, new in pairs if set(old[1]) != set(new[1])]
    assert len(match_flags) >= 10 and mean(match_flags) > 0.7
    assert len({article_id for article_id, _ in offers.values()}) > 0.8 * (
        len(offers) - len(pairs)
    )


def test_distinguishes_unseen_block_pages_from_empty_listings(spark):
    # Synthetic responses: valid pages, explicit blocks, soft bans and empty leaf categories.
    menu = '<nav><a href="/">Home</a></nav>'
    responses = []
    for n in range(40):
        cards = [(f"Item {'abc'[k % 3] * n}", "5", f"/{k}") for k in range(n % 7 + 1)]
        responses += [(f"/{n}", 0, 200, menu + make_listing_page(*cards))]
        responses += [(f"/{n}", 1, 200, f"{menu}<p>Solve CAPTCHA {n}</p>")] * (n % 2)
    responses += [
        (f"/{n}", 2, 200, f"{menu}<div>Slow down for {n} minutes</div>")
        for n in range(6)
    ]
    responses += [
        (f"/{leaf}", 2, 200, f'{menu}<h1>{leaf}</h1><p>Nothing yet<a href="..">Up</a>')
        for leaf in "xyz"
    ]
    responses += [("/6", 2, 200, ""), ("/7", 2, 200, None)]
    result = rows(
        soft_bans.detect_soft_bans(fetch_log(spark, responses)).select(
            "url_key", "soft_ban"
        )
    )
    assert result == [(f"/{n}", True) for n in range(8)] + [
        (f"/{leaf}", False) for leaf in "xyz"
    ]


def test_detects_soft_bans_in_sample_data(spark, sample_dir):
    expected_sql = f"""
        SELECT fetch_id FROM {sql.FETCHES}
        WHERE label = 'ok' AND (html LIKE '%Unusual traffic%' OR coalesce(html, '') = '')"""
    flagged_df = (
        models.detect_soft_bans(spark, sample_dir).filter("soft_ban").select("fetch_id")
    )
    assert rows(flagged_df) == rows(run_sql(expected_sql, sample_dir)) != []


def test_relearned_selectors_extract_unseen_redesigned_page(spark):
    def apply_redesign(html: str) -> str:
        html = html.replace(
            '<li class="mListPrc"', '<li>Advert</li><li class="tile wide"'
        )
        html = html.replace("<h3>", '<b>New</b><b class="title">').replace(
            "</h3>", "</b>"
        )
        return html.replace(
            '<span class="prc cp tcur"', '<span>from</span><span class="amount"'
        )

    def make_cards(page: int) -> list[tuple]:
        return [(f"Item {page}-{n}", f"₹ {page}{n}", f"/{page}/{n}") for n in range(3)]

    old = [
        (f"/{page}", 0, 200, make_listing_page(*make_cards(page))) for page in range(4)
    ]
    new = [(url, 60, 200, apply_redesign(html)) for url, _, _, html in old[:3]] + [
        ("/3", 60, 200, "Busy")
    ]
    layout = selectors.updated_layout(
        selectors.relearn_card_selectors(fetch_log(spark, old + new))
    )
    assert (layout.card_name, layout.card_price) == (
        Selector("b", "title"),
        Selector("span", "amount"),
    )
    holdout_df = fetches.filter_usable_fetches(
        fetch_log(
            spark, [("/9", 90, 200, apply_redesign(make_listing_page(*make_cards(9))))]
        )
    )
    assert rows(
        extraction.extract_listings(holdout_df, layout).drop("fetch_id")
    ) == make_cards(9)
    assert rows(selectors.relearn_card_selectors(fetch_log(spark, old))) == []


def test_relearns_selector_for_renamed_container(spark):
    old = [
        (
            f"/{n}",
            0,
            200,
            make_listing_page((f"Saw {n}", "5", f"/s{n}"), (f"Tap {n}", "7", f"/t{n}")),
        )
        for n in range(3)
    ]
    new = [
        (url, 60, 200, html.replace("absltdiv bgw", "grid")) for url, _, _, html in old
    ]
    layout = selectors.updated_layout(
        selectors.relearn_card_selectors(fetch_log(spark, old + new))
    )
    assert layout == replace(DEFAULT_LAYOUT, card_container=Selector("div", "grid"))


def test_relearned_selectors_recover_cards_from_redesigned_sample_pages(
    spark, large_sample_dir
):
    layout = selectors.updated_layout(
        models.relearn_card_selectors(spark, large_sample_dir)
    )
    pages_df = fetches.filter_usable_fetches(
        read_table(spark, large_sample_dir, "fetch_log")
    ).distinct()
    cards_per_page = F.regexp_count("html", F.lit('(?i)<li class="tile'))
    (total_cards,) = pages_df.agg(F.sum(cards_per_page)).first()
    extracted_count = extraction.extract_listings(
        pages_df.filter(cards_per_page > 0), layout
    ).count()
    assert total_cards > 100 and extracted_count > 0.9 * total_cards


def test_offer_matching_generalizes_to_held_out_articles(spark, large_sample_dir):
    offers = read_table(spark, large_sample_dir, "seller_offers")
    reviews = read_table(spark, large_sample_dir, "pair_reviews")
    matched_df = articles.match_seller_offers(
        offers, reviews.filter(f"NOT {ON_LAST_DAY}")
    )
    result = rows(matched_df.select("offer_id", "article_id"))
    article_by_offer = dict(result)
    assert len(result) == len(article_by_offer) == offers.count()
    holdout = rows(reviews.filter(ON_LAST_DAY))
    outcomes = [
        (label, article_by_offer[a] == article_by_offer[b])
        for a, b, _, label in holdout
    ]
    precision, recall = precision_and_recall(outcomes)
    assert precision > 0.97 and recall > 0.85


def test_distinguishes_reworded_block_pages_from_notices(spark, large_sample_dir):
    log = read_table(spark, large_sample_dir, "recrawl_log")
    reviews = read_table(spark, large_sample_dir, "page_reviews")
    scored_df = block_pages.classify_block_pages(
        log, reviews.filter(f"NOT {ON_LAST_DAY}")
    )
    holdout_df = scored_df.join(reviews.filter(ON_LAST_DAY), "fetch_id")
    precision, recall = precision_and_recall(
        rows(holdout_df.select("blocked", "soft_ban"))
    )
    assert precision > 0.88 and recall > 0.97
