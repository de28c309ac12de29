"""Infer new container, card, name and price selectors after a site redesign.

A page's last successful extraction provides its expected links, names and prices. The tags and
classes of the elements containing those values in its latest fetch become candidate selectors.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.markup import Selector
from shelfwright.functions.pages import elements
from shelfwright.functions.text import (
    all_non_empty,
    null_if_empty,
    outer_text,
    spaced_text,
    strip,
)
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators.extraction import parse_cards
from shelfwright.operators.fetches import FETCH_ORDER, filter_usable_fetches
from shelfwright.operators.skew import (
    top_n_per_group,
    join_lookup,
    prefilter_by_key_hash,
)
from shelfwright.session import materialize

# The fields of the layout that can be relearned.
ROLES = ("card_container", "card", "card_name", "card_price")


def relearn_card_selectors(
    log: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, count: int = 3
) -> DataFrame:
    """Return the top ``count`` selectors for each ``role``, a layout field that stopped working.

    ``precision`` is the share of selected elements that contain an expected value, ``recall`` the
    share of expected values found, and ``score`` their harmonic mean (F1). ``pages`` counts the
    pages where the selector finds an expected value. Roles whose selectors still work are omitted.
    """
    labelled = materialize(
        _label_candidate_elements(_find_broken_pages(log, layout), layout), "elements"
    )
    classes = F.col("classes")
    value_count = F.count_distinct("url_key", "value")
    class_variants = F.array_distinct(
        F.concat(classes, F.array(F.lit(""), F.array_join(classes, " ")))
    )
    candidates = (
        labelled.withColumn("classes", F.explode(class_variants))
        .groupBy("role", "tag", "classes")
        .agg(
            F.count_distinct(
                F.when(F.col("value").isNotNull(), F.col("url_key"))
            ).alias("pages"),
            (F.count("value") / F.count("*")).alias("precision"),
            value_count.alias("found"),
        )
        .filter(F.col("found") > 0)
        # Among class variants with identical metrics, keep the most specific.
        .groupBy("role", "tag", "pages", "precision", "found")
        .agg(F.max_by(classes, F.struct(F.length(classes), classes)).alias("classes"))
    )
    expected_counts = labelled.groupBy("role").agg(value_count.alias("expected"))
    precision = F.col("precision")
    recall = F.col("found") / F.col("expected")
    score = 2 * precision * recall / (precision + recall)
    scored = join_lookup(candidates, expected_counts, ["role"]).select(
        "role",
        "tag",
        "classes",
        "pages",
        "precision",
        recall.alias("recall"),
        score.alias("score"),
    )
    sort_order = [F.desc("score"), classes == "", "tag", "classes"]
    return top_n_per_group(scored, ["role"], sort_order, count, "selector_rank")


def updated_layout(
    selectors: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, min_score: float = 0.5
) -> SiteLayout:
    """Return ``layout`` with each role's best relearned selector, if it reaches ``min_score``."""
    top_selectors = selectors.filter(
        (F.col("selector_rank") == 1) & (F.col("score") >= min_score)
    )
    overrides = {
        row.role: Selector(row.tag, row.classes)
        for row in top_selectors.take(len(ROLES))
    }
    return replace(layout, **overrides)


def _find_broken_pages(log: DataFrame, layout: SiteLayout) -> DataFrame:
    """Find pages that lost all links, names or prices, with ``body`` and last ``known`` cards.

    Pages are identified from their parsed cards first, and only then joined to their bodies.
    """

    def any_card_has(field: str) -> Column:
        return F.exists("items", lambda card: all_non_empty(card[field]))

    is_valid = any_card_has("url") & any_card_has("product") & any_card_has("price")
    broken_pages = materialize(
        parse_cards(filter_usable_fetches(log), layout)
        .groupBy("url_key")
        .agg(
            F.max(F.when(is_valid, F.struct(*FETCH_ORDER, "items"))).alias("sound"),
            F.max(F.when(~is_valid, F.struct(*FETCH_ORDER))).alias("broken"),
        )
        .filter(F.col("broken.fetched_at") > F.col("sound.fetched_at"))
        .select("url_key", F.col("sound.items").alias("known"), "broken.fetch_id"),
        "broken-pages",
    )
    bodies = prefilter_by_key_hash(
        log.select("fetch_id", F.col("html").alias("body")), broken_pages, "fetch_id"
    )
    return broken_pages.join(bodies.dropDuplicates(["fetch_id"]), "fetch_id").drop(
        "fetch_id"
    )


def _label_candidate_elements(broken_pages: DataFrame, layout: SiteLayout) -> DataFrame:
    """Label each element with the expected ``value`` it holds, if any, per page and failing role.

    A role fails when expected values are on the page but its selector matches none of them. This
    excludes pages that were emptied or blocked rather than redesigned.
    """
    role = F.col("role")

    def label_element(element: Column) -> Column:
        link = element["link"]
        name = element["name"]
        price = element["price"]

        def contains_card(card: Column) -> Column:
            has_name = name.contains(F.coalesce(card["product"], F.lit("")))
            return has_name & price.contains(F.coalesce(card["price"], F.lit("")))

        starts_with_card = F.exists(
            "known", lambda card: (card["url"] == link) & contains_card(card)
        )
        # A container must start with a known card and, if the page had several, contain another.
        has_enough_cards = F.size(F.filter("known", contains_card)) >= F.least(
            F.size("known"), F.lit(2)
        )
        value = (
            F.when(
                (role == "card_container") & starts_with_card & has_enough_cards, link
            )
            .when((role == "card") & starts_with_card, link)
            .when((role == "card_name") & F.array_contains("known.product", name), name)
            .when(
                (role == "card_price") & F.array_contains("known.price", price), price
            )
        )
        is_current = F.array_contains(element["selected_as"], role).alias("is_current")
        tag = element["tag"].alias("tag")
        classes = element["classes"].alias("classes")
        return F.struct(tag, classes, null_if_empty(value).alias("value"), is_current)

    def with_values(element: Column) -> Column:
        return (
            element.withField("link", strip(element["href"]))
            .withField("name", outer_text(element["text"]))
            .withField("price", spaced_text(element["text"]))
        )

    current_selectors = {name: getattr(layout, name) for name in ROLES}
    matching_elements = F.filter(
        "examined", lambda element: element["value"].isNotNull()
    )
    is_role_failing = ~F.array_max(matching_elements["is_current"])
    return (
        broken_pages.withColumn(
            "elements", elements("body", layout.link, current_selectors)
        )
        .withColumn("elements", F.transform("elements", with_values))
        .withColumn("role", F.explode(F.lit(list(ROLES))))
        .withColumn("examined", F.transform("elements", label_element))
        .select("url_key", "role", F.inline(F.when(is_role_failing, F.col("examined"))))
    )
