"""Queries that train a model on the input tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.models import (
    articles,
    block_pages,
    matching,
    placement,
    pricing,
    selectors,
    soft_bans,
    tiers,
)
from shelfwright.operators import cleaning
from shelfwright.queries.inputs import load_input_table


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for new or uncategorized products, training on other products' names."""
    return placement.predict_category(load_input_table(spark, data_dir, "raw_listings"))


def suggest_leaf_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three leaf categories from each new product's name, to cross-check its tags."""
    return placement.suggest_leaf_tags(
        load_input_table(spark, data_dir, "raw_listings")
    )


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for each new or unpriced product, using names and categories as features."""
    return pricing.estimate_prices(load_input_table(spark, data_dir, "raw_listings"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's prices into budget, middle and premium tiers."""
    return tiers.compute_price_tiers(
        cleaning.clean_products(load_input_table(spark, data_dir, "raw_listings"))
    )


def match_products_across_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each offer to its article regardless of wording, with that article's lowest price."""
    return matching.match_products_across_sellers(
        load_input_table(spark, data_dir, "raw_listings")
    )


def detect_soft_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score usable pages that produced no records by their similarity to block pages."""
    return soft_bans.detect_soft_bans(load_input_table(spark, data_dir, "fetch_log"))


def relearn_card_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn new selectors for cards and their fields from pages where extraction has degraded."""
    return selectors.relearn_card_selectors(
        load_input_table(spark, data_dir, "fetch_log")
    )


def match_seller_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each seller offer to its article, using vocabulary learned from hand-labeled pairs."""
    offers = load_input_table(spark, data_dir, "seller_offers")
    return articles.match_seller_offers(
        offers, load_input_table(spark, data_dir, "pair_reviews")
    )


def classify_block_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable response in the recrawl log based on the text of reviewed block pages."""
    recrawl_log = load_input_table(spark, data_dir, "recrawl_log")
    return block_pages.classify_block_pages(
        recrawl_log, load_input_table(spark, data_dir, "page_reviews")
    )
