"""Backfill-style queries that run one extractor over every usable fetch in the fetch log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.markup import Selector
from shelfwright.layout import DEFAULT_LAYOUT
from shelfwright.operators import extraction, fetches
from shelfwright.queries.inputs import BASE_URL, load_input_table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's heading in all three text modes to show where names lose whitespace."""
    return extraction.extract_headings(_copies(spark, data_dir))


def extract_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category heading and sub-category links from each directory page fetch."""
    return extraction.extract_sub_categories(_copies(spark, data_dir))


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the state object from each page that references one, or report why that failed."""
    return extraction.extract_embedded_json(_copies(spark, data_dir))


def extract_leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract leaf categories from the embedded state of each sub-category page fetch."""
    return extraction.extract_leaf_categories(_copies(spark, data_dir), BASE_URL)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, price text and link of every product card in each usable fetch."""
    return extraction.extract_listings(_copies(spark, data_dir))


def extract_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the directory extractor on the ``nav`` element of another site's pages."""
    layout = replace(DEFAULT_LAYOUT, directory=Selector("nav"))
    return extraction.extract_sub_categories(
        load_input_table(spark, data_dir, "pages"), layout, "page_id"
    )


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.filter_usable_fetches(load_input_table(spark, data_dir, "fetch_log"))
