"""Queries on the links between stored pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import fetches, importance, links, pagination
from shelfwright.queries.inputs import load_input_table


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every resolved link on the stored pages, including links to URLs not yet stored."""
    return links.page_links(links.link_graph(_load_stored_pages(spark, data_dir)))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page's link distance from the targets, or null if it is unreachable."""
    targets = load_input_table(spark, data_dir, "target_urls")
    return links.link_depth(
        targets, links.link_graph(_load_stored_pages(spark, data_dir))
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every stored page, to prioritize refetches."""
    return importance.page_importance(
        links.link_graph(_load_stored_pages(spark, data_dir))
    )


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each leaf's next-page links to include products beyond the first page."""
    leaves = load_input_table(spark, data_dir, "leaf_category_feed")
    usable_fetches = fetches.filter_usable_fetches(
        load_input_table(spark, data_dir, "fetch_log")
    )
    return pagination.follow_pagination(leaves, usable_fetches)


def _load_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.get_latest_usable_pages(
        load_input_table(spark, data_dir, "fetch_log")
    )
