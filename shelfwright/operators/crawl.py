"""The three crawl stages, implemented as joins between requests and stored pages.

Stage 1 maps targets to sub-categories, stage 2 maps those to leaf categories and stage 3 maps those
to listings. A *request* is an input row plus the requested ``url_key``, which is null if the row is
incomplete. A *visit* is a request plus the ``items`` on its page and an ``outcome``.

Pages are parsed in the scan stage, so only their parsed *contents* are shuffled or stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import all_non_empty, strip
from shelfwright.functions.urls import url_key
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators import extraction
from shelfwright.operators.fetches import FETCH_ORDER, newest_copies
from shelfwright.operators.skew import salted_join
from shelfwright.schemas import LINEAGE

REJECT_REASONS = (
    "no_heading",
    "no_container",
    "no_state_script",
    "no_state_match",
    "bad_state_json",
    "no_items",
)
OUTCOMES = ("skipped", "no_page", *REJECT_REASONS, "productive")
_PARENTS_PER_TASK = 64


def build_target_requests(targets: DataFrame) -> DataFrame:
    """Build stage 1 requests from the target URLs, stripping surrounding whitespace."""
    return _build_requests(
        targets.select(strip("category_url").alias("category_url")), "category_url"
    )


def build_sub_category_requests(sub_categories: DataFrame) -> DataFrame:
    """Build stage 2 requests from sub-categories."""
    return _build_requests(
        sub_categories, "sub_category_url", "category", "sub_category"
    )


def build_leaf_requests(leaves: DataFrame) -> DataFrame:
    """Build stage 3 requests from leaf categories."""
    return _build_requests(leaves, "sub_sub_category_url", *LINEAGE)


def drop_incomplete(requests: DataFrame) -> DataFrame:
    """Drop requests whose URL or lineage is null or empty. Whitespace-only values are kept."""
    return requests.filter(F.col("url_key").isNotNull())


def get_leaf_page_keys(leaves: DataFrame) -> DataFrame:
    """Return the distinct page keys of the leaves, including leaves with incomplete lineage."""
    leaves_with_url = leaves.filter(F.col("sub_sub_category_url").isNotNull())
    return leaves_with_url.select(
        url_key("sub_sub_category_url").alias("url_key")
    ).distinct()


def filter_requested_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the pages whose ``url_key`` matches at least one request."""
    return pages.join(requests.select("url_key").distinct(), "url_key", "left_semi")


def page_contents(
    usable_fetches: DataFrame,
    kinds: Sequence[str] = extraction.CONTENT_KINDS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the ``extraction.parse_contents`` output for each page's latest usable fetch."""
    parsed_df = extraction.parse_contents(
        usable_fetches.select("url_key", *FETCH_ORDER, "html"), kinds, layout
    )
    return newest_copies(parsed_df).drop("fetched_at")


def attach_pages(requests: DataFrame, contents: DataFrame, kind: str) -> DataFrame:
    """Join requests to page contents to produce visits, salting heavily requested page keys."""
    outcome = (
        F.when(F.col("url_key").isNull(), "skipped")
        .when(F.col("fetch_id").isNull(), "no_page")
        .otherwise(F.coalesce("reason", F.lit("productive")))
    )
    pages = contents.select("url_key", "fetch_id", f"{kind}.*")
    visits = salted_join(pages, requests, ["url_key"], "right", _PARENTS_PER_TASK)
    return visits.withColumn("outcome", outcome).drop("reason")


def visit_targets(targets: DataFrame, contents: DataFrame) -> DataFrame:
    """Join targets to their page contents to produce stage 1 visits."""
    return attach_pages(build_target_requests(targets), contents, "directory")


def visit_sub_categories(sub_categories: DataFrame, contents: DataFrame) -> DataFrame:
    """Join sub-categories to their page contents to produce stage 2 visits."""
    return attach_pages(build_sub_category_requests(sub_categories), contents, "leaves")


def visit_leaves(leaves: DataFrame, contents: DataFrame) -> DataFrame:
    """Join leaf categories to their page contents to produce stage 3 visits."""
    return attach_pages(build_leaf_requests(leaves), contents, "cards")


def get_sub_category_records(visits: DataFrame) -> DataFrame:
    """Return stage 1 records. Links resolve against the target URL, not the fetched variant."""
    return extraction.explode_sub_categories(visits, "category_url")


def get_leaf_records(visits: DataFrame, base_url: str) -> DataFrame:
    """Return stage 2 records, one per leaf category."""
    return extraction.explode_leaves(visits, base_url, "category", "sub_category")


def get_listing_records(visits: DataFrame) -> DataFrame:
    """Return stage 3 records, one per listing."""
    return extraction.explode_cards(visits, *LINEAGE)


def count_extracted_records() -> Column:
    """Return an aggregate expression that counts the records extracted from visits."""
    return F.coalesce(F.sum(F.array_size("items")), F.lit(0))


def _build_requests(df: DataFrame, url_col: str, *lineage_cols: str) -> DataFrame:
    return df.withColumn(
        "url_key", F.when(all_non_empty(url_col, *lineage_cols), url_key(url_col))
    )
