"""Build stored pages from the fetch log: add labels and page keys, keep the latest usable fetch."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.urls import url_host, url_key
from shelfwright.operators.skew import group_by_string_keys, with_group_size
from shelfwright.schemas import STORED_PAGES

# The keyword and HTTP statuses that indicate a ban, and the statuses that are retryable.
BAN_KEYWORD = "captcha"
BAN_STATUSES = (403, 429)
RETRY_STATUSES = (500, 502, 503, 504)

PAGE_TTL = timedelta(seconds=3600)
# Sort order for a page's fetches. IDs are not chronological and serve only as a tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")


def fetch_label() -> Column:
    """Return a response's first matching label: ``blocked``, ``retryable``, ``ok`` or ``other``."""
    status = F.col("status")
    return (
        F.when(status.isin(*BAN_STATUSES) | _contains_ban_keyword(), "blocked")
        .when(status.isin(*RETRY_STATUSES), "retryable")
        .when(_is_success_status(), "ok")
        .otherwise("other")
    )


def classify_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return each distinct response with its label."""
    return fetch_log.select(
        "fetch_id", "url", "status", fetch_label().alias("label")
    ).distinct()


def label_fetches(fetch_log: DataFrame) -> DataFrame:
    """Select each fetch's host, page key, timestamp, ID and label, without deduplicating."""
    return fetch_log.select(
        url_host("url").alias("host"),
        url_key("url").alias("url_key"),
        *FETCH_ORDER,
        fetch_label().alias("label"),
    )


def attempts(fetch_log: DataFrame) -> DataFrame:
    """Return each distinct fetch with its page key, timestamp, ID and label."""
    return label_fetches(fetch_log).drop("host").distinct()


def count_url_variants(fetch_log: DataFrame) -> DataFrame:
    """Return each distinct URL with its page key and the number of URLs sharing that key."""
    urls = fetch_log.select("url").distinct().withColumn("url_key", url_key("url"))
    return with_group_size(urls, ["url_key"], "spellings")


def filter_usable_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return ``ok`` responses with their page key. The status filter is pushed down to the scan."""
    usable_fetches = fetch_log.filter(_is_success_status() & ~_contains_ban_keyword())
    return usable_fetches.withColumn("url_key", url_key("url")).select(
        STORED_PAGES.names
    )


def newest_copies(copies: DataFrame) -> DataFrame:
    """Return the latest row per ``url_key``. Each task shuffles at most one row per page."""
    value_cols = [
        name for name in copies.columns if name not in ("url_key", *FETCH_ORDER)
    ]
    latest_row = F.max(F.struct(*FETCH_ORDER, *value_cols)).alias("copy")
    pages = group_by_string_keys(copies, ["url_key"], latest_row)
    return pages.select("url_key", "copy.*").select(copies.columns)


def get_latest_usable_pages(fetch_log: DataFrame) -> DataFrame:
    """Return the latest usable fetch of each page, regardless of age."""
    return newest_copies(filter_usable_fetches(fetch_log))


def latest_pages(
    fetch_log: DataFrame, as_of: datetime, max_age: timedelta = PAGE_TTL
) -> DataFrame:
    """Return the page cache at ``as_of``: each page's latest usable fetch within ``max_age``.

    Pass a timezone-aware ``as_of``; Python interprets a naive datetime as local time.
    """
    return get_latest_usable_pages(
        fetch_log.filter(F.col("fetched_at").between(as_of - max_age, as_of))
    )


def _is_success_status() -> Column:
    return F.col("status").between(200, 299)


def _contains_ban_keyword() -> Column:
    return F.coalesce(F.col("html").rlike(f"(?i){BAN_KEYWORD}"), F.lit(False))
