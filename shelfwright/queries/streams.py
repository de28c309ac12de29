"""Queries that replay a whole table through a streaming job, with a stop and a restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import load_input_table
from shelfwright.schemas import LISTING_COLUMNS
from shelfwright.streaming import listings, monitors, pages
from shelfwright.streaming.inbox import replay


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table by incrementally ingesting staged listings as batches land."""
    staged = load_input_table(spark, data_dir, "raw_listings").select(
        "batch_id", *LISTING_COLUMNS
    )
    return replay(listings.ingest_listings, staged, "batch_id", "json")


INGEST_INCREMENTAL_SQL = f"SELECT * FROM {sql.PRODUCTS}"


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest name and price of each offer as listings arrive."""
    staged = load_input_table(spark, data_dir, "raw_listings")
    return replay(listings.keep_current_prices, staged, "batch_id", "parquet")


STREAM_CURRENT_PRICES_SQL = f"""
SELECT url, min(product) FILTER (scraped_at = last_seen) AS product,
    min(price) FILTER (scraped_at = last_seen) AS price, min(scraped_at) AS first_seen, last_seen
FROM (SELECT *, max(scraped_at) OVER (PARTITION BY url) AS last_seen FROM {sql.OFFERS})
GROUP BY url, last_seen"""


def stream_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest usable fetch of each page as responses arrive."""
    fetch_log = load_input_table(spark, data_dir, "fetch_log")
    return replay(pages.keep_page_store, fetch_log, "fetch_id", "parquet")


STREAM_PAGE_STORE_SQL = f"""
SELECT url_key, fetch_id, url, fetched_at, html FROM {sql.FETCHES} WHERE label = 'ok'
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC) = 1"""


def stream_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct listings with their category paths as pages are fetched."""
    leaves = load_input_table(spark, data_dir, "leaf_category_feed")
    job = partial(pages.keep_extracted_listings, leaves=leaves)
    return replay(
        job, load_input_table(spark, data_dir, "fetch_log"), "fetch_id", "parquet"
    )


def stream_block_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the block rate per host in five-minute tumbling windows during a crawl."""
    fetch_log = load_input_table(spark, data_dir, "fetch_log")
    return replay(monitors.keep_block_rates, fetch_log, "fetch_id", "parquet")


STREAM_BLOCK_RATE_SQL = f"""
SELECT host, to_timestamp(epoch_us(fetched_at) // 300000000 * 300) AS window_start,
    count(*) AS fetches, count(*) FILTER (label = 'ok') AS ok,
    count(*) FILTER (label = 'blocked') AS blocked,
    count(*) FILTER (label = 'retryable') AS retryable, blocked / fetches AS block_rate
FROM {sql.FETCHES} GROUP BY host, window_start"""


def stream_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track pages that are still failing, with their remaining retries and next retry time."""
    fetch_log = load_input_table(spark, data_dir, "fetch_log")
    return replay(monitors.keep_retry_queue, fetch_log, "fetch_id", "parquet")


STREAM_RETRY_QUEUE_SQL = f"""
WITH failing AS (
    SELECT * FROM {sql.FETCHES}
    QUALIFY bool_and(label IN ('blocked', 'retryable'))
        OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC))
SELECT url_key, count(*) AS failures, greatest(6 - failures, 0)::INTEGER AS retries_left,
    last(label ORDER BY fetched_at, fetch_id) AS last_label,
    CASE WHEN retries_left > 0
         THEN max(fetched_at) + to_seconds(if(last_label = 'blocked', 60, 0)) END AS not_before
FROM failing GROUP BY url_key"""


def stream_ban_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each blocked response to its page's next successful fetch to measure recovery time."""
    fetch_log = load_input_table(spark, data_dir, "fetch_log")
    return replay(monitors.keep_ban_recoveries, fetch_log, "fetch_id", "parquet")


STREAM_BAN_RECOVERY_SQL = f"""
WITH fetches AS {sql.FETCHES}
SELECT b.fetch_id, b.url_key, b.fetched_at AS blocked_at, ok.fetch_id AS recovery_fetch_id,
    ok.fetched_at AS recovered_at
FROM fetches b LEFT JOIN fetches ok ON ok.label = 'ok' AND ok.url_key = b.url_key
    AND ok.fetched_at > b.fetched_at AND ok.fetched_at <= b.fetched_at + INTERVAL 900 SECOND
WHERE b.label = 'blocked'
QUALIFY row_number() OVER (PARTITION BY b.fetch_id ORDER BY ok.fetched_at, ok.fetch_id) = 1"""
