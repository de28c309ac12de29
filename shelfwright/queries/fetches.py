"""Queries on the fetch log: labels, the page cache, retries, bans and page versions."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import bans, fetches, pacing, page_history, retries
from shelfwright.plans import history
from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import CACHE_AS_OF, load_input_table
from shelfwright.session import scratch_path

_RETRY_STATE_EXPR = """CASE WHEN last_label = 'ok' THEN 'done' WHEN last_label = 'other' THEN 'dropped'
    WHEN attempts < 6 THEN 'retry' ELSE 'gave_up' END AS retry_state"""


def classify_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every logged response as usable, blocked, retryable or permanently failed."""
    return fetches.classify_fetches(load_input_table(spark, data_dir, "fetch_log"))


CLASSIFY_FETCHES_SQL = f"SELECT fetch_id, url, status, label FROM {sql.FETCHES}"


def url_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every logged URL to the normalized key that its page is stored under."""
    return fetches.count_url_variants(load_input_table(spark, data_dir, "fetch_log"))


URL_KEY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY url_key) AS spellings
FROM (SELECT DISTINCT url, url_key FROM {sql.FETCHES})"""


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page cache: each page's latest usable fetch in the hour up to ``CACHE_AS_OF``."""
    return fetches.latest_pages(
        load_input_table(spark, data_dir, "fetch_log"), CACHE_AS_OF
    )


LATEST_PAGES_SQL = f"""
SELECT url_key, fetch_id, url, fetched_at, html FROM {sql.FETCHES}
WHERE label = 'ok' AND fetched_at BETWEEN TIMESTAMPTZ '{CACHE_AS_OF}' - INTERVAL 1 HOUR
                                      AND TIMESTAMPTZ '{CACHE_AS_OF}'
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC) = 1"""


def retry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's attempt count and state: done, dropped, retry due or retries exhausted."""
    return retries.retry_status(load_input_table(spark, data_dir, "fetch_log"))


RETRY_STATUS_SQL = f"""
SELECT *, {_RETRY_STATE_EXPR}
FROM (
    SELECT url_key, count(*) AS attempts, max(fetched_at) AS last_fetched_at,
        last(label ORDER BY fetched_at, fetch_id) AS last_label
    FROM {sql.FETCHES} GROUP BY url_key)"""


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each request with its retries, and report the attempts and time span per chain."""
    return retries.retry_chains(load_input_table(spark, data_dir, "fetch_log"))


RETRY_CHAINS_SQL = f"""
WITH settled AS (
    SELECT *, count(*) FILTER (label IN ('ok', 'other')) OVER (
        PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC) AS streak
    FROM {sql.FETCHES}),
cut AS (
    SELECT *, (row_number() OVER (PARTITION BY url_key, streak ORDER BY fetched_at, fetch_id) - 1)
        // 6 AS part
    FROM settled),
chains AS (
    SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, url_key,
        min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
        last(label ORDER BY fetched_at, fetch_id) AS last_label
    FROM cut GROUP BY url_key, streak, part)
SELECT * EXCLUDE (last_label), {_RETRY_STATE_EXPR} FROM chains"""


def ban_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's blocked requests into ban episodes and count the affected pages."""
    return bans.find_ban_episodes(
        fetches.label_fetches(load_input_table(spark, data_dir, "fetch_log"))
    )


BAN_EPISODES_SQL = f"""
WITH blocked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at)
        + INTERVAL 180 SECOND AS after_pause
    FROM {sql.FETCHES} WHERE label = 'blocked')
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS blocked,
    count(DISTINCT url_key) AS pages
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY fetched_at)
          AS episode
      FROM blocked)
GROUP BY host, episode"""


def page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page's versions from a history table that stores one body per version."""
    fetch_log = load_input_table(spark, data_dir, "fetch_log")
    return history.store_page_versions(
        fetch_log, scratch_path(spark, "page-versions")
    ).drop("html")


PAGE_VERSIONS_SQL = f"""
WITH usable AS (
    SELECT *, coalesce(html, '') IS DISTINCT FROM
        lag(coalesce(html, '')) OVER (PARTITION BY url_key ORDER BY fetched_at, fetch_id) AS changed
    FROM {sql.FETCHES} WHERE label = 'ok')
SELECT url_key, version_no, min(fetch_id) FILTER (changed) AS first_fetch_id,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY url_key ORDER BY version_no) AS valid_to,
    count(*) AS fetches
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY url_key ORDER BY fetched_at, fetch_id)
          AS version_no
      FROM usable)
GROUP BY url_key, version_no"""


def page_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's change rate and probability of being stale, to prioritize refetches."""
    return page_history.estimate_page_staleness(
        load_input_table(spark, data_dir, "fetch_log"), CACHE_AS_OF
    )


PAGE_STALENESS_SQL = f"""
WITH usable AS (
    SELECT *, coalesce(html, '') IS DISTINCT FROM
        lag(coalesce(html, '')) OVER (PARTITION BY url_key ORDER BY fetched_at, fetch_id) AS changed
    FROM {sql.FETCHES} WHERE label = 'ok' AND fetched_at <= TIMESTAMPTZ '{CACHE_AS_OF}')
SELECT url_key, count(*) AS copies, count(*) FILTER (changed) AS versions,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    (copies - 1) * ln((copies - 0.5) / (copies - versions + 0.5)) * 86400e6
        / nullif(epoch_us(last_fetched_at) - epoch_us(first_fetched_at), 0) AS changes_per_day,
    1 - exp(-changes_per_day
        * ((epoch_us(TIMESTAMPTZ '{CACHE_AS_OF}') - epoch_us(last_fetched_at)) / 86400e6))
        AS stale_chance
FROM usable GROUP BY url_key"""


def audit_request_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count download delay violations per host across all batches, and how many were blocked."""
    return pacing.audit_request_pace(load_input_table(spark, data_dir, "fetch_log"))


AUDIT_REQUEST_PACE_SQL = f"""
SELECT host, to_timestamp(floor(micros / 3600000000) * 3600) AS hour_start, count(*) AS fetches,
    count(*) FILTER (gap < 2500000) AS hasty, count(*) FILTER (label = 'blocked') AS blocked,
    count(*) FILTER (gap < 2500000 AND label = 'blocked') AS hasty_blocked,
    max(in_minute) AS peak_per_minute
FROM (
    SELECT *, micros - lag(micros) OVER (PARTITION BY host ORDER BY micros, fetch_id) AS gap,
        count(*) OVER (PARTITION BY host ORDER BY micros RANGE 59999999 PRECEDING) AS in_minute
    FROM (SELECT *, epoch_us(fetched_at) AS micros FROM {sql.FETCHES}))
GROUP BY host, hour_start"""
