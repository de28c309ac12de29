"""Queries that compare crawl runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import quality, runs
from shelfwright.plans import history
from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import load_input_table
from shelfwright.session import scratch_path

_RUNS = """(
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no
    FROM (SELECT DISTINCT run_date FROM raw_listings))"""


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers added, removed or repriced between the last two runs."""
    return runs.diff_latest_runs(load_input_table(spark, data_dir, "raw_listings"))


CATALOG_DIFF_SQL = f"""
SELECT *, CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
               ELSE 'repriced' END AS change_kind
FROM (
    SELECT url, min(price) FILTER (age = 1) AS old_price, min(price) FILTER (age = 0) AS new_price
    FROM {sql.OFFERS}
    JOIN (SELECT run_date, max(run_no) OVER () - run_no AS age FROM {_RUNS}) USING (run_date)
    GROUP BY url)
WHERE old_price IS DISTINCT FROM new_price"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each offer's price history as SCD Type 2 validity periods and read it back."""
    listings = load_input_table(spark, data_dir, "raw_listings")
    stored_history = history.update_price_history(
        listings, scratch_path(spark, "price-history")
    )
    return stored_history.drop("run_dates")


PRICE_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY run_date)
            - row_number() OVER (PARTITION BY url, price ORDER BY run_date) AS series
    FROM (SELECT url, run_date, min(price) AS price FROM {sql.OFFERS} GROUP BY ALL))
SELECT url, min(run_date) AS valid_from,
    lead(min(run_date)) OVER (PARTITION BY url ORDER BY min(run_date)) AS valid_to,
    max(run_date) AS last_seen, price, count(*) AS runs_seen
FROM sightings GROUP BY url, price, series"""


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning and lost offers per category and run."""
    return runs.compute_catalog_churn(load_input_table(spark, data_dir, "raw_listings"))


CATALOG_CHURN_SQL = f"""
WITH offers AS (
    SELECT category, url, list(DISTINCT run_no) AS seen
    FROM {sql.OFFERS} JOIN {_RUNS} USING (run_date) GROUP BY ALL)
SELECT category, run_date, count(*) FILTER (run_no IN seen) AS active,
    count(*) FILTER (run_no = list_min(seen)) AS first_seen,
    count(*) FILTER (run_no IN seen AND run_no > list_min(seen) AND run_no - 1 NOT IN seen)
        AS returned,
    count(*) FILTER (run_no - 1 IN seen AND run_no NOT IN seen) AS lost
FROM offers, {_RUNS} GROUP BY category, run_date"""


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per category from offers matched across consecutive runs."""
    return runs.price_index(load_input_table(spark, data_dir, "raw_listings"))


PRICE_INDEX_SQL = f"""
WITH offers AS (
    SELECT category, url, map_from_entries(list((run_no, price))) AS prices
    FROM (SELECT category, url, run_no, min(price) AS price
          FROM {sql.OFFERS} JOIN {_RUNS} USING (run_date) WHERE price > 0 GROUP BY ALL)
    GROUP BY ALL)
SELECT *, 100 * product(price_ratio) OVER (PARTITION BY category ORDER BY run_date) AS price_index
FROM (
    SELECT category, run_date, count(prices[run_no] / prices[run_no - 1]) AS matched_products,
        coalesce(geomean(prices[run_no] / prices[run_no - 1]), 1) AS price_ratio
    FROM offers, {_RUNS} GROUP BY category, run_date)"""


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts by category and run, with totals, from stored sketches."""
    listings = load_input_table(spark, data_dir, "raw_listings")
    return history.update_product_sketches(listings, scratch_path(spark, "sketches"))


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every listing column per run to help detect extraction failures."""
    return quality.profile_listings(load_input_table(spark, data_dir, "raw_listings"))


PROFILE_LISTINGS_SQL = f"""
SELECT run_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value <> trim(value, ' ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
FROM raw_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN ({sql.LISTING}))
GROUP BY run_date, column_name"""
