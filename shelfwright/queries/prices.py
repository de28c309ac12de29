"""Queries on price texts and price distributions."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import cleaning, prices
from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import load_input_table


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each price text to the number parsed from it during cleaning."""
    return prices.count_price_texts(load_input_table(spark, data_dir, "raw_listings"))


PARSE_PRICE_SQL = f"""
SELECT price_text, {sql.price("price_text")} AS price, listings
FROM (SELECT price AS price_text, count(*) AS listings FROM raw_listings GROUP BY ALL)"""


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price texts that are accepted but probably misparsed, such as ranges or ``Rs. 500``."""
    return prices.audit_price_texts(load_input_table(spark, data_dir, "raw_listings"))


PRICE_TEXT_AUDIT_SQL = rf"""
SELECT price_text, price, listings,
    CASE WHEN lower(head) LIKE '%lakh%' OR lower(head) LIKE '%crore%' THEN 'scale_word'
         WHEN regexp_matches(head, '[A-Za-z][.]') THEN 'stray_dot'
         WHEN regexp_matches(head, '(?s)\p{{Nd}}.*[^\p{{Nd}},.].*\p{{Nd}}') THEN 'several_numbers'
         WHEN regexp_matches(head, '^\P{{Nd}}*-') THEN 'negative' END AS finding
FROM (SELECT *, split_part(price_text, '/', 1) AS head FROM ({PARSE_PRICE_SQL}))
WHERE price IS NOT NULL AND finding IS NOT NULL"""


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the intended values of price texts that cleaning misparses or drops."""
    return prices.find_price_corrections(
        load_input_table(spark, data_dir, "raw_listings")
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each offer's selling unit and unit price, which cleaning discards."""
    return prices.unit_prices(load_input_table(spark, data_dir, "raw_listings"))


UNIT_PRICES_SQL = rf"""
WITH offers AS (
    SELECT DISTINCT trim(url, ' ') AS url, price AS price_text, {sql.price("price")} AS price,
        trim(regexp_extract(price, '(?s)/(.*)', 1), ' ') AS tail
    FROM raw_listings),
parts AS (
    SELECT *, regexp_extract(tail, '^[0-9]+([.][0-9]+)?') AS digits,
        lower(trim(tail[length(digits) + 1:], ' ')) AS rest
    FROM offers WHERE url <> '' AND price IS NOT NULL)
SELECT url, price_text, price, coalesce(TRY_CAST(digits AS DOUBLE), 1) AS quantity,
    CASE WHEN regexp_matches(rest, '\p{{L}}') THEN rest END AS unit,
    CASE WHEN unit IS NOT NULL THEN price / nullif(quantity, 0) END AS unit_price
FROM parts"""


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product counts and price statistics by sub-category, by category and overall."""
    products = cleaning.clean_products(
        load_input_table(spark, data_dir, "raw_listings")
    )
    return prices.category_price_rollup(products)


CATEGORY_PRICE_ROLLUP_SQL = f"""
SELECT (2 - grouping(category) - grouping(sub_category))::INTEGER AS tree_level,
    category, sub_category, count(*) AS products, count(DISTINCT nullif(url, '')) AS urls,
    count(*) FILTER (tags > 1) AS multi_tagged, min(price) AS min_price,
    median(price) AS median_price, avg(price) AS mean_price, max(price) AS max_price
FROM {sql.PRODUCTS} GROUP BY ROLLUP (category, sub_category) HAVING count(*) > 0"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products priced above ten times or below one tenth of their sub-category's median."""
    products = cleaning.clean_products(
        load_input_table(spark, data_dir, "raw_listings")
    )
    return prices.price_outliers(products)


PRICE_OUTLIERS_SQL = f"""
SELECT {sql.PRODUCT}, median_price,
    CASE WHEN price > median_price * 10 THEN 'high'
         WHEN price * 10 < median_price THEN 'low' END AS direction
FROM (
    SELECT *, quantile_disc(nullif(price, 0), 0.5) OVER (PARTITION BY category, sub_category)
        AS median_price
    FROM {sql.PRODUCTS})
WHERE direction IS NOT NULL"""


def cheapest_per_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest offers in each leaf category."""
    return prices.cheapest_per_leaf(load_input_table(spark, data_dir, "raw_listings"))


CHEAPEST_PER_LEAF_SQL = f"""
WITH lowest AS (
    SELECT category, sub_category, sub_sub_category, url, price, min(product) AS product
    FROM {sql.OFFERS} WHERE price > 0 GROUP BY 1, 2, 3, 4, 5
    QUALIFY price = min(price) OVER (PARTITION BY category, sub_category, sub_sub_category, url))
SELECT category, sub_category, sub_sub_category,
    (row_number() OVER (PARTITION BY category, sub_category, sub_sub_category
                        ORDER BY price, url))::INTEGER AS price_rank,
    url, product, price
FROM lowest QUALIFY price_rank <= 5"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per sub-category over all its priced listings."""
    return prices.approx_price_quantiles(
        load_input_table(spark, data_dir, "raw_listings")
    )
