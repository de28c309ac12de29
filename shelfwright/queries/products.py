"""Queries that build the product table and relate it to the category tree."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import catalog, cleaning, identity, names, quality
from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import load_input_table


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings, merge them into products and register the ``products`` view."""
    return cleaning.register_view(_load_products(spark, data_dir))


CLEAN_PRODUCTS_SQL = f"SELECT * FROM {sql.PRODUCTS}"


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned listings into a bridge table between products and leaf categories."""
    return cleaning.distinct_listings(load_input_table(spark, data_dir, "raw_listings"))


DISTINCT_LISTINGS_SQL = f"SELECT DISTINCT {sql.LISTING} FROM {sql.CLEANED_LISTINGS}"


def enrich_products_with_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products with the brand names of their leaf categories."""
    listings = load_input_table(spark, data_dir, "raw_listings")
    return catalog.enrich_with_brands(
        listings, load_input_table(spark, data_dir, "leaf_category_feed")
    )


ENRICH_PRODUCTS_WITH_BRANDS_SQL = f"""
WITH feed AS (
    SELECT trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
        trim(sub_sub_category, ' ') AS sub_sub_category,
        nullif(trim(sub_sub_category_brand_name, ' '), '') AS brand
    FROM leaf_category_feed)
SELECT {sql.PRODUCT},
    coalesce(string_agg(DISTINCT sub_sub_category, ', ' ORDER BY sub_sub_category), '')
        AS sub_sub_categories,
    count(DISTINCT sub_sub_category)::INTEGER AS tags,
    coalesce(string_agg(DISTINCT brand, ', ' ORDER BY brand), '') AS brands,
    count(DISTINCT brand)::INTEGER AS brand_count
FROM {sql.CLEANED_LISTINGS} LEFT JOIN feed USING (category, sub_category, sub_sub_category)
GROUP BY ALL"""


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and products per leaf, including empty leaves and those missing from the feed."""
    leaves = load_input_table(spark, data_dir, "leaf_category_feed")
    return catalog.category_tree(
        leaves, load_input_table(spark, data_dir, "raw_listings")
    )


CATEGORY_TREE_SQL = f"""
WITH feed AS (
    SELECT trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
        trim(sub_sub_category, ' ') AS sub_sub_category,
        count(DISTINCT {sql.url_key("nullif(sub_sub_category_url, '')")}) AS leaf_pages
    FROM leaf_category_feed GROUP BY 1, 2, 3),
listed AS (
    SELECT category, sub_category, sub_sub_category, count(DISTINCT nullif(url, '')) AS products
    FROM {sql.CLEANED_LISTINGS} GROUP BY ALL)
SELECT category, sub_category, sub_sub_category, leaf_pages IS NOT NULL AS in_feed,
    coalesce(leaf_pages, 0) AS leaf_pages, coalesce(products, 0) AS products
FROM feed FULL JOIN listed USING (category, sub_category, sub_sub_category)
WHERE category <> '' AND sub_category <> '' AND sub_sub_category <> ''"""


def related_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leaf categories that share products, as candidates for cross-linking or merging."""
    return catalog.related_leaves(load_input_table(spark, data_dir, "raw_listings"))


RELATED_LEAVES_SQL = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY leaf) AS size
    FROM (SELECT DISTINCT sub_sub_category AS leaf, url FROM {sql.OFFERS} WHERE leaf <> ''))
SELECT a.leaf AS leaf_a, b.leaf AS leaf_b, count(*) AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM listed a JOIN listed b ON a.url = b.url AND a.leaf < b.leaf
GROUP BY a.leaf, b.leaf, a.size, b.size HAVING count(*) >= 2"""


def conflicting_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with multiple product rows and report name, price and category conflicts."""
    return quality.conflicting_products(_load_products(spark, data_dir))


CONFLICTING_PRODUCTS_SQL = f"""
SELECT url, count(*) AS product_rows, count(DISTINCT [product]) AS name_count,
    count(DISTINCT price) AS price_count, count(DISTINCT [category, sub_category]) AS placements,
    min(price) AS min_price, max(price) AS max_price
FROM {sql.PRODUCTS} WHERE url <> '' GROUP BY url HAVING count(*) > 1"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the URLs of reposted offers into connected components by shared name and price."""
    return identity.build_product_identity_groups(_load_products(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE postings AS (
    SELECT url, sub_category, price,
        translate(product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM {sql.PRODUCTS} WHERE url <> ''),
links AS (
    SELECT DISTINCT a.url, b.url AS other
    FROM postings a JOIN postings b USING (sub_category, price, name)
    WHERE sub_category <> '' AND name <> '' AND price > 0),
connected(url, other) AS (
    SELECT url, url FROM postings
    UNION
    SELECT connected.url, links.other FROM connected JOIN links ON connected.other = links.url)
SELECT url, min(other) AS group_url, count(DISTINCT other) AS group_size
FROM connected GROUP BY url"""


def frequent_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that appear in at least 2% of a category's product names."""
    return names.frequent_name_words(_load_products(spark, data_dir))


FREQUENT_NAME_WORDS_SQL = f"""
SELECT category, word, count(*) AS products, category_products
FROM (
    SELECT category, category_products, unnest({sql.words("product")}) AS word
    FROM (SELECT *, count(*) OVER (PARTITION BY category) AS category_products FROM {sql.PRODUCTS}))
GROUP BY ALL HAVING count(*) * 50 >= category_products"""


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name pairs within a sub-category with word-level Jaccard similarity of at least 0.8."""
    return names.find_similar_product_names(_load_products(spark, data_dir))


SIMILAR_PRODUCT_NAMES_SQL = f"""
WITH names AS (
    SELECT sub_category, product, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, {sql.words("product")} AS words
          FROM (SELECT DISTINCT sub_category, product FROM {sql.PRODUCTS})))
SELECT sub_category, a.product AS product_a, b.product AS product_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM names a JOIN names b USING (sub_category, word) WHERE a.product < b.product
GROUP BY sub_category, a.product, b.product, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""


def sample_products_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten products per sub-category."""
    return quality.sample_for_review(_load_products(spark, data_dir))


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(load_input_table(spark, data_dir, "raw_listings"))
