"""Queries that publish products to a stored table or a database and read back the result."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import cleaning
from shelfwright.plans import publishing
from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import unpack_to_scratch, load_input_table
from shelfwright.schemas import BRANDED_PRODUCTS
from shelfwright.session import scratch_path
from shelfwright.sources import database, records

JDBC_URL_SETTING = "spark.shelfwright.jdbc.url"


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly cleaned products into the published table, keeping unmatched existing rows."""
    path = scratch_path(spark, "published")
    publishing.product_table(spark, path).replace(
        load_input_table(spark, data_dir, "published_products")
    )
    new_products = cleaning.clean_products(
        load_input_table(spark, data_dir, "raw_listings")
    )
    return publishing.upsert_products(new_products, path)


UPSERT_PRODUCTS_SQL = f"""
SELECT {sql.PRODUCT}, arg_max(sub_sub_categories, is_new) AS sub_sub_categories,
    arg_max(tags, is_new) AS tags,
    CASE WHEN min(is_new) = 1 THEN 'inserted' WHEN max(is_new) = 0 THEN 'kept'
         WHEN count(DISTINCT (sub_sub_categories, tags)) = 1 THEN 'unchanged'
         ELSE 'updated' END AS merge_action
FROM (SELECT *, 1 AS is_new FROM {sql.PRODUCTS} UNION ALL SELECT *, 0 FROM published_products)
GROUP BY {sql.PRODUCT}"""


def refresh_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the re-crawled sub-category partitions of the published product table."""
    path = scratch_path(spark, "published")
    published = load_input_table(spark, data_dir, "published_products")
    publishing.partitioned_product_table(spark, path).replace(published)
    staged = records.read_listings(
        spark, unpack_to_scratch(load_input_table(spark, data_dir, "listing_files"))
    )
    return publishing.refresh_sub_categories(cleaning.clean_products(staged), path)


REFRESH_SUB_CATEGORIES_SQL = f"""
WITH fresh AS {sql.products(sql.STAGED_LISTINGS)}
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT *, false FROM published_products kept
WHERE NOT EXISTS (FROM fresh WHERE fresh.sub_category IS NOT DISTINCT FROM kept.sub_category)"""


def load_products_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned catalog into the database table ``products`` and read it back."""
    target_db = _get_database(spark, data_dir)
    publishing.load_products_database(
        load_input_table(spark, data_dir, "raw_listings"), target_db
    )
    return database.read_jdbc(spark, target_db)


LOAD_PRODUCTS_DATABASE_SQL = f"SELECT * FROM {sql.PRODUCTS}"


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid listings of completed batches as brand-enriched products and read them back."""
    table_names = ("raw_listings", "staging_batches", "leaf_category_feed")
    inputs = [load_input_table(spark, data_dir, name) for name in table_names]
    target_db = _get_database(spark, data_dir)
    publishing.publish_catalog(
        *inputs, scratch_path(spark, "quarantine"), target_db, "catalog"
    )
    return database.read_jdbc(spark, target_db, "catalog", BRANDED_PRODUCTS)


PUBLISH_CATALOG_SQL = f"""
WITH branded AS (
    SELECT trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
        trim(sub_sub_category, ' ') AS sub_sub_category,
        nullif(trim(sub_sub_category_brand_name, ' '), '') AS brand
    FROM leaf_category_feed)
SELECT {sql.PRODUCT},
    string_agg(DISTINCT sub_sub_category, ', ' ORDER BY sub_sub_category) AS sub_sub_categories,
    count(DISTINCT sub_sub_category)::INTEGER AS tags,
    coalesce(string_agg(DISTINCT brand, ', ' ORDER BY brand), '') AS brands,
    count(DISTINCT brand)::INTEGER AS brand_count
FROM {sql.CLEANED_LISTINGS} LEFT JOIN branded USING (category, sub_category, sub_sub_category)
WHERE category <> '' AND sub_category <> '' AND sub_sub_category <> '' AND product <> ''
    AND url <> '' AND batch_id IN (
        SELECT batch_id FROM staging_batches WHERE task_state = 'success' AND landed_at IS NOT NULL)
GROUP BY ALL"""


def write_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published products to the database unchanged and read them back."""
    target_db = _get_database(spark, data_dir)
    database.write_jdbc(
        load_input_table(spark, data_dir, "published_products"), target_db, "published"
    )
    return database.read_jdbc(spark, target_db, "published")


WRITE_JDBC_SQL = "SELECT * FROM published_products"


def _get_database(spark: SparkSession, data_dir: str) -> database.Database:
    """Return the database set in the session config, or an embedded one for ``data_dir``."""
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return database.Database(url)
    return database.embedded_database(
        spark, uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex
    )
