"""Queries that run a single pipeline step in isolation so its output can be inspected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions import pages, prices, tags, text, urls
from shelfwright.operators import cleaning, crawl, fetches
from shelfwright.queries import sql_parts as sql
from shelfwright.queries import staging
from shelfwright.queries.inputs import (
    BASE_URL,
    write_scratch_json,
    write_scratch_text,
    load_input_table,
)
from shelfwright.schemas import LEAF_CATEGORIES, LINEAGE, PRODUCT_KEY
from shelfwright.session import scratch_path
from shelfwright.sources import partitions, records


def read_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl's seed URLs from the target file."""
    return records.read_seeds(
        spark, write_scratch_text(load_input_table(spark, data_dir, "target_urls"))
    )


READ_SEEDS_SQL = f"""
SELECT * FROM (SELECT {sql.strip("category_url")} AS category_url FROM target_urls)
WHERE category_url <> ''"""


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the leaf categories through the JSON format used between stages."""
    path = write_scratch_json(load_input_table(spark, data_dir, "leaf_category_feed"))
    return records.read_records(spark, path, LEAF_CATEGORIES)


WRITE_RECORDS_SQL = "SELECT * FROM leaf_category_feed"


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep leaf categories with a non-null sub-category, which is required for batching."""
    return partitions.require_key(
        load_input_table(spark, data_dir, "leaf_category_feed"), "sub_category"
    )


REQUIRE_KEY_SQL = "SELECT * FROM leaf_category_feed WHERE sub_category IS NOT NULL"


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw sub-category value to the slug used as its batch name."""
    sub_categories = (
        load_input_table(spark, data_dir, "raw_listings")
        .select("sub_category")
        .distinct()
    )
    return sub_categories.withColumn("slug", text.slugify("sub_category"))


SLUGIFY_SQL = f"SELECT DISTINCT sub_category, {sql.slug('sub_category')} AS slug FROM raw_listings"


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw listings partitioned by category and read them back."""
    listings = load_input_table(spark, data_dir, "raw_listings")
    return partitions.write_partitioned(
        listings, scratch_path(spark, "by-slug"), "category"
    ).read()


WRITE_PARTITIONED_SQL = "SELECT * FROM raw_listings WHERE category IS NOT NULL"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged files and listings per batch across all workers."""
    staged = staging.read_listings(spark, data_dir)
    return staged.groupBy("batch").agg(
        F.count_distinct("file_path").alias("files"), F.count("*").alias("listings")
    )


UNION_BATCHES_SQL = f"""
SELECT batch, count(DISTINCT file_path) AS files, count(*) AS listings
FROM {sql.STAGED_LISTINGS} GROUP BY batch"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the leaves that stage 3 can request: those with a full category path and a URL."""
    requests = crawl.build_leaf_requests(
        load_input_table(spark, data_dir, "leaf_category_feed")
    )
    return crawl.drop_incomplete(requests).select(*LINEAGE, "sub_sub_category_url")


DROP_INCOMPLETE_SQL = f"""
SELECT category, sub_category, sub_sub_category, sub_sub_category_url FROM {sql.COMPLETE_LEAVES}"""


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged leaf to its page and return the fetch ID, card count and outcome."""
    usable_fetches = fetches.filter_usable_fetches(
        load_input_table(spark, data_dir, "fetch_log")
    )
    leaves = load_input_table(spark, data_dir, "leaf_category_feed")
    visits = crawl.visit_leaves(leaves, crawl.page_contents(usable_fetches, ["cards"]))
    card_count = F.array_size("items").alias("cards")
    return visits.select(
        *LINEAGE, "sub_sub_category_url", "fetch_id", card_count, "outcome"
    )


def resolve_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from another site's pages and resolve each href to an absolute URL."""
    site_pages = load_input_table(spark, data_dir, "pages").dropna(subset="url")
    links = site_pages.select(
        "page_id", "url", F.explode(pages.anchors("html")["href"]).alias("href")
    )
    target_url = urls.resolve_url(F.col("url"), F.col("href"))
    return links.select("page_id", "href", target_url.alias("target_url"))


def leaf_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each distinct leaf file name in the stored pages' embedded state."""
    usable_fetches = fetches.filter_usable_fetches(
        load_input_table(spark, data_dir, "fetch_log")
    )
    contents = crawl.page_contents(usable_fetches, ["leaves"])
    file_names = contents.select(F.explode("leaves.items.file_name").alias("file_name"))
    return file_names.distinct().withColumn(
        "url", urls.leaf_url(BASE_URL, F.col("file_name"))
    )


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the text columns of the raw listings."""
    return cleaning.trim_columns(load_input_table(spark, data_dir, "raw_listings"))


TRIM_COLUMNS_SQL = f"SELECT * FROM {sql.trim_listings('raw_listings')}"


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw listing prices and drop rows without a parseable price."""
    return cleaning.drop_unpriced(load_input_table(spark, data_dir, "raw_listings"))


DROP_UNPRICED_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({sql.price("price")} AS price) FROM raw_listings)
WHERE price IS NOT NULL"""


def round_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct parsed amount with its price rounded to two decimal places."""
    raw_prices = (
        load_input_table(spark, data_dir, "raw_listings").select("price").distinct()
    )
    amounts = raw_prices.select(prices.price_amount("price").alias("amount")).distinct()
    return amounts.withColumn("price", prices.round_price(F.col("amount")))


ROUND_PRICE_SQL = f"""
SELECT DISTINCT {sql.amount("price")} AS amount, {sql.price("price")} AS price FROM raw_listings"""


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product table from the product-to-leaf bridge table."""
    return cleaning.merge_tags(
        cleaning.distinct_listings(load_input_table(spark, data_dir, "raw_listings"))
    )


MERGE_TAGS_SQL = f"SELECT * FROM {sql.PRODUCTS}"


def sort_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each product's sorted leaf categories with their zero-based positions."""
    exploded_tags = F.posexplode(tags.sort_tags("leaves")).alias(
        "position", "sub_sub_category"
    )
    return _select_per_product(spark, data_dir, exploded_tags)


SORT_TAGS_SQL = f"""
SELECT {sql.PRODUCT},
    (row_number() OVER (PARTITION BY {sql.PRODUCT} ORDER BY sub_sub_category) - 1)::INTEGER
        AS position,
    sub_sub_category
FROM (SELECT DISTINCT {sql.LISTING} FROM {sql.CLEANED_LISTINGS} WHERE sub_sub_category IS NOT NULL)"""


def join_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each product's leaf categories into a comma-separated string."""
    return _select_per_product(
        spark, data_dir, tags.join_tags("leaves").alias("sub_sub_categories")
    )


JOIN_TAGS_SQL = f"SELECT {sql.PRODUCT}, sub_sub_categories FROM {sql.PRODUCTS}"


def count_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaf categories of each product."""
    return _select_per_product(spark, data_dir, tags.count_tags("leaves").alias("tags"))


COUNT_TAGS_SQL = f"SELECT {sql.PRODUCT}, tags FROM {sql.PRODUCTS}"


def register_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``products`` view and query each category's product count and price range."""
    cleaning.register_view(
        cleaning.clean_products(load_input_table(spark, data_dir, "raw_listings"))
    )
    return spark.sql(_CATEGORY_RANGES_TEMPLATE.format(cleaning.PRODUCTS_VIEW))


_CATEGORY_RANGES_TEMPLATE = """
SELECT category, count(*) AS products, min(price) AS min_price, max(price) AS max_price
FROM {} GROUP BY category"""
REGISTER_VIEW_SQL = _CATEGORY_RANGES_TEMPLATE.format(sql.PRODUCTS)


def _select_per_product(
    spark: SparkSession, data_dir: str, leaves_expr: Column
) -> DataFrame:
    cleaned = cleaning.clean_listings(load_input_table(spark, data_dir, "raw_listings"))
    return cleaning.merge_tags(
        cleaned, leaves=cleaning.collect_leaf_categories()
    ).select(*PRODUCT_KEY, leaves_expr)
