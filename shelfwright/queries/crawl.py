"""Queries that run the crawl stages over stored pages and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import catalog, crawl, crawl_reports, fetches
from shelfwright.plans import batches, stages
from shelfwright.plans import catalog as catalog_jobs
from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import (
    BASE_URL,
    CACHE_AS_OF,
    unpack_to_scratch,
    write_scratch_json,
    write_scratch_text,
    load_input_table,
)
from shelfwright.schemas import LEAF_CATEGORIES, SUB_CATEGORIES
from shelfwright.session import scratch_path
from shelfwright.sources import records
from shelfwright.sources.files import unescape_path
from shelfwright.sources.partitions import key_slug, slug_table


def crawl_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: extract and stage sub-categories from the targets' directory pages."""
    target_file = write_scratch_text(load_input_table(spark, data_dir, "target_urls"))
    output_path = scratch_path(spark, "sub-categories")
    stages.crawl_sub_categories(_copies(spark, data_dir), target_file, output_path)
    return records.read_records(spark, output_path, SUB_CATEGORIES)


def crawl_leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: extract and stage leaf categories from the sub-category pages' embedded state."""
    input_path = write_scratch_json(
        load_input_table(spark, data_dir, "sub_category_feed")
    )
    output_path = scratch_path(spark, "leaf-categories")
    stages.crawl_leaf_categories(
        _copies(spark, data_dir), input_path, output_path, BASE_URL
    )
    return records.read_records(spark, output_path, LEAF_CATEGORIES)


def partition_leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition leaf categories by sub-category so each batch can be rerun independently."""
    input_path = write_scratch_json(
        load_input_table(spark, data_dir, "leaf_category_feed")
    )
    output_path = scratch_path(spark, "leaf-batches")
    stages.partition_records(spark, input_path, output_path, "sub_category")
    partitioned_leaves = slug_table(
        spark, output_path, LEAF_CATEGORIES, "sub_category", "json"
    ).read()
    return partitioned_leaves.withColumn("slug", key_slug("sub_category"))


PARTITION_LEAF_CATEGORIES_SQL = f"""
SELECT *, {sql.slug("sub_category")} AS slug FROM leaf_category_feed
WHERE sub_category IS NOT NULL"""


def crawl_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: extract listings from leaf category pages and stage one partition per batch."""
    input_path = write_scratch_json(
        load_input_table(spark, data_dir, "leaf_category_feed")
    )
    output_path = scratch_path(spark, "listings")
    stages.crawl_listings(_copies(spark, data_dir), input_path, output_path)
    staged_listings = stages.staged_listings_table(spark, output_path).read()
    return staged_listings.select(key_slug("sub_category").alias("batch"), "*")


def run_leaf_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 with one leaf file per batch and return each batch's status and counts."""
    input_path = unpack_to_scratch(load_input_table(spark, data_dir, "leaf_files"))
    fetch_log = load_input_table(spark, data_dir, "fetch_log")
    ledger = batches.run_leaf_batches(
        fetch_log, input_path, scratch_path(spark, "batches")
    )
    unescaped_cols = {name: unescape_path(name) for name in ("file_path", "batch")}
    return ledger.withColumns(unescaped_cols).drop("reason", "batch_folder", "attempt")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the targets and the fetch log, and return the products."""
    targets = load_input_table(spark, data_dir, "target_urls")
    fetch_log = load_input_table(spark, data_dir, "fetch_log")
    result = catalog_jobs.build_catalog(
        targets, fetch_log, BASE_URL, scratch_path(spark, "catalog")
    )
    return result.products


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drop-off in input rows at each stage of a full crawl."""
    targets = load_input_table(spark, data_dir, "target_urls")
    return crawl_reports.crawl_funnel(targets, _copies(spark, data_dir), BASE_URL)


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why successfully fetched directory or sub-category pages produced no rows."""
    targets = load_input_table(spark, data_dir, "target_urls")
    sub_categories = load_input_table(spark, data_dir, "sub_category_feed")
    rejects, _ = stages.report_page_rejects(
        crawl_reports.find_page_rejects(
            targets, sub_categories, _copies(spark, data_dir)
        )
    )
    return rejects


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages to fetch next: each stage's cache misses at ``CACHE_AS_OF``."""
    return crawl_reports.missing_pages(
        load_input_table(spark, data_dir, "target_urls"),
        load_input_table(spark, data_dir, "sub_category_feed"),
        load_input_table(spark, data_dir, "leaf_category_feed"),
        load_input_table(spark, data_dir, "fetch_log"),
        CACHE_AS_OF,
    )


MISSING_PAGES_SQL = f"""
WITH requests AS (
    SELECT 1 AS stage, {sql.strip("category_url")} AS url FROM target_urls WHERE url <> ''
    UNION ALL
    SELECT 2, sub_category_url FROM sub_category_feed
    WHERE category <> '' AND sub_category <> '' AND sub_category_url <> ''
    UNION ALL
    SELECT 3, sub_sub_category_url FROM {sql.COMPLETE_LEAVES}),
past AS (SELECT * FROM {sql.FETCHES} WHERE fetched_at <= TIMESTAMPTZ '{CACHE_AS_OF}')
SELECT *, CASE WHEN url_key NOT IN (SELECT url_key FROM past) THEN 'never_fetched'
               WHEN url_key IN (SELECT url_key FROM past WHERE label = 'ok') THEN 'expired'
               ELSE 'failed' END AS reason
FROM (SELECT stage, {sql.url_key("url")} AS url_key, count(*) AS requests
      FROM requests GROUP BY ALL)
WHERE url_key NOT IN (
    SELECT url_key FROM past
    WHERE label = 'ok' AND fetched_at >= TIMESTAMPTZ '{CACHE_AS_OF}' - INTERVAL 1 HOUR)"""


def leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaf's advertised product count with the products found on its page."""
    leaves = load_input_table(spark, data_dir, "leaf_category_feed")
    return crawl_reports.compute_leaf_coverage(leaves, _copies(spark, data_dir))


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well card selectors match listing pages per day, to detect redesigns early."""
    leaves = load_input_table(spark, data_dir, "leaf_category_feed")
    return crawl_reports.selector_drift(
        leaves, load_input_table(spark, data_dir, "fetch_log")
    )


def plan_crawl_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split large sub-categories into evenly sized batches of leaf pages to avoid stragglers."""
    return crawl_reports.plan_crawl_batches(
        load_input_table(spark, data_dir, "leaf_category_feed")
    )


def category_tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged leaves with a fresh extraction to find new, missing and renamed ones."""
    sub_categories = load_input_table(spark, data_dir, "sub_category_feed")
    contents = crawl.page_contents(_copies(spark, data_dir), ["leaves"])
    current_leaves = crawl.get_leaf_records(
        crawl.visit_sub_categories(sub_categories, contents), BASE_URL
    )
    return catalog.category_tree_changes(
        load_input_table(spark, data_dir, "leaf_category_feed"), current_leaves
    )


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.filter_usable_fetches(load_input_table(spark, data_dir, "fetch_log"))
