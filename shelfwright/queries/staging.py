"""Queries that read, audit, validate and release staged files and batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.json_text import get_member_value
from shelfwright.operators import pacing, quality
from shelfwright.plans import catalog, stages, staging
from shelfwright.queries import sql_parts as sql
from shelfwright.queries.inputs import unpack_to_scratch, load_input_table
from shelfwright.schemas import LEAF_CATEGORIES, LISTING_COLUMNS
from shelfwright.session import scratch_path
from shelfwright.sources import records
from shelfwright.sources.files import unescape_path
from shelfwright.sources.partitions import key_slug


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-batch leaf category files, rejecting malformed files entirely."""
    input_dir = unpack_to_scratch(load_input_table(spark, data_dir, "leaf_files"))
    valid_records = records.read_array_files(spark, input_dir, LEAF_CATEGORIES).records
    return valid_records.withColumn("file_path", unescape_path("file_path"))


READ_RECORDS_SQL = f"""
SELECT file_path, {", ".join(f"record ->> '{name}' AS {name}" for name in LEAF_CATEGORIES.names)}
FROM (
    SELECT file_path, unnest(CASE
        WHEN NOT json_valid(file_text) THEN []
        WHEN list_distinct(json_type(file_text, '$[*]')) = ['OBJECT']
            THEN json_extract(file_text, '$[*]') END) AS record
    FROM leaf_files)"""


def refused_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leaf category files rejected as malformed, whose batches must be rewritten."""
    input_dir = unpack_to_scratch(load_input_table(spark, data_dir, "leaf_files"))
    rejected_files = records.read_array_files(spark, input_dir, LEAF_CATEGORIES).refused
    return rejected_files.select(unescape_path("file_path").alias("file_path"))


REFUSED_RECORD_FILES_SQL = """
SELECT file_path FROM leaf_files
WHERE CASE WHEN NOT json_valid(file_text) THEN true
           WHEN json_type(file_text) <> 'ARRAY' THEN true
           ELSE NOT list_has_all(['OBJECT'], json_type(file_text, '$[*]')) END"""


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged listing files, recovering complete records from corrupt files."""
    listings = records.read_listings(
        spark, unpack_to_scratch(load_input_table(spark, data_dir, "listing_files"))
    )
    return listings.withColumns(
        {name: unescape_path(name) for name in ("file_path", "batch")}
    )


READ_LISTINGS_SQL = f"SELECT * FROM {sql.STAGED_LISTINGS}"


def audit_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged files as clean, damaged, unreadable or empty to identify batches to rerun."""
    input_dir = unpack_to_scratch(load_input_table(spark, data_dir, "listing_files"))
    audit = records.audit_listing_files(spark, input_dir)
    return audit.withColumn("file_path", unescape_path("file_path"))


AUDIT_LISTING_FILES_SQL = rf"""
SELECT *, CASE WHEN records > 0 AND bad_lines > 0 THEN 'damaged' WHEN records > 0 THEN 'clean'
               WHEN bad_lines > 0 THEN 'unreadable' ELSE 'empty' END AS verdict,
    regexp_matches(file_path, '(^|/)[_.][^/]*$') AS hidden_name
FROM (
    SELECT file_path, sum(len(records))::BIGINT AS records,
        count(*) FILTER (len(records) = 0 AND regexp_matches(line, '[^\[\], \t]')) AS bad_lines
    FROM {sql.STAGED_LINES} GROUP BY file_path)"""


def clean_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production cleaning job on staged files and register the ``products`` view."""
    input_dir = unpack_to_scratch(load_input_table(spark, data_dir, "listing_files"))
    return catalog.clean_staged_files(spark, input_dir).products


CLEAN_STAGED_FILES_SQL = f"SELECT * FROM {sql.products(sql.STAGED_LISTINGS)}"


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw listings before loading and return the quarantined rows with their errors."""
    listings = load_input_table(spark, data_dir, "raw_listings")
    validation = staging.validate_listings(listings, scratch_path(spark, "validated"))
    return validation.quarantined.select("batch_id", *LISTING_COLUMNS, "faults")


VALIDATE_LISTINGS_SQL = f"""
SELECT batch_id, {sql.LISTING}, concat_ws(',',
    CASE WHEN (trim(category, ' ') <> '' AND trim(sub_category, ' ') <> ''
               AND trim(sub_sub_category, ' ') <> '') IS NOT TRUE THEN 'no_lineage' END,
    CASE WHEN coalesce(trim(product, ' '), '') = '' THEN 'no_name' END,
    CASE WHEN coalesce(trim(url, ' '), '') = '' THEN 'no_url' END,
    CASE WHEN {sql.amount("price")} IS NULL THEN 'no_price' END) AS faults
FROM raw_listings WHERE faults <> ''"""


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile task records with staged rows to find batches that need review after a failure."""
    listings = load_input_table(spark, data_dir, "raw_listings")
    return quality.reconcile_batches(
        listings, load_input_table(spark, data_dir, "staging_batches")
    )


RECONCILE_BATCHES_SQL = """
SELECT batch_id, task_state, count(scraped_at) AS listings,
    count(DISTINCT sub_sub_category) AS leaves,
    CASE WHEN task_state IS NULL THEN 'unknown'
         WHEN task_state <> 'success' OR landed_at IS NULL THEN 'unfinished'
         WHEN listings = 0 THEN 'empty' ELSE 'complete' END AS verdict
FROM raw_listings FULL JOIN staging_batches USING (batch_id)
GROUP BY batch_id, task_state, landed_at"""


def release_completed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release listings from successfully completed batches for downstream processing."""
    release = staging.release_completed_batches(
        load_input_table(spark, data_dir, "raw_listings"),
        load_input_table(spark, data_dir, "staging_batches"),
        scratch_path(spark, "released"),
    )
    return release.released.select("batch_id", "landed_at", *LISTING_COLUMNS)


RELEASE_COMPLETED_BATCHES_SQL = f"""
SELECT batch_id, landed_at, {sql.LISTING}
FROM raw_listings
JOIN (SELECT batch_id, task_state, landed_at FROM staging_batches) USING (batch_id)
WHERE task_state = 'success' AND landed_at IS NOT NULL"""


def partition_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition raw listings by sub-category and list each key's partition and record count."""
    listings = load_input_table(spark, data_dir, "raw_listings")
    return staging.partition_with_manifest(
        listings, scratch_path(spark, "by-slug"), "sub_category"
    )


PARTITION_MANIFEST_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY slug) AS keys_in_slug
FROM (SELECT sub_category AS key_value, {sql.slug("sub_category")} AS slug, count(*) AS records
      FROM raw_listings WHERE sub_category IS NOT NULL GROUP BY ALL)"""


def partition_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition leaf and listing files by category as schemaless JSON and read them back."""

    def partition_source(source: str) -> DataFrame:
        input_dir = unpack_to_scratch(load_input_table(spark, data_dir, source))
        output_dir = scratch_path(spark, source)
        result = stages.partition_array_files(spark, input_dir, output_dir, "category")
        return result.table.read().withColumn("source", F.lit(source))

    json_keys = F.array_join(
        F.sort_array(F.array_distinct(F.json_object_keys("record"))), ","
    )
    slug = key_slug("key_value").alias("slug")
    return (
        partition_source("leaf_files")
        .union(partition_source("listing_files"))
        .withColumn("key_value", get_member_value(F.col("record"), "category"))
        .select("source", slug, "key_value", json_keys.alias("member_names"), "record")
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's duration, peak batch concurrency and last batch to land."""
    return pacing.crawl_run_report(load_input_table(spark, data_dir, "staging_batches"))


CRAWL_RUN_REPORT_SQL = """
WITH timed AS (SELECT * FROM staging_batches WHERE landed_at > started_at),
moments AS (SELECT DISTINCT run_date, unnest([started_at, landed_at]) AS moment FROM timed),
stretches AS (
    SELECT run_date,
        epoch_us(lead(moment) OVER (PARTITION BY run_date ORDER BY moment)) - epoch_us(moment)
            AS micros,
        (SELECT count(*) FROM timed t WHERE t.run_date = m.run_date
         AND t.started_at <= m.moment AND m.moment < t.landed_at) AS running
    FROM moments m)
SELECT run_date, count(*) AS batches,
    count(*) FILTER (task_state <> 'success' OR landed_at IS NULL) AS unfinished,
    min(started_at) AS started_at,
    (SELECT max(landed_at) FROM timed WHERE run_date = b.run_date) AS ended_at,
    (SELECT first(batch_id ORDER BY landed_at DESC, batch_id) FROM timed
     WHERE run_date = b.run_date) AS last_batch_id,
    (SELECT coalesce(sum(micros), 0) / 1e6 FROM stretches
     WHERE run_date = b.run_date AND running > 0) AS busy_seconds,
    (SELECT coalesce(max(running), 0) FROM stretches WHERE run_date = b.run_date) AS peak_parallel
FROM staging_batches b GROUP BY run_date"""
