"""Stage 3 with one input file per batch and a ledger that tracks each batch's status."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.functions.text import slugify
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators import crawl, extraction
from shelfwright.operators.fetches import filter_usable_fetches
from shelfwright.operators.skew import join_lookup
from shelfwright.plans import stages
from shelfwright.schemas import LEAF_CATEGORIES, LINEAGE, LISTINGS
from shelfwright.session import materialize, drop_scratch_tables
from shelfwright.sources.files import StagedFiles
from shelfwright.sources.records import batch_name, read_array_files
from shelfwright.sources.versions import Partitioning, VersionedTable

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("leaves", "skipped", "no_page", "listings")
_LEDGER_SCHEMA = (
    "file_path string, batch string, batch_state string, leaves bigint, skipped bigint, "
    "no_page bigint, listings bigint, reason string, batch_folder string, attempt int"
)


def batch_listings_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the listings table of completed batches, partitioned by ledger ``batch_folder``."""
    folder_name = F.concat_ws(
        "-", F.substring(slugify("file_path"), 1, 100), F.md5("file_path")
    )
    partitioning = Partitioning("batch_folder", folder_name)
    return VersionedTable(
        spark, f"{output_path}/listings", LISTINGS, partitioning, "json"
    )


def read_ledger(spark: SparkSession, output_path: str) -> DataFrame:
    """Return each batch's latest ``attempt``. Failed batches have a ``reason`` and null counts."""
    entries = _ledger_table(spark, output_path).read()
    latest_entry = F.max_by(F.struct(*entries.columns), "attempt").alias("last")
    return entries.groupBy("file_path").agg(latest_entry).select("last.*")


def run_leaf_batches(
    fetch_log: DataFrame,
    input_path: str,
    output_path: str,
    only_file: str | None = None,
    waves: int = stages.DEFAULT_NUM_WAVES,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Stage the listings of each leaf file that has not succeeded yet, and return the ledger.

    ``only_file`` limits the run to one path in the input directory. A file that is not a single
    JSON array of objects fails only its own batch. Batches are committed in ``waves`` groups, with
    listings written before ledger entries. Each batch's listings are written atomically and at
    most once.
    """
    spark = fetch_log.sparkSession
    files = StagedFiles(fetch_log.sparkSession, input_path)
    files = files if only_file is None else files.only([only_file])
    parsed = read_array_files(spark, files, LEAF_CATEGORIES)
    staging_table = batch_listings_table(spark, output_path)
    pending_batches = (
        files.paths()
        .join(read_ledger(spark, output_path), "file_path", "left")
        .filter(~F.col("batch_state").eqNullSafe("success"))
        .select("file_path", (F.zeroifnull("attempt") + 1).alias("attempt"))
        .join(parsed.refused, "file_path", "left")
        .withColumn("batch_folder", staging_table.partitioning.value)
    )
    pending_batches = materialize(
        stages.assign_waves(pending_batches, F.col("file_path"), waves), "due-batches"
    )
    leaves = join_lookup(
        parsed.records, pending_batches.select("file_path"), ["file_path"], "left_semi"
    )
    contents = crawl.page_contents(filter_usable_fetches(fetch_log), ["cards"], layout)
    visits = stages.assign_waves(
        crawl.visit_leaves(leaves, contents), F.col("file_path"), waves
    )
    visits = stages.run_stage(3, visits).visits
    ledger_rows = materialize(
        _build_ledger_rows(pending_batches, visits, staging_table), "outcomes"
    )

    unstaged_visits = stages.filter_unstaged(visits, staging_table)
    for wave_filter in stages.iter_wave_filters(ledger_rows):
        staging_table.append(
            extraction.explode_cards(
                unstaged_visits.filter(wave_filter), "file_path", *LINEAGE
            )
        )
        _ledger_table(spark, output_path).append(ledger_rows.filter(wave_filter))
    failure_counts = (
        ledger_rows.dropna(subset="reason").groupBy("reason").count().collect()
    )
    log.info("failed batches by reason: %s", dict(failure_counts))
    drop_scratch_tables(pending_batches, visits, ledger_rows)
    return read_ledger(spark, output_path)


def _ledger_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_path}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
    )


def _build_ledger_rows(
    pending_batches: DataFrame, visits: DataFrame, staging_table: VersionedTable
) -> DataFrame:
    """Build ledger rows, using the stored count for listings staged by an interrupted run."""
    batch_counts = visits.groupBy("file_path").agg(
        F.count("*").alias("leaves"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in ("skipped", "no_page")
        ),
        crawl.count_extracted_records().alias("listings"),
    )
    unrecorded_listings = staging_table.read_with_folders().join(
        pending_batches, "batch_folder", "left_semi"
    )
    succeeded = F.col("reason").isNull()
    return (
        pending_batches.join(batch_counts, "file_path", "left")
        .join(
            unrecorded_listings.groupBy("batch_folder").count(), "batch_folder", "left"
        )
        .withColumn("listings", F.coalesce("count", "listings"))
        .withColumns(
            {name: F.when(succeeded, F.zeroifnull(name)) for name in _COUNT_COLUMNS}
        )
        .withColumn("batch_state", F.when(succeeded, "success").otherwise("failed"))
        .withColumn("batch", batch_name())
    )
