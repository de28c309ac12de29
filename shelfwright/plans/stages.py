"""Crawl stage jobs that exchange data through JSON files.

Each stage takes ``usable_fetches``, as returned by ``fetches.filter_usable_fetches``.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators import crawl
from shelfwright.operators.skew import join_lookup
from shelfwright.schemas import LEAF_CATEGORIES, LISTINGS, SUB_CATEGORIES
from shelfwright.session import materialize, materialize_measured
from shelfwright.sources.files import StagedFiles
from shelfwright.sources.partitions import key_slug, slug_table, write_partitioned_json
from shelfwright.sources.records import (
    read_array_files,
    read_records,
    read_target_lines,
    write_records,
)
from shelfwright.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# Number of waves per run. A wave is a group of batches that are committed together.
DEFAULT_NUM_WAVES = 4


@dataclass(frozen=True)
class StageReport:
    """A stage's visits, their counts by outcome and the number of extracted records."""

    stage: int
    visits: DataFrame
    outcomes: dict[str, int]
    records: int

    def problems(self) -> DataFrame:
        """Return the input rows that were skipped or whose page was missing or unusable."""
        return self.visits.filter(F.col("outcome") != "productive").drop("items")


@dataclass(frozen=True)
class PartitionResult:
    """A partitioned table of JSON records and, if the job allows rejects, the rejected files."""

    table: VersionedTable
    refused: DataFrame | None = None

    def paths(self) -> list[str]:
        """Return the partition directory paths."""
        return [path for paths in self.table.partitions().values() for path in paths]


def run_stage(stage: int, visits: DataFrame) -> StageReport:
    """Materialize a stage's visits, and count and log their outcomes."""
    outcome_metrics = {
        outcome: F.count_if(F.col("outcome") == outcome) for outcome in crawl.OUTCOMES
    }
    visits, counts = materialize_measured(
        visits, "visits", found=crawl.count_extracted_records(), **outcome_metrics
    )
    outcome_counts = {
        outcome: counts[outcome] for outcome in crawl.OUTCOMES if counts[outcome]
    }
    log.info(
        "stage %d found %d records; its input rows ended as %s",
        stage,
        counts["found"],
        outcome_counts,
    )
    return StageReport(stage, visits, outcome_counts, counts["found"])


def crawl_sub_categories(
    usable_fetches: DataFrame,
    target_file: str,
    output_path: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> StageReport:
    """Stage 1: append the sub-categories of the targets' directory pages to ``output_path``."""
    targets = read_target_lines(usable_fetches.sparkSession, target_file)
    contents = crawl.page_contents(usable_fetches, ["directory"], layout)
    report = run_stage(1, crawl.visit_targets(targets, contents))
    write_records(crawl.get_sub_category_records(report.visits), output_path)
    return report


def crawl_leaf_categories(
    usable_fetches: DataFrame,
    input_path: str,
    output_path: str,
    base_url: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> StageReport:
    """Stage 2: append the leaves of the sub-categories in ``input_path`` to ``output_path``."""
    sub_categories = read_records(
        usable_fetches.sparkSession, input_path, SUB_CATEGORIES
    )
    contents = crawl.page_contents(usable_fetches, ["leaves"], layout)
    report = run_stage(2, crawl.visit_sub_categories(sub_categories, contents))
    write_records(crawl.get_leaf_records(report.visits, base_url), output_path)
    return report


def partition_records(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    partition_key: str = "sub_category",
) -> PartitionResult:
    """Partition a stage's JSON records by the slug of ``partition_key``, preserving all fields.

    Any malformed file fails the job.
    """
    return PartitionResult(
        write_partitioned_json(
            read_records(spark, input_path, None), output_path, partition_key
        )
    )


def partition_array_files(
    spark: SparkSession, input_path: str, output_path: str, partition_key: str
) -> PartitionResult:
    """Like ``partition_records``, but each file must be a single JSON array of objects.

    Invalid files in a directory are rejected and reported. If the input is a single file and it is
    invalid, the job fails.
    """
    files = StagedFiles(spark, input_path)
    parsed = read_array_files(spark, files, None)
    if files.is_single and (rejected_file := parsed.refused.first()):
        raise ValueError(f"{input_path} is refused: {rejected_file.reason}")
    return PartitionResult(
        write_partitioned_json(parsed.records, output_path, partition_key),
        parsed.refused,
    )


def crawl_listings(
    usable_fetches: DataFrame,
    input_path: str,
    output_path: str,
    batch: str | None = None,
    waves: int = DEFAULT_NUM_WAVES,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> StageReport:
    """Stage 3: stage the listings of the leaves in ``input_path``, one partition per batch.

    A batch is identified by its sub-category slug; ``batch`` limits the run to that batch. Batches
    that are already staged are skipped. Pages are parsed once and the batches are then committed
    in ``waves`` groups, so committed waves survive an interruption. A batch that produced no
    listings is retried on the next run, since its pages may have been fetched by then.
    """
    staging_table = staged_listings_table(usable_fetches.sparkSession, output_path)
    leaves = read_records(usable_fetches.sparkSession, input_path, LEAF_CATEGORIES)
    if batch is not None:
        leaves = leaves.filter(key_slug("sub_category") == batch)
    contents = crawl.page_contents(usable_fetches, ["cards"], layout)
    visits = crawl.visit_leaves(filter_unstaged(leaves, staging_table), contents)
    report = run_stage(3, assign_waves(visits, key_slug("sub_category"), waves))
    for wave_filter in iter_wave_filters(
        report.visits.filter(F.col("outcome") == "productive")
    ):
        staging_table.append(
            crawl.get_listing_records(report.visits.filter(wave_filter))
        )
    return report


def assign_waves(df: DataFrame, batch: Column, waves: int) -> DataFrame:
    """Hash each batch to a wave, sorting within partitions so per-wave reads can skip data."""
    return df.withColumn(
        "wave", F.pmod(F.hash(batch), F.lit(waves))
    ).sortWithinPartitions("wave")


def iter_wave_filters(df: DataFrame) -> Iterator[Column]:
    """Yield a filter condition for each non-empty wave."""
    for (wave_id,) in sorted(df.select("wave").distinct().collect()):
        yield F.col("wave") == wave_id


def staged_listings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the staging table that stage 3 writes to."""
    return slug_table(spark, path, LISTINGS, "sub_category", "json")


def filter_unstaged(df: DataFrame, staging_table: VersionedTable) -> DataFrame:
    """Return the rows whose batch has no committed partition in ``staging_table``."""
    partition_col = staging_table.partitioning.name
    committed_partitions = (
        staging_table.read_with_folders().select(partition_col).distinct()
    )
    keyed_df = df.withColumn(partition_col, staging_table.partitioning.value)
    return join_lookup(
        keyed_df, committed_partitions, [partition_col], "left_anti"
    ).drop(partition_col)


def report_page_rejects(
    rejects: DataFrame,
) -> tuple[DataFrame, dict[tuple[int, str], int]]:
    """Materialize ``crawl_reports.find_page_rejects`` output and count it by stage and reason."""
    rejects = materialize(rejects, "rejects")
    rows = rejects.groupBy("stage", "reason").count().collect()
    totals = {(stage, reason): page_count for stage, reason, page_count in sorted(rows)}
    log.info("pages without rows, by stage and reason: %s", totals)
    return rejects, totals
