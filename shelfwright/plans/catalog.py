"""Jobs that build the product table, either from a full crawl or by cleaning staged files."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.prices import price_amount
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators import crawl
from shelfwright.operators.cleaning import clean_products, register_view
from shelfwright.operators.fetches import filter_usable_fetches
from shelfwright.plans.stages import StageReport, run_stage, staged_listings_table
from shelfwright.schemas import LEAF_CATEGORIES, PRODUCTS, SUB_CATEGORIES
from shelfwright.session import materialize_measured
from shelfwright.sources.records import read_listing_lines
from shelfwright.sources.versions import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogBuildResult:
    """The product table and the reports of the stages executed in this run."""

    products: DataFrame
    reports: list[StageReport]


@dataclass(frozen=True)
class CleaningResult:
    """The product table built from staged files, with counts of dropped lines and records."""

    products: DataFrame
    unreadable_lines: int
    unpriced_records: int


def build_catalog(
    targets: DataFrame,
    fetch_log: DataFrame,
    base_url: str,
    output_path: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> CatalogBuildResult:
    """Run the full pipeline from the targets to the product table and the ``products`` view.

    Each step checkpoints its table under ``output_path`` and is skipped if that table is already
    committed, so repeating the call resumes an interrupted run. A new crawl needs a new directory.
    Rows that a stage could not use are written to ``problems/stage_<number>``.
    """
    spark, reports = fetch_log.sparkSession, []

    def load_or_compute(
        table: VersionedTable, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        if table.versions():
            log.info("%s is finished already", table.path)
        else:
            table.replace(compute())
        return table.read()

    def run_and_report_stage(stage: int, visits: DataFrame) -> DataFrame:
        report = run_stage(stage, visits)
        problems = report.problems()
        VersionedTable(
            spark, f"{output_path}/problems/stage_{stage}", problems.schema
        ).replace(problems)
        reports.append(report)
        return report.visits

    parsed_pages = crawl.page_contents(filter_usable_fetches(fetch_log), layout=layout)
    contents = load_or_compute(
        VersionedTable(spark, f"{output_path}/page_contents", parsed_pages.schema),
        lambda: parsed_pages,
    )
    sub_categories = load_or_compute(
        VersionedTable(
            spark, f"{output_path}/sub_categories", SUB_CATEGORIES, file_format="json"
        ),
        lambda: crawl.get_sub_category_records(
            run_and_report_stage(1, crawl.visit_targets(targets, contents))
        ),
    )
    leaves = load_or_compute(
        VersionedTable(
            spark, f"{output_path}/leaf_categories", LEAF_CATEGORIES, file_format="json"
        ),
        lambda: crawl.get_leaf_records(
            run_and_report_stage(
                2, crawl.visit_sub_categories(sub_categories, contents)
            ),
            base_url,
        ),
    )
    listings = load_or_compute(
        staged_listings_table(spark, f"{output_path}/listings"),
        lambda: crawl.get_listing_records(
            run_and_report_stage(3, crawl.visit_leaves(leaves, contents))
        ),
    )
    products = load_or_compute(
        VersionedTable(spark, f"{output_path}/products", PRODUCTS),
        lambda: clean_products(listings),
    )
    return CatalogBuildResult(register_view(products), reports)


def clean_staged_files(spark: SparkSession, path: str) -> CleaningResult:
    """Clean a staged listing file, or a directory of them, and register the ``products`` view."""
    records = read_listing_lines(spark, path).select(
        "unreadable", F.explode_outer("records").alias("record")
    )
    is_record = F.col("record").isNotNull()
    records, dropped_counts = materialize_measured(
        records,
        "staged-records",
        unreadable_lines=F.count_if("unreadable"),
        unpriced_records=F.count_if(is_record & price_amount("record.price").isNull()),
    )
    log.info("left out of %s: %s", path, dropped_counts)
    products = clean_products(records.filter(is_record).select("record.*"))
    return CleaningResult(register_view(products), **dropped_counts)
