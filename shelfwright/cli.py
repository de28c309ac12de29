"""Command-line interface. Each subcommand's arguments are derived from its function signature."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.fetches import filter_usable_fetches
from shelfwright.plans import batches, catalog, publishing, stages
from shelfwright.queries import all_queries
from shelfwright.schemas import (
    FETCH_LOG,
    LEAF_CATEGORIES,
    RAW_LISTINGS,
    STAGING_BATCHES,
)
from shelfwright.session import build_session
from shelfwright.sources import records
from shelfwright.sources.database import Database
from shelfwright.streaming import listings as listing_streams
from shelfwright.streaming import monitors, pages
from shelfwright.streaming.inbox import Inbox

STREAMS = {
    "products": listing_streams.ingest_listings,
    "prices": listing_streams.keep_current_prices,
    "pages": pages.keep_page_store,
    "listings": pages.keep_extracted_listings,
    "block-rates": monitors.keep_block_rates,
    "recoveries": monitors.keep_ban_recoveries,
    "retry-queue": monitors.keep_retry_queue,
}


def build(
    spark: SparkSession, fetch_log: str, targets: str, base_url: str, output: str
) -> None:
    """Run all stages from the target file to the product table; rerun to resume."""
    lines = records.read_target_lines(spark, targets)
    catalog.build_catalog(lines, _read_fetch_log(spark, fetch_log), base_url, output)


def sub_categories(
    spark: SparkSession, fetch_log: str, targets: str, output: str
) -> None:
    """Stage 1: extract sub-category records for the entries in the target file."""
    stages.crawl_sub_categories(
        filter_usable_fetches(_read_fetch_log(spark, fetch_log)), targets, output
    )


def leaves(
    spark: SparkSession, fetch_log: str, source: str, base_url: str, output: str
) -> None:
    """Stage 2: extract leaf-category records for each sub-category."""
    usable_fetches = filter_usable_fetches(_read_fetch_log(spark, fetch_log))
    stages.crawl_leaf_categories(usable_fetches, source, output, base_url)


def partition(
    spark: SparkSession, source: str, output: str, key: str = "sub_category"
) -> None:
    """Partition JSON records by any key, preserving all fields, and print each partition path."""
    print(*stages.partition_records(spark, source, output, key).paths(), sep="\n")


def partition_arrays(spark: SparkSession, source: str, output: str, key: str) -> None:
    """Partition a directory of JSON array files by key; report and skip malformed files."""
    result = stages.partition_array_files(spark, source, output, key)
    for file_path, reason in result.refused.toLocalIterator():
        print(f"refused {file_path}: {reason}", file=sys.stderr)
    print(*result.paths(), sep="\n")


def listings(
    spark: SparkSession,
    fetch_log: str,
    source: str,
    output: str,
    batch: str | None = None,
    waves: int = stages.DEFAULT_NUM_WAVES,
) -> None:
    """Stage 3: extract and stage listings for each leaf category, skipping completed batches."""
    stages.crawl_listings(
        filter_usable_fetches(_read_fetch_log(spark, fetch_log)),
        source,
        output,
        batch,
        waves,
    )


def run_batches(
    spark: SparkSession,
    fetch_log: str,
    source: str,
    output: str,
    only_file: str | None = None,
    waves: int = stages.DEFAULT_NUM_WAVES,
) -> None:
    """Run stage 3 with one leaf file per batch and a status ledger; rerun to retry failures."""
    batches.run_leaf_batches(
        _read_fetch_log(spark, fetch_log), source, output, only_file, waves
    )


def upsert(spark: SparkSession, staged: str, products: str) -> None:
    """Clean staged listing files and upsert them into a stored product table."""
    publishing.upsert_products(
        catalog.clean_staged_files(spark, staged).products, products
    )


def refresh(spark: SparkSession, staged: str, products: str) -> None:
    """Clean staged listing files and overwrite their sub-category partitions in a table."""
    publishing.refresh_sub_categories(
        catalog.clean_staged_files(spark, staged).products, products
    )


def load(
    spark: SparkSession,
    staged: str,
    jdbc_url: str,
    table: str = "products",
    quarantine: str | None = None,
    leaf_records: str | None = None,
) -> None:
    """Clean staged listings and load a database; optionally quarantine rejects and add brands."""
    leaf_categories = leaf_records and records.read_records(
        spark, leaf_records, LEAF_CATEGORIES
    )
    staged_df = records.read_listings(spark, staged)
    publishing.load_products_database(
        staged_df, _get_database(jdbc_url), table, quarantine, leaf_categories
    )


def publish(
    spark: SparkSession,
    raw_listings: str,
    staging_batches: str,
    leaf_records: str,
    quarantine: str,
    jdbc_url: str,
    table: str = "catalog",
) -> None:
    """Validate the listings of completed batches, merge them, add brands and load a database."""
    publishing.publish_catalog(
        spark.read.parquet(raw_listings).select(RAW_LISTINGS.names),
        spark.read.schema(STAGING_BATCHES).parquet(staging_batches),
        records.read_records(spark, leaf_records, LEAF_CATEGORIES),
        quarantine,
        _get_database(jdbc_url),
        table,
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    file_format: str = "json",
    interval: str | None = None,
    max_bytes: int | None = None,
    leaf_records: str | None = None,
) -> None:
    """Ingest files from an inbox directory, once or on a trigger interval, and update a table."""
    run_stream = STREAMS[job]
    if job == "listings":
        if leaf_records is None:
            raise SystemExit("the listings stream needs --leaf-records")
        run_stream = partial(
            run_stream,
            leaves=records.read_records(spark, leaf_records, LEAF_CATEGORIES),
        )
    run_stream(Inbox(spark, inbox, file_format, interval, max_bytes), output)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory; preview the result or write it as Parquet."""
    result = all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


COMMANDS = (
    build,
    sub_categories,
    leaves,
    partition,
    partition_arrays,
    listings,
    run_batches,
    upsert,
    refresh,
    load,
    publish,
    stream,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwright").setLevel(logging.INFO)
    command = arguments.pop("command")
    command(SparkSession.getActiveSession() or build_session(), **arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwright")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    choices = {"job": list(STREAMS), "name": sorted(all_queries())}
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, choices=choices.get(parameter.name)
                )
            else:
                arg_type = int if parameter.annotation in (int, int | None) else str
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, type=arg_type, default=parameter.default)
    return parser


def _get_database(jdbc_url: str) -> Database:
    """Return the database for a JDBC URL, using JDBC_USER and JDBC_PASSWORD if they are set."""
    env_vars = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(jdbc_url, credentials)


def _read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FETCH_LOG).parquet(path)
