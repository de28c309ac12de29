"""Streaming jobs over fetch log response bodies. Each returns its table once caught up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators import crawl, extraction, fetches
from shelfwright.operators.skew import salted_join
from shelfwright.schemas import (
    FETCH_LOG,
    LINEAGE,
    LISTING_COLUMNS,
    STORED_PAGES,
    build_schema,
)
from shelfwright.session import materialize
from shelfwright.sources.versions import VersionedTable
from shelfwright.streaming.inbox import Inbox
from shelfwright.streaming.upserts import UpsertTable

_SEEN_LISTINGS_SCHEMA = build_schema(
    *LISTING_COLUMNS,
    "first_seen",
    "last_seen",
    first_seen=TimestampType(),
    last_seen=TimestampType(),
)


def page_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by ``keep_page_store``."""
    return UpsertTable(
        VersionedTable(spark, f"{output}/pages", STORED_PAGES), fetches.newest_copies
    )


def keep_page_store(inbox: Inbox, output: str) -> DataFrame:
    """Maintain the latest usable copy of each page as responses arrive."""
    pages = page_table(inbox.spark, output)
    inbox.consume(
        FETCH_LOG,
        output,
        lambda batch_df: pages.upsert(fetches.get_latest_usable_pages(batch_df)),
    )
    return pages.read()


def listing_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by ``keep_extracted_listings``."""
    storage = VersionedTable(spark, f"{output}/listings", _SEEN_LISTINGS_SCHEMA)
    return UpsertTable(storage, lambda df: _aggregate_seen_range(df, *LISTING_COLUMNS))


def keep_extracted_listings(
    inbox: Inbox, output: str, leaves: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Maintain the distinct listings from fetched leaf pages, with first and last seen times."""
    listings = listing_table(inbox.spark, output)
    lineage_df = crawl.drop_incomplete(crawl.build_leaf_requests(leaves)).select(
        "url_key", *LINEAGE
    )
    lineage_df = materialize(lineage_df.distinct(), "parents")

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = extraction.parse_cards(
            fetches.filter_usable_fetches(batch_df), layout
        )
        fetched_at = F.col("fetched_at")
        observations_df = extraction.explode_cards(
            parsed_df, "url_key", "fetched_at"
        ).withColumns({"first_seen": fetched_at, "last_seen": fetched_at})
        # A hot page has many fetches and many parents, so aggregate first to limit join fan-out.
        cards_df = _aggregate_seen_range(
            observations_df, "url_key", "product", "price", "url"
        )
        listings.upsert(salted_join(cards_df, lineage_df, ["url_key"]))

    inbox.consume(FETCH_LOG, output, process_batch)
    return listings.read()


def _aggregate_seen_range(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
