"""Jobs that maintain compact histories: page versions, price periods, distinct-product sketches."""

from pyspark.sql import DataFrame

from shelfwright.operators import runs
from shelfwright.operators.cleaning import clean_offers
from shelfwright.operators.page_history import page_versions, with_bodies
from shelfwright.session import materialize
from shelfwright.sources.versions import VersionedTable


def store_page_versions(fetch_log: DataFrame, path: str) -> DataFrame:
    """Compact a fetch log into a table with one body per page version, and return that table."""
    versions = with_bodies(materialize(page_versions(fetch_log), "versions"), fetch_log)
    table = VersionedTable(fetch_log.sparkSession, path, versions.schema)
    table.replace(versions)
    return table.read()


def update_price_history(listings: DataFrame, path: str) -> DataFrame:
    """Merge listings from any crawl runs into the stored price history, and return that history.

    The result matches a full rebuild from all listings ingested so far, even if they arrive out of
    order or more than once.
    """
    observations = clean_offers(listings, "run_date").select("url", "run_date", "price")
    periods = runs.build_price_periods(observations)
    table = VersionedTable(listings.sparkSession, path, periods.schema)
    if table.versions():
        periods = runs.merge_price_periods(
            table.read(), materialize(observations.distinct(), "seen")
        )
    table.replace(periods)
    return table.read()


def update_product_sketches(listings: DataFrame, path: str) -> DataFrame:
    """Append the listings' sketches and estimate distinct products from all stored sketches.

    Sketch union is idempotent, so reprocessed listings are not double-counted.
    """
    sketches = runs.build_product_sketches(listings)
    table = VersionedTable(listings.sparkSession, path, sketches.schema)
    table.append(sketches)
    return runs.estimate_distinct_products(table.read())
