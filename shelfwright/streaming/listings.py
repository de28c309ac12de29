"""Streaming jobs over staged listings. Each returns its table after consuming the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)

from shelfwright.operators.cleaning import (
    clean_listings,
    collect_leaf_categories,
    merge_tags,
)
from shelfwright.operators.runs import get_current_prices, merge_current_prices
from shelfwright.schemas import LISTING_COLUMNS, LISTINGS, PRODUCTS, build_schema
from shelfwright.sources.versions import VersionedTable
from shelfwright.streaming.inbox import Inbox
from shelfwright.streaming.upserts import UpsertTable

_TAGGED_PRODUCTS_SCHEMA = StructType(list(PRODUCTS)).add(
    "leaves", ArrayType(StringType())
)
_TIMESTAMPED_LISTINGS_SCHEMA = build_schema(
    "scraped_at", *LISTING_COLUMNS, scraped_at=TimestampType()
)
_CURRENT_PRICES_SCHEMA = build_schema(
    "url",
    "product",
    "price",
    "first_seen",
    "last_seen",
    price=DoubleType(),
    first_seen=TimestampType(),
    last_seen=TimestampType(),
)


def product_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the product table that ``ingest_listings`` maintains, with its ``leaves`` array."""

    def merge_product_tags(products_df: DataFrame) -> DataFrame:
        return _build_tagged_products(
            products_df.withColumn("sub_sub_category", F.explode_outer("leaves"))
        )

    return UpsertTable(
        VersionedTable(spark, f"{output}/products", _TAGGED_PRODUCTS_SCHEMA),
        merge_product_tags,
    )


def ingest_listings(inbox: Inbox, output: str) -> DataFrame:
    """Clean and upsert each micro-batch of listings, then compact the product table.

    A product can gain tags at any time, so no watermark applies. Tags are therefore kept in the
    stored table rather than in streaming state.
    """
    products = product_table(inbox.spark, output)
    inbox.consume(
        LISTINGS,
        output,
        lambda batch_df: products.upsert(
            _build_tagged_products(clean_listings(batch_df))
        ),
    )
    products.compact()
    return products.stored.read().drop("leaves")


def price_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the price table that ``keep_current_prices`` maintains."""
    table = VersionedTable(spark, f"{output}/prices", _CURRENT_PRICES_SCHEMA)
    return UpsertTable(table, merge_current_prices)


def keep_current_prices(inbox: Inbox, output: str) -> DataFrame:
    """Upsert the latest name and price for each offer. Listings may arrive out of order."""
    prices = price_table(inbox.spark, output)
    inbox.consume(
        _TIMESTAMPED_LISTINGS_SCHEMA,
        output,
        lambda batch_df: prices.upsert(get_current_prices(batch_df)),
    )
    return prices.read()


def _build_tagged_products(cleaned_df: DataFrame) -> DataFrame:
    return merge_tags(cleaned_df, leaves=collect_leaf_categories())
