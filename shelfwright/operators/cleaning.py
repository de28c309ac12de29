"""Transform raw listings into products: trim text, parse prices and merge duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.prices import price_amount, round_price
from shelfwright.functions.tags import count_tags, join_tags
from shelfwright.functions.text import all_non_empty
from shelfwright.operators.shapes import with_column_no_pushdown
from shelfwright.operators.skew import group_by_string_keys
from shelfwright.schemas import LINEAGE, LISTINGS, PRODUCT_KEY, enforce_schema

TEXT_COLUMNS = (*LINEAGE, "product", "url")
PRODUCTS_VIEW = "products"


def trim_columns(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim leading and trailing spaces from ``columns``, keeping tabs and non-breaking spaces."""
    return df.withColumns({name: F.trim(name) for name in columns})


def parse_prices(listings: DataFrame) -> DataFrame:
    """Parse the ``price`` string into a rounded number, or null if it cannot be parsed."""
    parsed_df = listings.withColumn("price", price_amount("price"))
    return parsed_df.withColumn("price", round_price(F.col("price")))


def drop_unpriced(listings: DataFrame) -> DataFrame:
    """Parse the ``price`` string and drop rows without a valid price. Zero is valid."""
    return (
        with_column_no_pushdown(listings, "price", price_amount("price"))
        .filter(F.col("price").isNotNull())
        .withColumn("price", round_price(F.col("price")))
    )


def clean_listings(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return trimmed, priced listings with the six listing columns plus ``extra_cols``."""
    return drop_unpriced(trim_columns(enforce_schema(listings, LISTINGS, *extra_cols)))


def clean_offers(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return cleaned listings that have a URL, the key used to track an offer across runs."""
    return clean_listings(listings, *extra_cols).filter(all_non_empty("url"))


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Clean and deduplicate listings to build the product-to-leaf-category bridge table."""
    return clean_listings(listings).distinct()


def merge_tags(cleaned_listings: DataFrame, **aggregates: Column) -> DataFrame:
    """Group by product, concatenate and count leaf categories, and append any ``aggregates``."""
    return group_by_string_keys(
        cleaned_listings,
        PRODUCT_KEY,
        join_tags(collect_leaf_categories()).alias("sub_sub_categories"),
        count_tags(collect_leaf_categories()).alias("tags"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def collect_leaf_categories() -> Column:
    """Return an aggregate expression that collects a product's distinct leaf categories."""
    return F.collect_set("sub_sub_category")


def clean_products(listings: DataFrame) -> DataFrame:
    """Build the product table from raw listings, using one shuffle and no Python UDFs."""
    return merge_tags(clean_listings(listings))


def register_view(products: DataFrame, name: str = PRODUCTS_VIEW) -> DataFrame:
    """Register ``products`` as a temporary view and return the DataFrame unchanged."""
    products.createOrReplaceTempView(name)
    return products
