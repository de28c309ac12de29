"""Explicit schemas for tables and record files. The library never uses schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE = ("category", "sub_category", "sub_sub_category")
LISTING_COLUMNS = (*LINEAGE, "product", "price", "url")
PRODUCT_KEY = ("category", "sub_category", "product", "price", "url")
PRODUCT_COLUMNS = (*PRODUCT_KEY, "sub_sub_categories", "tags")


def build_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema from column names, defaulting to string unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


TARGETS = build_schema("category_url")
SUB_CATEGORIES = build_schema("category", "sub_category", "sub_category_url")
LEAF_CATEGORIES = build_schema(
    *LINEAGE,
    "sub_sub_category_brand_name",
    "sub_sub_category_prod_map_total",
    "sub_sub_category_url",
)
LISTINGS = build_schema(*LISTING_COLUMNS)
RAW_LISTINGS = build_schema(
    "batch_id",
    "run_date",
    "scraped_at",
    *LISTING_COLUMNS,
    batch_id=LongType(),
    run_date=DateType(),
    scraped_at=TimestampType(),
)
PRODUCTS = build_schema(*PRODUCT_COLUMNS, price=DoubleType(), tags=IntegerType())
BRANDED_PRODUCTS = (
    StructType(list(PRODUCTS)).add("brands", "string").add("brand_count", "integer")
)
FETCH_LOG = build_schema(
    "fetch_id",
    "url",
    "fetched_at",
    "status",
    "html",
    fetch_id=LongType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
)
STORED_PAGES = build_schema(
    "url_key",
    "fetch_id",
    "url",
    "fetched_at",
    "html",
    fetch_id=LongType(),
    fetched_at=TimestampType(),
)
STAGING_BATCHES = build_schema(
    "batch_id",
    "run_date",
    "sub_category",
    "task_state",
    "started_at",
    "landed_at",
    batch_id=LongType(),
    run_date=DateType(),
    started_at=TimestampType(),
    landed_at=TimestampType(),
)
ARCHIVED_FILES = build_schema(
    "file_path", "modified_at", "file_text", modified_at=TimestampType()
)
PAGES = build_schema("page_id", "url", "html", page_id=LongType())
PAGE_REVIEWS = build_schema(
    "fetch_id",
    "reviewed_on",
    "blocked",
    fetch_id=LongType(),
    reviewed_on=DateType(),
    blocked=BooleanType(),
)
SELLER_OFFERS = build_schema("offer_id", "seller", *PRODUCT_KEY, offer_id=LongType())
PAIR_REVIEWS = build_schema(
    "offer_a",
    "offer_b",
    "reviewed_on",
    "same_article",
    offer_a=LongType(),
    offer_b=LongType(),
    reviewed_on=DateType(),
    same_article=BooleanType(),
)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if ``df`` is missing any column in ``schema``."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def enforce_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Cast ``df`` to ``schema`` and drop all other columns except ``extra_cols``."""
    require_columns(df, schema)
    return df.select(
        *extra_cols, *(F.col(field.name).cast(field.dataType) for field in schema)
    )
