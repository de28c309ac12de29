"""The Parquet tables of a crawl, stored in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright import schemas

TABLES = {
    "target_urls": schemas.TARGETS,
    "fetch_log": schemas.FETCH_LOG,
    "sub_category_feed": schemas.SUB_CATEGORIES,
    "leaf_category_feed": schemas.LEAF_CATEGORIES,
    "raw_listings": schemas.RAW_LISTINGS,
    "staging_batches": schemas.STAGING_BATCHES,
    "listing_files": schemas.ARCHIVED_FILES,
    "leaf_files": schemas.ARCHIVED_FILES,
    "published_products": schemas.PRODUCTS,
    "pages": schemas.PAGES,
    "recrawl_log": schemas.FETCH_LOG,
    "page_reviews": schemas.PAGE_REVIEWS,
    "seller_offers": schemas.SELLER_OFFERS,
    "pair_reviews": schemas.PAIR_REVIEWS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
