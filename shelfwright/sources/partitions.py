"""Tables partitioned by the slug of a key column."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.functions.json_text import get_member_value
from shelfwright.functions.text import slugify
from shelfwright.schemas import build_schema
from shelfwright.session import materialize_measured, drop_scratch_tables
from shelfwright.sources.versions import Partitioning, VersionedTable

_MAX_FOLDER_NAME_LENGTH = 160


def key_slug(key: str) -> Column:
    """Cast a key column of any type to string and slugify it."""
    return slugify(F.col(key).cast("string"))


def slug_folder(slug: Column) -> Column:
    """Return the slug as a folder name: shortened with a hash if too long, ``-`` if null or empty."""
    shortened = F.concat_ws("-", F.substring(slug, 1, 64), F.sha2(slug, 256))
    return (
        F.when(F.length(slug) > _MAX_FOLDER_NAME_LENGTH, shortened)
        .when(slug != "", slug)
        .otherwise("-")
    )


def slug_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    file_format: str = "parquet",
) -> VersionedTable:
    """Return the table at ``path``, partitioned by ``<key>_slug``. Equal slugs share a partition."""
    partitioning = Partitioning(f"{key}_slug", slug_folder(key_slug(key)))
    return VersionedTable(spark, path, schema, partitioning, file_format)


def read_slug_partition(table: VersionedTable, slug: str) -> DataFrame:
    """Read the partition for one slug, pruning all other partitions."""
    return table.read([slug_folder(F.lit(slug))])


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Return the records whose ``key`` is not null, or raise ``KeyError`` if there are none."""
    if key not in df.columns or df.dropna(subset=key).select(key).isEmpty():
        raise KeyError(f"no record has the key {key!r}")
    return df.dropna(subset=key)


def write_partitioned(
    df: DataFrame, path: str, key: str, file_format: str = "parquet"
) -> VersionedTable:
    """Replace the table with the records that have a non-null ``key``, partitioned by its slug."""
    table = slug_table(df.sparkSession, path, df.schema, key, file_format)
    table.replace(require_key(df, key))
    return table


def write_partitioned_json(df: DataFrame, path: str, key: str) -> VersionedTable:
    """Like ``write_partitioned``, but extract ``key`` from the raw JSON in the ``record`` column.

    The JSON is written verbatim, one record per line, so no field is lost or changed.
    """
    keyed_df = df.select(
        "record", get_member_value(F.col("record"), key).alias("key_value")
    ).dropna()
    keyed_df, metrics = materialize_measured(
        keyed_df, "keyed-records", records=F.count("*")
    )
    if not metrics["records"]:
        raise KeyError(f"no record has the key {key!r}")
    partition_column = re.sub(r"[^\w-]", "_", key) + "_slug"
    partitioning = Partitioning(partition_column, slug_folder(key_slug("key_value")))
    table = VersionedTable(
        df.sparkSession, path, build_schema("record"), partitioning, "text"
    )
    table.replace(keyed_df)
    drop_scratch_tables(keyed_df)
    return table
