"""Helpers for skewed groups too large for one task, such as a hot URL or a large sub-category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20
_SIEVE_SLOTS = 1 << 22


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may contain hot keys, to ``lookup`` using null-safe equality.

    A plain join to an aggregate reuses the aggregate's partitions, which adaptive query execution
    (AQE) cannot split. A null-safe join adds its own shuffle on both sides, so AQE can split a
    skewed partition across tasks, or broadcast the lookup if its runtime size is small enough.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, else a sort-merge join."""
    return df.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")


def prefilter_by_key_hash(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most of the wide ``rows`` whose ``key`` is not in ``lookup``, without shuffling them.

    Keys are hashed into a fixed number of buckets to bound the broadcast size. Collisions cause
    false positives, so follow this with an exact join.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_SIEVE_SLOTS)).alias("slot")
    lookup_buckets = F.broadcast(lookup.select(bucket).distinct())
    return (
        rows.select("*", bucket).join(lookup_buckets, "slot", "left_semi").drop("slot")
    )


def group_by_string_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by string keys that tend to share a prefix, such as URLs and category names.

    Spark uses sort-based aggregation for strings and sets, and the sort is fast only when the
    first eight bytes of the first key differ. Prepending a hash of the keys makes them differ.
    """
    return (
        rows.groupBy(F.hash(*keys).alias("key_hash"), *keys)
        .agg(*aggregates)
        .drop("key_hash")
    )


def with_group_size(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add each group's row count without moving the group to one partition, as a window would."""
    return join_lookup(rows, rows.groupBy(*keys).agg(F.count("*").alias(name)), keys)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def running_total(
    rows: DataFrame, keys: Sequence[str], band: Column, order_by: str, value: Column
) -> DataFrame:
    """Add each group's inclusive cumulative sum of ``value`` (``running``) and its ``total``.

    Rows are ordered by ``band``, then ``order_by``. Each band is summed separately and offset by
    the preceding bands, so a window partition holds one band of a group, or one row per band.
    """
    banded = rows.withColumn("band", band)
    band_keys = [*keys, "band"]
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        banded.groupBy(*band_keys)
        .agg(F.sum(value).alias("in_band"))
        .select(
            *band_keys,
            (
                F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band")
            ).alias("before_band"),
            F.sum("in_band").over(group_window).alias("total"),
        )
    )
    band_window = (
        Window.partitionBy(*band_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_lookup(
            banded.withColumn("running", F.sum(value).over(band_window)),
            band_offsets,
            band_keys,
        )
        .withColumn("running", F.col("before_band") + F.col("running"))
        .drop("band", "before_band")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 256,
) -> DataFrame:
    """Salt an inner or right join whose keys may be hot on both sides. ``right`` is computed twice.

    AQE detects skew from a join's input size, so it misses keys with a large output fan-out. Each
    key's right rows are hashed across as many salts as needed and its left rows are replicated to
    every salt. This limits each task's output to roughly ``rows_per_salt`` times its input.
    """
    salt_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    left_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    right_salt = F.pmod(F.xxhash64(*right.columns), F.col("salts")).alias("salt")
    left = join_lookup(left, salt_counts, keys).select(*left.columns, left_salts)
    right = join_lookup(right, salt_counts, keys).select(*right.columns, right_salt)
    if how == "right":
        left, right, how = right, left, "left"
    # Force a sort-merge join; a broadcast would leave all of a key's salts in the same tasks.
    return join_lookup(left, right.hint("merge"), [*keys, "salt"], how).drop("salt")
