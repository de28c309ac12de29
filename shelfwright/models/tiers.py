"""Cluster each category's prices into budget, middle and premium tiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.prices import log_price
from shelfwright.operators.prices import price_band
from shelfwright.operators.skew import join_lookup, running_total
from shelfwright.session import materialize

_RANK_BINS = 256


def compute_price_tiers(products: DataFrame) -> DataFrame:
    """Return each category's distinct positive prices with their ``tier`` and its geometric mean.

    This is k-means clustering of log prices with k=3. Spark aggregates each category into a
    histogram of bounded size, and the optimal split between bins is then found exactly. Bins are
    limited in both price range and rank range, so that tight clusters are also resolved.
    """
    prices = (
        products.filter(F.col("price") > 0)
        .groupBy("category", "price")
        .agg(F.count("*").alias("products"))
    )
    prices = materialize(prices, "prices")
    rank_bin = F.floor((F.col("running") - 1) * _RANK_BINS / F.col("total"))
    histograms = (
        running_total(prices, ["category"], price_band(), "price", F.lit(1))
        .groupBy("category", price_band(), rank_bin)
        .agg(
            F.max("price").alias("top"),
            F.sum("products").alias("weight"),
            F.sum(_to_decimal(log_price("price")) * F.col("products"))
            .cast("double")
            .alias("log_sum"),
        )
        .groupBy("category")
        .agg(
            F.sort_array(F.collect_list(F.struct("top", "weight", "log_sum"))).alias(
                "bins"
            )
        )
    )

    @F.arrow_udf("array<struct<top: double, mean: double>>")
    def find_best_tiers(batch: pa.Array) -> pa.Array:
        tier_type = pa.struct({"top": pa.float64(), "mean": pa.float64()})
        return pa.array(
            [_find_best_split(bins) for bins in batch.to_pylist()], pa.list_(tier_type)
        )

    tiers = histograms.select("category", find_best_tiers("bins").alias("tiers"))
    tier_index = F.array_size(
        F.filter("tiers", lambda tier: tier["top"] < F.col("price"))
    )
    return join_lookup(prices, tiers, ["category"]).select(
        "category",
        "price",
        "products",
        (tier_index + 1).alias("tier"),
        F.exp(F.col("tiers")[tier_index]["mean"]).alias("tier_price"),
    )


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums are independent of row order and ties break reproducibly."""
    return value.cast("decimal(17, 14)")


def _find_best_split(bins: list[dict]) -> list[tuple[float, float]]:
    """Return each tier's max price and mean log price for the best 3-way split of sorted bins."""
    cum_weights = np.cumsum([0.0, *(item["weight"] for item in bins)])
    cum_sums = np.cumsum([0.0, *(item["log_sum"] for item in bins)])
    centred_sums = cum_sums - cum_weights * cum_sums[-1] / cum_weights[-1]
    bin_count = len(bins)

    def explained_sum_of_squares(
        start: np.ndarray | int, end: np.ndarray | int
    ) -> np.ndarray:
        return (centred_sums[end] - centred_sums[start]) ** 2 / (
            cum_weights[end] - cum_weights[start]
        )

    best_gain, tier_ends = -1.0, list(range(1, bin_count + 1))
    for first_split in range(1, bin_count - 1):
        second_splits = np.arange(first_split + 1, bin_count)
        gains = (
            explained_sum_of_squares(0, first_split)
            + explained_sum_of_squares(first_split, second_splits)
            + explained_sum_of_squares(second_splits, bin_count)
        )
        if gains.max() > best_gain:
            best_gain, tier_ends = gains.max(), [
                first_split,
                int(second_splits[gains.argmax()]),
                bin_count,
            ]
    return [
        (
            bins[end - 1]["top"],
            (cum_sums[end] - cum_sums[start]) / (cum_weights[end] - cum_weights[start]),
        )
        for start, end in zip([0, *tier_ends], tier_ends)
    ]
