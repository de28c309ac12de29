"""Skew-resistant streak numbering (gaps and islands) over each page's fetch sequence."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.times import time_bucket
from shelfwright.operators.fetches import FETCH_ORDER

SLICE_SECONDS = 10


def with_time_slice(
    fetches: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add a ``slice`` column with each fetch's time bucket.

    The column is non-nullable. Otherwise, joining on it would add a null filter to only one of two
    plan branches that share the same rows, and Spark would compute them twice.
    """
    return fetches.withColumn(
        "slice", F.zeroifnull(time_bucket("fetched_at", slice_seconds))
    )


def assign_streak_numbers(
    fetches: DataFrame,
    value_col: str,
    is_boundary: Callable[[Column, Column], Column],
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Split each page's already deduplicated fetches into numbered streaks.

    A streak starts at the page's first fetch and wherever ``is_boundary(previous, current)`` is
    true for ``value_col``. Adds ``streak_no`` and ``streak_position``, both 1-based, and
    ``next_fetched_at``, the timestamp of the page's next fetch.

    Partitioning by page alone would send a hot page to a single task. Instead, streaks are numbered
    within time slices, then merged using a window over one summary row per slice.
    """
    slice_keys = ["url_key", "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*FETCH_ORDER)
    local_streaks = (
        with_time_slice(fetches, slice_seconds)
        .select(
            "*",
            F.row_number().over(slice_window).alias("row"),
            F.lead("fetched_at").over(slice_window).alias("next_inside"),
            is_boundary(F.lag(value_col).over(slice_window), F.col(value_col)).alias(
                "starts"
            ),
        )
        .select(
            "*",
            F.count_if("starts").over(slice_window).alias("started"),
            F.max(F.when(F.col("starts"), F.col("row")))
            .over(slice_window)
            .alias("start_row"),
        )
    )
    summaries = local_streaks.groupBy(*slice_keys).agg(
        F.count("*").alias("rows"),
        F.max("started").alias("started"),
        F.max("start_row").alias("start_row"),
        F.min_by(value_col, "row").alias("first_value"),
        F.max_by(value_col, "row").alias("last_value"),
        F.min("fetched_at").alias("first_at"),
    )
    position = F.coalesce(
        F.col("row") - F.col("start_row") + 1, F.col("row") + F.col("carried")
    )
    return local_streaks.join(
        _merge_slice_streaks(summaries, is_boundary), slice_keys
    ).select(
        *fetches.columns,
        (F.col("first_streak_no") + F.col("started")).alias("streak_no"),
        position.alias("streak_position"),
        F.coalesce("next_inside", "next_slice_at").alias("next_fetched_at"),
    )


def _merge_slice_streaks(
    summaries: DataFrame, is_boundary: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each slice's first streak number and that streak's fetch count in earlier slices."""
    page_window = Window.partitionBy("url_key").orderBy("slice")
    starts_streak = F.coalesce(
        is_boundary(F.lag("last_value").over(page_window), F.col("first_value")),
        F.lit(True),
    )
    slice_offsets = summaries.select(
        "*",
        starts_streak.alias("fresh"),
        (F.sum("rows").over(page_window) - F.col("rows")).alias("before"),
    )
    streak_count = F.sum(F.col("started") + F.col("fresh").cast("int")).over(
        page_window
    )
    last_streak_start = F.col("before") + F.coalesce(
        "start_row", F.when(F.col("fresh"), 1)
    )
    prev_streak_start = F.max(last_streak_start).over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_offsets.select(
        "url_key",
        "slice",
        (streak_count - F.col("started")).alias("first_streak_no"),
        F.when(F.col("fresh"), 0)
        .otherwise(F.col("before") - prev_streak_start + 1)
        .alias("carried"),
        F.lead("first_at").over(page_window).alias("next_slice_at"),
    )
