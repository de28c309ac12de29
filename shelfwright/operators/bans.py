"""Compute crawler ban episodes, block rates and recovery times for blocked pages.

These operators take the output of ``fetches.label_fetches``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.times import add_seconds, time_bucket
from shelfwright.operators.fetches import FETCH_ORDER
from shelfwright.operators.skew import join_lookup
from shelfwright.operators.streaks import SLICE_SECONDS, with_time_slice
from shelfwright.session import materialize

# Maximum retry backoff. The recovery window for a page spans five such waits.
MAX_WAIT_SECONDS = 180
RECOVERY_SECONDS = 5 * MAX_WAIT_SECONDS
RATE_WINDOW_SECONDS = 300
COUNTED_LABELS = ("ok", "blocked", "retryable")


def find_ban_episodes(
    fetches: DataFrame, gap_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Sessionize each host's blocked fetches into episodes with gaps of at most ``gap_seconds``.

    Fetches in the same ``gap_seconds`` slot always share an episode, so the per-host window sorts
    one row per slot instead of every fetch. This limits skew, as a single host has most fetches.
    """
    blocked = materialize(
        fetches.filter(F.col("label") == "blocked")
        .select("host", "url_key", *FETCH_ORDER)
        .distinct()
        .withColumn("slot", time_bucket("fetched_at", gap_seconds)),
        "blocked",
    )
    host_window = Window.partitionBy("host").orderBy("slot")
    exceeds_gap = F.col("first") > add_seconds(
        F.lag("last").over(host_window), gap_seconds
    )
    slots = (
        blocked.groupBy("host", "slot")
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        .withColumn("after_pause", exceeds_gap)
        .select(
            "host", "slot", F.count_if("after_pause").over(host_window).alias("episode")
        )
    )
    return (
        join_lookup(blocked, slots, ["host", "slot"])
        .groupBy("host", "episode")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("blocked"),
            F.count_distinct("url_key").alias("pages"),
        )
        .drop("episode")
    )


def with_rate_window(fetches: DataFrame) -> DataFrame:
    """Add the ``window_start`` of the five-minute tumbling window containing each fetch."""
    start = time_bucket("fetched_at", RATE_WINDOW_SECONDS) * RATE_WINDOW_SECONDS
    return fetches.withColumn("window_start", F.timestamp_seconds(start))


def block_rates(fetches: DataFrame) -> DataFrame:
    """Compute distinct fetch counts by label and the block rate per host and five-minute window."""
    label_counts = (
        F.count_if(F.col("label") == label).alias(label) for label in COUNTED_LABELS
    )
    return (
        with_rate_window(fetches.distinct())
        .groupBy("host", "window_start")
        .agg(F.count("*").alias("fetches"), *label_counts)
        .withColumn("block_rate", F.col("blocked") / F.col("fetches"))
    )


def find_ban_recoveries(
    fetches: DataFrame,
    within_seconds: int = RECOVERY_SECONDS,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Pair each blocked fetch with its page's first ok fetch up to ``within_seconds`` later.

    Joining blocked to ok fetches would fan out on frequently fetched pages. Instead, a descending
    window finds the next ok fetch within each time slice, falling back to later slices.
    """
    is_ok = F.col("label") == "ok"
    sliced_fetches = (
        with_time_slice(fetches, slice_seconds)
        .filter(F.col("label").isin("ok", "blocked"))
        .select("url_key", "slice", *FETCH_ORDER, "label")
        .distinct()
        .withColumn("ok", F.when(is_ok, F.struct(*FETCH_ORDER)))
    )
    # Blocked fetches sort first on timestamp ties, so they match only strictly later ok fetches.
    slice_window = Window.partitionBy("url_key", "slice").orderBy(
        F.desc("fetched_at"), is_ok
    )
    later_slices_window = (
        Window.partitionBy("url_key")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_ok_after_slice = (
        sliced_fetches.groupBy("url_key", "slice")
        .agg(F.min("ok").alias("ok"))
        .select(
            "url_key", "slice", F.min("ok").over(later_slices_window).alias("ok_beyond")
        )
    )
    next_ok = F.coalesce("ok_inside", "ok_beyond")
    recovery = F.when(
        next_ok["fetched_at"] <= add_seconds("fetched_at", within_seconds), next_ok
    )
    return (
        sliced_fetches.withColumn("ok_inside", F.min("ok").over(slice_window))
        .filter(~is_ok)
        .join(next_ok_after_slice, ["url_key", "slice"])
        .select(
            "fetch_id",
            "url_key",
            F.col("fetched_at").alias("blocked_at"),
            recovery["fetch_id"].alias("recovery_fetch_id"),
            recovery["fetched_at"].alias("recovered_at"),
        )
    )
