"""Crawl throughput metrics: request rates per host and batch activity per run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.times import MICROS_PER_SECOND, time_bucket
from shelfwright.operators.fetches import label_fetches
from shelfwright.operators.quality import batch_is_complete
from shelfwright.operators.skew import running_total

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_SECONDS_PER_HOUR = 3600


def audit_request_pace(fetch_log: DataFrame, delay_seconds: float = 5) -> DataFrame:
    """Count fetches, delay violations, blocks and peak fetches per minute by host and UTC hour.

    Jitter can halve the download delay, so a fetch is a violation (``hasty``) if it follows the
    host's previous fetch by less than half the delay. Windows are partitioned by host and time
    slice, each including the previous slice's rows, to spread a hot host across many tasks.
    """
    is_blocked = F.col("label") == "blocked"
    counts_by_timestamp = (
        label_fetches(fetch_log)
        .drop("url_key")
        .distinct()
        .groupBy("host", "fetched_at")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(is_blocked).alias("blocked"),
            F.min_by(is_blocked, "fetch_id").alias("first_blocked"),
        )
    )
    fetch_slice = time_bucket("fetched_at", max(60, int(delay_seconds)))
    slice_window = Window.partitionBy("host", "slice").orderBy("micros")
    running_count, expired_count = (
        F.zeroifnull(
            F.sum("fetches").over(
                slice_window.rangeBetween(Window.unboundedPreceding, -offset)
            )
        )
        for offset in (0, _MICROS_PER_MINUTE)
    )
    gap_micros = F.col("micros") - F.lag("micros").over(slice_window)
    # Among fetches with the same timestamp, only the first can satisfy the minimum delay.
    meets_delay = F.coalesce(
        2 * gap_micros >= round(delay_seconds * MICROS_PER_SECOND), F.lit(True)
    )
    hour = F.timestamp_seconds(
        time_bucket("fetched_at", _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
    return (
        counts_by_timestamp.withColumn("micros", F.unix_micros("fetched_at"))
        .withColumn("slice", F.explode(F.array(fetch_slice, fetch_slice + 1)))
        .withColumns({"load": running_count - expired_count, "waited": meets_delay})
        .filter(F.col("slice") == fetch_slice)
        .groupBy("host", hour.alias("hour_start"))
        .agg(
            F.sum("fetches").alias("fetches"),
            (F.sum("fetches") - F.count_if("waited")).alias("hasty"),
            F.sum("blocked").alias("blocked"),
            (
                F.sum("blocked") - F.count_if(F.col("waited") & F.col("first_blocked"))
            ).alias("hasty_blocked"),
            F.max("load").alias("peak_per_minute"),
        )
    )


def crawl_run_report(batches: DataFrame) -> DataFrame:
    """Summarize each run's batch counts, time range, last batch, busy time and peak concurrency.

    Only batches that landed after they started have a duration: ``[started_at, landed_at)``.
    """
    has_duration = F.col("landed_at") > F.col("started_at")
    landing_order = F.struct("landed_at", F.bitwise_not("batch_id"), "batch_id")
    runs = batches.groupBy("run_date").agg(
        F.count("*").alias("batches"),
        F.count_if(~batch_is_complete()).alias("unfinished"),
        F.min("started_at").alias("started_at"),
        F.max(F.when(has_duration, F.col("landed_at"))).alias("ended_at"),
        F.max(F.when(has_duration, landing_order))["batch_id"].alias("last_batch_id"),
    )
    start = F.unix_micros("started_at")
    end = F.unix_micros("landed_at")
    events = F.create_map(start, F.lit(1), end, F.lit(-1))
    deltas = (
        batches.filter(has_duration)
        .select("run_date", F.explode(events).alias("micros", "change"))
        .groupBy("run_date", "micros")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = F.col("running")
    delta = F.col("change")
    # Busy time is the sum of the busy intervals' end times minus the sum of their start times.
    sign = (concurrency == 0).cast("int") - (concurrency == delta).cast("int")
    busy_seconds = (
        F.sum(sign * F.col("micros").cast("decimal(20)")).cast("double")
        / MICROS_PER_SECOND
    )
    activity = (
        running_total(
            deltas,
            ["run_date"],
            F.floor(F.col("micros") / _MICROS_PER_MINUTE),
            "micros",
            delta,
        )
        .groupBy("run_date")
        .agg(
            busy_seconds.alias("busy_seconds"),
            F.max(concurrency).alias("peak_parallel"),
        )
    )
    return runs.join(activity, "run_date", "left").fillna(
        0, ["busy_seconds", "peak_parallel"]
    )
