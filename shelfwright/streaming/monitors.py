"""Streaming jobs that monitor a running crawl. Each returns its table after consuming the inbox.

Responses may be duplicated or arrive days late, and each must be counted exactly once. A watermark
would drop late data, and state would grow unbounded without one. Each job therefore persists the
fetches, without their bodies, to a ledger table and recomputes only the keys a micro-batch affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.functions.times import time_bucket
from shelfwright.operators import bans, retries
from shelfwright.operators.fetches import label_fetches
from shelfwright.operators.skew import join_lookup
from shelfwright.schemas import FETCH_LOG
from shelfwright.sources.versions import Partitioning, VersionedTable
from shelfwright.streaming.inbox import Inbox
from shelfwright.streaming.upserts import UpsertTable

_LEDGER_SCHEMA = (
    "host string, url_key string, fetched_at timestamp, fetch_id bigint, label string"
)
_BLOCK_RATES_SCHEMA = (
    "host string, window_start timestamp, fetches bigint, ok bigint, blocked bigint, "
    "retryable bigint, block_rate double"
)
_RECOVERIES_SCHEMA = (
    "fetch_id bigint, url_key string, blocked_at timestamp, recovery_fetch_id bigint, "
    "recovered_at timestamp"
)
_RETRY_QUEUE_SCHEMA = (
    "url_key string, failures bigint, retries_left int, last_label string, not_before timestamp, "
    "ledger_version string"
)


def block_rate_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by ``keep_block_rates``."""

    def select_max_counts(df: DataFrame) -> DataFrame:
        counts = F.max(F.struct("fetches", *bans.COUNTED_LABELS, "block_rate")).alias(
            "counts"
        )
        return (
            df.groupBy("host", "window_start")
            .agg(counts)
            .select("host", "window_start", "counts.*")
        )

    return UpsertTable(
        _versioned_table(spark, f"{output}/rates", _BLOCK_RATES_SCHEMA),
        select_max_counts,
    )


def keep_block_rates(inbox: Inbox, output: str) -> DataFrame:
    """Maintain the fraction of blocked responses per host and five-minute window."""
    ledger = _hourly_ledger_table(inbox.spark, output)
    rates = block_rate_table(inbox.spark, output)
    window_keys = ["host", "window_start"]

    def process_batch(batch_df: DataFrame) -> None:
        new_df, history_df = _upsert_into_ledger(ledger, batch_df, hours_around=0)
        affected_windows_df = (
            bans.with_rate_window(new_df).select(*window_keys).distinct()
        )
        affected_df = join_lookup(
            bans.with_rate_window(history_df),
            affected_windows_df,
            window_keys,
            "left_semi",
        )
        rates.upsert(bans.block_rates(affected_df))

    inbox.consume(FETCH_LOG, output, process_batch)
    return rates.read()


def recovery_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by ``keep_ban_recoveries``."""

    def select_earliest_recoveries(df: DataFrame) -> DataFrame:
        recovery = F.when(
            F.col("recovered_at").isNotNull(),
            F.struct("recovered_at", "recovery_fetch_id"),
        )
        key_columns = ["fetch_id", "url_key", "blocked_at"]
        return (
            df.groupBy(*key_columns)
            .agg(F.min(recovery).alias("found"))
            .select(*key_columns, "found.recovery_fetch_id", "found.recovered_at")
        )

    return UpsertTable(
        _versioned_table(spark, f"{output}/recoveries", _RECOVERIES_SCHEMA),
        select_earliest_recoveries,
    )


def keep_ban_recoveries(inbox: Inbox, output: str) -> DataFrame:
    """Track each blocked response and the successful fetch that soon followed it, if any."""
    ledger = _hourly_ledger_table(inbox.spark, output)
    recoveries = recovery_table(inbox.spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        new_df, history_df = _upsert_into_ledger(ledger, batch_df, hours_around=1)
        recoveries.upsert(
            bans.find_ban_recoveries(_filter_to_affected_pages(history_df, new_df))
        )

    inbox.consume(FETCH_LOG, output, process_batch)
    return recoveries.read()


def retry_queue_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by ``keep_retry_queue``.

    Reads use each page's row with the latest ``ledger_version``. A row with null ``failures`` is a
    tombstone for a page that has recovered.
    """

    def select_failing_pages(df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.columns), "ledger_version").alias("latest")
        return (
            df.groupBy("url_key")
            .agg(latest)
            .select("latest.*")
            .dropna(subset="failures")
        )

    return UpsertTable(
        _versioned_table(spark, f"{output}/queue", _RETRY_QUEUE_SCHEMA),
        select_failing_pages,
    )


def keep_retry_queue(inbox: Inbox, output: str, buckets: int = 32) -> DataFrame:
    """Maintain the retry queue of failing pages, removing each page once it recovers.

    Each micro-batch reads only the ledger buckets it affects and writes one row per page in the
    batch. ``buckets`` must not change between runs with the same ``output``.
    """
    partitioning = Partitioning(
        f"bucket_of_{buckets}", F.pmod(F.xxhash64("url_key"), F.lit(buckets))
    )
    storage = _versioned_table(
        inbox.spark, f"{output}/ledger", _LEDGER_SCHEMA, partitioning
    )
    # Fail fast: listing partitions raises if the ledger was written with a different bucket count.
    storage.partitions(storage.versions()[-1:])
    ledger = UpsertTable(storage, retries.open_attempts)
    queue = retry_queue_table(inbox.spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        version = ledger.upsert(label_fetches(batch_df))
        new_df = storage.read_version(version)
        history_df = storage.read(storage.partitions([version]))
        failing_df = retries.retry_queue(
            retries.open_attempts(_filter_to_affected_pages(history_df, new_df))
        )
        affected_pages_df = new_df.select(
            "url_key", F.lit(version).alias("ledger_version")
        ).distinct()
        queue.upsert(affected_pages_df.join(failing_df, "url_key", "left"))

    inbox.consume(FETCH_LOG, output, process_batch)
    return queue.read().drop("ledger_version")


def _versioned_table(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    partitioning: Partitioning | None = None,
) -> VersionedTable:
    return VersionedTable(spark, path, StructType.fromDDL(schema_ddl), partitioning)


def _hourly_ledger_table(spark: SparkSession, output: str) -> UpsertTable:
    partitioning = Partitioning("hour", time_bucket("fetched_at", 3600))
    return UpsertTable(
        _versioned_table(spark, f"{output}/ledger", _LEDGER_SCHEMA, partitioning),
        lambda df: df.distinct(),
    )


def _upsert_into_ledger(
    ledger: UpsertTable, batch_df: DataFrame, hours_around: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert a micro-batch into the ledger.

    Return its rows, and all ledger rows in hourly partitions within ``hours_around`` of its own.
    """
    version = ledger.upsert(label_fetches(batch_df))
    hours = {
        str(int(hour) + offset)
        for hour in ledger.stored.partitions([version])
        for offset in range(-hours_around, hours_around + 1)
    }
    return ledger.stored.read_version(version), ledger.stored.read(hours)


def _filter_to_affected_pages(fetches_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return join_lookup(
        fetches_df, new_df.select("url_key").distinct(), ["url_key"], "left_semi"
    )
