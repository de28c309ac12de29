"""Retry state derived from each page's fetch attempts: done, dropped, retry or gave_up."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import add_seconds
from shelfwright.operators.fetches import FETCH_ORDER, attempts
from shelfwright.operators.skew import join_lookup
from shelfwright.operators.streaks import assign_streak_numbers

# Retry policy: one initial attempt plus five retries, and a minimum backoff after being blocked.
MAX_ATTEMPTS = 6
BAN_WAIT_SECONDS = 60


def retry_status(fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return one row per page with its attempt count, latest label and retry state."""
    pages = (
        attempts(fetch_log)
        .groupBy("url_key")
        .agg(F.count("*").alias("attempts"), _last_attempt())
    )
    return pages.select(
        "url_key",
        "attempts",
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.label").alias("last_label"),
        _retry_state(max_attempts),
    )


def retry_chains(fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return one row per retry chain, which ends at a terminal result or ``max_attempts``."""
    streaks = assign_streak_numbers(
        attempts(fetch_log), "label", lambda previous, _: ~_is_failure(previous)
    )
    chain_index = F.floor((F.col("streak_position") - 1) / max_attempts).alias("chain")
    chains = streaks.groupBy("url_key", "streak_no", chain_index).agg(
        F.min(F.struct(*FETCH_ORDER)).alias("first"),
        F.count("*").alias("attempts"),
        _last_attempt(),
    )
    return chains.select(
        F.col("first.fetch_id").alias("first_fetch_id"),
        "url_key",
        F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("ended_at"),
        "attempts",
        _retry_state(max_attempts),
    )


def open_attempts(fetches: DataFrame) -> DataFrame:
    """Return each page's latest terminal fetch and the deduplicated failures after it.

    Earlier rows are safe to drop: no late-arriving fetch, however old, makes them relevant again.
    """
    sort_key = F.struct(*FETCH_ORDER)
    latest_terminal = (
        fetches.filter(~_is_failure(F.col("label")))
        .groupBy("url_key")
        .agg(F.max(sort_key).alias("settled"))
    )
    return (
        join_lookup(fetches, latest_terminal, ["url_key"], "left")
        .filter(F.col("settled").isNull() | (sort_key >= F.col("settled")))
        .drop("settled")
        .distinct()
    )


def retry_queue(open_fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return failing pages from ``open_attempts`` with retries left and the earliest retry time."""
    failing_pages = (
        open_fetches.filter(_is_failure(F.col("label")))
        .groupBy("url_key")
        .agg(F.count("*").alias("failures"), _last_attempt())
    )
    retries_left = F.greatest(max_attempts - F.col("failures"), F.lit(0)).cast("int")
    backoff = F.when(F.col("last.label") == "blocked", BAN_WAIT_SECONDS).otherwise(0)
    return failing_pages.select(
        "url_key",
        "failures",
        retries_left.alias("retries_left"),
        F.col("last.label").alias("last_label"),
        F.when(retries_left > 0, add_seconds("last.fetched_at", backoff)).alias(
            "not_before"
        ),
    )


def _is_failure(label: Column) -> Column:
    return label.isin("blocked", "retryable")


def _last_attempt() -> Column:
    return F.max(F.struct(*FETCH_ORDER, "label")).alias("last")


def _retry_state(max_attempts: int) -> Column:
    return (
        F.when(F.col("last.label") == "ok", "done")
        .when(F.col("last.label") == "other", "dropped")
        .when(F.col("attempts") < max_attempts, "retry")
        .otherwise("gave_up")
        .alias("retry_state")
    )
