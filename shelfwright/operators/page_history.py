"""Page version history derived from the fetch log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import days_between
from shelfwright.operators.fetches import FETCH_ORDER, filter_usable_fetches
from shelfwright.operators.skew import prefilter_by_key_hash
from shelfwright.operators.streaks import assign_streak_numbers


def page_versions(fetch_log: DataFrame) -> DataFrame:
    """Collapse a page's consecutive usable fetches with the same body into one row per version.

    Bodies are compared by SHA-256 digest to avoid shuffling them. A null body is treated as empty.
    """
    return (
        _assign_version_numbers(fetch_log)
        .groupBy("url_key", F.col("streak_no").alias("version_no"))
        .agg(
            F.min_by("fetch_id", "streak_position").alias("first_fetch_id"),
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_fetched_at", "streak_position").alias("valid_to"),
            F.count("*").alias("fetches"),
        )
    )


def with_bodies(versions: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add the ``html`` of each version's first fetch. ``versions`` is computed twice."""
    bodies = filter_usable_fetches(fetch_log).select(
        F.col("fetch_id").alias("first_fetch_id"), "html"
    )
    bodies = prefilter_by_key_hash(bodies, versions, "first_fetch_id").dropDuplicates(
        ["first_fetch_id"]
    )
    return versions.join(bodies, "first_fetch_id").select(*versions.columns, "html")


def estimate_page_staleness(fetch_log: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate each page's change rate and the probability its latest copy is stale at ``as_of``.

    A page may change several times between fetches. The estimator corrects for this by modeling
    changes as a Poisson process (Cho and Garcia-Molina, 2003). ``changes_per_day`` and
    ``stale_chance`` are null for a page observed at only one timestamp.
    """
    page_stats = (
        _assign_version_numbers(fetch_log.filter(F.col("fetched_at") <= as_of))
        .groupBy("url_key")
        .agg(
            F.count("*").alias("copies"),
            F.max("streak_no").alias("versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    num_intervals = F.col("copies") - 1
    num_changes = F.col("versions") - 1
    estimated_changes = num_intervals * F.log(
        (num_intervals + 0.5) / (num_intervals - num_changes + 0.5)
    )
    change_rate = F.try_divide(
        estimated_changes, days_between("first_fetched_at", "last_fetched_at")
    )
    stale_prob = 1 - F.exp(-change_rate * days_between("last_fetched_at", F.lit(as_of)))
    return page_stats.withColumns(
        {"changes_per_day": change_rate, "stale_chance": stale_prob}
    )


def _assign_version_numbers(fetch_log: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256)).alias("digest")
    fetch_digests = (
        filter_usable_fetches(fetch_log)
        .select("url_key", *FETCH_ORDER, digest)
        .distinct()
    )
    return assign_streak_numbers(
        fetch_digests, "digest", lambda previous, current: previous != current
    )
