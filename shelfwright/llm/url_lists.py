"""Checks each URL capture against the blocklists and allowlists as of its fetch time.

A list entry has a ``list_name``, a ``pattern``, an ``action`` and an ``effective_at`` timestamp. A
pattern is a domain, which also matches its subdomains, optionally followed by whole path segments.
``block`` and ``allow`` apply until the list's next entry for the pattern, while ``remove`` only
closes the previous interval. Uses only native Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm import corpus
from shelfwright.llm.expressions import bind
from shelfwright.operators.skew import join_lookup
from shelfwright.session import materialize

# In ascending order of precedence, to break ties between entries with the same timestamp.
_ACTIONS = ["remove", "allow", "block"]
# Capture groups: host and path.
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_EARLIEST, _LATEST = -(1 << 61), 1 << 61
# Times are in microseconds. Time buckets widen by a factor of 2 ** 6 at each level.
_LEVEL_BITS = 6
_STRETCH_BITS = 36


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each block or allow entry with its validity interval ``[valid_from, valid_to)``.

    A null bound is open-ended, so an undated entry has no start. Patterns are lowercased and
    stripped of scheme, port and query. Entries without a domain or a known action are dropped and
    the rest are deduplicated. Timestamp ties resolve to block, then allow, then remove.
    """
    keys, labels, segments = ["list_name", "pattern"], *_split_url(F.col("pattern"))
    changes = (
        entries.filter(F.col("action").isin(_ACTIONS) & (F.size(labels) > 0))
        .groupBy(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            _to_micros("effective_at", _EARLIEST).alias("since"),
        )
        .agg(
            F.max_by(
                "action", F.array_position(F.lit(_ACTIONS), F.col("action"))
            ).alias("action")
        )
        .withColumn("stretch", F.shiftright("since", _STRETCH_BITS))
    )
    # Order each pattern's changes within periods of about a day, then across periods.
    periods = changes.groupBy(*keys, "stretch").agg(F.min("since").alias("first"))
    next_period_change = F.lead("first").over(
        Window.partitionBy(*keys).orderBy("stretch")
    )
    periods = periods.select(*keys, "stretch", next_period_change.alias("following"))
    next_change = F.lead("since").over(
        Window.partitionBy(*keys, "stretch").orderBy("since")
    )
    return (
        join_lookup(
            changes.withColumn("until", next_change), periods, [*keys, "stretch"]
        )
        .filter(F.col("action") != "remove")
        .select(
            *keys,
            "action",
            F.timestamp_micros(F.nullif("since", F.lit(_EARLIEST))).alias("valid_from"),
            F.timestamp_micros(F.coalesce("until", "following")).alias("valid_to"),
        )
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``rule`` to each capture (``url``, ``fetched_at``).

    The rule is a row of ``build_validity_intervals``, or null. Among active rules, precedence goes
    to the longest domain, then the longest path, then block over allow, then the list name that
    sorts last. Matching is case-insensitive. Captures without a timestamp use the lists' final
    state, and those without a host are not blocked. All rows are preserved, including duplicates,
    as are all columns except any existing ``blocked`` and ``rule``, which are replaced.
    """
    rules = materialize(
        _index_intervals(build_validity_intervals(entries)), "url-rules"
    )
    max_labels, max_segments, levels = rules.agg(
        F.max("labels"), F.max("segments"), F.collect_set("level")
    ).first()
    labels, segments = _split_url(F.col("capture.url"))
    # Truncate URLs to the maximum rule depth, since anything deeper cannot affect a match.
    labels = F.reverse(F.slice(F.reverse(labels), 1, max_labels or 1))
    capture_structs = captures.drop("blocked", "rule").select(
        F.struct("*").alias("capture")
    )
    keyed_captures = capture_structs.select(
        "capture",
        _build_pattern(labels, F.slice(segments, 1, max_segments or 0)).alias(
            "address"
        ),
        _to_micros("capture.fetched_at", _LATEST - 1).alias("moment"),
    )
    join_keys = ["address", "moment"]
    probes = (
        keyed_captures.select(join_keys)
        .distinct()
        .withColumn("pattern", F.explode_outer(_covering_patterns(F.col("address"))))
        .withColumn("level", F.explode(F.lit(sorted(levels)).cast("array<int>")))
        .withColumn("cell", _time_bucket(F.col("moment")))
    )
    row_bytes = (
        120
        + 2 * F.octet_length("pattern")
        + F.octet_length(F.concat_ws("", "rule.list_name"))
    )
    precedence = F.struct("labels", "segments", F.col("rule.action") == "block", "rule")
    matched_rules = (
        probes.join(corpus.join_side(rules, row_bytes), ["pattern", "level", "cell"])
        .filter(
            (F.col("moment") >= F.col("since")) & (F.col("moment") < F.col("until"))
        )
        .groupBy(join_keys)
        .agg(F.max(precedence)["rule"].alias("rule"))
    )
    blocked = F.col("rule.action").eqNullSafe("block").alias("blocked")
    return join_lookup(keyed_captures, matched_rules, join_keys, "left").select(
        "capture.*", blocked, "rule"
    )


def _index_intervals(intervals: DataFrame) -> DataFrame:
    """Index each interval by the one or two time buckets it overlaps at the level that fits it.

    A list's intervals for a pattern are disjoint, so a bucket holds at most 65 of them. The as-of
    join then becomes an equi-join with few candidates per capture, however often a list changed.
    """
    labels, segments = _split_url(F.col("pattern"))
    since = _to_micros("valid_from", _EARLIEST)
    until = _to_micros("valid_to", _LATEST)
    level = F.least(
        F.ceil(F.log2(until - since) / _LEVEL_BITS) * _LEVEL_BITS, F.lit(63)
    )
    return intervals.select(
        F.struct("*").alias("rule"),
        "pattern",
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        since.alias("since"),
        until.alias("until"),
        level.cast("int").alias("level"),
    ).withColumn(
        "cell",
        F.explode(
            F.sequence(_time_bucket(F.col("since")), _time_bucket(F.col("until") - 1))
        ),
    )


def _time_bucket(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("level"))


def _to_micros(column_name: str, default: int) -> Column:
    return F.coalesce(
        F.unix_micros(F.col(column_name).cast("timestamp")), F.lit(default)
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its host labels and path segments."""
    host, path = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in (1, 2)
    )
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(url: Column) -> Column:
    """Return every combination of a host suffix and a path prefix."""

    def build_patterns(parts: Column) -> Column:
        labels = F.split(parts[0], r"\.")
        domains = F.transform(labels, lambda _, n: F.slice(labels, -n - 1, n + 1))

        def append_path_prefixes(domain: Column) -> Column:
            return F.transform(
                parts, lambda _, n: _build_pattern(domain, F.slice(parts, 2, n))
            )

        return F.flatten(F.transform(domains, append_path_prefixes))

    return bind(F.split(url, "/"), build_patterns)
