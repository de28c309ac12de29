"""Removes near-duplicates of earlier lines using an exact set-similarity join.

The filters come from PPJoin (Xiao et al., 2008). With each line's tokens ordered from rare to
common, two similar lines share a token in their *prefixes*, have about the same *length*, and have
enough tokens left from the *position* of that token on. Candidate pairs are then verified.

A line is marked for removal as soon as one earlier match is found, which avoids enumerating all
pairs in a group of similar lines. This module uses only native Spark expressions.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import corpus, line_postings
from shelfwright.llm.expressions import bind
from shelfwright.operators.skew import join_lookup, prefilter_by_key_hash
from shelfwright.session import materialize, drop_scratch_tables

_LINE_KEY = ["doc_id", "line_no"]
_OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]
# Word counts use hashed slots. Collisions are safe: any fixed token order gives the same matches.
_SLOT_BITS = 18
_LOW_BITS = 32 - _SLOT_BITS
_ROUND_GROWTH_FACTOR = 32


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, vectorized: bool = False
) -> DataFrame:
    """Remove lines from ``text`` with Jaccard similarity >= ``threshold`` to an earlier line.

    Lines are split on line feeds. A line's tokens are its distinct lowercased words, split on ASCII
    whitespace. Lines are ordered by ``doc_id`` and line number and compared against the input, so
    the first of identical lines is kept. Blank lines and null texts are preserved, and line length
    is unlimited. Adds ``removed_lines``, the zero-based numbers of the removed lines. See
    ``corpus`` for how invalid ids and other columns are handled. Empty input gives empty output.

    With ``vectorized``, the filters run in Python workers (see ``line_postings``). This gives the
    same result using less CPU time and more executor memory.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    docs = corpus.documents(docs)
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    removals = _find_lines_to_remove(
        corpus.select_texts(docs), rational_threshold, vectorized
    )
    annotated = corpus.annotate(
        docs, corpus.join_side(removals, 40 + 4 * F.size("removed_lines"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated = bind(F.split("text", "\n"), join_remaining_lines)
    return annotated.withColumns(
        {
            "text": F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
                deduplicated
            ),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )


def _find_lines_to_remove(
    texts: DataFrame, threshold: Fraction, vectorized: bool
) -> DataFrame:
    """Materialize the line numbers to remove, with one row per affected document."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Most lines start with a word, so the cheap comparison short-circuits the regex.
    lines = lines.filter((F.col("line") >= "!") | F.col("line").rlike(r"\S"))
    exact_duplicates = _find_exact_duplicates(lines)
    unique_lines = lines.join(corpus.join_side(exact_duplicates, 24), _LINE_KEY, "anti")
    if vectorized:
        lowercased = unique_lines.select(*_LINE_KEY, F.lower("line").alias("text"))
        postings = line_postings.promising_postings(lowercased, threshold)
    else:
        postings = _find_candidate_postings(unique_lines, threshold)

    candidate_keys = materialize(postings.select(_LINE_KEY).distinct(), "suspect-lines")
    candidate_lines = materialize(
        lines.join(corpus.join_side(candidate_keys, 24), _LINE_KEY, "semi"), "wordings"
    )
    drop_scratch_tables(candidate_keys)
    round_matches = _find_near_duplicates(postings, candidate_lines, threshold)

    line_numbers = F.sort_array(F.collect_list("line_no")).alias("removed_lines")
    removed = (
        reduce(DataFrame.union, round_matches, exact_duplicates)
        .groupBy("doc_id")
        .agg(line_numbers)
    )
    removals = materialize(removed, "removed-lines")
    drop_scratch_tables(exact_duplicates, postings, candidate_lines, *round_matches)
    return removals


def _line_sort_key() -> Column:
    """Encode a line's corpus position as one number, which Spark can aggregate without sorting."""
    return F.col("doc_id").cast("decimal(19)") * (1 << 31) + F.col("line_no")


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Materialize the keys of exact duplicates of earlier lines, using a 128-bit fingerprint."""
    hash_cols = {name: F.xxhash64(F.lit(name), "line") for name in ("high", "low")}
    fingerprints = materialize(lines.withColumns(hash_cols).drop("line"), "line-keys")
    groups = fingerprints.groupBy(*hash_cols).agg(
        F.min(_line_sort_key()).alias("first"), F.count("*").alias("lines")
    )
    repeated = join_lookup(
        fingerprints, groups.filter(F.col("lines") > 1), list(hash_cols)
    )
    duplicates = materialize(
        repeated.filter(_line_sort_key() > F.col("first")).select(_LINE_KEY),
        "line-copies",
    )
    drop_scratch_tables(fingerprints)
    return duplicates


def _tokenize(col_name: str) -> Column:
    """Return distinct lowercased words, normalizing whitespace for Spark's fast one-char split."""
    line, whitespace = F.col(col_name), "\t\x0b\x0c\r"
    needs_normalizing = reduce(or_, [line.contains(char) for char in whitespace])
    normalized = F.when(
        needs_normalizing, F.regexp_replace(line, f"[{whitespace}]", " ")
    ).otherwise(line)
    return F.array_except(F.split(F.lower(normalized), " "), F.array(F.lit("")))


def _slot(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, _LOW_BITS)


def _build_frequency_ranks(lines: DataFrame) -> DataFrame:
    """Build one row of ``swaps``, the XOR masks that map each slot to its corpus frequency rank.

    The slot is the high bits of a word's hash, so masked hashes stay distinct and sort rare first.
    """
    counts = lines.select(F.explode("hashes").alias("hash"))
    counts = counts.groupBy(_slot(F.col("hash")).alias("slot")).count()
    slots = lines.sparkSession.range(1 << _SLOT_BITS).select(
        F.col("id").cast("int").alias("slot")
    )
    slots_by_count = F.sort_array(F.collect_list(F.struct("count", "slot")))["slot"]

    def build_rank_mask(slot: Column, rank: Column) -> Column:
        signed_rank = rank - (1 << _SLOT_BITS - 1)
        return F.struct(
            slot, F.shiftleft(slot.bitwiseXOR(signed_rank), _LOW_BITS).alias("bits")
        )

    rank_masks = F.sort_array(F.transform(slots_by_count, build_rank_mask))["bits"]
    return slots.join(counts, "slot", "left").agg(rank_masks.alias("swaps"))


def _build_line_signatures(
    lines: DataFrame, rank_masks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each line's size, parity bitmap over 128 token classes, and prefix.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    Tokens with the same hash are counted separately, so a collision can only add candidates.
    """

    def sort_key(word_hash: Column) -> Column:
        return F.coalesce(F.col("swaps")[_slot(word_hash)], F.lit(0)).bitwiseXOR(
            word_hash
        )

    def update_parity(acc: Column, key: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), key))

    def update_half_parity(acc: Column, key: Column) -> Column:
        return F.call_function(
            "if", key.bitwiseAND(64) > 0, update_parity(acc, key), acc
        )

    # Spark inlines the masks at their only use. As a column they would be copied into every row.
    keys = F.sort_array(F.transform("hashes", sort_key)).alias("keys")
    keyed = lines.withColumn("swaps", rank_masks.scalar()).select(*_LINE_KEY, keys)
    size, zero = F.size("keys"), F.lit(0).cast("long")
    return keyed.select(
        *_LINE_KEY,
        size.alias("size"),
        F.aggregate("keys", zero, update_parity).alias("parity"),
        F.aggregate("keys", zero, update_half_parity).alias("half_parity"),
        F.slice("keys", 1, _prefix_length(size, threshold)).alias("prefix"),
    )


def _prefix_length(size: Column, overlap_ratio: Fraction) -> Column:
    """Return the prefix length that guarantees a shared token at the given ``overlap_ratio``."""
    return (
        size
        - F.ceil(
            size.cast("long") * overlap_ratio.numerator / overlap_ratio.denominator
        )
        + 1
    ).cast("int")


def _build_prefix_postings(
    signatures: DataFrame, threshold: Fraction, overlap_ratio: Fraction
) -> DataFrame:
    """Explode each line's prefix for ``overlap_ratio`` into one row per ``token``.

    ``reach`` is the size of the longest line that can match using only this and later tokens.
    """
    size = F.col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix = F.slice("prefix", 1, _prefix_length(size, overlap_ratio))
    remaining = (size - F.col("position")).cast("long")
    return (
        signatures.select("*", F.posexplode(prefix).alias("position", "token"))
        .withColumn(
            "reach",
            (F.floor(remaining * (numerator + denominator) / numerator) - size).cast(
                "int"
            ),
        )
        .drop("prefix", "position")
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _passes_filters(threshold: Fraction) -> Column:
    """Build the join condition for two postings, assuming their token is the first they share.

    The two ``reach`` checks are the positional filter, and at position 0 the length filter.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    parity_xor, half_xor = (
        F.col(n).bitwiseXOR(F.col(f"other_{n}")) for n in ("parity", "half_parity")
    )
    hamming_distance = F.bit_count(parity_xor.bitwiseXOR(half_xor)) + F.bit_count(
        half_xor
    )
    return (
        (F.col("token") == F.col("other_token"))
        & (other_size <= F.col("reach"))
        & (size <= F.col("other_reach"))
        & _meets_threshold(
            size + other_size - hamming_distance, 2 * (size + other_size), threshold
        )
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        overlap.cast("long") * (numerator + denominator)
        >= total_size.cast("long") * numerator
    )


def _find_candidate_postings(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the postings that pass the filters with any other posting, using semi-joins.

    The shorter line of a pair is indexed. A larger fraction of its tokens must overlap, so only
    the start of its prefix is needed.
    """
    hashes = F.transform(_tokenize("line"), lambda word: F.hash(word)).alias("hashes")
    hashed = lines.select(*_LINE_KEY, hashes).persist(StorageLevel.DISK_ONLY)
    rank_masks = materialize(_build_frequency_ranks(hashed), "rarity")
    signatures = materialize(
        _build_line_signatures(hashed, rank_masks, threshold), "line-profiles"
    )
    hashed.unpersist(blocking=True)

    probes = _build_prefix_postings(signatures, threshold, threshold)
    index = _build_prefix_postings(
        signatures, threshold, 2 * threshold / (1 + threshold)
    )
    is_different_line = reduce(
        or_, [F.col(name) != F.col(f"other_{name}") for name in _LINE_KEY]
    )
    condition = (
        (F.col("other_size") <= F.col("size"))
        & _passes_filters(threshold)
        & is_different_line
    )
    longer = materialize(
        probes.join(_add_other_prefix(index).hint("merge"), condition, "semi"), "probes"
    )
    shorter = _add_other_prefix(prefilter_by_key_hash(index, longer, "token")).join(
        longer.hint("merge"), condition, "semi"
    )
    candidates = materialize(longer.union(shorter), "promising-postings")
    drop_scratch_tables(rank_masks, signatures, longer)
    return candidates


def _find_near_duplicates(
    postings: DataFrame, lines: DataFrame, threshold: Fraction
) -> list[DataFrame]:
    """Find the lines that match an earlier line, returning one materialized table per round.

    Each line is first compared with the earliest line in each prefix token's posting list.
    Unmatched lines are then compared with growing random batches of the rest until none remain.
    """
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.min(_line_sort_key()).alias("first")
    )
    hash_fraction = F.pmod(F.xxhash64(*_LINE_KEY), F.lit(1 << 52)) / (1 << 52)
    rank = F.when(_line_sort_key() == F.col("first"), 0).otherwise(
        1 + hash_fraction * (F.col("holders") - 1)
    )
    shared_postings = join_lookup(
        postings, token_stats.filter(F.col("holders") > 1), ["token"]
    )
    ranked = materialize(
        shared_postings.withColumn("turn", F.floor(rank)).drop("first"), "line-postings"
    )

    round_matches, unmatched = [], ranked
    start = 0
    stop = 1
    max_postings = ranked.agg(F.max("holders")).first()[0] or 0
    while start < max_postings:
        probes = unmatched.filter((F.col("turn") > 0) & (F.col("holders") > start))
        candidates = ranked.filter(F.col("turn").between(start, stop - 1))
        round_matches.append(
            materialize(
                _verify_candidates(probes, candidates, lines, threshold), "line-matches"
            )
        )
        unmatched = unmatched.join(
            corpus.join_side(round_matches[-1], 24), _LINE_KEY, "anti"
        )
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR
    drop_scratch_tables(ranked)
    return round_matches


def _verify_candidates(
    probes: DataFrame, candidates: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the keys of probe lines that meet the Jaccard threshold with an earlier candidate."""
    is_later = F.array(*_LINE_KEY) > F.array(*_OTHER_LINE_KEY)
    pairs = probes.join(
        _add_other_prefix(candidates), _passes_filters(threshold) & is_later
    )
    pairs = join_lookup(
        pairs.select(*_LINE_KEY, *_OTHER_LINE_KEY).distinct(), lines, _LINE_KEY
    )
    token_sets = F.struct(
        _tokenize("line").alias("own"), _tokenize("other_line").alias("other")
    )
    overlap = F.size(F.array_intersect("own", "other"))
    return (
        join_lookup(pairs, _add_other_prefix(lines), _OTHER_LINE_KEY)
        .select(*_LINE_KEY, F.inline(F.array(token_sets)))
        .filter(_meets_threshold(overlap, F.size("own") + F.size("other"), threshold))
        .select(_LINE_KEY)
        .distinct()
    )
