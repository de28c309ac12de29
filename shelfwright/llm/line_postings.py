"""NumPy candidate filters for the line similarity join, for executors that can run Python.

Nearly all words and postings in a corpus produce no match. They are processed as packed arrays, and
only the postings that pass the filters become Spark rows.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import arrays, corpus
from shelfwright.llm.words import split_words
from shelfwright.session import materialize, materialize_measured, drop_scratch_tables

BUCKET_POSTINGS = 1 << 17
OVERFULL_POSTINGS = 1 << 19
_PAIRS_AT_ONCE = 1 << 17
# Word counts use hashed slots. Collisions are safe: any fixed token order gives the same matches.
_SLOTS = 1 << 22
_BLOCK_SLOTS = 1 << 16

_LINE_SCHEMA = "doc_id long, line_no int, size int, parity long, half_parity long"
_POSTING = np.dtype(
    [
        ("doc_id", "<i8"),
        ("line_no", "<i4"),
        ("size", "<i4"),
        ("parity", "<i8"),
        ("half_parity", "<i8"),
        ("token", "<i4"),
        ("reach", "<i4"),
    ]
)


def promising_postings(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize candidate postings, including both sides of a shared token for each similar pair.

    ``lines`` has ``doc_id``, ``line_no`` and a ``text`` of at least one word. A posting pairs a
    line with one ``token`` of its prefix. Its ``reach`` is the size of the longest line that can
    match using only this token and those after it.
    """
    hashed = corpus.map_chunks(
        lines, _hash_tokens, "doc_id long, line_no int, hashes binary"
    )
    hashed = materialize(hashed, "line-tokens")
    rarity = lines.sparkSession.sparkContext.broadcast(
        _estimate_token_frequencies(hashed)
    )
    signatures, metrics = materialize_measured(
        _build_line_signatures(hashed, rarity, threshold),
        "line-profiles",
        postings=F.sum(F.size("prefix")),
    )
    rarity.unpersist()
    drop_scratch_tables(hashed)

    num_buckets = (metrics["postings"] or 0) // BUCKET_POSTINGS + 1
    skewed_buckets = materialize(
        _find_skewed_buckets(signatures, num_buckets), "overfull-buckets"
    )
    filtered = _filter_postings(
        _pack_postings(signatures, num_buckets, threshold), skewed_buckets, threshold
    )
    postings = materialize(filtered, "promising-postings")
    drop_scratch_tables(signatures, skewed_buckets)
    return postings


def _hash_tokens(
    doc_ids: pa.Array, line_numbers: pa.Array, texts: pa.Array
) -> corpus.Columns:
    """Deduplicate each line's words, then hash them, so a collision can only add candidates."""
    words = split_words(texts)
    keys = np.sort(
        arrays.parent_indices(words.bounds).astype(np.int64) << 32 | words.codes
    )
    keys = keys[arrays.run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    tokens = words._replace(codes=keys.astype(np.int32), bounds=offsets)
    return doc_ids, line_numbers, arrays.pack(tokens.hashes(), offsets, 4)


def _estimate_token_frequencies(hashed: DataFrame) -> np.ndarray:
    """Return each hash slot's count over all lines, log-scaled to one byte."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            np.add.at(counts, arrays.unpack(batch["hashes"], 4) & _SLOTS - 1, 1)
        slots = np.flatnonzero(counts)
        offsets = arrays.run_offsets(slots // _BLOCK_SLOTS)
        yield pa.record_batch(
            {
                "block": slots[offsets[:-1]] // _BLOCK_SLOTS,
                "slots": arrays.pack(slots % _BLOCK_SLOTS, offsets, 2),
                "counts": arrays.pack(counts[slots], offsets, 4),
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        counts = np.zeros(_BLOCK_SLOTS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                arrays.unpack(batch["slots"], 2),
                arrays.unpack(batch["counts"], 4),
            )
        log_counts = np.minimum(6 * np.log2(counts + 1), 255).astype(np.uint8)
        yield batch["block"][:1], [log_counts.tobytes()]

    partial_counts = hashed.select("hashes").mapInArrow(
        count_slots, "block long, slots binary, counts binary"
    )
    blocks = corpus.map_groups(
        partial_counts, ["block"], merge_counts, "block long, levels binary"
    )
    frequencies = np.zeros((_SLOTS // _BLOCK_SLOTS, _BLOCK_SLOTS), np.uint8)
    for block, log_counts in blocks.collect():
        frequencies[block] = np.frombuffer(log_counts, np.uint8)
    return frequencies.reshape(-1)


def _build_line_signatures(
    hashed: DataFrame, rarity: Broadcast, threshold: Fraction
) -> DataFrame:
    """Compute each line's size, parity bitmap over 128 token classes, and prefix.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    """

    def compute_signatures(
        doc_ids: pa.Array, line_numbers: pa.Array, packed: pa.Array
    ) -> corpus.Columns:
        hashes = arrays.unpack(packed, 4)
        offsets = arrays.packed_offsets(packed, 4)
        starts, sizes = offsets[:-1], np.diff(offsets)
        bits = 1 << (hashes & 63)
        parity = np.bitwise_xor.reduceat(bits, starts)
        half_parity = np.bitwise_xor.reduceat(bits * (hashes >> 6 & 1), starts)
        ranks = (
            arrays.parent_indices(offsets).astype(np.int64) << 8
            | rarity.value[hashes & _SLOTS - 1]
        )
        prefix_lengths = sizes - _min_overlap(sizes, threshold) + 1
        tokens = np.sort(ranks << 32 | hashes)[
            arrays.concat_ranges(starts, prefix_lengths)
        ].astype(np.int32)
        prefixes = arrays.to_list_array(tokens, arrays.sizes_to_offsets(prefix_lengths))
        return doc_ids, line_numbers, sizes, parity, half_parity, prefixes

    schema = f"{_LINE_SCHEMA}, prefix array<int>"
    return corpus.map_chunks(
        hashed, compute_signatures, schema, chunk_bytes=1 << 20, sized_by="hashes"
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum token overlap for a match, which is also the minimum size of a match."""
    return -(-sizes.astype(np.int64) * threshold.numerator // threshold.denominator)


def _find_skewed_buckets(signatures: DataFrame, num_buckets: int) -> DataFrame:
    """Return the buckets where a frequent token produces too many postings for one task."""
    tokens = signatures.select(F.explode("prefix").alias("token"))
    bucket_counts = tokens.groupBy(
        F.pmod("token", F.lit(num_buckets)).alias("bucket")
    ).count()
    return bucket_counts.filter(F.col("count") > OVERFULL_POSTINGS)


def _pack_postings(
    signatures: DataFrame, num_buckets: int, threshold: Fraction
) -> DataFrame:
    """Pack the postings into one binary value per batch of lines and token bucket."""
    numerator = threshold.numerator
    denominator = threshold.denominator

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokens = batch["prefix"].flatten().to_numpy()
            starts = arrays.sizes_to_offsets(batch["prefix"].value_lengths().to_numpy())
            order = np.argsort(tokens % num_buckets)
            line_indices = arrays.parent_indices(starts)[order]
            postings = np.empty(len(tokens), _POSTING)
            for name in batch.drop_columns("prefix").column_names:
                postings[name] = batch[name].to_numpy()[line_indices]
            remaining = postings["size"] - (order - starts[line_indices])
            max_match_size = (
                remaining * (numerator + denominator) // numerator - postings["size"]
            )
            postings["reach"] = np.minimum(max_match_size, np.iinfo(np.int32).max)
            postings["token"] = tokens[order]
            bucket_ids = postings["token"] % num_buckets
            offsets = arrays.run_offsets(bucket_ids)
            packed = arrays.pack(
                postings.view(np.uint8), offsets * _POSTING.itemsize, 1
            )
            yield pa.record_batch(
                {"bucket": bucket_ids[offsets[:-1]], "parcel": packed}
            )

    return signatures.mapInArrow(pack_by_bucket, "bucket int, parcel binary")


def _filter_postings(
    packed: DataFrame, skewed_buckets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the postings that pass the filters with at least one other posting.

    Skewed buckets are salted to spread them across tasks, and their postings are kept unfiltered.
    """

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        group = pa.Table.from_batches(batches)
        postings = np.frombuffer(b"".join(group["parcel"].to_numpy()), _POSTING)
        if group["salt"].null_count:
            postings = _self_join_bucket(postings, threshold)
        yield [np.ascontiguousarray(postings[name]) for name in _POSTING.names]

    salt = F.when(F.isnotnull("count"), F.xxhash64("parcel")).alias("salt")
    salted = packed.join(corpus.join_side(skewed_buckets, 16), "bucket", "left")
    schema = f"{_LINE_SCHEMA}, token int, reach int"
    return corpus.map_groups(
        salted.select("bucket", salt, "parcel"),
        ["bucket", "salt"],
        filter_bucket,
        schema,
    )


def _self_join_bucket(postings: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Self-join one bucket and return the postings that belong to a candidate pair.

    The shorter line is indexed, only on the start of its prefix where ``reach`` >= ``size``.
    """
    postings = postings.take(np.argsort(_sort_keys(postings, postings["size"])))
    indexed_rows = np.flatnonzero(postings["reach"] >= postings["size"])
    index = postings.take(indexed_rows)
    sizes = postings["size"]
    min_sizes = _min_overlap(sizes, threshold)
    max_sizes = np.minimum(sizes, postings["reach"])
    matched = _has_candidate(postings, index, min_sizes, max_sizes, threshold)
    matched[indexed_rows] |= _has_candidate(
        index, postings[matched], index["size"], index["reach"], threshold
    )
    return postings[matched]


def _sort_keys(postings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return postings["token"].astype(np.int64) << 32 | sizes


def _has_candidate(
    probes: np.ndarray,
    index: np.ndarray,
    least: np.ndarray,
    most: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Flag the probes that pass the filters with a same-token posting sized ``least`` to ``most``.

    ``index`` must be sorted by token and size, so that the length filter is a binary search. Each
    probe stops at its first candidate, which avoids quadratic cost on groups of similar lines.
    """
    keys = _sort_keys(index, index["size"])
    starts = np.searchsorted(keys, _sort_keys(probes, least))
    stops = np.searchsorted(keys, _sort_keys(probes, most), "right")
    matched = np.zeros(len(probes), bool)
    pending = np.flatnonzero(starts < stops)
    while len(pending):
        steps = np.minimum(
            stops[pending] - starts[pending], _PAIRS_AT_ONCE // len(pending) + 1
        )
        probe_rows = np.repeat(pending, steps)
        index_rows = arrays.concat_ranges(starts[pending], steps)
        matched[
            probe_rows[
                _passes_filters(
                    probes.take(probe_rows), index.take(index_rows), threshold
                )
            ]
        ] = True
        starts[pending] += steps
        pending = pending[~matched[pending] & (starts[pending] < stops[pending])]
    return matched


def _passes_filters(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Apply the parity and positional filters to pairs of postings that share a token."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    parity_xor, half_xor = (
        (left[name] ^ right[name]).view(np.uint64) for name in ("parity", "half_parity")
    )
    hamming_distance = np.bitwise_count(parity_xor ^ half_xor) + np.bitwise_count(
        half_xor
    )
    total_sizes = left["size"].astype(np.int64) + right["size"]
    passes = hamming_distance.astype(np.int64) * (
        denominator + numerator
    ) <= total_sizes * (denominator - numerator)
    candidates = np.flatnonzero(passes)
    left, right = left.take(candidates), right.take(candidates)
    is_different_line = (left["doc_id"] != right["doc_id"]) | (
        left["line_no"] != right["line_no"]
    )
    passes[candidates] = (
        is_different_line
        & (left["size"] <= right["reach"])
        & (right["size"] <= left["reach"])
    )
    return passes
