"""Deduplicates repeated passages by compacting the De Bruijn graph of the corpus.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and
each document is a walk in the graph. A repeated passage is a path that occurs more than once.

1. Group edges by fingerprint. A repeated edge is keyed by the position (document, word) of an
   earlier occurrence, its *source*, and lists the later occurrences.
2. Join each node's incoming and outgoing edges to find where walks merge, branch, start or end.
   The edges between two such nodes are compacted into one nonbranching path.
3. Emit each later occurrence of a path as a span, and verify it against the words at its source.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm import arrays, corpus
from shelfwright.llm.words import ngram_hashes, ngram_starts, mix_bits, split_words
from shelfwright.operators.skew import join_lookup
from shelfwright.session import materialize, drop_scratch_tables

_PARCELS = "bucket long, prints binary, docs binary, starts binary"
_EDGES = "source_id long, source_start int, docs array<long>, shifts array<int>"
_DIGESTS = "doc_id long, start int, length int, digest binary"
_SLAB_EDGES = 1 << 20
_SPANS_PER_ROW = 4096


class _GraphConfig(NamedTuple):
    """Edge fingerprinting and partitioning settings for one search pass."""

    window: int
    seed: int
    buckets: int
    print_bytes: int
    start_bytes: int


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, print_bytes: int = 8
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs earlier.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id``,
    or an earlier start in the same document, and is evaluated on the input. Each word is removed
    with its trailing whitespace. Adds ``n_words``, ``n_removed`` and ``removed_spans``, the rows
    of ``find_repeated_spans``. Null texts and texts shorter than a window are unchanged. See
    ``corpus`` for how irregular IDs and other columns are handled. Empty input returns no rows.
    """
    docs = corpus.documents(docs)
    spans = _find_verified_spans(corpus.select_texts(docs), window, print_bytes)
    span_list = F.sort_array(
        F.collect_list(F.struct("start", "length", "source_id", "source_start"))
    )
    annotated = corpus.annotate(
        docs, spans.groupBy("doc_id").agg(span_list.alias("removed_spans"))
    )
    removed_spans = F.coalesce("removed_spans", F.array())
    deduplicated = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )("text", removed_spans["start"], removed_spans["length"])
    output_columns = {
        name: deduplicated[name] for name in ("text", "n_words", "n_removed")
    }
    return annotated.withColumns(output_columns | {"removed_spans": removed_spans})


def find_repeated_spans(
    docs: DataFrame, window: int = 20, print_bytes: int = 8
) -> DataFrame:
    """Return the word spans (``doc_id``, ``start``, ``length``) that repeat an earlier source.

    Every repeated window belongs to exactly one span. ``print_bytes`` is the edge fingerprint
    width. It does not affect results: documents hit by a hash collision are searched again.
    """
    return _find_verified_spans(
        corpus.select_texts(corpus.documents(docs)), window, print_bytes
    )


def _find_verified_spans(texts: DataFrame, window: int, print_bytes: int) -> DataFrame:
    size = F.octet_length("text")
    total_bytes, max_bytes = (
        value or 1 for value in texts.agg(F.sum(size), F.max(size)).first()
    )
    num_buckets = max(
        corpus.get_shuffle_partitions(texts), total_bytes // corpus.CHUNK_BYTES
    )
    start_bytes = max(1, ((max_bytes // 2).bit_length() + 7) // 8)

    verified_spans, retry_ids = [], None
    for seed in count():
        graph = _GraphConfig(window, seed, num_buckets, print_bytes, start_bytes)
        edges = materialize(_find_repeated_edges(texts, graph), "edges")
        spans = _paths_to_spans(_compact_paths(edges), window)
        spans = materialize(
            spans.join(retry_ids, "doc_id", "semi") if seed else spans, "spans"
        )
        checked_spans = _verify_spans(spans, texts)
        drop_scratch_tables(edges, spans)
        retry_ids = checked_spans.filter(~F.col("verified")).select("doc_id")
        if retry_ids.isEmpty():
            return reduce(DataFrame.union, verified_spans, checked_spans).drop(
                "verified"
            )
        verified_spans.append(checked_spans.join(retry_ids, "doc_id", "anti"))


def _find_repeated_edges(texts: DataFrame, graph: _GraphConfig) -> DataFrame:
    """Return repeated edges with the ``docs`` and source-relative ``shifts`` of their repeats."""
    # Sort so that a retried task produces the same chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    packed_edges = corpus.map_chunks(
        sorted_texts, partial(_partition_edges, graph), _PARCELS
    )
    return corpus.map_groups(
        packed_edges, ["bucket"], partial(_reduce_edges, graph), _EDGES
    )


def _partition_edges(
    graph: _GraphConfig, doc_ids: pa.Array, texts: pa.Array
) -> corpus.Columns:
    """Pack the first occurrence of each edge in the chunk into one row per bucket.

    Repeats within the chunk go to a dedicated bucket to avoid skew: even a passage that makes up
    a third of the corpus is sent to its hash buckets only once per chunk.
    """
    words = split_words(texts)
    hashes = words.hashes(graph.seed)
    positions, text_idx = ngram_starts(words.bounds, graph.window)
    if not len(positions):
        return []
    fingerprints = ngram_hashes(hashes, graph.window)[positions]
    # The bucket comes from a second hash, so fingerprints in effect widen as the corpus grows.
    sums = np.cumulative_sum(mix_bits(hashes), include_initial=True)
    buckets = (
        mix_bits(sums[positions + graph.window] - sums[positions]) % graph.buckets
    ).astype(int)

    order = np.argsort(fingerprints, kind="stable")
    runs = arrays.run_offsets(fingerprints[order])
    first_idx = order[runs[:-1]]
    repeat_idx = order[np.repeat(np.diff(runs) > 1, np.diff(runs))]
    output_buckets, first_idx = np.divmod(
        np.sort(buckets[first_idx] * len(fingerprints) + first_idx), len(fingerprints)
    )
    ids = doc_ids.to_numpy()
    output_buckets = np.concatenate(
        [output_buckets, np.full(len(repeat_idx), min(ids[0], ~ids[0]))]
    )
    output_idx = np.concatenate([first_idx, np.sort(repeat_idx)])
    bounds = arrays.run_offsets(output_buckets)
    return [
        output_buckets[bounds[:-1]],
        arrays.pack(fingerprints[output_idx], bounds, graph.print_bytes),
        arrays.pack(ids[text_idx[output_idx]], bounds, 8),
        arrays.pack(
            (positions - words.bounds[text_idx])[output_idx], bounds, graph.start_bytes
        ),
    ]


def _reduce_edges(
    graph: _GraphConfig, parcels: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    """Reduce a bucket incrementally, retaining only the earliest occurrence of each edge."""
    widths = {"prints": graph.print_bytes, "docs": 8, "starts": graph.start_bytes}
    buffer, num_pending = [], 0
    for batch in parcels:
        if num_pending >= _SLAB_EDGES:
            earliest, edges = _split_repeats(np.hstack(buffer))
            buffer, num_pending = [earliest], 0
            yield edges
        buffer.append(
            np.stack([arrays.unpack(batch[name], widths[name]) for name in widths])
        )
        num_pending += buffer[-1].shape[1]
    yield _split_repeats(np.hstack(buffer))[1]


def _split_repeats(occurrences: np.ndarray) -> tuple[np.ndarray, corpus.Columns]:
    """Split (fingerprint, document, start) columns into first occurrences and repeated edges."""
    order = np.argsort(occurrences[0])
    sizes = np.diff(arrays.run_offsets(occurrences[0][order]))
    repeat_idx = order[np.repeat(sizes > 1, sizes)]
    repeat_idx = repeat_idx[np.lexsort(occurrences[::-1, repeat_idx])]
    runs = arrays.sizes_to_offsets(sizes[sizes > 1])
    source_idx = repeat_idx[runs[:-1]]
    duplicate_idx = np.delete(repeat_idx, runs[:-1])
    bounds, (_, docs, starts) = runs - np.arange(len(runs)), occurrences
    shifts = starts[duplicate_idx] - np.repeat(starts[source_idx], np.diff(bounds))
    return np.delete(occurrences, duplicate_idx, axis=1), [
        docs[source_idx],
        starts[source_idx],
        arrays.to_list_array(docs[duplicate_idx], bounds),
        arrays.to_list_array(shifts.astype(np.int32), bounds),
    ]


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Compact the edges into maximal paths, each with its ``edges`` count and its occurrences.

    A node is internal to a path if the same walks enter it by one edge and leave it by one edge.
    """

    def node_join_keys(node: Column) -> list[Column | str]:
        walks_hash = F.xxhash64("source_id", node, "docs", "shifts").alias("walks")
        return [walks_hash, "source_id", node.alias("node")]

    outgoing = edges.select(*node_join_keys(F.col("source_start")), "docs", "shifts")
    incoming = edges.select(
        *node_join_keys(F.col("source_start") + 1),
        F.xxhash64("docs", "shifts").alias("entered_by")
    )
    endpoints = outgoing.join(incoming, ["walks", "source_id", "node"], "full").filter(
        F.col("docs").isNull() | F.col("entered_by").isNull()
    )
    walks_key = F.coalesce("entered_by", F.xxhash64("docs", "shifts"))
    end_node = F.lead("node").over(
        Window.partitionBy(walks_key, "source_id").orderBy("node")
    )
    return endpoints.withColumn("edges", end_node - F.col("node")).filter(
        F.col("docs").isNotNull()
    )


def _paths_to_spans(paths: DataFrame, window: int) -> DataFrame:
    """Convert later path occurrences to spans, merging adjacent ones aligned to the same source."""
    occurrences = paths.select(
        "source_id", "node", "edges", F.inline(F.arrays_zip("docs", "shifts"))
    )
    alignment_keys = ["docs", "source_id", "shifts"]
    cumulative_edges = F.sum("edges").over(
        Window.partitionBy(*alignment_keys).orderBy("node")
    )
    return (
        occurrences.withColumn(
            "skipped", F.col("node") + F.col("edges") - cumulative_edges
        )
        .groupBy(*alignment_keys, "skipped")
        .agg(
            F.min("node").alias("source_start"),
            F.sum("edges").cast("int").alias("edges"),
        )
        .select(
            F.col("docs").alias("doc_id"),
            (F.col("source_start") + F.col("shifts")).alias("start"),
            (F.col("edges") + window - 1).alias("length"),
            "source_id",
            "source_start",
        )
    )


def _verify_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``verified``: whether the words of a span and of its source have the same SHA-256."""
    span_keys = ["doc_id", "start", "length"]
    source_keys = ["source_id", "source_start", "length"]
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("start", "length")
    )
    span_pages = (
        spans.select(span_keys)
        .union(spans.select(source_keys))
        .distinct()
        .withColumn("page", F.floor(row_number / _SPANS_PER_ROW))
        .groupBy("doc_id", "page")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    text_spans = texts.join(span_pages, "doc_id").select(
        "doc_id", "text", "spans.start", "spans.length"
    )
    digests = materialize(
        corpus.map_chunks(text_spans, _digest_spans, _DIGESTS), "digests"
    )
    joined = join_lookup(
        spans.join(digests, span_keys),
        digests.toDF(*source_keys, "expected"),
        source_keys,
    )
    verified = (F.col("digest") == F.col("expected")).alias("verified")
    checked_spans = materialize(
        joined.select(*spans.columns, verified), "checked-spans"
    )
    drop_scratch_tables(digests)
    return checked_spans


def _digest_spans(
    doc_ids: pa.Array, texts: pa.Array, starts: pa.Array, lengths: pa.Array
) -> corpus.Columns:
    counts = starts.value_lengths().to_numpy()
    spans = zip(
        starts.flatten().to_numpy().tolist(), lengths.flatten().to_numpy().tolist()
    )
    digests = []
    for text, num_spans in zip(texts.cast(pa.binary()).to_pylist(), counts):
        words = text.split()
        for _, (start, length) in zip(range(num_spans), spans):
            digests.append(
                hashlib.sha256(b" ".join(words[start : start + length])).digest()
            )
    return [
        np.repeat(doc_ids.to_numpy(), counts),
        starts.flatten(),
        lengths.flatten(),
        digests,
    ]


def _remove_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    rows = map(
        _cut,
        texts.cast(pa.binary()).to_pylist(),
        starts.to_pylist(),
        lengths.to_pylist(),
    )
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(list(rows), pa.struct(fields))


def _cut(text: bytes | None, starts: list[int], lengths: list[int]) -> tuple:
    """Remove the word spans and return (remaining text, original word count, removed count)."""
    if not text:
        return text, 0, 0
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    segments = []
    byte_offset = 0
    prev_end = 0
    num_removed = 0
    for start, length in zip(starts, lengths):
        segments.append(text[byte_offset : offsets[start]])
        num_removed += start + length - max(start, prev_end)
        prev_end = start + length
        byte_offset = offsets[start + length]
    return b"".join([*segments, text[byte_offset:]]), len(offsets) - 1, num_removed
