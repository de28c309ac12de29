"""Converts texts to sets of word shingles, ordered by document frequency.

Each chunk of texts sends its distinct shingles to their hash buckets, so even a shingle found in
a third of the corpus adds only one entry per chunk to its bucket. Each bucket sums the counts and
returns a *token*: a shingle ID that sorts rare shingles first, or 0 if only one text contains it.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwright.llm import arrays, corpus
from shelfwright.llm.words import ngram_hashes, ngram_starts, mix_bits, split_words

# A row with a negative bucket holds the chunk's shingle-to-text index and passes through unchanged.
_PACKED_SHINGLES_SCHEMA = (
    "bucket long, chunk long, shingles binary, counts binary, doc_ids binary"
)
_SETS_SCHEMA = "doc_id long, size long, anchor long, tokens array<long>"
_FINGERPRINT_BYTES = 6
_NUMBER_BITS = 25
_BUCKET_BITS = 31


def find_shared_shingles(
    texts: DataFrame, size: int, threshold: Fraction, text_bytes: int
) -> DataFrame:
    """Return each text's shingle count (``size``) and the ``tokens`` it shares with other texts.

    A text that shares less than ``threshold`` of its shingles cannot match another and gets no
    tokens. ``anchor`` is the MinHash of the tokens, which is usually equal for similar texts.
    Shingles are identified by their bucket and a 48-bit fingerprint.
    """
    buckets = max(
        corpus.get_shuffle_partitions(texts), text_bytes // corpus.CHUNK_BYTES
    )
    # Sort so that a retried task produces the same chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    shingles = corpus.map_chunks(
        sorted_texts, partial(_ask, size, buckets), _PACKED_SHINGLES_SCHEMA
    )
    tokens = corpus.map_groups(
        shingles, ["bucket"], _assign_token_ids, _PACKED_SHINGLES_SCHEMA
    )
    return corpus.map_groups(
        tokens, ["chunk"], partial(_assemble_token_sets, threshold), _SETS_SCHEMA
    )


def _fingerprint_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle fingerprint, text index) pairs."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    starts, text_idx = ngram_starts(words.bounds, size)
    fingerprints = [ngram_hashes(hashes, size)[starts]]
    text_idx = [text_idx]
    for length in range(1, size):
        short_idx = np.flatnonzero(lengths == length)
        short_hashes = hashes[
            arrays.concat_ranges(words.bounds[short_idx], lengths[short_idx])
        ]
        fingerprints.append(ngram_hashes(short_hashes, length)[::length])
        text_idx.append(short_idx.astype(np.int32))
    fingerprints = np.concatenate(fingerprints)
    text_idx = np.concatenate(text_idx)
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    text_idx = text_idx[order]
    distinct = arrays.run_offsets(fingerprints, text_idx)[:-1]
    return fingerprints[distinct], text_idx[distinct]


def _text_index_bytes(texts: int) -> int:
    return (texts.bit_length() + 7) // 8


def _ask(size: int, buckets: int, doc_ids: pa.Array, texts: pa.Array) -> corpus.Columns:
    fingerprints, text_idx = _fingerprint_shingles(texts, size)
    runs = arrays.run_offsets(fingerprints)
    fingerprints = fingerprints[runs[:-1]]
    counts = np.diff(runs)
    ids = doc_ids.to_numpy()
    bucket_ids = (((fingerprints >> 32) * buckets) >> 32).astype(np.int64)
    bounds = arrays.run_offsets(bucket_ids)

    def prepend_index_row(values: np.ndarray, width: int, packed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [arrays.pack(values, np.array([0, len(values)]), width), packed]
        )

    return [
        np.concatenate([[min(ids[0], ~ids[0])], bucket_ids[bounds[:-1]]]),
        np.full(len(bounds), ids[0]),
        prepend_index_row(
            text_idx,
            _text_index_bytes(len(ids)),
            arrays.pack(fingerprints, bounds, _FINGERPRINT_BYTES),
        ),
        prepend_index_row(counts, 3, arrays.pack(counts, bounds, 3)),
        prepend_index_row(ids, 8, pa.nulls(len(bounds) - 1, pa.binary())),
    ]


def _assign_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
    """Replace each fingerprint with its log-scaled document frequency and bucket-local ID."""
    packed = pa.concat_batches(list(batches))
    if packed["bucket"][0].as_py() < 0:
        yield packed.columns
        return
    _, shingle_idx = np.unique(
        arrays.unpack(packed["shingles"], _FINGERPRINT_BYTES), return_inverse=True
    )
    doc_freqs = np.bincount(shingle_idx, arrays.unpack(packed["counts"], 3))
    freq_levels = np.minimum(3 * np.log2(doc_freqs), 127).astype(np.int64)
    ranks = np.where(
        doc_freqs > 1, freq_levels << _NUMBER_BITS | np.cumsum(doc_freqs > 1), 0
    )
    bounds = arrays.packed_offsets(packed["shingles"], _FINGERPRINT_BYTES)
    nulls = pa.nulls(len(packed), pa.binary())
    yield [
        *packed.columns[:2],
        arrays.pack(ranks[shingle_idx], bounds, 4),
        nulls,
        nulls,
    ]


def _assemble_token_sets(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    packed = pa.concat_batches(list(batches)).sort_by("bucket")
    index_row, token_rows = packed[:1], packed[1:]
    ids = arrays.unpack(index_row["doc_ids"], 8)
    counts = arrays.unpack(index_row["counts"], 3)
    text_idx = arrays.unpack(index_row["shingles"], _text_index_bytes(len(ids)))
    freq_levels, local_ids = np.divmod(
        arrays.unpack(token_rows["shingles"], 4), 1 << _NUMBER_BITS
    )
    bucket_ids = token_rows["bucket"].to_numpy()[
        arrays.parent_indices(arrays.packed_offsets(token_rows["shingles"], 4))
    ]
    tokens = np.repeat(
        (freq_levels << _BUCKET_BITS | bucket_ids) << _NUMBER_BITS | local_ids, counts
    )
    is_shared = np.repeat(freq_levels > 0, counts)

    sizes = np.bincount(text_idx, minlength=len(ids))
    num_shared = np.bincount(text_idx[is_shared], minlength=len(ids))
    num_shared *= num_shared * threshold.denominator >= sizes * threshold.numerator
    is_shared &= num_shared[text_idx] > 0
    tokens = tokens[is_shared][np.lexsort((tokens[is_shared], text_idx[is_shared]))]
    bounds = arrays.sizes_to_offsets(num_shared)
    anchors = np.zeros(len(ids), np.int64)
    token_hashes = mix_bits(mix_bits(tokens.view(np.uint64))).view(np.int64)
    anchors[num_shared > 0] = np.minimum.reduceat(
        token_hashes, bounds[:-1][num_shared > 0]
    )
    yield [ids, sizes, anchors, arrays.to_list_array(tokens, bounds)]
