"""Splits a chunk of texts into words and fingerprints their n-grams, inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwright.llm import arrays

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CASE_FOLD_TABLE = bytes(
    byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)
).lower()


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` into a ``vocabulary``, with text offsets in ``bounds``.

    Expensive per-word operations run once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def replace(self, replacements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its list of values. Return the flat values and new offsets."""
        lists = replacements.take(self.codes)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[self.bounds].astype(
            np.int64
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    if len(empty_idx):
        codes = np.delete(codes, empty_idx)
        bounds = bounds - np.searchsorted(empty_idx, bounds)
    return Words(encoded.dictionary, codes, bounds)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    seeds = [seed] * len(encoded)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, seeds), np.uint64, len(encoded)
    )


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fast hash of each search term and the term count of each text.

    Terms are delimited by non-alphanumeric ASCII characters, and A to Z are lowercased.
    The hash uses only a term's length and its first and last eight bytes.
    """
    padded = b" ".join([b" " * 7, *texts.cast(pa.binary()).to_numpy(False), b" " * 7])
    lowercased = padded.translate(_CASE_FOLD_TABLE)
    is_term_byte = np.frombuffer(lowercased, np.uint8) > 0
    starts, ends = (
        (np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1).reshape(-1, 2).T
    )
    windows = np.ndarray(len(lowercased) - 7, "<u8", lowercased, strides=1)
    lengths = (ends - starts).view(np.uint64)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = mix_bits(
        mix_bits(windows[starts] << unused_bits)
        + (windows[ends - 8] >> unused_bits)
        + lengths
    )
    text_starts = 8 + arrays.sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def ngram_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each ``size``-word n-gram within a text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return arrays.concat_ranges(bounds[:-1], counts), arrays.parent_indices(
        arrays.sizes_to_offsets(counts)
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint every ``size``-word n-gram, including those that cross text boundaries."""
    count = max(len(hashes) - size + 1, 0)
    fingerprints = hashes[:count].copy()
    for offset in range(1, size):
        fingerprints *= _HASH_MULTIPLIER
        fingerprints += hashes[offset : offset + count]
    return mix_bits(fingerprints)
