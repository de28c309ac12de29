"""Packs lexically similar documents together into training sequences.

One pass collects corpus-wide BM25 statistics and assigns each document a *topic*, its two smallest
term hashes. Documents are partitioned by topic into shards of bounded size, so those with similar
vocabulary tend to be co-located. Each shard is indexed by one task. Each window is filled with the
unused documents from the whole corpus that best match a seed document. A single-shard corpus is
packed by the task that indexes it. Otherwise, batches of seeds are queried against all shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import arrays, bm25, corpus
from shelfwright.llm.shard_search import Shard, ShardedIndex, store_shards
from shelfwright.llm.tokens import Encoder
from shelfwright.llm.words import hash_terms
from shelfwright.operators.skew import join_lookup, running_total
from shelfwright.session import materialize, read_scratch_tables, drop_scratch_tables

_CENSUS = (
    "doc_id array<long>, topic array<long>, bytes array<long>, "
    "slot array<int>, holders array<int>, words long"
)
_PLACES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"
_PIECES = f"{_PLACES}, token_ids binary"
_INDEXED = "shard long, place long, doc_id long, doc_tokens long, token_ids binary, index binary"
# Document frequencies are counted in hashed slots, which caps their broadcast at 4 MB.
_SLOT_BITS = 20
_LAST_SLOT = (1 << _SLOT_BITS) - 1
# Bytes added to each document's size to limit the number of documents per shard.
_DOC_OVERHEAD = 256
_SLICE = 32
_WINDOWS_PER_LANE = 8
_MOST_LANES = 4096
# Bounds on results per search. A seed that runs out of matches is retried with a larger top-k.
_LEAST_DEPTH = 64
_MATCHES_AT_ONCE = 1 << 20
_PLACES_AT_ONCE = 1 << 15


class _PackingConfig(NamedTuple):
    window: int
    end_id: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into sequence segments.

    A segment holds ``length`` of the ``doc_tokens`` ids of ``doc_id``, beginning at ``start``, as
    little-endian 32-bit ``token_ids``, and is placed at ``offset`` in ``sequence_id``. Each seed
    queries all shards with all of its terms, and ties are broken by id. A document that overflows a
    window is split and seeds the next one. Once all windows are allocated, its remainder stays
    available to other seeds, so at most one sequence is partly filled. A null or empty text yields
    only ``end_id``, and a long text spans several sequences. See ``corpus`` for how invalid ids are
    handled. Other columns are ignored, and empty input gives empty output.
    """
    texts = corpus.select_texts(corpus.documents(docs))
    chunk_stats = corpus.map_chunks(
        texts, _compute_chunk_stats, _CENSUS, 2 * corpus.CHUNK_BYTES
    )
    chunk_stats = materialize(chunk_stats, "census")
    shared = docs.sparkSession.sparkContext.broadcast(
        _compute_corpus_stats(chunk_stats)
        | {"tokenizer": Path(tokenizer_file).read_text("utf-8")}
    )
    shards = materialize(_shards(chunk_stats, shard_bytes), "shards")
    drop_scratch_tables(chunk_stats)
    sharded_texts = texts.join(corpus.join_side(shards, 24), "doc_id")
    if shards.select("shard").distinct().count() <= 1:
        pack_fn = partial(_pack_shard, shared, _PackingConfig(window, end_id))
        return corpus.map_groups(sharded_texts, ["shard"], pack_fn, _PIECES)
    indexed = corpus.map_groups(
        sharded_texts, ["shard"], partial(_index_shard, shared, end_id), _INDEXED
    )
    indexed = store_shards(indexed)
    shared.destroy()
    drop_scratch_tables(shards)
    return _pack_across_shards(indexed, window)


def assemble_sequences(
    segments: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to ``window`` and segment offsets."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        ordered["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return segments.groupBy("sequence_id").agg(
        F.rpad(token_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
        F.sum("length").alias("length"),
        ordered["doc_id"].alias("doc_ids"),
        ordered["offset"].alias("offsets"),
    )


class _Postings(NamedTuple):
    """Parallel (term, document, count) arrays sorted by term, plus per-document ``lengths``."""

    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _build_postings(texts: pa.Array) -> _Postings:
    # Process in slices so the working arrays fit in the CPU cache.
    slices = [hash_terms(texts[i : i + _SLICE]) for i in range(0, len(texts), _SLICE)]
    keys, lengths = (np.concatenate(parts) for parts in zip(*slices))
    keys = keys.view(np.int64)
    keys &= -1 << 32
    keys |= arrays.parent_indices(arrays.sizes_to_offsets(lengths))
    keys.sort()
    runs = arrays.run_offsets(keys)
    keys = keys[runs[:-1]]
    terms = (keys >> 32).astype(np.int32)
    docs = keys.astype(np.int32)
    return _Postings(
        terms, docs, np.diff(runs).astype(np.float32), lengths.astype(np.float32)
    )


def _compute_chunk_stats(doc_ids: pa.Array, texts: pa.Array) -> corpus.Columns:
    """Summarize a chunk in one row: document topics and sizes, and document frequency per slot."""
    terms, docs, _, lengths = _build_postings(texts)
    slots = terms & _LAST_SLOT
    topics = np.zeros(len(texts), np.int64)
    min_slots = np.full(len(texts), -1, np.int32)
    for _ in range(2):
        above_min = slots > min_slots[docs]
        min_slots = np.full(len(texts), _LAST_SLOT, np.int32)
        np.minimum.at(min_slots, docs, np.where(above_min, slots, _LAST_SLOT))
        topics = topics << _SLOT_BITS | min_slots
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _DOC_OVERHEAD
    offsets = arrays.run_offsets(terms)
    row = (
        doc_ids.to_numpy(),
        topics,
        sizes,
        slots[offsets[:-1]],
        np.diff(offsets).astype(np.int32),
    )
    return [[value] for value in (*row, int(lengths.sum(dtype=float)))]


def _compute_corpus_stats(chunk_stats: DataFrame) -> dict:
    num_docs, num_words = (
        n or 1 for n in chunk_stats.agg(F.sum(F.size("doc_id")), F.sum("words")).first()
    )
    slots = chunk_stats.select(F.inline(F.arrays_zip("slot", "holders")))
    slot_totals = slots.groupBy("slot").agg(F.sum("holders").alias("holders")).toArrow()
    doc_freqs = np.zeros(1 << _SLOT_BITS)
    doc_freqs[slot_totals["slot"].to_numpy()] = slot_totals["holders"].to_numpy()
    idf = bm25.inverse_document_frequency(doc_freqs, num_docs).astype(np.float32)
    return {"rarity": idf, "mean_length": num_words / num_docs}


def _shards(chunk_stats: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign shards by giving topics consecutive byte ranges and hashing documents within them."""
    docs = chunk_stats.select(F.inline(F.arrays_zip("doc_id", "topic", "bytes")))
    topic_sizes = docs.groupBy("topic").agg(F.sum("bytes").alias("stretch"))
    topic_ranges = running_total(
        topic_sizes, [], F.shiftright("topic", _SLOT_BITS), "topic", F.col("stretch")
    )
    byte_offset = F.col("running") - 1 - F.pmod(F.xxhash64("doc_id"), F.col("stretch"))
    shard = F.floor(byte_offset / shard_bytes).alias("shard")
    return join_lookup(docs, topic_ranges, ["topic"]).select("doc_id", shard)


def _build_posting_lists(texts: pa.Array, corpus_stats: dict) -> tuple[np.ndarray, ...]:
    """Return the distinct terms, posting list sizes, and each posting's document and weight."""
    hashes, docs, counts, lengths = _build_postings(texts)
    starts = arrays.run_offsets(hashes)
    weights = corpus_stats["rarity"][hashes & _LAST_SLOT] * bm25.term_frequency_weight(
        counts, lengths[docs], corpus_stats["mean_length"]
    )
    docs = docs.astype(np.min_scalar_type(len(texts)))
    return hashes[starts[:-1]], np.diff(starts).astype(np.int32), docs, weights


class _BM25Index:
    """BM25 inverted index for a single-shard corpus. Each document is returned at most once."""

    def __init__(self, texts: pa.Array, corpus_stats: dict):
        _, self._sizes, self._docs, self._weights = _build_posting_lists(
            texts, corpus_stats
        )
        self._starts = arrays.sizes_to_offsets(self._sizes)
        terms = arrays.parent_indices(self._starts)
        # Skip terms that occur in only one document, since they cannot match another.
        shared = np.flatnonzero(self._sizes[terms] > 1)
        offsets = arrays.sizes_to_offsets(
            np.bincount(self._docs[shared], minlength=len(texts))
        )
        self._queries = np.split(
            terms[shared][np.argsort(self._docs[shared])], offsets[1:-1]
        )
        self.unused = np.ones(len(texts), bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Yield unused documents by descending score for ``seed``, marking each as used."""
        query = self._queries[seed]
        hits = arrays.concat_ranges(self._starts[query], self._sizes[query])
        scores = np.bincount(self._docs[hits], self._weights[hits], len(self.unused))
        scores = np.where(self.unused, scores, -1)
        while scores[best := scores.argmax()] >= 0:
            scores[best], self.unused[best] = -1, False
            yield best


def _fill_windows(index: _BM25Index, sizes: list[int], window: int) -> Iterator[tuple]:
    """Yield (document, start, length, sequence, offset) for every segment in a shard."""
    doc, start, sequence, offset = 0, 0, 0, 0
    index.unused[doc] = False
    while doc is not None:
        if offset == 0:
            neighbours = index.neighbours(doc)
        length = min(sizes[doc] - start, window - offset)
        yield doc, start, length, sequence, offset
        start, offset = start + length, offset + length
        if start == sizes[doc]:
            doc, start = next(neighbours, None), 0
        if offset == window:
            sequence, offset = sequence + 1, 0


def _encode_texts(
    shared: Broadcast, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
    # A broadcast value lives as long as its Python worker, so the encoder's word cache is reused.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["tokenizer"])
    ids, offsets = shared.value["encoder"].encode(texts)
    arrays.release_unused_memory()
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _pack_shard(
    shared: Broadcast, settings: _PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    shard = pa.concat_batches(list(batches)).sort_by("doc_id")
    ids, doc_offsets = _encode_texts(shared, shard["text"], settings.end_id)
    index = _BM25Index(shard["text"], shared.value)
    sizes = np.diff(doc_offsets)
    segments = np.array(list(_fill_windows(index, sizes.tolist(), settings.window)))
    docs, starts, lengths, sequences, offsets = segments.T
    packed = np.concatenate(
        [ids[i : i + n] for i, n in zip(doc_offsets[docs] + starts, lengths)]
    )
    yield [
        shard["doc_id"].to_numpy()[docs],
        starts,
        lengths,
        sizes[docs],
        shard["shard"][0].as_py() << 32 | sequences,
        offsets,
        arrays.pack(packed, arrays.sizes_to_offsets(lengths), 4),
    ]


def _index_shard(
    shared: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    shard = pa.concat_batches(list(batches)).sort_by("doc_id")
    ids, doc_offsets = _encode_texts(shared, shard["text"], end_id)
    doc_ids = shard["doc_id"].to_numpy()
    sizes = np.diff(doc_offsets)
    index = Shard(doc_ids, sizes, *_build_posting_lists(shard["text"], shared.value))
    token_ids = arrays.pack(ids, doc_offsets, 4)
    yield [
        shard["shard"],
        np.arange(len(shard)),
        doc_ids,
        sizes,
        token_ids,
        index.slices(),
    ]


@dataclass
class _WindowChain:
    """A chain of windows, each seeded by the document that overflowed the previous one."""

    sequence: int
    seed: int = -1
    offset: int = 0
    room: int = 0
    depth: int = _LEAST_DEPTH


class _WindowPacker:
    """Greedily fills multiple window chains, always taking the best unused match."""

    def __init__(self, index: ShardedIndex, window: int):
        self._index, self._window = index, window
        # Total window capacity equals the corpus token count, so all but the last window are full.
        self._unopened = index.tokens
        self._cut_at = {}

    def places(self) -> Iterator[tuple]:
        """Yield a row in the ``_PLACES`` schema for every segment in the corpus."""
        num_chains = min(
            -(-self._index.tokens // (self._window * _WINDOWS_PER_LANE)), _MOST_LANES
        )
        chains = []
        for chain_id, seed in enumerate(self._index.scattered(num_chains)):
            chains.append(_WindowChain(sequence=(chain_id << 32) - 1))
            yield from self._place(chains[-1], *seed)
        while chains := list(filter(self._has_room, chains)):
            cumulative_depths = accumulate(chain.depth for chain in chains)
            batch = chains[
                : sum(total <= _MATCHES_AT_ONCE for total in cumulative_depths)
            ]
            results = self._index.search({chain.seed: chain.depth for chain in batch})
            for chain in batch:
                yield from self._fill(chain, results[chain.seed])
            results.clear()
            chains = chains[len(batch) :] + batch

    def _has_room(self, chain: _WindowChain) -> bool:
        return bool(chain.room or self._unopened)

    def _fill(self, chain: _WindowChain, matches: np.ndarray) -> Iterator[tuple]:
        sequence = chain.sequence
        target_depth = 4 * chain.depth
        for rank in np.flatnonzero(self._index.unused[matches["number"]]).tolist():
            match = (
                int(matches[name][rank]) for name in ("doc_id", "number", "tokens")
            )
            yield from self._place(chain, *match)
            if chain.sequence != sequence or not self._has_room(chain):
                target_depth = 2 * rank
                break
        chain.depth = _LEAST_DEPTH
        while chain.depth < min(target_depth, _MATCHES_AT_ONCE):
            chain.depth = min(4 * chain.depth, _MATCHES_AT_ONCE)

    def _place(
        self, chain: _WindowChain, doc_id: int, doc_index: int, num_tokens: int
    ) -> Iterator[tuple]:
        start = self._cut_at.pop(doc_index, 0)
        while start < num_tokens and self._has_room(chain):
            if not chain.room:
                chain.sequence, chain.seed, chain.offset = (
                    chain.sequence + 1,
                    doc_index,
                    0,
                )
                chain.room = min(self._window, self._unopened)
                self._unopened -= chain.room
            length = min(num_tokens - start, chain.room)
            yield doc_id, start, length, num_tokens, chain.sequence, chain.offset
            start, chain.offset, chain.room = (
                start + length,
                chain.offset + length,
                chain.room - length,
            )
        if start < num_tokens:
            self._cut_at[doc_index] = start
        else:
            self._index.unused[doc_index] = False


def _pack_across_shards(indexed: DataFrame, window: int) -> DataFrame:
    columns = [field.split()[0] for field in _PLACES.split(",")]
    tables = []
    placements = _WindowPacker(ShardedIndex(indexed), window).places()
    while len(
        batch := np.fromiter(
            islice(placements, _PLACES_AT_ONCE), (np.int64, len(columns))
        )
    ):
        table = pa.table(list(batch.T), names=columns)
        tables.append(
            materialize(indexed.sparkSession.createDataFrame(table), "places")
        )
    segments = indexed.select("doc_id", "token_ids").join(
        corpus.join_side(read_scratch_tables(tables), 64), "doc_id"
    )
    ids = F.col("token_ids").substr(4 * F.col("start") + 1, 4 * F.col("length"))
    return segments.select(*columns, ids.alias("token_ids"))
