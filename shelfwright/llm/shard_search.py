"""Exact BM25 search over a sharded index for the unused nearest neighbours of many seed documents.

The seeds' query terms are materialized, and each pass joins a bounded number of them to the index,
so they are never collected to the driver. Each task computes the top-k matches in its shards, and
the partial results are then merged. The cost is O(seeds * documents). Tasks score in fixed-size
tiles, regardless of seed length or the number of tied documents.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from io import BytesIO
from itertools import chain, cycle, groupby, pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import arrays, corpus
from shelfwright.session import materialize, overridden, drop_scratch_tables

# The index is scanned repeatedly. Multi-megabyte buffers would bloat the executor heap and be
# retained by the native allocator, so keep values, pages and batches small.
_SLICE_BYTES = 96 << 10
_SMALL_BATCHES = {
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxBytesPerBatch": "256k",
}
# Without this, Spark would read a union of single-partition inputs in a single task.
_SIDE_BY_SIDE = {"spark.sql.unionOutputPartitioning": "false"}
_MOST_SCANS = 16
_INDEX_LAYOUT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size": str(2 * _SLICE_BYTES),
    "parquet.page.size.row.check.min": "1",
    # Write each shard as one file with one row group, so one task reads all its slices in order.
    "maxRecordsPerFile": "0",
    "parquet.block.size": str((1 << 31) - 1),
}
_TERMS_LAYOUT = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}

_MATCH = np.dtype(
    [
        ("seed", "<i4"),
        ("score", "<f8"),
        ("doc_id", "<i8"),
        ("number", "<i8"),
        ("tokens", "<i4"),
    ]
)
_NEIGHBOUR = np.dtype([("doc_id", "<i8"), ("number", "<i8"), ("tokens", "<i4")])
_BLOCK = 512
_BLOCK_MATCHES = 1 << 17
_BLOCK_TERMS = 1 << 20
_PASS_TERMS = 1 << 22
_DOCS_AT_ONCE = 8192
_TERMS_AT_ONCE = 2048
_CELLS_AT_ONCE = 1 << 22
_POSTINGS_AT_ONCE = 1 << 20
_ROW = 8
# Approximate cost of processing one posting, measured in dense matrix product cells.
_CELLS_PER_POSTING = 250


class Shard(NamedTuple):
    """A shard's documents and inverted index. ``sizes`` holds each term's posting list length."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    weights: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the shard for storage in the ``index`` column."""
        buffer = BytesIO()
        for array in self:
            np.save(buffer, array)
        return buffer.getvalue()

    def slices(self) -> list[bytes | None]:
        """Split the serialised shard across its first document rows, padding with ``None``."""
        data, n_rows = self.to_bytes(), len(self.doc_ids)
        step = max(_SLICE_BYTES, -(-len(data) // n_rows))
        return [
            data[offset : offset + step] or None
            for offset in range(0, n_rows * step, step)
        ]


def store_shards(rows: DataFrame) -> DataFrame:
    """Write the rows for a ``ShardedIndex`` to scratch space."""
    sorted_rows = rows.sortWithinPartitions("shard", "place")
    return materialize(sorted_rows, "indexed", _INDEX_LAYOUT, partition_by="shard")


class _Seed(NamedTuple):
    """A seed's query index (``turn``), document number, top-k size (``depth``) and term count."""

    turn: int
    number: int
    depth: int
    terms: int

    def share_of_pass(self) -> float:
        return self.terms / _PASS_TERMS

    def share_of_block(self) -> float:
        return max(1 / _BLOCK, self.depth / _BLOCK_MATCHES, self.terms / _BLOCK_TERMS)


class ShardedIndex:
    """A sharded index with consecutive global document numbers.

    The caller marks documents as used by clearing their entries in the ``unused`` mask.

    ``index_df`` contains each document's ``shard``, position within the shard (``place``),
    ``doc_id`` and ``doc_tokens``. A shard's ``index`` is stored either in a single row or in slices
    written by ``store_shards``.
    """

    def __init__(self, index_df: DataFrame):
        shard_stats = index_df.groupBy("shard").agg(F.count("*"), F.sum("doc_tokens"))
        shards, doc_counts, token_counts = zip(*sorted(shard_stats.collect()))
        self._stored = index_df
        self._firsts = dict(zip(shards, arrays.sizes_to_offsets(doc_counts).tolist()))
        self._indexes = index_df.filter(F.col("index").isNotNull()).select(
            "shard", "index"
        )
        self._fullest_first = [
            shard for _, shard in sorted(zip(doc_counts, shards), reverse=True)
        ]
        self.tokens = sum(token_counts)
        self.unused = np.ones(sum(doc_counts), bool)

    def scattered(self, count: int) -> list[tuple[int, int, int]]:
        """Sample ``count`` documents by hash and return each one's ID, number and token count."""
        doc_metadata = self._stored.select("doc_id", "shard", "place", "doc_tokens")
        rows = (
            doc_metadata.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count).collect()
        )
        return [
            (doc_id, self._firsts[shard] + pos, tokens)
            for doc_id, shard, pos, tokens in rows
        ]

    def search(self, depths: dict[int, int]) -> dict[int, np.ndarray]:
        """Return the top-k unused documents for each seed, by descending score.

        ``depths`` maps each seed's document number to its k. Each match has ``doc_id``, ``number``
        and ``tokens`` fields. Ties are broken by document ID.
        """
        # Seeds with nearby numbers have similar vocabularies, which keeps a block's term set small.
        seed_numbers = sorted(sorted(depths), key=depths.get)
        look_up_terms = partial(_look_up_terms, self._firsts, np.array(seed_numbers))
        terms = self._shards().mapInArrow(look_up_terms, "turn long, terms binary")
        results = {}
        with overridden(self._stored.sparkSession, _SMALL_BATCHES | _SIDE_BY_SIDE):
            terms = materialize(terms, "seeds", _TERMS_LAYOUT)
            byte_sizes = dict(terms.select("turn", F.length("terms")).collect())
            seeds = [
                _Seed(i, n, depths[n], byte_sizes[i] // 4)
                for i, n in enumerate(seed_numbers)
            ]
            for seed_batch in _batch_seeds(seeds, _Seed.share_of_pass):
                results |= self._ask(seed_batch, terms)
        drop_scratch_tables(terms)
        return results

    def _ask(self, seeds: list[_Seed], terms: DataFrame) -> dict[int, np.ndarray]:
        """Run one search pass over the index for seeds with consecutive query indices."""
        blocks = [
            block
            for _, same_depth_seeds in groupby(seeds, lambda seed: seed.depth)
            for block in _batch_seeds(same_depth_seeds, _Seed.share_of_block)
        ]
        sc = self._stored.sparkSession.sparkContext
        state = sc.broadcast((self._firsts, np.packbits(self.unused)))
        search_input = self._terms_then_shards(terms, seeds[0].turn, seeds[-1].turn)
        partial_results = search_input.mapInArrow(
            partial(_search_partition, state, blocks), "block long, matches binary"
        )
        merge = partial(_merge_matches, [block[0].depth for block in blocks])
        schema = "block long, neighbours binary, picks binary"
        merged = materialize(
            corpus.map_groups(partial_results, ["block"], merge, schema), "matches"
        )
        results = {}
        for block_idx, neighbours, indices in merged.toLocalIterator():
            neighbours = np.frombuffer(neighbours, _NEIGHBOUR)
            matches = neighbours[
                np.frombuffer(indices, np.min_scalar_type(len(neighbours)))
            ]
            seed_numbers = [seed.number for seed in blocks[block_idx]]
            results.update(zip(seed_numbers, np.split(matches, len(seed_numbers))))
        drop_scratch_tables(merged)
        state.destroy()
        return results

    def _terms_then_shards(
        self, terms: DataFrame, first_query: int, last_query: int
    ) -> DataFrame:
        """Prepend the ``terms`` for an inclusive range of queries to each task's shard rows."""
        # The low 33 bits hold the row number within the partition.
        is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
        header_flags = F.when(is_first_row, F.lit([True, False])).otherwise(
            F.lit([False])
        )
        is_header = F.col("head")
        query_idx = F.col("turn")
        shards = (
            self._shards()
            .withColumn("copies", header_flags)
            .withColumn("head", F.explode("copies"))
            .select("head", "shard", F.when(~is_header, F.col("index")).alias("index"))
        )
        # Each task reads this side of the join directly; a broadcast would go through the driver.
        query_terms = (
            terms.filter(query_idx.between(first_query, last_query))
            .coalesce(1)
            .hint("shuffle_replicate_nl")
        )
        return shards.join(query_terms, is_header | (query_idx == first_query)).select(
            "shard", "index", "turn", F.when(is_header, F.col("terms")).alias("terms")
        )

    def _shards(self) -> DataFrame:
        """Scan the shards with at most one task per core, as each task emits a top-k for every seed.

        Shards are assigned to several scans in serpentine order to balance the load. A single scan
        would group files of similar size, placing all the slowest shards in one task.
        """
        n_tasks = min(
            self._stored.sparkSession.sparkContext.defaultParallelism, len(self._firsts)
        )
        tasks_per_scan = -(-n_tasks // _MOST_SCANS)
        shard_groups = [[] for _ in range(n_tasks // tasks_per_scan)]
        for shard, group in zip(
            self._fullest_first, cycle(shard_groups + shard_groups[::-1])
        ):
            group.append(shard)
        scans = (
            self._indexes.filter(F.col("shard").isin(group)) for group in shard_groups
        )
        return reduce(
            DataFrame.union, (scan.coalesce(tasks_per_scan) for scan in scans)
        )


def _batch_seeds(
    seeds: Iterable[_Seed], cost_fn: Callable[[_Seed], float]
) -> Iterator[list[_Seed]]:
    """Batch consecutive seeds up to a total cost of 1. An oversized seed gets its own batch."""
    batch, batch_cost = [], 0
    for seed in seeds:
        if batch and batch_cost + cost_fn(seed) > 1:
            yield batch
            batch, batch_cost = [], 0
        batch.append(seed)
        batch_cost += cost_fn(seed)
    if batch:
        yield batch


def _read_shards(
    batches: Iterator[pa.RecordBatch], firsts: dict
) -> Iterator[tuple[int, Shard]]:
    """Deserialise each shard and yield it with the global number of its first document."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["index"])
    )
    for shard_id, slices in groupby(rows, lambda row: row[0]):
        with BytesIO(b"".join(data.as_buffer() for _, data in slices)) as buffer:
            shard = Shard(*(np.load(buffer) for _ in Shard._fields))
        yield firsts[shard_id], shard


def _look_up_terms(
    firsts: dict, seeds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrays.release_unused_memory()
    for offset, shard in _read_shards(batches, firsts):
        query_indices = np.flatnonzero(
            (seeds >= offset) & (seeds < offset + len(shard.doc_ids))
        )
        if len(query_indices):
            query_indices = query_indices[np.argsort(seeds[query_indices])]
            positions = seeds[query_indices] - offset
            is_seed = np.zeros(len(shard.doc_ids), bool)
            is_seed[positions] = True
            postings = np.flatnonzero(is_seed.take(shard.docs))
            postings = postings[np.argsort(shard.docs[postings], kind="stable")]
            terms = np.repeat(shard.terms, shard.sizes)[postings]
            terms_by_seed = np.split(
                terms, np.searchsorted(shard.docs[postings], positions[1:])
            )
            yield pa.record_batch(
                {
                    "turn": query_indices,
                    "terms": [seed_terms.tobytes() for seed_terms in terms_by_seed],
                }
            )


def _queries(terms: list[np.ndarray], depth: int) -> dict:
    """Build a query block with the seeds' concatenated ``terms`` and their offsets (``bounds``)."""
    return {
        "terms": np.concatenate(terms),
        "bounds": arrays.sizes_to_offsets([len(seed_terms) for seed_terms in terms]),
        "seeds": len(terms),
        "depth": depth,
    }


class _Vocabulary:
    """The distinct query ``terms`` in a pass, and the fraction of seeds using each (``shares``).

    A term's *code* is its index in ``terms``. ``queries`` holds each seed's codes, grouped by block.
    """

    def __init__(self, blocks: list[dict]):
        all_terms = np.concatenate([block["terms"] for block in blocks])
        self.terms, seed_counts = np.unique(all_terms, return_counts=True)
        self.shares = seed_counts.astype(np.float32) / sum(
            block["seeds"] for block in blocks
        )
        codes = pc.index_in(all_terms, pa.array(self.terms)).to_numpy()
        block_offsets = arrays.sizes_to_offsets(
            [len(block["terms"]) for block in blocks]
        )
        self.queries = [
            [codes[start:stop] for start, stop in pairwise(offset + block["bounds"])]
            for offset, block in zip(block_offsets, blocks)
        ]

    def codes(self, terms: np.ndarray) -> np.ndarray:
        """Return the code of each term, or -1 for out-of-vocabulary terms."""
        if not len(self.terms):
            return np.full(len(terms), -1, np.int32)
        codes = np.searchsorted(self.terms[:-1], terms).astype(np.int32)
        return np.where(self.terms[codes] == terms, codes, -1)


class _Segment(NamedTuple):
    """A subset of documents and their postings for the query terms, sorted by term code."""

    doc_ids: np.ndarray
    numbers: np.ndarray
    tokens: np.ndarray
    codes: np.ndarray
    docs: np.ndarray
    weights: np.ndarray


def _iter_unused_segments(
    shards: Iterator[tuple[int, Shard]], unused: np.ndarray, vocabulary: _Vocabulary
) -> Iterator[_Segment]:
    for offset, shard in shards:
        unused_docs = np.flatnonzero(unused[offset : offset + len(shard.doc_ids)])
        for positions in filter(
            len, np.array_split(unused_docs, len(unused_docs) // _DOCS_AT_ONCE + 1)
        ):
            shard_to_segment = np.full(len(shard.doc_ids), -1, np.int16)
            shard_to_segment[positions] = np.arange(len(positions))
            docs = shard_to_segment.take(shard.docs)
            codes = np.repeat(vocabulary.codes(shard.terms), shard.sizes)
            selected = np.flatnonzero((docs >= 0) & (codes >= 0))
            doc_metadata = (
                shard.doc_ids[positions],
                offset + positions,
                shard.tokens[positions],
            )
            yield _Segment(
                *doc_metadata, codes[selected], docs[selected], shard.weights[selected]
            )


def _coalesce_segments(segments: Iterator[_Segment]) -> Iterator[_Segment]:
    """Merge segments up to the tile size, so shards with few unused documents share a tile."""
    pending, n_docs, n_postings = [], 0, 0
    for segment in segments:
        n_docs = n_docs + len(segment.doc_ids)
        n_postings = n_postings + len(segment.docs)
        if pending and (n_docs > _DOCS_AT_ONCE or n_postings > _POSTINGS_AT_ONCE):
            merged = _merge_segments(pending)
            pending = []
            n_docs = len(segment.doc_ids)
            n_postings = len(segment.docs)
            yield merged
        pending.append(
            segment._replace(docs=segment.docs + (n_docs - len(segment.doc_ids)))
        )
    if pending:
        yield _merge_segments(pending)


def _merge_segments(segments: list[_Segment]) -> _Segment:
    """Merge segments into one, with documents sorted by ID."""
    doc_ids, numbers, tokens, codes, docs, weights = map(np.concatenate, zip(*segments))
    id_order = np.argsort(doc_ids)
    code_order = np.argsort(codes, kind="stable")
    docs = np.argsort(id_order).astype(np.int16).take(docs[code_order])
    doc_metadata = doc_ids[id_order], numbers[id_order], tokens[id_order]
    return _Segment(*doc_metadata, codes[code_order], docs, weights[code_order])


class _Tile:
    """A segment's scoring layout, built once and reused for all seeds.

    Frequent terms are stored in a dense matrix and the rest in posting lists. Each list is padded
    to whole rows, which NumPy gathers much faster than single postings. Padding has zero weight.
    """

    def __init__(self, part: _Segment, query_freqs: np.ndarray):
        self.doc_ids = part.doc_ids
        self.numbers = part.numbers
        self.tokens = part.tokens
        n_docs = len(part.doc_ids)
        bounds = arrays.run_offsets(part.codes)
        codes = part.codes[bounds[:-1]]
        sizes = np.diff(bounds)
        # Multiples of 2^-30 sum exactly, so identical texts get the same score in every shard.
        weights = np.rint(part.weights * 2**30) / 2**30

        costs = sizes * query_freqs[codes]
        dense_terms = np.flatnonzero(costs * _CELLS_PER_POSTING > n_docs)
        dense_terms = dense_terms[np.argsort(-costs[dense_terms])][
            : min(_TERMS_AT_ONCE, _CELLS_AT_ONCE // n_docs)
        ]
        self._columns = np.full(len(query_freqs), len(dense_terms), np.int16)
        self._columns[codes[dense_terms]] = np.arange(len(dense_terms))
        columns = np.repeat(self._columns[codes], sizes)
        is_sparse = columns == len(dense_terms)
        self._matrix = np.zeros((len(dense_terms), n_docs))
        self._matrix[columns[~is_sparse], part.docs[~is_sparse]] = weights[~is_sparse]

        sizes[dense_terms] = 0
        row_counts = -(-sizes // _ROW)
        row_offsets = arrays.sizes_to_offsets(row_counts)
        self._lists = np.zeros((len(query_freqs), 2), np.int32)
        self._lists[codes] = np.column_stack([row_offsets[1:], row_counts])
        # Assign padding to documents round-robin, since additions to one accumulator run serially.
        self._docs = np.resize(
            np.arange(n_docs, dtype=np.int16), (row_offsets[-1], _ROW)
        )
        self._weights = np.zeros(self._docs.shape, np.float32)
        cells = arrays.concat_ranges(_ROW * row_offsets[:-1], sizes)
        self._docs.ravel()[cells], self._weights.ravel()[cells] = (
            part.docs[is_sparse],
            weights[is_sparse],
        )

    def scores(self, queries: list[np.ndarray]) -> np.ndarray:
        """Score every document against each query, given as an array of term codes."""
        query_matrix = np.zeros((len(queries), len(self._matrix) + 1))
        for query_vector, codes in zip(query_matrix, queries):
            query_vector[self._columns.take(codes).astype(np.intp)] = 1
        scores = query_matrix[:, :-1] @ self._matrix
        for query_scores, codes in zip(scores, queries):
            stops, row_counts = self._lists.take(codes, axis=0).T
            row_indices = (stops - row_counts.cumsum()).repeat(row_counts)
            row_indices += np.arange(len(row_indices))
            docs = self._docs.take(row_indices, axis=0)
            weights = self._weights.take(row_indices, axis=0)
            query_scores += np.bincount(
                docs.ravel(), weights.ravel(), len(query_scores)
            )
        return scores


class _TopMatches:
    """Running top-k matches for each seed in a block."""

    def __init__(self, block: dict):
        self._depth = block["depth"]
        self._least = np.zeros(block["seeds"])
        self._found = [np.empty(0, _MATCH)]

    def add(self, scores: np.ndarray, tile: _Tile) -> None:
        is_candidate = scores >= self._least[:, None]
        for seed in np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > self._depth
        ):
            seed_scores = scores[seed]
            threshold = self._least[seed] = np.partition(
                seed_scores[is_candidate[seed]], -self._depth
            )[-self._depth]
            is_candidate[seed] = seed_scores > threshold
            # Tile documents are sorted by ID, so taking the first ones breaks ties by ID.
            remaining_slots = self._depth - np.count_nonzero(is_candidate[seed])
            is_candidate[
                seed, np.flatnonzero(seed_scores == threshold)[:remaining_slots]
            ] = True
        seeds, docs = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        doc_metadata = tile.doc_ids[docs], tile.numbers[docs], tile.tokens[docs]
        matches = np.rec.fromarrays((seeds, scores[seeds, docs], *doc_metadata), _MATCH)
        self._found.append(matches.view(_MATCH, np.ndarray))
        if sum(map(len, self._found)) >= 2 * self._depth * len(self._least):
            self._drop_beaten()

    def best(self) -> np.ndarray:
        self._drop_beaten()
        return _top_k_matches(self._found.pop(), self._depth)

    def _drop_beaten(self) -> None:
        matches = np.concatenate(self._found)
        scores = matches["score"][
            np.argsort(matches["seed"].astype(np.int16), kind="stable")
        ]
        for seed, seed_scores in enumerate(
            np.split(scores, np.cumsum(np.bincount(matches["seed"])))
        ):
            if len(seed_scores) >= self._depth:
                self._least[seed] = np.partition(seed_scores, -self._depth)[
                    -self._depth
                ]
        matches = matches.compress(matches["score"] >= self._least[matches["seed"]])
        has_many_ties = 2 * len(matches) > 3 * self._depth * len(self._least)
        self._found = [
            _top_k_matches(matches, self._depth) if has_many_ties else matches
        ]


def _search_partition(
    state: Broadcast, blocks: list[list[_Seed]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build queries from a partition's leading rows and run them against the shards that follow."""
    terms, shard_batches = {}, []
    while (
        len(terms) < sum(map(len, blocks))
        and (batch := next(batches, None)) is not None
    ):
        query_data = batch.select(["turn", "terms"]).drop_null().to_pydict()
        terms.update(
            zip(
                query_data["turn"],
                (np.frombuffer(buffer, np.int32) for buffer in query_data["terms"]),
            )
        )
        shard_batches.append(batch.select(["shard", "index"]).drop_null())
    if terms:
        del query_data, batch
        queries = [
            _queries([terms.pop(seed.turn) for seed in block], block[0].depth)
            for block in blocks
        ]
        yield from _run_queries(
            SimpleNamespace(value=(*state.value, queries)),
            chain(shard_batches, batches),
        )


def _run_queries(
    request: SimpleNamespace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_offsets, unused, blocks = request.value
    unused = np.unpackbits(unused).view(bool)
    collectors = [_TopMatches(block) for block in blocks]
    vocabulary = _Vocabulary(blocks)
    for segment in _coalesce_segments(
        _iter_unused_segments(_read_shards(batches, shard_offsets), unused, vocabulary)
    ):
        tile = _Tile(segment, vocabulary.shares)
        for queries, collector in zip(vocabulary.queries, collectors):
            collector.add(tile.scores(queries), tile)
        del tile
    for block_idx, collector in enumerate(collectors):
        yield pa.record_batch(
            {"block": [block_idx], "matches": [collector.best().tobytes()]}
        )


def _merge_matches(
    depths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    """Merge a block's partial results into each seed's top-k matches.

    Seeds often share neighbours, so the output is dictionary-encoded as the distinct neighbours
    and one index into them per match.
    """
    top_matches = np.empty(0, _MATCH)
    for batch in batches:
        block_idx = batch["block"][0].as_py()
        partial_results = map(_matches, batch["matches"].to_pylist())
        top_matches = _top_k_matches(
            np.concatenate([top_matches, *partial_results]), depths[block_idx]
        )
    _, first_occurrences, indices = np.unique(
        top_matches["number"], return_index=True, return_inverse=True
    )
    neighbours = top_matches[first_occurrences][list(_NEIGHBOUR.names)].astype(
        _NEIGHBOUR
    )
    indices = indices.astype(np.min_scalar_type(len(neighbours)))
    yield [[block_idx], [neighbours.tobytes()], [indices.tobytes()]]


def _matches(data: bytes) -> np.ndarray:
    return np.frombuffer(data, _MATCH)


def _top_k_matches(matches: np.ndarray, depth: int) -> np.ndarray:
    """Return each seed's top ``depth`` matches, sorted by descending score and then by ID."""
    order = np.argsort(matches["seed"].astype(np.int16), kind="stable")
    neg_scores = -matches["score"][order]
    doc_ids = matches["doc_id"][order]
    top_indices = [order[:0]]
    for start, stop in pairwise(arrays.run_offsets(matches["seed"][order]).tolist()):
        seed_neg_scores = neg_scores[start:stop]
        kth = min(depth, stop - start) - 1
        candidates = start + np.flatnonzero(
            seed_neg_scores <= np.partition(seed_neg_scores, kth)[kth]
        )
        top_indices.append(
            candidates[
                np.lexsort((doc_ids[candidates], neg_scores[candidates]))[:depth]
            ]
        )
    return matches.take(order[np.concatenate(top_indices)])
