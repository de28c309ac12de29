"""Tests for sequence packing: token ID round trips and grouping of similar documents."""

import os
import pickle
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwright.llm import packing, queries, shard_search
from shelfwright.llm.tokens import Encoder
from shelfwright.session import overridden
from tests.llm.corpora import (
    Texts,
    create_docs_df,
    generate_text,
    generate_corpus_with_duplicates,
)


def encode_token_ids(texts: Texts, tokenizer_path: str) -> dict[int, bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    )
    return {
        n: np.array([*encoding.ids, 2], "<u4").tobytes()
        for n, encoding in zip(texts, encodings)
    }


def sequence_lengths(pieces: list, max_length: int) -> dict[int, int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= max_length
    return lengths


def bm25_scores(texts: Texts) -> np.ndarray:
    """Return BM25 scores of each text (column) against each text as a query (row). IDs start at 0."""
    term_counts = [Counter(texts[n].split()) for n in range(len(texts))]
    terms = sorted(set().union(*term_counts))
    tf = np.array([[counts[term] for term in terms] for counts in term_counts])
    doc_freq = (tf > 0).sum(axis=0)
    lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    return (tf > 0) @ weights.T


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_all_token_ids(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    edge_case_text = (
        "it 's x^2 ^ <|endoftext|>ΟΔΟΣ e \N{COMBINING ACUTE ACCENT}\x1c\x85x"
    )
    texts = generate_corpus_with_duplicates(3) | {9000: edge_case_text}
    packed_df = packing.pack_documents(
        create_docs_df(spark, texts), tokenizer_path, 2, 256, shard_bytes=60_000
    )
    pieces = sorted(packed_df.collect())
    reassembled = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece.start == len(reassembled[piece.doc_id])
        reassembled[piece.doc_id] += piece.token_ids
    assert reassembled == encode_token_ids(texts, tokenizer_path)
    lengths = sequence_lengths(pieces, 256)
    shards = {sequence_id >> 32 for sequence_id in lengths}
    assert sum(length < 256 for length in lengths.values()) <= len(shards) > 3

    sequences = {
        row[0]: row for row in packing.assemble_sequences(packed_df, 7, 256).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id].token_ids.startswith(
            piece.token_ids, 4 * piece.offset
        )
    for row in sequences.values():
        assert list(np.frombuffer(row.token_ids, "<u4")[row.length :]) == [7] * (
            256 - row.length
        )


def test_word_level_encoding_matches_tokenizer_on_random_text():
    rng = random.Random(1)
    fragments = [
        *map(chr, range(0x180)),
        *"aeiou .,'s" * 20,
        "<|endoftext|>",
        "İΣ\N{COMBINING CARON}",
    ]
    encoder = Encoder(Path(queries.get_tokenizer_path()).read_text("utf-8"))
    assert encoder.by_word
    for num_docs in (1, 3000, 3000):
        texts = {n: "".join(rng.choices(fragments, k=n % 40)) for n in range(num_docs)}
        ids, offsets = encoder.encode(pa.array(texts.values()))
        with_eos = (
            np.append(tokens, 2).astype("<u4").tobytes()
            for tokens in np.split(ids, offsets[1:-1])
        )
        assert dict(enumerate(with_eos)) == encode_token_ids(
            texts, queries.get_tokenizer_path()
        )


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(4)
    topics = [
        [f"{prefix}{suffix}" for suffix in "abcdefghijkl"] for prefix in "mnopqrst"
    ]
    texts = {
        n: " ".join(rng.choices(topics[n % 8] + ["the"] * 5, k=30)) for n in range(400)
    }
    packed_df = packing.pack_documents(
        create_docs_df(spark, texts), queries.get_tokenizer_path(), 2, 256
    )
    topics_by_sequence = defaultdict(set)
    for piece in packed_df.collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 8)
    assert len(topics_by_sequence) > 45
    assert sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 8


def test_seed_query_uses_all_document_terms(spark):
    rng = random.Random(6)
    texts = {n: generate_text(rng, 200, 400) for n in range(40)}
    assert min(len(set(text.split())) for text in texts.values()) > 64
    packed_df = packing.pack_documents(
        create_docs_df(spark, texts), queries.get_tokenizer_path(), 2, 1 << 16
    )
    doc_order = [piece.doc_id for piece in packed_df.orderBy("offset").collect()]
    scores = bm25_scores(texts)[0]
    assert doc_order == [0, *sorted(range(1, 40), key=lambda n: -scores[n])]


def test_selects_best_remaining_neighbour_across_shards(spark):
    rng = random.Random(9)
    # Duplicate seed documents compete for the same matches, forcing some to query again.
    unique_texts = [generate_text(rng, rng.randrange(20, 120), 600) for _ in range(200)]
    texts = dict(
        enumerate(unique_texts + [generate_text(rng, 30, 600)] * 150 + [""] * 80)
    )
    docs_df = create_docs_df(spark, texts)
    scores = bm25_scores(texts)
    packed_df = packing.pack_documents(
        docs_df, queries.get_tokenizer_path(), 2, 1024, shard_bytes=30_000
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    queues = defaultdict(list)
    seeds = {}
    for piece in pieces:
        queues[piece.sequence_id >> 32].append(piece)
    remaining = np.bincount([piece.doc_id for piece in pieces])
    assert len(remaining) == len(texts) and remaining.all()
    while previous_total := remaining.sum():
        for queue_id, pending in queues.items():
            while pending:
                doc_id = pending[0].doc_id
                if pending[0].offset == 0:
                    seeds[queue_id] = doc_id
                elif (
                    scores[seeds[queue_id], doc_id]
                    < scores[seeds[queue_id], remaining > 0].max() - 1e-4
                ):
                    break
                remaining[pending.pop(0).doc_id] -= 1
        assert (
            remaining.sum() < previous_total
        ), "every open window passes over a better neighbour"
    assert sum(length < 1024 for length in sequence_lengths(pieces, 1024).values()) <= 1


def test_memory_is_bounded_with_many_tied_scores():
    num_docs, term = 12_000, np.array([7], np.int32)
    ids = np.arange(num_docs)
    ones = np.ones(num_docs, np.float32)
    shard = shard_search.Shard(
        ids, ones.astype(int), term, np.array([num_docs]), ids, ones
    )
    query_blocks = [shard_search._queries([term] * 256, 64)]
    request = SimpleNamespace(value=({0: 0}, np.packbits(ids >= 10), query_blocks))
    index_batch = pa.record_batch({"shard": [0], "index": [shard.to_bytes()]})
    tracemalloc.start()
    try:
        (result,) = shard_search._run_queries(request, [index_batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    matches = shard_search._matches(result["matches"][0].as_py())
    assert matches["doc_id"].tolist() == list(range(10, 74)) * 256
    assert peak_bytes < 32 << 20


def test_partial_result_count_does_not_grow_with_shard_count(spark, monkeypatch):
    one = np.array([1])
    term = np.array([7], np.int32)
    row_counts = []
    shards = [
        shard_search.Shard(one * n, one, term, one, one - 1, one * n / 2)
        for n in range(24)
    ]
    rows = [(n, 0, n, 1, shard.to_bytes()) for n, shard in enumerate(shards)]
    schema = "shard long, place long, doc_id long, doc_tokens long, index binary"
    original_map_groups = shard_search.corpus.map_groups

    def spy_map_groups(results_df, *args):
        row_counts.append(results_df.count())
        return original_map_groups(results_df, *args)

    monkeypatch.setattr(shard_search.corpus, "map_groups", spy_map_groups)
    index = shard_search.ShardedIndex(
        spark.createDataFrame(rows, schema).repartition(24)
    )
    assert index.search({0: 3})[0]["doc_id"].tolist() == [23, 22, 21]
    assert row_counts[0] <= spark.sparkContext.defaultParallelism


def test_skewed_shards_are_balanced_across_partitions(spark):
    rows, doc_counts, term = [], [100] * 4 + [4] * 12, np.array([7], np.int32)
    for n, count in enumerate(doc_counts):
        positions = np.arange(count)
        ids = 100 * n + positions
        postings = (term, np.array([count]), positions, np.ones(count, np.float32))
        slices = shard_search.Shard(ids, positions + 1, *postings).slices()
        rows += [(n, i, 100 * n + i, i + 1, data) for i, data in enumerate(slices)]
    schema = "shard long, place long, doc_id long, doc_tokens long, index binary"
    index_df = shard_search.store_shards(
        spark.createDataFrame(rows, schema).repartition("shard")
    )
    index = shard_search.ShardedIndex(index_df)
    docs_per_partition = Counter()
    build_task_input = index._terms_then_shards

    def spy_task_input(*args):
        input_df = build_task_input(*args)
        partitions_df = input_df.selectExpr("spark_partition_id()", "shard", "index")
        for partition_id, shard, data in partitions_df.collect():
            docs_per_partition[partition_id] += doc_counts[shard] if data else 0
        return input_df

    index._terms_then_shards = spy_task_input
    assert index.search({0: len(rows)})[0]["doc_id"].tolist() == [
        row[2] for row in rows
    ]
    assert list(docs_per_partition.values()) == [112] * 4


@pytest.mark.parametrize("depth", [1, 40, 500])
def test_search_with_small_batches_matches_brute_force(monkeypatch, depth):
    batch_sizes = {"_DOCS_AT_ONCE": 100, "_TERMS_AT_ONCE": 7, "_POSTINGS_AT_ONCE": 13}
    for name, size in batch_sizes.items():
        monkeypatch.setattr(shard_search, name, size)
    rng = np.random.default_rng(5)
    ids = np.arange(300)
    has_term = (rng.random((900, 300)) < 3 / np.arange(1, 901)[:, None]) & (
        ids % 50 > 0
    )
    weights = (has_term * rng.integers(1, 4, has_term.shape)).astype(np.float32)
    unused = ids % 7 > 0
    terms = np.flatnonzero(has_term.any(axis=1)).astype(np.int32)
    postings = (
        terms,
        has_term[terms].sum(axis=1),
        has_term.nonzero()[1],
        weights[has_term],
    )
    shard = shard_search.Shard(ids, ids, *postings)
    query_block = shard_search._queries(
        [np.flatnonzero(mask).astype(np.int32) for mask in has_term.T], depth
    )
    request = SimpleNamespace(value=({0: 0}, np.packbits(unused), [query_block]))
    index_batch = pa.record_batch({"shard": [0], "index": [shard.to_bytes()]})
    (result,) = shard_search._run_queries(request, [index_batch])
    top_k = np.argsort(-(has_term.T @ weights[:, unused]), kind="stable")[:, :depth]
    matches = shard_search._matches(result["matches"][0].as_py())
    assert matches["doc_id"].tolist() == ids[unused][top_k].ravel().tolist()


@pytest.mark.parametrize(
    "limits, widths",
    [
        ({}, [200]),
        ({"_DOCS_AT_ONCE": 85}, [80, 80, 40]),
        ({"_POSTINGS_AT_ONCE": 1}, [10] * 20),
    ],
)
def test_batches_small_shards_and_breaks_ties_by_doc_id(monkeypatch, limits, widths):
    rng = np.random.default_rng(8)
    ids = np.arange(300)
    actual_widths = []
    has_term = rng.random((900, 300)) < 3 / np.arange(1, 901)[:, None]
    weights = (has_term * rng.integers(1, 3, has_term.shape)).astype(np.float32)
    unused = ids % 3 > 0
    ids_by_shard = [ids[n::20] for n in range(20)]
    shards = []
    for doc_ids in ids_by_shard:
        terms = np.flatnonzero(has_term[:, doc_ids].any(axis=1)).astype(np.int32)
        shard_mask = has_term[terms][:, doc_ids]
        postings = (
            terms,
            shard_mask.sum(axis=1),
            shard_mask.nonzero()[1],
            weights[terms][:, doc_ids][shard_mask],
        )
        shards.append(shard_search.Shard(doc_ids, doc_ids + 1, *postings).to_bytes())
    original_add = shard_search._TopMatches.add

    def spy_add(top_matches, scores, tile):
        actual_widths.append(scores.shape[1])
        original_add(top_matches, scores, tile)

    monkeypatch.setattr(shard_search._TopMatches, "add", spy_add)
    for name, size in limits.items():
        monkeypatch.setattr(shard_search, name, size)
    query_block = shard_search._queries(
        [np.flatnonzero(mask).astype(np.int32) for mask in has_term.T[:90]], 30
    )
    ids_by_number = np.concatenate(ids_by_shard)
    shard_offsets = {n: 15 * n for n in range(20)}
    request = SimpleNamespace(
        value=(shard_offsets, np.packbits(unused[ids_by_number]), [query_block])
    )
    index_batch = pa.record_batch({"shard": list(shard_offsets), "index": shards})
    (result,) = shard_search._run_queries(request, [index_batch])
    top_k = np.argsort(-(has_term.T[:90] @ weights[:, unused]), kind="stable")[:, :30]
    matches = shard_search._matches(result["matches"][0].as_py())
    expected = ids[unused][top_k]
    assert matches["doc_id"].tolist() == expected.ravel().tolist()
    assert ids_by_number[matches["number"]].tolist() == expected.ravel().tolist()
    assert (matches["tokens"] - 1).tolist() == expected.ravel().tolist()
    assert actual_widths == widths


@pytest.mark.parametrize("terms", [[], [3], [9]])
def test_neighbours_are_ordered_by_doc_id_when_no_terms_match(terms):
    ids, term = np.arange(5), np.array([7], np.int32)
    shard = shard_search.Shard(ids, ids, term, np.array([5]), ids, ids + np.float32(1))
    query_blocks = [shard_search._queries([np.array(terms, np.int32)], 3)]
    request = SimpleNamespace(value=({0: 0}, np.packbits(ids > 0), query_blocks))
    index_batch = pa.record_batch({"shard": [0], "index": [shard.to_bytes()]})
    (result,) = shard_search._run_queries(request, [index_batch])
    assert shard_search._matches(result["matches"][0].as_py())["doc_id"].tolist() == [
        1,
        2,
        3,
    ]


def build_topic_index(
    spark, shards: int, docs: int, terms: int
) -> shard_search.ShardedIndex:
    """Build an index where each shard's documents share ``terms`` shard-specific terms, weighted higher as IDs increase."""
    rows = []
    positions = np.tile(np.arange(docs, dtype=np.uint16), terms)
    for n in range(shards):
        ids = n * docs + np.arange(docs)
        term_ids = n * terms + np.arange(terms, dtype=np.int32)
        postings = term_ids, np.full(terms, docs), positions, positions + np.float32(1)
        index = shard_search.Shard(ids, ids + 1, *postings).to_bytes()
        for position, doc_id in enumerate(ids.tolist()):
            rows.append((n, position, doc_id, doc_id + 1, None if position else index))
    schema = "shard long, place long, doc_id long, doc_tokens long, index binary"
    return shard_search.ShardedIndex(spark.createDataFrame(rows, schema))


def test_broadcast_size_is_bounded_for_long_seed_documents(spark, monkeypatch):
    index = build_topic_index(spark, shards=9, docs=50, terms=20_000)
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    depths = {seed: 2 + seed % 2 for seed in range(450)}
    results = index.search(depths)
    for seed, depth in depths.items():
        assert results[seed]["doc_id"].tolist() == [
            seed // 50 * 50 + 49 - n for n in range(depth)
        ]
    assert max(broadcast_sizes) < 12 << 20


def test_search_collects_compact_matches_without_terms(spark, monkeypatch):
    index = build_topic_index(spark, shards=3, docs=300, terms=2000)
    collected_sizes = []
    dataframe_cls = type(spark.range(0))

    def record_result_size(action):
        def wrapper(df):
            rows = list(action(df))
            collected_sizes.append(len(pickle.dumps(list(map(tuple, rows)))))
            return rows

        return wrapper

    for name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(
            dataframe_cls, name, record_result_size(getattr(dataframe_cls, name))
        )
    results = index.search(dict.fromkeys(range(900), 256))
    for seed in range(900):
        expected = seed // 300 * 300 + 299 - np.arange(256)
        assert (
            results[seed]["doc_id"].tolist()
            == results[seed]["number"].tolist()
            == expected.tolist()
        )
        assert results[seed]["tokens"].tolist() == (expected + 1).tolist()
    assert sum(collected_sizes) < 1 << 20


def test_each_task_receives_query_terms_once_per_pass(spark, monkeypatch):
    index = build_topic_index(spark, shards=9, docs=10, terms=100)
    term_counts = []
    build_task_input = index._terms_then_shards

    def spy_task_input(*args):
        input_df = build_task_input(*args)
        sizes_df = input_df.selectExpr(
            "spark_partition_id() AS task", "length(terms) DIV 4 AS terms"
        )
        term_counts.append(
            {count for _, count in sizes_df.groupBy("task").sum("terms").collect()}
        )
        return input_df

    monkeypatch.setattr(index, "_terms_then_shards", spy_task_input)
    monkeypatch.setattr(shard_search, "_PASS_TERMS", 4096)
    results = index.search(dict.fromkeys(range(90), 1))
    assert [results[n]["doc_id"].item() for n in range(90)] == [
        n // 10 * 10 + 9 for n in range(90)
    ]
    assert term_counts == [{4000}, {4000}, {1000}]


def test_index_is_read_in_small_slices_regardless_of_file_splits(spark, monkeypatch):
    texts = {
        n: " ".join(f"w{n % 4}x{k}" for k in range(n, n + 1500)) for n in range(60)
    }
    max_slice_sizes = []
    original_conf = spark.conf.getAll

    def spy_sharded_index(index_df):
        max_slice_sizes.append(index_df.selectExpr("max(length(index))").first()[0])
        return shard_search.ShardedIndex(index_df)

    monkeypatch.setattr(packing, "ShardedIndex", spy_sharded_index)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    docs_df = create_docs_df(spark, texts)
    tokenizer_path = queries.get_tokenizer_path()
    with overridden(spark, split_conf):
        pieces = packing.pack_documents(
            docs_df, tokenizer_path, 2, 1 << 20, shard_bytes=400_000
        ).collect()
    assert {piece.doc_id: piece.token_ids for piece in pieces} == encode_token_ids(
        texts, tokenizer_path
    )
    assert (
        len({piece.doc_id % 4 for piece in sorted(pieces, key=lambda p: p.offset)[:15]})
        == 1
    )
    assert max_slice_sizes[0] < 128 << 10
    assert spark.conf.getAll == original_conf


def test_packed_pieces_query_matches_tokenizer_on_sample(
    spark, sample_dir, sample_texts
):
    pieces = sorted(queries.packed_pieces(spark, sample_dir).collect())
    token_counts = defaultdict(int)
    token_ids = encode_token_ids(sample_texts, queries.get_tokenizer_path())
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            token_counts[doc_id],
            len(token_ids[doc_id]) // 4,
        )
        assert checksum == zlib.crc32(
            token_ids[doc_id][4 * start : 4 * (start + length)]
        )
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(encoded) // 4 for doc_id, encoded in token_ids.items()
    }
    assert len(sequence_lengths(pieces, 4096)) == -(-sum(token_counts.values()) // 4096)
