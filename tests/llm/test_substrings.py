"""Test substring deduplication against a brute-force sliding-window reference."""

from hashlib import sha256

import numpy as np
import pyarrow as pa

from shelfwright.llm import queries, substrings
from tests.llm.corpora import (
    Texts,
    collect_by_doc_id,
    create_docs_df,
    generate_corpus_with_duplicates,
    split_words,
)


def brute_force_retained_words(texts: Texts, window: int) -> dict[int, list[str]]:
    seen, retained = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return retained


def assert_matches_brute_force(spark, texts: Texts, window: int, **options):
    deduped_df = substrings.remove_repeated_spans(
        create_docs_df(spark, texts), window, **options
    )
    actual = collect_by_doc_id(deduped_df, "text", "n_removed", "removed_spans")
    expected = brute_force_retained_words(texts, window)
    assert {doc_id: split_words(row[0]) for doc_id, row in actual.items()} == expected
    for doc_id, (text, n_removed, spans) in actual.items():
        words = split_words(texts[doc_id])
        assert n_removed == len(words) - len(expected[doc_id])
        assert spans or text == texts[doc_id]
        for start, length, source_id, source_start in spans:
            assert (source_id, source_start) < (doc_id, start)
            assert (
                words[start:][:length]
                == split_words(texts[source_id])[source_start:][:length]
            )


def test_matches_brute_force_on_corpus_with_duplicates(spark):
    assert_matches_brute_force(spark, generate_corpus_with_duplicates(1), window=7)


def test_fingerprint_collisions_do_not_affect_results(spark):
    texts = {n: " ".join(f"w{n % 8}-{i}" for i in range(8)) for n in range(12)}
    texts |= {20 + n: f"only {n} here" for n in range(60)}
    assert_matches_brute_force(spark, texts, window=3, print_bytes=1)


def test_merges_repeated_windows_and_preserves_surrounding_whitespace(spark):
    texts = {1: "a b c d e f", 2: " x\na b c\td e f  y\n", 3: "c d e z"}
    deduped_df = substrings.remove_repeated_spans(
        create_docs_df(spark, texts), window=3
    )
    assert collect_by_doc_id(deduped_df, "text", "removed_spans") == {
        1: ("a b c d e f", []),
        2: (" x\ny\n", [(1, 6, 1, 0)]),
        3: ("z", [(0, 3, 1, 2)]),
    }


def test_reducer_processes_hot_edge_in_chunks(monkeypatch):
    monkeypatch.setattr(substrings, "_SLAB_EDGES", 3)
    config = substrings._GraphConfig(2, 0, 1, 8, 1)
    columns = ["bucket", "prints", "docs", "starts"]
    batches = (
        pa.record_batch(
            substrings._partition_edges(config, pa.array([n]), pa.array(["a b"])),
            columns,
        )
        for n in np.random.default_rng(0).permutation(20)
    )
    edges = list(substrings._reduce_edges(config, batches))
    assert len(edges) > 5
    assert sorted(n for edge in edges for n in edge[2][0].as_py()) == list(range(1, 20))


def test_substring_dedup_query_matches_brute_force_on_sample(
    spark, sample_dir, sample_texts
):
    actual = collect_by_doc_id(
        queries.substring_dedup(spark, sample_dir),
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert actual == {
        n: (
            word_counts[n],
            word_counts[n] - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for n, retained in brute_force_retained_words(sample_texts, 20).items()
    }
