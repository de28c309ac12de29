"""Test WAND retrieval against exhaustive scoring, and detection of injected benchmark leaks."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwright.llm import decontamination, queries, wand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.1, 0.9, 1.6, 9.0])
def test_wand_returns_exactly_the_items_above_the_threshold(threshold):
    rng = np.random.default_rng(5)
    weights = rng.random((40, 900)) ** 8 * (
        rng.random((40, 900)) < rng.random((40, 1)) ** 2 + 0.02
    )
    terms, items = np.nonzero(weights)
    postings = wand.build_postings(terms, items, weights[terms, items])
    for _ in range(10):
        query = rng.choice(40, 12, replace=False)
        scores = weights[query].sum(axis=0)
        expected = {item: scores[item] for item in np.flatnonzero(scores >= threshold)}
        assert dict(wand.retrieve(postings, query, threshold)) == pytest.approx(
            expected
        )


def test_detects_injected_leaks_regardless_of_sharding(spark):
    # The benchmark items and documents are synthetic.
    rng = random.Random(2)
    items = [
        (n, generate_text(rng, 24, 10**6), generate_text(rng, 6, 10**6))
        for n in range(9)
    ]
    items[8] = (8, generate_text(rng, 28, 10**6), "yes")
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    texts = {n: generate_text(rng, 300) for n in range(20)} | dict(
        enumerate(EDGE_CASE_TEXTS, 50)
    )
    texts |= {
        100
        + offset: f"{generate_text(rng, offset)} {item_texts[0]} {generate_text(rng, 50)}"
        for offset in range(70)
    }
    texts |= {
        30: generate_text(rng, 30_000) + " " + ", ".join(item_texts[1].upper().split()),
        31: f"{item_texts[2]}\n{generate_text(rng, 200)}\n{item_texts[3]}",
        32: " ".join(
            "other" if i % 9 == 4 else word
            for i, word in enumerate(item_texts[4].split())
        ),
        33: f"{generate_text(rng, 80)} {items[5][1]} no idea",
        34: " ".join(sorted(item_texts[6].split())),
        35: f"{generate_text(rng, 80)} {items[7][2]}",
        36: " ".join(item_texts[8].split()[5:18]),
        37: " ".join(item_texts[8].split()[5:17]),
    }
    edge_case_items = [
        items[0],
        (None, "la la la la", None),
        (20, None, None),
        (21, "one", "two"),
    ]
    docs = create_docs_df(spark, texts)
    items_df = spark.createDataFrame(items + edge_case_items, ITEMS_SCHEMA)
    rows = sorted(decontamination.find_leaks(docs, items_df).collect())
    leaks = {(row.doc_id, row.item_id): row for row in rows}
    expected_leaks = {(30, 1), (31, 2), (31, 3), (32, 4), (33, 5), (36, 8)}
    assert set(leaks) == expected_leaks | {(100 + offset, 0) for offset in range(70)}
    assert {leaks[100 + offset, 0][3:] for offset in range(70)} == {(1.0, 1.0, 1.0)}
    assert leaks[33, 5][4:] == (1.0, 0.0)
    assert 30_000 - 60 < leaks[30, 1].passage_start <= 30_000
    assert (
        sorted(decontamination.find_leaks(docs, items_df, shard_words=100).collect())
        == rows
    )


def test_detects_short_excerpts_of_long_items(spark):
    # The benchmark items and documents are synthetic.
    words = [
        [f"i{n}w{i}" for i in range(size)] for n, size in enumerate([400, 150, 900])
    ]
    words[2][300:340] = ["tick", "tock"] * 20
    items = [
        (n, " ".join(item_words[:-20]), " ".join(item_words[-20:]))
        for n, item_words in enumerate(words)
    ]
    fragmented_answer = [
        word for i in range(130, 146, 4) for word in [*words[1][i : i + 3], "other"]
    ]
    leaked = [
        (0, words[0][100:113]),
        (0, words[0][200:250]),
        (0, words[0][374:387]),
        (1, words[1][-20:]),
        (1, words[1][-10:]),
        (1, fragmented_answer),
        (2, words[2][300:313]),
    ]
    clean = [(0, words[0][100:112]), (1, words[1][-9:]), (1, fragmented_answer[:-4])]
    rng = random.Random(7)
    texts = {
        n: " ".join([generate_text(rng, 895), *excerpt, generate_text(rng, 50)])
        for n, (_, excerpt) in enumerate(leaked + clean)
    }
    leaks_df = decontamination.find_leaks(
        create_docs_df(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    scores = {(row.doc_id, row.item_id): row.score for row in leaks_df.collect()}
    assert set(scores) == {(n, item_id) for n, (item_id, _) in enumerate(leaked)}
    assert scores[0, 0] == pytest.approx(11 / 398)


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = [(1, "Who? Why? Me."), (2, "No break"), (3, None), (4, "a\nb\n")]
    items_df = decontamination.split_items(
        spark.createDataFrame(texts, "item_id long, text string")
    )
    expected = [
        (1, "Who? Why? ", "Me."),
        (2, "No break", None),
        (3, None, None),
        (4, "a\n", "b\n"),
    ]
    assert sorted(map(tuple, items_df.collect())) == expected


def test_query_flags_only_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    assert collect_by_doc_id(queries.benchmark_leaks(spark, sample_dir), "n_items") == {
        doc_id: (sum(item.casefold() in text.casefold() for item in items),)
        for doc_id, text in sample_texts.items()
    }
