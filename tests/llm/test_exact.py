"""Test exact deduplication against a dict-based reference and reference SQL."""

from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from shelfwright.llm import exact, queries
from tests.llm.corpora import (
    ascii_lower,
    collect_by_doc_id,
    create_docs_df,
    generate_corpus_with_duplicates,
)


@pytest.mark.parametrize("key_bits", [63, 2])
def test_grouping_and_index_lookup_with_and_without_hash_collisions(
    spark, tmp_path, key_bits
):
    texts = generate_corpus_with_duplicates(9)
    groups = defaultdict(list)
    index_path = str(tmp_path / "index")
    for doc_id, text in texts.items():
        groups[ascii_lower(text)].append(doc_id)
    result_df = exact.exact_duplicates(
        create_docs_df(spark, texts), index_path, 5000, key_bits
    )
    assert collect_by_doc_id(
        result_df, "keep_id", "group_size", "kept", "text_sha256"
    ) == {
        doc_id: (
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }
    new_docs = create_docs_df(spark, {1: "oNe", 2: "never seen", 3: None})
    assert collect_by_doc_id(exact.find_indexed(new_docs, index_path), "keep_id") == {
        1: (max(groups["one"]),),
        3: (max(groups[""]),),
    }


def test_shuffles_only_texts_that_share_a_hash_key(spark, monkeypatch):
    shuffled_texts = []
    original_with_bucket = exact._with_bucket

    def spy_with_bucket(entries, path):
        shuffled_texts.extend(
            row.text for row in entries.select("text").dropna().collect()
        )
        return original_with_bucket(entries, path)

    monkeypatch.setattr(exact, "_with_bucket", spy_with_bucket)
    texts = {n: f"text {n}" for n in range(50)}
    result_df = exact.exact_duplicates(
        create_docs_df(spark, texts).union(create_docs_df(spark, {99: "TEXT 7"}))
    )
    assert collect_by_doc_id(result_df, "keep_id") == {n: (n,) for n in texts} | {
        7: (99,),
        99: (99,),
    }
    assert shuffled_texts == [b"text 7"] * 2


def test_directory_doubling_splits_only_oversized_buckets():
    buckets = exact.split_oversized_buckets(
        np.array([1, 1, 1, 1, 2, 2, 4, 4]), capacity=4
    )
    assert [bin(n)[3:] for n in buckets] == [
        "0",
        "0",
        "0",
        "0",
        "10",
        "10",
        "110",
        "111",
    ]
    assert len(exact.split_oversized_buckets(np.ones(8), capacity=8)) == 1


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_duplicates(spark, sample_dir).collect())
    ) == sorted(expected)
