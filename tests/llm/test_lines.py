"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter

from shelfwright.llm import line_postings, lines, queries
from shelfwright.session import materialize
from tests.llm.corpora import (
    Texts,
    collect_by_doc_id,
    create_docs_df,
    generate_corpus_with_duplicates,
    split_words,
)


def brute_force_remove_similar_lines(
    texts: Texts, threshold_pct: int
) -> dict[int, tuple]:
    seen, results = set(), {}

    def is_similar(left: frozenset, right: frozenset) -> bool:
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    for doc_id, text in sorted(texts.items()):
        retained_lines, removed_line_nos = [], []
        for line_no, line in enumerate((text or "").split("\n")):
            tokens = frozenset(split_words(line.lower()))
            if tokens and any(is_similar(tokens, other) for other in seen):
                removed_line_nos.append(line_no)
            else:
                retained_lines.append(line)
            seen.add(tokens)
        results[doc_id] = (text and "\n".join(retained_lines), removed_line_nos)
    return results


@pytest.mark.parametrize("vectorized", [False, True])
@pytest.mark.parametrize("percent", [80, 55])
def test_matches_brute_force_on_synthetic_corpus(spark, percent, vectorized):
    texts = generate_corpus_with_duplicates(percent)
    deduped_df = lines.remove_similar_lines(
        create_docs_df(spark, texts), percent / 100, vectorized
    )
    assert collect_by_doc_id(
        deduped_df, "text", "removed_lines"
    ) == brute_force_remove_similar_lines(texts, percent)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    actual = collect_by_doc_id(
        queries.line_dedup(spark, sample_dir), "text", "n_removed"
    )
    expected = brute_force_remove_similar_lines(sample_texts, 80)
    assert actual == {
        doc_id: (text, len(removed)) for doc_id, (text, removed) in expected.items()
    }


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    texts = {1: "a b c d e", 2: "x\nf e d c b a"}
    plans = []
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    deduped_df = materialize(queries.line_dedup(spark, str(tmp_path)), "cut")
    assert collect_by_doc_id(deduped_df, "text") == {1: ("a b c d e",), 2: ("x",)}
    assert len(plans) > 1 and not re.search(
        "InArrow|InPandas|EvalPython", "".join(plans)
    )


def test_frequency_rank_table_is_not_copied_into_rows(spark):
    lines_df = spark.createDataFrame(
        [(1, 0, [7, -7])], "doc_id long, line_no int, hashes array<int>"
    )
    signatures_df = lines._build_line_signatures(
        lines_df,
        materialize(lines._build_frequency_ranks(lines_df), "rarity"),
        Fraction(4, 5),
    )
    assert (
        " AS swaps" not in signatures_df._jdf.queryExecution().executedPlan().toString()
    )


def test_oversized_buckets_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(line_postings, "BUCKET_POSTINGS", 100)
    monkeypatch.setattr(line_postings, "OVERFULL_POSTINGS", 100)
    texts = generate_corpus_with_duplicates(7)
    deduped_df = lines.remove_similar_lines(
        create_docs_df(spark, texts), vectorized=True
    )
    assert collect_by_doc_id(
        deduped_df, "text", "removed_lines"
    ) == brute_force_remove_similar_lines(texts, 80)


def test_prunes_postings_for_lines_without_candidate_matches(spark):
    texts = ["a b c d e", "f e d c b a", "a b c x y", "a", "p q r s t"]
    rows = [(1, line_no, text) for line_no, text in enumerate(texts)]
    lines_df = spark.createDataFrame(rows, "doc_id long, line_no int, text string")
    postings_df = line_postings.promising_postings(lines_df, Fraction(4, 5))
    assert {row.line_no for row in postings_df.collect()} == {0, 1}
    assert line_postings.promising_postings(lines_df.limit(0), Fraction(4, 5)).isEmpty()
