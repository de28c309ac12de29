"""Test every operator with null and duplicate IDs, conflicting column names, and empty input."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import (
    decontamination,
    exact,
    jaccard,
    lines,
    packing,
    privacy,
    quality,
    queries,
    substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    with_conflicting_columns,
)


def flag_leaks(docs: DataFrame) -> DataFrame:
    items_df = docs.select(F.col("doc_id").alias("item_id"), "text")
    return decontamination.flag_contaminated(
        docs, decontamination.split_items(items_df)
    )


def score(docs: DataFrame) -> DataFrame:
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return quality.score_quality(docs, quality.fit_quality(docs, labels_df))


def pack(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, queries.get_tokenizer_path(), 2)


# Each case is (operator, output column, expected values for doc_id 1 to 4).
CASES = [
    (substrings.remove_repeated_spans, "n_words", [3, 3, 0, 0]),
    (flag_leaks, "contaminated", [True, True, False, False]),
    (pack, "doc_tokens", [4, 4, 1, 1]),
    (jaccard.near_duplicates, "component_id", [1, 1, 3, 4]),
    (score, "predicted", [1, 1, 1, 1]),
    (privacy.sanitize, "spans", [[], [], [], []]),
    (lines.remove_similar_lines, "text", ["x y z", "", None, ""]),
    (
        partial(lines.remove_similar_lines, vectorized=True),
        "text",
        ["x y z", "", None, ""],
    ),
    (exact.exact_duplicates, "keep_id", [2, 2, 4, 4]),
]


@pytest.mark.parametrize("operator, column, values", CASES)
def test_handles_edge_case_rows_and_empty_input(spark, operator, column, values):
    docs = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, "doc_id int, text string")
    )
    result_df = operator(docs)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert collect_by_doc_id(result_df, column) == {
        doc_id: (value,) for doc_id, value in enumerate(values, 1)
    }
    empty_result_df = operator(docs.limit(0))
    assert (empty_result_df.dtypes, empty_result_df.count()) == (result_df.dtypes, 0)
