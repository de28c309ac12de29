"""Predefined queries over a data directory, and the settings they share with the pipeline.

Queries that can be expressed in SQL are followed by the equivalent DuckDB statement.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import (
    decontamination,
    exact,
    jaccard,
    lines,
    packing,
    privacy,
    quality,
    substrings,
)
from shelfwright.session import apply_defaults

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the library's default session settings and read ``<name>.parquet``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def is_held_out() -> Column:
    """Check whether ``doc_id`` belongs to the 20% holdout set used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return per-document word counts and a hash of the retained text."""
    deduped_docs = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return deduped_docs.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with the maximum score and overlaps."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        docs, read_benchmark_items(spark, data_dir)
    ).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        *(
            F.coalesce(F.array_max(f"leaks.{metric}"), F.lit(0.0)).alias(metric)
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ID checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.pack_documents(docs, get_tokenizer_path(), END_ID).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.near_duplicates(docs, shingle_words=3, threshold=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = quality.score_quality(docs, train_quality_model(spark, data_dir))
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, a hash of the PII spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return privacy.sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*privacy.PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and report which were removed from each document."""
    docs = read_table(spark, data_dir, "documents")
    return lines.remove_similar_lines(docs).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW same AS (PARTITION BY text)
"""
