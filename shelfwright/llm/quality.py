"""Scores document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document-level features. Spark aggregates the
moments of all labelled documents. The Cholesky factors of the two small covariance matrices are
computed once on the driver and serialised with the scoring tasks.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import arrays, corpus
from shelfwright.llm.words import ngram_hashes, ngram_starts, split_words
from shelfwright.session import materialize, drop_scratch_tables

# Each pattern defines a feature: the fraction of words that match it.
_WORD_PATTERNS = {
    "shouted": r"\p{Lu}{2}",
    "symbolic": r"[^\pL\pN\pM]{2}|^[^\pL\pN]+$",
    "sentence_end": r"[\pL\pN][.!?]$",
    "short": r"^\pL{1,3}$",
}
FEATURE_NAMES = (
    "words",
    "brevity",
    "word_length",
    "variety",
    "repeats",
    *_WORD_PATTERNS,
)
_MOMENT_MATRIX_DIM = len(FEATURE_NAMES) + 1


class QualityModel(NamedTuple):
    """The mean, inverse Cholesky factor and constant term for each of classes 0 and 1.

    The constant is the log prior minus half the log determinant of the covariance.
    """

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1, from the difference in log densities."""
        log_density_0, log_density_1 = (
            constant - np.square((features - mean) @ whitener.T).sum(axis=1) / 2
            for mean, whitener, constant in zip(*self)
        )
        return (1 + np.tanh((log_density_1 - log_density_0) / 2)) / 2


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, shrinkage: float = 0.2
) -> QualityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    diagonal of the overall covariance by ``shrinkage``. Other label values are ignored, repeated
    labels are deduplicated, and documents with conflicting labels are dropped. If either class has
    no examples, the model predicts the smoothed prior of class 1 for every text.
    """
    valid_labels = materialize(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter(F.col("label") == F.col("highest")),
        "verdicts",
    )
    texts = corpus.select_texts(corpus.documents(docs))
    examples = texts.join(corpus.join_side(valid_labels, 24), "doc_id")
    moments = corpus.map_chunks(
        examples.select("label", "text"), _compute_moments, "cell int, sum double"
    )
    sums = np.zeros(2 * _MOMENT_MATRIX_DIM * _MOMENT_MATRIX_DIM)
    for cell, total in moments.groupBy("cell").sum("sum").collect():
        sums[cell] = total
    drop_scratch_tables(valid_labels)
    return _fit_discriminant(
        sums.reshape(2, _MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM), pooling, shrinkage
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text, and null is treated as an empty string. See ``corpus`` for
    the handling of ID edge cases and other columns. Empty input produces empty output.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(extract_text_features(texts.fill_null(""))))

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    score_udf = F.arrow_udf(score, "double").asNondeterministic()
    scored_docs = corpus.documents(docs).withColumn("score", score_udf("text"))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, in ``FEATURE_NAMES`` order.

    Counts are log-transformed and proportions use the arcsine square root transform.
    """
    words = split_words(texts)
    word_text_indices = arrays.parent_indices(words.bounds)
    word_counts = np.diff(words.bounds)
    count_per_text = partial(np.bincount, minlength=len(texts))

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return count_per_text(
            word_text_indices, word_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    def count_distinct(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        packed_pairs = np.sort(
            text_indices.astype(np.int64) << 40 | values.astype(np.int64)
        )
        return count_per_text(packed_pairs[arrays.run_offsets(packed_pairs)[:-1]] >> 40)

    def arcsine_transform(counts: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt((counts + 0.375) / (word_counts + 0.75)))

    starts, ngram_text_indices = ngram_starts(words.bounds, 4)
    ngrams = ngram_hashes(words.codes.astype(np.uint64), 4)[starts] >> 24
    pattern_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_PATTERNS.values()
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            1 / np.sqrt(1 + word_counts),
            np.log1p(
                sum_per_text(pc.utf8_length(words.vocabulary))
                / np.maximum(word_counts, 1)
            ),
            arcsine_transform(count_distinct(word_text_indices, words.codes)),
            arcsine_transform(
                count_per_text(ngram_text_indices)
                - count_distinct(ngram_text_indices, ngrams)
            ),
            *(arcsine_transform(sum_per_text(mask)) for mask in pattern_masks),
        ]
    )


def _compute_moments(labels: pa.Array, texts: pa.Array) -> corpus.Columns:
    """Return the flattened moment matrix of each class: its count, sums and sums of products."""
    design_matrix = np.column_stack([np.ones(len(texts)), extract_text_features(texts)])
    rows_by_class = (design_matrix[labels.to_numpy() == label] for label in (0, 1))
    flat_moments = np.ravel([class_rows.T @ class_rows for class_rows in rows_by_class])
    return [np.arange(len(flat_moments)), flat_moments]


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    n_features = len(FEATURE_NAMES)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            np.zeros((2, n_features)), np.zeros((2, n_features, n_features)), log_priors
        )

    def compute_covariance(sums: np.ndarray) -> np.ndarray:
        mean = sums[0, 1:] / sums[0, 0]
        return sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    class_covs = np.array([compute_covariance(sums) for sums in moments])
    blended_covs = (1 - pooling) * class_covs + pooling * np.average(
        class_covs, axis=0, weights=counts
    )
    diagonal_cov = np.diag(np.diag(compute_covariance(moments.sum(axis=0))))
    shrunk_covs = (
        (1 - shrinkage) * blended_covs
        + shrinkage * diagonal_cov
        + 1e-9 * np.eye(n_features)
    )
    cholesky_factors = np.linalg.cholesky(shrunk_covs)
    half_log_determinants = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
        axis=1
    )
    means = moments[:, 0, 1:] / counts[:, None]
    return QualityModel(
        means, np.linalg.inv(cholesky_factors), log_priors - half_log_determinants
    )
