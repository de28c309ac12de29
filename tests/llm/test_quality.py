"""Test the quality classifier against the reference formula and held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_scores_match_inverse_covariance_reference(spark):
    rng = random.Random(6)
    texts = {
        n: generate_text(rng, rng.randrange(5, 90), 40 if n % 3 == 0 else 90)
        for n in range(150)
    }
    labels = [(n, int(n % 3 > 0)) for n in texts]
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 150))
    edge_case_labels = [
        labels[0],
        (150, 0),
        (150, 1),
        (151, None),
        (152, 7),
        (None, 1),
        (9999, 0),
    ]
    docs_df = create_docs_df(spark, texts)
    model = quality.fit_quality(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
        0.2,
        0.1,
    )

    features = quality.extract_text_features(
        pa.array([text or "" for text in texts.values()])
    )
    features_by_class = [
        features[[n for n, label in labels if label == target]] for target in (0, 1)
    ]
    pooled_cov = (
        sum(
            len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
        )
        / 150
    )
    log_scores = []
    for samples in features_by_class:
        blended_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        shrunk_cov = 0.9 * blended_cov + np.diag(
            0.1 * features[:150].var(axis=0) + 1e-9
        )
        deviations = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        log_scores.append(
            np.log(len(samples) + 1)
            - (mahalanobis_sq + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    expected = np.exp(log_scores[1] - np.logaddexp(*log_scores))
    actual = collect_by_doc_id(quality.score_quality(docs_df, model), "score")
    assert [actual[n][0] for n in texts] == pytest.approx(expected, abs=1e-6)


def test_single_class_model_predicts_smoothed_prior(spark):
    docs_df = create_docs_df(spark, {1: "a b", 2: "c", 3: None})
    model = quality.fit_quality(
        docs_df, spark.createDataFrame([(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    scores = collect_by_doc_id(
        quality.score_quality(docs_df, model), "score", "predicted"
    )
    assert list(scores.values()) == [(pytest.approx(0.75), 1)] * 3


def test_held_out_accuracy(spark, large_sample_dir):
    scores_df = queries.quality_scores(spark, large_sample_dir)
    labelled_df = scores_df.join(
        queries.read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    pairs = np.array(
        labelled_df.filter("held_out").select("quality", "predicted").collect()
    )
    assert len(pairs) > 500
    assert np.mean(pairs[:, 0] == pairs[:, 1]) > 0.95
    assert pairs[pairs[:, 0] == 1, 1].mean() > 0.98
    assert pairs[pairs[:, 0] == 0, 1].mean() < 0.25
