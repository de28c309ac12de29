"""Detect block pages that return a success status and never mention a CAPTCHA.

Training labels come from the log itself: explicitly blocked responses are positive examples, and
pages with cards, a directory or embedded state are negative examples. The model scores the
remaining pages, which have a usable status but no such content.
"""

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.markup import Selector
from shelfwright.functions.urls import url_key
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators.fetches import fetch_label
from shelfwright.operators.skew import join_lookup
from shelfwright.session import materialize, materialize_measured

_FEATURES = ("length", "links", "headings", "shrinkage", "sharing_pages")


def detect_soft_bans(
    log: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, threshold: float = 0.5
) -> DataFrame:
    """Return each usable fetch without recognized content, with a ``ban_score`` from 0 to 1.

    ``soft_ban`` marks fetches that should be retried. The features describe a body's structure
    rather than its text, so they generalize to unseen block pages. A null body is treated as
    empty. The result is empty unless the log has examples of both classes.
    """
    kind = F.col("kind")
    bodies, class_counts = materialize_measured(
        _with_features(materialize(_summarize_bodies(log, layout), "bodies")),
        "ban-features",
        blocked=F.count_if(kind == "blocked"),
        real=F.count_if(kind == "real"),
    )
    unlabelled = bodies.filter(kind == "doubtful")
    if all(class_counts.values()):
        # Give both classes the same total weight to correct for class imbalance.
        weight = F.when(kind == "blocked", 1 / class_counts["blocked"]).otherwise(
            1 / class_counts["real"]
        )
        score = _fit_logistic_regression(
            bodies.filter(kind != "doubtful"), kind == "blocked", weight
        )
    else:
        unlabelled = unlabelled.limit(0)
        score = F.lit(0.0)
    scored = unlabelled.select(
        "fetch_id", "url_key", "fetched_at", score.alias("ban_score")
    )
    return scored.withColumn("soft_ban", F.col("ban_score") >= threshold)


def _fit_logistic_regression(
    examples: DataFrame, label: Column, weight: Column
) -> Column:
    """Fit a logistic regression and return its probability as a native expression."""
    features = array_to_vector(F.array(*_FEATURES)).alias("features")
    training_df = examples.select(
        features, label.cast("double").alias("label"), weight.alias("weight")
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        training_df
    )
    terms = (
        F.col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 4)


def _summarize_bodies(log: DataFrame, layout: SiteLayout) -> DataFrame:
    """Return the class (``kind``) and body metrics of each distinct blocked or usable fetch."""
    html = F.col("html")
    has_content = (
        _has_similar_start_tag(layout.card)
        | _has_similar_start_tag(layout.directory)
        | html.contains(layout.state_marker)
    )
    kind = F.when(F.col("label") == "blocked", "blocked").when(has_content, "real")

    def count_tags(tag: str) -> Column:
        return F.regexp_count(html, F.lit(rf"(?i)<{tag}[\s>]"))

    return (
        log.fillna("", ["html"])
        .withColumn("label", fetch_label())
        .filter(F.col("label").isin("ok", "blocked"))
        .select(
            "fetch_id",
            url_key("url").alias("url_key"),
            "fetched_at",
            kind.otherwise("doubtful").alias("kind"),
            F.log1p(F.octet_length(html)).alias("length"),
            F.log1p(count_tags("a")).alias("links"),
            F.log1p(count_tags("h[1-6]")).alias("headings"),
            F.xxhash64(F.regexp_replace(html, "[0-9]+", "")).alias("template"),
        )
        .distinct()
    )


def _has_similar_start_tag(selector: Selector) -> Column:
    """Check for a start tag that roughly matches the selector, which suffices for labelling."""
    class_pattern = r"\s+".join(map(re.escape, selector.classes.split()))
    return F.col("html").rlike(
        rf"<(?i:{re.escape(selector.tag)})\b[^<>]*\b{class_pattern}\b"
    )


def _with_features(bodies: DataFrame) -> DataFrame:
    """Add the log-length gap to the page's longest body and the log page count per template."""
    max_lengths = bodies.groupBy("url_key").agg(F.max("length").alias("longest"))
    template_counts = bodies.groupBy("template").agg(
        F.log(F.count_distinct("url_key")).alias("sharing_pages")
    )
    joined = join_lookup(
        join_lookup(bodies, max_lengths, ["url_key"]), template_counts, ["template"]
    )
    return joined.withColumn("shrinkage", F.col("longest") - F.col("length"))
