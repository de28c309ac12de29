"""Classify block pages by their text, using manually labelled responses as training data.

Page structure does not help when a site uses the same templates for blocks and legitimate notices.
The model is naive Bayes, with each visible word and its preceding tag as a feature (``cue``). The
weights are kept in a DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.markup import COMMENT, HIDDEN_ELEMENT
from shelfwright.functions.text import words
from shelfwright.operators.fetches import filter_usable_fetches
from shelfwright.operators.skew import join_lookup
from shelfwright.session import materialize_measured

# Pseudo-count of pages per feature, split by class frequency, to down-weight rare features.
_SMOOTHING = 4


def classify_block_pages(
    log: DataFrame, reviews: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return each distinct usable fetch with a ``ban_score`` from 0 to 1 and a ``soft_ban`` flag.

    ``reviewed`` marks the fetches used for training. A null body is treated as empty. The result
    is empty unless the reviewed pages include both classes.
    """
    featurized = filter_usable_fetches(log).select(
        "fetch_id", "url_key", _extract_features().alias("cues")
    )
    blocked = F.col("blocked")
    pages, class_counts = materialize_measured(
        featurized.dropDuplicates(["fetch_id"]).join(reviews, "fetch_id", "left"),
        "page-cues",
        blocks=F.count_if(blocked),
        honest=F.count_if(~blocked),
    )
    features = pages.withColumn("cue", F.explode("cues"))
    reviewed_count = max(sum(class_counts.values()), 1)

    def log_likelihood(is_in_class: Column, class_count: int) -> Column:
        return F.log(
            F.count_if(is_in_class) / max(class_count, 1) + _SMOOTHING / reviewed_count
        )

    weight = log_likelihood(blocked, class_counts["blocks"]) - log_likelihood(
        ~blocked, class_counts["honest"]
    )
    weights = (
        features.dropna(subset="blocked").groupBy("cue").agg(weight.alias("weight"))
    )
    prior = F.log(F.lit((class_counts["blocks"] + 1) / (class_counts["honest"] + 1)))
    score = F.round((1 + F.tanh((prior + F.zeroifnull(F.sum("weight"))) / 2)) / 2, 4)
    return (
        join_lookup(features, weights, ["cue"], "left")
        .filter(F.lit(all(class_counts.values())))
        .groupBy("fetch_id", "url_key", blocked.isNotNull().alias("reviewed"))
        .agg(score.alias("ban_score"))
        .withColumn("soft_ban", F.col("ban_score") >= threshold)
    )


def _extract_features() -> Column:
    """Extract distinct tag-word features with numbers masked. A body without words yields ['']."""
    visible_html = F.regexp_replace(
        F.coalesce("html", F.lit("")), f"(?is)<(?:{COMMENT}|{HIDDEN_ELEMENT})", ""
    )
    segments = F.regexp_extract_all(visible_html, F.lit(r"(?:^|<[^<>]*+>)[^<]++"), 0)

    def tokenize_segment(segment: Column) -> Column:
        tag = F.lower(F.regexp_extract(segment, r"^<([^\s>]*)", 1))
        text = F.regexp_replace(
            F.regexp_replace(segment, "^<[^>]*>", ""), "[0-9]+", "0"
        )
        return F.transform(words(text), lambda word: F.concat_ws(" ", tag, word))

    features = F.array_distinct(F.flatten(F.transform(segments, tokenize_segment)))
    return F.split(F.array_join(features, ">"), ">")
