"""Classify products into the category tree using rules learned from their names.

The model is a decision list (Yarowsky, 1994). A rule records how often a unigram or bigram feature
(``cue``) co-occurs with a label, and a label's score is that of its strongest rule. The top labels
for a name are therefore among the top labels for its features. As a result, a common word never
joins a product to every label, and the model remains a DataFrame for any number of labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import words
from shelfwright.models.examples import offer_descriptions
from shelfwright.operators.skew import top_n_per_group, join_lookup

# Pseudo-count of negative examples per feature, to lower the confidence of rare features.
_SMOOTHING = 2


def predict_category(listings: DataFrame) -> DataFrame:
    """Predict the category of each new or uncategorized product name, with a confidence score."""
    descriptions = offer_descriptions(listings, "product", "category").dropna(
        subset="product"
    )
    is_new = F.col("is_new")
    category = F.col("category")
    training_df = descriptions.filter(~is_new & category.isNotNull())
    inference_df = descriptions.filter(is_new | category.isNull())
    rules = learn_rules(training_df, [], "category", 1)
    return apply_rules(inference_df, rules, ["url", "product"], [], 1).select(
        "url", "product", F.col("label").alias("predicted_category"), "confidence"
    )


def suggest_leaf_tags(listings: DataFrame, count: int = 3) -> DataFrame:
    """Suggest the top ``count`` leaf categories per new URL from those seen in its sub-category."""
    scope = ["sub_category"]
    descriptions = offer_descriptions(
        listings, "product", "sub_category", "sub_sub_category"
    ).dropna(subset=["product", "sub_category"])
    training_df = descriptions.filter(~F.col("is_new")).dropna(
        subset="sub_sub_category"
    )
    rules = learn_rules(training_df, scope, "sub_sub_category", count)
    return apply_rules(
        descriptions.filter("is_new"), rules, ["url"], scope, count
    ).select(
        "url",
        "sub_category",
        F.col("rank").alias("suggestion_rank"),
        F.col("label").alias("suggested_leaf"),
    )


def learn_rules(
    examples: DataFrame, scope: Sequence[str], label_column: str, count: int
) -> DataFrame:
    """Return the ``count`` most frequent labels per scope and feature, with a ``confidence``."""
    feature_keys = [*scope, "cue"]
    label_counts = (
        examples.select(
            *scope,
            F.col(label_column).alias("label"),
            F.explode(_extract_features()).alias("cue")
        )
        .groupBy(*feature_keys, "label")
        .agg(F.count("*").alias("votes"))
    )
    totals = label_counts.groupBy(*feature_keys).agg(F.sum("votes").alias("all_votes"))
    top_labels = top_n_per_group(
        label_counts, feature_keys, [F.desc("votes"), "label"], count, "rank"
    )
    confidence = F.col("votes") / (F.col("all_votes") + _SMOOTHING)
    return join_lookup(top_labels, totals, feature_keys).select(
        *feature_keys, "label", confidence.alias("confidence")
    )


def apply_rules(
    products: DataFrame,
    rules: DataFrame,
    id_columns: Sequence[str],
    scope: Sequence[str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` labels per ``id_columns`` key and scope, with their ``rank``."""
    group_keys = [*id_columns, *scope]
    features = products.select(*group_keys, F.explode(_extract_features()).alias("cue"))
    scored = (
        join_lookup(features, rules, [*scope, "cue"])
        .groupBy(*group_keys, "label")
        .agg(F.max("confidence").alias("confidence"))
    )
    return top_n_per_group(
        scored, group_keys, [F.desc("confidence"), "label"], count, "rank"
    )


def _extract_features() -> Column:
    """Extract unigrams, bigrams and an empty feature that falls back to the most common labels."""
    normalized_name = F.array_join(words("product"), " ")
    bigrams = F.regexp_extract_all(
        normalized_name, F.lit("(?<![^ ])(?=([^ ]+ [^ ]+))"), 1
    )
    return F.array_append(F.concat(words("product"), bigrams), "")
