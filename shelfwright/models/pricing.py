"""Estimate missing offer prices from product names and categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.prices import log_price
from shelfwright.functions.text import words
from shelfwright.models.examples import offer_descriptions
from shelfwright.operators.cleaning import parse_prices
from shelfwright.operators.prices import compute_median_prices
from shelfwright.operators.skew import broadcast_if_small, join_lookup
from shelfwright.session import materialize, materialize_measured, drop_scratch_tables

# A price far from its estimate is probably a parsing error, so clip the ratio at a factor of e.
_GREATEST_PULL = 1.0
_LARGEST_LOG_PRICE = 700.0
_LEVELS = ("sub_category", "category")
# Pseudo-count of offers with zero residual, to shrink the effects of rare features.
_DOUBT = 10
# Split an offer's features across rows, with one row per this many descriptions.
_DESCRIPTIONS_PER_ROW = 64


def estimate_prices(listings: DataFrame, steps: int = 4) -> DataFrame:
    """Return the ``listed_price`` and ``estimated_price`` of each new or never-priced URL.

    The baseline is the median price of the offer's sub-category, or of the nearest parent level
    that has one, averaged over all its placements. Medians are robust to price parsing errors.
    It is then refined in ``steps`` boosting iterations using the offer's features (``cues``): the
    words of all its names, and its leaf categories.
    """
    price = F.col("price")
    descriptions = offer_descriptions(
        listings, *_LEVELS, "sub_sub_category", "product", "price"
    )
    descriptions = materialize(parse_prices(descriptions), "offer-texts")
    offers = descriptions.groupBy("url", "is_new").agg(
        F.min(F.when(price > 0, price)).alias("price"),
        F.ceil(F.count("*") / _DESCRIPTIONS_PER_ROW).alias("parts"),
    )
    is_known = (~F.col("is_new") & price.isNotNull()).alias("is_known")
    offers = _with_surrogate_key(
        offers.select("url", "price", is_known, "parts"), "offer"
    )
    enriched = materialize(
        join_lookup(descriptions.drop("price", "is_new"), offers, ["url"]).drop("url"),
        "described",
    )
    drop_scratch_tables(descriptions)
    placements = enriched.select("offer", "price", "is_known", *_LEVELS).distinct()
    baselines = _with_price_level(materialize(placements, "placements"))
    level = F.avg(_quantize(F.col("level"))).alias("level")
    fitted = materialize(
        baselines.groupBy("offer", "price", "is_known").agg(level), "levelled"
    )

    features, feature_count = _encode_features(enriched)
    checkpoint = fitted
    for _ in range(steps):
        adjustments, step_size = _pull_by_cues(fitted, features, feature_count)
        drop_scratch_tables(checkpoint)
        updated_level = (F.col("level") + step_size * F.col("pull")).alias("level")
        checkpoint = adjustments
        fitted = adjustments.select("offer", "price", "is_known", updated_level)
    drop_scratch_tables(enriched, features)
    estimate = F.exp(F.least("level", F.lit(_LARGEST_LOG_PRICE))).alias(
        "estimated_price"
    )
    estimates = fitted.filter(~F.col("is_known")).select("offer", estimate)
    estimated_offers = offers.filter(~F.col("is_known")).join(estimates, "offer")
    return estimated_offers.select(
        "url", price.alias("listed_price"), "estimated_price"
    )


def _with_surrogate_key(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the rows with a numeric surrogate key, which is cheaper to shuffle than text."""
    return materialize(
        rows.withColumn(name, F.monotonically_increasing_id()), f"{name}-numbers"
    )


def _encode_features(descriptions: DataFrame) -> tuple[DataFrame, int]:
    """Return each offer's distinct feature IDs (``cues``), materialized, and the feature count."""
    leaf = F.concat(F.lit("leaf:"), "sub_sub_category")
    tokens = F.array_compact(
        F.array_append(words(F.coalesce("product", F.lit(""))), leaf)
    )
    names = descriptions.select(
        "offer", "parts", "product", "sub_sub_category"
    ).distinct()
    offer_tokens = materialize(
        names.select("offer", "parts", F.explode(tokens).alias("text")), "uses"
    )
    vocabulary = _with_surrogate_key(offer_tokens.select("text").distinct(), "cue")
    feature_count, size_bytes = vocabulary.agg(
        F.count("*"), F.sum(F.octet_length("text") + 32)
    ).first()
    feature_sets = (
        join_lookup(
            offer_tokens, broadcast_if_small(vocabulary, size_bytes or 0), ["text"]
        )
        .groupBy("offer", F.pmod(F.xxhash64("cue"), "parts"))
        .agg(F.collect_set("cue").alias("cues"))
    )
    features = materialize(feature_sets.select("offer", "cues"), "cues")
    drop_scratch_tables(offer_tokens, vocabulary)
    return features, feature_count


def _clip_log_ratio(log_ratio: Column) -> Column:
    return _quantize(
        F.least(F.greatest(log_ratio, F.lit(-_GREATEST_PULL)), F.lit(_GREATEST_PULL))
    )


def _quantize(value: Column) -> Column:
    """Round to a binary fraction so that sums do not depend on task completion order."""
    return F.rint(value * 2**20) / 2**20


def _with_price_level(offers: DataFrame) -> DataFrame:
    """Add ``level``, the log median price of the offer's most specific group with training data."""
    training_df = offers.filter("is_known").withColumn("everything", F.lit(""))
    group_prices = training_df.unpivot(
        "price", [*_LEVELS, "everything"], "tier", "name"
    ).dropna()
    tier = F.col("tier")
    log_median = log_price("lower_median")
    medians, metrics = materialize_measured(
        compute_median_prices(group_prices, ["tier", "name"]),
        "price-levels",
        level=F.max(F.when(tier == "everything", log_median)),
    )
    for name in _LEVELS:
        tier_medians = (
            medians.filter(tier == name)
            .select("name", log_median)
            .toDF(name, f"{name}_level")
        )
        offers = join_lookup(offers, tier_medians, [name], "left")
    level = F.coalesce(*(f"{name}_level" for name in _LEVELS), F.lit(metrics["level"]))
    return offers.withColumn("level", level).dropna(subset="level")


def _pull_by_cues(
    offers: DataFrame, cues: DataFrame, distinct_cues: int
) -> tuple[DataFrame, float]:
    """Materialize the offers with a boosting adjustment (``pull``) and fit its step size.

    A feature's effect is the smoothed mean residual of the training offers that have it. Effects
    remain in a DataFrame for any number of features. The step size prevents double-counting of
    correlated features.
    """
    error = F.col("error")
    adjustment = F.col("pull")
    feature = F.explode("cues").alias("cue")
    residual = F.when(
        F.col("is_known"), _clip_log_ratio(log_price("price") - F.col("level"))
    )
    offers = offers.withColumn("error", residual)
    effects = (
        join_lookup(cues, offers.select("offer", error).dropna(), ["offer"])
        .select(feature, error)
        .groupBy("cue")
        .agg(_quantize(F.sum(error) / (F.count("*") + _DOUBT)).alias("effect"))
    )
    effects = broadcast_if_small(effects, 24 * distinct_cues)
    offer_effects = join_lookup(cues.select("offer", feature), effects, ["cue"])
    adjustments = offer_effects.groupBy("offer").agg(F.sum("effect").alias("pull"))
    offer_adjustments, metrics = materialize_measured(
        offers.join(adjustments, "offer", "left").withColumn(
            "pull", _clip_log_ratio(F.zeroifnull(adjustment))
        ),
        "pulls",
        agreement=F.zeroifnull(F.sum(_quantize(adjustment * error))),
        spread=F.zeroifnull(
            F.sum(F.when(F.col("is_known"), _quantize(adjustment * adjustment)))
        ),
    )
    return offer_adjustments, (metrics["agreement"] + _DOUBT) / (
        metrics["spread"] + _DOUBT
    )
