"""Match differently named offers of the same article across sellers for price comparison.

Matching is unsupervised. A renamed offer keeps its URL, so the words added or removed reveal which
words are noise. Offers in a category whose names share all remaining words belong to one article.
This reduces matching to a group-by and avoids pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.prices import price_quantity, price_unit, price_range
from shelfwright.functions.text import all_non_empty, strip, words
from shelfwright.operators.cleaning import trim_columns
from shelfwright.operators.shapes import with_column_no_pushdown
from shelfwright.operators.skew import (
    group_by_string_keys,
    join_lookup,
    with_group_size,
)
from shelfwright.session import materialize

# Weight of the word-type prior in a word's volatility, as a pseudo-count of renamed offers.
_KIND_WEIGHT = 2


def match_products_across_sellers(
    listings: DataFrame, min_volatility: float = 0.5
) -> DataFrame:
    """Return each priced, named offer's latest record with its ``article`` and price comparison.

    ``offers`` counts the article's URLs. See ``with_premium`` for how prices are compared. A name
    consisting only of noise words keeps all of them.
    """
    priced = with_unit_price(
        trim_columns(listings).filter(all_non_empty("url", "product"))
    ).dropna(subset="price")
    # The max of this struct is the latest observation, with ties broken by lowest price.
    negated_price = (-F.col("price")).alias("saving")
    observation = F.struct("scraped_at", negated_price, "price", "unit", "category")
    offer_names = group_by_string_keys(
        priced, ["url", "product"], F.max(observation).alias("seen")
    )
    offer_names = materialize(
        offer_names.withColumn("words", F.sort_array(words("product"))), "offer-names"
    )
    offers = (
        offer_names.groupBy("url")
        .agg(F.max(F.struct("seen", "product", "words")).alias("last"))
        .select("url", "last.*")
        .select("url", "product", "seen.category", "seen.price", "seen.unit", "words")
    )
    stable_words = F.collect_list(
        F.when(F.col("volatility") < min_volatility, F.col("word"))
    )
    article_words = F.when(F.array_size(stable_words) > 0, stable_words).otherwise(
        F.collect_list("word")
    )
    normalized_names = (
        with_volatility(
            offers.select("url", F.explode("words").alias("word")), offer_names
        )
        .groupBy("url")
        .agg(F.array_join(F.sort_array(article_words), " ").alias("article"))
    )
    article_id = F.md5(F.concat_ws("|", "article", F.lower(strip("category"))))
    matched = (
        offers.drop("words")
        .join(normalized_names, "url")
        .withColumn("article_id", article_id)
    )
    return with_premium(materialize(matched, "matched"))


def with_unit_price(offers: DataFrame) -> DataFrame:
    """Parse the ``price`` text into a price per ``unit``, or null unless positive and finite."""
    unit_price = F.try_divide(price_range("price")[0], price_quantity("price"))
    parsed = with_column_no_pushdown(
        offers.withColumn("unit", price_unit("price")), "price", unit_price
    )
    price = F.col("price")
    return parsed.withColumn(
        "price", F.when((price > 0) & (price < float("inf")), price)
    )


def with_premium(matched: DataFrame) -> DataFrame:
    """Add the ``offers`` count per ``article_id`` and its ``lowest_price`` per ``unit``.

    ``premium`` is the fraction by which the offer exceeds that price. Offers with no stated unit
    are compared only with each other.
    """
    group_keys = ["article_id", "unit"]
    lowest_prices = matched.groupBy(group_keys).agg(
        F.min("price").alias("lowest_price")
    )
    joined = join_lookup(
        with_group_size(matched, ["article_id"], "offers"), lowest_prices, group_keys
    )
    return joined.withColumn("premium", F.col("price") / F.col("lowest_price") - 1)


def with_volatility(df: DataFrame, offer_names: DataFrame) -> DataFrame:
    """Add ``volatility``, the probability that renaming an offer adds or drops a ``word`` it uses.

    ``offer_names`` holds the ``words`` of each name that a ``url`` has had. Estimates for rare
    words are smoothed towards the rate for their type, such as numbers or non-Latin words.
    """
    name_variants = with_group_size(
        offer_names.select("url", "words").distinct(), ["url"], "wordings"
    )
    word_changes = (
        name_variants.filter(F.col("wordings") > 1)
        .select("url", "wordings", F.explode("words").alias("word"))
        .groupBy("url", "word")
        .agg((F.count("*") < F.max("wordings")).cast("int").alias("changed"))
    )
    # Exclude URLs where most words changed, as they now list a different product.
    renamed_urls = (
        word_changes.groupBy("url")
        .agg(F.avg("changed").alias("share"))
        .filter(F.col("share") <= 0.5)
    )
    word_stats = materialize(
        join_lookup(word_changes, renamed_urls, ["url"], "left_semi")
        .groupBy("word")
        .agg(F.sum("changed").alias("changed"), F.count("*").alias("tried")),
        "word-records",
    )
    type_rates = word_stats.groupBy(_word_type()).agg(
        F.sum("changed") / (F.sum("tried") + _KIND_WEIGHT)
    )
    prior = F.lit(0.0)
    for word_type, rate in type_rates.collect():
        prior = F.when(_word_type() == word_type, rate).otherwise(prior)
    change_count = F.zeroifnull("changed")
    offer_count = F.zeroifnull("tried")
    volatility = (change_count + _KIND_WEIGHT * prior) / (offer_count + _KIND_WEIGHT)
    joined = join_lookup(df, word_stats, ["word"], "left")
    return joined.select(*df.columns, volatility.alias("volatility"))


def _word_type() -> Column:
    """Classify ``word`` as a number, Latin script or another script."""
    word = F.col("word")
    return (
        F.when(word.rlike(r"\p{Nd}"), "number")
        .when(word.rlike(r"\p{IsLatin}"), "latin")
        .otherwise("other script")
    )
