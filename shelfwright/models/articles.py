"""Match offers across sellers using a vocabulary learned from manually labelled pairs.

Matching pairs reveal synonyms, such as the trade names of a material, and noise words that carry
no meaning. The terms left after mapping synonyms and removing noise are a name's *traits*. Offers
with the same traits belong to one article. An offer missing one trait also matches if exactly one
article in its category completes it. Both steps are lookups, which avoids pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import strip, words
from shelfwright.models.matching import with_premium, with_unit_price
from shelfwright.operators.skew import top_n_per_group, join_lookup
from shelfwright.session import materialize

# A term is noise if it is on only one side in more than this share of its matching pairs.
_MAX_VOLATILITY = 0.5
# Minimum share of those one-sided pairs in which another term must replace it to be a synonym.
_MIN_AGREEMENT = 0.7
# Pseudo-count of pairs in which a term is stable, so that rare terms default to being traits.
_SMOOTHING = 2
# Names with fewer traits are too ambiguous to infer a missing one.
_MIN_TRAITS = 4


def match_seller_offers(offers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each offer with its ``article_id``, the article's ``traits`` and a price comparison.

    ``reviews`` has ``offer_a``, ``offer_b`` and ``same_article``; repeated reviews of a pair are
    resolved by majority vote. An offer without traits is treated as a separate article.
    """
    terms = materialize(
        offers.select("offer_id", _normalize_terms(F.col("product")).alias("terms")),
        "terms",
    )
    pairs = materialize(_build_matching_pairs(terms, reviews), "matching-pairs")
    offer_terms = terms.select("offer_id", F.explode("terms").alias("term"))
    vocabulary = materialize(_build_vocabulary(offer_terms, pairs), "vocabulary")
    traits = join_lookup(offer_terms, vocabulary, ["term"]).groupBy("offer_id")
    traits = traits.agg(F.sort_array(F.collect_set("trait")).alias("traits"))
    scoped = offers.withColumn("scope", F.lower(strip("category")))
    enriched = scoped.join(traits, "offer_id", "left")
    enriched = materialize(with_unit_price(enriched), "described-offers")

    join_keys = ["scope", "traits"]
    completions = _find_trait_completions(
        enriched.select(join_keys).dropna(subset="traits").distinct()
    )
    traits_text = F.array_join(F.coalesce("completed", "traits"), " ")
    article_key = F.coalesce(traits_text, F.concat(F.lit("#"), "offer_id"))
    article_id = F.md5(F.concat_ws("|", article_key, "scope")).alias("article_id")
    matched = join_lookup(enriched, completions, join_keys, "left").select(
        "offer_id",
        "seller",
        "product",
        "price",
        "unit",
        article_id,
        traits_text.alias("traits"),
    )
    return with_premium(materialize(matched, "matched"))


def _normalize_terms(name: Column) -> Column:
    """Tokenize a name, strip plural suffixes, and normalize codes, initials and sizes."""
    size_pattern = r"(?<![\w.])([0-9]{1,9}(?:\.[0-9]+)?) ?([cm])m\b"

    def to_millimetres(size_text: Column) -> Column:
        number = F.regexp_extract(size_text, size_pattern, 1).cast("double")
        return F.format_string(
            "%.1fmm", number * F.when(size_text.contains("c"), 10).otherwise(1)
        )

    sizes = F.transform(
        F.regexp_extract_all(F.lower(name), F.lit(size_pattern), 0), to_millimetres
    )
    text = F.regexp_replace(F.lower(name), size_pattern, "|")
    text = F.regexp_replace(text, r"\b([a-z]{1,2})[ -]([0-9]{2,})\b", "$1$2")
    text = F.regexp_replace(text, r"(?<=[a-z]{3})(?:es|e|s)\b|(?<=\b[a-z])\.", "")
    return F.array_union(words(text), sizes)


def _build_matching_pairs(terms: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``terms`` and ``other`` terms of each matching pair, in both directions."""
    pair_keys = [
        F.least("offer_a", "offer_b").alias("a"),
        F.greatest("offer_a", "offer_b").alias("b"),
    ]
    votes = reviews.groupBy(*pair_keys).agg(
        F.avg(F.col("same_article").cast("int")).alias("share")
    )
    pairs = join_lookup(
        votes.filter(F.col("share") > 0.5), terms.toDF("a", "terms"), ["a"]
    )
    pairs = join_lookup(pairs, terms.toDF("b", "other"), ["b"]).dropna()
    return pairs.select("terms", "other").union(pairs.select("other", "terms"))


def _build_vocabulary(offer_terms: DataFrame, pairs: DataFrame) -> DataFrame:
    """Map each ``term`` to its canonical ``trait``, excluding noise words and misspellings.

    A term without digits that occurs in only one offer is treated as a misspelling.
    """
    pair_terms = pairs.select(F.explode("terms").alias("term"), "terms", "other")
    is_one_sided = ~F.array_contains("other", F.col("term"))
    pair_counts = pair_terms.groupBy("term").agg(
        F.count("*").alias("seen"), F.count_if(is_one_sided).alias("alone")
    )
    # A pair with the term on both sides is counted twice in "seen".
    volatility = F.col("alone") / ((F.col("seen") + F.col("alone")) / 2 + _SMOOTHING)
    offer_counts = offer_terms.groupBy("term").agg(F.count("*").alias("offers"))
    term_stats = offer_counts.join(
        pair_counts.withColumn("volatility", volatility), "term", "left"
    )

    replacement = F.explode(F.array_except("other", "terms")).alias("trait")
    substitutions = pair_terms.filter(is_one_sided).select("term", replacement)
    candidates = join_lookup(
        substitutions.groupBy("term", "trait").count(), term_stats, ["term"]
    )
    candidates = join_lookup(
        candidates, offer_counts.toDF("trait", "trait_offers"), ["trait"]
    ).filter(
        (F.col("count") >= _MIN_AGREEMENT * (F.col("alone") + _SMOOTHING))
        & (F.col("trait_offers") > F.col("offers"))
    )
    top_candidates = top_n_per_group(
        candidates, ["term"], [F.desc("count"), "trait"], 1, "rank"
    )
    synonyms = materialize(top_candidates.select("term", "trait"), "synonyms")
    # A canonical term is always a trait, even if its synonyms inflate its volatility.
    canonical_terms = synonyms.withColumn("term", F.col("trait")).distinct()
    term_mapping = synonyms.union(
        canonical_terms.join(synonyms.select("term"), "term", "anti")
    )
    is_trait = F.col("trait").isNotNull() | (
        F.zeroifnull("volatility") <= _MAX_VOLATILITY
    )
    has_valid_spelling = (F.col("offers") > 1) | F.col("term").rlike("[0-9]")
    valid_terms = term_stats.join(term_mapping, "term", "left").filter(
        is_trait & has_valid_spelling
    )
    return valid_terms.select("term", F.coalesce("trait", "term").alias("trait"))


def _find_trait_completions(trait_sets: DataFrame) -> DataFrame:
    """Map ``traits`` to the ``completed`` superset with one more trait, if unique in the scope."""
    supersets = trait_sets.filter(F.size("traits") > _MIN_TRAITS).withColumnRenamed(
        "traits", "completed"
    )
    subsets = supersets.withColumn("left_out", F.explode("completed")).withColumn(
        "traits", F.array_remove("completed", F.col("left_out"))
    )
    return (
        subsets.groupBy("scope", "traits")
        .agg(F.min("completed").alias("completed"), F.count("*").alias("ways"))
        .filter(F.col("ways") == 1)
    )
