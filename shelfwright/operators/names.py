"""Product name analysis: frequent tokens and near-duplicate detection by Jaccard similarity."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.text import words
from shelfwright.operators.skew import join_lookup, salted_join, with_group_size
from shelfwright.session import materialize


def frequent_name_words(products: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return exact counts of the words in at least ``min_share`` of a category's product names."""
    # Append an empty sentinel token to every name; its count gives the category size.
    name_tokens = F.array_append(words(F.coalesce("product", F.lit(""))), "")
    token_counts = (
        products.select("category", F.explode(name_tokens).alias("word"))
        .groupBy("category", "word")
        .agg(F.count("*").alias("products"))
    )
    category_sizes = token_counts.groupBy("category").agg(
        F.max("products").alias("category_products")
    )
    frequency = F.when(F.col("word") != "", F.col("products"))
    is_frequent = _meets_threshold(
        frequency, F.col("category_products"), Fraction(str(min_share))
    )
    return join_lookup(token_counts, category_sizes, ["category"]).filter(is_frequent)


def find_similar_product_names(
    products: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Find name pairs within a sub-category with Jaccard similarity of at least ``min_similarity``.

    The search is exact. It compares distinct token sets, then joins the names back to the matches.
    """
    if not 0 < min_similarity < 1:
        raise ValueError("min_similarity must lie between 0 and 1")
    threshold = Fraction(str(min_similarity))
    names = materialize(
        products.select("sub_category", "product")
        .dropna()
        .distinct()
        .withColumn("words", F.sort_array(words("product")))
        .withColumns(
            {"size": F.array_size("words"), "set_id": _hash_word_set(F.col("words"))}
        ),
        "names",
    ).filter(F.col("size") > 0)
    token_sets = materialize(
        names.groupBy("set_id", "sub_category", "words", "size").agg(
            F.count("*").alias("names")
        ),
        "word-sets",
    )
    exact_matches = token_sets.filter(F.col("names") > 1).select(
        F.col("set_id").alias("small"),
        F.col("set_id").alias("large"),
        F.lit(1.0).alias("similarity"),
    )
    # Below this size, a set can only match a smaller set that is the same minus exactly one token.
    size_cutoff = math.ceil((1 + threshold) / (1 - threshold))
    set_pairs = exact_matches.unionByName(
        _match_by_word_deletion(token_sets, threshold, size_cutoff)
    ).unionByName(_match_by_prefix_filter(token_sets, threshold, size_cutoff))
    small_names = names.select(
        F.col("set_id").alias("small"), F.col("product").alias("small_name")
    )
    large_names = names.select(
        F.col("set_id").alias("large"), "sub_category", "product"
    )
    return (
        salted_join(
            join_lookup(set_pairs, small_names, ["small"]), large_names, ["large"]
        )
        .filter(
            (F.col("small") != F.col("large"))
            | (F.col("small_name") < F.col("product"))
        )
        .select(
            "sub_category",
            F.least("small_name", "product").alias("product_a"),
            F.greatest("small_name", "product").alias("product_b"),
            "similarity",
        )
    )


def _hash_word_set(sorted_tokens: Column) -> Column:
    return F.unhex(
        F.sha2(F.concat_ws("|", F.array_join(sorted_tokens, " "), "sub_category"), 256)
    )


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return (
        count.cast("long") * threshold.denominator
        >= total.cast("long") * threshold.numerator
    )


def _match_by_word_deletion(
    token_sets: DataFrame, threshold: Fraction, size_cutoff: int
) -> DataFrame:
    """Match sets smaller than ``size_cutoff`` by looking up each single-token deletion."""
    size = F.col("size")
    deletion_variants = (
        token_sets.filter(
            (size < size_cutoff) & _meets_threshold(size - 1, size, threshold)
        )
        .withColumn("word", F.explode("words"))
        .select(
            _hash_word_set(F.array_remove("words", F.col("word"))).alias("small"),
            F.col("set_id").alias("large"),
            ((size - 1) / size).alias("similarity"),
        )
    )
    existing_set_ids = token_sets.select(F.col("set_id").alias("small"))
    return join_lookup(deletion_variants, existing_set_ids, ["small"], "left_semi")


def _match_by_prefix_filter(
    token_sets: DataFrame, threshold: Fraction, size_cutoff: int
) -> DataFrame:
    """Find similar pairs whose larger set has at least ``size_cutoff`` tokens.

    Uses prefix filtering (Xiao et al., 2008): with tokens sorted by ascending frequency, similar
    sets must share a prefix token, so the frequent tokens after it generate no candidate pairs.
    """
    token_sets = token_sets.filter(F.col("size") >= size_cutoff - 1)
    size = F.col("size")
    token_keys = ["sub_category", "word"]
    tokens = token_sets.select(
        "set_id", "size", "sub_category", F.explode("words").alias("word")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("uses"), "word")
    ranked = with_group_size(tokens, token_keys, "uses").withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    prefixes = materialize(
        ranked.filter(_meets_threshold(F.col("rest"), size, threshold)), "prefixes"
    )

    def alias_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *token_keys,
            F.col("set_id").alias(side),
            size.alias(f"{side}_size"),
            F.col("rest").alias(f"{side}_rest"),
        )

    def meets_similarity(overlap: Column) -> Column:
        return _meets_threshold(
            overlap, F.col("small_size") + F.col("large_size") - overlap, threshold
        )

    small_prefixes = prefixes.filter(
        _meets_threshold(F.col("rest"), size, 2 * threshold / (1 + threshold))
    )
    candidates = (
        salted_join(
            alias_join_side(small_prefixes, "small"),
            alias_join_side(prefixes.filter(size >= size_cutoff), "large"),
            token_keys,
        )
        .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .filter(meets_similarity(F.least("small_rest", "large_rest")))
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )
    for side in ("small", "large"):
        side_tokens = token_sets.select(
            F.col("set_id").alias(side), F.col("words").alias(f"{side}_words")
        )
        candidates = join_lookup(candidates, side_tokens, [side])
    overlap = F.array_size(F.array_intersect("small_words", "large_words"))
    similarity = overlap / (F.col("small_size") + F.col("large_size") - overlap)
    return candidates.filter(meets_similarity(overlap)).select(
        "small", "large", similarity.alias("similarity")
    )
