"""Price parsing audits and price distribution statistics for the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.prices import (
    log_price,
    price_finding,
    price_quantity,
    price_unit,
    round_price,
    price_range,
)
from shelfwright.functions.text import all_non_empty, null_if_empty
from shelfwright.operators.cleaning import (
    clean_listings,
    clean_offers,
    drop_unpriced,
    parse_prices,
)
from shelfwright.operators.shapes import with_column_no_pushdown
from shelfwright.operators.skew import (
    top_n_per_group,
    group_by_string_keys,
    join_lookup,
    running_total,
)
from shelfwright.schemas import LINEAGE, PRODUCT_KEY
from shelfwright.session import materialize

PERCENTILES = (5, 25, 50, 75, 95)
_BANDS_PER_LOG_UNIT = 16


def count_price_texts(listings: DataFrame) -> DataFrame:
    """Return each distinct price string with its parsed value (or null) and listing count."""
    return parse_prices(_count_listings_by_price_text(listings))


def audit_price_texts(listings: DataFrame) -> DataFrame:
    """Return price strings that parse to a likely incorrect value, each with a ``finding``."""
    return (
        drop_unpriced(_count_listings_by_price_text(listings))
        .withColumn("finding", price_finding("price_text"))
        .filter(F.col("finding").isNotNull())
    )


def find_price_corrections(listings: DataFrame) -> DataFrame:
    """Find strings whose parsed ``price`` differs from the stated ``low_price``/``high_price``."""
    bounds = F.array(*price_range("price_text"))
    price = F.col("price")
    low = F.col("low_price")
    high = F.col("high_price")
    return (
        with_column_no_pushdown(
            count_price_texts(listings), "stated", F.transform(bounds, round_price)
        )
        .withColumns(
            {"low_price": F.col("stated")[0], "high_price": F.col("stated")[1]}
        )
        .filter(~(price.eqNullSafe(low) & price.eqNullSafe(high)))
        .drop("stated")
    )


def unit_prices(listings: DataFrame) -> DataFrame:
    """Compute the unit price per URL and price string from the quantity and unit after ``/``."""
    offers = (
        listings.select(F.trim("url").alias("url"), F.col("price").alias("price_text"))
        .filter(all_non_empty("url"))
        .distinct()
        .withColumn("price", F.col("price_text"))
    )
    unit_price = F.when(F.col("unit").isNotNull(), F.try_divide("price", "quantity"))
    return (
        drop_unpriced(offers)
        .withColumns(
            {"quantity": price_quantity("price_text"), "unit": price_unit("price_text")}
        )
        .withColumn("unit_price", unit_price)
    )


def price_band() -> Column:
    """Bucket ``price`` into log-scale bands about six percent wide, for ``running_total``."""
    return F.floor(log_price(F.col("price") + 1) * _BANDS_PER_LOG_UNIT)


def compute_median_prices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``lower_median`` and ``upper_median`` price for groups of any size."""
    price_counts = df.groupBy(*keys, "price").agg(F.count("*").alias("rows"))
    twice_running_count = F.col("running") * 2
    return (
        running_total(price_counts, keys, price_band(), "price", F.col("rows"))
        .filter(twice_running_count >= F.col("total"))
        .groupBy(*keys)
        .agg(
            F.min("price").alias("lower_median"),
            F.min(F.when(twice_running_count > F.col("total"), F.col("price"))).alias(
                "upper_median"
            ),
        )
    )


def category_price_rollup(products: DataFrame) -> DataFrame:
    """Roll up counts and price stats by sub-category (level 2), category (1) and overall (0)."""
    keys = ["tree_level", "category", "sub_category"]
    level = F.col("tree_level")
    products_by_level = (
        materialize(
            products.select("category", "sub_category", "price", "url", "tags"),
            "products",
        )
        .withColumn("tree_level", F.explode(F.sequence(F.lit(0), F.lit(2))))
        .withColumn("category", F.when(level >= 1, F.col("category")))
        .withColumn("sub_category", F.when(level == 2, F.col("sub_category")))
    )
    stats = products_by_level.groupBy(*keys).agg(
        F.count("*").alias("products"),
        F.count_distinct(null_if_empty("url")).alias("urls"),
        F.count_if(F.col("tags") > 1).alias("multi_tagged"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    return join_lookup(
        stats, compute_median_prices(products_by_level, keys), keys
    ).select(
        *keys,
        "products",
        "urls",
        "multi_tagged",
        "min_price",
        (F.col("lower_median") / 2 + F.col("upper_median") / 2).alias("median_price"),
        "mean_price",
        "max_price",
    )


def price_outliers(products: DataFrame, factor: float = 10) -> DataFrame:
    """Find products priced more than ``factor`` times above or below their sub-category median."""
    keys = ["category", "sub_category"]
    price = F.col("price")
    median = F.col("median_price")
    products = materialize(products.select(*PRODUCT_KEY), "products")
    medians = compute_median_prices(products.filter(price > 0), keys).select(
        *keys, F.col("lower_median").alias("median_price")
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_lookup(products, medians, keys)
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )


def cheapest_per_leaf(listings: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` cheapest offers per leaf, using each URL's lowest positive price."""
    name = F.col("product")
    best_offer = F.min(F.struct("price", name.isNull().alias("unnamed"), name)).alias(
        "best"
    )
    priced_offers = clean_offers(listings).filter(F.col("price") > 0)
    offer_keys = [*LINEAGE, "url"]
    offers = group_by_string_keys(priced_offers, offer_keys, best_offer).select(
        *offer_keys, "best.product", "best.price"
    )
    cheapest = top_n_per_group(offers, LINEAGE, ["price", "url"], n, "price_rank")
    return cheapest.select(*LINEAGE, "price_rank", "url", "product", "price")


def approx_price_quantiles(
    listings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate price percentiles by sub-category, with relative rank error <= ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    price_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "prices")
    return (
        clean_listings(listings)
        .groupBy("sub_category")
        .agg(
            F.count("*").alias("listings"),
            F.percentile_approx("price", probabilities, accuracy).alias("prices"),
        )
        .select("*", F.explode(price_by_percentile).alias("pct", "price"))
        .select("sub_category", "pct", "listings", "price")
    )


def _count_listings_by_price_text(listings: DataFrame) -> DataFrame:
    counts = listings.groupBy("price").agg(F.count("*").alias("listings"))
    return counts.select(F.col("price").alias("price_text"), "price", "listings")
