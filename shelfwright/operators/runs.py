"""Offer and price change tracking across crawl runs.

Listings are first deduplicated to one row per offer and run, so an offer's window partition holds
at most one row per run regardless of how often the offer is listed.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.text import all_non_empty
from shelfwright.operators.cleaning import clean_offers, trim_columns
from shelfwright.operators.skew import group_by_string_keys

# Sketches of 2 ** 14 buckets have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def run_dates(listings: DataFrame) -> list[date]:
    """Collect the sorted run dates. There is at most one run per day, so the list stays small."""
    return sorted(
        row.run_date for row in listings.select("run_date").distinct().collect()
    )


def diff_latest_runs(listings: DataFrame) -> DataFrame:
    """Return the offers that were added, removed or repriced between the last two runs."""
    old_run, new_run = [None, None, *run_dates(listings)][-2:]
    run_date = F.col("run_date")
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    change_kind = (
        F.when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .otherwise("repriced")
    )
    return (
        clean_offers(listings.filter(run_date.isin(old_run, new_run)), "run_date")
        .groupBy("url")
        .agg(
            F.min(F.when(run_date == old_run, F.col("price"))).alias("old_price"),
            F.min(F.when(run_date == new_run, F.col("price"))).alias("new_price"),
        )
        .filter(~old_price.eqNullSafe(new_price))
        .withColumn("change_kind", change_kind)
    )


def build_price_periods(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of the lowest price from ``url``, ``run_date`` and ``price`` rows.

    Each period retains its ``run_dates``, which are needed to merge late-arriving runs.
    """
    run_window = Window.partitionBy("url").orderBy("run_date")
    period_window = Window.partitionBy("url").orderBy("valid_from")
    return (
        observations.groupBy("url", "run_date")
        .agg(F.min("price").alias("price"))
        .withColumn("changed", F.col("price") != F.lag("price").over(run_window))
        .withColumn("period", F.count_if("changed").over(run_window))
        .groupBy("url", "period")
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max("run_date").alias("last_seen"),
            F.min("price").alias("price"),
            F.count("*").alias("runs_seen"),
            F.sort_array(F.collect_list("run_date")).alias("run_dates"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(period_window))
        .select(
            "url",
            "valid_from",
            "valid_to",
            "last_seen",
            "price",
            "runs_seen",
            "run_dates",
        )
    )


def merge_price_periods(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge new or late observations into the price history, rebuilding only affected offers."""
    affected_urls = observations.select("url").distinct()
    existing = history.join(affected_urls, "url", "left_semi").select(
        "url", F.explode("run_dates").alias("run_date"), "price"
    )
    rebuilt_periods = build_price_periods(
        existing.unionByName(observations.select(*existing.columns))
    )
    return history.join(affected_urls, "url", "left_anti").unionByName(rebuilt_periods)


def compute_catalog_churn(listings: DataFrame) -> DataFrame:
    """Count active, new, returning and churned offers per category and run."""
    runs = run_dates(listings)
    counts = (
        _build_price_observations(listings, runs)
        .groupBy("category", "run_date")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("earlier_price").isNull()).alias("first_seen"),
            F.count_if("stayed").alias("stayed"),
        )
    )
    prev_active = F.lag("active", 1, 0).over(
        Window.partitionBy("category").orderBy("run_date")
    )
    return _fill_missing_runs(counts, runs).select(
        "category",
        "run_date",
        "active",
        "first_seen",
        (F.col("active") - F.col("first_seen") - F.col("stayed")).alias("returned"),
        (prev_active - F.col("stayed")).alias("lost"),
    )


def price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained price index per category from offers priced in consecutive runs."""
    runs = run_dates(listings)
    log_ratio = F.when(F.col("stayed"), F.log("price") - F.log("earlier_price"))
    price_changes = (
        _build_price_observations(listings, runs, above_zero=True)
        .groupBy("category", "run_date")
        .agg(
            F.count(log_ratio).alias("matched_products"),
            F.avg(log_ratio).alias("change"),
        )
    )
    cumulative_log_ratio = F.sum("change").over(
        Window.partitionBy("category").orderBy("run_date")
    )
    return _fill_missing_runs(price_changes, runs).select(
        "category",
        "run_date",
        "matched_products",
        F.exp("change").alias("price_ratio"),
        (F.exp(cumulative_log_ratio) * 100).alias("price_index"),
    )


def build_product_sketches(listings: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of product URLs per category and run."""
    return (
        trim_columns(listings, ("category", "url"))
        .filter(all_non_empty("url"))
        .groupBy("category", "run_date")
        .agg(F.hll_sketch_agg("url", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts from sketches at every grain of the category/run cube."""
    grain = F.lit(["category_run", "category", "run", "all"])[F.grouping_id()]
    product_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("category", "run_date")
        .agg(grain.alias("grain"), product_count.alias("products"))
        .select("grain", "category", "run_date", "products")
    )


def get_current_prices(listings: DataFrame) -> DataFrame:
    """Return each offer's latest name and price, with first-seen and last-seen timestamps."""
    scraped_at = F.col("scraped_at")
    offers = clean_offers(listings, "scraped_at")
    return merge_current_prices(
        offers.withColumns({"first_seen": scraped_at, "last_seen": scraped_at})
    )


def merge_current_prices(rows: DataFrame) -> DataFrame:
    """Merge ``get_current_prices``-style rows to one per offer, regardless of order or batching."""
    latest_first = (-F.unix_micros("last_seen")).alias("age")
    name = F.col("product")
    name_sort_key = F.struct(latest_first, name.isNull().alias("unnamed"), name)
    return group_by_string_keys(
        rows,
        ["url"],
        F.min(name_sort_key)["product"].alias("product"),
        F.min_by("price", F.struct(latest_first, "price")).alias("price"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _build_price_observations(
    listings: DataFrame, runs: list[date], above_zero: bool = False
) -> DataFrame:
    """Return each offer's lowest price per category and run, with its previously observed price.

    ``stayed`` is true if the previous observation came from the immediately preceding run.
    """
    offers = clean_offers(listings, "run_date")
    if above_zero:
        offers = offers.filter(F.col("price") > 0)
    run_window = Window.partitionBy("category", "url").orderBy("run_date")
    return (
        offers.groupBy("category", "url", "run_date")
        .agg(F.min("price").alias("price"))
        .withColumn(
            "run_no",
            F.array_position(F.lit(runs).cast("array<date>"), F.col("run_date")),
        )
        .select(
            "*",
            F.lag("price").over(run_window).alias("earlier_price"),
            (F.lag("run_no").over(run_window) == F.col("run_no") - 1).alias("stayed"),
        )
    )


def _fill_missing_runs(metrics: DataFrame, runs: list[date]) -> DataFrame:
    """Return a row for every category and run, filling missing metrics with zero."""
    metric_cols = [
        name for name in metrics.columns if name not in ("category", "run_date")
    ]
    metrics_by_run = F.map_from_entries(
        F.collect_list(F.struct("run_date", F.struct(*metric_cols)))
    )
    run_metrics = F.try_element_at("by_run", F.col("run_date"))
    return (
        metrics.groupBy("category")
        .agg(metrics_by_run.alias("by_run"))
        .withColumn("run_date", F.explode(F.lit(runs).cast("array<date>")))
        .select(
            "category",
            "run_date",
            *(F.zeroifnull(run_metrics[name]).alias(name) for name in metric_cols)
        )
    )
