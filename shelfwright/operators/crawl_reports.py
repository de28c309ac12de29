"""Crawl reports covering missing pages, row loss per stage and selector drift."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.prices import price_amount
from shelfwright.functions.text import all_non_empty, slugify
from shelfwright.functions.times import utc_date
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators import crawl, extraction, fetches
from shelfwright.operators.skew import running_total
from shelfwright.session import materialize

_RANK_BANDS = 1024


def missing_pages(
    targets: DataFrame,
    sub_categories: DataFrame,
    leaves: DataFrame,
    fetch_log: DataFrame,
    as_of: datetime,
    max_age: timedelta = fetches.PAGE_TTL,
) -> DataFrame:
    """Return each stage's page cache misses at ``as_of``, with the reason for each miss."""
    requests = _union_stages(
        crawl.build_target_requests(targets).select("url_key"),
        crawl.build_sub_category_requests(sub_categories).select("url_key"),
        crawl.build_leaf_requests(leaves).select("url_key"),
    )
    request_counts = (
        crawl.drop_incomplete(requests)
        .groupBy("stage", "url_key")
        .agg(F.count("*").alias("requests"))
    )
    ok_fetched_at = F.when(F.col("label") == "ok", F.col("fetched_at"))
    fetch_history = (
        fetches.label_fetches(fetch_log.filter(F.col("fetched_at") <= as_of))
        .groupBy("url_key")
        .agg(
            F.max("fetched_at").alias("last_try"), F.max(ok_fetched_at).alias("last_ok")
        )
    )
    reason = (
        F.when(F.col("last_try").isNull(), "never_fetched")
        .when(F.col("last_ok").isNull(), "failed")
        .when(F.col("last_ok") < as_of - max_age, "expired")
    )
    return (
        request_counts.join(fetch_history, "url_key", "left")
        .select("stage", "url_key", "requests", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_page_rejects(
    targets: DataFrame,
    sub_categories: DataFrame,
    usable_fetches: DataFrame,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the distinct pages in stages 1 and 2 that produce no rows, with the reject reason."""
    requests = _union_stages(
        crawl.build_target_requests(targets).select("url_key"),
        crawl.build_sub_category_requests(sub_categories).select("url_key"),
    ).distinct()
    contents = crawl.page_contents(usable_fetches, ["directory", "leaves"], layout)
    reason = F.elt("stage", "directory.reason", "leaves.reason")
    visits = requests.join(contents, "url_key")
    return visits.select(
        "stage", "url_key", "fetch_id", reason.alias("reason")
    ).dropna()


def crawl_funnel(
    targets: DataFrame,
    usable_fetches: DataFrame,
    base_url: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return one row per stage of a full crawl, with input counts by outcome and output count."""
    contents = materialize(
        crawl.page_contents(usable_fetches, layout=layout), "contents"
    )
    target_visits = materialize(crawl.visit_targets(targets, contents), "visits")
    sub_category_visits = crawl.visit_sub_categories(
        crawl.get_sub_category_records(target_visits), contents
    )
    sub_category_visits = materialize(sub_category_visits, "visits")
    leaf_visits = crawl.visit_leaves(
        crawl.get_leaf_records(sub_category_visits, base_url), contents
    )
    outcome = F.col("outcome")
    count_exprs = (
        F.count("*").alias("rows_in"),
        F.count_if(outcome == "skipped").alias("skipped"),
        F.count_if(outcome == "no_page").alias("no_page"),
        F.count_if(outcome.isin(*crawl.REJECT_REASONS)).alias("barren"),
        F.count_if(outcome == "productive").alias("productive"),
        crawl.count_extracted_records().alias("rows_out"),
    )
    return _union_stages(
        *(
            visits.agg(*count_exprs)
            for visits in (target_visits, sub_category_visits, leaf_visits)
        )
    )


def compute_leaf_coverage(
    leaves: DataFrame, usable_fetches: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compare each leaf page's advertised product count with the number of products extracted."""
    total_text = F.regexp_substr(
        "sub_sub_category_prod_map_total", F.lit(r"^[0-9]{1,18}\z")
    )
    advertised_counts = (
        crawl.drop_incomplete(crawl.build_leaf_requests(leaves))
        .groupBy("url_key")
        .agg(F.max(total_text.cast("long")).alias("advertised"))
    )
    extracted_count = F.array_size(extraction.card_urls()).cast("long")
    return (
        crawl.attach_pages(
            advertised_counts,
            crawl.page_contents(usable_fetches, ["cards"], layout),
            "cards",
        )
        .select("url_key", "advertised", extracted_count.alias("found"))
        .withColumn("coverage", F.try_divide("found", "advertised"))
    )


def selector_drift(
    leaves: DataFrame, fetch_log: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count leaf pages with no cards, and cards missing a name or price, per UTC day.

    Fetches are aggregated per page before the join with ``leaves`` to avoid shuffling HTML.
    """
    card_predicates = {
        "cards": lambda card: F.lit(True),
        "unnamed": lambda card: ~all_non_empty(card["product"]),
        "no_price_text": lambda card: card["price"].isNull(),
        "unparsed": lambda card: card["price"].isNotNull()
        & price_amount(card["price"]).isNull(),
    }
    card_counts = extraction.parse_cards(
        fetches.filter_usable_fetches(fetch_log), layout
    ).select(
        "url_key",
        "fetch_id",
        utc_date("fetched_at").alias("fetch_date"),
        *(
            F.array_size(F.filter("items", predicate)).alias(name)
            for name, predicate in card_predicates.items()
        ),
    )
    count_cols = ("pages", "barren_pages", *card_predicates)
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return (
        card_counts.distinct()
        .withColumns(
            {"pages": F.lit(1), "barren_pages": (F.col("cards") == 0).cast("int")}
        )
        .groupBy("url_key", "fetch_date")
        .agg(*sum_exprs)
        .join(crawl.get_leaf_page_keys(leaves), "url_key", "left_semi")
        .groupBy("fetch_date")
        .agg(*sum_exprs)
    )


def plan_crawl_batches(leaves: DataFrame, batch_size: int = 25) -> DataFrame:
    """Assign each sub-category's leaf pages round-robin to batches of at most ``batch_size``."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    leaf_pages = (
        crawl.drop_incomplete(crawl.build_leaf_requests(leaves))
        .select(slugify("sub_category").alias("slug"), "url_key")
        .distinct()
    )
    hash_bucket = F.pmod(F.xxhash64("url_key"), F.lit(_RANK_BANDS))
    num_batches = F.ceil(F.col("total") / batch_size)
    return running_total(leaf_pages, ["slug"], hash_bucket, "url_key", F.lit(1)).select(
        "slug",
        "url_key",
        (F.pmod(F.col("running") - 1, num_batches) + 1).cast("int").alias("batch_no"),
        num_batches.cast("int").alias("batches"),
    )


def _union_stages(*stage_dfs: DataFrame) -> DataFrame:
    numbered_dfs = (
        df.select(F.lit(stage).alias("stage"), "*")
        for stage, df in enumerate(stage_dfs, 1)
    )
    return reduce(DataFrame.unionByName, numbered_dfs)
