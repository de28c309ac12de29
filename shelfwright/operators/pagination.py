"""Pagination traversal for counting the products beyond each leaf category's first page."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.pages import extract_result_links
from shelfwright.functions.urls import resolve_url, url_key
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators.crawl import get_leaf_page_keys, filter_requested_pages
from shelfwright.operators.fetches import FETCH_ORDER, newest_copies
from shelfwright.operators.links import build_jump_tables, join_target_page
from shelfwright.operators.shapes import with_column_no_pushdown
from shelfwright.operators.skew import join_lookup, running_total
from shelfwright.session import materialize

_BAND_STEPS = 1024


def follow_pagination(
    leaves: DataFrame, page_copies: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the page count, product count and end reason of each stored leaf's pagination chain.

    Many leaves can link into the same chain at any point, so each chain is traversed once from its
    head and each product is counted at its last occurrence. A leaf's ``tail`` (its second page
    onward) is then a suffix of that path, and its first page adds only products not in the suffix.
    """
    pages = materialize(result_pages(page_copies, layout), "result-pages")
    end_reason = (
        F.when(F.col("next_key").isNull(), "last_page")
        .when(F.col("target").isNull(), "missing_page")
        .otherwise("loop")
    )
    linked = join_target_page(pages, pages, "next_key", "left").withColumn(
        "ending", end_reason
    )
    linked = materialize(linked.drop("next_key"), "linked-pages")
    first_pages = filter_requested_pages(
        linked, get_leaf_page_keys(leaves)
    ).withColumnRenamed("target", "tail")
    paths = walk_tails(linked, first_pages.select("tail").dropna().distinct())
    paths = materialize(
        join_lookup(paths, linked.drop("url_key"), ["fetch_id"]), "walks"
    )
    last_occurrences = paths.select(
        "head", "step", F.explode("urls").alias("url")
    ).groupBy("head", "url")
    last_occurrences = last_occurrences.agg(F.max("step").alias("step"))
    leaf_chains = materialize(
        join_lookup(
            first_pages, _find_chain_suffixes(paths, last_occurrences), ["tail"], "left"
        ),
        "starts",
    )

    in_tail = F.coalesce(F.col("step") >= F.col("first_step"), F.lit(False))
    first_page_urls = leaf_chains.dropna(subset="head").withColumn(
        "url", F.explode("urls")
    )
    duplicates = join_lookup(first_page_urls, last_occurrences, ["head", "url"]).filter(
        in_tail
    )
    first_page_products = F.array_size("urls").cast("long")
    return (
        join_lookup(
            leaf_chains,
            paths.select("head", "fetch_id", "step"),
            ["head", "fetch_id"],
            "left",
        )
        .join(
            duplicates.groupBy("url_key").agg(F.count("*").alias("repeated")),
            "url_key",
            "left",
        )
        .fillna(0, ["tail_pages", "tail_products", "repeated"])
        .select(
            "url_key",
            ((~in_tail).cast("int") + F.col("tail_pages")).alias("pages"),
            first_page_products.alias("first_page_products"),
            (first_page_products - F.col("repeated") + F.col("tail_products")).alias(
                "products"
            ),
            F.coalesce("tail_ending", "ending").alias("ending"),
        )
    )


def result_pages(
    page_copies: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the product card ``urls`` and ``next_key`` from the latest copy of each page."""
    links = extract_result_links("html", layout).alias("links")
    parsed = page_copies.select("url_key", *FETCH_ORDER, "url", links)
    href = F.col("links.next")
    next_url = F.when(href.isNotNull(), resolve_url(F.col("url"), href))
    return with_column_no_pushdown(newest_copies(parsed), "next_url", next_url).select(
        "url_key", "fetch_id", url_key("next_url").alias("next_key"), "links.urls"
    )


def walk_tails(linked: DataFrame, tails: DataFrame) -> DataFrame:
    """Build paths covering every ``tail``, with the ``fetch_id`` at each ``step`` from a ``head``.

    A head is a tail that is unreachable from any other tail, or the page with a cycle's lowest ID.
    """
    jump_tables = build_jump_tables(
        linked.select(F.col("fetch_id").alias("source"), "target").dropna()
    )
    tails = tails.toDF("fetch_id")
    reachable = _traverse_chains(tails.withColumn("head", F.lit(0)), jump_tables).join(
        linked, "fetch_id"
    )
    successors = reachable.select(F.col("target").alias("fetch_id")).distinct()
    cycle_heads = [
        table.filter(F.col("source") == F.col("least")).select("source")
        for table in jump_tables
    ]
    heads = reduce(
        DataFrame.union, cycle_heads, tails.join(successors, "fetch_id", "anti")
    ).distinct()
    return _traverse_chains(heads.withColumn("head", F.col("fetch_id")), jump_tables)


def _traverse_chains(start_nodes: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return the pages reachable from each ``head``'s start nodes, with their minimum ``step``."""
    paths = start_nodes.select(
        "head", F.col("fetch_id").alias("source"), F.lit(0).alias("step")
    )
    target_step = (F.col("step") + F.col("length")).alias("step")
    source_and_target = F.array(
        F.struct("source", "step"),
        F.struct(F.col("target").alias("source"), target_step),
    )
    for table in jump_tables:
        candidates = join_lookup(paths, table, ["source"], "left")
        candidates = candidates.select("head", F.inline(source_and_target))
        paths = (
            candidates.dropna()
            .groupBy("head", "source")
            .agg(F.min("step").alias("step"))
        )
    return paths.withColumnRenamed("source", "fetch_id")


def _find_chain_suffixes(paths: DataFrame, last_occurrences: DataFrame) -> DataFrame:
    """Map each visited page to a path suffix (``head``, ``first_step``) that matches its chain."""
    last_page = F.max(
        F.struct(F.col("step").alias("last_step"), "target", "ending")
    ).alias("last")
    steps = paths.select("head", "fetch_id", "step")
    path_ends = (
        paths.groupBy("head")
        .agg(last_page)
        .select("head", "last.*")
        .join(steps.toDF("head", "target", "loop_step"), ["head", "target"], "left")
    )
    counts_by_step = steps.join(
        last_occurrences.groupBy("head", "step").count(), ["head", "step"], "left"
    )
    last_seen_count = F.zeroifnull("count")
    band = F.floor(F.col("step") / _BAND_STEPS)
    running_counts = running_total(
        counts_by_step, ["head"], band, "step", last_seen_count
    )
    tail_products = (F.col("total") - F.col("running") + last_seen_count).alias(
        "tail_products"
    )
    # A page in a cycle reaches the entire cycle, so its suffix starts at the cycle's entry point.
    first_step = F.least("step", "loop_step")
    suffix = F.struct(
        "head",
        first_step.alias("first_step"),
        (F.col("last_step") - first_step + 1).alias("tail_pages"),
        F.col("ending").alias("tail_ending"),
    )
    grouped_by_tail = join_lookup(steps, path_ends, ["head"]).groupBy(
        F.col("fetch_id").alias("tail")
    )
    return join_lookup(
        grouped_by_tail.agg(F.min(suffix).alias("rest")).select("tail", "rest.*"),
        running_counts.select("head", F.col("step").alias("first_step"), tail_products),
        ["head", "first_step"],
    )
