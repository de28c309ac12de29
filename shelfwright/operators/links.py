"""Build the link graph of the stored pages and compute shortest-path distances.

Each stored page has exactly one fetch, so its ``fetch_id`` serves as a compact node ID.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.pages import anchors
from shelfwright.functions.urls import resolve_url, url_key
from shelfwright.operators.crawl import filter_requested_pages, build_target_requests
from shelfwright.operators.skew import broadcast_if_small, join_lookup
from shelfwright.session import (
    materialize,
    materialize_measured,
    read_scratch_tables,
    drop_scratch_tables,
)

_WEB_URL = "^https?://"
# Maximum in-degree of a page inside a chain: one link from each of its two neighbours.
_CHAIN_IN_LINKS = 2


def parse_links(pages: DataFrame) -> DataFrame:
    """Add each page's HTTP(S) link keys as ``targets`` and its first next link as ``next_key``."""
    resolved_urls = F.transform(
        "anchors.href", lambda href: resolve_url(F.col("url"), href)
    )
    next_index = F.array_position("anchors.is_next", True).cast("int") - 1
    return (
        pages.withColumn("anchors", anchors("html"))
        .withColumn("keys", F.transform(resolved_urls, url_key))
        .withColumn("targets", F.filter("keys", lambda key: key.rlike(_WEB_URL)))
        .withColumn("next_key", F.get("keys", next_index))
        .drop("anchors", "keys")
    )


def link_graph(pages: DataFrame) -> DataFrame:
    """Build the adjacency list of the stored pages and materialize it to scratch for reuse."""
    adjacency_list = parse_links(pages).select(
        "url_key", "fetch_id", "targets", "next_key"
    )
    return materialize(adjacency_list, "link-graph")


def join_target_page(
    rows: DataFrame, graph: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Add ``target``, the ID of the stored page whose ``url_key`` matches the ``key`` column."""
    page_lookup = graph.select(
        F.col("url_key").alias(key), F.col("fetch_id").alias("target")
    )
    return join_lookup(rows, page_lookup, [key], how)


def page_links(graph: DataFrame) -> DataFrame:
    """Count the links for each source-target pair and flag whether the target is stored."""
    link_counts = (
        graph.select(
            F.col("url_key").alias("source_key"),
            F.explode("targets").alias("target_key"),
        )
        .groupBy("source_key", "target_key")
        .agg(F.count("*").alias("links"))
    )
    joined_df = join_target_page(link_counts, graph, "target_key", "left")
    return joined_df.withColumn("target_stored", F.col("target").isNotNull()).drop(
        "target"
    )


def get_stored_page_links(graph: DataFrame) -> DataFrame:
    """Return distinct (``source``, ``target``) links between stored pages, excluding self-loops."""
    target_keys = F.array_remove(F.array_distinct("targets"), F.col("url_key"))
    links = graph.select(
        F.col("fetch_id").alias("source"), F.explode(target_keys).alias("key")
    )
    return join_target_page(links, graph, "key").drop("key")


def build_jump_tables(steps: DataFrame) -> list[DataFrame]:
    """Build jump tables spanning 1, 2, 4... ``steps``, where each ``source`` has one ``target``.

    Each table is a self-join of the previous one (pointer doubling), so a chain of 1,000 pages needs
    ten tables. To detect cycles, a jump tracks its minimum page ID in ``least`` and is dropped once
    it visits that page twice.
    """
    jumps = steps.withColumn("least", F.col("target"))
    jump_tables = []
    while True:
        jumps = jumps.select("source", "target", "least")
        jumps, metrics = materialize_measured(jumps, "jumps", rows=F.count("*"))
        if not metrics["rows"]:
            return jump_tables
        jump_tables.append(jumps.withColumn("length", F.lit(2 ** len(jump_tables))))
        first_half = jumps.withColumnsRenamed(
            {"target": "middle", "least": "least_before"}
        )
        second_half = jumps.withColumnsRenamed(
            {"source": "middle", "least": "least_after"}
        )
        jumps = (
            join_lookup(first_half, second_half, ["middle"])
            .filter(F.col("least_before") != F.col("least_after"))
            .withColumn("least", F.least("least_before", "least_after"))
        )


def link_depth(targets: DataFrame, graph: DataFrame) -> DataFrame:
    """Return each stored page's link distance from the nearest crawl target, and that target's key.

    Ties are broken by the smallest key. Each iteration propagates distances by one link and writes
    only the routes that improve. Long page chains would need many iterations, so the jumps from
    ``build_jump_tables`` are added as shortcuts, weighted by the length of the path they span.
    """
    direct_links = materialize(
        get_stored_page_links(graph).withColumn("length", F.lit(1)), "links"
    )
    shortcuts = [
        jumps.drop("least")
        for jumps in build_jump_tables(_select_successor_links(graph, direct_links))[1:]
    ]
    # Range-partition and sort the links by source so that a narrow frontier skips most files.
    links = reduce(DataFrame.unionByName, shortcuts, direct_links).repartitionByRange(
        "source"
    )
    links = materialize(links.sortWithinPartitions("source"), "links")
    improved_routes = filter_requested_pages(
        graph, build_target_requests(targets)
    ).select(
        F.col("fetch_id").alias("source"),
        F.struct(F.lit(0).alias("depth"), F.col("url_key").alias("start_key")).alias(
            "route"
        ),
    )
    size_bytes = F.sum(F.octet_length("route.start_key") + 32)
    shortest_route = F.min("route").alias("route")
    frontiers = []
    while True:
        frontier, metrics = materialize_measured(
            improved_routes,
            "improved",
            size=size_bytes,
            low=F.min("source"),
            high=F.max("source"),
        )
        frontiers.append(frontier)
        if not metrics["size"]:
            break
        outgoing_links = links.filter(
            F.col("source").between(metrics["low"], metrics["high"])
        )
        extended_route = F.col("route").withField(
            "depth", F.col("route.depth") + F.col("length")
        )
        candidate_routes = (
            join_lookup(
                outgoing_links,
                broadcast_if_small(frontier, metrics["size"]),
                ["source"],
            )
            .select(F.col("target").alias("source"), extended_route.alias("route"))
            .groupBy("source")
            .agg(shortest_route)
        )
        is_not_improved = (F.col("source") == F.col("page")) & (
            F.col("route") >= F.col("known")
        )
        improved_routes = candidate_routes.join(
            read_scratch_tables(frontiers).toDF("page", "known"),
            is_not_improved,
            "anti",
        )
    drop_scratch_tables(direct_links, links)
    routes = (
        read_scratch_tables(frontiers)
        .groupBy(F.col("source").alias("fetch_id"))
        .agg(shortest_route)
    )
    return graph.join(routes, "fetch_id", "left").select("url_key", "route.*")


def _select_successor_links(graph: DataFrame, links: DataFrame) -> DataFrame:
    """Select each page's likely successor: its next link, or else a link to a low in-degree page."""
    next_links = graph.select(F.col("fetch_id").alias("source"), "next_key")
    next_links = join_target_page(next_links, graph, "next_key")
    flagged_links = links.join(next_links, ["source", "target"], "left")
    is_next = F.col("next_key").isNotNull()
    in_degree = F.col("in_links")
    return (
        join_lookup(
            flagged_links,
            links.groupBy("target").agg(F.count("*").alias("in_links")),
            ["target"],
        )
        .filter(is_next | (in_degree <= _CHAIN_IN_LINKS))
        .groupBy("source")
        .agg(F.max(F.struct(is_next, -in_degree, "target"))["target"].alias("target"))
    )
