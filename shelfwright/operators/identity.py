"""Entity resolution for offers: group the URLs under which the same offer was reposted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import ascii_lower, all_non_empty
from shelfwright.operators.skew import join_lookup
from shelfwright.session import materialize, materialize_measured, drop_scratch_tables


def build_product_identity_groups(products: DataFrame) -> DataFrame:
    """Return each URL with its group's canonical (minimum) URL and size.

    URLs match when they share a sub-category, a positive price and a name, ignoring ASCII case.
    Each URL is linked only to the minimum URL for its match key, which yields the same connected
    components as linking all pairs.
    """
    match_keys = ["sub_category", "price", "name"]
    postings = materialize(
        products.filter(all_non_empty("url")).select(
            "url", "sub_category", "price", ascii_lower("product").alias("name")
        ),
        "postings",
    )
    candidates = postings.filter(
        all_non_empty("sub_category", "name") & (F.col("price") > 0)
    )
    duplicate_offers = (
        candidates.groupBy(*match_keys)
        .agg(F.min("url").alias("other"), F.count("*").alias("postings"))
        .filter(F.col("postings") > 1)
    )
    edges = join_lookup(candidates, duplicate_offers, match_keys).select(
        F.col("url").alias("node"), "other"
    )
    url_components = connected_components(edges).withColumnRenamed("node", "url")
    groups = url_components.groupBy("component").agg(
        F.min("url").alias("group_url"), F.count("*").alias("group_size")
    )
    return (
        postings.select("url")
        .distinct()
        .join(join_lookup(url_components, groups, ["component"]), "url", "left")
        .select(
            "url",
            F.coalesce("group_url", "url").alias("group_url"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, given edges from ``node`` to ``other``.

    Each iteration contracts the graph by merging every node into the minimum-hash node among itself
    and its neighbours (Bögeholz et al., 2020). The graph shrinks by a fraction each time, so even a
    long chain takes a logarithmic number of iterations, each cheaper than the last.
    """
    label_history, stale_tables = [], []
    while True:
        edges, metrics = materialize_measured(
            _symmetrize_edges(edges), "links", rows=F.count("*")
        )
        drop_scratch_tables(*stale_tables)
        stale_tables = [edges]
        if not metrics["rows"]:
            break
        # Use each seed twice: a high-degree node first takes its neighbours' minimum hash, then
        # absorbs the remaining neighbours in the next iteration.
        label_history.append(
            materialize(_choose_labels(edges, seed=len(label_history) // 2), "labels")
        )
        # Relabelling one endpoint turns a high-degree node's edges into duplicates, so deduplicate
        # before the next shuffle.
        edges = _relabel_and_swap(
            _relabel_and_swap(edges, label_history[-1]).distinct(), label_history[-1]
        )

    components = edges.withColumnRenamed("other", "component")
    for labels in reversed(label_history):
        label_components = components.withColumnRenamed("node", "label")
        components = join_lookup(labels, label_components, ["label"], "left").select(
            "node", F.coalesce("component", "label").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    ).distinct()


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to its representative's representative (one pointer jump).

    A node's representative is the minimum-hash node among itself and its neighbours.
    """
    hashed_node, hashed_neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("choice"),
        )
        for endpoint in ("node", "other")
    )
    representatives = edges.groupBy("node").agg(
        F.min(F.least(hashed_node, hashed_neighbour))["choice"].alias("choice")
    )
    return join_lookup(
        representatives, representatives.toDF("choice", "label"), ["choice"]
    ).drop("choice")


def _relabel_and_swap(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``node`` with its label and swap the endpoints, so two calls relabel both."""
    return join_lookup(edges, labels, ["node"]).select(
        F.col("other").alias("node"), F.col("label").alias("other")
    )
