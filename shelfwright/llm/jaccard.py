"""An exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Deduplicate identical texts, then *equivalent sets* (same ``twin_key``): sets of equal size that
   differ only in shingles found in no other set, such as pages generated from one template.
2. Partition the sets into size-bounded *cells*, mostly co-locating similar sets. Each set is also
   replicated to probe other cells that contain one of its prefix tokens. Prefix filtering
   guarantees that it has no matches anywhere else.
3. In each task, build signature trees over a cell's local sets and one batch of its probe sets, and
   traverse them together. Tasks return a spanning forest and link counts, never the pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import arrays, corpus
from shelfwright.llm.shingles import find_shared_shingles
from shelfwright.llm.signature_tree import Node, find_similar_pairs
from shelfwright.operators.identity import connected_components
from shelfwright.operators.skew import join_lookup
from shelfwright.session import materialize, drop_scratch_tables

_FOREST_SCHEMA = "set_id long, root long, links long"
# Fixed cost added to each set's token count, which bounds the number of sets in a cell.
_SET_OVERHEAD = 128
_MIN_CELL_TOKENS = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_tokens: int = 1 << 19,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle. A null text or one without words has no shingles and no links.

    Returns each ``doc_id`` with its ``n_shingles``, its ``component_id`` (the smallest id in its
    connected component) and its ``n_links``. ``cell_tokens`` bounds task memory and does not affect
    the result. Null and duplicate ids are handled by ``corpus.documents``, other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = corpus.select_texts(corpus.documents(docs))
    members, text_bytes = _group_exact_duplicates(texts)
    duplicate_ids = members.filter(F.col("doc_id") != F.col("text_id")).select("doc_id")
    distinct_texts = texts.join(corpus.join_side(duplicate_ids, 16), "doc_id", "anti")
    shingled = find_shared_shingles(
        distinct_texts, shingle_words, min_jaccard, text_bytes
    )
    sets = materialize(_with_token_set_key(shingled), "shingle-sets")

    doc_metadata = materialize(
        join_lookup(members, sets.select("text_id", "size", "twin_key"), ["text_id"]),
        "described",
    )
    distinct_sets = materialize(_deduplicate_sets(sets, doc_metadata), "twin-classes")
    drop_scratch_tables(members, sets)
    forest = _link_similar_sets(distinct_sets, min_jaccard, cell_tokens)
    result = materialize(
        _build_document_results(
            doc_metadata, distinct_sets, _connected_components(forest), min_jaccard
        ),
        "groups",
    )
    drop_scratch_tables(doc_metadata, distinct_sets, forest)
    return result


def _group_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return each document's exact-duplicate group and the total size of all texts in bytes.

    ``text_id`` is the smallest id with the same text, and ``copies`` is the group size.
    """
    digest = F.unhex(F.sha2("text", 256))
    size = F.octet_length("text")
    digests = texts.select("doc_id", digest.alias("digest"), size.alias("bytes"))
    digests = materialize(digests, "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies")
    )
    members = join_lookup(digests, groups, ["digest"]).select(
        "doc_id", "text_id", "copies"
    )
    result = materialize(members, "copies"), digests.agg(F.sum("bytes")).first()[0] or 0
    drop_scratch_tables(digests)
    return result


def _with_token_set_key(sets: DataFrame) -> DataFrame:
    key = F.struct(
        *(F.xxhash64(F.lit(salt), "size", "tokens").alias(salt) for salt in "ab")
    )
    return sets.withColumnRenamed("doc_id", "text_id").withColumn(
        "twin_key", F.when(F.size("tokens") > 0, key)
    )


def _deduplicate_sets(sets: DataFrame, doc_metadata: DataFrame) -> DataFrame:
    """Keep one set per equivalence class that may have links. ``weight`` is its document count."""
    classes = (
        doc_metadata.filter(F.col("twin_key").isNotNull())
        .groupBy("twin_key")
        .agg(F.min("doc_id").alias("text_id"), F.count("*").alias("weight"))
    )
    canonical = sets.filter(F.col("twin_key").isNotNull()).join(
        classes.drop("twin_key"), "text_id"
    )
    return canonical.withColumnRenamed("text_id", "set_id").withColumn(
        "shared", F.size("tokens")
    )


def _link_similar_sets(
    sets: DataFrame, threshold: Fraction, cell_tokens: int
) -> DataFrame:
    """Materialize one row per linked set and task, with its task-local ``root`` and ``links``."""
    total_cost = sets.agg(F.sum(_set_cost())).first()[0] or 0
    num_tasks = corpus.get_shuffle_partitions(sets)
    # Split a cluster that exceeds one task's share of the work, even if it would fit in one cell.
    cell_tokens = min(cell_tokens, max(total_cost // num_tasks, _MIN_CELL_TOKENS))
    home_cells = materialize(
        _assign_cells(sets, max(num_tasks, 4 * total_cost // cell_tokens), cell_tokens),
        "homes",
    )
    assigned_sets = sets.join(corpus.join_side(home_cells, 32), "set_id")
    probes = materialize(_assign_probe_cells(assigned_sets, threshold), "visits")

    batch_counts = probes.groupBy("cell").agg(
        F.ceil(F.sum(_set_cost()) / cell_tokens).alias("parties")
    )
    batch_ids = F.explode(F.sequence(F.lit(0), F.coalesce("parties", F.lit(1)) - 1))
    local_rows = join_lookup(home_cells, batch_counts, ["cell"], "left").select(
        "set_id", "cell", batch_ids.alias("party")
    )
    probe_rows = join_lookup(probes, batch_counts, ["cell"]).select(
        "set_id",
        "cell",
        F.pmod(F.xxhash64("set_id", "cell"), F.col("parties")).alias("party"),
    )
    payload = assigned_sets.select(
        "set_id",
        "size",
        "weight",
        "anchor",
        "tokens",
        "kin",
        F.col("cell").alias("home"),
    )
    task_rows = local_rows.union(probe_rows).join(payload, "set_id")
    forest = corpus.map_groups(
        task_rows, ["cell", "party"], partial(_join_cell, threshold), _FOREST_SCHEMA
    )
    forest = materialize(forest, "forest")
    drop_scratch_tables(home_cells, probes)
    return forest


def _set_cost() -> Column:
    return F.col("shared") + _SET_OVERHEAD


def _assign_cells(sets: DataFrame, num_cells: int, cell_tokens: int) -> DataFrame:
    """Assign each set a ``cell`` by anchor. ``kin`` is the total cost of sets with that anchor.

    An anchor whose cost exceeds the cell capacity is salted across several cells.
    """
    anchor_costs = sets.groupBy("anchor").agg(F.sum(_set_cost()).alias("kin"))
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("kin") / cell_tokens))
    cell = F.pmod(F.xxhash64("anchor", salt), F.lit(num_cells)).alias("cell")
    return join_lookup(sets, anchor_costs, ["anchor"]).select("set_id", cell, "kin")


def _assign_probe_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the cells each set probes. In a pair, the set with the lower anchor cost probes."""
    min_overlap = F.ceil(F.col("size") * threshold.numerator / threshold.denominator)
    prefix = F.slice("tokens", 1, (F.col("shared") - min_overlap + 1).cast("int"))
    postings = sets.select(
        "set_id", "shared", "kin", "cell", F.explode(prefix).alias("token")
    )
    token_cells = postings.groupBy("token", F.col("cell").alias("host")).agg(
        F.max("kin").alias("host_kin")
    )
    # Most of a set's tokens occur in the same group of cells, so look up each group only once.
    cell_groups = (
        token_cells.groupBy("token")
        .agg(
            F.bit_xor(F.xxhash64("host", "host_kin")).alias("circle"),
            F.count("*").alias("cells"),
        )
        .filter(F.col("cells") > 1)
    )
    probes, targets = (
        join_lookup(df, cell_groups, ["token"]).drop("token").distinct()
        for df in (postings, token_cells)
    )
    precedes_target = F.array("kin", "cell") < F.array("host_kin", "host")
    return (
        join_lookup(probes, targets.drop("cells"), ["circle"])
        .filter(precedes_target & (F.col("cell") != F.col("host")))
        .select("set_id", "shared", F.col("host").alias("cell"))
        .distinct()
    )


def _join_cell(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[corpus.Columns]:
    """Join a cell's local sets to one probe batch. Probe batch 0 also self-joins the local sets."""
    sets, num_local = _sort_for_tree(pa.concat_batches(list(batches)))
    ids, sizes, weights, anchor_costs, home_cells = (
        sets[name].to_numpy() for name in ("set_id", "size", "weight", "kin", "home")
    )
    offsets = arrays.sizes_to_offsets(sets["tokens"].value_lengths().to_numpy())
    token_ids = sets["tokens"].flatten().dictionary_encode().indices.to_numpy()
    # Token ids follow order of first appearance, so tokens found only in probe sets come last.
    vocab_size = int(token_ids[: offsets[num_local]].max()) + 1
    offsets -= np.searchsorted(np.flatnonzero(token_ids >= vocab_size), offsets)
    build_tree = partial(
        Node, token_ids[token_ids < vocab_size], offsets, sizes, vocab_size
    )

    local_tree = build_tree(0, num_local)
    probe_trees = [local_tree] if sets["party"][0].as_py() == 0 else []
    probe_trees += [build_tree(num_local, len(ids))] if num_local < len(ids) else []
    roots, link_counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for probe_tree in probe_trees:
        for left, right in find_similar_pairs(probe_tree, local_tree, threshold):
            if probe_tree is not local_tree:
                # Two cells may probe each other, so count each pair in only one of them.
                tiebreak = (anchor_costs[left] == anchor_costs[right]) & (
                    home_cells[left] < home_cells[right]
                )
                keep_mask = (anchor_costs[left] < anchor_costs[right]) | tiebreak
                left, right = left[keep_mask], right[keep_mask]
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
            roots = _union_components(roots, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    yield [column[link_counts > 0] for column in (ids, min_ids[roots], link_counts)]


def _sort_for_tree(sets: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
    """Sort local sets before probe sets, and return the batch with the number of local sets.

    Within each side, sets are grouped by anchor and anchors are ordered by mean set size.
    """
    is_probe = sets["home"].to_numpy() != sets["cell"].to_numpy()
    sizes = sets["size"].to_numpy()
    _, anchors = np.unique(sets["anchor"].to_numpy(), return_inverse=True)
    mean_size = (np.bincount(anchors, sizes) / np.bincount(anchors))[anchors]
    return sets.take(np.lexsort((sizes, anchors, mean_size, is_probe))), int(
        (~is_probe).sum()
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs, using union-find with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        pair_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _connected_components(forest: DataFrame) -> DataFrame:
    """Return each linked set's ``component_id`` and ``links``, merging roots that share a set."""
    linked = forest.groupBy("set_id").agg(
        F.min("root").alias("node"), F.sum("links").alias("links")
    )
    edges = forest.join(linked, "set_id").select("node", F.col("root").alias("other"))
    labels = materialize(connected_components(edges), "root-labels")
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    return join_lookup(
        linked, join_lookup(labels, min_ids, ["component"]), ["node"], "left"
    ).select("set_id", F.coalesce("least", "node").alias("component_id"), "links")


def _build_document_results(
    doc_metadata: DataFrame, sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    union_size = 2 * F.col("size") - F.col("shared")
    members_match = (
        F.col("shared").cast("long") * threshold.denominator
        >= union_size * threshold.numerator
    )
    set_results = sets.join(components, "set_id", "left").select(
        "twin_key",
        F.coalesce("component_id", F.when(members_match, F.col("set_id"))).alias(
            "component_id"
        ),
        F.when(members_match, F.col("weight")).alias("alike"),
        "links",
    )
    has_key = F.col("twin_key").isNotNull()
    doc_results = join_lookup(
        doc_metadata.filter(has_key), set_results, ["twin_key"]
    ).unionByName(doc_metadata.filter(~has_key), allowMissingColumns=True)
    has_shingles = F.col("size") > 0
    component = F.when(has_shingles, F.coalesce("component_id", "text_id")).otherwise(
        F.col("doc_id")
    )
    link_count = F.coalesce("alike", "copies") - 1 + F.coalesce("links", F.lit(0))
    return doc_results.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.when(has_shingles, link_count).otherwise(0).alias("n_links"),
    )
