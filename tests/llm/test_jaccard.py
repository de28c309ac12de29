"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfwright.llm import jaccard, queries, signature_tree
from tests.llm.corpora import (
    Texts,
    ascii_lower,
    collect_by_doc_id,
    create_docs_df,
    generate_corpus_with_duplicates,
    split_words,
)

COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force_jaccard_components(
    texts: Texts, shingle_size: int, threshold_pct: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    neighbors = {doc_id: [] for doc_id in shingles}
    component_ids = {}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            neighbors[left].append(right)
            neighbors[right].append(left)
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return {
        n: (len(shingles[n]), component_ids[n], len(neighbors[n])) for n in shingles
    }


@pytest.mark.parametrize(
    "size, percent, cell_tokens", [(3, 90, 2000), (5, 80, 1 << 19), (1, 50, 900)]
)
def test_matches_brute_force_on_synthetic_corpus(spark, size, percent, cell_tokens):
    texts = generate_corpus_with_duplicates(size)
    groups_df = jaccard.near_duplicates(
        create_docs_df(spark, texts), size, percent / 100, cell_tokens
    )
    assert collect_by_doc_id(groups_df, *COLUMNS) == brute_force_jaccard_components(
        texts, size, percent
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_by_doc_id(groups_df, *COLUMNS) == brute_force_jaccard_components(
        sample_texts, 3, 90
    )


def test_traversal_prunes_unrelated_subtrees():
    num_sets, set_size = 2048, 10
    bits = np.repeat(
        np.arange(num_sets // 2 * set_size).reshape(-1, set_size), 2, axis=0
    ).reshape(-1)
    offsets = np.arange(num_sets + 1) * set_size
    sizes = np.full(num_sets, set_size)
    tree = signature_tree.Node(bits, offsets, sizes, bits.max() + 1, 0, num_sets)
    leaf_pairs = list(signature_tree.find_similar_pairs(tree, tree, Fraction(9, 10)))
    assert len(leaf_pairs) == 32
    pairs = sorted(
        pair for left_ids, right_ids in leaf_pairs for pair in zip(left_ids, right_ids)
    )
    assert pairs == [(n, n + 1) for n in range(0, num_sets, 2)]
