"""Signature trees over a task's token sets, with a dual-tree traversal to find similar pairs."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from shelfwright.llm import arrays

_MAX_LEAF_SETS = 64
_MAX_LEAF_TOKENS = 1 << 15


class Node:
    """A tree node storing the bitmap union and size range of the sets in ``[start, stop)``.

    ``bits`` holds the bit position of every token in every set, and ``bounds`` the set offsets.
    ``sizes`` also counts tokens that have no bit because they are absent from the other side.
    """

    def __init__(
        self,
        bits: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        width: int,
        start: int,
        stop: int,
    ):
        self.first, self.sizes = start, sizes[start:stop]
        self.smallest, self.largest = int(self.sizes.min()), int(self.sizes.max())
        self.fullest = int(np.diff(bounds[start : stop + 1]).max())
        node_bits = bits[bounds[start] : bounds[stop]]
        if stop - start > 1 and (
            stop - start > _MAX_LEAF_SETS or len(node_bits) > _MAX_LEAF_TOKENS
        ):
            halves = (start, (start + stop) // 2), ((start + stop) // 2, stop)
            self.children = [Node(bits, bounds, sizes, width, *half) for half in halves]
            self.bitmap = self.children[0].bitmap | self.children[1].bitmap
            return
        self.children = []
        self.tokens, rows = np.unique(node_bits, return_inverse=True)
        self.holds = np.zeros((len(self.tokens), stop - start), bool)
        self.holds[rows, arrays.parent_indices(bounds[start : stop + 1])] = True
        flags = np.zeros((width // 64 + 1) * 64, bool)
        flags[self.tokens] = True
        self.bitmap = np.packbits(flags).view(np.uint64)


def find_similar_pairs(
    left_root: Node, right_root: Node, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two trees together and yield the indices of similar sets for each leaf pair.

    A self-join yields each pair of distinct sets once.
    """
    stack = [(left_root, right_root)]
    while stack:
        left, right = stack.pop()
        if not may_contain_similar_pair(left, right, threshold):
            continue
        if left is right and left.children:
            low, high = left.children
            stack += [(low, low), (low, high), (high, high)]
        elif left.children and (
            len(left.sizes) >= len(right.sizes) or not right.children
        ):
            stack += [(child, right) for child in left.children]
        elif right.children:
            stack += [(left, child) for child in right.children]
        else:
            yield _verify_leaf_pair(left, right, threshold)


def may_contain_similar_pair(left: Node, right: Node, threshold: Fraction) -> bool:
    """Return whether the size and overlap bounds allow any pair to reach the Jaccard threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    if (
        min(left.largest, right.largest) * denominator
        < max(left.smallest, right.smallest) * numerator
    ):
        return False
    shared_bits = int(np.bitwise_count(left.bitmap & right.bitmap).sum())
    max_overlap = min(shared_bits, left.fullest, right.fullest)
    return (
        max_overlap * (numerator + denominator)
        >= (left.smallest + right.smallest) * numerator
    )


def _verify_leaf_pair(
    left: Node, right: Node, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    _, left_idx, right_idx = np.intersect1d(
        left.tokens, right.tokens, True, return_indices=True
    )
    exact_dtype = np.float32 if len(left_idx) < 1 << 24 else np.float64
    overlaps = (
        left.holds[left_idx].astype(exact_dtype).T
        @ right.holds[right_idx].astype(exact_dtype)
    ).astype(int)
    numerator = threshold.numerator
    denominator = threshold.denominator
    is_similar = (
        overlaps * (numerator + denominator)
        >= (left.sizes[:, None] + right.sizes) * numerator
    )
    rows, columns = np.nonzero(np.triu(is_similar, 1) if left is right else is_similar)
    return rows + left.first, columns + right.first
