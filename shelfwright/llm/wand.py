"""Block-max WAND (Ding and Suel, 2011) over one shard of an inverted index, inside a task."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import inf

import numpy as np

from shelfwright.llm import arrays

BLOCK_SIZE = 32


def build_postings(terms: np.ndarray, items: np.ndarray, weights: np.ndarray) -> dict:
    """Build posting lists sorted by item, with the maximum weight of each list and block."""
    order = np.lexsort((items, terms))
    bounds = arrays.run_offsets(terms[order])
    weights = weights[order]
    block_bounds = arrays.sizes_to_offsets(-(-np.diff(bounds) // BLOCK_SIZE))
    term_idx = arrays.parent_indices(block_bounds)
    block_starts = bounds[term_idx] + BLOCK_SIZE * (
        np.arange(block_bounds[-1]) - block_bounds[term_idx]
    )
    return {
        "terms": terms[order][bounds[:-1]],
        "bounds": bounds,
        "items": items[order],
        "weights": weights,
        "peaks": np.maximum.reduceat(weights, bounds[:-1]),
        "blocks": block_bounds,
        "block_peaks": np.maximum.reduceat(weights, block_starts),
    }


class _PostingCursor:
    """A cursor over one term's posting list. ``item`` is infinite once the list is exhausted."""

    def __init__(self, postings: dict, term: int):
        term_slice = slice(*postings["bounds"][term : term + 2])
        self.items = postings["items"][term_slice]
        self.weights = postings["weights"][term_slice]
        self.block_peaks = postings["block_peaks"][postings["blocks"][term] :]
        self.peak, self.at, self.item = (
            float(postings["peaks"][term]),
            0,
            int(self.items[0]),
        )

    def advance(self, item: float) -> None:
        self.at = bisect_left(self.items, item, self.at)
        self.item = int(self.items[self.at]) if self.at < len(self.items) else inf

    def block_of(self, item: int) -> tuple[float, float]:
        """Return the max weight and exclusive end item of the block that would hold ``item``."""
        position = bisect_left(self.items, item, self.at)
        if position == len(self.items):
            return 0.0, inf
        last_idx = (
            min(position - position % BLOCK_SIZE + BLOCK_SIZE, len(self.items)) - 1
        )
        return self.block_peaks[position // BLOCK_SIZE], int(self.items[last_idx]) + 1


def retrieve(
    postings: dict, terms: Iterable[int], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield (item, score) for every item that scores at least ``threshold``.

    The score is the sum of the item's weights for the term indices in ``terms``.
    """
    cursors = [_PostingCursor(postings, term) for term in terms]
    while True:
        cursors = sorted(
            (c for c in cursors if c.item < inf), key=lambda cursor: cursor.item
        )
        upper_bounds = accumulate(cursor.peak for cursor in cursors)
        pivot = next(
            (c.item for c, bound in zip(cursors, upper_bounds) if bound >= threshold),
            None,
        )
        if pivot is None:
            return
        leading = [cursor for cursor in cursors if cursor.item <= pivot]
        block_maxes, block_ends = zip(*(cursor.block_of(pivot) for cursor in leading))
        if sum(block_maxes) < threshold:
            target = min(
                [*block_ends, *(cursor.item for cursor in cursors[len(leading) :][:1])]
            )
        elif leading[0].item < pivot:
            target = pivot
        else:
            score = sum(cursor.weights[cursor.at] for cursor in leading)
            target = pivot + 1
            if score >= threshold:
                yield pivot, float(score)
        for cursor in leading:
            cursor.advance(target)
