"""Jaccard matching between two cells of shingle sets, using prefix filtering and verification.

Two sets with a Jaccard similarity of ``t`` share one of their first ``n - ceil(t * n) + 1``
shingles under *every* global order. Each order therefore gives a filter with no false negatives,
and their intersection is much more selective than any single filter (Rong et al., 2013).

In every order, shingles unique to one set sort first. These can never match, so a set is stored as
its ``size`` and its ``shared`` shingles in ascending order of frequency.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyweave.llm.texts import Batches
from tallyweave.operators.kernels import merge_links

ShingleOrder = Callable[[np.ndarray], np.ndarray]

GLOBAL_ORDERS: tuple[ShingleOrder, ...] = (
    lambda rarest_first: rarest_first,
    lambda rarest_first: np.sort(rarest_first),
    lambda rarest_first: np.sort(rarest_first)[::-1],
)

LINKS_SCHEMA = "set_id long, root long, n_links long"

_COLUMNS_PER_MATMUL = 4096


class Cell:
    """Shingle sets with ``set_id``, ``size``, ``copies``, ``shared`` and a usually null ``crowd``."""

    def __init__(self, sets: pa.StructArray, threshold: Fraction) -> None:
        self.ids, self.sizes, self.copies, self.crowds = (
            sets.field(name).fill_null(-1).to_numpy()
            for name in ("set_id", "size", "copies", "crowd")
        )
        self.shared = [shingles.values.to_numpy() for shingles in sets.field("shared")]
        self._threshold = threshold

    def prefix(self, index: int, order: ShingleOrder) -> np.ndarray:
        """Return the shared shingles in the prefix of the set at ``index`` under ``order``."""
        min_overlap = math.ceil(self._threshold * int(self.sizes[index]))
        return order(self.shared[index])[
            : max(len(self.shared[index]) - min_overlap + 1, 0)
        ]


def compare_cells(batches: Batches, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Match each ``left`` cell against ``right``, or against itself if ``right`` is null.

    Pairs are aggregated within the task. Each matched set yields one row with the ``root`` of its
    connected component and the number of documents it matches, both local to the two cells.
    """
    for batch in batches:
        results = []
        for left_sets, right_sets in zip(batch["left"], batch["right"]):
            left = Cell(left_sets.values, threshold)
            right = Cell(right_sets.values, threshold) if right_sets.is_valid else left
            matches = verify_pairs(
                left, right, find_candidate_pairs(left, right, threshold), threshold
            )
            results.extend(_summarize_links(left, right, matches))
        if results:
            yield pa.concat_batches(results)


def find_candidate_pairs(
    left: Cell,
    right: Cell,
    threshold: Fraction,
    orders: tuple[ShingleOrder, ...] = GLOBAL_ORDERS,
) -> np.ndarray:
    """Return a mask of pairs that pass the size and prefix filters and do not share a ``crowd``."""
    smaller, larger = (
        ufunc.outer(left.sizes, right.sizes) for ufunc in (np.minimum, np.maximum)
    )
    candidates = smaller * threshold.denominator >= larger * threshold.numerator
    candidates &= (left.crowds[:, None] != right.crowds) | (right.crowds < 0)
    if left is right:
        candidates = np.triu(candidates, 1)
    for order in orders:
        candidates &= (
            _count_overlaps(
                left, right, candidates, lambda cell, i: cell.prefix(i, order)
            )
            > 0
        )
    return candidates


def verify_pairs(
    left: Cell, right: Cell, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of candidates that meet the Jaccard threshold, using integer arithmetic."""
    intersection = _count_overlaps(
        left, right, candidates, lambda cell, i: cell.shared[i]
    )
    union = np.add.outer(left.sizes, right.sizes) - intersection
    return candidates & (
        intersection * threshold.denominator >= union * threshold.numerator
    )


def _count_overlaps(
    left: Cell,
    right: Cell,
    pair_mask: np.ndarray,
    get_shingles: Callable[[Cell, int], np.ndarray],
) -> np.ndarray:
    """Count common shingles for the pairs in ``pair_mask`` by multiplying incidence matrices."""
    counts = np.zeros(pair_mask.shape, np.int64)
    rows = np.flatnonzero(pair_mask.any(axis=1))
    cols = np.flatnonzero(pair_mask.any(axis=0))
    if not len(rows):
        return counts
    shingle_sets = [get_shingles(left, i) for i in rows] + [
        get_shingles(right, i) for i in cols
    ]
    set_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    columns = encoded.indices.to_numpy()
    n_columns = len(encoded.dictionary)
    for start in range(0, n_columns, _COLUMNS_PER_MATMUL):
        in_chunk = (start <= columns) & (columns < start + _COLUMNS_PER_MATMUL)
        incidence = np.zeros(
            (len(shingle_sets), min(n_columns - start, _COLUMNS_PER_MATMUL)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        counts[np.ix_(rows, cols)] += (
            incidence[: len(rows)] @ incidence[len(rows) :].T
        ).astype(np.int64)
    return counts


def _summarize_links(
    left: Cell, right: Cell, matches: np.ndarray
) -> Iterator[pa.RecordBatch]:
    rows, cols = np.nonzero(matches)
    endpoints = left.ids[rows], right.ids[cols]
    ids, codes = np.unique(np.concatenate(endpoints), return_inverse=True)
    neighbor_copies = np.concatenate([right.copies[cols], left.copies[rows]])
    n_links = np.bincount(codes, neighbor_copies).astype(np.int64)
    for components in merge_links(
        [pa.record_batch(list(endpoints), names=["src", "dst"])], seed=0
    ):
        link_counts = n_links[ids.searchsorted(components["vertex_id"].to_numpy())]
        yield pa.record_batch(
            {
                "set_id": components["vertex_id"],
                "root": components["root"],
                "n_links": link_counts,
            }
        )
