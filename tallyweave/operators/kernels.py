"""NumPy kernels over Arrow data, for the few operations that have no built-in Spark expression.

Spark handles partitioning, shuffling and combining results. Each kernel reads its partition in
bounded-size chunks. The module is pickled by value, so executors do not need the package installed.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Chunk size: the number of array elements that a kernel processes at once.
PIECE = 1 << 22
_TILES_PER_BATCH = 64

_SCORES = pa.schema(
    {"user_id": pa.int64(), "movie_id": pa.int64(), "score": pa.float64()}
)


def merge_links(batches: Batches, seed: int) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of ``(src, dst)`` edges.

    The root of a component is the vertex with the lowest random priority.
    """
    for chunk in _coalesce_batches(batches, lambda batch: batch.num_rows):
        endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        priority, first_indices, nodes = np.unique(
            _hash_ids(endpoints, seed), return_index=True, return_inverse=True
        )
        parent = np.arange(len(priority))
        edges = nodes.reshape(2, -1)
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        ids = endpoints[first_indices]
        yield pa.record_batch(
            {"vertex_id": ids, "root": ids[parent], "priority": priority[parent]}
        )


def lowest_offers(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Run multi-source Dijkstra on one partition's ``(src, dst, start, step)`` edges.

    ``start`` is the initial distance of ``src``, if it has one, and ``step`` is the edge weight.
    """
    adjacency = defaultdict(list)
    queue = []
    distances = {}
    for batch in batches:
        for src, dst, initial_distance, weight in zip(*batch.to_pydict().values()):
            if initial_distance is not None and src not in adjacency:
                heapq.heappush(queue, (initial_distance, src))
            adjacency[src].append((dst, weight))
    while queue:
        distance, vertex = heapq.heappop(queue)
        distances.setdefault(vertex, distance)
        for neighbor, weight in adjacency.pop(vertex, ()):
            heapq.heappush(queue, (distance + weight, neighbor))
    if distances:
        yield pa.record_batch(
            {"vertex_id": list(distances), "offer": list(distances.values())}
        )


def multiply_tiles(batches: Batches, rows: int, cols: int) -> Iterator[pa.RecordBatch]:
    """Multiply ``left`` by ``right`` tiles, summing consecutive products with the same key."""
    return _sum_consecutive_tiles(
        (key, (left.reshape(rows, -1) @ right.reshape(-1, cols)).ravel())
        for batch in batches
        for key, left, right in zip(
            _tile_keys(batch),
            _lists_to_matrix(batch["left"]),
            _lists_to_matrix(batch["right"]),
        )
    )


def sum_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum consecutive tiles with the same key."""
    return _sum_consecutive_tiles(
        tile
        for batch in batches
        for tile in zip(_tile_keys(batch), _lists_to_matrix(batch["tile_values"]))
    )


def sum_outer_products(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial sums ``(j1, j2, v)`` of sparse vector outer products, for ``j1 <= j2``."""
    for chunk in _coalesce_batches(
        batches,
        lambda batch: _count_elements(batch["left"]) + _count_elements(batch["right"]),
    ):
        left = _SparseRows(chunk["left"])
        right = _SparseRows(chunk["right"])
        n_cells = len(left.columns) * len(right.columns)
        terms = _iter_outer_product_terms(left, right)
        if n_cells <= 4 * PIECE:
            dense_sums = np.zeros(n_cells)
            for cell_indices, products in terms:
                np.add.at(dense_sums, cell_indices, products)
            partial_sums = [(np.flatnonzero(dense_sums), dense_sums[dense_sums != 0])]
        else:
            partial_sums = (
                _sum_by_cell(cell_indices, products) for cell_indices, products in terms
            )
        for cell_indices, values in partial_sums:
            j1 = left.columns[cell_indices // len(right.columns)]
            j2 = right.columns[cell_indices % len(right.columns)]
            yield pa.record_batch({"j1": j1, "j2": j2, "v": values})


def triangularize(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Reduce dense rows to the R factor of their QR decomposition (at most ``width`` rows)."""
    r_factor = np.empty((0, width))
    for batch in batches:
        r_factor = np.linalg.qr(
            np.vstack([r_factor, _lists_to_matrix(batch["row_values"])]), mode="r"
        )
    if len(r_factor):
        yield pa.record_batch({"row_values": list(r_factor)})


def make_top_k_unseen_kernel(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a kernel that scores a block of users against a block of movies.

    The kernel returns each user's top ``k`` movies, excluding those in ``seen``.
    """

    def score_block(users: pa.Table, movies: pa.Table) -> pa.Table:
        if not users.num_rows or not movies.num_rows:
            return _SCORES.empty_table()
        movies = movies.sort_by("movie_id")
        movie_ids = movies["movie_id"].to_numpy()
        seen = users["seen"].combine_chunks()
        user_factors, movie_factors = (
            _lists_to_matrix(table["factors"].combine_chunks())
            for table in (users, movies)
        )
        scores = user_factors @ movie_factors.T
        user_indices = np.repeat(np.arange(users.num_rows), _lengths(seen))
        seen_ids = seen.flatten().to_numpy()
        in_block = np.isin(seen_ids, movie_ids)
        scores[
            user_indices[in_block], np.searchsorted(movie_ids, seen_ids[in_block])
        ] = -np.inf
        top_indices = np.argpartition(scores, max(len(movie_ids) - k, 0), axis=1)[
            :, -k:
        ]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        is_unseen = top_scores > -np.inf
        user_ids = np.repeat(users["user_id"].to_numpy(), is_unseen.sum(axis=1))
        return pa.table(
            [user_ids, movie_ids[top_indices[is_unseen]], top_scores[is_unseen]],
            schema=_SCORES,
        )

    return score_block


def first_copies(batches: Batches, id_column: str) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chunk by ``id_column``, keeping the first occurrence."""
    for chunk in _coalesce_batches(
        batches, lambda batch: batch.num_rows * batch.num_columns
    ):
        yield chunk.take(np.unique(chunk[id_column].to_numpy(), return_index=True)[1])


class _SparseRows:
    """Lists of ``(j, v)`` structs in row-major COO format, with columns encoded from 0."""

    def __init__(self, lists: pa.ListArray) -> None:
        entries = lists.flatten()
        self.rows = np.repeat(np.arange(len(lists)), _lengths(lists))
        self.columns, codes = np.unique(
            entries.field("j").to_numpy(), return_inverse=True
        )
        order = np.argsort(self.rows * len(self.columns) + codes)
        self.codes = codes[order]
        self.values = entries.field("v").to_numpy()[order]

    def first_from(self, rows: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
        """Return the position of the first entry at or after each (row, column code) pair."""
        width = len(self.columns)
        return np.searchsorted(self.rows * width + self.codes, rows * width + codes)


def _iter_outer_product_terms(
    left: _SparseRows, right: _SparseRows
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat cell indices and values for the upper triangles of the row-wise outer products."""
    diagonal_codes = np.searchsorted(right.columns, left.columns)[left.codes]
    right_starts = right.first_from(left.rows, diagonal_codes)
    n_terms = right.first_from(left.rows + 1, 0) - right_starts
    # Process in column order so that the sums each chunk updates stay in the CPU cache.
    column_order = np.argsort(left.codes, kind="stable")
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(n_terms[column_order]) // (PIECE // 64))) + 1
    )
    for left_indices in np.split(column_order, split_points):
        counts = n_terms[left_indices]
        offsets = right_starts[left_indices] - (np.cumsum(counts) - counts)
        right_indices = np.arange(counts.sum()) + np.repeat(offsets, counts)
        cell_indices = (
            np.repeat(left.codes[left_indices] * len(right.columns), counts)
            + right.codes[right_indices]
        )
        yield cell_indices, np.repeat(left.values[left_indices], counts) * right.values[
            right_indices
        ]


def _sum_by_cell(
    cell_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_indices, codes = np.unique(cell_indices, return_inverse=True)
    return unique_indices, np.bincount(codes, values)


def _sum_consecutive_tiles(
    tiles: Iterable[tuple[tuple[int, int], np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[int, int], np.ndarray] = {}
    for key, values in tiles:
        if key not in sums and len(sums) == _TILES_PER_BATCH:
            yield _build_tile_batch(sums)
            sums = {}
        sums[key] = sums.get(key, 0.0) + values
    if sums:
        yield _build_tile_batch(sums)


def _build_tile_batch(tiles: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    block_rows, block_cols = zip(*tiles)
    return pa.record_batch(
        {
            "block_row": block_rows,
            "block_col": block_cols,
            "tile_values": list(tiles.values()),
        }
    )


def _tile_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return zip(batch["block_row"].to_pylist(), batch["block_col"].to_pylist())


def _coalesce_batches(
    batches: Batches, size_of: Callable[[pa.RecordBatch], int]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches, yielding a chunk once it exceeds ``PIECE`` elements."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += size_of(batch)
        if size > PIECE:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.concat_batches(buffer)


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _count_elements(lists: pa.ListArray) -> int:
    return int(_lengths(lists).sum())


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids with the SplitMix64 finalizer, which is one-to-one for a fixed seed."""
    mixed = ids.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)
