"""In-memory part of the nearest-neighbour index: balanced centroids and their search graph.

All vectors are unit-normalized, so Euclidean and cosine distance produce the same ranking.
"""

from typing import NamedTuple

import numpy as np

GRAPH_DEGREE = 24
ROW_BATCH_SIZE = 1024
PAIR_BATCH_SIZE = 1 << 16
LLOYD_ITERATIONS = 4


class Cells(NamedTuple):
    """Two-level quantizer: coarse ``centres`` and posting list ``centroids``.

    ``cell_of`` maps each centroid to its coarse cell, and the centroids are sorted by it.
    """

    centres: np.ndarray
    centroids: np.ndarray
    cell_of: np.ndarray

    @classmethod
    def of(
        cls, centres: np.ndarray, sub_centroids: dict[int, np.ndarray] | None = None
    ) -> "Cells":
        """Create one posting list per cell, except for cells split by ``sub_centroids``."""
        cell_centroids = [
            (sub_centroids or {}).get(cell, centre[None])
            for cell, centre in enumerate(centres)
        ]
        cell_of = np.repeat(np.arange(len(centres)), list(map(len, cell_centroids)))
        return cls(centres, np.vstack(cell_centroids), cell_of)

    def only(self, list_ids: np.ndarray) -> "Cells":
        """Return a copy restricted to ``list_ids``, which must be in ascending order."""
        return self._replace(
            centroids=self.centroids[list_ids], cell_of=self.cell_of[list_ids]
        )

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Find each vector's ``k`` nearest centroids, searching only its ``k`` nearest cells."""
        cells = nearest(vectors, self.centres, k)[0]
        k = min(k, len(self.centroids))
        indices = np.zeros((cells.size, k), np.int64)
        distance = np.full((cells.size, k), np.inf)
        for slots in _group_indices_by_value(cells.ravel()):
            start, end = np.searchsorted(
                self.cell_of, cells.flat[slots[0]] + np.arange(2)
            )
            if start < end:
                queries = vectors[slots // cells.shape[1]]
                local_indices, local_distance = nearest(
                    queries, self.centroids[start:end], k
                )
                indices[slots, : end - start], distance[slots, : end - start] = (
                    start + local_indices,
                    local_distance,
                )
        indices = indices.reshape(len(vectors), -1)
        distance = distance.reshape(len(vectors), -1)
        top_k = np.argsort(distance, kind="stable")[:, :k]
        return np.take_along_axis(indices, top_k, 1), np.take_along_axis(
            distance, top_k, 1
        )


def fit_balanced_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to ``n_centroids`` centroids, each the nearest to at least one sample vector.

    The distinct vectors are bisected into equal-sized cells, then refined with a few Lloyd
    iterations.
    """
    sample = np.unique(sample, axis=0)
    centroids = np.array(_bisect(sample, min(n_centroids, len(sample))))
    for _ in range(LLOYD_ITERATIONS):
        cells = _group_indices_by_value(nearest(sample, centroids, 1)[0][:, 0])
        centroids = np.array([_compute_centroid(sample[members]) for members in cells])
    return centroids[np.unique(nearest(sample, centroids, 1)[0])]


def build_neighbour_graph(cells: Cells) -> np.ndarray:
    """Build the centroids' k-NN graph, with power-of-two skip links to keep it connected."""
    n_centroids = len(cells.centroids)
    strides = 2 ** np.arange(n_centroids.bit_length())
    skip_links = (np.arange(n_centroids)[:, None] + strides) % n_centroids
    batches = np.split(
        cells.centroids, range(ROW_BATCH_SIZE, n_centroids, ROW_BATCH_SIZE)
    )
    neighbours = np.vstack(
        [cells.nearest(batch, GRAPH_DEGREE + 1)[0] for batch in batches]
    )
    return np.hstack([neighbours, skip_links]).astype(np.int32)


def nearest(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices, cosines = [], []
    for start in range(0, len(vectors), ROW_BATCH_SIZE):
        cosine = vectors[start : start + ROW_BATCH_SIZE] @ centroids.T
        top_k = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.argsort(-np.take_along_axis(cosine, top_k, 1)), 1
        )
        indices.append(top_k)
        cosines.append(np.take_along_axis(cosine, top_k, 1))
    return np.vstack(indices), _cosine_to_distance(np.vstack(cosines))


def assign(
    vectors: np.ndarray, cells: Cells, replicas: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors to posting lists, returning parallel arrays of row indices and list ids.

    Each vector is assigned to its nearest centroid and replicated, as a boundary vector, to those
    within ``ratio`` times that distance. A centroid is pruned if it is closer to an already
    selected centroid than to the vector, because a query would probe both lists anyway.
    """
    centroids = cells.centroids
    list_ids, distance = cells.nearest(vectors, replicas)
    is_selected = distance <= ratio * distance[:, :1]
    for rank in range(1, list_ids.shape[1]):
        for prior_rank in range(rank):
            cosine = np.einsum(
                "ij,ij->i",
                centroids[list_ids[:, prior_rank]],
                centroids[list_ids[:, rank]],
            )
            is_selected[:, rank] &= ~is_selected[:, prior_rank] | (
                _cosine_to_distance(cosine) >= distance[:, rank]
            )
    return np.nonzero(is_selected)[0], list_ids[is_selected]


def estimate_boundary_ratio(sample: np.ndarray, cells: Cells, fraction: float) -> float:
    """Estimate the distance ratio that puts ``fraction`` of the vectors near a second centroid."""
    distance = cells.nearest(sample, 2)[1]
    ratio = np.quantile(distance[:, -1] / distance[:, 0], fraction, method="lower")
    return float(ratio) if np.isfinite(ratio) else 1.0


def select_probe_lists(
    queries: np.ndarray,
    centroids: np.ndarray,
    graph: np.ndarray,
    ratio: float,
    min_probes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Beam-search the graph and return query row indices and list ids to probe, nearest first.

    Each query probes its ``min_probes`` nearest centroids, plus all within ``ratio`` times the
    distance to the farthest of those. The nearest centroid would be a poor reference: a query can
    lie almost exactly on it, and a ratio large enough for that query would make all others probe
    nearly every list.

    The search is vectorized across queries. Each (query, centroid) pair is encoded as a single
    integer, and only visited pairs use memory.
    """
    n_centroids = len(centroids)
    query_ids = np.arange(len(queries))
    visited = frontier = query_ids * n_centroids
    beam, distance = visited[:0], np.empty(0)
    while True:
        cosines = [
            np.einsum(
                "ij,ij->i",
                queries[pairs // n_centroids],
                centroids[pairs % n_centroids],
            )
            for pairs in np.split(
                frontier, range(PAIR_BATCH_SIZE, len(frontier), PAIR_BATCH_SIZE)
            )
        ]
        n_expanded = len(beam)
        beam = np.append(beam, frontier)
        distance = np.append(distance, _cosine_to_distance(np.hstack(cosines)))
        order = np.lexsort((distance, beam // n_centroids))
        row = beam[order] // n_centroids
        offsets = np.searchsorted(row, query_ids)
        sizes = np.bincount(row)
        reference_distance = distance[
            order[offsets + np.minimum(sizes, min_probes) - 1]
        ]
        is_probed = distance[order] <= ratio * reference_distance[row]
        in_beam = (
            np.arange(len(row)) - offsets[row]
            < np.bincount(row, is_probed)[row] + GRAPH_DEGREE
        )
        active_queries, centroid_ids = np.divmod(
            beam[order[in_beam & (order >= n_expanded)]], n_centroids
        )
        frontier = np.setdiff1d(
            active_queries[:, None] * n_centroids + graph[centroid_ids], visited
        )
        if not frontier.size:
            return np.divmod(beam[order[is_probed]], n_centroids)
        beam = beam[order[in_beam]]
        distance = distance[order[in_beam]]
        visited = np.append(visited, frontier)


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct value, in ascending order of value."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Convert to Euclidean distance, clamped above 0 so a large ratio can reach every centroid."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-6))


def _compute_centroid(members: np.ndarray) -> np.ndarray:
    total = members.sum(axis=0)
    norm = np.linalg.norm(total)
    return total / norm if norm > 1e-9 else members[0]


def _bisect(members: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return the centres of ``n_cells`` equal-sized cells, using recursive balanced 2-means."""
    if n_cells == 1:
        return [_compute_centroid(members)]
    half = n_cells // 2
    direction = members[-1] - members[0]
    for _ in range(LLOYD_ITERATIONS):
        ordered = members[np.argsort(members @ direction)]
        left, right = np.split(ordered, [len(members) * half // n_cells])
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, half) + _bisect(right, n_cells - half)
