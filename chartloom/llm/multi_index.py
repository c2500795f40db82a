"""An inverted multi-index with one codebook per vector half and one cell per centroid pair.

Similarity is the inner product, so a query's distance to a centroid is the negated inner product.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), num_clusters, replace=len(points) < num_clusters)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def iter_cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield all cells by increasing total distance, given the distances to each half's centroids.

    This is the multi-sequence algorithm of Babenko and Lempitsky ("The Inverted Multi-Index",
    2012). The heap holds only the frontier, so the cost scales with the number of cells consumed
    rather than the total number of cells.
    """
    rows, columns = (
        np.argsort(distances, kind="stable")
        for distances in (first_distances, second_distances)
    )
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    rows = (rows * len(columns)).tolist()
    columns = columns.tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


@dataclass(frozen=True)
class MultiIndex:
    """Equal-sized codebooks for the `first` and `second` halves of the vector dimensions."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "MultiIndex":
        """Train a k-means codebook on each half of the sample vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_kmeans(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Iterate over all cells by decreasing similarity to `query`."""
        split_index = self.first.shape[1]
        return iter_cells_by_distance(
            -(self.first @ query[:split_index]), -(self.second @ query[split_index:])
        )
