"""Jaccard distances, Voronoi partitioning and similarity search for shingle sets within a single task."""

from collections.abc import Iterator, Sequence

import numpy as np

from viewmill.llm.tasks import find_run_boundaries

ShingleSets = Sequence[np.ndarray]

NUM_PIVOTS = 16

# Split a region only if its cells contain at most this fraction of its pairs.
MAX_SPLIT_COST_RATIO = 0.7

_BRUTE_FORCE_MAX_SETS = 32
_MAX_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


def intersection_and_union_sizes(
    left: ShingleSets, right: ShingleSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes for every pair of a left set and a right set."""
    sizes = np.array([len(shingles) for shingles in (*left, *right)])
    elements = np.concatenate([*left, *right])
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    bounds = find_run_boundaries(elements[order])
    is_left = set_indices < len(left)
    is_shared = np.logical_or.reduceat(is_left, bounds[:-1]) & np.logical_or.reduceat(
        ~is_left, bounds[:-1]
    )
    set_indices = set_indices[np.repeat(is_shared, np.diff(bounds))]
    columns = np.repeat(np.arange(is_shared.sum()), np.diff(bounds)[is_shared])

    intersection = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, min(_MAX_MATRIX_CELLS // len(sizes), is_shared.sum()))
    for start in range(0, is_shared.sum(), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sizes), chunk_width), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int64
        )
    return intersection, sizes[: len(left), None] + sizes[len(left) :] - intersection


def pairwise_jaccard(
    left: ShingleSets, right: ShingleSets, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard distances and a mask of linked pairs. The threshold check uses integer arithmetic."""
    intersection, union = intersection_and_union_sizes(left, right)
    return 1 - intersection / union, 100 * intersection >= percent * union


def assign_voronoi_cells(
    distances: np.ndarray, pivot_distances: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the cells each set belongs to, given its distances to the pivots.

    A set's primary cell is that of its nearest pivot. If it links to a set in another cell, then by the triangle
    inequality that cell's pivot is at most twice the link radius farther away. Each set is replicated to the earlier
    cells within that margin, so every linked pair is co-located in the earlier of its primary cells. Pivots within
    the margin of each other would share all their sets, so only the first of them gets a cell.
    """
    margin = 2 * (1 - percent / 100) + _ROUNDING_TOLERANCE
    selected_pivots = []
    for pivot, distance_row in enumerate(pivot_distances):
        if (distance_row[selected_pivots] > margin).all():
            selected_pivots.append(pivot)
    distances = distances[:, selected_pivots]
    within_margin = distances <= distances.min(axis=1, keepdims=True) + margin
    return within_margin & (
        np.arange(len(selected_pivots)) <= distances.argmin(axis=1, keepdims=True)
    )


def find_similar_pairs(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray, percent: int
) -> Iterator[np.ndarray]:
    """Yield all linked pairs between the sets indexed by `left` and `right`, as index arrays of shape (2, n).

    The sets are recursively partitioned into Voronoi cells for as long as that reduces the number of comparisons.
    """
    if not len(left) or not len(right):
        return
    members = np.union1d(left, right)
    if len(members) > _BRUTE_FORCE_MAX_SETS:
        pivots = np.linspace(0, len(members) - 1, NUM_PIVOTS).astype(int)
        distances, _ = pairwise_jaccard(
            [sets[i] for i in members], [sets[i] for i in members[pivots]], percent
        )
        membership = assign_voronoi_cells(distances, distances[pivots], percent).T
        cells = [
            (np.intersect1d(left, members[cell]), np.intersect1d(right, members[cell]))
            for cell in membership
        ]
        if sum(
            len(cell_left) * len(cell_right) for cell_left, cell_right in cells
        ) <= MAX_SPLIT_COST_RATIO * len(left) * len(right):
            for cell_left, cell_right in cells:
                yield from find_similar_pairs(sets, cell_left, cell_right, percent)
            return
    _, is_linked = pairwise_jaccard(
        [sets[i] for i in left], [sets[i] for i in right], percent
    )
    rows, columns = np.nonzero(is_linked)
    yield np.stack([left[rows], right[columns]])
