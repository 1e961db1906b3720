"""Cover trees over a bounded number of unit vectors (Beygelzimer, Kakade and Langford 2006).

These are the lower levels of the tree in `embedding_dedup`, small enough for one task.
"""

import math
from typing import NamedTuple

import numpy as np

# Margin added to distance bounds, well above the floating-point error of a distance.
TOLERANCE = 1e-6


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ other_points.T, 0))


def cluster_farthest_first(
    points: np.ndarray, radius: float, max_centres: int
) -> np.ndarray:
    """Return the index of each point's nearest centre, using farthest-first traversal.

    Starting from the first point, centres more than ``radius`` apart are added until all points
    are covered or ``max_centres`` is reached.
    """
    nearest = np.zeros(len(points), np.int64)
    min_distances = pairwise_distances(points, points[0])
    for _ in range(max_centres - 1):
        centre = min_distances.argmax()
        if min_distances[centre] <= radius:
            break
        distances = pairwise_distances(points, points[centre])
        is_closer = distances < min_distances
        nearest[is_closer], min_distances[is_closer] = centre, distances[is_closer]
    return nearest


class CoverTree(NamedTuple):
    """Cover tree storing node ``centres`` and covering ``radii``, indexed by level and point."""

    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, levels: int) -> "CoverTree":
        """Build nested levels of radius 1, 1/2, 1/4, etc.; centres persist in all lower levels."""
        centres = np.zeros((levels, len(points)), np.int64)
        radii = np.zeros((levels, len(points)))
        parents = np.zeros(len(points), np.int64)
        for level in range(levels):
            centres[level] = parents
            for parent in np.flatnonzero(np.bincount(parents) > 1):
                members = np.flatnonzero(parents == parent)
                members = members[np.argsort(members != parent, kind="stable")]
                nearest = cluster_farthest_first(
                    points[members], 0.5**level, len(members)
                )
                centres[level, members] = members[nearest]
            parents = centres[level]
            np.maximum.at(
                radii[level], parents, np.linalg.norm(points - points[parents], axis=1)
            )
            radii[level] = radii[level, parents]
        return cls(points, centres, radii)

    def links(self, other: "CoverTree", threshold: float) -> np.ndarray:
        """Return a boolean matrix of cross-tree point pairs with cosine similarity >= ``threshold``.

        Uses dual-tree traversal. A node pair is pruned if its lower distance bound is out of
        range, and accepted in full if its upper bound is in range. Only points in undecided pairs
        advance to the next level; those remaining at the end are compared directly.
        """
        max_distance = cosine_to_distance(threshold)
        matches = np.zeros((len(self.points), len(other.points)), bool)
        undecided = ~matches
        rows = np.arange(len(self.points))
        columns = np.arange(len(other.points))
        for level in range(len(self.centres)):
            nodes, node_index = np.unique(
                self.centres[level, rows], return_inverse=True
            )
            other_nodes, other_node_index = np.unique(
                other.centres[level, columns], return_inverse=True
            )
            distances = pairwise_distances(
                self.points[nodes], other.points[other_nodes]
            )
            margin = (
                self.radii[level, nodes, None]
                + other.radii[level, other_nodes]
                + TOLERANCE
            )
            all_match = (distances + margin <= max_distance)[node_index][
                :, other_node_index
            ]
            may_match = (distances - margin <= max_distance)[node_index][
                :, other_node_index
            ]
            matched_rows, matched_columns = np.nonzero(undecided & all_match)
            matches[rows[matched_rows], columns[matched_columns]] = True
            undecided &= may_match & ~all_match
            active_rows = undecided.any(axis=1)
            active_columns = undecided.any(axis=0)
            rows = rows[active_rows]
            columns = columns[active_columns]
            undecided = undecided[active_rows][:, active_columns]
        similarities = self.points[rows] @ other.points[columns].T
        matches[np.ix_(rows, columns)] |= undecided & (similarities >= threshold)
        return matches
