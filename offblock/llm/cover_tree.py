"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs."""

import math
from collections.abc import Iterator

import numpy as np

from offblock.llm.tasks import sizes_to_offsets, concat_ranges, run_starts

# Exceeds the rounding error of a distance computed from a cosine.
DISTANCE_TOLERANCE = 1e-6

_FINEST_SCALE = 2.0**-16
_CANDIDATES_PER_BATCH = 128


def chord_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _assign_centers(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a center within ``radius``. Centers are more than ``radius`` apart."""
    assignments = np.empty(len(points), np.intp)
    unassigned = np.arange(len(points))
    while len(unassigned):
        candidates = unassigned[:_CANDIDATES_PER_BATCH]
        covers = points[candidates] @ points[unassigned].T >= 1 - radius**2 / 2
        is_center = np.ones(len(candidates), bool)
        conflicts = np.triu(covers[:, : len(candidates)], 1)
        for candidate in np.flatnonzero(conflicts.any(axis=1)):
            if is_center[candidate]:
                is_center &= ~conflicts[candidate]
        is_covered = covers[is_center].any(axis=0)
        first_center = covers[is_center][:, is_covered].argmax(axis=0)
        assignments[unassigned[is_covered]] = candidates[is_center][first_center]
        unassigned = unassigned[~is_covered]
    return assignments


class CoverTree:
    """Nested covers of a set of points, with the radius halved at each level.

    A node shares its center with its first child, levels without a split are skipped, and each
    leaf is one point. ``radii`` holds the exact distance from each center to its farthest point.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        nodes = [(np.arange(len(points)), 2.0)]
        radii = []
        child_counts = []
        for members, scale in nodes:
            radius, children = 0.0, []
            if len(members) > 1:
                radius = chord_distance((points[members] @ points[members[0]]).min())
                scale = (
                    min(scale, 2.0 ** math.ceil(math.log2(radius + DISTANCE_TOLERANCE)))
                    / 2
                )
                centers = (
                    _assign_centers(points[members], scale)
                    if scale > _FINEST_SCALE
                    else members
                )
                order = np.argsort(centers, kind="stable")
                children = np.split(members[order], run_starts(centers[order])[1:])
            nodes.extend([(child, scale) for child in children])
            radii.append(radius)
            child_counts.append(len(children))
        self.centres = np.array([members[0] for members, _ in nodes])
        self.radii = np.array(radii)
        self.is_leaf = np.array(child_counts) == 0
        self._first = np.where(
            self.is_leaf, np.arange(len(nodes)), 1 + sizes_to_offsets(child_counts)[:-1]
        )
        self._count = np.maximum(child_counts, 1)

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of each node, or the node itself if it is a leaf."""
        return concat_ranges(self._first[nodes], self._count[nodes])


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, cosines), with each pair reaching ``min_cosine`` once.

    Both trees are traversed together. A pair of nodes is pruned along with its subtrees if the
    distance between the centers exceeds the maximum distance plus both radii.
    """
    max_distance = chord_distance(min_cosine) + DISTANCE_TOLERANCE
    root = np.zeros(1, np.intp)
    stack = [(root, root)]
    while stack:
        left_frontier, right_frontier = stack.pop()
        cosines = (
            left.points[left.centres[left_frontier]]
            @ right.points[right.centres[right_frontier]].T
        )
        bounds = np.add.outer(
            left.radii[left_frontier] + max_distance, right.radii[right_frontier]
        )
        rows, columns = np.nonzero(cosines >= 1 - bounds * bounds / 2)
        left_nodes = left_frontier[rows]
        right_nodes = right_frontier[columns]
        left_is_leaf = left.is_leaf[left_nodes]
        right_is_leaf = right.is_leaf[right_nodes]

        is_match = left_is_leaf & right_is_leaf & (cosines[rows, columns] >= min_cosine)
        if is_match.any():
            scores = cosines[rows[is_match], columns[is_match]]
            yield left.centres[left_nodes[is_match]], right.centres[
                right_nodes[is_match]
            ], scores
        if (expand_right := left_is_leaf & ~right_is_leaf).any():
            stack.append(
                (
                    np.unique(left_nodes[expand_right]),
                    right.below(np.unique(right_nodes[expand_right])),
                )
            )
        if not left_is_leaf.all():
            left_nodes = left_nodes[~left_is_leaf]
            right_nodes = right_nodes[~left_is_leaf]
            starts = run_starts(left_nodes)
            for start, candidates in zip(
                starts, np.split(right_nodes, starts[1:]), strict=True
            ):
                stack.append(
                    (left.below(left_nodes[start : start + 1]), right.below(candidates))
                )
