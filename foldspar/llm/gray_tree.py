"""The lower levels of a Gray-order index: a tree over one block of codes, searched within a single task.

Adjacent codes in Gray order differ in few bits, so a contiguous range shares many bits. Each node represents such a
range and stores a ``mask`` of the shared bits and their ``pattern``. Each level down adds bits to the mask, so the
distance between two nodes is a lower bound for all codes below them, and the pair of subtrees can be pruned once it
exceeds the limit (Tang et al., 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_AT_ONCE = 1 << 14
_LEFT_CHILD, _RIGHT_CHILD = np.array([[0, 0, 1, 1], [0, 1, 0, 1]], np.int32)


class HammingLimits(NamedTuple):
    """Maximum Hamming distance between two codes: ``n_bits`` overall and ``n_leading`` within the ``leading`` mask."""

    n_bits: int
    leading: int = 0
    n_leading: int = 0

    def allows(self, diff_bits: np.ndarray) -> np.ndarray:
        leading_distance = np.bitwise_count(diff_bits & np.uint64(self.leading))
        return (np.bitwise_count(diff_bits) <= self.n_bits) & (
            leading_distance <= self.n_leading
        )


class Level(NamedTuple):
    """The nodes of one tree level. Node ``i`` has children ``2i`` and ``2i + 1``."""

    masks: np.ndarray
    patterns: np.ndarray

    def parents(self) -> "Level":
        left = np.arange(0, len(self.masks), 2)
        right = np.minimum(left + 1, len(self.masks) - 1)
        masks = (
            self.masks[left]
            & self.masks[right]
            & ~(self.patterns[left] ^ self.patterns[right])
        )
        return Level(masks, self.patterns[left] & masks)


def build_tree(codes: np.ndarray, height: int) -> list[Level]:
    """Build the tree levels over unsigned codes in Gray order, from the leaves up to the root."""
    levels = [Level(np.full(len(codes), ~np.uint64(0)), codes)]
    for _ in range(height):
        levels.append(levels[-1].parents())
    return levels


def find_near_pairs(
    left: np.ndarray, right: np.ndarray | None, limits: HammingLimits
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs within ``limits``, self-joining ``left`` if ``right`` is None."""
    height = (max(len(left), 0 if right is None else len(right)) - 1).bit_length()
    left_tree = build_tree(left, height)
    right_tree = left_tree if right is None else build_tree(right, height)
    root = np.zeros(1, np.int32)
    stack = [(height, root, root)]
    while stack:
        level, left_idx, right_idx = stack.pop()
        lhs, rhs = left_tree[level], right_tree[level]
        is_near = limits.allows(
            (lhs.patterns[left_idx] ^ rhs.patterns[right_idx])
            & lhs.masks[left_idx]
            & rhs.masks[right_idx]
        )
        left_idx = left_idx[is_near]
        right_idx = right_idx[is_near]
        if level == 0:
            yield left_idx, right_idx
            continue
        left_idx = (2 * left_idx[:, None] + _LEFT_CHILD).ravel()
        right_idx = (2 * right_idx[:, None] + _RIGHT_CHILD).ravel()
        is_valid = (left_idx < len(left_tree[level - 1].masks)) & (
            right_idx < len(right_tree[level - 1].masks)
        )
        if right is None:
            is_valid &= left_idx <= right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        for start in range(0, len(left_idx), _PAIRS_AT_ONCE):
            stack.append(
                (
                    level - 1,
                    left_idx[start : start + _PAIRS_AT_ONCE],
                    right_idx[start : start + _PAIRS_AT_ONCE],
                )
            )


def _union_sets(roots: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). On entry and exit, every element points directly to its set's minimum."""
    while (is_disjoint := roots[nodes] != roots[others]).any():
        nodes = roots[nodes[is_disjoint]]
        others = roots[others[is_disjoint]]
        np.minimum.at(roots, np.maximum(nodes, others), np.minimum(nodes, others))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray | None, limits: HammingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the ``find_near_pairs`` graph as pairs of codes, with fewer edges than codes."""
    codes, offset = (
        (left, 0) if right is None else (np.concatenate([left, right]), len(left))
    )
    roots = np.arange(len(codes))
    for left_idx, right_idx in find_near_pairs(left, right, limits):
        roots = _union_sets(roots, left_idx, right_idx + offset)
    has_parent = roots != np.arange(len(codes))
    return codes[has_parent], codes[roots[has_parent]]
