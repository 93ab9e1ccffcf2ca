"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

A node splits fingerprints by their distance to a vantage point. By the triangle inequality, two
similar fingerprints can fall in different branches only if both are near the boundary.

Over all 64 bits at a radius of 4, two thirds of fingerprints are near the boundary, so pruning is
ineffective. However, a pair that differs in 4 bits differs in at most 1 bit on one of three bit
blocks. Each block therefore gets its own tree, which measures distance on that block at radius 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ALL_BITS = np.uint64(2**64 - 1)
_PAIRS_PER_LEAF = 1 << 16
_POINT_BATCH_SIZE = 10_000
# Minimum fraction of points in the smaller branch for a block split to be used. Fingerprints that
# match on nearly the whole block are split on all 64 bits instead.
_MIN_SHARE = 0.2


class HammingBall(NamedTuple):
    """A search criterion matching pairs that differ in at most ``radius`` bits of ``mask``."""

    mask: np.uint64
    radius: int


class Split(NamedTuple):
    """A tree node, or one node per point when the fields are arrays.

    Distances up to and including ``boundary`` belong to the inner branch.
    """

    vantage: np.uint64
    mask: np.uint64
    radius: int
    boundary: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the outer points and of points that could match across the boundary."""
        margin = (
            np.bitwise_count((points ^ self.vantage) & self.mask).astype(int)
            - self.boundary
        )
        return margin > 0, (margin > -self.radius) & (margin <= self.radius)


class VantagePointTree(NamedTuple):
    """A search tree for pairs within both the ``block`` and ``whole`` Hamming balls."""

    block: HammingBall
    whole: HammingBall

    def split(self, points: np.ndarray, rng: np.random.Generator) -> Split:
        """Build a node that splits two or more distinct points as evenly as distances allow."""
        vantage = points[rng.integers(len(points))]
        for ball in self:
            inner_counts = np.cumsum(
                np.bincount(np.bitwise_count((points ^ vantage) & ball.mask))
            )
            min_branch_sizes = np.minimum(inner_counts, len(points) - inner_counts)
            if min_branch_sizes.max() >= _MIN_SHARE * len(points):
                break
        return Split(vantage, *ball, int(min_branch_sizes.argmax()))

    def top(self, sample: np.ndarray, depth: int, rng: np.random.Generator) -> Split:
        """Build the top ``depth`` levels. Leaves are shards; node n has children 2n and 2n + 1."""
        passthrough_node = Split(_ALL_BITS, _ALL_BITS, 0, 64)
        nodes = [passthrough_node]
        points_by_node = {1: sample}
        for node_id in range(1, 1 << depth):
            points = points_by_node.pop(node_id)
            nodes.append(
                self.split(points, rng) if len(points) > 1 else passthrough_node
            )
            is_outside, _ = nodes[-1].sides(points)
            points_by_node |= {
                2 * node_id: points[~is_outside],
                2 * node_id + 1: points[is_outside],
            }
        return Split(*map(np.array, zip(*nodes, strict=True)))

    def pairs(self, points: np.ndarray, is_home: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per leaf, the indices of matching pairs with at least one point in its home shard.

        ``points`` must be distinct.
        """
        rng = np.random.default_rng(0)
        home_indices = np.flatnonzero(is_home)
        stack = [(home_indices, home_indices), (home_indices, np.flatnonzero(~is_home))]
        while stack:
            small, large = sorted(stack.pop(), key=len)
            if len(small) * len(large) <= _PAIRS_PER_LEAF:
                distances = np.bitwise_count(points[small, None] ^ points[large])
                rows, columns = np.nonzero(distances <= self.whole.radius)
                yield np.array([small[rows], large[columns]])
                continue
            node = self.split(points[large], rng)
            inner, outer, inner_boundary, outer_boundary = _route_to_branches(
                node, points, large
            )
            if small is large:
                stack += [
                    (inner, inner),
                    (outer, outer),
                    (inner_boundary, outer_boundary),
                ]
            else:
                large_branches = (inner, outer, outer_boundary, inner_boundary)
                stack += zip(
                    _route_to_branches(node, points, small), large_branches, strict=True
                )


def build_forest(max_distance: int) -> list[VantagePointTree]:
    """Build one tree per bit block. By the pigeonhole principle, they cover every matching pair."""
    num_blocks = max_distance // 2 + 1
    masks = (
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    )
    whole_ball = HammingBall(_ALL_BITS, max_distance)
    return [
        VantagePointTree(
            HammingBall(np.uint64(mask), max_distance // num_blocks), whole_ball
        )
        for mask in masks
    ]


def route_to_shards(
    top_levels: Split, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Route points through ``top_levels``; return point indices, shard IDs and home-shard flags.

    Besides its home shard, a point is replicated to shards whose boundaries its ball overlaps.
    Replicas leave the home path only from inner to outer branches, since a pair needs to be
    co-located just once.
    """
    indices = np.arange(len(points))
    num_shards = len(top_levels.vantage)
    node_ids, is_home = np.ones(len(points), int), np.ones(len(points), bool)
    for _ in range(num_shards.bit_length() - 1):
        is_outside, near_boundary = Split(
            *(field[node_ids] for field in top_levels)
        ).sides(points[indices])
        needs_replica = near_boundary & ~(is_home & is_outside)
        node_ids = 2 * node_ids + is_outside
        node_ids, indices = np.append(node_ids, node_ids[needs_replica] ^ 1), np.append(
            indices, indices[needs_replica]
        )
        is_home = np.append(is_home, np.zeros(needs_replica.sum(), bool))
    return indices, node_ids - num_shards, is_home


def count_visits(top_levels: Split, points: np.ndarray) -> np.ndarray:
    """Count the points replicated to each shard from a different home shard."""
    replica_counts = np.zeros(len(top_levels.vantage), int)
    for batch in np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1):
        _, shard_ids, is_home = route_to_shards(top_levels, batch)
        replica_counts += np.bincount(
            shard_ids[~is_home], minlength=len(replica_counts)
        )
    return replica_counts


def _route_to_branches(
    node: Split, points: np.ndarray, indices: np.ndarray
) -> list[np.ndarray]:
    is_outside, near_boundary = node.sides(points[indices])
    return [
        indices[mask]
        for mask in (
            ~is_outside,
            is_outside,
            ~is_outside & near_boundary,
            is_outside & near_boundary,
        )
    ]
