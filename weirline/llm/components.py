"""Distributed connected components that avoids task skew from high-degree nodes.

Nodes are hash-partitioned. Each iteration merges the edges that start in a partition, then
shortcuts every edge to its target's parent: the small-star and large-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Between the two steps, a partition's nodes
point to one local root per component instead of the component root, so even a component with a
third of all nodes stays distributed across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirline.storage import RollingMaterializer

EDGES_PER_PARTITION = 500_000
MIN_PARTITIONS = 8

_LARGE_CROWD = 4_096
_PARTITIONED_EDGES_SCHEMA = "node long, target long, part long"
_SHORTCUT_EDGES_SCHEMA = "node long, target long, root long, settled boolean"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(
    links: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` is an edge list with two integer columns. Direction and duplicates do not matter,
    and edges with a null endpoint are ignored. The number of iterations is logarithmic in the
    longest path. Each iteration is materialized to shared storage, replacing the previous one.
    """
    materializer = RollingMaterializer()
    links = links.toDF("node", "target").selectExpr(
        "bigint(node) node", "bigint(target) target"
    )
    links = materializer.store(links.filter("node != target"), "links")
    num_edges = links.count()
    parts = max(MIN_PARTITIONS, -(-num_edges // edges_per_partition))

    def run_small_star(table: pa.Table) -> pa.Table:
        nodes, targets = _link_via_local_roots(*_edge_endpoints(table))
        return pa.concat_tables(
            _partition_edges(nodes, targets, keys, parts) for keys in (nodes, targets)
        )

    def sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, targets = build_star_edges(*_edge_endpoints(batch))
            yield from _partition_edges(nodes, targets, nodes, parts).to_batches()

    def run_large_star(table: pa.Table) -> pa.Table:
        return _shortcut_edges(*_edge_endpoints(table), table["part"][0].as_py(), parts)

    links = links.withColumn("root", links.target)
    converged = not num_edges
    while not converged:
        partitioned = links.select("node", "target").mapInArrow(
            sparsify_edges, _PARTITIONED_EDGES_SCHEMA
        )
        merged = (
            partitioned.groupBy("part")
            .applyInArrow(run_small_star, _PARTITIONED_EDGES_SCHEMA)
            .groupBy("part")
        )
        links = materializer.store(
            merged.applyInArrow(run_large_star, _SHORTCUT_EDGES_SCHEMA), "links"
        )
        converged = links.filter("NOT settled").isEmpty()
        links = links.filter("node != target")
    return links.select("node", "root")


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to its smallest."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        parent = _compress_paths(parent)
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return nodes[is_non_root], nodes[parent][is_non_root]


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the updated ``roots`` after adding edges between indices ``left`` and ``right``."""
    old_roots, new_roots = build_star_edges(roots[left], roots[right])
    root_mapping = np.arange(len(roots))
    root_mapping[old_roots] = new_roots
    return root_mapping[roots]


def _compress_paths(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def _link_via_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build edges like ``build_star_edges``, but route large groups through a local root.

    The local root is the group's smallest node, and the only one to point to the component root.
    The partition's own nodes are always routed this way: the next step also sees their local
    root's edge, so this does not slow convergence.
    """
    nodes, roots = build_star_edges(left, right)
    is_local = np.isin(nodes, left)
    group_keys = np.unique(roots, return_inverse=True)[1] * 2 + is_local
    _, first_idx, group_idx, sizes = np.unique_all(group_keys)
    local_roots = nodes[first_idx][group_idx]
    is_indirect = (is_local | (sizes[group_idx] > _LARGE_CROWD)) & (
        local_roots != nodes
    )
    return nodes, np.where(is_indirect, local_roots, roots)


def _shortcut_edges(
    left: np.ndarray, right: np.ndarray, part: int, parts: int
) -> pa.Table:
    """Shortcut the edges that end in partition ``part`` by following those that start in it.

    Edges to a local root are unchanged, since the local root's own edge is shortcut instead. The
    partition is ``settled`` if none of its nodes has multiple targets and no edge from another
    partition could be shortcut. Once all partitions are settled, every ``root`` is final. A
    self-loop is appended so that the flag is emitted even if no edge ends in this partition.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    edge_keys = np.unique(endpoints[: len(left)] * len(nodes) + endpoints[len(left) :])
    src, dst = np.divmod(edge_keys, len(nodes))
    is_local = _part(nodes, parts) == part
    parent = np.arange(len(nodes))
    src_local = is_local[src]
    dst_local = is_local[dst]
    np.minimum.at(parent, src[src_local], dst[src_local])
    has_multiple_targets = (parent[src] != dst)[src_local].any()
    can_shortcut = (parent[dst] != dst)[~src_local].any()
    np.minimum.at(parent, src[src_local], _compress_paths(parent)[dst[src_local]])
    src = np.append(src[dst_local], 0)
    dst = np.append(dst[dst_local], 0)
    root = _compress_paths(parent)[dst]
    columns = {"node": src, "target": np.where(is_local[src], dst, root), "root": root}
    converged = np.full(len(src), not (has_multiple_targets or can_shortcut))
    return pa.table(
        {name: nodes[idx] for name, idx in columns.items()} | {"settled": converged}
    )


def _part(nodes: np.ndarray, parts: int) -> np.ndarray:
    return ((nodes.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(33)).view(
        np.int64
    ) % parts


def _partition_edges(
    nodes: np.ndarray, targets: np.ndarray, keys: np.ndarray, parts: int
) -> pa.Table:
    return pa.table({"node": nodes, "target": targets, "part": _part(keys, parts)})


def _edge_endpoints(links: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return links["node"].to_numpy(), links["target"].to_numpy()
