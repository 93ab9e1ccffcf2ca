"""Find near-duplicate embeddings with cross-polytope LSH, verified by exact cosine similarity.

Pairs are never materialized as rows. Each task emits an edge count and one target node per
vector. A pair that collides in several buckets is counted only in the first. Skew from large
groups is handled in three ways:

- Identical vectors are deduplicated into one node, weighted by their count.
- Vectors within half the threshold angle of a common centroid form a clique, by the triangle
  inequality. Its edges are counted without pairwise comparison. Centroids come from a sample.
- A bucket that is still oversized is split into slices, with one task per pair of slices (a cell).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column
from weirline.llm.components import connected_components, union_roots
from weirline.llm.cross_polytope import (
    CrossPolytopeLSH,
    is_candidate_pair,
    probes_primary_bucket,
    normalize_vectors,
)
from weirline.llm.skew import (
    SALT_COLUMN,
    broadcast_if_small,
    salted_join_groups,
    collect_salts,
    uniform,
)
from weirline.storage import materialize

MIN_COSINE = 0.9
RECALL = 0.999
BUCKET_ROWS = 512
SLICE_ROWS = 4_096
# Sample size for finding centroids, capped at a quarter of the vectors.
# The sample is only an optimization: clusters that it misses are compared pairwise.
CENTROID_SAMPLE_ROWS = 4_096

_LEAST_CROWD, _ROWS_AT_ONCE = 4, 128
_NO_CLIQUE = -1
_BUCKET_KEYS = ["length", "table", "bucket"]
_EDGES_SCHEMA = "node long, links long, target long"


def find_near_duplicate_vectors(
    rows: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    bucket_rows: int = BUCKET_ROWS,
    slice_rows: int = SLICE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per integer ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Pairs below ``min_cosine`` never match. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Each component is identified by
    its smallest id, which is the one kept.

    A vector has no matches if it or its id is null, if it is empty or zero, or if any element is
    null or non-finite. Vectors of different dimensions never match. Rows with the same id are
    deduplicated to their greatest vector.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    by_id = rows.groupBy(column(vec_id).cast("long").alias("vec_id"))
    is_valid = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
                   AND forall(vector, x -> abs(double(x)) < double('inf'))"""
    vectors = by_id.agg(F.max(column(vector)).alias("vector"))
    vectors = vectors.withColumn("vector", F.expr(f"IF({is_valid}, vector, NULL)"))
    groups = vectors.groupBy("vector").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("weight"),
        collect_salts(F.col("vec_id")),
    )
    groups = materialize(groups, "distinct-vectors")
    distinct_vectors = groups.filter("vector IS NOT NULL").drop(SALT_COLUMN)

    count = distinct_vectors.count()
    index = CrossPolytopeLSH.sized_for(count, bucket_rows, min_cosine, recall, seed)
    hashed = materialize(
        _with_lsh_buckets(distinct_vectors, count, index, min_cosine), "hashed-vectors"
    )
    edges = _find_bucket_edges(hashed, index, min_cosine, slice_rows)
    edges = materialize(edges.union(_find_clique_edges(hashed)), "vector-links")

    edge_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(edges.select("node", "target"))
    groups = groups.join(edge_counts, "node", "left").join(roots, "node", "left")
    result = salted_join_groups(
        vectors, groups, ["vector"], F.col("vec_id")
    ).selectExpr(
        "vec_id",
        "IF(vector IS NULL, 0, weight - 1 + coalesce(links, 0)) AS n_links",
        "IF(vector IS NULL, vec_id, coalesce(root, node)) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _with_lsh_buckets(
    vectors: DataFrame, count: int, index: CrossPolytopeLSH, min_cosine: float
) -> DataFrame:
    """Add each vector's ``buckets``, concatenated across hash tables, and its ``clique``."""
    fraction = min(CENTROID_SAMPLE_ROWS / max(count, 1), 0.25)
    sample = (
        vectors.filter(uniform(index.seed, "node") < fraction).toArrow().sort_by("node")
    )
    centroids_by_dim = {
        unit_vectors.shape[1]: _find_centroids(unit_vectors, min_cosine)
        for _, unit_vectors in _group_by_dimension(sample)
    }
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in _group_by_dimension(pa.table(batch)):
                buckets = np.hstack(
                    [
                        index.buckets(unit_vectors, table)
                        for table in range(index.tables)
                    ]
                )
                offsets = np.arange(len(unit_vectors) + 1) * buckets.shape[1]
                clique = np.full(len(unit_vectors), _NO_CLIQUE)
                if len(centroids := centroids_by_dim.get(unit_vectors.shape[1], ())):
                    is_near = unit_vectors @ centroids.T > half_angle_cosine
                    clique = np.where(
                        is_near.any(axis=1), is_near.argmax(axis=1), clique
                    )
                bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
                rows = rows.append_column("buckets", bucket_lists)
                yield from rows.append_column("clique", pa.array(clique)).to_batches()

    schema = f"{vectors.schema.toNullable().toDDL()}, buckets array<long>, clique long"
    return vectors.mapInArrow(add_buckets, schema).withColumn(
        "length", F.size("vector")
    )


def _find_centroids(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the centroids of the dense clusters in a sample, largest first."""
    offsets = range(0, len(unit_vectors), _ROWS_AT_ONCE)
    adjacency = np.vstack(
        [
            unit_vectors[i : i + _ROWS_AT_ONCE] @ unit_vectors.T >= min_cosine
            for i in offsets
        ]
    )
    is_unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for idx in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if (
            is_unassigned[idx]
            and np.count_nonzero(cluster := adjacency[idx] & is_unassigned)
            >= _LEAST_CROWD
        ):
            centroids.append(unit_vectors[cluster].sum(axis=0))
            is_unassigned &= ~cluster
    return normalize_vectors(np.reshape(centroids, (-1, unit_vectors.shape[1])))


def _find_clique_edges(hashed: DataFrame) -> DataFrame:
    """Count each member's edges within its clique and point it to the clique's smallest node.

    The broadcast is safe because there are fewer cliques than sampled vectors.
    """
    members = hashed.filter(F.col("clique") != _NO_CLIQUE)
    keys = ["length", "clique"]
    cliques = members.groupBy(*keys).agg(
        F.sum("weight").alias("all"), F.min("node").alias("target")
    )
    return members.join(F.broadcast(cliques), keys).select(
        "node", (F.col("all") - F.col("weight")).alias("links"), "target"
    )


def _find_bucket_edges(
    hashed: DataFrame, index: CrossPolytopeLSH, min_cosine: float, slice_rows: int
) -> DataFrame:
    probes = hashed.select(
        "*", F.posexplode("buckets").alias("probe", "bucket")
    ).withColumns(
        {
            "table": F.expr(f"probe div {index.probes}"),
            "is_home": F.col("probe") % index.probes == 0,
        }
    )

    def verify(cell: pa.Table) -> pa.Table:
        return _verify_candidates(cell, index, min_cosine)

    cells = _replicate_to_cells(probes.drop("buckets", "probe"), slice_rows)
    return cells.groupBy(*_BUCKET_KEYS, "low", "high").applyInArrow(
        verify, _EDGES_SCHEMA
    )


def _replicate_to_cells(probes: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate each probe to every slice pair (``low``, ``high``) that includes its ``slice``.

    A bucket's largest clique occupies the last slices, which need no comparison with each other.
    """
    counts = probes.groupBy(*_BUCKET_KEYS, "clique").agg(F.count("*").alias("size"))
    largest_clique = F.max(
        F.when(F.col("clique") != _NO_CLIQUE, F.struct("size", "clique"))
    )
    hot_buckets = counts.groupBy(*_BUCKET_KEYS).agg(
        F.sum("size").alias("size"), largest_clique.alias("core")
    )
    hot_buckets = hot_buckets.filter(F.col("size") > slice_rows).selectExpr(
        *_BUCKET_KEYS,
        "core.clique AS core_clique",
        f"ceil(core.size / {slice_rows}) AS core_slices",
        f"ceil((size - coalesce(core.size, 0)) / {slice_rows}) AS slices",
    )
    hot_buckets = broadcast_if_small(materialize(hot_buckets, "crowded-buckets"))
    df = probes.join(hot_buckets, _BUCKET_KEYS, "left").fillna(
        {"core_slices": 0, "slices": 1}
    )
    df = df.filter("slices > 0").selectExpr(
        *probes.columns,
        """IF(clique = core_clique, slices + pmod(xxhash64(node), core_slices),
              pmod(xxhash64(node), slices)) AS slice""",
        "explode(sequence(0, slices + IF(clique = core_clique, 0, core_slices) - 1)) AS other",
    )
    slice_pair = {
        "low": F.least("slice", "other"),
        "high": F.greatest("slice", "other"),
    }
    return df.withColumns(slice_pair).drop("other")


def _verify_candidates(
    cell: pa.Table, index: CrossPolytopeLSH, min_cosine: float
) -> pa.Table:
    """Return a weighted edge count and a ``target`` for each vector with a match in the cell."""
    node = cell["node"].to_numpy()
    weight = cell["weight"].to_numpy()
    edge_counts = np.zeros(len(node), np.int64)
    roots = np.arange(len(node))
    for rows, columns, adjacency in _iter_cell_edges(cell, index, min_cosine):
        edge_counts[rows] += adjacency @ weight[columns]
        edge_counts[columns] += weight[rows] @ adjacency
        while (unmerged := adjacency & (roots[rows, None] != roots[columns])).any():
            # Merging one edge per vector at least halves the number of components left to merge.
            row_edges = np.array([rows, columns[unmerged.argmax(axis=1)]])[
                :, unmerged.any(axis=1)
            ]
            column_edges = np.array([columns, rows[unmerged.argmax(axis=0)]])[
                :, unmerged.any(axis=0)
            ]
            roots = union_roots(roots, *np.hstack([row_edges, column_edges]))
    return pa.table({"node": node, "links": edge_counts, "target": node[roots]}).filter(
        edge_counts > 0
    )


def _iter_cell_edges(
    cell: pa.Table, index: CrossPolytopeLSH, min_cosine: float
) -> Iterator[tuple]:
    """Yield (row indices, column indices, adjacency) blocks of edges not counted elsewhere."""
    ((_, unit_vectors),), node = _group_by_dimension(cell), cell["node"].to_numpy()
    # Recomputing buckets for the few matched vectors is cheaper than shuffling them.
    buckets = np.zeros(
        (cell["table"][0].as_py() + 1, len(node), index.probes), np.int64
    )
    is_hashed = np.zeros(len(node), bool)
    for rows, columns, adjacency in _iter_similar_pairs(cell, unit_vectors, min_cosine):
        matched = np.union1d(rows, columns)
        if len(missing := matched[~is_hashed[matched]]):
            buckets[:, missing] = [
                index.buckets(unit_vectors[missing], i) for i in range(len(buckets))
            ]
            is_hashed[missing] = True
        *earlier_tables, current_table = buckets
        for table in earlier_tables:
            adjacency &= ~is_candidate_pair(table[rows, None], table[columns])
        is_mutual = probes_primary_bucket(
            current_table[rows, None], current_table[columns]
        )
        yield rows, columns, adjacency & (
            ~is_mutual | (node[rows, None] < node[columns])
        )


def _iter_similar_pairs(
    cell: pa.Table, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """Yield blocks of matches between each slice's primary-bucket vectors and the other slice.

    Pairs within the same clique are excluded.
    """
    clique, slice_ids, is_primary = (
        cell[name].to_numpy() for name in ("clique", "slice", "is_home")
    )
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    for row_slice, column_slice in {low: high, high: low}.items():
        primary_idx = np.flatnonzero(is_primary & (slice_ids == row_slice))
        candidate_idx = np.flatnonzero(slice_ids == column_slice)
        candidates = unit_vectors[candidate_idx].T
        for rows in np.split(
            primary_idx, range(_ROWS_AT_ONCE, len(primary_idx), _ROWS_AT_ONCE)
        ):
            adjacency = unit_vectors[rows] @ candidates >= min_cosine
            has_match = adjacency.any(axis=0)
            columns = candidate_idx[has_match]
            adjacency = adjacency.compress(has_match, axis=1)
            adjacency &= rows[:, None] != columns
            adjacency &= (clique[rows, None] != clique[columns]) | (
                clique[columns] == _NO_CLIQUE
            )
            row_mask = adjacency.any(axis=1)
            column_mask = adjacency.any(axis=0)
            if row_mask.any():
                yield rows[row_mask], columns[column_mask], adjacency[
                    row_mask
                ].compress(column_mask, axis=1)


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by vector dimension and yield each group with its matrix of unit vectors."""
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        yield group, normalize_vectors(
            pc.list_flatten(group["vector"]).to_numpy().reshape(-1, dim)
        )
