"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The top levels of each
tree partition the distinct fingerprints into shards, and a task searches each shard with the
remaining levels. It emits only enough edges to connect its matches, never all pairs in a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from weirline.functions.names import column, unique_column_name
from weirline.llm import vantage
from weirline.llm.components import connected_components, union_roots
from weirline.llm.skew import (
    SALT_COLUMN,
    broadcast_if_small,
    salted_join_groups,
    collect_salts,
    uniform,
)
from weirline.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHARD_ROWS = 1 << 16

# A tree's top levels are fitted on this many fingerprints per shard (at most 2**21 in total),
# capped at a quarter of all fingerprints. The sample affects only how balanced the shards are.
_SAMPLE_PER_SHARD = 32
_LARGEST_SAMPLE_SHARE = 0.25
_LEAST_DEPTH, _GREATEST_DEPTH = 2, 16
# A shard whose query count exceeds this multiple of ``shard_rows`` is split across several tasks.
_VISITS_PER_SLICE = 8
_SHINGLE_BATCH_SIZE = 1 << 15
_ROUTED_COLUMNS = ["fingerprint", "shard", "slices", "is_home"]


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. An output bit is set if
    it is set in more than half of the shingles' XXH64 hashes, counting duplicates. A text with
    fewer than ``shingle_words`` words forms one shingle. Null texts and texts without words give 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return F.arrow_udf(hash_batch, "long")(column(text).cast("string").cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is
    identified by its smallest document id. Texts without words are matched like any others. Rows
    with null ids are matched too, but never supply the component id. Duplicate rows are preserved.
    """
    fingerprints = docs.select(
        column(doc_id).alias("doc_id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    return cluster_fingerprints(fingerprints, max_distance, shard_rows).drop("row_no")


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``find_near_duplicates``.

    Null ids sort last. Exactly one row is kept even if ids or entire rows are duplicated.
    """
    key = unique_column_name("_key", docs)
    id_col = column(doc_id)
    key_fields = {
        "missing": id_col.isNull(),
        "id": id_col,
        "digest": F.xxhash64(column(text)),
    }
    keyed = docs.withColumn(
        key, F.struct(*(col.alias(name) for name, col in key_fields.items()))
    )
    components = find_near_duplicates(keyed, doc_id=key, text=text, **options)
    key_counts = components.groupBy(
        F.col("doc_id").alias(key), F.expr("doc_id = component_id").alias("stays")
    ).count()
    # Most rows pass through unchanged. List only the other rows' keys to avoid shuffling texts.
    dup_keys = materialize(key_counts.filter("NOT stays OR count > 1"), "duplicates")
    unique_rows = keyed.join(broadcast_if_small(dup_keys.select(key)), key, "left_anti")
    dup_rows = keyed.join(
        broadcast_if_small(dup_keys.filter("stays").select(key)), key, "left_semi"
    )
    return unique_rows.union(dup_rows.dropDuplicates([key])).drop(key)


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Add ``component_id`` to a narrow, materialized table with ``doc_id`` and ``fingerprint``."""
    row = F.struct(*df.columns)
    groups = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), collect_salts(row)
    )
    groups = materialize(
        groups.withColumnRenamed(SALT_COLUMN, "doc_salts"), "fingerprint-groups"
    )
    edges = _find_near_duplicate_edges(
        groups.select("fingerprint"), max_distance, shard_rows
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    groups = groups.join(roots, "fingerprint", "left")
    groups = groups.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = groups.groupBy("root").agg(
        F.min("first_id").alias("component_id"), collect_salts(F.col("fingerprint"))
    )
    groups = salted_join_groups(groups, component_ids, ["root"], F.col("fingerprint"))
    groups = groups.select(
        "fingerprint", "component_id", F.col("doc_salts").alias(SALT_COLUMN)
    )
    return salted_join_groups(df, groups, ["fingerprint"], row)


def _find_near_duplicate_edges(
    df: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Find edges between distinct fingerprints that give the same components as all close pairs."""
    count = df.count()
    trees = vantage.build_forest(max_distance)
    depth = min(max((count // shard_rows).bit_length(), _LEAST_DEPTH), _GREATEST_DEPTH)
    fraction = min((_SAMPLE_PER_SHARD << depth) / max(count, 1), _LARGEST_SAMPLE_SHARE)
    sample = np.sort(
        _fingerprints_to_numpy(
            df.filter(uniform(0, "fingerprint") < fraction).toArrow()
        )
    )
    routers = [tree.top(sample, depth, np.random.default_rng(0)) for tree in trees]
    slice_size = _VISITS_PER_SLICE * shard_rows * fraction
    slices = [
        (vantage.count_visits(router, sample) // slice_size).astype(int) + 1
        for router in routers
    ]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, router in enumerate(routers):
                indices, shards, is_home = vantage.route_to_shards(
                    router, _fingerprints_to_numpy(batch)
                )
                arrays = [
                    batch[0].take(indices),
                    shards + (tree_id << depth),
                    slices[tree_id][shards],
                ]
                yield pa.record_batch([*arrays, is_home], _ROUTED_COLUMNS)

    def search_shard(shard: pa.Table) -> pa.Table:
        tree = trees[shard["shard"][0].as_py() >> depth]
        points = _fingerprints_to_numpy(shard)
        roots = _joined(tree.pairs(points, shard["is_home"].to_numpy()), len(points))
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        points = points.view(np.int64)
        return pa.table({"node": points[non_roots], "target": points[roots[non_roots]]})

    routed = df.mapInArrow(
        route_batches, "fingerprint long, shard long, slices long, is_home boolean"
    )
    slice_expr = "IF(is_home, sequence(0, slices - 1), array(pmod(xxhash64(fingerprint), slices)))"
    routed = routed.withColumn("slice", F.explode(F.expr(slice_expr))).drop("slices")
    return routed.groupBy("shard", "slice").applyInArrow(
        search_shard, "node long, target long"
    )


def _joined(pair_batches: Iterator[np.ndarray], num_nodes: int) -> np.ndarray:
    """Return each node's union-find root, merging pairs incrementally to limit memory use."""
    roots = np.arange(num_nodes)
    pending = []
    num_pending = 0
    for pairs in pair_batches:
        if num_pending > num_nodes:
            roots = union_roots(roots, *np.hstack(pending))
            pending = []
            num_pending = 0
        root_pairs = roots[pairs]
        pending.append(root_pairs[:, root_pairs[0] != root_pairs[1]])
        num_pending += pending[-1].shape[1] + 1
    return union_roots(roots, *np.hstack(pending))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _fingerprints_to_numpy(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
