"""Shuffle a corpus of any size into shards using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random
permutation of all records, which is split into shards of equal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from weirline.llm.skew import broadcast_if_small
from weirline.storage import escape_glob, materialize

BUCKET_BYTES = 32 << 20
# The driver collects only one row count per bucket. This many full buckets hold 512 TiB.
MAX_BUCKETS = 1 << 24
# Above this limit, each task shuffles several adjacent buckets sequentially. Millions of shuffle
# partitions would produce tiny blocks, and Spark's file names sort by task only up to five digits.
MAX_TASKS = 1 << 16

_DIGEST_COLUMNS = ["draw", "check"]
_COPIES_PER_RUN = 1_024
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def write_shards(
    records: DataFrame, path: str, num_shards: int, **options: int
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to the new directory ``path`` and read it back.

    Each shard is a partition directory ``shard=N``. Reading its files in name order yields its
    rows in slot order.
    """
    sharded = shuffle_into_shards(records, num_shards, **options)
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.parquet(path, compression="zstd")
    written = records.sparkSession.read.schema(sharded.schema).parquet(
        escape_glob(path)
    )
    return written.to(sharded.schema)


def shuffle_into_shards(
    records: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    max_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. The order depends only on the rows and the arguments,
    not on partitioning or retries. Nulls are treated as ordinary values. Any number of duplicate
    rows are preserved and shuffled independently. A bucket holds about ``bucket_bytes``, but may
    exceed that by one very large record. Existing ``shard`` or ``slot`` columns are replaced, and
    empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = records.drop("shard", "slot")
    renamed = records.toDF(*(f"c{index}" for index in range(len(records.columns))))
    hashed = renamed.withColumns(_hash_record(renamed.schema, seed))
    digests = hashed.groupBy(*_DIGEST_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.sum(_estimate_record_bytes(renamed.schema)).alias("size"),
    )
    digests = materialize(digests, "record-digests")
    total_bytes, max_copies = (
        digests.agg(F.sum("size"), F.max("copies")).fillna(0).first()
    )
    num_buckets = min(max(num_shards, -(-total_bytes // bucket_bytes)), MAX_BUCKETS)
    bucket = F.pmod("draw", F.lit(num_buckets)).cast("int").alias("bucket")

    bucket_counts = (
        _explode_copies(digests, max_copies).groupBy(bucket).count().toArrow()
    )
    offsets = np.zeros(num_buckets + 1, np.int64)
    offsets[bucket_counts["bucket"].to_numpy() + 1] = bucket_counts["count"].to_numpy()
    offsets = np.cumsum(offsets)

    if max_copies > 1:
        dup_keys = broadcast_if_small(
            digests.filter("copies > 1").select(*_DIGEST_COLUMNS)
        )
        dup_groups = hashed.join(dup_keys, _DIGEST_COLUMNS, "left_semi").groupBy(
            *hashed.columns
        )
        copies = _explode_copies(
            dup_groups.agg(F.count("*").alias("copies")), max_copies
        )
        hashed = hashed.join(dup_keys, _DIGEST_COLUMNS, "left_anti").unionByName(copies)

    def shuffle(table: pa.Table) -> pa.Table:
        return _shuffle_bucket(table, offsets, num_shards, seed)

    num_tasks = min(num_buckets, max_tasks)
    bucketed = hashed.select(*renamed.columns, "draw", bucket)
    schema = bucketed.schema[:-2].add("shard", "integer").add("slot", "long")
    task_id = F.expr(f"int(bigint(bucket) * {num_tasks} div {num_buckets})")
    bucketed = bucketed.withColumn("task", task_id).repartitionById(num_tasks, "task")
    sharded = bucketed.groupBy("task", "bucket").applyInArrow(shuffle, schema)
    return sharded.toDF(*records.columns, "shard", "slot")


def fisher_yates_shuffle(items: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a uniformly random permutation of ``items`` using a forward Fisher-Yates shuffle."""
    shuffled = items.tolist()
    for i, j in enumerate(rng.integers(np.arange(1, len(shuffled) + 1)).tolist()):
        shuffled[i], shuffled[j] = shuffled[j], shuffled[i]
    return np.array(shuffled, items.dtype)


def _shuffle_bucket(
    table: pa.Table, offsets: np.ndarray, num_shards: int, seed: int
) -> pa.Table:
    bucket = table["bucket"][0].as_py()
    positions = np.arange(offsets[bucket], offsets[bucket + 1])
    if len(positions) != table.num_rows:
        raise RuntimeError("the records changed between counting and scattering them")
    # Input order is nondeterministic, so sort first to make the shuffle reproducible on retry.
    rng = np.random.default_rng([seed % (1 << 64), bucket])
    permutation = fisher_yates_shuffle(pc.sort_indices(table["draw"]).to_numpy(), rng)
    shard_offsets = np.arange(num_shards) * offsets[-1] // num_shards
    shard_ids = np.searchsorted(shard_offsets, positions, side="right") - 1
    shuffled = table.drop_columns(["draw", "bucket", "task"]).take(permutation)
    shuffled = shuffled.append_column("shard", pa.array(shard_ids, pa.int32()))
    return shuffled.append_column(
        "slot", pa.array(positions - shard_offsets[shard_ids])
    )


def _explode_copies(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, rehashing ``draw`` for every copy after the first."""
    last_index = F.col("copies") - 1
    runs = df.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN)))
    )
    if max_copies > _COPIES_PER_RUN:
        runs = runs.repartition("draw", "run")
    copy_indices = F.sequence(
        "run", F.least(F.col("run") + _COPIES_PER_RUN - 1, last_index)
    )
    exploded = runs.withColumn("copy", F.explode(copy_indices))
    copy_hash = F.expr("IF(copy = 0, draw, xxhash64(draw, copy))")
    return exploded.withColumn("draw", copy_hash).drop("copies", "run", "copy")


def _hash_record(schema: StructType, seed: int) -> dict[str, Column]:
    """Build a seeded 128-bit hash that identifies a record. The first half selects the bucket."""
    hash_inputs = []
    for field in schema:
        col = F.col(field.name)
        is_nested = isinstance(field.dataType, _NESTED_TYPES)
        hash_inputs += [F.to_json(col), col.cast("string")] if is_nested else [col]
        hash_inputs.append(col.isNull())
    return {
        name: F.xxhash64(F.lit(f"{name} {seed}"), *hash_inputs)
        for name in _DIGEST_COLUMNS
    }


def _estimate_record_bytes(schema: StructType) -> Column:
    """Estimate the number of bytes a record occupies in a bucket."""
    size = F.lit(64 + 8 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType, *_NESTED_TYPES)):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
