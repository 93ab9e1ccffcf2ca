"""Next-fit bin packing of ordered items into consecutive bins of a given capacity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weirline.operators.joins import null_safe_join
from weirline.operators.links import find_roots
from weirline.operators.ordering import with_running_total
from weirline.storage import materialize

MAX_ITEMS_PER_TASK = 1_000_000


def assign_bins(
    items: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size_col: str,
    capacity: int,
    max_items_per_task: int = MAX_ITEMS_PER_TASK,
) -> DataFrame:
    """Add a one-based ``bin_no`` per key, starting a new bin whenever the next item does not fit.

    ``order_by`` must be unique within a key, and no item may exceed ``capacity``. Keys with up to
    ``max_items_per_task`` items are packed in one task each; larger ones across the cluster.
    """
    key_counts = items.groupBy(*keys).count()
    large_keys = key_counts.filter(F.col("count") > max_items_per_task).drop("count")
    if large_keys.isEmpty():
        return _pack_in_tasks(items, keys, order_by, size_col, capacity)
    small_groups, large_groups = (
        null_safe_join(items, large_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _pack_in_tasks(small_groups, keys, order_by, size_col, capacity).unionByName(
        _pack_by_links(large_groups, keys, order_by, size_col, capacity)
    )


def _pack_in_tasks(
    items: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size_col: str,
    capacity: int,
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_no = bin_size = 0
        for batch in batches:
            bin_numbers = []
            for is_first, item_size in zip(
                batch["_is_first"].to_pylist(), batch[size_col].to_pylist()
            ):
                if is_first or bin_size + item_size > capacity:
                    bin_no = 1 if is_first else bin_no + 1
                    bin_size = 0
                bin_size += item_size
                bin_numbers.append(bin_no)
            yield batch.drop_columns("_is_first").append_column(
                "bin_no", pa.array(bin_numbers, "int64")
            )

    output_schema = StructType([*items.schema, StructField("bin_no", LongType())])
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    flagged_df = items.withColumn("_is_first", is_first)
    return flagged_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        pack_partition, output_schema
    )


def _pack_by_links(
    items: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size_col: str,
    capacity: int,
) -> DataFrame:
    """Assign bin numbers without scanning the items sequentially.

    Greedy packing minimizes the bin count for every prefix, whether it runs forward or backward.
    An item's bin number therefore equals the number of bins needed to pack backward from that item
    to the start. Each of those bins is a link in a chain that can be traversed in parallel.
    """
    partitioned_df = items.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "packing")
    cumulative_df = with_running_total(
        partitioned_df, "_end", F.col(size_col), keys, order_by, [F.col("_range")]
    )
    cumulative_df = materialize(cumulative_df.drop("_range"), "packing")
    intervals = cumulative_df.filter(F.col(size_col) > 0).select(
        *keys, "_end", F.col(size_col).alias("_size")
    )

    # A bin that ends at _end begins at the first item boundary at or after _end - capacity. End
    # offsets are distinct, so a fixed-width bucket holds a bounded number of boundaries and lookups.
    bucket_width = capacity // 64 + 1
    buckets_sql = f"explode(sequence((_end - _size + 1) div {bucket_width}, _end div {bucket_width}))"
    lookups = intervals.filter(F.col("_end") > capacity).selectExpr(
        *keys,
        f"(_end - {capacity}) div {bucket_width} AS _stretch",
        f"_end - {capacity} AS _at",
        "_end",
    )
    boundaries = intervals.selectExpr(
        *keys, f"{buckets_sql} AS _stretch", "_end AS _at"
    )
    descending_window = Window.partitionBy(*keys, "_stretch").orderBy(
        F.desc("_at"), F.asc("_end")
    )
    links = (
        lookups.unionByName(boundaries, allowMissingColumns=True)
        .withColumn(
            "_begin",
            F.min(F.expr("IF(_end IS NULL, _at, NULL)")).over(descending_window),
        )
        .filter("_end IS NOT NULL")
        .select(
            F.struct(*keys, "_end").alias("node"),
            F.struct(*keys, F.col("_begin").alias("_end")).alias("link"),
        )
    )
    hop_counts = find_roots(links).select("node.*", "hops")
    joined_df = null_safe_join(cumulative_df, hop_counts, [*keys, "_end"], "left")
    return joined_df.withColumn("bin_no", F.expr("coalesce(hops, 0) + 1")).drop(
        "_end", "hops"
    )
