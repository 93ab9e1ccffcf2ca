"""Strategies for splitting a backlog into batches. Each adds a batch number as ``BATCH_COLUMN``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.joins import broadcast_if_small, null_safe_join
from weirline.operators.ordering import offset_blocks, with_row_number
from weirline.sources.log import LOG_ORDER

BATCH_COLUMN = "cut_batch"
_MIN_ROWS_PER_TASK = 1_000

BatchSplitter = Callable[[DataFrame], DataFrame]


def split_by_size(batch_size: int) -> BatchSplitter:
    """Return a splitter that fills batches with ``batch_size`` messages, regardless of offset gaps.

    All log partitions share one global ordering, so a later message never lands in an earlier
    batch, even if its key spans several partitions. The result of an upsert is therefore
    independent of the batch size.
    """

    def assign_batches(messages: DataFrame) -> DataFrame:
        numbered_df = with_row_number(
            messages, BATCH_COLUMN, [], LOG_ORDER, offset_blocks()
        )
        return numbered_df.withColumn(
            BATCH_COLUMN, F.expr(f"{BATCH_COLUMN} div {batch_size}")
        )

    return assign_batches


def split_by_offset_range(num_batches: int) -> BatchSplitter:
    """Return a splitter that divides each log partition's offset range evenly across batches."""

    def assign_batches(messages: DataFrame) -> DataFrame:
        ranges_df = messages.groupBy("log_partition").agg(
            F.min("log_offset").cast("decimal(20,0)").alias("_first"),
            F.max("log_offset").alias("_last"),
        )
        joined_df = null_safe_join(
            messages, broadcast_if_small(ranges_df), ["log_partition"], "inner"
        )
        batch_no = F.expr(
            f"{num_batches} * (log_offset - _first) div (_last - _first + 1)"
        )
        return joined_df.withColumn(BATCH_COLUMN, batch_no).drop("_first", "_last")

    return assign_batches


def as_delivered(changes: DataFrame) -> DataFrame:
    """Assign each row to its original delivery batch, given by ``batch_no``."""
    return changes.withColumn(BATCH_COLUMN, F.col("batch_no"))


def all_at_once(messages: DataFrame) -> DataFrame:
    """Assign all new messages to a single batch."""
    return messages.withColumn(BATCH_COLUMN, F.lit(0))


def compute_rows_per_task(spark: SparkSession, batch_size: int) -> int:
    """Return the rows per task that keep all cores busy, with a minimum to limit task overhead."""
    return max(batch_size // spark.sparkContext.defaultParallelism, _MIN_ROWS_PER_TASK)
