"""Running totals and row numbers over groups of any size.

A standard window sorts an entire group in one task, and a group here can be an entire topic. Each
group is therefore split into blocks of consecutive rows. The window runs per block, and the prefix
sum of the preceding blocks is added. If there are many blocks, that sum is computed recursively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirline.functions.names import column, unique_column_name
from weirline.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_if_small,
    null_safe_join,
)
from weirline.storage import materialize

RUN_LENGTH = 50_000


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    max_broadcast_blocks: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value`` per key, including the current row.

    ``order`` must be unique within a key, and ``value`` must not be null. ``blocks`` lists
    expressions from coarsest to finest that, as a tuple, must be non-decreasing along ``order``.
    """
    running_total = F.sum(value).over(_cumulative_window([*keys, *blocks], order))
    if not blocks:
        return df.withColumn(output_col, running_total)
    prefix_sum_df = _with_block_prefix_sum(
        df, output_col, value, keys, blocks, max_broadcast_blocks
    )
    return prefix_sum_df.withColumn(output_col, column(output_col) + running_total)


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Add ``output_col`` with the zero-based row number per key, sorted by ``order``.

    Adjacent blocks are numbered together, in runs of about ``run_length`` rows. This keeps
    consecutive rows in the same task, so a downstream write needs no additional shuffle.
    """
    prefix_sum_df = _with_block_prefix_sum(
        df, output_col, F.lit(1), keys, blocks, MAX_BROADCAST_ROWS
    )
    run_col = unique_column_name("_run", prefix_sum_df)
    run_window = _cumulative_window([*keys, run_col], order)
    return (
        prefix_sum_df.withColumn(run_col, F.floor(column(output_col) / run_length))
        .withColumn(
            output_col,
            F.first(column(output_col)).over(run_window)
            + F.row_number().over(run_window)
            - 1,
        )
        .drop(run_col)
    )


def with_lag(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Add ``output_col`` with ``value`` from the key's previous row, or null for its first row.

    Keys with up to ``run_length`` rows use a standard window. For larger keys, rows are numbered
    using ``blocks`` and then self-joined to the previous row.
    """
    temp_col = unique_column_name("_step", df)
    key_counts = df.groupBy(*map(column, keys)).agg(F.count("*").alias(temp_col))
    hot_keys = broadcast_if_small(
        key_counts.filter(F.col(temp_col) > run_length).drop(temp_col)
    )
    key_window = Window.partitionBy(*map(column, keys)).orderBy(*map(column, order))
    unskewed_df = null_safe_join(df, hot_keys, keys, "left_anti").withColumn(
        output_col, F.lag(value).over(key_window)
    )
    skewed_df = with_row_number(
        null_safe_join(df, hot_keys, keys, "left_semi"),
        temp_col,
        keys,
        order,
        blocks,
        run_length,
    )
    skewed_df = materialize(skewed_df, "numbered-rows")
    lagged_df = skewed_df.select(
        *map(column, keys),
        (F.col(temp_col) + 1).alias(temp_col),
        value.alias(output_col),
    )
    return unskewed_df.unionByName(
        null_safe_join(skewed_df, lagged_df, [*keys, temp_col], "left").drop(temp_col)
    )


def offset_blocks(*leading_columns: str) -> list[Column]:
    """Return block expressions for rows sorted by ``leading_columns`` and then ``log_offset``.

    Offsets are unique within a log partition, so a fine block holds at most 2**12 rows per log
    partition, and a coarse block at most 2**20 fine blocks, regardless of key skew.
    """
    return [
        *map(column, leading_columns),
        F.shiftright("log_offset", 32),
        F.shiftright("log_offset", 12),
    ]


def _with_block_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    blocks: Sequence[Column],
    max_broadcast_blocks: int,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value`` over all preceding blocks of the same key."""
    block_columns = {
        unique_column_name(f"_block{depth}", df): block
        for depth, block in enumerate(blocks)
    }
    df, block_keys = df.withColumns(block_columns), [*keys, *block_columns]
    totals = df.groupBy(*map(column, block_keys)).agg(F.sum(value).alias("_own"))
    block_total = F.col("_own")
    collected_totals = collect_if_small(totals, max_broadcast_blocks)
    if collected_totals is not None:
        totals = F.broadcast(
            with_running_total(
                collected_totals, output_col, block_total, keys, list(block_columns), []
            )
        )
    else:
        *coarser_columns, finest_col = block_columns
        totals = materialize(totals, "block-totals")
        outer_blocks = [*map(F.col, coarser_columns)]
        totals = with_running_total(
            totals,
            output_col,
            block_total,
            keys,
            [finest_col],
            outer_blocks,
            max_broadcast_blocks,
        )
    prefix_sums = totals.select(
        *map(column, block_keys), (column(output_col) - block_total).alias(output_col)
    )
    return null_safe_join(df, prefix_sums, block_keys, "inner").drop(*block_columns)


def _cumulative_window(
    partition_by: Sequence[str | Column], order: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*map(column, partition_by)).orderBy(*map(column, order))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
