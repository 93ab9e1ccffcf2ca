"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.names import column, unique_column_name


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, or all rows if ``keys`` is empty.

    Nulls compare equal in keys and rank lowest in ``order_by``. Spark plans the rank filter as
    a group limit before and after the shuffle, so a hot key shuffles only one row per task.
    """
    if not keys:
        return df
    rank_col = unique_column_name("_rank", df)
    sort_cols = [F.desc(column(col)) for col in order_by]
    window = Window.partitionBy(*map(column, keys)).orderBy(*sort_cols)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )


def drop_replayed_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Select the log position and ``columns``, deduplicating redelivered changes."""
    selected_cols = dict.fromkeys(("log_partition", "log_offset", *columns))
    return changes.select(*map(column, selected_cols)).distinct()
