"""Historical views of a change log: validity periods, a change feed and key lineage."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.names import column
from weirline.operators.dedup import latest_per_key, drop_replayed_changes
from weirline.operators.joins import null_safe_join
from weirline.operators.links import find_roots
from weirline.sources.log import DELIVERY_ORDER, LOG_ORDER
from weirline.storage import materialize

BLOCK_ROWS = 50_000

_RANGE_COLUMN = "_weirline_range"


def build_validity_periods(
    changes: DataFrame, key: str, attribute: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one SCD Type 2 row per run of a key's changes with the same ``attribute`` value.

    To avoid sending all changes of a hot key to one task, runs are first detected within blocks
    of about ``block_rows`` changes. Blocks are split at offset quantiles, so sparse offsets do
    not affect their size. One row per block then determines whether its first run continues from
    the previous block and where its last run ends.
    """
    df = drop_replayed_changes(changes, key, attribute, *DELIVERY_ORDER)
    df = (
        _build_offset_bucketizer(changes, block_rows)
        .transform(df)
        .select(
            column(key).alias("key"),
            F.struct("batch_no", _RANGE_COLUMN).alias("block"),
            column(attribute).alias("value"),
            *LOG_ORDER,
        )
    )
    block_window = Window.partitionBy("key", "block").orderBy(*LOG_ORDER)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = (
        df.withColumns(
            {
                "place": F.row_number().over(block_window),
                "previous": F.lag("value").over(block_window),
                "block_rows": F.count("*").over(full_block_window),
            }
        )
        .filter("place = 1 OR NOT value <=> previous")
        .withColumns(
            {
                "stretch_no": F.row_number().over(block_window),
                "next": F.lead(F.struct("place", "log_time")).over(block_window),
                "block_stretches": F.count("*").over(full_block_window),
                "last_value": F.last("value").over(full_block_window),
            }
        )
    )
    linked_runs = null_safe_join(
        runs, _link_adjacent_blocks(runs), ["key", "block"], "inner"
    )
    end_position_sql = "coalesce(rows_before + next.place, later.place, key_rows + 1)"
    return linked_runs.filter("place > 1 OR NOT continues").select(
        F.col("key").alias(key),
        F.expr("periods_before + stretch_no - int(continues) AS period_no"),
        F.col("value").alias(attribute),
        F.expr("log_time AS valid_from"),
        F.expr("coalesce(next.log_time, later.log_time) AS valid_to"),
        F.expr(f"{end_position_sql} - rows_before - place AS changes"),
        F.expr("next IS NULL AND later IS NULL AS is_current"),
    )


def _build_offset_bucketizer(changes: DataFrame, block_rows: int) -> Bucketizer:
    """Build a bucketizer that splits n changes into at most about sqrt(n) offset quantile ranges."""
    row_count = changes.count()
    num_buckets = min(row_count // block_rows, math.isqrt(row_count)) + 1
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = (
        changes.approxQuantile("log_offset", probabilities, 0.25 / num_buckets)
        if probabilities
        else []
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(splits=splits, inputCol="log_offset", outputCol=_RANGE_COLUMN)


def _link_adjacent_blocks(runs: DataFrame) -> DataFrame:
    """Return each block's running totals, whether it continues a period, and the next period start."""
    key_window = Window.partitionBy("key").orderBy("block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("block"))
    first_period_start_sql = """CASE
        WHEN NOT continues THEN struct(rows_before + 1 AS place, log_time)
        WHEN next IS NOT NULL THEN struct(rows_before + next.place AS place, next.log_time) END"""
    new_period_count = F.expr("block_stretches - int(continues)")
    is_same_value = F.lag("last_value").over(key_window).eqNullSafe(F.col("value"))
    return (
        runs.filter("place = 1")
        .withColumns(
            {
                "continues": (F.row_number().over(key_window) > 1) & is_same_value,
                "rows_before": F.coalesce(
                    F.sum("block_rows").over(preceding_window), F.lit(0)
                ),
                "key_rows": F.sum("block_rows").over(Window.partitionBy("key")),
            }
        )
        .select(
            "key",
            "block",
            "continues",
            "rows_before",
            "key_rows",
            F.coalesce(F.sum(new_period_count).over(preceding_window), F.lit(0)).alias(
                "periods_before"
            ),
            F.last(F.expr(first_period_start_sql), ignorenulls=True)
            .over(following_window)
            .alias("later"),
        )
    )


def build_change_feed(
    changes: DataFrame, merge_keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the row-level changes from upserting each ``batch_no`` in order into an empty table.

    ``change_type`` is insert, update or unchanged; the ``old`` and ``new`` structs hold the before
    and after images of ``value_cols``. A key's latest row in one batch is the before image for its
    next batch, so the feed is computed in a single pass with at most one row per key and batch.
    """
    latest_changes = latest_per_key(changes, ["batch_no", *merge_keys], LOG_ORDER)
    key_window = Window.partitionBy(*map(column, merge_keys)).orderBy("batch_no")
    change_type_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN old = new THEN 'unchanged' ELSE 'update' END"
    after_image = F.struct(*map(column, value_cols)).alias("new")
    return (
        latest_changes.select("batch_no", *map(column, merge_keys), after_image)
        .withColumn("old", F.lag("new").over(key_window))
        .withColumn("change_type", F.expr(change_type_sql))
    )


def resolve_root_keys(changes: DataFrame, key: str, previous_key: str) -> DataFrame:
    """Trace each key through key changes, returning its original ``root`` and the ``hops`` to it.

    A key's parent is the ``previous_key`` of its latest change. Both results are null for a key
    whose chain contains a cycle. Only keys that have a parent take part in the iterations.
    """
    keyed_changes = changes.filter(column(key).isNotNull())
    links = latest_per_key(keyed_changes, [key], DELIVERY_ORDER)
    links = links.select(column(key).alias("node"), column(previous_key).alias("link"))
    links = materialize(links, "key-links")
    resolved = find_roots(links.filter("link IS NOT NULL"))
    root_nodes = links.filter("link IS NULL").selectExpr(
        "node", "node AS root", "0L AS hops"
    )
    return resolved.unionByName(root_nodes).withColumnRenamed("node", key)
