"""DataFrame operations for upserts: compute net changes and merge them into the target rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from weirline.functions.names import column, quote, unique_column_name
from weirline.functions.times import parse_time
from weirline.operators.dedup import latest_per_key
from weirline.operators.joins import null_safe_join

# True for a change that deletes its key instead of carrying a row image.
IS_DELETE_COLUMN = "_weirline_delete"
# The merge action applied to a row: 'insert', 'update', 'delete' or 'copy'.
ACTION_COLUMN = "_weirline_action"
# A row's order in the merge: 0 for the target table, and 1, 2, ... for successive batches.
MERGE_ORDER_COLUMN = "_weirline_turn"


class MergeRule(NamedTuple):
    """Conditions for matching changes to target rows. All key comparisons are null-safe.

    ``match_on`` is the upsert key. ``delete_on`` is the delete key; if it is empty, deletes are
    disabled. If ``newer_by`` is set, a change does not overwrite a row with higher values in
    those columns. String columns in ``newer_by`` are compared as timestamps.
    """

    match_on: tuple[str, ...]
    delete_on: tuple[str, ...] = ()
    newer_by: tuple[str, ...] = ()

    def stays_within(self, partition_columns: Sequence[str]) -> bool:
        """Return whether a change can only affect rows in its own partition."""
        return set(partition_columns) <= set(self.delete_on or self.match_on)

    def recency(self, df: DataFrame) -> list[Column]:
        """Return the expressions used to determine which row image is newer."""
        return [
            (
                parse_time(name)
                if df.schema[name].dataType == StringType()
                else column(name)
            )
            for name in self.newer_by
        ]


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Add ``ACTION_COLUMN`` with the constant value ``action``."""
    return df.selectExpr("*", f"'{action}' AS {ACTION_COLUMN}")


def filter_retained_rows(merged_df: DataFrame) -> DataFrame:
    """Remove deleted rows and ``ACTION_COLUMN`` from a merge result."""
    return merged_df.filter(f"{ACTION_COLUMN} != 'delete'").drop(ACTION_COLUMN)


def compute_net_changes(
    changes: DataFrame, rule: MergeRule, order_by: Sequence[str]
) -> DataFrame:
    """Reduce changes, applied in ascending ``order_by`` order, to their net effect.

    Keep the latest delete per delete key and, per merge key, the latest row image with no
    subsequent delete. An image that ties with a delete is treated as coming after it.
    """

    def deduplicate(images: DataFrame) -> DataFrame:
        return latest_per_key(
            images, rule.match_on, [*rule.recency(changes), *order_by]
        )

    if not rule.delete_on:
        return deduplicate(changes)
    deletes = latest_per_key(changes.filter(IS_DELETE_COLUMN), rule.delete_on, order_by)

    def drop_deleted(images: DataFrame) -> DataFrame:
        return _flag_deleted_images(images, deletes, rule, order_by).filter(
            f"NOT {IS_DELETE_COLUMN}"
        )

    images = changes.filter(f"{IS_DELETE_COLUMN} IS NOT TRUE")
    # Deduplicating first shrinks hot keys before the join. That is only correct when the last
    # arrival wins: otherwise a deleted image could outrank one that arrived after the delete.
    images = (
        deduplicate(drop_deleted(images))
        if rule.newer_by
        else drop_deleted(deduplicate(images))
    )
    return images.unionByName(deletes)


def merge_rows(target_df: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Apply net changes to the target rows and record each row's action in ``ACTION_COLUMN``.

    A matched row is updated with every column in ``changes``, including nulls, and keeps its other
    columns. Duplicate target rows are preserved. Deleted rows are flagged rather than dropped, so
    they can be counted.

    This uses a left join plus an anti join rather than one full outer join, because Spark can
    neither broadcast a small batch nor split a skewed target key in a full outer join.
    """
    deleted_col = unique_column_name("_deleted", target_df)
    image_col = unique_column_name("_image", target_df)
    if rule.delete_on:
        tombstones = changes.filter(IS_DELETE_COLUMN).selectExpr(
            *map(quote, rule.delete_on), f"true {deleted_col}"
        )
        flagged_df = null_safe_join(target_df, tombstones, rule.delete_on, "left")
        changes = changes.filter(f"{IS_DELETE_COLUMN} IS NOT TRUE").drop(
            IS_DELETE_COLUMN
        )
    else:
        flagged_df = target_df.selectExpr("*", f"false AS {deleted_col}")

    keys = [quote(name) for name in rule.match_on]
    retained_keys = (
        flagged_df.filter(f"{deleted_col} IS NOT TRUE").selectExpr(*keys).distinct()
    )
    inserts = null_safe_join(changes, retained_keys, rule.match_on, "left_anti")

    update_columns = [name for name in changes.columns if name not in rule.match_on]
    image_fields = [F.expr(f"struct({', '.join(map(quote, update_columns))}) AS new")]
    should_update = F.expr(f"{image_col} IS NOT NULL")
    if rule.newer_by:
        image_fields.append(F.struct(*rule.recency(changes)).alias("recency"))
        should_update &= F.expr(f"{image_col}.recency") >= F.struct(
            *rule.recency(target_df)
        )
    images = changes.select(*keys, F.struct(*image_fields).alias(image_col))
    action = (
        F.when(F.expr(deleted_col), "delete")
        .when(should_update, "update")
        .otherwise("copy")
    )
    select_exprs = {name: quote(name) for name in target_df.columns}
    for name in update_columns:
        quoted_name = quote(name)
        select_exprs[name] = (
            f"IF({ACTION_COLUMN} = 'update', {image_col}.new.{quoted_name}, {quoted_name}) AS {quoted_name}"
        )
    return (
        null_safe_join(flagged_df, images, rule.match_on, "left")
        .withColumn(ACTION_COLUMN, action)
        .selectExpr(*select_exprs.values(), ACTION_COLUMN)
        .unionByName(with_action(inserts, "insert"), allowMissingColumns=True)
    )


def get_flagged_images(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Return target and change row images, with ``IS_DELETE_COLUMN`` set on those deleted later."""
    if not rule.delete_on:
        return df.withColumn(IS_DELETE_COLUMN, F.lit(False))
    deletes = df.filter(IS_DELETE_COLUMN).groupBy(*map(column, rule.delete_on))
    images = df.filter(f"{IS_DELETE_COLUMN} IS NOT TRUE")
    return _flag_deleted_images(
        images,
        deletes.agg(F.max(MERGE_ORDER_COLUMN).alias(MERGE_ORDER_COLUMN)),
        rule,
        [MERGE_ORDER_COLUMN],
    )


def merge_unique(
    images: DataFrame,
    rule: MergeRule,
    preserved_columns: Sequence[str],
    grouped_by: Sequence[str] = (),
) -> DataFrame:
    """Merge like ``merge_rows`` in one shuffle, given unique keys in the table and in each batch.

    ``images`` comes from ``get_flagged_images``. A merge key has at most one image from the table
    and one per batch, so there are no hot keys. ``preserved_columns`` are absent from the batches
    and keep their target values. If the images are already partitioned by columns that the merge
    key determines, pass those columns as ``grouped_by`` to avoid the shuffle.
    """
    rank_col = unique_column_name("_rank", images)
    target_col = unique_column_name("_stored", images)
    rank_window = Window.partitionBy(
        *map(column, (*rule.match_on, *grouped_by))
    ).orderBy(
        IS_DELETE_COLUMN, *map(F.desc, rule.recency(images)), F.desc(MERGE_ORDER_COLUMN)
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preserved_sql = ", ".join(map(quote, preserved_columns))
    target_values_sql = f"IF({MERGE_ORDER_COLUMN} = 0 AND NOT {IS_DELETE_COLUMN}, struct({preserved_sql}), NULL)"
    action_sql = f"""CASE WHEN {IS_DELETE_COLUMN} THEN 'delete' WHEN {MERGE_ORDER_COLUMN} = 0 THEN 'copy'
                      WHEN {target_col} IS NULL THEN 'insert' ELSE 'update' END"""
    return (
        images.withColumns(
            {
                rank_col: F.row_number().over(rank_window),
                target_col: F.first(F.expr(target_values_sql), ignorenulls=True).over(
                    unbounded_window
                ),
            }
        )
        .filter(f"IF({IS_DELETE_COLUMN}, {MERGE_ORDER_COLUMN} = 0, {rank_col} = 1)")
        .withColumns(
            {
                ACTION_COLUMN: F.expr(action_sql),
                **{name: F.col(target_col)[name] for name in preserved_columns},
            }
        )
        .drop(rank_col, target_col, IS_DELETE_COLUMN, MERGE_ORDER_COLUMN, *grouped_by)
    )


def _flag_deleted_images(
    images: DataFrame,
    latest_deletes: DataFrame,
    rule: MergeRule,
    order_by: Sequence[str],
) -> DataFrame:
    position = F.struct(*map(column, order_by))
    deleted_at_col = unique_column_name("_deleted_at", images)
    tombstones = latest_deletes.select(
        *map(column, rule.delete_on), position.alias(deleted_at_col)
    )
    is_deleted = (position < F.col(deleted_at_col)).eqNullSafe(True)
    joined_df = null_safe_join(images, tombstones, rule.delete_on, "left")
    return joined_df.withColumn(IS_DELETE_COLUMN, is_deleted).drop(deleted_at_col)
