"""One-off table repairs. Each rewrites only the affected data, in a single commit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from weirline.functions.names import column
from weirline.operators.dedup import latest_per_key
from weirline.operators.evolution import conform_to_schema, evolve
from weirline.operators.merge import ACTION_COLUMN, with_action
from weirline.sinks.layout import rebalance
from weirline.sinks.table import Table
from weirline.sinks.writes import (
    FILE_NAME_EXPR,
    get_source_files,
    get_affected_partitions,
    normalize_partition_values,
)
from weirline.storage import materialize


def remove_duplicates(
    table: Table, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key within each partition, keeping the latest row by ``order_by``.

    Returns the keys and partitions that had duplicates, with their row count in ``copies``.
    """
    state = table.state()
    dedup_keys = tuple(dict.fromkeys((*keys, *state.partition_columns)))
    counts_df = (
        table.read().groupBy(*map(column, dedup_keys)).agg(F.count("*").alias("copies"))
    )
    duplicates_df = materialize(counts_df.filter("copies > 1"), "duplicates")
    removed_files = table.files(get_affected_partitions(state, duplicates_df))
    if removed_files:
        deduped_df = latest_per_key(
            table.scan(state, removed_files), dedup_keys, order_by
        )
        result = table.store(state, rebalance(with_action(deduped_df, "copy"), state))
        result = result.counting(
            delete=duplicates_df.selectExpr("sum(copies - 1)").first()[0]
        )
        table.commit(
            replace(state, unique_on=dedup_keys), "REPAIR", result, removed_files
        )
    return duplicates_df


def move_misplaced_rows(
    table: Table, partition_column: str, expected_value: Column
) -> None:
    """Move rows to the partition given by ``expected_value`` without merging or dropping any.

    Moved rows get ``moved`` set to true and their previous value saved in
    ``old_<partition_column>``, so the repair can be audited and reverted.
    """
    state = table.state()
    current_value = column(partition_column)
    is_misplaced = ~current_value.eqNullSafe(expected_value)
    removed_files = get_source_files(
        table,
        state,
        table.scan(state, table.files(), FILE_NAME_EXPR).filter(is_misplaced),
    )
    if not removed_files:
        return
    audit_columns = {"moved": F.lit(True), f"old_{partition_column}": current_value}
    df = table.scan(state, removed_files)
    schema = evolve(state.schema, df.withColumns(audit_columns).schema)
    updates = {
        name: F.when(is_misplaced, value).otherwise(column(name))
        for name, value in audit_columns.items()
    }
    updates[partition_column] = expected_value
    updates[ACTION_COLUMN] = F.when(is_misplaced, "update").otherwise("copy")
    df = conform_to_schema(df, schema).withColumns(updates)
    df = normalize_partition_values(df, [partition_column])
    state = replace(state, schema=schema, unique_on=())
    table.commit(
        state, "REPAIR", table.store(state, rebalance(df, state)), removed_files
    )


def merge_renamed_column(table: Table, old: str, new: str) -> None:
    """Handle an upstream column rename: backfill nulls in ``new`` from ``old`` and drop ``old``."""
    old_state = table.state()
    if old_state is None or old not in old_state.schema.names:
        return
    if {old, new} & set(old_state.partition_columns):
        raise ValueError("a partition column cannot be folded")
    base_schema = StructType([field for field in old_state.schema if field.name != old])
    schema = evolve(
        base_schema, StructType([StructField(new, old_state.schema[old].dataType)])
    )
    existing_df = table.scan(old_state, table.files(), FILE_NAME_EXPR)
    removed_files = get_source_files(
        table, old_state, existing_df.filter(column(old).isNotNull())
    )
    df = conform_to_schema(
        table.scan(old_state, removed_files),
        StructType([*schema, old_state.schema[old]]),
    )
    needs_backfill = column(new).isNull() & column(old).isNotNull()
    df = df.withColumns(
        {
            new: F.coalesce(column(new), column(old).cast(schema[new].dataType)),
            ACTION_COLUMN: F.when(needs_backfill, "update").otherwise("copy"),
        }
    )
    state = replace(old_state, schema=schema, unique_on=())
    table.commit(
        state,
        "MIGRATE",
        table.store(state, rebalance(df.drop(old), state)),
        removed_files,
    )
