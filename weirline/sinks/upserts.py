"""Copy-on-write upserts. Only files that contain a changed key are rewritten.

Thousands of small batches would still rewrite the same large files thousands of times, so a load
appends its batches to the table's inbox (a staging table) and merges them all in one commit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.names import column
from weirline.operators import merge
from weirline.operators.joins import null_safe_join, create_lookup_table
from weirline.operators.merge import IS_DELETE_COLUMN, MERGE_ORDER_COLUMN, MergeRule
from weirline.settings import TableSettings
from weirline.sinks import layout
from weirline.sinks.state import (
    WRITE_TAG,
    Batch,
    DataFile,
    Partition,
    TableState,
    get_partition_sizes,
)
from weirline.sinks.table import Table, WriteResult
from weirline.sinks.writes import (
    FILE_NAME_EXPR,
    StagedBatch,
    clear,
    get_source_files,
    stage,
    evolve_table_state,
)

# A merge sorts its rows, so it uses a much smaller minimum task size than a plain copy.
_MIN_BYTES_PER_TASK = 1 << 20
_INBOX_STREAM = "inbox"


class _StagedChanges(NamedTuple):
    """Staged net changes with ``MERGE_ORDER_COLUMN``, and their size in bytes per partition."""

    rows: DataFrame
    sizes: Counter[Partition]
    batches: int


def build_merge_rule(settings: TableSettings) -> MergeRule:
    partition_keys = settings.partition_columns if settings.match_partitions else ()
    return MergeRule(
        match_on=tuple(dict.fromkeys((*settings.primary_keys, *partition_keys))),
        delete_on=settings.primary_keys if settings.apply_deletes else (),
        newer_by=(settings.newer_by,) if settings.newer_by else (),
    )


def upsert(
    table: Table,
    changes_df: DataFrame,
    rule: MergeRule,
    partition_columns: Sequence[str] = (),
    *,
    batch: Batch = Batch(),
) -> None:
    """Apply net changes (see ``compute_net_changes``), creating the table on the first load."""
    if not table.has_applied(batch):
        commit_upsert(table, stage(table, changes_df, partition_columns), rule, batch)


def commit_upsert(
    table: Table, staged: StagedBatch, rule: MergeRule, batch: Batch = Batch()
) -> None:
    """Apply staged net changes to the table, unless the batch has already been applied."""
    result = staged.written
    if not table.has_applied(batch) and (result.files or not table.exists()):
        state = evolve_table_state(
            table, staged.schema, staged.partition_columns, staged.evolve_schema
        )
        changes_df = _with_merge_order(table, state, staged.schema, result.files)
        changes = _StagedChanges(
            changes_df, get_partition_sizes(result.files), batches=1
        )
        matched_files = _find_matched_files(table, state, rule, changes)
        if not (matched_files or rule.delete_on and result.files):
            # All changes are inserts, so commit the staged files without rewriting them.
            _commit(table, state, rule, result, [], batch)
            return
        _commit(
            table,
            state,
            rule,
            _merge_into_files(table, state, rule, matched_files, changes),
            matched_files,
            batch,
        )
    table.discard(result.home.tag)


def merge_inbox(table: Table, rule: MergeRule, batch: Batch = Batch()) -> None:
    """Merge the inbox's pending batches of net changes in order, then clear the inbox.

    After a crash, call this before appending to the inbox again so that no batch is applied twice.
    If the table does not exist, it is created unpartitioned.
    """
    inbox, old_state = table.inbox, table.state()
    if not (files := inbox.files()):
        return
    inbox_state = inbox.state()
    last_write_id = int(files[-1].tag, 16)
    partition_columns = old_state.partition_columns if old_state else ()
    state = evolve_table_state(
        table, inbox_state.schema, partition_columns, evolve_schema=True
    )
    if state.last_applied.get(_INBOX_STREAM) != last_write_id:
        batch = batch._replace(stream_id=_INBOX_STREAM, sequence=last_write_id)
        changes_df = _with_merge_order(inbox, state, inbox_state.schema, files)
        bytes_per_row = sum(file.size for file in files) // inbox_state.rows + 1
        partition_counts = (
            changes_df.groupBy(F.expr(state.partition_sql)).count().collect()
        )
        sizes = Counter(
            {
                tuple(partition): count * bytes_per_row
                for partition, count in partition_counts
            }
        )
        changes = _StagedChanges(
            changes_df, sizes, batches=len({file.tag for file in files})
        )
        matched_files = _find_matched_files(table, state, rule, changes)
        _commit(
            table,
            state,
            rule,
            _merge_into_files(table, state, rule, matched_files, changes),
            matched_files,
            batch,
        )
    clear(inbox)


def _with_merge_order(
    source: Table,
    state: TableState,
    source_schema: StructType,
    files: Sequence[DataFile],
) -> DataFrame:
    """Read the ``source_schema`` columns using the target's types and add ``MERGE_ORDER_COLUMN``."""
    read_state = replace(
        state, schema=StructType([state.schema[name] for name in source_schema.names])
    )
    tags = dict.fromkeys(file.tag for file in files)
    if len(tags) < 2:
        return source.scan(
            read_state, files, IS_DELETE_COLUMN, f"1 AS {MERGE_ORDER_COLUMN}"
        )
    order_df = create_lookup_table(
        source.spark,
        [*enumerate(tags, 1)],
        f"{MERGE_ORDER_COLUMN} int, {WRITE_TAG} string",
    )
    return (
        source.scan(read_state, files, IS_DELETE_COLUMN, WRITE_TAG)
        .join(order_df, WRITE_TAG)
        .drop(WRITE_TAG)
    )


def _find_matched_files(
    table: Table, state: TableState, rule: MergeRule, changes: _StagedChanges
) -> list[DataFile]:
    """Return files containing a changed key, reading only key columns in candidate partitions."""
    candidate_files = table.files(
        changes.sizes if rule.stays_within(state.partition_columns) else None
    )
    if not candidate_files:
        return []
    join_keys = rule.delete_on or rule.match_on
    target_df = table.scan(state, candidate_files, FILE_NAME_EXPR)
    keys_df = changes.rows.select(*map(column, join_keys))
    return get_source_files(
        table, state, null_safe_join(target_df, keys_df, join_keys, "left_semi")
    )


def _merge_into_files(
    table: Table,
    state: TableState,
    rule: MergeRule,
    matched_files: Sequence[DataFile],
    changes: _StagedChanges,
) -> WriteResult:
    """Apply ``changes`` to the rows in ``matched_files`` and write them as uncommitted files."""
    changes_df = changes.rows
    if matched_files and rule.match_on != state.unique_on:
        if changes.batches > 1:
            changes_df = merge.compute_net_changes(
                changes_df, rule, [MERGE_ORDER_COLUMN]
            )
        changes_df = (
            changes_df.drop(MERGE_ORDER_COLUMN)
            if rule.delete_on
            else changes_df.drop(MERGE_ORDER_COLUMN, IS_DELETE_COLUMN)
        )
        merged_df = merge.merge_rows(table.scan(state, matched_files), changes_df, rule)
        return table.store(state, layout.rebalance(merged_df, state))

    target_df = table.scan(
        state, matched_files, IS_DELETE_COLUMN, f"0 AS {MERGE_ORDER_COLUMN}"
    )
    images_df = merge.get_flagged_images(
        target_df.unionByName(changes_df, allowMissingColumns=True), rule
    )
    preserved_columns = [
        name for name in state.schema.names if name not in changes_df.columns
    ]
    if not set(state.partition_columns) <= set(rule.match_on):
        return table.store(
            state,
            layout.rebalance(
                merge.merge_unique(images_df, rule, preserved_columns), state
            ),
        )
    # Rows cannot move between partitions, so the merge and the write share one shuffle.
    sizes = get_partition_sizes(matched_files) + changes.sizes
    key_hash = F.xxhash64(*map(column, rule.match_on))
    file_counts = layout.plan_file_counts(table.spark, sizes, _MIN_BYTES_PER_TASK)
    images_df = layout.repartition_by_file(images_df, state, file_counts, key_hash)
    return table.store(
        state,
        merge.merge_unique(
            images_df, rule, preserved_columns, grouped_by=[layout.FILE_NO_COLUMN]
        ),
    )


def _commit(
    table: Table,
    state: TableState,
    rule: MergeRule,
    result: WriteResult,
    removed_files: Sequence[DataFile],
    batch: Batch,
) -> None:
    stays_unique = not state.rows or state.unique_on == rule.match_on
    state = replace(state, unique_on=rule.match_on if stays_unique else ())
    table.commit(
        state, "MERGE" if state.version >= 0 else "WRITE", result, removed_files, batch
    )
