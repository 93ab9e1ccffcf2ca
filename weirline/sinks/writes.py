"""Table writes that do not require a merge: append and overwrite.

An append has two phases. ``stage`` writes the data files, which is the expensive part and does
not depend on earlier batches. The commit then adds those files to the table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from weirline.functions.names import quote
from weirline.operators.evolution import conform_to_schema, evolve
from weirline.operators.joins import null_safe_join
from weirline.operators.merge import IS_DELETE_COLUMN, with_action
from weirline.sinks.layout import rebalance
from weirline.sinks.state import (
    SLOT_COLUMN,
    WRITE_TAG,
    Batch,
    DataFile,
    Partition,
    TableState,
)
from weirline.sinks.table import NULL_PARTITION, Table, WriteResult

# Pass this to ``Table.scan`` so that ``get_source_files`` can map rows to their data files.
FILE_NAME_EXPR = "_metadata.file_name AS _weirline_file_name"
# Internal batch columns that are never added to a table's schema.
_MARKER_SCHEMA = StructType(
    [
        StructField(IS_DELETE_COLUMN, BooleanType()),
        StructField(SLOT_COLUMN, IntegerType()),
    ]
)


class StagedBatch(NamedTuple):
    """A batch written to a table's directory but not yet committed, along with its schema."""

    written: WriteResult
    schema: StructType
    partition_columns: tuple[str, ...]
    evolve_schema: bool


def append(
    table: Table,
    rows: DataFrame,
    partition_columns: Sequence[str] = (),
    *,
    batch: Batch = Batch(),
) -> None:
    """Append rows to the table. The first write creates the table, even if ``rows`` is empty."""
    if not table.has_applied(batch):
        commit_append(table, stage(table, rows, partition_columns), batch)


def stage(
    table: Table,
    rows: DataFrame,
    partition_columns: Sequence[str] = (),
    evolve_schema: bool = True,
) -> StagedBatch:
    """Write a batch's files without committing. An incompatible schema fails before the write."""
    state, rows = align_to_table(table, rows, partition_columns, evolve_schema)
    write_result = table.store(state, rebalance(with_action(rows, "insert"), state))
    return StagedBatch(
        write_result,
        rows.drop(IS_DELETE_COLUMN).schema,
        state.partition_columns,
        evolve_schema,
    )


def stage_each(
    table: Table,
    rows: DataFrame,
    partition_columns: Sequence[str] = (),
    evolve_schema: bool = True,
    *,
    slots: Collection[int],
) -> dict[int, StagedBatch]:
    """Stage several batches, identified by ``SLOT_COLUMN``, without shuffling the rows."""
    state, rows = align_to_table(table, rows, partition_columns, evolve_schema)
    batch_schema = rows.drop(*_MARKER_SCHEMA.names).schema
    return {
        slot: StagedBatch(
            write_result, batch_schema, state.partition_columns, evolve_schema
        )
        for slot, write_result in table.store_each(state, rows, slots).items()
    }


def commit_append(table: Table, staged: StagedBatch, batch: Batch = Batch()) -> None:
    """Commit a staged batch as an append, or discard it if the batch was already applied."""
    if table.has_applied(batch):
        table.discard(staged.written.home.tag)
        return
    state = evolve_table_state(
        table, staged.schema, staged.partition_columns, staged.evolve_schema
    )
    if staged.written.files or state != table.state():
        table.commit(replace(state, unique_on=()), "WRITE", staged.written, batch=batch)


def overwrite(
    table: Table, rows: DataFrame, operation: str = "REPLACE", *, batch: Batch = Batch()
) -> None:
    """Overwrite an unpartitioned table, such as a small summary, with ``rows``."""
    if table.has_applied(batch):
        return
    state, rows = align_to_table(table, rows, (), evolve_schema=True)
    write_result = table.store(state, with_action(rows, "insert")).counting(
        delete=state.rows
    )
    table.commit(
        replace(state, unique_on=()), operation, write_result, table.files(), batch
    )


def clear(table: Table) -> None:
    """Truncate a staging table and reset its schema, keeping its record of applied batches."""
    files = table.files()
    table.commit(replace(table.state(), schema=StructType()), "CLEAR", None, files)
    for tag in {file.tag for file in files}:
        table.discard(tag)


def replace_partitions(
    table: Table, rows: DataFrame, partitions: Collection[Partition]
) -> None:
    """Overwrite the given partitions with the matching subset of ``rows``.

    Input rows for other partitions are ignored, and those partitions' files are left unchanged.
    """
    state, rows = align_to_table(
        table, rows, table.state().partition_columns, evolve_schema=True
    )
    partition_literals = [
        F.array(*(F.lit(value).cast("string") for value in values))
        for values in partitions
    ]
    rows = rows.filter(F.expr(state.partition_sql).isin(partition_literals))
    removed_files = table.files(partitions)
    write_result = table.store(state, rebalance(with_action(rows, "insert"), state))
    if write_result.files or removed_files:
        write_result = write_result.counting(
            delete=table.scan(state, removed_files).count()
        )
        table.commit(
            replace(state, unique_on=()), "REPLACE", write_result, removed_files
        )


def filter_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key not yet in the table. The key must determine the partition."""
    deduplicated_df = rows.dropDuplicates(list(keys))
    state = table.state()
    if state is None:
        return deduplicated_df
    existing_df = table.scan(state, table.files(get_affected_partitions(state, rows)))
    return null_safe_join(deduplicated_df, existing_df.select(*keys), keys, "left_anti")


def get_affected_partitions(state: TableState, rows: DataFrame) -> set[Partition]:
    """Return the table partitions that ``rows`` belong to."""
    return {
        tuple(row[0])
        for row in rows.selectExpr(state.partition_sql).distinct().collect()
    }


def get_source_files(
    table: Table, state: TableState, rows: DataFrame
) -> list[DataFile]:
    """Return the data files containing ``rows``. The scan must include ``FILE_NAME_EXPR``."""
    locations = (
        rows.selectExpr(state.partition_sql, FILE_NAME_EXPR.split()[-1])
        .distinct()
        .collect()
    )
    file_keys = {(tuple(partition), name) for partition, name in locations}
    return [file for file in table.files() if (file.partition, file.name) in file_keys]


def normalize_partition_values(
    rows: DataFrame, partition_columns: Iterable[str]
) -> DataFrame:
    """Null out partition values that are read back as null, so that they match stored rows."""
    string_columns = {
        field.name for field in rows.schema if field.dataType == StringType()
    }
    normalized_columns = {
        name: F.expr(
            f"IF({quote(name)} IN ('', '{NULL_PARTITION}'), NULL, {quote(name)})"
        )
        for name in string_columns.intersection(partition_columns)
    }
    return rows.withColumns(normalized_columns) if normalized_columns else rows


def align_to_table(
    table: Table, rows: DataFrame, partition_columns: Sequence[str], evolve_schema: bool
) -> tuple[TableState, DataFrame]:
    """Return the table state after schema evolution, and ``rows`` cast to its column types."""
    state = evolve_table_state(table, rows.schema, partition_columns, evolve_schema)
    rows = conform_to_schema(
        rows, StructType([*state.schema, *_MARKER_SCHEMA]), fill_missing=False
    )
    return state, normalize_partition_values(rows, partition_columns)


def evolve_table_state(
    table: Table,
    schema: StructType,
    partition_columns: Sequence[str],
    evolve_schema: bool,
) -> TableState:
    """Validate the incoming ``schema`` and return the table state after schema evolution."""
    incoming_schema = StructType(
        [field for field in schema if field.name not in _MARKER_SCHEMA.names]
    )
    missing = [name for name in partition_columns if name not in incoming_schema.names]
    if missing:
        raise ValueError(f"the rows lack the partition columns {missing}")
    if reserved := {WRITE_TAG, "_metadata"}.intersection(
        map(str.lower, incoming_schema.names)
    ):
        raise ValueError(f"the column name {min(reserved)!r} is reserved")
    state = table.state()
    if state is None:
        return TableState(
            evolve(StructType(), incoming_schema), tuple(partition_columns)
        )
    if state.partition_columns != tuple(partition_columns):
        raise ValueError(f"the table is partitioned by {list(state.partition_columns)}")
    return replace(state, schema=evolve(state.schema, incoming_schema, evolve_schema))
