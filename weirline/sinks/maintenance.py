"""Table maintenance (compaction and vacuum), run after a load or standalone."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import quote
from weirline.operators.joins import create_lookup_table
from weirline.operators.merge import with_action
from weirline.settings import TableSettings
from weirline.sinks import layout
from weirline.sinks.state import (
    WRITE_TAG,
    DataFile,
    TableState,
    group_by_partition,
    get_partition_sizes,
)
from weirline.sinks.table import DamagedTable, Table, WriteResult
from weirline.sinks.upserts import merge_inbox, build_merge_rule
from weirline.sources.listing import list_files
from weirline.storage import escape_glob

log = logging.getLogger(__name__)


def maintain(
    table: Table, settings: TableSettings, spent: Sequence[str] = ()
) -> DataFrame | None:
    """Merge batches left pending by a crashed load, then compact and vacuum as configured.

    Returns the vacuum report if vacuum ran.
    """
    if not table.exists():
        return None
    if settings.write_mode == "upsert":
        merge_inbox(table, build_merge_rule(settings))
    if settings.optimize_after_write:
        compact(table)
    if not settings.vacuum_enabled:
        return None
    return vacuum(table, settings.vacuum_retention_hours, spent=spent)


def compact(
    table: Table,
    small_file_bytes: int = layout.SMALL_FILE_BYTES,
    target_bytes: int = layout.TARGET_FILE_BYTES,
) -> None:
    """Compact each partition's small files into fewer, larger files without changing any rows.

    Skips large files and partitions whose file count would not decrease.
    """
    state = table.state()
    small_files = [file for file in table.files() if file.size < small_file_bytes]
    file_counts = layout.plan_file_counts(
        table.spark, get_partition_sizes(small_files), small_file_bytes, target_bytes
    )
    removed_files = []
    for partition, files in group_by_partition(small_files).items():
        already_compacted = all(
            file.compacted and file.tag == files[0].tag for file in files
        )
        if already_compacted or file_counts[partition] >= len(files):
            del file_counts[partition]
        else:
            removed_files += files
    if not removed_files:
        return

    # Distribute rows by their position in the source files. This is unaffected by data skew
    # and deterministic across task retries.
    position_hash = (
        "xxhash64(_metadata.file_path, _metadata.row_index div 1024) AS _weirline_place"
    )
    df = table.scan(state, removed_files, position_hash)
    df = layout.repartition_by_file(df, state, file_counts, F.col("_weirline_place"))
    result = table.store(
        state, with_action(df.selectExpr(*map(quote, state.schema.names)), "copy")
    )
    _check_row_counts(table, state, result, removed_files)
    result = result._replace(
        files=[file._replace(compacted=True) for file in result.files]
    )
    table.commit(state, "OPTIMIZE", result, removed_files)


def _check_row_counts(
    table: Table, state: TableState, result: WriteResult, old_files: list[DataFile]
) -> None:
    """Raise if a rewrite changed any partition's row count. Only Parquet footers are read."""
    signed_df = table.scan(state, [*old_files, *result.files], WRITE_TAG).selectExpr(
        f"{state.partition_sql} AS partition",
        f"IF({WRITE_TAG} = '{result.home.tag}', 1, -1) AS gain",
    )
    count_diffs_df = signed_df.groupBy("partition").agg(F.sum("gain").alias("gain"))
    if (mismatch := count_diffs_df.filter("gain != 0").first()) is not None:
        raise DamagedTable(
            f"rewriting partition {mismatch.partition} gave {mismatch.gain:+} rows"
        )


def vacuum(
    table: Table,
    retention_hours: int = TableSettings.vacuum_retention_hours,
    now: datetime | None = None,
    spent: Sequence[str] = (),
) -> DataFrame:
    """Find data files that have been unreferenced for longer than the retention period.

    Expired files were either ``removed`` by a commit or ``never_committed``. Those written in
    this run through ``table`` are ``deleted``. The library only deletes files it created in the
    same run, so the rest are left for the storage owner to clean up, as are files in the finished
    working folders in ``spent``. The report is saved under ``<table>/_vacuum`` and returned.
    """
    now = now or datetime.now(UTC)
    cutoff = now - timedelta(hours=max(retention_hours, 0))
    owned_files = {
        file.path: write.home
        for write in table.own_writes.values()
        for file in write.files
    }
    owned_rows = [(path, True) for path in owned_files]
    owned_df = create_lookup_table(
        table.spark, owned_rows, "file_path string, ours boolean"
    )
    expired_df = (
        list_files(table.spark, table.data_path)
        .filter(F.col("modified_at") < cutoff)
        .join(_get_tracked_files(table, cutoff), "file_path", "left")
        .filter("is_needed IS NOT TRUE")
        .join(owned_df, "file_path", "left")
        .withColumn(
            "reason", F.expr("IF(is_needed IS NULL, 'never_committed', 'removed')")
        )
        .withColumn("deleted", F.expr("ours IS TRUE"))
        .drop("is_needed", "ours")
    )
    for folder in spent:
        leftover_df = list_files(table.spark, folder)
        expired_df = expired_df.unionByName(
            leftover_df.selectExpr("*", "'spent' reason", "false deleted")
        )
    report_path = table.folder.path(
        f"_vacuum/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    expired_df.write.parquet(report_path)
    expired_df = table.spark.read.schema(expired_df.schema).parquet(
        escape_glob(report_path)
    )

    paths_to_delete = {
        row.file_path
        for row in expired_df.filter("deleted").select("file_path").collect()
    }
    for file_path, write_folder in owned_files.items():
        if file_path in paths_to_delete:
            write_folder.discard(file_path.removeprefix(f"{write_folder.name}/"))
    log.info(
        "vacuum deleted %s files; all expired ones are listed in %s",
        len(paths_to_delete),
        report_path,
    )
    return expired_df


def _get_tracked_files(table: Table, cutoff: datetime) -> DataFrame:
    """Return every file ever committed, flagged by whether it was active at or after ``cutoff``."""
    history_df = table.history()
    cutoff_version = (
        history_df.filter(F.col("committed_at") < cutoff)
        .agg(F.max("table_version"))
        .first()[0]
    )
    manifests_df = history_df.select(
        F.explode("file_lists").alias("list"), "table_version"
    ).groupBy("list")
    manifests_df = manifests_df.agg(
        (F.max("table_version") >= (cutoff_version or 0)).alias("is_needed")
    )
    table.folder.create("_files")
    entries_df = table.spark.read.schema("path string").json(
        escape_glob(table.folder.path("_files"))
    )
    entries_df = entries_df.selectExpr(
        "path AS file_path", "concat('_files/', _metadata.file_name) AS list"
    )
    return (
        entries_df.join(manifests_df, "list")
        .groupBy("file_path")
        .agg(F.max("is_needed").alias("is_needed"))
    )
