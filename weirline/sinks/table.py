"""A target table stored as partitioned Parquet, with file manifests and a commit log.

    <table>/data/write_tag=8d41c07e3fa91c2e/dt=2025-10-22/part-....parquet
    <table>/_files/8d41c07e3fa91c2e.json     manifest: one line per data file
    <table>/_history/00000007.json           commit record: row counts, schema, active manifests

Overwriting Parquet partitions in place can lose rows in a crash, so each write is an ordinary
partitioned write to a new folder and becomes visible only once its commit record exists. The
listed files hold exactly the table's rows, so any Parquet reader can read them. Only one job may
write at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from weirline.functions.names import quote
from weirline.operators.joins import create_lookup_table
from weirline.operators.merge import (
    ACTION_COLUMN,
    IS_DELETE_COLUMN,
    filter_retained_rows,
)
from weirline.session import create_empty_df
from weirline.sinks.state import (
    SLOT_COLUMN,
    WRITE_TAG,
    Batch,
    DataFile,
    Partition,
    TableState,
    group_by_partition,
)
from weirline.storage import Folder, TempFolder, escape_glob

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each append adds a manifest of only its own files. At this limit, manifests are consolidated.
MAX_FILE_LISTS = 64

HISTORY_SCHEMA = (
    "table_version bigint, committed_at timestamp, operation string, batch_no bigint,"
    " source_rows bigint, rows_inserted bigint, rows_updated bigint, rows_deleted bigint,"
    " rows_copied bigint, table_rows bigint, files_added bigint, files_removed bigint,"
    " file_lists array<string>"
)
_ROW_METRICS = {
    "insert": "rows_inserted",
    "update": "rows_updated",
    "delete": "rows_deleted",
    "copy": "rows_copied",
}


class DamagedTable(RuntimeError):
    """Raised when the files in storage do not contain the rows that were written."""


class WriteResult(NamedTuple):
    """Written but uncommitted files, with row counts per ``ACTION_COLUMN`` value."""

    home: TempFolder
    files: list[DataFile]
    counts: Mapping[str, int]

    def counting(self, **counts: int) -> WriteResult:
        return self._replace(counts={**self.counts, **counts})


class Table:
    """A table at a given path. It need not exist yet; the first write creates it.

    ``own_writes`` tracks this instance's writes by tag. No other files are ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.data_path = self.folder.path("data")
        self.own_writes: dict[str, WriteResult] = {}
        self._committed: set[str] = set()
        self._known: TableState | None = None
        self._lists: dict[str, list[DataFile]] = {}

    @cached_property
    def inbox(self) -> Table:
        """Staging table for change batches pending a merge. Not visible to readers."""
        return Table(self.spark, self.folder.path("_inbox"))

    def state(self) -> TableState | None:
        """Return the latest committed state, or None if there are no commits."""
        state = self._known
        cached_version = version = state.version if state else -1
        step = 1
        while step:
            if self.folder.exists(_commit_record_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached_version:
            self._known = state = TableState.from_json(
                self.folder.read_json(_commit_record_path(version))
            )
        return state

    def exists(self) -> bool:
        return self.state() is not None

    def count(self) -> int:
        state = self.state()
        return state.rows if state else 0

    def has_applied(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same stream, has been committed."""
        state = self.state()
        if state is None or batch.stream_id not in state.last_applied:
            return False
        return batch.sequence <= state.last_applied[batch.stream_id]

    def files(self, partitions: Collection[Partition] | None = None) -> list[DataFile]:
        """Return the active data files in commit order, optionally limited to ``partitions``."""
        state, cache = self.state(), self._lists
        paths = state.file_lists if state else ()
        self._lists = manifests = {
            path: cache.get(path) or self._read_list(path) for path in paths
        }
        active_files = (file for files in manifests.values() for file in files)
        return [
            file
            for file in active_files
            if partitions is None or file.partition in partitions
        ]

    def partitions(self) -> DataFrame:
        """Return each partition's values, file count (``files``) and total ``size_bytes``."""
        state = self.state()
        stats = [
            (partition, len(files), sum(file.size for file in files))
            for partition, files in group_by_partition(self.files()).items()
        ]
        partition_values = [
            F.get("parts", index).cast(state.schema[name].dataType).alias(name)
            for index, name in enumerate(state.partition_columns)
        ]
        stats = create_lookup_table(
            self.spark, stats, "parts array<string>, files long, size_bytes long"
        )
        return stats.select(*partition_values, "files", "size_bytes")

    def read(
        self,
        columns: str | StructType | None = None,
        partitions: Column | str | None = None,
    ) -> DataFrame:
        """Read the current snapshot as a plain scan. Later writes do not affect the result.

        If ``columns`` is given, the result has exactly that schema: columns missing from the
        table are null, and a nonexistent table reads as empty. ``partitions`` is a predicate on
        the partition columns; files in pruned partitions are never accessed.
        """
        state = self.state()
        if columns is not None:
            schema = (
                StructType.fromDDL(columns) if isinstance(columns, str) else columns
            )
            df = (
                self.read(None, partitions)
                if state
                else create_empty_df(self.spark, schema)
            )
            return df.to(schema.toNullable())
        if state is None:
            raise FileNotFoundError(f"no table at {self.folder.uri}")
        if partitions is None:
            return self.scan(state, self.files())
        matched_partitions = (
            self.partitions()
            .filter(partitions)
            .selectExpr(state.partition_sql)
            .collect()
        )
        return self.scan(
            state, self.files({tuple(row[0]) for row in matched_partitions})
        )

    def history(self) -> DataFrame:
        """Return one row per commit with its version, time, operation, and row and file metrics."""
        if not self.exists():
            return self.read(HISTORY_SCHEMA)
        history_path = escape_glob(self.folder.path("_history"))
        return self.spark.read.schema(HISTORY_SCHEMA).json(history_path)

    def scan(
        self, state: TableState, files: Iterable[DataFile], *extra_exprs: str
    ) -> DataFrame:
        """Read ``files``, selecting the table's columns and any ``extra_exprs``.

        The expressions can reference ``WRITE_TAG``, ``IS_DELETE_COLUMN`` and ``_metadata``.
        The explicit schema fills in missing columns and widens types for older files, and stops
        string partition values from being inferred as dates or numbers.
        """
        hidden_fields = [
            StructField(IS_DELETE_COLUMN, BooleanType()),
            StructField(WRITE_TAG, StringType()),
        ]
        schema = StructType(state.schema.fields + hidden_fields)
        paths = [escape_glob(f"{self.data_path}/{file.path}") for file in files]
        if paths:
            df = self._open(paths, schema)
        else:
            df = create_empty_df(self.spark, schema).selectExpr(
                "*", "struct('' AS file_name) _metadata"
            )
        return df.selectExpr(*map(quote, state.schema.names), *extra_exprs)

    def store(self, state: TableState, df: DataFrame) -> WriteResult:
        """Write ``df``, which must include ``ACTION_COLUMN``, as uncommitted data files.

        Safe to call from multiple threads. Rows are counted in the final stage, where Spark
        counts a retried task only once.
        """
        observation = Observation()
        count_exprs = [
            F.expr(f"count_if({ACTION_COLUMN} = '{action}') AS `{action}`")
            for action in _ROW_METRICS
        ]
        write_folder = self._write(
            filter_retained_rows(df.observe(observation, *count_exprs)),
            state.partition_columns,
        )
        counts = observation.get
        if sum(counts.values()) == counts["delete"]:
            write_folder.discard()
            return WriteResult(write_folder, [], counts)
        return self._own(state, write_folder, counts)

    def store_each(
        self, state: TableState, df: DataFrame, slots: Collection[int]
    ) -> dict[int, WriteResult]:
        """Store new rows as one write per ``SLOT_COLUMN`` value in ``slots``, in one Spark job."""
        observation, results = Observation(), {}
        count_exprs = [
            F.expr(f"count_if({SLOT_COLUMN} = {slot}) AS `{slot}`") for slot in slots
        ]
        shared_folder = self._write(
            df.observe(observation, *count_exprs),
            [SLOT_COLUMN, *state.partition_columns],
        )
        insert_counts = observation.get
        for slot in slots:
            counts = dict.fromkeys(_ROW_METRICS, 0) | {
                "insert": insert_counts[str(slot)]
            }
            if counts["insert"]:
                results[slot] = self._own(
                    state, shared_folder.split_off(f"{SLOT_COLUMN}={slot}"), counts
                )
            else:
                results[slot] = WriteResult(shared_folder, [], counts)
        shared_folder.discard()
        return results

    def commit(
        self,
        state: TableState,
        operation: str,
        result: WriteResult | None,
        removed_files: Iterable[DataFile] = (),
        batch: Batch = Batch(),
    ) -> None:
        """Commit the version after ``state``, replacing ``removed_files`` with those in ``result``.

        If ``result`` is None, the table is truncated.
        """
        added_files, removed_files = result.files if result else [], set(removed_files)
        counts = result.counts if result else Counter(delete=state.rows)
        manifests, entries = state.file_lists if result else (), added_files
        if manifests and (removed_files or len(manifests) >= MAX_FILE_LISTS):
            manifests, entries = (
                (),
                [file for file in self.files() if file not in removed_files]
                + added_files,
            )
        if entries:
            manifests += (f"_files/{result.home.tag}.json",)
            self.folder.write_json_lines(
                manifests[-1], (file._asdict() for file in entries)
            )
        applied = {batch.stream_id: batch.sequence} if batch.stream_id else {}
        new_state = replace(
            state,
            version=state.version + 1,
            operation=operation,
            file_lists=manifests,
            rows=state.rows + counts["insert"] - counts["delete"],
            last_applied={**state.last_applied, **applied},
        )
        record = {
            "committed_at": datetime.now(UTC).isoformat(timespec="milliseconds"),
            "batch_no": batch.batch_no,
            "source_rows": batch.source_rows,
            **{metric: counts[action] for action, metric in _ROW_METRICS.items()},
            "files_added": len(added_files),
            "files_removed": len(removed_files),
        }
        self._committed.update(file.tag for file in added_files)
        self.folder.write_json(
            _commit_record_path(new_state.version), new_state.to_json() | record
        )
        self._known = new_state

    def discard(self, tag: str) -> None:
        """Delete the folder of an unreferenced write, if this instance created it."""
        if result := self.own_writes.pop(tag, None):
            result.home.discard()

    def discard_uncommitted(self) -> None:
        """Delete this instance's uncommitted writes. Must not be called during a write."""
        for tag in self.own_writes.keys() - self._committed:
            self.discard(tag)

    def _write(self, df: DataFrame, partition_columns: Iterable[str]) -> TempFolder:
        write_folder = TempFolder(self.spark, self.data_path, f"{WRITE_TAG}=")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(write_folder.uri, "append", list(partition_columns))
        return write_folder

    def _own(
        self, state: TableState, write_folder: TempFolder, counts: Mapping[str, int]
    ) -> WriteResult:
        sizes = write_folder.sizes(
            "*=*/" * len(state.partition_columns) + "part-*"
        ).items()
        files = [
            DataFile(f"{write_folder.name}/{path}", _parse_partition(path), size)
            for path, size in sizes
        ]
        self.own_writes[write_folder.tag] = result = WriteResult(
            write_folder, files, counts
        )
        return result

    def _open(self, paths: list[str], schema: StructType) -> DataFrame:
        try:
            return self.spark.read.load(
                paths, "parquet", schema, basePath=self.data_path
            )
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise DamagedTable(f"{self.folder.uri} has lost a data file") from exc

    def _read_list(self, manifest_path: str) -> list[DataFile]:
        entries = self.folder.read_json_lines(manifest_path)
        return [
            DataFile(**entry | {"partition": tuple(entry["partition"])})
            for entry in entries
        ]


def _commit_record_path(version: int) -> str:
    return f"_history/{version:08d}.json"


def _parse_partition(relative_path: str) -> Partition:
    values = (segment.partition("=")[2] for segment in relative_path.split("/")[:-1])
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in values
    )
