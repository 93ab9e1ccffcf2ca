"""Metadata recorded in a table's history for each commit."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql.types import StructType

from weirline.functions.names import quote

# Folder level above the partitions that identifies each write.
WRITE_TAG = "write_tag"
# Small integer that identifies a batch when several are staged by the same Spark jobs.
SLOT_COLUMN = "_weirline_slot"

Partition = tuple[str | None, ...]


class Batch(NamedTuple):
    """The batch a write belongs to. Each ``sequence`` of a stream is applied at most once."""

    batch_no: int | None = None
    stream_id: str | None = None
    sequence: int | None = None
    source_rows: int | None = None


class DataFile(NamedTuple):
    """A Parquet data file. ``path`` is relative to the table's data folder."""

    path: str
    partition: Partition
    size: int
    compacted: bool = False

    @property
    def tag(self) -> str:
        return self.path.partition("/")[0].removeprefix(f"{WRITE_TAG}=")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass(frozen=True)
class TableState:
    """A table snapshot after a commit. The manifests in ``file_lists`` list its data files.

    If ``unique_on`` is not empty, those columns form a unique key.
    """

    schema: StructType
    partition_columns: tuple[str, ...]
    version: int = -1
    operation: str | None = None
    file_lists: tuple[str, ...] = ()
    rows: int = 0
    unique_on: tuple[str, ...] = ()
    last_applied: Mapping[str, int] = field(default_factory=dict)

    @property
    def partition_sql(self) -> str:
        """SQL expression for a row's partition values, in the format used by manifests."""
        values = ", ".join(f"string({quote(name)})" for name in self.partition_columns)
        return f"CAST(array({values}) AS array<string>)"

    def to_json(self) -> dict[str, Any]:
        return {
            "table_version": self.version,
            "operation": self.operation,
            "table_rows": self.rows,
            "schema": self.schema.jsonValue(),
            "partition_columns": self.partition_columns,
            "file_lists": self.file_lists,
            "unique_on": self.unique_on,
            "last_applied": self.last_applied,
        }

    @classmethod
    def from_json(cls, record: Mapping[str, Any]) -> TableState:
        return cls(
            StructType.fromJson(record["schema"]),
            tuple(record["partition_columns"]),
            record["table_version"],
            record["operation"],
            tuple(record["file_lists"]),
            record["table_rows"],
            tuple(record["unique_on"]),
            record["last_applied"],
        )


def group_by_partition(files: Iterable[DataFile]) -> dict[Partition, list[DataFile]]:
    grouped = defaultdict(list)
    for file in files:
        grouped[file.partition].append(file)
    return grouped


def get_partition_sizes(files: Iterable[DataFile]) -> Counter[Partition]:
    sizes = Counter()
    for file in files:
        sizes[file.partition] += file.size
    return sizes
