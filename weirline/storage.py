"""Small-file I/O and temporary directories on any file system Spark is configured for."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def count_input_files(rows: DataFrame) -> int:
    """Return ``len(rows.inputFiles())`` without fetching each file name from the JVM."""
    return len(rows._jdf.inputFiles())


class Folder:
    """A directory on a Hadoop-compatible file system. ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString()

    @property
    def bare_path(self) -> str:
        """The directory path without the URI scheme and authority."""
        return self._at("").toUri().getPath()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths of the entries that match a glob pattern."""
        return [_relative_path(status, pattern) for status in self._glob(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by relative path."""
        return {
            _relative_path(status, pattern): status.getLen()
            for status in self._glob(pattern)
        }

    def modified_ms(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def touch(self, name: str, modified_ms: int) -> None:
        """Set a file's modification time, creating an empty file if it does not exist."""
        path = self._at(name)
        self._fs.createNewFile(path)
        self._fs.setTimes(path, modified_ms, -1)

    def read_json(self, name: str) -> Any:
        return self.read_json_lines(name)[0]

    def read_json_lines(self, name: str) -> list:
        stream = self._fs.open(self._at(name))
        try:
            return [json.loads(line) for line in stream.readAllBytes().splitlines()]
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_json_lines(name, [value])

    def write_json_lines(self, name: str, values: Iterable) -> None:
        """Atomically create a JSON Lines file, failing if it already exists."""
        parent, _, basename = name.rpartition("/")
        temp_path = self._at(f"{parent}/.{basename}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write("".join(f"{json.dumps(value)}\n" for value in values).encode())
        finally:
            stream.close()
        self._publish(temp_path, self._at(name))

    def _publish(self, temp_path, target_path) -> None:
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{target_path} was created by another writer")

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def _glob(self, pattern: str):
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return [] if statuses is None else statuses


def _relative_path(status, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])


class TempFolder(Folder):
    """A randomly named directory that this object creates and can therefore safely delete.

    The library never deletes any other kind of path.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.tag = _generate_tag()
        self.name = prefix + self.tag
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()

    def rename(self, name: str) -> None:
        """Publish the completed directory to readers by renaming it to its final name."""
        uri = self.uri.removesuffix(self.name) + name
        self._publish(self._at(""), self._hadoop_path(uri))
        self.uri, self.name = uri, name

    def hand_over(self, name: str, uri: str) -> None:
        """Publish a completed file or subdirectory by moving it to ``uri``. Never overwrites."""
        self._publish(self._at(name), self._hadoop_path(uri))

    def split_off(self, name: str) -> TempFolder:
        """Turn a subdirectory into a new sibling ``TempFolder`` with the same prefix."""
        sibling = copy(self)
        sibling.tag = _generate_tag()
        sibling.name = self.name.removesuffix(self.tag) + sibling.tag
        sibling.uri = self.uri.removesuffix(self.name) + sibling.name
        self.hand_over(name, sibling.uri)
        return sibling

    def discard(self, name: str = "") -> None:
        """Delete the directory, or only the named file within it."""
        self._fs.delete(self._at(name), True)


def _generate_tag() -> str:
    return uuid.uuid4().hex[-16:]


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory (``spark.checkpoint.dir``)."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage, survives executor loss, and still allows column pruning and
    predicate pushdown downstream.
    """
    return _write_and_read_back(rows, new_work_path(rows.sparkSession, label))


class RollingMaterializer:
    """Materializes a sequence of results, each replacing the previous one.

    A result is deleted once the next is written, so at most two are stored at any time.
    """

    def __init__(self) -> None:
        self._latest: TempFolder | None = None

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Like ``materialize``, but invalidates the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        folder = TempFolder(spark, _get_checkpoint_dir(spark), f"{label}-")
        materialized_df = _write_and_read_back(rows, folder.path("rows"))
        if self._latest is not None:
            self._latest.discard()
        self._latest = folder
        return materialized_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
