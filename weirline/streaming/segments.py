"""Stream a log folder in offset order, in batches with a bounded number of messages.

A broker provides such batches natively. Spark's file source can only limit the number of files per
batch, reading oldest first, and log files have arbitrary sizes and order. New log data is therefore
copied into segments first: one per batch, with equal file counts and increasing modification times.
A regular file stream with ``maxFilesPerTrigger`` then handles batching and tracks progress.

A single bounded batch cannot saturate a cluster. Because the segments determine what the stream
delivers next, upcoming batches can be prepared concurrently, with each committed only on delivery.
For small batches, Spark job startup costs more than processing the rows, so in a long backlog they
are prepared in groups that share the same jobs.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Generator
from contextlib import closing
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weirline.concurrency import map_concurrently
from weirline.session import get_checkpoint_defaults, bind_to_session, with_default_conf
from weirline.sinks.state import SLOT_COLUMN, Batch
from weirline.sources.log import STAGING_WRITE_OPTIONS
from weirline.storage import Folder, TempFolder, escape_glob
from weirline.streaming.batching import (
    BATCH_COLUMN,
    BatchSplitter,
    compute_rows_per_task,
)
from weirline.streaming.drain import (
    BatchHandler,
    BatchPreparer,
    GroupPreparer,
    defer_to_commit,
    drain,
)

GROUP_BATCHES = 8
# Above this many batches, the group size doubles: running fewer jobs outweighs the slower start.
LONG_BACKLOG_BATCHES = 64
# Segments averaging more than this size are large enough to justify separate Spark jobs.
SMALL_SEGMENT_BYTES = 16 << 20

_SEGMENT_COLUMN = "log_segment"


def drain_in_order(
    stream: DataFrame,
    checkpoint: str,
    cut: BatchSplitter,
    handler: BatchHandler,
    rows_per_file: int = 0,
) -> list[str]:
    """Like ``drain``, but split new rows with ``cut`` and process the batches in ascending order.

    ``rows_per_file`` spreads even a small batch over several files so multiple tasks can read it.
    A run deletes its own segments after loading them. Segments left by a crashed run are loaded
    first, with their original batch boundaries. Returns the paths of those now-stale folders.
    """
    return drain_pipelined(
        stream, checkpoint, cut, defer_to_commit(handler), rows_per_file
    )


def drain_pipelined(
    stream: DataFrame,
    checkpoint: str,
    cut: BatchSplitter,
    prepare: BatchPreparer,
    rows_per_file: int = 0,
    in_flight: int = 1,
    prepare_group: GroupPreparer | None = None,
    first_in_group: bool = False,
) -> list[str]:
    """Like ``drain_in_order``, but prepare up to ``in_flight`` batches concurrently.

    Batches are still committed and checkpointed sequentially, and an error is raised when its
    batch is due to commit. A run's first batch is processed alone because it may create the table.
    ``stream`` must deliver all new data in a single batch, as ``stream_log`` does.

    If more than ``in_flight`` small batches follow the first, ``prepare_group`` prepares them
    instead, a few groups at a time; ``first_in_group`` includes the first batch too. A group's
    error is raised when its first batch is due to commit.
    """
    spark, created_dirs = stream.sparkSession, []
    root_dir = Folder(spark, f"{checkpoint}/segments")
    schema = StructType([*stream.schema, StructField(BATCH_COLUMN, LongType())])

    def copy_to_segments(rows: DataFrame, source_batch: Batch) -> None:
        name = f"{source_batch.sequence:08d}"
        max_file_rows = rows_per_file
        if root_dir.exists(name):
            return
        if max_file_rows and in_flight > 1:
            # In a long backlog, concurrent batches saturate the cores, so each needs fewer tasks.
            max_file_rows = min(
                max(compute_rows_per_task(spark, rows.count()), max_file_rows),
                max_file_rows * in_flight,
            )
        created_dirs.append(_write_segments(cut(rows), root_dir, name, max_file_rows))

    def load_segments(dir_name: str) -> None:
        segments = {
            _parse_batch_no(name): name
            for name in root_dir.names(f"{dir_name}/{_SEGMENT_COLUMN}=*")
        }
        if not segments:
            return

        def get_segment_path(batch: Batch) -> str:
            return escape_glob(root_dir.path(segments[batch.batch_no]))

        def prepare_segment(batch: Batch) -> Callable[[], None]:
            return prepare(
                spark.read.schema(stream.schema).parquet(get_segment_path(batch)), batch
            )

        def prepare_segments(
            group_size: int, group: list[Batch]
        ) -> list[Callable[[], None]]:
            rows = spark.read.schema(schema).parquet(*map(get_segment_path, group))
            # All groups use the same slots, so Spark compiles the generated code only once.
            slot = F.pmod(BATCH_COLUMN, F.lit(group_size)).cast("int")
            batches = {batch.batch_no % group_size: batch for batch in group}
            return prepare_group(
                rows.withColumn(SLOT_COLUMN, slot).drop(BATCH_COLUMN), batches
            )

        def should_group(num_remaining: int) -> bool:
            if prepare_group is None or not 1 < in_flight < num_remaining:
                return False
            sizes = root_dir.sizes(f"{dir_name}/{_SEGMENT_COLUMN}=*/part-*")
            return sum(sizes.values()) <= SMALL_SEGMENT_BYTES * len(segments)

        def prepare_pending() -> Generator[Callable[[], None], None, None]:
            if not use_groups:
                yield from map_concurrently(spark, prepare_segment, pending, in_flight)
                return
            group_size = GROUP_BATCHES * (
                2 if len(pending) > LONG_BACKLOG_BATCHES else 1
            )
            grouped_batches = groupby(
                pending, lambda batch: batch.batch_no // group_size
            )
            prepare_fn = partial(prepare_segments, group_size)
            groups = [list(group) for _, group in grouped_batches]
            # Two tasks per core keep all cores busy while a group is between jobs.
            concurrency = math.ceil(
                2 * spark.sparkContext.defaultParallelism / GROUP_BATCHES
            )
            with closing(
                map_concurrently(spark, prepare_fn, groups, concurrency, concurrency)
            ) as prepared:
                yield from chain.from_iterable(prepared)

        # The pending batches are unknown until the first batch reveals the stream's position.
        pending: list[Batch] = []
        use_groups, commits = False, prepare_pending()

        def commit_next(rows: DataFrame, batch: Batch) -> None:
            nonlocal use_groups
            if pending:
                next(commits)()
                return
            batch_no = rows.select(BATCH_COLUMN).first()[0]
            batch_numbers = enumerate(
                sorted(n for n in segments if n > batch_no), batch.sequence + 1
            )
            remaining = [
                Batch(n, batch.stream_id, sequence) for sequence, n in batch_numbers
            ]
            first_batch, use_groups = batch._replace(batch_no=batch_no), should_group(
                len(remaining)
            )
            if use_groups and first_in_group:
                pending.extend([first_batch, *remaining])
                next(commits)()
                return
            prepare(rows.drop(BATCH_COLUMN), first_batch)()
            if in_flight > 1:
                pending.extend(remaining)

        files_per_segment = root_dir.count(f"{segments[min(segments)]}/part-*") or 1
        # A file source writes its metadata log using the config of the session that created it.
        defaults = get_checkpoint_defaults(root_dir.uri)
        reader = with_default_conf(stream, defaults).sparkSession.readStream
        reader = reader.schema(schema).option("recursiveFileLookup", True)
        file_stream = reader.option("maxFilesPerTrigger", files_per_segment).parquet(
            escape_glob(root_dir.uri)
        )
        with closing(commits):
            drain(
                bind_to_session(spark, file_stream),
                f"{checkpoint}/load",
                commit_next,
                defaults=defaults,
            )
            if next(commits, None):
                raise RuntimeError(
                    f"the stream ended before the last segment in {root_dir.uri}"
                )

    if leftover_dirs := root_dir.names("[0-9]*"):
        load_segments(max(leftover_dirs))
    drain(stream, f"{checkpoint}/copy", copy_to_segments)
    for segments_dir in created_dirs:
        load_segments(segments_dir.name)
        segments_dir.discard()
    return [root_dir.path(name) for name in leftover_dirs]


def _write_segments(
    rows: DataFrame, root_dir: Folder, name: str, rows_per_file: int
) -> TempFolder:
    """Write one segment per ``BATCH_COLUMN`` value, hidden from the stream until all are done."""
    segments_dir = TempFolder(rows.sparkSession, root_dir.uri, ".")
    writer = rows.withColumns(
        dict.fromkeys((BATCH_COLUMN, _SEGMENT_COLUMN), F.col(BATCH_COLUMN).cast("long"))
    ).write
    writer = writer.options(maxRecordsPerFile=rows_per_file, **STAGING_WRITE_OPTIONS)
    try:
        writer.parquet(segments_dir.uri, "append", _SEGMENT_COLUMN)
        _line_up(segments_dir)
    except Exception:
        segments_dir.discard()
        raise
    segments_dir.rename(name)
    return segments_dir


def _parse_batch_no(segment: str) -> int:
    return int(segment.rpartition("=")[2])


def _line_up(segments_dir: Folder) -> None:
    """Pad segments to equal file counts with empty files and set increasing modification times."""
    names = sorted(segments_dir.names(f"{_SEGMENT_COLUMN}=*"), key=_parse_batch_no)
    files_per_segment = max(
        (segments_dir.count(f"{name}/part-*") for name in names), default=0
    )
    for name in names:
        files = segments_dir.names(f"{name}/part-*")
        files += [
            f"{name}/part-empty-{index}"
            for index in range(len(files), files_per_segment)
        ]
        time.sleep(0.002)
        now_ms = time.time_ns() // 1_000_000
        for file in files:
            segments_dir.touch(file, now_ms)
        if segments_dir.modified_ms(files[0]) != now_ms:
            raise RuntimeError(
                "the checkpoint needs a file system that can set a file's time"
            )
