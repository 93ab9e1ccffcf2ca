"""Resume a stopped job from its recorded offsets."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.sinks.state import Batch
from weirline.sources.log import stream_log
from weirline.sources.offsets import (
    OFFSETS_SCHEMA,
    get_committed_offsets,
    get_uncommitted_offsets,
)
from weirline.storage import Folder, escape_glob
from weirline.streaming.batching import BATCH_COLUMN, split_by_size
from weirline.streaming.drain import BatchHandler, BatchPreparer, defer_to_commit
from weirline.streaming.segments import drain_pipelined


class ResumedJob:
    """A job that resumes from its ``offset_log`` and records the offsets of subsequent batches."""

    def __init__(
        self,
        spark: SparkSession,
        offset_log: DataFrame,
        job_name: str,
        topic: str,
        checkpoint: str,
    ):
        self.spark = spark
        self.job_name = job_name
        self.topic = topic
        self._recorded = offset_log.filter(F.col("job_name") == job_name)
        self._home = Folder(spark, checkpoint)
        self._home.create("recorded")

    def batches(self) -> DataFrame:
        """Return the job's recorded batches, updated with those committed since it resumed."""
        path = escape_glob(self._home.path("recorded"))
        new_batches = self.spark.read.schema(OFFSETS_SCHEMA).json(path)
        return self._recorded.join(
            new_batches, ["job_name", "batch_no"], "left_anti"
        ).unionByName(new_batches)

    def run(self, log_path: str, max_offsets: int, handler: BatchHandler) -> None:
        """Replay the uncommitted batch's offset range, then continue in size-limited batches.

        The ``replayed`` column tells ``handler`` whether a message belongs to the replayed batch.
        A batch's offsets are recorded only after ``handler`` has stored it.
        """
        self.run_prepared(log_path, max_offsets, defer_to_commit(handler), in_flight=1)

    def run_prepared(
        self, log_path: str, max_offsets: int, prepare: BatchPreparer, in_flight: int
    ) -> None:
        """Like ``run``, but prepare up to ``in_flight`` batches at once and commit in order."""
        start_offsets, replay_end_offsets, first_batch_no = self._starting_point()
        offset = F.col("log_offset")
        unread = stream_log(self.spark, log_path, self.topic)
        unread = unread.filter(
            F.coalesce(offset >= _lookup_partition_offset(start_offsets), F.lit(True))
        )
        unread = unread.withColumn(
            "replayed",
            (offset < _lookup_partition_offset(replay_end_offsets)).eqNullSafe(True),
        )

        def split_replayed_first(messages: DataFrame) -> DataFrame:
            # The replayed batch is not limited by max_offsets, and every segment is padded to the
            # largest segment's file count, so this batch's file count must not grow with its size.
            num_partitions = self.spark.sparkContext.defaultParallelism
            replayed = (
                messages.filter("replayed")
                .repartition(num_partitions)
                .withColumn(BATCH_COLUMN, F.lit(-1))
            )
            return replayed.unionByName(
                split_by_size(max_offsets)(messages.filter("NOT replayed"))
            )

        def prepare_with_offsets(
            messages: DataFrame, batch: Batch
        ) -> Callable[[], None]:
            batch_no = first_batch_no + batch.sequence
            if self._home.exists(_batch_record_path(batch_no)):
                return lambda: None
            commit = prepare(messages, batch._replace(batch_no=batch_no))
            batch_offsets = (
                messages.groupBy("log_partition").agg(F.max("log_offset") + 1).collect()
            )

            def commit_and_record() -> None:
                commit()
                self._record(
                    batch_no,
                    dict(batch_offsets),
                    None if batch.sequence else start_offsets,
                )

            return commit_and_record

        checkpoint = self._home.uri
        drain_pipelined(
            unread,
            checkpoint,
            split_replayed_first,
            prepare_with_offsets,
            in_flight=in_flight,
        )

    def _starting_point(self) -> tuple[dict[int, int], dict[int, int], int]:
        """Return committed and uncommitted end offsets by partition, and the next batch number."""
        committed = get_committed_offsets(self._recorded).withColumn(
            "is_committed", F.lit(True)
        )
        uncommitted = get_uncommitted_offsets(self._recorded).withColumn(
            "is_committed", F.lit(False)
        )
        bounds = (
            committed.union(uncommitted).filter(F.col("topic") == self.topic).collect()
        )
        last_committed = (
            self._recorded.filter("is_committed").agg(F.max("batch_no")).first()[0]
        )
        return (
            {row.log_partition: row.end_offset for row in bounds if row.is_committed},
            {
                row.log_partition: row.end_offset
                for row in bounds
                if not row.is_committed
            },
            0 if last_committed is None else last_committed + 1,
        )

    def _record(
        self,
        batch_no: int,
        batch_offsets: dict[int, int],
        previous_offsets: dict | None,
    ) -> None:
        if previous_offsets is None:
            previous_entry = self._home.read_json(_batch_record_path(batch_no - 1))
            previous_offsets = json.loads(previous_entry["end_offsets"])[self.topic]
        end_offsets = {
            str(partition): end
            for partition, end in (*previous_offsets.items(), *batch_offsets.items())
        }
        entry = {
            "job_name": self.job_name,
            "batch_no": batch_no,
            "end_offsets": json.dumps({self.topic: end_offsets}),
            "is_committed": True,
        }
        self._home.write_json(_batch_record_path(batch_no), entry)


def _batch_record_path(batch_no: int) -> str:
    return f"recorded/{batch_no:012d}.json"


def _lookup_partition_offset(offsets_by_partition: dict[int, int]) -> Column:
    """Return the offset for a message's log partition, or null if there is none."""
    partitions = F.lit(list(offsets_by_partition)).cast("array<int>")
    offsets = F.lit(list(offsets_by_partition.values())).cast("array<bigint>")
    return F.try_element_at(
        F.map_from_arrays(partitions, offsets), F.col("log_partition")
    )
