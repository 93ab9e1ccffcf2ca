"""The load job: consume and decode a topic, write it in batches, and maintain the target table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.operators.decode import (
    MESSAGE_COLUMNS,
    Decoder,
    extract_change_rows,
    dead_letters,
    extract_tombstone_keys,
)
from weirline.settings import JobSettings
from weirline.sinks.maintenance import compact, maintain, vacuum
from weirline.sinks.state import SLOT_COLUMN, Batch
from weirline.sinks.table import Table
from weirline.sinks.writer import TableWriter
from weirline.sinks.writes import (
    StagedBatch,
    commit_append,
    overwrite,
    stage,
    stage_each,
)
from weirline.sources.log import POSITION_COLUMNS, stream_kafka, stream_log
from weirline.sources.registry import fetch_registry, read_registry
from weirline.storage import cached
from weirline.streaming.batching import (
    BatchSplitter,
    split_by_size,
    compute_rows_per_task,
)
from weirline.streaming.drain import BatchPreparer, GroupPreparer, drain
from weirline.streaming.segments import drain_pipelined

log = logging.getLogger(__name__)

Job = TypeVar("Job")
Result = TypeVar("Result")

# Compact periodically during a long backlog to limit the number of small files.
COMPACT_EVERY_BATCHES = 500

_REPLAY = "REPLAY"
_UNDECODABLE_CONDITION = "reason != 'null_value'"
_BATCH_METRICS = (
    "count(*) AS read",
    "count(reason) AS skipped",
    f"min(IF({_UNDECODABLE_CONDITION}, struct(log_partition, log_offset, reason), NULL)) AS first_bad",
)
_SLOT_METRICS = (
    "count(*) AS read",
    "count(reason) AS skipped",
    f"count_if({_UNDECODABLE_CONDITION}) AS bad",
)


class BadMessage(RuntimeError):
    """Raised on a decode failure if ``stop_on_bad_message`` is set. The batch is not committed."""

    def __init__(
        self,
        topic: str,
        batch_no: int,
        log_partition: int,
        log_offset: int,
        reason: str,
    ):
        super().__init__(
            f"cannot decode {topic} partition {log_partition} offset {log_offset}: {reason}"
        )
        self.batch_no = batch_no
        self.log_partition = log_partition
        self.log_offset = log_offset


@dataclass
class RunReport:
    """Batch and message counts for one run. Null and undecodable messages count as skipped."""

    batches: int = 0
    messages_read: int = 0
    messages_skipped: int = 0


class TopicLoad:
    """An incremental topic load. Each ``run`` processes the messages added since the last one."""

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        writer: TableWriter | None = None,
    ):
        self.spark, self.settings = spark, settings
        self.writer = writer or TableWriter(spark, settings)
        self.table = self.writer.table
        self.dead_letters = Table(
            spark, settings.dead_letter_path or self.table.folder.path("_dead_letters")
        )

    def run(
        self, cut: BatchSplitter | None = None, reader_version: int | None = None
    ) -> RunReport:
        """Drain the topic, then run table maintenance.

        The settings limit the batch size unless ``cut`` is given to split a log folder's backlog.
        Messages are decoded with the latest schema unless ``reader_version`` pins another.
        """
        spark = self.spark
        settings = self.settings
        report = RunReport()
        decoder = self._decoder(reader_version)
        prepare = partial(self._prepare_batch, decoder, report)
        max_offsets = settings.max_offsets_per_trigger
        checkpoint = settings.checkpoint_path
        self._finish_replay()
        stale_paths = []
        if settings.bootstrap_servers:
            stream = stream_kafka(
                spark, settings.bootstrap_servers, settings.topic, max_offsets
            )
            drain(
                stream, checkpoint, lambda messages, batch: prepare(messages, batch)()
            )
        else:
            stale_paths = self._drain_log(
                cut, prepare, partial(self._prepare_group, decoder, report)
            )
        if stale_paths:
            log.warning(
                "earlier runs crashed and left folders that can now be removed: %s",
                stale_paths,
            )
        self.writer.flush()
        self.maintain(stale_paths)
        log.info("%s finished: %s", settings.job_name, report)
        return report

    def maintain(self, spent: Sequence[str] = ()) -> None:
        """Run table maintenance and, if enabled, vacuum the inbox and dead-letter tables too."""
        maintain(self.table, self.settings, spent)
        for aux_table in (self.table.inbox, self.dead_letters):
            if self.settings.vacuum_enabled and aux_table.exists():
                vacuum(aux_table, self.settings.vacuum_retention_hours)

    def replay_dead_letters(self) -> int:
        """Load the dead letters that can now be decoded and return their count.

        This recovers messages that arrived before their schema was registered. They are marked in
        the dead-letter table, written to the target, then removed. After a crash, the next load or
        replay completes these steps first, so each message is stored exactly once.
        """
        settings = self.settings
        if settings.write_mode == "upsert" and (
            settings.apply_deletes or not settings.newer_by
        ):
            raise ValueError(
                "old messages would undo later changes; set newer_by, without deletes"
            )
        if not self.dead_letters.exists():
            return 0
        self._finish_replay()
        dlq_df = self.dead_letters.read().withColumn("whole", F.col("msg_value"))
        passthrough_columns = ["topic", *POSITION_COLUMNS, "msg_key", "whole"]
        with cached(self._decoder().decode(dlq_df, [], passthrough_columns)) as decoded:
            if recovered_count := decoded.filter("reason IS NULL").count():
                marked = decoded.withColumn("msg_value", F.col("whole"))
                overwrite(
                    self.dead_letters, marked.drop("whole", "writer_version"), _REPLAY
                )
        self._finish_replay()
        self.maintain()
        return recovered_count

    def _finish_replay(self) -> None:
        state = self.dead_letters.state()
        if state is not None and state.operation == _REPLAY:
            dlq_df = self.dead_letters.read()
            changes = extract_change_rows(
                self._decoder().decode(dlq_df.filter("reason IS NULL"))
            )
            self.writer.write(
                changes, Batch(None, f"replay of {state.file_lists[0]}", 0)
            )
            overwrite(self.dead_letters, dlq_df.filter("reason IS NOT NULL"))

    def _decoder(self, reader_version: int | None = None) -> Decoder:
        settings = self.settings
        if settings.registry_url:
            registry = fetch_registry(self.spark, settings.registry_url, settings.topic)
        else:
            registry = read_registry(self.spark, settings.registry_path)
        decoder = Decoder(registry, settings.topic, reader_version)
        self.writer.check_columns(decoder.record_schema.names)
        return decoder

    def _drain_log(
        self,
        cut: BatchSplitter | None,
        prepare: BatchPreparer,
        prepare_group: GroupPreparer | None,
    ) -> list[str]:
        """Drain the log folder. Batches run concurrently only when bounded by the offset limit."""
        settings = self.settings
        max_offsets = settings.max_offsets_per_trigger
        checkpoint = settings.checkpoint_path
        stream = stream_log(self.spark, settings.log_path, settings.topic)
        if cut:
            return drain_pipelined(stream, checkpoint, cut, prepare)
        rows_per_file = compute_rows_per_task(self.spark, max_offsets)
        in_flight = self.writer.batches_in_flight
        if (
            settings.stop_on_bad_message
            or settings.apply_deletes
            or not self.writer.shares_jobs
        ):
            prepare_group = None
        group_options = {
            "prepare_group": prepare_group,
            "first_in_group": self.table.exists(),
        }
        try:
            return drain_pipelined(
                stream,
                checkpoint,
                split_by_size(max_offsets),
                prepare,
                rows_per_file,
                in_flight,
                **group_options,
            )
        except BadMessage:
            for table in (self.table, self.table.inbox, self.dead_letters):
                table.discard_uncommitted()
            raise

    def _prepare_batch(
        self, decoder: Decoder, report: RunReport, messages: DataFrame, batch: Batch
    ) -> Callable[[], None]:
        """Decode a batch once, stage its dead letters and rows, and return a commit callback."""
        settings = self.settings
        observation = Observation()
        deletes = commit_rows = None
        with cached(decoder.decode(messages)) as decoded:
            observed = decoded.observe(observation, *map(F.expr, _BATCH_METRICS))
            staged_dlq = stage(
                self.dead_letters, dead_letters(observed).filter(_UNDECODABLE_CONDITION)
            )
            read, skipped, first_bad = observation.get.values()
            if first_bad and settings.stop_on_bad_message:
                self.dead_letters.discard(staged_dlq.written.home.tag)
                return partial(
                    self._stop, BadMessage(settings.topic, batch.batch_no, *first_bad)
                )
            if settings.apply_deletes and skipped:
                key_schema = StructType(
                    [decoder.record_schema[name] for name in settings.primary_keys]
                )
                deletes = extract_tombstone_keys(decoded, key_schema)
            if read > skipped or deletes is not None:
                sized_batch = batch._replace(source_rows=read - skipped)
                commit_rows = self.writer.prepare(
                    extract_change_rows(decoded), sized_batch, deletes=deletes
                )
        staged_dlq = staged_dlq if first_bad else None
        return partial(
            self._commit, report, batch, read, skipped, staged_dlq, commit_rows
        )

    def _prepare_group(
        self,
        decoder: Decoder,
        report: RunReport,
        messages: DataFrame,
        batches: Mapping[int, Batch],
    ) -> list[Callable[[], None]]:
        """Like ``_prepare_batch``, for one batch per ``SLOT_COLUMN`` value in shared Spark jobs."""
        dlq_by_slot, commits = {}, []
        with cached(
            decoder.decode(messages, keep=(*MESSAGE_COLUMNS, SLOT_COLUMN))
        ) as decoded:
            slot_metrics = sorted(
                decoded.groupBy(SLOT_COLUMN).agg(*map(F.expr, _SLOT_METRICS)).collect()
            )
            if bad_counts := {
                metrics[SLOT_COLUMN]: metrics.bad
                for metrics in slot_metrics
                if metrics.bad
            }:
                num_partitions = (
                    sum(bad_counts.values()) // self.settings.max_offsets_per_trigger
                    + 1
                )
                dlq_df = (
                    dead_letters(decoded)
                    .filter(_UNDECODABLE_CONDITION)
                    .repartitionById(num_partitions, SLOT_COLUMN)
                )
                dlq_by_slot = stage_each(self.dead_letters, dlq_df, slots=bad_counts)
            sized_batches = {
                slot: batches[slot]._replace(source_rows=read - skipped)
                for slot, read, skipped, _ in slot_metrics
                if read > skipped
            }
            commit_rows = self.writer.prepare_each(
                extract_change_rows(decoded, SLOT_COLUMN), sized_batches
            )
        for (slot, batch), metrics in zip(batches.items(), slot_metrics, strict=True):
            staged = dlq_by_slot.get(slot), commit_rows.get(slot)
            commits.append(
                partial(
                    self._commit, report, batch, metrics.read, metrics.skipped, *staged
                )
            )
        return commits

    def _commit(
        self,
        report: RunReport,
        batch: Batch,
        read: int,
        skipped: int,
        staged_dlq: StagedBatch | None,
        commit_rows: Callable[[], None] | None,
    ) -> None:
        settings = self.settings
        if staged_dlq:
            commit_append(self.dead_letters, staged_dlq, batch)
        if commit_rows:
            commit_rows()
        report.batches += 1
        report.messages_read += read
        report.messages_skipped += skipped
        log.info("%s stored batch %s: %s", settings.job_name, batch.batch_no, report)
        if (
            settings.optimize_after_write
            and (batch.sequence + 1) % COMPACT_EVERY_BATCHES == 0
        ):
            compact(self.table)
            compact(self.dead_letters)

    def _stop(self, error: BadMessage) -> None:
        self.writer.flush()
        raise error


def run_sequentially(
    jobs: Iterable[Job], run: Callable[[Job], Result]
) -> Iterator[tuple[Job, Result | Exception]]:
    """Run jobs in order, continuing on failure, and yield each with its result or exception."""
    for job in jobs:
        try:
            outcome = run(job)
        except Exception as error:
            log.error("a job of the group failed: %s", error)
            outcome = error
        yield job, outcome
