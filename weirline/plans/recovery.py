"""Rerun, restart and fault-injection scenarios that verify exactly-once ingestion on real data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.transforms import get_required_settings
from weirline.plans import shop
from weirline.plans.loads import ORDER_ITEM_COLUMNS, cap_for_batches
from weirline.settings import TableSettings
from weirline.sinks.maintenance import maintain
from weirline.sinks.state import Batch
from weirline.sinks.table import Table
from weirline.sinks.writer import DEFAULT_BATCHES_IN_FLIGHT, TableWriter
from weirline.sinks.writes import append, commit_append, stage
from weirline.sources.log import (
    DELIVERY_ORDER,
    rename_position_columns,
    stream_files,
    stream_log,
)
from weirline.storage import new_work_path
from weirline.streaming.batching import (
    BATCH_COLUMN,
    as_delivered,
    split_by_size,
    split_by_offset_range,
    compute_rows_per_task,
)
from weirline.streaming.load import BadMessage, TopicLoad
from weirline.streaming.resume import ResumedJob
from weirline.streaming.segments import drain_in_order

BEFORE_WRITE = "before a write"
INSIDE_WRITE = "inside a write"
AFTER_WRITE = "after a write"

_APPEND_ALL = {"write_mode": "append", "primary_keys": ()}


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a job crash."""


class CrashingWriter(TableWriter):
    """A writer that fails once in each of the given batches, at the configured crash point.

    At ``INSIDE_WRITE`` the data files are staged but not committed. At ``AFTER_WRITE`` the batch
    is committed to the table but not to the stream's checkpoint.
    """

    def __init__(
        self, spark: SparkSession, settings: TableSettings, crashes: Mapping[int, str]
    ):
        super().__init__(spark, settings)
        self.crashes = dict(crashes)

    def prepare(
        self, df: DataFrame, batch: Batch = Batch(), *, deletes: DataFrame | None = None
    ) -> Callable[[], None]:
        self._crash_if_due(batch, BEFORE_WRITE)
        commit = super().prepare(df, batch, deletes=deletes)

        def commit_or_crash() -> None:
            self._crash_if_due(batch, INSIDE_WRITE)
            commit()
            self._crash_if_due(batch, AFTER_WRITE)

        return commit_or_crash

    def _crash_if_due(self, batch: Batch, crash_point: str) -> None:
        if self.crashes.get(batch.sequence) == crash_point:
            del self.crashes[batch.sequence]
            raise InjectedFailure(
                f"drill: stopping {crash_point}, in batch {batch.batch_no}"
            )


def restart_until_done(run_job: Callable[[], object]) -> None:
    while True:
        with suppress(InjectedFailure):
            run_job()
            return


def upsert_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed order changes across two crashes; the result matches a crash-free run."""
    columns = ["order_id", "status", "updated_at"]
    table = shop.create_orders_table(spark, data_dir, *columns)
    upsert_settings = {"write_mode": "upsert", "primary_keys": ("order_id",)}
    settings = shop.create_daily_writer(table, **upsert_settings).settings
    writer = CrashingWriter(spark, settings, {0: INSIDE_WRITE, 1: AFTER_WRITE})
    checkpoint = new_work_path(spark, "checkpoint")
    source_path = shop.get_dataset_path(data_dir, "order_changes")
    stream = stream_files(spark, source_path, shop.SCHEMAS["order_changes"])

    def write_batch(df: DataFrame, batch: Batch) -> None:
        writer.write(rename_position_columns(df.drop("batch_no")), batch)

    changes = stream.select(*DELIVERY_ORDER, *columns)
    restart_until_done(
        lambda: drain_in_order(changes, checkpoint, as_delivered, write_batch)
    )
    maintain(table, settings)
    return table.read()


def append_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each order item message exactly once across two crashes, keeping source duplicates."""
    batch_cap = cap_for_batches(spark, data_dir, "shop.order_items", 3)
    settings = shop.job(
        spark, data_dir, "order_items", **_APPEND_ALL, max_offsets_per_trigger=batch_cap
    )
    writer = CrashingWriter(spark, settings, {1: BEFORE_WRITE, 2: AFTER_WRITE})
    restart_until_done(lambda: TopicLoad(spark, settings, writer).run())
    return writer.table.read(ORDER_ITEM_COLUMNS)


def strict_ingest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order items in four batches, failing fast on the first bad message, then retry once.

    Return each batch's outcome (written, failed or not run), along with the partition and offset
    of the message that stopped the load.
    """
    settings = shop.job(
        spark, data_dir, "order_items", **_APPEND_ALL, stop_on_bad_message=True
    )
    load = TopicLoad(spark, settings)
    assign_batches = split_by_offset_range(4)
    failed_batch = bad_partition = bad_offset = None
    for _attempt in range(2):
        try:
            load.run(assign_batches)
        except BadMessage as error:
            failed_batch = error.batch_no
            bad_partition, bad_offset = error.log_partition, error.log_offset

    batches = assign_batches(shop.messages(spark, data_dir, settings.topic))
    batches = batches.groupBy(F.col(BATCH_COLUMN).alias("batch_no")).count()
    insert_counts = (
        load.table.history()
        .groupBy("batch_no")
        .agg(F.sum("rows_inserted").alias("rows"))
    )
    failed = F.col("batch_no") == F.lit(failed_batch)
    not_run = F.col("batch_no") > failed_batch
    return batches.join(insert_counts, "batch_no", "left").select(
        F.col("batch_no").cast("int"),
        F.when(failed, "failed")
        .when(not_run, "not_run")
        .otherwise("written")
        .alias("outcome"),
        F.col("count").alias("messages"),
        F.coalesce("rows", F.lit(0)).alias("rows_stored"),
        F.when(failed, F.lit(bad_partition)).cast("int").alias("bad_partition"),
        F.when(failed, F.lit(bad_offset)).cast("bigint").alias("bad_offset"),
    )


def stamp_run(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Add a ``run_no`` audit column identifying the run that last wrote each row."""
    (run_no,) = get_required_settings(settings, "run_no")
    return df.withColumn("run_no", F.lit(int(run_no)))


def orders_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job up to noon on 29 October, then to the log's end, then with no new data.

    Return the message counts and table row metrics for each of the three runs.
    """
    settings = shop.job(
        spark,
        data_dir,
        "orders",
        log_path=new_work_path(spark, "orders-log"),
        transforms=(f"{__name__}.stamp_run",),
    )
    messages = shop.messages(spark, data_dir, settings.topic)
    before_cutoff = F.expr("log_time < TIMESTAMP '2025-10-29 12:00:00Z'")
    run_metrics = []
    for run_no, new_messages in enumerate(
        (messages.filter(before_cutoff), messages.filter(~before_cutoff), None), start=1
    ):
        if new_messages is not None:
            new_messages.write.mode("append").parquet(settings.log_path)
        load = TopicLoad(
            spark, replace(settings, transform_settings={"run_no": str(run_no)})
        )
        rows_before = load.table.count()
        report = load.run()
        rows_after = load.table.count()
        rows_inserted = rows_after - rows_before
        rows_updated = (
            load.table.read("run_no int").filter(F.col("run_no") == run_no).count()
            - rows_inserted
        )
        run_metrics.append(
            (
                run_no,
                report.messages_read,
                report.messages_skipped,
                rows_inserted,
                rows_updated,
                rows_after,
            )
        )
    return spark.createDataFrame(
        run_metrics,
        """run_no int, messages_read bigint, messages_skipped bigint, rows_inserted bigint,
        rows_updated bigint, table_rows bigint""",
    )


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the stopped ``orders`` job from its checkpoint offsets and return the records read."""
    settings = shop.job(spark, data_dir, "orders")
    table = Table(spark, settings.target_path)
    decoder = shop.create_decoder(spark, data_dir, settings.topic)
    metadata_columns = ["log_partition", "log_offset", "replayed"]

    def prepare_batch(messages: DataFrame, batch: Batch) -> Callable[[], None]:
        decoded = decoder.decode(
            messages, ["order_id", "status", "updated_at"], keep=metadata_columns
        )
        staged = stage(table, decoded.select(*metadata_columns, "record.*"))
        return partial(commit_append, table, staged, batch)

    checkpoint_offsets = shop.read(spark, data_dir, "checkpoint_offsets")
    job = ResumedJob(
        spark,
        checkpoint_offsets,
        settings.job_name,
        settings.topic,
        settings.checkpoint_path,
    )
    batch_cap = settings.max_offsets_per_trigger
    job.run_prepared(
        settings.log_path, batch_cap, prepare_batch, DEFAULT_BATCHES_IN_FLIGHT
    )
    return table.read(
        """log_partition int, log_offset bigint, order_id bigint, status string, updated_at string,
        replayed boolean"""
    )


def bounded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the orders topic in bounded batches and record each message's batch number.

    The batch size limit is one fifth of the topic or 100 messages, whichever is larger.
    """
    batch_cap = max(100, cap_for_batches(spark, data_dir, "shop.orders", 5))
    settings = shop.job(spark, data_dir, "orders", max_offsets_per_trigger=batch_cap)
    table = Table(spark, settings.target_path)

    def write_batch(positions: DataFrame, batch: Batch) -> None:
        append(
            table, positions.withColumn("batch_no", F.lit(batch.sequence)), batch=batch
        )

    stream = stream_log(spark, settings.log_path, settings.topic)
    positions = stream.select("log_partition", "log_offset", "log_time")
    assign_batches = split_by_size(settings.max_offsets_per_trigger)
    drain_in_order(
        positions,
        settings.checkpoint_path,
        assign_batches,
        write_batch,
        compute_rows_per_task(spark, batch_cap),
    )
    return table.read(
        "log_partition int, log_offset bigint, log_time timestamp, batch_no bigint"
    )
