"""Streaming jobs that maintain tables incrementally. Each replays its input with a restart midway."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from weirline.plans import shop
from weirline.sources.log import DELIVERY_ORDER
from weirline.storage import new_work_path
from weirline.streaming import views
from weirline.streaming.replay import replay_in_stages
from weirline.streaming.sessions import keep_sessions

_CLICKSTREAM_TOPIC = "shop.clickstream"


def _replay_changes(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Iterator[DataFrame]:
    changes = shop.read(spark, data_dir, name).selectExpr(*DELIVERY_ORDER, *columns)
    return replay_in_stages(changes, new_work_path(spark, name))


def _replay_clicks(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return replay_in_stages(
        shop.messages(spark, data_dir, _CLICKSTREAM_TOPIC),
        new_work_path(spark, "clicks"),
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order changes per status and event-time hour, without dropping late data."""
    summary_table = shop.create_table(spark, "hourly")
    checkpoint = new_work_path(spark, "checkpoint")
    for changes in _replay_changes(
        spark, data_dir, "order_changes", "status", "updated_at"
    ):
        views.keep_hourly_volume(
            changes, summary_table, checkpoint, time_column="updated_at", per=["status"]
        )
    return summary_table.read(
        "hour_start timestamp, status string, changes bigint, last_log_time timestamp"
    )


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by current status, retracting an order's previous status when it changes."""
    summary_table = shop.create_table(spark, "statuses")
    checkpoint = new_work_path(spark, "checkpoint")
    columns = ["order_id", "status", "quantity"]
    for changes in _replay_changes(spark, data_dir, "order_changes", *columns):
        views.keep_current_totals(
            changes,
            summary_table,
            checkpoint,
            key="order_id",
            per="status",
            summed="quantity",
        )
    counts = summary_table.read("status string, keys bigint, total bigint")
    return counts.withColumnsRenamed({"keys": "order_count", "total": "total_quantity"})


def stream_joined_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a join of current order items to their current orders from two change streams."""
    joined_table = shop.create_table(spark, "joined")
    orders_table = shop.create_table(spark, "orders")
    checkpoint = new_work_path(spark, "checkpoint")
    keys = {"child_key": ["order_id", "item_id"], "parent_key": ["order_id"]}
    item_columns = [
        "order_id",
        "item_id",
        "status AS item_status",
        "quantity",
        "unit_price",
    ]
    order_columns = ["order_id", "status AS order_status", "customer_id"]
    for item_changes, order_changes in zip(
        _replay_changes(spark, data_dir, "order_item_changes", *item_columns),
        _replay_changes(spark, data_dir, "order_changes", *order_columns),
        strict=True,
    ):
        views.keep_joined(
            item_changes, order_changes, joined_table, orders_table, checkpoint, **keys
        )
    order_items = joined_table.read(
        """order_id bigint, item_id bigint, item_status string, quantity int,
        unit_price decimal(12,2), has_parent boolean, order_status string, customer_id bigint"""
    )
    return order_items.withColumnRenamed("has_parent", "has_order")


def stream_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks resent by producer retries, across batches and restarts."""
    table = shop.create_table(spark, "clicks")
    checkpoint = new_work_path(spark, "checkpoint")
    decoder = shop.create_decoder(spark, data_dir, _CLICKSTREAM_TOPIC)
    for messages in _replay_clicks(spark, data_dir):
        views.append_distinct_messages(messages, decoder, table, checkpoint)
    return table.read(
        "log_time timestamp, click_id bigint, customer_id bigint, page string, clicked_at timestamp"
    )


def stream_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize customer clicks by event time; a gap of 30 minutes or more starts a new session."""
    sessions_table = shop.create_table(spark, "sessions")
    checkpoint = new_work_path(spark, "checkpoint")
    decoder = shop.create_decoder(spark, data_dir, _CLICKSTREAM_TOPIC)
    for messages in _replay_clicks(spark, data_dir):
        records = decoder.records(
            messages, ["click_id", "customer_id", "clicked_at"], keep=[]
        )
        clicks = records.drop("writer_version")
        keep_sessions(
            clicks,
            sessions_table,
            checkpoint,
            owner="customer_id",
            time_column="clicked_at",
        )
    sessions = sessions_table.read(
        "customer_id bigint, session_start timestamp, session_end timestamp, events bigint"
    )
    return sessions.withColumnRenamed("events", "click_count")
