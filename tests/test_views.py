"""Tests for streaming materialized views: late-arriving data and crashes during or after writes."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.support import write_parquet_file, as_multiset
from weirline import Table
from weirline.plans.recovery import (
    AFTER_WRITE,
    INSIDE_WRITE,
    InjectedFailure,
    restart_until_done,
)
from weirline.sources.log import stream_files
from weirline.streaming import views
from weirline.streaming.sessions import keep_sessions

POSITION_SCHEMA = (
    "batch_no int, log_offset bigint, log_time timestamp, log_partition int"
)
NOON = datetime(2026, 3, 27, 12)


class CrashingTable(Table):
    """A table that fails once at each of the given versions, just before or after its commit."""

    def __init__(self, spark, path, crashes):
        super().__init__(spark, path)
        self.crashes = crashes

    def commit(self, state, *args, **kwargs):
        crash_point = self.crashes.pop(state.version + 1, None)
        if crash_point != INSIDE_WRITE:
            super().commit(state, *args, **kwargs)
        if crash_point:
            raise InjectedFailure(crash_point)


def position_at(offset):
    return 0, offset, NOON, 0


def timestamp_at_minute(minute):
    return NOON + timedelta(minutes=minute)


@pytest.fixture
def arrive(spark, tmp_path):
    def append_to_stream(schema, rows, name="input"):
        write_parquet_file(tmp_path / name, schema, rows)
        return stream_files(spark, str(tmp_path / name), schema)

    return append_to_stream


@pytest.fixture
def keep_up(tmp_path):
    def run_with_restarts(update_view, *args, **kwargs):
        restart_until_done(
            lambda: update_view(*args, f"{tmp_path}/checkpoint", **kwargs)
        )

    return run_with_restarts


def test_hourly_counts_include_late_rows_and_count_replayed_batch_once(
    spark, tmp_path, arrive, keep_up
):
    summary = CrashingTable(spark, f"{tmp_path}/summary", {0: AFTER_WRITE})
    for event_times in (
        ["2026-03-27 12:10:00", "never"],
        ["2026-03-27 12:59:59", "1999-01-01"],
    ):
        schema = f"{POSITION_SCHEMA}, status string, updated_at string"
        stream = arrive(
            schema, [(*position_at(0), None, event_time) for event_time in event_times]
        )
        keep_up(
            views.keep_hourly_volume,
            stream,
            summary,
            time_column="updated_at",
            per=["status"],
        )
    counts_df = summary.read().select("hour_start", "changes")
    assert dict(counts_df.collect()) == {NOON: 2, None: 1, datetime(1999, 1, 1): 1}
    assert not summary.crashes


def test_current_totals_retract_previous_status_once_and_ignore_stale_updates(
    spark, tmp_path, arrive, keep_up
):
    summary = CrashingTable(
        spark, f"{tmp_path}/summary", {0: AFTER_WRITE, 1: INSIDE_WRITE}
    )
    first_batch = [(*position_at(5), 1, "opened", 3), (*position_at(6), 2, None, None)]
    second_batch = [
        (*position_at(7), 1, "paid", 4),
        (*position_at(1), 2, "opened", 9),
        first_batch[1],
    ]
    for rows in (first_batch, second_batch):
        stream = arrive(
            f"{POSITION_SCHEMA}, order_id bigint, status string, quantity bigint", rows
        )
        columns = {"key": "order_id", "per": "status", "summed": "quantity"}
        keep_up(views.keep_current_totals, stream, summary, **columns)
    assert as_multiset(summary.read()) == as_multiset([("paid", 1, 4), (None, 1, 0)])
    assert not summary.crashes


def test_single_key_batch_reads_and_writes_one_state_row(
    spark, tmp_path, arrive, monkeypatch
):
    progress, original_stop = [], StreamingQuery.stop

    def record_progress_and_stop(query):
        progress.append(query.lastProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    summary = Table(spark, f"{tmp_path}/summary")
    columns = {"per": "status", "summed": "amount"}
    initial_rows = [
        (*position_at(0), 2**60 + 9_999 * n, "opened", 2**53 + 1) for n in range(200)
    ]
    for rows in (initial_rows, [(*position_at(1), 2**60, "paid", 1)]):
        stream = arrive(
            f"{POSITION_SCHEMA}, id bigint, status string, amount bigint", rows
        )
        views.keep_current_totals(
            stream, summary, f"{tmp_path}/checkpoint", key="id", **columns
        )
    (state_metrics,) = progress[-1].stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (200, 1)
    assert state_metrics.customMetrics["rocksdbGetCount"] < 10
    assert as_multiset(summary.read()) == as_multiset(
        [("opened", 199, 199 * (2**53 + 1)), ("paid", 1, 1)]
    )


def test_join_matches_items_arriving_before_and_after_their_order(
    spark, tmp_path, arrive, keep_up
):
    joined = Table(spark, f"{tmp_path}/joined")
    orders = CrashingTable(spark, f"{tmp_path}/orders", {0: INSIDE_WRITE})
    item_schema = (
        f"{POSITION_SCHEMA}, order_id bigint, item_id bigint, item_status string"
    )
    order_schema = f"{POSITION_SCHEMA}, order_id bigint, order_status string"
    for new_items, new_orders in [
        (
            [(*position_at(5), 1, 1, "kept"), (*position_at(6), 3, 1, "alone")],
            [(*position_at(5), 2, "paid")],
        ),
        (
            [(*position_at(1), 1, 1, "older"), (*position_at(7), 2, 1, "after")],
            [(*position_at(6), 1, "opened")],
        ),
    ]:
        streams = arrive(item_schema, new_items, "lines"), arrive(
            order_schema, new_orders
        )
        keys = {"child_key": ["order_id", "item_id"], "parent_key": ["order_id"]}
        keep_up(views.keep_joined, *streams, joined, orders, **keys)
    result_df = joined.read().select(
        "order_id", "item_status", "has_parent", "order_status"
    )
    expected = [
        (1, "kept", True, "opened"),
        (2, "after", True, "paid"),
        (3, "alone", False, None),
    ]
    assert sorted(result_df.collect()) == expected
    assert not orders.crashes


def test_new_item_does_not_rewrite_its_order_or_existing_items(
    spark, tmp_path, arrive, keep_up
):
    joined = Table(spark, f"{tmp_path}/joined")
    orders = Table(spark, f"{tmp_path}/orders")
    keys = {"child_key": ["order_id", "item_id"], "parent_key": ["order_id"]}
    for item_ids in ([1, 2, 3], [3, 4]):
        new_items = [(*position_at(item_id), 1, item_id) for item_id in item_ids]
        item_stream = arrive(
            f"{POSITION_SCHEMA}, order_id bigint, item_id bigint", new_items, "lines"
        )
        order_stream = arrive(
            f"{POSITION_SCHEMA}, order_id bigint", [(*position_at(0), 1)]
        )
        keep_up(views.keep_joined, item_stream, order_stream, joined, orders, **keys)
    assert joined.read().filter("has_parent").count() == 4
    second_commit = joined.history().filter("table_version = 1").first()
    assert (
        second_commit.rows_inserted,
        second_commit.rows_updated,
        second_commit.rows_copied,
    ) == (1, 0, 0)
    assert orders.history().count() == 1


def test_late_clicks_merge_and_extend_sessions(spark, tmp_path, arrive, keep_up):
    sessions = CrashingTable(spark, f"{tmp_path}/sessions", {0: AFTER_WRITE})
    sessions.inbox = CrashingTable(
        spark, f"{tmp_path}/inbox", {0: AFTER_WRITE, 2: INSIDE_WRITE}
    )
    for minutes in ([0, 50, 80, 200], [25, 50, 190]):
        clicks = [(minute, 7, timestamp_at_minute(minute)) for minute in minutes]
        stream = arrive(
            "click_id bigint, customer_id bigint, clicked_at timestamp", clicks
        )
        columns = {"owner": "customer_id", "time_column": "clicked_at"}
        keep_up(keep_sessions, stream, sessions, **columns)
    expected = [(0, 50, 3), (80, 80, 1), (190, 200, 2)]
    assert as_multiset(sessions.read()) == as_multiset(
        (7, timestamp_at_minute(start), timestamp_at_minute(end), count)
        for start, end, count in expected
    )
    assert not sessions.crashes and not sessions.inbox.crashes
