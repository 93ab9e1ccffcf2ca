"""Test every built-in job against a SQL or Python reference on a generated edge-case dataset."""

import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from tests import odd_shop
from tests.by_hand import ReferenceShop, format_timestamp, latest_per_key, log_order
from tests.plain_avro import encode_framed
from tests.support import as_multiset, run_sql
from weirline.plans import (
    change_reports,
    change_reports_sql,
    file_reports,
    file_reports_sql,
    loads,
    loads_sql,
    log_reports,
    log_reports_sql,
    messages,
    messages_sql,
    recovery,
    recovery_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    transforms,
    transforms_sql,
    writes,
    writes_sql,
)
from weirline.plans.shop import shipped_settings

SQL_REFERENCE_JOBS = {
    loads.publish_ingest_verify: loads_sql.STATUS_COUNTS_AFTER_EACH_LOAD,
    loads.settings_validation: loads_sql.RESOLVED_SETTINGS,
    recovery.upsert_crash_restart: recovery_sql.ORDERS_AFTER_ALL_BATCHES,
    messages.raw_log_archive: messages_sql.ARCHIVED_MESSAGES,
    log_reports.log_end_offsets: log_reports_sql.OFFSET_RANGES,
    log_reports.consumer_lag: log_reports_sql.JOB_LAG,
    log_reports.key_partition_spread: log_reports_sql.SPREAD_KEYS,
    log_reports.topic_throughput: log_reports_sql.DAILY_THROUGHPUT,
    log_reports.latest_schema: log_reports_sql.READER_SCHEMAS,
    log_reports.schema_version_usage: log_reports_sql.VERSION_USAGE,
    writes.dedup_latest: writes_sql.LATEST_ORDER_PER_BATCH,
    writes.append_partitioned: writes_sql.LATEST_LINE_PER_BATCH,
    writes.write_by_mode: writes_sql.LINES_BY_WRITE_MODE,
    writes.upsert_merge: writes_sql.MERGED_ORDERS,
    writes.upsert_composite_key: writes_sql.LINES_BY_CREATED_MONTH,
    writes.upsert_partition_scoped: writes_sql.MERGE_EFFECT_PER_PARTITION,
    writes.upsert_by_key_only: writes_sql.MIRRORED_ORDERS,
    writes.upsert_newer_only: writes_sql.NEWEST_ORDER_PER_DAY,
    writes.upsert_new_columns: writes_sql.MERGED_ORDERS_WITH_NEW_COLUMNS,
    writes.partition_backfill: writes_sql.BACKFILLED_ORDERS,
    writes.write_history: writes_sql.UPSERT_HISTORY,
    writes.append_evolving_columns: writes_sql.APPENDED_WITH_EVOLVING_COLUMNS,
    writes.upsert_fixed_schema: writes_sql.LINES_IN_FIRST_SCHEMA,
    writes.widen_types: writes_sql.WIDENED_QUANTITIES,
    transforms.partition_column: transforms_sql.PARTITION_VALUES,
    transforms.json_as_string: transforms_sql.METADATA_BY_PATH,
    transforms.json_as_struct: transforms_sql.METADATA_LEAVES,
    transforms.json_field_inventory: transforms_sql.METADATA_FIELDS,
    transforms.custom_transform: transforms_sql.ORDERS_WITH_CHANGE_COUNTS,
    transforms.transform_chain: transforms_sql.ORDERS_AFTER_CHAINED_STEPS,
    tables.table_scan: tables_sql.DISPATCHED_IN_WEEK,
    tables.table_manifest_export: tables_sql.ORDERS_AT_EACH_STAGE,
    tables.load_counts: tables_sql.COUNTS_BY_STATUS,
    tables.list_partitions: tables_sql.ROWS_PER_PARTITION,
    tables.ordered_preview: tables_sql.FIRST_ORDERS,
    tables.current_orders_view: tables_sql.CURRENT_ORDERS,
    tables.repair_stored_duplicates: tables_sql.DEDUPLICATED_ORDERS,
    tables.repair_partition_values: tables_sql.ORDERS_IN_THEIR_UTC_DAY,
    file_reports.compaction_plan: file_reports_sql.COMPACTION_GROUPS,
    file_reports.vacuum_orphans: file_reports_sql.EXPIRED_FILES,
    file_reports.commit_file_metrics: file_reports_sql.COMMIT_METRICS,
    file_reports.table_file_health: file_reports_sql.FILE_HEALTH,
    change_reports.order_status_history: change_reports_sql.STATUS_PERIODS,
    change_reports.merge_change_feed: change_reports_sql.CHANGE_FEED,
    change_reports.renumbered_key_roots: change_reports_sql.KEY_ROOTS,
    change_reports.stale_overwrite_audit: change_reports_sql.STALE_OVERWRITES,
    change_reports.late_arrival_report: change_reports_sql.LATE_ARRIVALS,
    change_reports.partition_layout_costs: change_reports_sql.LAYOUT_COSTS,
    change_reports.log_table_reconciliation: change_reports_sql.RECONCILIATION_FINDINGS,
    change_reports.batch_column_profile: change_reports_sql.COLUMN_PROFILES,
    streams.stream_hourly_volume: streams_sql.HOURLY_VOLUME,
    streams.stream_status_counts: streams_sql.STATUS_COUNTS,
    streams.stream_joined_order_items: streams_sql.LINES_WITH_ORDERS,
}
PYTHON_REFERENCE_JOBS = [
    loads.orders_upsert_ingest,
    loads.clickstream_append_ingest,
    loads.orders_append_dedup_ingest,
    loads.order_items_upsert_ingest,
    loads.order_items_price_lookup,
    loads.users_json_struct_ingest,
    loads.upsert_with_deletes,
    loads.orders_schema_evolution_ingest,
    loads.grouped_topics_ingest,
    recovery.orders_scheduled_runs,
    recovery.checkpoint_resume,
    recovery.append_crash_restart,
    recovery.strict_ingest_stop,
    messages.decode_mixed_versions,
    messages.decode_nested_types,
    messages.dead_letter_messages,
    messages.order_totals_from_topics,
    log_reports.message_key_audit,
    tables.column_rename_migration,
    streams.stream_retry_dedup,
    streams.stream_click_sessions,
]
INVARIANT_CHECKED_JOBS = [
    recovery.bounded_batches,
    messages.avro_publish,
    tables.compact_files,
    tables.vacuum_replaced_files,
    transforms.json_struct_inferred,
    log_reports.approx_distinct_keys,
    log_reports.approx_hot_keys,
    log_reports.schema_change_report,
    change_reports.approx_merge_prefilter,
]
CAPS = {
    "orders": 150,
    "order_items": 60,
    "clickstream": 60,
    "users": 20,
    "product_history": 12,
}


def named(job):
    return job.__name__


@pytest.fixture(scope="module")
def data_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("odd shop"))
    odd_shop.build(output_dir, sample_dir)
    return output_dir


@pytest.fixture(scope="module")
def shop(data_dir):
    return ReferenceShop(data_dir)


@pytest.fixture(scope="module")
def small_batches():
    """Lower each bundled job's max_offsets_per_trigger so this dataset spans several batches."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "weirline.plans.shop.shipped_settings",
            lambda name: replace(
                shipped_settings(name), max_offsets_per_trigger=CAPS[name]
            ),
        )
        yield


@pytest.fixture(scope="module")
def result_of(spark, data_dir, small_batches):
    """Yield a function that returns a job's collected rows.

    Jobs run concurrently because they spend most of their time waiting on a dataset this small.
    """
    pool = ThreadPoolExecutor(6)
    jobs = [
        *PYTHON_REFERENCE_JOBS,
        *INVARIANT_CHECKED_JOBS,
        *reversed(SQL_REFERENCE_JOBS),
    ]
    futures = {
        job: pool.submit(lambda job: job(spark, data_dir).collect(), job)
        for job in jobs
    }
    yield lambda job: futures[job].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", PYTHON_REFERENCE_JOBS, ids=named)
def test_job_matches_python_reference(job, result_of, shop):
    rows = result_of(job)
    expected = getattr(shop, named(job))()
    assert as_multiset(rows) == as_multiset(
        [row.get(name) for name in rows[0].__fields__] for row in expected
    )


@pytest.mark.parametrize("job", SQL_REFERENCE_JOBS, ids=named)
def test_job_matches_sql_reference(job, result_of, data_dir):
    columns, expected = run_sql(data_dir, SQL_REFERENCE_JOBS[job])
    assert result_of(job)[0].__fields__ == columns
    assert as_multiset(result_of(job)) == as_multiset(expected)


def test_bundled_orders_job_matches_reference_on_sample_data(spark, sample_dir):
    orders_df = loads.orders_upsert_ingest(spark, sample_dir)
    expected = ReferenceShop(sample_dir).orders_upsert_ingest()
    assert as_multiset(orders_df) == as_multiset(
        [row[name] for name in orders_df.columns] for row in expected
    )


def test_bounded_batches_respect_size_limit_and_per_partition_order(result_of, shop):
    rows = sorted(result_of(recovery.bounded_batches))
    topic_messages = shop.messages("shop.orders")
    assert as_multiset(map(log_order, rows)) == as_multiset(
        map(log_order, topic_messages)
    )
    batch_sizes = Counter(row.batch_no for row in rows)
    assert (
        sorted(batch_sizes) == list(range(len(batch_sizes)))
        and 1 < len(batch_sizes) <= 5
    )
    assert max(batch_sizes.values()) <= max(100, -(-len(topic_messages) // 5))
    partition_batches = [(row.log_partition, row.batch_no) for row in rows]
    assert partition_batches == sorted(partition_batches)


def test_published_messages_encode_source_rows_in_order(result_of, shop):
    latest_schema = shop.subjects["shop.orders-value"][-1]
    changes = latest_per_key(shop.table("order_changes"), "log_partition", "log_offset")
    valid_changes = [
        c for c in changes if c["order_id"] is not None and c["quantity"] is not None
    ]
    rows = result_of(messages.avro_publish)
    published = {(row.log_partition, row.log_offset): row for row in rows}
    assert len(rows) == len(valid_changes)

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for change in sorted(valid_changes, key=lambda c: (c["batch_no"], *log_order(c))):
        row = published[change["log_partition"], change["log_offset"]]
        record = change | {"shipping_type": "ground"}
        message = encode_framed(
            latest_schema["schema_id"], json.loads(latest_schema["schema_text"]), record
        )
        assert (row.key_text, row.value_hex) == (str(change["order_id"]), message.hex())
        offsets_by_partition[row.new_partition].append(row.new_offset)
        partitions_by_key[row.key_text].add(row.new_partition)
    assert set(offsets_by_partition) <= set(range(12))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(result_of, shop):
    rows = result_of(tables.compact_files)
    items = shop.table("order_item_changes")
    items = [
        item | {"dt": format_timestamp(item["updated_at"]), "partition_files": 1}
        for item in items
    ]
    assert as_multiset(rows) == as_multiset(
        [item[name] for name in rows[0].__fields__] for item in items
    )


def test_vacuum_deletes_replaced_files_once_and_only_after_retention_period(
    result_of, shop
):
    items = shop.table("order_item_changes")
    items = [item | {"dt": format_timestamp(item["updated_at"])} for item in items]
    row_counts = Counter(
        item["dt"] for item in latest_per_key(items, "order_id", "item_id", "dt")
    )
    passes = {row[:2]: row for row in result_of(tables.vacuum_replaced_files)}
    assert len(passes) == 3 * len(row_counts) and any(
        row.stale_files for row in passes.values()
    )
    for day, row_count in row_counts.items():
        first_pass = passes[1, day]
        assert (first_pass.row_count, first_pass.deleted_files) == (row_count, 0)
        assert (first_pass.folder_rows > row_count) == (first_pass.stale_files > 0)
        assert passes[2, day][2:] == (row_count, row_count, 0, first_pass.stale_files)
        assert passes[3, day][2:] == (row_count, row_count, 0, 0)


def test_json_is_preserved_in_inferred_struct_or_rescued_as_raw_text(result_of, shop):
    def drop_null_fields(value):
        if isinstance(value, dict):
            return {
                key: drop_null_fields(item)
                for key, item in value.items()
                if item is not None
            }
        return list(map(drop_null_fields, value)) if isinstance(value, list) else value

    changes = shop.table("order_changes")
    rows = result_of(transforms.json_struct_inferred)
    json_by_position = {
        (c["log_partition"], c["log_offset"]): c["metadata"] for c in changes
    }
    assert len(rows) == len(changes)
    assert any(row.metadata and row.metadata_misfit is None for row in rows)
    for row in rows:
        raw_json = json_by_position[row.log_partition, row.log_offset]
        if row.metadata_misfit != raw_json:
            assert drop_null_fields(row.asDict(True)["metadata"]) == drop_null_fields(
                json.loads(raw_json)
            )


def test_distinct_key_estimates_are_within_tolerance(result_of, shop):
    counts = shop.key_counts()
    rows = result_of(log_reports.approx_distinct_keys)
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        (*group, key_counts.total()) for group, key_counts in counts.items()
    )
    for row in rows:
        exact_count = len(counts[row.topic, row.log_day])
        assert row.distinct_keys == pytest.approx(exact_count, rel=0.05)


def test_all_hot_keys_are_detected(result_of, shop):
    counts = shop.key_counts()
    rows = result_of(log_reports.approx_hot_keys)
    reported = {(row.topic, row.key_hex): row for row in rows}
    for (topic, day), key_counts in counts.items():
        for key, count in key_counts.items() if day == "all" else ():
            row = reported.pop((topic, key), None)
            assert (
                count >= 0.005 * key_counts.total()
                if row
                else count < 0.01 * key_counts.total()
            )
            assert (
                not row
                or abs(row.estimated_messages - count) <= 0.005 * row.keyed_messages
            )
    assert not reported


def test_merge_prefilter_has_no_false_negatives(result_of, shop):
    rows = result_of(change_reports.approx_merge_prefilter)
    change_counts = Counter(
        c["order_id"] for c in shop.table("order_changes") if c["order_id"] is not None
    )
    stored_ids = {order["order_id"] for order in shop.table("stored_orders")}
    assert as_multiset(row[:2] for row in rows) == as_multiset(change_counts.items())
    assert all(row.maybe_stored for row in rows if row.order_id in stored_ids)


def test_schema_change_report_lists_field_changes(result_of, shop):
    rows = result_of(log_reports.schema_change_report)
    assert {row[2:5] for row in rows if row.subject == "shop.refunds-value"} == {
        ("cause", "incompatible", True),
        ("cents", "incompatible", True),
        ("clerk", "widened", False),
        ("till", "added", True),
    }
    old_schema_ids = {
        version["schema_id"] for version in shop.subjects["shop.orders-value"][:3]
    }
    affected_count = sum(
        message.get("header_id") in old_schema_ids
        for message in shop.messages("shop.orders")
    )
    assert {row[2:] for row in rows if row[:2] == ("shop.orders-value", 4)} == {
        ("coupon_code", "removed", False, affected_count),
        ("tier", "added", False, affected_count),
    }
