"""History tables and audit reports built from the decoded order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.monitoring import changes
from weirline.operators.history import (
    build_change_feed,
    resolve_root_keys,
    build_validity_periods,
)
from weirline.operators.key_filter import KeyBloomFilter
from weirline.plans import shop
from weirline.sources.log import DELIVERY_ORDER
from weirline.storage import new_work_path


def _read_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.read(spark, data_dir, "order_changes")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table with a validity period for each successive status of an order."""
    orders = _read_order_changes(spark, data_dir).dropna(subset="order_id")
    return shop.write_and_read_back(
        build_validity_periods(orders, "order_id", "status"), "status-history"
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change data feed with the before and after values of each row in each upsert batch."""
    value_columns = ["status", "quantity", "metadata"]
    feed = build_change_feed(
        shop.with_day_partition(_read_order_changes(spark, data_dir)),
        ["order_id", "dt"],
        value_columns,
    )
    select_exprs = [
        f"{prefix}.{name} AS {prefix}_{name}"
        for name in value_columns[:2]
        for prefix in ("old", "new")
    ]
    feed = feed.selectExpr("batch_no", "order_id", "dt", "change_type", *select_exprs)
    return shop.write_and_read_back(feed, "change-feed", "batch_no")


def renumbered_key_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's original key through its ID changes, so its rows can be linked."""
    roots = resolve_root_keys(
        _read_order_changes(spark, data_dir), "order_id", "previous_order_id"
    )
    return roots.selectExpr(
        "order_id", "root AS root_order_id", "hops", "root IS NULL AS in_loop"
    )


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where last-write-wins upserts leave a stale row image in place of a newer one."""
    return changes.find_stale_overwrites(
        _read_order_changes(spark, data_dir), "order_id", "updated_at", "status"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily partitions that each batch affects and how late its rows arrived."""
    report = changes.summarize_late_arrivals(
        _read_order_changes(spark, data_dir), "order_id", "updated_at"
    )
    return report.withColumnRenamed("keys", "orders")


def partition_layout_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimated costs of partitioning the orders table by month, day and hour."""
    formats = ["yyyy-MM", "yyyy-MM-dd", "yyyy-MM-dd-HH"]
    return changes.estimate_partitioning_costs(
        _read_order_changes(spark, data_dir), ["order_id"], "updated_at", formats
    )


def approx_capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency between an order change and its arrival in the log."""
    return changes.compute_capture_latency(
        _read_order_changes(spark, data_dir), "updated_at"
    )


def log_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored orders with the change log to find missing, duplicate or stale rows."""
    return changes.reconcile(
        shop.with_day_partition(_read_order_changes(spark, data_dir)),
        shop.stored_orders(spark, data_dir),
        match_on=["order_id", "dt"],
        compared=["status", "metadata", "updated_at", "customer_id", "quantity"],
    )


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each data column per batch to detect spikes in null, empty or oversized values."""
    orders = _read_order_changes(spark, data_dir)
    return changes.profile_columns(orders, orders.drop(*DELIVERY_ORDER).columns)


def approx_merge_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to classify changed orders as definite inserts or possibly already stored."""
    bloom_filter = KeyBloomFilter(spark, new_work_path(spark, "stored-keys"))
    bloom_filter.build(shop.read(spark, data_dir, "stored_orders"), ["order_id"])
    changes_by_order = (
        _read_order_changes(spark, data_dir)
        .dropna(subset="order_id")
        .groupBy("order_id")
    )
    return bloom_filter.probe(
        changes_by_order.agg(F.count("*").alias("changes")), "maybe_stored"
    )
