"""Jobs that append and upsert decoded changes under each supported table configuration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.concurrency import map_concurrently
from weirline.operators.dedup import latest_per_key
from weirline.operators.evolution import IncompatibleSchema
from weirline.operators.merge import ACTION_COLUMN, merge_rows
from weirline.plans import shop
from weirline.sinks.state import Batch
from weirline.sinks.writes import replace_partitions
from weirline.sources.log import DELIVERY_ORDER, LOG_ORDER

_LINE_KEY = ("order_id", "item_id")
_ORDER_UPSERT = {"write_mode": "upsert", "primary_keys": ("order_id",)}


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each order within each batch."""
    key_columns = ["batch_no", "order_id"]
    latest_df = latest_per_key(
        shop.read(spark, data_dir, "order_changes"), key_columns, LOG_ORDER
    )
    return latest_df.select(
        *key_columns,
        "log_partition",
        "log_offset",
        "status",
        "metadata",
        "updated_at",
        "amount",
    )


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's latest image of each order line to a table partitioned by day."""
    table = shop.create_table(spark, "lines")
    columns = [
        *_LINE_KEY,
        "product_id",
        "status",
        "quantity",
        "unit_price",
        "updated_at",
    ]
    lines = shop.changes(spark, data_dir, "order_item_changes", "batch_no", *columns)
    shop.create_daily_writer(table, primary_keys=_LINE_KEY).write_batches(lines)
    return table.read(shop.with_day_partition(lines.select(columns)).schema)


def write_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load all order line changes into three tables that differ only in their settings."""
    columns = [*_LINE_KEY, "status", "quantity", "updated_at"]
    lines = shop.changes(spark, data_dir, "order_item_changes", *columns)
    targets = {
        "append_all": {},
        "append_keyed": {"primary_keys": _LINE_KEY},
        "upsert": {"primary_keys": _LINE_KEY, "write_mode": "upsert"},
    }

    def load_table(target: str) -> DataFrame:
        table = shop.create_table(spark, target)
        shop.create_daily_writer(table, **targets[target]).write(lines)
        return table.read().select(F.lit(target).alias("target"), "*")

    return reduce(
        DataFrame.union,
        map_concurrently(spark, load_table, targets, width=len(targets)),
    )


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order changes into the stored orders as a single batch."""
    columns = ["order_id", "status", "metadata", "updated_at", "customer_id"]
    table = shop.create_orders_table(spark, data_dir, *columns)
    changes = shop.changes(spark, data_dir, "order_changes", *columns)
    shop.create_daily_writer(table, **_ORDER_UPSERT).write(changes)
    return table.read()


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines partitioned by creation month, so updates match the existing row."""
    table = shop.create_table(spark, "lines")
    columns = [*_LINE_KEY, "product_id", "status", "quantity", "unit_price"]
    columns += ["created_at", "updated_at"]
    shop.writer(
        table,
        write_mode="upsert",
        primary_keys=_LINE_KEY,
        partition_columns=("created_month",),
        time_column="created_at",
        partition_name="created_month",
        partition_format="yyyy-MM",
    ).write_batches(
        shop.changes(spark, data_dir, "order_item_changes", "batch_no", *columns)
    )
    return table.read(
        """order_id bigint, item_id bigint, created_month string, product_id bigint, status string,
        quantity int, unit_price decimal(12,2), created_at string, updated_at string"""
    )


def upsert_partition_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order changes into the stored orders and return merge metrics per partition."""
    columns = ["order_id", "status", "updated_at"]
    table = shop.create_orders_table(spark, data_dir, *columns)
    changes = shop.changes(spark, data_dir, "order_changes", *columns)
    writer = shop.create_daily_writer(table, **_ORDER_UPSERT)
    before_df = table.read()
    writer.write(changes)

    merge_keys = writer.rule.match_on
    source_df = writer.transform(changes).select(*merge_keys).distinct()
    actions_df = merge_rows(
        before_df.select(*merge_keys), source_df, writer.rule
    ).select("dt", ACTION_COLUMN)
    actions_by_metric = {
        "rows_before": ["update", "copy"],
        "rows_updated": ["update"],
        "rows_kept": ["copy"],
        "rows_inserted": ["insert"],
        "rows_after": ["stored"],
    }
    return (
        actions_df.union(table.read().select("dt", F.lit("stored")))
        .groupBy("dt")
        .agg(
            *(
                F.count_if(F.col(ACTION_COLUMN).isin(actions)).alias(name)
                for name, actions in actions_by_metric.items()
            )
        )
        .withColumn("touched", F.expr("rows_updated + rows_inserted > 0"))
    )


def upsert_by_key_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on the key alone, keeping one row per order in the partition of its last change."""
    return _upsert_order_batches(spark, data_dir, match_partitions=False)


def upsert_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders so that a late-arriving record never overwrites a newer one."""
    return _upsert_order_batches(spark, data_dir, newer_by="updated_at")


def _upsert_order_batches(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    table = shop.create_table(spark, "orders")
    columns = ["order_id", "status", "metadata", "updated_at", "amount"]
    changes = shop.changes(spark, data_dir, "order_changes", "batch_no", *columns)
    shop.create_daily_writer(table, **_ORDER_UPSERT, **settings).write_batches(changes)
    return table.read(shop.with_day_partition(changes.select(columns)).schema)


def partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 23 to 25 October partitions of the stored orders from the change history."""
    columns = ["order_id", "status", "updated_at", "customer_id"]
    table = shop.create_orders_table(spark, data_dir, *columns)
    changes = shop.with_day_partition(shop.read(spark, data_dir, "order_changes"))
    latest_df = latest_per_key(changes, ["order_id", "dt"], DELIVERY_ORDER).select(
        *columns, "dt"
    )
    replace_partitions(
        table, latest_df, [("2025-10-23",), ("2025-10-24",), ("2025-10-25",)]
    )
    return table.read()


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch and return the table history; empty batches add no entries."""
    table = shop.create_table(spark, "orders")
    writer = shop.create_daily_writer(table, **_ORDER_UPSERT)
    columns = ["batch_no", "order_id", "status", "updated_at"]
    changes = shop.changes(spark, data_dir, "order_changes", *columns)
    empty_batch = changes.filter(F.lit(False))
    writer.write_unless_empty(empty_batch)
    writer.write_batches(changes)
    writer.write_unless_empty(empty_batch)
    return table.history().selectExpr(
        *("table_version", "int(batch_no) AS batch_no", "operation"),
        "source_rows",
        "rows_inserted",
        "rows_updated",
        "table_rows",
    )


def upsert_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes that add two columns and omit one; matched rows keep the omitted value."""
    common_columns = ["order_id", "status", "updated_at"]
    table = shop.create_orders_table(spark, data_dir, *common_columns, "coupon_code")
    changes = shop.changes(
        spark, data_dir, "order_changes", *common_columns, "amount", "tier"
    )
    shop.create_daily_writer(table, **_ORDER_UPSERT).write(changes)
    return table.read(
        """order_id bigint, status string, updated_at string, coupon_code string, amount double,
        tier string, dt string"""
    )


def append_evolving_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches that each add a new column and omit an existing one."""
    common_columns = ["order_id", "status", "updated_at"]
    table = shop.create_orders_table(spark, data_dir, *common_columns, "coupon_code")
    changes = shop.changes(
        spark, data_dir, "order_changes", "batch_no", *common_columns, "amount", "tier"
    )
    writer = shop.create_daily_writer(table)
    writer.write(changes.filter("batch_no < 2").drop("batch_no", "tier"))
    writer.write(changes.filter("batch_no >= 2").drop("batch_no"))
    return table.read().select(*common_columns, "coupon_code", "amount", "tier", "dt")


def upsert_fixed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with schema evolution disabled; batches after the first have two extra columns."""
    table = shop.create_table(spark, "lines")
    writer = shop.create_daily_writer(
        table, write_mode="upsert", primary_keys=_LINE_KEY, evolve_schema=False
    )
    columns = ["order_id", "item_id", "status", "updated_at"]
    extra_columns = ["quantity", "unit_price"]
    lines = shop.changes(
        spark, data_dir, "order_item_changes", "batch_no", *columns, *extra_columns
    )
    first_batch_no = lines.agg(F.min("batch_no")).first()[0]
    writer.write(
        lines.filter(F.col("batch_no") == first_batch_no).drop(
            "batch_no", *extra_columns
        ),
        Batch(first_batch_no),
    )
    writer.write_batches(lines.filter(F.col("batch_no") > first_batch_no))
    return table.read()


def widen_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen ``quantity`` to bigint on append, then check that appending it as a string fails."""
    table = shop.create_orders_table(spark, data_dir, "order_id", "quantity")
    changes = shop.with_day_partition(shop.read(spark, data_dir, "order_changes"))
    changes = changes.select("order_id", "quantity", "dt")
    writer = shop.writer(table, partition_columns=("dt",))
    writer.write(changes)
    try:
        writer.write(changes.withColumn("quantity", F.col("quantity").cast("string")))
    except IncompatibleSchema:
        return table.read()
    raise RuntimeError("a text column was appended to a number column")
