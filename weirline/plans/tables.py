"""Jobs that read, validate, compact and repair loaded tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.functions.framing import header_id
from weirline.functions.times import parse_time, utc_day
from weirline.operators.decode import Decoder, extract_change_rows
from weirline.operators.joins import null_safe_join, create_lookup_table
from weirline.plans import shop
from weirline.sinks.maintenance import compact, vacuum
from weirline.sinks.repairs import (
    merge_renamed_column,
    move_misplaced_rows,
    remove_duplicates,
)
from weirline.sinks.table import NULL_PARTITION, Table
from weirline.sources.listing import list_files, read_from_manifests
from weirline.sources.registry import get_value_schemas
from weirline.storage import escape_glob, materialize

PREVIEW_ROWS = 20


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one week of dispatched orders, using partition pruning to skip the other days."""
    columns = ["order_id", "customer_id", "metadata", "updated_at"]
    table = shop.create_orders_table(spark, data_dir, *columns, "status")
    week_df = table.read(partitions=F.col("dt").between("2025-10-15", "2025-10-21"))
    return week_df.filter("status = 'dispatched'").select(*columns, "dt")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and distinct orders per status and in total, as a post-load check."""
    orders = shop.read(spark, data_dir, "stored_orders")
    counts = [
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
    ]
    by_status = (
        orders.groupBy("status")
        .agg(*counts)
        .select(F.lit(False).alias("is_total"), "*")
    )
    total = orders.agg(F.lit(True).alias("is_total"), *counts)
    return by_status.unionByName(total, allowMissingColumns=True)


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions of the orders table with their row counts."""
    orders = shop.create_orders_table(
        spark, data_dir, "order_id", "status", "updated_at"
    ).read()
    return orders.groupBy("dt").agg(F.count("*").alias("row_count"))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first stored orders sorted by key. Each task emits only its local top N rows."""
    sort_keys = ["order_id", "dt", "updated_at", "status", "metadata"]
    preview_df = (
        shop.read(spark, data_dir, "stored_orders")
        .orderBy(sort_keys)
        .limit(PREVIEW_ROWS)
    )
    row_no = F.row_number().over(Window.orderBy(sort_keys)).alias("row_no")
    return preview_df.select(
        row_no, "order_id", "status", "metadata", "updated_at", "dt"
    )


def current_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per order from a table with a row for each day the order changed."""
    orders = shop.stored_orders(spark, data_dir).filter("order_id IS NOT NULL")
    recency = F.struct(
        parse_time("updated_at"), "dt", "updated_at", "status", "metadata"
    )
    latest_per_day = orders.groupBy("order_id", "dt").agg(F.max(recency).alias("row"))
    latest_per_order = latest_per_day.groupBy("order_id").agg(
        F.max("row").alias("row"), F.count("*").alias("days_stored")
    )
    return latest_per_order.select(
        "order_id",
        "row.status",
        "row.metadata",
        "row.updated_at",
        "row.dt",
        "days_stored",
    )


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order lines in batches, compact, and return rows with their partition's file count."""
    table = shop.create_table(spark, "lines")
    columns = ["order_id", "item_id", "status", "quantity", "unit_price", "updated_at"]
    lines = shop.changes(spark, data_dir, "order_item_changes", "batch_no", *columns)
    writer = shop.create_daily_writer(table)
    writer.write_batches(lines)
    if not table.exists():
        writer.write(lines.drop("batch_no"))
    compact(table)
    file_counts = table.partitions().selectExpr("dt", "files AS partition_files")
    return null_safe_join(table.read(), file_counts, ["dt"], "inner")


def table_manifest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows an external manifest reader sees after load, merge and compaction."""
    columns = ["order_id", "status", "updated_at"]
    table = shop.create_orders_table(spark, data_dir, *columns)
    stages = {}
    stages["loaded"] = read_from_manifests(spark, table.folder.uri)
    changes = shop.changes(
        spark, data_dir, "order_changes", "batch_no", *columns, "amount"
    )
    shop.create_daily_writer(
        table, write_mode="upsert", primary_keys=("order_id",)
    ).write_batches(changes)
    stages["merged"] = read_from_manifests(spark, table.folder.uri)
    compact(table)
    stages["compacted"] = read_from_manifests(spark, table.folder.uri)
    schema = shop.with_day_partition(changes.select(*columns, "amount")).schema
    stage_dfs = (
        stages[name].to(schema).select(F.lit(name).alias("stage"), "*")
        for name in stages
    )
    return reduce(DataFrame.union, stage_dfs)


def vacuum_replaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum a merged table now and twice as of 169 hours later, with storage metrics per pass.

    On the first pass the replaced files are still within the retention period. The second pass
    deletes them, and the third is a no-op.
    """
    table = shop.create_table(spark, "lines")
    primary_keys = ("order_id", "item_id")
    columns = ["batch_no", *primary_keys, "status", "quantity", "updated_at"]
    lines = shop.changes(spark, data_dir, "order_item_changes", *columns)
    writer = shop.create_daily_writer(
        table, write_mode="upsert", primary_keys=primary_keys
    )
    writer.write_batches(lines)
    if not table.exists():
        writer.write(lines.drop("batch_no"))
    compact(table)
    pass_metrics = []
    for pass_no, hours_later in enumerate((0, 169, 169), start=1):
        now = datetime.now(UTC) + timedelta(hours=hours_later)
        deleted_files = vacuum(
            table, writer.settings.vacuum_retention_hours, now
        ).filter("deleted")
        metrics = _storage_by_day(table, deleted_files).select(
            F.lit(pass_no).alias("pass_no"), "*"
        )
        pass_metrics.append(materialize(metrics, "vacuum-pass"))
    return reduce(DataFrame.union, pass_metrics)


def _storage_by_day(table: Table, deleted_files: DataFrame) -> DataFrame:
    spark = table.spark
    all_rows = spark.read.schema("dt string").parquet(escape_glob(table.data_path))
    active_files = create_lookup_table(
        spark, [(file.path,) for file in table.files()], "file_path string"
    )
    stale_files = list_files(spark, table.data_path).join(
        active_files, "file_path", "left_anti"
    )
    day = F.nullif(
        F.regexp_extract("file_path", "/dt=([^/]*)/", 1), F.lit(NULL_PARTITION)
    )
    dfs_by_metric = {
        "row_count": table.read().select("dt"),
        "folder_rows": all_rows.select("dt"),
        "stale_files": stale_files.select(day),
        "deleted_files": deleted_files.select(day),
    }
    tagged_dfs = (
        df.withColumn("of", F.lit(name)) for name, df in dfs_by_metric.items()
    )
    counts = (F.count_if(F.col("of") == name).alias(name) for name in dfs_by_metric)
    return reduce(DataFrame.union, tagged_dfs).groupBy("dt").agg(*counts)


def repair_stored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored orders to the latest row per order and day, with pre-dedup row counts."""
    value_columns = [
        "status",
        "metadata",
        "updated_at",
        "customer_id",
        "quantity",
        "coupon_code",
    ]
    table = shop.create_orders_table(spark, data_dir, "order_id", *value_columns)
    sort_keys = [parse_time("updated_at"), "updated_at", *value_columns]
    duplicate_counts = remove_duplicates(table, ["order_id"], sort_keys)
    return null_safe_join(
        table.read(), duplicate_counts, ["order_id", "dt"], "left"
    ).selectExpr("order_id", "dt", *value_columns, "coalesce(copies, 1) AS copies")


def repair_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move orders stored in the wrong partition to the one for the UTC date of ``updated_at``."""
    table = shop.create_orders_table(
        spark, data_dir, "order_id", "status", "updated_at"
    )
    move_misplaced_rows(table, "dt", utc_day(parse_time("updated_at")))
    orders = table.read(
        "order_id bigint, status string, updated_at string, old_dt string, dt string, moved boolean"
    )
    return orders.withColumn("old_dt", F.expr("IF(moved, old_dt, dt)")).fillna(
        {"moved": False}
    )


def column_rename_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users with their writer schemas, then merge legacy ``nickname`` into ``display_name``."""
    topic = "shop.users"
    table = shop.create_table(spark, "users")
    registry = shop.read(spark, data_dir, "schema_versions")
    writer = shop.create_daily_writer(table)
    versions = get_value_schemas(registry, topic).select("schema_version", "schema_id")
    for version, schema_id in sorted(versions.collect()):
        messages = shop.messages(spark, data_dir, topic).filter(
            header_id() == schema_id
        )
        writer.write(
            extract_change_rows(Decoder(registry, topic, version).decode(messages))
        )
    merge_renamed_column(table, old="nickname", new="display_name")
    return table.read(
        "customer_id bigint, display_name string, active boolean, updated_at string, dt string"
    )
