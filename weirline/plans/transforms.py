"""Example jobs for partition transforms, JSON column modes and custom transforms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from weirline.functions.json_values import extract_scalar, with_parsed_json
from weirline.operators.joins import salted_aggregate_join, collect_salts
from weirline.operators.json_columns import profile_json_fields, parse_struct
from weirline.operators.transforms import add_partition_column, get_required_settings
from weirline.plans import shop
from weirline.settings import PARTITION_TRANSFORM_KEYS
from weirline.sinks.writer import DEFAULT_BATCHES_IN_FLIGHT

ORDER_METADATA_SCHEMA = """channel string, line_count bigint, gift boolean, tags array<string>,
    ship_to struct<zone: string, postcode: string>, carrier string"""


def partition_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily, monthly and hourly partition values and the log date for each change."""
    df = shop.read(spark, data_dir, "order_changes")
    partition_specs = [
        ("updated_at", "dt", "yyyy-MM-dd"),
        ("updated_at", "dt_month", "yyyy-MM"),
        ("updated_at", "dt_hour", "yyyy-MM-dd-HH"),
        ("log_time", "log_day", "yyyy-MM-dd"),
    ]
    for spec in partition_specs:
        df = add_partition_column(df, dict(zip(PARTITION_TRANSFORM_KEYS, spec)))
    partition_names = [name for _, name, _ in partition_specs]
    return df.select("log_partition", "log_offset", "updated_at", *partition_names)


def json_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store order metadata as a raw JSON string and query it by JSON path."""
    table = shop.create_table(spark, "orders")
    writer = shop.writer(
        table, partition_columns=(), json_columns={"metadata": "string"}
    )
    writer.write(shop.changes(spark, data_dir, "order_changes", "order_id", "metadata"))
    paths = {
        "channel": "$.channel",
        "carrier": "$.carrier",
        "zone": "$.ship_to.zone",
        "first_tag": "$.tags[0]",
    }
    values = {
        name: extract_scalar("parsed", path, StringType())
        for name, path in paths.items()
    }
    return (
        with_parsed_json(table.read(), "metadata", "parsed")
        .withColumns(values)
        .drop("parsed")
    )


def json_as_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order metadata with its declared schema; values of a mismatched type become null."""
    changes = shop.read(spark, data_dir, "order_changes")
    return parse_struct(
        changes, "metadata", StructType.fromDDL(ORDER_METADATA_SCHEMA)
    ).selectExpr(
        "log_partition",
        "log_offset",
        "metadata IS NOT NULL AS is_object",
        "metadata.channel",
        "metadata.line_count",
        "metadata.gift",
        "metadata.tags",
        "metadata.ship_to.*",
        "metadata.carrier",
    )


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order metadata's JSON paths, types and when each was seen, to detect schema drift."""
    return profile_json_fields(
        shop.read(spark, data_dir, "order_changes"), "metadata", "log_time"
    )


def json_struct_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order metadata batch by batch in struct mode with an inferred schema.

    The stored struct evolves as later batches add fields. Returns one row per change;
    ``metadata_misfit`` holds the raw JSON whenever the struct cannot fully represent it.
    """
    table = shop.create_table(spark, "orders")
    columns = ["batch_no", "log_partition", "log_offset", "order_id", "metadata"]
    changes = shop.read(spark, data_dir, "order_changes").select(columns)
    writer = shop.writer(
        table, partition_columns=(), json_columns={"metadata": "struct"}
    )
    writer.write_batches(changes, keep_batch_no=True)
    return table.read() if table.exists() else changes


def count_changes(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Add each key's change count and first offset in the batch (an example custom transform)."""
    key_columns = get_required_settings(settings, "counted_key")
    offsets = df.select(*key_columns, "_kafka_partition", "_kafka_offset").distinct()
    key_stats = offsets.groupBy(key_columns).agg(
        F.count("*").alias("changes_in_batch"),
        F.min("_kafka_offset").alias("first_offset"),
        collect_salts("_kafka_offset"),
    )
    return salted_aggregate_join(df, key_stats, key_columns, "_kafka_offset")


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with the ``count_changes`` transform, which runs before deduplication."""
    table = shop.create_table(spark, "orders")
    writer = shop.writer(
        table,
        partition_columns=(),
        primary_keys=("order_id",),
        transforms=(f"{__name__}.count_changes",),
        transform_settings={"counted_key": "order_id"},
        batches_in_flight=DEFAULT_BATCHES_IN_FLIGHT,
    )
    changes = shop.changes(
        spark, data_dir, "order_changes", "batch_no", "order_id", "status"
    )
    writer.write_batches(changes, keep_batch_no=True)
    return table.read(
        "batch_no int, order_id bigint, status string, changes_in_batch bigint, first_offset bigint"
    )


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with chained transforms: add event time, derive its date, drop voided rows."""
    table = shop.create_table(spark, "orders")
    writer = shop.writer(
        table,
        partition_columns=("dt",),
        primary_keys=("order_id",),
        transforms=("add_event_time", "add_partition_column", "drop_matching_rows"),
        transform_settings={
            "event_time_source": "updated_at",
            "time_column": "event_time",
            "partition_name": "dt",
            "partition_format": "yyyy-MM-dd",
            "drop_column": "status",
            "drop_value": "voided",
        },
    )
    columns = ["batch_no", "order_id", "status", "updated_at"]
    changes = shop.changes(spark, data_dir, "order_changes", *columns)
    writer.write_batches(changes, keep_batch_no=True)
    return table.read(
        "batch_no int, order_id bigint, status string, event_time timestamp, dt string"
    )
