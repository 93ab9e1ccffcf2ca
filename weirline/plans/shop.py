"""Table schemas, bundled job settings and shared setup helpers for the shop dataset."""

from __future__ import annotations

from dataclasses import replace
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import DAY_FORMAT
from weirline.operators.decode import Decoder
from weirline.operators.transforms import add_partition_column
from weirline.settings import JobSettings, TableSettings, read_settings
from weirline.sinks.table import Table
from weirline.sinks.writer import TableWriter
from weirline.sinks.writes import append
from weirline.sources.log import (
    LOG_SCHEMA,
    POSITION_COLUMNS,
    rename_position_columns,
    read_log,
)
from weirline.sources.offsets import OFFSETS_SCHEMA
from weirline.sources.registry import REGISTRY_SCHEMA
from weirline.storage import escape_glob, new_work_path

_POSITION_FIELDS = (
    "log_partition int, log_offset bigint, log_time timestamp, batch_no int"
)
SCHEMAS = {
    "topic_log": LOG_SCHEMA,
    "till_log": LOG_SCHEMA,
    "schema_versions": REGISTRY_SCHEMA,
    "checkpoint_offsets": OFFSETS_SCHEMA,
    "job_settings": """settings_file string, job_name string, job_group string, topic string,
        write_mode string, primary_keys array<string>, max_offsets_per_trigger bigint,
        target_path string, checkpoint_path string, partition_columns array<string>,
        time_column string, partition_name string, partition_format string,
        optimize_after_write boolean, vacuum_enabled boolean, vacuum_retention_hours int""",
    "order_changes": f"""{_POSITION_FIELDS}, order_id bigint, status string, metadata string,
        updated_at string, customer_id bigint, quantity bigint, amount double, tier string,
        previous_order_id bigint""",
    "order_item_changes": f"""{_POSITION_FIELDS}, order_id bigint, item_id bigint, product_id bigint,
        status string, quantity int, unit_price decimal(12,2), created_at string,
        updated_at string""",
    "stored_orders": """order_id bigint, status string, metadata string, updated_at string,
        customer_id bigint, quantity int, coupon_code string, dt string""",
    "file_actions": """table_name string, table_version bigint, committed_at timestamp,
        commit_kind string, file_action string, file_path string, dt string, size_bytes bigint,
        record_count bigint""",
    "stored_files": "file_path string, table_name string, size_bytes bigint, modified_at timestamp",
}

# Most shop tables are partitioned by dt, the UTC date of a row's last update.
DAILY_PARTITION_SETTINGS = {
    "time_column": "updated_at",
    "partition_name": "dt",
    "partition_format": DAY_FORMAT,
}


def get_dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(get_dataset_path(data_dir, name))
    )


def messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_log(spark, get_dataset_path(data_dir, "topic_log"), topic)


def create_decoder(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> Decoder:
    return Decoder(read(spark, data_dir, "schema_versions"), topic)


def changes(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read the given columns of a decoded change table, plus position columns renamed for a writer."""
    return rename_position_columns(
        read(spark, data_dir, name).select(*POSITION_COLUMNS, *columns)
    )


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored orders, normalizing an empty ``dt`` to null."""
    return read(spark, data_dir, "stored_orders").withColumn(
        "dt", F.expr("nullif(dt, '')")
    )


def with_day_partition(df: DataFrame) -> DataFrame:
    return add_partition_column(df, DAILY_PARTITION_SETTINGS)


def create_table(spark: SparkSession, label: str) -> Table:
    return Table(spark, new_work_path(spark, label))


def create_orders_table(spark: SparkSession, data_dir: str, *columns: str) -> Table:
    """A new table, partitioned by ``dt``, with these columns of all stored orders."""
    table = create_table(spark, "orders")
    append(table, read(spark, data_dir, "stored_orders").select(*columns, "dt"), ["dt"])
    return table


def writer(table: Table, **settings: Any) -> TableWriter:
    return TableWriter(
        table.spark, TableSettings(target_path=table.folder.uri, **settings), table
    )


def create_daily_writer(table: Table, **settings: Any) -> TableWriter:
    """Create a writer that derives ``dt`` and partitions by it."""
    return writer(
        table, partition_columns=("dt",), **DAILY_PARTITION_SETTINGS, **settings
    )


def write_and_read_back(
    df: DataFrame, label: str, *partition_columns: str
) -> DataFrame:
    """Write a job's result to a new table and read it back."""
    table = create_table(df.sparkSession, label)
    append(table, df, partition_columns)
    return table.read()


def get_source_settings(data_dir: str) -> dict[str, str]:
    """Return the path settings for this dataset's message log and schema registry."""
    return {
        "log_path": get_dataset_path(data_dir, "topic_log"),
        "registry_path": get_dataset_path(data_dir, "schema_versions"),
    }


def shipped_settings(name: str) -> JobSettings:
    """Read the bundled job settings from ``jobs/<name>.json``."""
    with resources.as_file(
        resources.files("weirline") / "jobs" / f"{name}.json"
    ) as path:
        (settings,) = read_settings(path)
    return settings


def job(spark: SparkSession, data_dir: str, name: str, **overrides: Any) -> JobSettings:
    """Return a bundled job's settings for an initial run on this dataset, with overrides applied."""
    settings = shipped_settings(name).under(new_work_path(spark, name))
    return replace(settings, **(get_source_settings(data_dir) | overrides))
