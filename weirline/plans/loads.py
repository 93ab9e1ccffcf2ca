"""End-to-end ingestion jobs that load a topic from its first message into a maintained table."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weirline.functions.framing import lower_hex
from weirline.operators.dedup import drop_replayed_changes
from weirline.operators.ordering import offset_blocks
from weirline.plans import shop
from weirline.settings import JobSettings, validate_settings_table
from weirline.sinks.topic import publish
from weirline.sources.log import DELIVERY_ORDER, deliver_in_parts
from weirline.sources.registry import read_registry, register_schema, get_value_schemas
from weirline.storage import new_work_path
from weirline.streaming.batching import all_at_once, split_by_offset_range
from weirline.streaming.load import TopicLoad, run_sequentially

_ORDER_FIELDS = """order_id bigint, status string, metadata string, updated_at string,
    customer_id bigint, quantity bigint, amount double, shipping_type string, tier string"""
ORDER_ITEM_COLUMNS = """order_id bigint, item_id int, product_id bigint, status string,
    quantity int, unit_price decimal(12,2), updated_at string, depot string, dt string"""


def orders_upsert_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled orders job, which upserts the latest message per order and day."""
    load = TopicLoad(spark, shop.job(spark, data_dir, "orders"))
    load.run()
    return load.table.read(f"{_ORDER_FIELDS}, dt string")


def clickstream_append_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each click to its event-date partition, preserving the binary payload."""
    load = TopicLoad(spark, shop.job(spark, data_dir, "clickstream"))
    load.run()
    clicks = load.table.read(
        """click_id bigint, customer_id bigint, gesture string, page string, referrer string,
        payload binary, clicked_at timestamp, dt string"""
    )
    hex_encoded = clicks.withColumn("payload", lower_hex("payload"))
    return hex_encoded.withColumnRenamed("payload", "payload_hex")


def orders_append_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders in four batches, deduplicating each batch to the latest record per order."""
    load = TopicLoad(spark, shop.job(spark, data_dir, "orders", write_mode="append"))
    load.run(cut=split_by_offset_range(4))
    return load.table.read(f"{_ORDER_FIELDS}, dt string")


def order_items_upsert_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order items on their composite key, keeping one row per item and update date."""
    load = TopicLoad(spark, shop.job(spark, data_dir, "order_items"))
    load.run()
    return load.table.read(ORDER_ITEM_COLUMNS)


def order_items_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order items enriched with the product title and list price as of their update time."""
    product_settings = shop.job(spark, data_dir, "product_history")
    TopicLoad(spark, product_settings).run()
    lookup_settings = {
        "lookup_path": product_settings.target_path,
        "lookup_key": "product_id",
        "lookup_time": "updated_at",
        "lookup_columns": "title string, price decimal(12,2), updated_at timestamp",
        "lookup_names": "title, list_price, priced_at",
    }
    settings = shop.job(
        spark, data_dir, "order_items", write_mode="append", primary_keys=()
    )
    settings = replace(
        settings, transforms=("look_up_as_of",), transform_settings=lookup_settings
    )
    load = TopicLoad(spark, settings)
    load.run()
    return load.table.read(
        """order_id bigint, item_id int, product_id bigint, quantity int, unit_price decimal(12,2),
        updated_at string, title string, list_price decimal(12,2), priced_at timestamp, dt string"""
    )


def users_json_struct_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users partitioned by creation month, parsing JSON preferences into a typed struct."""
    settings = shop.job(spark, data_dir, "users")
    load = TopicLoad(spark, settings)
    load.run()
    users = load.table.read(
        f"""customer_id bigint, created_month string, display_name string, active boolean,
        updated_at string, preferences {settings.json_columns["preferences"]}"""
    )
    return users.selectExpr(
        "* EXCEPT (preferences)",
        "preferences IS NOT NULL AS has_preferences",
        "preferences.locale",
        "preferences.page_size",
        "preferences.interests",
        "preferences.alerts.mail AS alerts_mail",
    )


def upsert_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job with deletes enabled: a tombstone deletes its order from all partitions."""
    batch_cap = cap_for_batches(spark, data_dir, "shop.orders", 3)
    settings = shop.job(
        spark, data_dir, "orders", apply_deletes=True, max_offsets_per_trigger=batch_cap
    )
    load = TopicLoad(spark, settings)
    load.run()
    return load.table.read(
        """order_id bigint, status string, updated_at string, customer_id bigint, quantity bigint,
        dt string"""
    )


def orders_schema_evolution_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders topic chronologically, with one run per schema version.

    Each run ingests the messages produced while its version was the highest registered, using that
    version as the reader schema. The target table adds, widens and retains columns without a
    migration.
    """
    settings = shop.job(
        spark, data_dir, "orders", log_path=new_work_path(spark, "orders-log")
    )
    load = TopicLoad(spark, settings)
    value_schemas = get_value_schemas(
        shop.read(spark, data_dir, "schema_versions"), settings.topic
    )
    versions = sorted(
        value_schemas.select("schema_version", F.unix_micros("registered_at")).collect()
    )
    version_exprs = [
        F.when(F.unix_micros("log_time") >= valid_from, version)
        for version, valid_from in versions
    ]
    if version_numbers := [version for version, _ in versions]:
        messages = shop.messages(spark, data_dir, settings.topic)
        active_version = F.greatest(F.lit(version_numbers[0]), *version_exprs)
        for version in deliver_in_parts(
            messages, active_version, version_numbers, settings.log_path
        ):
            load.run(reader_version=version)
    return load.table.read(f"{_ORDER_FIELDS}, coupon_code string, dt string")


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's settings with defaults applied, along with any validation errors."""
    return validate_settings_table(shop.read(spark, data_dir, "job_settings")).select(
        "settings_file",
        "write_mode",
        "primary_keys",
        "max_offsets_per_trigger",
        "optimize_after_write",
        "vacuum_enabled",
        "vacuum_retention_hours",
        "problems",
        "is_valid",
    )


def grouped_topics_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the jobs in the ``low_volume`` group sequentially and report what each one loaded."""
    group_jobs = shop.read(spark, data_dir, "job_settings").filter(
        "job_group = 'low_volume'"
    )
    outcomes = run_sequentially(
        sorted(group_jobs.collect()), partial(_run_configured_job, spark, data_dir)
    )
    report = [
        (
            (job.settings_file, "failed", None, None, None)
            if isinstance(outcome, Exception)
            else (job.settings_file, "loaded", *outcome)
        )
        for job, outcome in outcomes
    ]
    return spark.createDataFrame(
        report,
        """settings_file string, outcome string, messages_read bigint, table_rows bigint,
        table_partitions bigint""",
    )


def _run_configured_job(
    spark: SparkSession, data_dir: str, listed: Row
) -> tuple[int, int, int]:
    raw_settings = {
        name: value
        for name, value in listed.asDict().items()
        if name != "settings_file"
    }
    settings = JobSettings.from_mapping(raw_settings).under(
        new_work_path(spark, "group")
    )
    load = TopicLoad(spark, replace(settings, **shop.get_source_settings(data_dir)))
    # Keyed appends deduplicate per batch, so load a small topic as a single batch to keep the
    # result independent of batch boundaries.
    is_keyed_append = settings.write_mode == "append" and settings.primary_keys
    messages_read = load.run(cut=all_at_once if is_keyed_append else None).messages_read
    partitions = {file.partition for file in load.table.files() if file.partition}
    return messages_read, load.table.count(), len(partitions)


def publish_ingest_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders as Avro and ingest them, then repeat with their updates.

    Return the table's row counts by status after each of the two loads.
    """
    work_dir = new_work_path(spark, "published")
    settings = shop.job(
        spark,
        data_dir,
        "orders",
        topic="shop.order_images",
        log_path=f"{work_dir}/log",
        registry_path=f"{work_dir}/registry",
    )
    field_types = {
        "order_id": "long",
        "status": "string",
        "metadata": "string",
        "updated_at": "string",
    }
    fields = [
        {"name": name, "type": ["null", avro_type]}
        for name, avro_type in field_types.items()
    ]
    schema = json.dumps({"type": "record", "name": "OrderImage", "fields": fields})
    register_schema(spark, settings.registry_path, settings.topic, schema)

    changes = drop_replayed_changes(
        shop.read(spark, data_dir, "order_changes"), *DELIVERY_ORDER, *field_types
    )
    load, counts = TopicLoad(spark, settings), []
    for round_no, batch_filter in enumerate(("batch_no < 3", "batch_no >= 3"), start=1):
        publish(
            changes.filter(batch_filter),
            read_registry(spark, settings.registry_path),
            settings.topic,
            settings.log_path,
            keys=["order_id"],
            order=DELIVERY_ORDER,
            blocks=offset_blocks("batch_no"),
            partitions=12,
            rejects=shop.create_table(spark, "rejected"),
        )
        load.run()
        status_counts = load.table.read("status string").groupBy("status").count()
        counts.append(
            status_counts.selectExpr(
                f"{round_no} AS round_no",
                "status",
                "count AS row_count",
                f"{load.table.count()}L AS table_rows",
            )
        )
    return reduce(DataFrame.union, counts)


def cap_for_batches(
    spark: SparkSession, data_dir: str, topic: str, num_batches: int
) -> int:
    """Return the per-batch message limit needed to consume a topic in ``num_batches`` batches."""
    return max(
        1, math.ceil(shop.messages(spark, data_dir, topic).count() / num_batches)
    )
