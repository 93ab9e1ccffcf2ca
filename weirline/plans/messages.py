"""Message-level jobs: decoding, publishing, quarantining and raw archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.framing import lower_hex
from weirline.operators.decode import dead_letters
from weirline.operators.dedup import latest_per_key
from weirline.operators.ordering import offset_blocks
from weirline.plans import shop
from weirline.sinks.topic import publish
from weirline.sources.log import DELIVERY_ORDER, LOG_ORDER, LOG_SCHEMA, stream_log
from weirline.storage import escape_glob, new_work_path
from weirline.streaming.archive import archive_log, read_archive


def _read_decoded_records(
    spark: SparkSession, data_dir: str, topic: str, *fields: str
) -> DataFrame:
    decoder = shop.create_decoder(spark, data_dir, topic)
    return decoder.records(shop.messages(spark, data_dir, topic), fields or None)


def decode_mixed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode orders of any schema version into flat rows of the latest, with their log positions."""
    return _read_decoded_records(spark, data_dir, "shop.orders")


def decode_nested_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and flatten product messages, whose records use every kind of Avro type."""
    return _read_decoded_records(spark, data_dir, "shop.products").selectExpr(
        "log_partition",
        "log_offset",
        "product_id",
        "title",
        "kind",
        "price",
        "weight",
        "in_stock",
        "launched_on",
        "tags",
        "sort_array(transform(map_entries(traits), t -> concat(t.key, '=', t.value))) AS traits",
        "box.length_mm AS box_length_mm",
        "box.width_mm AS box_width_mm",
        "lower(hex(digest)) AS digest_hex",
        "maker.member0 AS maker_id",
        "maker.member1 AS maker_name",
        "restock_at",
        "updated_at",
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot be ingested to a quarantine table, with the rejection reason."""
    decoded = shop.create_decoder(spark, data_dir).decode(
        shop.read(spark, data_dir, "topic_log")
    )
    return shop.write_and_read_back(
        dead_letters(decoded), "quarantine", "reason"
    ).selectExpr(
        "topic",
        "log_partition",
        "log_offset",
        "reason",
        "header_id",
        "length(msg_value) AS value_bytes",
    )


def avro_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated order changes to a new orders topic and return the resulting messages."""
    changes = shop.read(spark, data_dir, "order_changes")
    log_path = new_work_path(spark, "published")
    publish(
        changes.dropDuplicates(["log_partition", "log_offset"]),
        shop.read(spark, data_dir, "schema_versions"),
        "shop.orders",
        log_path,
        keys=["order_id"],
        order=DELIVERY_ORDER,
        blocks=offset_blocks("batch_no"),
        partitions=12,
        rejects=shop.create_table(spark, "rejected"),
        headers={"source_partition": "log_partition", "source_offset": "log_offset"},
    )
    log_reader = spark.read.schema(
        f"{LOG_SCHEMA}, source_partition int, source_offset bigint"
    )
    return log_reader.parquet(escape_glob(log_path)).select(
        F.col("source_partition").alias("log_partition"),
        F.col("source_offset").alias("log_offset"),
        F.col("msg_key").cast("string").alias("key_text"),
        lower_hex("msg_value").alias("value_hex"),
        F.col("log_partition").alias("new_partition"),
        F.col("log_offset").alias("new_offset"),
    )


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw messages by topic and day, and list the archived messages with checksums."""
    work_dir = new_work_path(spark, "archive")
    stream = stream_log(spark, shop.get_dataset_path(data_dir, "topic_log"))
    archive_log(stream, f"{work_dir}/messages", f"{work_dir}/checkpoint")
    return read_archive(spark, f"{work_dir}/messages").select(
        "topic",
        "log_partition",
        "log_offset",
        "log_time",
        "log_day",
        lower_hex("msg_key").alias("key_hex"),
        F.length("msg_value").alias("value_bytes"),
        F.md5("msg_value").alias("value_md5"),
    )


def order_totals_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the latest record of each order with the totals of its current items."""
    orders = _read_decoded_records(
        spark, data_dir, "shop.orders", "order_id", "status", "customer_id"
    )
    orders = latest_per_key(orders, ["order_id"], LOG_ORDER)
    orders = orders.selectExpr("order_id", "true AS has_order", "status", "customer_id")
    item_fields = ["order_id", "item_id", "quantity", "unit_price"]
    order_items = _read_decoded_records(
        spark, data_dir, "shop.order_items", *item_fields
    )
    totals = (
        latest_per_key(order_items, ["order_id", "item_id"], LOG_ORDER)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("unit_price")).alias("unpriced_lines"),
            F.expr("CAST(sum(quantity * unit_price) AS decimal(38,2)) AS lines_total"),
        )
    )
    unmatched_defaults = {"has_order": False, "line_count": 0, "unpriced_lines": 0}
    return orders.join(totals, "order_id", "full").fillna(unmatched_defaults)
