"""Reports on the shop's message log and schema registry."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from weirline.monitoring import log, schemas, traffic
from weirline.plans import shop


def _read_log_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return shop.read(spark, data_dir, "topic_log"), shop.read(
        spark, data_dir, "schema_versions"
    )


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range, message count and offset gaps for each topic partition."""
    return log.compute_offset_ranges(shop.read(spark, data_dir, "topic_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag for each ingestion job and flag out-of-range committed offsets."""
    checkpoint_offsets = shop.read(spark, data_dir, "checkpoint_offsets")
    return log.compute_consumer_lag(
        shop.read(spark, data_dir, "topic_log"), checkpoint_offsets
    )


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span log partitions, where the highest offset may not be the latest change."""
    return log.find_cross_partition_keys(shop.read(spark, data_dir, "topic_log"))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages whose key does not match their primary key, per upserted topic and day."""
    audits = [
        log.check_key_consistency(
            shop.messages(spark, data_dir, job.topic),
            shop.create_decoder(spark, data_dir, job.topic),
            job.primary_keys,
        )
        for job in map(shop.shipped_settings, ("orders", "order_items", "users"))
    ]
    return reduce(DataFrame.union, audits)


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and peak rates per topic, for sizing batches and grouping small topics."""
    return log.compute_daily_throughput(shop.read(spark, data_dir, "topic_log"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per topic and day, to predict table sizes and deduplication savings."""
    return log.distinct_keys(shop.read(spark, data_dir, "topic_log"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (at least 1% of a topic's messages), which skew partitions and merges."""
    return log.find_hot_keys(shop.read(spark, data_dir, "topic_log"), share=0.01)


def latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reader schema that an ingestion job would use for each topic."""
    return schemas.get_reader_schemas(*_read_log_and_registry(spark, data_dir))


def schema_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each schema version's changes, read compatibility and affected message count."""
    return schemas.detect_schema_changes(*_read_log_and_registry(spark, data_dir))


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema version usage per topic and day, to find producers on outdated versions."""
    return schemas.summarize_version_usage(*_read_log_and_registry(spark, data_dir))


def topic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's hourly volume for 3 and 4 November from the preceding 12 days."""
    messages = shop.read(spark, data_dir, "topic_log")
    training_start = datetime(2025, 10, 22, tzinfo=UTC)
    return traffic.forecast_volume(
        messages, training_start, training_days=12, forecast_days=2
    )


def load_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's hourly metrics with its baseline and flag stalls, bursts and faults."""
    messages = shop.read(spark, data_dir, "topic_log")
    return traffic.find_anomalies(
        traffic.compute_hourly_health(messages, shop.create_decoder(spark, data_dir))
    )


def till_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly anomalies in the till log, whose producers have faulty releases and outages."""
    messages = shop.read(spark, data_dir, "till_log")
    return traffic.find_anomalies(
        traffic.compute_hourly_health(messages, shop.create_decoder(spark, data_dir))
    )
