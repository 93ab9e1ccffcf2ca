"""Recorded offsets: one row per planned batch of a job, with the next offset to read after it.

``end_offsets`` is JSON such as ``{"topic": {"0": 17}}``, matching the offset files in a Spark
checkpoint for a Kafka source. ``is_committed`` marks batches that completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from weirline.functions.json_values import extract_scalar, with_parsed_json
from weirline.operators.dedup import latest_per_key

OFFSETS_SCHEMA = (
    "job_name string, batch_no bigint, end_offsets string, is_committed boolean"
)


def end_offsets(batches_df: DataFrame) -> DataFrame:
    """Explode the offsets JSON into one ``end_offset`` per batch, ``topic`` and ``log_partition``.

    Malformed JSON produces no rows. A topic without a valid partition produces a row with nulls.
    """
    as_map_sql = "try_variant_get({}, '$', 'map<string, variant>')".format
    other_columns = [name for name in batches_df.columns if name != "end_offsets"]
    return (
        with_parsed_json(batches_df, "end_offsets", "topics")
        .selectExpr(
            *other_columns, f"explode({as_map_sql('topics')}) AS (topic, partitions)"
        )
        .selectExpr("*", f"explode_outer({as_map_sql('partitions')}) AS (name, offset)")
        .withColumn("end_offset", extract_scalar("offset", "$", LongType()))
        .selectExpr(
            *other_columns,
            "topic",
            "try_cast(name AS int) AS log_partition",
            "end_offset",
        )
    )


def get_committed_offsets(batches_df: DataFrame) -> DataFrame:
    """Return the end offsets of each job's latest committed batch, from which the job resumes."""
    return _explode_end_offsets(
        latest_per_key(batches_df.filter("is_committed"), ["job_name"], ["batch_no"])
    )


def get_uncommitted_offsets(batches_df: DataFrame) -> DataFrame:
    """Return the end offsets of each job's latest batch, if that batch is uncommitted."""
    latest_batches_df = latest_per_key(
        batches_df, ["job_name"], ["batch_no", "is_committed"]
    )
    return _explode_end_offsets(latest_batches_df.filter("NOT is_committed"))


def _explode_end_offsets(latest_batches_df: DataFrame) -> DataFrame:
    offsets_df = end_offsets(latest_batches_df).dropna(
        subset=["log_partition", "end_offset"]
    )
    min_offsets_df = offsets_df.groupBy("job_name", "topic", "log_partition").min(
        "end_offset"
    )
    return min_offsets_df.withColumnRenamed("min(end_offset)", "end_offset")
