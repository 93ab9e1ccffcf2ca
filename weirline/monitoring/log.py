"""Reports on a message log: offsets, consumer lag, throughput and keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.framing import lower_hex
from weirline.functions.times import DAY, MINUTE, floor_time, utc_day
from weirline.operators.decode import Decoder
from weirline.operators.joins import broadcast_if_small, null_safe_join
from weirline.sources.log import build_message_key
from weirline.sources.offsets import get_committed_offsets, end_offsets

_PARTITION_KEYS = ["topic", "log_partition"]


def compute_offset_ranges(log: DataFrame) -> DataFrame:
    """Compute the offset range, message count and offset gaps of each log partition.

    Before any shuffle, each block of 64 offsets is packed into a bitmap with one bit per message.
    These spans are then merged hierarchically, so no task sorts a whole partition.
    """
    bitmaps = log.groupBy(*_PARTITION_KEYS, F.shiftright("log_offset", 6)).agg(
        F.min("log_offset").alias("start_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
        F.count("*").alias("messages"),
        F.expr("bit_or(shiftleft(1L, int(log_offset & 63))) AS present"),
    )
    inner_gaps = "split(trim(TRAILING '0' FROM bin(present)), '1')"
    spans = bitmaps.selectExpr(
        *_PARTITION_KEYS,
        "start_offset",
        "end_offset",
        "messages",
        "bit_count(present & ~shiftleft(present, 1)) - 1L AS gap_count",
        f"bigint(length(array_max({inner_gaps}))) AS widest_gap",
    )
    for block in (
        F.shiftright("start_offset", 18),
        F.shiftright("start_offset", 38),
        F.lit(0),
    ):
        block_window = Window.partitionBy(*_PARTITION_KEYS, "block").orderBy(
            "start_offset"
        )
        spans = (
            spans.withColumn("block", block)
            .withColumn(
                "gap", F.col("start_offset") - F.lag("end_offset").over(block_window)
            )
            .groupBy(*_PARTITION_KEYS, "block")
            .agg(
                F.min("start_offset").alias("start_offset"),
                F.max("end_offset").alias("end_offset"),
                F.sum("messages").alias("messages"),
                F.expr("sum(gap_count) + count_if(gap > 0) AS gap_count"),
                F.max(F.greatest("widest_gap", "gap")).alias("widest_gap"),
            )
        )
    return spans.selectExpr(
        *_PARTITION_KEYS,
        "start_offset",
        "end_offset",
        "messages",
        "end_offset - start_offset - messages AS absent_offsets",
        "gap_count",
        "widest_gap",
    )


def compute_consumer_lag(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each job's lag on every partition of its topics from its recorded ``batches``."""
    subscriptions = end_offsets(batches).select("job_name", "topic").distinct()
    committed_offsets = get_committed_offsets(batches).withColumnRenamed(
        "end_offset", "committed_offset"
    )
    committed_offsets = broadcast_if_small(committed_offsets)
    job_spans = null_safe_join(
        _aggregate_offset_spans(log, committed_offsets),
        subscriptions,
        ["topic"],
        "inner",
    )
    pending_filter = (
        "FILTER (WHERE committed_offset IS NULL OR first_offset >= committed_offset)"
    )
    agg_exprs = [
        f"coalesce(sum(messages) {pending_filter}, 0) AS pending_messages",
        f"coalesce(sum(size) {pending_filter}, 0) AS pending_bytes",
        f"min(oldest) {pending_filter} AS oldest_pending",
        """CASE WHEN committed_offset IS NULL THEN 'new'
                WHEN committed_offset < min(first_offset) THEN 'expired'
                WHEN committed_offset - 1 > max(last_offset) THEN 'ahead'
                WHEN committed_offset > max(last_offset) THEN 'current'
                ELSE 'behind' END AS lag_state""",
    ]
    return (
        null_safe_join(
            job_spans, committed_offsets, ["job_name", *_PARTITION_KEYS], "left"
        )
        .groupBy("job_name", *_PARTITION_KEYS, "committed_offset")
        .agg(*map(F.expr, agg_exprs))
    )


def _aggregate_offset_spans(
    log: DataFrame, committed_offsets: DataFrame, block_bits: int = 14
) -> DataFrame:
    """Aggregate the log into offset spans that are fully pending or fully consumed for each job.

    A span is a block of offsets, or a single message if its block contains a committed offset.
    """
    blocks_with_commits = committed_offsets.groupBy(
        *_PARTITION_KEYS, F.shiftright("committed_offset", block_bits).alias("block")
    ).agg(F.lit(True).alias("has_job"))
    messages = log.withColumn("block", F.shiftright("log_offset", block_bits))
    messages = messages.withColumn("size", F.length("msg_value"))
    return (
        null_safe_join(
            messages, blocks_with_commits, [*_PARTITION_KEYS, "block"], "left"
        )
        .groupBy(
            *_PARTITION_KEYS, "block", F.expr("IF(has_job, log_offset, NULL) AS single")
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("size").alias("size"),
            F.min("log_time").alias("oldest"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )


def find_cross_partition_keys(log: DataFrame) -> DataFrame:
    """Find keys in multiple log partitions, flagging any whose highest-offset message is stale."""
    per_partition = (
        log.filter("msg_key IS NOT NULL")
        .groupBy("msg_key", *_PARTITION_KEYS)
        .agg(
            F.count("*").alias("messages"),
            F.max("log_offset").alias("last_offset"),
            F.max_by("log_time", "log_offset").alias("last_time"),
            F.max("log_time").alias("latest_time"),
        )
    )
    max_offset_message = F.max(F.struct("last_offset", "last_time", "log_partition"))
    return (
        per_partition.groupBy("topic", lower_hex("msg_key").alias("key_hex"))
        .agg(
            F.count("*").alias("partitions"),
            F.sum("messages").alias("messages"),
            max_offset_message["log_partition"].alias("winner_partition"),
            max_offset_message["last_offset"].alias("winner_offset"),
            (F.max("latest_time") > max_offset_message["last_time"]).alias(
                "winner_is_stale"
            ),
        )
        .filter("partitions > 1")
    )


def check_key_consistency(
    log: DataFrame, decoder: Decoder, primary_keys: Sequence[str]
) -> DataFrame:
    """Count decodable messages per topic and day whose key is null or not their primary key.

    Only messages keyed by primary key are guaranteed to share a log partition with the row's other
    changes, and therefore to be ordered by offset.
    """
    decoded = decoder.decode(log, primary_keys, keep=["topic", "log_time", "msg_key"])
    valid_records = decoded.filter("reason IS NULL").select(
        F.struct("topic", "log_time", "msg_key").alias("_message"), "record.*"
    )
    message_key = F.col("_message.msg_key")
    day = floor_time(F.col("_message.log_time"), DAY)
    return (
        valid_records.groupBy("_message.topic", day.alias("log_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(message_key.isNull()).alias("unkeyed_messages"),
            F.count_if(message_key != build_message_key(primary_keys)).alias(
                "miskeyed_messages"
            ),
        )
        .withColumn("log_day", utc_day("log_day"))
    )


def compute_daily_throughput(log: DataFrame) -> DataFrame:
    """Compute each topic's daily volume, peak rates, and the share of its busiest log partition."""
    per_second = log.groupBy("topic", floor_time("log_time", 1).alias("second")).count()
    per_minute = per_second.groupBy(
        "topic", floor_time("second", MINUTE).alias("minute")
    ).agg(F.max("count").alias("top_second"), F.sum("count").alias("count"))
    peaks = per_minute.groupBy("topic", floor_time("minute", DAY).alias("day")).agg(
        F.max("top_second").alias("peak_per_second"),
        F.max("count").alias("peak_per_minute"),
        F.expr("min_by(minute, struct(-count, minute)) AS peak_minute"),
    )
    value_size = F.coalesce(F.length("msg_value"), F.lit(0))
    per_partition = log.groupBy(
        *_PARTITION_KEYS, floor_time("log_time", DAY).alias("day")
    ).agg(
        F.count("*").alias("count"),
        F.sum(value_size).alias("bytes"),
        F.max(value_size).alias("largest"),
    )
    volumes = per_partition.groupBy("topic", "day").agg(
        F.sum("count").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        F.max("largest").alias("largest_value"),
        (F.max("count") / F.sum("count")).alias("top_partition_share"),
    )
    return volumes.join(peaks, ["topic", "day"]).select(
        "topic",
        utc_day("day").alias("log_day"),
        "messages",
        "value_bytes",
        "largest_value",
        "peak_per_second",
        "peak_per_minute",
        "peak_minute",
        "top_partition_share",
    )


def distinct_keys(log: DataFrame) -> DataFrame:
    """Estimate distinct keys per topic and day, with the topic total under ``log_day`` 'all'.

    The daily HyperLogLog sketches are merged for the total, so the log is read once. With 2**14
    registers the standard error is 0.8%.
    """
    key_hash = F.when(F.col("msg_key").isNotNull(), F.xxhash64("msg_key"))
    per_day = log.groupBy("topic", floor_time("log_time", DAY).alias("day")).agg(
        F.count("msg_key").alias("keyed"),
        F.hll_sketch_agg(key_hash, 14).alias("sketch"),
    )
    return (
        per_day.withColumn("log_day", F.explode(F.array(utc_day("day"), F.lit("all"))))
        .groupBy("topic", "log_day")
        .agg(
            F.sum("keyed").alias("keyed_messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )


def find_hot_keys(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all keys with at least ``share`` of a topic's keyed messages, and none below half that.

    Uses a frequent-items sketch to avoid shuffling all keys. The sketch never undercounts, and is
    sized to overcount by at most a tenth of ``share``.
    """
    max_items_tracked = 2 ** math.ceil(math.log2(40 / share))
    top_k_expr = f"approx_top_k(hex(msg_key), {math.ceil(2 / share)}, {max_items_tracked}) AS top"
    return (
        log.filter("msg_key IS NOT NULL")
        .groupBy("topic")
        .agg(F.expr(top_k_expr), F.count("*").alias("keyed_messages"))
        .selectExpr(
            "topic", "inline(top) AS (key_hex, estimated_messages)", "keyed_messages"
        )
        .filter(F.col("estimated_messages") >= 0.75 * share * F.col("keyed_messages"))
        .withColumn("key_hex", F.lower("key_hex"))
    )
