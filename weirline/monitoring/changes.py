"""Audits of decoded changes: late arrivals, stale overwrites, column profiles and reconciliation.

``changes`` has a log position and a ``batch_no``; ``time_column`` is the source's change time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from weirline.functions.names import column
from weirline.functions.times import (
    DAY,
    floor_time,
    format_utc,
    column_as_timestamp,
    millis_between,
    utc_day,
)
from weirline.operators.dedup import latest_per_key, drop_replayed_changes
from weirline.operators.joins import (
    salted_aggregate_join,
    null_safe_join,
    collect_salts,
)
from weirline.sources.log import DELIVERY_ORDER


def summarize_late_arrivals(
    changes: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Summarize changes, keys, and late or early arrivals per batch and affected day partition."""
    deduplicated = drop_replayed_changes(
        changes, "batch_no", "log_time", key, time_column
    )
    deduplicated = deduplicated.withColumn(
        "_changed_at", column_as_timestamp(deduplicated, time_column)
    )
    deduplicated = deduplicated.withColumn("dt", floor_time("_changed_at", DAY))
    arrival_day = floor_time("log_time", DAY)
    return (
        deduplicated.groupBy("batch_no", "dt")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct(column(key)).alias("keys"),
            F.count_if(arrival_day > F.col("dt")).alias("late_changes"),
            F.count_if(arrival_day < F.col("dt")).alias("early_changes"),
            F.max(millis_between("_changed_at", "log_time")).alias("max_delay_ms"),
        )
        .withColumn("dt", utc_day("dt"))
    )


def estimate_partitioning_costs(
    changes: DataFrame,
    keys: Sequence[str],
    time_column: str,
    partition_formats: Sequence[str],
) -> DataFrame:
    """Estimate the cost of merging the batches sequentially under each partition format.

    Finer partitions reduce the data rewritten per merge, but increase the file count and the rows
    stored per key. Each batch fully rewrites the partitions it affects; ``write_amplification`` is
    the number of rows written per row changed.
    """
    timestamped = changes.select(
        "batch_no",
        F.struct(*map(column, keys)).alias("key"),
        column_as_timestamp(changes, time_column).alias("changed_at"),
    )
    partition_structs = [
        F.struct(
            F.lit(pattern).alias("partition_format"),
            format_utc("changed_at", pattern).alias("partition"),
        )
        for pattern in partition_formats
    ]
    partition_keys = ["partition_format", "partition"]
    cumulative_window = Window.partitionBy(partition_keys).orderBy("batch_no")
    changed_keys = timestamped.select(
        "batch_no", "key", F.inline(F.array(*partition_structs))
    ).distinct()
    is_new = F.col("batch_no") == F.min("batch_no").over(
        Window.partitionBy(*partition_keys, "key")
    )
    partition_writes = (
        changed_keys.withColumn("is_new", is_new)
        .groupBy(*partition_keys, "batch_no")
        .agg(F.count("*").alias("changed"), F.count_if("is_new").alias("inserted"))
        .withColumn("size", F.sum("inserted").over(cumulative_window))
    )
    return partition_writes.groupBy("partition_format").agg(
        F.count_if(F.col("size") == F.col("inserted")).alias("partitions"),
        F.sum("inserted").alias("table_rows"),
        F.max("size").alias("largest_partition_rows"),
        F.count("*").alias("partition_writes"),
        F.sum("changed").alias("rows_changed"),
        F.sum("size").alias("rows_written"),
        (F.sum("size") / F.sum("changed")).alias("write_amplification"),
    )


def compute_capture_latency(changes: DataFrame, time_column: str) -> DataFrame:
    """Compute daily percentiles of change-to-message latency, with at most 0.01% rank error."""
    timestamps = changes.select(
        "log_time", column_as_timestamp(changes, time_column).alias("changed_at")
    )
    delays = timestamps.select(
        floor_time("log_time", DAY).alias("day"),
        millis_between("changed_at", "log_time").alias("delay"),
    )
    per_day = delays.groupBy("day").agg(
        F.count("delay").alias("changes"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], 10_000).alias("percentiles"),
        F.max("delay").alias("max_ms"),
    )
    percentile_columns = (
        F.get("percentiles", i).alias(f"p{p}_ms") for i, p in enumerate((50, 95, 99))
    )
    return per_day.filter("changes > 0").select(
        utc_day("day").alias("log_day"), "changes", *percentile_columns, "max_ms"
    )


def find_stale_overwrites(
    changes: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Find (key, day) pairs whose last delivered change is older than one delivered before it.

    Only the few affected pairs are joined back to ``changes`` to count the overwritten changes.
    """
    timestamped = changes.filter(column(key).isNotNull()).select(
        key,
        value_column,
        *DELIVERY_ORDER,
        column_as_timestamp(changes, time_column).alias("changed_at"),
    )
    timestamped = timestamped.withColumn("dt", floor_time("changed_at", DAY))
    latest_changes = timestamped.groupBy(key, "dt").agg(
        F.max(F.struct(*DELIVERY_ORDER, "changed_at", value_column)).alias("kept"),
        F.max(F.struct("changed_at", *DELIVERY_ORDER, value_column)).alias("newest"),
        collect_salts("log_offset"),
    )
    stale_overwrites = latest_changes.filter(
        "newest.changed_at > kept.changed_at"
    ).selectExpr(
        "* EXCEPT (kept, newest)",
        *(f"{prefix}.changed_at AS {prefix}_time" for prefix in ("kept", "newest")),
        *(
            f"{prefix}.{value_column} AS {prefix}_{value_column}"
            for prefix in ("kept", "newest")
        ),
    )
    return (
        salted_aggregate_join(timestamped, stale_overwrites, [key, "dt"], "log_offset")
        .filter("changed_at > kept_time")
        .groupBy(
            key,
            "dt",
            "kept_time",
            f"kept_{value_column}",
            "newest_time",
            f"newest_{value_column}",
        )
        .agg(F.count_distinct("log_partition", "log_offset").alias("newer_changes"))
        .withColumn("dt", utc_day("dt"))
    )


def reconcile(
    changes: DataFrame,
    target: DataFrame,
    match_on: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Report keys whose latest change is missing, duplicated or different in ``target``."""
    expected = latest_per_key(changes, match_on, DELIVERY_ORDER)
    actual = target.groupBy(*map(column, match_on)).agg(
        F.count("*").alias("stored_rows"),
        F.first(F.struct(*map(column, compared))).alias("_row"),
    )
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~column(name).eqNullSafe(F.col("_row")[name]), name)
            for name in compared
        ),
    )
    row_count = F.coalesce("stored_rows", F.lit(0))
    finding = (
        F.when(row_count == 0, "missing")
        .when(row_count > 1, "repeated")
        .when(differing_columns != "", "different")
    )
    return (
        null_safe_join(expected, actual, match_on, "left")
        .select(
            *map(column, match_on),
            finding.alias("finding"),
            row_count.alias("stored_rows"),
            F.when(row_count == 1, differing_columns).alias("differing_columns"),
        )
        .filter("finding IS NOT NULL")
    )


def profile_columns(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts per batch and column.

    String columns also report their empty-string count and maximum size in bytes. All columns are
    profiled in one scan, and equal values are pre-aggregated before the shuffle.
    """
    column_structs = []
    column_types = {field.name: field.dataType for field in changes.schema}
    for name in columns:
        value = column(name)
        if isinstance(column_types[name], FloatType | DoubleType):
            value = value + 0  # Normalize -0.0 to 0.0 so they count as the same value.
        string_value = value.cast("string").alias("value")
        column_structs.append(F.struct(F.lit(name).alias("column_name"), string_value))
    is_string = F.col("column_name").isin(
        [n for n in columns if column_types[n] == StringType()]
    )
    return (
        changes.select("batch_no", F.inline(F.array(*column_structs)))
        .groupBy("batch_no", "column_name", "value")
        .count()
        .groupBy("batch_no", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.when(is_string, F.expr("sum(IF(value = '', count, 0))")).alias(
                "empty_count"
            ),
            F.when(is_string, F.max(F.octet_length("value"))).alias("max_bytes"),
        )
    )
