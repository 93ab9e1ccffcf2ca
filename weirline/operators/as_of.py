"""As-of join: look up the version of a key that was in effect at each row's timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.names import column, unique_column_name
from weirline.functions.times import HOUR, floor_time
from weirline.operators.dedup import latest_per_key
from weirline.operators.joins import (
    broadcast_if_small,
    salted_aggregate_join,
    collect_salts,
)


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    *,
    key: str,
    at: Column,
    since: Column,
    ties: Sequence[str],
    values: Mapping[str, str],
    spread_by: Column,
) -> DataFrame:
    """Add ``values`` to each row from the latest version of its key with ``since`` <= ``at``.

    ``values`` maps output column names to columns of ``history``. Among versions with the same
    timestamp, the one with the greatest ``ties`` is used. Rows with a null key or timestamp have
    no match and get null values.

    To handle skew, no row is joined to every version of its key and no task processes an entire
    key. Timestamps are sorted within hourly buckets, and one row per bucket carries forward the
    latest version from earlier buckets. If the keys of ``df`` are few enough to broadcast, only
    their versions are shuffled.
    """
    join_key_col = unique_column_name("_moment", df)
    match_col = unique_column_name("_version", df)
    hash_col = unique_column_name("_place", df)
    distinct_keys = broadcast_if_small(df.select(column(key).alias("key")).distinct())
    join_key = F.struct(column(key).alias("key"), at.alias("at"))
    df = df.withColumns({join_key_col: join_key, hash_col: F.xxhash64(spread_by)})
    lookups = (
        df.select(f"{join_key_col}.*", hash_col)
        .groupBy("key", "at")
        .agg(collect_salts(hash_col))
    )
    versions = history.select(
        column(key).try_cast(df.schema[key].dataType).alias("key"),
        since.alias("at"),
        F.struct(*map(column, ties)).alias("tie"),
        F.struct(
            *(column(source).alias(alias) for alias, source in values.items())
        ).alias("version"),
    )
    versions = versions.filter("at IS NOT NULL").join(distinct_keys, "key", "semi")
    versions = latest_per_key(versions, ["key", "at"], ["tie"]).drop("tie")
    timeline = versions.unionByName(lookups, allowMissingColumns=True)
    timeline = timeline.withColumn("hour", floor_time("at", HOUR))

    latest_version = F.max_by(
        "version", F.when(F.col("version").isNotNull(), F.col("at"))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = timeline.groupBy("key", "hour").agg(latest_version.alias("version"))
    carryover = carryover.withColumn(
        "version", F.last("version", ignorenulls=True).over(preceding_window)
    )
    timeline = timeline.unionByName(carryover.dropna(), allowMissingColumns=True)

    hour_window = Window.partitionBy("key", "hour").orderBy("at", F.isnull("version"))
    matches = timeline.withColumn(
        "answer", F.last("version", ignorenulls=True).over(hour_window)
    )
    matches = matches.filter("version IS NULL").withColumn(
        join_key_col, F.struct("key", "at")
    )
    matches = matches.drop("key", "at", "hour", "version").withColumnRenamed(
        "answer", match_col
    )
    joined = salted_aggregate_join(df, matches, [join_key_col], hash_col)
    return joined.withColumns(
        {alias: F.col(match_col)[alias] for alias in values}
    ).drop(join_key_col, hash_col, match_col)
