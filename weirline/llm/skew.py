"""Joins and filters that keep partitions balanced when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column, unique_column_name
from weirline.operators.joins import null_safe_join, salted_lookup_join

# Maximum number of salt values per join key.
NUM_SALTS = 4_096
# Maximum number of rows to broadcast, assuming a few numeric columns per row.
MAX_BROADCAST_KEYS = 1_000_000

SALT_COLUMN = "_salt"


def compute_salt(salt_by: Column) -> Column:
    """Compute a row's salt. ``salt_by`` should vary across rows with the same key."""
    return F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("short")


def collect_salts(salt_by: Column) -> Column:
    """Aggregate the distinct salts of a group's rows, as required by ``salted_join_groups``."""
    return F.collect_set(compute_salt(salt_by)).alias(SALT_COLUMN)


def salted_join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Join rows to their group aggregates on ``keys`` with a null-safe salted join.

    ``groups`` must include ``collect_salts(salt_by)``. Each group is replicated only for the salts
    its rows use, so an unskewed key costs no more than in a plain join.
    """
    salt_col = unique_column_name("_part", df, groups)
    replicated = groups.withColumn(salt_col, F.explode(SALT_COLUMN)).drop(SALT_COLUMN)
    salted = df.withColumn(salt_col, compute_salt(salt_by))
    return null_safe_join(salted, replicated, [*keys, salt_col], "inner").drop(salt_col)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Broadcast a narrow, materialized table if it has at most ``max_rows`` rows.

    This avoids shuffling the texts on the other side of the join. Larger tables fall back to a
    shuffle join.
    """
    count = df.count()
    if not count:
        return df.limit(0)
    return F.broadcast(df) if count <= max_rows else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    max_broadcast_rows: int,
) -> DataFrame:
    """Left join a narrow, materialized lookup table using null-safe key comparison.

    Uses a broadcast join up to ``max_broadcast_rows`` lookup rows, and a salted join otherwise.
    ``salt_by`` should vary across rows with the same key.
    """
    if lookup.count() <= max_broadcast_rows:
        return null_safe_join(df, F.broadcast(lookup), keys, "left")
    return salted_lookup_join(df, lookup, keys, salt_by)


def uniform(seed: int, *cols: str | Column) -> Column:
    """Hash ``cols`` to a pseudorandom value in (0, 1) that is stable across task retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(column, cols)), 12)
    return (bits + 0.5) / float(1 << 52)
