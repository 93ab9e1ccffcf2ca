"""Join helpers for change data: null-safe join keys and salting for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirline.functions.names import column, quote, unique_column_name

MAX_BROADCAST_ROWS = 100_000
NUM_SALT_BUCKETS = 4_096

_SALT_COLUMN = "_weirline_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner joins and all left join types.

    Null-safe keys also force a separate shuffle on each side, which adaptive query execution
    needs in order to split a skewed key on the left or to broadcast a small right side.
    """
    aliases = {
        key: unique_column_name(f"_key{i}", left, right) for i, key in enumerate(keys)
    }
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def collect_salts(offset_col: str) -> Column:
    """Collect the distinct salts of a group's rows, as required by ``salted_aggregate_join``."""
    return F.collect_set(_salt(offset_col)).alias(_SALT_COLUMN)


def salted_aggregate_join(
    changes: DataFrame, aggregates: DataFrame, keys: Sequence[str], offset_col: str
) -> DataFrame:
    """Join changes on ``keys`` to their ``aggregates``, which must include ``collect_salts``.

    A hot key's changes are spread over up to ``NUM_SALT_BUCKETS`` buckets. Its aggregate is
    replicated only to the buckets in use, so a non-skewed key costs no more than in a plain join.
    """
    replicated = aggregates.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN))
    salted = changes.withColumn(_SALT_COLUMN, _salt(offset_col))
    return null_safe_join(salted, replicated, [*keys, _SALT_COLUMN], "inner").drop(
        _SALT_COLUMN
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Column
) -> DataFrame:
    """Left join to a lookup table, salting the join key to spread hot keys across partitions.

    The salt is derived from ``spread_by``, which should vary within a key. As in
    ``salted_aggregate_join``, a ``lookup`` row is replicated only to the buckets its key uses.
    """
    salted = df.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salts_per_key = salted.groupBy(*map(column, keys)).agg(
        F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    replicated = null_safe_join(salts_per_key, lookup, keys, "inner").withColumn(
        _SALT_COLUMN, F.explode(_SALT_COLUMN)
    )
    return null_safe_join(salted, replicated, [*keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def _salt(offset_col: str) -> Column:
    """Compute a salt shared by nearby offsets, so keys with few changes tend to use one bucket."""
    return F.pmod(F.hash(F.shiftright(column(offset_col), 12)), F.lit(NUM_SALT_BUCKETS))


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a lookup table from narrow Python tuples, with a broadcast hint if it is small."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    lookup = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return F.broadcast(lookup) if len(rows) <= MAX_BROADCAST_ROWS else lookup


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect a narrow ``df`` into a local DataFrame, or return None if it exceeds ``max_rows``."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return None
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows
        else df.limit(0)
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow lookup table of up to ``max_rows`` rows, else fall back to a shuffle join.

    Spark overestimates the size of aggregates over large tables and would shuffle the large side
    before runtime statistics are available. The rows collected for the size check are reused for
    the broadcast to avoid recomputing them.
    """
    collected = collect_if_small(lookup, max_rows)
    return lookup if collected is None else F.broadcast(collected)
