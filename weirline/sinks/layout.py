"""Output file sizing per partition, and the repartitioning that produces that layout."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.names import quote
from weirline.operators.joins import create_lookup_table
from weirline.sinks.state import Partition, TableState

SMALL_FILE_BYTES = 32 << 20
TARGET_FILE_BYTES = 256 << 20

# Index of the output file that a row is assigned to.
FILE_NO_COLUMN = "_weirline_file"


def rebalance(df: DataFrame, state: TableState) -> DataFrame:
    """Rebalance data of unknown size so small partitions get one file and large ones are split."""
    if not state.partition_columns:
        return df
    return df.hint("rebalance", *map(quote, state.partition_columns))


def plan_file_counts(
    spark: SparkSession,
    partition_sizes: Mapping[Partition, int],
    min_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[Partition, int]:
    """Return the number of files to write for each partition, given its size in bytes.

    The file size is reduced below ``target_bytes`` if cores would otherwise be idle, but a
    partition of up to ``min_bytes`` is never split just to increase parallelism.
    """
    bytes_per_core = (
        sum(partition_sizes.values()) / spark.sparkContext.defaultParallelism
    )
    file_bytes = min(target_bytes, max(bytes_per_core, min_bytes))
    return {
        partition: math.ceil(size / file_bytes)
        for partition, size in partition_sizes.items()
    }


def repartition_by_file(
    df: DataFrame,
    state: TableState,
    file_counts: Mapping[Partition, int],
    row_hash: Column,
) -> DataFrame:
    """Add ``FILE_NO_COLUMN`` and repartition to one task per output file.

    ``row_hash`` selects a file within the row's partition. A partition holding a third of the
    table therefore gets a third of the tasks, while a small one is still written as one file.
    """
    *file_offsets, total_files = accumulate(file_counts.values(), initial=0)
    layout_df = create_lookup_table(
        df.sparkSession,
        list(zip(file_counts.keys(), file_offsets, file_counts.values(), strict=True)),
        "_partition array<string>, _first_file int, _files int",
    )
    joined_df = df.join(
        layout_df, F.expr(state.partition_sql) == layout_df["_partition"], "left"
    )
    file_no = (layout_df["_first_file"] + F.pmod(row_hash, layout_df["_files"])).cast(
        "int"
    )
    return joined_df.select(df["*"], file_no.alias(FILE_NO_COLUMN)).repartitionById(
        total_files, FILE_NO_COLUMN
    )
