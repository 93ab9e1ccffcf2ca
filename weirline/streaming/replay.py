"""Replay stored rows as a stream to backfill or rebuild a table maintained by a streaming job."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.sources.log import stream_files
from weirline.storage import Folder


def replay_in_stages(
    df: DataFrame, path: str, num_stages: int = 2, batches_per_stage: int = 2
) -> Iterator[DataFrame]:
    """Append ``df`` to ``path`` in equal ``log_time`` intervals, yielding a stream after each.

    The caller drains each stream with the same checkpoint, so the query stops and restarts
    between stages. There is no shuffle, and rows within a stage are unordered.
    """
    spark = df.sparkSession
    log_micros = F.unix_micros("log_time")
    min_time, max_time, row_count = (
        n or 0
        for n in df.agg(F.min(log_micros), F.max(log_micros), F.count("*")).first()
    )
    interval = (max_time - min_time) // num_stages + 1
    written_files = 0
    # Even a small stage needs a few files for each of its batches.
    rows_per_file = row_count // (4 * num_stages * batches_per_stage) + 1
    for start in range(min_time, min_time + num_stages * interval, interval):
        bounds = (
            F.timestamp_micros(F.lit(bound)) for bound in (start, start + interval - 1)
        )
        stage_df = df.filter(F.col("log_time").between(*bounds))
        stage_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, "append"
        )
        new_files = Folder(spark, path).count("*.parquet") - written_files
        written_files += new_files
        files_per_batch = math.ceil(new_files / batches_per_stage)
        yield stream_files(spark, path, df.schema, files_per_batch=files_per_batch)
