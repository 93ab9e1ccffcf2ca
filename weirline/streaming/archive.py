"""Archive raw messages beyond the log's retention period so that loads can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirline.functions.times import utc_day
from weirline.sources.log import LOG_SCHEMA
from weirline.storage import escape_glob


def archive_log(messages: DataFrame, path: str, checkpoint_path: str) -> None:
    """Archive all available messages, unchanged and exactly once, partitioned by topic and day.

    No shuffle is needed. The archive is itself a log directory, usable as a load's ``log_path``.
    """
    writer = messages.withColumn("log_day", utc_day("log_time")).writeStream
    writer = writer.partitionBy("topic", "log_day").trigger(availableNow=True)
    writer.start(path, "parquet", checkpointLocation=checkpoint_path).awaitTermination()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    archive_df = spark.read.schema(f"{LOG_SCHEMA}, log_day string").parquet(
        escape_glob(path)
    )
    # Topics are never null, but an empty partition value is read back as null.
    return archive_df.fillna({"topic": ""})
