"""Batch and streaming readers for message logs in a Parquet directory or a Kafka cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.names import column
from weirline.session import with_default_conf
from weirline.storage import Folder, TempFolder, escape_glob

LOG_SCHEMA = (
    "topic string, log_partition int, log_offset bigint, log_time timestamp,"
    " msg_key binary, msg_value binary"
)
# Message sort order. The offset orders messages within a log partition; the other two columns
# break ties for a key whose messages span several partitions.
LOG_ORDER = ("log_offset", "log_time", "log_partition")
# The order in which a writer receives changes that are already split into batches.
DELIVERY_ORDER = ("batch_no", *LOG_ORDER)
# Log position column names exposed to transforms. These are never persisted to tables.
POSITION_COLUMNS = {
    "log_partition": "_kafka_partition",
    "log_offset": "_kafka_offset",
    "log_time": "_kafka_timestamp",
}
# A message key is the primary key as a string, with composite keys joined by this separator.
KEY_SEPARATOR = ":"
# Parquet options for staged messages, which are always read in full. Only the topic has low enough
# cardinality for dictionary encoding, and small row groups let Spark split a file across tasks.
STAGING_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#topic": "true",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.block.size": str(4 << 20),
}
# By default Spark's file stream silently skips files a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
_PART_COLUMN = "log_part"
# A task with fewer output partitions than this writes them concurrently and avoids a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def read_log(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Read the messages in a log directory, optionally filtered by topic."""
    return _filter_by_topic(
        spark.read.schema(LOG_SCHEMA).parquet(escape_glob(path)), topic
    )


def stream_log(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Stream a log directory from the earliest messages, picking up new files as they arrive."""
    return _filter_by_topic(stream_files(spark, path, LOG_SCHEMA), topic)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory or a single file with an explicit schema."""
    source = Folder(spark, path)
    pattern = escape_glob(source.uri)
    if source.is_file():
        # The file stream source requires a directory unless the path is a glob pattern.
        parent, _, name = pattern.rpartition("/")
        pattern = f"{parent}/{{{name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", _MAX_FILE_AGE).load(pattern)


def deliver_in_parts(
    messages: DataFrame, part_expr: Column, part_numbers: Iterable[int], path: str
) -> Iterator[int]:
    """Publish messages to a log directory one part at a time, yielding each published part number.

    The messages are read and written once, regardless of the number of parts. Unpublished parts
    are staged in a directory that is hidden from the log's readers.
    """
    log_dir = Folder(messages.sparkSession, path)
    staging_dir = TempFolder(messages.sparkSession, log_dir.uri, ".")
    try:
        writer = with_default_conf(
            messages.withColumn(_PART_COLUMN, part_expr), _CONCURRENT_WRITERS_CONF
        ).write
        writer.options(**STAGING_WRITE_OPTIONS).parquet(
            staging_dir.uri, "append", _PART_COLUMN
        )
        for part_number in part_numbers:
            for name in staging_dir.names(f"{_PART_COLUMN}={part_number}/part-*"):
                staging_dir.hand_over(
                    name, log_dir.path(f"{part_number}-{name.rpartition('/')[2]}")
                )
            yield part_number
    finally:
        staging_dir.discard()


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_batch_size: int
) -> DataFrame:
    """Stream a Kafka topic using the log schema. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_batch_size,
        # Without this, a single task reads a hot partition's entire offset range for the batch.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return from_kafka_columns(spark.readStream.load(format="kafka", **options))


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.selectExpr(
        "topic",
        "partition AS log_partition",
        "offset AS log_offset",
        "timestamp AS log_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def build_message_key(primary_keys: Sequence[str]) -> Column:
    """Build a row's message key from its primary key. Null if any key column is null."""
    parts = [
        part for key in primary_keys for part in (F.lit(KEY_SEPARATOR), column(key))
    ]
    return F.concat(*(part.cast("string") for part in parts[1:])).cast("binary")


def rename_position_columns(df: DataFrame) -> DataFrame:
    """Rename the log position columns of decoded rows to those transforms and writers expect."""
    return df.withColumnsRenamed(POSITION_COLUMNS)


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.filter(F.col("topic") == topic)
