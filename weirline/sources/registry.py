"""The schema registry as a table with one row per version of a subject."""

from __future__ import annotations

import json
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weirline.avro.schema import parse_schema
from weirline.storage import Folder, escape_glob

REGISTRY_SCHEMA = (
    "schema_id bigint, subject string, schema_version int, schema_text string,"
    " registered_at timestamp"
)
# A topic's value schemas are registered under the topic name plus this suffix.
VALUE_SUFFIX = "-value"


class UnknownSubject(LookupError):
    """Raised when a topic has no registered value schema."""

    def __init__(self, topic: str):
        super().__init__(f"no such schema is registered under {topic + VALUE_SUFFIX!r}")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(escape_glob(path))


def fetch_registry(spark: SparkSession, url: str, topic: str) -> DataFrame:
    """Fetch a topic's value schemas from the schema registry REST API as a registry table."""

    def fetch_json(path: str):
        with urlopen(f"{url.rstrip('/')}/subjects/{path}", timeout=30) as response:
            return json.load(response)

    subject = topic + VALUE_SUFFIX
    versions_path = f"{quote(subject, safe='')}/versions"
    try:
        entries = [
            fetch_json(f"{versions_path}/{version}")
            for version in fetch_json(versions_path)
        ]
    except HTTPError as error:
        if error.code == HTTPStatus.NOT_FOUND:
            raise UnknownSubject(topic) from error
        raise
    rows = [
        (entry["id"], subject, entry["version"], entry["schema"], None)
        for entry in entries
    ]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def get_value_schemas(registry_df: DataFrame, topic: str | None = None) -> DataFrame:
    """Return all value schema versions with a ``topic`` column, optionally filtered by topic."""
    subject = F.col("subject")
    subject_filter = (
        subject.endswith(VALUE_SUFFIX)
        if topic is None
        else subject == topic + VALUE_SUFFIX
    )
    topic_name = F.expr(f"left(subject, length(subject) - {len(VALUE_SUFFIX)})")
    return registry_df.filter(subject_filter).withColumn("topic", topic_name)


def get_latest_schema(registry_df: DataFrame, topic: str) -> Row:
    """Return the registry row for the latest version of the topic's value schema."""
    latest = (
        get_value_schemas(registry_df, topic).orderBy(F.desc("schema_version")).first()
    )
    if latest is None:
        raise UnknownSubject(topic)
    return latest


def register_schema(
    spark: SparkSession, path: str, topic: str, schema_text: str
) -> None:
    """Register ``schema_text`` as a new version for the topic, unless it matches the latest."""
    parse_schema(schema_text)
    Folder(spark, path).create()
    subject = topic + VALUE_SUFFIX
    subject_version = F.when(F.col("subject") == subject, F.col("schema_version"))
    max_id, latest_version, latest_text = (
        read_registry(spark, path)
        .agg(
            F.max("schema_id"),
            F.max(subject_version),
            F.max_by("schema_text", subject_version),
        )
        .first()
    )
    if latest_text == schema_text:
        return
    spark.range(1, numPartitions=1).select(
        F.lit((max_id or 0) + 1).cast("bigint").alias("schema_id"),
        F.lit(subject).alias("subject"),
        F.lit((latest_version or 0) + 1).alias("schema_version"),
        F.lit(schema_text).alias("schema_text"),
        F.current_timestamp().alias("registered_at"),
    ).write.mode("append").parquet(path)
