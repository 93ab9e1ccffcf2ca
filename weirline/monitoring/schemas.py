"""Reports on each topic's reader schema, schema evolution and writer version usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.avro.schema import InvalidSchemaError, parse_schema, reads_every_value
from weirline.functions.framing import header_id
from weirline.functions.times import DAY, floor_time, utc_day
from weirline.operators.joins import broadcast_if_small, null_safe_join
from weirline.sources.registry import VALUE_SUFFIX, get_value_schemas

_CHANGED_FIELDS_TYPE = (
    "array<struct<field_name: string, change_kind: string, is_breaking: boolean>>"
)


def get_reader_schemas(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each topic in the log with the latest schema of its value subject, if any."""
    topics = log.select(
        "topic", F.concat("topic", F.lit(VALUE_SUFFIX)).alias("subject")
    ).distinct()
    latest_schemas = registry.groupBy("subject").agg(
        F.max(F.struct("schema_version", "schema_id", "schema_text")).alias("newest"),
        F.count("*").alias("versions"),
    )
    return topics.join(latest_schemas, "subject", "left").selectExpr(
        "topic", "subject", "newest.*", "coalesce(versions, 0) AS version_count"
    )


def summarize_version_usage(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Count framed messages per topic, day and schema ID.

    ``outdated_messages`` counts those written once a newer version had been registered.
    """
    newer_versions_window = Window.partitionBy("topic").orderBy(
        F.desc("schema_version")
    )
    newer_versions_window = newer_versions_window.rangeBetween(
        Window.unboundedPreceding, -1
    )
    versions = get_value_schemas(registry).select(
        "topic",
        F.col("schema_id").alias("header_id"),
        "schema_version",
        F.min("registered_at").over(newer_versions_window).alias("superseded_at"),
    )
    return (
        null_safe_join(
            _extract_header_ids(log),
            broadcast_if_small(versions),
            ["topic", "header_id"],
            "left",
        )
        .withColumn("log_day", floor_time("log_time", DAY))
        .groupBy("topic", "log_day", "header_id", "schema_version")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.expr("log_time >= superseded_at")).alias("outdated_messages"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
        .withColumn("log_day", utc_day("log_day"))
    )


def detect_schema_changes(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Report the top-level fields each schema version added, removed or retyped, and the impact.

    ``is_breaking`` marks changes that make older messages unreadable. ``older_messages`` counts the
    messages in the log with an earlier version. Comparisons with an unparsable schema are skipped.
    """

    @F.udf(_CHANGED_FIELDS_TYPE, useArrow=True)
    def diff_schemas(old_text: str, new_text: str) -> list[tuple[str, str, bool]]:
        try:
            old_fields, new_fields = (
                {f.name: f for f in parse_schema(t).fields}
                for t in (old_text, new_text)
            )
        except InvalidSchemaError:
            return []
        field_changes = [
            (name, "removed", False) for name in old_fields if name not in new_fields
        ]
        for name, field in new_fields.items():
            if name not in old_fields:
                field_changes.append((name, "added", field.default is None))
            elif field.type != old_fields[name].type:
                is_widened = reads_every_value(old_fields[name].type, field.type)
                field_changes.append(
                    (name, "widened" if is_widened else "incompatible", not is_widened)
                )
        return field_changes

    message_counts = _extract_header_ids(log).groupBy("topic", "header_id").count()
    message_counts = message_counts.select(
        F.concat("topic", F.lit(VALUE_SUFFIX)).alias("subject"),
        F.col("header_id").alias("schema_id"),
        "count",
    )
    version_window = Window.partitionBy("subject").orderBy("schema_version")
    older_message_count = F.sum("count").over(
        version_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    version_pairs = registry.join(
        message_counts, ["subject", "schema_id"], "left"
    ).withColumns(
        {
            "old_text": F.lag("schema_text").over(version_window),
            "older_messages": F.coalesce(older_message_count, F.lit(0)),
        }
    )
    return version_pairs.filter("old_text IS NOT NULL").select(
        "subject",
        "schema_version",
        F.inline(diff_schemas("old_text", "schema_text")),
        "older_messages",
    )


def _extract_header_ids(log: DataFrame) -> DataFrame:
    headers = log.select("topic", "log_time", header_id().alias("header_id"))
    return headers.filter("header_id IS NOT NULL")
