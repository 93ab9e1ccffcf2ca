"""Publish table rows as framed Avro messages to a topic in a log folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weirline.avro.expressions import encode_fields
from weirline.avro.schema import parse_schema
from weirline.functions.framing import encode_header
from weirline.functions.names import column
from weirline.operators.joins import broadcast_if_small, null_safe_join
from weirline.operators.ordering import with_row_number
from weirline.session import bind_to_session, with_default_conf
from weirline.sinks.table import Table
from weirline.sinks.writes import append
from weirline.sources.log import build_message_key, read_log
from weirline.sources.registry import get_latest_schema
from weirline.storage import Folder, materialize

# The JVM does not JIT-compile methods above this size, which encoding a full record easily exceeds.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def publish(
    rows: DataFrame,
    registry_df: DataFrame,
    topic: str,
    log_path: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    partitions: int,
    rejects: Table,
    headers: Mapping[str, str] | None = None,
) -> None:
    """Append ``rows`` to a topic using its latest schema, with a string key built from ``keys``.

    Rows with the same key go to the same log partition. Offsets continue from the partition's
    last offset and follow ``order``. ``blocks`` splits that ordering into ranges (see
    ``with_running_total``) so that no single task numbers a whole log partition. ``headers`` maps
    extra log column names to their source columns. Rows that cannot be encoded with the schema
    go to the ``rejects`` table instead, with the invalid fields listed in ``rejected_fields``.
    """
    spark, headers = rows.sparkSession, headers or {}
    encoded_df = _with_encoded_value(
        rows, get_latest_schema(registry_df, topic)
    ).select(
        *map(column, dict.fromkeys((*order, *headers.values()))),
        build_message_key(keys).alias("_key"),
        "_value",
        "_rejected",
    )
    encoded_df = bind_to_session(
        spark, materialize(with_default_conf(encoded_df, _CODEGEN_CONF), "publish")
    )
    rejected_df = encoded_df.filter("_value IS NULL").select("_rejected.*")
    if not rejected_df.isEmpty():
        append(rejects, rejected_df)

    Folder(spark, log_path).create()
    last_offsets_df = read_log(spark, log_path, topic).groupBy(
        F.col("log_partition").alias("_partition")
    )
    last_offsets_df = broadcast_if_small(
        last_offsets_df.agg(F.max("log_offset").alias("_last_offset"))
    )
    messages_df = encoded_df.filter("_rejected IS NULL").drop("_rejected")
    messages_df = messages_df.withColumn(
        "_partition", F.pmod(F.hash("_key"), F.lit(partitions))
    )
    messages_df = with_row_number(messages_df, "_number", ["_partition"], order, blocks)
    null_safe_join(messages_df, last_offsets_df, ["_partition"], "left").select(
        F.lit(topic).alias("topic"),
        F.col("_partition").alias("log_partition"),
        F.expr("coalesce(_last_offset + 1, 0) + _number").alias("log_offset"),
        F.current_timestamp().alias("log_time"),
        F.col("_key").alias("msg_key"),
        F.col("_value").alias("msg_value"),
        *(column(source).alias(name) for name, source in headers.items()),
    ).write.mode("append").parquet(log_path)


def _with_encoded_value(df: DataFrame, registry_entry: Row) -> DataFrame:
    """Add the framed Avro message as ``_value``, or the row as ``_rejected`` if encoding fails."""
    fields = encode_fields(parse_schema(registry_entry.schema_text), df.schema)
    parts = {name: F.col("_fields")[index] for index, name in enumerate(fields)}
    value = F.concat(F.lit(encode_header(registry_entry.schema_id)), *parts.values())
    rejected_fields = F.array(
        *(F.when(part.isNull(), name).otherwise("") for name, part in parts.items())
    )
    rejected_fields = F.array_remove(rejected_fields, "").alias("rejected_fields")
    rejected_record = F.struct(*map(column, df.columns), rejected_fields)
    return df.withColumn("_fields", F.array(*fields.values())).withColumns(
        {"_value": value, "_rejected": F.when(value.isNull(), rejected_record)}
    )
