"""Decode framed Avro messages from any registered writer schema into one reader schema."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from weirline.avro import columns, schema
from weirline.functions.framing import HEADER_BYTES, framing_error, header_id
from weirline.functions.names import column
from weirline.operators.dedup import latest_per_key
from weirline.operators.joins import null_safe_join
from weirline.sources.log import KEY_SEPARATOR, POSITION_COLUMNS
from weirline.sources.registry import UnknownSubject, get_value_schemas

# Maximum number of schema versions sent in the task closure; a larger registry is joined to the log.
MAX_BROADCAST_SCHEMAS = 2_000
# Log columns passed through to the decoded output by default.
MESSAGE_COLUMNS = ("topic", *POSITION_COLUMNS, "msg_key")

_SCHEMA_COLUMNS = ("writer_version", "writer_text", "reader_text")


class Decoder:
    """Decodes one topic's messages, or validates the messages of all topics if none is given.

    The registry is read once, so the reader schema is fixed for the whole run. It is the latest
    version of the topic's value subject unless ``reader_version`` specifies another.
    """

    def __init__(
        self,
        registry: DataFrame,
        topic: str | None = None,
        reader_version: int | None = None,
        max_shipped: int = MAX_BROADCAST_SCHEMAS,
    ):
        versions = get_value_schemas(registry, topic).selectExpr(
            "topic",
            "schema_id AS header_id",
            "schema_version AS writer_version",
            "schema_text AS writer_text",
        )
        schema_rows = sorted(
            versions.take(max_shipped + 1), key=lambda row: row.writer_version
        )
        self._shipped = self._joined = None
        if len(schema_rows) <= max_shipped:
            candidates = (
                row
                for row in schema_rows
                if reader_version in (None, row.writer_version)
            )
            reader_schemas = {row.topic: row.writer_text for row in candidates}
            self._shipped = {
                (r.topic, r.header_id): (
                    r.writer_version,
                    r.writer_text,
                    reader_schemas.get(r.topic, ""),
                )
                for r in schema_rows
            }
        else:
            candidates = versions
            if reader_version is not None:
                candidates = versions.where(F.col("writer_version") == reader_version)
            readers_df = latest_per_key(candidates, ["topic"], ["writer_version"])
            readers_df = readers_df.selectExpr("topic", "writer_text AS reader_text")
            self._joined = null_safe_join(versions, readers_df, ["topic"], "inner")
            reader_schemas = {} if topic is None else dict(readers_df.take(1))
        self.record_schema = StructType()
        if topic is not None:
            if topic not in reader_schemas:
                raise UnknownSubject(topic)
            self.record_schema = schema.to_spark_type(
                schema.parse_schema(reader_schemas[topic])
            )

    def decode(
        self,
        log_df: DataFrame,
        fields: Sequence[str] | None = None,
        keep: Sequence[str] = MESSAGE_COLUMNS,
    ) -> DataFrame:
        """Return one row per message with the ``keep`` columns and the decoding result.

        A valid message has a null ``reason`` and its ``fields`` (all by default) in the ``record``
        struct. An invalid one retains its ``msg_value`` and has a ``reason`` of null_value,
        too_short, bad_magic, unknown_schema or bad_body. Spark cannot prune columns through this
        step, so callers should request only the ones they need.
        """
        framed = log_df.select(
            *map(column, dict.fromkeys((*keep, "topic"))),
            "msg_value",
            header_id().alias("header_id"),
            framing_error().alias("reason"),
        )
        passthrough_cols = (*keep, "msg_value", "header_id", "reason")
        output_schema = StructType(
            [framed.schema[name] for name in passthrough_cols]
        ).toNullable()
        output_schema.add("writer_version", IntegerType())
        selected_fields = [
            f for f in self.record_schema if fields is None or f.name in fields
        ]
        if selected_fields:
            output_schema.add("record", StructType(selected_fields))
        if self._joined is not None:
            framed = null_safe_join(
                framed, self._joined, ["topic", "header_id"], "left"
            )
        decode_fn = partial(
            _decode_batches, self._shipped, to_arrow_schema(output_schema)
        )
        return framed.mapInArrow(decode_fn, output_schema)

    def records(
        self,
        log_df: DataFrame,
        fields: Sequence[str] | None = None,
        keep: Sequence[str] = tuple(POSITION_COLUMNS),
    ) -> DataFrame:
        """Return valid messages as flat rows of ``keep``, the writer version and ``fields``."""
        decoded = self.decode(log_df, fields, keep).where("reason IS NULL")
        return decoded.select(*map(column, keep), "writer_version", "record.*")


def extract_change_rows(decoded: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the log position and top-level fields of valid records, as input to load transforms."""
    position_exprs = [f"{name} AS {alias}" for name, alias in POSITION_COLUMNS.items()]
    return decoded.where("reason IS NULL").selectExpr(
        *position_exprs, "record.*", *extra_exprs
    )


def extract_tombstone_keys(decoded: DataFrame, primary_key: StructType) -> DataFrame:
    """Return the log position and primary key of each tombstone (null value) with a valid key."""
    key_parts = F.split(
        F.expr("try_validate_utf8(string(msg_key))"), KEY_SEPARATOR, len(primary_key)
    )
    key_cols = []
    for index, field in enumerate(primary_key):
        key_part = F.get(key_parts, index)
        if isinstance(field.dataType, IntegralType):
            key_part = F.when(key_part.rlike(r"\A[0-9]{1,18}\z"), key_part)
        key_cols.append(key_part.try_cast(field.dataType).alias(field.name))
    position_cols = [
        F.col(name).alias(alias) for name, alias in POSITION_COLUMNS.items()
    ]
    return (
        decoded.where("reason = 'null_value'")
        .select(*position_cols, *key_cols)
        .dropna()
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the undecodable messages, with the reason and the data needed to replay them."""
    return decoded.where("reason IS NOT NULL").drop("record", "writer_version")


def _decode_batches(
    shipped: dict | None, result: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parse_cached = cache(schema.parse_schema)
    for messages in (
        group for batch in batches for group in _split_by_writer_schema(batch)
    ):
        if not messages["header_id"][0].is_valid:
            yield _build_result_batch(result, messages)
            continue
        if shipped is None:
            version, *schema_texts = (
                messages[name][0].as_py() for name in _SCHEMA_COLUMNS
            )
        else:
            schema_key = (
                messages["topic"][0].as_py(),
                messages["header_id"][0].as_py(),
            )
            version, *schema_texts = shipped.get(schema_key, [None])
        if version is None:
            yield _build_result_batch(result, messages, reason="unknown_schema")
            continue
        try:
            writer_schema, reader_schema = map(parse_cached, schema_texts)
        except schema.InvalidSchemaError:
            yield _build_result_batch(
                result, messages, reason="bad_body", writer_version=version
            )
            continue
        records, is_valid = columns.read_records(
            messages["msg_value"], HEADER_BYTES, writer_schema, reader_schema
        )
        # Flag the few corrupt messages in place to avoid copying all the valid ones.
        corrupt_indices = pa.array(
            np.arange(len(messages), dtype=np.int32), mask=is_valid
        )
        overrides = {
            "msg_value": messages["msg_value"].take(corrupt_indices),
            "reason": pa.repeat("bad_body", len(messages)).take(corrupt_indices),
        }
        if "record" in result.names:
            selected_fields = list(result.field("record").type)
            arrays = [records.field(field.name) for field in selected_fields]
            is_null = pa.array(~is_valid)
            overrides["record"] = pa.StructArray.from_arrays(
                arrays, fields=selected_fields, mask=is_null
            )
        yield _build_result_batch(result, messages, writer_version=version, **overrides)


def _split_by_writer_schema(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into one batch per topic and header id."""
    topic_codes = batch["topic"].dictionary_encode().indices.to_numpy().astype(np.int64)
    group_keys = (topic_codes << 34) + batch["header_id"].fill_null(2**32).to_numpy()
    sort_indices = np.argsort(group_keys, kind="stable")
    groups = np.split(
        sort_indices, np.flatnonzero(np.diff(group_keys[sort_indices])) + 1
    )
    return (batch.take(indices) for indices in groups if indices.size)


def _build_result_batch(
    result: pa.Schema, messages: pa.RecordBatch, **found
) -> pa.RecordBatch:
    """Cast ``messages`` to the ``result`` schema; ``found`` sets columns to arrays or scalars."""
    values_by_name = (
        dict(zip(messages.schema.names, messages.columns, strict=True)) | found
    )
    arrays = []
    for field in result:
        value = values_by_name.get(field.name)
        if value is None:
            value = pa.nulls(len(messages), field.type)
        elif not isinstance(value, pa.Array):
            value = pa.repeat(pa.scalar(value, field.type), len(messages))
        arrays.append(value if value.type == field.type else value.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=result)


# Pickle the task code by value so that executors do not need this package installed.
for _module in (schema, columns, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)
