"""Pluggable DataFrame transforms that a load applies to each batch before it is written.

A transform is a function ``(rows, settings) -> rows``, or a class with an ``apply`` instance method
of that signature. It receives a whole batch as a static DataFrame, with log positions and before
deduplication, and a map of string settings shared by all transforms in the job. Settings reference
a transform by its dotted path, or by name alone if it is one of the built-ins below.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.functions.names import column
from weirline.functions.times import format_utc, column_as_timestamp
from weirline.operators.as_of import join_as_of
from weirline.settings import PARTITION_TRANSFORM_KEYS, InvalidSettings
from weirline.sinks.table import Table
from weirline.sources.log import LOG_ORDER, POSITION_COLUMNS

Transform = Callable[[DataFrame, Mapping[str, str]], DataFrame]


def add_partition_column(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Set string column ``partition_name`` to ``time_column`` in UTC, using ``partition_format``.

    An unparseable timestamp yields null, so the row goes to the null partition and is not lost.
    """
    time_col, partition_col, partition_format = get_required_settings(
        settings, *PARTITION_TRANSFORM_KEYS
    )
    return rows.withColumn(
        partition_col, format_utc(column_as_timestamp(rows, time_col), partition_format)
    )


def add_event_time(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Parse ``event_time`` from ``event_time_source``, falling back to the log timestamp."""
    (source_col,) = get_required_settings(settings, "event_time_source")
    log_time = column(POSITION_COLUMNS["log_time"])
    return rows.withColumn(
        "event_time", F.coalesce(column_as_timestamp(rows, source_col), log_time)
    )


def drop_matching_rows(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Drop rows where ``drop_column``, cast to string, equals ``drop_value``. Nulls are kept."""
    drop_col, drop_value = get_required_settings(settings, "drop_column", "drop_value")
    return rows.filter(~column(drop_col).cast("string").eqNullSafe(drop_value))


def keep_log_position(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Add ``log_partition``, ``log_offset`` and ``log_time``, which history tables require."""
    return rows.withColumns(
        {name: F.col(source_col) for name, source_col in POSITION_COLUMNS.items()}
    )


def unwrap_envelope(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Replace the ``before`` and ``after`` structs of a CDC envelope with the fields of ``after``.

    Deletes have a null ``after`` and are dropped. Other envelope columns are kept unless a field
    of the same name overwrites them. Each field in the comma-separated ``previous_fields`` is also
    extracted from ``before``, as ``previous_<field>``.
    """
    fields = {
        name: F.col("after")[name] for name in rows.schema["after"].dataType.names
    }
    for name in filter(
        None, map(str.strip, settings.get("previous_fields", "").split(","))
    ):
        fields[f"previous_{name}"] = F.col("before")[name]
    columns_to_drop = {"before", "after"} - set(fields)
    return rows.filter("after IS NOT NULL").withColumns(fields).drop(*columns_to_drop)


def look_up_as_of(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Enrich rows with an as-of join to the history table version valid at each row's timestamp.

    The table at ``lookup_path`` must be loaded with ``keep_log_position``, as log positions break
    ties. Both sides must have the ``lookup_key`` and ``lookup_time`` columns. ``lookup_columns`` is
    the DDL schema of the columns to add, e.g. ``title string, price double``, and ``lookup_names``
    lists their output names.
    """
    path, join_key, time_col, schema_ddl, output_names = get_required_settings(
        settings,
        "lookup_path",
        "lookup_key",
        "lookup_time",
        "lookup_columns",
        "lookup_names",
    )
    table = Table(rows.sparkSession, path)
    lookup_schema = StructType.fromDDL(schema_ddl)
    fields = dict(
        zip(map(str.strip, output_names.split(",")), lookup_schema, strict=True)
    )
    if table.exists():
        history_df = table.read()
        rows = join_as_of(
            rows,
            history_df,
            key=join_key,
            at=column_as_timestamp(rows, time_col),
            since=column_as_timestamp(history_df, time_col),
            ties=LOG_ORDER,
            values={name: field.name for name, field in fields.items()},
            spread_by=F.col(POSITION_COLUMNS["log_offset"]),
        )
    else:
        rows = rows.withColumns(dict.fromkeys(fields, F.lit(None)))
    return rows.withColumns(
        {name: column(name).cast(field.dataType) for name, field in fields.items()}
    )


BUILT_IN = {
    transform.__name__: transform
    for transform in (
        add_partition_column,
        add_event_time,
        drop_matching_rows,
        keep_log_position,
        unwrap_envelope,
        look_up_as_of,
    )
}


def get_required_settings(settings: Mapping[str, str], *names: str) -> list[str]:
    """Return the values of the named settings, raising ``InvalidSettings`` if any are missing."""
    if missing := [name for name in names if name not in settings]:
        raise InvalidSettings([f"transform_settings lacks {name}" for name in missing])
    return [settings[name] for name in names]


def load_transform(name: str) -> Transform:
    """Resolve a transform by name. Classes are instantiated here, once per run."""
    if name in BUILT_IN:
        return BUILT_IN[name]
    try:
        resolved = pkgutil.resolve_name(name)
        transform = resolved().apply if inspect.isclass(resolved) else resolved
    except (ImportError, AttributeError, ValueError) as error:
        raise InvalidSettings([f"unknown transform {name}"]) from error
    if not callable(transform):
        raise InvalidSettings([f"{name} is not a transform"])
    return transform
