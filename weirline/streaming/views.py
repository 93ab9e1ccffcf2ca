"""Tables maintained incrementally from change streams, at a cost proportional to the batch size.

Small summary tables are written after every batch. Tables that grow with the stream buffer batches
in their inbox and merge them periodically and at the end of the run.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column
from weirline.functions.times import HOUR, floor_time, column_as_timestamp, utc_day
from weirline.operators.decode import Decoder
from weirline.operators.dedup import latest_per_key
from weirline.operators.joins import (
    collect_if_small,
    null_safe_join,
    salted_lookup_join,
)
from weirline.operators.merge import MergeRule
from weirline.sinks.state import Batch
from weirline.sinks.table import Table
from weirline.sinks.upserts import upsert
from weirline.sinks.writes import append, clear, filter_new_rows, overwrite
from weirline.sources.log import DELIVERY_ORDER
from weirline.streaming.drain import BatchHandler, drain
from weirline.streaming.keyed import (
    drain_updates,
    serialize_columns,
    state_group,
    deserialize_columns,
    apply_with_state,
)

MERGE_EVERY_BATCHES = 100


@contextmanager
def through_inbox(table: Table, merge: Callable[[], None]) -> Iterator[BatchHandler]:
    """Yield a handler that buffers batches in the table's inbox; ``merge`` applies and clears it."""

    def append_to_inbox(df: DataFrame, batch: Batch) -> None:
        append(table.inbox, df, batch=batch)
        if (batch.sequence + 1) % MERGE_EVERY_BATCHES == 0:
            merge()

    merge()
    yield append_to_inbox
    merge()


def keep_hourly_volume(
    changes: DataFrame,
    summary: Table,
    checkpoint: str,
    *,
    time_column: str,
    per: Sequence[str],
) -> None:
    """Count changes by the hour of ``time_column`` and the ``per`` columns, including late data."""
    hour_start = floor_time(column_as_timestamp(changes, time_column), HOUR).alias(
        "hour_start"
    )
    counts = changes.groupBy(hour_start, *map(column, per)).agg(
        F.count("*").alias("changes"), F.max("log_time").alias("last_log_time")
    )
    rule = MergeRule(("hour_start", *per))
    drain_updates(
        counts, checkpoint, lambda df, batch: upsert(summary, df, rule, batch=batch)
    )


def keep_current_totals(
    changes: DataFrame,
    summary: Table,
    checkpoint: str,
    *,
    key: str,
    per: str,
    summed: str,
) -> None:
    """Maintain the key count (``keys``) and the sum of ``summed`` (``total``), grouped by ``per``.

    Each ``key`` is counted once, using its latest row image. Images are stored in keyed state so
    that a change can retract the key's previous contribution.
    """
    images = changes.dropna(subset=[key]).select(
        state_group(changes, key),
        serialize_columns(key).alias("key"),
        serialize_columns(per, summed).alias("image"),
        *DELIVERY_ORDER,
    )
    images = images.withColumn("log_time", F.unix_micros("log_time"))
    images = images.mapInArrow(_keep_latest_images, images.schema)
    deltas = apply_with_state(images, _update_image_state, "image string, keys long")
    image = deserialize_columns(
        "image", changes.select(column(per), column(summed)).schema
    )
    deltas = deltas.select(image[per], "keys", image[summed] * deltas.keys).toDF(
        per, "keys", "total"
    )

    def write_batch(df: DataFrame, batch: Batch) -> None:
        totals = (df.union(summary.read()) if summary.exists() else df).groupBy(
            column(per)
        )
        totals = totals.agg(F.sum("keys"), F.zeroifnull(F.sum("total"))).toDF(
            *df.columns
        )
        overwrite(summary, totals.filter("keys > 0"), batch=batch)

    drain_updates(deltas, checkpoint, write_batch)


def keep_joined(
    child_changes: DataFrame,
    parent_changes: DataFrame,
    joined: Table,
    parents: Table,
    checkpoint: str,
    *,
    child_key: Sequence[str],
    parent_key: Sequence[str],
) -> None:
    """Maintain a join of the latest child and parent rows, regardless of arrival order.

    ``child_key`` must include ``parent_key``, and the streams must share no other columns except
    their log positions. ``has_parent`` indicates whether the parent has arrived.

    A parent can have more children than fit in one state row, so the join runs during the merge,
    where salting spreads a hot parent across tasks. ``parents`` is written last so that a merge
    retried after a crash identifies the same parents as new.
    """
    child_images = _with_version(child_changes, child_key)
    parent_images = _with_version(parent_changes, parent_key).withColumn(
        "has_parent", F.lit(True)
    )

    def merge() -> None:
        if not joined.inbox.count():
            return
        inbox_df = joined.inbox.read()
        new_parents = inbox_df.filter("has_parent").select(parent_images.columns)
        new_children = inbox_df.filter("has_parent IS NULL").select(
            child_images.columns
        )
        affected_keys = collect_if_small(
            inbox_df.select(*map(column, parent_key)).distinct()
        )
        latest_children = _resolve_latest_versions(
            joined, affected_keys, new_children, child_key, "_new_child"
        )
        latest_parents = _resolve_latest_versions(
            parents, affected_keys, new_parents, parent_key, "_new_parent"
        )
        salt = F.xxhash64(*map(column, child_key))
        joined_df = salted_lookup_join(
            latest_children, latest_parents.drop("version"), parent_key, salt
        )
        changed = joined_df.filter("_new_child OR _new_parent").drop(
            "_new_child", "_new_parent"
        )
        upsert(
            joined, changed.fillna({"has_parent": False}), MergeRule(tuple(child_key))
        )
        changed_parents = latest_parents.filter("_new_parent").drop("_new_parent")
        upsert(parents, changed_parents, MergeRule(tuple(parent_key)))
        clear(joined.inbox)

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["has_parent", *child_key], ["version"])

    images = child_images.unionByName(parent_images, allowMissingColumns=True)
    with through_inbox(joined, merge) as append_to_inbox:
        drain(
            images,
            checkpoint,
            lambda df, batch: append_to_inbox(deduplicate(df), batch),
        )


def append_distinct_messages(
    messages: DataFrame, decoder: Decoder, table: Table, checkpoint: str
) -> None:
    """Append decodable messages, deduplicating producer retries no matter how late they arrive.

    A retry has the same timestamp, key and value as the original. The table stores the timestamp
    and a key/value fingerprint, so no separate state is needed and only the days present in a
    batch have to be scanned.
    """
    hashes_sql = "concat(sha2(msg_value, 256), coalesce(sha2(msg_key, 256), ''))"
    derived_columns = {
        "fingerprint": F.expr(f"unhex(sha2({hashes_sql}, 256))"),
        "log_day": utc_day("log_time"),
    }
    dedup_key = ["log_time", "fingerprint"]

    def write_batch(df: DataFrame, batch: Batch) -> None:
        new_messages = filter_new_rows(
            table, df.withColumns(derived_columns), dedup_key
        )
        records = decoder.records(new_messages, keep=[*dedup_key, "log_day"]).drop(
            "writer_version"
        )
        append(table, records, ["log_day"], batch=batch)

    drain(messages, checkpoint, write_batch)


def _keep_latest_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each key's latest image per Arrow batch to reduce shuffle volume for hot keys."""
    for batch in batches:
        batch = batch.sort_by([(name, "descending") for name in DELIVERY_ORDER])
        keys = batch["key"].dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(keys, return_index=True)[1])


def _update_image_state(
    memory: dict, images: Iterable[list]
) -> Iterator[tuple[str, int]]:
    """Store each newer image of a key, yielding +1 for it and -1 for the image it replaces."""
    for key, image, *version in images:
        stored_version, stored_image = memory.get(key, ([], None))
        if version > stored_version:
            memory[key] = version, image
            yield image, 1
            if stored_image is not None:
                yield stored_image, -1


def _resolve_latest_versions(
    table: Table,
    affected_keys: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    is_new_column: str,
) -> DataFrame:
    """Return the latest version per key across the stored and ``incoming`` rows.

    ``is_new_column`` flags versions that are not yet in the table.
    If ``affected_keys`` is given, other stored rows are filtered out before the shuffle.
    """
    stored = table.read(incoming.schema).withColumn(is_new_column, F.lit(False))
    if affected_keys is not None:
        stored = null_safe_join(
            stored, F.broadcast(affected_keys), affected_keys.columns, "left_semi"
        )
    images = stored.union(incoming.withColumn(is_new_column, F.lit(True)))
    return latest_per_key(images, key, ["version", ~F.col(is_new_column)])


def _with_version(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop changes with a null key column and pack the log position into a ``version`` struct."""
    valid_changes = changes.dropna(subset=list(key))
    return valid_changes.withColumn("version", F.struct(*DELIVERY_ORDER)).drop(
        *DELIVERY_ORDER
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
