"""Streaming event-time sessionization that never drops late events.

Spark's built-in session windows require a watermark and drop events older than it. This module
keeps each owner's sessions in keyed state, so a late event can extend a session or merge two.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column
from weirline.functions.times import MINUTE
from weirline.operators.merge import IS_DELETE_COLUMN, MergeRule
from weirline.sinks.table import Table
from weirline.sinks.upserts import merge_inbox
from weirline.streaming.keyed import (
    drain_updates,
    serialize_columns,
    state_group,
    deserialize_columns,
    apply_with_state,
)
from weirline.streaming.views import through_inbox

SESSION_GAP_SECONDS = 30 * MINUTE


def keep_sessions(
    events: DataFrame,
    sessions: Table,
    checkpoint: str,
    *,
    owner: str,
    time_column: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> None:
    """Maintain sessions per ``owner``: ``session_start``, ``session_end`` and an ``events`` count.

    An inactivity gap of at least ``gap_seconds`` starts a new session. Events are deduplicated
    on all columns.
    """
    gap = gap_seconds * 1_000_000
    merge_key = (owner, "session_start")
    deduplicated = events.dropna(subset=[owner, time_column]).dropDuplicates()
    event_times = deduplicated.select(
        state_group(events, owner),
        serialize_columns(owner).alias("owner"),
        F.unix_micros(column(time_column)).alias("at"),
    )
    spans = event_times.mapInArrow(
        partial(_preaggregate_events, gap),
        "group long, owner string, first long, last long, events long",
    )
    changes = apply_with_state(
        spans,
        partial(_update_sessions, gap),
        "owner string, first long, last long, events long",
    )
    changes = changes.withColumn(
        "owner", deserialize_columns("owner", events.select(column(owner)).schema)
    )
    changes = changes.select(
        "owner.*",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        "events",
        (F.col("events") == 0).alias(IS_DELETE_COLUMN),
    )
    merge = partial(merge_inbox, sessions, MergeRule(merge_key, delete_on=merge_key))
    with through_inbox(sessions, merge) as append_to_inbox:
        drain_updates(changes, checkpoint, append_to_inbox)


def _preaggregate_events(
    gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate events into gap-sized time buckets to reduce shuffle volume for hot keys.

    An owner's events within one bucket always belong to the same session.
    """
    for batch in batches:
        bucketed = pa.table(batch).append_column(
            "slot", pa.array(batch["at"].to_numpy() // gap)
        )
        aggregations = [("at", "min"), ("at", "max"), ("at", "count")]
        spans = (
            bucketed.group_by(["group", "owner", "slot"])
            .aggregate(aggregations)
            .drop("slot")
        )
        yield from spans.rename_columns(
            ["group", "owner", "first", "last", "events"]
        ).to_batches()


def _update_sessions(gap: int, memory: dict, spans: Iterable[list]) -> Iterator[tuple]:
    """Merge spans into state. Yield new and updated sessions, and superseded ones with 0 events."""
    spans_by_owner = defaultdict(list)
    for owner, *span in spans:
        spans_by_owner[owner].append(span)
    for owner, new_spans in spans_by_owner.items():
        existing, merged = {span[0]: span for span in memory.get(owner, [])}, []
        for start, end, event_count in sorted([*existing.values(), *new_spans]):
            if merged and start - merged[-1][1] < gap:
                merged[-1][1:] = max(merged[-1][1], end), merged[-1][2] + event_count
            else:
                merged.append([start, end, event_count])
        memory[owner] = merged
        yield from (
            (owner, *span) for span in merged if existing.pop(span[0], None) != span
        )
        yield from ((owner, start, end, 0) for start, end, _ in existing.values())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
