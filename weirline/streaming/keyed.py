"""Stateful streaming helpers that keep per-key state in Spark's state store.

Late rows must always be processed, so there is no watermark and state grows with the number of
keys. State is stored in RocksDB, and each batch reads and writes only the state of its own keys.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StructType

from weirline.functions.names import column
from weirline.sinks.state import Batch
from weirline.storage import cached
from weirline.streaming.drain import BatchHandler, drain

# Takes a group's state, which it may mutate, and the group's new rows. Yields output rows.
StateUpdateFn = Callable[[dict, Iterable[list]], Iterable[tuple]]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
# Integer keys that differ only in this many low bits share a state row and a Python call.
# Reading and writing a full row then costs about as much as the call itself.
_STATE_GROUP_BITS = 10


def state_group(df: DataFrame, key: str) -> Column:
    """Return the ``group`` column, which buckets up to 1,024 adjacent keys into one state row."""
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    group = (
        F.shiftright(column(key), _STATE_GROUP_BITS)
        if is_integral
        else F.xxhash64(column(key))
    )
    return group.cast("long").alias("group")


def serialize_columns(*names: str) -> Column:
    """Serialize columns to JSON so they pass through pandas and the state store losslessly."""
    return F.to_json(F.struct(*map(column, names)), _JSON_OPTIONS)


def deserialize_columns(json_column: str, schema: StructType) -> Column:
    return F.from_json(json_column, schema, _JSON_OPTIONS)


def apply_with_state(
    df: DataFrame, update_fn: StateUpdateFn, output_schema: str
) -> DataFrame:
    """Apply ``update_fn`` to each ``group`` in a micro-batch. Its state must be JSON-serializable.

    ``group`` must be the first column. ``update_fn`` receives the remaining columns, which must be
    non-null strings or integers.
    """
    output_columns = StructType.fromDDL(output_schema).names

    def update_group(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        state_data = json.loads(state.get[0]) if state.exists else {}
        input_rows = (row[1:] for pdf in pdfs for row in pdf.to_numpy(object).tolist())
        results = list(update_fn(state_data, input_rows))
        state.update((json.dumps(state_data),))
        if results:
            yield pd.DataFrame(results, columns=output_columns, dtype=object)

    return df.groupBy("group").applyInPandasWithState(
        update_group,
        output_schema,
        "memory string",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def drain_updates(updates: DataFrame, checkpoint: str, handler: BatchHandler) -> None:
    """Run ``drain`` on a stateful stream in update mode, skipping ``handler`` for empty batches."""

    def process_batch(df: DataFrame, batch: Batch) -> None:
        # Spark persists state only as the rows are consumed, even when a batch is retried.
        with cached(df):
            if df.count():
                handler(df, batch)

    cores = updates.sparkSession.sparkContext.defaultParallelism
    defaults = _ROCKSDB_CONF | {"spark.sql.shuffle.partitions": str(cores)}
    drain(updates, checkpoint, process_batch, "update", defaults)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
