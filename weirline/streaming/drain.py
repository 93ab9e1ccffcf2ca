"""Run a streaming query until all available data is processed, as a scheduled job does."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from weirline.session import bind_to_session, with_default_conf
from weirline.sinks.state import Batch

# Writes one batch of rows.
BatchHandler = Callable[[DataFrame, Batch], None]
# Runs the work that does not depend on earlier batches and returns a commit callback.
BatchPreparer = Callable[[DataFrame, Batch], Callable[[], None]]
# Prepares several batches, keyed by ``SLOT_COLUMN``, and returns their commit callbacks in order.
GroupPreparer = Callable[[DataFrame, Mapping[int, Batch]], list[Callable[[], None]]]


def defer_to_commit(handler: BatchHandler) -> BatchPreparer:
    """Wrap ``handler`` in a preparer that defers all work until commit time."""
    return lambda df, batch: partial(handler, df, batch)


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Process and checkpoint every available micro-batch with ``handler``, then return.

    If a batch fails, the handler's original exception is raised, and the next run retries that
    batch first with the same ``Batch``. ``defaults`` are Spark SQL settings for this stream.
    """
    spark, errors = stream_df.sparkSession, []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            # Rebind to the caller's session. A streaming query has its own session, which would
            # recompile generated code and start new Python workers on every run.
            handler(
                bind_to_session(spark, batch_df), Batch(batch_id, stream_id, batch_id)
            )
        except Exception as error:
            errors.append(error)
            raise

    writer = with_default_conf(stream_df, defaults or {}).writeStream.foreachBatch(
        process_batch
    )
    query = writer.trigger(availableNow=True).start(
        outputMode=output_mode, checkpointLocation=checkpoint_path
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from errors[0].__cause__
        raise
    finally:
        query.stop()
