"""SparkSession helpers for CLI commands, local mode and per-query configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINTING_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"
# Without its native library, Hadoop forks a process for every local file it creates or renames,
# which costs more than writing a small batch. These settings reduce the number of forks.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_CHECKPOINTING_PACKAGE}.FileSystemBasedCheckpointFileManager"
    ),
}


@contextmanager
def command_session(name: str) -> Iterator[SparkSession]:
    """Yield the active session, or create one with the Spark UI disabled and stop it on exit."""
    if (active_session := SparkSession.getActiveSession()) is not None:
        yield active_session
        return
    builder = SparkSession.builder.appName(f"weirline-{name}").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        yield spark


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for experiments and tests. Clusters provide their own session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Let streams share generated code and Python workers to avoid per-stream startup costs.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Per-file overhead dominates small writes, so avoid coalescing them into a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Listing local files on the driver is faster than launching a Spark job to list them.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("weirline")
    return builder.config(
        map={**defaults, **_LOCAL_CHECKPOINT_CONF, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_defaults(uri: str) -> Mapping[str, str]:
    """Return the default SQL settings for a stream whose checkpoint location is ``uri``."""
    return _LOCAL_CHECKPOINT_CONF if uri.startswith("file:") else {}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.range(0).filter("false").select().to(schema.toNullable())


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame from a sibling session to ``spark``."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def with_default_conf(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Apply ``defaults`` for any unset SQL settings by binding ``df`` to a cloned session.

    The original session is not modified, so queries in other threads are not affected.
    """
    spark = df.sparkSession
    if all(spark.conf.get(name, None) is not None for name in defaults):
        return df
    return bind_to_session(
        _clone_session(spark, frozenset({**defaults, **spark.conf.getAll}.items())), df
    )


@lru_cache(maxsize=16)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    cloned_session = spark.newSession()
    for name, value in settings:
        if cloned_session.conf.isModifiable(name) or name in _LOCAL_CHECKPOINT_CONF:
            cloned_session.conf.set(name, value)
    return cloned_session
