"""Table writer: applies a table's transforms to each batch, then appends or upserts it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from functools import partial
from types import MappingProxyType
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.concurrency import map_concurrently
from weirline.functions.names import column
from weirline.operators.dedup import latest_per_key
from weirline.operators.json_columns import infer_struct, parse_struct
from weirline.operators.merge import IS_DELETE_COLUMN, compute_net_changes
from weirline.operators.transforms import BUILT_IN, add_partition_column, load_transform
from weirline.settings import PARTITION_TRANSFORM_KEYS, InvalidSettings, TableSettings
from weirline.sinks.state import SLOT_COLUMN, Batch
from weirline.sinks.table import Table
from weirline.sinks.upserts import commit_upsert, merge_inbox, build_merge_rule
from weirline.sinks.writes import (
    StagedBatch,
    commit_append,
    align_to_table,
    stage,
    stage_each,
    normalize_partition_values,
)
from weirline.sources.log import LOG_ORDER, POSITION_COLUMNS

Stored = TypeVar("Stored")

DEFAULT_BATCHES_IN_FLIGHT = 8

_POSITION_ORDER = [POSITION_COLUMNS[name] for name in LOG_ORDER]


class TableWriter:
    """Writes batch or streaming data to the table configured in the settings.

    Transforms are resolved at construction, so an invalid name fails before any data is read.
    """

    def __init__(
        self, spark: SparkSession, settings: TableSettings, table: Table | None = None
    ):
        self.settings = settings
        self.table = table or Table(spark, settings.target_path)
        self._steps = [load_transform(name) for name in settings.transforms]
        transform_settings = dict(settings.transform_settings)
        if settings.time_column is not None:
            transform_settings |= {
                name: getattr(settings, name) for name in PARTITION_TRANSFORM_KEYS
            }
            if add_partition_column not in self._steps:
                self._steps.append(add_partition_column)
        self._step_settings = MappingProxyType(transform_settings)
        self.rule = build_merge_rule(settings)
        self._collected: list[Batch] = []

    @property
    def batches_in_flight(self) -> int:
        """The maximum number of batches that can be prepared concurrently.

        Struct inference depends on the previous batch, so it runs sequentially. Custom transforms
        may have the same dependency and also run sequentially unless configured otherwise.
        """
        settings = self.settings
        if "struct" in settings.json_columns.values():
            return 1
        if settings.batches_in_flight is not None:
            return settings.batches_in_flight
        return (
            DEFAULT_BATCHES_IN_FLIGHT
            if BUILT_IN.keys() >= set(settings.transforms)
            else 1
        )

    @property
    def shares_jobs(self) -> bool:
        """Whether ``prepare_each`` can be used instead of ``prepare``.

        Built-in transforms operate row by row. A custom transform or overridden ``prepare`` must
        process each batch separately, and an explicit ``batches_in_flight`` must not be exceeded.
        """
        uses_default_concurrency = (
            self.settings.batches_in_flight is None and self.batches_in_flight > 1
        )
        return uses_default_concurrency and type(self).prepare is TableWriter.prepare

    def write(
        self, df: DataFrame, batch: Batch = Batch(), *, deletes: DataFrame | None = None
    ) -> None:
        """Transform one batch, keep its latest row per key, and append or upsert it.

        ``deletes`` holds the primary keys and log positions of the batch's deletes. Rows without
        a log position are accepted as long as their keys are unique.
        """
        commit = self.prepare(df, batch, deletes=deletes)
        commit()
        self.flush()

    def prepare(
        self, df: DataFrame, batch: Batch = Batch(), *, deletes: DataFrame | None = None
    ) -> Callable[[], None]:
        """Transform and stage a batch without modifying the table, and return its commit callback.

        If several batches are merged at once, call ``flush`` after the last commit.
        """
        if self._has_applied(batch):
            return lambda: None
        df = normalize_partition_values(
            self.transform(df), self.settings.partition_columns
        )
        commit, staged = self._stage(self._deduplicate(df, deletes), stage)
        return partial(commit, staged, batch)

    def prepare_each(
        self, df: DataFrame, batches: Mapping[int, Batch]
    ) -> dict[int, Callable[[], None]]:
        """Prepare several bounded batches, identified by ``SLOT_COLUMN``, in one Spark write.

        Each batch still gets its own files and commit. Batches already applied are skipped.
        """
        slots = [
            slot for slot, batch in batches.items() if not self._has_applied(batch)
        ]
        if not slots:
            return {}
        df = normalize_partition_values(
            self.transform(df), self.settings.partition_columns
        )
        # With one task per batch, deduplication and the write share a single shuffle.
        df = self._deduplicate(
            df.repartitionById(max(batches) + 1, SLOT_COLUMN),
            None,
            within=[SLOT_COLUMN],
        )
        commit, staged = self._stage(df, partial(stage_each, slots=slots))
        return {slot: partial(commit, staged[slot], batches[slot]) for slot in slots}

    def flush(self) -> None:
        """Merge the batches buffered in the table's inbox, including any left by a crashed run."""
        if self.settings.write_mode == "upsert":
            last_batch = self._collected[-1] if self._collected else Batch()
            source_rows = (
                sum(batch.source_rows or 0 for batch in self._collected) or None
            )
            self._collected = []
            merge_inbox(
                self.table, self.rule, last_batch._replace(source_rows=source_rows)
            )

    def write_unless_empty(self, df: DataFrame, batch: Batch = Batch()) -> None:
        """Like ``write``, but an empty batch runs no transforms and creates no table or version."""
        source_rows = df.count()
        if source_rows:
            self.write(df, batch._replace(source_rows=source_rows))

    def write_batches(self, df: DataFrame, keep_batch_no: bool = False) -> None:
        """Split ``df`` by ``batch_no`` and write each batch, committing in ascending order."""

        def prepare_batch(count_row: Row) -> Callable[[], None]:
            batch = Batch(count_row["batch_no"], source_rows=count_row["count"])
            batch_df = df.filter(F.col("batch_no") == batch.batch_no)
            return self.prepare(
                batch_df if keep_batch_no else batch_df.drop("batch_no"), batch
            )

        batch_counts = sorted(df.groupBy("batch_no").count().collect())
        commits = map_concurrently(
            df.sparkSession, prepare_batch, batch_counts, self.batches_in_flight
        )
        with closing(commits):
            for commit in commits:
                commit()
        self.flush()

    def transform(self, df: DataFrame) -> DataFrame:
        """Parse JSON columns according to their modes, then apply the transforms in order."""
        for name, mode in self.settings.json_columns.items():
            if mode == "struct":
                df = self._parse_inferred(df, name)
            elif mode != "string":
                df = parse_struct(
                    df, name, StructType.fromDDL(mode), repeated_keys=True
                )
        for step in self._steps:
            df = step(df, self._step_settings)
        return df

    def check_columns(self, source_columns: Sequence[str]) -> None:
        """Raise ``InvalidSettings`` if the settings reference columns the batches will not have.

        Columns added by configured transforms are not known in advance, so any column used after
        those transforms is only validated at write time.
        """
        settings = self.settings
        available = {*source_columns, *POSITION_COLUMNS.values(), None}
        missing = set(settings.json_columns) - available
        if not settings.transforms:
            missing |= {settings.time_column} - available
            target_columns = {*source_columns, settings.partition_name, None}
            missing |= {*self.rule.newer_by, *settings.primary_keys} - target_columns
            missing |= set(settings.partition_columns) - target_columns
        if missing:
            raise InvalidSettings(
                [f"no column named {name}" for name in sorted(missing)]
            )

    def _has_applied(self, batch: Batch) -> bool:
        return self.table.has_applied(batch) or self.table.inbox.has_applied(batch)

    def _stage(
        self, df: DataFrame, stage_fn: Callable[..., Stored]
    ) -> tuple[Callable[[StagedBatch, Batch], None], Stored]:
        """Stage ``df`` and return the write mode's commit function with the staged result."""
        settings = self.settings
        table = self.table
        df = df.drop(*_POSITION_ORDER)
        stage_args = settings.partition_columns, settings.evolve_schema
        if settings.write_mode == "append":
            return partial(commit_append, table), stage_fn(table, df, *stage_args)
        if settings.merge_every_batches == 1 or not table.exists():
            return self._merge_now, stage_fn(table, df, *stage_args)
        _, df = align_to_table(table, df, *stage_args)
        return self._collect, stage_fn(table.inbox, df)

    def _merge_now(self, staged: StagedBatch, batch: Batch) -> None:
        self.flush()
        commit_upsert(self.table, staged, self.rule, batch)

    def _collect(self, staged: StagedBatch, batch: Batch) -> None:
        inbox = self.table.inbox
        if not staged.written.files:
            return
        # An update preserves target columns missing from the source, so only batches with the
        # same columns can be buffered together.
        if not self._collected or set(inbox.state().schema.names) != set(
            staged.schema.names
        ):
            self.flush()
        commit_append(inbox, staged, batch)
        self._collected.append(batch)
        if len(self._collected) == self.settings.merge_every_batches:
            self.flush()

    def _deduplicate(
        self, df: DataFrame, deletes: DataFrame | None, within: Sequence[str] = ()
    ) -> DataFrame:
        is_append = self.settings.write_mode == "append"
        keys = self.settings.primary_keys if is_append else self.rule.match_on
        keys = (*keys, *within) if keys else ()
        order_columns = [name for name in _POSITION_ORDER if name in df.columns]
        if self.rule.delete_on:
            df = df.withColumn(IS_DELETE_COLUMN, F.lit(False))
            if deletes is not None:
                tombstones_df = deletes.withColumn(IS_DELETE_COLUMN, F.lit(True))
                df = df.unionByName(tombstones_df, allowMissingColumns=True)
        if not order_columns:
            _require_unique_keys(df, keys)
            return df
        if is_append:
            return latest_per_key(df, keys, order_columns)
        return compute_net_changes(df, self.rule._replace(match_on=keys), order_columns)

    def _parse_inferred(self, df: DataFrame, column_name: str) -> DataFrame:
        """Parse JSON using the stored or inferred struct, keeping nonconforming values as text."""
        # These batches run sequentially and often come from a single file. Parsing costs far more
        # than the shuffle, so repartition to use all cores.
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        schema_source = self.table.inbox if self.table.inbox.count() else self.table
        state = schema_source.state()
        rescued_column = f"{column_name}_misfit"
        struct = (
            state.schema[column_name].dataType
            if state and column_name in state.schema.names
            else None
        )
        if struct is None or self.settings.evolve_schema:
            struct = infer_struct(df, column_name, struct)
        if struct is None:
            return df.withColumnRenamed(column_name, rescued_column)
        return parse_struct(df, column_name, struct, rescued_column)


def _require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    if keys:
        key_counts_df = df.groupBy(*map(column, keys)).agg(
            F.count("*").alias("_copies")
        )
        if not key_counts_df.filter("_copies > 1").isEmpty():
            raise ValueError(
                f"rows repeat in {list(keys)} and have no log position to order them"
            )
