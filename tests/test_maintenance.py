import os
import shutil
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, list_data_files, create_df
from weirline import Table, TableSettings
from weirline.operators.merge import MergeRule
from weirline.sinks.maintenance import compact, maintain, vacuum
from weirline.sinks.repairs import (
    merge_renamed_column,
    move_misplaced_rows,
    remove_duplicates,
)
from weirline.sinks.table import DamagedTable
from weirline.sinks.upserts import upsert
from weirline.sinks.writes import append

TABLE_SCHEMA = "id bigint, note string, dt string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def add(table, *rows):
    append(table, create_df(table.spark, TABLE_SCHEMA, *rows), ["dt"])


def list_partition_files(table, day):
    return {path for path in list_data_files(table) if f"dt={day}/" in path}


def make_table_settings(table, **settings):
    return TableSettings(
        target_path=table.folder.uri, partition_columns=["dt"], **settings
    )


def test_compaction_merges_small_files_once_and_preserves_rows(table):
    add(table, (1, "a", "mon"), (1, "a", None), (2, "b", "tue"))
    add(table, (1, "a", "mon"), (3, None, None))
    rows_before = as_multiset(table.read())
    tue_files = list_partition_files(table, "tue")
    maintain(table, make_table_settings(table, optimize_after_write=False))
    assert len(list_data_files(table)) == 5
    for _ in range(2):
        assert maintain(table, make_table_settings(table)) is None
    assert (
        as_multiset(table.read()) == rows_before
        and list_partition_files(table, "tue") == tue_files
    )
    assert as_multiset(table.partitions().drop("size_bytes")) == as_multiset(
        [("mon", 1), ("tue", 1), (None, 1)]
    )
    assert table.state().version == 2


def test_compaction_splits_large_partition_of_identical_rows_across_tasks(spark, table):
    for _ in range(4):
        append(table, spark.range(20_000).selectExpr("1 AS id", "'mon' AS dt"), ["dt"])
    compact(table, target_bytes=table.partitions().first().size_bytes // 2 + 1)
    assert (len(list_data_files(table)), table.read().count()) == (2, 80_000)


def test_compaction_is_not_committed_on_row_count_mismatch(table, monkeypatch):
    add(table, (1, "a", "mon"))
    add(table, (2, "b", "mon"))
    original_store = table.store
    monkeypatch.setattr(
        table, "store", lambda state, df: original_store(state, df.filter("id = 1"))
    )
    with pytest.raises(DamagedTable, match="-1 rows"):
        compact(table)
    assert table.read().count() == 2


def test_read_raises_on_missing_data_file(spark, table, tmp_path):
    append(table, spark.range(10, numPartitions=2))
    next(tmp_path.rglob("*.parquet")).unlink()
    with pytest.raises(DamagedTable, match="lost a data file"):
        table.read()


def test_small_upserts_rewrite_only_the_affected_file(spark, table):
    append(table, spark.range(5_000, numPartitions=5).selectExpr("id", "'old' AS note"))
    files_before = list_data_files(table)
    for note in ("first", "second"):
        upsert(
            table,
            create_df(spark, "id bigint, note string", (1, note)),
            MergeRule(("id",)),
        )
    assert len(files_before & list_data_files(table)) == 4
    assert as_multiset(table.read().filter("id = 1")) == as_multiset([(1, "second")])
    assert table.count() == table.read().count() == 5_000


def test_vacuum_lists_expired_files_and_deletes_only_those_from_current_run(
    spark, table, tmp_path
):
    def backdate_file(path, hours):
        os.utime(path, (time.time() - hours * 3600,) * 2)

    add(Table(spark, table.folder.uri), (0, "a", "a%41 b/c"))
    (previous_run_file,) = tmp_path.rglob("*.parquet")
    add(table, (1, "a", "a%41 b/c"))
    replaced_files = set(tmp_path.rglob("*.parquet"))
    partition_dir = previous_run_file.parent
    compact(table)
    (partition_dir / "empty.parquet").touch()
    for path in tmp_path.rglob("*.parquet"):
        backdate_file(path, 1000)
    for hours in (167, 169):
        backdate_file(
            shutil.copy(previous_run_file, partition_dir / f"stray-{hours}.parquet"),
            hours,
        )
    all_files = set(tmp_path.rglob("*.parquet"))

    expired_df = maintain(
        table, make_table_settings(table, vacuum_enabled=True)
    ).select("uri", "reason")
    orphan_uris = [
        f"file:{partition_dir}/{name}.parquet" for name in ("empty", "stray-169")
    ]
    assert as_multiset(expired_df) == as_multiset(
        (uri, "never_committed") for uri in orphan_uris
    )
    assert all(path.exists() for path in all_files)

    after_retention_df = vacuum(table, now=datetime.now(UTC) + timedelta(hours=169))
    removed_df = after_retention_df.filter("reason = 'removed'").select(
        "uri", "deleted"
    )
    assert as_multiset(removed_df) == as_multiset(
        (f"file:{path}", path != previous_run_file) for path in replaced_files
    )
    assert {path for path in all_files if not path.exists()} == replaced_files - {
        previous_run_file
    }
    assert after_retention_df.count() == 5 and table.read().count() == 2


def test_maintenance_is_noop_when_table_does_not_exist(table, tmp_path):
    assert maintain(table, make_table_settings(table, vacuum_enabled=True)) is None
    assert not list(tmp_path.iterdir())


def test_remove_duplicates_rewrites_only_affected_partitions(table):
    add(table, (1, "a", "mon"), (1, "b", "mon"), (1, None, "mon"), (1, "a", "tue"))
    unaffected_files = list_partition_files(table, "tue")
    assert as_multiset(remove_duplicates(table, ["id"], ["note"])) == as_multiset(
        [(1, "mon", 3)]
    )
    assert remove_duplicates(table, ["id"], ["note"]).isEmpty()
    assert as_multiset(table.read()) == as_multiset([(1, "b", "mon"), (1, "a", "tue")])
    assert (
        list_partition_files(table, "tue"),
        table.count(),
        table.state().version,
    ) == (unaffected_files, 2, 1)


def test_misplaced_rows_are_moved_and_record_their_original_partition(table):
    add(table, (1, "tue", "mon"), (2, None, "mon"), (3, "tue", None), (4, "tue", "tue"))
    for _ in range(2):
        move_misplaced_rows(table, "dt", F.col("note"))
    assert as_multiset(
        table.read().select("id", "dt", "old_dt", "moved")
    ) == as_multiset(
        [
            (1, "tue", "mon", True),
            (2, None, "mon", True),
            (3, "tue", None, True),
            (4, "tue", None, None),
        ]
    )
    assert not list_partition_files(table, "mon") and table.state().version == 1


def test_merge_renamed_column_fills_only_nulls_and_is_idempotent(spark, table):
    add(table, (1, "old", "mon"))
    both_columns_df = create_df(
        spark,
        f"{TABLE_SCHEMA}, remark string",
        (2, "old", "mon", ""),
        (3, None, "tue", "new"),
    )
    append(table, both_columns_df, ["dt"])
    unaffected_files = list_partition_files(table, "tue")
    for _ in range(2):
        merge_renamed_column(table, old="note", new="remark")
    assert as_multiset(table.read()) == as_multiset(
        [(1, "mon", "old"), (2, "mon", ""), (3, "tue", "new")]
    )
    assert (
        list_partition_files(table, "tue") == unaffected_files
        and table.state().version == 2
    )
