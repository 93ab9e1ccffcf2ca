import json
import random
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, list_data_files, create_df, get_executed_plan
from weirline import Table, TableSettings, TableWriter
from weirline.operators.evolution import IncompatibleSchema
from weirline.sinks import writes
from weirline.sinks.state import Batch
from weirline.sources.listing import read_from_manifests

ORDERS_SCHEMA = "order_id int, status string, dt string"
POSITION_SCHEMA = "_kafka_partition int, _kafka_offset bigint, _kafka_timestamp bigint"
MON = "2026-03-23"
TUE = "2026-03-24"
WED = "2026-03-25"
UPSERT_SETTINGS = {"write_mode": "upsert", "primary_keys": ["order_id"]}


@pytest.fixture
def writer(spark, tmp_path):
    def make_writer(**settings):
        settings = {
            "target_path": str(tmp_path / "my [table]"),
            "partition_columns": ["dt"],
        } | settings
        return TableWriter(spark, TableSettings(**settings))

    return make_writer


def collect_history(table):
    columns = [
        "operation",
        "rows_inserted",
        "rows_updated",
        "rows_copied",
        "table_rows",
    ]
    return [
        row[1:]
        for row in sorted(table.history().select("table_version", *columns).collect())
    ]


def test_append_adds_rows_and_preserves_existing_files(spark, writer):
    writer().write(create_df(spark, ORDERS_SCHEMA, (1, "opened", MON), (1, None, MON)))
    initial_files = list_data_files(writer().table)
    writer().write(
        create_df(
            spark, f"{ORDERS_SCHEMA}, {POSITION_SCHEMA}", (1, "opened", MON, 0, 5, 0)
        )
    )
    table = writer().table
    assert table.read().dtypes == [
        ("order_id", "int"),
        ("status", "string"),
        ("dt", "string"),
    ]
    assert as_multiset(table.read()) == as_multiset(
        [(1, "opened", MON), (1, "opened", MON), (1, None, MON)]
    )
    assert initial_files < list_data_files(table)
    assert collect_history(table) == [("WRITE", 2, 0, 0, 2), ("WRITE", 1, 0, 0, 3)]


def test_keyed_append_keeps_latest_by_offset_then_timestamp_then_partition(
    spark, writer
):
    rows = [
        *[(1, "lower offset", MON, 9, 1, 9, 0), (1, "kept", TUE, 0, 2, 0, 0)],
        *[(2, "earlier", MON, 9, 3, 1, 0), (2, "kept", MON, 0, 3, 2, 0)],
        *[(None, "lower partition", MON, 0, 4, 1, 0), (None, "kept", MON, 1, 4, 1, 0)],
        (1, "kept", MON, 0, 0, 0, 7),
    ]
    keyed_writer = writer(primary_keys=["order_id", "_rank"])
    keyed_writer.write(
        create_df(spark, f"{ORDERS_SCHEMA}, {POSITION_SCHEMA}, _rank int", *rows)
    )
    assert as_multiset(keyed_writer.table.read()) == as_multiset(
        (*r[:3], r[-1]) for r in rows if r[1] == "kept"
    )


@pytest.mark.parametrize("settings", [{}, UPSERT_SETTINGS])
def test_empty_write_creates_table_then_is_noop(spark, writer, settings):
    for _ in range(2):
        writer(**settings).write(create_df(spark, ORDERS_SCHEMA))
    table = writer().table
    assert (table.read().columns, table.read().count()) == (
        ["order_id", "status", "dt"],
        0,
    )
    assert table.state().version == 0


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(spark, writer):
    orders_writer = writer(**UPSERT_SETTINGS)
    orders_writer.write(
        create_df(
            spark,
            ORDERS_SCHEMA,
            (1, "opened", MON),
            (2, "opened", MON),
            (3, "opened", TUE),
        )
    )
    untouched_files = {
        path for path in list_data_files(orders_writer.table) if TUE in path
    }
    for _ in range(2):
        orders_writer.write(
            create_df(spark, ORDERS_SCHEMA, (1, None, MON), (2, "paid", WED))
        )
    expected = [
        (1, None, MON),
        (2, "opened", MON),
        (3, "opened", TUE),
        (2, "paid", WED),
    ]
    assert as_multiset(orders_writer.table.read()) == as_multiset(expected)
    assert untouched_files and untouched_files < list_data_files(orders_writer.table)
    expected_history = [
        ("WRITE", 3, 0, 0, 3),
        ("MERGE", 1, 1, 1, 4),
        ("MERGE", 0, 2, 1, 4),
    ]
    assert collect_history(orders_writer.table) == expected_history


def test_rejects_duplicate_keys_without_log_position(spark, writer):
    with pytest.raises(ValueError, match="no log position"):
        writer(**UPSERT_SETTINGS).write(
            create_df(spark, ORDERS_SCHEMA, (1, "opened", MON), (1, "paid", MON))
        )
    assert not writer().table.exists()


def test_batch_writes_are_idempotent_per_stream(spark, writer):
    for stream_id in ("first", "first", "second"):
        writer().write(
            create_df(spark, ORDERS_SCHEMA, (1, stream_id, MON)), Batch(0, stream_id, 0)
        )
    assert as_multiset(writer().table.read()) == as_multiset(
        [(1, "first", MON), (1, "second", MON)]
    )


@pytest.mark.parametrize("merge_every", [1, 9])
def test_merge_preserves_special_characters_in_column_names_and_partition_values(
    spark, writer, merge_every
):
    schema = "`order.id` int, `a``b` map<string, int>, `the day` string, born date, seen timestamp"
    days = ["007", "a/b=c%41", "{x}, [y]*?", " ", "Zürich: #1", None]
    temporal_values = (date(2026, 3, 23), datetime(2026, 3, 23, 10, 0, 0, 500))
    orders_writer = writer(
        write_mode="upsert",
        primary_keys=["order.id"],
        partition_columns=["the day", "born", "seen"],
        merge_every_batches=merge_every,
    )
    orders_writer.write(
        create_df(
            spark, schema, *((1, {"n": 1}, day, *temporal_values) for day in days)
        )
    )
    orders_writer.write(
        create_df(
            spark, schema, *((1, {"n": 2}, day or "", *temporal_values) for day in days)
        )
    )
    assert as_multiset(orders_writer.table.read()) == as_multiset(
        (1, {"n": 2}, day, *temporal_values) for day in days
    )


def test_enforces_partition_columns_from_first_write(spark, writer):
    writer().write(create_df(spark, ORDERS_SCHEMA))
    with pytest.raises(ValueError, match="partitioned by"):
        writer(partition_columns=["status"]).write(create_df(spark, ORDERS_SCHEMA))
    with pytest.raises(ValueError, match="lack the partition columns"):
        writer().write(create_df(spark, "order_id int"))


def test_append_evolves_schema_without_rewriting_files(spark, writer):
    narrow_schema = "id int, ratio float, price decimal(5,1), coupon string, dt string"
    writer().write(
        create_df(spark, narrow_schema, (1, 0.5, Decimal("1.5"), "TEN", MON))
    )
    initial_files = list_data_files(writer().table)
    widened_schema = (
        "id bigint, ratio double, price decimal(20,2), dt string, tier string"
    )
    writer().write(
        create_df(spark, widened_schema, (2**40, 0.1, Decimal("0.25"), MON, "gold"))
    )
    with pytest.raises(IncompatibleSchema, match="'id'"):
        writer().write(create_df(spark, "id string, dt string", ("3", MON)))
    assert initial_files < list_data_files(writer().table)
    assert as_multiset(writer().table.read()) == as_multiset(
        [
            (1, 0.5, Decimal("1.5"), "TEN", MON, None),
            (2**40, 0.1, Decimal("0.25"), None, MON, "gold"),
        ]
    )


@pytest.mark.parametrize("merge_every", [1, 9])
def test_upsert_applies_nulls_but_preserves_columns_missing_from_batch(
    spark, writer, merge_every
):
    orders_writer = writer(**UPSERT_SETTINGS, merge_every_batches=merge_every)
    orders_writer.write(
        create_df(spark, ORDERS_SCHEMA, (1, "opened", MON), (3, "opened", TUE))
    )
    orders_writer.prepare(
        create_df(spark, f"{ORDERS_SCHEMA}, coupon string", (1, "paid", MON, "TEN"))
    )()
    orders_writer.write(
        create_df(
            spark,
            f"{ORDERS_SCHEMA}, amount double",
            (1, None, MON, 2.5),
            (2, None, MON, 1.0),
        )
    )
    expected = [
        (1, None, MON, "TEN", 2.5),
        (2, None, MON, None, 1.0),
        (3, "opened", TUE, None, None),
    ]
    assert as_multiset(writer().table.read()) == as_multiset(expected)


def test_ignores_new_columns_when_schema_evolution_is_disabled(spark, writer):
    orders_writer = writer(**UPSERT_SETTINGS, evolve_schema=False)
    orders_writer.write(create_df(spark, ORDERS_SCHEMA, (1, "opened", MON)))
    orders_writer.write(
        create_df(
            spark,
            f"{ORDERS_SCHEMA}, amount double",
            (1, "paid", MON, 1.0),
            (2, None, MON, 2.0),
        )
    )
    assert as_multiset(orders_writer.table.read()) == as_multiset(
        [(1, "paid", MON), (2, None, MON)]
    )


@pytest.mark.parametrize(
    "variant", [{}, {"match_partitions": False}, {"apply_deletes": True}]
)
def test_merge_rewrites_only_matched_files_and_reads_do_not_shuffle(
    spark, writer, variant
):
    one_row_per_file_session = spark.newSession()
    one_row_per_file_session.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    rows = [(1, "opened", MON), (2, "opened", MON), (4, "opened", TUE)]
    writer(**UPSERT_SETTINGS, **variant).write(
        create_df(one_row_per_file_session, ORDERS_SCHEMA, *rows)
    )
    orders_writer = writer(**UPSERT_SETTINGS, **variant, merge_every_batches=9)
    initial_key_files = set(
        orders_writer.table.read().selectExpr("order_id", "input_file_name()").collect()
    )
    orders_writer.write(
        create_df(spark, ORDERS_SCHEMA, (2, "paid", MON), (3, "opened", MON))
    )
    table = writer().table
    unchanged_key_files = initial_key_files & set(
        table.read().selectExpr("order_id", "input_file_name()").collect()
    )
    assert unchanged_key_files == {
        (key, file)
        for key, file in initial_key_files
        if file != dict(initial_key_files)[2]
    }
    assert as_multiset(table.read()) == as_multiset(
        [rows[0], (2, "paid", MON), (3, "opened", MON), rows[2]]
    )
    assert "Exchange" not in get_executed_plan(table.read())


def test_external_tools_can_read_merged_table_from_manifest(spark, writer, tmp_path):
    orders_writer = writer(**UPSERT_SETTINGS, target_path=str(tmp_path))
    orders_writer.write(
        create_df(spark, ORDERS_SCHEMA, (1, "opened", MON), (2, "opened", MON))
    )
    orders_writer.write(
        create_df(spark, ORDERS_SCHEMA, (1, "paid", MON), (3, "opened", TUE))
    )
    orders_writer.prepare(create_df(spark, ORDERS_SCHEMA, (4, "never committed", MON)))
    (manifest_path,) = json.loads(max(tmp_path.glob("_history/0*.json")).read_text())[
        "file_lists"
    ]
    entries = map(json.loads, (tmp_path / manifest_path).read_text().splitlines())
    files = [f"{tmp_path}/data/{entry['path']}" for entry in entries]
    expected = as_multiset([(1, "paid"), (2, "opened"), (3, "opened")])
    assert as_multiset(spark.read.parquet(*files)) == expected
    assert (
        as_multiset(duckdb.read_parquet(files).select("order_id", "status").fetchall())
        == expected
    )
    assert as_multiset(read_from_manifests(spark, str(tmp_path))) == as_multiset(
        orders_writer.table.read()
    )


def test_inbox_batches_are_merged_exactly_once_after_crash(spark, writer, monkeypatch):
    def simulate_crash(table):
        raise InterruptedError

    orders_writer = writer(**UPSERT_SETTINGS, merge_every_batches=9)
    for sequence, status in enumerate(["opened", "paid", "packed"]):
        orders_writer.prepare(
            create_df(spark, ORDERS_SCHEMA, (1, status, MON)), Batch(0, "s", sequence)
        )()
    assert as_multiset(orders_writer.table.read()) == as_multiset([(1, "opened", MON)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("weirline.sinks.upserts.clear", simulate_crash)
        orders_writer.flush()
    restarted_writer = writer(**UPSERT_SETTINGS, merge_every_batches=9)
    restarted_writer.write(
        create_df(spark, ORDERS_SCHEMA, (1, "redone", MON)), Batch(0, "s", 2)
    )
    assert as_multiset(restarted_writer.table.read()) == as_multiset(
        [(1, "packed", MON)]
    )
    assert collect_history(restarted_writer.table) == [
        ("WRITE", 1, 0, 0, 1),
        ("MERGE", 0, 1, 0, 1),
    ]
    assert restarted_writer.table.inbox.count() == 0


@pytest.mark.parametrize("merge_every", [1, 9])
@pytest.mark.parametrize(
    "variant",
    [
        {"match_partitions": False},
        {"apply_deletes": True},
        {"apply_deletes": True, "newer_by": "revision"},
    ],
    ids=str,
)
@pytest.mark.parametrize("stored_rows", [0, 12])
def test_batched_upserts_match_sequentially_applied_changes(
    spark, writer, stored_rows, variant, merge_every
):
    rng = random.Random(3)
    schema = "order_id int, dt string, revision int, note int"

    def make_random_row(note):
        return (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, MON]),
            rng.choice([None, 1, 2]),
            note,
        )

    expected = [make_random_row(-1) for _ in range(stored_rows)]
    writer().write_unless_empty(create_df(spark, schema, *expected))
    orders_writer = writer(
        **UPSERT_SETTINGS, **variant, merge_every_batches=merge_every
    )
    merge_key_length = 2 if variant.get("match_partitions", True) else 1
    for start_offset in range(0, 30, 10):
        rows, deletes = [], []
        for offset in range(start_offset, start_offset + 10):
            new = make_random_row(offset)
            if variant.get("apply_deletes") and rng.random() < 0.15:
                deletes.append((new[0], 0, offset, 0))
                expected = [old for old in expected if old[0] != new[0]]
                continue
            rows.append((*new, 0, offset, 0))
            matched = [
                old
                for old in expected
                if old[:merge_key_length] == new[:merge_key_length]
            ]
            newer = [
                old
                for old in matched
                if "newer_by" in variant and (old[2] or 0) > (new[2] or 0)
            ]
            expected = [
                new if old in matched and old not in newer else old for old in expected
            ]
            expected += [] if matched else [new]
        commit = orders_writer.prepare(
            create_df(spark, f"{schema}, {POSITION_SCHEMA}", *rows),
            deletes=create_df(spark, f"order_id int, {POSITION_SCHEMA}", *deletes),
        )
        commit()
    orders_writer.flush()
    table = writer().table
    assert (as_multiset(table.read()), table.count()) == (
        as_multiset(expected),
        len(expected),
    )


def test_manifest_count_stays_bounded_across_writes(spark, writer, monkeypatch):
    monkeypatch.setattr("weirline.sinks.table.MAX_FILE_LISTS", 2)
    rows = [
        (1, "opened", MON),
        (2, "opened", TUE),
        (3, "opened", WED),
        (1, "paid", MON),
    ]
    for row in rows:
        writer(**UPSERT_SETTINGS).write(create_df(spark, ORDERS_SCHEMA, row))
        assert len(writer().table.state().file_lists) <= 2
    assert as_multiset(writer().table.read()) == as_multiset(rows[1:])


def test_replace_partitions_can_empty_a_partition_and_preserves_others(spark, writer):
    writer().write(
        create_df(
            spark, ORDERS_SCHEMA, (1, "old", MON), (2, "old", TUE), (3, "old", None)
        )
    )
    table = writer().table
    untouched_files = {path for path in list_data_files(table) if TUE in path}
    replacement_df = create_df(spark, ORDERS_SCHEMA, (4, "new", None), (5, "new", TUE))
    writes.replace_partitions(table, replacement_df, [(MON,), (None,)])
    assert as_multiset(table.read()) == as_multiset([(2, "old", TUE), (4, "new", None)])
    assert untouched_files < list_data_files(table) and table.count() == 2


def test_reads_prune_partitions_and_columns(spark, writer):
    writer().write(
        create_df(spark, ORDERS_SCHEMA, (1, "opened", MON), (2, "opened", TUE))
    )
    pruned_df = writer().table.read().filter(F.col("dt") == MON).select("order_id")
    assert "ReadSchema: struct<order_id:int>" in get_executed_plan(pruned_df)
    scan_node = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numFiles").value() == 1
    assert len(writer().table.read(partitions=f"dt < '{TUE}'").inputFiles()) == 1


def test_concurrent_writer_cannot_overwrite_committed_version(spark, writer):
    writer().write(create_df(spark, ORDERS_SCHEMA))
    table = writer().table
    state = table.state()
    staged = writes.stage(
        table, create_df(spark, ORDERS_SCHEMA, (1, "late", MON)), ["dt"]
    )
    writer().write(create_df(spark, ORDERS_SCHEMA, (2, "first", MON)))
    with pytest.raises(FileExistsError):
        table.commit(state, "WRITE", staged.written)
    assert as_multiset(table.read()) == as_multiset([(2, "first", MON)])


def test_missing_table_is_empty_and_requires_schema_to_read(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"))
    assert (
        table.count(),
        table.history().count(),
        table.read(ORDERS_SCHEMA).count(),
    ) == (0, 0, 0)
    with pytest.raises(FileNotFoundError):
        table.read()
