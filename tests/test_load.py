"""End-to-end tests for topic loads. All messages, including corrupt ones, are synthetic."""

import io
import json
from datetime import datetime
from urllib.error import HTTPError

import pytest

from tests.plain_avro import encode_framed, record_schema
from tests.support import write_parquet_file, as_multiset, create_df
from weirline import BadMessage, JobSettings, Table, TopicLoad
from weirline.cli import load_command, maintain_command, replay_command
from weirline.operators.decode import Decoder
from weirline.operators.ordering import offset_blocks
from weirline.plans.recovery import (
    AFTER_WRITE,
    BEFORE_WRITE,
    INSIDE_WRITE,
    CrashingWriter,
    InjectedFailure,
)
from weirline.sinks.topic import publish
from weirline.sources import registry
from weirline.sources.log import LOG_SCHEMA, from_kafka_columns, read_log, stream_log
from weirline.sources.offsets import OFFSETS_SCHEMA
from weirline.streaming import load, segments
from weirline.streaming.archive import archive_log, read_archive
from weirline.streaming.batching import split_by_size, split_by_offset_range
from weirline.streaming.load import RunReport
from weirline.streaming.resume import ResumedJob

ORDER_SCHEMA = record_schema(
    "Order", order_id="int", status="string", updated_at="string"
)
ORDER_SCHEMA_V2 = record_schema(
    "Order",
    order_id="long",
    status="string",
    updated_at="string",
    via=("string", "web"),
)
NOON = datetime(2026, 3, 27, 12)
UPSERT_SETTINGS = {"write_mode": "upsert", "primary_keys": ["order_id"]}


def make_order_message(
    offset, order_id, status="opened", at="2026-03-27 10:00:00", partition=0
):
    value = encode_framed(
        1, ORDER_SCHEMA, {"order_id": order_id, "status": status, "updated_at": at}
    )
    return "orders", partition, offset, NOON, str(order_id).encode(), value


def make_raw_message(offset, value, key=None):
    return "orders", 0, offset, NOON, key, value


class LoadHarness:
    """Test harness with a log directory, a schema registry and job settings that point to both."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.log = str(folder / "log")
        self.registry = str(folder / "registry")
        self.register(1, ORDER_SCHEMA)
        self.settings = {
            "job_name": "orders",
            "topic": "orders",
            "log_path": self.log,
            "registry_path": self.registry,
            "target_path": str(folder / "table"),
            "checkpoint_path": str(folder / "checkpoint"),
            "partition_columns": ["dt"],
            "time_column": "updated_at",
            "partition_name": "dt",
            "partition_format": "yyyy-MM-dd",
        }

    def register(self, version, schema):
        row = (version, "orders-value", version, json.dumps(schema), NOON)
        write_parquet_file(self.registry, registry.REGISTRY_SCHEMA, [row])

    def send(self, *messages):
        write_parquet_file(self.log, LOG_SCHEMA, messages)

    def load(self, **overrides):
        return TopicLoad(self.spark, JobSettings(**self.settings | overrides))

    def stored(self, *columns):
        return as_multiset(
            Table(self.spark, self.settings["target_path"]).read().select(*columns)
        )


@pytest.fixture
def shop(spark, tmp_path):
    return LoadHarness(spark, tmp_path)


def test_cli_inserts_then_updates_orders_using_settings_file(shop):
    path = shop.folder / "orders.json"
    path.write_text(json.dumps(shop.settings | UPSERT_SETTINGS))
    # The tenth order's timestamp has a three-digit minute, so it goes to the null partition.
    shop.send(
        *(make_order_message(n, n, at=f"2026-03-27 10:0{n}:00") for n in range(1, 11))
    )
    assert load_command([str(path)]) == 0
    shop.send(*(make_order_message(10 + n, n, "dispatched") for n in (1, 2, 3)))
    assert load_command([str(path)]) == maintain_command([str(path)]) == 0

    day = "2026-03-27"
    assert shop.stored("status", "dt") == {
        ("dispatched", day): 3,
        ("opened", day): 6,
        ("opened", None): 1,
    }
    history = shop.load().table.history().filter("committed_at IS NOT NULL")
    history = history.select(
        "table_version", "operation", "rows_updated", "rows_copied"
    )
    assert sorted(history.collect()) == [(0, "WRITE", 0, 0), (1, "MERGE", 3, 6)]
    assert shop.load(**UPSERT_SETTINGS).run() == RunReport(0, 0, 0)
    assert not list((shop.folder / "checkpoint").rglob("*.parquet"))


def test_job_group_continues_after_job_failure(shop):
    path = shop.folder / "group.json"
    jobs = [
        {"topic": "unregistered"},
        {"time_column": "absent"},
        {},
    ]
    path.write_text(json.dumps(shop.settings | {"jobs": jobs}))
    shop.send(make_order_message(0, 1))
    assert load_command([str(path)]) == 1
    assert shop.stored("order_id") == as_multiset([(1,)])


def test_bad_messages_are_dead_lettered_without_creating_target_table(shop):
    shop.send(
        make_raw_message(0, None, b"1"), make_raw_message(1, b"\0\0\0\0\1\2", b"1")
    )
    job = shop.load()
    assert job.run() == RunReport(batches=1, messages_read=2, messages_skipped=2)
    assert not job.table.exists()
    dead_letters = job.dead_letters.read().select(
        "log_offset", "msg_key", "msg_value", "reason"
    )
    assert dead_letters.collect() == [(1, b"1", b"\0\0\0\0\1\2", "bad_body")]


def test_dead_letters_are_replayed_after_schema_registration(spark, shop):
    v2_payload = encode_framed(
        2,
        ORDER_SCHEMA_V2,
        {"order_id": 2**40, "status": "", "updated_at": "", "via": "app"},
    )
    shop.send(
        make_order_message(0, 1),
        make_raw_message(1, v2_payload),
        make_raw_message(2, b"junk"),
    )
    job = shop.load()
    assert job.replay_dead_letters() == 0
    job.run()
    assert job.replay_dead_letters() == 0

    shop.register(2, ORDER_SCHEMA_V2)
    crashing_writer = CrashingWriter(spark, job.settings, {0: AFTER_WRITE})
    with pytest.raises(InjectedFailure):
        TopicLoad(spark, job.settings, crashing_writer).replay_dead_letters()
    path = shop.folder / "orders.json"
    path.write_text(json.dumps(shop.settings))
    assert replay_command([str(path)]) == 0
    assert shop.stored("order_id", "via") == as_multiset([(1, None), (2**40, "app")])
    assert as_multiset(job.dead_letters.read().select("msg_value")) == as_multiset(
        [(b"junk",)]
    )


@pytest.mark.parametrize("moment", [INSIDE_WRITE, AFTER_WRITE])
def test_crashed_replay_retried_after_load_writes_exactly_once(spark, shop, moment):
    def make_v2_message(offset, schema_id):
        fields = {"order_id": offset, "status": "", "updated_at": "", "via": "app"}
        return make_raw_message(
            offset, encode_framed(schema_id, ORDER_SCHEMA_V2, fields)
        )

    shop.send(make_order_message(0, 0), make_v2_message(1, 2), make_v2_message(2, 3))
    shop.load().run()
    shop.register(2, ORDER_SCHEMA_V2)
    settings = shop.load().settings
    crashing_writer = CrashingWriter(spark, settings, {0: moment})
    with pytest.raises(InjectedFailure):
        TopicLoad(spark, settings, crashing_writer).replay_dead_letters()
    shop.register(3, ORDER_SCHEMA_V2)
    shop.send(make_raw_message(3, b"junk"), make_order_message(4, 4))
    shop.load().run()
    assert shop.load().replay_dead_letters() == 1
    assert shop.stored("order_id") == as_multiset([(0,), (1,), (2,), (4,)])
    assert shop.load().dead_letters.count() == 1


def test_rejects_replay_that_could_overwrite_newer_records(shop):
    with pytest.raises(ValueError, match="newer_by"):
        shop.load(**UPSERT_SETTINGS).replay_dead_letters()


def test_strict_load_fails_until_bad_message_can_be_decoded(shop):
    v2_payload = encode_framed(
        2,
        ORDER_SCHEMA_V2,
        {"order_id": 2**40, "status": "", "updated_at": "", "via": "app"},
    )
    shop.send(
        make_order_message(0, 1),
        make_order_message(1, 2),
        make_order_message(2, 3),
        make_raw_message(7, v2_payload),
    )
    strict_settings = {"stop_on_bad_message": True, "max_offsets_per_trigger": 2}
    for _ in range(2):
        with pytest.raises(BadMessage, match="partition 0 offset 7: unknown_schema"):
            shop.load(**strict_settings).run()
        assert shop.stored("order_id") == as_multiset([(1,), (2,)])
    shop.register(2, ORDER_SCHEMA_V2)
    assert shop.load(**strict_settings).run().messages_read == 2
    assert shop.stored("order_id", "via") == as_multiset(
        [(1, None), (2, None), (3, "web"), (2**40, "app")]
    )


def test_append_recovers_from_crashes_before_during_and_after_write(spark, shop):
    shop.send(
        make_order_message(0, 1),
        make_order_message(1, 1),
        make_order_message(2, 1),
        make_raw_message(3, b"junk"),
        make_order_message(4, 2),
    )
    crash_points = {0: BEFORE_WRITE, 1: INSIDE_WRITE, 2: AFTER_WRITE}
    settings = JobSettings(**shop.settings, max_offsets_per_trigger=2)
    job = TopicLoad(spark, settings, CrashingWriter(spark, settings, crash_points))
    for rows_after_crash in (0, 2, 4):
        with pytest.raises(InjectedFailure):
            job.run()
        assert job.table.count() == rows_after_crash
    assert job.run().batches == 1
    assert shop.stored("order_id") == {(1,): 3, (2,): 1}
    assert job.dead_letters.count() == 1


def test_backlog_is_merged_periodically_and_flushed_at_end_of_run(shop):
    shop.send(
        *(
            make_order_message(offset, offset % 2, f"step {offset}")
            for offset in range(6)
        )
    )
    job = shop.load(**UPSERT_SETTINGS, max_offsets_per_trigger=1, merge_every_batches=3)
    job.run()
    assert shop.stored("order_id", "status") == as_multiset(
        [(0, "step 4"), (1, "step 5")]
    )
    columns = ["batch_no", "source_rows", "rows_inserted", "rows_updated", "table_rows"]
    history = sorted(job.table.history().select(columns).collect())
    assert history == [(0, 1, 1, 0, 1), (3, 3, 1, 1, 2), (5, 2, 0, 2, 2)]
    assert not list((shop.folder / "table/_inbox").rglob("*.parquet"))


def test_capped_batch_is_read_in_parallel(spark, shop):
    shop.send(*(make_raw_message(offset, None) for offset in range(1_000)))
    session, batches = spark.newSession(), []
    session.conf.set("spark.sql.files.minPartitionNum", 8)

    def process_batch(df, batch):
        batches.append(
            (df.count(), df.selectExpr("spark_partition_id()").distinct().count())
        )

    stream = stream_log(session, shop.log)
    segments.drain_in_order(
        stream, f"{shop.folder}/c", split_by_size(400), process_batch, rows_per_file=50
    )
    assert batches == [(400, 8), (400, 8), (200, 4)]


def test_preserves_boundaries_of_uneven_batches(spark, shop):
    offsets, batches = [0, *range(30, 37), 99], []
    shop.send(*(make_raw_message(offset, None) for offset in offsets))

    def process_batch(df, batch):
        batches.append((batch.batch_no, sorted(row.log_offset for row in df.collect())))

    stream = stream_log(spark, shop.log)
    segments.drain_in_order(
        stream,
        f"{shop.folder}/c",
        split_by_offset_range(4),
        process_batch,
        rows_per_file=2,
    )
    assert batches == [(0, [0]), (1, offsets[1:-1]), (3, [99])]


def test_crashed_batch_is_retried_with_original_offsets_after_cap_is_lowered(
    spark, shop
):
    shop.send(
        make_order_message(0, 1), make_order_message(1, 2), make_order_message(2, 3)
    )
    settings = JobSettings(**shop.settings)
    with pytest.raises(InjectedFailure):
        TopicLoad(
            spark, settings, CrashingWriter(spark, settings, {0: AFTER_WRITE})
        ).run()
    leftover_files = set((shop.folder / "checkpoint").rglob("*.parquet"))
    shop.send(make_order_message(3, 4), make_order_message(4, 5))
    assert shop.load(max_offsets_per_trigger=1, vacuum_enabled=True).run().batches == 3
    assert set((shop.folder / "checkpoint").rglob("*.parquet")) == leftover_files
    (manifest,) = (shop.folder / "table/_vacuum").iterdir()
    assert as_multiset(
        spark.read.parquet(str(manifest)).select("uri", "reason")
    ) == as_multiset((f"file:{path}", "spent") for path in leftover_files)
    assert shop.stored("order_id") == as_multiset((n,) for n in range(1, 6))


def test_batches_are_full_and_ordered_after_crash_during_enqueue(
    spark, shop, monkeypatch
):
    positions = [
        (offset, partition)
        for offset in (-3, 5, 2**20, 2**50)
        for partition in range(2)
    ]
    shop.send(
        *(
            make_order_message(offset, 1, partition=partition)
            for offset, partition in reversed(positions)
        )
    )
    delivered = []

    def process_batch(df, batch):
        delivered.append(sorted(df.select("log_offset", "log_partition").collect()))

    def crash(*_):
        raise InjectedFailure

    def run(batch_cap, handler):
        stream = stream_log(spark, shop.log)
        segments.drain_in_order(
            stream, f"{shop.folder}/c", split_by_size(batch_cap), handler
        )

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(segments, "_line_up", crash)
        run(5, process_batch)
    with pytest.raises(InjectedFailure):
        run(3, crash)
    run(100, process_batch)
    assert delivered == [positions[:3], positions[3:6], positions[6:]]


def test_resumed_job_replays_uncommitted_batch_first_and_commits_offsets(spark, shop):
    shop.send(
        *(make_order_message(offset, 1) for offset in range(6)),
        make_order_message(0, 1, partition=1),
    )
    offset_rows = [
        ("job", 3, '{"orders":{"0":2}}', True),
        ("job", 4, '{"orders":{"0":5}}', False),
    ]
    delivered = []

    def process_batch(df, batch):
        positions = df.select("log_partition", "log_offset", "replayed")
        delivered.append((batch.batch_no, sorted(positions.collect())))

    job = ResumedJob(
        spark,
        create_df(spark, OFFSETS_SCHEMA, *offset_rows),
        "job",
        "orders",
        f"{shop.folder}/a",
    )
    job.run(shop.log, 2, process_batch)
    ResumedJob(spark, job.batches(), "job", "orders", f"{shop.folder}/b").run(
        shop.log, 2, process_batch
    )
    replayed = [(0, offset, True) for offset in (2, 3, 4)]
    assert delivered == [(4, replayed), (5, [(0, 5, False), (1, 0, False)])]
    last = max(job.batches().collect())
    assert (
        json.loads(last.end_offsets) == {"orders": {"0": 6, "1": 1}}
        and last.is_committed
    )


def test_large_uncommitted_batch_does_not_inflate_file_count_of_later_batches(
    spark, shop
):
    shop.send(*(make_raw_message(offset, None) for offset in range(9_002)))
    offsets_df = create_df(
        spark, OFFSETS_SCHEMA, ("job", 0, '{"orders":{"0":9000}}', False)
    )
    batch_stats = []

    def process_batch(df, batch):
        batch_stats.append(
            (df.count(), len(list((shop.folder / "a/segments").rglob("part-*"))))
        )

    ResumedJob(spark, offsets_df, "job", "orders", f"{shop.folder}/a").run(
        shop.log, 1, process_batch
    )
    file_count = 3 * spark.sparkContext.defaultParallelism
    assert batch_stats == [(9_000, file_count), (1, file_count), (1, file_count)]


def test_archive_stores_messages_exactly_once_and_works_as_load_source(spark, shop):
    archive = f"{shop.folder}/archive"
    checkpoint = f"{shop.folder}/archiving"
    for messages in (
        [make_order_message(0, 1), make_raw_message(1, None)],
        [],
        [make_order_message(2, 2), ("other", *make_order_message(0, 9)[1:])],
    ):
        shop.send(*messages)
        archive_log(stream_log(spark, shop.log), archive, checkpoint)
    log = read_log(spark, shop.log)
    assert as_multiset(read_archive(spark, archive).select(log.columns)) == as_multiset(
        log
    )
    shop.load(log_path=archive).run()
    assert shop.stored("order_id") == as_multiset([(1,), (2,)])


def test_published_rows_get_consecutive_offsets_and_round_trip(spark, shop):
    for schema in (ORDER_SCHEMA, ORDER_SCHEMA, ORDER_SCHEMA_V2):
        registry.register_schema(spark, shop.registry, "copies", json.dumps(schema))
    schemas = registry.read_registry(spark, shop.registry)
    rejects = Table(spark, f"{shop.folder}/r")
    assert registry.get_latest_schema(schemas, "copies")[:3] == (3, "copies-value", 2)

    source_schema = "log_offset bigint, order_id int, status string, updated_at string"
    options = {
        "keys": ["order_id", "updated_at"],
        "order": ["log_offset"],
        "partitions": 3,
    }
    for rows in (
        [(2**40, 1, "b", "x"), (5, 1, "a", "x")],
        [(0, 1, "c", "x"), (1, None, None, "x")],
    ):
        source = create_df(spark, source_schema, *rows)
        publish(
            source,
            schemas,
            "copies",
            shop.log,
            blocks=offset_blocks(),
            rejects=rejects,
            **options,
        )
    log = read_log(spark, shop.log)
    decoded = Decoder(schemas, "copies").records(
        log, ["status", "via"], ["log_offset", "msg_key"]
    )
    assert sorted(decoded.collect()) == [
        (n, b"1:x", 2, s, "web") for n, s in enumerate("abc")
    ]
    assert rejects.read().collect() == [(1, None, None, "x", ["order_id", "status"])]


def test_large_registry_falls_back_to_join_with_same_result(spark, shop):
    shop.register(2, ORDER_SCHEMA_V2)
    shop.send(
        make_order_message(0, 1),
        make_raw_message(1, b"\0\0\0\0\1"),
        make_raw_message(2, b"\0\xff\xff\xff\xff"),
        make_raw_message(3, b""),
    )
    schemas = registry.read_registry(spark, shop.registry)
    log = read_log(spark, shop.log)
    shipped, joined = (
        Decoder(schemas, "orders", max_shipped=n).decode(log) for n in (2, 1)
    )
    assert as_multiset(shipped) == as_multiset(joined)
    expected = [(1, None), (1, "bad_body"), (-1, "unknown_schema"), (None, "too_short")]
    assert as_multiset(joined.select("header_id", "reason")) == as_multiset(expected)


def test_load_reads_from_mocked_kafka_broker_and_schema_registry_service(
    spark, shop, monkeypatch
):
    versions_url = "http://registry.example/subjects/orders-value/versions"
    responses = {
        versions_url: [1],
        f"{versions_url}/1": {
            "id": 1,
            "version": 1,
            "schema": json.dumps(ORDER_SCHEMA),
        },
    }

    def fake_urlopen(url, timeout):
        if url not in responses:
            raise HTTPError(url, 404, "not found", None, None)
        return io.StringIO(json.dumps(responses[url]))

    def fake_stream_kafka(spark, servers, topic, batch_cap):
        kafka_columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
        return from_kafka_columns(stream_log(spark, shop.log).toDF(*kafka_columns))

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    monkeypatch.setattr(load, "stream_kafka", fake_stream_kafka)
    remote_settings = {
        "bootstrap_servers": "broker.example:9092",
        "registry_url": "http://registry.example/",
    }
    shop.send(make_order_message(0, 1), make_order_message(1, 1, "paid"))
    shop.load(
        **UPSERT_SETTINGS, **remote_settings, log_path="unused", registry_path="unused"
    ).run()
    assert shop.stored("order_id", "status") == as_multiset([(1, "paid")])
    with pytest.raises(registry.UnknownSubject):
        shop.load(**remote_settings, topic="other").run()
