"""Tests for loads with many small batches. All messages, including corrupt ones, are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.plain_avro import encode_framed
from tests.support import as_multiset
from tests.test_load import (
    ORDER_SCHEMA_V2,
    UPSERT_SETTINGS,
    LoadHarness,
    make_order_message,
    make_raw_message,
)
from weirline import TopicLoad
from weirline.operators.decode import Decoder
from weirline.plans.recovery import InjectedFailure
from weirline.sources import log
from weirline.streaming.batching import split_by_size
from weirline.streaming.load import RunReport
from weirline.streaming.segments import drain_pipelined

DAY = "2026-03-27"


@pytest.fixture
def shop(spark, tmp_path):
    return LoadHarness(spark, tmp_path)


@pytest.fixture
def decodes(monkeypatch):
    """Spy on `Decoder.decode` and return the list of recorded calls."""
    calls, original_decode = [], Decoder.decode

    def decode_spy(self, *args, **kwargs):
        calls.append(args)
        return original_decode(self, *args, **kwargs)

    monkeypatch.setattr(Decoder, "decode", decode_spy)
    return calls


def test_batches_share_spark_jobs_during_schema_evolution(shop, decodes):
    def make_v2_message(offset):
        fields = {"order_id": 2**40 + offset % 3, "status": "", "updated_at": DAY}
        return make_raw_message(
            offset, encode_framed(2, ORDER_SCHEMA_V2, fields | {"via": f"app {offset}"})
        )

    job = shop.load(**UPSERT_SETTINGS, max_offsets_per_trigger=2)
    shop.send(make_order_message(-1, 1, at="never"))
    job.run()
    shop.register(2, ORDER_SCHEMA_V2)
    undecodable = {4: None, 5: None, 6: b"junk", 7: b"junk", 35: b"junk"}
    shop.send(
        *(
            (
                make_raw_message(n, undecodable[n])
                if n in undecodable
                else make_v2_message(n)
            )
            for n in range(36)
        )
    )
    decodes.clear()
    assert job.run() == RunReport(batches=18, messages_read=36, messages_skipped=5)
    latest = [(2**40 + n % 3, f"app {n}", DAY) for n in (32, 33, 34)]
    assert shop.stored("order_id", "via", "dt") == as_multiset(
        [(1, None, None), *latest]
    )
    assert job.table.read().columns == ["order_id", "status", "updated_at", "dt", "via"]
    dead_letters = job.dead_letters.read().select("log_offset", "msg_value")
    assert as_multiset(dead_letters) == as_multiset((n, b"junk") for n in (6, 7, 35))
    dead_letter_history = job.dead_letters.history().select("batch_no", "rows_inserted")
    assert as_multiset(dead_letter_history) == as_multiset([(3, 2), (17, 1)])
    assert len(list((shop.folder / "checkpoint/load/commits").glob("[0-9]*"))) == 19
    assert not list((shop.folder / "table/_inbox/data").iterdir())
    assert len(decodes) == 3


def test_initial_load_resumes_from_failed_batch_within_group(
    shop, decodes, monkeypatch
):
    original_commit = TopicLoad._commit

    def commit_then_crash(self, report, batch, *staged):
        original_commit(self, report, batch, *staged)
        if batch.batch_no == 2:
            raise InjectedFailure

    shop.send(
        *(
            (
                make_raw_message(n, b"junk")
                if n == 5
                else make_order_message(n, n % 2, f"step {n}")
            )
            for n in range(24)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(TopicLoad, "_commit", commit_then_crash)
        shop.load(**UPSERT_SETTINGS, max_offsets_per_trigger=2).run()
    decodes.clear()
    job = shop.load(**UPSERT_SETTINGS, max_offsets_per_trigger=2)
    assert job.run() == RunReport(batches=10, messages_read=20, messages_skipped=1)
    assert shop.stored("order_id", "status") == as_multiset(
        [(0, "step 22"), (1, "step 23")]
    )
    assert job.dead_letters.count() == 1
    assert len(decodes) == 2


def test_grouped_batches_are_deduplicated_and_committed_separately(shop, decodes):
    valid_offsets = [*range(6), *range(8, 16)]
    shop.send(
        *(
            make_order_message(n, 1, f"step {n}" if n in valid_offsets else "void")
            for n in range(20)
        )
    )
    job = shop.load(
        primary_keys=["order_id"],
        max_offsets_per_trigger=2,
        optimize_after_write=False,
        transforms=["drop_matching_rows"],
        transform_settings={"drop_column": "status", "drop_value": "void"},
    )
    assert job.run().batches == 10
    assert shop.stored("status", "dt") == as_multiset(
        (f"step {n}", DAY) for n in valid_offsets[1::2]
    )
    history = job.table.history().select("batch_no", "source_rows", "rows_inserted")
    assert as_multiset(history) == as_multiset(
        (n // 2, 2, 1) for n in valid_offsets[1::2]
    )
    assert len(decodes) == 3


def test_long_backlog_is_prepared_in_larger_groups_and_committed_in_order(spark, shop):
    shop.send(*(make_raw_message(offset, None) for offset in range(66)))
    committed, group_sizes = [], []

    def prepare(df, batch):
        return partial(committed.append, batch.batch_no)

    def prepare_group(df, batches):
        group_sizes.append(df.count())
        return [prepare(df, batch) for batch in batches.values()]

    stream = log.stream_log(spark, shop.log)
    options = {"prepare_group": prepare_group}
    drain_pipelined(
        stream, f"{shop.folder}/c", split_by_size(1), prepare, in_flight=8, **options
    )
    assert committed == list(range(66))
    assert sorted(group_sizes) == [2, 15, 16, 16, 16]


def test_deliver_in_parts_scans_source_log_once(spark, shop):
    shop.send(*(make_order_message(offset, offset) for offset in (10, 11, 30)))
    path = f"{shop.folder}/replayed"
    rows_read = spark.sparkContext.accumulator(0)
    snapshots = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    messages = log.read_log(spark, shop.log)
    source = messages.mapInArrow(count_rows, messages.schema)
    part = F.expr("log_offset div 10")
    for part_no in log.deliver_in_parts(source, part, range(4), path):
        snapshots.append(
            (
                part_no,
                sorted(row.log_offset for row in log.read_log(spark, path).collect()),
            )
        )
    assert snapshots == [(0, []), (1, [10, 11]), (2, [10, 11]), (3, [10, 11, 30])]
    assert as_multiset(log.read_log(spark, path)) == as_multiset(messages)
    assert rows_read.value == 3
