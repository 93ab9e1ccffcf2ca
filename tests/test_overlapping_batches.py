"""Tests for concurrent batch preparation. All messages, including malformed ones, are synthetic."""

import threading

import pytest

from tests.plain_avro import encode_framed
from tests.support import as_multiset
from tests.test_load import (
    ORDER_SCHEMA_V2,
    UPSERT_SETTINGS,
    LoadHarness,
    make_order_message,
    make_raw_message,
)
from weirline import BadMessage, JobSettings, TableWriter, TopicLoad
from weirline.plans.recovery import (
    AFTER_WRITE,
    INSIDE_WRITE,
    CrashingWriter,
    InjectedFailure,
)
from weirline.streaming.load import RunReport


class BarrierWriter(TableWriter):
    """A writer that fails unless the given batches are prepared concurrently."""

    def __init__(self, spark, settings, *sequences):
        super().__init__(spark, settings)
        self.sequences = sequences
        self.meeting = threading.Barrier(len(sequences), timeout=60)

    def prepare(self, df, batch, *, deletes=None):
        if batch.sequence in self.sequences:
            self.meeting.wait()
        return super().prepare(df, batch, deletes=deletes)


@pytest.fixture
def shop(spark, tmp_path):
    return LoadHarness(spark, tmp_path)


def test_batches_are_prepared_concurrently_and_committed_in_order(spark, shop):
    shop.send(*(make_order_message(offset, offset) for offset in range(4)))
    settings = JobSettings(
        **shop.settings, max_offsets_per_trigger=1, optimize_after_write=False
    )
    job = TopicLoad(spark, settings, BarrierWriter(spark, settings, 1, 2, 3))
    assert job.run() == RunReport(batches=4, messages_read=4, messages_skipped=0)
    history_df = job.table.history().select("table_version", "batch_no", "table_rows")
    assert sorted(history_df.collect()) == [(n, n, n + 1) for n in range(4)]
    assert shop.stored("order_id") == as_multiset((n,) for n in range(4))


def test_batches_prepared_before_a_crash_are_merged_exactly_once(spark, shop):
    shop.send(
        *(
            make_order_message(offset, offset % 3, f"step {offset}")
            for offset in range(4)
        )
    )
    settings = JobSettings(
        **shop.settings, **UPSERT_SETTINGS, max_offsets_per_trigger=1
    )
    writer = CrashingWriter(spark, settings, {1: INSIDE_WRITE, 2: AFTER_WRITE})
    for _ in range(2):
        with pytest.raises(InjectedFailure):
            TopicLoad(spark, settings, writer).run()
    assert TopicLoad(spark, settings).run().batches == 2
    assert shop.stored("order_id", "status") == as_multiset(
        [(0, "step 3"), (1, "step 1"), (2, "step 2")]
    )


def test_concurrent_batches_widen_types_and_add_columns_to_existing_table(spark, shop):
    settings = JobSettings(
        **shop.settings, **UPSERT_SETTINGS, max_offsets_per_trigger=1
    )
    shop.send(make_order_message(0, 1))
    TopicLoad(spark, settings).run()
    shop.register(2, ORDER_SCHEMA_V2)
    fields = {"order_id": 2**40, "status": "paid", "updated_at": "2026-03-27"}
    shop.send(
        *(
            make_raw_message(
                n, encode_framed(2, ORDER_SCHEMA_V2, fields | {"via": f"app {n}"})
            )
            for n in (1, 2, 3)
        )
    )
    TopicLoad(spark, settings, BarrierWriter(spark, settings, 2, 3)).run()
    assert shop.stored("order_id", "via") == as_multiset([(1, None), (2**40, "app 3")])


def test_stop_on_bad_message_leaves_no_files_from_later_batches(shop):
    shop.send(
        make_order_message(0, 0), make_raw_message(1, b"junk"), make_order_message(2, 2)
    )
    with pytest.raises(BadMessage, match="offset 1"):
        shop.load(stop_on_bad_message=True, max_offsets_per_trigger=1).run()
    assert shop.stored("order_id") == as_multiset([(0,)])
    assert len(list((shop.folder / "table").rglob("*.parquet"))) == 1
