import threading

import pytest

from weirline.concurrency import map_concurrently
from weirline.session import with_default_conf

PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_results_and_exceptions_follow_input_order(spark):
    second_failed = threading.Event()

    def run_task(item):
        if item == "second":
            second_failed.set()
            raise LookupError(item)
        return second_failed.wait(timeout=30)

    results = map_concurrently(spark, run_task, ["first", "second", "third"], width=2)
    assert next(results) is True
    with pytest.raises(LookupError):
        next(results)


def test_single_worker_runs_tasks_lazily(spark):
    started = []
    for num_consumed, _ in enumerate(
        map_concurrently(spark, started.append, range(3), width=1), start=1
    ):
        assert len(started) == num_consumed


def test_default_conf_applies_to_query_without_modifying_session(spark):
    df = with_default_conf(spark.range(3), {PARTITION_SIZE_CONF: "1m"})
    assert (df.sparkSession.conf.get(PARTITION_SIZE_CONF), df.count()) == ("1m", 3)
    assert spark.conf.get(PARTITION_SIZE_CONF, None) is None


def test_session_conf_overrides_default_conf(spark):
    session = spark.newSession()
    session.conf.set(PARTITION_SIZE_CONF, "2m")
    df = with_default_conf(
        session.range(3),
        {PARTITION_SIZE_CONF: "1m", "spark.sql.files.minPartitionNum": "3"},
    )
    assert (
        df.sparkSession.conf.get(PARTITION_SIZE_CONF)
        == session.conf.get(PARTITION_SIZE_CONF)
        == "2m"
    )
