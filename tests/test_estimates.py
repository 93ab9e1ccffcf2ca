"""Test sketches against exact results, and the traffic model on held-out days and known anomalies."""

import os
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, create_df
from weirline.monitoring import changes, log, traffic
from weirline.plans import log_reports, shop

FIRST_DAY = datetime(2025, 10, 22, tzinfo=UTC)
FIRST_HOUR = int(FIRST_DAY.timestamp()) // 3600


@pytest.fixture(scope="module")
def many_keys(spark):
    """Create 200,000 messages over two days. Three keys cover 33%, 1% and 0.49%; the rest are unique."""
    key_expr = "CASE WHEN id < 66000 THEN 'a' WHEN id < 68000 THEN 'b' WHEN id < 68980 THEN 'c' END"
    return spark.range(200_000, numPartitions=4).selectExpr(
        "'t' AS topic",
        f"binary(coalesce({key_expr}, string(id))) AS msg_key",
        "timestamp_seconds(id % 2 * 86400) AS log_time",
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(many_keys):
    estimates = dict(
        log.find_hot_keys(many_keys).select("key_hex", "estimated_messages").collect()
    )
    assert estimates == pytest.approx({b"a".hex(): 66_000, b"b".hex(): 2_000}, abs=200)


def test_distinct_keys_counts_each_key_once_across_days(many_keys):
    estimates = dict(
        log.distinct_keys(many_keys).select("log_day", "distinct_keys").collect()
    )
    exact_counts = {"1970-01-01": 65_513, "1970-01-02": 65_513, "all": 131_023}
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_latency_percentiles_are_within_rank_error(spark):
    df = spark.range(100_001, numPartitions=4).selectExpr(
        "timestamp_seconds(1000) AS log_time",
        "IF(id = 0, 'soon', string(timestamp_millis(1000000 - (id - 500)))) AS updated_at",
    )
    (stats,) = changes.compute_capture_latency(df, "updated_at").collect()
    assert (stats.log_day, stats.changes, stats.max_ms) == (
        "1970-01-01",
        100_000,
        99_500,
    )
    assert stats[2:5] == pytest.approx((49_500, 94_500, 98_500), abs=30)


def test_forecast_matches_or_beats_baseline_on_held_out_days(spark, sample_dir):
    rows = log_reports.topic_volume_forecast(spark, sample_dir).collect()
    assert len(rows) == 48 * len({row.topic for row in rows})
    assert all(row.forecast_messages >= 0 for row in rows)
    model_error, baseline_error = (
        sum(abs(row[n] - row.actual_messages) for row in rows) for n in (4, 3)
    )
    assert model_error <= baseline_error


def test_forecast_ignores_messages_outside_training_window(spark, sample_dir):
    messages_df = shop.read(spark, sample_dir, "topic_log").select("topic", "log_time")
    out_of_window_times = [
        FIRST_DAY - timedelta(seconds=1),
        FIRST_DAY + timedelta(days=12),
    ] * 50
    extra_rows = [
        (topic, ts)
        for topic in ("shop.orders", "newcomer")
        for ts in out_of_window_times
    ]
    augmented_df = messages_df.union(
        create_df(spark, "topic string, log_time timestamp", *extra_rows)
    )
    original, augmented = (
        as_multiset(
            traffic.forecast_volume(df, FIRST_DAY, 12, 2).drop("actual_messages")
        )
        for df in (messages_df, augmented_df)
    )
    assert not original - augmented
    assert {(row[0], float(row[-1])) for row in augmented - original} == {
        ("newcomer", 0.0)
    }


def test_flags_injected_anomalies_without_false_positives(spark):
    rng, rows = random.Random(4), []
    incidents = {
        108: "stall",
        109: "stall",
        110: "burst",
        200: "size_shift",
        300: "bad_messages",
    }
    for hour in range(336):
        is_weekend = (FIRST_DAY + timedelta(hours=hour)).weekday() >= 5
        baseline = (400 if 8 <= hour % 24 < 20 else 60) * (0.4 if is_weekend else 1)
        incident = incidents.get(hour)
        message_count = int(rng.gauss(baseline, baseline**0.5)) * {
            "stall": 0,
            "burst": 3,
        }.get(incident, 1)
        bad_count = (
            message_count // 5 if incident == "bad_messages" else rng.choice([0, 0, 1])
        )
        size_mean = rng.gauss(7 if incident == "size_shift" else 5, 0.03)
        rows.append(
            ("busy", FIRST_HOUR + hour, message_count, bad_count, size_mean, 0.1)
        )
        heartbeats = rng.choice([0, 0, 1, 2])
        rows.append(
            (
                "quiet and never decodable",
                FIRST_HOUR + hour,
                heartbeats,
                heartbeats,
                2.0,
                None,
            )
        )
    schema = """topic string, hour bigint, seen bigint, bad bigint, size_mean double,
        size_variance double"""
    scored_df = traffic.find_anomalies(
        create_df(spark, schema, *(row for row in rows if row[2]))
    )
    hour = F.unix_seconds("hour_start") / 3600 - FIRST_HOUR
    assert (
        dict(scored_df.filter("is_anomaly").select(hour, "anomalies").collect())
        == incidents
    )


def test_anomaly_scores_cover_every_message(spark, sample_dir):
    scored_rows = log_reports.load_anomaly_detection(spark, sample_dir).collect()
    assert (
        sum(row.messages for row in scored_rows)
        == shop.read(spark, sample_dir, "topic_log").count()
    )
    assert sum(row.is_anomaly for row in scored_rows) < 0.01 * len(scored_rows)


def test_detects_orders_stall_and_subsequent_burst(spark, sample_dir):
    scored_df = log_reports.load_anomaly_detection(
        spark, f"{os.path.dirname(sample_dir)}/sf0.01"
    )
    anomalies_df = scored_df.filter("is_anomaly AND topic = 'shop.orders'").select(
        "hour_start", "anomalies"
    )
    expected = {13: "stall", 14: "stall", 15: "stall", 16: "burst"}
    assert {
        (datetime(2025, 10, 27, hour), anomaly) for hour, anomaly in expected.items()
    } <= set(anomalies_df.collect())


def test_flags_multi_week_stall_and_low_traffic_size_shift(spark):
    rows = [("gone", FIRST_HOUR + hour, 100, 0, 5.0, 0.1) for hour in range(200)]
    rows += [
        ("quiet", FIRST_HOUR + n, 3, 0, 9.0 if n == 50 else 5.0, 0.1)
        for n in range(700)
    ]
    schema = "topic string, hour long, seen long, bad long, size_mean double, size_variance double"
    anomalies_df = traffic.find_anomalies(create_df(spark, schema, *rows)).filter(
        "is_anomaly"
    )
    assert as_multiset(anomalies_df.select("topic", "anomalies")) == {
        ("gone", "stall"): 500,
        ("quiet", "size_shift"): 1,
    }


def test_detects_faulty_till_releases(spark, sample_dir):
    scored_df = log_reports.till_anomaly_detection(
        spark, f"{os.path.dirname(sample_dir)}/sf0.01"
    )
    refund_anomalies = [
        row.anomalies for row in scored_df.filter("topic = 'shop.refunds'").collect()
    ]
    assert {"size_shift", "bad_messages", "stall"} <= set(
        ",".join(refund_anomalies).split(",")
    )
    assert refund_anomalies.count("") > 0.8 * len(refund_anomalies)
