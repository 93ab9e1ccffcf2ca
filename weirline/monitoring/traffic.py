"""Hourly traffic baselines per topic, for volume forecasting and anomaly detection.

The log is first aggregated to one row per topic and hour. All modelling uses window functions over
those rows, whose count depends on the time range rather than the message volume.
"""

from __future__ import annotations

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirline.functions.times import HOUR, floor_time
from weirline.operators.decode import Decoder
from weirline.storage import materialize

# An hour is flagged if its deviation from the baseline exceeds both the score threshold (in robust
# standard deviations) and the ratio threshold.
ANOMALY_SCORE_THRESHOLD = 3.5
ANOMALY_RATIO_THRESHOLD = 2.0
# Incidents do not distort the spread estimate as long as they affect fewer than 5% of hours.
_SPREAD_PERCENTILES = (0.5, 0.95)


def forecast_volume(
    log: DataFrame, first_day: datetime, training_days: int, forecast_days: int
) -> DataFrame:
    """Forecast each topic's hourly message count for the days after the training period.

    The result also includes the actual count and, as a baseline, the training mean for that hour
    of the day. Only the training period affects the forecast.
    """
    start_hour = int(first_day.timestamp()) // HOUR
    split_hour = start_hour + 24 * training_days
    hours = F.explode(
        F.sequence(F.lit(start_hour), F.lit(split_hour + 24 * forecast_days - 1))
    )
    counts = log.groupBy("topic", _epoch_hour()).count()
    time_spine = log.select("topic").distinct().withColumn("hour", hours)
    series = time_spine.join(counts, ["topic", "hour"], "left").fillna({"count": 0})
    fitted = _with_expected_count(
        series.withColumn("seen", F.expr(f"IF(hour < {split_hour}, count, NULL)"))
    )
    baseline = F.avg("seen").over(_topic_window("hour_of_day"))
    return (
        fitted.withColumn("baseline_messages", baseline)
        .filter(F.col("hour") >= split_hour)
        .selectExpr(
            "topic",
            f"timestamp_seconds(hour * {HOUR}L) AS hour_start",
            "count AS actual_messages",
            "baseline_messages",
            "expected AS forecast_messages",
        )
    )


def compute_hourly_health(log: DataFrame, decoder: Decoder) -> DataFrame:
    """Compute message counts, decode failures and log-scale size statistics per topic and hour."""
    with_size = log.withColumn("size", F.log1p(F.length("msg_value")))
    return (
        decoder.decode(with_size, keep=["topic", "log_time", "size"])
        .groupBy("topic", _epoch_hour())
        .agg(
            F.count("*").alias("seen"),
            F.count_if(F.col("reason") != "null_value").alias("bad"),
            F.avg("size").alias("size_mean"),
            F.var_samp("size").alias("size_variance"),
        )
    )


def find_anomalies(health: DataFrame) -> DataFrame:
    """Score every hour, including hours with no messages, against its topic's baseline.

    ``anomalies`` lists which of stall, burst, size_shift and bad_messages apply; the last two
    suggest a faulty producer release. Baselines use medians and trimmed sums, so an incident does
    not shift the baseline it is scored against.
    """
    health = materialize(health, "hourly-health")
    last_hour = health.agg(F.max("hour")).first()[0] or 0
    hour_ranges = health.groupBy("topic").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    day_spine = hour_ranges.selectExpr(
        "topic", "last", f"explode(sequence(first, {last_hour}, 24)) AS day"
    )
    hours_expr = f"explode(sequence(day, least(day + 23, {last_hour}))) AS hour"
    series = day_spine.selectExpr("topic", "last", hours_expr).join(
        health, ["topic", "hour"], "left"
    )
    # Hours after a topic's last message are scored, but excluded from its baseline.
    series = series.withColumn(
        "seen", F.expr("IF(hour <= last, coalesce(seen, 0), NULL)")
    )
    series = _with_expected_count(series).fillna(0, ["seen", "bad"])

    series = series.withColumns(
        {
            "surprise": _poisson_residual("seen", "expected"),
            "bad_share": F.try_divide("bad", "seen"),
        }
    ).withColumns(
        {
            "normal_size": F.median("size_mean").over(_topic_window()),
            "calm": F.col("bad_share")
            <= F.percentile("bad_share", 0.9).over(_topic_window()),
        }
    )
    baseline_errors = F.sum(F.expr("IF(calm, bad, 0)")).over(_topic_window())
    baseline_messages = F.sum(F.expr("IF(calm, seen, 0)")).over(_topic_window())
    size_shift = F.col("size_mean") - F.col("normal_size")
    sampling_variance = F.try_divide(
        F.avg("size_variance").over(_topic_window()), "seen"
    )
    size_stddev = F.sqrt(
        _robust_stddev(size_shift, at_least=0.05) ** 2
        + F.nvl(sampling_variance, F.lit(0))
    )
    baseline_residual = F.expr("IF(hour <= last, surprise, NULL)")
    scored = series.withColumns(
        {
            "volume_score": F.col("surprise")
            / _robust_stddev(baseline_residual, at_least=1.0),
            "size_score": size_shift / size_stddev,
            "expected_bad": F.col("seen")
            * (baseline_errors + 1)
            / (baseline_messages + 1),
        }
    ).withColumn("bad_score", _poisson_residual("bad", "expected_bad"))

    anomaly_rules = {
        "stall": f"volume_score < -{ANOMALY_SCORE_THRESHOLD} AND seen * {ANOMALY_RATIO_THRESHOLD} < expected",
        "burst": f"volume_score > {ANOMALY_SCORE_THRESHOLD} AND seen > expected * {ANOMALY_RATIO_THRESHOLD}",
        "size_shift": f"""abs(size_score) > {ANOMALY_SCORE_THRESHOLD}
                          AND abs(size_mean - normal_size) > ln({ANOMALY_RATIO_THRESHOLD})""",
        "bad_messages": f"bad_score > {ANOMALY_SCORE_THRESHOLD} AND bad > expected_bad * {ANOMALY_RATIO_THRESHOLD}",
    }
    label_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in anomaly_rules.items()
    )
    return scored.selectExpr(
        "topic",
        f"timestamp_seconds(hour * {HOUR}L) AS hour_start",
        "seen AS messages",
        "expected AS expected_messages",
        "volume_score",
        "expm1(size_mean) AS typical_bytes",
        "expm1(normal_size) AS expected_bytes",
        "size_score",
        "bad AS bad_messages",
        "expected_bad AS expected_bad_messages",
        "bad_score",
        f"concat_ws(',', {label_exprs}) AS anomalies",
    ).withColumn("is_anomaly", F.col("anomalies") != "")


def _topic_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("topic", *extra_keys)


def _epoch_hour() -> Column:
    """Return ``log_time`` as whole hours since the epoch."""
    return (
        (F.unix_seconds(floor_time("log_time", HOUR)) / HOUR)
        .cast("bigint")
        .alias("hour")
    )


def _with_expected_count(series: DataFrame) -> DataFrame:
    """Add ``expected``, an hour-of-day profile times a daily level, fitted on non-null ``seen``.

    Outliers are first replaced with the median count for their hour. Each topic's profile is then
    shrunk towards the global profile to the extent that noise explains the difference (James-Stein
    shrinkage), which stabilizes low-volume topics. The level is fitted separately for working days
    and weekends, with the same day of the week weighted double.
    """
    calendar_columns = {
        "hour_of_day": F.expr("pmod(hour, 24)"),
        "weekday": F.expr("pmod(floor(hour / 24) + 3, 7)"),
    }
    df = series.withColumns(calendar_columns).withColumn(
        "weekend", F.col("weekday") >= 5
    )
    topic_hour_window = _topic_window("hour_of_day")

    median_count = F.median("seen").over(_topic_window("hour_of_day", "weekend"))
    is_outlier = "abs(seen - usual) > usual / 4 + 4 * sqrt(usual + 1)"
    df = df.withColumn("usual", median_count)
    df = df.withColumn("clean", F.expr(f"IF({is_outlier}, usual, seen)"))

    def sum_training_rows(value: Column, *extra_keys: str) -> Column:
        training_value = F.when(F.col("seen").isNotNull(), value).otherwise(0.0)
        return F.sum(training_value).over(_topic_window(*extra_keys))

    clean_count, global_mean, topic_mean, prior, profile = map(
        F.col, ("clean", "common", "own", "prior", "profile")
    )
    df = df.withColumn(
        "common", F.avg(clean_count).over(Window.partitionBy("hour_of_day"))
    )
    scale = F.try_divide(sum_training_rows(clean_count), sum_training_rows(global_mean))
    df = df.withColumn("prior", global_mean * scale).withColumn(
        "own", F.avg(clean_count).over(topic_hour_window)
    )
    chi_square = sum_training_rows(F.try_divide((topic_mean - prior) ** 2, prior))
    topic_weight = F.greatest(F.lit(0.0), 1 - F.try_divide(F.lit(23), chi_square))
    df = df.withColumn("profile", prior + topic_weight * (topic_mean - prior))

    level = F.try_divide(
        sum_training_rows(clean_count, "weekend")
        + sum_training_rows(clean_count, "weekday"),
        sum_training_rows(profile, "weekend") + sum_training_rows(profile, "weekday"),
    )
    return df.withColumn("expected", F.coalesce(profile * level, profile, F.lit(0.0)))


def _poisson_residual(observed: str, expected: str) -> Column:
    """Return a count's deviation from its expected value, in Poisson standard deviations."""
    return F.expr(f"2 * (sqrt({observed} + 3 / 8) - sqrt({expected} + 3 / 8))")


def _robust_stddev(residual: Column, at_least: float) -> Column:
    """Estimate each topic's standard deviation from percentiles of its absolute residuals.

    The median alone would underestimate the noise of a low-volume topic with bursty traffic.
    """
    percentiles = F.percentile(F.abs(residual), list(_SPREAD_PERCENTILES)).over(
        _topic_window()
    )
    estimates = (
        percentiles[i] / NormalDist().inv_cdf((1 + quantile) / 2)
        for i, quantile in enumerate(_SPREAD_PERCENTILES)
    )
    return F.greatest(F.lit(at_least), *estimates)
