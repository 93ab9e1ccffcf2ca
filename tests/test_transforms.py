from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import as_multiset, create_df
from weirline import InvalidSettings, TableSettings, TableWriter
from weirline.functions.times import HOUR, floor_time, millis_between
from weirline.operators.transforms import add_partition_column, unwrap_envelope

HOURLY_PARTITION_SETTINGS = {
    "time_column": "changed.at",
    "partition_name": "dt",
    "partition_format": "yyyy-MM-dd-HH",
}
EXPECTED_HOUR_PARTITIONS = {
    "2026-03-27 23:59:59": "2026-03-27-23",
    "2026-03-28 00:00:00": "2026-03-28-00",
    "2026-03-28": "2026-03-28-00",
    "\t2026-03-08T02:30:00.999999999 ": "2026-03-08-02",
    "2026-11-01 05:30:00": "2026-11-01-05",
    "2026-11-01 06:30:00Z": "2026-11-01-06",
    "2026-03-28T01:00:00+05:30": "2026-03-27-19",
    "2026-12-31 20:00:00.5-08:00": "2027-01-01-04",
    "2024-02-29 10:00": "2024-02-29-10",
    **dict.fromkeys([None, "", "now", "10:00:00", "27/03/2026", "0000-00-00 00:00:00"]),
    **dict.fromkeys(
        ["2026-02-29", "2026-03-27 24:00:00", "2026-03-27 10:010:00", "1774569600"]
    ),
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_partition_values_use_utc_regardless_of_session_timezone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    df = create_df(
        session, "`changed.at` string", *([text] for text in EXPECTED_HOUR_PARTITIONS)
    )
    assert (
        dict(add_partition_column(df, HOURLY_PARTITION_SETTINGS).collect())
        == EXPECTED_HOUR_PARTITIONS
    )


@pytest.mark.parametrize(
    "kind, value, month",
    [
        ("timestamp", datetime(2026, 3, 31, 23, 59), "2026-03"),
        ("timestamp_ntz", datetime(2026, 4, 1), "2026-04"),
        ("date", date(2026, 4, 1), "2026-04"),
        ("bigint", 1774569600, None),
    ],
)
def test_partition_transform_overwrites_existing_column_for_any_time_type(
    spark, kind, value, month
):
    df = create_df(
        spark, f"dt int, `changed.at` {kind}, status string", (1, value, "paid")
    )
    row = add_partition_column(
        df, HOURLY_PARTITION_SETTINGS | {"partition_format": "yyyy-MM"}
    ).first()
    assert row.asDict() == {"dt": month, "changed.at": value, "status": "paid"}


@pytest.mark.parametrize("name", HOURLY_PARTITION_SETTINGS)
def test_partition_transform_requires_all_three_settings(spark, name):
    with pytest.raises(InvalidSettings, match=name):
        add_partition_column(
            spark.range(1),
            {k: v for k, v in HOURLY_PARTITION_SETTINGS.items() if k != name},
        )


def test_partition_transform_raises_on_missing_time_column(spark):
    with pytest.raises(AnalysisException):
        add_partition_column(spark.range(1), HOURLY_PARTITION_SETTINGS)


def test_pre_epoch_timestamps_and_negative_durations_are_floored(spark):
    timestamp = F.timestamp_micros(F.lit(-1))
    duration_ms = millis_between(F.timestamp_micros(F.lit(0)), timestamp)
    assert spark.range(1).select(floor_time(timestamp, HOUR), duration_ms).first() == (
        datetime(1969, 12, 31, 23),
        -1,
    )


def double(df, settings):
    return df.withColumn("id", F.col("id") * 2)


class AddAmount:
    instances = 0

    def __init__(self):
        AddAmount.instances += 1

    def apply(self, df, settings):
        return df.withColumn("id", F.col("id") + int(settings["amount"]))


def make_writer(spark, tmp_path, *transform_names, **transform_settings):
    settings = TableSettings(
        target_path=str(tmp_path),
        partition_columns=(),
        transforms=transform_names,
        transform_settings=transform_settings,
    )
    return TableWriter(spark, settings)


def test_function_and_class_transforms_are_loaded_once_and_applied_in_order(
    spark, tmp_path
):
    instances_before = AddAmount.instances
    writer = make_writer(
        spark, tmp_path, f"{__name__}.AddAmount", f"{__name__}:double", amount="10"
    )
    assert [writer.transform(spark.range(n, n + 1)).first().id for n in (1, 2)] == [
        22,
        24,
    ]
    assert AddAmount.instances == instances_before + 1


@pytest.mark.parametrize(
    "name", ["nothing", "no.such.module", f"{__name__}.absent", "math.pi", ""]
)
def test_unknown_transform_fails_before_any_read(spark, tmp_path, name):
    with pytest.raises(InvalidSettings):
        make_writer(spark, tmp_path, name)


def test_empty_batch_skips_transforms_and_table_creation(spark, tmp_path):
    misconfigured_writer = make_writer(spark, tmp_path, "drop_matching_rows")
    misconfigured_writer.write_unless_empty(spark.range(0))
    assert not misconfigured_writer.table.exists()
    with pytest.raises(InvalidSettings, match="drop_column"):
        misconfigured_writer.write_unless_empty(spark.range(1))


def test_unwrap_envelope_handles_any_record_schema_and_drops_deletes(spark):
    record_type = "struct<id: int, `a.b`: string, before: string>"
    inserted = (1, "x", "lunch")
    updated = (1, None, "dinner")
    envelopes_df = create_df(
        spark,
        f"op string, before {record_type}, after {record_type}",
        *[("c", None, inserted), ("u", inserted, updated), ("d", updated, None)],
    )
    unwrapped_df = unwrap_envelope(envelopes_df, {"previous_fields": "a.b"})
    assert unwrapped_df.columns == ["op", "before", "id", "a.b", "previous_a.b"]
    assert as_multiset(unwrapped_df) == as_multiset(
        [("c", "lunch", 1, "x", None), ("u", "dinner", 1, None, "x")]
    )
