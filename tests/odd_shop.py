"""Build a small shop dataset in which nearly every row covers an edge case.

All rows, including the corrupt messages and the malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.plain_avro import encode, encode_framed
from tests.support import write_parquet_file
from weirline.plans.shop import SCHEMAS

TIMES = [
    *["2025-10-23 10:00:00"] * 3,
    "2025-10-23 10:00:00.25",
    "2025-10-23T23:30:00-08:00",
    "2025-10-24T01:00:00+05:30",
    "2025-10-24T09:00:00Z",
    "2025-10-24",
    " 2025-10-30 23:59:59\t",
    *[
        None,
        "",
        "2025-02-30 10:00:00",
        "10:00:00",
        "23/10/2025 10:00:00",
        "2025-10-23 10:010:00",
    ],
]
STATUSES = [
    "opened",
    "paid",
    "paid",
    "PAID",
    "paid ",
    "dispatched",
    "voided",
    "",
    None,
    "zurück",
]
ORDER_IDS = [1] * 6 + [0, 2, 3, 4, 7, -5, 2**40]
METADATA = [
    '{"channel":"app","line_count":2,"gift":true,"tags":["a",null,"a"]}',
    '{\n "channel": "march\\u00e9",\n "ship_to": {"zone": "fen", "postcode": "0042"}}',
    '{"Channel":"app","line_count":2.5,"tags":[],"carrier":null}',
    '{"channel":"app","line_count":"3","gift":"true","ship_to":"desk","tags":"a"}',
    '{"line_count":5000000000,"tags":["a",1],"ship_to":{"postcode":42},"carrier":"null"}',
    '{"a.b":1,"a":{"b":2,"":{"c":[{"d":1}]}}}',
    *[
        '{"channel":"app"',
        '{"channel":"app"} x',
        "{'channel':'app'}",
        '{"channel":"app"},1',
    ],
    *["[]", "null", '"app"', "7", "", None],
]
PREFERENCES = [
    '{"locale":"de","page_size":20,"interests":["b","a","b"],"alerts":{"mail":true},"x":1}',
    '{"Locale":"de","page_size":"20","interests":"a","alerts":{"mail":"yes"}}',
    '{"locale":7,"page_size":2.5,"alerts":false}',
    *["{}", "[1]", '{"locale":', None],
]
START = datetime(2025, 10, 22)


def build(output_dir, sample_dir):
    """Write the dataset to ``output_dir``, extending the sample's schemas and job settings."""
    rng = random.Random(7)
    registry = pq.read_table(f"{sample_dir}/schema_versions.parquet").to_pylist()
    tables = {
        "schema_versions": [
            *registry,
            (900, "shop.broken-value", 1, '{"type":"rec', START),
        ],
        "job_settings": _make_job_settings(sample_dir),
        "topic_log": _make_topic_log(rng, registry),
        "checkpoint_offsets": _make_checkpoint_offsets(),
        "order_changes": _make_changes(
            rng, lambda: _make_order(rng), _make_order_id_changes()
        ),
        "order_item_changes": _make_changes(rng, lambda: _make_order_item(rng)),
        "stored_orders": _make_stored_orders(rng),
        **_make_file_tables(rng),
    }
    tables["till_log"] = []
    for name, rows in tables.items():
        for file_rows in (rows[::2], rows[1::2]):
            write_parquet_file(f"{output_dir}/{name}.parquet", SCHEMAS[name], file_rows)


def _random_log_time(rng):
    day = rng.choice([1, 3, 7, 8, 12])
    return START + timedelta(
        days=day, hours=12, milliseconds=rng.choice([-1, 0, 0, 900, 61_000])
    )


def _make_order(rng):
    return {
        "order_id": rng.choice(ORDER_IDS),
        "status": rng.choice(STATUSES),
        "metadata": rng.choice(METADATA),
        "updated_at": rng.choice(TIMES),
        "customer_id": rng.choice([None, 11, 12]),
        "quantity": rng.choice([0, -3, 2**31 - 1]),
        "coupon_code": rng.choice([None, "", "TEN"]),
        "amount": rng.choice([None, 0.0, -0.0, 12.5]),
        "shipping_type": "air",
        "tier": rng.choice([None, "gold"]),
    }


def _make_order_item(rng):
    return {
        **_make_order(rng),
        "order_id": rng.choice([1, 1, 2, 3, 99]),
        "item_id": rng.choice([1, 2]),
        "product_id": rng.choice([None, 5]),
        "unit_price": rng.choice([None, Decimal("-1.28"), Decimal("9999999999.99")]),
        "created_at": rng.choice(["2025-09-30T23:30:00-08:00", "2025-09-01", "soon"]),
        "depot": "north",
    }


def _make_click(rng):
    minutes = rng.choice([0, 0, 29, 58, 88, 118.5, 148, 300, 329, 358, 1440])
    return {
        "click_id": rng.randrange(3),
        "customer_id": rng.choice([None, 11, 11, 12, 13]),
        "gesture": rng.choice(["LOOK", "PAY"]),
        "page": "/🛒",
        "referrer": rng.choice([None, "/"]),
        "payload": rng.choice([None, b"", bytes(range(256))]),
        "clicked_at": START + timedelta(hours=19, minutes=minutes),
    }


def _make_user(rng):
    return {
        "customer_id": rng.randrange(12),
        "nickname": rng.choice([None, "", " Zoë "]),
        "display_name": rng.choice([None, "", "Zoe\u0308"]),
        "preferences": rng.choice(PREFERENCES),
        "active": rng.random() < 0.5,
        "created_at": rng.choice(["2025-09-30T23:30:00-08:00", None]),
        "updated_at": rng.choice(TIMES),
    }


def _make_product(rng):
    return {
        "product_id": rng.randrange(4),
        "title": "",
        "kind": "TOY",
        "price": rng.choice([Decimal("0.00"), Decimal("-327.68"), Decimal("1.28")]),
        "weight": 0.1,
        "in_stock": True,
        "launched_on": rng.choice([None, date(1969, 12, 31)]),
        "tags": rng.choice([[], ["b", "a", "b"]]),
        "traits": rng.choice([{}, {"é": "1", "Z": "", "a": "x=y"}]),
        "box": rng.choice([None, {"length_mm": 3, "width_mm": None}]),
        "digest": b"\0\xff" * 4,
        "maker": rng.choice([None, -7, "acme"]),
        "restock_at": rng.choice([None, datetime(2025, 3, 30, 2, 30)]),
        "updated_at": datetime(2025, 10, 23, 23, 59, 59, 999_999),
    }


def _make_topic_log(rng, registry):
    topic_specs = {
        "shop.orders": (_make_order, "order_id", 150),
        "shop.order_items": (_make_order_item, "order_id", 60),
        "shop.clickstream": (_make_click, "customer_id", 70),
        "shop.users": (_make_user, "customer_id", 40),
        "shop.products": (_make_product, "product_id", 30),
        "shop.lookups": (
            lambda rng: {"code": rng.choice("abc"), **_make_order(rng)},
            "code",
            12,
        ),
    }
    rows = []
    for topic, (make_record, key_field, count) in topic_specs.items():
        versions = [row for row in registry if row["subject"] == f"{topic}-value"]
        positions = [
            (partition, 2**33 + step * 5_000)
            for step in range(count // 2)
            for partition in range(3)
        ]
        log_entry = None
        for index, position in enumerate(
            sorted(rng.sample(positions, count), key=lambda p: p[1])
        ):
            version = rng.choice(versions)
            value = make_record(rng)
            schema = json.loads(version["schema_text"])
            message = encode_framed(version["schema_id"], schema, value)
            message = message[:5] + encode(
                schema, value, sized_blocks=rng.random() < 0.5
            )
            key = rng.choice([None, *[str(value[key_field]).encode()] * 9])
            if index > count // 2 and rng.random() < 0.4:
                message = rng.choice(_make_corrupt_variants(message))
            elif rng.random() < 0.08:
                key = rng.choice([key, key, b"007", b"2\n", b"0" * 18 + b"3"])
                message = None
            log_entry = (
                log_entry
                if log_entry and rng.random() < 0.1
                else (_random_log_time(rng), key, message)
            )
            rows.append((topic, *position, *log_entry))
    rows.append(("shop.heartbeat", 0, 0, START, None, b"alive"))
    rows.append(("shop.broken", 0, 2**62, START, b"", b"\0\0\0\x03\x84"))
    rows.append(("a/b=c {é}", 0, 0, START, b"\xff", b""))
    return rows


def _make_corrupt_variants(message):
    unknown_id = b"\0\xff\xff\xff\xfe"
    wrong_subject_id = b"\0\0\0\0\xcb"
    truncated = [b"", message[:4], message[:5], message[:-1]]
    return [
        *truncated,
        b"\1" + message[1:],
        unknown_id,
        wrong_subject_id + b"\2",
        message + b"more",
    ]


def _make_checkpoint_offsets():
    def make_offsets_json(topic, **steps):
        return json.dumps(
            {topic: {name[1:]: 2**33 + n * 5_000 for name, n in steps.items()}}
        )

    return [
        ("orders", 0, make_offsets_json("shop.orders", p0=5, p1=5, p2=5), True),
        ("orders", 4, make_offsets_json("shop.orders", p0=20, p1=999), True),
        ("orders", 5, make_offsets_json("shop.orders", p0=30, p2=10, p9=1), False),
        ("users", 0, make_offsets_json("shop.users", p0=3), False),
        ("lines", 0, make_offsets_json("shop.order_items", p0=-1, p1=3), True),
        ("both", 0, make_offsets_json("shop.users", p0=3), True),
        ("both", 1, '{"shop.lookups":{}}', True),
        ("both", 2, '{"shop.orders":{"0":', True),
        ("beat", 0, '{"shop.heartbeat":{"0":1}}', True),
    ]


def _make_order_id_changes():
    chain = [(100 + step, 99 + step) for step in range(21)]
    cycles_and_forks = [
        (200, 200),
        (201, 202),
        (202, 201),
        (203, 202),
        (300, None),
        (301, 300),
        (302, 300),
    ]
    return [
        {"order_id": key, "previous_order_id": previous_key}
        for key, previous_key in chain + cycles_and_forks
    ]


def _make_changes(rng, make_record, extra_records=()):
    positions = [
        (partition, 2**33 + step * 100_000)
        for step in range(100)
        for partition in range(2)
    ]
    records = [
        *(
            {**make_record(), rng.choice(["order_id", "item_id", *"abcdef"]): None}
            for _ in range(130)
        ),
        *extra_records,
    ]
    rows = [
        {
            "log_partition": partition,
            "log_offset": offset,
            "log_time": _random_log_time(rng),
            **record,
        }
        | {"batch_no": rng.choice([1, 2, 7])}
        for (partition, offset), record in zip(
            rng.sample(positions, len(records)), records
        )
    ]
    return rows + rng.sample(rows, 15)


def _make_stored_orders(rng):
    days = ["2025-10-15", "2025-10-23", "2025-10-23", "2025-10-25", "", None]
    rows = [
        {
            **_make_order(rng),
            "order_id": rng.choice([None, 8, *ORDER_IDS]),
            "dt": rng.choice(days),
        }
        for _ in range(60)
    ]
    return [*rows, *rows[:5], {**rows[0], "status": "dispatched", "dt": "2025-10-15"}]


def _make_file_tables(rng):
    cutoff = datetime(2025, 10, 29)
    actions = []
    listing = []
    timestamps = [
        cutoff - timedelta(days=1),
        cutoff - timedelta(microseconds=1),
        cutoff,
    ]
    for index in range(90):
        table = rng.choice("aaab")
        day = rng.choice(["2025-10-23", "2025-10-23", "", None])
        path = f"{table}/{rng.choice(['', '', '', '_log/', 'x_/', '.'])}{index}.parquet"
        size = rng.choice([0, 1000, 2**25, 2**28, 2**29, 2**29, 2**30 - 1, 2**30])
        for version in rng.sample([0, 1, 2, 40_000], rng.randrange(3)):
            action = rng.choice(["add", "add", "add", "remove", "note"])
            record_count = rng.choice([None, *range(30)])
            actions.append(
                (
                    table,
                    version,
                    rng.choice(timestamps),
                    "MERGE",
                    action,
                    path,
                    day,
                    size,
                    record_count,
                )
            )
        if rng.random() < 0.9:
            listed_table = rng.choice([table] * 9 + ["unknown"])
            listing.append(
                (
                    path,
                    listed_table,
                    rng.choice([size] * 5 + [7]),
                    rng.choice(timestamps),
                )
            )
    return {"file_actions": actions, "stored_files": listing}


def _make_job_settings(sample_dir):
    rows = pq.read_table(f"{sample_dir}/job_settings.parquet").to_pylist()
    base_settings = next(row for row in rows if row["settings_file"] == "lookups.json")
    overrides = [
        {"write_mode": None, "max_offsets_per_trigger": 1},
        {"primary_keys": ["Code"]},
        {"topic": "shop.refunds"},
        {
            "job_name": "",
            "write_mode": "upsert ",
            "partition_columns": None,
            "time_column": "",
        },
    ]
    return rows + [
        base_settings | v | {"settings_file": f"{n}.json"}
        for n, v in enumerate(overrides)
    ]
