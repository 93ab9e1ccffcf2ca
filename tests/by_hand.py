"""Pure-Python reference implementations of the message-decoding jobs, used as test oracles."""

import json
import re
import struct
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.plain_avro import AvroDecodeError, decode

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)


def format_timestamp(timestamp, pattern="%Y-%m-%d"):
    if isinstance(timestamp, str) and TIMESTAMP_PATTERN.fullmatch(timestamp.strip()):
        try:
            timestamp = datetime.fromisoformat(timestamp.strip()).astimezone(UTC)
        except ValueError:
            return None
    return timestamp.strftime(pattern) if isinstance(timestamp, datetime) else None


def log_order(row):
    return row["log_offset"], row["log_time"], row["log_partition"]


def latest_per_key(rows, *key_columns):
    """Return the latest row for each key. Rows must already be sorted in ascending order."""
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def split_into_batches(messages):
    offsets_by_partition = defaultdict(list)
    batches = defaultdict(list)
    for message in messages:
        offsets_by_partition[message["log_partition"]].append(message["log_offset"])
    for message in messages:
        offsets = offsets_by_partition[message["log_partition"]]
        batches[
            4 * (message["log_offset"] - offsets[0]) // (offsets[-1] - offsets[0] + 1)
        ].append(message)
    return sorted(batches.items())


def filter_decodable(messages):
    return [message for message in messages if message["reason"] is None]


class ReferenceShop:
    """In-memory dataset. Each method named after a job produces its expected rows as dicts."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.log = sorted(self.table("topic_log"), key=log_order)
        self.subjects = defaultdict(list)
        for row in sorted(
            self.table("schema_versions"), key=lambda row: row["schema_version"]
        ):
            self.subjects[row["subject"]].append(row)

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def read(self, message, reader=None):
        """Return the message with its decoded fields, or with the reason decoding failed."""
        value = message["msg_value"]
        versions = self.subjects[message["topic"] + "-value"]
        if value is None or len(value) < 5 or value[0]:
            reason = (
                "null_value"
                if value is None
                else "bad_magic" if value[4:] else "too_short"
            )
            return {**message, "reason": reason}
        message = {**message, "header_id": struct.unpack(">i", value[1:5])[0]}
        writer = next(
            (v for v in versions if v["schema_id"] == message["header_id"]), None
        )
        if writer is None:
            return {**message, "reason": "unknown_schema"}
        try:
            writer_schema, reader_schema = (
                json.loads(v["schema_text"]) for v in (writer, reader or versions[-1])
            )
            decoded = decode(writer_schema, value[5:])
            writer_types = {f["name"]: f["type"] for f in writer_schema["fields"]}
            if any(
                (writer_types.get(f["name"]), f["type"]) == ("long", "int")
                for f in reader_schema["fields"]
            ):
                raise AvroDecodeError
            fields = {
                f["name"]: decoded[f["name"]] if f["name"] in decoded else f["default"]
                for f in reader_schema["fields"]
            }
        except (AvroDecodeError, KeyError, ValueError):
            return {**message, "reason": "bad_body"}
        derived = {
            "writer_version": writer["schema_version"],
            "dt": format_timestamp(fields.get("updated_at")),
        }
        return {**message, **fields, **derived, "reason": None, "as_written": decoded}

    def messages(self, topic):
        return [self.read(message) for message in self.log if message["topic"] == topic]

    def records(self, topic):
        return filter_decodable(self.messages(topic))

    def decode_mixed_versions(self):
        return self.records("shop.orders")

    def decode_nested_types(self):
        for product in self.records("shop.products"):
            yield product | {
                "traits": sorted(
                    f"{key}={value}" for key, value in product["traits"].items()
                ),
                "digest_hex": product["digest"].hex(),
                (
                    "maker_name" if isinstance(product["maker"], str) else "maker_id"
                ): product["maker"],
                **{
                    f"box_{name}": size for name, size in (product["box"] or {}).items()
                },
            }

    def dead_letter_messages(self):
        for message in map(self.read, self.log):
            if message["reason"]:
                value = message["msg_value"]
                yield message | {"value_bytes": None if value is None else len(value)}

    def message_key_audit(self):
        primary_keys = {
            "shop.orders": ["order_id"],
            "shop.order_items": ["order_id", "item_id"],
            "shop.users": ["customer_id"],
        }
        for topic, key_columns in primary_keys.items():
            counts_by_day = defaultdict(Counter)
            for record in self.records(topic):
                expected_key = ":".join(
                    str(record[name]) for name in key_columns
                ).encode()
                counts_by_day[format_timestamp(record["log_time"])].update(
                    messages=1,
                    unkeyed_messages=int(record["msg_key"] is None),
                    miskeyed_messages=int(
                        record["msg_key"] not in (None, expected_key)
                    ),
                )
            yield from (
                {"topic": topic, "log_day": day, **counts}
                for day, counts in counts_by_day.items()
            )

    def orders_upsert_ingest(self):
        return latest_per_key(self.records("shop.orders"), "order_id", "dt")

    def order_items_upsert_ingest(self):
        return latest_per_key(
            self.records("shop.order_items"), "order_id", "item_id", "dt"
        )

    def order_items_price_lookup(self):
        products = sorted(
            self.records("shop.products"), key=lambda product: product["updated_at"]
        )
        timestamp_format = "%Y-%m-%d %H:%M:%S.%f"
        for line in self.records("shop.order_items"):
            changed_at, matched_product = (
                format_timestamp(line["updated_at"], timestamp_format) or "",
                {},
            )
            for product in (
                p for p in products if p["product_id"] == line["product_id"]
            ):
                if (
                    format_timestamp(product["updated_at"], timestamp_format)
                    <= changed_at
                ):
                    matched_product = product
            column_mapping = {
                "title": "title",
                "list_price": "price",
                "priced_at": "updated_at",
            }
            yield line | {
                target: matched_product.get(source)
                for target, source in column_mapping.items()
            }

    def append_crash_restart(self):
        return self.records("shop.order_items")

    def clickstream_append_ingest(self):
        for click in self.records("shop.clickstream"):
            payload = None if click["payload"] is None else click["payload"].hex()
            yield click | {
                "payload_hex": payload,
                "dt": format_timestamp(click["clicked_at"]),
            }

    def orders_append_dedup_ingest(self):
        for _, batch in split_into_batches(self.messages("shop.orders")):
            yield from latest_per_key(filter_decodable(batch), "order_id")

    def users_json_struct_ingest(self):
        def get_typed_field(parent, key, expected_type):
            value = parent.get(key) if type(parent) is dict else None
            return value if type(value) is expected_type else None

        users = self.records("shop.users")
        users = [
            user | {"created_month": format_timestamp(user["created_at"], "%Y-%m")}
            for user in users
        ]
        for user in latest_per_key(users, "customer_id", "created_month"):
            try:
                parsed = json.loads(user["preferences"] or "")
            except ValueError:
                parsed = None
            yield user | {
                "has_preferences": type(parsed) is dict,
                "locale": get_typed_field(parsed, "locale", str),
                "page_size": get_typed_field(parsed, "page_size", int),
                "interests": get_typed_field(parsed, "interests", list),
                "alerts_mail": get_typed_field(
                    get_typed_field(parsed, "alerts", dict), "mail", bool
                ),
            }

    def upsert_with_deletes(self):
        orders = defaultdict(dict)
        for message in self.messages("shop.orders"):
            if message["reason"] is None:
                orders[message["order_id"]][message["dt"]] = message
            elif message["reason"] == "null_value":
                if re.fullmatch(rb"[0-9]{1,18}", message["msg_key"] or b""):
                    orders.pop(int(message["msg_key"]), None)
        return [row for rows_by_day in orders.values() for row in rows_by_day.values()]

    def orders_schema_evolution_ingest(self):
        versions = self.subjects["shop.orders-value"]
        table = defaultdict(dict)
        for version in versions:
            for message in self.log:
                registered = [
                    v for v in versions if v["registered_at"] <= message["log_time"]
                ]
                if (
                    message["topic"] == "shop.orders"
                    and version is [versions[0], *registered][-1]
                ):
                    for order in filter_decodable([self.read(message, version)]):
                        table[order["order_id"], order["dt"]].update(order)
        return table.values()

    def orders_scheduled_runs(self):
        cutoff = datetime(2025, 10, 29, 12, tzinfo=UTC)
        messages = self.messages("shop.orders")
        stored_keys = set()
        for run_no in (1, 2, 3):
            batch = [
                m for m in messages if run_no == (1 if m["log_time"] < cutoff else 2)
            ]
            batch_keys = {
                (order["order_id"], order["dt"]) for order in filter_decodable(batch)
            }
            yield {
                "run_no": run_no,
                "messages_read": len(batch),
                "messages_skipped": len(batch) - len(filter_decodable(batch)),
                "rows_inserted": len(batch_keys - stored_keys),
                "rows_updated": len(batch_keys & stored_keys),
                "table_rows": len(stored_keys := stored_keys | batch_keys),
            }

    def checkpoint_resume(self):
        batches = [
            row
            for row in self.table("checkpoint_offsets")
            if row["job_name"] == "orders"
        ]
        batches.sort(key=lambda row: row["batch_no"])
        last_committed = [row for row in batches if row["is_committed"]][-1]
        start, end = (
            json.loads(row["end_offsets"])["shop.orders"]
            for row in (last_committed, batches[-1])
        )
        for message in self.messages("shop.orders"):
            partition = str(message["log_partition"])
            offset = message["log_offset"]
            if offset >= start.get(partition, offset):
                yield message | {"replayed": offset < end.get(partition, offset)}

    def strict_ingest_stop(self):
        stopped = False
        for batch_no, batch in split_into_batches(self.messages("shop.order_items")):
            undecodable = [m for m in batch if m["reason"] not in (None, "null_value")]
            row = {"batch_no": batch_no, "messages": len(batch), "rows_stored": 0}
            if stopped:
                yield row | {"outcome": "not_run"}
            elif stopped := bool(undecodable):
                partition, offset = min(
                    (m["log_partition"], m["log_offset"]) for m in undecodable
                )
                yield row | {
                    "outcome": "failed",
                    "bad_partition": partition,
                    "bad_offset": offset,
                }
            else:
                yield row | {
                    "outcome": "written",
                    "rows_stored": len(filter_decodable(batch)),
                }

    def grouped_topics_ingest(self):
        for job in self.table("job_settings"):
            if job["job_group"] == "low_volume":
                yield job | self._listed_job(job)

    def _listed_job(self, job):
        mode = job["write_mode"] or "append"
        keys = job["primary_keys"] or []
        versions = self.subjects[f"{job['topic']}-value"]
        partition_columns = job["partition_columns"]
        is_valid_mode = mode == "append" or (mode == "upsert" and keys)
        if (
            not (job["job_name"] and is_valid_mode and versions)
            or partition_columns is None
        ):
            return {"outcome": "failed"}
        fields = {
            field["name"] for field in json.loads(versions[-1]["schema_text"])["fields"]
        }
        if not {*keys, *partition_columns, job["time_column"]} <= {
            *fields,
            job["partition_name"],
            None,
        }:
            return {"outcome": "failed"}
        rows = self.records(job["topic"])
        if job["time_column"]:
            pattern = {"yyyy-MM-dd": "%Y-%m-%d", "yyyy-MM": "%Y-%m"}[
                job["partition_format"]
            ]
            rows = [
                r
                | {
                    job["partition_name"]: format_timestamp(
                        r[job["time_column"]], pattern
                    )
                }
                for r in rows
            ]
        if keys:
            rows = latest_per_key(
                rows, *keys, *(partition_columns if mode == "upsert" else ())
            )
        return {
            "outcome": "loaded",
            "messages_read": len(self.messages(job["topic"])),
            "table_rows": len(rows),
            "table_partitions": (
                len(latest_per_key(rows, *partition_columns))
                if partition_columns
                else 0
            ),
        }

    def order_totals_from_topics(self):
        orders = {order["order_id"]: order for order in self.records("shop.orders")}
        lines = defaultdict(list)
        for line in latest_per_key(
            self.records("shop.order_items"), "order_id", "item_id"
        ):
            lines[line["order_id"]].append((line["quantity"], line["unit_price"]))
        for order_id in orders.keys() | lines.keys():
            amounts = [
                quantity * price
                for quantity, price in lines[order_id]
                if price is not None
            ]
            yield orders.get(order_id, {"order_id": order_id}) | {
                "has_order": order_id in orders,
                "line_count": len(lines[order_id]),
                "unpriced_lines": len(lines[order_id]) - len(amounts),
                "lines_total": sum(amounts) if amounts else None,
            }

    def column_rename_migration(self):
        for user in self.records("shop.users"):
            writer_record = user["as_written"]
            yield user | {
                "display_name": writer_record.get(
                    "display_name", writer_record.get("nickname")
                )
            }

    def stream_retry_dedup(self):
        return latest_per_key(
            self.records("shop.clickstream"), "log_time", "msg_key", "msg_value"
        )

    def stream_click_sessions(self):
        clicks = latest_per_key(
            self.records("shop.clickstream"), "click_id", "customer_id", "clicked_at"
        )
        customer_clicks = [
            (c["customer_id"], c["clicked_at"])
            for c in clicks
            if c["customer_id"] is not None
        ]
        sessions = [{"customer_id": None}]
        for customer_id, clicked_at in sorted(customer_clicks):
            last_session = sessions[-1]
            if last_session["customer_id"] != customer_id or clicked_at - last_session[
                "session_end"
            ] >= timedelta(minutes=30):
                sessions.append(
                    {
                        "customer_id": customer_id,
                        "session_start": clicked_at,
                        "click_count": 0,
                    }
                )
            sessions[-1]["session_end"] = clicked_at
            sessions[-1]["click_count"] += 1
        return sessions[1:]

    def key_counts(self):
        """Count occurrences of each key by topic and day, with per-topic totals under 'all'."""
        counts = defaultdict(Counter)
        for message in self.log:
            for day in (format_timestamp(message["log_time"]), "all"):
                keys = [] if message["msg_key"] is None else [message["msg_key"].hex()]
                counts[message["topic"], day].update(keys)
        return counts
