"""DuckDB SQL fragments shared by the reference queries. None depends on the session time zone."""

LOG_ORDER_DESC = "log_offset DESC, log_time DESC, log_partition DESC"
DELIVERY_ORDER_DESC = f"batch_no DESC, {LOG_ORDER_DESC}"

_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4}-\d\d-\d\d)"
    r"(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?)?\s*$"
)


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a UTC timestamp, yielding NULL if it is invalid."""
    truncated_to_micros = rf"regexp_replace({column}, '(\.\d{{6}})\d+', '\1')"
    date_part, time_part, sign, hours, minutes = (
        f"nullif(regexp_extract({truncated_to_micros}, '{_TIMESTAMP_PATTERN}', {group}), '')"
        for group in range(1, 6)
    )
    utc_offset_minutes = (
        f"coalesce(({sign} || '1')::INT * (60 * {hours}::INT + {minutes}::INT), 0)"
    )
    local_timestamp = f"TRY_CAST({date_part} || ' ' || coalesce({time_part}, '00:00:00') AS TIMESTAMP)"
    return f"({local_timestamp} - to_minutes({utc_offset_minutes}))"


def utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def _with_day_partition(table: str) -> str:
    changed_at = parse_timestamp_sql("updated_at")
    select_clause = (
        f"SELECT * REPLACE ({utc('log_time')} AS log_time), {changed_at} AS changed_at"
    )
    return f"(SELECT *, strftime(changed_at, '%Y-%m-%d') AS dt FROM ({select_clause} FROM {table}))"


ORDERS = _with_day_partition("order_changes")
LINES = _with_day_partition("order_item_changes")
STORED_ORDERS = f"""(SELECT * REPLACE (nullif(dt, '') AS dt), {parse_timestamp_sql("updated_at")} AS changed_at
              FROM stored_orders)"""
LOG = f"""(
    SELECT * REPLACE ({utc("log_time")} AS log_time),
           strftime({utc("log_time")}, '%Y-%m-%d') AS log_day,
           CASE WHEN octet_length(msg_value) >= 5 AND hex(msg_value)[1:2] = '00'
                THEN (('0x' || hex(msg_value)[3:10])::BIGINT + 2147483648) % 4294967296 - 2147483648
           END AS header_id
    FROM topic_log)"""
