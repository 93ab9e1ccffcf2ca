"""DuckDB reference queries for the change reports that have exact results."""

from weirline.plans.shop_sql import (
    DELIVERY_ORDER_DESC,
    LOG_ORDER_DESC,
    ORDERS,
    STORED_ORDERS,
)

STATUS_PERIODS = f"""
WITH marked AS (
    SELECT *, row_number() OVER history AS place,
           row_number() OVER history = 1
               OR status IS DISTINCT FROM lag(status) OVER history AS opens
    FROM (SELECT DISTINCT * FROM {ORDERS} WHERE order_id IS NOT NULL)
    WINDOW history AS (PARTITION BY order_id ORDER BY batch_no, log_offset, log_time, log_partition)
), periods AS (
    SELECT order_id, period_no, status, arg_min(log_time, place) AS valid_from, count(*) AS changes
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY place) AS period_no
          FROM marked)
    GROUP BY order_id, period_no, status
)
SELECT order_id, period_no, status, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to, changes,
       period_no = max(period_no) OVER (PARTITION BY order_id) AS is_current
FROM periods
"""

CHANGE_FEED = f"""
WITH winners AS (
    SELECT * FROM {ORDERS}
    QUALIFY row_number() OVER (PARTITION BY batch_no, order_id, dt ORDER BY {LOG_ORDER_DESC}) = 1
)
SELECT batch_no, order_id, dt,
       CASE WHEN row_number() OVER history = 1 THEN 'insert'
            WHEN status IS NOT DISTINCT FROM lag(status) OVER history
             AND quantity IS NOT DISTINCT FROM lag(quantity) OVER history
             AND metadata IS NOT DISTINCT FROM lag(metadata) OVER history THEN 'unchanged'
            ELSE 'update' END AS change_type,
       lag(status) OVER history AS old_status, status AS new_status,
       lag(quantity) OVER history AS old_quantity, quantity AS new_quantity
FROM winners WINDOW history AS (PARTITION BY order_id, dt ORDER BY batch_no)
"""

KEY_ROOTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT order_id, previous_order_id AS link FROM order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {DELIVERY_ORDER_DESC}) = 1
), descendants AS (
    SELECT order_id, coalesce(link, order_id) AS root_order_id, (link IS NOT NULL)::BIGINT AS hops
    FROM links WHERE link IS NULL OR link NOT IN (SELECT order_id FROM links)
    UNION ALL
    SELECT l.order_id, root_order_id, hops + 1 FROM descendants d JOIN links l ON link = d.order_id
)
SELECT order_id, root_order_id, hops, hops IS NULL AS in_loop
FROM links LEFT JOIN descendants USING (order_id)
"""

STALE_OVERWRITES = f"""
WITH timed AS (
    SELECT *, first_value(changed_at) OVER arrival AS kept_time,
           first_value(status) OVER arrival AS kept_status
    FROM (SELECT DISTINCT * FROM {ORDERS} WHERE order_id IS NOT NULL AND dt IS NOT NULL)
    WINDOW arrival AS (PARTITION BY order_id, dt ORDER BY {DELIVERY_ORDER_DESC})
)
SELECT order_id, dt, kept_time, kept_status, max(changed_at) AS newest_time,
       first(status ORDER BY changed_at DESC, {DELIVERY_ORDER_DESC}) AS newest_status,
       count(*) AS newer_changes
FROM timed WHERE changed_at > kept_time GROUP BY order_id, dt, kept_time, kept_status
"""

LATE_ARRIVALS = f"""
SELECT batch_no, dt, count(*) AS changes, count(DISTINCT order_id) AS orders,
       count(*) FILTER (log_time::DATE > changed_at::DATE) AS late_changes,
       count(*) FILTER (log_time::DATE < changed_at::DATE) AS early_changes,
       floor(max(epoch_us(log_time) - epoch_us(changed_at)) / 1000)::BIGINT AS max_delay_ms
FROM (SELECT DISTINCT * FROM {ORDERS}) GROUP BY batch_no, dt
"""

_DIFFERENCES = ", ".join(
    f"if(bool_or(e.{name} IS DISTINCT FROM s.{name}), '{name}', NULL)"
    for name in ("status", "metadata", "updated_at", "customer_id", "quantity")
)
RECONCILIATION_FINDINGS = f"""
WITH expected AS (
    SELECT * FROM {ORDERS}
    QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY {DELIVERY_ORDER_DESC}) = 1
), compared AS (
    SELECT e.order_id, e.dt, count(is_stored) AS stored_rows,
           concat_ws(',', {_DIFFERENCES}) AS names
    FROM expected e LEFT JOIN (SELECT *, true AS is_stored FROM {STORED_ORDERS}) s
      ON s.order_id IS NOT DISTINCT FROM e.order_id AND s.dt IS NOT DISTINCT FROM e.dt
    GROUP BY e.order_id, e.dt
)
SELECT order_id, dt,
       CASE stored_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'different'
            ELSE 'repeated' END AS finding,
       stored_rows, if(stored_rows = 1, names, NULL) AS differing_columns
FROM compared WHERE stored_rows != 1 OR names != ''
"""


def _column_profile_sql(name: str, is_text: bool) -> str:
    empty_count_sql = f"count(*) FILTER ({name} = '')" if is_text else "NULL"
    max_bytes_sql = f"max(strlen({name}))" if is_text else "NULL"
    return f"""
SELECT batch_no, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       ({empty_count_sql})::BIGINT AS empty_count, ({max_bytes_sql})::INT AS max_bytes
FROM order_changes GROUP BY batch_no
"""


_TEXT_COLUMNS = ("status", "metadata", "updated_at", "tier")
_NUMERIC_COLUMNS = (
    "order_id",
    "customer_id",
    "quantity",
    "amount",
    "previous_order_id",
)
COLUMN_PROFILES = "UNION ALL".join(
    _column_profile_sql(name, name in _TEXT_COLUMNS)
    for name in _TEXT_COLUMNS + _NUMERIC_COLUMNS
)

LAYOUT_COSTS = f"""
WITH changed AS (
    SELECT DISTINCT partition_format, order_id, batch_no,
           left(strftime(changed_at, '%Y-%m-%d-%H'), length(partition_format)) AS part
    FROM {ORDERS},
         unnest(['yyyy-MM', 'yyyy-MM-dd', 'yyyy-MM-dd-HH']) AS formats(partition_format)
), writes AS (
    SELECT partition_format, part, batch_no, count(*) AS changed FROM changed GROUP BY ALL
), sized AS (
    SELECT *, (SELECT count(DISTINCT [order_id]) FROM changed c
               WHERE c.partition_format = w.partition_format AND c.batch_no <= w.batch_no
                 AND c.part IS NOT DISTINCT FROM w.part) AS size
    FROM writes w
), parts AS (
    SELECT partition_format, max(size) AS size, count(*) AS writes, sum(changed) AS changed,
           sum(size) AS written
    FROM sized GROUP BY partition_format, part
)
SELECT partition_format, count(*) AS partitions, sum(size)::BIGINT AS table_rows,
       max(size) AS largest_partition_rows, sum(writes)::BIGINT AS partition_writes,
       sum(changed)::BIGINT AS rows_changed, sum(written)::BIGINT AS rows_written,
       sum(written) / sum(changed) AS write_amplification
FROM parts GROUP BY ALL
"""
