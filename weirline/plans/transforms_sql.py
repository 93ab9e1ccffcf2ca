"""DuckDB SQL for the expected results of the transform and JSON jobs."""

from weirline.plans.shop_sql import LOG_ORDER_DESC, ORDERS

_PARSED = "(SELECT *, if(json_valid(metadata), metadata, NULL)::JSON AS doc FROM order_changes)"


def _json_string_sql(path: str) -> str:
    return f"if(json_type(doc, '{path}') = 'VARCHAR', doc ->> '{path}', NULL)"


PARTITION_VALUES = f"""
SELECT log_partition, log_offset, updated_at, dt, strftime(changed_at, '%Y-%m') AS dt_month,
       strftime(changed_at, '%Y-%m-%d-%H') AS dt_hour, strftime(log_time, '%Y-%m-%d') AS log_day
FROM {ORDERS}
"""

METADATA_BY_PATH = f"""
SELECT order_id, metadata, {_json_string_sql("$.channel")} AS channel, {_json_string_sql("$.carrier")} AS carrier,
       {_json_string_sql("$.ship_to.zone")} AS zone, {_json_string_sql("$.tags[0]")} AS first_tag
FROM {_PARSED}
"""

METADATA_LEAVES = f"""
SELECT log_partition, log_offset, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       {_json_string_sql("$.channel")} AS channel,
       if(regexp_full_match(doc -> '$.line_count', '-?[0-9]+([.]0+)?'),
          TRY_CAST(doc ->> '$.line_count' AS BIGINT), NULL) AS line_count,
       if(json_type(doc, '$.gift') = 'BOOLEAN', (doc ->> '$.gift') = 'true', NULL) AS gift,
       if(json_type(doc, '$.tags') = 'ARRAY'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.tags[*]')),
          doc ->> '$.tags[*]', NULL) AS tags,
       {_json_string_sql("$.ship_to.zone")} AS zone, {_json_string_sql("$.ship_to.postcode")} AS postcode,
       {_json_string_sql("$.carrier")} AS carrier
FROM {_PARSED}
"""

METADATA_FIELDS = f"""
WITH RECURSIVE members AS (
    SELECT row_number() OVER () AS row_no, log_time, '$' AS json_path,
           if(json_valid(metadata), metadata, NULL)::JSON AS doc
    FROM {ORDERS} WHERE metadata IS NOT NULL
    UNION ALL
    SELECT row_no, log_time, json_path || '.' || unnest(json_keys(doc)), unnest(doc -> '$.*')
    FROM members WHERE json_type(doc) = 'OBJECT'
)
SELECT json_path,
       CASE WHEN doc IS NULL THEN 'invalid'
            WHEN json_type(doc) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(doc)) END AS json_type,
       count(DISTINCT row_no) AS row_count, min(log_time) AS first_seen, max(log_time) AS last_seen
FROM members GROUP BY 1, 2
"""

ORDERS_WITH_CHANGE_COUNTS = f"""
SELECT batch_no, order_id, first(status ORDER BY {LOG_ORDER_DESC}) AS status,
       count(DISTINCT (log_partition, log_offset)) AS changes_in_batch,
       min(log_offset) AS first_offset
FROM order_changes GROUP BY batch_no, order_id
"""

ORDERS_AFTER_CHAINED_STEPS = f"""
SELECT batch_no, order_id, status, coalesce(changed_at, log_time) AS event_time,
       strftime(coalesce(changed_at, log_time), '%Y-%m-%d') AS dt
FROM {ORDERS} WHERE status IS DISTINCT FROM 'voided'
QUALIFY row_number() OVER (PARTITION BY batch_no, order_id ORDER BY {LOG_ORDER_DESC}) = 1
"""
