"""DuckDB SQL for the expected results of the append and upsert jobs."""

from weirline.plans.shop_sql import (
    DELIVERY_ORDER_DESC,
    LINES,
    LOG_ORDER_DESC,
    ORDERS,
    STORED_ORDERS,
    parse_timestamp_sql,
)

_MERGE_CONDITION = (
    "s.order_id IS NOT DISTINCT FROM w.order_id AND s.dt IS NOT DISTINCT FROM w.dt"
)
_STORED_JOIN_LATEST = f"""
    (SELECT *, true AS is_stored FROM {STORED_ORDERS}) s
    FULL JOIN (
        SELECT *, true AS is_change FROM {ORDERS}
        QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY {LOG_ORDER_DESC}) = 1
    ) w ON {_MERGE_CONDITION}"""


def _merged_columns_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN is_change THEN w.{c} ELSE s.{c} END AS {c}" for c in columns
    )


LATEST_ORDER_PER_BATCH = f"""
SELECT batch_no, order_id, log_partition, log_offset, status, metadata, updated_at, amount
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY batch_no, order_id ORDER BY {LOG_ORDER_DESC}) = 1
"""

LATEST_LINE_PER_BATCH = f"""
SELECT order_id, item_id, product_id, status, quantity, unit_price, updated_at, dt FROM {LINES}
QUALIFY row_number() OVER (PARTITION BY batch_no, order_id, item_id ORDER BY {LOG_ORDER_DESC}) = 1
"""

LINES_BY_WRITE_MODE = f"""
SELECT target, order_id, item_id, status, quantity, updated_at, dt FROM (
    SELECT 'append_all' AS target, * FROM {LINES}
    UNION ALL
    SELECT 'append_keyed', * FROM {LINES}
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY {LOG_ORDER_DESC}) = 1
    UNION ALL
    SELECT 'upsert', * FROM {LINES}
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id, dt ORDER BY {LOG_ORDER_DESC}) = 1)
"""

MERGED_ORDERS = f"""
SELECT {_merged_columns_sql("order_id", "status", "metadata", "updated_at", "customer_id", "dt")}
FROM {_STORED_JOIN_LATEST}
"""

MERGED_ORDERS_WITH_NEW_COLUMNS = f"""
SELECT {_merged_columns_sql("order_id", "status", "updated_at")}, coupon_code, amount, tier, {_merged_columns_sql("dt")}
FROM {_STORED_JOIN_LATEST}
"""

MERGE_EFFECT_PER_PARTITION = f"""
SELECT {_merged_columns_sql("dt")},
       count(is_stored) AS rows_before,
       count(*) FILTER (is_stored AND is_change) AS rows_updated,
       count(*) FILTER (is_change IS NULL) AS rows_kept,
       count(*) FILTER (is_stored IS NULL) AS rows_inserted,
       count(*) AS rows_after,
       count(is_change) > 0 AS touched
FROM {_STORED_JOIN_LATEST}
GROUP BY 1
"""

LINES_BY_CREATED_MONTH = f"""
SELECT order_id, item_id, strftime({parse_timestamp_sql("created_at")}, '%Y-%m') AS created_month, product_id,
       status, quantity, unit_price, created_at, updated_at
FROM order_item_changes
QUALIFY row_number() OVER (
    PARTITION BY order_id, item_id, created_month ORDER BY {DELIVERY_ORDER_DESC}) = 1
"""

MIRRORED_ORDERS = f"""
SELECT order_id, status, metadata, updated_at, amount, dt FROM {ORDERS}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {DELIVERY_ORDER_DESC}) = 1
"""

NEWEST_ORDER_PER_DAY = f"""
SELECT order_id, status, metadata, updated_at, amount, dt FROM {ORDERS}
QUALIFY row_number() OVER (
    PARTITION BY order_id, dt ORDER BY changed_at DESC NULLS LAST, {DELIVERY_ORDER_DESC}) = 1
"""

BACKFILLED_ORDERS = f"""
SELECT order_id, status, updated_at, customer_id, dt FROM {STORED_ORDERS}
WHERE dt IS NULL OR dt NOT IN ('2025-10-23', '2025-10-24', '2025-10-25')
UNION ALL
SELECT order_id, status, updated_at, customer_id, dt FROM {ORDERS}
WHERE dt IN ('2025-10-23', '2025-10-24', '2025-10-25')
QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY {DELIVERY_ORDER_DESC}) = 1
"""

UPSERT_HISTORY = f"""
WITH matches AS (
    SELECT batch_no, count(*) AS source_rows,
           batch_no = min(batch_no) OVER (PARTITION BY order_id, dt) AS is_new
    FROM {ORDERS} GROUP BY batch_no, order_id, dt
), batches AS (
    SELECT row_number() OVER (ORDER BY batch_no) - 1 AS table_version, batch_no,
           sum(source_rows)::BIGINT AS source_rows,
           count(*) FILTER (is_new) AS rows_inserted, count(*) FILTER (NOT is_new) AS rows_updated
    FROM matches GROUP BY batch_no
)
SELECT table_version, batch_no, if(table_version = 0, 'WRITE', 'MERGE') AS operation, source_rows,
       rows_inserted, rows_updated,
       (sum(rows_inserted) OVER (ORDER BY batch_no))::BIGINT AS table_rows
FROM batches
"""

APPENDED_WITH_EVOLVING_COLUMNS = f"""
SELECT order_id, status, updated_at, coupon_code, NULL::DOUBLE AS amount, NULL::VARCHAR AS tier, dt
FROM {STORED_ORDERS}
UNION ALL
SELECT order_id, status, updated_at, NULL, amount, CASE WHEN batch_no >= 2 THEN tier END, dt
FROM {ORDERS}
"""

LINES_IN_FIRST_SCHEMA = f"""
SELECT order_id, item_id, status, updated_at, dt FROM {LINES}
QUALIFY row_number() OVER (PARTITION BY order_id, item_id, dt ORDER BY {DELIVERY_ORDER_DESC}) = 1
"""

WIDENED_QUANTITIES = f"""
SELECT order_id, quantity::BIGINT AS quantity, dt FROM {STORED_ORDERS}
UNION ALL
SELECT order_id, quantity, dt FROM {ORDERS}
"""
