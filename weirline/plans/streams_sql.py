"""DuckDB SQL for the expected final state of the tables maintained from change streams."""

from weirline.plans.shop_sql import DELIVERY_ORDER_DESC, ORDERS

_CURRENT_ORDERS = f"""(
    SELECT * FROM order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {DELIVERY_ORDER_DESC}) = 1)"""

HOURLY_VOLUME = f"""
SELECT date_trunc('hour', changed_at) AS hour_start, status, count(*) AS changes,
       max(log_time) AS last_log_time
FROM {ORDERS} GROUP BY 1, 2
"""

STATUS_COUNTS = f"""
SELECT status, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM {_CURRENT_ORDERS} GROUP BY status
"""

LINES_WITH_ORDERS = f"""
WITH lines AS (
    SELECT * FROM order_item_changes WHERE order_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY {DELIVERY_ORDER_DESC}) = 1
)
SELECT l.order_id, item_id, l.status AS item_status, l.quantity, unit_price,
       o.order_id IS NOT NULL AS has_order, o.status AS order_status, customer_id
FROM lines l LEFT JOIN {_CURRENT_ORDERS} o ON o.order_id = l.order_id
"""
