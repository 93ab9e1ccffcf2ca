"""DuckDB SQL for the expected results of the table validation and repair jobs."""

from weirline.plans.shop_sql import DELIVERY_ORDER_DESC, ORDERS, STORED_ORDERS


def _order_by_desc(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


DISPATCHED_IN_WEEK = """
SELECT order_id, customer_id, metadata, updated_at, dt FROM stored_orders
WHERE dt BETWEEN '2025-10-15' AND '2025-10-21' AND status = 'dispatched'
"""

COUNTS_BY_STATUS = """
SELECT grouping(status) = 1 AS is_total, status, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count
FROM stored_orders GROUP BY ROLLUP (status)
"""

ROWS_PER_PARTITION = (
    f"SELECT dt, count(*) AS row_count FROM {STORED_ORDERS} GROUP BY dt"
)

FIRST_ORDERS = """
SELECT (row_number() OVER (ORDER BY order_id NULLS FIRST, dt NULLS FIRST, updated_at NULLS FIRST,
                                    status NULLS FIRST, metadata NULLS FIRST))::INT AS row_no,
       order_id, status, metadata, updated_at, dt
FROM stored_orders QUALIFY row_no <= 20
"""

CURRENT_ORDERS = f"""
SELECT order_id, status, metadata, updated_at, dt,
       count(DISTINCT coalesce(dt, '')) OVER (PARTITION BY order_id) AS days_stored
FROM {STORED_ORDERS} WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY {_order_by_desc("changed_at", "dt", "updated_at", "status", "metadata")}) = 1
"""

DEDUPLICATED_ORDERS = f"""
SELECT order_id, dt, status, metadata, updated_at, customer_id, quantity, coupon_code,
       count(*) OVER (PARTITION BY order_id, dt) AS copies
FROM {STORED_ORDERS}
QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY
    {_order_by_desc("changed_at", "updated_at", "status", "metadata")},
    {_order_by_desc("customer_id", "quantity", "coupon_code")}) = 1
"""

ORDERS_IN_THEIR_UTC_DAY = f"""
SELECT *, old_dt IS DISTINCT FROM dt AS moved FROM (
    SELECT order_id, status, updated_at, dt AS old_dt, strftime(changed_at, '%Y-%m-%d') AS dt
    FROM {STORED_ORDERS})
"""

ORDERS_AT_EACH_STAGE = f"""
WITH winners AS (
    SELECT *, true AS won FROM {ORDERS}
    QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY {DELIVERY_ORDER_DESC}) = 1
)
SELECT 'loaded' AS stage, order_id, status, updated_at, NULL::DOUBLE AS amount, dt FROM {STORED_ORDERS}
UNION ALL
SELECT unnest(['merged', 'compacted']), if(won, w.order_id, s.order_id),
       if(won, w.status, s.status), if(won, w.updated_at, s.updated_at), w.amount,
       if(won, w.dt, s.dt)
FROM {STORED_ORDERS} s FULL JOIN winners w
  ON s.order_id IS NOT DISTINCT FROM w.order_id AND s.dt IS NOT DISTINCT FROM w.dt
"""
