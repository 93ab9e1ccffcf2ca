"""DuckDB reference query for the upsert recovery scenario: the result of a crash-free run."""

from weirline.plans.shop_sql import DELIVERY_ORDER_DESC, ORDERS, STORED_ORDERS

ORDERS_AFTER_ALL_BATCHES = f"""
WITH winners AS (
    SELECT *, true AS won FROM {ORDERS}
    QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY {DELIVERY_ORDER_DESC}) = 1
)
SELECT if(won, w.order_id, s.order_id) AS order_id, if(won, w.status, s.status) AS status,
       if(won, w.updated_at, s.updated_at) AS updated_at, if(won, w.dt, s.dt) AS dt
FROM {STORED_ORDERS} s FULL JOIN winners w
  ON s.order_id IS NOT DISTINCT FROM w.order_id AND s.dt IS NOT DISTINCT FROM w.dt
"""
