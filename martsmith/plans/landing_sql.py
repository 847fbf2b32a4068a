"""DuckDB reference queries for the jobs in ``landing``."""

from martsmith.plans.models_sql import ORDER_EVENTS
from martsmith.sources.shop_schema import CHANNELS, ORDER_STATUSES

ORDER_FEED_ADMIT = f"""
SELECT event_id, order_item_id, channel, discount_pct,
       CASE WHEN customer_id IS NULL OR product_id IS NULL OR order_status IS NULL
              OR order_date IS NULL OR quantity IS NULL OR unit_price IS NULL
            THEN 'missing_value'
            WHEN order_status NOT IN {ORDER_STATUSES} OR channel NOT IN {CHANNELS}
            THEN 'not_accepted'
            WHEN quantity < 1 OR unit_price < 0 OR discount_pct NOT BETWEEN 0 AND 100
            THEN 'out_of_range'
            WHEN product_id NOT IN (SELECT product_id FROM products)
              OR employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
              OR customer_id NOT IN (
                  SELECT customer_id FROM customers
                  UNION SELECT customer_id FROM customer_change_log)
            THEN 'unknown_reference'
       END AS reject_reason
FROM ({ORDER_EVENTS})
"""

_HEADER_COLUMNS = (
    "customer_id",
    "employee_id",
    "order_status",
    "channel",
    "order_date",
    "ship_date",
)

NORMALIZE_ORDER_FEED = f"""
WITH lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_feed ORDER BY updated_at DESC, event_id DESC
), headers AS (
    SELECT DISTINCT ON (order_id) * FROM lines ORDER BY updated_at DESC, event_id DESC
)
SELECT l.order_item_id, order_id, l.product_id, l.quantity, l.unit_price, l.discount_pct,
       {", ".join(f"h.{name}" for name in _HEADER_COLUMNS)},
       {" OR ".join(f"l.{name} IS DISTINCT FROM h.{name}" for name in _HEADER_COLUMNS)} AS header_conflict
FROM lines l JOIN headers h USING (order_id)
"""
