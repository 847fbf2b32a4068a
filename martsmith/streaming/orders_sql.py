"""DuckDB reference queries for the ``orders`` job outputs after the full feed is consumed."""

from martsmith.plans.models_sql import EVENT_FACTS, ORDER_EVENTS
from martsmith.sources.shop_schema import ORDER_STATUSES

STREAM_FACT_APPEND = f"""
SELECT event_id, order_item_id, order_id, order_status, updated_at, order_date_key, customer_key,
       product_key, employee_key, quantity, net_amount, margin_amount
FROM ({EVENT_FACTS})
"""

STREAM_DAILY_REVENUE = f"""
SELECT order_date, channel, count(*) AS line_count,
       sum(ifnull(net_amount, 0))::DECIMAL(28, 2) AS revenue
FROM (
    SELECT DISTINCT ON (order_item_id) * FROM ({ORDER_EVENTS})
    ORDER BY updated_at DESC, event_id DESC
)
WHERE order_date IS NOT NULL
GROUP BY ALL
"""

STREAM_ORDER_LIFECYCLE = f"""
SELECT order_id,
       last(order_status ORDER BY updated_at, event_id) FILTER (order_status IN {ORDER_STATUSES})
           AS current_status,
       min(updated_at) FILTER (order_status = 'pending') AS placed_at,
       min(updated_at) FILTER (order_status = 'shipped') AS shipped_at,
       min(updated_at) FILTER (order_status = 'delivered') AS delivered_at,
       min(updated_at) FILTER (order_status = 'cancelled') AS cancelled_at,
       min(updated_at) FILTER (order_status = 'returned') AS returned_at
FROM order_feed
GROUP BY order_id
"""
