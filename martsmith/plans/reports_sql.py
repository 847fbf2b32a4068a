"""DuckDB reference queries for the ``reports`` jobs, including exact values for approximations."""

from martsmith.plans.models_sql import (
    AMOUNT_PAID,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_EMPLOYEES,
    DIM_PRODUCTS,
    EXACT_AMOUNT,
    FACT_ORDERS,
    ORDER_LINES,
    STG_ORDERS,
    calendar_sql,
    month_start,
    union_all,
    with_customer_key,
)
from martsmith.sources.shop_schema import SOURCES

POINT_LOOKUP = "SELECT * FROM order_headers WHERE order_id = 42"

_ROW_COUNT_SOURCES = {name: f"FROM {name}" for name in SOURCES} | {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_employees": DIM_EMPLOYEES,
    "dim_date": DIM_DATE,
    "fact_orders": FACT_ORDERS,
}

TABLE_ROW_COUNTS = union_all(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _ROW_COUNT_SOURCES.items()
)

FACT_PREVIEW = f"SELECT * FROM ({FACT_ORDERS}) ORDER BY order_item_id LIMIT 5"

ORDERS_WITH_CUSTOMERS = """
SELECT order_id, order_date, first_name || ' ' || last_name AS full_name, city
FROM order_headers JOIN customers USING (customer_id)
"""

_ORDER_DAYS = calendar_sql(
    "(SELECT min(order_date) FROM order_headers)",
    "(SELECT max(order_date) FROM order_headers)",
)

ORDER_CALENDAR = f"""
SELECT *, (SELECT count(*) FROM order_headers WHERE order_date = date_day) AS order_count
FROM ({_ORDER_DAYS})
"""

MONTHLY_REVENUE_SOURCE = f"""
SELECT {month_start("order_date")} AS month_start, sum({EXACT_AMOUNT})::DECIMAL(38, 6) AS revenue
FROM ({ORDER_LINES})
GROUP BY ALL
"""

ORDER_INVOICE_TOTALS = f"""
SELECT order_id, round(coalesce(sum({EXACT_AMOUNT}), 0), 2)::DECIMAL(18, 2) AS amount_due
FROM order_headers LEFT JOIN order_items USING (order_id)
WHERE order_status <> 'cancelled'
GROUP BY order_id
"""

ORDER_NET_TOTALS = f"""
SELECT order_id, count(*) AS line_count, sum(net_amount)::DECIMAL(18, 2) AS net_amount_total
FROM ({ORDER_LINES})
GROUP BY ALL
"""

PAYMENTS_PER_ORDER = """
SELECT order_id, sum(amount)::DECIMAL(18, 2) AS amount_paid, max(paid_at) AS last_paid_at
FROM payments
GROUP BY ALL
"""

TOP_ORDERS_BY_LINES = f"""
SELECT order_id, count(*) AS line_items FROM ({ORDER_LINES})
GROUP BY ALL ORDER BY line_items DESC, order_id LIMIT 5
"""

DEGENERATE_DIM_COUNTS = f"""
SELECT order_id, order_status, channel, count(*) AS line_count FROM ({ORDER_LINES})
GROUP BY ALL ORDER BY order_id LIMIT 10
"""

GRAIN_SAFE_SUM = f"""
WITH lines AS (SELECT order_id, {AMOUNT_PAID} AS amount FROM ({ORDER_LINES}) o),
orders_once AS (SELECT DISTINCT * FROM lines)
SELECT (SELECT coalesce(sum(amount), 0) FROM lines)::DECIMAL(28, 2) AS naive_sum,
       (SELECT coalesce(sum(amount), 0) FROM orders_once)::DECIMAL(28, 2) AS grain_safe_sum,
       (SELECT coalesce(sum(amount), 0) FROM payments)::DECIMAL(28, 2) AS source_total
"""

DAYS_TO_SHIP_AVERAGE = f"""
SELECT {month_start("order_date")} AS month_start, channel, count(*) AS order_count,
       count(ship_date) AS shipped_orders, avg(days_to_ship) AS avg_days_to_ship
FROM ({STG_ORDERS})
WHERE order_id IN (SELECT order_id FROM order_items)
GROUP BY ALL
"""

WEIGHTED_DISCOUNT = f"""
WITH weighted AS (
    SELECT category, channel, discount_pct, quantity::DECIMAL(20, 0) * l.unit_price AS weight
    FROM ({ORDER_LINES}) l JOIN products USING (product_id)
)
SELECT category, channel, sum(weight)::DECIMAL(28, 2) AS gross_amount,
       sum(weight * discount_pct)::DOUBLE / nullif(sum(weight), 0) AS weighted_discount_pct
FROM weighted
GROUP BY category, channel
"""

DRILL_ACROSS_RETURNS = f"""
WITH lines AS (
    SELECT l.*, ifnull(category, 'Unknown') AS category
    FROM ({ORDER_LINES}) l LEFT JOIN products USING (product_id)
), ordered AS (
    SELECT {month_start("order_date")} AS month_start, category,
           sum(quantity) AS quantity, sum(net_amount) AS amount
    FROM lines GROUP BY ALL
), returned AS (
    SELECT {month_start("updated_at")} AS month_start, category,
           sum(quantity) AS quantity, sum(net_amount) AS amount
    FROM lines WHERE order_status = 'returned' GROUP BY ALL
)
SELECT month_start, category,
       ifnull(ordered.quantity, 0)::BIGINT AS ordered_quantity,
       ifnull(ordered.amount, 0)::DECIMAL(28, 2) AS ordered_amount,
       ifnull(returned.quantity, 0)::BIGINT AS returned_quantity,
       ifnull(returned.amount, 0)::DECIMAL(28, 2) AS returned_amount
FROM ordered FULL JOIN returned USING (month_start, category)
"""

SCD7_AS_WAS_AS_IS = f"""
WITH fact AS ({with_customer_key(ORDER_LINES, "order_item_id", "order_date")}),
versions AS ({DIM_CUSTOMERS}),
sides AS (
    SELECT region, segment, net_amount AS as_was, 0 AS as_is
    FROM fact LEFT JOIN versions USING (customer_key)
    UNION ALL
    SELECT region, segment, 0, net_amount
    FROM fact LEFT JOIN (SELECT * FROM versions WHERE is_current) USING (customer_id)
)
SELECT ifnull(region, 'Unknown') AS region, ifnull(segment, 'Unknown') AS segment,
       sum(as_was)::DECIMAL(28, 2) AS revenue_as_was, sum(as_is)::DECIMAL(28, 2) AS revenue_as_is
FROM sides
GROUP BY 1, 2
"""

EXACT_DISTINCT_BUYERS = f"""
SELECT ['month_category', 'month', 'category', 'all'][grouping(month_start, category) + 1] AS grain,
       month_start, category, count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, {month_start("order_date")} AS month_start FROM ({ORDER_LINES}))
JOIN products USING (product_id)
GROUP BY CUBE (month_start, category)
HAVING count(*) > 0
"""

SORTED_ORDER_VALUES = f"""
SELECT year(order_date)::INT AS year, channel, list_sort(list(net_amount_total)) AS order_values
FROM ({ORDER_NET_TOTALS}) JOIN order_headers USING (order_id)
GROUP BY ALL
"""
