"""DuckDB reference queries for the jobs in ``marts``."""

from martsmith.plans.models_sql import (
    DIM_CUSTOMERS,
    FACT_ORDERS,
    ORDER_LINES,
    date_key,
    month_start,
    with_customer_key,
)

MASK_PII = f"""
SELECT customer_key, sha256('demo-salt|' || lower(email)) AS email_hash, country, region, segment,
       valid_from, valid_to, is_current
FROM ({DIM_CUSTOMERS})
"""

FACT_DATE_RANGE = (
    f"FROM ({FACT_ORDERS}) WHERE order_date_key BETWEEN 20241215 AND 20250214"
)

FACT_TABLE_LAYOUT = f"""
SELECT strftime(order_date, '%Y%m')::INT AS order_month, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, sum(net_amount)::DECIMAL(28, 2) AS net_amount_total
FROM ({ORDER_LINES})
GROUP BY ALL
"""

_PAYMENTS_WITH_ORDERS = (
    "SELECT * FROM payments LEFT JOIN order_headers USING (order_id)"
)

FACT_PAYMENTS = f"""
SELECT payment_id, order_id, payment_method, {date_key("paid_at")} AS paid_date_key,
       {date_key("order_date")} AS order_date_key, customer_key, amount
FROM ({with_customer_key(_PAYMENTS_WITH_ORDERS, "payment_id", "paid_at")})
"""

FACT_RETURNS = f"""
SELECT order_item_id, order_id, {date_key("l.updated_at")} AS return_date_key,
       {date_key("order_date")} AS order_date_key, customer_key,
       md5(p.product_id::VARCHAR) AS product_key, quantity, net_amount,
       date_diff('day', order_date, l.updated_at::DATE)::INT AS days_to_return
FROM ({with_customer_key(ORDER_LINES, "order_item_id", "updated_at")}) l
LEFT JOIN products p ON p.product_id = l.product_id
WHERE order_status = 'returned'
"""

PERIODIC_SNAPSHOT = f"""
WITH activity AS (
    SELECT customer_id, {month_start("order_date")} AS active_in, net_amount AS bill, 0 AS receipt
    FROM ({ORDER_LINES}) WHERE order_status <> 'cancelled'
    UNION ALL
    SELECT customer_id, {month_start("paid_at")}, 0, amount
    FROM payments JOIN order_headers USING (order_id)
), months AS (
    SELECT customer_id,
           unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM customers
)
SELECT m.customer_id, month_start,
       coalesce(sum(bill) FILTER (active_in = month_start), 0)::DECIMAL(28, 2) AS billed,
       coalesce(sum(receipt) FILTER (active_in = month_start), 0)::DECIMAL(28, 2) AS paid,
       coalesce(sum(bill - receipt), 0)::DECIMAL(28, 2) AS balance
FROM months m LEFT JOIN activity a ON a.customer_id = m.customer_id AND active_in <= month_start
GROUP BY m.customer_id, month_start
"""

SEMI_ADDITIVE_BALANCE = f"""
SELECT year(month_start)::INT AS year, quarter(month_start)::INT AS quarter, segment,
       sum(billed)::DECIMAL(28, 2) AS billed, sum(paid)::DECIMAL(28, 2) AS paid,
       (sum(balance) FILTER (month(month_start) IN (3, 6, 9, 12)))::DECIMAL(28, 2)
           AS closing_balance,
       sum(balance)::DOUBLE / 3 AS average_balance
FROM ({PERIODIC_SNAPSHOT}) JOIN customers USING (customer_id)
GROUP BY 1, 2, 3
"""
