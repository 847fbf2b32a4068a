"""DuckDB reference queries for the ``star`` jobs."""

from martsmith.plans.models_sql import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_EMPLOYEES,
    DIM_PRODUCTS,
    FACT_ORDERS,
    ORDER_LINES,
    month_start,
)

_LINES_IN_CALENDAR = f"""
SELECT * FROM ({ORDER_LINES}) WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2026-04-01'
"""

STAR_REVENUE = f"""
SELECT year(order_date)::INT AS year, monthname(order_date) AS month_name, category,
       sum(net_amount)::DECIMAL(28, 2) AS revenue
FROM ({_LINES_IN_CALENDAR}) JOIN products USING (product_id)
GROUP BY ALL
"""

SNOWFLAKE_REVENUE = f"""
SELECT year(order_date)::INT AS year, monthname(order_date) AS month_name, category, subcategory,
       sum(net_amount)::DECIMAL(28, 2) AS revenue
FROM ({_LINES_IN_CALENDAR}) JOIN ({DIM_PRODUCTS}) USING (product_id)
GROUP BY ALL
"""

MONTHLY_REVENUE_MART = f"""
SELECT {month_start("order_date")} AS month_start, sum(net_amount)::DECIMAL(28, 2) AS revenue
FROM ({_LINES_IN_CALENDAR})
GROUP BY ALL
"""

STAR_MARGIN_BY_REGION = f"""
SELECT year, quarter, ifnull(c.region, 'Unknown') AS customer_region,
       ifnull(e.region, 'Unknown') AS employee_region, ifnull(p.category, 'Unknown') AS category,
       count(DISTINCT order_id) AS order_count, sum(net_amount)::DECIMAL(28, 2) AS revenue,
       sum(margin_amount)::DECIMAL(28, 2) AS margin
FROM ({FACT_ORDERS})
JOIN ({DIM_DATE}) ON date_key = order_date_key
LEFT JOIN ({DIM_CUSTOMERS}) c USING (customer_key)
LEFT JOIN ({DIM_EMPLOYEES}) e USING (employee_key)
LEFT JOIN ({DIM_PRODUCTS}) p USING (product_key)
GROUP BY ALL
"""

CUSTOMER_TIMELINE = f"""
SELECT customer_key, city, valid_from, valid_to, is_current,
       count(DISTINCT order_id) AS order_count,
       ifnull(sum(net_amount), 0)::DECIMAL(28, 2) AS revenue
FROM ({DIM_CUSTOMERS}) LEFT JOIN ({FACT_ORDERS}) USING (customer_key)
WHERE customer_id = 1
GROUP BY ALL
"""
