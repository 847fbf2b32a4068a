"""DuckDB reference queries for the warehouse models, kept as simple as possible."""

RUN_TIME = "TIMESTAMP '2026-01-01'"

EXACT_AMOUNT = "quantity::DECIMAL(20, 0) * unit_price * (100 - discount_pct) * 0.01"
NET_AMOUNT = f"round({EXACT_AMOUNT}, 2)::DECIMAL(18, 2)"
CUSTOMER_ATTRIBUTES = "first_name, last_name, email, city, country, segment"


def date_key(day: str) -> str:
    """Return SQL that converts a date to a yyyymmdd integer key."""
    return f"strftime({day}, '%Y%m%d')::INT"


def month_start(day: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {day})::DATE"


def version_covers_date(version: str, day: str) -> str:
    """Return a SQL predicate for whether ``version`` is valid on ``day``; false for a null date."""
    before_valid_to = (
        f"({version}.valid_to IS NULL OR {day} < {version}.valid_to::DATE)"
    )
    return f"coalesce({version}.valid_from::DATE <= {day} AND {before_valid_to}, false)"


def region_for_country(country: str) -> str:
    """Return SQL that looks up a country's sales region."""
    region_lookup = (
        f"SELECT min(m.region) FROM region_country_map m WHERE m.country = {country}"
    )
    return f"coalesce(({region_lookup}), 'Unknown')"


def union_all(queries) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


STG_CUSTOMERS = """
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       lower(email) AS email, city, country, segment, created_at, updated_at
FROM customers
"""

STG_EMPLOYEES = """
SELECT employee_id, first_name, last_name, first_name || ' ' || last_name AS full_name, role, region
FROM employees
"""

STG_PRODUCTS = """
SELECT * EXCLUDE (is_active, created_at, updated_at)
         REPLACE (ifnull(subcategory, 'Uncategorized') AS subcategory),
       (unit_price - unit_cost)::DECIMAL(18, 2) AS unit_margin, is_active, created_at, updated_at
FROM products
"""

STG_ORDERS = """
SELECT order_id, customer_id, employee_id, order_status, channel, order_date, ship_date,
       date_diff('day', order_date, ship_date)::INT AS days_to_ship, created_at, updated_at
FROM order_headers
"""

STG_ORDER_ITEMS = f"SELECT *, {NET_AMOUNT} AS net_amount FROM order_items"

STG_PAYMENTS = "SELECT * FROM payments"

ORDER_LINES = f"SELECT * FROM ({STG_ORDER_ITEMS}) JOIN ({STG_ORDERS}) USING (order_id)"

AMOUNT_PAID = """
(SELECT coalesce(sum(amount), 0) FROM payments WHERE payments.order_id = o.order_id)::DECIMAL(18, 2)
"""

INT_ORDERS_ENRICHED = f"""
SELECT order_id, customer_id, employee_id,
       (SELECT region FROM employees e WHERE e.employee_id = o.employee_id) AS employee_region,
       order_status, channel, order_date, ship_date, days_to_ship, {AMOUNT_PAID} AS amount_paid,
       (SELECT max(paid_at) FROM payments p WHERE p.order_id = o.order_id) AS last_paid_at
FROM ({STG_ORDERS}) o
"""

CUSTOMER_RUNS = f"""
SELECT * FROM customer_extracts WHERE extracted_at < {RUN_TIME}
UNION ALL
SELECT *, {RUN_TIME} FROM customers
"""

CUSTOMERS_SNAPSHOT = f"""
WITH opened AS (
    SELECT * FROM ({CUSTOMER_RUNS})
    QUALIFY [city, country, segment, email] IS DISTINCT FROM
        lag([city, country, segment, email]) OVER (PARTITION BY customer_id ORDER BY extracted_at)
)
SELECT customer_id, {CUSTOMER_ATTRIBUTES}, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM opened
"""

DIM_CUSTOMERS = f"""
SELECT md5(concat(customer_id, '|', valid_from)) AS customer_key, customer_id, first_name,
       last_name, first_name || ' ' || last_name AS full_name, email, city, country,
       {region_for_country("v.country")} AS region, segment, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM ({CUSTOMERS_SNAPSHOT}) v
"""

DIM_PRODUCTS = f"""
SELECT md5(product_id::VARCHAR) AS product_key, * EXCLUDE (created_at, updated_at)
FROM ({STG_PRODUCTS})
"""

DIM_EMPLOYEES = f"""
SELECT md5(employee_id::VARCHAR) AS employee_key, * EXCLUDE (first_name, last_name)
FROM ({STG_EMPLOYEES})
"""


def calendar_sql(first_day: str, last_day: str) -> str:
    """Return SQL for the date dimension over an inclusive date range."""
    return f"""
    SELECT d::DATE AS date_day, {date_key("d")} AS date_key, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
           week(d)::INT AS iso_week, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
           isodow(d) >= 6 AS is_weekend
    FROM generate_series({first_day}, {last_day}, INTERVAL 1 DAY) days(d)
    """


DIM_DATE = calendar_sql("DATE '2023-01-01'", "DATE '2026-04-01'")


def with_customer_key(
    rows: str, id_col: str, day: str, versions: str = DIM_CUSTOMERS
) -> str:
    """Return SQL that adds the point-in-time customer key by ranking each customer's versions."""
    return f"""
    SELECT r.*, v.customer_key
    FROM ({rows}) r LEFT JOIN ({versions}) v ON v.customer_id = r.customer_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY r.{id_col} ORDER BY {version_covers_date("v", f"r.{day}::DATE")} DESC, v.valid_from)
    """


def order_facts(lines: str, id_col: str, *extra_cols: str) -> str:
    """Return SQL that builds fact rows from lines with header columns, appending ``extra_cols``."""
    return f"""
    SELECT order_item_id, order_id, order_status, channel,
           {date_key("order_date")} AS order_date_key, customer_key,
           md5(p.product_id::VARCHAR) AS product_key, md5(e.employee_id::VARCHAR) AS employee_key,
           quantity, o.unit_price, discount_pct, net_amount,
           (quantity::DECIMAL(20, 0) * unit_cost)::DECIMAL(18, 2) AS cost_amount,
           (net_amount - cost_amount)::DECIMAL(18, 2) AS margin_amount, days_to_ship,
           {AMOUNT_PAID} AS amount_paid {"".join(f", o.{name}" for name in extra_cols)}
    FROM ({with_customer_key(lines, id_col, "order_date")}) o
    LEFT JOIN products p ON p.product_id = o.product_id
    LEFT JOIN employees e ON e.employee_id = o.employee_id
    """


FACT_ORDERS = order_facts(ORDER_LINES, "order_item_id")

ORDER_EVENTS = f"""
SELECT *, {NET_AMOUNT} AS net_amount, date_diff('day', order_date, ship_date)::INT AS days_to_ship
FROM (
    SELECT DISTINCT * REPLACE (
        ifnull(channel, 'web') AS channel, ifnull(discount_pct, 0)::DECIMAL(5, 2) AS discount_pct)
    FROM order_feed
)
"""

EVENT_FACTS = order_facts(
    ORDER_EVENTS, "event_id", "updated_at", "event_id", "received_at"
)
