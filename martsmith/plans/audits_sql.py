"""DuckDB reference queries for the jobs in ``audits``, with exact values in place of estimates."""

from martsmith.plans.audits import JOINED_TABLES, LOADED_AT, SUPPOSED_DEPENDENCIES
from martsmith.plans.history_sql import polled_customers
from martsmith.plans.models import FACT_COLUMNS
from martsmith.plans.models_sql import (
    CUSTOMER_RUNS,
    FACT_ORDERS,
    ORDER_LINES,
    date_key,
    union_all,
)
from martsmith.plans.reports_sql import ORDER_NET_TOTALS, PAYMENTS_PER_ORDER
from martsmith.sources.shop_schema import (
    CHANNELS,
    CUSTOMER_ATTRIBUTES,
    DATABASE_TABLES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    SALES_REGIONS,
    SEGMENTS,
    SOURCES,
)

_NUMERIC_COLUMNS = ("quantity", "unit_price", "discount_pct")
_REQUIRED_COLUMNS = (
    "customer_id",
    "product_id",
    "order_status",
    "channel",
    "order_date",
    *_NUMERIC_COLUMNS,
)


def has_no_parent(column: str, parent: str, parent_key: str | None = None) -> str:
    """Build a predicate matching non-null values that are missing from the parent table."""
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key or column} FROM {parent})"


CHECK_UNIQUE = union_all(
    f"""SELECT '{target}' AS target, {key_expr}::VARCHAR AS key_value, count(*) AS occurrences
    FROM {table} GROUP BY {key_expr} HAVING count({key_expr}) > 1"""
    for target, table, key_expr in [
        ("stg_customers.email", "customers", "lower(email)"),
        ("order_feed.event_id", "order_feed", "event_id"),
        ("page_views.view_id", "page_views", "view_id"),
    ]
)

CHECK_NOT_NULL = union_all(
    f"""SELECT event_id, '{column}' AS column_name, count(*) AS occurrences
    FROM order_feed WHERE {column} IS NULL GROUP BY event_id"""
    for column in _REQUIRED_COLUMNS
)

CHECK_NOT_NEGATIVE = union_all(
    f"""SELECT '{column}' AS column_name, event_id, order_item_id, order_id, {", ".join(_NUMERIC_COLUMNS)}
    FROM order_feed WHERE {column} < 0"""
    for column in _NUMERIC_COLUMNS
)

CHECK_ACCEPTED_VALUES = union_all(
    f"""SELECT '{table}.{column}' AS target, {column} AS bad_value, count(*) AS occurrences
    FROM {table} WHERE {column} NOT IN {values} GROUP BY {column}"""
    for table, column, values in [
        ("employees", "region", SALES_REGIONS),
        ("customers", "segment", SEGMENTS),
        ("order_feed", "order_status", ORDER_STATUSES),
        ("order_feed", "channel", CHANNELS),
    ]
)

_FEED_PARENTS = {
    "customer_id": "customers",
    "product_id": "products",
    "employee_id": "employees",
}

_FEED_ORPHANS = union_all(
    f"""SELECT 'order_feed.{column}' AS target, event_id AS row_id, {column} AS missing_key
    FROM order_feed WHERE {has_no_parent(column, parent)}"""
    for column, parent in _FEED_PARENTS.items()
)

CHECK_RELATIONSHIPS = f"""
{_FEED_ORPHANS}
UNION ALL
SELECT 'fact_orders.order_date_key', order_item_id, {date_key("order_date")}
FROM ({ORDER_LINES}) WHERE order_date NOT BETWEEN DATE '2023-01-01' AND DATE '2026-04-01'
"""

CHECK_RECONCILIATION = f"""
SELECT order_id, net_amount_total, amount AS amount_paid
FROM payments JOIN ({ORDER_NET_TOTALS}) USING (order_id)
WHERE amount NOT BETWEEN net_amount_total - 0.01 AND net_amount_total + 0.01
  AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_status = 'cancelled')
"""

CHECK_RECONCILIATION_STRICT = f"""
SELECT order_id, ifnull(t.net_amount_total, 0) AS net_amount_total,
       ifnull(p.amount_paid, 0) AS amount_paid,
       (ifnull(p.amount_paid, 0) - ifnull(t.net_amount_total, 0))::DECIMAL(18, 2) AS difference,
       CASE WHEN p.order_id IS NULL THEN 'no_payment' WHEN t.order_id IS NULL THEN 'no_lines'
            WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM order_headers
LEFT JOIN ({ORDER_NET_TOTALS}) t USING (order_id)
LEFT JOIN ({PAYMENTS_PER_ORDER}) p USING (order_id)
WHERE order_status <> 'cancelled' AND abs(difference) > 0.01
"""

_STALE_COLUMNS = ", ".join(
    f"if(c.{name} IS DISTINCT FROM p.{name}, '{name}', NULL)"
    for name in CUSTOMER_ATTRIBUTES
)

CHECK_POLLING_GAPS = f"""
WITH polled AS MATERIALIZED ({polled_customers(f"({CUSTOMER_RUNS})")})
SELECT customer_id, 'stale' AS finding, concat_ws(',', {_STALE_COLUMNS}) AS stale_columns
FROM customers c JOIN polled p USING (customer_id) WHERE stale_columns <> ''
UNION ALL SELECT customer_id, 'missing', NULL FROM customers ANTI JOIN polled USING (customer_id)
UNION ALL SELECT customer_id, 'surplus', NULL FROM polled ANTI JOIN customers USING (customer_id)
"""

_NOT_NULL = [
    (table.name, column) for table in DATABASE_TABLES for column in table.required
] + [
    ("order_feed", column)
    for column in ("order_id", "order_item_id", "updated_at", *_REQUIRED_COLUMNS)
]
_UNIQUE = [(table.name, table.key) for table in DATABASE_TABLES] + [
    ("customers", "email"),
    ("products", "sku"),
]
_FOREIGN_KEYS = [
    ("order_headers", "customer_id", "customers"),
    ("order_headers", "employee_id", "employees"),
    ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "order_headers"),
    ("customer_address_history", "customer_id", "customers"),
    *[("order_feed", column, parent) for column, parent in _FEED_PARENTS.items()],
]
_ACCEPTED_VALUES = [
    ("customers", "segment", SEGMENTS),
    ("payments", "payment_method", PAYMENT_METHODS),
    *[
        (table, "order_status", ORDER_STATUSES)
        for table in ("order_headers", "order_feed")
    ],
    *[(table, "channel", CHANNELS) for table in ("order_headers", "order_feed")],
]
_OUT_OF_RANGE = [
    ("products", "unit_cost", "< 0"),
    ("payments", "amount", "< 0"),
    *[
        (table, "unit_price", "< 0")
        for table in ("products", "order_items", "order_feed")
    ],
    *[(table, "quantity", "<= 0") for table in ("order_items", "order_feed")],
    *[
        (table, "discount_pct", "NOT BETWEEN 0 AND 100")
        for table in ("order_items", "order_feed")
    ],
]


def violation_count(
    table: str, column: str, rule: str, condition: str, count_expr: str = "*"
) -> str:
    """Build a single-row report query counting ``count_expr`` over rows matching ``condition``."""
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
    count({count_expr}) AS violations FROM {table} WHERE {condition}"""


def repeated_value_count(table: str, column: str) -> str:
    """Build a single-row report query counting the distinct values that have duplicates."""
    is_duplicate = f"{column} IN (SELECT {column} FROM {table} GROUP BY {column} HAVING count(*) > 1)"
    return violation_count(table, column, "unique", is_duplicate, f"DISTINCT {column}")


CHECK_SOURCE_CONSTRAINTS = union_all(
    [violation_count(t, c, "not_null", f"{c} IS NULL") for t, c in _NOT_NULL]
    + [repeated_value_count(t, c) for t, c in _UNIQUE]
    + [
        violation_count(t, c, "foreign_key", has_no_parent(c, p))
        for t, c, p in _FOREIGN_KEYS
    ]
    + [
        violation_count(t, c, "accepted_values", f"{c} NOT IN {v}")
        for t, c, v in _ACCEPTED_VALUES
    ]
    + [
        violation_count(t, c, "range", f"{c} {condition}")
        for t, c, condition in _OUT_OF_RANGE
    ]
)

CHECK_SCD_RANGES = """
WITH reached AS (
    SELECT *, max(ifnull(valid_to, 'infinity')) OVER (
        PARTITION BY customer_id ORDER BY valid_from, history_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM customer_address_history
    WHERE valid_to IS NULL OR valid_to > valid_from
)
SELECT history_id, customer_id, valid_from, if(reach > valid_from, 'overlap', 'gap') AS finding,
       nullif(reach, 'infinity') AS covered_until
FROM reached WHERE reach <> valid_from
UNION ALL
SELECT history_id, customer_id, valid_from, 'empty', NULL
FROM customer_address_history WHERE valid_to <= valid_from
"""

_LATEST_TIMESTAMPS = union_all(
    f"SELECT '{table}' AS table_name, max({column}) AS newest_at FROM {table}"
    for table, column in LOADED_AT.items()
)

CHECK_FRESHNESS = f"""
SELECT *, floor(date_diff('microsecond', newest_at, TIMESTAMP '2026-02-13') / 1e6)::BIGINT
           AS age_seconds,
       CASE WHEN age_seconds <= 7 * 86400 THEN 'pass' WHEN age_seconds <= 60 * 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM ({_LATEST_TIMESTAMPS})
"""

CHECK_FUNCTIONAL_DEPENDENCY = union_all(
    f"""SELECT '{table}' AS table_name, {determinant}::VARCHAR AS determinant,
    count(DISTINCT [{dependent}]) AS dependent_values, count(*) AS row_count
    FROM {table} WHERE {determinant} IS NOT NULL
    GROUP BY {determinant} HAVING dependent_values > 1"""
    for table, (determinant, dependent) in SUPPOSED_DEPENDENCIES.items()
)

_VARYING_ORDERS = union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS varying_orders, count(*) = 0 AS order_level
    FROM (SELECT 1 FROM fact GROUP BY order_id HAVING count(DISTINCT [{column}]) > 1)"""
    for column in FACT_COLUMNS[2:]
)

CHECK_FACT_GRAIN = f"WITH fact AS MATERIALIZED ({FACT_ORDERS}) {_VARYING_ORDERS}"

_KEY_OVERLAPS = union_all(
    f"""SELECT '{left}' AS left_table, '{right}' AS right_table,
        ifnull(max(l.n) FILTER (r.n IS NOT NULL), 0) AS max_left,
        ifnull(max(r.n) FILTER (l.n IS NOT NULL), 0) AS max_right,
        count(*) FILTER (r.n IS NULL) AS left_only_keys,
        count(*) FILTER (l.n IS NULL) AS right_only_keys,
        ifnull(sum(l.n * r.n), 0)::BIGINT AS join_rows
    FROM (SELECT {key}, count(*) AS n FROM {left} GROUP BY ALL) l
    FULL JOIN (SELECT {key}, count(*) AS n FROM {right} GROUP BY ALL) r USING ({key})
    WHERE {key} IS NOT NULL"""
    for key, pairs in JOINED_TABLES.items()
    for left, right in pairs
)

RELATIONSHIP_CARDINALITY = f"""
SELECT left_table, right_table,
       CASE WHEN join_rows = 0 THEN 'none' WHEN max_left > 1 AND max_right > 1 THEN 'M:N'
            WHEN max_left > 1 THEN 'N:1' WHEN max_right > 1 THEN '1:N' ELSE '1:1'
       END AS cardinality,
       * EXCLUDE (left_table, right_table)
FROM ({_KEY_OVERLAPS})
"""

EXACT_KEY_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_values
    FROM {table}"""
    for table in ("customers", "order_headers", "order_items", "payments")
    for column in SOURCES[table].columns
)
