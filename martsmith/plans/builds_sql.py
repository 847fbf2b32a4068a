"""DuckDB reference queries for the jobs in ``builds``."""

from martsmith.plans import models_sql
from martsmith.plans.audits_sql import (
    CHECK_RECONCILIATION,
    has_no_parent,
    repeated_value_count,
    violation_count,
)
from martsmith.plans.models_sql import ORDER_LINES, region_for_country, union_all
from martsmith.sources.shop_schema import (
    CHANNELS,
    ORDER_STATUSES,
    SALES_REGIONS,
    SEGMENTS,
)

_MODELS = {
    "stg_customers": models_sql.STG_CUSTOMERS,
    "stg_products": models_sql.STG_PRODUCTS,
    "stg_employees": models_sql.STG_EMPLOYEES,
    "stg_orders": models_sql.STG_ORDERS,
    "stg_order_items": models_sql.STG_ORDER_ITEMS,
    "stg_payments": models_sql.STG_PAYMENTS,
    "customers_snapshot": models_sql.CUSTOMERS_SNAPSHOT,
    "int_orders_enriched": models_sql.INT_ORDERS_ENRICHED,
    "dim_customers": models_sql.DIM_CUSTOMERS,
    "dim_products": models_sql.DIM_PRODUCTS,
    "dim_employees": models_sql.DIM_EMPLOYEES,
    "dim_date": models_sql.DIM_DATE,
    "fact_orders": models_sql.FACT_ORDERS,
}
WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS MATERIALIZED ({q})" for name, q in _MODELS.items()
)

_KEYS = [
    ("region_country_map", "country"),
    ("stg_customers", "customer_id"),
    ("stg_customers", "email"),
    ("stg_products", "product_id"),
    ("stg_products", "sku"),
    ("stg_employees", "employee_id"),
    ("stg_orders", "order_id"),
    ("stg_order_items", "order_item_id"),
    ("stg_payments", "payment_id"),
    ("dim_customers", "customer_key"),
    ("dim_products", "product_key"),
    ("dim_products", "product_id"),
    ("dim_employees", "employee_key"),
    ("dim_employees", "employee_id"),
    ("dim_date", "date_key"),
    ("dim_date", "date_day"),
    ("fact_orders", "order_item_id"),
]
_REQUIRED_PARENTS = [
    ("stg_orders", "customer_id", "stg_customers"),
    ("stg_order_items", "order_id", "stg_orders"),
    ("stg_order_items", "product_id", "stg_products"),
    ("stg_payments", "order_id", "stg_orders"),
    ("fact_orders", "order_date_key", "dim_date", "date_key"),
    ("fact_orders", "customer_key", "dim_customers"),
]
_PARENTS = [*_REQUIRED_PARENTS, ("fact_orders", "product_key", "dim_products")]
_NOT_NULL = [
    *_KEYS,
    *[foreign_key[:2] for foreign_key in _REQUIRED_PARENTS],
    ("region_country_map", "region"),
    ("dim_customers", "customer_id"),
]
_NOT_NEGATIVE = [
    ("stg_products", "unit_cost"),
    ("stg_products", "unit_price"),
    ("stg_order_items", "quantity"),
    ("stg_order_items", "net_amount"),
    ("stg_payments", "amount"),
    ("fact_orders", "quantity"),
    ("fact_orders", "net_amount"),
]


def _accepted_values_sql(model: str, column: str, values: tuple[str, ...]) -> str:
    is_invalid = f"{column} NOT IN {values}"
    return violation_count(
        model, column, "accepted_values", is_invalid, f"DISTINCT {column}"
    )


_CHECKS = [
    *[repeated_value_count(model, column) for model, column in _KEYS],
    *[violation_count(m, c, "not_null", f"{c} IS NULL") for m, c in _NOT_NULL],
    *[violation_count(m, c, "not_negative", f"{c} < 0") for m, c in _NOT_NEGATIVE],
    *[
        violation_count(m, c, "relationships", has_no_parent(c, *p))
        for m, c, *p in _PARENTS
    ],
    _accepted_values_sql("stg_customers", "segment", SEGMENTS),
    _accepted_values_sql("stg_orders", "order_status", ORDER_STATUSES),
    _accepted_values_sql("stg_orders", "channel", CHANNELS),
    f"SELECT 'fact_orders', 'order_id', 'reconciliation', count(*) FROM ({CHECK_RECONCILIATION})",
]
_EMPLOYEE_REGION_CHECK = _accepted_values_sql("stg_employees", "region", SALES_REGIONS)

WAREHOUSE_TEST = f"""
{WITH_MODELS}
SELECT table_name AS model, column_name, rule AS check_name, violations AS failures,
       violations = 0 AS passed
FROM ({union_all(_CHECKS)})
"""

_ORDER_INPUTS = ["stg_orders", "stg_employees", "stg_payments"]
_DIMENSIONS = ["dim_customers", "dim_products", "dim_employees"]

# Each model's direct and transitive upstream dependencies, limited to those with checks.
_UPSTREAM = {
    "int_orders_enriched": _ORDER_INPUTS,
    "dim_customers": ["region_country_map"],
    "dim_products": ["stg_products"],
    "dim_employees": ["stg_employees"],
    "fact_orders": [
        *_ORDER_INPUTS,
        *_DIMENSIONS,
        "stg_order_items",
        "stg_products",
        "region_country_map",
    ],
}

_MODEL_ROW_COUNTS = union_all(
    f"""SELECT '{name}' AS model, {_UPSTREAM.get(name, [])}::VARCHAR[] AS upstream,
    count(*) AS model_rows FROM {name}""" for name in ("region_country_map", *_MODELS)
)


def _build_report_sql(checks: list[str]) -> str:
    return f"""
    WITH failed AS MATERIALIZED (SELECT * FROM ({union_all(checks)}) WHERE violations > 0),
    judged AS (
        SELECT *,
               EXISTS (SELECT 1 FROM failed WHERE list_contains(upstream, table_name)) AS skipped,
               (SELECT count(*) FROM failed WHERE table_name = model)::INT AS failures
        FROM ({_MODEL_ROW_COUNTS})
    )
    SELECT model, if(skipped, 'skipped', if(failures > 0, 'failed', 'passed')) AS status,
           if(skipped, NULL, model_rows) AS row_count, if(skipped, NULL, failures) AS failed_checks
    FROM judged
    """


WAREHOUSE_BUILD = f"{WITH_MODELS} SELECT * FROM ({_build_report_sql(_CHECKS)})"

WAREHOUSE_BUILD_BLOCKED = f"""
{WITH_MODELS}
SELECT model, stricter.status, stricter.failed_checks, earlier.row_count AS readable_rows
FROM ({_build_report_sql(_CHECKS)}) earlier
JOIN ({_build_report_sql([*_CHECKS, _EMPLOYEE_REGION_CHECK])}) stricter USING (model)
"""

WAREHOUSE_FIRST_BUILD = f"""
SELECT order_item_id, md5(c.customer_id || '|2026-01-01 00:00:00') AS customer_key,
       c.first_name || ' ' || c.last_name AS customer_name,
       CASE WHEN c.customer_id IS NOT NULL THEN {region_for_country("c.country")} END AS region, sku,
       e.first_name || ' ' || e.last_name AS employee_name,
       CASE WHEN order_date BETWEEN '2023-01-01' AND '2026-04-01' THEN order_date END AS date_day,
       net_amount,
       (net_amount - quantity::DECIMAL(20, 0) * unit_cost)::DECIMAL(18, 2) AS margin_amount
FROM ({ORDER_LINES}) l
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN employees e ON e.employee_id = l.employee_id
"""


def _completeness_sql(name: str, target: str, source: str, key: str) -> str:
    def sum_amount(table: str) -> str:
        total_sql = f"(SELECT ifnull(sum(net_amount), 0) FROM {table})"
        return f"{total_sql if key == 'order_item_id' else 'NULL'}::DECIMAL(28, 2)"

    def count_unmatched(left: str, right: str) -> str:
        return f"(SELECT count(DISTINCT {key}) FROM {left} ANTI JOIN {right} USING ({key}))"

    return f"""
    SELECT '{name}' AS target, (SELECT count(*) FROM {source}) AS source_rows,
           (SELECT count(*) FROM {target}) AS target_rows,
           {count_unmatched(source, target)} AS missing_keys, {count_unmatched(target, source)} AS extra_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {target} GROUP BY {key} HAVING count(*) > 1))
               AS repeated_keys,
           {sum_amount(source)} AS source_amount, {sum_amount(target)} AS target_amount
    """


_STAR = """(
FROM fact_orders WHERE order_date_key IN (SELECT date_key FROM dim_date)
                   AND product_key IN (SELECT product_key FROM dim_products)
)"""

CHECK_LOAD_COMPLETENESS = WITH_MODELS + union_all(
    [
        _completeness_sql("dim_customers", "dim_customers", "customers", "customer_id"),
        _completeness_sql("dim_products", "dim_products", "products", "product_id"),
        _completeness_sql("dim_employees", "dim_employees", "employees", "employee_id"),
        _completeness_sql(
            "fact_orders", "fact_orders", "stg_order_items", "order_item_id"
        ),
        _completeness_sql("star", _STAR, "stg_order_items", "order_item_id"),
    ]
)
