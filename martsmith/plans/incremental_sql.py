"""DuckDB reference queries for the jobs in ``incremental``."""

from martsmith.plans.models_sql import (
    DIM_CUSTOMERS,
    EVENT_FACTS,
    ORDER_EVENTS,
    ORDER_LINES,
    date_key,
    order_facts,
    with_customer_key,
)

_INITIAL_FACT = order_facts(ORDER_LINES, "order_item_id", "updated_at")

LOAD_CHANGED_ORDERS = f"""
SELECT *, 1 AS load_run, false AS rekeyed
FROM ({order_facts(ORDER_LINES, "order_item_id", "customer_id", "updated_at")})
"""


def _incremental_run_sql(run_number: int, batch_filter: str) -> str:
    """Return the CTEs that merge one batch into the result of the previous run."""
    previous_cte = f"after_{run_number - 1}"
    return f"""
    taken_{run_number} AS (
        SELECT DISTINCT ON (order_item_id) * EXCLUDE (event_id, received_at), {run_number} AS load_run
        FROM event_facts
        WHERE {batch_filter} AND ifnull(updated_at > (SELECT max(updated_at) FROM {previous_cte}), true)
        ORDER BY updated_at DESC, event_id DESC
    ), after_{run_number} AS MATERIALIZED (
        SELECT * FROM {previous_cte} ANTI JOIN taken_{run_number} USING (order_item_id)
        UNION ALL
        SELECT * FROM taken_{run_number}
    )"""


INCREMENTAL_FACT = f"""
WITH event_facts AS MATERIALIZED ({EVENT_FACTS}),
after_1 AS MATERIALIZED (SELECT *, 1 AS load_run FROM ({_INITIAL_FACT})),
{_incremental_run_sql(2, "received_at < '2026-01-11'")},
{_incremental_run_sql(3, "received_at >= '2026-01-11' AND received_at < '2026-01-21'")},
{_incremental_run_sql(4, "received_at >= '2026-01-21'")}
SELECT * FROM after_4
"""

INCREMENTAL_FACT_LATE_ROWS = f"""
SELECT DISTINCT ON (order_item_id) * EXCLUDE (received_at)
FROM (({_INITIAL_FACT}) UNION ALL BY NAME ({EVENT_FACTS}))
ORDER BY updated_at DESC, event_id DESC NULLS FIRST
"""

_FIRST_PAYMENT = "(SELECT min(paid_at) FROM payments p WHERE p.order_id = o.order_id)"

FACT_ORDER_LIFECYCLE = f"""
SELECT order_id, order_status, {date_key("order_date")} AS placed_date_key,
       {date_key(_FIRST_PAYMENT)} AS paid_date_key, {date_key("ship_date")} AS shipped_date_key,
       date_diff('day', order_date, ship_date)::INT AS days_to_ship
FROM (
    SELECT DISTINCT ON (order_id) *
    FROM (SELECT * FROM order_headers UNION ALL BY NAME SELECT * FROM order_feed)
    ORDER BY updated_at DESC, event_id DESC NULLS FIRST
) o
"""

FACT_BACKFILL = f"""
WITH last_events AS (
    SELECT DISTINCT ON (order_item_id) * FROM ({ORDER_EVENTS})
    ORDER BY updated_at DESC, event_id DESC
)
SELECT l.order_item_id, {date_key("l.order_date")} AS order_date_key,
       if(event_id IS NULL, l.order_status, e.order_status) AS order_status,
       if(event_id IS NULL, l.quantity, e.quantity) AS quantity,
       if(event_id IS NULL, l.net_amount, e.net_amount) AS net_amount,
       event_id IS NOT NULL AS restated
FROM ({ORDER_LINES}) l
LEFT JOIN last_events e ON e.order_item_id = l.order_item_id AND e.updated_at > l.updated_at
    AND l.order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
"""

_INITIAL_CUSTOMER_VERSIONS = f"""
SELECT * REPLACE (CASE WHEN valid_to < '2025-01-01' THEN valid_to END AS valid_to)
FROM ({DIM_CUSTOMERS}) WHERE valid_from < '2025-01-01'
"""

REKEY_FACTS = f"""
SELECT order_item_id, loaded.customer_id, loaded.customer_key AS old_customer_key,
       repaired.customer_key AS new_customer_key
FROM ({with_customer_key(ORDER_LINES, "order_item_id", "order_date", _INITIAL_CUSTOMER_VERSIONS)})
    loaded
JOIN ({with_customer_key(ORDER_LINES, "order_item_id", "order_date")})
    repaired USING (order_item_id)
WHERE loaded.customer_key IS DISTINCT FROM repaired.customer_key
"""
