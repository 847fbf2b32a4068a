"""DuckDB reference queries for the jobs in ``history``."""

from martsmith.plans.models_sql import (
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMERS,
    ORDER_LINES,
    RUN_TIME,
    version_covers_date,
    date_key,
)

SCD0_RETAIN = """
SELECT DISTINCT ON (customer_id) customer_id, city, country, segment, extracted_at AS first_seen_at
FROM customer_extracts
ORDER BY extracted_at
"""


def polled_customers(extracts: str) -> str:
    """Return SQL for the SCD Type 1 dimension built by polling ``extracts`` on ``updated_at``."""
    return f"""
    WITH loads AS (
        SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_load
        FROM (SELECT DISTINCT extracted_at FROM {extracts})
    )
    SELECT DISTINCT ON (customer_id)
           customer_id, {CUSTOMER_ATTRIBUTES}, updated_at, extracted_at AS loaded_at
    FROM {extracts} JOIN loads USING (extracted_at)
    WHERE previous_load IS NULL OR updated_at > previous_load
    ORDER BY extracted_at DESC
    """


SCD1_UPSERT = polled_customers("customer_extracts")

SCD2_TIMESTAMP = f"""
SELECT customer_id, {CUSTOMER_ATTRIBUTES}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM customer_extracts e
WHERE NOT EXISTS (
    SELECT 1 FROM customer_extracts earlier
    WHERE earlier.customer_id = e.customer_id AND earlier.extracted_at < e.extracted_at
      AND earlier.updated_at >= e.updated_at
)
"""

SCD2_CHANGE_FEED = f"""
WITH states AS (
    SELECT customer_id, {CUSTOMER_ATTRIBUTES}, {RUN_TIME} AS valid_from, false AS gone
    FROM customers
    UNION ALL
    (SELECT DISTINCT ON (customer_id, changed_at)
            customer_id, {CUSTOMER_ATTRIBUTES}, changed_at, op = 'delete'
     FROM customer_change_log WHERE changed_at > {RUN_TIME} ORDER BY change_seq DESC)
), turning_points AS (
    SELECT *, CASE WHEN NOT gone THEN [city, country, segment, email] END AS tracked FROM states
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, {CUSTOMER_ATTRIBUTES}, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM turning_points
QUALIFY NOT gone
"""

CDC_APPLY = f"""
SELECT customer_id, {CUSTOMER_ATTRIBUTES}, NULL::BIGINT AS last_change_seq
FROM customers ANTI JOIN customer_change_log USING (customer_id)
UNION ALL
SELECT customer_id, {CUSTOMER_ATTRIBUTES}, change_seq
FROM (SELECT DISTINCT ON (customer_id) * FROM customer_change_log ORDER BY change_seq DESC)
WHERE op <> 'delete'
"""

_NUMBERED_ADDRESSES = """
SELECT *, (row_number() OVER versions)::INT AS version_no,
       lead(history_id) OVER versions IS NULL AS is_last,
       lag(city) OVER versions AS city_before, lag(country) OVER versions AS country_before
FROM customer_address_history
WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from, history_id)
"""

SCD3_PREVIOUS = f"""
WITH addresses AS ({_NUMBERED_ADDRESSES}),
last_changes AS (
    SELECT DISTINCT ON (customer_id) * FROM addresses
    WHERE version_no > 1 AND city IS DISTINCT FROM city_before
    ORDER BY version_no DESC
)
SELECT customer_id, a.city AS current_city, c.city_before AS previous_city,
       c.valid_from AS changed_at
FROM addresses a LEFT JOIN last_changes c USING (customer_id)
WHERE a.is_last
"""

SCD4_SPLIT = f"""
SELECT 'history' AS stored_in, * FROM customer_address_history
UNION ALL
SELECT 'current', * FROM customer_address_history
WHERE history_id IN (SELECT history_id FROM ({_NUMBERED_ADDRESSES}) WHERE is_last)
"""

SCD6_HYBRID = f"""
WITH addresses AS ({_NUMBERED_ADDRESSES})
SELECT a.* EXCLUDE (version_no, is_last, city_before, country_before),
       a.city_before AS previous_city, c.city AS current_city, c.country AS current_country,
       c.segment AS current_segment, a.is_last AS is_current
FROM addresses a JOIN addresses c ON c.customer_id = a.customer_id AND c.is_last
"""

FACT_CUSTOMER_MOVES = f"""
SELECT history_id, customer_id, valid_from AS moved_at, {date_key("valid_from")} AS move_date_key,
       city_before AS from_city, country_before AS from_country,
       city AS to_city, country AS to_country
FROM ({_NUMBERED_ADDRESSES})
WHERE version_no > 1
  AND (city IS DISTINCT FROM city_before OR country IS DISTINCT FROM country_before)
"""

JOIN_EFFECTIVE_DATED = f"""
SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, history_id, city, country, segment,
       CASE WHEN {version_covers_date("h", "order_date")} THEN 'covered'
            WHEN history_id IS NOT NULL THEN 'fallback' ELSE 'none' END AS match_kind
FROM order_headers LEFT JOIN customer_address_history h USING (customer_id)
ORDER BY match_kind, valid_from, history_id
"""

HISTORY_AS_OF = """
SELECT history_id, customer_id, city, country, segment
FROM customer_address_history
WHERE valid_from <= TIMESTAMP '2024-06-01' AND ifnull(valid_to > TIMESTAMP '2024-06-01', true)
"""

FIRST_CUSTOMER_HISTORY = f"""
SELECT * EXCLUDE (is_last, city_before, country_before) FROM ({_NUMBERED_ADDRESSES})
QUALIFY customer_id = min(customer_id) OVER ()
"""

CUSTOMER_VERSIONS = f"""
SELECT * EXCLUDE (first_name, last_name, full_name, email, region) FROM ({DIM_CUSTOMERS})
ORDER BY customer_id, valid_from LIMIT 10
"""

PRODUCT_PRICE_HISTORY = f"""
WITH lines AS ({ORDER_LINES}),
daily AS (
    SELECT DISTINCT ON (product_id, order_date) *
    FROM (SELECT product_id, order_date, unit_price, count(*) AS seen FROM lines GROUP BY ALL)
    ORDER BY seen DESC, unit_price DESC
), opened AS (
    SELECT * FROM daily
    QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)
), versions AS (
    SELECT product_id, order_date AS valid_from,
           lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to,
           unit_price
    FROM opened
)
SELECT v.*, count(*) AS line_count
FROM versions v JOIN lines l ON l.product_id = v.product_id AND {version_covers_date("v", "l.order_date")}
GROUP BY ALL
"""
