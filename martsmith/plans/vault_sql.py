"""DuckDB reference queries for the ``vault`` jobs."""

from martsmith.plans.models_sql import ORDER_LINES, RUN_TIME

VAULT_HUB = f"""
WITH sightings (customer_id, load_ts, record_source) AS (
    SELECT customer_id, extracted_at, 'customer_extracts' FROM customer_extracts
    UNION ALL SELECT customer_id, {RUN_TIME}, 'customers' FROM customers
    UNION ALL SELECT customer_id, received_at, 'customer_change_log' FROM customer_change_log
    UNION ALL SELECT customer_id, received_at, 'order_feed' FROM order_feed
)
SELECT DISTINCT ON (customer_id) md5(customer_id::VARCHAR) AS hub_key, *
FROM sightings
WHERE customer_id IS NOT NULL
ORDER BY load_ts, record_source
"""

VAULT_LINK = f"""
WITH sightings (order_id, customer_id, product_id, load_ts, record_source) AS (
    SELECT order_id, customer_id, product_id, {RUN_TIME}, 'order_items' FROM ({ORDER_LINES})
    UNION ALL
    SELECT order_id, customer_id, product_id, received_at, 'order_feed' FROM order_feed
)
SELECT DISTINCT ON (order_id, customer_id, product_id)
       md5(concat_ws('|', order_id, customer_id, product_id)) AS link_key, order_id,
       md5(customer_id::VARCHAR) AS customer_hub_key, md5(product_id::VARCHAR) AS product_hub_key,
       load_ts, record_source
FROM sightings
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
ORDER BY load_ts, record_source = 'order_feed'
"""

VAULT_SATELLITE = """
SELECT md5(customer_id::VARCHAR) AS hub_key, extracted_at AS load_ts, city, country,
       sha256(ifnull(length(city) || ':' || city, '-')
           || ifnull(length(country) || ':' || country, '-')) AS address_hash
FROM customer_extracts
QUALIFY [city, country] IS DISTINCT FROM
    lag([city, country]) OVER (PARTITION BY customer_id ORDER BY extracted_at)
"""

VAULT_TO_MART = f"""
WITH addresses AS (SELECT DISTINCT ON (hub_key) * FROM ({VAULT_SATELLITE}) ORDER BY load_ts DESC)
SELECT ifnull(country, 'Unknown') AS country, count(DISTINCT hub_key) AS customer_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT product_hub_key) AS product_count
FROM ({VAULT_HUB})
LEFT JOIN addresses USING (hub_key)
LEFT JOIN ({VAULT_LINK}) ON customer_hub_key = hub_key
GROUP BY 1
"""
