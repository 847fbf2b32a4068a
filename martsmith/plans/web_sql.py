"""DuckDB SQL equivalents of the jobs in ``web``."""

from martsmith.plans.models_sql import (
    ORDER_LINES,
    date_key,
    month_start,
    with_customer_key,
)

_KNOWN_LOGINS = """
SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS login FROM customers
UNION
SELECT customer_id, nullif(lower(trim(email, ' ')), '') FROM customer_extracts
"""

CONFORM_SOURCE = f"""
WITH counted AS (
    SELECT v.login, min(customer_id) AS lowest, count(DISTINCT customer_id) AS candidates,
           count(DISTINCT view_id) AS view_count
    FROM (SELECT view_id, lower(trim(login_email, ' ')) AS login FROM page_views) v
    LEFT JOIN ({_KNOWN_LOGINS}) k ON k.login = v.login
    WHERE v.login <> ''
    GROUP BY v.login
)
SELECT login,
       CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
           AS match_status,
       CASE candidates WHEN 1 THEN lowest END AS customer_id, candidates, view_count
FROM counted
"""

VIEWS_WITH_PRODUCTS = """
SELECT v.*, min(p.product_id) AS product_id
FROM page_views v LEFT JOIN products p ON upper(trim(p.sku, ' ')) = upper(trim(v.sku, ' '))
GROUP BY ALL
"""

_MATCHED_VIEWS = f"""
SELECT v.*, customer_id
FROM ({VIEWS_WITH_PRODUCTS}) v
LEFT JOIN ({CONFORM_SOURCE}) ON login = lower(trim(login_email, ' '))
"""

FACT_PAGE_VIEWS = f"""
SELECT view_id, viewed_at, {date_key("viewed_at")} AS view_date_key, customer_key,
       md5(product_id::VARCHAR) AS product_key
FROM ({with_customer_key(_MATCHED_VIEWS, "view_id", "viewed_at")})
"""

VIEW_TO_ORDER_CONVERSION = f"""
WITH flagged AS (
    SELECT v.*, EXISTS (
        SELECT 1 FROM ({ORDER_LINES}) l
        WHERE l.customer_id = v.customer_id AND l.product_id = v.product_id
          AND l.created_at >= viewed_at AND l.created_at < viewed_at + INTERVAL 7 DAY
    ) AS converted
    FROM ({_MATCHED_VIEWS}) v
)
SELECT {month_start("viewed_at")} AS month_start, category, count(*) AS view_count,
       count(customer_id) AS identified_views, count(*) FILTER (converted) AS converted_views
FROM flagged JOIN products USING (product_id)
GROUP BY 1, 2
"""

NORMALIZE_REPEATING_GROUP = """
WITH lists AS (
    SELECT view_id, 'cart' AS group_name, string_split(cart_skus, ',') AS pieces FROM page_views
    UNION
    SELECT view_id, 'offer', [offer_sku_1, offer_sku_2, offer_sku_3] FROM page_views
), slots AS (
    SELECT view_id, group_name, generate_subscripts(pieces, 1)::INT AS slot_no,
           trim(unnest(pieces), ' ') AS sku
    FROM lists
)
SELECT * FROM slots WHERE sku <> ''
"""

DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE logins AS MATERIALIZED (SELECT * FROM ({_KNOWN_LOGINS})),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM logins
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN logins a ON a.customer_id = r.other_id
    JOIN logins b ON b.login = a.login
)
SELECT customer_id, min(other_id) AS master_customer_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
"""
