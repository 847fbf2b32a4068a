"""DuckDB reference queries for the ``page_views`` job outputs after the full feed is consumed."""

from martsmith.plans.web_sql import VIEWS_WITH_PRODUCTS

STREAM_DEDUP = (
    "SELECT DISTINCT view_id, viewed_at, received_at, login_email, sku FROM page_views"
)

STREAM_HOURLY_VIEWS = f"""
SELECT date_trunc('hour', viewed_at) AS hour_start, ifnull(category, 'Unknown') AS category,
       count(*) AS view_count,
       count(*) FILTER (received_at > viewed_at + INTERVAL 1 HOUR) AS late_views
FROM ({VIEWS_WITH_PRODUCTS}) LEFT JOIN products USING (product_id)
GROUP BY 1, 2
"""
