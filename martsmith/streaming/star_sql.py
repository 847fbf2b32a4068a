"""DuckDB SQL for the expected output of the ``star`` job after both feeds are consumed."""

from martsmith.plans.history_sql import SCD2_CHANGE_FEED
from martsmith.plans.models_sql import (
    ORDER_EVENTS,
    date_key,
    region_for_country,
    with_customer_key,
)

_LATEST_EVENTS = f"""
SELECT DISTINCT ON (order_item_id) * FROM ({ORDER_EVENTS}) ORDER BY updated_at DESC, event_id DESC
"""

STREAM_WAREHOUSE = f"""
WITH dimension AS MATERIALIZED (
    SELECT *, md5(concat(customer_id, '|', valid_from)) AS customer_key,
           {region_for_country("c.country")} AS region
    FROM ({SCD2_CHANGE_FEED}) c
)
SELECT order_item_id, event_id, order_id, line.customer_id, order_status,
       {date_key("order_date")} AS order_date_key, customer_key, region, segment, net_amount
FROM ({with_customer_key(_LATEST_EVENTS, "order_item_id", "order_date", "FROM dimension")}) line
LEFT JOIN dimension USING (customer_key)
"""
