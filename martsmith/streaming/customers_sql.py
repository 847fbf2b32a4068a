"""DuckDB reference queries for the ``customers`` job outputs after the full log is consumed."""

from martsmith.plans.history_sql import CDC_APPLY, SCD2_CHANGE_FEED
from martsmith.plans.models_sql import region_for_country

STREAM_CDC_DIMENSION = f"""
SELECT * EXCLUDE (last_change_seq), {region_for_country("c.country")} AS region, last_change_seq
FROM ({CDC_APPLY}) c
"""

STREAM_SCD2_HISTORY = SCD2_CHANGE_FEED
