"""DuckDB reference queries for the contents of the `monitors` tables once all rows have arrived."""

from storescan.queries.shared_sql import IS_ELIGIBLE, IS_SIGNIFICANT_PRICE_CHANGE
from storescan.queries.stores_sql import latest_snapshots, with_refresh_cadence

_SNAPSHOT_METRIC_COLUMNS = (
    "http_status, pixel_count, app_count, product_count, price_min, price_max"
)

STAGING_RATE = f"""
SELECT crawl_id, to_timestamp(floor(epoch(discovered_at) / 3600) * 3600) AS hour_start,
    count(*) AS staged_rows, count(*) FILTER ({IS_ELIGIBLE}) AS eligible_rows
FROM store_discovery_staging WHERE discovered_at IS NOT NULL GROUP BY crawl_id, hour_start"""

LATEST_SNAPSHOTS = f"""
SELECT store_id, snapshot_date, snapshot_id, {_SNAPSHOT_METRIC_COLUMNS} FROM {latest_snapshots(_SNAPSHOT_METRIC_COLUMNS)}"""

REFRESH_CADENCES = f"""
SELECT * EXCLUDE (is_watched)
FROM {with_refresh_cadence("(SELECT DISTINCT store_id FROM store_changes)")}"""

PRICE_ALERTS = f"""
SELECT DISTINCT change_id, store_id, domain, entity_name AS product, change_percent, change_date
FROM store_changes
WHERE {IS_SIGNIFICANT_PRICE_CHANGE} AND notification_sent IS NOT TRUE
    AND store_id IN (SELECT store_id FROM watched_stores WHERE is_active)"""
