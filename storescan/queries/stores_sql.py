"""DuckDB SQL equivalents of the queries in `stores`."""

from storescan.queries.products_sql import PRODUCT_CHANGE_DETECTION
from storescan.queries.registry_sql import DEDUPE_REGISTRY
from storescan.queries.shared_sql import (
    TODAY,
    canonicalize_domain,
    filter_latest_date,
    extract_domain,
    to_utc_date,
)
from storescan.queries.tools_sql import TOOL_CHANGE_DETECTION

_FIGURES = """pixel_count, app_count, product_count, price_min, price_max, price_avg,
    in_stock_products, out_of_stock_products, screenshot_gcs_path"""


def latest_snapshots(tiebreak_columns: str) -> str:
    """Build SQL for each store's latest snapshot; the comma-separated columns break ID ties."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in tiebreak_columns.split(",")
    )
    return f"""(SELECT * FROM store_snapshots QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY snapshot_date DESC, snapshot_id DESC, {order_by}) = 1)"""


def with_refresh_cadence(stores: str) -> str:
    """Build SQL that adds change counts, the watch flag and the refresh cadence to `stores`."""
    count_sql = "SELECT count(*) FROM store_changes AS c WHERE c.store_id = s.store_id"
    return f"""(
    SELECT *, CASE WHEN is_watched OR change_count_30d >= 3 THEN 'daily'
        WHEN change_count_30d >= 1 THEN 'weekly' ELSE 'monthly' END AS refresh_cadence
    FROM (
        SELECT s.*, ({count_sql} AND {TODAY} - change_date <= 30) AS change_count_30d,
            ({count_sql} AND {TODAY} - change_date <= 7) AS change_count_7d,
            coalesce(store_id IN (SELECT store_id FROM watched_stores WHERE is_active), false)
                AS is_watched
        FROM {stores} AS s))"""


_LATEST = latest_snapshots(f"http_status, {_FIGURES}")

STORE_LATEST = f"""
SELECT stores.*, snapshot_date AS last_snapshot_date, http_status AS current_http_status, {_FIGURES}
FROM stores LEFT JOIN {_LATEST} USING (store_id)"""

STORE_CHANGE_VELOCITY = f"""
SELECT store_id, domain, is_active, change_count_30d, change_count_7d, is_watched, refresh_cadence,
    CAST(MAP {{'daily': 1, 'weekly': 7, 'monthly': 30}}[refresh_cadence] AS BIGINT)
        AS refresh_interval_days,
    last_fetch_at, last_status, consecutive_direct_success, needs_proxy
FROM {with_refresh_cadence("stores")} LEFT JOIN store_fetch_state USING (domain) WHERE is_active"""

REFRESH_DUE_STORES = f"""
SELECT store_id, domain, refresh_cadence,
    {to_utc_date("max(last_fetch_at)")} + CAST(refresh_interval_days AS INTEGER) AS due_date
FROM ({STORE_CHANGE_VELOCITY})
WHERE store_id NOT IN (
    SELECT store_id FROM enrichment_queue WHERE status IN ('pending', 'processing'))
GROUP BY store_id, domain, refresh_cadence, refresh_interval_days
HAVING due_date IS NULL OR due_date <= {TODAY}"""

STORES_SHIPPING_TO = """
SELECT domain FROM store_snapshots
WHERE list_has_any(ships_to_countries, ['UK', 'United Kingdom']) OR ships_to_uk"""

SNAPSHOT_CHANGE_DETECTION = " UNION ALL ".join(f"""
    SELECT store_id, '{field}' AS field, snapshot_date AS change_date,
        lag(snapshot_date) OVER history AS previous_snapshot_date,
        lag(new_value) OVER history AS old_value, new_value
    FROM (
        SELECT store_id, snapshot_date, last({field} ORDER BY snapshot_id, {field}) AS new_value
        FROM store_snapshots WHERE {field} IS NOT NULL GROUP BY store_id, snapshot_date)
    WINDOW history AS (PARTITION BY store_id ORDER BY snapshot_date)
    QUALIFY old_value <> new_value""" for field in ("html_hash", "theme_name"))

DAILY_REFRESH_RUN = f"""
WITH logged AS (SELECT store_id, change_date, change_type, entity_id FROM store_changes),
added AS (
    SELECT store_id, change_date, change_type, entity_id FROM ({TOOL_CHANGE_DETECTION})
    UNION SELECT store_id, change_date, change_type, product_id FROM ({PRODUCT_CHANGE_DETECTION})
    UNION SELECT store_id, change_date, if(field = 'theme_name', 'theme_change', 'content_change'),
        NULL FROM ({SNAPSHOT_CHANGE_DETECTION})
    EXCEPT FROM logged
)
FROM (
    WITH store_changes AS (FROM logged UNION ALL FROM added), paced AS (
        SELECT DISTINCT store_id, change_count_30d, refresh_cadence FROM ({STORE_CHANGE_VELOCITY})
    ), queued AS (
        SELECT store_id, min(domain) AS queued_domain,
            if(refresh_cadence = 'daily', 'daily', 'weekly') AS snapshot_type,
            if(refresh_cadence = 'daily', 'daily_monitor', 'weekly_refresh') AS reason
        FROM ({REFRESH_DUE_STORES}) GROUP BY store_id, refresh_cadence
    ), gains AS (SELECT store_id, count(*) AS gained FROM added GROUP BY store_id)
    SELECT store_id, coalesce(gained, 0) AS changes_added, change_count_30d, refresh_cadence,
        queued_domain, snapshot_type, reason
    FROM paced FULL JOIN gains USING (store_id) LEFT JOIN queued USING (store_id))"""

FETCH_COST_REPORT = """
SELECT snapshot_date, enrichment_tier, needs_proxy, count(*) AS fetches,
    count(*) FILTER (http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS failed,
    CAST(sum(coalesce(total_bytes_fetched, 0)) AS BIGINT) AS total_bytes,
    avg(response_time_ms) AS avg_response_ms
FROM store_snapshots LEFT JOIN (
    SELECT domain, max(needs_proxy) AS needs_proxy FROM store_fetch_state GROUP BY domain
) USING (domain)
GROUP BY snapshot_date, enrichment_tier, needs_proxy"""

STORE_SEARCH_CACHE = f"""
WITH names AS (
    SELECT store_id,
        list_sort(list(DISTINCT entity_name) FILTER (detection_type = 'app')) AS tools,
        list_sort(list(DISTINCT entity_name) FILTER (detection_type = 'pixel')) AS pixels
    FROM {filter_latest_date("detections")} GROUP BY store_id
)
SELECT kept.domain, store_id, estimated_size, snapshot_date AS last_snapshot_date, product_count,
    price_min, price_max, coalesce(tools, []) AS tools, coalesce(pixels, []) AS pixels,
    change_count_30d
FROM {with_refresh_cadence(f"({DEDUPE_REGISTRY})")} AS kept
LEFT JOIN {_LATEST} USING (store_id) LEFT JOIN names USING (store_id) WHERE is_active"""

SHARED_TRACKER_NETWORKS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT store_id, entity_id, entity_identifier FROM detections
    WHERE detection_type = 'pixel' AND entity_identifier <> ''
), reach(store_id, other) AS (
    SELECT store_id, store_id FROM uses
    UNION
    SELECT reach.store_id, b.store_id
    FROM reach JOIN uses AS a ON a.store_id = other
    JOIN uses AS b USING (entity_id, entity_identifier)
)
SELECT store_id, min(other) AS network_id, count(*) AS network_size FROM reach GROUP BY store_id"""

REDIRECT_RESOLUTION = f"""
WITH RECURSIVE fetches AS (
    SELECT {canonicalize_domain("domain")} AS source, snapshot_date, {extract_domain("final_url")} AS landed
    FROM store_snapshots
), redirects AS MATERIALIZED (
    SELECT source, first(landed ORDER BY snapshot_date DESC, landed) AS target
    FROM fetches WHERE landed IS NOT NULL GROUP BY source HAVING target <> source
), walks(domain, place, visited) AS (
    SELECT source, target, [source] FROM redirects
    UNION ALL
    SELECT domain, target, list_append(visited, place) FROM walks JOIN redirects ON source = place
    WHERE NOT list_contains(visited, place)
)
SELECT source AS domain, place AS final_domain, len(visited) AS hops, place IS NULL AS loops
FROM redirects LEFT JOIN (
    SELECT * FROM walks WHERE place NOT IN (SELECT source FROM redirects)
) AS ended ON ended.domain = source"""
