"""DuckDB SQL reference implementations of the queries in `registry`."""

from storescan.queries.crawl_sql import LATEST_CRAWL_DISCOVERIES
from storescan.queries.shared_sql import (
    IS_ELIGIBLE,
    RUN_TIME,
    TODAY,
    canonicalize_domain,
    to_utc_date,
)

_CANONICAL = canonicalize_domain("domain")
_KNOWN_DOMAINS = f"(SELECT domain FROM stores UNION SELECT {_CANONICAL} FROM stores)"
_OBSERVATIONS = {
    "store_snapshots": "snapshot_date",
    "detections": "snapshot_date",
    "store_products_full": "snapshot_date",
    "product_images": "snapshot_date",
    "store_changes": "change_date",
}


def select_new_stores(staging_table: str = "store_discovery_staging") -> str:
    """Build a subquery of eligible, unregistered domains and their open initial fetch counts."""
    return f"""(
    SELECT *, open_items = 0 AS queued FROM (
        SELECT sha256(name) AS store_id, name AS domain, source_crawl, crawls, sighted_at, (
            SELECT count(*) FROM enrichment_queue AS item
            WHERE item.store_id = sha256(name) AND snapshot_type = 'new_store'
                AND status IN ('pending', 'processing')) AS open_items
        FROM (
            SELECT {_CANONICAL} AS name, min(crawl_id) AS source_crawl,
                list(DISTINCT crawl_id) AS crawls, max(discovered_at) AS sighted_at
            FROM {staging_table} WHERE {IS_ELIGIBLE} GROUP BY name)
        WHERE name NOT IN {_KNOWN_DOMAINS}))"""


def _select_inserted_stores(staging_table: str) -> str:
    return f"""
    SELECT store_id, domain, source_crawl, 'common_crawl_wat' AS discovery_method,
        true AS is_active, CAST(0 AS BIGINT) AS consecutive_failures, {RUN_TIME} AS first_seen_at,
        {RUN_TIME} AS created_at, {RUN_TIME} AS updated_at
    FROM {select_new_stores(staging_table)}"""


def _rank_by_recency(stores: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (
        PARTITION BY {_CANONICAL}
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, store_id, source_crawl,
            domain, original_domain, first_seen_at, last_seen_at, discovery_method, is_active,
            last_http_status, last_checked_at, consecutive_failures, estimated_size,
            sophistication_score, last_deep_enriched_at) AS duplicate_rank
    FROM {stores})"""


RECONCILE_REGISTRY = _select_inserted_stores("store_discovery_staging")

ENQUEUE_NEW_STORES = f"""
SELECT left(sha256(domain || ':new_store:2025-03-31 23:00:00.000000'), 32) AS queue_id,
    store_id, domain, CAST(200 AS BIGINT) AS priority, 'http' AS enrichment_tier,
    'new_store' AS snapshot_type, false AS activity_only, 'new_store_discovery' AS reason,
    'pending' AS status, CAST(0 AS BIGINT) AS attempts, CAST(3 AS BIGINT) AS max_attempts,
    {RUN_TIME} AS scheduled_at, {RUN_TIME} AS created_at, {RUN_TIME} AS updated_at
FROM {select_new_stores()} WHERE queued"""

NEW_STORE_EVENTS = f"""
SELECT source_crawl AS crawl_id, list(domain ORDER BY domain) AS domains, count(*) AS store_count,
    {RUN_TIME} AS emitted_at
FROM {select_new_stores()} GROUP BY source_crawl"""

RECONCILE_LITERAL = f"""
SELECT store_id, domain, unnest(crawls) AS source_crawl, queued FROM {select_new_stores()}"""

DEDUPE_REGISTRY = f"""
SELECT * EXCLUDE (duplicate_rank) FROM {_rank_by_recency("stores")} WHERE duplicate_rank = 1"""

_HISTORY = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, store_id FROM {table}"
    for table in """enrichment_queue store_snapshots detections store_products_full product_images
        store_changes watched_stores""".split()
)

MERGE_STORE_HISTORY = f"""
WITH kept AS (SELECT {_CANONICAL} AS name, store_id AS kept_id FROM ({DEDUPE_REGISTRY})),
retired AS (
    SELECT store_id, min(kept_id) AS successor FROM stores JOIN kept ON name = {_CANONICAL}
    WHERE store_id NOT IN (SELECT kept_id FROM kept) GROUP BY store_id
)
SELECT table_name, coalesce(successor, store_id) AS store_id, count(*) AS row_count,
    count(successor) AS moved_rows
FROM ({_HISTORY}) LEFT JOIN retired USING (store_id) GROUP BY 1, 2"""

DEDUPE_REGISTRY_LITERAL = f"""
SELECT * FROM stores
WHERE store_id NOT IN (SELECT store_id FROM {_rank_by_recency("stores")} WHERE duplicate_rank > 1)"""

DISCOVER_STORES = f"""
WITH staged AS MATERIALIZED (
    SELECT * FROM store_discovery_staging UNION ALL {LATEST_CRAWL_DISCOVERIES}
), grown AS (
    SELECT *, false AS is_new FROM stores
    UNION ALL BY NAME SELECT *, true AS is_new FROM ({_select_inserted_stores("staged")})
)
SELECT domain, store_id, source_crawl, discovery_method, is_active, first_seen_at, is_new,
    is_new AND domain IN (SELECT domain FROM {select_new_stores("staged")} WHERE queued) AS queued
FROM {_rank_by_recency("grown")} WHERE duplicate_rank = 1"""

UNQUEUED_STORE_REPAIR = f"""
SELECT left(sha256(store_id || ':new_store:2025-03-31 23:00:00.000000'), 32) AS queue_id,
    store_id, min(domain) AS domain, CAST(200 AS BIGINT) AS priority,
    'new_store' AS snapshot_type, 'pending' AS status, {RUN_TIME} AS scheduled_at
FROM stores
WHERE is_active AND store_id NOT IN (SELECT store_id FROM store_snapshots)
    AND store_id NOT IN (SELECT store_id FROM enrichment_queue WHERE snapshot_type = 'new_store')
GROUP BY store_id"""

REGISTRY_SIGHTING_UPSERT = f"""
WITH sighted AS (
    SELECT {_CANONICAL} AS name, max(discovered_at) AS sighted_at
    FROM store_discovery_staging WHERE {IS_ELIGIBLE} GROUP BY name
), compared AS (
    SELECT *,
        sighted_at IS NOT NULL AND (last_seen_at IS NULL OR last_seen_at < sighted_at) AS moved
    FROM stores LEFT JOIN sighted ON name = {_CANONICAL}
)
SELECT store_id, domain, if(moved, sighted_at, last_seen_at) AS last_seen_at,
    if(moved, {RUN_TIME}, updated_at) AS updated_at, if(moved, 'updated', 'unchanged') AS action
FROM compared
UNION ALL SELECT store_id, domain, sighted_at, {RUN_TIME}, 'inserted' FROM {select_new_stores()}"""

REGISTRY_STATUS_MERGE = """
WITH marks AS (
    SELECT store_id, max(snapshot_date) AS last_day,
        max(snapshot_date) FILTER (http_status BETWEEN 200 AND 299) AS last_good_day
    FROM store_snapshots GROUP BY store_id
), observed AS (
    SELECT store_id, min(http_status) FILTER (snapshot_date = last_day) AS status,
        count(DISTINCT snapshot_date)
            FILTER (last_good_day IS NULL OR snapshot_date > last_good_day) AS failures
    FROM store_snapshots JOIN marks USING (store_id) GROUP BY store_id
)
SELECT store_id, domain, failures = 0 AS is_active, status AS last_http_status,
    failures AS consecutive_failures,
    stores.is_active IS DISTINCT FROM (failures = 0)
        OR stores.last_http_status IS DISTINCT FROM status
        OR stores.consecutive_failures IS DISTINCT FROM failures AS changed
FROM stores JOIN observed USING (store_id)
UNION ALL
SELECT store_id, domain, is_active, last_http_status, consecutive_failures, false
FROM stores ANTI JOIN observed USING (store_id)"""

WAREHOUSE_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CAST({partition_expr} AS DATE) AS partition_date,
    count(*) AS row_count FROM {table} GROUP BY table_name, partition_date"""
    for table, partition_expr in {
        "stores": to_utc_date("created_at"),
        "store_discovery_staging": "NULL",
        "enrichment_queue": "NULL",
        "store_fetch_state": "NULL",
        **_OBSERVATIONS,
    }.items()
)

STAGING_TRIAGE = f"""
SELECT domain, crawl_id, confidence, canonical_domain, CASE
    WHEN ends_with(domain, '.myvendrel.example') THEN 'platform_subdomain'
    WHEN confidence < 0.9 OR isnan(confidence) THEN 'low_confidence'
    WHEN canonical_domain IN {_KNOWN_DOMAINS} THEN 'known' ELSE 'new' END AS outcome
FROM (SELECT *, {_CANONICAL} AS canonical_domain FROM store_discovery_staging)"""

REGISTRY_DUPLICATES = f"""
SELECT canonical_domain, duplicate_rank, store_id, domain, updated_at,
    arg_min(store_id, duplicate_rank) OVER same_store AS survivor_store_id
FROM (SELECT *, {_CANONICAL} AS canonical_domain FROM {_rank_by_recency("stores")})
WINDOW same_store AS (PARTITION BY canonical_domain)
QUALIFY count(*) OVER same_store > 1"""

REGISTRY_STATS = """
SELECT count(DISTINCT domain) AS total_discovered, (SELECT count(*) FROM stores) AS total_stores
FROM store_discovery_staging WHERE crawl_id = 'CC-MAIN-2025-05'"""

REGISTRY_FRESHNESS = f"""
WITH aged AS (
    SELECT {TODAY} - {to_utc_date("max(last_deep_enriched_at)")} AS age
    FROM stores WHERE is_active GROUP BY store_id
)
SELECT CASE WHEN age <= 1 THEN 'day' WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month'
        WHEN age > 30 THEN 'older' ELSE 'never' END AS freshness,
    count(*) AS store_count, count(*) / (SELECT count(*) FROM aged) AS share
FROM aged GROUP BY freshness"""


def _repeated(table: str, key: str) -> str:
    return f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"


_UNKNOWN_STORE = (
    "NOT EXISTS (SELECT 1 FROM stores WHERE stores.store_id = checked.store_id)"
)

KEY_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS rows_checked,
    count(*) FILTER ({violation_condition}) AS violations FROM {table} AS checked"""
    for table, check_name, violation_condition in [
        ("stores", "repeated_key", _repeated("stores", "store_id")),
        ("stores", "domain_not_canonical", f"domain <> {_CANONICAL}"),
        ("stores", "id_not_hash", f"store_id <> sha256({_CANONICAL})"),
        ("enrichment_queue", "repeated_key", _repeated("enrichment_queue", "queue_id")),
        ("enrichment_queue", "unknown_store", _UNKNOWN_STORE),
        ("watched_stores", "unknown_store", _UNKNOWN_STORE),
        *[(table, "unknown_store", _UNKNOWN_STORE) for table in _OBSERVATIONS],
    ]
)

DISCOVERY_FUNNEL = f"""
WITH registry AS (SELECT {_CANONICAL} AS name, store_id FROM stores), followed AS (
    SELECT crawl_id, name, fit,
        name IN (SELECT name FROM registry) AS known,
        name IN (SELECT name FROM registry JOIN enrichment_queue USING (store_id)) AS has_item,
        name IN (SELECT name FROM registry JOIN store_snapshots USING (store_id)) AS fetched
    FROM (SELECT crawl_id, {_CANONICAL} AS name, {IS_ELIGIBLE} AS fit FROM store_discovery_staging)
)
SELECT crawl_id, count(DISTINCT name) AS staged, count(DISTINCT name) FILTER (fit) AS eligible,
    count(DISTINCT name) FILTER (fit AND known) AS registered,
    count(DISTINCT name) FILTER (fit AND known AND has_item) AS queued,
    count(DISTINCT name) FILTER (fit AND known AND has_item AND fetched) AS enriched
FROM followed GROUP BY crawl_id"""

QUEUE_MONITOR = f"""
SELECT status, snapshot_type, activity_only, count(*) AS item_count,
    count(DISTINCT store_id) AS store_count,
    count(*) FILTER (scheduled_at <= {RUN_TIME}) AS due_count,
    count(*) FILTER (attempts >= max_attempts) AS exhausted_count,
    min(scheduled_at) AS oldest_scheduled_at
FROM enrichment_queue GROUP BY status, snapshot_type, activity_only"""
