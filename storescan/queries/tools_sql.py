"""DuckDB SQL equivalents of the queries in `tools`."""

from storescan.queries.shared_sql import SITE_PAGES, TODAY, filter_latest_date

_CURRENT = f"""(
    SELECT store_id, stores.domain, sophistication_score, detection_id, snapshot_date,
        detection_type, entity_name, entity_category,
        detection_type || ':' || entity_category AS kind
    FROM stores LEFT JOIN {filter_latest_date("detections")} USING (store_id) WHERE is_active)"""

LATEST_DETECTIONS = f"SELECT * EXCLUDE (sophistication_score, kind) FROM {_CURRENT}"

STORE_TECH_STACK = f"""
SELECT store_id, domain, sophistication_score,
    list_sort(list_distinct(list(if(detection_type = 'pixel', entity_name, NULL)))) AS pixels,
    list_sort(list_distinct(list(if(detection_type = 'app', entity_name, NULL)))) AS apps,
    count(*) FILTER (detection_type = 'pixel') AS pixel_count,
    count(*) FILTER (detection_type = 'app') AS app_count
FROM {_CURRENT} GROUP BY store_id, domain, sophistication_score"""

STORES_BY_TOOL_CATEGORY = f"""
SELECT domain,
    list_contains(list(kind), 'app:email') AS has_email_tool,
    list_contains(list(kind), 'app:sms') AS has_sms_tool,
    list_contains(list(kind), 'app:support') AS has_support_tool,
    list_contains(list(kind), 'app:subscriptions') AS has_subscription_tool,
    list_contains(list(kind), 'app:reviews') AS has_reviews_tool,
    list_contains(list(kind), 'app:loyalty') AS has_loyalty_tool,
    list_contains(list(kind), 'app:bnpl') AS has_bnpl,
    count(*) FILTER (kind = 'pixel:advertising') AS advertising_pixels,
    count(*) FILTER (kind = 'pixel:analytics') AS analytics_tools,
    count(*) FILTER (kind = 'pixel:heatmap') AS cro_tools
FROM {_CURRENT} GROUP BY domain"""

STORES_USING_ALL = """
SELECT domain FROM stores WHERE store_id IN (
    SELECT store_id FROM detections WHERE detection_type = 'app' GROUP BY store_id
    HAVING list_has_all(list(entity_name), ['postwren', 'deskmarten', 'refillox']))"""

_TOOL_LOG = (
    "(SELECT * FROM store_changes WHERE change_type IN ('tool_added', 'tool_removed'))"
)

TOOL_ADOPTION_CHANGES = f"""
SELECT domain, change_type, entity_name, change_date FROM {_TOOL_LOG}
WHERE {TODAY} - change_date <= 30"""

TOOL_WINS_LOSSES_DAILY = f"""
SELECT *, CAST(sum(net) OVER (PARTITION BY entity_id ORDER BY change_date) AS BIGINT) AS running_net
FROM (
    SELECT change_date, entity_id,
        count(DISTINCT store_id) FILTER (change_type = 'tool_added') AS wins,
        count(DISTINCT store_id) FILTER (change_type = 'tool_removed') AS losses,
        wins - losses AS net
    FROM {_TOOL_LOG} WHERE entity_id IS NOT NULL GROUP BY change_date, entity_id)"""

TOOL_CHANGE_DETECTION = """
WITH steps AS (
    SELECT store_id, snapshot_date AS change_date,
        lag(snapshot_date) OVER (PARTITION BY store_id ORDER BY snapshot_date)
            AS previous_snapshot_date
    FROM (SELECT DISTINCT store_id, snapshot_date FROM detections)
    QUALIFY previous_snapshot_date IS NOT NULL
)
SELECT store_id, change_date, entity_id,
    if(max(snapshot_date) = change_date, 'tool_added', 'tool_removed') AS change_type,
    previous_snapshot_date
FROM steps JOIN detections USING (store_id)
WHERE snapshot_date IN (change_date, previous_snapshot_date)
GROUP BY store_id, change_date, entity_id, previous_snapshot_date
HAVING count(DISTINCT snapshot_date) = 1"""

TOOL_USAGE_DAILY = """
WITH checks AS (SELECT DISTINCT store_id, snapshot_date FROM detections), standing AS (
    SELECT usage_date, store_id, max(snapshot_date) AS snapshot_date,
        count(*) OVER (PARTITION BY usage_date) AS stores_known
    FROM (SELECT DISTINCT snapshot_date AS usage_date FROM detections)
    JOIN checks ON snapshot_date <= usage_date GROUP BY usage_date, store_id
)
SELECT usage_date, entity_id, count(DISTINCT store_id) AS stores_using,
    count(DISTINCT store_id) FILTER (snapshot_date = usage_date) AS stores_seen,
    stores_using / stores_known AS share
FROM standing JOIN detections USING (store_id, snapshot_date)
GROUP BY usage_date, entity_id, stores_known"""

TOOL_SWITCH_EVENTS = f"""
WITH categories AS (
    SELECT entity_id, first(entity_category ORDER BY uses DESC, entity_category) AS category
    FROM (SELECT entity_id, entity_category, count(*) AS uses FROM detections GROUP BY ALL)
    WHERE entity_category IS NOT NULL GROUP BY entity_id
), moves AS (SELECT * FROM ({TOOL_CHANGE_DETECTION}) JOIN categories USING (entity_id))
SELECT store_id, change_date AS switch_date, dropped.entity_id AS from_entity_id,
    adopted.entity_id AS to_entity_id, category
FROM moves AS dropped JOIN moves AS adopted USING (store_id, change_date, category)
WHERE dropped.change_type = 'tool_removed' AND adopted.change_type = 'tool_added'"""

FREQUENT_APP_BUNDLES = """
WITH owned AS (
    SELECT DISTINCT store_id, entity_id AS app FROM detections WHERE detection_type = 'app'
), rated AS (
    SELECT *, count(DISTINCT store_id) OVER () AS n, count(*) OVER (PARTITION BY app) / n AS alone
    FROM owned
), bundles AS (
    SELECT a.app AS app_1, b.app AS app_2, NULL AS app_3, a.n, a.alone * b.alone AS by_chance
    FROM rated AS a JOIN rated AS b USING (store_id) WHERE a.app < b.app
    UNION ALL
    SELECT a.app, b.app, c.app, a.n, a.alone * b.alone * c.alone
    FROM rated AS a JOIN rated AS b USING (store_id) JOIN rated AS c USING (store_id)
    WHERE a.app < b.app AND b.app < c.app
)
SELECT app_1, app_2, app_3, count(*) AS store_count, store_count / n AS support,
    support / by_chance AS lift
FROM bundles GROUP BY app_1, app_2, app_3, n, by_chance
HAVING store_count >= 5 AND store_count * 100 >= n"""

CRAWL_TOOL_DETECTION = f"""
WITH patterns AS (
    SELECT DISTINCT entity_id, lower(detection_pattern) AS pattern FROM detections
    WHERE detection_method = 'script_src' AND detection_pattern <> ''
), scripts AS MATERIALIZED (
    SELECT domain, file_path, record_no, lower(unnest(script_urls)) AS url FROM {SITE_PAGES}
)
SELECT domain, entity_id, count(DISTINCT (file_path, record_no)) AS page_count
FROM scripts JOIN patterns ON contains(url, pattern) GROUP BY domain, entity_id"""

CRAWL_TOOL_EVIDENCE = rf"""
WITH pages AS MATERIALIZED (FROM {SITE_PAGES}),
patterns(entity_id, detection_method, pattern, identifier_pattern) AS (VALUES
    ('vendrel', 'header', '^x-vendrel-stage:|^link:.*vendrel', 'shop *= *"([^"]+)"'),
    ('vendrel', 'inline_script', 'vendrel\.shop *=', 'shop *= *"([^"]+)"'),
    ('webd', 'header', '^server: webd', '()'),
    ('weftjay', 'script_src', 'libs\.weftjay\.example/', '/([0-9]+)\.js')
), texts AS (
    SELECT file_path, record_no, 'script_src' AS detection_method, unnest(script_urls) AS text
    FROM pages
    UNION ALL
    SELECT file_path, record_no, 'inline_script', script ->> '$'
    FROM (SELECT *, unnest(json_extract(head_json, '$.Inline[*]')) AS script FROM pages)
    WHERE json_type(script) = 'VARCHAR'
    UNION ALL
    SELECT file_path, record_no, 'header', (pair ->> 0) || ': ' || (pair ->> 1)
    FROM (SELECT *, unnest(json_extract(headers_json, '$[*]')) AS pair FROM pages)
    WHERE json_type(pair, '$[0]') = 'VARCHAR' AND json_type(pair, '$[1]') = 'VARCHAR'
    UNION ALL
    SELECT file_path, record_no, 'header', name || ': ' || (given ->> '$')
    FROM (SELECT *, unnest(json_keys(headers_json)) AS name,
              unnest(json_extract(headers_json, '$.*')) AS given FROM pages)
    WHERE json_type(given) = 'VARCHAR'
)
SELECT domain, entity_id, detection_method, count(DISTINCT (file_path, record_no)) AS page_count,
    list_sort(list_distinct(list(nullif(regexp_extract(text, identifier_pattern, 1, 'i'), ''))))
        AS identifiers
FROM texts JOIN patterns USING (detection_method) JOIN pages USING (file_path, record_no)
WHERE regexp_matches(text, pattern, 'i') GROUP BY ALL"""
