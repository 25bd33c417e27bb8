"""DuckDB SQL reference implementations of the queries in `crawl`."""

from storescan.queries.shared_sql import (
    RUN_TIME,
    SITE_PAGES,
    canonicalize_domain,
    extract_json_string,
    strip,
    extract_domain,
)

LATEST_CRAWL = """
WITH parsed AS (
    SELECT crawl_id,
        TRY_CAST(regexp_extract(split_part(crawl_id, '-', 3), '^[0-9]+$') AS BIGINT) AS year,
        TRY_CAST(regexp_extract(split_part(crawl_id, '-', 4), '^[0-9]+$') AS BIGINT) AS number,
        year IS NOT NULL AND number IS NOT NULL AS readable
    FROM crawl_manifest WHERE starts_with(crawl_id, 'CC-MAIN-')
)
SELECT coalesce((
    SELECT crawl_id FROM parsed
    ORDER BY if(readable, year, 0) DESC, if(readable, number, 0) DESC, crawl_id DESC LIMIT 1
), 'CC-MAIN-2025-05') AS crawl_id"""

MANIFEST_PATHS = f"""
SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY line_no) - 1 AS file_ord, path
FROM (SELECT *, {strip("line")} AS path FROM crawl_manifest) WHERE path <> ''"""

MANIFEST_SAMPLE = f"""
WITH paths AS ({MANIFEST_PATHS})
SELECT 'trial' AS setting, crawl_id, file_ord, file_ord % 3 AS slice, path
FROM paths WHERE file_ord < 20 AND file_ord % 3 IN (0, 2)
QUALIFY row_number() OVER (PARTITION BY crawl_id, file_ord % 3 ORDER BY file_ord) <= 6
UNION ALL
SELECT 'spread', crawl_id, file_ord, file_ord % 200, path
FROM paths WHERE file_ord % 200 IN (0, 7, 150)"""

URL_DOMAINS = f"SELECT file_path, record_no, {extract_domain('target_uri')} AS domain FROM wat_records"


def _any_matches(list_expr: str, pattern: str) -> str:
    return f"len(list_filter({list_expr}, lambda text: regexp_matches(text, '{pattern}', 'i'))) > 0"


_ASSET_HOSTS = (
    "cdn[.]vendrel[.]example|vendrelcdn|vendrelcloud|vendrel[.]example/s/files"
)
_QUOTED_NAME = """content=["'']vendrel["'']"""

PAGE_SIGNATURES = f"""
SELECT file_path, record_no, domain,
    coalesce(regexp_matches(headers_json, 'x-vendrel-stage', 'i'), false) AS header,
    {_any_matches("script_urls", _ASSET_HOSTS)} AS script_src,
    {_any_matches("meta_contents", _QUOTED_NAME)} AS meta_tag,
    {_any_matches("link_urls", "[a-z0-9-][.]myvendrel[.]example")} AS platform_link,
    coalesce(regexp_matches(head_json, 'vendrel[.]shop', 'i'), false) AS inline_js
FROM {SITE_PAGES}"""

_LABELLED_PAGES = f"""(
SELECT *, CASE
    WHEN header THEN 'header' WHEN script_src THEN 'script_src' WHEN meta_tag THEN 'meta_tag'
    WHEN platform_link THEN 'platform_link' WHEN inline_js THEN 'inline_js' END AS method
FROM ({PAGE_SIGNATURES}))"""

PAGE_DETECTION = f"""
SELECT file_path, record_no, domain, method FROM {_LABELLED_PAGES} WHERE method IS NOT NULL"""

DOMAIN_EVIDENCE = f"""
SELECT domain, count(*) AS pages, count(method) AS hit_pages,
    count(*) FILTER (header) AS header_pages, count(*) FILTER (script_src) AS script_pages,
    count(*) FILTER (meta_tag) AS meta_pages, count(*) FILTER (platform_link) AS link_pages,
    count(*) FILTER (inline_js) AS inline_pages
FROM {_LABELLED_PAGES} GROUP BY domain HAVING hit_pages > 0"""

FILE_HITS = f"SELECT DISTINCT file_path, domain, method FROM ({PAGE_DETECTION})"

FILE_AUDIT = f"""
SELECT crawl_id, path, count(record_no) AS records,
    count(*) FILTER (rec_type = 'metadata') AS metadata_records, records < 10 AS is_short
FROM (SELECT DISTINCT crawl_id, path FROM ({MANIFEST_PATHS}))
LEFT JOIN wat_records ON file_path = path GROUP BY crawl_id, path"""

SCAN_STATS = f"""
SELECT crawl_id, count(DISTINCT file_ord) AS files_processed,
    count(DISTINCT file_ord) FILTER (domain IS NOT NULL) AS files_with_hits,
    count(DISTINCT domain) AS unique_domains
FROM ({MANIFEST_PATHS}) LEFT JOIN ({PAGE_DETECTION}) ON file_path = path GROUP BY crawl_id"""

CRAWL_COMPARISON = f"""
SELECT domain,
    count(*) FILTER (crawl_id = 'CC-MAIN-2025-05') AS old_pages,
    count(method) FILTER (crawl_id = 'CC-MAIN-2025-05') AS old_hits,
    count(*) FILTER (crawl_id = 'CC-MAIN-2025-13') AS new_pages,
    count(method) FILTER (crawl_id = 'CC-MAIN-2025-13') AS new_hits,
    CASE WHEN old_hits > 0 AND new_hits > 0 THEN 'kept'
        WHEN new_hits > 0 THEN if(old_pages > 0, 'joined', 'first_crawled')
        ELSE if(new_pages > 0, 'left', 'not_recrawled') END AS status
FROM (SELECT DISTINCT crawl_id, path FROM ({MANIFEST_PATHS}))
JOIN {_LABELLED_PAGES} ON file_path = path
GROUP BY domain HAVING old_hits + new_hits > 0"""

APPROX_HEAVY_DOMAINS = f"""
SELECT domain, count(*) AS records
FROM (SELECT {extract_domain("target_uri")} AS domain FROM wat_records WHERE rec_type = 'metadata')
WHERE domain IS NOT NULL GROUP BY domain QUALIFY records * 1000 >= sum(records) OVER ()"""


def scan_staging_rows(file_filter: str, run_time: str = RUN_TIME) -> str:
    """Build SQL for the rows staged by scanning the manifest files matching `file_filter`."""
    method_priority = (
        "['header', 'script_src', 'meta_tag', 'platform_link', 'inline_js']"
    )
    return f"""
    SELECT domain, crawl_id,
        first(method ORDER BY file_ord, list_position({method_priority}, method)) AS discovery_method,
        CAST(1 AS DOUBLE) AS confidence, {run_time} AS discovered_at
    FROM ({MANIFEST_PATHS}) JOIN ({PAGE_DETECTION}) ON file_path = path
    WHERE {file_filter} GROUP BY domain, crawl_id"""


SCAN_CRAWL_TO_STAGING = scan_staging_rows("crawl_id = 'CC-MAIN-2025-05'")

LATEST_CRAWL_DISCOVERIES = scan_staging_rows(f"crawl_id = ({LATEST_CRAWL})")

SCAN_SCRIPT_ONLY = f"""
SELECT DISTINCT domain, crawl_id, 'script_src' AS discovery_method,
    CAST(1 AS DOUBLE) AS confidence, {RUN_TIME} AS discovered_at
FROM ({MANIFEST_PATHS}) JOIN ({PAGE_SIGNATURES}) ON file_path = path
WHERE crawl_id = 'CC-MAIN-2025-05' AND script_src"""


def _coalesce_attributes(*names: str) -> str:
    exprs = (
        f"nullif({strip(extract_json_string('tag', f'$.{name}'))}, '')"
        for name in names
    )
    return f"coalesce({', '.join(exprs)})"


def _unnest_tags(*array_names: str) -> str:
    paths = (
        f"'$.{prefix}{name}[*]'" for name in array_names for prefix in ("Head.", "")
    )
    return f"unnest(flatten([{', '.join(f'json_extract(html, {path})' for path in paths)}]))"


def _most_frequent_value(kind: str) -> str:
    return f"first(value ORDER BY votes DESC, value) FILTER (kind = '{kind}')"


def _latest_non_empty(column: str) -> str:
    return f"""first({strip(column)} ORDER BY snapshot_date DESC, created_at DESC NULLS LAST,
        {strip(column)} DESC) FILTER ({strip(column)} <> '')"""


STORE_BRANDS = f"""
WITH hits AS MATERIALIZED (
    SELECT file_path, record_no, domain, {strip("body")} AS document
    FROM ({PAGE_DETECTION}) JOIN wat_records USING (file_path, record_no)
), shown AS MATERIALIZED (
    SELECT (file_path, record_no) AS page, domain,
        json_extract(document, '$.Envelope.Payload-Metadata.HTTP-Response-Metadata.HTML-Metadata')
            AS html,
        regexp_extract(
            {strip(extract_json_string("document", "$.Envelope.WARC-Header-Metadata.WARC-Target-URI"))},
            '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^?#]*)', 1) AS page_path,
        page_path IN ('', '/') AS is_home
    FROM hits
), titles AS (
    SELECT *, list_filter(list_transform(
        regexp_split_to_array({extract_json_string("html", "$.Head.Title")}, ' [|·•–—-] '),
        lambda part: {strip("part")}), lambda part: part <> '') AS parts
    FROM shown
), tagged AS (
    SELECT page, domain, page_path, {_coalesce_attributes("content")} AS text,
        CASE WHEN label IN ('og:site_name', 'application-name') THEN 'name'
             WHEN label IN ('description', 'og:description') AND is_home THEN 'description'
             WHEN label = 'og:logo' THEN 'logo' END AS kind
    FROM (SELECT *, lower({_coalesce_attributes("property", "name")}) AS label
          FROM (SELECT *, {_unnest_tags("Metas")} AS tag FROM shown))
    UNION ALL
    SELECT page, domain, page_path, {_coalesce_attributes("url", "href")}, unnest([
        CASE WHEN regexp_matches({_coalesce_attributes("rel")}, '(?i)(^| )icon( |$)') THEN 'icon' END,
        CASE WHEN {_coalesce_attributes("path")} LIKE 'IMG%' AND concat_ws(' ', {_coalesce_attributes("url")},
            {_coalesce_attributes("href")}, {_coalesce_attributes("alt")}) ILIKE '%logo%' THEN 'logo_image' END])
    FROM (SELECT *, {_unnest_tags("Link", "Links")} AS tag FROM shown)
), ballots AS (
    SELECT page, domain, kind, 1 AS votes, CASE
        WHEN kind IN ('name', 'description') THEN text
        WHEN regexp_matches(text, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN text
        WHEN text LIKE '//%' THEN 'https:' || text
        WHEN text LIKE '/%' THEN 'https://' || domain || text
        ELSE 'https://' || domain || regexp_replace(page_path, '/[^/]*$', '') || '/' || text
        END AS value
    FROM tagged
    UNION SELECT page, domain, 'title_end', if(is_home, 3, 2), parts[1] FROM titles
    UNION SELECT page, domain, 'title_end', if(is_home, 2, 3), parts[-1] FROM titles
    UNION SELECT page, domain, 'home_title', 1, array_to_string(parts, ' | ') FROM titles
        WHERE is_home
), brands AS (
    SELECT domain, coalesce({_most_frequent_value("name")}, {_most_frequent_value("title_end")}) AS store_name,
        {_most_frequent_value("home_title")} AS home_title, {_most_frequent_value("description")} AS declared,
        coalesce({_most_frequent_value("logo")}, {_most_frequent_value("logo_image")}) AS logo_url,
        {_most_frequent_value("icon")} AS favicon_url
    FROM (SELECT domain, kind, value, sum(votes) AS votes
          FROM ballots WHERE value <> '' GROUP BY ALL)
    GROUP BY domain
), fetched AS (
    SELECT {canonicalize_domain("domain")} AS domain, {_latest_non_empty("meta_description")} AS described,
        {_latest_non_empty("screenshot_gcs_path")} AS screenshot_desktop_url,
        {_latest_non_empty("screenshot_mobile_gcs_path")} AS screenshot_mobile_url,
        {_latest_non_empty("store_country")} AS country
    FROM store_snapshots GROUP BY 1
)
SELECT domain, store_name,
    nullif(array_to_string(list_filter(string_split(home_title, ' | '),
        lambda part: part <> store_name), ' - '), '') AS tagline,
    coalesce(declared, described) AS brand_description, logo_url, favicon_url,
    screenshot_desktop_url, screenshot_mobile_url, country
FROM (SELECT DISTINCT domain FROM hits)
LEFT JOIN brands USING (domain) LEFT JOIN fetched USING (domain)"""
