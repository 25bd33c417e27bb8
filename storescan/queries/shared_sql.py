"""DuckDB SQL fragments shared by the `_sql` modules."""

RUN_TIME = "TIMESTAMPTZ '2025-03-31 23:00:00+00'"
TODAY = "DATE '2025-03-31'"


def strip(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def canonicalize_domain(domain: str) -> str:
    return f"regexp_replace(lower({domain}), '^www[.]', '')"


def to_utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def nan_to_null(number: str) -> str:
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def extract_domain(url: str) -> str:
    without_scheme = f"regexp_replace({strip(url)}, '^[A-Za-z][A-Za-z0-9+.-]*://', '')"
    authority = strip(f"regexp_extract({without_scheme}, '^[^/?#:]*')")
    host = canonicalize_domain(f"rtrim({authority}, '.')")
    return f"""list_filter([{host}], lambda host: contains(host, '.') AND length(host) > 3
        AND NOT ends_with(host, '.myvendrel.example'))[1]"""


def filter_latest_date(table: str) -> str:
    return f"""(SELECT * FROM {table}
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id))"""


def extract_json_string(document: str, path: str) -> str:
    value = f"json_extract_string({document}, '{path}')"
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN nullif({value}, '') END"


def _extract_tag_values(tags: str, *attributes: str) -> str:
    head_tags, top_level_tags = (
        f"json_extract(html, '$.{prefix}{tags}[*]')" for prefix in ("Head.", "")
    )
    value = ", ".join(extract_json_string("tag", f"$.{name}") for name in attributes)
    return f"""coalesce(list_filter(
        list_transform(CASE WHEN len({head_tags}) > 0 THEN {head_tags} ELSE {top_level_tags} END,
                       lambda tag: coalesce({value})),
        lambda found: found IS NOT NULL), [])"""


_PAGES = f"""
WITH trimmed AS (
    SELECT file_path, record_no, {strip("body")} AS body
    FROM wat_records WHERE rec_type = 'metadata'
), documents AS MATERIALIZED (
    SELECT * FROM trimmed WHERE starts_with(body, '{{') AND json_valid(body)
), responses AS (
    SELECT *,
        json_extract(body, '$.Envelope.Payload-Metadata.HTTP-Response-Metadata') AS http,
        json_extract(http, '$.HTML-Metadata') AS html
    FROM documents
)
SELECT file_path, record_no,
    coalesce({extract_json_string("body", "$.Envelope.WARC-Header-Metadata.WARC-Target-URI")}, '')
        AS page_uri,
    {_extract_tag_values("Scripts", "url", "src")} AS script_urls,
    {_extract_tag_values("Metas", "content")} AS meta_contents,
    {_extract_tag_values("Links", "url", "href")} AS link_urls,
    CASE WHEN json_type(http, '$.Headers') IN ('OBJECT', 'ARRAY')
        THEN CAST(json_extract(http, '$.Headers') AS VARCHAR) END AS headers_json,
    CASE WHEN json_type(html, '$.Head') = 'OBJECT'
        THEN CAST(json_extract(html, '$.Head') AS VARCHAR) END AS head_json
FROM responses"""

PAGES = f"({_PAGES})"

SITE_PAGES = f"""(
    SELECT * FROM (SELECT *, {extract_domain("page_uri")} AS domain FROM {PAGES})
    WHERE domain IS NOT NULL)"""

IS_ELIGIBLE = """(confidence >= 0.9 AND NOT isnan(confidence)
    AND NOT ends_with(domain, '.myvendrel.example'))"""

IS_SIGNIFICANT_PRICE_CHANGE = """(change_type = 'price_change'
    AND abs(change_percent) > 10 AND NOT isnan(change_percent))"""
