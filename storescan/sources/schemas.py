"""Warehouse table definitions: schemas, nullability, defaults, partitioning and clustering."""

from dataclasses import replace

from storescan.functions.domains import CANONICAL_DOMAIN_SQL
from storescan.sources.layout import RUN_TIME_PLACEHOLDER, Layout

_CREATED_AT_DEFAULTS = {"created_at": RUN_TIME_PLACEHOLDER}
_AUDIT_TIMESTAMP_DEFAULTS = {
    "created_at": RUN_TIME_PLACEHOLDER,
    "updated_at": RUN_TIME_PLACEHOLDER,
}

# Ingested crawl data.

CRAWL_MANIFEST = Layout(
    "crawl_manifest",
    "crawl_id string NOT NULL, line_no bigint NOT NULL, line string NOT NULL",
    cluster_by=("crawl_id", "line_no"),
)

RECORDS = Layout(
    "wat_records",
    """file_path string NOT NULL, record_no bigint NOT NULL, rec_type string, target_uri string,
    warc_date timestamp, body string""",
    cluster_by=("file_path",),
    bulky=True,
)

# When loading a corrupt archive, `problem` on its last record describes the error that followed.
LOADED_RECORDS = RECORDS.with_column("problem string")

# Tables written by store discovery.

STAGING = Layout(
    "store_discovery_staging",
    """domain string NOT NULL, crawl_id string NOT NULL, discovery_method string NOT NULL,
    confidence double NOT NULL, discovered_at timestamp""",
    defaults={"discovered_at": RUN_TIME_PLACEHOLDER},
    cluster_by=("domain", "crawl_id"),
    lookup_by="domain",
)

# Imported history may lack `discovered_at`. A staging table created by a scan makes it NOT NULL,
# like every other column.
DATED_STAGING = replace(STAGING, ddl=f"{STAGING.ddl} NOT NULL")

# Hits come from a materialized aggregate that is already evenly partitioned, so skip the shuffle.
SCAN_HITS = Layout(
    "scan_hits",
    """scan_id string NOT NULL, file_path string NOT NULL, domain string NOT NULL,
    method string NOT NULL""",
    bulky=True,
)

SCANNED_ARCHIVES = Layout(
    "scanned_archives",
    """scan_id string NOT NULL, file_path string NOT NULL, records bigint NOT NULL,
    hit_pages bigint NOT NULL, malformed_pages bigint NOT NULL, problem string,
    finished_by bigint NOT NULL, finished_at timestamp NOT NULL""",
    defaults={"finished_at": RUN_TIME_PLACEHOLDER},
)

FOLLOWED_ARCHIVES = Layout(
    "followed_archives",
    "crawl_id string NOT NULL, file_path string NOT NULL, records bigint NOT NULL, problem string",
    lookup_by="file_path",
)

ARCHIVE_SIGHTINGS = Layout(
    "archive_sightings",
    """crawl_id string NOT NULL, file_path string NOT NULL, domain string NOT NULL,
    discovery_method string NOT NULL, staged boolean NOT NULL""",
    lookup_by="domain",
)

STORES = Layout(
    "stores",
    """store_id string NOT NULL, domain string NOT NULL, original_domain string,
    first_seen_at timestamp NOT NULL, last_seen_at timestamp, source_crawl string,
    discovery_method string, is_active boolean, last_http_status bigint,
    last_checked_at timestamp, consecutive_failures bigint, estimated_size string,
    sophistication_score double, last_deep_enriched_at timestamp, created_at timestamp,
    updated_at timestamp""",
    defaults={
        "is_active": True,
        "consecutive_failures": 0,
        **_AUDIT_TIMESTAMP_DEFAULTS,
    },
    partition_by="created_at",
    cluster_by=("domain", "is_active"),
    lookup_by=CANONICAL_DOMAIN_SQL,
)

QUEUE = Layout(
    "enrichment_queue",
    """queue_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    priority bigint, enrichment_tier string, snapshot_type string, activity_only boolean,
    reason string, status string, attempts bigint, max_attempts bigint, locked_by string,
    locked_at timestamp, scheduled_at timestamp, started_at timestamp, completed_at timestamp,
    last_error string, created_at timestamp, updated_at timestamp""",
    defaults={
        "priority": 0,
        "activity_only": False,
        "status": "pending",
        "attempts": 0,
        "max_attempts": 3,
        **_AUDIT_TIMESTAMP_DEFAULTS,
    },
    cluster_by=("status", "priority"),
    lookup_by="store_id",
)

NEW_STORE_EVENTS = Layout(
    "new_store_events",
    """crawl_id string NOT NULL, domains array<string> NOT NULL, store_count bigint NOT NULL,
    emitted_at timestamp NOT NULL""",
    defaults={"emitted_at": RUN_TIME_PLACEHOLDER},
)

NEW_STORE_DOMAINS = Layout(
    "new_store_domains",
    """crawl_id string NOT NULL, domain string NOT NULL, earlier_notices bigint NOT NULL,
    found_at timestamp NOT NULL""",
    defaults={"found_at": RUN_TIME_PLACEHOLDER},
    cluster_by=("crawl_id", "domain"),
)

RETIRED_IDS = Layout(
    "retired_store_ids",
    "store_id string NOT NULL, successor_id string NOT NULL",
    cluster_by=("store_id",),
)

REJECTED_ROWS = Layout(
    "rejected_rows",
    "table_name string NOT NULL, line string, reason string NOT NULL, rejected_at timestamp",
    defaults={"rejected_at": RUN_TIME_PLACEHOLDER},
    cluster_by=("table_name", "reason"),
)

PROCESSING_LOGS = Layout(
    "processing_logs",
    """log_id string NOT NULL, store_id string, domain string, job_type string, job_id string,
    worker_id string, status string, duration_ms bigint, bytes_processed bigint, message string,
    error_details string, metadata string, created_at timestamp""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="created_at",
    cluster_by=("job_type", "status"),
)

# Tables populated by the services that fetch stores.

SNAPSHOTS = Layout(
    "store_snapshots",
    """snapshot_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    snapshot_date date NOT NULL, snapshot_type string NOT NULL, http_status bigint,
    response_time_ms bigint, redirect_chain array<string>, final_url string, page_title string,
    meta_description string, canonical_url string, pixel_count bigint, app_count bigint,
    product_count bigint, collection_count bigint, price_min double, price_max double,
    price_avg double, in_stock_products bigint, out_of_stock_products bigint, html_hash string,
    screenshot_gcs_path string, screenshot_mobile_gcs_path string, enrichment_tier string,
    processing_duration_ms bigint, error_message string, deep_enrichment boolean,
    pages_fetched array<string>, total_bytes_fetched bigint, theme_name string,
    theme_store_id bigint, is_custom_theme boolean, is_platform_plus boolean,
    platform_plus_signals array<string>, page_builder string, sitemap_product_count bigint,
    sitemap_collection_count bigint, sitemap_page_count bigint, sitemap_blog_count bigint,
    store_currency string, store_country string, refund_window_days bigint,
    platform_section_count bigint, app_block_count bigint, app_block_names array<string>,
    created_at timestamp, ships_to_countries array<string>, ships_to_uk boolean""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="snapshot_date",
    cluster_by=("domain", "snapshot_type"),
)

DETECTIONS = Layout(
    "detections",
    """detection_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    snapshot_date date NOT NULL, detection_type string NOT NULL, entity_id string NOT NULL,
    entity_name string NOT NULL, entity_category string, entity_vendor string,
    detection_method string, detection_pattern string, matched_value string,
    detected_version string, entity_identifier string, confidence_score double,
    created_at timestamp""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="snapshot_date",
    cluster_by=("domain", "detection_type", "entity_category"),
)

PRODUCTS = Layout(
    "store_products_full",
    """record_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    snapshot_date date NOT NULL, product_id string NOT NULL, handle string, title string,
    product_type string, vendor string, tags array<string>, description_html string,
    description_text string, image_urls array<string>, featured_image_url string,
    price_min double, price_max double, compare_at_price_min double, compare_at_price_max double,
    currency string, total_variants bigint, available_variants bigint,
    variant_options array<string>, is_available boolean, product_created_at timestamp,
    product_updated_at timestamp, created_at timestamp""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="snapshot_date",
    cluster_by=("domain", "product_type"),
)

IMAGES = Layout(
    "product_images",
    """record_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    product_id string NOT NULL, product_handle string, product_title string,
    image_url string NOT NULL, image_position bigint, width bigint, height bigint,
    alt_text string, phash string, dhash string, ahash string, phash_bucket string,
    snapshot_date date NOT NULL, created_at timestamp""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="snapshot_date",
    cluster_by=("phash_bucket", "domain"),
)

CHANGES = Layout(
    "store_changes",
    """change_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    change_scope string NOT NULL, detected_at timestamp, change_date date NOT NULL,
    change_type string NOT NULL, change_category string, severity string, entity_type string,
    entity_id string, entity_name string, old_value string, new_value string,
    change_description string, old_numeric_value double, new_numeric_value double,
    change_amount double, change_percent double, significance_score double,
    previous_snapshot_id string, current_snapshot_id string, previous_snapshot_date date,
    current_snapshot_date date, metadata string, is_acknowledged boolean,
    notification_sent boolean, created_at timestamp""",
    defaults={
        "change_scope": "product",
        "is_acknowledged": False,
        "notification_sent": False,
        **_CREATED_AT_DEFAULTS,
    },
    partition_by="change_date",
    cluster_by=("domain", "change_scope", "change_category", "change_type"),
)

FETCH_STATE = Layout(
    "store_fetch_state",
    """domain string NOT NULL, etag string, last_modified string, last_fetch_at timestamp,
    last_status bigint, tool_fingerprint string, consecutive_blocks bigint,
    next_fetch_at timestamp, consecutive_direct_success bigint, needs_proxy boolean,
    created_at timestamp, updated_at timestamp""",
    defaults={
        "consecutive_blocks": 0,
        "consecutive_direct_success": 0,
        **_AUDIT_TIMESTAMP_DEFAULTS,
    },
    cluster_by=("domain",),
)

FETCH_METRICS = Layout(
    "enrichment_fetch_metrics",
    """metric_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    snapshot_date date NOT NULL, snapshot_type string NOT NULL, tier string NOT NULL,
    homepage_bytes bigint, used_proxy boolean, attempts bigint, http_status bigint,
    error_message string, created_at timestamp""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="snapshot_date",
    cluster_by=("domain", "snapshot_type"),
)

BUSINESS_INFO = Layout(
    "store_business_info",
    """record_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    snapshot_date date NOT NULL, store_name string, brand_description string, tagline string,
    screenshot_desktop_url string, screenshot_mobile_url string, logo_url string,
    favicon_url string, instagram_url string, instagram_handle string, tiktok_url string,
    tiktok_handle string, facebook_url string, twitter_url string, youtube_url string,
    pinterest_url string, linkedin_url string, blog_url string, about_page_url string,
    email_addresses array<string>, phone_numbers array<string>, address_line1 string,
    address_line2 string, city string, state string, postal_code string, country string,
    full_address string, business_name string, vat_number string, contact_source string,
    created_at timestamp""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="snapshot_date",
    cluster_by=("domain",),
)

# Manually maintained reference tables.

WATCHED_STORES = Layout("watched_stores", "store_id string, is_active boolean")

_PATTERN_COLUMNS_DDL = """script_patterns array<string>, inline_patterns array<string>,
    cookie_patterns array<string>, window_patterns array<string>, dom_patterns array<string>,
    header_patterns array<string>"""

PIXEL_DEFINITIONS = Layout(
    "pixel_definitions",
    f"""pixel_id string NOT NULL, pixel_name string NOT NULL, display_name string NOT NULL,
    vendor string, category string NOT NULL, {_PATTERN_COLUMNS_DDL}, identifier_pattern string,
    identifier_name string, website_url string, documentation_url string, description string,
    is_active boolean, created_at timestamp, updated_at timestamp""",
    defaults={"is_active": True, **_AUDIT_TIMESTAMP_DEFAULTS},
)

APP_DEFINITIONS = Layout(
    "app_definitions",
    f"""app_id string NOT NULL, app_name string NOT NULL, display_name string NOT NULL,
    vendor string, category string NOT NULL, subcategory string, {_PATTERN_COLUMNS_DDL},
    platform_app_id string, platform_app_url string, pricing_tier string,
    typical_monthly_cost double, website_url string, description string, is_active boolean,
    created_at timestamp, updated_at timestamp""",
    defaults={"is_active": True, **_AUDIT_TIMESTAMP_DEFAULTS},
)

# Derived tables built by batch and streaming jobs.

PRODUCT_SUMMARY = Layout(
    "store_products",
    """record_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    snapshot_date date NOT NULL, total_products bigint, total_variants bigint,
    total_collections bigint, price_min double, price_max double, price_avg double,
    price_median double, currency string, in_stock_count bigint, out_of_stock_count bigint,
    low_stock_count bigint,
    best_sellers array<struct<
        product_id: string, handle: string, title: string, price: double, position: bigint>>,
    new_arrivals_count bigint,
    price_buckets array<struct<bucket_min: double, bucket_max: double, product_count: bigint>>,
    created_at timestamp""",
    defaults=_CREATED_AT_DEFAULTS,
    partition_by="snapshot_date",
    cluster_by=("domain",),
)

STORE_CATEGORIES = Layout(
    "store_categories",
    """store_id string NOT NULL, category string NOT NULL, depth bigint NOT NULL,
    product_count bigint NOT NULL, share double NOT NULL, is_primary boolean NOT NULL""",
    cluster_by=("category", "store_id"),
)

TOOL_CHANGE_LOG = Layout(
    "tool_change_log",
    """store_id string NOT NULL, change_date date NOT NULL, entity_id string NOT NULL,
    change_type string NOT NULL, previous_snapshot_date date NOT NULL""",
    partition_by="change_date",
    cluster_by=("store_id", "entity_id"),
)

PRODUCT_CHANGE_LOG = Layout(
    "product_change_log",
    """store_id string NOT NULL, change_date date NOT NULL, product_id string NOT NULL,
    change_type string NOT NULL, old_price double, new_price double, change_percent double,
    previous_snapshot_date date""",
    partition_by="change_date",
    cluster_by=("store_id", "product_id"),
)

SEARCH_CACHE = Layout(
    "store_search_cache",
    """domain string NOT NULL, store_id string NOT NULL, estimated_size string,
    last_snapshot_date date, product_count bigint, price_min double, price_max double,
    tools array<string>, pixels array<string>, change_count_30d bigint""",
    cluster_by=("domain",),
)

PRODUCT_EMBEDDINGS = Layout(
    "product_text_embeddings",
    """store_id string NOT NULL, product_id string NOT NULL, snapshot_date date NOT NULL,
    word_count bigint NOT NULL, embedding array<float> NOT NULL""",
    cluster_by=("store_id", "product_id"),
)

STORE_SIMILARITY = Layout(
    "store_similarity",
    """store_id string NOT NULL, domain string NOT NULL, neighbor_rank bigint NOT NULL,
    neighbor_store_id string NOT NULL, neighbor_domain string NOT NULL, similarity double""",
    cluster_by=("domain", "neighbor_rank"),
)

STORE_PROJECTIONS = Layout(
    "store_projections",
    """store_id string NOT NULL, domain string NOT NULL, product_count bigint, x double, y double,
    z double""",
    cluster_by=("domain",),
)

SIZE_PREDICTIONS = Layout(
    "store_size_predictions",
    "store_id string NOT NULL, split string NOT NULL, label string, predicted string",
    cluster_by=("store_id",),
)

SCORE_PREDICTIONS = Layout(
    "sophistication_predictions",
    "store_id string NOT NULL, split string NOT NULL, label double, predicted double",
    cluster_by=("store_id",),
)

TYPE_PREDICTIONS = Layout(
    "product_type_predictions",
    """store_id string NOT NULL, product_id string NOT NULL, split string NOT NULL, label string,
    predicted string""",
    cluster_by=("store_id", "product_id"),
)

STAGING_RATE = Layout(
    "staging_rate",
    """crawl_id string NOT NULL, hour_start timestamp NOT NULL, staged_rows bigint,
    eligible_rows bigint""",
    cluster_by=("crawl_id", "hour_start"),
)

LATEST_SNAPSHOTS = Layout(
    "latest_snapshots",
    """store_id string NOT NULL, snapshot_date date NOT NULL, snapshot_id string NOT NULL,
    http_status bigint, pixel_count bigint, app_count bigint, product_count bigint,
    price_min double, price_max double""",
    lookup_by="store_id",
)

DAILY_CHANGES = Layout(
    "daily_change_counts",
    """store_id string NOT NULL, change_date date NOT NULL, batch bigint NOT NULL,
    changes bigint NOT NULL""",
    lookup_by="store_id",
)

REFRESH_CADENCES = Layout(
    "refresh_cadences",
    """store_id string NOT NULL, change_count_30d bigint, change_count_7d bigint,
    refresh_cadence string""",
    lookup_by="store_id",
)

PRICE_ALERTS = Layout(
    "price_alerts",
    """change_id string NOT NULL, store_id string NOT NULL, domain string NOT NULL,
    product string, change_percent double, change_date date NOT NULL""",
    cluster_by=("change_date", "domain"),
)

TABLES = {
    layout.name: layout
    for layout in (
        CRAWL_MANIFEST,
        RECORDS,
        STAGING,
        SCAN_HITS,
        SCANNED_ARCHIVES,
        FOLLOWED_ARCHIVES,
        ARCHIVE_SIGHTINGS,
        STORES,
        QUEUE,
        NEW_STORE_EVENTS,
        NEW_STORE_DOMAINS,
        RETIRED_IDS,
        REJECTED_ROWS,
        PROCESSING_LOGS,
        SNAPSHOTS,
        DETECTIONS,
        PRODUCTS,
        IMAGES,
        CHANGES,
        FETCH_STATE,
        FETCH_METRICS,
        BUSINESS_INFO,
        WATCHED_STORES,
        PIXEL_DEFINITIONS,
        APP_DEFINITIONS,
        PRODUCT_SUMMARY,
        STORE_CATEGORIES,
        TOOL_CHANGE_LOG,
        PRODUCT_CHANGE_LOG,
        SEARCH_CACHE,
        PRODUCT_EMBEDDINGS,
        STORE_SIMILARITY,
        STORE_PROJECTIONS,
        SIZE_PREDICTIONS,
        SCORE_PREDICTIONS,
        TYPE_PREDICTIONS,
        STAGING_RATE,
        LATEST_SNAPSHOTS,
        DAILY_CHANGES,
        REFRESH_CADENCES,
        PRICE_ALERTS,
    )
}
