"""DuckDB SQL reference implementations of the queries in `products`."""

from storescan.queries.shared_sql import (
    IS_SIGNIFICANT_PRICE_CHANGE,
    TODAY,
    filter_latest_date,
    to_utc_date,
    nan_to_null,
)

KEYWORD_SELLERS = """
SELECT domain, count(*) AS matching_products FROM store_products_full
WHERE list_contains(tags, 'wallet')
    OR contains(lower(concat_ws(' ', product_type, title)), 'wallet')
GROUP BY domain"""

PRODUCT_TEXT_SEARCH = rf"""
SELECT store_id, product_id, max(len(found)) AS occurrences
FROM (
    SELECT *, [
        lower(word)
        FOR word IN regexp_extract_all(concat_ws(' ', title, description_text), '[\pL\pN]+')
        IF lower(word) IN ('leather', 'wallet')] AS found
    FROM {filter_latest_date("store_products_full")})
WHERE list_has_all(found, ['leather', 'wallet']) GROUP BY store_id, product_id"""

SOLD_OUT_PRODUCTS = f"""
SELECT domain, handle, title FROM store_products_full
WHERE snapshot_date = {TODAY} AND total_variants > 0 AND available_variants = 0"""

SIGNIFICANT_PRICE_CHANGES = f"""
SELECT domain, entity_name AS product, old_numeric_value AS old_price,
    new_numeric_value AS new_price, change_percent, change_date
FROM store_changes WHERE {IS_SIGNIFICANT_PRICE_CHANGE}"""

_PRODUCT_STATES = f"""(
    SELECT store_id, snapshot_date, product_id, min({nan_to_null("price_min")}) AS price,
        max({nan_to_null("price_max")}) AS top_price, max(total_variants) AS variants,
        {to_utc_date("min(product_created_at)")} AS created_on, max(is_available) AS in_stock
    FROM store_products_full GROUP BY store_id, snapshot_date, product_id)"""

STORE_PRODUCT_SUMMARY = f"""
SELECT store_id, snapshot_date, count(*) AS total_products,
    CAST(coalesce(sum(variants), 0) AS BIGINT) AS total_variants, min(price) AS price_min,
    max(top_price) AS price_max, avg(price) AS price_avg, median(price) AS price_median,
    count(*) FILTER (in_stock) AS in_stock_count,
    count(*) FILTER (NOT in_stock) AS out_of_stock_count,
    count(*) FILTER (snapshot_date - created_on <= 30) AS new_arrivals_count
FROM {_PRODUCT_STATES} GROUP BY store_id, snapshot_date"""

STORE_PRICE_BUCKETS = f"""
WITH products AS (
    SELECT store_id, snapshot_date, min({nan_to_null("price_min")}) AS price,
        min(nullif(currency, '')) AS currency, [10, 25, 50, 100, 250, 500, 1000]::DOUBLE[] AS edges
    FROM store_products_full GROUP BY store_id, snapshot_date, product_id
), currencies AS (
    SELECT store_id, snapshot_date, first(currency ORDER BY uses DESC, currency) AS currency
    FROM (SELECT store_id, snapshot_date, currency, count(currency) AS uses
          FROM products GROUP BY ALL)
    GROUP BY ALL
), buckets AS (
    SELECT store_id, snapshot_date, list_max([e FOR e IN edges IF e <= price]) AS bucket_min,
        list_min([e FOR e IN edges IF e > price]) AS bucket_max, count(*) AS product_count
    FROM products WHERE price IS NOT NULL GROUP BY ALL
)
SELECT store_id, snapshot_date, currency,
    coalesce(list(struct_pack(bucket_min, bucket_max, product_count)
        ORDER BY bucket_min NULLS FIRST) FILTER (product_count > 0), []) AS price_buckets
FROM currencies LEFT JOIN buckets USING (store_id, snapshot_date) GROUP BY ALL"""

STORE_CATEGORIES = f"""
WITH typed AS (
    SELECT store_id, product_id,
        count(DISTINCT product_id) OVER (PARTITION BY store_id) AS products,
        [trim(part, ' ') FOR part IN split(lower(product_type), '>') IF trim(part, ' ') <> '']
            AS levels
    FROM {filter_latest_date("store_products_full")}
), counted AS (
    SELECT store_id, array_to_string(levels[:depth], ' > ') AS category, depth,
        count(DISTINCT product_id) AS product_count, product_count / min(products) AS share
    FROM (SELECT *, unnest(range(1, len(levels) + 1)) AS depth FROM typed)
    GROUP BY store_id, category, depth
)
SELECT *, 1 = row_number() OVER (PARTITION BY store_id, depth ORDER BY product_count DESC, category)
    AS is_primary
FROM counted"""

PRODUCT_CHANGE_DETECTION = f"""
WITH steps AS (
    SELECT store_id, snapshot_date AS change_date,
        lag(snapshot_date) OVER (PARTITION BY store_id ORDER BY snapshot_date) AS earlier_date
    FROM (SELECT DISTINCT store_id, snapshot_date FROM store_products_full)
    QUALIFY earlier_date IS NOT NULL
), sides AS (
    SELECT * FROM steps JOIN {_PRODUCT_STATES} USING (store_id)
), compared AS (
    SELECT store_id, change_date, product_id, unnest([
            CASE WHEN was.snapshot_date IS NULL THEN 'product_added' END,
            CASE WHEN now.snapshot_date IS NULL THEN 'product_removed' END,
            CASE WHEN was.price <> now.price THEN 'price_change' END,
            CASE WHEN was.in_stock > now.in_stock THEN 'out_of_stock' END,
            CASE WHEN was.in_stock < now.in_stock THEN 'back_in_stock' END]) AS change_type,
        was.price AS old_price, now.price AS new_price
    FROM (SELECT * FROM sides WHERE snapshot_date = earlier_date) AS was
    FULL JOIN (SELECT * FROM sides WHERE snapshot_date = change_date) AS now
    USING (store_id, change_date, product_id)
)
SELECT *, CASE WHEN change_type = 'price_change' AND old_price <> 0
    THEN 100 * (new_price - old_price) / old_price END AS change_percent
FROM compared WHERE change_type IS NOT NULL"""

_LATEST_IMAGES = """(
    SELECT phash, domain, product_handle, product_title, image_url FROM product_images
    QUALIFY snapshot_date = max(snapshot_date) OVER () AND phash IS NOT NULL)"""

SIMILAR_PRODUCTS = f"""
SELECT domain_a, product_a, title_a, domain_b, product_b, title_b, image_a, image_b, phash
FROM {_LATEST_IMAGES} AS a(phash, domain_a, product_a, title_a, image_a)
JOIN {_LATEST_IMAGES} AS b(phash, domain_b, product_b, title_b, image_b) USING (phash)
WHERE domain_a < domain_b"""

SHARED_IMAGE_GROUPS = f"""
SELECT *, count(DISTINCT domain) OVER (PARTITION BY phash) AS domains,
    count(*) OVER (PARTITION BY phash) AS images
FROM {_LATEST_IMAGES} QUALIFY domains > 1"""

STORE_IMAGE_OVERLAP = f"""
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS hashes
    FROM (SELECT DISTINCT domain, phash FROM {_LATEST_IMAGES})
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_hashes,
    a.hashes AS hashes_a, b.hashes AS hashes_b,
    count(*) / (a.hashes + b.hashes - count(*)) AS jaccard
FROM owned AS a JOIN owned AS b USING (phash) WHERE a.domain < b.domain
GROUP BY a.domain, b.domain, a.hashes, b.hashes"""

_VALID_HASHES = """(
    SELECT DISTINCT lower(phash) AS phash, store_id FROM product_images
    WHERE regexp_full_match(phash, '[0-9a-fA-F]{16}'))"""

NEAR_DUPLICATE_IMAGES = f"""
WITH hashes AS MATERIALIZED (
    SELECT phash, left(phash, 4) AS bucket, CAST('0x' || phash AS UBIGINT) AS bits,
        count(*) AS stores
    FROM {_VALID_HASHES} GROUP BY phash
)
SELECT a.phash AS phash_a, b.phash AS phash_b,
    CAST(bit_count(xor(a.bits, b.bits)) AS BIGINT) AS distance,
    a.stores AS stores_a, b.stores AS stores_b
FROM hashes AS a JOIN hashes AS b USING (bucket) WHERE a.phash < b.phash AND distance <= 6"""

IMAGE_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([phash_a, phash_b]) AS here, unnest([phash_b, phash_a]) AS there
    FROM ({NEAR_DUPLICATE_IMAGES})
), reach(phash, other) AS (
    SELECT phash, phash FROM {_VALID_HASHES}
    UNION SELECT phash, there FROM reach JOIN links ON here = other
), members AS (SELECT phash, min(other) AS cluster_id FROM reach GROUP BY phash)
SELECT phash, cluster_id, cluster_hashes, cluster_stores
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT phash) AS cluster_hashes,
        count(DISTINCT store_id) AS cluster_stores
    FROM members JOIN {_VALID_HASHES} USING (phash) GROUP BY cluster_id
) USING (cluster_id)"""

APPROX_SIMILAR_STORES = """
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS hashes
    FROM (SELECT DISTINCT store_id, lower(phash) AS phash FROM product_images)
    WHERE phash IS NOT NULL
)
SELECT a.store_id AS store_a, b.store_id AS store_b,
    count(*) / (a.hashes + b.hashes - count(*)) AS jaccard
FROM owned AS a JOIN owned AS b USING (phash) WHERE a.store_id < b.store_id
GROUP BY a.store_id, b.store_id, a.hashes, b.hashes HAVING jaccard >= 0.5"""

STORE_BEST_SELLERS = f"""
WITH states AS (
    SELECT store_id, snapshot_date, product_id, min(handle) AS handle, min(title) AS title,
        min({nan_to_null("price_min")}) AS price,
        max(available_variants) AS available, max(total_variants) AS variants
    FROM store_products_full GROUP BY ALL
), known AS (
    SELECT *, variants - available AS gone FROM states WHERE available BETWEEN 0 AND variants
), moves AS (
    SELECT b.store_id, b.product_id, b.snapshot_date AS moved_on,
        greatest(0, least(a.available - b.available, b.gone - a.gone)) AS sold_out,
        greatest(0, least(b.available - a.available, a.gone - b.gone)) AS restocked
    FROM known b ASOF JOIN known a ON a.store_id = b.store_id AND a.product_id = b.product_id
        AND a.snapshot_date < b.snapshot_date
    WHERE b.snapshot_date - a.snapshot_date <= 30
), sellers AS (
    SELECT store_id, snapshot_date, product_id, handle, title, price,
        row_number() OVER (PARTITION BY store_id, snapshot_date
            ORDER BY sum(sold_out) DESC, sum(restocked) DESC, product_id) AS position
    FROM states JOIN moves USING (store_id, product_id)
    WHERE snapshot_date - moved_on BETWEEN 0 AND 29
    GROUP BY store_id, snapshot_date, product_id, handle, title, price
    HAVING sum(sold_out) > 0 QUALIFY position <= 10
), catalogs AS (
    SELECT store_id, snapshot_date,
        count(*) FILTER (available BETWEEN 1 AND variants / 4) AS low_stock_count
    FROM states GROUP BY ALL
)
SELECT * FROM catalogs LEFT JOIN sellers USING (store_id, snapshot_date)"""
