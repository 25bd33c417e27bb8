"""Extract storefront branding: name, tagline, description, logo and favicon.

Values are selected by weighted voting across a storefront's pages. Votes are partially aggregated
before the shuffle, so sites with millions of pages do not cause skew. Non-storefront pages are not
parsed.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    inline_outer,
    isnotnull,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
)

from storescan.functions.domains import absolute_url, canonical_domain, url_path
from storescan.functions.text import empty_as_null, strip
from storescan.operators.detection import label_records
from storescan.operators.pages import (
    is_metadata,
    page_fields,
    extract_page_tags,
    extract_page_title,
)
from storescan.signatures import DEFAULT_PLATFORM, Platform

# Meta tags for each brand attribute, and the delimiters used to split page titles.
NAME_TAGS = ("og:site_name", "application-name")
DESCRIPTION_TAGS = ("description", "og:description")
LOGO_TAGS = ("og:logo",)
TITLE_SEPARATOR_PATTERN = " [|·•–—-] "

# The site name usually comes first in a home page title and last in other page titles.
PRIMARY_TITLE_PART_VOTES = 3
SECONDARY_TITLE_PART_VOTES = 2

# Attributes only available from fetches, mapped to their source snapshot columns.
SNAPSHOT_COLUMN_MAP = {
    "screenshot_desktop_url": "screenshot_gcs_path",
    "screenshot_mobile_url": "screenshot_mobile_gcs_path",
    "country": "store_country",
}


def extract_brands(
    records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return one row per `domain` with a storefront page. Attributes not found are null.

    `store_name` comes from meta tags, falling back to the top-voted first or last title part.
    `tagline` is the rest of the home page title, and `brand_description` is the home page's
    description. `logo_url` comes from meta tags, falling back to an image with "logo" in its URL or
    alt text. Both `logo_url` and `favicon_url` are resolved to absolute URLs. For each attribute,
    the value with the most votes is selected, with ties broken by the smallest value.
    """

    def get_top_value(kind: str) -> Column:
        sort_key = struct(-col("votes"), "value")
        return F.min(when(col("kind") == kind, sort_key))["value"]

    pages = label_records(
        records.filter(is_metadata()), platform, derived=_get_brand_fields()
    )
    vote_counts = (
        pages.filter(isnotnull("method"))
        .select("domain", inline_outer(_build_candidate_votes()))
        .groupBy("domain", "kind", "value")
        .agg(F.sum("votes").alias("votes"))
    )
    brands = vote_counts.groupBy("domain").agg(
        coalesce(get_top_value("name"), get_top_value("title_end")).alias("store_name"),
        get_top_value("home_title").alias("tagline"),
        get_top_value("description").alias("brand_description"),
        coalesce(get_top_value("logo"), get_top_value("logo_image")).alias("logo_url"),
        get_top_value("icon").alias("favicon_url"),
    )
    tagline_parts = array_remove(_split_title(col("tagline")), col("store_name"))
    return brands.withColumn("tagline", empty_as_null(array_join(tagline_parts, " - ")))


def with_snapshot_details(brands: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add screenshots and `country` from snapshots, and fill in missing descriptions.

    Each column takes the latest non-empty value for the canonical domain, so a failed or partial
    fetch does not overwrite earlier values.
    """

    def get_latest_value(column: str) -> Column:
        dated_value = struct(
            "snapshot_date", "created_at", strip(column).alias("value")
        )
        return F.max(when(dated_value["value"] != "", dated_value))["value"]

    column_map = SNAPSHOT_COLUMN_MAP | {"described": "meta_description"}
    details = snapshots.groupBy(canonical_domain("domain").alias("domain")).agg(
        *(get_latest_value(column).alias(name) for name, column in column_map.items())
    )
    description = coalesce("brand_description", "described")
    enriched = brands.join(details, "domain", "left")
    return enriched.withColumn("brand_description", description).drop("described")


@cache
def _get_brand_fields() -> dict[str, Column]:
    """Return the page fields used for brand extraction. 'Link' holds the links in the HTML head."""
    links = (
        extract_page_tags(section, "url", "href", "path", "rel", "alt")
        for section in ("Link", "Links")
    )
    return {
        "page_path": url_path(page_fields()["page_uri"]),
        "title_parts": _split_title(extract_page_title()),
        "metas": extract_page_tags("Metas", "property", "name", "content"),
        "links": concat(*links),
    }


def _split_title(title: Column) -> Column:
    return array_remove(
        transform(split(title, TITLE_SEPARATOR_PATTERN), lambda part: strip(part)), ""
    )


def _build_candidate_votes() -> Column:
    """Build a page's array of (`kind`, `value`, `votes`) structs. Repeated values count once."""
    path = col("page_path")
    title_parts = col("title_parts")
    is_home = path.isin("", "/")

    def get_meta_content(names: tuple[str, ...]) -> Column:
        def matches_name(tag: Column) -> Column:
            return lower(coalesce(tag["property"], tag["name"])).isin(*names)

        return array_compact(F.filter("metas", matches_name)["content"])

    def extract_urls(links: Column) -> Column:
        return array_compact(
            transform(links, lambda tag: coalesce(tag["url"], tag["href"]))
        )

    def resolve_urls(urls: Column) -> Column:
        return transform(urls, lambda url: absolute_url(url, col("domain"), path))

    def is_logo(tag: Column) -> Column:
        search_text = lower(concat_ws(" ", tag["url"], tag["href"], tag["alt"]))
        return tag["path"].startswith("IMG") & search_text.contains("logo")

    def build_votes(kind: str, values: Column, weight: int = 1) -> Column:
        def build_vote(value: Column) -> Column:
            fields = {"kind": lit(kind), "value": value, "votes": lit(weight)}
            return struct(*(column.alias(name) for name, column in fields.items()))

        return transform(array_distinct(coalesce(values, array())), build_vote)

    first_part = F.slice(title_parts, 1, 1)
    last_part = F.slice(title_parts, -1, 1)
    title = array(array_join(title_parts, " | "))
    icons = F.filter("links", lambda tag: tag["rel"].rlike("(?i)(^| )icon( |$)"))
    return concat(
        build_votes("name", get_meta_content(NAME_TAGS)),
        build_votes(
            "title_end",
            when(is_home, first_part).otherwise(last_part),
            PRIMARY_TITLE_PART_VOTES,
        ),
        build_votes(
            "title_end",
            when(is_home, last_part).otherwise(first_part),
            SECONDARY_TITLE_PART_VOTES,
        ),
        build_votes("home_title", when(is_home & (size(title_parts) > 0), title)),
        build_votes("description", when(is_home, get_meta_content(DESCRIPTION_TAGS))),
        build_votes("logo", resolve_urls(get_meta_content(LOGO_TAGS))),
        build_votes(
            "logo_image", resolve_urls(extract_urls(F.filter("links", is_logo)))
        ),
        build_votes("icon", resolve_urls(extract_urls(icons))),
    )
