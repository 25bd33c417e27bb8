"""Extract social profiles, contact details, and blog and about pages from storefront links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    collect_set,
    concat,
    explode_outer,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from storescan.functions.domains import SCHEME_PATTERN, url_domain
from storescan.functions.text import WHITESPACE_PATTERN, empty_as_null
from storescan.operators.detection import label_records
from storescan.operators.pages import is_metadata
from storescan.operators.relational import with_column_computed_once
from storescan.signatures import DEFAULT_PLATFORM, Platform

# Social networks, each hosted at <name>.com, and the subset whose profile handles are extracted.
SOCIAL_NETWORKS = (
    "instagram",
    "tiktok",
    "facebook",
    "twitter",
    "youtube",
    "pinterest",
    "linkedin",
)
NETWORKS_WITH_HANDLES = ("instagram", "tiktok")
INTERNAL_PAGE_PATHS = {"blog": "/blogs/", "about_page": "/pages/about"}
CONTACT_SCHEMES = {"email_addresses": "mailto:", "phone_numbers": "tel:"}

_STOREFRONT = "storefront"


def extract_page_links(
    records: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return `record_no`, `domain`, `is_hit` and `link_urls` for every page of a store domain."""
    metadata_records = records.filter(is_metadata())
    pages = label_records(
        metadata_records, platform, all_pages=True, keep=["link_urls"]
    )
    return pages.filter(isnotnull("domain")).select(
        "record_no", "domain", isnotnull("method").alias("is_hit"), "link_urls"
    )


def extract_business_info(
    pages: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Aggregate the output of `extract_page_links` into one row per domain with a hit.

    For each link type, the link found on the most pages is selected, so a site-wide footer link
    outranks a link in a single post. All contacts are kept. Other links are dropped before the
    shuffle.
    """
    link, target, kind, value = map(col, ("link", "target", "kind", "value"))

    def build_candidate(name: str, condition: Column, text: Column) -> Column:
        return when(condition, struct(lit(name).alias("kind"), text.alias("value")))

    def is_internal_link(path: str) -> Column:
        matches_absolute_url = link.rlike(f"(?i)^{SCHEME_PATTERN}[^/?#]*{path}")
        return link.rlike(f"(?i)^{path}") | (
            (target == col("domain")) & matches_absolute_url
        )

    contact = empty_as_null(lower(regexp_extract(link, ":([^?]*)", 1)))
    dotted_domain = concat(lit("."), target)
    candidates = array(
        build_candidate(_STOREFRONT, col("is_hit"), lit("")),
        *(
            build_candidate(name, dotted_domain.endswith(f".{name}.com"), link)
            for name in SOCIAL_NETWORKS
        ),
        *(
            build_candidate(name, is_internal_link(path), link)
            for name, path in INTERNAL_PAGE_PATHS.items()
        ),
        *(
            build_candidate(name, link.rlike(f"(?i)^{scheme}"), contact)
            for name, scheme in CONTACT_SCHEMES.items()
        ),
    )
    links = pages.withColumn("link", explode_outer(array_distinct("link_urls")))
    candidate_counts = (
        with_column_computed_once(links, "target", url_domain(link, platform))
        .select("domain", inline(array_compact(candidates)))
        .groupBy("domain", kind, value)
        .count()
    )

    agg_exprs = []
    for name in (*SOCIAL_NETWORKS, *INTERNAL_PAGE_PATHS):
        most_common_url = F.min(when(kind == name, struct(-col("count"), value)))[
            "value"
        ]
        agg_exprs.append(most_common_url.alias(f"{name}_url"))
        if name in NETWORKS_WITH_HANDLES:
            handle_pattern = (
                rf"^{WHITESPACE_PATTERN}*+(?:{SCHEME_PATTERN})?+[^/?#]*/@?([^/?#]*)"
            )
            handle = empty_as_null(
                lower(regexp_extract(most_common_url, handle_pattern, 1))
            )
            agg_exprs.append(handle.alias(f"{name}_handle"))
    for name in CONTACT_SCHEMES:
        agg_exprs.append(sort_array(collect_set(when(kind == name, value))).alias(name))
    is_storefront = bool_or(kind == _STOREFRONT).alias(_STOREFRONT)
    domains = candidate_counts.groupBy("domain").agg(*agg_exprs, is_storefront)
    return domains.filter(_STOREFRONT).drop(_STOREFRONT)
