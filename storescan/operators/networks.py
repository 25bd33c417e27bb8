"""Analyze relationships between stores through links, redirects and shared tracker accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode_outer, lit

from storescan.functions.domains import canonical_domain
from storescan.operators.graphs import (
    connected_components,
    resolve_pointer_chains,
    page_rank,
)
from storescan.operators.pages import with_domain
from storescan.operators.relational import (
    first_per_key,
    join_lookup,
    with_membership_flag,
)
from storescan.operators.stacks import PIXEL, is_detection_type
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.scratch import materialize


def extract_domain_links(
    pages: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return the distinct links from a page's domain (`source`) to another domain (`target`)."""
    links = pages.select(
        col("domain").alias("source"), explode_outer("link_urls").alias("url")
    )
    absolute_links = links.filter(col("url").rlike("(?i)^https?://"))
    edges = with_domain(absolute_links, "url", "target", platform).select(
        "source", "target"
    )
    return edges.filter(col("source") != col("target")).distinct()


def compute_link_authority(
    pages: DataFrame, stores: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return each linked domain's PageRank, its in-degree and whether it is a registered store."""
    ranks = page_rank(extract_domain_links(pages, platform)).toDF(
        "domain", "authority", "linking_domains"
    )
    registered_domains = stores.select(canonical_domain("domain").alias("domain"))
    return with_membership_flag(ranks, registered_domains, "domain", "is_registered")


def resolve_redirects(
    snapshots: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Resolve the final domain of each domain whose latest fetch was redirected, flagging loops."""
    fetches = with_domain(snapshots, "final_url", "target", platform).select(
        canonical_domain("domain").alias("node"), "snapshot_date", "target"
    )
    latest_fetches = first_per_key(fetches, ["node"], [desc("snapshot_date"), "target"])
    redirects = latest_fetches.filter(col("node") != col("target"))
    return resolve_pointer_chains(redirects).toDF(
        "domain", "final_domain", "hops", "loops"
    )


def find_tracker_networks(detections: DataFrame) -> DataFrame:
    """Group the stores that are connected through shared pixel accounts.

    Each store is linked only to its account's minimum `store_id`. This yields the same components
    as linking all pairs, with just one edge per store and account.
    """
    account_key = ["entity_id", "entity_identifier"]
    store_accounts = materialize(
        detections.filter(is_detection_type(PIXEL) & (col("entity_identifier") != ""))
        .select("store_id", *account_key)
        .distinct()
    )
    hubs = store_accounts.groupBy(account_key).agg(F.min("store_id").alias("hub"))
    edges = (
        join_lookup(store_accounts, hubs, account_key, "inner")
        .select("store_id", "hub")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF(
        "store_id", "network_id", "network_size"
    )
    return (
        store_accounts.select("store_id")
        .distinct()
        .join(components, "store_id", "left")
        .select(
            "store_id",
            coalesce("network_id", "store_id").alias("network_id"),
            coalesce("network_size", lit(1)).alias("network_size"),
        )
    )
