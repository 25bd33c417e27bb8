"""Build registry rows and work items from staged discoveries, and update existing registry rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnan,
    isnotnull,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from storescan.functions.domains import (
    CANONICAL_DOMAIN_SQL,
    canonical_domain,
    store_id_of,
)
from storescan.functions.numbers import is_http_success
from storescan.functions.times import to_utc_datetime
from storescan.operators.relational import (
    join_lookup,
    prefilter_by_keys,
    with_membership_flag,
)
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.schemas import STORES

MIN_CONFIDENCE = 0.9

# Downstream consumers of the registry and queue use these values to identify discovered stores.
DISCOVERY_METHOD = "common_crawl_wat"
NEW_STORE = "new_store"
OPEN_STATUSES = ("pending", "processing")
FIRST_FETCH_DEFAULTS = {
    "priority": 200,
    "enrichment_tier": "http",
    "snapshot_type": NEW_STORE,
    "activity_only": False,
    "reason": "new_store_discovery",
}


def _is_hosted_subdomain(platform: Platform) -> Column:
    return col("domain").endswith(platform.hosted_suffix)


def _is_confident() -> Column:
    return (col("confidence") >= MIN_CONFIDENCE) & ~isnan("confidence")


def is_eligible(platform: Platform = DEFAULT_PLATFORM) -> Column:
    """Return whether a staging row can be registered: high confidence and a custom domain."""
    return _is_confident() & ~_is_hosted_subdomain(platform)


def is_open() -> Column:
    """Return whether a queue row is pending or processing."""
    return col("status").isin(*OPEN_STATUSES)


def get_open_first_fetches(queue: DataFrame) -> DataFrame:
    """Return the open first-fetch queue rows, whose stores need not be enqueued again."""
    return queue.filter(is_open() & (col("snapshot_type") == NEW_STORE))


def get_eligible_sightings(
    staging: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Return the eligible staging rows with their domain canonicalized."""
    return staging.filter(is_eligible(platform)).withColumn(
        "domain", canonical_domain("domain")
    )


def get_known_domains(stores: DataFrame) -> DataFrame:
    """Return every registry `domain`, active or not, in both raw and canonical form.

    Both are needed because a canonical domain may itself begin with 'www.'.
    """
    domain_variants = explode(array("domain", canonical_domain("domain")))
    return stores.select(domain_variants.alias("domain")).distinct()


def classify_staging_rows(
    staging: DataFrame, stores: DataFrame, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Label each staging row with an `outcome`: 'new', or the reason reconciliation skips it."""
    staged = staging.withColumn("canonical_domain", canonical_domain("domain"))
    known_domains = get_known_domains(stores).toDF("canonical_domain")
    outcome = (
        when(_is_hosted_subdomain(platform), "platform_subdomain")
        .when(~_is_confident(), "low_confidence")
        .when(col("is_known"), "known")
        .otherwise("new")
    )
    return with_membership_flag(
        staged, known_domains, "canonical_domain", "is_known"
    ).select(
        "domain", "crawl_id", "confidence", "canonical_domain", outcome.alias("outcome")
    )


def find_new_stores(
    staging: DataFrame,
    stores: DataFrame,
    platform: Platform = DEFAULT_PLATFORM,
    per_crawl: bool = False,
) -> DataFrame:
    """Return `store_id`, `domain` and `source_crawl` for eligible domains not in the registry.

    Each domain appears once with its minimum crawl id, or once per crawl if `per_crawl` is set.
    """
    staged = (
        get_eligible_sightings(staging, platform)
        .groupBy(["domain", "crawl_id"] if per_crawl else ["domain"])
        .agg(F.min("crawl_id").alias("source_crawl"))
    )
    unregistered = staged.join(get_known_domains(stores), "domain", "left_anti")
    return unregistered.select(
        store_id_of("domain").alias("store_id"), "domain", "source_crawl"
    )


def derive_staged_store_ids(staging: DataFrame) -> DataFrame:
    """Derive the `store_id` that each staging row would get if its domain were new."""
    return staging.select(store_id_of(canonical_domain("domain")).alias("store_id"))


def prefilter_registry_and_queue(
    staging: DataFrame, stores: DataFrame, queue: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop registry and queue rows that cannot match a materialized batch, without a shuffle."""
    domain_key = expr(CANONICAL_DOMAIN_SQL).alias("stem")
    return (
        prefilter_by_keys(
            stores.select("*", domain_key), staging.select(domain_key), "stem"
        ).drop("stem"),
        prefilter_by_keys(queue, derive_staged_store_ids(staging), "store_id"),
    )


def with_queued_flag(new_stores: DataFrame, queue: DataFrame) -> DataFrame:
    """Add `queued`, marking the new stores to enqueue: those without an open first fetch."""
    flagged = with_membership_flag(
        new_stores, get_open_first_fetches(queue), "store_id", "is_waiting"
    )
    return flagged.select(*new_stores.columns, (~col("is_waiting")).alias("queued"))


def _build_registration_columns(run_time: datetime) -> dict[str, Column]:
    return {
        "discovery_method": lit(DISCOVERY_METHOD),
        "first_seen_at": lit(to_utc_datetime(run_time)),
    }


def build_registry_rows(new_stores: DataFrame, run_time: datetime) -> DataFrame:
    """Build registry rows from `find_new_stores` output. The registry supplies column defaults."""
    return new_stores.select("store_id", "domain", "source_crawl").withColumns(
        _build_registration_columns(run_time)
    )


def queue_id(key_col: str, work_type: str, run_time: datetime) -> Column:
    """Build a work item id by hashing `key_col`, the work type and the run time."""
    suffix = lit(f":{work_type}:{to_utc_datetime(run_time):%Y-%m-%d %H:%M:%S.%f}")
    return substring(sha2(concat(key_col, suffix), 256), 1, 32).alias("queue_id")


def build_first_fetch_items(
    stores: DataFrame, run_time: datetime, key_col: str = "domain"
) -> DataFrame:
    """Build one first-fetch queue row per store, with an id derived from `key_col`."""
    return stores.select(
        queue_id(key_col, NEW_STORE, run_time),
        "store_id",
        "domain",
        lit(to_utc_datetime(run_time)).alias("scheduled_at"),
        *[lit(value).alias(name) for name, value in FIRST_FETCH_DEFAULTS.items()],
    )


def find_unannounced_stores(
    pending: DataFrame, stores: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return the registered `pending` stores, plus any others discovered since the last notice."""
    last_emitted_at = notices.agg(F.max("emitted_at")).scalar()
    key_cols = ["crawl_id", "domain"]
    discovered = stores.filter(
        (col("discovery_method") == DISCOVERY_METHOD) & isnotnull("source_crawl")
    ).withColumnRenamed("source_crawl", "crawl_id")
    missed_stores = discovered.filter(col("created_at") > last_emitted_at).select(
        key_cols
    )
    return (
        pending.select(key_cols)
        .join(discovered, key_cols, "semi")
        .union(missed_stores)
        .distinct()
    )


def build_new_store_notices(new_stores: DataFrame) -> DataFrame:
    """Aggregate new stores by `crawl_id` into sorted `domains` and a `store_count`."""
    return new_stores.groupBy("crawl_id").agg(
        sort_array(collect_list("domain")).alias("domains"),
        count("*").alias("store_count"),
    )


def find_unqueued_stores(
    stores: DataFrame, queue: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return active stores that were never queued for a first fetch and never fetched."""
    first_fetches = queue.filter(col("snapshot_type") == NEW_STORE)
    queued_or_fetched = (
        first_fetches.select("store_id").union(snapshots.select("store_id")).distinct()
    )
    active_stores = (
        stores.filter("is_active")
        .groupBy("store_id")
        .agg(F.min("domain").alias("domain"))
    )
    return active_stores.join(queued_or_fetched, "store_id", "left_anti")


def merge_sightings(
    stores: DataFrame,
    staging: DataFrame,
    run_time: datetime,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Upsert the staged sightings into the registry and label each row with an `action`.

    New domains are 'inserted'. An existing store is 'updated' if it was seen after its
    `last_seen_at`, which never decreases, and 'unchanged' otherwise.
    """
    run_time = to_utc_datetime(run_time)
    latest_sightings = (
        get_eligible_sightings(staging, platform)
        .groupBy("domain")
        .agg(
            F.max("discovered_at").alias("sighted_at"),
            F.min("crawl_id").alias("source_crawl"),
        )
    )
    new_stores = (
        latest_sightings.join(get_known_domains(stores), "domain", "left_anti")
        .withColumnRenamed("sighted_at", "last_seen_at")
        .withColumns(
            {"store_id": store_id_of("domain"), **_build_registration_columns(run_time)}
        )
    )
    inserted = STORES.complete(new_stores, run_time).withColumn(
        "action", lit("inserted")
    )

    last_seen = greatest("last_seen_at", "sighted_at")
    is_updated = ~last_seen.eqNullSafe(col("last_seen_at"))
    existing = join_lookup(
        stores.withColumn("canonical", canonical_domain("domain")),
        latest_sightings.select(col("domain").alias("canonical"), "sighted_at"),
        ["canonical"],
    ).withColumns(
        {
            "last_seen_at": last_seen,
            "updated_at": when(is_updated, lit(run_time)).otherwise(col("updated_at")),
            "action": when(is_updated, "updated").otherwise("unchanged"),
        }
    )
    merged = existing.select(*stores.columns, "action")
    return merged.unionByName(inserted, allowMissingColumns=True)


def compute_reachability(snapshots: DataFrame) -> DataFrame:
    """Compute each store's latest daily HTTP status and its failed days since the last success.

    A day is successful if any of its fetches succeeded. The window runs over one row per store
    and day.
    """
    daily_status = snapshots.groupBy("store_id", "snapshot_date").agg(
        bool_or(is_http_success("http_status")).alias("succeeded"),
        F.min("http_status").alias("status"),
    )
    latest_first_window = Window.partitionBy("store_id").orderBy(desc("snapshot_date"))
    return (
        daily_status.withColumn(
            "recovered", bool_or("succeeded").over(latest_first_window)
        )
        .groupBy("store_id")
        .agg(
            max_by("status", "snapshot_date").alias("last_http_status"),
            count_if(~col("recovered")).alias("consecutive_failures"),
        )
        .withColumn("is_active", col("consecutive_failures") == 0)
    )


def merge_reachability(
    stores: DataFrame, snapshots: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge `compute_reachability` results into the registry and flag the rows that `changed`."""
    status_cols = ["is_active", "last_http_status", "consecutive_failures"]
    observed = compute_reachability(snapshots).select(
        "store_id", struct(*status_cols).alias("observed")
    )
    is_changed = coalesce(col("observed") != struct(*status_cols), lit(False))
    new_values = {name: col("observed")[name] for name in status_cols}
    new_values["updated_at"] = lit(to_utc_datetime(run_time))
    updates = {
        name: when(is_changed, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    merged = join_lookup(stores, observed, ["store_id"]).withColumns(
        {**updates, "changed": is_changed}
    )
    return merged.select(*stores.columns, "changed")
