"""Operational metrics for data integrity, progress, backlog and cost."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    isnull,
    lit,
    when,
)

from storescan.functions.domains import canonical_domain, store_id_of
from storescan.functions.numbers import is_http_success
from storescan.functions.times import utc_date, to_utc_datetime
from storescan.operators.registry import is_eligible
from storescan.operators.relational import join_lookup, with_membership_flag
from storescan.signatures import DEFAULT_PLATFORM, Platform

# Maximum age in days for each freshness bucket.
FRESHNESS_DAYS = {"day": 1, "week": 7, "month": 30}


def registry_stats(staging: DataFrame, stores: DataFrame, crawl_id: str) -> DataFrame:
    """Return one row with a crawl's count of distinct raw staged domains and the registry row count."""
    staged = staging.filter(col("crawl_id") == crawl_id)
    discovered = staged.agg(count_distinct("domain").alias("total_discovered"))
    return discovered.withColumn("total_stores", stores.agg(count("*")).scalar())


def _count_violations(
    group_counts: DataFrame, table_name: str, **checks: Column
) -> DataFrame:
    """Sum the `count` of violating groups into one row per check, even if the input is empty."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    totals = group_counts.agg(
        count_rows_where(lit(True)).alias("rows_checked"),
        *[
            count_rows_where(is_violation).alias(name)
            for name, is_violation in checks.items()
        ],
    )
    return totals.unpivot(
        "rows_checked", list(checks), "check_name", "violations"
    ).select(
        lit(table_name).alias("table_name"), "check_name", "rows_checked", "violations"
    )


def check_key_integrity(
    stores: DataFrame, queue: DataFrame, **referencing_tables: DataFrame
) -> DataFrame:
    """Count rows that violate the primary and foreign key constraints Parquet cannot enforce.

    Every `store_id` in the queue and in `referencing_tables` is expected to exist in `stores`.
    """
    is_duplicate = col("count") > 1
    canonical = canonical_domain("domain")
    rows_per_id = stores.groupBy("store_id").count()
    check_results = [
        _count_violations(rows_per_id, "stores", repeated_key=is_duplicate),
        _count_violations(
            stores.withColumn("count", lit(1)),
            "stores",
            domain_not_canonical=col("domain") != canonical,
            id_not_hash=col("store_id") != store_id_of(canonical),
        ),
        _count_violations(
            queue.groupBy("queue_id").count(),
            "enrichment_queue",
            repeated_key=is_duplicate,
        ),
    ]
    registered_ids = rows_per_id.withColumnRenamed("count", "registry_rows")
    for name, table in {"enrichment_queue": queue, **referencing_tables}.items():
        reference_counts = (
            table.groupBy("store_id").count().join(registered_ids, "store_id", "left")
        )
        check_results.append(
            _count_violations(
                reference_counts, name, unknown_store=isnull("registry_rows")
            )
        )
    return reduce(DataFrame.unionByName, check_results)


def compute_discovery_funnel(
    staging: DataFrame,
    stores: DataFrame,
    queue: DataFrame,
    snapshots: DataFrame,
    platform: Platform = DEFAULT_PLATFORM,
) -> DataFrame:
    """Count each crawl's domains by funnel stage: staged, eligible, registered, queued, enriched."""
    store_flags = stores.select("store_id", canonical_domain("domain").alias("domain"))
    store_flags = with_membership_flag(store_flags, queue, "store_id", "queued")
    store_flags = with_membership_flag(store_flags, snapshots, "store_id", "enriched")
    domain_flags = store_flags.groupBy("domain").agg(
        lit(True).alias("registered"),
        bool_or("queued").alias("queued"),
        bool_or("enriched").alias("enriched"),
    )
    staged = staging.groupBy(
        "crawl_id", canonical_domain("domain").alias("canonical")
    ).agg(bool_or(is_eligible(platform)).alias("eligible"))
    stage_counts = [count("*").alias("staged")]
    reached_stage = lit(True)
    for stage in ("eligible", "registered", "queued", "enriched"):
        reached_stage &= col(stage)
        stage_counts.append(count_if(reached_stage).alias(stage))
    staged_with_flags = join_lookup(
        staged, domain_flags.withColumnRenamed("domain", "canonical"), ["canonical"]
    )
    return staged_with_flags.groupBy("crawl_id").agg(*stage_counts)


def compute_queue_stats(queue: DataFrame, now: datetime) -> DataFrame:
    """Summarize queue size, due items, exhausted retries and age by status and work type."""
    return queue.groupBy("status", "snapshot_type", "activity_only").agg(
        count("*").alias("item_count"),
        count_distinct("store_id").alias("store_count"),
        count_if(col("scheduled_at") <= lit(to_utc_datetime(now))).alias("due_count"),
        count_if(col("attempts") >= col("max_attempts")).alias("exhausted_count"),
        F.min("scheduled_at").alias("oldest_scheduled_at"),
    )


def registry_freshness(stores: DataFrame, today: date) -> DataFrame:
    """Compute the count and share of active stores by the age of their latest deep enrichment."""
    age_days = date_diff(lit(today), utc_date("enriched_at"))
    freshness = when(isnull("enriched_at"), "never")
    for label, max_age_days in FRESHNESS_DAYS.items():
        freshness = freshness.when(age_days <= max_age_days, label)
    counts = (
        stores.filter("is_active")
        .groupBy("store_id")
        .agg(F.max("last_deep_enriched_at").alias("enriched_at"))
        .groupBy(freshness.otherwise("older").alias("freshness"))
        .agg(count("*").alias("store_count"))
    )
    total = counts.agg(F.sum("store_count")).scalar()
    return counts.withColumn("share", col("store_count") / total)


def compute_fetch_costs(snapshots: DataFrame, fetch_state: DataFrame) -> DataFrame:
    """Aggregate fetches, failures, bytes and response time by date, tier and proxy requirement."""
    proxy_flags = fetch_state.groupBy("domain").agg(
        bool_or("needs_proxy").alias("needs_proxy")
    )
    return (
        join_lookup(snapshots, proxy_flags, ["domain"])
        .groupBy("snapshot_date", "enrichment_tier", "needs_proxy")
        .agg(
            count("*").alias("fetches"),
            count_if(~is_http_success("http_status")).alias("failed"),
            coalesce(F.sum("total_bytes_fetched"), lit(0)).alias("total_bytes"),
            avg("response_time_ms").alias("avg_response_ms"),
        )
    )
