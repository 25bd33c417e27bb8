"""Deduplicate registry rows by canonical domain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    desc_nulls_last,
)

from storescan.functions.domains import canonical_domain
from storescan.operators.relational import first_per_key, join_lookup, number_rows
from storescan.sources.scratch import materialize

_DEDUPE_KEY = "canonical_domain"
_RECENCY_COLUMNS = ("updated_at", "created_at")
_PRIMARY_TIEBREAKERS = ("store_id", "source_crawl", "domain")


def _with_dedupe_key(stores: DataFrame) -> DataFrame:
    return stores.withColumn(_DEDUPE_KEY, canonical_domain("domain"))


def _get_survivor_order(stores: DataFrame) -> list[Column]:
    """Order by most recent update, breaking ties on every column so reruns are deterministic."""
    other_columns = [
        name
        for name in stores.columns
        if name not in _RECENCY_COLUMNS + _PRIMARY_TIEBREAKERS
    ]
    tiebreakers = [
        asc_nulls_last(name) for name in (*_PRIMARY_TIEBREAKERS, *other_columns)
    ]
    return [*(desc_nulls_last(name) for name in _RECENCY_COLUMNS), *tiebreakers]


def survivors(stores: DataFrame) -> DataFrame:
    """Return the most recently updated row for each canonical domain, unchanged."""
    return first_per_key(
        _with_dedupe_key(stores), [_DEDUPE_KEY], _get_survivor_order(stores)
    ).drop(_DEDUPE_KEY)


def _get_survivor_ids(stores: DataFrame) -> DataFrame:
    return _with_dedupe_key(survivors(stores)).select(
        _DEDUPE_KEY, col("store_id").alias("survivor_store_id")
    )


def build_successor_mapping(
    stores: DataFrame, previous_mapping: DataFrame
) -> DataFrame:
    """Map each `store_id` retired by deduplication to the `successor_id` that replaces it.

    Entries in `previous_mapping` are repointed if their successor is now retired too. Ids that
    have reappeared in `stores` lose their previous entry.
    """
    survivor_ids = materialize(_get_survivor_ids(stores))
    successors = (
        join_lookup(
            _with_dedupe_key(stores).select(_DEDUPE_KEY, "store_id"),
            survivor_ids,
            [_DEDUPE_KEY],
            "inner",
        )
        .groupBy("store_id")
        .agg(
            F.min("survivor_store_id").alias("successor_id"),
            bool_or(col("store_id") == col("survivor_store_id")).alias("survives"),
        )
    )
    newly_retired = successors.filter(~col("survives")).drop("survives")
    still_retired = previous_mapping.join(successors, "store_id", "left_anti")
    chained = join_lookup(
        still_retired, newly_retired.toDF("successor_id", "next_id"), ["successor_id"]
    )
    return newly_retired.union(
        chained.select("store_id", coalesce("next_id", "successor_id"))
    )


def remap_store_ids(df: DataFrame, successor_mapping: DataFrame) -> DataFrame:
    """Replace each retired `store_id` with its successor from `build_successor_mapping`."""
    joined = join_lookup(df, successor_mapping, ["store_id"])
    return joined.withColumn("store_id", coalesce("successor_id", "store_id")).select(
        df.columns
    )


def survivors_of_delete_by_id(stores: DataFrame) -> DataFrame:
    """Return the rows left after deleting every row whose `store_id` a non-surviving row has.

    This reproduces a SQL warehouse's `DELETE ... WHERE store_id IN (duplicates)`. It drops the
    store entirely when the survivor shares its id with a duplicate, so use it only to compare
    results during a migration.
    """
    id_counts = _with_dedupe_key(stores).groupBy(_DEDUPE_KEY, "store_id").count()
    duplicates = join_lookup(
        id_counts, _get_survivor_ids(stores), [_DEDUPE_KEY]
    ).filter((col("count") > 1) | (col("store_id") != col("survivor_store_id")))
    ids_to_delete = duplicates.select("store_id").distinct()
    return join_lookup(
        survivors(stores), ids_to_delete, ["store_id"], "left_anti"
    ).select(stores.columns)


def rank_duplicates(stores: DataFrame) -> DataFrame:
    """Rank the rows of each duplicated domain from 1 and add the id that would survive."""
    keyed = _with_dedupe_key(stores)
    duplicate_keys = keyed.groupBy(_DEDUPE_KEY).count().filter(col("count") > 1)
    survivor_ids = _get_survivor_ids(stores).join(
        duplicate_keys, _DEDUPE_KEY, "left_semi"
    )
    duplicates = join_lookup(keyed, survivor_ids, [_DEDUPE_KEY], "inner")
    return number_rows(
        duplicates, [_DEDUPE_KEY], _get_survivor_order(stores), "position"
    ).select(
        _DEDUPE_KEY,
        (col("position") + 1).alias("duplicate_rank"),
        "store_id",
        "domain",
        "updated_at",
        "survivor_store_id",
    )
