"""Build a single change log from tool, product and home page changes.

Change detection reads only the columns being compared. Names and domains are joined in later, and
only for new changes.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    nanvl,
    sha2,
    substring,
    to_json,
    translate,
    when,
)

from storescan.operators.changes import (
    PRICE_CHANGE,
    SIGNIFICANT_CHANGE_PERCENT,
    TOOL_ADDED,
    TOOL_REMOVED,
)
from storescan.operators.products import product_changes
from storescan.operators.relational import greatest_per_key
from storescan.operators.snapshots import (
    STORE_DAY_KEY,
    get_observations_with_baseline,
    detect_field_changes,
    filter_to_store_days,
)
from storescan.operators.tool_trends import tool_changes
from storescan.sources.scratch import materialize

# Natural key that uniquely identifies a change.
CHANGE_KEY = ["change_date", "store_id", "change_type", "entity_id"]

# Maps each change type to its source dataset, scope, category and severity.
_CHANGE_TYPE_ATTRIBUTES = {
    TOOL_ADDED: ("detections", "store", "tech_stack", "medium"),
    TOOL_REMOVED: ("detections", "store", "tech_stack", "medium"),
    "product_added": ("products", "product", "products", "low"),
    "product_removed": ("products", "product", "products", "low"),
    PRICE_CHANGE: ("products", "product", "pricing", "low"),
    "out_of_stock": ("products", "product", "products", "low"),
    "back_in_stock": ("products", "product", "products", "low"),
    "theme_change": ("snapshots", "store", "content", "medium"),
    "content_change": ("snapshots", "store", "content", "low"),
}
_ATTRIBUTE_NAMES = ("source", "scope", "category", "severity")
_ADDITION_TYPES = (TOOL_ADDED, "product_added")
_REMOVAL_TYPES = (TOOL_REMOVED, "product_removed")

_ENTITY_KEY = ["source", *STORE_DAY_KEY, "subject"]
_ENTITY_DETAIL_COLUMNS = ["domain", "entity_type", "entity_name"]

_LOG_COLUMN_MAP = {
    "product_id": "entity_id",
    "old_price": "old_numeric_value",
    "new_price": "new_numeric_value",
}
# Columns that only apply to some change types.
_OPTIONAL_COLUMN_TYPES = {
    **dict.fromkeys(["entity_id", "old_value", "new_value"], "string"),
    **dict.fromkeys(
        ["old_numeric_value", "new_numeric_value", "change_percent"], "double"
    ),
}

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def detect_changes(
    detections: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Detect changes between consecutive observations, optionally only on or after `since`."""
    changes = union_changes(
        [
            tool_changes(get_observations_with_baseline(detections, since)),
            product_changes(get_observations_with_baseline(products, since)),
            detect_page_changes(snapshots),
        ]
    )
    return changes.filter(col("change_date") >= since) if since else changes


def detect_page_changes(snapshots: DataFrame) -> DataFrame:
    """Detect home page changes with `detect_field_changes` and map `field` to `change_type`."""
    change_type = when(col("field") == "theme_name", "theme_change").otherwise(
        "content_change"
    )
    return (
        detect_field_changes(snapshots)
        .withColumn("change_type", change_type)
        .drop("field")
    )


def union_changes(changes: Iterable[DataFrame]) -> DataFrame:
    """Union tool, product and home page changes using the change log's column names."""
    combined = _union_all(df.withColumnsRenamed(_LOG_COLUMN_MAP) for df in changes)
    missing_cols = (
        name for name in _OPTIONAL_COLUMN_TYPES if name not in combined.columns
    )
    return combined.withColumns(
        {name: lit(None).cast(_OPTIONAL_COLUMN_TYPES[name]) for name in missing_cols}
    )


def build_change_log_rows(changes: DataFrame, **observations: DataFrame) -> DataFrame:
    """Enrich materialized `union_changes` output with ids, domains, names, and old and new values.

    Pass whichever of `detections`, `products` and `snapshots` the changes were detected in.
    """
    change_type = col("change_type")
    last_seen_date = when(
        change_type.isin(*_REMOVAL_TYPES), col("previous_snapshot_date")
    )
    keyed_changes = changes.withColumns(
        {
            "source": _get_change_attribute("source"),
            "snapshot_date": coalesce(last_seen_date, "change_date"),
            "subject": coalesce("entity_id", lit("")),
        }
    )
    enriched = keyed_changes.join(
        _resolve_entity_details(keyed_changes, observations), _ENTITY_KEY
    )
    is_significant = (
        F.abs(nanvl("change_percent", lit(0.0))) > SIGNIFICANT_CHANGE_PERCENT
    )
    derived_cols = {
        "change_id": _build_change_id(),
        "change_scope": _get_change_attribute("scope"),
        "change_category": _get_change_attribute("category"),
        "severity": when(is_significant, "high").otherwise(
            _get_change_attribute("severity")
        ),
        "old_value": _format_change_value(
            "old", _REMOVAL_TYPES, in_stock_for="out_of_stock"
        ),
        "new_value": _format_change_value(
            "new", _ADDITION_TYPES, in_stock_for="back_in_stock"
        ),
        "change_description": concat_ws(
            ": ", translate(change_type, "_", " "), "entity_name"
        ),
        "change_amount": when(
            change_type == PRICE_CHANGE,
            col("new_numeric_value") - col("old_numeric_value"),
        ),
        "current_snapshot_date": col("change_date"),
    }
    return enriched.withColumns(derived_cols).drop("source", "snapshot_date", "subject")


def amend_change_log(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Reconcile existing log rows after reprocessing the datasets in their `sources` array.

    A row derived from one of those datasets is updated from the `recomputed` row with the same id,
    or dropped if there is none. Its timestamps and flags are preserved. Rows from other writers are
    left unchanged.
    """
    is_derived = col("change_id") == _build_change_id()
    is_affected = (
        is_derived & array_contains("sources", _get_change_attribute("source"))
    ).eqNullSafe(True)
    value_cols = (name for name in recomputed.columns if name != "change_id")
    updated = (
        existing.filter(is_affected).drop(*value_cols).join(recomputed, "change_id")
    )
    return existing.filter(~is_affected).unionByName(updated).drop("sources")


def _build_change_id() -> Column:
    """Hash the change key into a deterministic id that is stable across runs."""
    natural_key = concat_ws(":", *CHANGE_KEY[:-1], to_json(array("entity_id")))
    return substring(sha2(natural_key, 256), 1, 32)


def _get_change_attribute(name: str) -> Column:
    values = [
        attributes[_ATTRIBUTE_NAMES.index(name)]
        for attributes in _CHANGE_TYPE_ATTRIBUTES.values()
    ]
    return map_from_arrays(lit(list(_CHANGE_TYPE_ATTRIBUTES)), lit(values))[
        col("change_type")
    ]


def _format_change_value(
    side: str, entity_name_for: tuple[str, ...], in_stock_for: str
) -> Column:
    """Format the 'old' or 'new' value as a string: a name, price, stock status or field value."""
    change_type = col("change_type")
    return (
        when(change_type.isin(*entity_name_for), coalesce("entity_name", "entity_id"))
        .when(change_type == PRICE_CHANGE, col(f"{side}_numeric_value").cast("string"))
        .when(change_type == in_stock_for, "in_stock")
        .when(change_type.endswith("_stock"), "out_of_stock")
        .otherwise(col(f"{side}_value"))
    )


def _resolve_entity_details(
    keyed_changes: DataFrame, observations: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up the domain, type and name of each tool, product or home page by snapshot date.

    Each source is filtered to the stores and dates of its own changes. All sources are aggregated
    together so that the result can be joined to the changes without shuffling it again.
    """
    changed_keys = materialize(
        keyed_changes.select("source", *STORE_DAY_KEY).distinct()
    )
    entity_dfs = []
    for source, df in observations.items():
        store_days = changed_keys.filter(col("source") == source).select(STORE_DAY_KEY)
        entity_dfs.append(
            _select_entity_observations(
                source, filter_to_store_days(df, store_days, exact=False)
            )
        )
    return greatest_per_key(_union_all(entity_dfs), _ENTITY_KEY, _ENTITY_DETAIL_COLUMNS)


def _select_entity_observations(source: str, observations: DataFrame) -> DataFrame:
    null_string = lit(None).cast("string")
    subject, *detail_cols = {
        "detections": ("entity_id", "detection_type", "entity_name"),
        "products": ("product_id", lit("product"), "title"),
        "snapshots": (lit(""), null_string, null_string),
    }[source]
    entities = observations.select(
        lit(source), *STORE_DAY_KEY, subject, "domain", *detail_cols
    )
    return entities.toDF(*_ENTITY_KEY, *_ENTITY_DETAIL_COLUMNS)
