"""Tool usage trends and co-occurrence.

Detections are first aggregated to one stack per store and day, a set bounded by the tool catalog.
Window partitions therefore hold at most one row per day, even for a skewed store or tool.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from storescan.operators.changes import TOOL_ADDED, TOOL_REMOVED
from storescan.operators.relational import join_lookup
from storescan.operators.stacks import APP, is_detection_type
from storescan.sources.scratch import materialize


def _build_stack_history(detections: DataFrame) -> DataFrame:
    """Return the `stack`, `previous_stack` and `previous_snapshot_date` per store and day."""
    store_window = Window.partitionBy("store_id").orderBy("snapshot_date")
    return (
        detections.groupBy("store_id", "snapshot_date")
        .agg(collect_set("entity_id").alias("stack"))
        .withColumns(
            {
                "previous_stack": lag("stack").over(store_window),
                "previous_snapshot_date": lag("snapshot_date").over(store_window),
            }
        )
    )


def _explode_tool_lists(df: DataFrame, added: Column, removed: Column) -> DataFrame:
    """Explode both arrays into `entity_id` rows, with `is_in` true for those from `added`."""
    with_arrays = df.withColumns({"ins": added, "outs": removed})
    exploded = with_arrays.select(
        "*", posexplode(concat("ins", "outs")).alias("at", "entity_id")
    )
    return exploded.select(
        *df.columns, "entity_id", (col("at") < size("ins")).alias("is_in")
    )


def tool_changes(detections: DataFrame) -> DataFrame:
    """Return the tools added and removed between each store's consecutive detection dates."""
    added = array_except("stack", "previous_stack")
    removed = array_except("previous_stack", "stack")
    return _explode_tool_lists(_build_stack_history(detections), added, removed).select(
        "store_id",
        col("snapshot_date").alias("change_date"),
        "entity_id",
        when(col("is_in"), TOOL_ADDED).otherwise(TOOL_REMOVED).alias("change_type"),
        "previous_snapshot_date",
    )


def resolve_tool_categories(detections: DataFrame) -> DataFrame:
    """Return each tool's most frequently detected `category`, taking the smallest on a tie."""
    most_frequent = min_by("entity_category", struct(-col("count"), "entity_category"))
    return (
        detections.filter(isnotnull("entity_category"))
        .groupBy("entity_id", "entity_category")
        .count()
        .groupBy("entity_id")
        .agg(most_frequent.alias("category"))
    )


def detect_tool_switches(detections: DataFrame) -> DataFrame:
    """Pair each tool that a store removed with each same-category tool that it added that day."""

    def collect_tools(change_type: str) -> Column:
        return collect_set(when(col("change_type") == change_type, col("entity_id")))

    return (
        join_lookup(
            tool_changes(detections),
            resolve_tool_categories(detections),
            ["entity_id"],
            "inner",
        )
        .groupBy("store_id", col("change_date").alias("switch_date"), "category")
        .agg(
            collect_tools(TOOL_REMOVED).alias("dropped"),
            collect_tools(TOOL_ADDED).alias("adopted"),
        )
        .withColumn("from_entity_id", explode("dropped"))
        .withColumn("to_entity_id", explode("adopted"))
        .select("store_id", "switch_date", "from_entity_id", "to_entity_id", "category")
    )


def compute_daily_tool_usage(detections: DataFrame) -> DataFrame:
    """Compute the daily count and share of known stores whose last known stack has each tool.

    Forward-filling stacks per store would produce a row for every store and day. Instead, each
    tool's additions and removals are summed into a running total, and only that is forward-filled.
    """
    # A null sentinel in every stack makes the number of known stores another running total.
    sentinel = array(lit(None).cast("string"))
    stack = concat("stack", sentinel)
    previous_stack = coalesce(
        concat("previous_stack", sentinel), array().cast("array<string>")
    )

    tool_window = Window.partitionBy("entity_id").orderBy("snapshot_date")
    running_totals = materialize(
        _explode_tool_lists(_build_stack_history(detections), stack, previous_stack)
        .groupBy("entity_id", "snapshot_date")
        .agg(count_if("is_in").alias("seen"), count_if(~col("is_in")).alias("outdated"))
        .withColumn(
            "stores_using", F.sum(col("seen") - col("outdated")).over(tool_window)
        )
    )
    calendar = running_totals.filter(isnull("entity_id")).select(
        row_number().over(tool_window).alias("day"),
        "snapshot_date",
        col("stores_using").alias("stores_known"),
    )
    last_day = calendar.agg(F.max("day")).scalar()
    valid_until = coalesce(lead("since").over(tool_window) - 1, last_day)
    return (
        running_totals.filter(isnotnull("entity_id"))
        .join(
            calendar.select("snapshot_date", col("day").alias("since")), "snapshot_date"
        )
        .select(
            "entity_id", "stores_using", "seen", "since", valid_until.alias("until")
        )
        .filter(col("stores_using") > 0)
        .withColumn("day", explode(sequence("since", "until")))
        .join(calendar, "day")
        .select(
            col("snapshot_date").alias("usage_date"),
            "entity_id",
            "stores_using",
            when(col("day") == col("since"), col("seen"))
            .otherwise(0)
            .alias("stores_seen"),
            (col("stores_using") / col("stores_known")).alias("share"),
        )
    )


def frequent_app_bundles(
    detections: DataFrame, min_stores: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Return frequent pairs and triples of apps, with their support and lift.

    Uses the Apriori algorithm: infrequent apps are pruned, identical baskets are aggregated, and
    only frequent pairs are extended to triples.
    """
    app_detections = detections.filter(is_detection_type(APP)).select(
        "store_id", col("entity_id").alias("app")
    )
    store_apps = materialize(app_detections.distinct())
    support = col("store_count") / store_apps.agg(count_distinct("store_id")).scalar()

    def find_frequent_itemsets(df: DataFrame, *item_cols: str) -> DataFrame:
        counts = df.groupBy(*item_cols).agg(F.sum("stores").alias("store_count"))
        return counts.withColumn("support", support).filter(
            (col("store_count") >= min_stores) & (col("support") >= min_support)
        )

    def extend_itemsets(df: DataFrame, last_col: str, new_col: str) -> DataFrame:
        return df.withColumn(
            new_col, explode(F.filter("basket", lambda app: app > col(last_col)))
        )

    frequent_apps = materialize(
        find_frequent_itemsets(store_apps.withColumn("stores", lit(1)), "app")
    )
    baskets = (
        join_lookup(store_apps, frequent_apps, ["app"], "left_semi")
        .groupBy("store_id")
        .agg(sort_array(collect_set("app")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("stores"))
    )
    candidate_pairs = extend_itemsets(
        baskets.withColumn("app_1", explode("basket")), "app_1", "app_2"
    )
    frequent_pairs = find_frequent_itemsets(candidate_pairs, "app_1", "app_2")
    candidate_triples = extend_itemsets(
        join_lookup(candidate_pairs, frequent_pairs, ["app_1", "app_2"], "left_semi"),
        "app_2",
        "app_3",
    )
    app_cols = ["app_1", "app_2", "app_3"]
    bundles = find_frequent_itemsets(candidate_triples, *app_cols).unionByName(
        frequent_pairs, allowMissingColumns=True
    )

    bundles = bundles.withColumn("lift", col("support"))
    for app_col in app_cols:
        app_support = frequent_apps.select(
            col("app").alias(app_col), col("support").alias("alone")
        )
        lift = col("lift") / coalesce("alone", lit(1.0))
        bundles = (
            bundles.join(app_support, app_col, "left")
            .withColumn("lift", lift)
            .drop("alone")
        )
    return bundles.select(*app_cols, "store_count", "support", "lift")
