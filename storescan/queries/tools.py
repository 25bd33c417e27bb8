"""Queries on the pixels and apps that stores use."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storescan.operators import changes, stacks, tool_scripts, tool_trends
from storescan.operators.pages import parse_site_pages
from storescan.operators.tool_evidence import (
    Tool,
    build_catalog_from_definitions,
    build_catalog_from_tools,
    extract_tool_evidence,
)
from storescan.plans.derive import log_tool_changes
from storescan.plans.views import register_view
from storescan.queries.inputs import TODAY, read
from storescan.signatures import DEFAULT_PLATFORM, Platform
from storescan.sources.schemas import (
    APP_DEFINITIONS,
    CHANGES,
    DETECTIONS,
    PIXEL_DEFINITIONS,
    RECORDS,
    STORES,
    TOOL_CHANGE_LOG,
)
from storescan.sources.trial import TrialWarehouse
from storescan.sources.warehouse import Warehouse

# A starter catalog: the default platform, a web server and a script library.
STARTER_TOOLS = (
    Tool(
        "vendrel",
        header_patterns=["^x-vendrel-stage:", "^link:.*vendrel"],
        inline_patterns=[r"vendrel\.shop *="],
        identifier_pattern='shop *= *"([^"]+)"',
    ),
    Tool("webd", header_patterns=["^server: webd"]),
    Tool(
        "weftjay",
        script_patterns=["libs.weftjay.example/"],
        identifier_pattern=r"/([0-9]+)\.js",
    ),
)


def store_tech_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the SQL view of each active store's current pixels and apps."""
    return register_view(Warehouse(spark, data_dir), "store_tech_stack")


def stores_by_tool_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the SQL view of tool category flags and counts per active store."""
    return register_view(Warehouse(spark, data_dir), "stores_by_tool_category")


def latest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual detections that make up each active store's current tech stack."""
    return stacks.get_latest_detections(*read(spark, data_dir, STORES, DETECTIONS))


def stores_using_all(
    spark: SparkSession,
    data_dir: str,
    apps: Sequence[str] = ("postwren", "deskmarten", "refillox"),
) -> DataFrame:
    """Return the stores that have used all of the given apps."""
    return stacks.find_stores_using_all_apps(
        *read(spark, data_dir, STORES, DETECTIONS), apps
    )


def tool_adoption_changes(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days: int = changes.MONTH_DAYS,
) -> DataFrame:
    """Return tool additions and removals from the last `days` days, newest first."""
    return changes.get_tool_adoption_changes(
        *read(spark, data_dir, CHANGES), today, days
    )


def tool_wins_losses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores each tool won and lost per day, with a running net total."""
    return changes.compute_tool_wins_losses(*read(spark, data_dir, CHANGES))


def tool_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the log of tool additions and removals from consecutive detection dates."""
    warehouse = TrialWarehouse(spark, data_dir)
    log_tool_changes(warehouse)
    return warehouse.read(TOOL_CHANGE_LOG)


def tool_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores using each tool per day, forward-filling stores not checked that day."""
    return tool_trends.compute_daily_tool_usage(*read(spark, data_dir, DETECTIONS))


def tool_switch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stores that replaced a tool with a competitor in the same category."""
    return tool_trends.detect_tool_switches(*read(spark, data_dir, DETECTIONS))


def frequent_app_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs and triples of apps that stores frequently use together."""
    return tool_trends.frequent_app_bundles(*read(spark, data_dir, DETECTIONS))


def crawl_tool_detection(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Detect the tools each crawled domain loads, based on its script URLs.

    Uses the patterns matched by past detections, plus those in the pixel and app
    definition tables if both exist in `data_dir`.
    """
    warehouse = Warehouse(spark, data_dir)
    catalog = tool_scripts.get_observed_patterns(warehouse.read(DETECTIONS))
    definition_tables = (PIXEL_DEFINITIONS, APP_DEFINITIONS)
    if all(map(warehouse.has, definition_tables)):
        catalog = catalog.union(
            tool_scripts.get_defined_patterns(*map(warehouse.read, definition_tables))
        )
    return tool_scripts.detect_tools_on_pages(
        parse_site_pages(warehouse.read(RECORDS), platform), catalog
    )


def crawl_tool_evidence(
    spark: SparkSession, data_dir: str, platform: Platform = DEFAULT_PLATFORM
) -> DataFrame:
    """Extract the tools and their identifiers from each crawled domain's headers and scripts.

    Uses the pixel and app definitions in `data_dir`, or `STARTER_TOOLS` if there are none.
    """
    warehouse = Warehouse(spark, data_dir)
    existing_tables = filter(warehouse.has, (PIXEL_DEFINITIONS, APP_DEFINITIONS))
    definitions = [
        df for df in map(warehouse.read, existing_tables) if not df.isEmpty()
    ]
    catalog = (
        build_catalog_from_definitions(*definitions)
        if definitions
        else build_catalog_from_tools(spark, STARTER_TOOLS)
    )
    return extract_tool_evidence(warehouse.read(RECORDS), catalog, platform)
