"""Register warehouse tables and analytical views as temporary views for `spark.sql`."""

import re
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from storescan.functions.times import to_utc_datetime
from storescan.operators.changes import store_change_velocity
from storescan.operators.images import similar_products
from storescan.operators.snapshots import store_latest
from storescan.operators.stacks import store_tech_stack, stores_by_tool_category
from storescan.sources.layout import Layout
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    FETCH_STATE,
    IMAGES,
    SNAPSHOTS,
    STORES,
    TABLES,
    WATCHED_STORES,
)
from storescan.sources.warehouse import Warehouse


class View(NamedTuple):
    build: Callable[..., DataFrame]
    inputs: tuple[Layout, ...]
    needs_today: bool = False


VIEWS = {
    "store_latest": View(store_latest, (STORES, SNAPSHOTS)),
    "store_tech_stack": View(store_tech_stack, (STORES, DETECTIONS)),
    "stores_by_tool_category": View(stores_by_tool_category, (STORES, DETECTIONS)),
    "store_change_velocity": View(
        store_change_velocity,
        (STORES, CHANGES, WATCHED_STORES, FETCH_STATE),
        needs_today=True,
    ),
    "similar_products": View(similar_products, (IMAGES,)),
}


def register_view(
    warehouse: Warehouse, name: str, today: date | None = None
) -> DataFrame:
    """Register a `VIEWS` entry as a temporary view over the current table state and return it."""
    view = VIEWS[name]
    date_args = [today or to_utc_datetime().date()] if view.needs_today else []
    view.build(*map(warehouse.read, view.inputs), *date_args).createOrReplaceTempView(
        name
    )
    return warehouse.spark.table(name)


def run_sql(
    warehouse: Warehouse, statement: str, today: date | None = None
) -> DataFrame:
    """Run a Spark SQL statement, registering only the tables and `VIEWS` that it mentions."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name in tokens & TABLES.keys():
        if warehouse.has(TABLES[name]):
            warehouse.read(TABLES[name]).createOrReplaceTempView(name)
    for name in tokens & VIEWS.keys():
        register_view(warehouse, name, today)
    return warehouse.spark.sql(statement)
