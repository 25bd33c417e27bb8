"""Tests for change detection between catalog snapshots of a synthetic store."""

import math
import re

from storescan.operators.products import product_changes
from storescan.sources.schemas import PRODUCTS
from tests.building import TODAY, days_ago
from tests.comparing import get_final_plan, rows


def make_listing(
    product_id: str | None, age_days: int, price: float | None, in_stock: bool | None
) -> dict:
    state = {"price_min": price, "is_available": in_stock}
    return {"product_id": product_id, "snapshot_date": days_ago(age_days), **state}


def test_plan_shuffles_by_product_once_without_sorting(table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    products_df = table(
        PRODUCTS, make_listing("lamp", 1, 1.0, True), make_listing("lamp", 0, 2.0, True)
    )
    plan = get_final_plan(product_changes(products_df))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*product_id", plan)) == 1
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_aggregates_duplicate_and_incomplete_listings_per_day_before_comparing(table):
    products_df = table(
        PRODUCTS,
        *[make_listing("lamp", 2, 10.0, False)] * 2,
        make_listing("lamp", 2, 20.0, True),
        make_listing("lamp", 1, math.nan, None),
        make_listing("lamp", 1, 15.0, False),
        make_listing("lamp", 0, None, None),
        make_listing("blank", 1, None, None),
        make_listing(None, 0, 3.0, True),
        make_listing("stray", 0, 1.0, True) | {"store_id": None},
        make_listing("undated", 0, 1.0, True) | {"snapshot_date": None},
    )
    columns = ("change_date", "product_id", "change_type", "old_price", "new_price")
    assert rows(product_changes(products_df), *columns) == [
        (days_ago(1), "blank", "product_added", None, None),
        (days_ago(1), "lamp", "out_of_stock", 10.0, 15.0),
        (days_ago(1), "lamp", "price_change", 10.0, 15.0),
        (TODAY, None, "product_added", None, 3.0),
        (TODAY, "blank", "product_removed", None, None),
    ]
    assert product_changes(table(PRODUCTS)).isEmpty()
