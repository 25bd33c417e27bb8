"""Tests that backfilling late-arriving data corrects the daily change log, using synthetic stores."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from storescan.plans.backfill import backfill
from storescan.plans.refresh import log_changes
from storescan.sources.schemas import CHANGES, DETECTIONS, PRODUCTS, SNAPSHOTS
from storescan.sources.trial import TrialWarehouse
from storescan.sources.warehouse import Table
from tests.building import NOW, days_ago, hours_ago
from tests.comparing import assert_rows_equal, get_rewritten_partitions, rows

SHOP = {"store_id": "a", "domain": "a.example"}
CHANGE_COLUMNS = (
    "change_date",
    "change_type",
    "old_value",
    "new_value",
    "is_acknowledged",
    "detected_at",
)
CORRECTED_ROWS = [
    (days_ago(8), "theme_change", "Dusk", "Noon", False, NOW),
    (days_ago(7), "price_change", "10.0", "11.0", False, NOW),
    (days_ago(5), "price_change", "11.0", "12.0", True, hours_ago(1)),
    (days_ago(5), "product_removed", "told", None, True, None),
    (days_ago(1), "price_change", "12.0", "13.0", True, hours_ago(1)),
]


def make_snapshot_row(age: int, **values) -> dict:
    return SHOP | {"snapshot_date": days_ago(age)} | values


def make_product_row(age: int, price: float) -> dict:
    return make_snapshot_row(age, product_id="1", price_min=price)


@pytest.fixture
def delivery(warehouse, table) -> dict:
    """Seed the warehouse and return late-arriving rows by table name.

    The late price falls between two existing prices, and the late theme predates a snapshot
    whose theme is null.
    """
    external_change = {
        "change_date": days_ago(5),
        "change_type": "product_removed",
        "old_value": "told",
    }
    seed_data = [
        (DETECTIONS,),
        (
            PRODUCTS,
            make_product_row(9, 10.0),
            make_product_row(5, 12.0),
            make_product_row(1, 13.0),
        ),
        (
            SNAPSHOTS,
            make_snapshot_row(9, theme_name="Dusk"),
            make_snapshot_row(5),
            make_snapshot_row(3, theme_name="Noon"),
            make_snapshot_row(1),
        ),
        (CHANGES, SHOP | external_change),
    ]
    for layout, *seed_rows in seed_data:
        warehouse.table(layout).append(table(layout, *seed_rows))
    log_changes(warehouse, run_time=hours_ago(1))
    change_log = warehouse.table(CHANGES)
    change_log.replace(change_log.read().withColumn("is_acknowledged", lit(True)))
    return {
        PRODUCTS.name: table(PRODUCTS, make_product_row(7, 11.0)),
        SNAPSHOTS.name: table(SNAPSHOTS, make_snapshot_row(8, theme_name="Noon")),
    }


def test_backfill_inserts_updates_and_deletes_changes_but_preserves_external_rows(
    warehouse, delivery
):
    before_df = warehouse.read(CHANGES)
    reports = [
        backfill(warehouse, {name: late_df}, run_time=NOW)
        for name, late_df in delivery.items()
    ]
    assert [(r.days_replaced, r.changes_logged) for r in reports] == [
        ({CHANGES.name: [days_ago(5)]}, 1),
        ({CHANGES.name: [days_ago(3)]}, 1),
    ]
    after_df = warehouse.read(CHANGES)
    assert rows(after_df, *CHANGE_COLUMNS) == CORRECTED_ROWS
    assert get_rewritten_partitions(before_df, after_df) == {
        days_ago(age) for age in (8, 7, 5, 3)
    }


def test_retry_completes_backfill_interrupted_before_logging_new_changes(
    warehouse, delivery, monkeypatch
):
    original_replace_days = Table.replace_days

    def replace_then_fail(table, *args):
        original_replace_days(table, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_days", replace_then_fail)
        backfill(warehouse, delivery, run_time=NOW)
    report = backfill(warehouse, delivery, run_time=NOW)
    assert (report.days_replaced, report.changes_logged) == ({CHANGES.name: []}, 2)
    assert rows(warehouse.read(CHANGES), *CHANGE_COLUMNS) == CORRECTED_ROWS


def test_backfill_of_arbitrary_late_rows_matches_on_time_run(
    spark, warehouse, awkward_dir
):
    on_time_warehouse = TrialWarehouse(spark, awkward_dir)
    late_dfs = {}
    warehouse.table(CHANGES).append(on_time_warehouse.read(CHANGES))
    for layout in (DETECTIONS, PRODUCTS, SNAPSHOTS):
        is_late_store_day = F.hash("store_id", "snapshot_date") % 4 == 0
        is_late = is_late_store_day | (F.hash(*layout.columns) % 9 == 0)
        warehouse.table(layout).append(on_time_warehouse.read(layout).filter(~is_late))
        late_dfs[layout.name] = on_time_warehouse.read(layout).filter(is_late)
    for target_warehouse in (warehouse, on_time_warehouse):
        log_changes(target_warehouse, run_time=NOW)
    report = backfill(warehouse, late_dfs, run_time=NOW)
    assert report.days_replaced[CHANGES.name] and report.changes_logged
    assert_rows_equal(warehouse.read(CHANGES), rows(on_time_warehouse.read(CHANGES)))
