"""Tests that backfills load late-arriving rows exactly once and rewrite only affected partitions."""

import pytest
from pyspark.sql import functions as F

from storescan.plans import derive
from storescan.plans.backfill import BackfillReport, backfill
from storescan.queries.products_sql import PRODUCT_CHANGE_DETECTION
from storescan.queries.tools_sql import TOOL_CHANGE_DETECTION
from storescan.sources.layout import LayoutError
from storescan.sources.schemas import (
    DETECTIONS,
    PRODUCT_CHANGE_LOG,
    PRODUCTS,
    STORES,
    TOOL_CHANGE_LOG,
)
from storescan.sources.warehouse import Table, Warehouse
from tests.building import NOW, days_ago, hours_ago
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_rewritten_partitions,
    rows,
    values,
)

CORRECTED_ROWS = [
    ("a", days_ago(8), "mail", "tool_added", days_ago(9)),
    ("a", days_ago(1), "chat", "tool_removed", days_ago(3)),
    ("b", days_ago(5), "chat", "tool_removed", days_ago(9)),
    ("b", days_ago(5), "mail", "tool_added", days_ago(9)),
]


@pytest.fixture
def sightings(table):
    """Return a factory that builds detections from (store, age in days, tools) tuples."""

    def make_detections(*snapshots: tuple[str, int, str]):
        records = [
            {"store_id": store, "snapshot_date": days_ago(age), "entity_id": tool}
            for store, age, tools in snapshots
            for tool in tools.split()
        ]
        return table(DETECTIONS, *records)

    return make_detections


@pytest.fixture
def delivery(warehouse, sightings) -> dict:
    """Seed the detection history and change log, and return the late-arriving rows.

    Without these rows, store "a" appears to add its mail tool later and remove it temporarily.
    """
    history = [
        ("a", 9, "chat"),
        ("a", 7, "chat mail"),
        ("a", 5, "chat"),
        ("a", 3, "chat mail"),
    ]
    history += [("a", 1, "mail"), ("b", 9, "chat"), ("b", 5, "mail")]
    warehouse.table(DETECTIONS).append(sightings(*history))
    derive.log_tool_changes(warehouse)
    return {DETECTIONS.name: sightings(("a", 8, "chat mail"), ("a", 5, "mail mail"))}


def test_late_rows_add_and_retract_changes_only_in_affected_partitions(
    warehouse, delivery
):
    log_df = warehouse.read(TOOL_CHANGE_LOG)
    detections_df = warehouse.read(DETECTIONS)
    affected_dates = [days_ago(age) for age in (8, 7, 5, 3)]
    report = backfill(warehouse, delivery)
    assert report == BackfillReport(
        {DETECTIONS.name: 4}, {TOOL_CHANGE_LOG.name: affected_dates}
    )
    assert rows(warehouse.read(TOOL_CHANGE_LOG)) == CORRECTED_ROWS
    assert get_rewritten_partitions(log_df, warehouse.read(TOOL_CHANGE_LOG)) == set(
        affected_dates
    )
    assert get_rewritten_partitions(detections_df, warehouse.read(DETECTIONS)) == {
        days_ago(8),
        days_ago(5),
    }

    noop_report = BackfillReport({DETECTIONS.name: 0}, {TOOL_CHANGE_LOG.name: []})
    assert backfill(warehouse, delivery) == noop_report


def test_retry_completes_interrupted_append(warehouse, delivery, monkeypatch):
    original_append = Table.append
    initial_count = warehouse.read(DETECTIONS).count()

    def append_partially_then_fail(table, late_df, run_time):
        original_append(table, late_df.distinct(), run_time)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_partially_then_fail)
        backfill(warehouse, delivery)
    assert backfill(warehouse, delivery).rows_added == {DETECTIONS.name: 1}
    assert warehouse.read(DETECTIONS).count() == initial_count + 4
    assert rows(warehouse.read(TOOL_CHANGE_LOG)) == CORRECTED_ROWS


def test_backfill_of_arbitrary_split_matches_full_recompute(
    spark, warehouse, awkward_dir
):
    source = Warehouse(spark, awkward_dir)
    late_dfs = {}
    for layout in (DETECTIONS, PRODUCTS):
        is_late_snapshot = F.hash("store_id", "snapshot_date") % 9 == 0
        is_late = is_late_snapshot | (F.hash(*layout.columns) % 25 == 0)
        warehouse.table(layout).append(source.read(layout).filter(~is_late))
        late_dfs[layout.name] = source.read(layout).filter(is_late)
    derive.log_tool_changes(warehouse)
    derive.log_product_changes(warehouse)
    assert all(backfill(warehouse, late_dfs).days_replaced.values())
    for layout in (DETECTIONS, PRODUCTS):
        assert_rows_equal(warehouse.read(layout), rows(source.read(layout)))
    assert_matches_sql(
        warehouse.read(TOOL_CHANGE_LOG), awkward_dir, TOOL_CHANGE_DETECTION
    )
    product_changes_df = warehouse.read(PRODUCT_CHANGE_LOG).drop(
        "previous_snapshot_date"
    )
    assert_matches_sql(product_changes_df, awkward_dir, PRODUCT_CHANGE_DETECTION)


def test_sets_missing_created_at_once_and_does_not_create_change_log(
    warehouse, sightings
):
    late_dfs = {
        DETECTIONS.name: sightings(("a", 2, "chat"), ("a", 1, "mail")).drop(
            "created_at"
        )
    }
    for run_time in (hours_ago(1), NOW):
        backfill(warehouse, late_dfs, run_time=run_time)
    assert values(warehouse.read(DETECTIONS), "created_at") == [hours_ago(1)] * 2
    assert not warehouse.has(TOOL_CHANGE_LOG)


def test_rejects_tables_without_dated_observations(warehouse, table):
    with pytest.raises(LayoutError, match="stores is no table of dated observations"):
        backfill(warehouse, {STORES.name: table(STORES)})


def test_incremental_rebuild_leaves_older_partitions_untouched(
    warehouse, delivery, sightings
):
    before_df = warehouse.read(TOOL_CHANGE_LOG)
    warehouse.table(DETECTIONS).append(sightings(("a", 5, "mail")))
    derive.log_tool_changes(warehouse, since=days_ago(5))
    after_df = warehouse.read(TOOL_CHANGE_LOG)
    assert get_rewritten_partitions(before_df, after_df) == {
        days_ago(age) for age in (5, 3, 1)
    }
    assert values(after_df.filter("store_id = 'a'"), "change_date") == [
        days_ago(7),
        days_ago(1),
    ]
