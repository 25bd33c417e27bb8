"""Tests for the daily refresh, using a synthetic store with tool, product and theme changes."""

import pytest

from storescan.operators import relational
from storescan.operators.change_log import detect_changes, build_change_log_rows
from storescan.plans.refresh import RefreshReport, daily_refresh
from storescan.sources.schemas import (
    CHANGES,
    DETECTIONS,
    FETCH_STATE,
    PRODUCTS,
    QUEUE,
    SNAPSHOTS,
    STORES,
    WATCHED_STORES,
)
from storescan.sources.scratch import materialize
from storescan.sources.warehouse import Table
from tests.building import NOW, TODAY, days_ago, hours_ago
from tests.comparing import get_final_plan, rows, values

SHOP = {"store_id": "a", "domain": "a.example"}
BEFORE = SHOP | {"snapshot_date": days_ago(2)}
AFTER = SHOP | {"snapshot_date": days_ago(1)}


@pytest.fixture(autouse=True)
def observations(warehouse, table) -> None:
    lamp = {"product_id": "1", "title": "Lamp"}
    seed_data = [
        (STORES, SHOP | {"is_active": True}, {"store_id": "quiet", "is_active": True}),
        (FETCH_STATE, {"domain": "a.example", "last_fetch_at": hours_ago(24)}),
        (WATCHED_STORES,),
        (
            DETECTIONS,
            BEFORE
            | {"entity_id": "app_1", "entity_name": "chat", "detection_type": "app"},
            AFTER
            | {"entity_id": "app_2", "entity_name": "mail", "detection_type": "app"},
        ),
        (
            PRODUCTS,
            BEFORE | lamp | {"price_min": 10.0, "is_available": True},
            AFTER | lamp | {"price_min": 12.5, "is_available": False},
            AFTER | {"product_id": "2"},
        ),
        (SNAPSHOTS, BEFORE | {"theme_name": "Dusk"}, SHOP | {"theme_name": "Noon"}),
        (
            CHANGES,
            SHOP
            | {
                "change_date": days_ago(1),
                "change_type": "tool_added",
                "entity_id": "app_2",
            },
        ),
    ]
    for layout, *records in seed_data:
        warehouse.table(layout).append(table(layout, *records))


def test_logs_new_changes_and_increases_refresh_frequency(warehouse):
    existing_files = set(warehouse.read(CHANGES).inputFiles())
    assert daily_refresh(warehouse, run_time=NOW) == RefreshReport(5, 2)
    assert existing_files < set(warehouse.read(CHANGES).inputFiles())

    new_changes_df = warehouse.read(CHANGES).filter("detected_at IS NOT NULL")
    assert rows(
        new_changes_df,
        "change_type",
        "change_scope",
        "entity_name",
        "old_value",
        "new_value",
    ) == [
        ("out_of_stock", "product", "Lamp", "in_stock", "out_of_stock"),
        ("price_change", "product", "Lamp", "10.0", "12.5"),
        ("product_added", "product", None, None, "2"),
        ("theme_change", "store", None, "Dusk", "Noon"),
        ("tool_removed", "store", "chat", "chat", None),
    ]
    price_changes_df = new_changes_df.filter("change_category = 'pricing'")
    assert rows(price_changes_df, "change_amount", "change_percent", "severity") == [
        (2.5, 25.0, "high")
    ]
    assert set(rows(new_changes_df, "domain", "created_at", "notification_sent")) == {
        ("a.example", NOW, False)
    }
    assert len(set(values(new_changes_df, "change_id"))) == 5
    columns = (
        "store_id",
        "snapshot_type",
        "reason",
        "status",
        "max_attempts",
        "scheduled_at",
    )
    assert rows(warehouse.read(QUEUE), *columns) == [
        ("a", "daily", "daily_monitor", "pending", 3, NOW),
        ("quiet", "weekly", "weekly_refresh", "pending", 3, NOW),
    ]


def test_refresh_recovers_from_interruption_and_is_idempotent(warehouse, monkeypatch):
    original_append = Table.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_fail)
        daily_refresh(warehouse, since=TODAY, run_time=hours_ago(1))
    assert values(warehouse.read(CHANGES), "change_type") == [
        "theme_change",
        "tool_added",
    ]
    reports = [daily_refresh(warehouse, run_time=NOW) for _ in range(2)]
    assert reports == [RefreshReport(4, 2), RefreshReport(0, 0)]


def named_changes(detections_df, products_df, snapshots_df):
    changes_df = materialize(detect_changes(detections_df, products_df, snapshots_df))
    return build_change_log_rows(
        changes_df,
        detections=detections_df,
        products=products_df,
        snapshots=snapshots_df,
    )


def test_enrichment_shuffles_changes_and_observations_once_each(warehouse, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    enriched_df = named_changes(*map(warehouse.read, (DETECTIONS, PRODUCTS, SNAPSHOTS)))
    assert get_final_plan(enriched_df).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_duplicate_and_incomplete_observations_yield_one_row_per_change(
    table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "MOST_BROADCAST_KEYS", broadcast_limit)
    products_df = table(
        PRODUCTS,
        *[BEFORE | {"product_id": "1", "title": "Lamp"}] * 2,
        *(
            AFTER | {"product_id": "2", "title": title}
            for title in ("Bowl", "Vase", None)
        ),
        AFTER | {"product_id": None, "domain": None},
        AFTER | {"product_id": "3", "store_id": None},
        AFTER | {"product_id": "2", "store_id": "unchanged", "title": "Wok"},
    )
    snapshots_df = table(
        SNAPSHOTS,
        BEFORE | {"theme_name": ""},
        SHOP | {"theme_name": "Noon"},
        SHOP | {"domain": "www.a.example"},
    )
    enriched_df = named_changes(table(DETECTIONS), products_df, snapshots_df)
    assert rows(enriched_df, "change_type", "entity_id", "entity_name", "domain") == [
        ("product_added", "2", "Vase", "a.example"),
        ("product_removed", "1", "Lamp", "a.example"),
        ("theme_change", None, None, "www.a.example"),
    ]
