import math
from hashlib import sha256

import pytest

from storescan.operators.registry import build_new_store_notices
from storescan.plans.maintain import (
    DedupeReport,
    dedupe_registry,
    merge_history,
    merge_status,
    upsert_sightings,
)
from storescan.plans.reconcile import ReconcileReport, reconcile, repair_queue
from storescan.sources.schemas import (
    NEW_STORE_DOMAINS,
    NEW_STORE_EVENTS,
    QUEUE,
    RETIRED_IDS,
    SNAPSHOTS,
    STAGING,
    STORES,
    WATCHED_STORES,
)
from storescan.sources.warehouse import Table
from tests.building import NOW, days_ago, hours_ago
from tests.comparing import get_rewritten_partitions, rows, values


def store_id(domain: str) -> str:
    return sha256(domain.encode()).hexdigest()


@pytest.fixture
def fill(warehouse, table):
    return lambda layout, *records: warehouse.table(layout).append(
        table(layout, *records)
    )


def test_registers_only_new_high_confidence_custom_domains(warehouse, fill):
    fill(STORES, {"domain": "WWW.Known.example", "is_active": False})
    fill(
        STAGING,
        {"domain": "known.EXAMPLE"},
        {"domain": "sure.example", "confidence": 0.9},
        {"domain": "unsure.example", "confidence": 0.89},
        {"domain": "unmeasured.example", "confidence": math.nan},
        {"domain": "lent.myvendrel.example"},
        {"domain": "www.www.twice.example"},
    )
    assert reconcile(warehouse) == ReconcileReport(2, 2)
    assert values(warehouse.read(QUEUE), "domain") == [
        "sure.example",
        "www.twice.example",
    ]
    assert reconcile(warehouse) == ReconcileReport(0, 0)
    assert (warehouse.read(STORES).count(), warehouse.read(STAGING).count()) == (3, 6)


def test_only_pending_or_processing_new_store_items_block_enqueue(warehouse, fill):
    statuses = ["pending", "processing", "completed", "failed", "PENDING", None]
    queue_rows = [
        {"snapshot_type": "new_store", "status": status} for status in statuses
    ]
    queue_rows.append({"snapshot_type": "daily", "status": "pending"})
    items = {f"{index}.example": item for index, item in enumerate(queue_rows)}
    fill(STAGING, *({"domain": domain} for domain in items))
    fill(
        QUEUE,
        *({"store_id": store_id(domain), **item} for domain, item in items.items()),
    )
    assert reconcile(warehouse) == ReconcileReport(7, 5)
    assert (
        values(warehouse.read(QUEUE).filter("priority = 200"), "domain")
        == list(items)[2:]
    )


@pytest.mark.parametrize(("per_crawl", "crawls"), [(False, ["a"]), (True, ["a", "b"])])
def test_deduplicates_domains_across_crawls_by_default(
    warehouse, fill, per_crawl, crawls
):
    fill(STAGING, *({"domain": "new.example", "crawl_id": crawl} for crawl in "bab"))
    assert reconcile(warehouse, per_crawl=per_crawl) == ReconcileReport(
        len(crawls), len(crawls)
    )
    assert values(warehouse.read(STORES), "source_crawl") == crawls


@pytest.mark.parametrize(
    "failing", [QUEUE, STORES, NEW_STORE_EVENTS], ids=lambda table: table.name
)
def test_reconcile_recovers_from_failure_at_any_write(
    warehouse, fill, monkeypatch, failing
):
    fill(STAGING, {"domain": "new.example"})
    original_append = Table.append

    def append_or_fail(table, *args):
        if table.layout.name == failing.name:
            raise InterruptedError
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_fail)
        reconcile(warehouse, announce=True, run_time=hours_ago(1))
    assert warehouse.table(NEW_STORE_EVENTS).read().isEmpty()
    reconcile(warehouse, announce=True, run_time=NOW)
    assert reconcile(warehouse, announce=True) == ReconcileReport(0, 0)
    for layout in (STORES, QUEUE):
        assert values(warehouse.read(layout), "store_id") == [store_id("new.example")]
    assert rows(warehouse.read(NEW_STORE_EVENTS)) == [("x", ("new.example",), 1, NOW)]
    assert rows(warehouse.read(NEW_STORE_DOMAINS), "crawl_id", "domain") == [
        ("x", "new.example")
    ]


def test_notice_includes_all_stores_registered_since_previous_notice(warehouse, fill):
    for domain, age, announce in (
        ("a.test", 2, True),
        ("b.test", 1, False),
        ("c.test", 0, True),
    ):
        fill(STAGING, {"domain": domain})
        reconcile(warehouse, announce=announce, run_time=hours_ago(age))
    notices = values(warehouse.read(NEW_STORE_EVENTS), "domains")
    assert notices == [("a.test",), ("b.test", "c.test")]


def test_large_crawl_produces_single_notice(spark):
    new_df = spark.range(1_000_001).selectExpr(
        "'big' AS crawl_id", "string(id) AS domain"
    )
    notices = build_new_store_notices(new_df).selectExpr(
        "size(domains)", "store_count", "domains[2]"
    )
    assert rows(notices) == [(1_000_001, 1_000_001, "10")]


def test_merge_history_remaps_to_surviving_id_after_interruption(
    warehouse, fill, monkeypatch
):
    fill(
        STORES,
        {"store_id": "old", "domain": "a.example", "updated_at": hours_ago(3)},
        {"store_id": "new", "domain": "www.a.example", "updated_at": hours_ago(2)},
    )
    fill(
        WATCHED_STORES,
        *({"store_id": name} for name in ("old", "old", "new", "unknown", None)),
    )
    original_replace = Table.replace

    def replace_or_fail(table, *args):
        if table.layout.name == WATCHED_STORES.name:
            raise InterruptedError
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", replace_or_fail)
        merge_history(warehouse)
    fill(STORES, {"store_id": "newest", "domain": "A.example", "updated_at": NOW})
    assert [merge_history(warehouse).moved_rows for _ in range(2)] == [
        {WATCHED_STORES.name: 3},
        {},
    ]
    assert values(warehouse.read(WATCHED_STORES), "store_id") == [
        None,
        *["newest"] * 3,
        "unknown",
    ]
    assert rows(warehouse.read(RETIRED_IDS)) == [("new", "newest"), ("old", "newest")]


def test_merge_history_rewrites_only_partitions_with_retired_ids(
    warehouse, fill, monkeypatch
):
    fill(STORES, {"store_id": "old"}, {"store_id": "new", "updated_at": NOW})
    fetches = [("new", 0), ("old", 1), ("other", 1), ("other", 2)]
    fill(
        SNAPSHOTS,
        *({"store_id": s, "snapshot_date": days_ago(age)} for s, age in fetches),
    )
    before_df = warehouse.read(SNAPSHOTS)
    original_publish = Table._publish

    def publish_or_fail(table, commit):
        if commit.layout.name == SNAPSHOTS.name:
            raise InterruptedError
        original_publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", publish_or_fail)
        merge_history(warehouse)
    assert not get_rewritten_partitions(before_df, warehouse.read(SNAPSHOTS))
    assert merge_history(warehouse).moved_rows == {SNAPSHOTS.name: 1}
    assert get_rewritten_partitions(before_df, warehouse.read(SNAPSHOTS)) == {
        days_ago(1)
    }
    assert values(warehouse.read(SNAPSHOTS), "store_id") == [
        "new",
        "new",
        "other",
        "other",
    ]


@pytest.mark.parametrize(
    ("delete_by_id", "kept"),
    [(False, ["WWW.A.example", "b.example"]), (True, ["WWW.A.example"])],
)
def test_deduplication_keeps_latest_row(warehouse, fill, delete_by_id, kept):
    fill(
        STORES,
        {
            "store_id": "1",
            "domain": "a.example",
            "updated_at": hours_ago(1),
            "created_at": NOW,
        },
        {"store_id": "2", "domain": "WWW.A.example", "updated_at": NOW},
        {"store_id": "3", "domain": "A.example"},
        *[{"store_id": "4", "domain": "b.example"}] * 2,
    )
    for _ in range(2):
        assert dedupe_registry(warehouse, delete_by_id=delete_by_id) == DedupeReport(
            0, len(kept)
        )
        assert values(warehouse.read(STORES), "domain") == kept


def test_upsert_sightings_only_advances_last_seen_and_preserves_other_columns(
    warehouse, fill
):
    rated_layout = STORES.with_column("rating double")
    seen = {"late.example": NOW, "early.example": hours_ago(9), "never.example": None}
    fill(
        rated_layout,
        *({"domain": d, "last_seen_at": ts, "rating": 0.5} for d, ts in seen.items()),
    )
    fill(
        STAGING,
        *({"domain": d, "discovered_at": hours_ago(5)} for d in [*seen, "new.example"]),
    )
    reports = [upsert_sightings(warehouse, run_time=NOW) for _ in range(2)]
    assert [(report.inserted, report.updated) for report in reports] == [(1, 2), (0, 0)]
    assert rows(
        warehouse.read(STORES), "domain", "last_seen_at", "updated_at", "rating"
    ) == [
        ("early.example", hours_ago(5), NOW, 0.5),
        ("late.example", NOW, None, 0.5),
        ("never.example", hours_ago(5), NOW, 0.5),
        ("new.example", hours_ago(5), NOW, None),
    ]


def test_merge_status_uses_fetch_history_and_timestamps_only_changed_rows(
    warehouse, fill
):
    healthy = {"is_active": True, "last_http_status": 200, "consecutive_failures": 0}
    fill(
        STORES, *({"store_id": name, **healthy} for name in ("down", "unfetched", "up"))
    )
    fetches = [("down", 3, 200), ("down", 2, None), ("down", 1, 503), ("down", 1, 404)]
    fetches += [("up", 2, 500), ("up", 1, 200), ("up", 1, 500), ("unknown", 1, 200)]
    fill(
        SNAPSHOTS,
        *(
            {"store_id": s, "snapshot_date": days_ago(d), "http_status": h}
            for s, d, h in fetches
        ),
    )
    assert [merge_status(warehouse, run_time=NOW).updated for _ in range(2)] == [1, 0]
    assert rows(warehouse.read(STORES), "store_id", *healthy, "updated_at") == [
        ("down", False, 404, 2, NOW),
        ("unfetched", True, 200, 0, None),
        ("up", True, 200, 0, None),
    ]


def test_repair_queue_enqueues_each_missing_store_once_with_unique_id(warehouse, fill):
    store_ids = ("a", "a", "b", "queued", "fetched")
    active_stores = ({"store_id": name, "is_active": True} for name in store_ids)
    fill(STORES, *active_stores, {"store_id": "inactive"})
    fill(
        QUEUE, {"store_id": "queued", "snapshot_type": "new_store", "status": "failed"}
    )
    fill(SNAPSHOTS, {"store_id": "fetched"})
    assert [repair_queue(warehouse).items_queued for _ in range(2)] == [2, 0]
    assert values(warehouse.read(QUEUE), "store_id") == ["a", "b", "queued"]
    assert len(set(values(warehouse.read(QUEUE), "queue_id"))) == 3
