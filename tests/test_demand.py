"""Tests for best sellers and low stock, using synthetic catalogs and hand-computed results."""

import random

import pytest

from storescan.operators.demand import best_sellers, compute_stock_movements
from storescan.plans.derive import summarize_catalogs
from storescan.sources.schemas import PRODUCT_SUMMARY, PRODUCTS
from tests.building import TODAY, days_ago
from tests.comparing import get_final_plan, rows


def make_product_history(
    product_id: str, *snapshots: tuple[int, int | None, int | None]
) -> list[dict]:
    """Build a product's rows from (age in days, available variants, total variants) tuples."""
    columns = ("snapshot_date", "available_variants", "total_variants")
    dated_snapshots = ((days_ago(age), *stock) for age, *stock in snapshots)
    return [
        {"product_id": product_id, **dict(zip(columns, snapshot))}
        for snapshot in dated_snapshots
    ]


def test_stock_movements_ignore_added_and_removed_variants(table):
    product_rows = [
        *make_product_history(
            "busy", (9, 4, 4), (6, 1, 4), (3, 3, 4), (0, 2, 4), (0, 0, 4)
        ),
        *make_product_history("extended", (5, 1, 2), (0, 5, 6)),
        *make_product_history(
            "faulty", (5, 4, 4), (4, None, 4), (3, 9, 4), (2, -1, 4), (0, 3, 4)
        ),
        *make_product_history(
            "long ago", (40, 4, 4), (30, 2, 4), (29, 1, 4), (0, None, None)
        ),
        *make_product_history("unseen", (31, 4, 4), (0, 0, 4)),
        *make_product_history("withdrawn", (5, 6, 6), (0, 1, 2)),
    ]
    today_df = compute_stock_movements(table(PRODUCTS, *product_rows)).filter(
        f"snapshot_date = '{TODAY}'"
    )
    assert rows(today_df, "product_id", "sold_out", "restocked") == [
        ("busy", 4, 2),
        ("extended", 0, 0),
        ("faulty", 1, 0),
        ("long ago", 1, 0),
        ("unseen", 0, 0),
        ("withdrawn", 1, 0),
    ]


def test_summary_ranks_best_sellers_and_counts_low_stock(warehouse, table):
    product_rows = [
        *make_product_history("a", (2, 4, 4), (0, 3, 4)),
        *make_product_history("b", (2, 3, 4), (1, 4, 4), (0, 3, 4)),
        *make_product_history("c", (2, 4, 4), (0, 1, 4)),
        *make_product_history("d", (2, 0, 4), (0, 0, 4)),
    ]
    warehouse.table(PRODUCTS).append(table(PRODUCTS, *product_rows))
    summarize_catalogs(warehouse, sellers=2)
    best_sellers = (("c", None, None, None, 1), ("b", None, None, None, 2))
    summaries_df = warehouse.read(PRODUCT_SUMMARY)
    actual = rows(summaries_df, "snapshot_date", "low_stock_count", "best_sellers")
    assert actual == [
        (days_ago(2), 0, ()),
        (days_ago(1), 0, ()),
        (TODAY, 1, best_sellers),
    ]


def test_incremental_ranking_matches_full_ranking(table):
    rng = random.Random(2)
    product_ages = ((n, age) for n in range(40) for age in rng.sample(range(30), 12))
    product_rows = [
        row
        for n, age in product_ages
        for row in make_product_history(str(n), (age, rng.randrange(7), 6))
    ]
    products_df = table(PRODUCTS, *product_rows)
    since = days_ago(8)
    expected_df = best_sellers(products_df, 3, days=5).filter(
        f"snapshot_date >= '{since}'"
    )
    assert (
        rows(best_sellers(products_df, 3, days=5, since=since))
        == rows(expected_df)
        != []
    )


def test_ranking_applies_partial_window_limit_before_shuffle(table):
    plan = get_final_plan(
        best_sellers(
            table(PRODUCTS, *make_product_history("a", (1, 2, 2), (0, 1, 2))), count=1
        )
    )
    assert "row_number(), 1, Partial" in plan


def test_rejects_zero_day_window(table):
    with pytest.raises(ValueError, match="at least one"):
        best_sellers(table(PRODUCTS), days=0)
