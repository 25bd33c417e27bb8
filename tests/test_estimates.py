"""Tests that sketch-based estimates stay within their stated error bounds."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from storescan.operators.crawl_reports import estimate_crawl_coverage
from storescan.operators.products import QUANTILES, estimate_price_quantiles
from storescan.queries import crawl, products
from storescan.queries.crawl_sql import MANIFEST_PATHS
from storescan.queries.shared_sql import filter_latest_date, extract_domain
from storescan.sources.schemas import CRAWL_MANIFEST, PRODUCTS
from tests.comparing import rows, run_sql


def test_crawl_coverage_approximates_exact_counts(spark, data_dir):
    exact_sql = f"""
        SELECT crawl, count(*), count(DISTINCT target_uri),
            count(DISTINCT {extract_domain("target_uri")})
        FROM (SELECT DISTINCT unnest([crawl_id, NULL]) AS crawl, path FROM ({MANIFEST_PATHS}))
        JOIN wat_records ON file_path = path WHERE rec_type = 'metadata' GROUP BY crawl"""
    expected = rows(run_sql(data_dir, exact_sql))
    actual = rows(crawl.approx_crawl_reach(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)


def test_total_coverage_deduplicates_shared_archives_and_urls(spark, table):
    records_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS file_path",
        "'metadata' AS rec_type",
        "format_string('https://s%d.example/%d', id div 8, id div 2) AS target_uri",
    )
    manifest_entries = [("a", "0"), ("a", "0"), ("b", "0"), ("b", "1"), ("c", "absent")]
    manifest_df = table(
        CRAWL_MANIFEST, *({"crawl_id": c, "line": line} for c, line in manifest_entries)
    )
    actual = rows(estimate_crawl_coverage(manifest_df, records_df))
    assert [row[:2] for row in actual] == [
        (None, 200_000),
        ("a", 100_000),
        ("b", 200_000),
    ]
    for row in actual:
        assert row[2:] == pytest.approx((100_000, 25_000), rel=0.03)


def assert_within_rank_error(estimates, sorted_prices) -> None:
    for estimate, quantile in zip(estimates, QUANTILES.values(), strict=True):
        ranks = [
            rank
            for rank, price in enumerate(sorted_prices, start=1)
            if price == estimate
        ]
        assert (
            min(abs(rank - quantile * len(sorted_prices)) for rank in ranks)
            <= 0.002 * len(sorted_prices) + 1
        )


def test_price_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(currency, ''), coalesce(lower(trim(product_type, ' ')), ''), count(*),
            list(price_min ORDER BY price_min)
        FROM {filter_latest_date("store_products_full")} WHERE NOT isnan(price_min) GROUP BY 1, 2"""
    expected = rows(run_sql(data_dir, exact_sql))
    actual = rows(products.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, (*_, prices) in zip(actual, expected):
        assert_within_rank_error(row[3:], prices)


def test_price_quantiles_stay_accurate_when_group_exceeds_sketch_size(table):
    price_col = explode(sequence(lit(1), lit(100_000)).cast("array<double>"))
    products_df = table(PRODUCTS, {}).withColumn("price_min", price_col)
    (row,) = rows(estimate_price_quantiles(products_df.repartition(8)))
    assert_within_rank_error(row[3:], range(1, 100_001))
