import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from storescan.operators import graphs
from storescan.queries import stores
from storescan.queries.shared_sql import SITE_PAGES, canonicalize_domain, extract_domain
from tests.comparing import assert_rows_equal, components, rows, run_sql


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1000 + n, 1001 + n) for n in range(400)]
    edges += [(2999, 2000 + n) for n in range(300)] * 2 + [(5000, 5000)]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert_rows_equal(components_df, components(edges))


def test_star_graph_converges_in_one_iteration(spark):
    star_df = spark.range(1, 20_000).selectExpr("id AS a", "0L AS b")
    with patch.object(graphs, "_leaders", wraps=graphs._leaders) as leaders_spy:
        components_df = graphs.connected_components(star_df)
    assert rows(components_df.drop("node").distinct()) == [(0, 20_000)]
    assert leaders_spy.call_count == 1


def test_resolves_long_pointer_chains_and_detects_cycles(spark):
    pointers = {node: node + 1 for node in range(70)} | dict.fromkeys(
        range(200, 230), 5
    )
    pointers |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 103, 110: 111, 111: 110}

    def resolve_chain(start: int) -> tuple:
        path = [start]
        while path[-1] in pointers and len(path) <= len(pointers):
            path.append(pointers[path[-1]])
        has_cycle = path[-1] in pointers
        return (
            (start, None, None, True)
            if has_cycle
            else (start, path[-1], len(path) - 1, False)
        )

    pointers_df = spark.createDataFrame(pointers.items(), "node int, target int")
    assert_rows_equal(
        graphs.resolve_pointer_chains(pointers_df), map(resolve_chain, pointers)
    )


def solve_exact_pagerank(edges: list[tuple]) -> dict:
    """Compute exact PageRank by solving its linear system."""
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge})
    }
    transition = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        transition[node_index[target], node_index[source]] = 1
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    teleport = np.full(len(node_index), 0.15 / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(np.eye(len(node_index)) - 0.85 * transition, teleport),
        )
    )


def test_intermediate_checkpoints_are_cleaned_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "storescan.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    chain_df = spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    assert graphs.connected_components(chain_df).count() == 21
    assert graphs.resolve_pointer_chains(chain_df.toDF("node", "target")).count() == 20
    assert len(list(tmp_path.iterdir())) == 2


def test_pagerank_converges_with_cycles_hubs_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_PART", 3)
    edges = [(0, 1), (1, 0), (2, 3), (3, 4), (4, 2), (5, 6)]
    edges += [(n, 0) for n in range(10, 30)] + [(n, n + 1) for n in range(30, 40)]
    edges += [(9, n) for n in range(10, 30)]
    ranks_df = graphs.page_rank(spark.createDataFrame(edges, "source int, target int"))
    assert dict(rows(ranks_df, "node", "rank")) == pytest.approx(
        solve_exact_pagerank(edges), rel=1e-3
    )


def test_link_authority_matches_exact_pagerank_of_crawled_links(spark, data_dir):
    links_sql = f"""
        SELECT DISTINCT domain, {extract_domain("url")} AS target
        FROM (SELECT domain, unnest(link_urls) AS url FROM {SITE_PAGES})
        WHERE regexp_matches(url, '^https?://', 'i')"""
    edges = rows(
        run_sql(data_dir, f"SELECT * FROM ({links_sql}) WHERE domain <> target")
    )
    registered_domains = rows(
        run_sql(data_dir, f"SELECT {canonicalize_domain('domain')} FROM stores")
    )
    in_degrees = Counter(target for _, target in edges)

    actual = rows(stores.store_link_authority(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == pytest.approx(
        solve_exact_pagerank(edges), rel=1e-3
    )
    assert sum(row[1] for row in actual) == pytest.approx(1)
    for domain, _, linking_domains, is_registered in actual:
        assert (linking_domains, is_registered) == (
            in_degrees[domain],
            (domain,) in registered_domains,
        )
