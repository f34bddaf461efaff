"""Test graph queries against reference implementations using breadth-first search and dense linear algebra."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsignal.operators.graph import connected_components, shortest_paths
from shopsignal.operators.walks import pagerank
from shopsignal.plans.accounts.risk import account_rings, blacklist_proximity
from shopsignal.plans.pages.navigation import (
    checkout_reach,
    page_click_depth,
    page_importance,
)
from shopsignal.sql import load_sql_definition
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

EDGE_SCHEMA = "source bigint, target bigint"


def multi_source_bfs(neighbours, origins) -> dict:
    """Map each reachable node to (distance, nearest origin), breaking ties by the smallest origin."""
    visited = frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        candidates = defaultdict(list)
        for node, (distance, origin) in frontier.items():
            for neighbour in neighbours[node]:
                candidates[neighbour].append((distance + 1, origin))
        frontier = {
            node: min(paths)
            for node, paths in candidates.items()
            if node not in visited
        }
        visited = visited | frontier
    return visited


def exact_pagerank(nodes, edges) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transition_matrix[node_index[source], node_index[target]] += 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / max(len(nodes), 1)),
    )
    return dict(zip(nodes, scores))


def _build_login_graph(shop: str):
    neighbours = defaultdict(set)
    login_query = "select user_id, ip from login_log where event_type <> 'fail' and user_id is not null and ip is not null"
    for user, ip in run_sql(shop, login_query):
        neighbours[user].add(ip)
        neighbours[ip].add(user)
    return neighbours


def _build_navigation_graph(shop: str):
    visits = run_sql(
        shop, f"select from_url, url from ({load_sql_definition('visited_pages')})"
    )
    return Counter(url for _, url in visits), [
        edge for edge in visits if edge[0] is not None
    ]


def test_account_rings(spark, any_shop):
    neighbours = _build_login_graph(any_shop)
    expected = {}
    for user in sorted(node for node in neighbours if isinstance(node, int)):
        if user not in expected:
            component = multi_source_bfs(neighbours, [user])
            members = [node for node in component if isinstance(node, int)]
            expected |= {
                member: (member, user, len(members), len(component) - len(members))
                for member in members
            }
    assert_same_rows(account_rings(spark, any_shop), expected.values())


def test_blacklist_proximity(spark, any_shop):
    blacklisted = {
        row[0] for row in run_sql(any_shop, load_sql_definition("blacklist_warnings"))
    }
    reachable = multi_source_bfs(_build_login_graph(any_shop), blacklisted)
    expected = [
        (node, distance // 2, origin)
        for node, (distance, origin) in reachable.items()
        if isinstance(node, int)
    ]
    assert_same_rows(blacklist_proximity(spark, any_shop), expected)


def test_page_importance(spark, any_shop):
    request_counts, edges = _build_navigation_graph(any_shop)
    scores = dict(page_importance(spark, any_shop).collect())
    assert scores == pytest.approx(
        exact_pagerank(list(request_counts), edges), rel=1e-3
    )
    assert not scores or sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_page_click_depth(spark, any_shop):
    request_counts, edges = _build_navigation_graph(any_shop)
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
        predecessors[target].add(source)
    depths = {
        url: distance
        for url, (distance, _) in multi_source_bfs(successors, ["/"]).items()
    }
    parents = {
        url: [parent for parent in predecessors[url] if depths.get(parent) == depth - 1]
        for url, depth in depths.items()
    }
    expected = [
        (url, depths.get(url), min(parents.get(url, []), default=None))
        for url in request_counts
    ]
    assert_same_rows(page_click_depth(spark, any_shop), expected)


def test_checkout_reach(spark, any_shop):
    request_counts, edges = _build_navigation_graph(any_shop)
    reach_probs = Counter({"/checkout": 1.0})
    for _ in range(10):
        reach_probs, previous_probs = Counter(), reach_probs
        for source, target in edges:
            reach_probs[source] += previous_probs[target] / request_counts[source]
        reach_probs["/checkout"] = 1.0
    result = checkout_reach(spark, any_shop).collect()
    assert {row.url: row.requests for row in result} == request_counts
    assert {row.url: row.reach for row in result} == pytest.approx(
        {url: reach_probs[url] for url in request_counts}
    )


def test_connected_components_on_long_chains_with_random_node_ids(spark):
    nodes = random.Random(1).sample(range(-50_000, 50_000), 5_000)
    chains = (nodes[:400], nodes[400:])
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0])
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(connected_components(make_df(spark, edges, EDGE_SCHEMA)), expected)


@pytest.mark.parametrize("seed, two_way", [(1, False), (2, True)])
def test_shortest_paths_on_chain_with_shortcut_edges(spark, seed, two_way):
    rng = random.Random(seed)
    edges = {(node, node + 1) for node in range(3000)} | {
        (5000, 5001),
        (5001, 5002),
        (5002, 5000),
    }
    edges |= {(rng.randint(0, 3010), rng.randint(0, 3010)) for _ in range(4)}
    edges |= {(target, source) for source, target in edges if two_way}
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    result = shortest_paths(
        make_df(spark, list(edges), EDGE_SCHEMA),
        make_df(spark, [(0,), (6,), (-1,)], "node bigint"),
    )
    assert_same_rows(
        result,
        [
            (node, *path)
            for node, path in multi_source_bfs(neighbours, [0, 6, -1]).items()
        ],
    )


def test_pagerank_with_spider_traps_dangling_and_isolated_nodes(spark):
    edges = [
        (0, 1),
        (0, 5),
        (0, 9),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 1),
        (5, 5),
        (6, 0),
        (7, 8),
        (8, 7),
    ]
    out_degree = Counter(source for source, _ in edges)
    weighted_edges = make_df(
        spark,
        [(*edge, 1 / out_degree[edge[0]]) for edge in edges],
        f"{EDGE_SCHEMA}, weight double",
    )
    scores = dict(
        collect_sorted_rows(pagerank(spark.range(11).toDF("node"), weighted_edges))
    )
    assert scores == pytest.approx(exact_pagerank(range(11), edges), rel=1e-3)
