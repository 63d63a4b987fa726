"""Iterative graph jobs against direct Python computations on the same friendship lists."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from amity.operators import graph as g
from amity.operators import graph_iterative as gi
from amity.sources.tables import Tables


def python_graph(rows):
    """Nodes and undirected adjacency sets built directly from (owner, tokens) rows."""
    nodes, adj = set(), defaultdict(set)
    for owner, friends in rows:
        nodes.add(owner)
        for t in friends:
            if t != "":
                f = int(t)
                nodes.add(f)
                if f != owner:
                    adj[owner].add(f)
                    adj[f].add(owner)
    return nodes, adj


@pytest.fixture(scope="module")
def small(spark, data_root):
    lists = Tables(spark, str(data_root / "sf0.001")).friend_lists
    rows = [(r.user_id, list(r.friends)) for r in lists.collect()]
    return lists, python_graph(rows)


def test_components(small):
    lists, (nodes, adj) = small
    got = {r.user_id: (r.component_id, r.component_size)
           for r in gi.connected_components(g.graph_nodes(lists), g.friendship_edges(lists)).collect()}
    expected = {}
    for start in nodes:
        if start in expected:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for v in adj[queue.popleft()]:
                if v not in seen:
                    seen.add(v)
                    queue.append(v)
        for v in seen:
            expected[v] = (min(seen), len(seen))
    assert got == expected


def test_components_on_long_path(spark):
    # A path needs many label-propagation rounds; the star contraction needs few.
    n = 300
    rows = [(i, [str(i + 1)]) for i in range(1, n)] + [(1000, [""])]
    lists = spark.createDataFrame(rows, "user_id long, friends array<string>")
    got = {r.user_id: (r.component_id, r.component_size)
           for r in gi.connected_components(g.graph_nodes(lists), g.friendship_edges(lists)).collect()}
    assert got == {**{i: (1, n) for i in range(1, n + 1)}, 1000: (1000, 1)}


def test_pagerank_solves_the_linear_system(small):
    lists, (nodes, adj) = small
    got = {r.user_id: r.rank for r in gi.pagerank(g.graph_nodes(lists), g.friendship_edges(lists)).collect()}
    ids = sorted(nodes)
    index = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    m = np.zeros((n, n))
    for u in ids:
        if adj[u]:
            for v in adj[u]:
                m[index[v], index[u]] = 1.0 / len(adj[u])
        else:
            m[:, index[u]] = 1.0 / n
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in zip(ids, exact):
        if r > 1.0 / n:
            assert abs(got[v] - r) <= 1e-6 * r
        else:
            assert abs(got[v] - r) <= 1e-9


def test_pagerank_settles_a_star_in_few_rounds(spark, monkeypatch):
    # Between a centre and its leaves the rank swings back and forth, which plain power iteration damps slowest.
    edges = spark.createDataFrame([(0, i) for i in range(1, 21)], "user_a long, user_b long")
    nodes = spark.range(21).withColumnRenamed("id", "user_id")
    frame, rounds = type(nodes), []
    group = frame.groupBy
    monkeypatch.setattr(frame, "groupBy", lambda self, *keys: rounds.append(keys) or group(self, *keys))
    ranks = {r.user_id: r.rank for r in gi.pagerank(nodes, edges).collect()}
    leaf = (0.15 / 21 + 0.85 * 0.15 / 21 / 20) / (1 - 0.85 ** 2)
    assert abs(ranks[1] - leaf) <= 1e-9
    assert abs(ranks[0] - (1 - 20 * leaf)) <= 1e-6 * ranks[0]
    assert len(rounds) < 60


def test_hops(small):
    lists, (nodes, adj) = small
    got = {r.user_id: r.hops for r in gi.hops_from(g.graph_nodes(lists), g.friendship_edges(lists), 1).collect()}
    expected, queue = {1: 0}, deque([1])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in expected:
                expected[v] = expected[u] + 1
                queue.append(v)
    assert got == expected
    empty = gi.hops_from(g.graph_nodes(lists), g.friendship_edges(lists), -5).count()
    assert empty == 0


def test_core_numbers(small):
    lists, (nodes, adj) = small
    got = {r.user_id: r.core_number
           for r in gi.core_numbers(g.graph_nodes(lists), g.friendship_edges(lists)).collect()}
    # Batagelj-Zaversnik peeling.
    deg = {v: len(adj[v]) for v in nodes}
    core, remaining = {}, set(nodes)
    k = 0
    while remaining:
        v = min(remaining, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        remaining.remove(v)
        for u in adj[v]:
            if u in remaining:
                deg[u] -= 1
    assert got == core


def test_label_propagation_is_a_partition(small):
    lists, (nodes, adj) = small
    rows = gi.label_propagation(g.graph_nodes(lists), g.friendship_edges(lists)).collect()
    assert {r.user_id for r in rows} == nodes
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.community_id] += 1
    assert all(r.community_size == sizes[r.community_id] for r in rows)
    isolated = [v for v in nodes if not adj[v]]
    by_id = {r.user_id: r.community_id for r in rows}
    assert all(by_id[v] == v for v in isolated)


def jobs_along_a_chain(spark, algorithm):
    """How many Spark jobs ``algorithm`` needs for twelve people who are each friends with the next one."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 12)], "user_a long, user_b long")
    context, group = spark.sparkContext, f"chain-{algorithm.__name__}"
    context.setJobGroup(group, "friends in a chain")
    try:
        result = algorithm(spark.range(1, 13).withColumnRenamed("id", "user_id"), edges)
        return len(context.statusTracker().getJobIdsForGroup(group)), result
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_core_numbers_need_few_jobs_per_round(spark):
    jobs, result = jobs_along_a_chain(spark, gi.core_numbers)
    assert {r.core_number for r in result.collect()} == {1}
    assert jobs <= 50


def test_label_propagation_needs_few_jobs_per_round(spark):
    jobs, result = jobs_along_a_chain(spark, gi.label_propagation)
    assert {(r.community_id, r.community_size) for r in result.collect()} == {(1, 12)}
    assert jobs <= 200
