"""Hand-built friendship lists with known answers for the literal and undirected counts."""

from __future__ import annotations

import pytest

from amity.operators import friendships as fr
from amity.operators import graph as g


def lists(spark, rows):
    return spark.createDataFrame(rows, "user_id long, friends array<string>")


def counts(df):
    return {(r.user_a, r.user_b): r.mutual_count for r in df.collect()}


# Made-up friendship lists. Each graph: rows, literal counts, median, pairs below the
# median, undirected counts.
GRAPHS = {
    "one_sided": (
        [(1, ["2", "3", "4", "5"]), (2, ["1", "3", "6", "5"])],
        {(1, 2): 2, (1, 3): 4, (1, 4): 4, (1, 5): 4, (2, 3): 4, (2, 5): 4, (2, 6): 4},
        4.0, {(1, 2): 2},
        {(1, 2): 2, (1, 3): 1, (1, 4): 0, (1, 5): 1, (2, 3): 1, (2, 5): 1, (2, 6): 0},
    ),
    "symmetric_with_friendless": (
        [(1, ["2", "3", "4", "5"]), (2, ["1", "3", "6", "5"]), (3, ["1", "2"]), (4, ["1"]),
         (5, ["1", "2"]), (6, ["2"]), (7, [""])],
        {(1, 2): 2, (1, 3): 1, (1, 4): 0, (1, 5): 1, (2, 3): 1, (2, 5): 1, (2, 6): 0},
        1.0, {(1, 4): 0, (2, 6): 0},
        {(1, 2): 2, (1, 3): 1, (1, 4): 0, (1, 5): 1, (2, 3): 1, (2, 5): 1, (2, 6): 0},
    ),
    "fractional_median": (
        [(1, ["2", "3", "10"]), (2, ["1", "3", "9"]), (3, ["1", "2"]), (9, ["2", "10"]),
         (10, ["1", "9"])],
        {(1, 2): 1, (1, 3): 1, (1, 10): 0, (2, 3): 1, (2, 9): 0, (9, 10): 0},
        0.5, {(1, 10): 0, (2, 9): 0, (9, 10): 0},
        {(1, 2): 1, (1, 3): 1, (1, 10): 0, (2, 3): 1, (2, 9): 0, (9, 10): 0},
    ),
    "dirty_tokens": (
        [(1, ["2", "2", "3", ""]), (2, ["1", "3", ""]), (3, ["1", " 2"]), (4, ["4", "5"]),
         (5, ["4"])],
        {(1, 2): 2, (1, 3): 0, (2, 3): 1, (4, 4): 2, (4, 5): 1},
        1.0, {(1, 3): 0},
        {(1, 2): 1, (1, 3): 1, (2, 3): 1, (4, 5): 0},
    ),
    "repeated_owner": (
        [(6, ["7", "8"]), (6, ["7", "9"]), (7, ["6", "8", "9"])],
        {(6, 7): 0, (6, 8): 2, (6, 9): 2, (7, 8): 3, (7, 9): 3},
        2.0, {(6, 7): 0},
        {(6, 7): 2, (6, 8): 1, (6, 9): 1, (7, 8): 1, (7, 9): 1},
    ),
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_literal_counts(spark, name):
    rows, literal, _, _, _ = GRAPHS[name]
    assert counts(fr.literal_mutual_counts(lists(spark, rows))) == literal


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_median_and_pairs_below(spark, name):
    rows, _, median, below, _ = GRAPHS[name]
    pair_counts = fr.literal_mutual_counts(lists(spark, rows))
    got = fr.median_count(pair_counts).first()
    assert got.median_count == median
    assert got.pair_count == len(GRAPHS[name][1])
    assert counts(fr.pairs_below_median(pair_counts)) == below


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_undirected_counts(spark, name):
    rows, _, _, _, undirected = GRAPHS[name]
    edges = g.friendship_edges(lists(spark, rows))
    assert counts(g.symmetric_mutual_counts(edges)) == undirected
    listed = {(r.user_a, r.user_b): (list(r.mutual_ids), r.mutual_count)
              for r in g.mutual_friend_lists(edges).collect()}
    assert {k: v[1] for k, v in listed.items()} == undirected
    assert all(len(ids) == n and ids == sorted(ids) for ids, n in listed.values())


def test_friendless_owner_only_gives_no_pairs(spark):
    df = lists(spark, [(7, [""])])
    pair_counts = fr.literal_mutual_counts(df)
    assert pair_counts.count() == 0
    assert fr.pairs_below_median(pair_counts).count() == 0
    row = fr.median_count(pair_counts).first()
    assert row.pair_count == 0 and row.median_count is None


def test_all_counts_equal_gives_nothing_below(spark):
    df = lists(spark, [(1, ["2"]), (2, ["1"])])
    assert fr.pairs_below_median(fr.literal_mutual_counts(df)).count() == 0


def test_hub_matches_naive_intersection(spark):
    # A hub listed by everyone but listing only a few of them back, plus a second
    # line of the hub and padded tokens: compare with a direct Python evaluation.
    rows = [(1, [str(i) for i in range(2, 8)] + ["", " 9"])]
    rows += [(1, ["2", "3", "30"])]
    rows += [(i, ["1", str(i + 1), str(i + 2), ""]) for i in range(2, 40)]
    rows += [(5, ["1", "5", "5"])]
    expected = {}
    occ = {}
    for idx, (owner, friends) in enumerate(rows):
        for t in friends:
            if t != "":
                f = int(t)
                occ.setdefault((min(owner, f), max(owner, f)), set()).add(idx)
    for pair, idxs in occ.items():
        sets = [set(rows[i][1]) for i in idxs]
        expected[pair] = len(set.intersection(*sets))
    assert counts(fr.literal_mutual_counts(lists(spark, rows))) == expected


def test_triangle_and_clustering_on_small_graph(spark):
    # Square 1-2-3-4 with diagonal 1-3 and a pendant 5 on 4.
    rows = [(1, ["2", "3", "4"]), (2, ["1", "3"]), (3, ["2", "4"]), (4, ["5"])]
    edges = g.friendship_edges(lists(spark, rows))
    tri = {r.user_id: r.triangles for r in g.triangle_counts(edges).collect()}
    assert tri == {1: 2, 2: 1, 3: 2, 4: 1, 5: 0}
    cc = {r.user_id: (r.degree, r.coefficient) for r in g.clustering_coefficients(edges).collect()}
    assert cc[1] == (3, pytest.approx(2 / 3))
    assert cc[5] == (1, None)


def test_adjacency_audits(spark):
    rows = [(1, ["2", "2", " 3", ""]), (1, ["4"]), (2, ["1"]), (3, ["3", "5"])]
    df = lists(spark, rows)
    one_sided = {(r.listed_by, r.listed_id, r.owner_has_row)
                 for r in g.one_sided_friendships(df).collect()}
    assert one_sided == {(1, 3, True), (1, 4, False), (3, 5, False)}
    anomalies = {r.user_id: tuple(r)[1:] for r in fr.friend_list_anomalies(df).collect()}
    assert anomalies == {1: (2, 1, 1, 1, 0), 3: (1, 0, 0, 0, 1)}
    adj = {r.user_id: (list(r.friends), r.degree) for r in g.symmetric_adjacency(df).collect()}
    assert adj[1] == ([2, 3, 4], 3)
    assert adj[5] == ([3], 1)
    dist = {r.degree: r.user_count for r in g.degree_distribution(df).collect()}
    assert sum(dist.values()) == 5
