"""Random dirty friendship lists: the Spark jobs against direct Python evaluation."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from amity.operators import friendships as fr
from amity.operators import graph as g

# Made-up lists: small ids, with empty, padded, repeated and self tokens and repeated owners.
token = st.one_of(st.integers(1, 9).map(str), st.integers(1, 9).map(lambda i: f" {i}"), st.just(""))
row = st.tuples(st.integers(1, 9), st.lists(token, min_size=0, max_size=6).map(lambda t: t or [""]))
graphs = st.lists(row, min_size=1, max_size=10)


def literal_expected(rows):
    occ = defaultdict(set)
    for idx, (owner, friends) in enumerate(rows):
        for t in friends:
            if t != "":
                f = int(t)
                occ[(min(owner, f), max(owner, f))].add(idx)
    return {pair: len(set.intersection(*[set(rows[i][1]) for i in idxs])) for pair, idxs in occ.items()}


def undirected_expected(rows):
    adj = defaultdict(set)
    for owner, friends in rows:
        for t in friends:
            if t != "" and int(t) != owner:
                adj[owner].add(int(t))
                adj[int(t)].add(owner)
    return {(a, b): len(adj[a] & adj[b]) for a in adj for b in adj[a] if a < b}


@settings(max_examples=6, deadline=None)
@given(graphs)
def test_literal_counts_match_python(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, friends array<string>")
    got = {(r.user_a, r.user_b): r.mutual_count for r in fr.literal_mutual_counts(df).collect()}
    assert got == literal_expected(rows)


@settings(max_examples=6, deadline=None)
@given(graphs)
def test_undirected_counts_and_triangles(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, friends array<string>")
    edges = g.friendship_edges(df)
    got = {(r.user_a, r.user_b): r.mutual_count for r in g.symmetric_mutual_counts(edges).collect()}
    expected = undirected_expected(rows)
    assert got == expected
    triangles = sum(r.triangles for r in g.triangle_counts(edges).collect())
    assert triangles == sum(expected.values())


edge_sets = st.sets(st.tuples(st.integers(1, 12), st.integers(1, 12)).filter(lambda e: e[0] != e[1]),
                    min_size=1, max_size=30)


@settings(max_examples=4, deadline=None)
@given(edge_sets)
def test_clean_symmetric_lists_agree_in_both_modes(spark, edges):
    # Made-up clean lists: every friendship listed by both sides, once, with no dirt.
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    rows = [(u, [str(v) for v in sorted(vs)]) for u, vs in adj.items()]
    df = spark.createDataFrame(rows, "user_id long, friends array<string>")
    literal = {(r.user_a, r.user_b): r.mutual_count for r in fr.literal_mutual_counts(df).collect()}
    undirected = {(r.user_a, r.user_b): r.mutual_count
                  for r in g.symmetric_mutual_counts(g.friendship_edges(df)).collect()}
    assert literal == undirected
    below = fr.pairs_below_median(fr.literal_mutual_counts(df)).count()
    assert below <= len(literal) / 2
