"""Close friend groups, returning reviewers and delivery reports, checked without SQL."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from amity.operators.graph_iterative import close_friend_groups
from amity.operators.graph import friendship_edges
from amity.operators.versions import current_reviews
from amity.plans.outputs import deliver_and_report
from amity.plans.review_jobs import top_businesses_report
from amity.sources.tables import Tables


def peeled(edges: set, min_mutual: int) -> set:
    """Expected groups: drop friendships with too few common friends, one sweep at a time."""
    while True:
        friends = defaultdict(set)
        for a, b in edges:
            friends[a].add(b)
            friends[b].add(a)
        kept = {(a, b) for a, b in edges if len(friends[a] & friends[b]) >= min_mutual}
        if kept == edges:
            break
        edges = kept
    rows, seen = set(), set()
    for start in sorted(friends):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            new = friends[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        rows |= {(u, start, len(group), len(friends[u])) for u in group}
    return rows


@pytest.mark.parametrize("min_mutual", [1, 2, 3])
def test_close_friend_groups(spark, sf001, min_mutual):
    edges = friendship_edges(Tables(spark, sf001).friend_lists)
    expected = peeled({(r.user_a, r.user_b) for r in edges.collect()}, min_mutual)
    assert {tuple(r) for r in close_friend_groups(edges, min_mutual).collect()} == expected


def test_no_close_friends(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "user_a long, user_b long")
    assert close_friend_groups(edges).isEmpty()


def test_reports_after_delivery(spark, sf001, workdir):
    first = {tuple(r) for r in deliver_and_report(spark, sf001, f"{workdir}/a", store=f"{workdir}/t").collect()}
    again = {tuple(r) for r in deliver_and_report(spark, sf001, f"{workdir}/b", store=f"{workdir}/t").collect()}
    assert first == again
    header = top_businesses_report(spark, sf001).where("line_no = 1").first().line
    assert ("top_businesses", 1, header) in first
    for report in {r[0] for r in first}:
        lines = [line for _, line in sorted((n, line) for name, n, line in first if name == report)]
        assert [r.value for r in spark.read.text(f"{workdir}/a/{report}").collect()] == lines
    with pytest.raises(AnalysisException):
        deliver_and_report(spark, sf001, f"{workdir}/a", store=f"{workdir}/t")
