"""Physical plans: no per-row Python, pushed filters, pruned scans, top-k without a full sort."""

from __future__ import annotations

import contextlib
import io

import pytest

from amity.operators.friendships import literal_mutual_counts
from amity.plans import find_job

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
JVM_ONLY = ["mutual_friend_counts", "pairs_below_median", "place_user_ratings", "top_review_contributors",
            "category_reviewer_stats", "mutual_friend_counts_symmetric", "ingest_review_lines",
            "ingest_adjacency_lines", "current_reviews", "category_report", "place_ratings_report",
            "business_rank_in_category", "top_businesses_per_category", "user_category_affinity"]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(find_job(name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_place_filter_reaches_the_scan(spark, sf001):
    text = plan_text(find_job("businesses_in_place")(spark, sf001))
    assert "PushedFilters: [IsNotNull(full_address), StringContains(full_address,Pittsburgh)]" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(find_job("review_shares")(spark, sf001))
    assert "ReadSchema: struct<user_id:string>" in text


@pytest.mark.parametrize("name", ["top_review_contributors", "top_businesses_by_rating",
                                  "top_rated_with_min_reviews", "top_mutual_pairs"])
def test_top_k_uses_take_ordered(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan_text(find_job(name)(spark, sf001))


def test_rated_filter_reaches_the_review_scan(spark, sf001):
    text = plan_text(find_job("user_mean_ratings")(spark, sf001))
    assert "PushedFilters: [IsNotNull(stars)]" in text
    assert "ReadSchema: struct<user_id:string,stars:double>" in text


def test_category_join_is_salted(spark, sf001):
    import re
    text = plan_text(find_job("category_reviewer_stats")(spark, sf001))
    assert re.search(r"Left keys \[2\]: \[business_id#\d+, _salt#\d+\]", text)
    assert "pmod(xxhash64(business_id" in text


def test_probes_of_a_hub_are_split(spark):
    # Made-up graph: one hub and many members who list each other and the hub.
    n = 4000
    rows = [(0, [str(i) for i in range(1, n)])] + [(i, ["0", str(i % (n - 1) + 1)]) for i in range(1, n)]
    lists = spark.createDataFrame(rows, "user_id long, friends array<string>").repartition(8)
    lowered = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
               "spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
               "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in lowered}
    for key, value in lowered.items():
        spark.conf.set(key, value)
    try:
        counts = literal_mutual_counts(lists)
        counts.collect()
        plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert any("SortMergeJoin(skew=true)" in line for line in semi)


def test_pairs_of_short_lists_are_not_probed(spark):
    # Made-up graph: everyone lists the three next people and the three before.
    n = 60
    rows = [(i, [str((i + step) % n) for step in (-3, -2, -1, 1, 2, 3)]) for i in range(n)]
    counts = literal_mutual_counts(spark.createDataFrame(rows, "user_id long, friends array<string>"))
    assert counts.count() == 3 * n
    counts.collect()
    final = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "LeftSemi" not in final
