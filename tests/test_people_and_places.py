"""Fair ratings, forecasts, common visits, friend distances and alerts against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from amity.operators.fair_ratings import adjusted_business_ratings
from amity.operators.forecast import business_review_forecast
from amity.operators.graph import friendship_edges
from amity.operators.reviews import business_categories
from amity.operators.versions import current_reviews
from amity.operators.visits import categories_visited_together
from amity.sources.tables import Tables
from amity.streaming import reviews as st
from amity.streaming.alerts import run_rating_drop_alerts

REVIEW = "review_id string, user_id string, business_id string, stars double, created_at timestamp, loaded_at timestamp"


def test_adjusted_ratings_solve_the_whole_system(spark, sf001):
    current = current_reviews(Tables(spark, sf001).reviews)
    rows = [r for r in current.collect() if r.stars is not None and 1 <= r.stars <= 5]
    business = {b: k for k, b in enumerate(sorted({r.business_id for r in rows}))}
    user = {u: len(business) + k for k, u in enumerate(sorted({r.user_id for r in rows}))}
    design = np.zeros((len(rows), len(business) + len(user)))
    for k, r in enumerate(rows):
        design[k, business[r.business_id]] = design[k, user[r.user_id]] = 1
    stars = np.array([r.stars for r in rows])
    solved = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    got = {r.business_id: r for r in adjusted_business_ratings(current).collect()}
    assert set(got) == set(business)
    for b, k in business.items():
        own = stars[design[:, k] > 0]
        assert got[b].review_count == len(own) and got[b].avg_rating == pytest.approx(own.mean())
        assert got[b].adjusted_rating == pytest.approx(stars.mean() + solved[k], rel=1e-7)


def test_forecast_uses_the_past_and_beats_repeating_it(spark, sf01):
    reviews = Tables(spark, sf01).reviews
    rows = business_review_forecast(reviews).collect()
    cutoff = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    known = reviews.where((reviews.created_at < cutoff) & (reviews.loaded_at < cutoff))
    assert len(rows) == 3 * known.select("business_id").distinct().count()
    assert {r.month for r in rows} == {dt.date(2025, m, 1) for m in (10, 11, 12)}
    september = Counter(r.business_id for r in current_reviews(reviews).where(
        "created_at >= timestamp'2025-09-01 00:00:00Z' and created_at < timestamp'2025-10-01 00:00:00Z'").collect())
    errors = sum((r.predicted_reviews - r.actual_reviews) ** 2 for r in rows)
    assert errors <= 0.7 * sum((september[r.business_id] - r.actual_reviews) ** 2 for r in rows)
    forecast = {(r.business_id, r.month): r.predicted_reviews for r in business_review_forecast(known).collect()}
    assert forecast == {(r.business_id, r.month): pytest.approx(r.predicted_reviews) for r in rows}


def test_sets_of_categories_match_counting_every_set(spark, sf001):
    t = Tables(spark, sf001)
    current = current_reviews(t.reviews)
    carried = defaultdict(set)
    for row in business_categories(t.businesses).collect():
        carried[row.business_id].add(row.category)
    visited = defaultdict(set)
    for row in current.collect():
        visited[row.user_id] |= carried[row.business_id]
    baskets = [v for v in visited.values() if v]
    common = {c for c, n in Counter(c for b in baskets for c in b).items() if 10 * n >= len(baskets)}
    alone = Counter(c for b in baskets for c in b)
    counts = Counter(s for b in baskets for k in (2, 3) for s in combinations(sorted(b & common), k))
    expected = {(", ".join(s), len(s), n) for s, n in counts.items() if 10 * n >= len(baskets)}
    rows = categories_visited_together(t.businesses, current, min_percent=10).collect()
    assert {(r.categories, r.set_size, r.reviewer_count) for r in rows if r.set_size <= 3} == expected
    lifts = {", ".join(s): n / len(baskets) / np.prod([alone[c] / len(baskets) for c in s]) for s, n in counts.items()}
    assert all(r.lift == pytest.approx(lifts[r.categories]) for r in rows if r.set_size <= 3)


def distances(edges: list[tuple[int, int]]) -> list[int]:
    """Unordered pairs within 1, 2, ... hops."""
    friends = defaultdict(set)
    for a, b in edges:
        friends[a].add(b)
        friends[b].add(a)
    found = Counter()
    for start in friends:
        seen, front, hops = {start}, {start}, 0
        while front := {v for u in front for v in friends[u]} - seen:
            hops += 1
            seen |= front
            found[hops] += len(front)
    return [sum(n for h, n in found.items() if h <= upto) // 2 for upto in range(1, len(found) + 1)]


def test_alerts_survive_restarts(spark, workdir):
    rng, start = random.Random(2), dt.datetime(2025, 1, 1)
    rows, expected = [], set()
    for business in ("a", "b", "c"):
        stars, alarm = [], False
        for k in range(120):
            bad = 30 <= k < 45 or 90 <= k < 100
            stars.append(rng.choice([1.0, 2.0] if bad else [2.0, 4.0, 5.0, 5.0]))
            at = start + dt.timedelta(hours=k // 2)  # two ratings share each time
            rows.append((f"{business}{k:03}", "u", business, stars[-1], at, at))
            recent, earlier = stars[-10:], stars[:-10]
            now = (sum(s <= 2 for s in recent) >= 6 and len(earlier) >= 10
                   and 3 * sum(s <= 2 for s in earlier) < len(earlier))
            if now and not alarm:
                expected.add((business, f"{business}{k:03}", np.mean(recent), np.mean(earlier)))
            alarm = now
    assert len(expected) > 3
    source, table, checkpoint = workdir / "source", str(workdir / "alerts"), str(workdir / "checkpoint")
    for number, (low, high) in enumerate([(0, 37), (37, 93), (93, 120)]):
        part = [r for r in rows if low <= int(r[0][1:]) < high]
        rng.shuffle(part)
        spark.createDataFrame([*part, part[0]], REVIEW).coalesce(1).write.parquet(str(source / str(number)))
        for _ in range(2):  # the second run finds nothing new
            run_rating_drop_alerts(st.review_stream(spark, str(source / "*")), table, checkpoint)
    got = {(r.business_id, r.review_id, r.recent_avg, r.earlier_avg) for r in spark.read.parquet(table).collect()}
    assert {g[:2] for g in got} == {e[:2] for e in expected}
    assert [g[2:] for g in sorted(got)] == [pytest.approx(e[2:]) for e in sorted(expected)]
