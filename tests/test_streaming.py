"""Streaming jobs: stopped and resumed over growing input, they end in the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from amity.functions.timeparts import utc_date
from amity.operators import reviews as rv
from amity.operators import versions as vs
from amity.sources import landing
from amity.sources.store import VersionedTable
from amity.sources.tables import Tables
from amity.streaming import reviews as st


@pytest.fixture(scope="module")
def chunks(spark, data_root):
    """The sf0.001 reviews cut into four loaded_at-ordered slices."""
    reviews = Tables(spark, str(data_root / "sf0.001")).reviews
    ordered = reviews.withColumn("_q", F.ntile(4).over(Window.orderBy("loaded_at", "review_id")))
    parts = [ordered.where(F.col("_q") == i).drop("_q").cache() for i in range(1, 5)]
    return reviews, parts


def _deliver(parts, folder, upto):
    for i, part in enumerate(parts[:upto]):
        path = folder / f"part{i}"
        if not path.exists():
            part.coalesce(1).write.parquet(str(path))


def _stream(spark, folder):
    return st.review_stream(spark, str(folder / "part*"), files_per_batch=1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_reviews_survive_restarts(spark, chunks, workdir):
    reviews, parts = chunks
    src, table, ckpt = workdir / "src", str(workdir / "table"), str(workdir / "ckpt")
    for upto in (1, 3, 4, 4):
        _deliver(parts, src, upto)
        st.run_current_reviews(_stream(spark, src), table, ckpt)
    assert _rows(st.read_current_reviews(spark, table)) == _rows(vs.current_reviews(reviews))


def test_running_shares_do_not_double_count(spark, chunks, workdir):
    reviews, parts = chunks
    src, table, ckpt = workdir / "src", str(workdir / "table"), str(workdir / "ckpt")
    for upto in (2, 2, 4):
        _deliver(parts, src, upto)
        st.run_review_counts(_stream(spark, src), table, ckpt)
    got = {r.user_id: (r.review_count, round(r.contribution_pct, 9))
           for r in st.read_review_shares(spark, table).collect()}
    exact = {r.user_id: (r.review_count, round(r.contribution_pct, 9))
             for r in rv.review_shares(reviews).collect()}
    assert got == exact


def test_category_stats_match_batch(spark, chunks, workdir, data_root):
    reviews, parts = chunks
    businesses = Tables(spark, str(data_root / "sf0.001")).businesses
    src, table, ckpt = workdir / "src", str(workdir / "table"), str(workdir / "ckpt")
    for upto in (1, 4):
        _deliver(parts, src, upto)
        st.run_category_pairs(_stream(spark, src), businesses, table, ckpt)
    assert _rows(st.read_category_stats(spark, table)) == _rows(rv.category_reviewer_stats(businesses, reviews))


def test_alerts_and_dedupe_are_exactly_once(spark, chunks, workdir):
    reviews, parts = chunks
    src = workdir / "src"
    for upto in (2, 4, 4):
        _deliver(parts, src, upto)
        st.run_late_review_alerts(_stream(spark, src), str(workdir / "alerts"), str(workdir / "ck1"))
        st.run_dedupe_review_rows(_stream(spark, src), str(workdir / "dedupe"), str(workdir / "ck2"))
    assert _rows(spark.read.parquet(str(workdir / "alerts"))) == _rows(vs.late_reviews(reviews))
    assert _rows(spark.read.parquet(str(workdir / "dedupe"))) == _rows(reviews.distinct())


def test_daily_counts_bounds(spark, chunks, workdir):
    reviews, parts = chunks
    src = workdir / "src"
    for upto in (1, 2, 3, 4):
        _deliver(parts, src, upto)
        st.run_daily_business_counts(_stream(spark, src), str(workdir / "daily"), str(workdir / "ck"))
    rows = st.read_daily_business_counts(spark, str(workdir / "daily"), str(workdir / "ck")).collect()
    got = {(r.business_id, r.day): r.review_count for r in rows}
    assert len(got) == len(rows)
    every = {(r.business_id, r.day): r["count"] for r in
             reviews.groupBy("business_id", utc_date("created_at").alias("day")).count().collect()}
    assert set(got) <= set(every)
    assert all(got[k] <= every[k] for k in got)
    # Rows of the first slice are never late relative to rows loaded before them.
    first = {(r.business_id, r.day): r["count"] for r in
             parts[0].groupBy("business_id", utc_date("created_at").alias("day")).count().collect()}
    assert all(got.get(k, 0) >= n for k, n in first.items())


def test_landing_ingest_stream(spark, data_root, workdir):
    landing_lines = Tables(spark, str(data_root / "sf0.001")).landing_lines
    src = workdir / "src"
    landing_lines.where("file_name = 'review.csv'").repartition(3).write.parquet(str(src / "a"))
    landing_lines.where("file_name <> 'review.csv'").write.parquet(str(src / "b"))
    for _ in range(2):
        st.run_landing_ingest(st.landing_stream(spark, str(src / "*"), files_per_batch=2),
                              str(workdir / "valid"), str(workdir / "bad"), str(workdir / "ck"))
    parsed = landing.parse_review_lines(landing_lines)
    assert _rows(spark.read.parquet(str(workdir / "valid"))) == _rows(parsed.valid)
    assert _rows(spark.read.parquet(str(workdir / "bad"))) == _rows(parsed.quarantine)


def test_snapshots_fold_batches(spark, chunks, workdir):
    reviews, parts = chunks
    src, table, ckpt = workdir / "src", str(workdir / "table"), str(workdir / "ckpt")
    _deliver(parts, src, 2)
    st.run_review_counts(_stream(spark, src), table, ckpt)
    first = st.write_snapshot(spark, table, str(workdir / "snap1"), st.latest_counts)
    _deliver(parts, src, 3)
    st.run_review_counts(_stream(spark, src), table, ckpt)
    second = st.write_snapshot(spark, table, str(workdir / "snap2"), st.latest_counts,
                               previous=str(workdir / "snap1"))
    _deliver(parts, src, 4)
    st.run_review_counts(_stream(spark, src), table, ckpt)
    assert second > first
    got = _rows(st.read_review_shares(spark, table, str(workdir / "snap2")))
    assert got == _rows(rv.review_shares(reviews))
    assert got == _rows(st.read_review_shares(spark, table))


def test_streamed_table_holds_one_row_per_review(spark, chunks, workdir):
    _, parts = chunks
    src, table = workdir / "src", str(workdir / "table")
    for upto in (2, 4):
        _deliver(parts, src, upto)
        st.run_current_reviews(_stream(spark, src), table, str(workdir / "ckpt"))
        rows = VersionedTable(spark, table).read()
        assert rows.count() == rows.select("review_id").distinct().count() > 0
