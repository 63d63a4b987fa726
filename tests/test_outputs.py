"""Delivered outputs: single text files, refusal to overwrite, atomic stored updates."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from amity.operators import friendships as fr
from amity.plans import outputs
from amity.plans import review_jobs
from amity.plans.ingest_jobs import mutual_counts_after_delivery
from amity.sources import landing
from amity.sources.sinks import number_rows
from amity.sources.store import VersionedTable
from amity.sources.tables import Tables


def _single_file(path):
    files = glob.glob(f"{path}/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        return fh.read().split("\n")[:-1]


def test_pair_export_round_trip(spark, sf001, workdir):
    out = str(workdir / "pairs")
    outputs.export_mutual_friend_counts(spark, sf001, out)
    lines = _single_file(out)
    expected = {f"{r.user_a},{r.user_b}\t{r.mutual_count}"
                for r in fr.literal_mutual_counts(Tables(spark, sf001).friend_lists).collect()}
    assert sorted(lines) == sorted(expected) and len(lines) == len(expected)
    with pytest.raises(AnalysisException):
        outputs.export_mutual_friend_counts(spark, sf001, out)


def test_reports_are_written_in_line_order(spark, sf001, workdir):
    for export, job in [(outputs.export_place_ratings, review_jobs.place_ratings_report),
                        (outputs.export_category_report, review_jobs.category_report),
                        (outputs.export_top_businesses, review_jobs.top_businesses_report),
                        (outputs.export_top_contributors, review_jobs.top_contributors_report)]:
        out = str(workdir / export.__name__)
        export(spark, sf001, out)
        expected = [r.line for r in job(spark, sf001).orderBy("line_no").collect()]
        assert _single_file(out) == expected


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = number_rows(df, ["v"], start=1).collect()
    assert sorted((r.line_no, r.v) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_versioned_store_is_atomic_and_rerun_stable(spark, sf001, workdir):
    store = str(workdir / "reviews_store")
    first = outputs.apply_review_delivery(spark, sf001, store)
    table = VersionedTable(spark, store)
    assert table.current_version() == 1
    v1 = sorted(tuple(r) for r in table.read().collect())
    assert len(v1) == first.count()
    outputs.apply_review_delivery(spark, sf001, store)
    assert table.current_version() == 2
    assert sorted(tuple(r) for r in table.read().collect()) == v1
    assert sorted(tuple(r) for r in table.read(1).collect()) == v1


def test_adjacency_delivery_replaces_owner_lists(spark, sf001, workdir):
    store = str(workdir / "adjacency")
    counts = outputs.apply_adjacency_delivery(spark, sf001, store)
    assert sorted(tuple(r) for r in counts.collect()) == \
        sorted(tuple(r) for r in mutual_counts_after_delivery(spark, sf001).collect())
    rerun = outputs.apply_adjacency_delivery(spark, sf001, store)
    assert rerun.count() == counts.count()


def test_month_export_replaces_only_written_months(spark, sf001, workdir):
    from amity.operators.versions import current_reviews
    current = current_reviews(Tables(spark, sf001).reviews)
    out = str(workdir / "by_month")
    summary = {r.created_month: r.review_count for r in outputs.export_reviews_by_month(current, out).collect()}
    assert sum(summary.values()) == current.count()
    first_month = min(summary)
    only_first = current.where(F.trunc(F.to_date("created_at"), "month") == F.lit(first_month))
    again = outputs.export_reviews_by_month(only_first, out).collect()
    assert [(r.created_month, r.review_count) for r in again] == [(first_month, summary[first_month])]
    assert spark.read.parquet(out).count() == current.count()


def test_ingest_outputs_cover_every_line(spark, sf001, workdir):
    out = str(workdir / "ingest")
    outputs.write_ingest(spark, sf001, out, "review")
    lines = Tables(spark, sf001).landing_lines.where("file_name = 'review.csv'").count()
    valid = spark.read.parquet(f"{out}/valid").count()
    bad = spark.read.parquet(f"{out}/quarantine")
    assert valid + bad.count() == lines
    assert set(bad.columns) == {"file_name", "line_no", "value", "reason"}


def test_text_files_load_into_tables(spark, sf001, workdir):
    # Lay the stored delivery lines out as the four text files, then load them back.
    lines = Tables(spark, sf001).landing_lines
    text_dir = workdir / "text"
    text_dir.mkdir()
    expected = {}
    for name in ("review.csv", "business.csv", "user.csv", "mutual.txt"):
        rows = [r.value for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        expected[name] = rows
        with open(text_dir / name, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(v.replace("\r", "") + "\n" for v in rows))
    out = str(workdir / "tables")
    summary = {r.file_name: (r.lines, r.rejected)
               for r in outputs.load_delivery_files(spark, str(text_dir), out).collect()}
    assert {k: v[0] for k, v in summary.items()} == {k: len(v) for k, v in expected.items()}
    landed = spark.read.parquet(f"{out}/landing_lines.parquet")
    for name, rows in expected.items():
        got = [r.value for r in landed.where(F.col("file_name") == name).orderBy("line_no").collect()]
        assert got == [v.replace("\r", "") for v in rows]
    from amity.plans.review_jobs import place_user_ratings
    place_user_ratings(spark, out).collect()
    stored = Tables(spark, out)
    valid = summary["review.csv"][0] - summary["review.csv"][1]
    assert stored.reviews.count() == valid


def test_refused_reports_leave_the_tables_as_they_were(spark, sf001, workdir):
    (workdir / "out" / "categories").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        outputs.deliver_and_report(spark, sf001, str(workdir / "out"), store=str(workdir / "store"))
    assert not (workdir / "store").exists()


def test_versions_keep_their_rejected_lines(spark, sf001, workdir):
    store = str(workdir / "businesses")
    outputs.apply_business_delivery(spark, sf001, store)
    expected = landing.parse_business_lines(Tables(spark, sf001).landing_lines).quarantine
    got = VersionedTable(spark, store).rejected()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
