"""Jobs that deliver their results: text files, tables and atomic stored updates.

These functions take explicit input and output locations and perform the
write; the ``(spark, tables_dir)`` jobs in the sibling modules return the same
results as DataFrames without writing.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.timeparts import utc_month
from amity.operators import friendships as fr
from amity.operators import graph as g
from amity.operators import reports
from amity.operators import reviews as rv
from amity.operators import versions as vs
from amity.plans.ingest_jobs import updated_friend_lists
from amity.session import stored
from amity.sources import landing
from amity.sources.delimited import read_delimited_files
from amity.sources.sinks import number_rows, refuse_existing, write_single_text_file
from amity.sources.store import VersionedTable
from amity.sources.tables import Tables


# --- single text files ----------------------------------------------------------

def export_mutual_friend_counts(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write every listed pair as ``a,b<TAB>count`` into one text file at ``output``."""
    counts = fr.literal_mutual_counts(Tables(spark, tables_dir).friend_lists)
    write_single_text_file(fr.pair_lines(counts), output)


def export_pairs_below_median(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the pairs below the exact median count as ``a,b<TAB>count`` lines."""
    counts = stored(fr.literal_mutual_counts(Tables(spark, tables_dir).friend_lists))
    write_single_text_file(fr.pair_lines(fr.pairs_below_median(counts)), output)


def _write_report(report: DataFrame, output: str) -> None:
    write_single_text_file(report, output, order_by=["line_no"])


def export_place_ratings(spark: SparkSession, tables_dir: str, output: str,
                         place: str = rv.DEFAULT_PLACE) -> None:
    """Write the place-ratings report (header, then one line per reviewer row)."""
    t = Tables(spark, tables_dir)
    _write_report(reports.place_ratings_report(
        rv.place_user_ratings(t.businesses, t.reviews, t.reviewers, place)), output)


def export_top_businesses(spark: SparkSession, tables_dir: str, output: str, k: int = 10) -> None:
    """Write the top-businesses report."""
    t = Tables(spark, tables_dir)
    _write_report(reports.top_businesses_report(rv.top_businesses_by_rating(t.businesses, t.reviews, k), k),
                  output)


def export_top_contributors(spark: SparkSession, tables_dir: str, output: str, k: int = 10) -> None:
    """Write the top-contributors report."""
    t = Tables(spark, tables_dir)
    _write_report(reports.top_contributors_report(rv.top_review_contributors(t.reviews, t.reviewers, k), k),
                  output)


def export_category_report(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the category report."""
    t = Tables(spark, tables_dir)
    _write_report(reports.category_report(rv.category_reviewer_stats(t.businesses, t.reviews)), output)


# --- tables -----------------------------------------------------------------------

def write_ingest(spark: SparkSession, tables_dir: str, output: str, kind: str) -> None:
    """Parse one delivered file (``review``, ``business``, ``user`` or ``mutual``).

    Valid rows go to ``<output>/valid`` and quarantined lines (line number, raw
    text, reason) to ``<output>/quarantine``. Both are projections of one
    tagged scan, so every input line lands in exactly one of them.
    """
    parsers = {"review": landing.parse_review_lines, "business": landing.parse_business_lines,
               "user": landing.parse_reviewer_lines, "mutual": landing.parse_adjacency_lines}
    parsed = parsers[kind](Tables(spark, tables_dir).landing_lines)
    parsed.valid.write.mode("errorifexists").parquet(f"{output}/valid")
    parsed.quarantine.write.mode("errorifexists").parquet(f"{output}/quarantine")


def write_current_reviews(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the current review versions as a table whose files are sorted by ``review_id``."""
    current = vs.current_reviews(Tables(spark, tables_dir).reviews)
    (current.repartition("review_id").sortWithinPartitions("review_id")
     .write.mode("errorifexists").parquet(output))


def write_symmetric_adjacency(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the clean undirected adjacency lists as a table."""
    g.symmetric_adjacency(Tables(spark, tables_dir).friend_lists) \
        .write.mode("errorifexists").parquet(output)


def write_reviews_by_month(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Write the current reviews by month to ``output``; months that it already holds are replaced."""
    return export_reviews_by_month(vs.current_reviews(Tables(spark, tables_dir).reviews), output)


def write_delimited_files(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Write the delivered ``::``-separated files as typed tables under ``output``."""
    return read_delimited_files(Tables(spark, tables_dir).landing_lines, output)


def export_reviews_by_month(current: DataFrame, output: str) -> DataFrame:
    """Write current reviews partitioned by ``created_month``; return the per-month summary.

    Only the months present in ``current`` are replaced (dynamic partition
    overwrite), so a rerun with the same rows leaves the table as it was and
    other months keep their files. Rows are first rebalanced by month, so that a month has
    few files and a large one is still written by several tasks.
    """
    spark = current.sparkSession
    rows = current.withColumn("created_month", utc_month("created_at"))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (rows.hint("rebalance", F.col("created_month"))
         .write.mode("overwrite").partitionBy("created_month").parquet(output))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    written = spark.read.parquet(output)
    months = rows.select("created_month").distinct()
    return (written.join(months, "created_month", "left_semi")
            .groupBy("created_month")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.min("loaded_at").alias("min_loaded_at"),
                 F.max("loaded_at").alias("max_loaded_at")))


# --- atomic stored updates -------------------------------------------------------------

def apply_review_delivery(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Merge the delivered review lines into the stored review table and commit a version.

    The first run starts from the current versions of ``reviews``; later runs
    start from the stored table, so rerunning a delivery leaves it unchanged.
    Quarantined lines are stored with the version.
    """
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, store)
    parsed = landing.parse_review_lines(t.landing_lines)
    target = table.read()
    if target is None:
        merged = vs.upsert_reviews(t.reviews, parsed.valid)
    else:
        cols = ["user_id", "business_id", "stars"]
        source = vs.latest_by_key(parsed.valid, "review_id", "line_no", cols)
        merged = vs.merge_delivery(target.select("review_id", *cols), source, "review_id", cols)
    table.commit(merged.select("review_id", "user_id", "business_id", "stars"), parsed.quarantine)
    return merged


def apply_business_delivery(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Merge delivered business lines into the stored one-row-per-id business table."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, store)
    parsed = landing.parse_business_lines(t.landing_lines)
    target = table.read()
    base = t.businesses if target is None else target
    merged = vs.upsert_businesses(base, parsed.valid)
    table.commit(merged.select("business_id", "full_address", "categories_raw"), parsed.quarantine)
    return merged


def apply_reviewer_delivery(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Merge delivered user lines into the stored one-row-per-id reviewer table."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, store)
    parsed = landing.parse_reviewer_lines(t.landing_lines)
    target = table.read()
    base = t.reviewers if target is None else target
    merged = vs.upsert_reviewers(base, parsed.valid)
    table.commit(merged.select("user_id", "name", "url"), parsed.quarantine)
    return merged


def apply_adjacency_delivery(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Replace delivered owners' lists in the stored adjacency table; return new mutual counts."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, store)
    parsed = landing.parse_adjacency_lines(t.landing_lines)
    target = table.read()
    base = t.friend_lists if target is None else target
    updated = updated_friend_lists(base, parsed.valid)
    version = table.commit(updated.select("user_id", "friends"), parsed.quarantine)
    return g.symmetric_mutual_counts(g.friendship_edges(table.read(version)))


def load_delivery_files(spark: SparkSession, text_dir: str, output: str) -> DataFrame:
    """Parse the four delivered text files into the stored tables under ``output``.

    Writes ``businesses``, ``reviews``, ``reviewers`` and ``friend_lists`` (the
    valid rows) plus ``landing_lines`` and a
    ``quarantine`` of every rejected line with its reason, so every job can run
    on ``output`` afterwards. Returns the per-file counts of valid and rejected lines.
    """
    from amity.sources.tables import table_path
    from amity.sources.text import read_delivery_files

    lines = read_delivery_files(spark, text_dir)
    lines.write.mode("errorifexists").parquet(table_path(output, "landing_lines"))
    landed = spark.read.parquet(table_path(output, "landing_lines"))
    reviews = landing.parse_review_lines(landed)
    businesses = landing.parse_business_lines(landed)
    reviewers = landing.parse_reviewer_lines(landed)
    adjacency = landing.parse_adjacency_lines(landed)
    # The files carry no times: lines count as written and loaded now, a microsecond apart in line
    # order, so that the last line of a review is its current version.
    now = int(time.time() * 1_000_000)
    moment = F.timestamp_micros(F.lit(now) + F.col("line_no"))
    reviews.valid.select("review_id", "user_id", "business_id", "stars",
                         moment.alias("created_at"), moment.alias("loaded_at")) \
        .write.mode("errorifexists").parquet(table_path(output, "reviews"))
    businesses.valid.select("business_id", "full_address", "categories_raw") \
        .write.mode("errorifexists").parquet(table_path(output, "businesses"))
    reviewers.valid.select("user_id", "name", "url") \
        .write.mode("errorifexists").parquet(table_path(output, "reviewers"))
    adjacency.valid.select("user_id", "friends") \
        .write.mode("errorifexists").parquet(table_path(output, "friend_lists"))
    rejected = (reviews.quarantine.unionByName(businesses.quarantine)
                .unionByName(reviewers.quarantine).unionByName(adjacency.quarantine))
    rejected.write.mode("errorifexists").parquet(f"{output.rstrip('/')}/quarantine")
    bad = spark.read.parquet(f"{output.rstrip('/')}/quarantine")
    return (landed.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
            .join(bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected")), "file_name", "left")
            .select("file_name", "lines", F.coalesce("rejected", F.lit(0)).alias("rejected")))


REPORTS = ["place_ratings", "top_businesses", "top_contributors", "categories", "mutual_friends", "below_median"]


def deliver_and_report(spark: SparkSession, tables_dir: str, output: str, store: str | None = None) -> DataFrame:
    """Apply the delivery to all four stored tables and write the six reports from them.

    Each table in ``store`` (default: ``<output>/tables``) gains one whole version, with its quarantined
    lines beside it, and a repeated delivery changes nothing. Each report becomes one text file,
    ``<output>/<report>``. If one exists, nothing is changed. Returns their lines as ``report, line_no, line``.
    """
    store = store or f"{output}/tables"
    refuse_existing(spark, [f"{output}/{name}" for name in REPORTS])
    for name, apply in (("reviews", apply_review_delivery), ("businesses", apply_business_delivery),
                        ("reviewers", apply_reviewer_delivery), ("friend_lists", apply_adjacency_delivery)):
        apply(spark, tables_dir, f"{store}/{name}")
    reviews, businesses, reviewers, friend_lists = (
        VersionedTable(spark, f"{store}/{name}").read()
        for name in ("reviews", "businesses", "reviewers", "friend_lists"))
    counts = stored(fr.literal_mutual_counts(friend_lists))

    def pair_report(pairs: DataFrame) -> DataFrame:
        numbered = number_rows(pairs, ["user_a", "user_b"])
        return numbered.select("line_no", fr.pair_line().alias("line"))

    lines = dict(zip(REPORTS, (
        reports.place_ratings_report(rv.place_user_ratings(businesses, reviews, reviewers)),
        reports.top_businesses_report(rv.top_businesses_by_rating(businesses, reviews)),
        reports.top_contributors_report(rv.top_review_contributors(reviews, reviewers)),
        reports.category_report(rv.category_reviewer_stats(businesses, reviews)),
        pair_report(counts),
        pair_report(fr.pairs_below_median(counts)),
    ), strict=True))
    results = [stored(report.select(F.lit(name).alias("report"), "line_no", "line"))
               for name, report in lines.items()]
    for name, report in zip(lines, results, strict=True):
        _write_report(report, f"{output}/{name}")
    return reduce(DataFrame.unionByName, results)
