"""Structured Streaming forms of the review jobs.

Every job reads an append-only source with ``readStream`` (files of the
``reviews`` or ``landing_lines`` table), keeps its progress and any operator
state in a checkpoint folder, and writes its output in one of three ways that
survive restarts without losing or repeating rows:

* append-only results use Spark's file sink, whose metadata log commits each
  micro-batch exactly once;
* current reviews are merged into a stored table, one atomic version per batch;
* other keyed results (running counts, window counts) are written
  by ``foreachBatch`` into ``<table>/batch_id=<n>`` folders, overwritten if a
  batch is replayed, so a replay is idempotent. Readers resolve the keyed table
  with one aggregate over all batch folders (``read_*`` functions below): the
  count from the latest batch that updated a key.
  ``write_snapshot`` folds the batches so far into a new folder; readers given
  that snapshot read only the batches written after it.

``run_*`` functions start a query with ``trigger(availableNow=True)``, wait
until every available input row is processed and return; calling them again
with the same checkpoint resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.functions.timeparts import hours_between, utc_date
from amity.operators.reviews import business_categories
from amity.operators.versions import LATE_AFTER_HOURS
from amity.session import checkpointed
from amity.sources import landing
from amity.sources.store import VersionedTable
from amity.sources.tables import LANDING_LINES_SCHEMA, REVIEWS_SCHEMA

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "created_at", "loaded_at"]


def review_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of review rows from the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of delivered text lines from the Parquet files under ``path``."""
    reader = spark.readStream.schema(LANDING_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(table: str):
    """A ``foreachBatch`` function writing each micro-batch to its own replay-safe folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def _run_batches(frame: DataFrame, table: str, checkpoint: str, mode: str) -> None:
    query = (frame.writeStream.outputMode(mode).foreachBatch(_batch_writer(table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(query)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per review id: the version with the greatest ``loaded_at``."""
    latest = rows.groupBy("review_id").agg(
        F.max(F.struct("loaded_at", "user_id", "business_id", "stars", "created_at")).alias("v"))
    return latest.select("review_id", "v.user_id", "v.business_id", "v.stars",
                         "v.created_at", "v.loaded_at")


def run_files(frame: DataFrame, table: str, checkpoint: str) -> None:
    """Append ``frame`` to the files of ``table``, each row once, until all available input is processed."""
    query = (frame.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    _finish(query)


# --- current review versions -------------------------------------------------

def run_current_reviews(reviews: DataFrame, table: str, checkpoint: str) -> None:
    """Merge every micro-batch into the stored ``table``, which holds one row per ``review_id``.

    Each batch publishes one whole version of the table. The row with the greatest ``loaded_at`` stays,
    so a batch that is replayed after a crash changes nothing. A merge reads and writes the
    whole table; fewer, larger batches make the stream cheaper.
    """
    def merge(batch: DataFrame, _: int) -> None:
        stored_table = VersionedTable(batch.sparkSession, table)
        known = stored_table.read()
        stored_table.commit(latest_versions(batch if known is None else known.unionByName(batch)))

    _finish(reviews.select(*REVIEW_COLUMNS).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def keyed_rows(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """All rows of a per-batch keyed table, starting from a snapshot when one is given.

    A snapshot (see ``write_snapshot``) holds the resolved rows through some
    batch; only the batch folders written after it are read besides it.
    """
    rows = spark.read.parquet(table)
    if snapshot is None:
        return rows.drop("batch_id")
    base = spark.read.parquet(snapshot)
    through = base.select(F.max("through_batch")).first()[0]
    return base.drop("through_batch").unionByName(
        rows.where(F.col("batch_id") > through).drop("batch_id"))


def write_snapshot(spark: SparkSession, table: str, snapshot: str, resolve,
                   previous: str | None = None) -> int:
    """Fold a per-batch keyed table into a new snapshot folder; returns the last batch folded.

    ``resolve`` is the table's reader logic (for example ``latest_counts``).
    Later reads start from the snapshot and the batches after it, so reading
    cost stops growing with the age of the stream. Nothing is deleted.
    """
    rows = keyed_rows(spark, table, previous)
    last = spark.read.parquet(table).select(F.max("batch_id")).first()[0]
    (resolve(rows).withColumn("through_batch", F.lit(last))
     .write.mode("errorifexists").parquet(snapshot))
    return last


def read_current_reviews(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table: one row per review id, its greatest ``loaded_at`` version."""
    rows = VersionedTable(spark, table).read()
    return spark.createDataFrame([], REVIEWS_SCHEMA) if rows is None else rows


# --- running review shares ----------------------------------------------------

def run_review_counts(reviews: DataFrame, table: str, checkpoint: str) -> None:
    """Running review counts per reviewer id, kept in checkpointed aggregation state."""
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))
    _run_batches(counts, table, checkpoint, "update")


def latest_counts(rows: DataFrame) -> DataFrame:
    """One row per reviewer id: its latest (largest) running count."""
    return rows.groupBy("user_id").agg(F.max("review_count").alias("review_count"))


def read_review_shares(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Latest running count per reviewer id and its percentage of all rows."""
    counts = latest_counts(keyed_rows(spark, table, snapshot))
    total = counts.select(F.sum("review_count")).scalar()
    return counts.select("user_id", "review_count",
                         ((F.col("review_count") / total) * 100).alias("contribution_pct"))


# --- category reviewer statistics ---------------------------------------------

def run_category_pairs(reviews: DataFrame, businesses: DataFrame, table: str,
                       checkpoint: str) -> None:
    """Distinct (category, reviewer, stars) triples, deduplicated in checkpointed state.

    The categories are computed once, when the stream starts; each review joins its
    business's categories as it arrives.
    """
    cats = checkpointed(business_categories(businesses))
    triples = (reviews.where(F.col("stars").isNotNull())
               .join(cats, "business_id")
               .select("category", "user_id", "stars")
               .dropDuplicates(["category", "user_id", "stars"]))
    _run_batches(triples, table, checkpoint, "append")


def distinct_triples(rows: DataFrame) -> DataFrame:
    """The distinct (category, reviewer, stars) triples."""
    return rows.select("category", "user_id", "stars").distinct()


def read_category_stats(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Per category: distinct (reviewer, stars) pairs, distinct reviewers, lowest stars."""
    triples = distinct_triples(keyed_rows(spark, table, snapshot))
    per_user = triples.groupBy("category", "user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.min("stars").alias("lowest"))
    return per_user.groupBy("category").agg(
        F.sum("ratings").cast("long").alias("distinct_user_ratings"),
        F.count(F.lit(1)).alias("unique_reviewers"),
        F.min("lowest").alias("lowest_rating"))


# --- event-time daily counts -------------------------------------------------

def run_daily_business_counts(reviews: DataFrame, table: str, checkpoint: str,
                              lateness: str = "48 hours") -> None:
    """Reviews per business per UTC day written, in event time with a watermark.

    Windows are kept in state until the watermark (the largest ``created_at``
    seen minus ``lateness``) passes their end, then emitted once, in append mode,
    to the exactly-once file sink; rows older than the watermark are dropped.
    """
    counts = (reviews.withWatermark("created_at", lateness)
              .groupBy("business_id", F.window("created_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("review_count")))
    frame = counts.select("business_id", F.col("w.start").alias("window_start"), "review_count")
    run_files(frame, table, checkpoint)


def read_daily_business_counts(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """``business_id, day, review_count``: closed windows plus the ones still open.

    Closed windows come from the output table. Windows the watermark has not
    passed yet (the last two days of the stream) are read from the query's
    checkpointed state with Spark's state data source, so every day with an
    on-time review is reported while each window is still emitted only once.
    """
    closed = spark.read.parquet(table).select(
        "business_id", utc_date("window_start").alias("day"), "review_count")
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(F.col("key.business_id").alias("business_id"),
                              utc_date(F.col("key.window.start")).alias("day"),
                              F.col("value.count").alias("review_count"))
    return closed.unionByName(still_open)


# --- late review alerts --------------------------------------------------------

def run_late_review_alerts(reviews: DataFrame, table: str, checkpoint: str,
                           max_delay_hours: float = LATE_AFTER_HOURS) -> None:
    """Append an alert for every row loaded more than ``max_delay_hours`` after writing."""
    late = (F.unix_micros("loaded_at") - F.unix_micros("created_at")) > int(max_delay_hours * 3_600_000_000)
    alerts = reviews.where(late).select("review_id", "business_id", "created_at", "loaded_at",
                                        hours_between("loaded_at", "created_at").alias("delay_hours"))
    run_files(alerts, table, checkpoint)


# --- landing ingest ----------------------------------------------------------

def run_landing_ingest(lines: DataFrame, valid_table: str, quarantine_table: str,
                       checkpoint: str) -> None:
    """Parse arriving ``review.csv`` lines into typed rows and quarantine the rest.

    Two file-sink queries share the same row-local parser, each with its own
    checkpoint, so both outputs are exactly-once across restarts.
    """
    parsed = landing.parse_review_lines(lines)
    run_files(parsed.valid, valid_table, f"{checkpoint}/valid")
    run_files(parsed.quarantine, quarantine_table, f"{checkpoint}/quarantine")


# --- de-duplication ----------------------------------------------------------

def run_dedupe_review_rows(reviews: DataFrame, table: str, checkpoint: str,
                           horizon: str = "7 days") -> None:
    """Pass each (review_id, loaded_at) once; dedup state expires after ``horizon``."""
    deduped = (reviews.withWatermark("loaded_at", horizon)
               .dropDuplicatesWithinWatermark(["review_id", "loaded_at"]))
    run_files(deduped.select(*REVIEW_COLUMNS), table, checkpoint)
