"""The corpus pipeline: from raw documents to the digests of their token ids.

Each stage takes the session, the documents that the stage before kept, and the folder of the corpus
tables. ``run`` writes every stage's result to the shared folder before the next one reads it, so a
failure never costs more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.boilerplate import drop_boilerplate
from amity.llm.decontamination import contamination
from amity.llm.jobs import encoding_digests
from amity.llm.near_duplicates import near_duplicates
from amity.llm.quality_rules import quality_rules
from amity.llm.tables import DOCUMENT_COLUMNS, corpus_table, is_small, small_side
from amity.session import checkpoint_dir, checkpointed


def _keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with ``doc_id`` replaced by a key of id and text, which tells apart rows that share an id or have none."""
    return documents.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents`` without the rows whose key stands in ``rejected`` as ``doc_id``."""
    keys = checkpointed(rejected.select(F.col("doc_id").alias("key")).distinct())
    return (documents.select(*DOCUMENT_COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
            .join(F.broadcast(keys) if is_small(keys) else keys, "key", "left_anti").select(DOCUMENT_COLUMNS))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; texts labelled good are the trusted ones."""
    good = corpus_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id").distinct()
    trusted = _keyed(docs.select("doc_id", "text").join(small_side(good), "doc_id", "left_semi"))
    return _without(docs, quality_rules(_keyed(docs), trusted).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without their source's boilerplate lines."""
    cleaned = drop_boilerplate(docs, keep=["lang", "source"])
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    found = near_duplicates(_keyed(docs))
    left = _without(docs, found.where(~F.col("kept")))
    repeated = checkpointed(found.where("kept").groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return left
    # Equal rows with one id share a key, so all of them are still there.
    return _without(left, repeated).unionByName(
        left.join(small_side(repeated.select(F.col("doc_id").alias("key"))), F.xxhash64("doc_id", "text") == F.col("key"),
                  "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = contamination(_keyed(docs), corpus_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return encoding_digests(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
