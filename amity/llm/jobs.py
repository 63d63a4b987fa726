"""Runnable corpus jobs: each takes a session and the folder of the corpus tables."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.boilerplate import drop_boilerplate
from amity.llm.chat import format_conversations, read_conversations
from amity.llm.decontamination import contamination
from amity.llm.encoding import encode_and_decode, read_vocabulary
from amity.llm.licenses import license_notices
from amity.llm.main_text import extract_main_text
from amity.llm.near_duplicates import near_duplicates
from amity.llm.private_terms import KINDS, find_private_terms
from amity.llm.quality_classifier import fit_quality, score_quality
from amity.llm.quality_rules import quality_rules
from amity.llm.source_divergence import source_divergence
from amity.llm.tables import corpus_table
from amity.llm.token_files import read_token_files, write_token_files
from amity.session import checkpoint_dir


def vocabulary(file_name: str) -> str:
    """A tokenizer file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(corpus_table(spark, base, "documents"), size=3, similarity_percent=85)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, score and verdict of the quality rules; texts labelled good are the trusted ones."""
    trusted = corpus_table(spark, base, "labels").where("quality = 1")
    return quality_rules(corpus_table(spark, base, "documents"), trusted)


def private_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_private_terms(corpus_table(spark, base, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base_spans = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    return found.select(
        "doc_id", *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in KINDS),
        F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Learned quality of every document; a third of the ids is held out from learning to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents, labels = corpus_table(spark, base, "documents"), corpus_table(spark, base, "labels")
    model = fit_quality(documents, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoding_digests(documents: DataFrame) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, per document."""
    encoded = encode_and_decode(documents, vocabulary("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """``encoding_digests`` of all documents."""
    return encoding_digests(corpus_table(spark, base, "documents"))


def token_file_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as a token dataset in the shared folder, and list each one's place and checksum from it."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid4().hex}"
    write_token_files(corpus_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What training texts hold of each conversation: turns and loss text, read back and digested."""
    read = read_conversations(format_conversations(conversations))
    return read.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def license_declarations(spark: SparkSession, base: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(corpus_table(spark, base, "documents"))


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(corpus_table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def divergence_of_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language, and by which terms."""
    return source_divergence(corpus_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(corpus_table(spark, base, "pages"))
