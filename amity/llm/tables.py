"""Readers for the corpus tables, and the choice of a join for their small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one corpus table, such as ``documents`` or ``benchmark``."""
    return spark.read.parquet(table_path(base, name))


BROADCAST_ROWS = 250_000


def is_small(df: DataFrame) -> bool:
    """Whether ``df`` has at most ``BROADCAST_ROWS`` rows; for stored tables, where counting is cheap."""
    return df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def small_side(df: DataFrame) -> DataFrame:
    """The side of a join, of a few numbers per row, that is broadcast while small and else hashed per partition."""
    return F.broadcast(df) if is_small(df) else df.hint("shuffle_hash")
