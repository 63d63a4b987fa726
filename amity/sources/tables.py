"""Readers for the stored tables.

Each table is a Parquet dataset under one base folder (``<base>/<name>.parquet``).
Readers return the lazy scan only; Catalyst pushes the later column selection and
filters into the Parquet reader, so a job that needs two columns reads two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BUSINESSES_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories_raw", T.StringType()),
])

REVIEWERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

FRIEND_LISTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(T.StringType())),
])

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "reviewers": REVIEWERS_SCHEMA,
    "friend_lists": FRIEND_LISTS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table, projected to its declared columns."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*[f.name for f in SCHEMAS[name].fields])


@dataclass(frozen=True)
class Tables:
    """The stored tables of one deployment, read lazily by name."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    @property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.base, "reviews")

    @property
    def businesses(self) -> DataFrame:
        return read_table(self.spark, self.base, "businesses")

    @property
    def reviewers(self) -> DataFrame:
        return read_table(self.spark, self.base, "reviewers")

    @property
    def friend_lists(self) -> DataFrame:
        return read_table(self.spark, self.base, "friend_lists")

    @property
    def landing_lines(self) -> DataFrame:
        return read_table(self.spark, self.base, "landing_lines")
