"""Ingest of the raw text deliveries (``landing_lines``) into typed rows.

A delivery holds the lines of four files: ``review.csv``, ``business.csv`` and
``user.csv`` (fields separated by ``::``) and ``mutual.txt`` (``owner<TAB>a,b,...``).
Each parser tags every line with a ``reason`` (null when the line is valid) in a
single narrow pass, so the valid rows and the quarantine are two filters over the
same projection and ``valid + quarantined == input`` holds by construction.

The same functions serve the batch jobs and the streaming ingest: they only use
row-local column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.functions.categories import unwrap
from amity.functions.text import split_literal, strip_ws

REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

BUSINESS_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("business_id", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories_raw", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

REVIEWER_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

ADJACENCY_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(T.StringType())),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


class Parsed(NamedTuple):
    """Valid typed rows and the quarantined lines of one delivered file."""

    valid: DataFrame
    quarantine: DataFrame


def delivered_lines(landing: DataFrame, file_name: str) -> DataFrame:
    """Lines of one delivered file, with exactly one trailing carriage return removed."""
    return (landing.where(F.col("file_name") == file_name)
            .select("file_name", "line_no",
                    F.col("value").alias("raw"),
                    F.regexp_replace("value", r"\r\z", "").alias("text")))


def _fields(text: Column) -> Column:
    return split_literal(text, "::")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto a declared schema: its columns, in its order, with its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _split(tagged: DataFrame, columns: list[Column], schema: T.StructType) -> Parsed:
    valid = conform(tagged.where(F.col("reason").isNull()).select(*columns), schema)
    quarantine = (tagged.where(F.col("reason").isNotNull())
                  .select("file_name", "line_no", F.col("raw").alias("value"), "reason"))
    return Parsed(valid, quarantine)


def parse_review_lines(landing: DataFrame) -> Parsed:
    """``review_id::user_id::business_id::stars[::ignored...]`` lines.

    Valid when there are at least four fields, the first three are non-empty and
    the fourth, stripped of surrounding white space, is a decimal number. Ids are
    kept exactly as delivered; a review id on several lines gives several rows.
    """
    lines = delivered_lines(landing, "review.csv").withColumn("f", _fields(F.col("text")))
    stars_text = strip_ws(F.get(F.col("f"), 3))
    reason = (F.when(F.col("text") == "", "blank")
              .when(F.size("f") < 4, "missing_fields")
              .when((F.col("f")[0] == "") | (F.col("f")[1] == "") | (F.col("f")[2] == ""),
                    "empty_field")
              .when(~stars_text.rlike(_DECIMAL), "bad_stars"))
    tagged = lines.withColumn("reason", reason)
    return _split(tagged, [
        "line_no",
        F.get(F.col("f"), 0).alias("review_id"),
        F.get(F.col("f"), 1).alias("user_id"),
        F.get(F.col("f"), 2).alias("business_id"),
        stars_text.try_cast("double").alias("stars"),
    ], REVIEW_LINE_SCHEMA)


def parse_business_lines(landing: DataFrame) -> Parsed:
    """``business_id::full_address::List(a, b)[::ignored...]`` lines.

    Valid when there are at least three fields, the id is non-empty and the third
    field is wrapped in ``List(`` and ``)``. ``categories`` splits the inside on
    ``,`` and strips each item; ``List()`` gives an empty array.
    """
    lines = delivered_lines(landing, "business.csv").withColumn("f", _fields(F.col("text")))
    cats = F.get(F.col("f"), 2)
    reason = (F.when(F.col("text") == "", "blank")
              .when(F.size("f") < 3, "missing_fields")
              .when(F.col("f")[0] == "", "empty_id")
              .when(~(cats.startswith("List(") & cats.endswith(")")), "bad_categories"))
    inner = unwrap(cats)
    categories = F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.transform(split_literal(inner, ","), strip_ws))
    tagged = lines.withColumn("reason", reason)
    return _split(tagged, [
        "line_no",
        F.get(F.col("f"), 0).alias("business_id"),
        F.get(F.col("f"), 1).alias("full_address"),
        cats.alias("categories_raw"),
        categories.alias("categories"),
    ], BUSINESS_LINE_SCHEMA)


def parse_reviewer_lines(landing: DataFrame) -> Parsed:
    """``user_id::name::url[::ignored...]`` lines; names keep quotes and spaces."""
    lines = delivered_lines(landing, "user.csv").withColumn("f", _fields(F.col("text")))
    reason = (F.when(F.col("text") == "", "blank")
              .when(F.size("f") < 3, "missing_fields")
              .when(F.col("f")[0] == "", "empty_id"))
    tagged = lines.withColumn("reason", reason)
    return _split(tagged, [
        "line_no",
        F.get(F.col("f"), 0).alias("user_id"),
        F.get(F.col("f"), 1).alias("name"),
        F.get(F.col("f"), 2).alias("url"),
    ], REVIEWER_LINE_SCHEMA)


def parse_adjacency_lines(landing: DataFrame) -> Parsed:
    """``owner<TAB>friend,friend,...`` lines, shaped like ``friend_lists``.

    Valid when the line has a TAB, the owner before the first TAB is a decimal
    integer (spaces allowed around it) and every non-empty token after it is one
    too. Tokens are kept raw, so a trailing comma keeps its empty token.
    """
    lines = delivered_lines(landing, "mutual.txt")
    tab = F.instr(F.col("text"), "\t")
    owner_text = strip_ws(F.substring_index(F.col("text"), "\t", 1))
    rest = F.col("text").substr(tab + 1, F.lit(1 << 30))
    tokens = split_literal(rest, ",")
    bad_token = F.exists(tokens, lambda t: (t != "") & (~strip_ws(t).rlike(_INTEGER)
                                                        | strip_ws(t).try_cast("long").isNull()))
    owner = F.expr("try_cast(owner_text AS BIGINT)")
    tagged = (lines.withColumn("owner_text", owner_text)
              .withColumn("tokens", tokens)
              .withColumn("reason",
                          F.when(F.col("text") == "", "blank")
                          .when(tab == 0, "no_tab")
                          .when(~F.col("owner_text").rlike(_INTEGER) | owner.isNull(), "bad_owner")
                          .when(bad_token, "bad_token")))
    return _split(tagged, [
        "line_no",
        F.col("owner_text").try_cast("long").alias("user_id"),
        F.col("tokens").alias("friends"),
    ], ADJACENCY_LINE_SCHEMA)
