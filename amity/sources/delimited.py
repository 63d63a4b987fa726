"""Delivered ``::``-separated files as typed tables: the types follow from the values.

The files have no header row, so their columns are named here. One pass over all lines
decides every column's type; only its counts, one row, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADERS = {
    "review.csv": ["review_id", "user_id", "business_id", "stars"],
    "business.csv": ["business_id", "full_address", "categories"],
    "user.csv": ["user_id", "name", "url"],
}
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def delimited_records(landing_lines: DataFrame) -> DataFrame:
    """``file_name, fields`` of every line that isn't empty; one trailing carriage return is dropped."""
    line = F.regexp_replace("value", r"\r\z", "")
    return (landing_lines.where(F.col("file_name").isin(list(HEADERS)))
            .select("file_name", line.alias("line")).where("line <> ''")
            .select("file_name", F.split("line", "::", -1).alias("fields")))


def _field(position: int) -> Column:
    """The field at ``position`` (from 0); null if it is missing or empty."""
    return F.nullif(F.get("fields", F.lit(position)), F.lit(""))


def read_delimited_files(landing_lines: DataFrame, output: str) -> DataFrame:
    """Store each delivered file as a typed table under ``output``; return what its columns hold.

    ``file_name, position, column_name, data_type, row_count, null_count``, one row per column. A column is
    BIGINT if all its values are whole numbers of 64 bits, else DOUBLE if all are plain decimals, else
    STRING, also if it has no value. Fields beyond the named columns are ignored.
    """
    spark = landing_lines.sparkSession
    records = delimited_records(landing_lines)
    columns = [(file, i, name) for file, names in HEADERS.items() for i, name in enumerate(names)]

    def counts(file: str, i: int) -> Column:
        value, here = _field(i), F.col("file_name") == file
        count = lambda condition: F.count(F.when(here & condition, 1))
        return F.struct(count(F.lit(True)).alias("rows"), count(value.isNotNull()).alias("values"),
                        count(value.rlike(INTEGER) & value.try_cast("long").isNotNull()).alias("integers"),
                        count(value.rlike(DECIMAL)).alias("decimals"))

    seen = records.agg(*[counts(file, i).alias(f"{file}/{i}") for file, i, _ in columns]).first()
    summary = []
    for (file, i, name), c in zip(columns, seen):
        kind = ("STRING" if not c["values"] else "BIGINT" if c["integers"] == c["values"]
                else "DOUBLE" if c["decimals"] == c["values"] else "STRING")
        summary.append((file, i + 1, name, kind, c["rows"], c["rows"] - c["values"]))
    for file in HEADERS:
        typed = [_field(position - 1).cast(kind).alias(name)
                 for of, position, name, kind, _, _ in summary if of == file]
        (records.where(F.col("file_name") == file).select(typed)
         .write.mode("errorifexists").parquet(f"{output}/{file.removesuffix('.csv')}"))
    return spark.createDataFrame(summary, "file_name string, position int, column_name string, data_type string, "
                                          "row_count long, null_count long")
