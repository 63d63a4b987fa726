"""Readers for plain text deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


DELIVERY_FILES = ("review.csv", "business.csv", "user.csv", "mutual.txt")


def read_delivery_files(spark: SparkSession, folder: str,
                        names: tuple[str, ...] = DELIVERY_FILES) -> DataFrame:
    """The delivered text files under ``folder`` as ``file_name, line_no, value`` rows.

    Line numbers follow the order of the lines in each file: the text scan
    reads each file's byte ranges in order, so ``monotonically_increasing_id``
    increases along the file, and a distributed numbering turns it into
    consecutive numbers from 1. A file that is missing is an error that names it;
    pass ``names`` for a delivery of fewer files.
    """
    from pyspark.sql import functions as F

    from amity.sources.sinks import number_rows

    parts = []
    for name in names:
        lines = spark.read.text(f"{folder.rstrip('/')}/{name}")
        ordered = lines.select(F.monotonically_increasing_id().alias("_pos"), "value")
        numbered = number_rows(ordered, ["_pos"], start=1)
        parts.append(numbered.select(F.lit(name).alias("file_name"), "line_no", "value"))
    if not parts:
        return spark.createDataFrame([], "file_name string, line_no long, value string")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
