"""Text sinks: single-file line exports and numbered report lines.

The deliverables of the classic jobs are single text files. The lines are
computed by the cluster in parallel; only the final write is one task, which
streams already-sorted partitions into the file in order. Writes use Spark's
``errorifexists`` mode, so an existing output path is refused, never replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.session import stored


ONE_TASK_ROWS = 100_000


def refuse_existing(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail, as Spark's own writers do, if anything lies at one of ``paths``."""
    for path in paths:
        at = spark._jvm.org.apache.hadoop.fs.Path(path)
        if at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at):
            raise AnalysisException(f"{path} already exists")


def write_single_text_file(lines: DataFrame, path: str, order_by: Sequence[Column | str] = (),
                           column: str = "line") -> None:
    """Write ``column`` of ``lines`` as one text file under ``path``; fail if it exists.

    Rows are gathered by a shuffle, so the stages that computed them keep their
    parallelism. With ``order_by`` the one writer sorts them, on disk if they are many.
    """
    out = lines.select(F.col(column).alias("value"), *[c for c in order_by])
    if order_by:
        out = out.repartition(1).sortWithinPartitions(*order_by).select("value")
    else:
        out = out.select("value").repartition(1)
    out.write.mode("errorifexists").text(path)


def number_rows(df: DataFrame, order_by: Sequence[Column | str], start: int = 1,
                name: str = "line_no") -> DataFrame:
    """Add consecutive numbers ``start, start+1, ...`` following ``order_by``.

    A distributed ``zipWithIndex``: the rows are range-sorted, each partition
    counts its rows, a running sum over the (tiny, one row per partition) count
    table gives each partition's offset, and every row adds its position inside
    the partition. No step moves all rows into one partition, unless there are at most
    ``ONE_TASK_ROWS``, which one task sorts faster. The rows are stored before
    the sort, which reads them twice, and again after it, so that a lost executor can't give them other places.
    """
    rows = stored(df)
    if rows.limit(ONE_TASK_ROWS + 1).count() <= ONE_TASK_ROWS:
        return rows.withColumn(name, (F.row_number().over(Window.orderBy(*order_by)) + (start - 1)).cast("long"))
    ordered = stored(rows.orderBy(*order_by)
                     .withColumn("_part", F.spark_partition_id())
                     .withColumn("_mono", F.monotonically_increasing_id()))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mono").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + start)
                        .cast("long"))
            .drop("_part", "_mono", "_first", "_offset"))


def report_lines(header: str, body: DataFrame, line: Column,
                 order_by: Sequence[Column | str], max_rows: int | None = None) -> DataFrame:
    """``line_no, line``: the header as line 1, then one line per body row in order.

    ``max_rows`` states a proven bound on the body (a top-k result); such a body
    is numbered with one ordered window, which is cheaper than the distributed
    numbering and safe because it never holds more than ``max_rows`` rows.
    """
    if max_rows is not None:
        numbered = body.withColumn("line", line).withColumn(
            "line_no", (F.row_number().over(Window.orderBy(*order_by)) + 1).cast("long"))
    else:
        numbered = number_rows(body.withColumn("line", line), order_by, start=2)
    head = body.sparkSession.createDataFrame([(1, header)], "line_no long, line string")
    return head.unionByName(numbered.select("line_no", "line"))
