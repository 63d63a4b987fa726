"""Stored tables that change atomically: immutable versions plus a commit log.

A table lives under one root folder:

    <root>/data/<attempt>/          the rows that one attempt wrote (Parquet)
    <root>/rejected/<attempt>/      the delivered lines that it set aside, if any were given
    <root>/commits/version=<n>.json a record that names the attempt holding version n

A version becomes visible only with its record, which is written after the data job has
finished and moved into place in one step that fails if the record exists. So readers
always see one whole version, of two writers racing for a number one wins, and what a crashed
attempt leaves behind is never read and blocks nobody. Old versions stay readable for as long as they are kept.
"""

from __future__ import annotations

import datetime as dt
import json
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table at ``root`` whose updates are whole, atomic versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, attempt string, committed_at string").json(
                f"{self.root}/commits")
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        """Number of the latest committed version, or None for a table never written."""
        commits = self._commits()
        return None if commits is None else commits.select(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """Rows of ``version`` (default: the latest), or None when nothing is committed."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        attempt = self._commits().where(F.col("version") == version).first()["attempt"]
        return self.spark.read.parquet(f"{self.root}/data/{attempt}")

    def rejected(self, version: int | None = None) -> DataFrame:
        """The lines set aside when ``version`` (default: the latest) was written."""
        version = self.current_version() if version is None else version
        attempt = self._commits().where(F.col("version") == version).first()["attempt"]
        return self.spark.read.parquet(f"{self.root}/rejected/{attempt}")

    def commit(self, rows: DataFrame, rejected: DataFrame | None = None) -> int:
        """Write ``rows`` as the next version and publish it; returns its number.

        ``rejected`` lines are written before, so every published version has its own. Fails without
        effect if another writer has published that version meanwhile.
        """
        version = (self.current_version() or 0) + 1
        attempt = uuid4().hex
        rows.write.mode("errorifexists").parquet(f"{self.root}/data/{attempt}")
        if rejected is not None:
            rejected.write.mode("errorifexists").parquet(f"{self.root}/rejected/{attempt}")
        self._publish(version, attempt)
        return version

    def _publish(self, version: int, attempt: str) -> None:
        record = json.dumps({"version": version, "attempt": attempt,
                             "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()})
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        hadoop = jvm.org.apache.hadoop.fs
        # Readers skip names that start with an underscore.
        draft = hadoop.Path(f"{self.root}/commits/_{attempt}")
        files = draft.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(draft, False)
        out.write(bytearray(record.encode()))
        out.close()
        context = hadoop.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        no_overwrite = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        context.rename(draft, hadoop.Path(f"{self.root}/commits/version={version}.json"), no_overwrite)
