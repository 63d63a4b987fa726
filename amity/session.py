"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime partition sizing and
# skew-join splitting), UTC as the session zone so rendered timestamps are stable,
# ANSI mode so a malformed number fails loudly instead of becoming NULL, and stream
# state in RocksDB, which isn't bounded by the executors' heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "amity",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative graph jobs cut their lineage there and streaming jobs keep their
    progress and state there, so it must be storage every executor can reach.
    The setting is read from the session; it is an error to run such a job
    without it.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session has no shared storage to name: use a private
        # folder of this run, created once and then reused through the setting.
        import tempfile
        path = tempfile.mkdtemp(prefix="amity-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in ``spark.checkpoint.dir``.

    Besides cutting the lineage, this puts a shuffle directly under a later join on the
    result, which is what adaptive execution needs to split a skewed key.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the shared folder, and read it from there.

    For results that are read several times, such as counts that are first summed up and then filtered:
    later filters and column choices reach the stored files, and a lost executor costs only the reading.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
