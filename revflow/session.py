"""Session defaults and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (coalescing, skew-join
# splitting), naive timestamps by default, and ANSI arithmetic.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "revflow", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (the Spark UI stays off).

    A session that is already running is reused as it is.  A new one gets a
    fresh work folder on this machine, which suits a single-machine session
    only; on a cluster, name a shared folder in ``spark.checkpoint.dir``.
    """
    if (running := SparkSession.getActiveSession()) is not None:
        return running
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="revflow-"))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    Read from ``spark.checkpoint.dir``, or from the checkpoint folder the
    caller has set on the Spark context.  When neither is set, a session on
    one machine gets a fresh folder for its lifetime; on a cluster that is an
    error, since a machine-local path would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="revflow-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


# Folders written by written_copy() in this process, per application id.
_copies: dict[str, list[str]] = {}


def written_copy(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return the
    table read back: later plans start from it (short lineage, computed once,
    and safe to recompute if an executor is lost).

    The copy stays until :func:`remove_written_copies` is called, since lazy
    results may still read it.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/revflow/written/{label}-{uuid.uuid4().hex}"
    _copies.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_written_copies(spark: SparkSession, keep: int = 0) -> int:
    """Delete the copies this process wrote in this application, once their
    results are no longer needed; returns how many.  ``keep`` spares that many
    of the earliest, so that a caller can drop only what it added itself."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    own = _copies.get(spark.sparkContext.applicationId, [])
    gone = own[keep:]
    for path in gone:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    del own[keep:]
    return len(gone)
