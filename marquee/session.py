"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration; locally a fresh temporary folder is used.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset and
    Spark runs in local mode is a fresh local folder created and registered;
    on a cluster an unset setting is an error, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:
            configured = None
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared work folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def discard_output(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller got from ``fresh_output_dir`` in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
