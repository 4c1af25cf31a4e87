"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zone-less timestamps, adaptive execution
# (coalescing and skew-join splitting at run time) and Arrow transfer for
# the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "basketry", driver_memory: str = "16g") -> SparkSession:
    """A local session with the library's settings (tests, notebooks)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", driver_memory))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be configured (a distributed file system path).
    Only a local-mode session without the setting gets a fresh folder of
    its own, so that tests and laptops work without configuration.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach")
    local = tempfile.mkdtemp(prefix="basketry-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder.

    Unlike a cache it is never handed to another plan, so a later run over
    changed input sees the change.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for one job's outputs.

    With ``fresh`` a new unique sub-folder is returned, so reruns never
    see another run's files and nothing has to be deleted.
    """
    root = checkpoint_root(spark)
    path = f"{root}/basketry/{name}"
    return f"{path}/{uuid.uuid4().hex}" if fresh else path
