"""Session construction and the shared work folder used for written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with adaptive execution and a UTC clock.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Work files and reliable checkpoints go there, so they survive the loss of an
    executor. When the setting is absent and Spark runs in local mode (tests, a
    laptop) a private temporary folder is configured instead; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...)")
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a table in the shared work folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and, unlike an eager ``checkpoint()``, computes the
    plan a single time. Non-deterministic columns are fixed once written.
    Row order is not kept.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
