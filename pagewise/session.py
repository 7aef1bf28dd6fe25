"""Session settings and the shared work folder.

Intermediate tables, saved models and streaming progress live under the
folder that the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "pagewise", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return (master or "").startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and stream progress.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a temporary folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        d = tempfile.mkdtemp(prefix="pagewise-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the work folder."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the heading model trained from the tables in tables_dir lives."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/models/heading_mlp_{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when path exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared work folder.

    Used where one intermediate table feeds several branches of a plan
    (otherwise each branch recomputes it from the page trees).  Reading it
    back cuts the lineage, so a lost executor costs a re-read, not a
    recomputation from the inputs, and each branch reads only its columns.
    """
    spark = df.sparkSession
    path = run_dir(spark, "tables")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
