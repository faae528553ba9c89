"""Spark session settings the jobs are written for, and the shared folders they use."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Session settings the jobs rely on: a fixed UTC zone (reading times carry no
# zone), adaptive execution for runtime re-planning and skew splitting, RocksDB
# state for the streaming windows (their state holds every open reading; RocksDB
# keeps it off the heap and commits only changes), folders listed by a few tasks (Spark
# starts one for each of up to 10,000 folders, again for every batch of a stream), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gridsight",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers.

    Grouped-map functions (the per-transformer models) run in Python workers
    that may not have this package installed; zip it once and add it to the
    context.  Harmless when the package is already installed everywhere.
    """
    sc = spark.sparkContext
    if getattr(sc, "_gridsight_shipped", False):
        return
    import zipfile
    import tempfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="gridsight-pkg-")
    zpath = os.path.join(out_dir, "gridsight.zip")
    with zipfile.ZipFile(zpath, "w") as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
    sc._gridsight_shipped = True


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads `spark.checkpoint.dir` (or the context's checkpoint directory).  The
    jobs never invent a machine-local folder: when nothing is configured they
    fail loudly.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Where the jobs write their tables: `gridsight.warehouse.dir`, else Spark's warehouse."""
    value = spark.conf.get("gridsight.warehouse.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir")
    if value.startswith("file:"):
        value = value[len("file:"):]
    return value.rstrip("/")
