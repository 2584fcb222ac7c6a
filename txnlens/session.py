"""Session settings and shared-folder helpers.

The library never invents storage locations on a cluster: anything it writes goes below the folder
named by ``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: UTC calendar parts, adaptive execution with skew-join splitting,
# and a RocksDB state store so streaming state spills to disk instead of the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "txnlens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings above; ``extra_conf`` wins over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``); also arms ``DataFrame.checkpoint``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (it holds checkpoints, "
            "result tables and streaming progress)")
    jsc = spark.sparkContext._jsc.sc()
    if jsc.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/{job_name}/run-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (like ``--py-files``): zip it once per
    SparkContext and add the archive with ``addPyFile``, which copies it to every executor."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_txnlens_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="txnlens-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._txnlens_shipped = True
