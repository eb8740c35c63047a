"""Spark session settings and the shared working folder.

Jobs that write (serving tables, landing folders, archives, quarantines)
write under one shared folder: the one the cluster names in
``spark.checkpoint.dir``.  Every run takes a fresh sub-folder of it, so
reruns never collide and nothing a job did not create is ever touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, adaptive execution with skew
# handling, and Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

#: Bytes of a batch of rows on its way to a Python worker.  Spark's own bound is 64 MB; batches of long texts then
#: take several times that in an executor and its workers, which keep the memory.
BATCH_BYTES = 6_000_000


def build_session(master: str | None = None, app_name: str = "reelpulse",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``.
    Raises when neither is set: writing jobs need a folder every executor
    can reach, and guessing a machine-local one would lose data on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; writing jobs need a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/reelpulse/{job}/run-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in Python workers (like ``--py-files``), and bound the batches they get.

    Called before every step that runs Python on executors; does nothing
    after the first call in a session.
    """
    import os
    import shutil
    import tempfile

    if spark.conf.get("spark.reelpulse.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="reelpulse-pkg-")
    archive = shutil.make_archive(os.path.join(out, "reelpulse"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="reelpulse")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.reelpulse.shipped", "true")
