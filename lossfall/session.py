"""Spark session settings and the shared working folder.

Jobs that write tables or checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is missing (a laptop or a test) does the
library pick a fresh private folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time (broadcasting a side
# only once its measured size is under the threshold, splitting skewed partitions), timestamps
# are interpreted in UTC, and shuffle partitions are coalesced when small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "lossfall",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local session gets a new
    private folder, set as the checkpoint folder so that ``DataFrame.checkpoint()`` works too. On a
    cluster that is an error: each machine would write to a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="lossfall-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, under the shared working folder."""
    return os.path.join(work_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas functions on executors).

    Zips the package once per application on the driver and adds it with
    ``SparkContext.addPyFile``, which distributes it to the executors; on a cluster where the
    package is installed this is harmless.
    """
    import lossfall

    conf_key = "spark.lossfall.shippedLibrary"
    if spark.conf.get(conf_key, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(lossfall.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="lossfall-py-"), "lossfall")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir), "lossfall")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")
