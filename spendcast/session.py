"""Session construction and the shared work folder.

Jobs that write tables (snapshots, registries, histories, stream checkpoints)
put them under the folder named by ``spark.checkpoint.dir``, which a cluster
points at shared storage. Only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "spendcast", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; a local session without one gets a new temporary
    folder, which is then also set as the checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at shared storage before running jobs")
        root = tempfile.mkdtemp(prefix="spendcast-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/spendcast-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Grouped fits and scoring run package code in Python workers; the package's
    own source files are zipped once per application and added to the context.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="spendcast-pyfiles-"), "spendcast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
