"""Session settings and the shared folder that jobs write to.

Jobs that write (mart tables, appended observations, quarantine tables,
stream checkpoints) write below the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``. Only a local-mode session with no such setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "macroseries", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured for these jobs: adaptive execution with skew-join
    splitting, partition coalescing, and UTC session time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The same folder backs ``DataFrame.checkpoint()``. When the setting is
    absent, a local-mode session gets a new temporary folder; any other
    session must name one, since a machine-local folder is not visible to
    executors on other hosts.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="macroseries-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` below the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/macroseries/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def kept_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder below the shared folder that ``job`` keeps for ``data_dir`` from run to run."""
    return f"{shared_dir(spark)}/macroseries/{job}/kept-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system that
    Spark itself reads the path with."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python in tasks (Pandas functions) need the package on the
    executors. When the application was not submitted with it in
    ``--py-files`` and the shared folder is a local path (local mode), the
    package is zipped into the shared folder and added with ``addPyFile``;
    on a cluster, ship it with ``--py-files`` at submit time.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    if "macroseries" in (sc.getConf().get("spark.submit.pyFiles") or ""):
        return
    folder = shared_dir(spark)
    if "://" in folder and not folder.startswith("file:"):
        return
    local = folder.removeprefix("file:")
    package = Path(__file__).resolve().parent
    target = Path(local) / "macroseries" / "pyfiles" / sc.applicationId / "macroseries.zip"
    target.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(target, "w") as archive:
        for path in package.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                archive.write(path, os.path.join("macroseries", path.relative_to(package)))
    sc.addPyFile(str(target))
