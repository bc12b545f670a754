"""Session settings the jobs rely on.

- Year buckets are UTC calendar years, so every job pins ``spark.sql.session.timeZone`` to UTC.
- Jobs that write (merges, reports, streaming state) put their files under the shared folder the
  cluster names in ``spark.checkpoint.dir``; a job never invents a machine-local folder.
- The Python passes run on executors, which must be able to import this package; it is shipped
  once per SparkContext with ``addPyFile``.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def build_session(master: str | None = None, app_name: str = "photoledger", **conf: str) -> SparkSession:
    """A session with the settings these jobs assume. Extra ``conf`` entries override defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Year and month buckets are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints (``spark.checkpoint.dir``)."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # In local mode every executor shares this machine's disk, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="photoledger-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the work root, unique to this call."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``photoledger`` importable by Python workers (once per SparkContext)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    archive.write(full, rel)
    target = f"{work_root(spark)}/photoledger-{uuid.uuid4().hex[:8]}.zip"
    _write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through the Hadoop file system of the work root."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
