"""Session-level helpers: shared work folder and configuration checks."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, per-batch outputs and written intermediate tables go
    under it, so they survive the loss of an executor (and of the machine that
    ran it).  The setting is read from the session and never invented here.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder is the shared folder.  Recorded so later calls agree.
        root = tempfile.mkdtemp(prefix="chainops-work-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder "
            "(HDFS, S3, a cluster mount) before running jobs that keep state"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (``mapInPandas``,
    ``applyInPandasWithState``) pickle functions by reference to this
    package.  A deployment normally ships it with ``--py-files``; when it has
    not, the package is zipped on the driver and added with ``addPyFile``,
    which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="chainops-code-")
    archive = os.path.join(folder, "chainops.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("chainops", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
