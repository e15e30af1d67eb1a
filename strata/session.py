"""Session settings and the shared working folder.

Jobs that cut lineage or keep state write under the folder that the cluster
names in ``spark.checkpoint.dir``, which must be shared by every executor.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Identifies this process, so state written by an earlier process is not reused.
_PROCESS_RUN = uuid.uuid4().hex[:12]


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    is also set as its checkpoint folder.  A cluster session without it is an
    error: a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for one source folder.

    The session setting ``spark.strata.root`` names a lasting folder, where a
    later process goes on from the runs it finds.  Without it the folder is
    private to this process.
    """
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    lasting = spark.conf.get("spark.strata.root", None)
    if lasting:
        return f"{lasting.rstrip('/')}/{tag}"
    return f"{checkpoint_base(spark)}/strata/{_PROCESS_RUN}/{tag}"


def scratch_path(root: str, name: str) -> str:
    """A new folder under ``root`` for an intermediate table."""
    return f"{root.rstrip('/')}/_work/{name}-{uuid.uuid4().hex[:12]}"
