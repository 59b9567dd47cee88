"""Session settings the pipeline depends on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTING = "spark.sql.session.timeZone"
CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Private folders made for local sessions that name no checkpoint folder.
_LOCAL_ROOTS: dict[int, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Hours, dates and printed times are defined in UTC; pin the session zone."""
    if spark.conf.get(UTC_SETTING, None) != "UTC":
        spark.conf.set(UTC_SETTING, "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the setting
    gets a fresh private folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_SETTING, None) or _LOCAL_ROOTS.get(id(sc))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="fleetpulse-ckpt-")
        _LOCAL_ROOTS[id(sc)] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job.

    The folder is not created; the first write into it does that.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
