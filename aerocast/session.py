"""Session settings the jobs rely on, and the shared folder they write to.

Two settings matter for correctness:

* the session time zone is pinned to UTC, because landed instants
  (``arrival_ts``, ``landed_at``, broker ``ts``) and zone-less request stamps
  are compared on one clock;
* job outputs and lineage cuts go under ``spark.checkpoint.dir``, which a
  cluster points at shared storage.  When a session has none (a laptop or a
  test), one is created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a private folder; a cluster session must
    name shared storage, since executors cannot share a driver-local folder.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder on storage shared by all executors")
        current = tempfile.mkdtemp(prefix="aerocast-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for job outputs, e.g. ``work_path(spark, "zones", "raw")``."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "aerocast", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)
