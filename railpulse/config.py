"""Session settings, shared work folders and job parameters.

Every job calls ``prepare_session`` first. Event times are instants; day
boundaries, CSV time text and the London conversion are all defined in UTC,
so the session time zone is pinned to UTC.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import SparkSession

LONDON = "Europe/London"

_PARAM_PREFIX = "railpulse."


#: Folders of a partitioned table that a task fills side by side; only for more of them it sorts its rows first.
OPEN_FOLDERS = "200"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC session time, adaptive execution and partitioned writes without a sort."""
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FOLDERS)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory). Only a local session without one gets a fresh
    private folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="railpulse-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running railpulse jobs")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/railpulse/{job}-{uuid.uuid4().hex[:12]}"


def param(spark: SparkSession, key: str, default):
    """A job parameter: the Spark conf ``railpulse.<key>`` if set, else the default."""
    value = spark.conf.get(_PARAM_PREFIX + key, None)
    if value is None:
        return default
    if isinstance(default, bool):
        return value.strip().lower() in ("1", "true", "yes")
    if isinstance(default, date):
        return date.fromisoformat(value)
    if isinstance(default, float):
        return float(value)
    if isinstance(default, int):
        return int(value)
    return value
