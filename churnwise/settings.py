"""Run-time settings shared by the jobs: the snapshot date and where outputs go.

Both can be set on the Spark session, so a scheduler can point the same code at another
snapshot or another warehouse without code changes:

* ``churnwise.as_of``: the snapshot date (ISO ``YYYY-MM-DD``) that replaces the wall clock.
* ``churnwise.warehouse.dir``: root folder for written tables; defaults to
  ``spark.sql.warehouse.dir``.
* ``spark.checkpoint.dir``: shared folder for checkpoints and streaming progress.
* ``churnwise.broadcast.maxRows``: largest derived key set a join broadcasts (default 2,000,000).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

from pyspark.sql import SparkSession

# Snapshot date of the extract the jobs are calibrated on; every job also takes as_of explicitly.
DEFAULT_AS_OF = dt.date(2026, 10, 1)


def as_of_date(spark: SparkSession | None = None, as_of: dt.date | str | None = None) -> dt.date:
    """The snapshot date: the argument, else the session setting, else DEFAULT_AS_OF."""
    if as_of is None and spark is not None:
        as_of = spark.conf.get("churnwise.as_of", None)
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    root = spark.conf.get("churnwise.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/churnwise"


def data_tag(data_dir: str) -> str:
    """A short name for a data folder, so that what is written for one never mixes with another."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_root(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> str:
    """Where a job writes: the given folder, else one for each data folder in the warehouse."""
    return output_dir or f"{warehouse_dir(spark)}/{data_tag(data_dir)}"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with the setting absent, a fresh folder under the system temp dir is
    created and registered. On a cluster the setting is required, because executors must all
    see the folder.
    """
    conf = spark.sparkContext.getConf()
    path = (conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="churnwise-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def state_dir(spark: SparkSession, name: str) -> str:
    """A per-job folder inside the checkpoint folder, for streaming progress and staging."""
    return f"{checkpoint_dir(spark)}/churnwise/{name}"
