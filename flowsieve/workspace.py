"""Where jobs keep the tables, models, CSV exports and stream checkpoints they write.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``, so
that written tables survive the loss of an executor. Each job run writes into a fresh
sub-folder of its own, so a run never removes another run's output.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_ROOT_NAME = "flowsieve"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set; otherwise
    the session's warehouse folder, which a cluster keeps on shared storage too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/" + _ROOT_NAME + "-work"
    return root.rstrip("/")


def wide_row_settings(spark: SparkSession) -> None:
    """Session settings that flow rows need: they have over fifty columns.

    Catalyst's constraint propagation enumerates constraints per column and per alias; over
    a union of harmonised captures followed by a wide grouping it grows without bound and
    can exhaust the driver while planning. Turning it off only skips inferred filters.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set the context's checkpoint dir from the session setting."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/" + _ROOT_NAME + "/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{shared_root(spark)}/{_ROOT_NAME}/{job}/run-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder that is the same for every run of ``job`` over the same ``key`` (for resuming)."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/{_ROOT_NAME}/{job}/{digest}"
