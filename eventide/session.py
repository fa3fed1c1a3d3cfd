"""Session settings and durable scratch space shared by every job.

All jobs read and print times in UTC, so the session zone is pinned here.
Jobs that cut a long lineage (ordered scans, streaming state) write into the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone every job parses and prints in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The cluster's ``spark.checkpoint.dir`` wins. A local session without it
    gets a fresh temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running ordered scans "
                "or streaming jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="eventide-checkpoint-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run.

    Jobs write side outputs (quarantine tables, text lines, streaming state)
    here when the caller gives no folder of its own.
    """
    root = checkpoint_root(spark)
    path = os.path.join(root, "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a later step must see exactly the same rows and partition ids
    as an earlier one, and so that a lost executor does not force a rerun of
    the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    For small tables derived from large ones: Spark plans the joins that use
    them from their true size instead of a guess made from the large input.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
