"""Writing results into tables: append by column name, and merge keeping the latest version.

File tables are folders of Parquet snapshots. A merge never rewrites or
deletes a snapshot; it writes the next one, and readers take the newest
complete snapshot. That keeps a failed or repeated merge harmless: merging
the same input twice yields the same table.

For a database target, ``append_jdbc`` binds columns by name against the
table's own columns and fails before writing when one is missing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _snapshots(spark: SparkSession, table_dir: str, complete_only: bool = True) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _SNAPSHOT.match(status.getPath().getName())
        done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if m and (done or not complete_only):
            found.append(int(m.group(1)))
    return sorted(found)


def snapshot_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/snapshot={number:08d}"


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot of a file table, or None for an empty table."""
    snaps = _snapshots(spark, table_dir)
    return snapshot_path(table_dir, snaps[-1]) if snaps else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest complete snapshot of a file table."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no snapshot in {table_dir}")
    return spark.read.parquet(path)


def merge_latest(updates: DataFrame, table_dir: str, keys: list[str], version: str) -> str:
    """Merge ``updates`` into the file table at ``table_dir`` by ``keys``, keeping the greatest ``version``.

    Null keys form one key. An older version never replaces a newer one,
    whatever the order of arrival, and repeating a merge changes nothing.
    ``max_by`` aggregates partially before the shuffle, so a key with many
    versions costs one row per task. Returns the new snapshot's path.
    """
    spark = updates.sparkSession
    snaps = _snapshots(spark, table_dir)
    combined = updates
    if snaps:
        current = spark.read.parquet(snapshot_path(table_dir, snaps[-1]))
        combined = current.unionByName(updates.select(*current.columns))
    cols = combined.columns
    merged = combined.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )
    # An interrupted merge may have left an incomplete snapshot; never reuse its number.
    taken = _snapshots(spark, table_dir, complete_only=False)
    path = snapshot_path(table_dir, (taken[-1] + 1) if taken else 1)
    merged.write.mode("errorifexists").parquet(path)
    return path


def bind_by_name(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` from ``df`` by name, failing before any write if one is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks column(s) {missing} required by the target")
    return df.select(*columns)


def append_table(df: DataFrame, table_dir: str, columns: list[str]) -> None:
    """Append ``df`` to a Parquet table folder, binding ``columns`` by name. Repeats are kept."""
    bind_by_name(df, columns).write.mode("append").parquet(table_dir)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append ``df`` to database table ``table``, binding every column by name.

    The target's columns are read from the database first; a missing input
    column fails the job before any row is written, and a failed write fails
    the job. Rows are sent in batches of ``batch_size`` from every task.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    target_cols = spark.read.jdbc(url, table, properties=props).columns
    lookup = {c.lower(): c for c in df.columns}
    missing = [c for c in target_cols if c.lower() not in lookup]
    if missing:
        raise ValueError(f"input lacks column(s) {missing} of table {table}")
    bound = df.select(*[F.col(lookup[c.lower()]).alias(c) for c in target_cols])
    props.setdefault("batchsize", str(batch_size))
    bound.write.jdbc(url, table, mode="append", properties=props)
