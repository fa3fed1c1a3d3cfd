"""Loading the raw input tables.

Each input is one Parquet dataset named after the table inside a base folder.
Reading goes through ``spark.read.parquet`` so that Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.session import use_utc

BEHAVIOR_FEED = "behavior_feed"
ACTION_LINES = "action_lines"
TOKEN_LINES = "token_lines"
ACTIVITY_LINES = "activity_lines"
PROFILE_LINES = "profile_lines"
CARD_PAYMENTS = "card_payments"

INPUT_PARTITIONS = "spark.eventide.inputPartitions"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with the session pinned to UTC.

    A Parquet row group is never split, so a table stored as a few large row
    groups is read, and parsed, by a few tasks. A session can ask for such
    tables to be dealt out first by setting ``spark.eventide.inputPartitions`` to a
    number of partitions; unset, rows are never moved. Jobs that shuffle the raw
    rows first anyway pass ``spread_rows=False``.
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if spread_rows and partitions else df
