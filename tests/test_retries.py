"""Producer retries on hand-built topic records."""

from __future__ import annotations

import datetime as dt

from eventide.plans.feed import retry_duplicates

T0 = dt.datetime(2020, 3, 2, 15)


def _records(spark):
    rows = [
        (0, 1, b"k", b"v", T0),
        (0, 4, b"k", b"v", T0),  # the same record again
        (0, 2, None, b"v", T0),
        (0, 5, b"", b"v", T0),  # an empty key is not a missing one
        (0, 3, b"k", None, T0),
        (0, 7, b"k", None, T0),  # again, without a value
        (0, 6, b"k", b"", T0),
        (1, 1, b"k", b"v", T0),  # another partition
        (0, 8, b"k", b"v", T0 + dt.timedelta(milliseconds=1)),  # another log time
        (0, 9, b"kv", b"", T0),  # the same bytes, divided otherwise
    ]
    return spark.createDataFrame(rows, "partition int, offset long, key binary, value binary, log_ts timestamp")


def test_retries_compare_bytes_and_nulls(spark):
    got = sorted((r.partition, r.first_offset, r.copies, r.offsets) for r in retry_duplicates(_records(spark)).collect())
    assert got == [(0, 1, 2, [1, 4]), (0, 3, 2, [3, 7])]


def test_retries_shuffle_digests_only(spark, tmp_path):
    _records(spark).write.parquet(str(tmp_path / "topic"))
    plan = retry_duplicates(spark.read.parquet(str(tmp_path / "topic")))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert len(shuffles) == 1 and "key_digest" in shuffles[0] and "value_digest" in shuffles[0]
