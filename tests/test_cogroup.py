"""Co-group by key and window, its kinds and pairings, on small made-up member lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators.cogroup import cogroup_kinds, window_cogroup, window_pairs, window_unmatched
from eventide.operators.parsing import split_behavior_pair, split_user_info


def _t(m, s):
    return dt.datetime(2020, 1, 1, 0, m, s)


def _sides(spark):
    left = spark.createDataFrame(
        [(1, _t(0, 10), "u1,click"), (2, _t(1, 0), "u1,buy"), (3, _t(1, 30), "u2,click"), (4, _t(2, 0), "u3,click"), (5, _t(0, 5), "u4")],
        "line_id long, arrival_ts timestamp, line string",
    )
    right = spark.createDataFrame(
        [(1, _t(0, 20), "u1,Ann,30,Paris"), (2, _t(1, 59), "u3,Cy,41,Oslo"), (3, _t(0, 30), "u4,Di,22"), (4, _t(0, 40), "u4,Di,22,")],
        "line_id long, arrival_ts timestamp, line string",
    )
    left = split_behavior_pair(left).where(~F.col("short"))
    right = split_user_info(right).where(~F.col("short"))
    return left, right


def test_two_minute_cogroup(spark):
    left, right = _sides(spark)
    rows = window_cogroup(left, right, "member", "arrival_ts", "2 minutes", ["behavior"], ["name", "city"]).collect()
    got = {(r.member, r.window_start): (list(r.left), [tuple(x) for x in r.right]) for r in rows}
    assert got == {
        ("u1", _t(0, 0)): (["buy", "click"], [("Ann", "Paris")]),
        ("u2", _t(0, 0)): (["click"], []),
        ("u3", _t(0, 0)): ([], [("Cy", "Oslo")]),
        ("u3", _t(2, 0)): (["click"], []),
    }
    kinds = {r.window: (r.both, r.left_only, r.right_only) for r in cogroup_kinds(left, right, "member", "arrival_ts", {"2 minutes": 120_000_000, "1 day": 86_400_000_000}).collect()}
    assert kinds == {"2 minutes": (1, 2, 1), "1 day": (2, 1, 0)}


def test_pairs_and_unmatched(spark):
    left, right = _sides(spark)
    pairs = window_pairs(left, right, "member", "arrival_ts", "2 minutes").collect()
    assert sorted((r.member, r.behavior, r.name) for r in pairs) == [("u1", "buy", "Ann"), ("u1", "click", "Ann")]
    unmatched = window_unmatched(left, right, "member", "arrival_ts", "2 minutes").collect()
    assert sorted((r.member, r.window_start) for r in unmatched) == [("u2", _t(0, 0)), ("u3", _t(2, 0))]
