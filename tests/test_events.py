"""Clean events, sessions, sliding windows, as-of joins, repeatable loads and repairs on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.asof import join_latest
from eventide.operators.parsing import parse_behavior_lines, parse_topic_records
from eventide.operators.windows import gap_sessions, sliding_counts
from eventide.sinks.loads import CountTable
from eventide.streaming.alerts import CartAlertJob

DAY = dt.datetime(2026, 3, 2)


def _at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "line, name",
    [
        ('{"name":1.50,"time":"x"}', "1.50"),
        ('{"behavior":"a: 2.5 \\"q\\" -3","name": 1e3 ,"time":"x"}', "1e3"),
        ('{"name":-0.10E+2,"n":[1.5,{"x":2.50}],"time":"x"}', "-0.10E+2"),
        ('{"name":12345678901234567890123.10}', "12345678901234567890123.10"),
        ('{"name":7,"x":1.5}', "7"),
        ('{"name":"v: 1.5","x":1.5,"long":"' + '\\"é 1.5: ' * 20_000 + '"}', "v: 1.5"),
    ],
)
def test_numbers_keep_their_literal_text(spark, line, name):
    row = parse_behavior_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (row["name"], row["error"] in ("missing_time", "bad_time")) == (name, True)


@pytest.mark.parametrize(
    "line",
    [
        '{"name":"a"}],"end":"1","x":[""',
        '{"name":"a"},{"sealed by":"1"}],[""',
        '{"name":"a"},{"name":"b"}',
        '{"name":"a"}]',
        '{"name":01.5}',
        '{"name":1.}',
        '{1.5:"a","name":"b"}',
        '{"name":1.5.2}',
        '["name"]',
        "null",
        "1.5",
        "",
    ],
)
def test_text_that_is_not_one_object_is_bad(spark, line):
    assert parse_behavior_lines(spark.createDataFrame([(line,)], "line string")).first()["error"] == "bad_json"


def test_a_pause_of_exactly_the_gap_continues_a_session(spark):
    times = {"a": [0, 30, 60, 90.02, 400], "b": [1435, 1445], None: [5, 5]}
    rows = [(user, _at(m)) for user, minutes in times.items() for m in minutes]
    got = gap_sessions(spark.createDataFrame(rows, "user string, ts timestamp"), ["user"], "ts", 30 * 60 * 1_000_000)
    assert {tuple(r) for r in got.collect()} == {
        ("a", _at(0), _at(60), 3),
        ("a", _at(90.02), _at(90.02), 1),
        ("a", _at(400), _at(400), 1),
        ("b", _at(1435), _at(1445), 2),
        (None, _at(5), _at(5), 2),
    }


def test_sliding_windows_cover_each_row_once_a_slide(spark):
    rows = spark.createDataFrame([("i", _at(0)), ("i", _at(4.9)), ("i", _at(5)), ("j", _at(-0.1))], "item string, ts timestamp")
    got = sliding_counts(rows, "ts", 15 * 60_000_000, 5 * 60_000_000, ["item"])
    counts = {(r["item"], (r["window_start"] - DAY).total_seconds() / 60): r["cnt"] for r in got.collect()}
    assert counts == {("i", -10): 2, ("i", -5): 3, ("i", 0): 3, ("i", 5): 1, ("j", -15): 1, ("j", -10): 1, ("j", -5): 1}


def test_latest_earlier_row_is_found_across_parts(spark):
    pick = random.Random(3)
    left = [(i, pick.choice(["hot"] * 8 + ["a", "", None]), pick.randrange(60)) for i in range(800)]
    right = [(i, pick.choice(["hot", "a", ""]), pick.choice([5, 5, 20, 30, 59]), f"v{i}") for i in range(12)] + [(99, "hot", -500, "old")]
    a = spark.createDataFrame([(i, k, _at(m)) for i, k, m in left], "id long, member string, ts timestamp").repartition(9)
    b = spark.createDataFrame([(i, k, _at(m), v) for i, k, m, v in right], "id long, member string, ts timestamp, value string")
    got = {r["id"]: r["value"] for r in join_latest(a, b, "member", "ts", "id", ["value"]).collect()}
    assert got == {i: max(((m, j, v) for j, key, m, v in right if key == k and m <= at), default=(0, 0, None))[2] for i, k, at in left}


def _records(spark, *rows):
    """(offset, key, log minute, fields) as records of partition 0; text stands for itself."""
    made = [(0, offset, _at(minute), None if key is None else key.encode(), v.encode() if isinstance(v, str) else json.dumps(v).encode()) for offset, key, minute, v in rows]
    return spark.createDataFrame(made, "partition int, offset long, log_ts timestamp, key binary, value binary")


def test_repeated_repairs_change_nothing(spark, work_dir):
    table = CountTable(work_dir, ["user", "w"], ["id"])
    table.create(spark.createDataFrame([("a", 1, 5), (None, 1, 2)], "user string, w int, cnt long"))
    late = spark.createDataFrame([("a", 1, 10), (None, 1, 11), (None, 1, 12), ("b", 2, 13)], "user string, w int, id long")
    changed = {(r["user"], r["w"]): (r["cnt_before"], r["cnt_late"], r["cnt_after"]) for r in table.repair(late).collect()}
    assert changed == {("a", 1): (5, 1, 6), (None, 1): (2, 2, 4), ("b", 2): (0, 1, 1)}
    after = {("a", 1, 6), (None, 1, 4), ("b", 2, 1)}
    assert {tuple(r) for r in table.read(spark).collect()} == after
    assert table.repair(late.unionByName(late)).count() == 0
    assert {tuple(r) for r in table.read(spark).collect()} == after
    more = spark.createDataFrame([("a", 1, 10), ("a", 1, 14)], "user string, w int, id long")
    assert [tuple(r) for r in table.repair(more).select("cnt_before", "cnt_after").collect()] == [(6, 7)]


def test_errors_of_a_topic_record_are_named_in_order(spark):
    rows = _records(spark, (0, "u", 1, {"ts": 1.5}), (1, "u", 1, "[1]"), (2, "u", 1, {"user_id": "x"})).withColumn("value", F.when(F.col("offset") != 1, F.col("value")))
    assert [r["error"] for r in parse_topic_records(rows).orderBy("offset").collect()] == ["bad_time", "tombstone", "missing_time"]


def test_carts_left_for_half_an_hour_raise_one_alert(spark, work_dir):
    def did(offset, behavior, minute, item="i", user="u"):
        at = _at(minute).strftime("%Y-%m-%dT%H:%M:%SZ")
        return (offset, str(offset), offset, {"user_id": user, "item_id": item, "behavior": behavior, "ts": at})

    batches = [
        [did(0, "cart", 0), did(1, " Cart", 10, "late"), did(2, "cart", 0, "edge"), did(3, "cart", 5, None)],
        [did(4, "buy", 30, "edge"), did(5, "buy", 30.1), did(6, "pv", 40.1, None, None)],  # decides 0 (bought 6 s late), not 1
        [did(7, "pv", 41), did(8, "buy", 20, "late"), did(9, "buy", 3, "old"), did(10, "cart", 0, "old"), did(11, "cart", 0, "gone"), did(12, "buy", 1, "gone")],
        [did(13, "cart", 39, "open"), did(14, "cart", 39, "bought"), did(15, "BUY ", 39, "bought")],
    ]
    job = CartAlertJob(work_dir)
    for number, rows in enumerate(batches):
        again = [batches[number - 1][-1]] if number else []  # sent again, in the next batch
        again = [(row[0] + 100, *row[1:]) for row in again]
        for _ in range(2 if number == 1 else 1):  # a batch that is replayed
            job(_records(spark, *rows, *again), number)
    assert {r["offset"] for r in job.results(spark).collect()} == {0, 1, 11}
    job.finish(spark)
    got = job.results(spark)
    assert sorted((r["offset"], r["item_id"]) for r in got.collect()) == [(0, "i"), (1, "late"), (11, "gone"), (13, "open")]
