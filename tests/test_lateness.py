"""Watermarks, lateness classes, firings and clamped time on a small hand-built stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness as L
from eventide.operators.parsing import parse_behavior_lines, valid_only
from eventide.operators.scan import running_aggregate
from eventide.operators.windows import window_counts
from eventide.plans import actions
from fixtures import EXPECTED_CLASSES, EXPECTED_WINDOWS, at, behavior_lines

ORDER = ["arrival_ts", "line_id"]
MINUTE = 60_000_000


def _valid(spark):
    return valid_only(parse_behavior_lines(behavior_lines(spark))).select("line_id", "arrival_ts", "name", "event_ts")


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_classes_from_watermark(spark, buckets):
    marked = running_aggregate(_valid(spark), ORDER, "event_ts", "max", before="prev", num_buckets=buckets)
    marked = marked.withColumn("watermark", F.col("prev") - F.expr("INTERVAL 10 SECONDS"))
    w = F.window("event_ts", "1 minute")
    classed = marked.withColumn("class", L.class_from_watermark(F.col("watermark"), w.end, L.seconds(15)))
    got = {r.line_id: r["class"] for r in classed.collect()}
    assert got == EXPECTED_CLASSES


def test_classes_without_ordering_rows(spark):
    classed = L.classify_by_window_close(_valid(spark), ORDER, "event_ts", MINUTE, L.seconds(10), L.seconds(15))
    assert {r.line_id: r["class"] for r in classed.collect()} == EXPECTED_CLASSES
    no_late = L.classify_by_window_close(_valid(spark), ORDER, "event_ts", MINUTE, L.seconds(10), 0)
    dropped = sorted(r.line_id for r in no_late.where(F.col("class") == L.DROPPED).collect())
    assert dropped == [7, 9]


def test_window_counts_all_kept_and_firings(spark):
    valid = _valid(spark)
    all_rows = {(r.window_start, r.name): r.cnt for r in window_counts(valid, "event_ts", "1 minute", ["name"]).collect()}
    no_late = L.kept_counts(L.classify_by_window_close(valid, ORDER, "event_ts", MINUTE, L.seconds(10), 0), ["name"])
    no_late = {(r.window_start, r.name): r.cnt for r in no_late.collect()}
    classed = L.classify_by_window_close(valid, ORDER, "event_ts", MINUTE, L.seconds(10), L.seconds(15))
    final = {(r.window_start, r.name): r.cnt for r in L.kept_counts(classed, ["name"]).collect()}
    for (w, name), (n_all, n_no_late, n_final, _, _) in EXPECTED_WINDOWS.items():
        assert all_rows[(at(w), name)] == n_all
        assert no_late[(at(w), name)] == n_no_late
        assert final[(at(w), name)] == n_final
    firings = L.window_firings(classed, ["name"], ORDER).collect()
    alice_1500 = sorted((r.firing, r.cnt) for r in firings if r.name == "alice" and r.window_start == at("15:00"))
    assert alice_1500 == [(1, 2), (2, 3)]
    assert len(firings) == 6


def test_clamped_counts_and_running_total(spark):
    clamped = running_aggregate(_valid(spark), ORDER, "event_ts", "max", through="clamped_ts", num_buckets=4)
    counts = window_counts(clamped, "clamped_ts", "1 minute", ["name"])
    running = actions.running_window_total_of(counts).collect()
    got = {(r.window_start, r.name): (r.cnt, r.running_total) for r in running}
    for (w, name), (_, _, _, n_clamped, total) in EXPECTED_WINDOWS.items():
        assert got[(at(w), name)] == (n_clamped, total)


def test_global_window_counts(spark):
    got = {r.window_start: r.cnt for r in window_counts(_valid(spark), "event_ts", "1 minute").collect()}
    assert got == {at("15:00"): 6, at("15:01"): 3, at("15:02"): 1}


def test_copies_of_a_line_count_once_in_the_scan(spark):
    extra = [(4, dt.datetime(2020, 3, 2, 16, 0, 4), '{"name":"alice","behavior":"click","time":"2020-03-02 15:01:00"}')]
    valid = valid_only(parse_behavior_lines(behavior_lines(spark, extra))).select("line_id", "arrival_ts", "event_ts")
    out = running_aggregate(valid, ORDER, "event_ts", "max", through="clamped", distinct_order=True, num_buckets=3)
    assert out.count() == 10


def test_both_classifications_agree_on_real_tables(spark, data_root):
    for sf in ("sf0.001", "odd"):
        base = f"{data_root}/{sf}"
        by_scan = actions.lateness_classes(spark, base).select("line_id", "class")
        by_close = actions.classed_lines(spark, base, actions.LATENESS_US).select("line_id", "class")
        assert sorted(tuple(r) for r in by_scan.collect()) == sorted(tuple(r) for r in by_close.collect())


def test_scan_is_independent_of_bucket_count(spark, data_root):
    lines = actions.valid_lines(spark, f"{data_root}/sf0.001").select("line_id", "arrival_ts", "event_ts")
    outs = [
        running_aggregate(lines, ORDER, "event_ts", "max", before="b", through="t", num_buckets=n)
        for n in (1, 5, 16)
    ]
    collected = [sorted(tuple(r) for r in o.collect()) for o in outs]
    assert collected[0] == collected[1] == collected[2]
    assert len(collected[0]) == lines.count()


def test_running_sum_matches_window_sum(spark):
    df = spark.createDataFrame([(i % 7, None if i % 5 == 0 else i, i) for i in range(200)], "g int, v long, o long")
    got = running_aggregate(df, ["o"], "v", "sum", before="b", through="t", num_buckets=6)
    rows = sorted(got.collect(), key=lambda r: r.o)
    total = 0
    seen = False
    for r in rows:
        before = total if seen else None
        if r.v is not None:
            total += r.v
            seen = True
        assert r.b == before
        assert r.t == (total if seen else None)


def test_topic_records_flagship_and_all_records(spark):
    """Made-up topic records in one partition, in offset order."""
    from eventide.operators.parsing import parse_topic_records
    from eventide.plans import feed

    t = [("1", "01:00:00"), ("1", "01:29:59"), (2, "01:30:00"), ("2", "01:29:55"), ("1", "01:30:10"), ("1", "01:10:00")]
    rows = []
    for offset, (user, hhmmss) in enumerate(t):
        uid = f'"{user}"' if isinstance(user, str) else str(user)
        value = f'{{"user_id":{uid},"item_id":"10","category_id":"100","behavior":"pv","ts":"2017-11-26T{hhmmss}Z"}}'
        log_ts = dt.datetime(2017, 11, 26, 2, 0, 0) + dt.timedelta(seconds=offset)
        rows.append(("user_behavior", 0, offset, log_ts, 0, b"k", value.encode()))
    records = spark.createDataFrame(
        rows, "topic string, partition int, offset long, log_ts timestamp, timestamp_type int, key binary, value binary"
    )
    valid = valid_only(parse_topic_records(records))
    kept = {(r.user_id, r.window_start): r.cnt for r in feed.kept_user_window_counts(valid).collect()}
    assert kept == {
        ("1", "2017-11-26 01:00:00"): 2,
        ("2", "2017-11-26 01:00:00"): 1,
        ("1", "2017-11-26 01:30:00"): 1,
        ("2", "2017-11-26 01:30:00"): 1,
    }
    every = {(r.user_id, r.window_start): r.cnt for r in feed.user_window_counts_of(valid).collect()}
    assert every[("1", "2017-11-26 01:00:00")] == 3


def test_classing_moves_no_records(spark):
    """The table of window closes is small, so the join to it is planned as a broadcast and records stay in place."""
    default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        classed = L.classify_by_window_close(_valid(spark), ORDER, "event_ts", MINUTE, L.seconds(10), L.seconds(15))
        plan = classed.groupBy("class").count()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", default)
    assert "BroadcastHashJoin" in plan
    assert plan.count("hashpartitioning(") == plan.count("hashpartitioning(class") == 1
