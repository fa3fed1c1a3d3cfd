"""Streaming jobs over folders of files: results equal the batch jobs, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventide.operators import lateness as L
from eventide.operators.parsing import parse_behavior_lines, valid_only
from eventide.plans.custom import BehaviorCounts
from eventide.streaming.accumulators import AccumulatorWindowJob
from eventide.streaming.lines import NumberedLines, run_to_parquet, run_until, start_live, stop_live, stream_lines, stream_table, with_places
from eventide.streaming.windows import MinuteCountJob, MonotonicStampJob, NameWindowJob, TokenTotalJob, UserWindowJob, run_batches
from fixtures import EXPECTED_WINDOWS, at, behavior_lines


def test_name_window_stream_survives_restart(spark, work_dir):
    lines = behavior_lines(spark)
    source = os.path.join(work_dir, "input")
    checkpoint = os.path.join(work_dir, "checkpoint")
    job = NameWindowJob(os.path.join(work_dir, "out"))
    ordered = sorted(lines.collect(), key=lambda r: (r.arrival_ts, r.line_id))

    def land(rows, i):
        spark.createDataFrame(rows, lines.schema).coalesce(1).write.parquet(os.path.join(source, f"chunk-{i:03d}"))

    for i in range(0, 6, 2):
        land(ordered[i:i + 2], i)
    run_batches(stream_table(spark, source, lines.schema, max_files_per_trigger=1), job, checkpoint)
    for i in range(6, 10, 2):
        land(ordered[i:i + 2], i)
    run_batches(stream_table(spark, source, lines.schema, max_files_per_trigger=1), job, checkpoint)
    job.finish(spark)
    got = {(r.window_start, r.name): r.cnt for r in job.results(spark).collect()}
    assert got == {(at(w), name): v[2] for (w, name), v in EXPECTED_WINDOWS.items()}
    # The same input as one batch gives the same table.
    classed = L.classify_by_window_close(
        valid_only(parse_behavior_lines(lines)), ["arrival_ts", "line_id"], "event_ts", 60_000_000, L.seconds(10), L.seconds(15)
    )
    batch = {(r.window_start, r.name): r.cnt for r in L.kept_counts(classed, ["name"]).collect()}
    assert batch == got


def test_line_stream_keeps_text_exactly(spark, work_dir):
    # Made-up lines, including an empty one and non-ASCII text.
    lines = ['{"name":"a"}', "", "  spaced  ", "数据,🙂", "tab\there"]
    src = os.path.join(work_dir, "lines")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(work_dir, "out")
    run_to_parquet(stream_lines(spark, src), out, os.path.join(work_dir, "ck"))
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == sorted(lines)


def test_replayed_batch_changes_nothing(spark, work_dir):
    """Spark replays an uncommitted micro-batch with the same id; the job must not count it twice."""
    lines = behavior_lines(spark)
    ordered = sorted(lines.collect(), key=lambda r: (r.arrival_ts, r.line_id))
    first = spark.createDataFrame(ordered[:5], lines.schema)
    second = spark.createDataFrame(ordered[5:], lines.schema)
    job = NameWindowJob(os.path.join(work_dir, "out"))
    job(first, 0)
    job(first, 0)
    job(second, 1)
    job(second, 1)
    job.finish(spark)
    got = {(r.window_start, r.name): r.cnt for r in job.results(spark).collect()}
    assert got == {(at(w), name): v[2] for (w, name), v in EXPECTED_WINDOWS.items()}


def test_clamped_time_stream_equals_batch(spark, work_dir):
    lines = behavior_lines(spark)
    ordered = sorted(lines.collect(), key=lambda r: (r.arrival_ts, r.line_id))
    job = MonotonicStampJob(os.path.join(work_dir, "out"))
    for i, start in enumerate(range(0, 10, 3)):
        job(spark.createDataFrame(ordered[start:start + 3], lines.schema), i)
    got = {r.line_id: (r.clamped_ts, r.moved) for r in job.results(spark).collect()}
    running = None
    for r in ordered:
        ev = dt.datetime.strptime(r.line[-21:-2], "%Y-%m-%d %H:%M:%S")
        running = ev if running is None else max(running, ev)
        assert got[r.line_id] == (running, running > ev)


def test_copy_in_a_later_batch_counts_once(spark, work_dir):
    lines = behavior_lines(spark)
    ordered = sorted(lines.collect(), key=lambda r: (r.arrival_ts, r.line_id))
    job = NameWindowJob(os.path.join(work_dir, "out"))
    for i, rows in enumerate([ordered[:4], ordered[2:8], ordered[6:]]):
        job(spark.createDataFrame(rows, lines.schema), i)
    job.finish(spark)
    got = {(r.window_start, r.name): r.cnt for r in job.results(spark).collect()}
    assert got == {(at(w), name): v[2] for (w, name), v in EXPECTED_WINDOWS.items()}


def test_user_windows_go_on_after_finish(spark, work_dir):
    """More input after the end of input: open windows keep their counts, and late records stay late."""
    schema = "partition int, offset long, log_ts timestamp, value binary"

    def topic(*events):
        rows = [(0, offset, at("16:00") + dt.timedelta(seconds=offset), f'{{"user_id":"{user}","ts":"2020-03-02T{ts}Z"}}'.encode()) for offset, user, ts in events]
        return spark.createDataFrame(rows, schema)

    job = UserWindowJob(os.path.join(work_dir, "out"))
    job(topic((1, "u1", "15:00:00"), (2, "u1", "15:31:00"), (3, "u2", "15:32:00")), 0)
    job.finish(spark)

    def counts():
        return {(r.user_id, r.window_start[11:16]): r.cnt for r in job.results(spark).collect()}

    assert counts() == {("u1", "15:00"): 1, ("u1", "15:30"): 1, ("u2", "15:30"): 1}
    job(topic((4, "u1", "15:33:00"), (5, "u1", "15:10:00"), (6, "u2", "16:05:00")), 1)
    job.finish(spark)
    assert counts() == {("u1", "15:00"): 1, ("u1", "15:30"): 2, ("u2", "15:30"): 1, ("u2", "16:00"): 1}


def _topic(spark, *events):
    rows = [(0, offset, at("16:00") + dt.timedelta(seconds=offset), f'{{"user_id":"{user}","ts":"2020-03-02T{ts}Z"}}'.encode()) for offset, user, ts in events]
    return spark.createDataFrame(rows, "partition int, offset long, log_ts timestamp, value binary").coalesce(1)


def test_live_run_takes_records_that_come_while_it_runs(spark, work_dir):
    """Windows are written when they close; those still open survive the stop and are finished by the next run."""
    source, checkpoint = os.path.join(work_dir, "input"), os.path.join(work_dir, "checkpoint")
    job = UserWindowJob(os.path.join(work_dir, "out"))
    first = _topic(spark, (1, "u1", "15:00:00"), (2, "u2", "15:29:00"))
    first.write.parquet(f"{source}/0")

    def counts():
        return {(r.user_id, r.window_start[11:16]): r.cnt for r in job.results(spark).collect()}

    query = start_live(stream_table(spark, source, first.schema), job, checkpoint, "1 second")
    query.processAllAvailable()
    assert counts() == {}
    _topic(spark, (3, "u1", "15:29:59"), (4, "u1", "15:30:10"), (5, "u2", "15:10:00")).write.parquet(f"{source}/1")
    query.processAllAvailable()
    assert query.isActive
    stop_live(query)
    assert counts() == {("u1", "15:00"): 2, ("u2", "15:00"): 1}

    _topic(spark, (6, "u1", "15:40:00"), (7, "u3", "16:00:10")).write.parquet(f"{source}/2")
    stop_file = os.path.join(work_dir, "stop")
    with open(stop_file, "w", encoding="utf-8"):
        pass
    query = start_live(stream_table(spark, source, first.schema), job, checkpoint, "1 second")
    query.processAllAvailable()
    stop_live(query)
    run_until(stream_table(spark, source, first.schema), job, checkpoint, stop_file)
    assert counts() == {("u1", "15:00"): 2, ("u2", "15:00"): 1, ("u1", "15:30"): 2}


def test_failed_live_run_raises(spark, work_dir):
    source = os.path.join(work_dir, "input")
    first = _topic(spark, (1, "u1", "15:00:00"))
    first.write.parquet(f"{source}/0")

    def broken(batch, batch_id):
        raise ValueError("made up for the test")

    with pytest.raises(Exception, match="made up for the test"):
        run_until(stream_table(spark, source, first.schema), broken, os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "never"), poll_s=1)


@pytest.mark.parametrize("files", [[9], [1, 3, 0, 5], [4, 5]])
def test_text_lines_keep_their_order_however_they_are_split(spark, work_dir, files):
    """One micro-batch per run; the last one is replayed, as after a crash."""
    texts = ["b", "", "a\nc", "b", "é,🙂", "", " z ", "b", "last"]
    source, seen = os.path.join(work_dir, "input"), {}
    numbered = NumberedLines(lambda batch, i: seen.update({i: [tuple(r) for r in batch.collect()]}), os.path.join(work_dir, "numbers"))
    at, batches = 0, []
    for i, n in enumerate(files):
        os.makedirs(f"{source}/{i}")
        with open(f"{source}/{i}/part.txt", "w", encoding="utf-8", newline="") as out:
            out.write("".join(f"{t}\x1e" for t in texts[at : at + n]))
        os.utime(f"{source}/{i}/part.txt", (1_700_000_000 + i, 1_700_000_000 + i))
        at += n

    def keep(batch, i):
        batches.append((batch.collect(), batch.schema, i))
        numbered(batch, i)

    run_batches(with_places(stream_lines(spark, source, separator="\x1e", max_files_per_trigger=2)), keep, os.path.join(work_dir, "ck"))
    lines = sorted(row for rows in seen.values() for row in rows)
    assert [(i, line) for i, _, line in lines] == list(enumerate(texts))
    assert all(a < b for (_, a, _), (_, b, _) in zip(lines, lines[1:]))
    rows, schema, last = batches[-1]
    before = sorted(seen[last])
    numbered(spark.createDataFrame(rows, schema).coalesce(1), last)
    assert sorted(seen[last]) == before


def test_clamped_time_stamps_a_late_copy_once(spark, work_dir):
    lines = behavior_lines(spark)
    job = MonotonicStampJob(os.path.join(work_dir, "out"))
    for i, (lo, hi) in enumerate([(1, 5), (4, 8), (8, 10)]):
        job(lines.where(f"line_id between {lo} and {hi}"), i)
    assert sorted(r.line_id for r in job.results(spark).collect()) == list(range(1, 11))


def test_token_totals_carry_over_and_count_copies_once(spark, work_dir):
    job = TokenTotalJob(os.path.join(work_dir, "out"))

    def lines(*rows):
        return spark.createDataFrame([(i, at("16:00") + dt.timedelta(seconds=s), line) for i, s, line in rows], "line_id long, arrival_ts timestamp, line string")

    job(lines((1, 0, "a,b"), (1, 0, "a,b"), (2, 100, "c")), 0)
    job(lines((2, 100, "c"), (3, 170, "d,,e,"), (4, 180, ",,")), 1)
    job(lines((5, 400, "f")), 2)
    job(lines((5, 400, "f")), 2)
    assert {(r.window_start.minute, r.total) for r in job.results(spark).collect()} == {(0, 6), (6, 1)}


def test_minute_counts_are_written_once(spark, work_dir):
    lines = behavior_lines(spark)
    job = MinuteCountJob(os.path.join(work_dir, "out"))
    for i, (lo, hi) in enumerate([(1, 5), (4, 7), (8, 10)]):
        job(lines.where(f"line_id between {lo} and {hi}"), i)
    job.finish(spark)
    got = {r.window_start.minute: r.cnt for r in job.results(spark).collect()}
    # Of the first minute, the lines that came before its close: 15:00:05, :20, :59 and :45.
    assert got == {0: 4, 1: 3, 2: 1}


def test_accumulators_survive_between_batches(spark, work_dir):
    job = AccumulatorWindowJob(os.path.join(work_dir, "out"), BehaviorCounts(), ["behavior"], BehaviorCounts.RESULT)
    job(_topic(spark, (1, "u1", "15:00:00"), (2, "u1", "15:01:00")), 0)
    job(_topic(spark, (3, "u1", "15:02:00"), (4, "u2", "15:31:00")), 1)
    job.finish(spark)
    job(_topic(spark, (5, "u1", "15:03:00"), (6, "u2", "15:32:00"), (7, "u2", "16:10:00")), 2)
    got = {(r.user_id, r.window_start.minute): [tuple(b) for b in r.behaviors] for r in job.results(spark).collect()}
    assert got == {("u1", 0): [(None, 3)], ("u2", 30): [(None, 2)]}
    job.finish(spark)
    assert job.results(spark).count() == 3


def test_accumulators_of_one_large_file_are_made_by_many_tasks(spark, work_dir):
    """Records that come in one partition are spread before they are parsed and added up."""
    tasks = spark.sparkContext.accumulator(0)

    class Noted(BehaviorCounts):
        seen = False

        def create(self):
            if not self.seen:
                self.seen = True
                tasks.add(1)
            return {}

    job = AccumulatorWindowJob(os.path.join(work_dir, "out"), Noted(), ["behavior"], BehaviorCounts.RESULT)
    job(_topic(spark, *[(i, f"u{i}", "15:00:00") for i in range(200)]).coalesce(1), 0)
    assert tasks.value > 4
    job.finish(spark)
    assert job.results(spark).count() == 200
