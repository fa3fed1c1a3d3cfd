"""Streaming window jobs with exact per-record lateness.

Spark's own watermark advances once per micro-batch, so which records count
as late would depend on how input is cut into batches. These jobs keep the
per-record rule instead: inside each micro-batch, records are classed with
the ordering-free window-close method (``classify_by_window_close``) and the
highest event time carried over from earlier batches. A job's results then
equal those of the batch job over the same input whenever micro-batches
follow arrival order, as they do for files landing in arrival order.

State (the carried maximum and the open windows) is written per batch id
under the job's output folder (see ``state.py``), so a restart from Spark's
checkpoint resumes exactly: a replayed batch reads the same state and writes
a new attempt, of which readers take one. ``finish`` writes the windows that are
still open, as the end of a bounded input does, beside the batches' own output
and without touching the state. A job that gets more input later goes on counting
them, and readers take each window's latest count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import lateness as L
from eventide.operators.parsing import distinct_lines, errors_only, parse_behavior_lines, parse_topic_records, token_counts, valid_only
from eventide.operators.scan import running_aggregate
from eventide.operators.windows import tuple_text
from eventide.session import materialize
from eventide.streaming import state
from eventide.streaming.lines import await_query

_META_SCHEMA = T.StructType([T.StructField("max_event_us", T.LongType(), True)])


def classify_with_carry(
    valid: DataFrame,
    order: list[str],
    time_col: str,
    size_us: int,
    delay_us: int,
    lateness_us: int,
    carry_max_us: int | None,
) -> DataFrame:
    """Class records of one micro-batch, given the highest event time of earlier batches.

    ``valid`` is read several times, so it should come from a checkpoint.
    """
    classed = L.classify_by_window_close(valid, order, time_col, size_us, delay_us, lateness_us, checkpoint_input=False)
    if carry_max_us is None:
        return classed
    wm = F.lit(carry_max_us - delay_us)
    last = F.unix_micros("window_end") - F.lit(1000)
    carry_rank = F.when(wm < last, 0).when(wm < last + F.lit(lateness_us), 1).otherwise(2)
    own_rank = F.when(F.col("class") == L.ON_TIME, 0).when(F.col("class") == L.LATE_ALLOWED, 1).otherwise(2)
    rank = F.greatest(carry_rank, own_rank)
    return classed.withColumn(
        "class", F.when(rank == 0, L.ON_TIME).when(rank == 1, L.LATE_ALLOWED).otherwise(L.DROPPED)
    )


def _latest(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """State left under ``folder`` by the batches before ``batch_id``; empty if there is none."""
    path = state.latest_before(spark, folder, batch_id)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def _greatest(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


class _Job:
    """Shared plumbing: folders, carried maximum, open windows."""

    def __init__(self, out_dir: str, size_us: int, delay_us: int, lateness_us: int, window_schema: T.StructType):
        self.out_dir = out_dir
        self.size_us, self.delay_us, self.lateness_us = size_us, delay_us, lateness_us
        self.window_schema = window_schema

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def carried(self, spark: SparkSession, batch_id: int):
        meta = state.latest_before(spark, self.path("state/meta"), batch_id)
        wins = state.latest_before(spark, self.path("state/windows"), batch_id)
        max_us = spark.read.parquet(meta).first()["max_event_us"] if meta else None
        open_wins = spark.read.schema(self.window_schema).parquet(wins) if wins else spark.createDataFrame([], self.window_schema)
        return max_us, open_wins

    def save_state(self, spark: SparkSession, batch_id: int, max_us, open_wins: DataFrame) -> None:
        # Outputs of the batch are written before its state, so a batch that
        # dies in between is replayed from the previous state.
        state.write_batch(open_wins, self.path("state/windows"), batch_id)
        state.write_batch(spark.createDataFrame([(max_us,)], _META_SCHEMA), self.path("state/meta"), batch_id)

    def last_windows(self, spark: SparkSession):
        """The last batch's id and the windows open after it; (None, None) before the first batch."""
        batches = state.committed_batches(spark, self.path("state/meta"))
        if not batches:
            return None, None
        last = max(batches)
        return last, self.carried(spark, last + 1)[1]

    def latest_counts(self, spark: SparkSession, schema: str, name: str) -> DataFrame:
        """Each window's latest count over all batches and ``finish``. Counts only grow, so it is the greatest."""
        written = state.read_all(spark, self.path(name), schema).unionByName(state.read_all(spark, self.path(f"finish/{name}"), schema))
        return written.groupBy(*[c for c in written.columns if c != "cnt"]).agg(F.max("cnt").alias("cnt"))

    def closed(self, max_us, extra_us: int = 0):
        if max_us is None:
            return F.lit(False)
        return F.lit(max_us - self.delay_us) >= F.unix_micros("window_end") - F.lit(1000) + F.lit(extra_us)


# --- per-user windows from the topic, late records dropped ------------------------


class TopicJob(_Job):
    """Parsing topic records and dropping late ones; invalid records go to ``quarantine``, late ones to ``late``."""

    ORDER = ["log_ts", "partition", "offset"]

    def kept(self, batch: DataFrame, batch_id: int, max_us: int | None, columns: list[str]) -> tuple[DataFrame, int | None]:
        """Records that are in time, with their window and ``columns``, and the highest event time so far."""
        # A few large files would be parsed, and folded later, by as few tasks.
        n = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parsed = materialize(parse_topic_records(batch.select(*self.ORDER, "value").repartition(n, *self.ORDER)))
        state.write_batch(errors_only(parsed).select("partition", "offset", "log_ts", "value", "error"), self.path("quarantine"), batch_id)
        valid = valid_only(parsed).select(*self.ORDER, *columns, "event_ts")
        classed = classify_with_carry(valid, self.ORDER, "event_ts", self.size_us, self.delay_us, self.lateness_us, max_us)
        late = classed.where(F.col("class") == L.DROPPED).drop("class", "window_end")
        state.write_batch(late, self.path("late"), batch_id)
        return classed.where(F.col("class") != L.DROPPED), _greatest(max_us, valid.agg(F.max(F.unix_micros("event_ts"))).first()[0])


class UserWindowJob(TopicJob):
    """Topic records to per-user window counts; each window is written once, when it closes.

    Closed windows go to ``windows`` and, as tuple text, to ``lines``.
    """

    def __init__(self, out_dir: str, size_us: int = 30 * 60 * 1_000_000, delay_us: int = L.seconds(10)):
        schema = T.StructType(
            [
                T.StructField("user_id", T.StringType(), True),
                T.StructField("window_start", T.TimestampType(), True),
                T.StructField("window_end", T.TimestampType(), True),
                T.StructField("cnt", T.LongType(), True),
            ]
        )
        super().__init__(out_dir, size_us, delay_us, 0, schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        max_us, open_wins = self.carried(batch.sparkSession, batch_id)
        rows, new_max = self.kept(batch, batch_id, max_us, ["user_id"])
        group = ["user_id", "window_start", "window_end"]
        counted = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("cnt"))
        merged = open_wins.unionByName(counted).groupBy(*group).agg(F.sum("cnt").cast("long").alias("cnt"))
        done = self.closed(new_max)
        self._emit(merged.where(done), batch_id)
        self.save_state(batch.sparkSession, batch_id, new_max, merged.where(~done))

    def _emit(self, windows: DataFrame, batch_id: int, under: str = "") -> None:
        text = windows.select(
            "user_id",
            F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("window_start"),
            F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end"),
            "cnt",
        )
        state.write_batch(text, self.path(f"{under}windows"), batch_id)
        text.select(tuple_text("user_id", "window_start", "window_end", "cnt").alias("value")).write.mode(
            "errorifexists"
        ).text(state.new_attempt_path(self.path(f"{under}lines"), batch_id))

    def finish(self, spark: SparkSession) -> None:
        """End of input: write every window still open under ``finish``."""
        last, open_wins = self.last_windows(spark)
        if open_wins is not None:
            self._emit(open_wins, last, "finish/")

    def results(self, spark: SparkSession) -> DataFrame:
        """The latest count of every window written so far."""
        return self.latest_counts(spark, "user_id string, window_start string, window_end string, cnt long", "windows")


# --- windows from captured lines, with allowed lateness ------------------------------------


class LineWindowJob(_Job):
    """Behaviour lines to counts per key and window, under allowed lateness.

    A window's count is written when it first fires (the watermark passes its
    end) and again in every batch that brings it allowed late lines; each batch
    writes only those windows, and ``results`` reads the latest count of each.
    Copies of a line count once, also when they come in different batches: the
    lines of windows that can still change are kept as state.
    """

    ORDER = ["arrival_ts", "line_id"]
    LINES = "arrival_ts timestamp, line_id long, window_end timestamp"
    KEYS: tuple[str, ...] = ()

    def __init__(
        self,
        out_dir: str,
        size_us: int = 60 * 1_000_000,
        delay_us: int = L.seconds(10),
        lateness_us: int = 0,
    ):
        bounds = [T.StructField(c, T.TimestampType(), True) for c in ("window_start", "window_end")]
        keys = [T.StructField(c, T.StringType(), True) for c in self.KEYS]
        self.counted = T.StructType([*bounds, *keys, T.StructField("cnt", T.LongType(), True)])
        schema = T.StructType([*self.counted.fields, T.StructField("fired", T.BooleanType(), True)])
        super().__init__(out_dir, size_us, delay_us, lateness_us, schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        group = ["window_start", "window_end", *self.KEYS]
        parsed = materialize(parse_behavior_lines(distinct_lines(batch)))
        state.write_batch(
            errors_only(parsed).select("line_id", "arrival_ts", "line", "error"), self.path("quarantine"), batch_id
        )
        valid = valid_only(parsed).select(*self.ORDER, *self.KEYS, "event_ts")
        max_us, open_wins = self.carried(spark, batch_id)
        classed = classify_with_carry(
            valid, self.ORDER, "event_ts", self.size_us, self.delay_us, self.lateness_us, max_us
        )
        # A copy of a line whose window is done is dropped as late, so only open windows need their lines.
        seen = _latest(spark, self.path("state/lines"), batch_id, self.LINES)
        counts = materialize(classed.where(F.col("class") != L.DROPPED).join(seen, self.ORDER, "left_anti"))
        counted = (
            counts.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("cnt"), F.max(F.col("class") == L.LATE_ALLOWED).alias("has_late"))
        )
        prev = open_wins.select(*group, "cnt", "fired", F.lit(False).alias("has_late"))
        merged = (
            prev.unionByName(counted.withColumn("fired", F.lit(False)))
            .groupBy(*group)
            .agg(
                F.sum("cnt").cast("long").alias("cnt"),
                F.max("fired").alias("fired_before"),
                F.max("has_late").alias("has_late"),
            )
        )
        new_max = _greatest(max_us, valid.agg(F.max(F.unix_micros("event_ts"))).first()[0])
        passed = self.closed(new_max)
        fires = (passed & ~F.col("fired_before")) | F.col("has_late")
        merged = merged.withColumn("_fires", fires).withColumn("fired", F.col("fired_before") | passed)
        state.write_batch(merged.where("_fires").select(*group, "cnt"), self.path("counts"), batch_id)
        # A window past its allowed lateness can change no more; keep the rest.
        finished = self.closed(new_max, self.lateness_us)
        lines = seen.unionByName(counts.select(*seen.columns)).where(~finished)
        state.write_batch(lines, self.path("state/lines"), batch_id)
        self.save_state(spark, batch_id, new_max, merged.where(~finished).select(*group, "cnt", "fired"))

    def finish(self, spark: SparkSession) -> None:
        """End of input: write every window that has not fired yet under ``finish``."""
        last, open_wins = self.last_windows(spark)
        if open_wins is not None:
            pending = open_wins.where(~F.col("fired")).select(*self.counted.names)
            state.write_batch(pending, self.path("finish/counts"), last)

    def results(self, spark: SparkSession) -> DataFrame:
        """The latest count of every window that has fired."""
        return self.latest_counts(spark, self.counted, "counts")


class NameWindowJob(LineWindowJob):
    """Counts per name and minute; windows take late lines for another 15 seconds."""

    KEYS = ("name",)

    def __init__(self, out_dir: str, size_us: int = 60 * 1_000_000, delay_us: int = L.seconds(10), lateness_us: int = L.seconds(15)):
        super().__init__(out_dir, size_us, delay_us, lateness_us)


class MinuteCountJob(LineWindowJob):
    """One count per minute over all lines; late lines are dropped, so each window is written once."""


# --- token totals by arrival time ------------------------------------------------------


class RecentLines:
    """Removes copies of captured lines, also those that come in a later micro-batch.

    The capture writes a line twice within moments, with one id and arrival
    time. So the state is only the lines of the last ``reach_us`` before the newest arrival.
    """

    LINES = "arrival_ts timestamp, line_id long"

    def __init__(self, folder: str, reach_us: int = 10 * 60 * 1_000_000):
        self.folder, self.reach_us = folder, reach_us

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's lines that no earlier batch has had, stored."""
        seen = _latest(batch.sparkSession, self.folder, batch_id, self.LINES)
        return materialize(distinct_lines(batch).join(seen, seen.columns, "left_anti"))

    def save(self, lines: DataFrame, batch_id: int) -> None:
        """Remember the lines that ``new`` returned."""
        seen = _latest(lines.sparkSession, self.folder, batch_id, self.LINES)
        known = seen.unionByName(lines.select(*seen.columns))
        newest = known.agg(F.max(F.unix_micros("arrival_ts"))).first()[0] or 0
        state.write_batch(known.where(F.unix_micros("arrival_ts") >= newest - self.reach_us), self.folder, batch_id)


class TokenTotalJob:
    """Comma-separated lines to the total of their tokens per window of arrival time.

    Each batch writes the totals so far of the windows it adds to. A window's last
    total is its greatest; open totals carry over a restart because they are read back from there.
    """

    TOTALS = "window_start timestamp, window_end timestamp, total long"

    def __init__(self, out_dir: str, size: str = "3 minutes"):
        self.totals, self.size = os.path.join(out_dir, "totals"), size
        self.open, self.recent = os.path.join(out_dir, "state/totals"), RecentLines(os.path.join(out_dir, "state/lines"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = self.recent.new(batch, batch_id)
        window = F.window("arrival_ts", self.size)
        added = token_counts(lines).groupBy(window.alias("w")).agg(F.sum("n_tokens").alias("added")).where("added > 0")
        before = _latest(batch.sparkSession, self.open, batch_id, self.TOTALS)
        both = before.withColumn("added", F.lit(0).cast("long")).unionByName(
            added.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.lit(0).cast("long").alias("total"), "added")
        )
        summed = materialize(both.groupBy("window_start", "window_end").agg(F.sum(F.col("total") + F.col("added")).alias("total"), F.sum("added").alias("added")))
        state.write_batch(summed.where("added > 0").drop("added"), self.totals, batch_id)
        # Lines come in the order of arrival, so only windows near the newest arrival can still grow.
        newest = summed.agg(F.max(F.unix_micros("window_end"))).first()[0] or 0
        state.write_batch(summed.where(F.unix_micros("window_end") >= newest - self.recent.reach_us).drop("added"), self.open, batch_id)
        self.recent.save(lines, batch_id)

    def results(self, spark: SparkSession) -> DataFrame:
        """The last total of every window that has tokens."""
        written = state.read_all(spark, self.totals, self.TOTALS)
        return written.groupBy("window_start", "window_end").agg(F.max("total").alias("total"))


# --- clamped event time: the highest event time seen so far ----------------------


class MonotonicStampJob:
    """Stamps every valid behaviour line with the highest event time seen so far.

    Inside a micro-batch the running maximum comes from the two-level
    ordered scan; the maximum of earlier batches is carried in batch-versioned
    state, so a restart continues the same sequence. A line is stamped once, also
    if its copy comes in a later batch.
    """

    ORDER = ["arrival_ts", "line_id"]

    def __init__(self, out_dir: str):
        self.out_dir = out_dir
        self.recent = RecentLines(self.path("state/lines"))

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        meta = state.latest_before(spark, self.path("state/meta"), batch_id)
        carry = spark.read.parquet(meta).first()["max_event_us"] if meta else None
        lines = self.recent.new(batch, batch_id)
        valid = valid_only(parse_behavior_lines(lines)).select(*self.ORDER, "event_ts")
        stamped = running_aggregate(valid, self.ORDER, "event_ts", "max", through="_local", distinct_order=True)
        clamped = F.col("_local") if carry is None else F.greatest(F.col("_local"), F.timestamp_micros(F.lit(carry)))
        out = stamped.withColumn("clamped_ts", clamped).drop("_local").withColumn(
            "moved", F.col("clamped_ts") > F.col("event_ts")
        )
        state.write_batch(out, self.path("stamps"), batch_id)
        self.recent.save(lines, batch_id)
        new_max = _greatest(carry, stamped.agg(F.max(F.unix_micros("event_ts"))).first()[0])
        state.write_batch(spark.createDataFrame([(new_max,)], _META_SCHEMA), self.path("state/meta"), batch_id)

    def results(self, spark: SparkSession) -> DataFrame:
        schema = "line_id long, arrival_ts timestamp, event_ts timestamp, clamped_ts timestamp, moved boolean"
        return state.read_all(spark, self.path("stamps"), schema).select(
            "line_id", "arrival_ts", "event_ts", "clamped_ts", "moved"
        )


def run_batches(stream: DataFrame, handler, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run ``handler`` over every micro-batch available now, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    await_query(query, timeout_s)
