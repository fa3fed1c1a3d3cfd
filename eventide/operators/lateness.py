"""Event time in arrival order: watermarks, late records and window firings.

Records arrive in an order given by an arrival key (for the topic: log time,
partition, offset; for captured lines: arrival time, line id). The watermark
a record meets is the highest event time among records strictly before it,
minus a delay. It is one value for the whole stream, not one per key.

A record's class depends on its window's end, not on its own time. With
allowed lateness ``L``: ``on_time`` when there is no watermark yet or it is
earlier than ``end - 1 ms``; ``late_allowed`` when it is earlier than
``end - 1 ms + L``; else ``dropped``.

Two exact ways to class records are offered:

* ``with_watermark`` computes each record's watermark with the two-level
  ordered scan (see ``scan.py``) and classes from it. Use it when the
  watermark itself is wanted.
* ``classify_by_window_close`` needs no ordering of rows at all. A record
  whose window ends at ``end`` is dropped exactly when some earlier record
  has event time at or past ``end - 1 ms + delay + L``. So for every window
  it is enough to know the earliest arrival key among records past that
  threshold: one aggregate per window (a table the size of the time span,
  not of the data), a suffix minimum over it, and an equi-join back. It is
  the cheap path for jobs that only count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.datetimes import align_micros, micros
from eventide.operators.scan import running_aggregate
from eventide.session import materialize, stored

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
DROPPED = "dropped"

_MS = 1000
_US_PER_SECOND = 1_000_000


def seconds(value: float) -> int:
    """Seconds to microseconds."""
    return int(round(value * _US_PER_SECOND))


def with_watermark(
    df: DataFrame,
    order: list[str],
    time_col: str = "event_ts",
    delay_us: int = seconds(10),
    out: str = "watermark",
    through: str | None = None,
    distinct_order: bool = False,
) -> DataFrame:
    """Add the watermark each record meets on arrival: highest earlier event time minus ``delay_us``.

    Null for the first record. ``through`` optionally names the highest
    event time including the record itself (the clamped time).
    """
    prev = "_prev_max_event"
    scanned = running_aggregate(df, order, time_col, "max", before=prev, through=through, distinct_order=distinct_order)
    return scanned.withColumn(out, F.timestamp_micros(micros(prev) - F.lit(delay_us))).drop(prev)


def class_from_watermark(
    watermark: Column, window_end: Column, lateness_us: int = 0
) -> Column:
    """Class a record from its watermark and its window's end (see module docs)."""
    wm = micros(watermark)
    last_instant = micros(window_end) - F.lit(_MS)
    return (
        F.when(wm.isNull() | (wm < last_instant), F.lit(ON_TIME))
        .when(wm < last_instant + F.lit(lateness_us), F.lit(LATE_ALLOWED))
        .otherwise(F.lit(DROPPED))
    )


def classify_by_window_close(
    df: DataFrame,
    order: list[str],
    time_col: str,
    size_us: int,
    delay_us: int,
    lateness_us: int = 0,
    out: str = "class",
    checkpoint_input: bool = True,
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and the lateness class of every record, without ordering rows.

    Exact for a unique arrival key; rows sharing a whole key are treated as
    copies that arrive together. The records are read twice (for the close
    table and for the join), so they are checkpointed first unless the
    caller passes an input that is already materialized.
    """
    key = F.struct(*[F.col(c) for c in order])
    ts = micros(time_col)
    rec = df.withColumn("_ws", align_micros(ts, size_us)).withColumn("_akey", key)
    if checkpoint_input:
        rec = materialize(rec)
    closes = _close_table(rec, time_col, size_us, delay_us, lateness_us, order)
    joined = rec.join(closes, rec["_ws"] == closes["k"], "left").drop("k")
    f1, f2, me = F.col("_first_on_time_close"), F.col("_first_late_close"), F.col("_akey")
    cls = (
        F.when(f1.isNull() | (f1 >= me), F.lit(ON_TIME))
        .when(f2.isNull() | (f2 >= me), F.lit(LATE_ALLOWED))
        .otherwise(F.lit(DROPPED))
    )
    return joined.select(
        *df.columns,
        F.timestamp_micros(F.col("_ws")).alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        cls.alias(out),
    )


def _first_arrivals(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Per group, the smallest ``order`` tuple as the struct ``first_key``.

    ``min`` over a struct is a sort-based aggregate that sorts every row, so
    the first order column is reduced with a hash aggregate, and only rows tied
    on it go through the struct minimum.
    """
    least = stored(rows.groupBy(*group).agg(F.min(order[0]).alias(order[0])), "first-arrivals")
    tied = rows.join(least, [*group, order[0]], "left_semi")
    return tied.groupBy(*group).agg(F.min(F.struct(*order)).alias("first_key"))


def _close_table(
    rec: DataFrame, time_col: str, size_us: int, delay_us: int, lateness_us: int, order: list[str]
) -> DataFrame:
    """Per window start ``k`` present in ``rec``: earliest arrival key of a record that closes it.

    ``_first_on_time_close`` ends on-time arrival, ``_first_late_close``
    ends allowed lateness. ``rec`` carries ``_ws`` (window start, us) and
    the ``order`` columns of the arrival key. The table is stored, so that
    joining it to the records is planned from its size.
    """
    ts = micros(time_col)

    def closes(extra_us: int) -> DataFrame:
        # A record closes every window whose start is at or below this bound, once it has arrived.
        bound = align_micros(ts + F.lit(_MS - delay_us - extra_us - size_us), size_us)
        return _first_arrivals(rec.select(bound.alias("k"), *order), ["k"], order)

    on_time = closes(0).withColumnRenamed("first_key", "_on")
    late = closes(lateness_us).withColumnRenamed("first_key", "_late") if lateness_us else on_time.select("k", F.col("_on").alias("_late"))
    windows = rec.select(F.col("_ws").alias("k"), F.lit(True).alias("_window")).distinct()
    per_k = windows.unionByName(on_time, allowMissingColumns=True).unionByName(late, allowMissingColumns=True)
    # Suffix minimum over window starts, latest first: the earliest arrival
    # of any record that closes window k. A few rows per window start, so the
    # table grows with the time span, not with the data.
    suffix = Window.orderBy(F.col("k").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    table = per_k.select(
        "k", "_window", F.min("_on").over(suffix).alias("_first_on_time_close"), F.min("_late").over(suffix).alias("_first_late_close")
    )
    return stored(table.where("_window").drop("_window"), "window-closes")


def window_close_arrivals(df: DataFrame, order: list[str], time_col: str, size_us: int, delay_us: int) -> DataFrame:
    """Per window holding records: the arrival key of the record after which the window closes.

    The window closes when the watermark taken after a record reaches its
    end minus 1 ms; ``closed_by`` is that record's arrival key (a struct of
    ``order``), null when it never closes before the input ends.
    """
    key = F.struct(*[F.col(c) for c in order])
    rec = materialize(df.withColumn("_ws", align_micros(micros(time_col), size_us)).withColumn("_akey", key))
    closes = _close_table(rec, time_col, size_us, delay_us, 0, order)
    return closes.select(
        F.timestamp_micros(F.col("k")).alias("window_start"),
        F.timestamp_micros(F.col("k") + F.lit(size_us)).alias("window_end"),
        F.col("_first_on_time_close").alias("closed_by"),
    )


def window_firings(classed: DataFrame, keys: list[str], order: list[str], class_col: str = "class") -> DataFrame:
    """Every firing of each key and window under allowed lateness.

    A key and window with on-time records fires first with their count;
    every later ``late_allowed`` record fires it again with the whole count
    so far. A window with no on-time records fires first at its first
    allowed late record. Dropped records never count or fire. Only late
    records are ranked, so the shuffle carries partial counts plus the few
    late rows.
    """
    group = [*keys, "window_start", "window_end"]
    on_time = (
        classed.where(F.col(class_col) == ON_TIME)
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_n_on"))
    )
    late = classed.where(F.col(class_col) == LATE_ALLOWED).select(
        *group, F.struct(*[F.col(c) for c in order]).alias("_akey")
    )
    rank = Window.partitionBy(*group).orderBy("_akey")
    late = late.withColumn("_i", F.row_number().over(rank))
    counts = on_time.select(*[F.col(c).alias(f"_on_{c}") for c in group], "_n_on")
    cond = [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in group]
    late_fired = late.join(counts, cond, "left").select(
        *group,
        (F.col("_i") + F.when(F.col("_n_on").isNotNull(), 1).otherwise(0)).cast("int").alias("firing"),
        (F.coalesce(F.col("_n_on"), F.lit(0)) + F.col("_i")).cast("long").alias("cnt"),
    )
    first = on_time.select(*group, F.lit(1).cast("int").alias("firing"), F.col("_n_on").cast("long").alias("cnt"))
    return first.unionByName(late_fired)


def kept_counts(classed: DataFrame, keys: list[str], class_col: str = "class") -> DataFrame:
    """Final count per key and window over records that are not dropped."""
    return (
        classed.where(F.col(class_col) != DROPPED)
        .groupBy("window_start", "window_end", *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
