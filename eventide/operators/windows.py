"""Tumbling windows and the counts and sums taken over them.

Windows are half-open ``[start, start + size)`` and aligned to the epoch in
UTC. Window assignment is arithmetic on the time column (``F.window`` for a
tumbling window is a projection, not an expand), and every aggregate is a
hash aggregate with a map-side partial step, so a hot key or a hot window
costs one partial row per task in the shuffle, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.datetimes import EVENT_TIME_PATTERN, align_micros, micros


def tumble(df: DataFrame, time_col: str, size: str, prefix: str = "window_") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the ``size`` tumbling window holding ``time_col``.

    Rows with a null time get no window and are removed, as Spark's window
    assignment does; callers validate times first.
    """
    w = F.window(F.col(time_col), size)
    return df.withColumn("_w", w).select(
        *[c for c in df.columns],
        F.col("_w.start").alias(f"{prefix}start"),
        F.col("_w.end").alias(f"{prefix}end"),
    ).where(F.col(f"{prefix}start").isNotNull())


def with_window_max(df: DataFrame, end_col: str = "window_end", out: str = "window_max_ts") -> DataFrame:
    """Add the window's last instant, its end minus 1 ms."""
    return df.withColumn(out, F.timestamp_micros(F.unix_micros(end_col) - F.lit(1000)))


def window_counts(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: list[str] | tuple[str, ...] = (),
    out: str = "cnt",
    weight: str | None = None,
) -> DataFrame:
    """Count (or sum ``weight``) per key and tumbling window.

    With no keys this is one row per window over all rows. A null key is one
    group. Only windows holding at least one row appear.
    """
    windowed = df.select(*keys, F.window(F.col(time_col), size).alias("_w"), *( [weight] if weight else []))
    agg = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return windowed.groupBy(*keys, "_w").agg(agg.alias(out)).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, out
    )


def gap_sessions(df: DataFrame, keys: list[str], time_col: str, gap_us: int) -> DataFrame:
    """Sessions per key: rows with no pause longer than ``gap_us`` between them.

    Adds ``session_start``, ``session_end`` and ``events`` to the keys; a pause of exactly
    the gap continues a session. Two rows in one slot as long as the gap always
    share a session, so each task first reduces a key to one row a slot. What is
    then put in order per key grows with the time span, not with the key's rows.
    """
    slots = (
        df.select(*keys, micros(time_col).alias("_at"))
        .groupBy(*keys, align_micros(F.col("_at"), gap_us).alias("_slot"))
        .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy(*keys).orderBy("_slot")
    begins = F.coalesce((F.col("_first") - F.lag("_last").over(order) > gap_us).cast("int"), F.lit(0))
    numbered = slots.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order))
    return (
        numbered.groupBy(*keys, "_session")
        .agg(
            F.timestamp_micros(F.min("_first")).alias("session_start"),
            F.timestamp_micros(F.max("_last")).alias("session_end"),
            F.sum("_n").alias("events"),
        )
        .drop("_session")
    )


def sliding_counts(df: DataFrame, time_col: str, size_us: int, slide_us: int, keys: list[str], out: str = "cnt") -> DataFrame:
    """Count per key and sliding window; ``size_us`` is a multiple of ``slide_us``.

    Rows are counted once, per key and slide. Only those counts, not the rows, are
    then added up in each window that covers them.
    """
    slots = df.groupBy(*keys, align_micros(micros(time_col), slide_us).alias("_slot")).agg(F.count(F.lit(1)).alias("_n"))
    starts = F.explode(F.sequence(F.col("_slot") - F.lit(size_us - slide_us), F.col("_slot"), F.lit(slide_us)))
    covered = slots.select(*keys, "_n", starts.alias("_start"))
    return covered.groupBy("_start", *keys).agg(F.sum("_n").alias(out)).select(
        F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"), *keys, out
    )


def format_bounds(df: DataFrame, pattern: str = EVENT_TIME_PATTERN, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Print window bounds as text in ``pattern`` (UTC, 24-hour clock by default)."""
    return df.withColumn(start, F.date_format(start, pattern)).withColumn(end, F.date_format(end, pattern))


def tuple_text(*cols: Column | str) -> Column:
    """Render fields as ``(a,b,c)``: comma-joined, unquoted, a null printed as ``null``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
