"""Co-grouping two inputs by key and tumbling window.

Both sides are tagged, unioned and grouped once by key and window, so the
co-group is one shuffle of the two narrow inputs, works the same on streams
(unlike a pandas cogroup, which only sees one micro-batch), and gives an
empty list, never null, for a side without rows. Counting group kinds needs
no lists at all. Pairings inside a group are equi-joins on key and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.datetimes import window_start_micros


def _tagged(left: DataFrame, right: DataFrame, key: str, time_col: str, size: str, left_value, right_value) -> DataFrame:
    lv = F.struct(*[F.col(c) for c in left_value]) if len(left_value) > 1 else F.col(left_value[0])
    rv = F.struct(*[F.col(c) for c in right_value]) if len(right_value) > 1 else F.col(right_value[0])
    l_rows = left.select(
        F.col(key).alias("_key"), F.window(time_col, size).alias("_w"), F.lit(True).alias("_left"), lv.alias("_lv"),
        F.lit(None).cast(right.select(rv).schema[0].dataType).alias("_rv"),
    )
    r_rows = right.select(
        F.col(key).alias("_key"), F.window(time_col, size).alias("_w"), F.lit(False).alias("_left"),
        F.lit(None).cast(left.select(lv).schema[0].dataType).alias("_lv"), rv.alias("_rv"),
    )
    return l_rows.unionByName(r_rows)


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    size: str,
    left_value: list[str],
    right_value: list[str],
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """One row per key and window with at least one row on either side, listing both sides.

    Lists keep repeats and are sorted ascending (structs field by field).
    Keys compare exactly; a null key is one group. A group's lists are held
    by one task, so this is for keys whose rows per window fit in memory.
    """
    tagged = _tagged(left, right, key, time_col, size, left_value, right_value)
    grouped = tagged.groupBy("_key", "_w").agg(
        F.sort_array(F.collect_list(F.when(F.col("_left"), F.col("_lv")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(~F.col("_left"), F.col("_rv")))).alias(right_name),
    )
    return grouped.select(
        F.col("_key").alias(key),
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        left_name,
        right_name,
    )


def cogroup_kinds(left: DataFrame, right: DataFrame, key: str, time_col: str, sizes: dict[str, int]) -> DataFrame:
    """Per window size: counts of co-groups with rows on both sides, the left only and the right only.

    ``sizes`` maps a label to a window size in microseconds. Each row is
    expanded into its window of every size, so all sizes come from one pass
    over the inputs. Built from per-group row counts, which aggregate
    partially before the shuffle, so a hot key costs nothing extra.
    """

    def expanded(df: DataFrame, is_left: int) -> DataFrame:
        windows = F.array(
            *[F.struct(F.lit(label).alias("size"), window_start_micros(time_col, us).alias("w")) for label, us in sizes.items()]
        )
        return df.select(
            F.col(key).alias("_key"),
            F.explode(windows).alias("_sw"),
            F.lit(is_left).alias("_l"),
            F.lit(1 - is_left).alias("_r"),
        ).select("_key", F.col("_sw.size").alias("window"), F.col("_sw.w").alias("_w"), "_l", "_r")

    groups = (
        expanded(left, 1)
        .unionByName(expanded(right, 0))
        .groupBy("window", "_key", "_w")
        .agg(F.sum("_l").alias("nl"), F.sum("_r").alias("nr"))
    )
    return groups.groupBy("window").agg(
        F.count(F.when((F.col("nl") > 0) & (F.col("nr") > 0), 1)).alias("both"),
        F.count(F.when(F.col("nr") == 0, 1)).alias("left_only"),
        F.count(F.when(F.col("nl") == 0, 1)).alias("right_only"),
    )


def _with_window(df: DataFrame, time_col: str, size: str) -> DataFrame:
    return df.withColumn("window_start", F.window(time_col, size).start)


def window_pairs(left: DataFrame, right: DataFrame, key: str, time_col: str, size: str) -> DataFrame:
    """Inner pairing: every left row with every right row of the same key and window.

    An equi-join on (key, window start); the output has one row per pair,
    which is what the pairing means. Skewed keys are split by adaptive
    skew-join handling.
    """
    return _with_window(left, time_col, size).join(_with_window(right, time_col, size), [key, "window_start"], "inner")


def window_unmatched(left: DataFrame, right: DataFrame, key: str, time_col: str, size: str) -> DataFrame:
    """Anti pairing: left rows with no right row of the same key and window."""
    r = _with_window(right, time_col, size).select(key, "window_start").dropDuplicates()
    return _with_window(left, time_col, size).join(r, [key, "window_start"], "left_anti")
