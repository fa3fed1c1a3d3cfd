"""Joining each row with the latest earlier row of the other side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize


def join_latest(left: DataFrame, right: DataFrame, key: str, time_col: str, tie: str, columns: list[str]) -> DataFrame:
    """Add to each ``left`` row the ``columns`` of the latest ``right`` row with its key, at or before its time.

    Among right rows with one key and time, the greatest ``tie`` is the latest. Rows
    without an earlier right row get nulls. There is no limit on age. Null keys are one key.

    Both sides are put in one order of key and time and cut into parts of equal
    size, so a key with very many rows is spread over several parts. Each part is
    searched on its own; what a part passes on to the next ones is at most the last right
    row of a key that goes on there.
    """
    order = [key, time_col, "_left", "_tie"]
    rows = left.select(key, time_col, F.lit(True).alias("_left"), F.struct(*left.columns).alias("_row"))
    seen = right.select(key, time_col, F.lit(False).alias("_left"), F.col(tie).alias("_tie"), F.struct(*columns).alias("_latest"))
    both = materialize(rows.unionByName(seen, allowMissingColumns=True))
    parts = max(1, both.rdd.getNumPartitions())
    # Written once: a row's part must not change when a lost task is run again.
    dealt = materialize(both.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))

    # Keys that lie in several parts: fewer than there are parts.
    met = dealt.select(key, "_part").distinct()
    cut = met.groupBy(key).agg(F.min("_part").alias("_first"), F.max("_part").alias("_last")).where("_first < _last")
    ends = dealt.where("not _left").join(cut, dealt[key].eqNullSafe(cut[key]), "left_semi")
    ends = ends.groupBy(key, "_part").agg(F.max_by("_latest", F.struct(time_col, "_tie")).alias("_passed"))
    on = met[key].eqNullSafe(cut[key])
    spread = met.join(cut, on, "left_semi").unionByName(ends, allowMissingColumns=True)
    spread = spread.groupBy(key, "_part").agg(F.first("_passed", ignorenulls=True).alias("_passed"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = spread.select(F.col(key).alias("_key"), F.col("_part").alias("_in"), F.last("_passed", ignorenulls=True).over(earlier).alias("_carried"))

    through = Window.partitionBy("_part", key).orderBy(time_col, "_left", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = dealt.withColumn("_latest", F.last("_latest", ignorenulls=True).over(through)).where("_left")
    joined = found.join(F.broadcast(carried), (F.col("_part") == F.col("_in")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    latest = F.coalesce("_latest", "_carried")
    return joined.select("_row.*", *[latest[c].alias(c) for c in columns])
