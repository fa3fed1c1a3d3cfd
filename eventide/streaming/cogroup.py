"""Streaming co-group of member activity and profile lines per processing-time window.

Spark's state store keeps each open window's rows across micro-batches and
restarts, so rows buffered for a window survive a stop. The query runs in
update mode: every micro-batch writes the groups it changed, and the latest
row per member and window is the group's current content. Copies of a line
(same line id, same arrival time) are dropped within the watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parsing import split_behavior_pair, split_user_info
from eventide.streaming import state
from eventide.streaming.lines import await_query


def cogroup_stream(activity: DataFrame, profiles: DataFrame, size: str, slack: str | None = None) -> DataFrame:
    """Streaming co-group of two streams of ``line_id, arrival_ts, line`` rows.

    ``slack`` is how far behind the latest arrival a line may still come
    (default: one window); arrival time is processing time, so lines are
    normally in order.
    """
    slack = slack or size

    def prepared(df: DataFrame) -> DataFrame:
        return df.withWatermark("arrival_ts", slack).dropDuplicatesWithinWatermark(["line_id"])

    left = split_behavior_pair(prepared(activity)).where(~F.col("short"))
    right = split_user_info(prepared(profiles)).where(~F.col("short"))
    tagged = left.select(
        "member", "arrival_ts", F.lit(True).alias("_left"), F.col("behavior").alias("_b"),
        F.lit(None).cast("struct<name:string,city:string>").alias("_p"),
    ).unionByName(
        right.select(
            "member", "arrival_ts", F.lit(False).alias("_left"), F.lit(None).cast("string").alias("_b"),
            F.struct("name", "city").alias("_p"),
        )
    )
    return tagged.groupBy("member", F.window("arrival_ts", size).alias("w")).agg(
        F.collect_list(F.when(F.col("_left"), F.col("_b"))).alias("left"),
        F.collect_list(F.when(~F.col("_left"), F.col("_p"))).alias("right"),
    )


class CogroupJob:
    """Writes each micro-batch's changed groups, lists sorted, under ``out_dir/updates``."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "member",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.sort_array("left").alias("left"),
            F.sort_array("right").alias("right"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        state.write_batch(rows, os.path.join(self.out_dir, "updates"), batch_id)

    def results(self, spark: SparkSession) -> DataFrame:
        """The latest row written for each member and window."""
        schema = (
            "member string, window_start timestamp, window_end timestamp, left array<string>, "
            "right array<struct<name:string,city:string>>, batch_id long"
        )
        updates = state.read_all(spark, os.path.join(self.out_dir, "updates"), schema)
        latest = updates.groupBy("member", "window_start").agg(F.max_by(F.struct(*updates.columns), "batch_id").alias("r"))
        return latest.select("r.member", "r.window_start", "r.window_end", "r.left", "r.right")


def run_cogroup(
    stream: DataFrame, job: CogroupJob, checkpoint: str, timeout_s: float | None = None, state_partitions: int | None = None
) -> None:
    """Run the co-group over everything available now, resuming from ``checkpoint``.

    Each stateful operator keeps one state store per shuffle partition, fixed
    when the query first starts; ``state_partitions`` sets that number for a
    new query (a restarted one keeps the count in its checkpoint).
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(job)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    await_query(query, timeout_s)
