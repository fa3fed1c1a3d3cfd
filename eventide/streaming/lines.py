"""Streams of text lines read from a folder, the replacement for a socket source.

New files landing in the folder are new input; the file source records which
files it has read in its checkpoint, so a restarted query reads each file once.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import materialize, stored, use_utc
from eventide.streaming import state


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, separator: str = "\n") -> DataFrame:
    """Stream every line of the text files in ``folder`` as ``value``.

    Lines split on ``separator`` only, so with the default a carriage return inside a
    line is kept; an empty line gives an empty string.
    """
    use_utc(spark)
    reader = spark.readStream.option("lineSep", separator).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def with_places(lines: DataFrame) -> DataFrame:
    """Add where each line of a text stream stands: file path, first byte of the block, and time of writing."""
    place = F.col("_metadata")
    return lines.select("value", place["file_path"].alias("path"), place["file_block_start"].alias("block"), place["file_modification_time"].alias("written"))


class NumberedLines:
    """``foreachBatch`` handler that gives plain text lines an id and an arrival time.

    The lines come from ``with_places``. Ids count on from 0 over all micro-batches, in the order of the
    files' paths and of the lines in each file, so files must be named in the order
    they are written. Spark hands files on by time of writing, to the millisecond: a limit on files per
    micro-batch is safe only if no two files share a time. A line arrives one microsecond or more after the line before it, and no
    earlier than its batch was written. The rows (line_id, arrival_ts, line) go to ``handler``.

    The next id is kept per batch id under ``state_dir``: a batch that is replayed
    after a restart gives every line the number and time it had.
    """

    def __init__(self, handler: Callable[[DataFrame, int], None], state_dir: str):
        self.handler, self.state_dir = handler, state_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = state.latest_before(spark, self.state_dir, batch_id)
        next_id, clock = spark.read.parquet(earlier).select("next_id", "clock").first() if earlier else (0, 0)
        placed = materialize(batch.withColumn("at", F.monotonically_increasing_id()))
        # One row a block of a file. Its lines were read in order by one task, so their places follow each other.
        blocks = stored(placed.groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines"), F.max("written").alias("written")), "text-blocks")
        lines, written = blocks.agg(F.coalesce(F.sum("lines"), F.lit(0)), F.max(F.unix_micros("written"))).first()
        clock = max(clock, written or 0)
        before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
        starts = blocks.select("path", "block", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("start"))
        nth = F.col("start") + F.col("at") - F.col("first")
        numbered = placed.join(starts, ["path", "block"]).select((nth + next_id).alias("line_id"), F.timestamp_micros(nth + clock).alias("arrival_ts"), F.col("value").alias("line"))
        self.handler(numbered, batch_id)
        state.write_batch(spark.createDataFrame([(next_id + lines, clock + lines)], "next_id long, clock long"), self.state_dir, batch_id)


def stream_table(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` (and its subfolders) with a fixed schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_parquet(stream: DataFrame, out_dir: str, checkpoint: str, timeout_s: float | None = None) -> None:
    """Write a stream to Parquet files until the input available now is consumed.

    The file sink with a checkpoint is exactly-once: a restart neither loses
    nor repeats rows.
    """
    query = (
        stream.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    await_query(query, timeout_s)


def await_query(query, timeout_s: float | None = None) -> None:
    """Wait for a query started with ``availableNow`` to finish, as long as it takes unless ``timeout_s`` is given."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_live(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, every: str = "10 seconds"):
    """Run ``handler`` over each micro-batch for as long as records arrive; returns the running query.

    The query goes on from ``checkpoint`` if it has run before. End it with ``stop_live``.
    """
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def stop_live(query, grace_s: float = 600.0) -> None:
    """Stop a query from ``start_live`` once the micro-batch under way has ended, or after ``grace_s`` seconds.

    A batch that is cut off is replayed when the query starts again. An
    error that had already ended the query is raised.
    """
    deadline = time.monotonic() + grace_s
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.1)
    failed = query.exception()
    query.stop()
    if failed is not None:
        raise RuntimeError(str(failed))


def run_until(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, stop_file: str, every: str = "10 seconds", poll_s: float = 5.0) -> None:
    """Run ``handler`` as records arrive until someone creates ``stop_file``; the next run goes on from ``checkpoint``."""
    query = start_live(stream, handler, checkpoint, every)
    while query.isActive and not state.exists(stream.sparkSession, stop_file):
        query.awaitTermination(poll_s)
    stop_live(query)
