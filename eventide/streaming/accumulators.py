"""User accumulators over the windows of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.operators import lateness as L
from eventide.operators.udfs import Accumulator, merge_states, window_states
from eventide.session import materialize
from eventide.streaming import state
from eventide.streaming.windows import TopicJob


class AccumulatorWindowJob(TopicJob):
    """Topic records folded into any mergeable accumulator per user and window.

    Records, watermark and late records are those of ``UserWindowJob``. The
    accumulators of open windows are kept, pickled, between micro-batches and over
    restarts. A window's result is written to ``windows`` once, when the window
    closes, or by ``finish``. ``columns`` are the parsed fields that the accumulator reads.
    """

    def __init__(self, out_dir: str, accumulator: Accumulator, columns: list[str], result_schema: str, size_us: int = 30 * 60 * 1_000_000, delay_us: int = L.seconds(10)):
        self.accumulator, self.columns, self.result_schema = accumulator, columns, result_schema
        bounds = [T.StructField(c, T.TimestampType()) for c in ("window_start", "window_end")]
        key = T.StructField("user_id", T.StringType())
        super().__init__(out_dir, size_us, delay_us, 0, T.StructType([key, *bounds, T.StructField("_state", T.BinaryType())]))
        self.written = T.StructType([key, *bounds, *T._parse_datatype_string(result_schema).fields])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        max_us, open_wins = self.carried(batch.sparkSession, batch_id)
        rows, new_max = self.kept(batch, batch_id, max_us, ["user_id", *self.columns])
        states = window_states(rows.select("user_id", "event_ts", *self.columns), ["user_id"], "event_ts", f"{self.size_us} microseconds", self.accumulator)
        merged = materialize(merge_states(open_wins.unionByName(states), self.accumulator))
        done = self.closed(new_max)
        state.write_batch(self._results(merged.where(done)), self.path("windows"), batch_id)
        self.save_state(batch.sparkSession, batch_id, new_max, merged.where(~done))

    def _results(self, states: DataFrame) -> DataFrame:
        return merge_states(states, self.accumulator, self.result_schema, merged=True)

    def finish(self, spark: SparkSession) -> None:
        """End of input: write the result of every open window under ``finish``."""
        last, open_wins = self.last_windows(spark)
        if open_wins is not None:
            state.write_batch(self._results(open_wins), self.path("finish/windows"), last)

    def results(self, spark: SparkSession) -> DataFrame:
        """The result of every window that has closed, and of those open at the last ``finish``."""
        ended = state.read_all(spark, self.path("windows"), self.written)
        last = state.latest_before(spark, self.path("finish/windows"), max(state.committed_batches(spark, self.path("state/meta")), default=-1) + 1)
        if last is None:
            return ended
        keys = ["user_id", "window_start", "window_end"]
        pending = spark.read.schema(self.written).parquet(last)
        closed_since = ended.select(*[ended[k].alias(f"_{k}") for k in keys])
        return ended.unionByName(pending.join(closed_since, [pending[k].eqNullSafe(closed_since[f"_{k}"]) for k in keys], "left_anti"))
