"""Alerts about items that a user put in the cart and has not bought some time later.

A cart event is decided once the watermark, the highest event time so far less a
delay, has passed the time that the user is given. A purchase counts if it has
arrived by then. As in ``windows.py``, the rule holds record by record and not micro-batch by
micro-batch, and all state is written under its batch id, so a replayed batch
raises the same alerts and none twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import seconds
from eventide.operators.parsing import EVENT_IDENTITY, errors_only, events_of, parse_topic_records
from eventide.operators.scan import running_aggregate
from eventide.session import materialize, stored
from eventide.sinks.loads import read_loads
from eventide.streaming import state


def _only(newest: DataFrame) -> Column:
    """The time in a table of at most one row, null if it has none."""
    row = newest.select(F.unix_micros("newest")).first()
    return F.timestamp_micros(F.lit(row and row[0]).cast("long"))


class CartAlertJob:
    """``foreachBatch`` handler: topic records to one alert per abandoned cart event, under ``alerts``.

    Micro-batches follow arrival order. Events without a user or an item raise nothing, but
    their times count for the watermark. Invalid records go to ``quarantine``.

    A cart event can arrive long after its time, and a purchase that came before it still counts. So
    purchases are kept for good, split by day; a batch reads only the days of the
    carts that it decides.
    """

    ORDER = ["log_ts", "partition", "offset"]
    CARTS = "partition int, offset long, log_ts timestamp, user_id string, item_id string, event_ts timestamp"
    BUYS = "user_id string, item_id string, event_ts timestamp, first struct<log_ts:timestamp,partition:int,offset:long,newest:timestamp>, day date"
    SEEN = "partition int, log_ts timestamp, key_digest binary, value_digest binary"
    ALERTS = "partition int, offset long, user_id string, item_id string, cart_ts timestamp"

    def __init__(self, out_dir: str, patience_us: int = 30 * 60 * 1_000_000, delay_us: int = seconds(10)):
        self.out_dir, self.patience_us, self.delay_us = out_dir, patience_us, delay_us

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _carried(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        path = state.latest_before(spark, self.path(f"state/{name}"), batch_id)
        return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = materialize(parse_topic_records(batch))
        state.write_batch(errors_only(parsed).select(*self.ORDER, "value", "error"), self.path("quarantine"), batch_id)

        # A record sent again has the log time of the first, so only the last instant of earlier batches can hold its first copy.
        seen = self._carried(spark, "seen", batch_id, self.SEEN)
        earlier = seen.toDF(*[f"_{c}" for c in seen.columns])
        events = materialize(events_of(parsed).join(earlier, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_IDENTITY], "left_anti"))
        told = events.select(*EVENT_IDENTITY).unionByName(seen)
        last = told.agg(F.max("log_ts").alias("_last"))

        before = self._carried(spark, "newest", batch_id, "newest timestamp")
        newest = stored(events.select(F.col("event_ts").alias("newest")).unionByName(before).agg(F.max("newest").alias("newest")), "newest")
        step = F.lower(F.trim("behavior"))
        placed = events.select(*self.ORDER, "user_id", "item_id", "event_ts", step.alias("step"))
        self._keep_purchases(placed, _only(before), batch_id)

        known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
        added = placed.where((F.col("step") == "cart") & known).drop("step")
        carts = self._carried(spark, "carts", batch_id, self.CARTS).unionByName(added)
        due = F.unix_micros(_only(newest)) - self.delay_us >= F.unix_micros("event_ts") + self.patience_us
        carts = materialize(carts.withColumn("due", due))
        state.write_batch(self._abandoned(carts.where("due").drop("due")), self.path("alerts"), batch_id)

        state.write_batch(carts.where("not due").drop("due"), self.path("state/carts"), batch_id)
        state.write_batch(told.join(F.broadcast(last), F.col("log_ts") == F.col("_last"), "left_semi"), self.path("state/seen"), batch_id)
        state.write_batch(newest, self.path("state/newest"), batch_id)

    def _keep_purchases(self, placed: DataFrame, carried: Column, batch_id: int) -> None:
        """Store, per user, item and time, the first purchase to arrive, with the newest event time before it."""
        ranked = running_aggregate(placed, self.ORDER, "event_ts", before="ahead", checkpoint_input=False)
        bought = ranked.where("step = 'buy' and user_id is not null and item_id is not null")
        first = F.min(F.struct(*self.ORDER, F.greatest("ahead", carried).alias("newest"))).alias("first")
        buys = bought.groupBy("user_id", "item_id", "event_ts").agg(first).withColumn("day", F.to_date("event_ts"))
        state.write_batch(buys, self.path("state/buys"), batch_id, ("day",))

    def _abandoned(self, carts: DataFrame) -> DataFrame:
        """Alerts for those of the decided ``carts`` whose item was not bought in time.

        Of the purchases in a cart event's period the first to arrive decides: if that one came too late, all did.
        """
        spark = carts.sparkSession
        group = ["user_id", "item_id", "event_ts"]
        until = F.timestamp_micros(F.unix_micros("event_ts") + self.patience_us)
        days = carts.select(F.explode(F.sequence(F.to_date("event_ts"), F.to_date(until))).alias("day")).distinct()
        buys = read_loads(spark, self.path("state/buys"), spark.createDataFrame([], self.BUYS).schema).where(F.col("day").isin([r[0] for r in days.collect()]))
        # One row a user, item and instant, so a period holds no more rows than it has instants.
        instants = buys.select(*group, "first").unionByName(carts.select(*group), allowMissingColumns=True).groupBy(*group).agg(F.min("first").alias("first"))
        period = Window.partitionBy("user_id", "item_id").orderBy(F.unix_micros("event_ts")).rangeBetween(0, self.patience_us)
        found = carts.join(instants.withColumn("first", F.min("first").over(period)), group)

        first = F.col("first")
        decided_later = first["newest"].isNull() | (F.unix_micros(first["newest"]) - self.delay_us < F.unix_micros("event_ts") + self.patience_us)
        came_before = F.struct(*[first[c].alias(c) for c in self.ORDER]) < F.struct(*self.ORDER)
        return found.where(first.isNull() | ~(decided_later | came_before)).select("partition", "offset", "user_id", "item_id", F.col("event_ts").alias("cart_ts"))

    def finish(self, spark: SparkSession) -> None:
        """End of input: decide the carts that are still open, beside the state and without touching it."""
        last = max(state.committed_batches(spark, self.path("state/newest")), default=None)
        if last is not None:
            state.write_batch(self._abandoned(materialize(self._carried(spark, "carts", last + 1, self.CARTS))), self.path("finish"), last)

    def results(self, spark: SparkSession) -> DataFrame:
        """All alerts raised so far, with those of ``finish`` if no batch has come since."""
        raised = state.read_all(spark, self.path("alerts"), self.ALERTS)
        last = max(state.committed_batches(spark, self.path("state/newest")), default=None)
        ended = state.committed_batches(spark, self.path("finish")).get(last)
        return raised.unionByName(spark.read.schema(self.ALERTS).parquet(ended)) if ended else raised
