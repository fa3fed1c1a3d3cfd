"""Streaming appends into tables, one micro-batch at a time.

Delivery is at least once: after a failure Spark replays the last
uncommitted micro-batch. For file tables a replay writes another attempt under the
same batch id and readers take one of them, so the table ends up exactly once;
for a database the batch id column lets a reader recognise a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.tables import append_jdbc, bind_by_name
from eventide.streaming import state
from eventide.streaming.lines import await_query


class TableAppend:
    """``foreachBatch`` handler appending each micro-batch to a Parquet table folder, columns by name."""

    def __init__(self, table_dir: str, columns: list[str]):
        self.table_dir, self.columns = table_dir, columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state.write_batch(bind_by_name(batch, self.columns), self.table_dir, batch_id)

    def read(self, spark: SparkSession, schema) -> DataFrame:
        return state.read_all(spark, self.table_dir, schema).select(*self.columns)


class JdbcAppend:
    """``foreachBatch`` handler appending each micro-batch to a database table, columns by name.

    With ``batch_id_column`` set, the micro-batch id is stored with each row.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None, batch_id_column: str | None = None):
        self.url, self.table, self.properties, self.batch_id_column = url, table, properties, batch_id_column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.batch_id_column:
            batch = batch.withColumn(self.batch_id_column, F.lit(batch_id).cast("long"))
        append_jdbc(batch, self.url, self.table, self.properties)


def run_appends(stream: DataFrame, handler, checkpoint: str, timeout_s: float | None = None) -> None:
    """Append everything available now through ``handler``, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    await_query(query, timeout_s)
