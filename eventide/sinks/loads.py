"""Tables that take each row once: repeatable loads split by day, and counts raised by late records.

Every load is written as a folder of its own and counts from the moment it is
complete, so a load that fails half-way leaves the table as it was. Nothing is
rewritten in place or deleted. A table has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize
from eventide.streaming import state


def _next(spark: SparkSession, root: str) -> int:
    return max(state.committed_batches(spark, root), default=-1) + 1


def load_new(rows: DataFrame, table_dir: str, identity: list[str], day: str) -> DataFrame:
    """Append the rows whose ``identity`` the table lacks, split by ``day``; return the table.

    ``rows`` hold each identity once. Copies of a row share its day, so only
    the days that ``rows`` touch are searched for earlier loads of them. Loading the same rows
    again adds nothing. Nulls in identity columns are equal to each other.
    """
    spark = rows.sparkSession
    rows = materialize(rows)
    days = [r[0] for r in rows.select(day).distinct().collect()]
    known = read_loads(spark, table_dir, rows.schema).where(F.col(day).isin(days)).select(*[F.col(c).alias(f"_{c}") for c in identity])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity]
    new = materialize(rows.join(known, same, "left_anti"))
    if not new.isEmpty():
        # Rebalancing gives each day a few files of even size, also where one day has most rows.
        state.write_batch(new.hint("rebalance", day), table_dir, _next(spark, table_dir), (day,))
    return read_loads(spark, table_dir, rows.schema)


def read_loads(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All rows loaded so far; filters on the day column skip the other days' files."""
    paths = list(state.committed_batches(spark, table_dir).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*paths).select(*schema.names)


class CountTable:
    """Stored counts per key that later records can raise, each record once.

    A repair writes the records it applies, the counts it changes and the new counts, in
    this order, under one number. Readers follow the newest complete counts.
    """

    def __init__(self, folder: str, keys: list[str], record: list[str]):
        self.counts, self.applied, self.changes = f"{folder}/counts", f"{folder}/applied", f"{folder}/changes"
        self.keys, self.record = keys, record

    def create(self, counts: DataFrame) -> None:
        """Store the first counts: the keys and ``cnt``."""
        state.write_batch(counts.select(*self.keys, "cnt"), self.counts, 0)

    def read(self, spark: SparkSession) -> DataFrame:
        """The counts as they are now."""
        return spark.read.parquet(state.latest_before(spark, self.counts, _next(spark, self.counts)))

    def repair(self, records: DataFrame) -> DataFrame:
        """Add ``records`` to the counts; return each count that changes, with ``cnt_before``, ``cnt_late`` and ``cnt_after``.

        ``records`` hold the keys and the columns that identify a record. Records that an earlier
        repair has applied are left out, so a repeated repair changes and returns nothing.
        """
        spark = records.sparkSession
        number = _next(spark, self.counts)
        new = records.select(*self.keys, *self.record).dropDuplicates(self.record)
        done = [path for n, path in state.committed_batches(spark, self.applied).items() if n < number]
        if done:
            new = new.join(spark.read.parquet(*done).select(*self.record), self.record, "left_anti")
        new = materialize(new)
        before = self.read(spark)
        late = new.groupBy(*self.keys).agg(F.count("*").alias("cnt_late"))
        merged = before.withColumnRenamed("cnt", "cnt_before").unionByName(late, allowMissingColumns=True)
        merged = merged.groupBy(*self.keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cnt_before", "cnt_late")])
        merged = materialize(merged.withColumn("cnt_after", F.col("cnt_before") + F.col("cnt_late")))
        changed = merged.where("cnt_late > 0")
        if not new.isEmpty():
            state.write_batch(new, self.applied, number)
            state.write_batch(changed, self.changes, number)
            state.write_batch(merged.select(*self.keys, F.col("cnt_after").alias("cnt")), self.counts, number)
        return changed
