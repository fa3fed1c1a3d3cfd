"""Contiguous shards of near equal byte size, from global prefix sums.

Rows are dealt to ordered partitions by id. Each partition's total size and
row count give its carry-in, so the prefix sums of all rows need no task that
sees the whole table. A row goes to the shard in which its middle byte falls,
which keeps every boundary within half a row of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import materialize
from eventide.sources.tables import table_path

SHARDS = 16
PART_ROWS = 1_000_000  # rows of a partition whose sizes are summed in order, about


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for a null, plus one for the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(rows: DataFrame, order: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Shards are contiguous in ``order`` and near equal in the sum of ``size``,
    a positive long. Nulls in ``order`` come first; rows that tie get distinct
    slots in an order fixed once. A row larger than a shard's share can leave
    shards beside it empty. An empty table gives no rows. All columns of
    ``rows`` are kept, save earlier ones named ``shard`` and ``slot``, which
    are replaced.
    """
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    ranged = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(order).alias("key"), F.col(size).cast("long").alias("size"), F.xxhash64(*[F.col(f"`{c}`") for c in keep]).alias("tie"))
    n = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // PART_ROWS)
    # Written once: the partition of a row must not change when a lost task is run again.
    dealt = materialize(ranged.repartitionByRange(n, "key", "tie").withColumn("part", F.spark_partition_id()))

    # One row for each partition; their order makes the carry-in.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    carry = (
        dealt.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everything).alias("total"),
        )
    )
    through = Window.partitionBy("part").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dealt.withColumns({"upto": F.sum("size").over(through), "nth": F.row_number().over(through)}).join(F.broadcast(carry), "part")
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = materialize(
        summed.select(
            "row",
            F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("nth"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("nth") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and text checksum."""
    text = F.col("text")
    rows = spark.read.parquet(table_path(base_dir, "documents")).select(
        "doc_id", byte_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")
    )
    return balanced_shards(rows, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
