"""The ``user_behavior`` topic: reading it and decoding its records.

A live topic is read with Spark's Kafka source from the earliest offset of
every partition. A stored dump of the topic (one row per record, with the
Kafka source's columns) is decoded the same way, so every job downstream is
indifferent to where the records came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import decode_utf8, is_valid_utf8_bytes
from eventide.session import use_utc

TOPIC = "user_behavior"

# Column names of Spark's Kafka source mapped to the names the jobs use.
KAFKA_COLUMNS = {"timestamp": "log_ts", "timestampType": "timestamp_type"}


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the topic from the earliest offset of every partition.

    Requires the Kafka connector on the classpath. Columns are renamed to
    those of the stored dump (``log_ts``, ``timestamp_type``), so the same
    parsing applies to both.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return rename_kafka_columns(reader.load())


def read_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC, **options: str) -> DataFrame:
    """Read the whole topic once, from the earliest to the latest offset of every partition."""
    use_utc(spark)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return rename_kafka_columns(reader.load())


def rename_kafka_columns(df: DataFrame) -> DataFrame:
    for old, new in KAFKA_COLUMNS.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's key and value bytes as UTF-8 text.

    ``key_text`` and ``value_text`` are null where the bytes are null or not
    valid UTF-8; ``decoded`` is false exactly when a non-null key or value is
    not valid UTF-8. Every record is kept, so the output has the input's rows.
    """
    key_ok = F.coalesce(is_valid_utf8_bytes("key"), F.lit(True))
    value_ok = F.coalesce(is_valid_utf8_bytes("value"), F.lit(True))
    return records.select(
        "topic",
        "partition",
        "offset",
        "log_ts",
        "timestamp_type",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
        (key_ok & value_ok).alias("decoded"),
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per-partition offset range, record count and log time span of the records read.

    ``gap_free`` is true when every offset between the first and the last was
    read, which is how a read from the earliest offset is checked for loss.
    One partial aggregate per task, so the shuffle carries one row per
    partition and task whatever the topic's size.
    """
    return (
        records.groupBy("partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.min("log_ts").alias("min_log_ts"),
            F.max("log_ts").alias("max_log_ts"),
        )
        .withColumn("gap_free", F.col("records") == F.col("last_offset") - F.col("first_offset") + 1)
    )
