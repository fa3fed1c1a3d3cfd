"""Jobs over the ``user_behavior`` topic (stored as the ``behavior_feed`` table).

Each public function takes ``(spark, base_dir)`` and returns a DataFrame;
the work itself lives in ``eventide.operators`` and is shared with the
streaming jobs. Arrival order in the topic is log time, then partition,
then offset.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.datetimes import (
    EVENT_TIME_PATTERN,
    TOPIC_TIME_PATTERN,
    format_millis,
    parse_millis_in_zone,
    reformat,
)
from eventide.operators import lateness as L
from eventide.operators.scan import running_aggregate
from eventide.operators.parsing import TOPIC_FIELDS, errors_only, parse_topic_records, valid_only
from eventide.operators.windows import format_bounds, tuple_text, window_counts
from eventide.session import materialize, new_work_dir
from eventide.sources.tables import BEHAVIOR_FEED, read_table
from eventide.sources.topic import decode_records, offset_ranges
from eventide.streaming.state import committed_batches, new_attempt_path, written_once

ARRIVAL_ORDER = ["log_ts", "partition", "offset"]
USER_WINDOW = "30 minutes"
USER_WINDOW_US = 30 * 60 * 1_000_000
WATERMARK_DELAY_US = L.seconds(10)

PARSED_COLUMNS = ["partition", "offset", *TOPIC_FIELDS, "event_ts", "error"]


def load_feed(spark: SparkSession, base_dir: str, spread_rows: bool = True) -> DataFrame:
    """The topic dump; ``spread_rows`` spreads a few large row groups before costly parsing."""
    return read_table(spark, base_dir, BEHAVIOR_FEED, spread_rows=spread_rows)


def parsed_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record with its parsed fields and error."""
    return parse_topic_records(load_feed(spark, base_dir))


def valid_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_only(parsed_feed(spark, base_dir))


# --- reading and parsing -------------------------------------------------


def source_kafka_decode(spark: SparkSession, base_dir: str, offsets_dir: str | None = None) -> DataFrame:
    """Records of the topic from the earliest offset, with key and value decoded as text.

    The consumed offset range of every partition is written to
    ``offsets_dir`` (a fresh folder by default) so a reader can check the read
    was complete.
    """
    records = load_feed(spark, base_dir, spread_rows=False)
    offsets_dir = offsets_dir or new_work_dir(spark, "consumed-offsets")
    offset_ranges(records).write.mode("errorifexists").parquet(offsets_dir)
    return decode_records(records)


def parse_user_behavior_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record: the five text fields, the event time and the parse error."""
    return parsed_feed(spark, base_dir).select(*PARSED_COLUMNS)


def feed_bad_records(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Records that do not parse into a valid behaviour record, with their raw bytes and error.

    The quarantine is written as its own Parquet table and read back.
    """
    bad = errors_only(parsed_feed(spark, base_dir)).select("partition", "offset", "log_ts", "value", "error")
    quarantine_dir = quarantine_dir or new_work_dir(spark, "feed-quarantine")
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def feed_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level JSON field names across all object values, with record counts.

    A name repeated inside one value counts once. ``expected`` marks the five
    fields the parser reads.
    """
    objects = parsed_feed(spark, base_dir).where(
        F.col("error").isNull() | F.col("error").isin("missing_time", "bad_time")
    )
    names = objects.select(
        F.explode(F.array_distinct(F.json_object_keys(F.col("value").cast("string")))).alias("field")
    )
    return (
        names.groupBy("field")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("expected", F.col("field").isin(*TOPIC_FIELDS))
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Groups of records with identical partition, key, value and log time.

    Keys and values are compared as bytes, null equal to null and apart from
    empty. Values can be kilobytes, so only their SHA-256 digests are shuffled.
    """

    def digest(name: str) -> Column:
        return F.unhex(F.sha2(name, 256)).alias(f"{name}_digest")

    groups = records.select("partition", "log_ts", "offset", digest("key"), digest("value")).groupBy(
        "partition", "log_ts", "key_digest", "value_digest"
    )
    copies = groups.agg(F.sort_array(F.collect_list("offset")).alias("offsets")).where(F.size("offsets") >= 2)
    return copies.select(
        "partition", F.col("offsets")[0].alias("first_offset"), "log_ts", F.size("offsets").cast("long").alias("copies"), "offsets"
    )


def feed_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer retries in the topic: the same record appended more than once."""
    return retry_duplicates(load_feed(spark, base_dir, spread_rows=False))


def feed_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-partition offsets, counts and log times, with a gap check."""
    return offset_ranges(load_feed(spark, base_dir, spread_rows=False))


# --- time conversions ----------------------------------------------------


def _json_object_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_feed(spark, base_dir).where(F.col("error").isNull() | F.col("error").isin("missing_time", "bad_time"))


def parse_pattern_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ts`` read strictly in the topic pattern as epoch ms, in UTC and in Asia/Shanghai."""
    rows = _json_object_rows(spark, base_dir)
    return rows.select(
        "partition",
        "offset",
        "ts",
        parse_millis_in_zone(F.col("ts"), TOPIC_TIME_PATTERN, "UTC").alias("ms_utc"),
        parse_millis_in_zone(F.col("ts"), TOPIC_TIME_PATTERN, "Asia/Shanghai").alias("ms_shanghai"),
    )


def format_millis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of every valid record as epoch ms and as ``yyyy-MM-dd HH:mm:ss`` text."""
    valid = valid_feed(spark, base_dir).withColumn("event_ms", F.unix_millis("event_ts"))
    return valid.select("partition", "offset", "event_ms", format_millis(F.col("event_ms")).alias("event_text"))


def reformat_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ts`` rewritten from the topic pattern to ``yyyy-MM-dd HH:mm:ss``; null when it does not parse."""
    rows = _json_object_rows(spark, base_dir)
    return rows.select(
        "partition", "offset", "ts", reformat(F.col("ts"), TOPIC_TIME_PATTERN, EVENT_TIME_PATTERN).alias("ts_text")
    )


# --- windows -------------------------------------------------------------


def user_window_counts_of(valid: DataFrame) -> DataFrame:
    """Records per user per 30-minute window, bounds as text; nothing is late."""
    counts = window_counts(valid, "event_ts", USER_WINDOW, keys=["user_id"])
    return format_bounds(counts).select("user_id", "window_start", "window_end", "cnt")


def user_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records per user per 30-minute event-time window, in any arrival order."""
    return user_window_counts_of(valid_feed(spark, base_dir))


def sink_tuple_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user window counts printed as ``(user_id,start,end,cnt)`` lines into a text folder."""
    counts = user_window_counts(spark, base_dir)
    # Kept as rows too: a key with a line break is one row here and two lines in the text.
    lines = materialize(counts.select(tuple_text("user_id", "window_start", "window_end", "cnt").alias("line")))
    out_dir = out_dir or new_work_dir(spark, "tuple-text")
    lines.write.mode("errorifexists").text(out_dir)
    return lines


def approx_distinct_users_per_window(spark: SparkSession, base_dir: str, log_registers: int = 14) -> DataFrame:
    """Exact records and approximate distinct users per 30-minute window.

    The sketch lists the users of a small window one by one, which makes its
    count all but exact, and has 2 ** ``log_registers`` registers for a large
    one, with a standard error below 1%. Its size is bounded, and tasks merge theirs.
    """
    valid = valid_feed(spark, base_dir)
    return (
        valid.groupBy(F.window("event_ts", USER_WINDOW).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).cast("double").alias("users_approx"),
        )
        .select(F.col("w.start").alias("window_start"), "records", "users_approx")
    )


def arrival_lag_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Per UTC day of log time: record count and approximate lag quantiles in seconds.

    ``percentile_approx`` keeps a bounded sketch per day; ``accuracy`` sets
    its relative rank error to 1/accuracy.
    """
    valid = valid_feed(spark, base_dir)
    lag = (F.unix_micros("log_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99, 0.999], accuracy)
    return (
        valid.groupBy(F.to_date("log_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "day",
            "records",
            F.col("q")[0].alias("q50"),
            F.col("q")[1].alias("q90"),
            F.col("q")[2].alias("q99"),
            F.col("q")[3].alias("q999"),
        )
    )


# --- arrival order and lateness -----------------------------------------


def watermark_per_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watermark (highest earlier event time minus 10 s) each valid record meets."""
    valid = valid_feed(spark, base_dir).select("partition", "offset", "log_ts", "event_ts")
    return L.with_watermark(valid, ARRIVAL_ORDER, "event_ts", WATERMARK_DELAY_US)


def feed_late_records(spark: SparkSession, base_dir: str, side_dir: str | None = None) -> DataFrame:
    """Valid records dropped by the flagship job because their window had closed.

    Written to a side output folder and read back.
    """
    valid = valid_feed(spark, base_dir).select("partition", "offset", "log_ts", "user_id", "event_ts")
    marked = L.with_watermark(valid, ARRIVAL_ORDER, "event_ts", WATERMARK_DELAY_US)
    marked = marked.withColumn("window_start", F.window("event_ts", USER_WINDOW).start).withColumn(
        "_end", F.window("event_ts", USER_WINDOW).end
    )
    dropped = marked.where(L.class_from_watermark(F.col("watermark"), F.col("_end")) == L.DROPPED).select(
        "partition", "offset", "user_id", "event_ts", "watermark", "window_start"
    )
    side_dir = side_dir or new_work_dir(spark, "feed-late")
    dropped.write.mode("errorifexists").parquet(side_dir)
    return spark.read.parquet(side_dir)


def kept_user_window_counts(valid: DataFrame, delay_us: int = WATERMARK_DELAY_US, checkpoint_input: bool = True) -> DataFrame:
    """Per-user 30-minute counts of records that were not late (no allowed lateness)."""
    classed = L.classify_by_window_close(
        valid, ARRIVAL_ORDER, "event_ts", USER_WINDOW_US, delay_us, 0, checkpoint_input=checkpoint_input
    )
    counts = L.kept_counts(classed, ["user_id"])
    return format_bounds(counts).select("user_id", "window_start", "window_end", "cnt")


def user_behavior_window_batch(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The flagship as one batch: topic to per-user 30-minute counts, late records dropped.

    Invalid records go to ``<out>/quarantine``; results are printed as tuple
    lines into ``<out>/lines`` and returned as rows. Records are parsed once, and
    raw values kept only for invalid ones. A run that was cut off goes on after its
    last completed step when it is started again with the same ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "user-behavior-window")
    value = F.when(F.col("error").isNotNull(), F.col("value")).alias("value")
    parsed = written_once(
        spark,
        os.path.join(out_dir, "parsed"),
        lambda: parsed_feed(spark, base_dir).select(*ARRIVAL_ORDER, "user_id", "event_ts", "error", value),
    )
    errors = errors_only(parsed).select("partition", "offset", "log_ts", "value", "error")
    written_once(spark, os.path.join(out_dir, "quarantine"), lambda: errors)
    result = written_once(
        spark, os.path.join(out_dir, "windows"), lambda: kept_user_window_counts(valid_only(parsed), checkpoint_input=False)
    )
    lines = os.path.join(out_dir, "lines")
    if not committed_batches(spark, lines):
        result.select(tuple_text("user_id", "window_start", "window_end", "cnt")).write.text(new_attempt_path(lines, 0))
    return result


def lateness_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring: per topic partition and hour of log time, valid records and those the flagship drops.

    A partition whose share of dropped records stands out points at a
    producer that sends late; the flagship's rule applies (30-minute
    windows, 10 s delay, no lateness).
    """
    valid = valid_feed(spark, base_dir).select(*ARRIVAL_ORDER, "event_ts")
    classed = L.classify_by_window_close(valid, ARRIVAL_ORDER, "event_ts", USER_WINDOW_US, WATERMARK_DELAY_US, 0)
    return (
        classed.groupBy("partition", F.window("log_ts", "1 hour").start.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("class") == L.DROPPED, 1)).alias("dropped"),
        )
        .withColumn("dropped_share", F.col("dropped") / F.col("records"))
    )


def window_close_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring: per 30-minute window, how long after its end the flagship emits it.

    A window is emitted after the first record whose arrival lifts the
    watermark (10 s delay) to its end; ``latency_s`` is that record's log
    time minus the window end, in seconds, and ``closed_by_partition`` and
    ``closed_by_offset`` name the record. Windows still open when the input
    ends have null values.
    """
    valid = valid_feed(spark, base_dir).select(*ARRIVAL_ORDER, "event_ts")
    closes = L.window_close_arrivals(valid, ARRIVAL_ORDER, "event_ts", USER_WINDOW_US, WATERMARK_DELAY_US)
    return closes.select(
        "window_start",
        "window_end",
        F.col("closed_by.partition").alias("closed_by_partition"),
        F.col("closed_by.offset").alias("closed_by_offset"),
        ((F.unix_micros(F.col("closed_by.log_ts")) - F.unix_micros("window_end")) / F.lit(1_000_000.0)).alias("latency_s"),
    )


def delay_for_on_time_share(spark: SparkSession, base_dir: str, share_percent: int = 99) -> DataFrame:
    """Smallest whole-second watermark delay keeping ``share_percent``% of valid records on time.

    For each record the smallest delay that keeps it on time follows from its
    watermark at delay 0 and its window end; the answer is then an exact
    order statistic of those per-record delays. The histogram of delays has
    one row per distinct second of delay and is summed by the two-level scan.
    """
    valid = valid_feed(spark, base_dir).select(*ARRIVAL_ORDER, "event_ts")
    marked = L.with_watermark(valid, ARRIVAL_ORDER, "event_ts", 0, out="prev_max")
    end_us = F.unix_micros(F.window("event_ts", USER_WINDOW).end)
    need = F.unix_micros("prev_max") - (end_us - F.lit(1000))
    # On time at delay d (seconds) exactly when need < d * 1e6.
    need_s = F.when(F.col("prev_max").isNull() | (need < 0), F.lit(0)).otherwise(
        ((need - F.pmod(need, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long") + 1
    )
    per_record = marked.select(need_s.cast("long").alias("d"))
    hist = materialize(per_record.groupBy("d").agg(F.count(F.lit(1)).alias("n")))
    records = hist.agg(F.sum("n")).first()[0] or 0
    cum = running_aggregate(hist, ["d"], "n", "sum", through="on_time", checkpoint_input=False)
    hit = cum.where(F.col("on_time") * F.lit(100) >= F.lit(records) * F.lit(share_percent))
    best = hit.agg(F.min(F.struct("d", "on_time")).alias("b"))
    return best.select(
        F.col("b.d").alias("d_seconds"),
        F.lit(records).cast("long").alias("records"),
        F.col("b.on_time").alias("on_time"),
    ).where(F.col("d_seconds").isNotNull())


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

# Every topic record with its text fields, event time and error, as parsed above.
PARSED_FEED_SQL = r"""
decoded AS (
    SELECT topic, "partition", "offset", log_ts, timestamp_type, "key", "value",
           try(decode("value")) AS txt
    FROM behavior_feed
),
objects AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_obj
    FROM decoded
),
fields AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.user_id') END AS user_id,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.item_id') END AS item_id,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.category_id') END AS category_id,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.behavior') END AS behavior,
           CASE WHEN is_obj THEN json_extract_string(txt, '$.ts') END AS ts
    FROM objects
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') END AS ts_parsed
    FROM fields
),
feed AS (
    SELECT *,
           CASE WHEN "value" IS NULL THEN 'tombstone'
                WHEN txt IS NULL THEN 'bad_encoding'
                WHEN NOT is_obj THEN 'bad_json'
                WHEN ts IS NULL THEN 'missing_time'
                WHEN ts_parsed IS NULL THEN 'bad_time' END AS error
    FROM timed
),
valid AS (
    SELECT *, ts_parsed AS event_ts FROM feed WHERE error IS NULL
)
"""

PARSE_USER_BEHAVIOR_JSON_SQL = "WITH " + PARSED_FEED_SQL + r"""
SELECT "partition", "offset", user_id, item_id, category_id, behavior, ts,
       CASE WHEN error IS NULL THEN ts_parsed END AS event_ts, error
FROM feed
"""

FEED_BAD_RECORDS_SQL = "WITH " + PARSED_FEED_SQL + r"""
SELECT "partition", "offset", log_ts, "value", error FROM feed WHERE error IS NOT NULL
"""

SOURCE_KAFKA_DECODE_SQL = r"""
SELECT topic, "partition", "offset", log_ts, timestamp_type,
       try(decode("key")) AS key_text, try(decode("value")) AS value_text,
       ("key" IS NULL OR try(decode("key")) IS NOT NULL) AND ("value" IS NULL OR try(decode("value")) IS NOT NULL) AS decoded
FROM behavior_feed
"""

FEED_OFFSET_RANGES_SQL = r"""
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       min(log_ts) AS min_log_ts, max(log_ts) AS max_log_ts,
       count(*) = max("offset") - min("offset") + 1 AS gap_free
FROM behavior_feed GROUP BY "partition"
"""

FEED_RETRY_DUPLICATES_SQL = r"""
SELECT "partition", min("offset") AS first_offset, log_ts, count(*) AS copies, list_sort(list("offset")) AS offsets
FROM behavior_feed
GROUP BY "partition", "key", "value", log_ts
HAVING count(*) >= 2
"""

FEED_FIELD_INVENTORY_SQL = "WITH " + PARSED_FEED_SQL + r"""
, names AS (
    SELECT unnest(list_distinct(json_keys(txt))) AS field
    FROM feed WHERE error IS NULL OR error IN ('missing_time', 'bad_time')
)
SELECT field, count(*) AS records,
       field IN ('user_id', 'item_id', 'category_id', 'behavior', 'ts') AS expected
FROM names GROUP BY field
"""

PARSE_PATTERN_MILLIS_SQL = "WITH " + PARSED_FEED_SQL + r"""
-- Asia/Shanghai is UTC+8 with no daylight saving over the data's dates.
SELECT "partition", "offset", ts,
       epoch_ms(ts_parsed) AS ms_utc,
       epoch_ms(ts_parsed) - 8 * 3600 * 1000 AS ms_shanghai
FROM feed WHERE error IS NULL OR error IN ('missing_time', 'bad_time')
"""

FORMAT_MILLIS_SQL = "WITH " + PARSED_FEED_SQL + r"""
SELECT "partition", "offset", epoch_ms(event_ts) AS event_ms, strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_text
FROM valid
"""

REFORMAT_DATETIME_SQL = "WITH " + PARSED_FEED_SQL + r"""
SELECT "partition", "offset", ts, strftime(ts_parsed, '%Y-%m-%d %H:%M:%S') AS ts_text
FROM feed WHERE error IS NULL OR error IN ('missing_time', 'bad_time')
"""

USER_WINDOW_COUNTS_SQL = "WITH " + PARSED_FEED_SQL + r"""
, w AS (SELECT user_id, time_bucket(INTERVAL 30 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS ws FROM valid)
SELECT user_id, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, count(*) AS cnt
FROM w GROUP BY user_id, ws
"""

SINK_TUPLE_TEXT_SQL = "WITH " + PARSED_FEED_SQL + r"""
, w AS (SELECT user_id, time_bucket(INTERVAL 30 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS ws FROM valid),
c AS (SELECT user_id, ws, count(*) AS cnt FROM w GROUP BY user_id, ws)
SELECT '(' || coalesce(user_id, 'null') || ',' || strftime(ws, '%Y-%m-%d %H:%M:%S') || ','
       || strftime(ws + INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') || ',' || cnt::VARCHAR || ')' AS line
FROM c
"""

# Valid records in arrival order with the watermark each meets (10 s delay).
FEED_WATERMARK_SQL = r"""
marked AS (
    SELECT *, max(event_ts) OVER (ORDER BY log_ts, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark,
           time_bucket(INTERVAL 30 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS ws
    FROM valid
),
classed AS (
    SELECT *, watermark IS NOT NULL AND watermark >= ws + INTERVAL 30 MINUTE - INTERVAL 1 MILLISECOND AS dropped
    FROM marked
)
"""

WATERMARK_PER_ROW_SQL = "WITH " + PARSED_FEED_SQL + ", " + FEED_WATERMARK_SQL + r"""
SELECT "partition", "offset", log_ts, event_ts, watermark FROM classed
"""

FEED_LATE_RECORDS_SQL = "WITH " + PARSED_FEED_SQL + ", " + FEED_WATERMARK_SQL + r"""
SELECT "partition", "offset", user_id, event_ts, watermark, ws AS window_start FROM classed WHERE dropped
"""

USER_BEHAVIOR_WINDOW_JOB_SQL = "WITH " + PARSED_FEED_SQL + ", " + FEED_WATERMARK_SQL + r"""
SELECT user_id, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, count(*) AS cnt
FROM classed WHERE NOT dropped GROUP BY user_id, ws
"""

# The windows among those that the last watermark has passed; the end of input closes none.
CLOSED_USER_WINDOWS_SQL = "WITH " + PARSED_FEED_SQL + ", " + FEED_WATERMARK_SQL + r"""
SELECT user_id, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, count(*) AS cnt
FROM classed
WHERE NOT dropped AND ws + INTERVAL 30 MINUTE - INTERVAL 1 MILLISECOND <= (SELECT max(event_ts) - INTERVAL 10 SECOND FROM valid)
GROUP BY user_id, ws
"""

# Per-user windows of records in time, with the number of records of each behaviour.
USER_BEHAVIOR_COUNTS_SQL = "WITH " + PARSED_FEED_SQL + ", " + FEED_WATERMARK_SQL + r"""
, counted AS (SELECT user_id, ws, behavior, count(*) AS cnt FROM classed WHERE NOT dropped GROUP BY ALL)
SELECT user_id, ws AS window_start, ws + INTERVAL 30 MINUTE AS window_end,
       list(struct_pack(behavior := behavior, cnt := cnt) ORDER BY behavior NULLS FIRST) AS behaviors
FROM counted GROUP BY user_id, ws
"""

# Counts that change when the dropped records are added.
LATE_REPAIR_SQL = "WITH " + PARSED_FEED_SQL + ", " + FEED_WATERMARK_SQL + r"""
SELECT user_id, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) FILTER (WHERE NOT dropped) AS cnt_before, count(*) FILTER (WHERE dropped) AS cnt_late, count(*) AS cnt_after
FROM classed GROUP BY user_id, ws HAVING count(*) FILTER (WHERE dropped) > 0
"""

LATENESS_BY_PARTITION_SQL = "WITH " + PARSED_FEED_SQL + ", " + FEED_WATERMARK_SQL + r"""
SELECT "partition", time_bucket(INTERVAL 1 HOUR, log_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE dropped) AS dropped,
       count(*) FILTER (WHERE dropped) / count(*) AS dropped_share
FROM classed GROUP BY "partition", hour_start
"""

WINDOW_CLOSE_LATENCY_SQL = "WITH " + PARSED_FEED_SQL + r"""
, windows AS (SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS ws FROM valid),
closers AS (
    SELECT w.ws, arg_min(struct_pack(p := v."partition", o := v."offset", l := v.log_ts),
                         struct_pack(a := v.log_ts, b := v."partition", c := v."offset")) AS first
    FROM windows w JOIN valid v
      ON v.event_ts >= w.ws + INTERVAL 30 MINUTE - INTERVAL 1 MILLISECOND + INTERVAL 10 SECOND
    GROUP BY w.ws
)
SELECT w.ws AS window_start, w.ws + INTERVAL 30 MINUTE AS window_end,
       c.first.p AS closed_by_partition, c.first.o AS closed_by_offset,
       (epoch_us(c.first.l) - epoch_us(w.ws + INTERVAL 30 MINUTE)) / 1000000.0 AS latency_s
FROM windows w LEFT JOIN closers c ON w.ws = c.ws
"""

DELAY_FOR_ON_TIME_SHARE_SQL = "WITH " + PARSED_FEED_SQL + r"""
, prev AS (
    SELECT epoch_us(max(event_ts) OVER (ORDER BY log_ts, "partition", "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS p,
           epoch_us(time_bucket(INTERVAL 30 MINUTE, event_ts, TIMESTAMP '1970-01-01')) + 1800000000 - 1000 AS last_us
    FROM valid
),
need AS (
    SELECT CASE WHEN p IS NULL OR p - last_us < 0 THEN 0 ELSE (p - last_us) // 1000000 + 1 END AS d FROM prev
),
hist AS (SELECT d, count(*) AS n FROM need GROUP BY d),
cum AS (SELECT d, sum(n) OVER (ORDER BY d) AS on_time, sum(n) OVER () AS records FROM hist)
SELECT d AS d_seconds, records::BIGINT AS records, on_time::BIGINT AS on_time
FROM cum WHERE on_time * 100 >= records * 99 ORDER BY d LIMIT 1
"""
