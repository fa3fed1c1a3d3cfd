"""Jobs over captured behaviour lines (the ``action_lines`` table).

A line is a JSON object with ``name``, ``behavior`` and ``time``
(``yyyy-MM-dd HH:mm:ss``). Arrival order is arrival time, then line id. A
line captured twice is one line: jobs that need arrival order drop the copy
inside the ordered scan (copies sit next to each other there), and the others
drop it with one shuffle by ``line_id`` after parsing, when rows are narrow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.datetimes import format_default, parse_millis
from eventide.operators import lateness as L
from eventide.operators.parsing import distinct_lines, errors_only, parse_behavior_lines, valid_only
from eventide.operators.scan import running_aggregate
from eventide.operators.windows import tuple_text, window_counts, with_window_max
from eventide.session import materialize, new_work_dir
from eventide.sinks.tables import merge_latest, read_latest
from eventide.sources.tables import ACTION_LINES, read_table

ARRIVAL_ORDER = ["arrival_ts", "line_id"]
NAME_WINDOW = "1 minute"
NAME_WINDOW_US = 60 * 1_000_000
DELAY_US = L.seconds(10)
LATENESS_US = L.seconds(15)


def load_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACTION_LINES)


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One parsed row per distinct line id; copies are dropped before parsing."""
    return parse_behavior_lines(distinct_lines(read_table(spark, base_dir, ACTION_LINES, spread_rows=False)))


def valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_only(parsed_lines(spark, base_dir))


def valid_lines_with_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines, copies not yet removed; for jobs whose ordered scan drops them."""
    return valid_only(parse_behavior_lines(load_actions(spark, base_dir)))


def _quarantine(spark: SparkSession, base_dir: str, path: str, parsed: DataFrame | None = None) -> None:
    parsed = parsed if parsed is not None else parsed_lines(spark, base_dir)
    errors_only(parsed).select("line_id", "arrival_ts", "line", "error").write.mode("errorifexists").parquet(path)


def parsed_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct parsed lines, checkpointed once for jobs that both quarantine and count.

    The raw line is kept only for invalid lines, so the checkpoint stays narrow.
    """
    parsed = parsed_lines(spark, base_dir).select(
        "line_id",
        "arrival_ts",
        "name",
        "behavior",
        "event_ts",
        "error",
        F.when(F.col("error").isNotNull(), F.col("line")).alias("line"),
    )
    return materialize(parsed)


# --- parsing ---------------------------------------------------------------


def parse_behavior_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct line parsed into name, behaviour, time text, event time and error."""
    return parsed_lines(spark, base_dir).select("line_id", "arrival_ts", "name", "behavior", "time", "event_ts", "error")


def behavior_line_errors(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines that are not valid records, with the reason; written as their own table."""
    quarantine_dir = quarantine_dir or new_work_dir(spark, "line-quarantine")
    _quarantine(spark, base_dir, quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def parse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time text of every distinct line as strict epoch milliseconds."""
    return parsed_lines(spark, base_dir).select("line_id", "time", parse_millis(F.col("time")).alias("event_ms"))


def format_default_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of every valid line printed like ``Mon Mar 02 15:00:05 UTC 2020``."""
    return valid_lines(spark, base_dir).select("line_id", "event_ts", format_default("event_ts").alias("event_text"))


def tumble_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1-minute event-time window of every valid line, with its last instant."""
    w = F.window("event_ts", NAME_WINDOW)
    rows = valid_lines(spark, base_dir).select("line_id", "event_ts", w.start.alias("window_start"), w.end.alias("window_end"))
    return with_window_max(rows)


# --- plain windows -----------------------------------------------------------


def keyed_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit weights summed per name per 1-minute window over all valid lines."""
    weighted = valid_lines(spark, base_dir).withColumn("weight", F.lit(1).cast("long"))
    return window_counts(weighted, "event_ts", NAME_WINDOW, keys=["name"], weight="weight")


def global_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines per 1-minute window over all names."""
    return window_counts(valid_lines(spark, base_dir), "event_ts", NAME_WINDOW)


def running_window_total_of(counts: DataFrame) -> DataFrame:
    """Running total of ``cnt`` ordered by window end, then name (code points, null first)."""
    return running_aggregate(counts, ["window_end", "name"], "cnt", "sum", through="running_total")


def running_window_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of per-name window counts across all names and windows, in window order."""
    return running_window_total_of(keyed_window_sum(spark, base_dir))


# --- arrival order: clamped time and watermarks --------------------------------


def monotonic_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid line stamped with the highest event time seen so far in arrival order."""
    valid = valid_lines_with_copies(spark, base_dir).select("line_id", "arrival_ts", "event_ts")
    clamped = running_aggregate(valid, ARRIVAL_ORDER, "event_ts", "max", through="clamped_ts", distinct_order=True)
    return clamped.withColumn("moved", F.col("clamped_ts") > F.col("event_ts"))


def _clamped_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = valid_lines_with_copies(spark, base_dir).select("line_id", "arrival_ts", "name", "event_ts")
    return running_aggregate(valid, ARRIVAL_ORDER, "event_ts", "max", through="clamped_ts", distinct_order=True)


def clamped_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-name counts per 1-minute window of the clamped time; nothing is late."""
    return window_counts(_clamped_lines(spark, base_dir), "clamped_ts", NAME_WINDOW, keys=["name"])


def _watermarked(spark: SparkSession, base_dir: str, lateness_us: int) -> DataFrame:
    valid = valid_lines_with_copies(spark, base_dir).select("line_id", "arrival_ts", "name", "behavior", "event_ts")
    marked = L.with_watermark(valid, ARRIVAL_ORDER, "event_ts", DELAY_US, distinct_order=True)
    w = F.window("event_ts", NAME_WINDOW)
    marked = marked.withColumn("window_start", w.start).withColumn("window_end", w.end)
    return marked.withColumn("class", L.class_from_watermark(F.col("watermark"), F.col("window_end"), lateness_us))


def lateness_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid line classed on_time, late_allowed or dropped (1 min, 10 s delay, 15 s lateness)."""
    return _watermarked(spark, base_dir, LATENESS_US).select(
        "line_id", "arrival_ts", "event_ts", "window_start", "watermark", "class"
    )


def late_rows(spark: SparkSession, base_dir: str, side_dir: str | None = None) -> DataFrame:
    """Lines that arrived after their window closed (no lateness), routed to a side output."""
    dropped = _watermarked(spark, base_dir, 0).where(F.col("class") == L.DROPPED).select(
        "line_id", "arrival_ts", "name", "behavior", "event_ts", "watermark", "window_start"
    )
    side_dir = side_dir or new_work_dir(spark, "late-lines")
    dropped.write.mode("errorifexists").parquet(side_dir)
    return spark.read.parquet(side_dir)


def classed_lines(spark: SparkSession, base_dir: str, lateness_us: int, parsed: DataFrame | None = None) -> DataFrame:
    """Distinct valid lines with window bounds and class, found without ordering rows.

    ``parsed`` may be the output of ``parsed_once``, which is then not
    checkpointed again.
    """
    source = parsed if parsed is not None else parsed_lines(spark, base_dir)
    valid = valid_only(source).select("line_id", "arrival_ts", "name", "behavior", "event_ts")
    return L.classify_by_window_close(
        valid, ARRIVAL_ORDER, "event_ts", NAME_WINDOW_US, DELAY_US, lateness_us, checkpoint_input=parsed is None
    )


def late_drop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-name 1-minute counts of on-time lines when late lines are dropped."""
    return L.kept_counts(classed_lines(spark, base_dir, 0), ["name"])


def lateness_summary_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of event time: lines on time, late but allowed, and dropped."""
    classed = classed_lines(spark, base_dir, LATENESS_US)
    return (
        classed.groupBy(F.window("event_ts", "1 hour").start.alias("hour_start"))
        .agg(
            *[
                F.count(F.when(F.col("class") == c, F.lit(1))).alias(c)
                for c in (L.ON_TIME, L.LATE_ALLOWED, L.DROPPED)
            ]
        )
    )


def name_window_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firing of each per-name 1-minute window with 15 s allowed lateness."""
    classed = classed_lines(spark, base_dir, LATENESS_US)
    return L.window_firings(classed, ["name"], ARRIVAL_ORDER).select(
        "name", "window_start", "window_end", "firing", "cnt"
    )


def name_window_lateness_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final per-name 1-minute counts with 10 s delay and 15 s allowed lateness.

    Invalid lines go to ``<out>/quarantine``; every firing (the first and one
    per allowed late line) is printed as a text line into ``<out>/firings``.
    Returns the last firing of each window.
    """
    out_dir = out_dir or new_work_dir(spark, "name-window-lateness")
    parsed = parsed_once(spark, base_dir)
    _quarantine(spark, base_dir, os.path.join(out_dir, "quarantine"), parsed)
    classed = classed_lines(spark, base_dir, LATENESS_US, parsed)
    firings = L.window_firings(classed, ["name"], ARRIVAL_ORDER)
    firings.select(tuple_text("window_start", "window_end", "name", "firing", "cnt")).write.mode("errorifexists").text(
        os.path.join(out_dir, "firings")
    )
    return L.kept_counts(classed, ["name"]).select("window_start", "window_end", "name", "cnt")


def name_window_counts_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every firing into a per-name, per-window table; the last firing wins.

    Returns the table read back after the merge.
    """
    table_dir = table_dir or new_work_dir(spark, "name-window-counts")
    firings = name_window_firings(spark, base_dir)
    merge_latest(firings, table_dir, keys=["name", "window_start"], version="firing")
    return read_latest(spark, table_dir).select("window_start", "window_end", "name", "cnt")


def global_minute_count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One count per 1-minute window over all names; late lines dropped; rows printed as text."""
    out_dir = out_dir or new_work_dir(spark, "global-minute-count")
    parsed = parsed_once(spark, base_dir)
    _quarantine(spark, base_dir, os.path.join(out_dir, "quarantine"), parsed)
    counts = L.kept_counts(classed_lines(spark, base_dir, 0, parsed), [])
    counts.write.mode("errorifexists").parquet(os.path.join(out_dir, "windows"))
    result = spark.read.parquet(os.path.join(out_dir, "windows"))
    result.select(tuple_text("window_start", "window_end", "cnt")).write.mode("errorifexists").text(
        os.path.join(out_dir, "lines")
    )
    return result


def name_window_literal_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-name report in its literal printed form.

    Times are clamped to the running maximum, so nothing is late; groups are
    emitted in order of window end, then name, and ``cnt`` is one running
    counter over all of them. Bounds print like ``Mon Mar 02 15:00:00 UTC
    2026`` and the key as ``(name)``.
    """
    out_dir = out_dir or new_work_dir(spark, "name-window-literal")
    parsed = parsed_once(spark, base_dir)
    _quarantine(spark, base_dir, os.path.join(out_dir, "quarantine"), parsed)
    valid = valid_only(parsed).select("line_id", "arrival_ts", "name", "event_ts")
    clamped = running_aggregate(valid, ARRIVAL_ORDER, "event_ts", "max", through="clamped_ts", checkpoint_input=False)
    counts = window_counts(clamped, "clamped_ts", NAME_WINDOW, keys=["name"])
    running = running_window_total_of(counts)
    literal = running.select(
        format_default("window_start").alias("window_start"),
        format_default("window_end").alias("window_end"),
        F.concat(F.lit("("), F.coalesce(F.col("name"), F.lit("null")), F.lit(")")).alias("key"),
        F.col("running_total").alias("cnt"),
    )
    literal.write.mode("errorifexists").parquet(os.path.join(out_dir, "rows"))
    result = spark.read.parquet(os.path.join(out_dir, "rows"))
    result.select(tuple_text("window_start", "window_end", "key", "cnt")).write.mode("errorifexists").text(
        os.path.join(out_dir, "lines")
    )
    return result


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

# Distinct captured lines with their fields, event time and error, as parsed above.
PARSED_LINES_SQL = r"""
lines AS (SELECT DISTINCT line_id, arrival_ts, line FROM action_lines),
objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj FROM lines
),
fields AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(line, '$.name') END AS name,
           CASE WHEN is_obj THEN json_extract_string(line, '$.behavior') END AS behavior,
           CASE WHEN is_obj THEN json_extract_string(line, '$.time') END AS "time"
    FROM objects
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match("time", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime("time", '%Y-%m-%d %H:%M:%S') END AS ts_parsed
    FROM fields
),
parsed AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'bad_json'
                WHEN "time" IS NULL THEN 'missing_time'
                WHEN ts_parsed IS NULL THEN 'bad_time' END AS error
    FROM timed
),
valid AS (
    SELECT line_id, arrival_ts, name, behavior, ts_parsed AS event_ts,
           time_bucket(INTERVAL 1 MINUTE, ts_parsed, TIMESTAMP '1970-01-01') AS ws
    FROM parsed WHERE error IS NULL
)
"""

PARSE_BEHAVIOR_JSON_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT line_id, arrival_ts, name, behavior, "time", CASE WHEN error IS NULL THEN ts_parsed END AS event_ts, error
FROM parsed
"""

BEHAVIOR_LINE_ERRORS_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT line_id, arrival_ts, line, error FROM parsed WHERE error IS NOT NULL
"""

PARSE_EVENT_TIME_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT line_id, "time", epoch_ms(ts_parsed) AS event_ms FROM parsed
"""

FORMAT_DEFAULT_DATETIME_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT line_id, event_ts, strftime(event_ts, '%a %b %d %H:%M:%S UTC %Y') AS event_text FROM valid
"""

TUMBLE_EVENT_TIME_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT line_id, event_ts, ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end,
       ws + INTERVAL 1 MINUTE - INTERVAL 1 MILLISECOND AS window_max_ts
FROM valid
"""

KEYED_WINDOW_SUM_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, name, count(*) AS cnt
FROM valid GROUP BY name, ws
"""

GLOBAL_WINDOW_COUNT_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, count(*) AS cnt FROM valid GROUP BY ws
"""

RUNNING_WINDOW_TOTAL_SQL = "WITH " + PARSED_LINES_SQL + r"""
, counts AS (SELECT ws, name, count(*) AS cnt FROM valid GROUP BY name, ws)
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, name, cnt,
       sum(cnt) OVER (ORDER BY ws + INTERVAL 1 MINUTE, name NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM counts
"""

# Valid lines in arrival order with the clamped time, the watermark (10 s
# delay) and the class under 15 s and under no allowed lateness.
LINE_WATERMARK_SQL = r"""
marked AS (
    SELECT *,
           max(event_ts) OVER (ORDER BY arrival_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clamped_ts,
           max(event_ts) OVER (ORDER BY arrival_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 SECOND AS watermark
    FROM valid
),
classed AS (
    SELECT *,
           CASE WHEN watermark IS NULL OR watermark < ws + INTERVAL 1 MINUTE - INTERVAL 1 MILLISECOND THEN 'on_time'
                WHEN watermark < ws + INTERVAL 1 MINUTE - INTERVAL 1 MILLISECOND + INTERVAL 15 SECOND THEN 'late_allowed'
                ELSE 'dropped' END AS class,
           CASE WHEN watermark IS NULL OR watermark < ws + INTERVAL 1 MINUTE - INTERVAL 1 MILLISECOND THEN 'on_time'
                ELSE 'dropped' END AS class_no_lateness
    FROM marked
)
"""

MONOTONIC_TIMESTAMPS_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
SELECT line_id, arrival_ts, event_ts, clamped_ts, clamped_ts > event_ts AS moved FROM classed
"""

CLAMPED_WINDOW_COUNTS_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
, c AS (SELECT name, time_bucket(INTERVAL 1 MINUTE, clamped_ts, TIMESTAMP '1970-01-01') AS cws FROM classed)
SELECT cws AS window_start, cws + INTERVAL 1 MINUTE AS window_end, name, count(*) AS cnt FROM c GROUP BY name, cws
"""

LATENESS_CLASSES_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
SELECT line_id, arrival_ts, event_ts, ws AS window_start, watermark, class FROM classed
"""

LATE_ROWS_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
SELECT line_id, arrival_ts, name, behavior, event_ts, watermark, ws AS window_start
FROM classed WHERE class_no_lateness = 'dropped'
"""

LATE_DROP_COUNTS_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, name, count(*) AS cnt
FROM classed WHERE class_no_lateness = 'on_time' GROUP BY name, ws
"""

GLOBAL_MINUTE_COUNT_JOB_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, count(*) AS cnt
FROM classed WHERE class_no_lateness = 'on_time' GROUP BY ws
"""

LATENESS_SUMMARY_PER_HOUR_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
SELECT time_bucket(INTERVAL 1 HOUR, event_ts, TIMESTAMP '1970-01-01') AS hour_start,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'late_allowed') AS late_allowed,
       count(*) FILTER (WHERE class = 'dropped') AS dropped
FROM classed GROUP BY hour_start
"""

NAME_WINDOW_LATENESS_JOB_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, name, count(*) AS cnt
FROM classed WHERE class <> 'dropped' GROUP BY name, ws
"""

NAME_WINDOW_COUNTS_UPSERT_SQL = NAME_WINDOW_LATENESS_JOB_SQL

NAME_WINDOW_FIRINGS_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
, on_counts AS (
    SELECT name, ws, count(*) AS n_on FROM classed WHERE class = 'on_time' GROUP BY name, ws
),
late AS (
    SELECT name, ws, row_number() OVER (PARTITION BY name, ws ORDER BY arrival_ts, line_id) AS i
    FROM classed WHERE class = 'late_allowed'
)
SELECT name, ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, 1 AS firing, n_on AS cnt FROM on_counts
UNION ALL
SELECT l.name, l.ws, l.ws + INTERVAL 1 MINUTE,
       (l.i + CASE WHEN o.n_on IS NULL THEN 0 ELSE 1 END)::INTEGER, coalesce(o.n_on, 0) + l.i
FROM late l LEFT JOIN on_counts o ON l.name IS NOT DISTINCT FROM o.name AND l.ws = o.ws
"""

NAME_WINDOW_LITERAL_JOB_SQL = "WITH " + PARSED_LINES_SQL + ", " + LINE_WATERMARK_SQL + r"""
, c AS (SELECT name, time_bucket(INTERVAL 1 MINUTE, clamped_ts, TIMESTAMP '1970-01-01') AS cws FROM classed),
g AS (SELECT name, cws, count(*) AS n FROM c GROUP BY name, cws)
SELECT strftime(cws, '%a %b %d %H:%M:%S UTC %Y') AS window_start,
       strftime(cws + INTERVAL 1 MINUTE, '%a %b %d %H:%M:%S UTC %Y') AS window_end,
       '(' || coalesce(name, 'null') || ')' AS "key",
       sum(n) OVER (ORDER BY cws, name NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM g
"""
