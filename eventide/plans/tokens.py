"""Jobs over captured comma-separated token lines (the ``token_lines`` table).

A line's arrival time is its processing time, so nothing is ever late here.
Tokens follow Java's ``String.split(",")``. Totals per window are sums of
per-line token counts, so no job needs to explode lines into tokens to count
them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.datetimes import EVENT_TIME_PATTERN, WINDOW_END_LABEL, WINDOW_START_LABEL
from eventide.operators.parsing import distinct_lines, token_counts, tokenize
from eventide.operators.windows import tuple_text
from eventide.session import new_work_dir
from eventide.sources.tables import TOKEN_LINES, read_table

TOKEN_WINDOW = "3 minutes"


def distinct_token_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_lines(read_table(spark, base_dir, TOKEN_LINES, spread_rows=False))


def tokenize_commas(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per Java-style comma token of every distinct line, with its position and weight 1."""
    return tokenize(distinct_token_lines(spark, base_dir)).select(
        "line_id", "arrival_ts", "position", "token", "weight"
    )


def token_count_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Java-style comma token count of every distinct line, zero included."""
    return token_counts(distinct_token_lines(spark, base_dir)).select("line_id", "arrival_ts", "n_tokens")


def tumble_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3-minute processing-time window holding every distinct line's arrival."""
    w = F.window("arrival_ts", TOKEN_WINDOW)
    return distinct_token_lines(spark, base_dir).select(
        "line_id", "arrival_ts", w.start.alias("window_start"), w.end.alias("window_end")
    )


def token_totals(lines: DataFrame, time_col: str = "arrival_ts", size: str = TOKEN_WINDOW) -> DataFrame:
    """One total token count per window over all lines; windows without tokens are left out.

    The total is a sum of per-line counts, so each task sends one partial
    sum per window to the shuffle: a global window is not a single task.
    """
    counted = token_counts(lines)
    return (
        counted.groupBy(F.window(time_col, size).alias("w"))
        .agg(F.sum("n_tokens").alias("total"))
        .where(F.col("total") > 0)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    )


def token_window_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total tokens per 3-minute processing-time window, bounds as timestamps."""
    return token_totals(distinct_token_lines(spark, base_dir))


def label_windows(totals: DataFrame) -> DataFrame:
    """Window bounds behind the start and end labels the token report prints."""
    return totals.select(
        F.concat(F.lit(WINDOW_START_LABEL), F.date_format("window_start", EVENT_TIME_PATTERN)).alias("start_label"),
        F.concat(F.lit(WINDOW_END_LABEL), F.date_format("window_end", EVENT_TIME_PATTERN)).alias("end_label"),
        "total",
    )


def token_window_total_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Token totals per 3-minute window with the start and end labels, printed as text lines."""
    out_dir = out_dir or new_work_dir(spark, "token-window-total")
    labelled = label_windows(token_window_total(spark, base_dir))
    labelled.write.mode("errorifexists").parquet(os.path.join(out_dir, "windows"))
    result = spark.read.parquet(os.path.join(out_dir, "windows"))
    result.select(tuple_text("start_label", "end_label", "total")).write.mode("errorifexists").text(
        os.path.join(out_dir, "lines")
    )
    return result


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

# Distinct token lines with their Java-style comma tokens.
SPLIT_TOKEN_LINES_SQL = r"""
lines AS (SELECT DISTINCT line_id, arrival_ts, line FROM token_lines),
split AS (
    SELECT line_id, arrival_ts,
           CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS tokens
    FROM lines
)
"""

TOKENIZE_COMMAS_SQL = "WITH " + SPLIT_TOKEN_LINES_SQL + r"""
SELECT line_id, arrival_ts, (pos - 1)::INTEGER AS position, tokens[pos] AS token, 1::BIGINT AS weight
FROM (SELECT *, unnest(generate_series(1, len(tokens))) AS pos FROM split)
"""

TOKEN_COUNT_PER_LINE_SQL = "WITH " + SPLIT_TOKEN_LINES_SQL + r"""
SELECT line_id, arrival_ts, len(tokens)::BIGINT AS n_tokens FROM split
"""

TUMBLE_PROCESSING_TIME_SQL = r"""
WITH lines AS (SELECT DISTINCT line_id, arrival_ts FROM token_lines)
SELECT line_id, arrival_ts,
       time_bucket(INTERVAL 3 MINUTE, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 3 MINUTE, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') + INTERVAL 3 MINUTE AS window_end
FROM lines
"""

TOKEN_WINDOW_TOTAL_SQL = "WITH " + SPLIT_TOKEN_LINES_SQL + r"""
, w AS (SELECT time_bucket(INTERVAL 3 MINUTE, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS ws, len(tokens) AS n FROM split)
SELECT ws AS window_start, ws + INTERVAL 3 MINUTE AS window_end, sum(n)::BIGINT AS total
FROM w GROUP BY ws HAVING sum(n) > 0
"""

TOKEN_WINDOW_TOTAL_JOB_SQL = "WITH " + SPLIT_TOKEN_LINES_SQL + r"""
, w AS (SELECT time_bucket(INTERVAL 3 MINUTE, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS ws, len(tokens) AS n FROM split)
SELECT '窗口开始时间：' || strftime(ws, '%Y-%m-%d %H:%M:%S') AS start_label,
       '窗口结束时间：' || strftime(ws + INTERVAL 3 MINUTE, '%Y-%m-%d %H:%M:%S') AS end_label,
       sum(n)::BIGINT AS total
FROM w GROUP BY ws HAVING sum(n) > 0
"""
