"""Data-quality report across all raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.parsing import distinct_lines, parse_behavior_lines, parse_topic_records
from eventide.plans.members import split_activity, split_profiles
from eventide.sources.tables import ACTION_LINES, BEHAVIOR_FEED, read_table


def _reasons(source: str, rows: DataFrame, reason: F.Column) -> DataFrame:
    """Per reason count and share of one source, from a single aggregate pass."""
    counted = rows.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return (
        counted.withColumn("_total", total)
        .where(F.col("reason").isNotNull())
        .select(F.lit(source).alias("source"), "reason", "cnt", (F.col("cnt") / F.col("_total")).alias("share"))
    )


def record_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and share of bad records per input and reason.

    Each source is reduced to one row per reason (valid records under a null
    reason) before the share is taken, so the window that adds up the total
    sees a handful of rows.
    """
    feed = parse_topic_records(read_table(spark, base_dir, BEHAVIOR_FEED))
    actions = parse_behavior_lines(distinct_lines(read_table(spark, base_dir, ACTION_LINES, spread_rows=False)))
    activity = split_activity(spark, base_dir)
    profiles = split_profiles(spark, base_dir)
    short = F.when(F.col("short"), F.lit("short"))
    parts = [
        _reasons("behavior_feed", feed, F.col("error")),
        _reasons("action_lines", actions, F.col("error")),
        _reasons("activity_lines", activity, short),
        _reasons("profile_lines", profiles, short),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

RECORD_ERROR_SUMMARY_SQL = r"""
WITH feed AS (
    SELECT CASE WHEN "value" IS NULL THEN 'tombstone'
                WHEN try(decode("value")) IS NULL THEN 'bad_encoding'
                WHEN NOT (CASE WHEN json_valid(try(decode("value"))) THEN json_type(try(decode("value"))) = 'OBJECT' ELSE false END) THEN 'bad_json'
                WHEN json_extract_string(try(decode("value")), '$.ts') IS NULL THEN 'missing_time'
                WHEN NOT coalesce(regexp_full_match(json_extract_string(try(decode("value")), '$.ts'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                                  AND try_strptime(json_extract_string(try(decode("value")), '$.ts'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false)
                     THEN 'bad_time' END AS reason
    FROM behavior_feed
),
lines AS (SELECT DISTINCT line_id, line FROM action_lines),
actions AS (
    SELECT CASE WHEN NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) THEN 'bad_json'
                WHEN json_extract_string(line, '$.time') IS NULL THEN 'missing_time'
                WHEN NOT coalesce(regexp_full_match(json_extract_string(line, '$.time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                  AND try_strptime(json_extract_string(line, '$.time'), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
                     THEN 'bad_time' END AS reason
    FROM lines
),
fields AS (
    SELECT 'activity_lines' AS source, CASE WHEN regexp_full_match(line, ',+') THEN 0
                ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS n, 2 AS need
    FROM (SELECT DISTINCT line_id, line FROM activity_lines)
    UNION ALL
    SELECT 'profile_lines', CASE WHEN regexp_full_match(line, ',+') THEN 0
                ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END, 4
    FROM (SELECT DISTINCT line_id, line FROM profile_lines)
),
all_reasons AS (
    SELECT 'behavior_feed' AS source, reason FROM feed
    UNION ALL SELECT 'action_lines', reason FROM actions
    UNION ALL SELECT source, CASE WHEN n < need THEN 'short' END FROM fields
),
totals AS (SELECT source, count(*) AS total FROM all_reasons GROUP BY source)
SELECT a.source, a.reason, count(*) AS cnt, count(*) / any_value(t.total) AS share
FROM all_reasons a JOIN totals t USING (source)
WHERE a.reason IS NOT NULL
GROUP BY a.source, a.reason
"""
