"""Jobs that co-group member activity lines with member profile lines.

Left: ``member,behavior`` lines (``activity_lines``). Right:
``member,name,age,city`` lines (``profile_lines``). Both are split
Java-style; lines too short for their fields are quarantined by side and
left out. Windows are tumbling windows of arrival (processing) time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.asof import join_latest
from eventide.operators.cogroup import cogroup_kinds, window_cogroup, window_pairs, window_unmatched
from eventide.operators.neighbours import with_neighbour
from eventide.operators.parsing import distinct_lines, split_behavior_pair, split_user_info
from eventide.session import materialize, new_work_dir
from eventide.sinks.loads import load_new
from eventide.sources.tables import ACTIVITY_LINES, PROFILE_LINES, read_table
from eventide.streaming import state

PAIR_WINDOW = "2 minutes"
DAY_WINDOW = "1 day"


def split_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_behavior_pair(distinct_lines(read_table(spark, base_dir, ACTIVITY_LINES, spread_rows=False)))


def split_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_user_info(distinct_lines(read_table(spark, base_dir, PROFILE_LINES, spread_rows=False)))


def activity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_activity(spark, base_dir).where(~F.col("short")).select("line_id", "arrival_ts", "member", "behavior")


def profile_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_profiles(spark, base_dir).where(~F.col("short")).select("line_id", "arrival_ts", "member", "name", "city")


def split_behavior_pair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct activity line split into member and behaviour, with its field count."""
    return split_activity(spark, base_dir).select("line_id", "arrival_ts", "member", "behavior", "n_fields", "short")


def split_user_info_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct profile line split into member, name and city (fields 0, 1, 3)."""
    return split_profiles(spark, base_dir).select("line_id", "arrival_ts", "member", "name", "city", "n_fields", "short")


def short_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["line_id", "arrival_ts", "line", "n_fields"]
    left = split_activity(spark, base_dir).where(F.col("short")).select(F.lit("left").alias("side"), *cols)
    right = split_profiles(spark, base_dir).where(F.col("short")).select(F.lit("right").alias("side"), *cols)
    return left.unionByName(right)


def cogroup_line_errors(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Activity and profile lines too short for their fields, by side; written as their own table."""
    quarantine_dir = quarantine_dir or new_work_dir(spark, "cogroup-quarantine")
    short_lines(spark, base_dir).write.mode("errorifexists").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def cogroup_of(left: DataFrame, right: DataFrame, size: str) -> DataFrame:
    return window_cogroup(left, right, "member", "arrival_ts", size, ["behavior"], ["name", "city"])


def activity_profile_cogroup_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members co-grouped per 2-minute arrival window, listing each side's rows.

    Short lines are quarantined by side into ``<out>/quarantine`` first.
    """
    out_dir = out_dir or new_work_dir(spark, "activity-profile-cogroup")
    short_lines(spark, base_dir).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return cogroup_of(activity_rows(spark, base_dir), profile_rows(spark, base_dir), PAIR_WINDOW)


def window_cogroup_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members co-grouped per UTC day of arrival."""
    return cogroup_of(activity_rows(spark, base_dir), profile_rows(spark, base_dir), DAY_WINDOW)


def cogroup_group_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many co-groups have both sides, the left only or the right only, at 2 minutes and 1 day."""
    left, right = activity_rows(spark, base_dir), profile_rows(spark, base_dir)
    sizes = {PAIR_WINDOW: 2 * 60 * 1_000_000, DAY_WINDOW: 24 * 3600 * 1_000_000}
    return cogroup_kinds(left, right, "member", "arrival_ts", sizes)


def cogroup_matched_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity line paired with each profile line of its member in the same 2-minute window."""
    left = activity_rows(spark, base_dir).withColumnRenamed("line_id", "left_line_id").withColumnRenamed(
        "arrival_ts", "left_arrival_ts"
    )
    right = profile_rows(spark, base_dir).withColumnRenamed("line_id", "right_line_id").withColumnRenamed(
        "arrival_ts", "right_arrival_ts"
    )
    left = left.withColumn("arrival_ts", F.col("left_arrival_ts"))
    right = right.withColumn("arrival_ts", F.col("right_arrival_ts"))
    pairs = window_pairs(left, right, "member", "arrival_ts", PAIR_WINDOW)
    return pairs.select("member", "window_start", "left_line_id", "right_line_id", "behavior", "name", "city")


def activity_without_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity lines whose member has no profile line in the same 2-minute window."""
    unmatched = window_unmatched(activity_rows(spark, base_dir), profile_rows(spark, base_dir), "member", "arrival_ts", PAIR_WINDOW)
    return unmatched.select("line_id", "member", "behavior", "window_start")


def activity_latest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity line with its member's profile as known when the line arrived, however old."""
    profiles = profile_rows(spark, base_dir).withColumn("profile_line_id", F.col("line_id"))
    return join_latest(activity_rows(spark, base_dir), profiles, "member", "arrival_ts", "line_id", ["profile_line_id", "name", "city"])


def profile_versions(rows: DataFrame) -> DataFrame:
    """Each member's versions of name and city, with the time from which and to which each was valid.

    A line that repeats the values before it starts no version. Of lines that arrive at one instant,
    that with the greatest ``line_id`` counts. The last version has no end.
    """
    known = rows.groupBy("member", "arrival_ts").agg(F.max(F.struct("line_id", "name", "city")).alias("p"))
    known = known.select("member", F.col("arrival_ts").alias("valid_from"), "p.name", "p.city")
    told = with_neighbour(known, "member", ["valid_from"], ["name", "city"], False, "before")
    same = F.struct("name", "city").eqNullSafe(F.col("before"))
    versions = told.where(~same).drop("before")
    until = with_neighbour(versions, "member", ["valid_from"], ["valid_from"], True, "next")
    return until.select("member", "name", "city", "valid_from", F.col("next.valid_from").alias("valid_to"))


def load_profiles(lines: DataFrame, table_dir: str) -> DataFrame:
    """Add profile lines to the history in ``table_dir`` and return the whole history.

    The lines are kept under ``lines`` and those too short for their fields under ``quarantine``, each once. The
    history is made from all lines kept, so lines may be loaded in any order; it is numbered like
    the load that it includes, so a load that fails half-way is completed by the next one.
    """
    spark = lines.sparkSession
    split = materialize(split_user_info(distinct_lines(lines)).withColumn("arrival_day", F.to_date("arrival_ts")))
    load_new(split.where("short").select("line_id", "arrival_ts", "line", "n_fields", "arrival_day"), f"{table_dir}/quarantine", ["line_id"], "arrival_day")
    rows = split.where("not short").select("line_id", "arrival_ts", "member", "name", "city", "arrival_day")
    kept = load_new(rows, f"{table_dir}/lines", ["line_id"], "arrival_day")
    number = max(state.committed_batches(spark, f"{table_dir}/lines"), default=0)
    done = state.committed_batches(spark, f"{table_dir}/history").get(number)
    return spark.read.parquet(done or state.write_batch(profile_versions(kept), f"{table_dir}/history", number))


def profile_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load all profile lines into a history table of member profiles, and read the table back."""
    return load_profiles(read_table(spark, base_dir, PROFILE_LINES, spread_rows=False), table_dir or new_work_dir(spark, "profile-history"))


# --- reference SQL (DuckDB, tables registered as views under their names) ----------

# Distinct activity (left) and profile (right) lines split Java-style.
SPLIT_MEMBER_LINES_SQL = r"""
a_lines AS (SELECT DISTINCT line_id, arrival_ts, line FROM activity_lines),
p_lines AS (SELECT DISTINCT line_id, arrival_ts, line FROM profile_lines),
a_split AS (
    SELECT *, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM a_lines
),
p_split AS (
    SELECT *, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM p_lines
),
a_rows AS (
    SELECT line_id, arrival_ts, f[1] AS member, f[2] AS behavior,
           time_bucket(INTERVAL 2 MINUTE, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS ws2,
           time_bucket(INTERVAL 1 DAY, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS wsd
    FROM a_split WHERE len(f) >= 2
),
p_rows AS (
    SELECT line_id, arrival_ts, f[1] AS member, f[2] AS name, f[4] AS city,
           time_bucket(INTERVAL 2 MINUTE, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS ws2,
           time_bucket(INTERVAL 1 DAY, arrival_ts::TIMESTAMP, TIMESTAMP '1970-01-01') AS wsd
    FROM p_split WHERE len(f) >= 4
)
"""

SPLIT_BEHAVIOR_PAIR_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
SELECT line_id, arrival_ts,
       CASE WHEN len(f) >= 2 THEN f[1] END AS member, CASE WHEN len(f) >= 2 THEN f[2] END AS behavior,
       len(f)::INTEGER AS n_fields, len(f) < 2 AS short
FROM a_split
"""

SPLIT_USER_INFO_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
SELECT line_id, arrival_ts,
       CASE WHEN len(f) >= 4 THEN f[1] END AS member, CASE WHEN len(f) >= 4 THEN f[2] END AS name,
       CASE WHEN len(f) >= 4 THEN f[4] END AS city, len(f)::INTEGER AS n_fields, len(f) < 4 AS short
FROM p_split
"""

COGROUP_LINE_ERRORS_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
SELECT 'left' AS side, line_id, arrival_ts, line, len(f)::INTEGER AS n_fields FROM a_split WHERE len(f) < 2
UNION ALL
SELECT 'right', line_id, arrival_ts, line, len(f)::INTEGER FROM p_split WHERE len(f) < 4
"""

COGROUP_MATCHED_PAIRS_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
SELECT a.member, a.ws2 AS window_start, a.line_id AS left_line_id, p.line_id AS right_line_id, a.behavior, p.name, p.city
FROM a_rows a JOIN p_rows p ON a.member = p.member AND a.ws2 = p.ws2
"""

ACTIVITY_WITHOUT_PROFILE_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
SELECT a.line_id, a.member, a.behavior, a.ws2 AS window_start
FROM a_rows a WHERE NOT EXISTS (SELECT 1 FROM p_rows p WHERE p.member = a.member AND p.ws2 = a.ws2)
"""

COGROUP_GROUP_KINDS_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
, g2 AS (
    SELECT member, ws2 AS ws, sum(l) AS nl, sum(r) AS nr FROM (
        SELECT member, ws2, 1 AS l, 0 AS r FROM a_rows UNION ALL SELECT member, ws2, 0, 1 FROM p_rows
    ) GROUP BY member, ws2
),
gd AS (
    SELECT member, wsd AS ws, sum(l) AS nl, sum(r) AS nr FROM (
        SELECT member, wsd, 1 AS l, 0 AS r FROM a_rows UNION ALL SELECT member, wsd, 0, 1 FROM p_rows
    ) GROUP BY member, wsd
)
SELECT '2 minutes' AS "window", count(*) FILTER (WHERE nl > 0 AND nr > 0) AS both,
       count(*) FILTER (WHERE nr = 0) AS left_only, count(*) FILTER (WHERE nl = 0) AS right_only FROM g2
UNION ALL
SELECT '1 day', count(*) FILTER (WHERE nl > 0 AND nr > 0), count(*) FILTER (WHERE nr = 0),
       count(*) FILTER (WHERE nl = 0) FROM gd
"""

ACTIVITY_PROFILE_COGROUP_JOB_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
, keys AS (SELECT member, ws2 AS ws FROM a_rows UNION SELECT member, ws2 FROM p_rows),
l AS (SELECT member, ws2 AS ws, list_sort(list(behavior)) AS lst FROM a_rows GROUP BY member, ws2),
r AS (SELECT member, ws2 AS ws, list_sort(list({'name': name, 'city': city})) AS lst FROM p_rows GROUP BY member, ws2)
SELECT k.member, k.ws AS window_start, k.ws + INTERVAL 2 MINUTE AS window_end,
       coalesce(l.lst, []::VARCHAR[]) AS "left", coalesce(r.lst, []::STRUCT(name VARCHAR, city VARCHAR)[]) AS "right"
FROM keys k LEFT JOIN l ON k.member = l.member AND k.ws = l.ws LEFT JOIN r ON k.member = r.member AND k.ws = r.ws
"""

WINDOW_COGROUP_DAILY_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
, keys AS (SELECT member, wsd AS ws FROM a_rows UNION SELECT member, wsd FROM p_rows),
l AS (SELECT member, wsd AS ws, list_sort(list(behavior)) AS lst FROM a_rows GROUP BY member, wsd),
r AS (SELECT member, wsd AS ws, list_sort(list({'name': name, 'city': city})) AS lst FROM p_rows GROUP BY member, wsd)
SELECT k.member, k.ws AS window_start, k.ws + INTERVAL 1 DAY AS window_end,
       coalesce(l.lst, []::VARCHAR[]) AS "left", coalesce(r.lst, []::STRUCT(name VARCHAR, city VARCHAR)[]) AS "right"
FROM keys k LEFT JOIN l ON k.member = l.member AND k.ws = l.ws LEFT JOIN r ON k.member = r.member AND k.ws = r.ws
"""

ACTIVITY_LATEST_PROFILE_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
, latest AS (
    SELECT a.line_id, arg_max(p, struct_pack(t := p.arrival_ts, i := p.line_id)) AS p
    FROM a_rows a JOIN p_rows p ON a.member = p.member AND p.arrival_ts <= a.arrival_ts
    GROUP BY a.line_id
)
SELECT a.line_id, a.arrival_ts, a.member, a.behavior, l.p.line_id AS profile_line_id, l.p.name AS name, l.p.city AS city
FROM a_rows a LEFT JOIN latest l ON a.line_id = l.line_id
"""

PROFILE_HISTORY_SQL = "WITH " + SPLIT_MEMBER_LINES_SQL + r"""
, told AS (
    SELECT member, arrival_ts, arg_max({'name': name, 'city': city}, line_id) AS p FROM p_rows GROUP BY member, arrival_ts
),
versions AS (
    SELECT * FROM told QUALIFY p IS DISTINCT FROM lag(p) OVER (PARTITION BY member ORDER BY arrival_ts)
)
SELECT member, p.name AS name, p.city AS city, arrival_ts AS valid_from,
       lead(arrival_ts) OVER (PARTITION BY member ORDER BY arrival_ts) AS valid_to
FROM versions
"""
