"""Jobs that run user-supplied functions over the raw tables.

Each job plugs a small, concrete function into one of the hooks in
``eventide.operators.udfs`` and has a built-in twin elsewhere in the
package that computes the same rows with Spark expressions, which is how the
hooks are checked.
"""

from __future__ import annotations

import json
import uuid
from decimal import Decimal

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.datetimes import EVENT_TIME_PATTERN
from eventide.operators import udfs
from eventide.plans import actions, feed, members, payments, tokens
from eventide.session import new_work_dir

# --- one row in, one row out: per-record enrichment of behaviour lines --------


def describe_line(rec: dict) -> dict:
    """Per-record user function: name length and upper-cased behaviour."""
    name, behavior = rec["name"], rec["behavior"]
    return {
        "line_id": rec["line_id"],
        "name": name,
        "behavior": behavior,
        "name_length": None if name is None else len(name),
        "behavior_upper": None if behavior is None else behavior.upper(),
    }


DESCRIBE_LINE_SCHEMA = "line_id long, name string, behavior string, name_length int, behavior_upper string"


def udf_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid behaviour line through a one-in, one-out user function."""
    valid = actions.valid_lines(spark, base_dir).select("line_id", "name", "behavior")
    return udfs.map_rows(valid, describe_line, DESCRIBE_LINE_SCHEMA)


# --- one row in, any number out: Java-style tokens ------------------------------


def java_tokens(rec: dict):
    """User flat map: one row per Java-style comma token of the line."""
    line = rec["line"]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        parts = [""]
    for i, tok in enumerate(parts):
        yield {"line_id": rec["line_id"], "position": i, "token": tok}


def udtf_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct token line through a one-in, many-out user function."""
    lines = tokens.distinct_token_lines(spark, base_dir).select("line_id", "line")
    return udfs.flat_map_rows(lines, java_tokens, "line_id long, position int, token string")


# --- mergeable accumulator: records per user and window -------------------------


class CountAccumulator:
    """Counts records; the accumulator of the per-user window count."""

    def create(self) -> int:
        return 0

    def add(self, acc: int, row: dict) -> int:
        return acc + 1

    def merge(self, a: int, b: int) -> int:
        return a + b

    def result(self, acc: int) -> dict:
        return {"cnt": acc}


class BehaviorCounts:
    """Counts records per behaviour, null included."""

    RESULT = "behaviors array<struct<behavior: string, cnt: long>>"

    def create(self) -> dict:
        return {}

    def add(self, acc: dict, row: dict) -> dict:
        acc[row["behavior"]] = acc.get(row["behavior"], 0) + 1
        return acc

    def merge(self, a: dict, b: dict) -> dict:
        return {k: a.get(k, 0) + b.get(k, 0) for k in {**a, **b}}

    def result(self, acc: dict) -> dict:
        """Behaviours in the order of their code points, null first."""
        ordered = sorted(acc.items(), key=lambda item: (item[0] is not None, item[0] or ""))
        return {"behaviors": [{"behavior": name, "cnt": n} for name, n in ordered]}


def udaf_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per user per 30-minute window through a user accumulator, bounds as text."""
    valid = feed.valid_feed(spark, base_dir).select("user_id", "event_ts")
    counted = udfs.aggregate_windows(valid, ["user_id"], "event_ts", feed.USER_WINDOW, CountAccumulator(), "cnt long")
    return counted.select(
        "user_id",
        F.date_format("window_start", EVENT_TIME_PATTERN).alias("window_start"),
        F.date_format("window_end", EVENT_TIME_PATTERN).alias("window_end"),
        "cnt",
    )


# --- function of key, window and aggregate ----------------------------------------


def user_window_tuple(pdf: pd.DataFrame) -> pd.DataFrame:
    """User window function over aggregates: the printed ``(user,start,end,count)`` line."""

    def render(v) -> str:
        return "null" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v)

    lines = [
        f"({render(u)},{s:%Y-%m-%d %H:%M:%S},{e:%Y-%m-%d %H:%M:%S},{c})"
        for u, s, e, c in zip(pdf["user_id"], pdf["window_start"], pdf["window_end"], pdf["cnt"])
    ]
    return pd.DataFrame({"user_id": pdf["user_id"], "cnt": pdf["cnt"], "line": lines})


def udf_keyed_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 30-minute window: the count, then a user function of key, bounds and count."""
    valid = feed.valid_feed(spark, base_dir)
    counts = (
        valid.groupBy("user_id", F.window("event_ts", feed.USER_WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    )
    return udfs.apply_to_window_aggregates(counts, user_window_tuple, "user_id string, cnt long, line string")


# --- function of an un-keyed window and all its rows --------------------------------


class TokenTotal:
    """Adds up Java-style token counts of the lines of a window."""

    def create(self) -> int:
        return 0

    def add(self, acc: int, row: dict) -> int:
        return acc + sum(1 for _ in java_tokens(row))

    def merge(self, a: int, b: int) -> int:
        return a + b

    def result(self, acc: int) -> dict:
        return {"total": acc}


def udf_all_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 3-minute arrival window over all lines: a user function of the window's rows.

    The function is written as a mergeable accumulator, so a busy window is
    folded in every task that holds its rows instead of in one task.
    """
    lines = tokens.distinct_token_lines(spark, base_dir).select("line_id", "arrival_ts", "line")
    totals = udfs.aggregate_windows(lines, [], "arrival_ts", tokens.TOKEN_WINDOW, TokenTotal(), "total long")
    return totals.where(F.col("total") > 0)


# --- function of both co-group sides ---------------------------------------------------


def pair_lists(left: list[dict], right: list[dict]) -> list[dict]:
    """User co-group function: sorted behaviours and sorted (name, city) pairs of one member and window."""
    head = (left or right)[0]
    return [
        {
            "member": head["member"],
            "window_start": head["window_start"],
            "window_end": head["window_end"],
            "left": sorted(row["behavior"] for row in left),
            "right": [{"name": n, "city": c} for n, c in sorted((row["name"], row["city"]) for row in right)],
        }
    ]


def udf_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides of every member and 2-minute window through a user co-group function."""
    return udfs.cogroup_apply(
        members.activity_rows(spark, base_dir),
        members.profile_rows(spark, base_dir),
        "member",
        "arrival_ts",
        members.PAIR_WINDOW,
        pair_lists,
        "member string, window_start timestamp, window_end timestamp, left array<string>, "
        "right array<struct<name:string,city:string>>",
        frames=False,
    )


# --- sink with open, write and close ----------------------------------------------------


class JsonLinesSink:
    """User sink: each partition of each epoch becomes one JSON-lines file in ``folder``.

    ``folder`` is a path or URI that every worker reaches, such as ``hdfs:`` or
    ``s3:``. A file is first written under a temporary name and renamed on a
    clean close, so a retried task replaces, never duplicates, its output.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.files, folder = FileSystem.from_uri(self.folder)
        self.files.create_dir(folder, recursive=True)
        self.final = f"{folder}/part-{epoch_id:06d}-{partition_id:06d}.jsonl"
        # Readers skip names that start with an underscore.
        self.unfinished = f"{folder}/_{uuid.uuid4().hex}.tmp"
        self.out = self.files.open_output_stream(self.unfinished)
        return True

    def process(self, row) -> None:
        record = {k: float(v) if isinstance(v, Decimal) else v for k, v in row.asDict().items()}
        self.out.write((json.dumps(record, default=str, ensure_ascii=False) + "\n").encode())

    def close(self, error: BaseException | None) -> None:
        self.out.close()
        if error is None:
            self.files.move(self.unfinished, self.final)
        else:
            self.files.delete_file(self.unfinished)


def udf_sink(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Card payments written through a user sink into a shared folder, then read back from what it wrote."""
    folder = folder or new_work_dir(spark, "user-sink")
    rows = payments.load_payments(spark, base_dir).select(*payments.PAY_CARD_COLUMNS)
    schema = rows.schema
    # Instants travel as ISO text in UTC so the files do not depend on the
    # workers' local time zone.
    as_text = rows.select(
        *[
            F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name)
            if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
    udfs.write_table_through(as_text, JsonLinesSink(folder))
    return spark.read.schema(schema).json(folder)
