"""Column functions: Java-style splitting, strict time parsing and printing, JSON and UTF-8 checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions import datetimes as D
from eventide.functions.text import decode_utf8, is_json_object, java_split

# Lines and the tokens Java's String.split(",") gives for them.
JAVA_SPLIT_CASES = [
    ("a,b,c", ["a", "b", "c"]),
    ("a,,b", ["a", "", "b"]),
    (",a", ["", "a"]),
    ("a,b,,", ["a", "b"]),
    (",,,", []),
    ("", [""]),
    (" a , a", [" a ", " a"]),
    ('"x,y",z', ['"x', 'y"', "z"]),
    ("u4,Di,22,", ["u4", "Di", "22"]),
    ("数据,🙂,,é", ["数据", "🙂", "", "é"]),
]


def test_java_split_matches_java(spark):
    df = spark.createDataFrame([(line,) for line, _ in JAVA_SPLIT_CASES], "line string")
    got = {r.line: list(r.parts) for r in df.select("line", java_split("line").alias("parts")).collect()}
    for line, want in JAVA_SPLIT_CASES:
        assert got[line] == want, line


def test_java_split_null_line(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(java_split("line").alias("p")).first().p is None


def test_strict_event_time_parsing(spark):
    cases = [
        ("2020-03-02 15:00:05", 1583161205000),
        ("2020-02-30 00:00:00", None),
        ("2020-3-2 1:2:3", None),
        ("2020-03-02 15:00:05.123", None),
        ("junk", None),
        (" 2020-03-02 15:00:05", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want long")
    for r in df.select("s", "want", D.parse_millis(F.col("s")).alias("got")).collect():
        assert r.got == r.want, r.s


def test_topic_pattern_in_two_zones(spark):
    df = spark.createDataFrame([("2017-11-26T01:00:00Z",), ("2017-11-26T01:00:00.123Z",)], "ts string")
    rows = df.select(
        D.parse_millis_in_zone(F.col("ts"), D.TOPIC_TIME_PATTERN, "UTC").alias("utc"),
        D.parse_millis_in_zone(F.col("ts"), D.TOPIC_TIME_PATTERN, "Asia/Shanghai").alias("sh"),
    ).collect()
    assert (rows[0].utc, rows[0].sh) == (1511658000000, 1511629200000)
    assert (rows[1].utc, rows[1].sh) == (None, None)


def test_printing(spark):
    row = spark.createDataFrame([(1583161205000, "2017-11-26T01:00:00Z")], "ms long, ts string").select(
        D.format_millis(F.col("ms")).alias("a"),
        D.format_default(F.timestamp_millis(F.col("ms"))).alias("b"),
        D.reformat(F.col("ts"), D.TOPIC_TIME_PATTERN, D.EVENT_TIME_PATTERN).alias("c"),
        D.format_millis(F.lit(0)).alias("d"),
    ).first()
    assert row.a == "2020-03-02 15:00:05"
    assert row.b == "Mon Mar 02 15:00:05 UTC 2020"
    assert row.c == "2017-11-26 01:00:00"
    assert row.d == "1970-01-01 00:00:00"


def test_window_alignment_is_exact_before_the_epoch(spark):
    row = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 30),)], "t timestamp").select(
        D.window_start_micros(F.col("t"), 60_000_000).alias("ws")
    ).first()
    assert row.ws == -60_000_000


def test_json_object_check(spark):
    cases = [
        ('{"a":1}', True),
        (' {"a":1} ', True),
        ("{}", True),
        ('{"a":1} trailing', False),
        ('[{"a":1}]', False),
        ('"text"', False),
        ("123", False),
        ("", False),
        ('{"a":1,"b"', False),
        (None, False),
    ]
    df = spark.createDataFrame(cases, "s string, want boolean")
    for r in df.select("s", "want", is_json_object(F.col("s")).alias("got")).collect():
        assert r.got == r.want, r.s


def test_utf8_decoding(spark):
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"be\xff\xfeh"),), (None,)], "b binary")
    got = [r.t for r in df.select(decode_utf8("b").alias("t")).collect()]
    assert got == ["ok", None, None]
