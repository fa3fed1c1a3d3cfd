"""Record parsing and its error reasons, on small made-up topic records and lines."""

from __future__ import annotations

import datetime as dt

from eventide.operators.parsing import parse_behavior_lines, parse_topic_records, split_behavior_pair, split_user_info
from eventide.sources.topic import decode_records, offset_ranges

TOPIC_SCHEMA = (
    "topic string, partition int, offset long, log_ts timestamp, timestamp_type int, key binary, value binary"
)


def _records(spark, values):
    t0 = dt.datetime(2017, 11, 26, 1, 0, 0)
    rows = [
        ("user_behavior", 0, i, t0 + dt.timedelta(seconds=i), 0, None if v is None else b"1", v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_topic_record_errors_and_fields(spark):
    values = [
        b'{"user_id":"1","item_id":"10","category_id":"100","behavior":"pv","ts":"2017-11-26T01:00:00Z"}',
        b'{"user_id":2,"item_id":10,"behavior":" PV","ts":"2017-11-26T01:30:00Z","extra":"x"}',
        None,
        b'{"user_id":"1","beh\xff\xfeavior":"pv"}',
        b'{"user_id":"1","item_id"',
        b'{"user_id":"1","behavior":"pv"}',
        b'{"user_id":"1","ts":"2017-11-26 01:00:00"}',
        b'{"user_id":"1","ts":"2017-11-26T01:00:00.123Z"}',
        b'{"User_id":"9","ts":"2017-11-26T01:00:00Z"}',
        b'[{"user_id":"1"}]',
        b"",
    ]
    parsed = {r.offset: r for r in parse_topic_records(_records(spark, values)).collect()}
    assert parsed[0].error is None and parsed[0].event_ts == dt.datetime(2017, 11, 26, 1, 0)
    assert (parsed[1].user_id, parsed[1].item_id, parsed[1].behavior) == ("2", "10", " PV")
    assert [parsed[i].error for i in range(2, 11)] == [
        "tombstone", "bad_encoding", "bad_json", "missing_time", "bad_time", "bad_time", None, "bad_json", "bad_json"
    ]
    assert parsed[8].user_id is None
    assert all(parsed[i].user_id is None for i in (2, 3, 4))
    assert all(parsed[i].event_ts is None for i in range(2, 8))


def test_decode_keeps_every_record(spark):
    records = _records(spark, [b"ok", b"\xff", None])
    rows = {r.offset: r for r in decode_records(records).collect()}
    assert (rows[0].value_text, rows[0].decoded) == ("ok", True)
    assert (rows[1].value_text, rows[1].decoded) == (None, False)
    assert (rows[2].value_text, rows[2].decoded) == (None, True)
    ranges = offset_ranges(records).first()
    assert (ranges.first_offset, ranges.last_offset, ranges.records, ranges.gap_free) == (0, 2, 3, True)


def test_behavior_line_errors(spark):
    lines = [
        '{"name":"alice","behavior":"click","time":"2020-03-02 15:00:05"}',
        "{bad",
        "",
        '{"name":"alice","behavior":"click"}',
        '{"name":"alice","time":"junk"}',
        '{"behavior":"click","time":"2020-03-02 15:00:05"}',
        '{"name":null,"time":"2020-03-02 15:00:05"}',
        '{"name":"Ölaf ","time":"2020-3-2 1:2:3"}',
    ]
    df = spark.createDataFrame([(i, dt.datetime(2020, 3, 2), s) for i, s in enumerate(lines)], "line_id long, arrival_ts timestamp, line string")
    got = {r.line_id: r for r in parse_behavior_lines(df).collect()}
    assert [got[i].error for i in range(8)] == [None, "bad_json", "bad_json", "missing_time", "bad_time", None, None, "bad_time"]
    assert got[5].name is None and got[5].event_ts is not None
    assert got[7].name == "Ölaf "


def test_comma_field_splits(spark):
    left = spark.createDataFrame(
        [(1, "u1,click"), (2, "u4"), (3, ",click"), (4, "u1,click,web,0"), (5, ""), (6, ",,")], "line_id long, line string"
    )
    got = {r.line_id: (r.member, r.behavior, r.n_fields, r.short) for r in split_behavior_pair(left).collect()}
    assert got == {
        1: ("u1", "click", 2, False),
        2: (None, None, 1, True),
        3: ("", "click", 2, False),
        4: ("u1", "click", 4, False),
        5: (None, None, 1, True),
        6: (None, None, 0, True),
    }
    right = spark.createDataFrame(
        [(1, "u1,Ann,30,Paris"), (2, "u4,Di,22"), (3, "u4,Di,22,"), (4, "u4,,x,Oslo,more")], "line_id long, line string"
    )
    got = {r.line_id: (r.member, r.name, r.city, r.n_fields, r.short) for r in split_user_info(right).collect()}
    assert got == {
        1: ("u1", "Ann", "Paris", 4, False),
        2: (None, None, None, 3, True),
        3: (None, None, None, 3, True),
        4: ("u4", "", "Oslo", 5, False),
    }
