"""Side outputs of the jobs and the shape of topic frames from the Kafka source."""

from __future__ import annotations

import datetime as dt
import os

from eventide.operators.parsing import parse_topic_records
from eventide.plans import feed
from eventide.sources.topic import decode_records, rename_kafka_columns


def test_kafka_shaped_frame_decodes_and_parses(spark):
    # Made-up records with the Kafka source's column names.
    rows = [
        (b"1", b'{"user_id":"1","ts":"2017-11-26T01:00:00Z"}', "user_behavior", 0, 0, dt.datetime(2017, 11, 26, 1, 0, 1), 0),
        (None, None, "user_behavior", 0, 1, dt.datetime(2017, 11, 26, 1, 0, 2), 0),
    ]
    frame = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    records = rename_kafka_columns(frame)
    assert {"log_ts", "timestamp_type"} <= set(records.columns)
    decoded = {r.offset: r for r in decode_records(records).collect()}
    assert decoded[0].key_text == "1" and decoded[1].value_text is None and decoded[1].decoded
    parsed = {r.offset: r.error for r in parse_topic_records(records).collect()}
    assert parsed == {0: None, 1: "tombstone"}


def test_flagship_writes_quarantine_and_lines(spark, data_root, work_dir):
    out = os.path.join(work_dir, "flagship")
    result = feed.user_behavior_window_batch(spark, f"{data_root}/odd", out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == feed.feed_bad_records(spark, f"{data_root}/odd", os.path.join(work_dir, "q")).count()
    lines = spark.read.text(os.path.join(out, "lines"))
    assert lines.count() == result.count()
    sample = lines.first().value
    assert sample.startswith("(") and sample.endswith(")") and sample.count(",") == 3


def test_jobs_refuse_to_replace_existing_output(spark, data_root, work_dir):
    target = os.path.join(work_dir, "taken")
    feed.feed_bad_records(spark, f"{data_root}/sf0.001", target)
    before = spark.read.parquet(target).count()
    try:
        feed.feed_bad_records(spark, f"{data_root}/sf0.001", target)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert spark.read.parquet(target).count() == before


def test_command_line_lists_every_plan_job():
    from eventide.__main__ import jobs

    names = jobs()
    for expected in ("user_behavior_window_batch", "name_window_lateness_job", "token_window_total_job", "udf_sink"):
        assert expected in names
    assert all(not n.startswith("_") for n in names)
