"""Small inputs built by the tests. All names, ids and lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

BASE_ARRIVAL = dt.datetime(2020, 3, 2, 16, 0, 0)

# Behaviour events in arrival order: (seq, name, time on 2020-03-02).
BEHAVIOR_EVENTS = [
    (1, "alice", "15:00:05"),
    (2, "bob", "15:00:20"),
    (3, "alice", "15:00:59"),
    (4, "alice", "15:01:00"),
    (5, "bob", "15:00:45"),
    (6, "bob", "15:01:10"),
    (7, "alice", "15:00:30"),
    (8, "alice", "15:01:25"),
    (9, "bob", "15:00:40"),
    (10, "bob", "15:02:30"),
]

# Class of each event (1 min windows, 10 s delay, 15 s allowed lateness).
EXPECTED_CLASSES = {
    1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time", 5: "on_time",
    6: "on_time", 7: "late_allowed", 8: "on_time", 9: "dropped", 10: "on_time",
}

# Per window and name: all rows, no lateness, last firing, clamped counts, running total.
EXPECTED_WINDOWS = {
    ("15:00", "alice"): (3, 2, 3, 2, 2),
    ("15:00", "bob"): (3, 2, 2, 1, 3),
    ("15:01", "alice"): (2, 2, 2, 3, 6),
    ("15:01", "bob"): (1, 1, 1, 3, 9),
    ("15:02", "bob"): (1, 1, 1, 1, 10),
}


def behavior_line(name, time) -> str:
    return json.dumps({"name": name, "behavior": "click", "time": f"2020-03-02 {time}"}, separators=(",", ":"))


def behavior_lines(spark, extra=()):
    """Captured lines: line_id = seq, one second apart in arrival, plus ``extra`` rows."""
    rows = [
        (seq, BASE_ARRIVAL + dt.timedelta(seconds=seq), behavior_line(name, t)) for seq, name, t in BEHAVIOR_EVENTS
    ]
    rows += list(extra)
    return spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, line string")


def at(hhmmss: str) -> dt.datetime:
    h, m = hhmmss.split(":")[:2]
    return dt.datetime(2020, 3, 2, int(h), int(m))
