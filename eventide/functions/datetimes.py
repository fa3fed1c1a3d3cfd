"""Column functions that parse and print event times.

Parsing is strict: two-digit fields, a real calendar date and nothing before
or after the pattern. Anything else gives null rather than a guess. Times are
read and printed in the session zone, which the loaders pin to UTC.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns used by the behaviour jobs.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TOPIC_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DEFAULT_DATE_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"

# Window labels printed by the token total job: "window start time:" and
# "window end time:" in Chinese, each followed by a full-width colon.
WINDOW_START_LABEL = "窗口开始时间："
WINDOW_END_LABEL = "窗口结束时间："


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Strictly parse ``text`` in ``pattern`` to a timestamp; null when it does not match.

    Where every field of the pattern has a fixed width, the text must have
    exactly that length: Spark alone would take years of five digits and a sign.
    """
    parsed = F.try_to_timestamp(_col(text), F.lit(pattern))
    if re.search("[A-Za-z]", re.sub("'[^']*'|yyyy|MM|dd|HH|mm|ss|SSS", "", pattern)):
        return parsed
    return F.when(F.length(_col(text)) == len(pattern.replace("'", "")), parsed)


def parse_millis(text, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Strictly parse ``text`` in ``pattern`` to epoch milliseconds."""
    return F.unix_millis(parse_time(text, pattern))


def parse_millis_in_zone(text, pattern: str, zone: str) -> Column:
    """Epoch milliseconds of ``text`` read as wall time in ``zone``.

    The text is parsed as wall time in the session zone (UTC) and then moved
    from ``zone`` to UTC, so a quoted ``'Z'`` in the pattern stays a literal.
    """
    return F.unix_millis(F.to_utc_timestamp(parse_time(text, pattern), zone))


def format_millis(millis, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Print epoch milliseconds in ``pattern``."""
    return F.date_format(F.timestamp_millis(_col(millis)), pattern)


def reformat(text, in_pattern: str, out_pattern: str) -> Column:
    """Rewrite ``text`` from ``in_pattern`` to ``out_pattern``; null when it does not parse."""
    return F.date_format(parse_time(text, in_pattern), out_pattern)


def format_default(ts) -> Column:
    """Print a timestamp like ``Mon Mar 02 15:00:05 UTC 2020``."""
    return F.date_format(_col(ts), DEFAULT_DATE_PATTERN)


def micros(ts) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(_col(ts))


def align_micros(us, size_us: int) -> Column:
    """Largest multiple of ``size_us`` at or below ``us`` (exact for negative values too)."""
    a = _col(us)
    return a - F.pmod(a, F.lit(size_us))


def window_start_micros(ts, size_us: int) -> Column:
    """Start, in epoch microseconds, of the epoch-aligned tumbling window of ``size_us`` holding ``ts``."""
    return align_micros(micros(ts), size_us)
