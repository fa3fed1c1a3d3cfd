"""Turning raw records into typed rows, and naming what is wrong with the rest.

Every parser keeps every input row and adds an ``error`` column that is null
for a valid record; ``valid_only`` and ``errors_only`` split the two. Parsing
runs entirely in Spark SQL expressions (``from_json``, ``json_object_keys``,
strict ``try_to_timestamp``), so it is vectorised and code-generated.

Captured line tables may hold the same line twice (identical rows under one
``line_id``); ``distinct_lines`` keeps one. Map-side partial aggregation
removes most copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.datetimes import EVENT_TIME_PATTERN, TOPIC_TIME_PATTERN, parse_time
from eventide.functions.text import decode_utf8, java_split

# A clean event of the topic, and what tells it from others.
EVENT_COLUMNS = ["partition", "offset", "log_ts", "user_id", "item_id", "category_id", "behavior", "event_ts", "event_day"]
EVENT_IDENTITY = ["partition", "log_ts", "key_digest", "value_digest"]

# The five fields read from each topic value, all as text.
TOPIC_FIELDS = ("user_id", "item_id", "category_id", "behavior", "ts")
# The three fields read from each captured behaviour line, all as text.
LINE_FIELDS = ("name", "behavior", "time")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per captured line, for tables whose repeated rows are exact copies.

    Rows sharing a line id are identical in every column, so a whole-row
    ``distinct`` is a dedup by line id that Spark runs as a hash aggregate
    with a map-side partial step (a hot group of copies costs one row per
    task). Applied to the raw table, its shuffle also spreads the rows over
    all tasks before they are parsed.
    """
    return lines.distinct()


# A number with a fraction or an exponent after a colon: JSON readers print such numbers in a form of their own.
_FRACTION = r":\s*-?[0-9]+[.eE]"
# What precedes the next number outside quotes, and the number, which is no field name.
_NEXT_NUMBER = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*:)"
)


def _json_object(text: Column, fields) -> Column:
    """The wanted fields of ``text`` as a struct; null unless the text is exactly one JSON object.

    The text is read as the first element of a list whose second and last element
    holds the text's own hash. Text after the object, a second object or a cut-off end
    would break the list or end it before that hash, so one parse both reads the
    fields and checks the form. Numbers with a fraction or an exponent are put in quotes first,
    so that they keep their literal text.
    """
    seal = F.xxhash64(text).cast("string")
    quoted = F.when(text.rlike(_FRACTION), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"sealed by":"'), seal, F.lit('"}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    inner = ", ".join(f"`{f}`: string" for f in [*fields, "sealed by"])
    read = F.from_json(wrapped, f"array<struct<{inner}>>", strict)
    return F.when((F.size(read) == 2) & (F.get(read, 1)["sealed by"] == seal), F.get(read, 0))


def compute_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """Keep later filters from re-inlining the costly ``computed`` columns of ``df``.

    Catalyst pushes a filter such as ``error IS NULL`` below the projection
    that computes ``error`` by substituting its definition, so a record's JSON
    would be parsed again inside the filter, several times over. A one-row
    generator over the computed columns is a boundary the optimizer does not
    push such filters through, so every parse result is computed exactly
    once. Other columns pass beside the generator, so unused ones are still
    pruned from the scan.
    """
    passthrough = [c for c in df.columns if c not in computed]
    return df.select(*passthrough, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))


def parse_topic_records(records: DataFrame, time_pattern: str = TOPIC_TIME_PATTERN) -> DataFrame:
    """Parse each topic record's value into the five behaviour fields and ``event_ts``.

    Fields are matched by exact, case-sensitive name and read as text (a JSON
    number keeps its literal digits); absent or null fields are null. ``error``
    is the first of ``tombstone``, ``bad_encoding``, ``bad_json``,
    ``missing_time`` and ``bad_time`` that applies, else null. The five fields
    are null for the first three errors and ``event_ts`` whenever there is an
    error. A missing ``user_id`` leaves a record valid. Input columns are kept.
    """
    text = decode_utf8("value")
    df = records.withColumn("_text", text)
    df = df.withColumn("_parsed", _json_object(F.col("_text"), TOPIC_FIELDS))
    df = df.withColumn("_ts_parsed", parse_time(F.col("_parsed.ts"), time_pattern))
    error = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("_text").isNull(), F.lit("bad_encoding"))
        .when(F.col("_parsed").isNull(), F.lit("bad_json"))
        .when(F.col("_parsed.ts").isNull(), F.lit("missing_time"))
        .when(F.col("_ts_parsed").isNull(), F.lit("bad_time"))
    )
    df = df.withColumn("error", error)
    cols = [F.col(f"_parsed.{f}").alias(f) for f in TOPIC_FIELDS]
    return compute_once(
        df.select(
            *records.columns,
            *cols,
            F.when(F.col("error").isNull(), F.col("_ts_parsed")).alias("event_ts"),
            "error",
        ),
        [*TOPIC_FIELDS, "event_ts", "error"],
    )


def parse_behavior_lines(lines: DataFrame, line_col: str = "line", time_pattern: str = EVENT_TIME_PATTERN) -> DataFrame:
    """Parse each captured behaviour line into ``name``, ``behavior``, ``time`` and ``event_ts``.

    ``error`` is ``bad_json`` (not one JSON object, an empty line included),
    ``missing_time`` or ``bad_time``, else null. On ``bad_json`` the three
    fields are null; ``event_ts`` is null whenever there is an error. A
    missing or null name leaves a line valid. Input columns are kept.
    """
    text = F.col(line_col)
    df = lines.withColumn("_parsed", _json_object(text, LINE_FIELDS))
    df = df.withColumn("_ts_parsed", parse_time(F.col("_parsed.time"), time_pattern))
    error = (
        F.when(F.col("_parsed").isNull(), F.lit("bad_json"))
        .when(F.col("_parsed.time").isNull(), F.lit("missing_time"))
        .when(F.col("_ts_parsed").isNull(), F.lit("bad_time"))
    )
    df = df.withColumn("error", error)
    return compute_once(
        df.select(
            *lines.columns,
            *[F.col(f"_parsed.{f}").alias(f) for f in LINE_FIELDS],
            F.when(F.col("error").isNull(), F.col("_ts_parsed")).alias("event_ts"),
            "error",
        ),
        [*LINE_FIELDS, "event_ts", "error"],
    )


def valid_only(parsed: DataFrame) -> DataFrame:
    """Rows whose ``error`` is null."""
    return parsed.where(F.col("error").isNull())


def errors_only(parsed: DataFrame) -> DataFrame:
    """Rows whose ``error`` is set, for the quarantine table."""
    return parsed.where(F.col("error").isNotNull())


def events_of(parsed: DataFrame) -> DataFrame:
    """One row per event of parsed topic records: that with the smallest offset, plus digests of key and value.

    Keys and values are compared as bytes, by SHA-256. Equal values have equal
    fields, so the copies of an event melt into one row in each task before the shuffle.
    """
    digests = [F.unhex(F.sha2(c, 256)).alias(f"{c}_digest") for c in ("key", "value")]
    same = [c for c in EVENT_COLUMNS if c != "offset"]
    valid = valid_only(parsed).withColumn("event_day", F.to_date("event_ts"))
    events = valid.select("offset", *same, *digests).groupBy(*same, "key_digest", "value_digest").agg(F.min("offset").alias("offset"))
    return events.select(*EVENT_COLUMNS, "key_digest", "value_digest")


def split_fields(lines: DataFrame, positions: dict[str, int], min_fields: int, line_col: str = "line") -> DataFrame:
    """Split each comma line Java-style and pick fields by position.

    ``positions`` maps output names to field positions. ``n_fields`` is the
    field count; ``short`` is true when it is below ``min_fields``, and then
    every picked field is null. Fields are not trimmed; an empty field is an
    empty string. Input columns are kept.
    """
    parts = java_split(F.col(line_col))
    df = lines.withColumn("_parts", parts).withColumn("n_fields", F.size("_parts").cast("int"))
    df = df.withColumn("short", F.col("n_fields") < F.lit(min_fields))
    picked = [F.when(~F.col("short"), F.get(F.col("_parts"), pos)).alias(name) for name, pos in positions.items()]
    return df.select(*lines.columns, *picked, "n_fields", "short")


def split_behavior_pair(lines: DataFrame) -> DataFrame:
    """``member,behavior`` lines: fields 0 and 1; short below two fields."""
    return split_fields(lines, {"member": 0, "behavior": 1}, 2)


def split_user_info(lines: DataFrame) -> DataFrame:
    """``member,name,age,city`` lines: fields 0, 1 and 3 (the age is skipped); short below four fields."""
    return split_fields(lines, {"member": 0, "name": 1, "city": 3}, 4)


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per Java-style comma token: ``position`` from 0, ``token`` and ``weight`` 1.

    ``posexplode`` runs in the JVM; a line with no tokens yields no row.
    Input columns other than the line are kept.
    """
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, F.posexplode(java_split(F.col(line_col))).alias("position", "token")).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        "token",
        F.lit(1).cast("long").alias("weight"),
    )


def token_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Java-style comma token count of each line, without exploding it."""
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, F.size(java_split(F.col(line_col))).cast("long").alias("n_tokens"))
