"""Column functions for splitting and decoding raw text records.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line, sep: str = ",") -> Column:
    """Split ``line`` on ``sep`` the way ``String.split`` does in Java.

    Java drops trailing empty tokens, keeps leading and inner ones, trims
    nothing and gives quotes no meaning. A line made only of separators has
    no tokens and an empty line has one empty token. Spark's ``split`` keeps
    trailing empties, so they are stripped first. ``sep`` is a literal
    character, not a pattern.
    """
    c = _col(line)
    quoted = "\\Q" + sep + "\\E"
    only_separators = c.rlike(f"^(?:{quoted})+\\z")
    without_trailing = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(only_separators, F.array().cast("array<string>"))
        .otherwise(F.split(without_trailing, quoted))
    )


def decode_utf8(data) -> Column:
    """Decode bytes as UTF-8 text; null where the bytes are null or not valid UTF-8."""
    text = _col(data).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_valid_utf8_bytes(data) -> Column:
    """True when the bytes are valid UTF-8, null when they are null."""
    return F.is_valid_utf8(_col(data).cast("string"))


def is_json_object(text) -> Column:
    """True when ``text`` is exactly one JSON object (surrounding whitespace allowed).

    ``json_object_keys`` is null for anything that is not an object (arrays,
    scalars, empty or truncated text); the trailing-brace check rejects text
    after the object, which the JSON reader would otherwise ignore.
    """
    t = _col(text)
    return F.coalesce(F.json_object_keys(t).isNotNull() & t.rlike("\\}\\s*\\z"), F.lit(False))
