"""Document quality rules: a threshold table compiled into one Spark projection.

Text measures are built-in Spark expressions over whole texts. Each row of
the threshold table bounds one ratio; the table becomes one boolean column
and one list of the failed rules' names. No user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import table_path

WINDOW = 5  # words in a repeated window
_SPACES = " \t\n\x0b\f\r"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is that it was for with as on be by are this from
der die und das ist den von mit für auf ein eine im dem nicht sich zu
le la les des et un une est dans pour que du par sur pas avec
el los las y en una por para con del se no su al lo de
""".split()


@dataclass(frozen=True)
class Threshold:
    """A ratio must lie within [least, most] once a text has ``from_words`` words."""

    name: str
    ratio: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# Ratios are SQL expressions over the measures below.
THRESHOLDS = (
    Threshold("word_length", "word_chars / n_words", least=2.0, most=25.0, from_words=10),
    Threshold("symbols", "n_symbols / n_words", most=0.25),
    Threshold("stop_words", "n_stop_words / n_words", least=0.02, from_words=50),
    Threshold("repeated_lines", "n_dup_lines / n_lines", most=0.5),
)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``measures`` with the counts that the rules compare.

    Words are runs of anything but ASCII white space. A null text has no
    words and no lines. An existing column ``measures`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.trim(whole, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    keep = [F.col(f"`{c}`") for c in docs.columns if c != "measures"]
    # Each step's arrays are used more than once by the next, so Spark computes them once.
    base = docs.select(F.struct(*keep).alias("row"), whole.alias("whole"), words.alias("words"), lines.alias("lines"))
    hashed = base.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    starts = F.slice("word_hashes", F.lit(1), F.greatest(F.size("word_hashes") - (WINDOW - 1), F.lit(0)))
    windows = hashed.withColumn(
        "windows", F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get("word_hashes", i + k) for k in range(1, WINDOW)]))
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = windows.withColumn("placed", placed)
    again = F.filter("placed", lambda e, k: (e.h == F.get("placed", k - 1).h) | (e.h == F.get("placed", k + 1).h))
    at = F.array_sort(F.transform(again, lambda e: e.i))
    covered = F.aggregate(
        at,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n"), i.alias("last")),
        lambda a: a.n,
    )
    symbols = F.length("whole") - F.length(F.regexp_replace("whole", r"[#*$%&|<>]+", ""))
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    # The one-row generator keeps filters on the measures from repeating their computation.
    return ordered.select("row", F.explode(F.array(measures)).alias("measures")).select("row.*", "measures")


def failed_rules(measures: str = "measures", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """Names of the thresholds that a text fails, compiled from the table.

    A ratio over nothing (no words, no lines) fails no rule.
    """
    names = []
    for rule in thresholds:
        top, _, bottom = (part.strip() for part in rule.ratio.partition("/"))
        below = F.col(f"{measures}.{bottom}")
        ratio = F.when(below > 0, F.col(f"{measures}.{top}") / below)
        outside = F.lit(False)
        if rule.least is not None:
            outside |= ratio < rule.least
        if rule.most is not None:
            outside |= ratio > rule.most
        names.append(F.when((F.col(f"{measures}.n_words") >= rule.from_words) & outside, F.lit(rule.name)))
    return F.array_compact(F.array(*names))


def base_failed(measures: str = "measures") -> Column:
    """Too short (under 10 words), or over a fifth of the words lie in repeated windows."""
    n = F.col(f"{measures}.n_words")
    return (n < 10) | (F.col(f"{measures}.n_repeat_words") * 100 > n * 20)


def judge(docs: DataFrame, text: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Add ``measures``, ``base_failed``, ``failed_rules`` and ``kept`` to every row.

    Null and empty texts fail for having under 10 words. Repeated rows are
    judged alike; an empty table gives no rows. Existing columns with the
    added names are replaced.
    """
    added = ("base_failed", "failed_rules", "kept")
    measured = text_measures(docs.drop(*added), text)
    judged = measured.withColumns({"base_failed": base_failed(), "failed_rules": failed_rules(thresholds=thresholds)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    m = [F.col(f"measures.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge(docs).select("doc_id", *m, "base_failed", "kept", "failed_rules")
