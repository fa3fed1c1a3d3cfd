"""Allowing and blocking web addresses by host and path rules.

An address is expanded into the expressions that a rule for it could have: the
ends of its host with the beginnings of its path. Expressions meet the rules at a
short piece of their digests and count only if the whole digests are equal. Of the
rules that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import stored
from eventide.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
PREFIX = 8  # hexadecimal digits of a digest on which rules and expressions are joined
SPREAD = 16  # tasks over which the addresses that meet one rule are dealt

# Country and language sections of the example domains.
SECTION_RULES = [
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both are empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def judge_urls(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url", default: str = ALLOW) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has columns ``rule``, a host and a path such as ``example.org/es/``,
    and ``verdict``, ``allow`` or ``block``. A rule fits its host and all hosts below it where
    the address's path begins with the rule's. The longest rule that fits gives the
    verdict; if it is listed with both verdicts, it blocks. Addresses that no rule fits
    have a null rule and the ``default`` verdict.

    A null address, and one without ``://``, has an empty host and path. Null rules
    are ignored. Repeated rows and rows without an id are judged each. Addresses of
    any length give as many expressions as the rules have shapes. Other columns are not read.
    """
    parts = F.split(F.col("rule"), "/", 2)
    split = rules.where("rule is not null and verdict is not null").select("rule", "verdict", parts[0].alias("host"), F.substring("rule", F.length(parts[0]) + 1, F.length("rule")).alias("path"))
    listed = stored(
        split.groupBy("rule").agg(F.max("verdict").alias("verdict"), F.max(F.size(_labels(F.col("host")))).alias("labels"), F.max(F.length("path")).alias("length")),
        "url-rules",
    )
    # Rules differ in few ways: how many labels the host has and how long the path is.
    shapes = [(row["labels"], row["length"]) for row in listed.select("labels", "length").distinct().collect()]
    shape = F.from_json(F.lit("[" + ",".join(f'{{"labels":{a},"length":{b}}}' for a, b in shapes) + "]"), "array<struct<labels:int,length:int>>")

    host, path = host_and_path(F.col(url))
    # Rows that are equal in all that is read are judged once and come back as often as they were.
    named = pages.select(F.col(id).alias("id"), host.alias("host"), path.alias("path")).groupBy("id", "host", "path").agg(F.count("*").alias("copies"))
    labels = _labels(F.col("host"))
    fitting = F.filter(shape, lambda s: (s["labels"] <= F.size(labels)) & (s["length"] <= F.length("path")))
    expressions = F.transform(fitting, lambda s: F.concat(F.array_join(F.slice(labels, F.size(labels) - s["labels"] + 1, s["labels"]), "."), F.substring(F.col("path"), F.lit(1), s["length"])))
    asked = named.select("id", "host", "path", F.explode(expressions).alias("expression")).select("id", "host", "path", F.sha2("expression", 256).alias("digest"))
    asked = asked.withColumns({"prefix": F.substring("digest", 1, PREFIX), "part": F.pmod(F.xxhash64("id", "host", "path"), F.lit(SPREAD))})

    known = listed.select("rule", "verdict", F.sha2("rule", 256).alias("known"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part"))
    known = known.withColumn("prefix", F.substring("known", 1, PREFIX))
    hits = asked.join(known, ["prefix", "part"]).where("digest = known")
    fits = hits.select("id", "host", "path", F.struct(F.length("rule").alias("length"), "rule", "verdict").alias("fit"))
    both = named.unionByName(fits, allowMissingColumns=True).groupBy("id", "host", "path").agg(F.sum("copies").alias("copies"), F.max("fit").alias("fit"))
    each = both.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return each.select(F.col("id").alias(id), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host and path, and whether the section rules allow it."""
    rules = spark.createDataFrame(SECTION_RULES, "rule string, verdict string")
    return judge_urls(spark.read.parquet(table_path(base_dir, "pages")), rules)
