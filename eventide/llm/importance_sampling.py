"""Drawing the documents that read most like a target text, by importance weights.

Words and runs of words fall into a fixed number of buckets by their crc32. A
bucket that is more frequent in the target than in the documents adds to a
document's weight, others take from it. Random noise with a Gumbel distribution
is added to the weights, so that the highest scores are a sample without
replacement in proportion to the weights and not just the most typical texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import texts
from eventide.operators.scan import running_aggregate
from eventide.session import materialize
from eventide.sources.tables import table_path

BUCKETS = 10_000
PERCENT = 10  # of the documents that are long enough
LEAST_WORDS = 20

_TABLE = texts.word_table(texts.ALPHANUMERIC)


def feature_hashes(raw: bytes, size: int) -> Iterator[tuple[int, list[int]]]:
    """(run length, crc32 of each run) for all runs of 1 to ``size`` words of a UTF-8 text.

    A run's hash goes on from that of the run without its last word.
    """
    last: list[bytes] = []
    for piece in texts.word_lists(raw, _TABLE):
        words = last + piece
        hashes = [crc32(word) for word in words]
        yield 1, hashes[len(last) :]
        for more in range(1, size):
            hashes = [crc32(b" " + word, start) for start, word in zip(hashes, words[more:], strict=False)]
            yield more + 1, hashes[max(0, len(last) - more) :]
        last = words[len(words) - min(len(words), size - 1) :]


def bucket_counts(docs: DataFrame, size: int, buckets: int) -> list[int]:
    """Features of all (text) rows in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                for _, hashes in feature_hashes(text.as_py() or b"", size):
                    found.update([h % buckets for h in hashes])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    counts = [0] * buckets
    # One row a bucket, whatever the size of the table.
    for row in docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(documents: list[int], target: list[int]) -> list[int]:
    """What one feature of each bucket adds to a weight: 1000 times the log of its smoothed frequencies' ratio."""
    buckets = len(documents)
    every, wanted = float(sum(documents) + buckets), float(sum(target) + buckets)
    return [math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(documents, target, strict=True)]


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    size: int = 1,
    buckets: int = BUCKETS,
    percent: int = PERCENT,
    seed: str = "2024",
) -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null for rows not drawn.

    Features are runs of 1 to ``size`` words: letters, digits and non-ASCII
    characters, with A-Z lower-cased. ``target`` has a column ``text``. Of the
    documents with ``LEAST_WORDS`` words or more, ``percent`` are drawn, rounded down:
    those with the highest scores, ties to the smaller id. The noise depends on ``seed`` and
    the id alone, so a document keeps it when others come or go.

    Null and empty texts have no features and a weight of 0. Rows that repeat an
    id or have none are documents of their own, and tie in any order. A very
    long text is read piece by piece. Other columns are not read; empty tables are valid.
    """
    named = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    worth = named.sparkSession.sparkContext.broadcast(gains(bucket_counts(named, size, buckets), bucket_counts(target, size, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = worth.value
        for batch in batches:
            sums = []
            for text in batch.column("text").cast(pa.binary()):
                n_words = n_features = weight = 0
                for length, hashes in feature_hashes(text.as_py() or b"", size):
                    n_words += len(hashes) if length == 1 else 0
                    n_features += len(hashes)
                    weight += sum([gain[h % buckets] for h in hashes])
                sums.append((n_words, n_features, weight))
            columns = [pa.array(column, pa.int64()) for column in zip(*sums, strict=True)] if sums else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "n_features", "weight"])

    schema = named.select("id", *[F.lit(0).cast("long").alias(c) for c in ("n_words", "n_features", "weight")]).schema
    weighed = named.mapInArrow(weigh, schema)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = materialize(weighed.withColumns({"score": score, "loss": -score, "able": (F.col("n_words") >= LEAST_WORDS).cast("long")}))
    drawn = (scored.agg(F.sum("able")).first()[0] or 0) * percent // 100
    ranked = running_aggregate(scored, ["loss", "id"], "able", "sum", through="place", checkpoint_input=False)
    rank = F.when((F.col("able") == 1) & (F.col("place") <= drawn), F.col("place"))
    return ranked.select(F.col("id").alias(id), "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts and their place in the sample."""
    docs, target = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "benchmark"))
    return importance_sample(docs, target)
