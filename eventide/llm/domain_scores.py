"""Cross-entropy difference of documents under a target and a background language model.

Both models are word bigram models of the same order, smoothing and shared
vocabulary; they differ only in what they were counted on. A document's score
is its mean loss per word under the target model less that under the background
model: the lower, the more the document reads like the target.

Every distinct word and pair has its own count, so the models grow with the
text and no task holds them whole. Documents lie in blocks. A block sends the
counts of its words and pairs to the ranges of their hashes, where the counts of
all blocks are added up, and gets back the sums for just the words and pairs it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import texts
from eventide.sources.tables import table_path

SMOOTHING = 50.0  # unseen words weigh as much as this many counted ones
BLOCK_WORDS = 2_000_000  # words in a block of documents, about
RANGE_WORDS = 500_000  # words whose counts meet in a range of hashes, at most about
LEAST = 64  # blocks and ranges of a small table, so that all cores have work
_ALL = np.uint64(0)  # the key under which all words are counted


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, hash of the pair it ends (``_ALL`` for the first word of a text), and word offsets of the rows."""
    words = texts.hashed_words(*texts.buffers(column), texts.ALPHANUMERIC)
    pairs = np.full(len(words.hash), _ALL)
    pairs[1:] = texts.ngram_hashes(words.hash, 2)
    pairs[words.rows[:-1][words.rows[:-1] < len(pairs)]] = _ALL
    return words.hash, pairs, words.rows


def _planes(values: np.ndarray, heads: np.ndarray) -> pa.Array:
    """Runs of 64-bit numbers, one binary value each, with all first bytes before all second ones.

    Most counts are small and keys are in order, so whole stretches of equal bytes lie together and compress well.
    """
    return pa.array([part.view(np.uint8).reshape(-1, 8).T.tobytes() for part in np.split(values, heads[1:])], pa.binary())


def _numbers(planes: pa.ChunkedArray) -> list[np.ndarray]:
    """The runs of numbers behind the binary values of ``_planes``."""
    return [np.ascontiguousarray(np.frombuffer(part.as_py(), np.uint8).reshape(8, -1).T).view(np.int64)[:, 0] for part in planes]


def _vocabulary(docs: DataFrame) -> tuple[int, int]:
    """Number of words, and of distinct words, in (text) rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in texts.blocks(batches, "text", 4 * texts.BLOCK_BYTES):
            found, n = np.unique(texts.hashed_words(data, offsets, texts.ALPHANUMERIC).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    found = docs.mapInArrow(find, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total, distinct = found.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return total, distinct


def domain_scores(docs: DataFrame, marks: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``target_loss``, ``background_loss`` and ``score`` (their difference) to every row.

    ``marks`` has columns ``id`` and ``target``, one row an id. Rows marked true are counted for
    both models, those marked null for neither, and all others for the background.
    Losses are means per word. Null texts and texts without words have losses
    and a score of 0. Repeated rows score alike; an empty table gives no rows.
    Existing columns with the added names are replaced.
    """
    names = ["n_words", "target_loss", "background_loss", "score"]
    rest = docs.drop(*names)
    kept = rest.columns
    total, distinct = _vocabulary(docs.select(F.col(text).alias("text")))
    n_blocks, n_ranges = LEAST + total // BLOCK_WORDS, LEAST + total // RANGE_WORDS
    # Rows without an id are dealt out by their text.
    key = F.coalesce(F.col(id).cast("long"), F.xxhash64(text))
    placed = rest.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")).repartition("_block")
    marked = marks.where(F.col("id").isNotNull() & F.coalesce("target", F.lit(True))).select(F.col("id").cast("long").alias("id"), "target")
    marked = marked.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))

    def count(rows: pa.Table, marks: pa.Table) -> pa.Table:
        words, pairs, at = _tokens(rows.column(text))
        ids = rows.column(id).cast(pa.int64())
        known, ids = ids.is_valid().to_numpy(), ids.fill_null(0).to_numpy()
        listed, wanted = marks.column("id").to_numpy(), marks.column("target").is_valid().to_numpy()
        target = known & np.isin(ids, listed[wanted])
        background = ~(known & np.isin(ids, listed[~wanted]))
        keys, place = np.unique(np.concatenate([[_ALL], words, pairs]), return_inverse=True)
        counts = []
        for chosen in (target, background):
            each = np.repeat(chosen, np.diff(at))
            n = np.bincount(place[1:], np.concatenate([each, each]), len(keys)).astype(np.int64)
            n[0] = each.sum()
            counts.append(n)
        ranges = ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int32)
        heads = np.flatnonzero(np.diff(ranges, prepend=-1))
        block = np.full(len(heads), rows.column("_block")[0].as_py() if rows.num_rows else -1, np.int32)
        columns = [pa.array(ranges[heads]), pa.array(block), *(_planes(x, heads) for x in (keys.view(np.int64), *counts))]
        return pa.table(columns, ["range", "_block", "keys", "target", "background"]).slice(0, len(heads) if rows.num_rows else 0)

    def add_up(rows: pa.Table) -> pa.Table:
        keys = _numbers(rows.column("keys"))
        heads = np.cumsum([0, *map(len, keys)])[:-1]
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [np.bincount(place, np.concatenate(_numbers(rows.column(c))), len(found)).astype(np.int64) for c in ("target", "background")]
        return pa.table([rows.column("range"), rows.column("_block"), *(_planes(s[place], heads) for s in sums)], ["range", "_block", "target", "background"])

    def judge(rows: pa.Table, sums: pa.Table) -> pa.Table:
        words, pairs, at = _tokens(rows.column(text))
        place = np.unique(np.concatenate([[_ALL], words, pairs]), return_inverse=True)[1][1:]
        word, pair = place[: len(words)], place[len(words) :]
        first, n, means = pairs == _ALL, np.diff(at), []
        sums = sums.sort_by("range")
        for name in ("target", "background"):
            counts = np.concatenate([np.zeros(0, np.int64), *_numbers(sums.column(name))])
            alone = (counts[word] + 1) / (counts[0] + distinct + 1)
            seen = np.where(first, 0, np.roll(counts[word], 1))
            together = np.where(first, 0, counts[pair])
            losses = np.append(0.0, np.cumsum(-np.log((together + SMOOTHING * alone) / (seen + SMOOTHING))))
            means.append((losses[at[1:]] - losses[at[:-1]]) / np.maximum(n, 1))
        rows = rows.select(kept)
        for name, values in zip(names, (n.astype(np.int64), *means, means[0] - means[1]), strict=True):
            rows = rows.append_column(name, pa.array(values))
        return rows

    lists = "target binary, background binary"
    asked = placed.groupBy("_block").cogroup(marked.groupBy("_block")).applyInArrow(count, f"range int, _block int, keys binary, {lists}")
    told = asked.groupBy("range").applyInArrow(add_up, f"range int, _block int, {lists}")
    schema = rest.withColumns({"n_words": F.lit(0).cast("long")} | {name: F.lit(0.0) for name in names[1:]}).schema
    return placed.groupBy("_block").cogroup(told.groupBy("_block")).applyInArrow(judge, schema)


def document_domain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the documents labelled as good, against all documents."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    good = spark.read.parquet(table_path(base_dir, "labels")).where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("id"), F.lit(True).alias("target")).distinct()
    return domain_scores(docs, good).drop("text")
