"""Finding and removing benchmark passages in training documents.

The normalised word n-grams of the benchmark form a hash set that is
broadcast; every document's word windows are looked up in it, and each hit is
confirmed on the words themselves. A benchmark with more n-grams than
``PASS_WINDOWS`` is scanned in several passes, each with a bounded set, so
the broadcast never grows with the benchmark.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import texts
from eventide.session import materialize
from eventide.sources.tables import table_path

WINDOW = 10  # words
PASS_WINDOWS = 1_000_000  # n-grams broadcast at once, about 100 MB in a worker

_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("ends", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _normal(data: np.ndarray, words: texts.Words, i: int, n: int) -> bytes:
    """The n words from word i on, lower-cased and joined by single spaces."""
    return b" ".join(data[words.start[k] : words.end[k]].tobytes() for k in range(i, i + n)).lower()


def _windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[texts.Words, Iterator[tuple[int, int, int]]]:
    words = texts.hashed_words(data, offsets, texts.ALPHANUMERIC)

    def each():
        for row, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
            n = min(size, b - a)
            for i in range(a, b - n + 1 if n else a):
                yield row, i, n

    return words, each()


def benchmark_windows(benchmark: DataFrame, item: str, text: str, size: int = WINDOW) -> DataFrame:
    """One row per distinct n-gram: its length, hash and words, and the items that hold it.

    An item of fewer than ``size`` words is one n-gram; one without words has none.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches, "text"):
            words, windows = _windows(data, offsets, size)
            ids = rows.column("item").to_pylist()
            out = [(ids[row], n, _normal(data, words, i, n)) for row, i, n in windows]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.binary()))], ["item", "n", "words"])

    listed = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    return listed.mapInArrow(split, "item string, n int, words binary").groupBy("n", "words").agg(F.collect_set("item").alias("items"))


class _NgramSet:
    """A slice of the benchmark's n-grams: hashes to look up, and the words and items behind them."""

    def __init__(self, rows: list) -> None:
        self.items = {bytes(r["words"]): list(r["items"]) for r in rows}
        self.hashes = {}
        for n in {r["n"] for r in rows}:
            joined = [bytes(r["words"]) for r in rows if r["n"] == n]
            data = np.frombuffer(b"\n".join(joined), np.uint8)
            words = texts.hashed_words(data, np.array([0, len(data)]), texts.ALPHANUMERIC)
            hashes = np.unique(texts.ngram_hashes(words.hash, n)[::n])
            # A small table over the low bits spares most windows the search.
            table = np.zeros(1 << 22, dtype=bool)
            table[(hashes & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
            self.hashes[n] = (hashes, table)

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[texts.Words, dict[int, list[tuple[int, int, list]]]]:
        """Confirmed occurrences by row: (first word, word after the last, items)."""
        words = texts.hashed_words(data, offsets, texts.ALPHANUMERIC)
        found: dict[int, list] = {}
        for n, (hashes, table) in self.hashes.items():
            grams = texts.ngram_hashes(words.hash, n)
            maybe = np.flatnonzero(table[(grams & np.uint64((1 << 22) - 1)).astype(np.int64)])
            maybe = maybe[np.isin(grams[maybe], hashes)]
            rows = np.searchsorted(words.rows, maybe, side="right") - 1
            inside = maybe + n <= words.rows[rows + 1]
            for i, row in zip(maybe[inside].tolist(), rows[inside].tolist(), strict=True):
                items = self.items.get(_normal(data, words, i, n))
                if items is not None:
                    found.setdefault(row, []).append((i, i + n, items))
        return words, found


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", size: int = WINDOW, pass_windows: int = PASS_WINDOWS) -> DataFrame:
    """Add a struct column ``found``: n_words, the byte ranges of hit passages, and the items found.

    Ranges are [starts, ends) in the text's UTF-8 bytes, one for each word
    window that a benchmark item also has. Null and empty texts have no words
    and no hits; repeated rows get equal results; an empty benchmark finds
    nothing. An item whose id is null marks words but is not listed. An
    existing column ``found`` is replaced.
    """
    ngrams = materialize(benchmark_windows(benchmark, item, item_text, size))
    passes = max(1, -(-ngrams.count() // pass_windows))
    result = docs.drop("found").withColumn("found", F.lit(None).cast(_FOUND))
    for k in range(passes):
        part = ngrams if passes == 1 else ngrams.where(F.pmod(F.xxhash64("n", "words"), F.lit(passes)) == k)
        known = texts.shared(docs.sparkSession, _NgramSet(part.collect()))
        if k:
            result = materialize(result)
        result = result.mapInArrow(_scan(known, text), result.schema)
    return result


def _scan(known, text: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = pickle.loads(known.value)
        for rows, data, offsets in texts.blocks(batches, text):
            words, hits = ngrams.hits(data, offsets)
            at = rows.schema.get_field_index("found")
            before = rows.column(at)
            counts = np.diff(words.rows)
            out = []
            for row in range(rows.num_rows):
                old = before[row].as_py() or {"starts": [], "ends": [], "items": []}
                new = hits.get(row, ())
                out.append(
                    {
                        "n_words": int(counts[row]),
                        "starts": old["starts"] + [int(words.start[a] - offsets[row]) for a, _, _ in new],
                        "ends": old["ends"] + [int(words.end[b - 1] - offsets[row]) for _, b, _ in new],
                        "items": sorted({*old["items"], *(i for _, _, items in new for i in items)}),
                    }
                )
            yield rows.set_column(at, rows.schema.field(at), pa.array(out, before.type))

    return scan


def merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Union of byte ranges as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(starts, ends, strict=True)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Cut the hit passages out of the texts of ``find_passages``' result and drop ``found``.

    Rows without hits keep their text as it is. A document left without any
    word is dropped; one that had no words before stays.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for whole, hit in zip(batch.column("whole").to_pylist(), batch.column("found").to_pylist(), strict=True):
                raw, last, kept = whole.encode(), 0, []
                for a, b in merged(hit["starts"], hit["ends"]):
                    kept.append(raw[last:a])
                    last = b
                out.append(b"".join([*kept, raw[last:]]).decode())
            yield batch.select(["row"]).append_column("cut", pa.array(out, pa.string()))

    hit = F.size("found.starts") > 0
    names = [c for c in found.columns if c != "found"]
    schema = found.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.lit("").alias("cut")).schema
    dirty = found.where(hit).select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(text).alias("whole"), "found")
    cleaned = dirty.mapInArrow(cut, schema).where(F.col("cut").rlike(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"))
    columns = [F.col("cut").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in names]
    return found.where(~hit).drop("found").unionByName(cleaned.select(*columns))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(base_dir, "benchmark")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for rows, data, offsets in texts.blocks(batches, "text"):
            out = []
            for row, hit in enumerate(rows.column("found").to_pylist()):
                if not hit["starts"]:
                    out.append((hit["n_words"], 0, len(hit["items"]), nothing, False))
                    continue
                own = data[offsets[row] : offsets[row + 1]]
                start = texts.find_words(own, np.array([0, len(own)]), texts.ALPHANUMERIC).start
                n_hit = sum(int(np.searchsorted(start, b) - np.searchsorted(start, a)) for a, b in merged(hit["starts"], hit["ends"]))
                out.append((hit["n_words"], n_hit, len(hit["items"]), hashlib.sha256(",".join(hit["items"]).encode()).hexdigest(), True))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return found.mapInArrow(digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")
