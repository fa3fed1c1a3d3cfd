"""Packing documents into fixed token windows at a controlled source mixture.

Documents are dealt to bundles by hash, so every bundle holds all sources. In
each bundle a deficit round-robin over source queues fills the windows: every
window earns each source its share of tokens, and the source that is owed most
is served next, a slice of a document at a time. What a source is still owed
carries over to the next window, and from bundle to bundle.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import texts
from eventide.session import new_work_dir
from eventide.sources.tables import table_path

WINDOW = 1024  # tokens in a sequence
SLICE = 256  # tokens that a source gives in one turn, unless its document ends
BUNDLE_TOKENS = 4_000_000  # tokens packed by one task at a time
PADDING = 0  # token id that fills up a short window
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[str, object] = {}


class Encoder:
    """Token ids of texts under a byte-level vocabulary file.

    The merge ranks are the vocabulary's ids, so the faster rank encoder gives
    the same ids. Texts it refuses (very long runs of white space), and those that
    hold the name of a special token, go to the reference tokenizer as it is.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        special = {t.content for t in self.exact.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, sorted(special))) or r"\Z.")
        # Byte-level vocabularies write each byte as a printable character: itself, or from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shifted = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.exact.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            if not self.special.search(text):
                return np.asarray(self.fast.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)
        except (ValueError, RuntimeError):
            pass
        return np.asarray(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def encoder(path: str) -> Encoder:
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """(id, source, n_tokens, ids) of (id, source, text) rows; ``ids`` is little-endian, with ``end_id`` last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for rows, _, _ in texts.blocks(batches, "text"):
            ids = [np.append(tokens.encode(t or ""), np.uint32(end_id)) for t in rows.column("text").to_pylist()]
            counts = pa.array([len(i) for i in ids], pa.int64())
            packed = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("source"), counts, packed], ["id", "source", "n_tokens", "ids"])

    return docs.mapInArrow(encode, "id long, source string, n_tokens long, ids binary")


class _Mixer:
    """Fills one bundle's windows from its source queues."""

    def __init__(self, bundle: int, owed: dict, shares: dict) -> None:
        self.next, self.owed, self.shares = bundle << 32, owed, shares
        self.queues: dict[str | None, deque] = {}

    def add(self, id: int | None, source: str | None, ids: np.ndarray) -> None:
        self.queues.setdefault(source, deque()).append([id, ids, 0])

    def pieces(self) -> Iterator[tuple]:
        """(id, start, length, crc32, document tokens, sequence, offset, source, tokens) in packing order."""
        filled = 0
        for source in self.queues:
            self.owed.setdefault(source, 0.0)
        while self.queues:
            if filled == 0:
                for source, share in self.shares.items():
                    self.owed[source] = self.owed.get(source, 0.0) + share * WINDOW
            source = max(self.queues, key=lambda s: (self.owed[s], s is not None, s))
            queue = self.queues[source]
            id, ids, start = queue[0]
            length = min(SLICE, len(ids) - start, WINDOW - filled)
            tokens = ids[start : start + length]
            digest, ends = zlib.crc32(tokens.tobytes()), start + length == len(ids)
            if ends and len(queue) == len(self.queues) == 1:
                tokens = np.append(tokens, np.full(WINDOW - filled - length, PADDING, tokens.dtype))
            yield id, start, length, digest, len(ids), self.next, filled, source, tokens
            self.owed[source] -= length
            filled += length
            if ends:
                queue.popleft()
                if not queue:
                    del self.queues[source]
            else:
                queue[0][2] += length
            if filled == WINDOW:
                filled, self.next = 0, self.next + 1


def pack(docs: DataFrame, tokenizer: str, id: str = "doc_id", source: str = "source", text: str = "text", mixture: dict[str, float] | None = None) -> DataFrame:
    """Pieces of all documents, laid into windows of ``WINDOW`` tokens.

    ``mixture`` gives each source's target share of tokens; by default that
    is its share of the corpus. No document is left out: once a source has run
    dry, the others fill its place. Rows with a null source are a source of
    their own, null and empty texts are one end token, repeated rows are
    packed each on their own, and an empty table gives no pieces.

    ``tokens`` holds the piece's token ids. Joined in the order of ``offset``, those of a
    sequence are one whole window, ready for training: only each bundle's last window
    can be short, and there ``PADDING`` follows the last piece's own ``length`` ids.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "tokens")
    named = docs.select(F.col(id).cast("long").alias("id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    tokenized(named, tokenizer).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    total = stored.agg(F.sum("n_tokens")).first()[0] or 0
    bundles = max(1, -(-total // BUNDLE_TOKENS))
    dealt = stored.withColumn("bundle", F.pmod(F.xxhash64("id", "n_tokens"), F.lit(bundles)).cast("int"))

    # What each source is owed when a bundle begins: its share of all earlier tokens, less what they held of it.
    held = dealt.groupBy("bundle", "source").agg(F.sum("n_tokens").alias("held"))
    sources = held.groupBy("source").agg(F.sum("held").alias("all"))
    if mixture is None:
        sources = sources.withColumn("share", F.col("all") / F.lit(max(total, 1)))
    else:
        weights = {k: v / sum(mixture.values()) for k, v in mixture.items()}
        chosen = F.coalesce(*[F.when(F.col("source") == k, F.lit(v)) for k, v in weights.items()], F.lit(0.0))
        sources = sources.withColumn("share", chosen)
    # Both running sums have one row per bundle, or per bundle and source.
    earlier = Window.orderBy("bundle").rowsBetween(Window.unboundedPreceding, -1)
    sizes = held.groupBy("bundle").agg(F.sum("held").alias("size")).select("bundle", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("passed"))
    same = Window.partitionBy("source").orderBy("bundle").rowsBetween(Window.unboundedPreceding, -1)
    given = held.withColumn("given", F.coalesce(F.sum("held").over(same), F.lit(0)))
    grid = given.join(sizes, "bundle").join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    owed = F.col("share") * F.col("passed") - F.col("given")
    start = grid.select("bundle", F.lit(0).alias("role"), F.lit(None).cast("long").alias("id"), "source", F.lit(None).cast("binary").alias("ids"), "share", owed.alias("owed"))
    rows = dealt.select("bundle", F.lit(1).alias("role"), "id", "source", "ids", F.lit(None).cast("double").alias("share"), F.lit(None).cast("double").alias("owed"))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "tokens"]
        kinds = [pa.int64()] * 7 + [pa.string()]

        def out(mixer):
            pieces = mixer.pieces() if mixer else iter(())
            while some := list(islice(pieces, 10_000)):
                *columns, tokens = zip(*some)
                ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(tokens).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*[pa.array(c, t) for c, t in zip(columns, kinds)], lists], names)

        mixer, current = None, None
        for batch in batches:
            for bundle, role, id, source, ids, share, owes in zip(*(batch.column(c).to_pylist() for c in ("bundle", "role", "id", "source", "ids", "share", "owed"))):
                if bundle != current:
                    yield from out(mixer)
                    mixer, current = _Mixer(bundle, {}, {}), bundle
                if role == 0:
                    mixer.owed[source], mixer.shares[source] = owes, share
                else:
                    mixer.add(id, source, np.frombuffer(ids, "<u4"))
        yield from out(mixer)

    placed = start.unionByName(rows).repartitionById(bundles, F.col("bundle")).sortWithinPartitions("bundle", "role", "id")
    pieces = placed.mapInArrow(mix, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, tokens array<int>")
    return pieces.withColumnsRenamed({"id": id, "source": source})


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed at their corpus mixture, one row per piece, which a digest stands for instead of its tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(table_path(base_dir, "documents")), path).drop("tokens")
