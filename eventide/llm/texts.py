"""Splitting and hashing whole texts as numpy arrays over Arrow buffers.

A batch of texts is one byte array with row offsets. Words, word hashes and
n-gram hashes are computed for all rows of a block at once, without a Python
object per word. Memory follows the block size, not the table: a block holds
``BLOCK_BYTES`` of text, or one row if that row alone is longer.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20
_PIECE = 1 << 20  # bytes hashed at once; longer single words are hashed on their own
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Word bytes when words are runs of anything but white space.
NOT_SPACE = ~SPACE
# Word bytes when words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Word bytes when words are runs of ASCII letters and all non-ASCII characters.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown as needed."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 1 << 16)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its rows; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def shared(spark: SparkSession, value: object) -> Broadcast[bytes]:
    """Broadcast an object of this package as bytes, for ``pickle.loads`` in a task.

    A plain broadcast would need the package on every worker, as pickled
    objects name the module of their class; these bytes hold the class itself.
    """
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def release() -> None:
    """Give back what earlier tasks left in this worker, which Spark uses again for later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row slices of at most ``limit`` text bytes: (rows, bytes, offsets)."""
    release()
    for batch in batches:
        data, offsets = buffers(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            a, b = offsets[start], offsets[stop]
            yield batch.slice(start, stop - start), data[a:b], offsets[start : stop + 1] - a
            start = stop


@dataclass
class Words:
    """Words of a block: byte range and hash of each, and the word offsets of its rows."""

    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    hash: np.ndarray | None = None


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Byte ranges of all maximal runs of ``word_bytes``; no run crosses rows."""
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[tails] = inside[tails]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of the byte ranges, which are in order and do not overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _PIECE, side="right")))
        a, b = start[i], end[j - 1]
        if b - a > _PIECE:
            out[i] = int.from_bytes(hashlib.blake2b(values[data[a:b]].tobytes(), digest_size=8).digest(), "little")
        else:
            sums = np.zeros(b - a + 1, dtype=np.uint64)
            np.cumsum(values[data[a:b]] * power_table(BASE, b - a)[: b - a], out=sums[1:])
            s, e = start[i:j] - a, end[i:j] - a
            out[i:j] = (sums[e] - sums[s]) * power_table(INVERSE, b - a)[s]
        i = j
    return mix(out)


def hashed_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words with their hashes; A-Z and a-z count as the same letters."""
    words = find_words(data, offsets, word_bytes)
    words.hash = hash_ranges(data, words.start, words.end, BYTE_VALUES[_LOWER])
    return words


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the caller drops those that cross rows."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + words[k : k + count]
    return mix(out)


def word_table(word_bytes: np.ndarray) -> bytes:
    """A 256-byte table that lower-cases A-Z and blanks every byte that is not in ``word_bytes``."""
    return np.where(word_bytes, _LOWER, 0x20).astype(np.uint8).tobytes()


def word_lists(raw: bytes, table: bytes, limit: int = _PIECE) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, as lists that each take about ``limit`` bytes of it."""
    blanked = raw.translate(table)
    start = 0
    while start < len(blanked):
        stop = blanked.find(b" ", start + limit)
        stop = len(blanked) if stop < 0 else stop
        yield blanked[start:stop].split()
        start = stop


def lower(raw: bytes) -> bytes:
    """Lower-case A-Z only."""
    return raw.lower()


def character_positions(data: np.ndarray) -> np.ndarray:
    """For each byte offset, and the end, the number of code points before it."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
