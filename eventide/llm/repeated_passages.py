"""Removing passages that occur earlier in the corpus, by suffix arrays over shards.

Every window of ``length`` bytes belongs to the anchor inside it: the short
gram with the smallest hash. Equal windows have equal anchors, so shards split
by anchor never part them. A run of windows around one anchor is a segment.
Equal segments are settled by their hashes, first inside each task, so that a
passage of very many texts sends few rows to the task of its anchor. Where
different segments share an anchor, their texts meet in a shard. Its suffix array,
built by induced sorting, and the common prefixes of neighbours in it tell which
windows are equal. An anchor with more text than a shard holds is dealt out window
by window, by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import texts
from eventide.session import materialize
from eventide.sources.tables import table_path

LENGTH = 100  # bytes of a repeated string
GRAM = 24  # bytes of an anchor
PIECE = 1 << 20  # text bytes searched at once
SHARD = 1 << 20  # segment bytes of an anchor that are sorted at once, at most
GATHERED = 1 << 19  # segments that a task compares before it sends them on
_BETWEEN = b"\xff"  # ends a segment; never part of UTF-8


def _sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(texts.BYTE_VALUES[data] * texts.power_table(texts.BASE, len(data) + 1)[: len(data)], out=out[1:])
    return out


def _range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return texts.mix((sums[end] - sums[start]) * texts.power_table(texts.INVERSE, len(sums))[start])


def anchored_segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(anchor hash, segment hash, start, end) of all segments of the rows in a block."""
    count = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    sums, width = _sums(data), length - GRAM + 1
    at = np.arange(len(data) - GRAM + 1)
    grams = _range_hashes(sums, at, at + GRAM)
    # Smallest hash in each run of ``width`` grams, the leftmost where they tie.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    keys = (grams >> bits << bits) | at.astype(np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    inside = np.zeros(count, bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        inside[a : max(a, b - length + 1)] = True
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    own = anchor[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(new)
    first, last = starts[heads], starts[np.append(heads[1:], len(starts)) - 1]
    segment = _range_hashes(sums, first, last + length) + (own[heads] - first).astype(np.uint64)
    return grams[own[heads]], segment, first, last + length


def _pieces(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, offsets, row numbers, starts in the row); a long row comes in pieces that overlap by a window."""
    if len(data) <= 2 * PIECE:
        yield data, offsets, np.arange(rows.num_rows), np.zeros(rows.num_rows, np.int64)
        return
    for start in range(0, len(data), PIECE):  # a block this long is a single row
        part = data[start : start + PIECE + length - 1]
        yield part, np.array([0, len(part)]), np.array([0]), np.array([start])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte text in order of at least their first ``depth`` bytes, by induced sorting."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    following = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(following[::-1])[::-1]] > 0  # suffix is smaller than the next one
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    def induce(seeds: np.ndarray) -> np.ndarray:
        """Order of all suffixes from the order of the leftmost-smaller ones."""

        def spread(found: np.ndarray, into: list, want: bool, own: int) -> np.ndarray:
            before = found[found > 0] - 1
            before = before[smaller[before] == want]
            letters = text[before]
            order = np.argsort(letters, kind="stable")
            before, letters = before[order], letters[order]
            cuts = np.flatnonzero(np.diff(letters)) + 1
            again = before[:0]
            for part in np.split(before, cuts) if len(before) else ():
                into[text[part[0]]].append(part)
                if text[part[0]] == own:
                    again = part
            return again

        seeded = [seeds[:0]] * 256
        order = np.argsort(text[seeds], kind="stable")
        for part in np.split(seeds[order], np.flatnonzero(np.diff(text[seeds][order])) + 1) if len(seeds) else ():
            seeded[text[part[0]]] = part
        larger, less = [[] for _ in range(256)], [[] for _ in range(256)]
        larger[text[-1]].append(np.array([n - 1]))
        for c in range(256):
            todo = np.concatenate(larger[c]) if larger[c] else seeds[:0]
            while len(todo):
                todo = spread(todo, larger, False, c)
            spread(seeded[c], larger, False, -1)
        for c in range(255, -1, -1):
            todo = np.concatenate(less[c]) if less[c] else seeds[:0]
            while len(todo):
                todo = spread(todo, less, True, c)
            if larger[c]:
                spread(np.concatenate(larger[c])[::-1], less, True, c)
        return np.concatenate([x for c in range(256) for x in (*larger[c], *[p[::-1] for p in less[c][::-1]])])

    if len(leftmost) > 1:
        # Names of the leftmost-smaller substrings, in order; equal substrings share a name.
        sums = _sums(text)
        ends = np.append(leftmost[1:] + 1, n)
        prints = _range_hashes(sums, leftmost, ends) + (ends - leftmost).astype(np.uint64)
        index = np.full(n, -1)
        index[leftmost] = np.arange(len(leftmost))
        order = index[induce(leftmost)]
        order = order[order >= 0]
        names = np.empty(len(leftmost), np.int64)
        names[order] = np.cumsum(np.append(0, prints[order][1:] != prints[order][:-1]))
        # Names of pairs, of pairs of pairs and so on, until they reach the depth or all differ.
        reach = 1
        while reach <= depth and names.max() + 1 < len(names):
            later = np.zeros_like(names)
            later[:-reach] = names[reach:] + 1
            _, names = np.unique(names * (len(names) + 2) + later, return_inverse=True)
            reach *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return induce(leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each position of the text, the bytes its suffix shares with the one before it in ``order``, ``limit`` at most.

    All listed suffixes have at least ``limit`` bytes.
    """
    own = np.sort(order[1:])
    before = np.zeros(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before = before[own]
    # Where both suffixes of a pair are one byte on from those of the pair before, the two pairs
    # differ at the same byte; only the last pair of such a run is compared in full.
    last = np.append((own[1:] != own[:-1] + 1) | (before[1:] != before[:-1] + 1), True)[: len(own)]
    differ_at = own.copy()
    padded = np.append(text, np.zeros(8, np.uint8))
    eights = np.ndarray(len(text) + 1, np.uint64, padded, strides=(1,))  # the eight bytes from each position on
    going = np.flatnonzero(last)
    for at in range(0, limit, 8):
        change = eights[before[going] + at] ^ eights[own[going] + at]
        ended = change != 0
        differ_at[going[ended]] += at + (change[ended].view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        going = going[~ended]
    differ_at[going] += limit
    known = np.where(last | (text[own] != text[before]), np.arange(len(own)), len(own))
    shared = np.zeros(len(text), np.int64)
    shared[own] = np.minimum(differ_at[np.minimum.accumulate(known[::-1])[::-1]] - own, limit)
    return shared


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether its ``length`` bytes also start at an earlier position of the text."""
    again = np.zeros(len(text), bool)
    if len(text) <= length:
        return again
    order = suffix_array(text, length)
    order = order[order <= len(text) - length]
    heads = np.flatnonzero(common_prefixes(text, order, length)[order] < length)
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    again[order] = order > earliest
    return again


def _compared(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """(anchor, segment, id, start, end) of segments; those that equal an earlier one of these come as spans without an anchor."""
    anchor, segment, ids, start, end = (np.concatenate(c) for c in zip(*parts, strict=True))
    kind = texts.mix(anchor) + segment
    order = np.argsort(kind, kind="stable")
    alike = kind[order][1:] == kind[order][:-1]
    several = order[np.append(alike, False) | np.append(False, alike)] if len(order) else order
    several = several[np.lexsort((start[several], ids[several], kind[several]))]
    heads = np.append(True, kind[several][1:] != kind[several][:-1])[: len(several)]
    first = several[heads][np.cumsum(heads) - 1]
    copy = np.zeros(len(kind), bool)
    copy[several] = (ids[several] != ids[first]) | (start[several] != start[first])

    copies = np.flatnonzero(copy)
    own, a, b = ids[copies], start[copies], end[copies]
    new = np.append(True, (own[1:] != own[:-1]) | (a[1:] > b[:-1]) | (a[1:] < a[:-1]))[: len(copies)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(copies))[: len(heads)] - 1
    none = np.zeros(len(heads), np.int64)
    columns = [(none, anchor.view(np.int64)), (none, segment.view(np.int64)), (own[heads], ids), (a[heads], start), (b[tails], end)]
    made = [np.concatenate([spans, rest[~copy]]) for spans, rest in columns]
    known = np.arange(len(made[0])) < len(heads)
    return pa.RecordBatch.from_arrays(
        [pa.array(made[0], mask=known), pa.array(made[1], mask=known), pa.array(made[2]), pa.array(made[3].astype(np.int32)), pa.array(made[4].astype(np.int32))],
        ["anchor", "segment", "id", "start", "end"],
    )


def _sent_on(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Segments of a task as rows, ``GATHERED`` or a few more compared at a time."""
    waiting, n = [], 0
    for columns in found:
        waiting.append(columns)
        n += len(columns[0])
        if n >= GATHERED:
            yield _compared(waiting)
            waiting, n = [], 0
    if waiting:
        yield _compared(waiting)


def _segments(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, segment, id, start, end) of all (id, text) rows; without an anchor, a span known to be copied."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for rows, data, offsets in texts.blocks(batches, "text", PIECE):
            ids = rows.column("id").to_numpy()
            for part, at, numbers, shift in _pieces(rows, data, offsets, length):
                anchor, segment, first, last = anchored_segments(part, at, length)
                row = np.searchsorted(at, first, side="right") - 1
                base = shift[row] - at[row]
                yield anchor, segment, ids[numbers[row]], first + base, last + base

    return docs.mapInArrow(lambda batches: _sent_on(find(batches)), "anchor long, segment long, id long, start int, end int")


def _settled(segments: DataFrame) -> DataFrame:
    """Segments that need no text: ``copy`` marks those that equal an earlier one.

    The rest are the first of their kind under an anchor that has other kinds
    too. Segments alone under their anchor are left out. A segment listed twice,
    as where a row is repeated, counts once.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("copy", pa.bool_()), ("anchor", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
        waiting, previous, shared = None, None, False  # the last first-of-its-kind, until the next one is known
        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("anchor")))
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(known.num_rows, bool)), *known.select(schema.names[1:]).columns], schema=schema)
            batch = batch.filter(pc.is_valid(batch.column("anchor")))
            if not batch.num_rows:
                continue
            place = np.stack([batch.column(c).to_numpy() for c in ("anchor", "segment", "id", "start")])
            changed = np.ones(place.shape, bool)
            changed[:, 1:] = place[:, 1:] != place[:, :-1]
            if previous is not None:
                changed[:, 0] = place[:, 0] != previous
            previous = place[:, -1]
            new = changed[0] | changed[1]
            columns = batch.select(schema.names[1:])
            copies = columns.filter(pa.array(~new & changed.any(axis=0)))
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(copies.num_rows, bool)), *copies.columns], schema=schema)
            firsts = pa.Table.from_batches(([waiting] if waiting is not None else []) + [columns.filter(pa.array(new))])
            if not firsts.num_rows:
                continue
            own = firsts.column("anchor").to_numpy()
            alike = own[1:] == own[:-1]
            contested = np.append(shared, alike)
            contested[:-1] |= alike
            waiting, shared = firsts.slice(len(own) - 1).combine_chunks().to_batches()[0], bool(contested[-1])
            done = firsts.slice(0, len(own) - 1).filter(pa.array(contested[:-1])).combine_chunks()
            for part in done.to_batches():
                yield pa.RecordBatch.from_arrays([pa.array(np.zeros(part.num_rows, bool)), *part.columns], schema=schema)
        if waiting is not None and shared:
            yield pa.RecordBatch.from_arrays([pa.array([False]), *waiting.columns], schema=schema)

    ordered = segments.repartition(F.coalesce("anchor", "id")).sortWithinPartitions("anchor", "segment", "id", "start")
    return ordered.mapInArrow(settle, "copy boolean, anchor long, id long, start int, end int")


def _cut_out(texts_and_spans: DataFrame) -> DataFrame:
    """(anchor, id, start, bytes) of the listed spans of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "id", "start", "bytes"]
        for rows, data, offsets in texts.blocks(batches, "text", PIECE):
            out = []
            for i, (id, spans) in enumerate(zip(rows.column("id").to_pylist(), rows.column("spans").to_pylist(), strict=True)):
                own = data[offsets[i] : offsets[i + 1]].tobytes()
                out += [(s["anchor"], id, s["start"], own[s["start"] : s["end"]]) for s in spans]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names)

    return texts_and_spans.mapInArrow(cut, "anchor long, id long, start int, bytes binary")


def shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[tuple]]:
    """Rows (anchor, id, start, bytes), sorted by anchor, in lists of whole anchors with up to ``limit`` bytes."""
    full, full_bytes, last, last_bytes = [], 0, [], 0  # whole anchors, and the one that still grows
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "start", "bytes"))):
            if last and last[0][0] != row[0]:
                full += last
                full_bytes, last, last_bytes = full_bytes + last_bytes, [], 0
            last.append(row)
            last_bytes += len(row[3])
            if full and full_bytes + last_bytes > limit:
                yield full
                full, full_bytes = [], 0
    if full or last:
        yield full + last


def _windows(segments: DataFrame, length: int) -> DataFrame:
    """(anchor, segment, id, start, end) of every window of the segments; its hash is both its anchor and its segment."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for rows, data, offsets in texts.blocks(batches, "bytes", PIECE):
            n = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = offsets[row] + within
            prints = _range_hashes(_sums(data), at, at + length)
            start = rows.column("start").to_numpy()[row] + within
            yield prints, prints, rows.column("id").to_numpy()[row], start, start + length

    return segments.mapInArrow(lambda batches: _sent_on(deal(batches)), "anchor long, segment long, id long, start int, end int")


def _sorted_out(segments: DataFrame, length: int, shard: int) -> DataFrame:
    """(id, start, end) of the windows that also start earlier, from segments with their bytes.

    A shard takes whole anchors, up to ``shard`` bytes; none may have more.
    """

    def search(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted({r[1:3]: r for r in rows}.values(), key=lambda r: r[1:3])
        text = np.frombuffer(b"".join(r[3] + _BETWEEN for r in rows), np.uint8)
        sizes = np.array([len(r[3]) for r in rows])
        at = np.cumsum(np.append(0, sizes + 1))[:-1]
        again = repeated_windows(text, length)
        inside = np.zeros(len(text) + 1, np.int64)
        np.add.at(inside, at, 1)
        np.add.at(inside, at + sizes - length + 1, -1)
        windows = np.flatnonzero(np.cumsum(inside)[:-1] > 0)
        hits = windows[again[windows]]
        row = np.searchsorted(at, hits, side="right") - 1
        new = np.append(True, (np.diff(hits) != 1) | (np.diff(row) != 0))[: len(hits)]
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(hits))[: len(heads)] - 1
        shift = np.array([r[2] for r in rows])[row] - at[row]
        ids = np.array([r[1] for r in rows], np.int64)[row[heads]]
        found = [ids, (hits[heads] + shift[heads]).astype(np.int32), (hits[tails] + shift[tails] + length).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in shards(batches, shard):
            yield search(rows)

    return segments.repartition("anchor").sortWithinPartitions("anchor", "id", "start").mapInArrow(sort, "id long, start int, end int")


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """(id, spans): the byte ranges of each text that repeat earlier ones, for texts that have any.

    A byte counts if a string of ``length`` bytes around it also starts
    earlier: in a smaller id, or before it in the same text. Spans can touch
    or overlap. Null, empty and short texts have none. Rows without an id are
    neither searched nor changed; rows that repeat an id must repeat its text,
    and count as one.
    """
    named = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and octet_length(text) >= " + str(length))
    settled = materialize(_settled(_segments(named, length)))
    unlike = settled.where("not copy").drop("copy")
    common = materialize(unlike.groupBy("anchor").agg(F.sum(F.col("end") - F.col("start")).alias("n")).where(F.col("n") > shard).select("anchor"))

    def cut(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("spans"))
        return _cut_out(named.join(wanted, "id").select("id", "text", "spans"))

    found = settled.where("copy").select("id", "start", "end")
    found = found.unionByName(_sorted_out(cut(unlike.join(common, "anchor", "left_anti")), length, shard))
    if not common.isEmpty():
        dealt = _settled(_windows(cut(unlike.join(common, "anchor", "left_semi")), length))
        found = found.unionByName(dealt.where("copy").select("id", "start", "end"))
    return found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("id", id)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches, "text"):
            out = []
            for i, spans in enumerate(rows.column("spans")):
                own = data[offsets[i] : offsets[i + 1]]
                removed = runs = 0
                if spans.is_valid:
                    change = np.zeros(len(own) + 1, np.int64)
                    ranges = spans.values
                    np.add.at(change, ranges.field("start").to_numpy(), 1)
                    np.add.at(change, ranges.field("end").to_numpy(), -1)
                    gone = np.cumsum(change)[:-1] > 0
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    own = own[~gone]
                out.append((len(own) + removed, removed, runs, hashlib.sha256(own.tobytes()).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.join(repeated_spans(docs), "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
