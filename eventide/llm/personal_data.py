"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
A linear-chain conditional random field over word shapes, trained on a small
labelled table, adds spans that the patterns miss, such as phone numbers
without a country code. Texts are read as byte arrays: patterns run only on
stretches that can hold a match, and the field decodes only the words around
a digit or an at sign, many stretches at once.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.llm import texts
from eventide.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")

# An e-mail address is searched from its at sign: what may stand before it, and what must follow.
_NAME = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits does, so long runs are read once.
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")

_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_NUMERIC = _DIGIT.copy()
_NUMERIC[list(b" ().-+")] = True
_MAIL = np.zeros(256, bool)
_MAIL[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *b"._%+-@"]] = True

# Invented lines with marked personal data: [kind:text]. They teach the field the spellings
# that the fixed patterns leave out, and which other numbers to leave alone.
LABELLED = """
Call me at [phone:(415) 555-0132] after six.
You can reach the office on [phone:415-555-0177] or by mail.
Her number is [phone:(212) 555-0199], ask for the clerk.
Phone: [phone:030 5550 1234] between nine and five.
Tel. [phone:(030) 555-01234] im Büro.
Fax [phone:212-555-0143] and mail [email:jo.smith@mail.example.com] both work.
Text [phone:(646) 555-0110] now.
The line [phone:303-555-0126] is busy.
Llame al [phone:(91) 555-0188] por la tarde.
Appelez le [phone:(01) 555-0155] demain.
Write to [email:ana@example.org] today.
Contact [email:k.meier@post.example.net], please.
Send it to [email:admin@localhost] tonight.
Mail [email:root@server] when it fails.
The host [ip:10.0.0.12] did not answer.
Ping [ip:192.168.1.40] and then wait.
We paid with [card:4111 1111 1111 1111] at the desk.
Card [card:5500005555555559] was declined.
My numbers are [phone:+1 (415) 555-0101] and [phone:+49 30 5550199] for now.
It was released under version 3.0 in 2019.
Licensed under CC BY-NC 4.0 and later 4.1 terms.
Apache License, Version 2.0. All rights reserved.
The price rose from 1,200 to 1,350 in May.
On 2021-03-04 the meeting began at 10:30 sharp.
See section 4.2.1 on page 118 for details.
Order 7731-22 has 14 items and weighs 3.5 kg.
Between 1990-1995 about 40 (or 45) people came.
He scored 21-19, 18-21 and 21-17 that day.
The year 2020 had 366 days, not 365.
Room 12-b is on floor 3 (left side).
A total of 1234567 rows were read in 12 s.
Follow @news or meet @ the corner at 5.
Chapter 7 covers pages 100-130 and figure 12.
ISBN 978-0-00-000000-2 was printed twice.
The token 9f8a77c1 and build 20210304 are fine.
Add 250 g of flour, 3 eggs and 100 ml of milk.
The ratio 16:9 (or 4:3) is common on screens.
Temperatures of -5 to 30 degrees are normal.
""".strip().splitlines()

# Words are described by shapes: runs of the same class count once.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[0x30:0x3A] = ord("9")
_CLASS[0x41:0x5B] = ord("a")
_CLASS[0x61:0x7B] = ord("a")
_CLASS[0x80:] = ord("a")
_FEATURES = 1 << 12
_STATES = len(KINDS) * 2 + 1  # outside, then first and later words of each kind


def _word_features(data: np.ndarray, words: texts.Words) -> np.ndarray:
    """Three hashed features a word: its shape, shape with digit count, and shape with the word before."""
    n = len(words.start)
    classes = _CLASS[data]
    new = np.ones(len(data), bool)
    new[1:] = classes[1:] != classes[:-1]
    new[words.start] = True
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(new, out=kept[1:])
    shape = texts.hash_ranges(classes[new], kept[words.start], kept[words.end]) if n else np.zeros(0, np.uint64)
    digits = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_DIGIT[data], out=digits[1:])
    count = np.minimum(digits[words.end] - digits[words.start], 20).astype(np.uint64)
    before = np.roll(shape, 1)
    if n:
        before[words.rows[:-1][words.rows[:-1] < n]] = 0
    features = np.stack([shape, texts.mix(shape + count + np.uint64(1)), texts.mix(shape * np.uint64(3) + before)], axis=1)
    return (features % np.uint64(_FEATURES)).astype(np.int64)


class ShapeField:
    """A linear-chain conditional random field with hashed emission weights."""

    def __init__(self) -> None:
        self.emit = np.zeros((_FEATURES, _STATES))
        self.move = np.zeros((_STATES, _STATES))
        # A later word of a kind only follows a word of that kind.
        self.allowed = np.zeros((_STATES, _STATES))
        for later in range(2, _STATES, 2):
            self.allowed[[s for s in range(_STATES) if s not in (later - 1, later)], later] = -1e9

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return self.emit[features].sum(axis=-2)

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 60, rate: float = 0.3, decay: float = 1e-3) -> ShapeField:
        """Maximise the label likelihood by gradient ascent with per-weight steps."""
        seen_emit, seen_move = np.full_like(self.emit, 1e-6), np.full_like(self.move, 1e-6)
        for _ in range(rounds):
            d_emit, d_move = -decay * self.emit, -decay * self.move
            for features, labels in sequences:
                scores, move = self._scores(features), self.move + self.allowed
                n = len(labels)
                ahead, back = np.zeros((n, _STATES)), np.zeros((n, _STATES))
                ahead[0] = scores[0]
                ahead[0, 2::2] = -1e9
                for t in range(1, n):
                    ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + move, axis=0)
                for t in range(n - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(move + (scores[t + 1] + back[t + 1])[None], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                wrong = -np.exp(ahead + back - total)
                wrong[np.arange(n), labels] += 1
                for k in range(features.shape[1]):
                    np.add.at(d_emit, features[:, k], wrong)
                for t in range(1, n):
                    d_move -= np.exp(ahead[t - 1][:, None] + move + (scores[t] + back[t])[None] - total)
                    d_move[labels[t - 1], labels[t]] += 1
            seen_emit += d_emit**2
            seen_move += d_move**2
            self.emit += rate * d_emit / np.sqrt(seen_emit)
            self.move += rate * d_move / np.sqrt(seen_move)
        return self

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi labels of padded sequences (sequence, word, feature), all at once."""
        scores, move = self._scores(features), self.move + self.allowed
        count, longest = scores.shape[:2]
        best = scores[:, 0].copy()
        best[:, 2::2] = -1e9
        came = np.zeros((count, longest, _STATES), np.int8)
        for t in range(1, longest):
            paths = best[:, :, None] + move[None]
            came[:, t] = paths.argmax(axis=1)
            step = paths.max(axis=1) + scores[:, t]
            live = t < lengths
            best[live] = step[live]
            came[~live, t] = np.arange(_STATES)
        labels = np.zeros((count, longest), np.int64)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            labels[:, t - 1] = came[np.arange(count), t, labels[:, t]]
        return labels


def train(labelled: list[str] = LABELLED) -> ShapeField:
    """Fit the field on marked lines, each one sequence."""
    sequences = []
    for line in labelled:
        plain, spans, last = b"", [], 0
        raw = line.encode()
        for m in re.finditer(rb"\[(email|ip|card|phone):([^\]]*)\]", raw):
            plain += raw[last : m.start()]
            spans.append((len(plain), len(plain) + len(m[2]), KINDS.index(m[1].decode())))
            plain, last = plain + m[2], m.end()
        data = np.frombuffer(plain + raw[last:], np.uint8)
        words = texts.find_words(data, np.array([0, len(data)]), texts.NOT_SPACE)
        labels = np.zeros(len(words.start), np.int64)
        for a, b, kind in spans:
            inside = np.flatnonzero((words.start < b) & (words.end > a))
            labels[inside] = 2 * kind + 2
            labels[inside[0]] = 2 * kind + 1
        sequences.append((_word_features(data, words), labels))
    return ShapeField().fit(sequences)


def _luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return sum(v if i % 2 == 0 else v * 2 - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def _only_digits(found: bytes) -> bytes:
    return bytes(c for c in found if 48 <= c < 58)


def _valid(kind: str, found: bytes) -> bool:
    digits = _only_digits(found)
    if kind == "ip":
        parts = [p.lstrip(b"0") for p in found.split(b".")]
        return all(len(p) <= 3 and int(p or b"0") <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _stretches(data: np.ndarray, offsets: np.ndarray, allowed: np.ndarray, needed: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Maximal runs of allowed bytes that hold at least ``least`` needed bytes; none crosses rows."""
    runs = texts.find_words(data, offsets, allowed)
    count = np.zeros(len(data) + 1, np.int64)
    np.cumsum(needed[data], out=count[1:])
    enough = count[runs.end] - count[runs.start] >= least
    return zip(runs.start[enough].tolist(), runs.end[enough].tolist(), strict=True)


def _emails(found: bytes) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap; each begins after the address or at sign before it."""
    least = 0
    while (at := found.find(b"@", least)) >= 0:
        name = at - least - len(found[least:at].rstrip(_NAME))
        domain = _DOMAIN.match(found, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        least = domain.end() if domain else at + 1


def pattern_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all pattern matches, as byte positions in the block."""
    at = np.zeros(256, bool)
    at[ord("@")] = True
    out = []
    for a, b in _stretches(data, offsets, _MAIL, at, 1):
        out += [(a + start, a + end, 0) for start, end in _emails(data[a:b].tobytes())]
    for a, b in _stretches(data, offsets, _NUMERIC, _DIGIT, 4):
        found = data[a:b].tobytes()
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            out += [(a + m.start(), a + m.end(), kind) for m in pattern.finditer(found) if _valid(KINDS[kind], m[0])]
    return sorted(out)


def _contexts(data: np.ndarray, words: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the stretches around words with two digits or an at sign."""
    marks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_DIGIT[data] + 2 * (data == ord("@")), out=marks[1:])
    near = np.flatnonzero(marks[words.end] - marks[words.start] >= 2)
    rows = np.searchsorted(words.rows, near, side="right") - 1
    first, last = np.maximum(near - 2, words.rows[rows]), np.minimum(near + 3, words.rows[rows + 1])
    if not len(near):
        return near, near
    new = np.ones(len(near), bool)
    new[1:] = (first[1:] >= last[:-1]) | (rows[1:] != rows[:-1])
    heads = np.flatnonzero(new)
    return first[heads], np.maximum.reduceat(last, heads) - first[heads]


def field_spans(field: ShapeField, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans that the field labels and that have a plausible form for their kind."""
    words = texts.find_words(data, offsets, texts.NOT_SPACE)
    first, length = _contexts(data, words)
    if not len(first):
        return []
    features, raw, out = _word_features(data, words), data.tobytes(), []
    order = np.argsort(length, kind="stable")
    for part in np.array_split(order, max(1, int(length.sum()) // 20_000)):
        if not len(part):
            continue
        longest = int(length[part].max())
        index = np.minimum(first[part][:, None] + np.arange(longest), len(words.start) - 1)
        labels = field.decode(features[index], length[part])
        for s, t in np.argwhere((labels % 2 == 1) & (np.arange(longest) < length[part][:, None])).tolist():
            kind, end = int(labels[s, t]) // 2, t + 1
            while end < length[part][s] and labels[s, end] == 2 * kind + 2:
                end += 1
            a, b = int(words.start[first[part][s] + t]), int(words.end[first[part][s] + end - 1])
            found = raw[a:b]
            a += len(found) - len(found.lstrip(b"\"'<[{,;:"))
            b -= len(found) - len(found.rstrip(b"\"'>]},;:.!?"))
            if b > a and _plausible(KINDS[kind], raw[a:b]):
                out.append((a, b, kind))
    return out


def _plausible(kind: str, found: bytes) -> bool:
    if kind == "email":
        return bool(re.fullmatch(rb"[^@\s]+@[^@\s]+", found))
    if kind == "ip":
        return found.count(b".") == 3 and len(_only_digits(found)) == len(found) - 3 and all(found.split(b".")) and _valid(kind, found)
    if not re.fullmatch(rb"[+(]?[0-9][\x20().0-9/-]*[0-9]", found):
        return False
    return _valid(kind, found) if kind == "card" else 9 <= len(_only_digits(found)) <= 15


def all_spans(field: ShapeField, data: np.ndarray, offsets: np.ndarray) -> tuple[list, list]:
    """Pattern spans, and the field's spans that touch none of them."""
    base = pattern_spans(data, offsets)
    extra, ends = [], np.array([b for _, b, _ in sorted(base, key=lambda s: s[1])])
    starts = np.array([a for a, _, _ in base])
    for a, b, kind in sorted(field_spans(field, data, offsets)):
        # Spans that end after a and start before b overlap [a, b).
        if not base or np.searchsorted(starts, b) <= np.searchsorted(ends, a, side="right"):
            extra.append((a, b, kind))
    return base, extra


def find_personal_data(docs: DataFrame, text: str = "text", field: ShapeField | None = None) -> DataFrame:
    """Add a struct column ``personal``: pattern spans and added spans, and the text with both masked.

    Spans are (kind, start, end) in code points, end exclusive, in order of
    start and kind; each span's text is replaced by its kind in brackets.
    Null texts have no spans and stay null; empty texts have none. A very long text
    is searched in time in proportion to its length. Repeated rows get equal results. An existing column ``personal`` is replaced.
    """
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    added = T.StructType([T.StructField("base", span), T.StructField("added", span), T.StructField("masked", T.StringType())])
    rest = docs.drop("personal")
    known = texts.shared(docs.sparkSession, field or train())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        listed, field = pa.list_(kind_of), pickle.loads(known.value)
        for rows, data, offsets in texts.blocks(batches, text):
            base, extra = all_spans(field, data, offsets)
            at = texts.character_positions(data)
            spans = ([[] for _ in range(rows.num_rows)], [[] for _ in range(rows.num_rows)])
            bounds: dict[int, list] = {}
            for which, found in enumerate((base, extra)):
                for a, b, kind in found:
                    row = int(np.searchsorted(offsets, a, side="right")) - 1
                    spans[which][row].append((int(at[a] - at[offsets[row]]), kind, int(at[b] - at[offsets[row]])))
                    bounds.setdefault(row, []).append((a, b, kind))
            masked = rows.column(text)
            if bounds:
                hit, changed = np.zeros(rows.num_rows, bool), []
                for row, cuts in sorted(bounds.items()):
                    out, last = [], int(offsets[row])
                    for a, b, kind in sorted(cuts):
                        if a >= last:
                            out += [data[last:a].tobytes(), f"[{KINDS[kind]}]".encode()]
                        last = max(last, b)
                    hit[row] = True
                    changed.append(b"".join([*out, data[last : offsets[row + 1]].tobytes()]).decode())
                masked = pc.replace_with_mask(masked, pa.array(hit), pa.array(changed, masked.type))
            lists = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)] for s in part], listed) for part in spans]
            yield rows.append_column("personal", pa.StructArray.from_arrays([*lists, masked.cast(pa.string())], ["base", "added", "masked"]))

    return rest.mapInArrow(find, T.StructType([*rest.schema.fields, T.StructField("personal", added)]))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    known = texts.shared(spark, train())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing, field = hashlib.sha256(b"").hexdigest(), pickle.loads(known.value)
        for rows, data, offsets in texts.blocks(batches, "text"):
            n = rows.num_rows
            counts, base_of, all_of = np.zeros((len(KINDS), n), np.int64), {}, {}
            added = np.zeros(n, np.int64)
            at = texts.character_positions(data)
            for which, found in enumerate(all_spans(field, data, offsets)):
                for a, b, kind in found:
                    row = int(np.searchsorted(offsets, a, side="right")) - 1
                    span = (int(at[a] - at[offsets[row]]), kind, int(at[b] - at[offsets[row]]))
                    all_of.setdefault(row, []).append(span)
                    if which == 0:
                        base_of.setdefault(row, []).append(span)
                        counts[kind, row] += 1
                    else:
                        added[row] += 1

            def written(spans):
                return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))

            digests = [hashlib.sha256(written(base_of[r]).encode()).hexdigest() if r in base_of else nothing for r in range(n)]
            spans = [written(all_of.get(r, ())) for r in range(n)]
            columns = [rows.column("doc_id"), *map(pa.array, counts), pa.array(digests), pa.array(spans), pa.array(added)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return docs.mapInArrow(digest, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
