"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

Terms that mark toxic documents are learned from labelled rows: whole words,
or stems where many endings occur. They form a trie, which is intersected with
the Levenshtein automaton of one edit into a single transition table, so all
words of a block are matched at once, byte by byte. The words around each hit
decide whether it is abuse or is only quoted.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import texts
from eventide.llm.near_duplicates import shingle_sets, signature
from eventide.sources.tables import table_path

SAMPLE = 6000  # labelled rows, at most, that the lexicon is learned from
SHORTEST = 4  # letters in a stem
FUZZY_FROM = 5  # letters a term needs before one edit is forgiven
MISSPELT = 2.0  # taken from a term's weight when it is misspelt
COPY_KEYS = 12  # signature values of which copies share at least one
QUOTED = 0.25  # share of a term's weight that counts when it is quoted
CONTEXT = 5  # words on each side that are searched for signs of quotation
TOXIC_FROM = 0.7

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words that report what somebody else said.
REPORTING = "said says wrote called quote quoted word term sagte nannte wort dijo palabra dit mot".split()
_QUOTES = ('"', "“", "”", "„", "«", "»")


@dataclass
class Lexicon:
    """Terms with their weights (log odds), and the score of a text without any."""

    prior: float
    words: dict[bytes, float] = field(default_factory=dict)
    stems: dict[bytes, float] = field(default_factory=dict)
    exact: set[bytes] = field(default_factory=set)  # terms that are one edit from usual words


def _surprise(toxic: int, clean: int, share: float) -> float:
    """Log-likelihood by which the toxic share among these documents exceeds the usual share."""
    n = toxic + clean
    p = toxic / n
    if p <= share:
        return 0.0
    return toxic * math.log(p / share) + (clean * math.log((1 - p) / (1 - share)) if clean else 0.0)


def _families(rows: list[tuple[str, int]]) -> list[tuple[set[bytes], int]]:
    """Distinct words and label of each group of copies, which is one piece of evidence."""
    column = pa.array([text for text, _ in rows], pa.large_string())
    seen: dict[tuple, int] = {}
    families: dict[int, set[bytes]] = {}
    for i, shingles in enumerate(shingle_sets(*texts.buffers(column), 2)):
        text, toxic = rows[i]
        keys = [(k, v, toxic) for k, v in enumerate(signature(shingles)[:COPY_KEYS].tolist())] if len(shingles) else []
        family = next((seen[k] for k in keys if k in seen), i)
        seen.update((k, family) for k in keys if k not in seen)
        families.setdefault(family, set()).update(_WORD.findall((text or "").encode().lower()) if family == i else ())
    return [(words, rows[i][1]) for i, words in families.items()]


def learn(rows: list[tuple[str, int]]) -> Lexicon:
    """Lexicon from (text, toxic) rows: terms too frequent in toxic texts for chance.

    A stem is as long as it can be while it still covers nearly all the
    toxic documents of its shorter forms. Copies count once. Without both
    labels it is empty.
    """
    sets = _families(rows)
    n_toxic = sum(1 for _, t in sets if t)
    n_clean = len(sets) - n_toxic
    lexicon = Lexicon(math.log((n_toxic + 0.5) / (n_clean + 0.5)))
    if not n_toxic or not n_clean:
        return lexicon
    share = n_toxic / len(sets)
    toxic: dict[bytes, set[int]] = defaultdict(set)  # documents by prefix; a whole word ends in a space
    for i, (words, label) in enumerate(sets):
        if label:
            for w in words:
                for k in range(SHORTEST, len(w) + 1):
                    toxic[w[:k]].add(i)
                if len(w) >= SHORTEST:
                    toxic[w + b" "].add(i)
    clean: Counter = Counter()
    for w, n in Counter(w for words, label in sets if not label for w in words).items():
        for k in range(SHORTEST, len(w) + 1):
            if w[:k] in toxic:
                clean[w[:k]] += n
        if w + b" " in toxic:
            clean[w + b" "] += n
    needed = math.log(100 * len(toxic) + 1)
    strong = {p: len(d) for p, d in toxic.items() if len(d) > 2 and _surprise(len(d), clean[p], share) > needed and clean[p] * 5 < len(d)}
    longer: dict[bytes, list[bytes]] = defaultdict(list)
    for p in strong:
        longer[p[:-1]].append(p)
    for p in strong:
        if p[:-1] in strong:
            continue
        todo = [p]
        while todo:
            term = todo.pop()
            best = max(longer[term], key=strong.get, default=None)
            if best is not None and strong[best] >= 0.9 * strong[term]:
                todo.append(best)
                continue
            weight = math.log((strong[term] + 0.5) / (n_toxic + 1)) - math.log((clean[term] + 0.5) / (n_clean + 1))
            (lexicon.words if term.endswith(b" ") else lexicon.stems)[term.rstrip(b" ")] = weight
    usual = Counter(w for words, label in sets if not label for w in words)
    text = b" ".join(usual)
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    listed, counts = texts.find_words(data, offsets, texts.ALPHANUMERIC), np.array(list(usual.values()))
    for kind in ("words", "stems"):
        for term in getattr(lexicon, kind):
            found = TermMatcher(Lexicon(0.0, **{kind: {term: MISSPELT + 1}})).weights(data, listed)
            if counts[(found > 0) & (found <= 1)].sum() * 1000 > n_clean:
                lexicon.exact.add(term)
    return lexicon


class TermMatcher:
    """The lexicon's trie intersected with the automaton of at most one edit, as a table.

    The first letter must be right. A stem matches any word that begins with
    it; its last letter must be right too.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        terms = [(t, w, False) for t, w in lexicon.words.items()] + [(t, w, True) for t, w in lexicon.stems.items()]
        children: list[dict[int, int]] = [{}]
        word_at, stem_at, deepest = {}, {}, {0: 0}
        for term, weight, stem in terms:
            node = 0
            for b in term:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
                deepest[node] = max(deepest.get(node, 0), 0 if term in lexicon.exact else len(term))
            (stem_at if stem else word_at)[node] = (weight, 0 if term in lexicon.exact else len(term))
        letters = sorted({b for t, _, _ in terms for b in t})
        self.letter = np.zeros(256, np.int64)
        for i, b in enumerate(letters, 1):
            self.letter[b] = i
            if 0x61 <= b <= 0x7A:
                self.letter[b - 0x20] = i

        def step(state: frozenset, b: int) -> frozenset:
            """Items are (node, edits), or (-1, weight) once a stem is found."""
            out = set()
            for node, edits in state:
                if node < 0:
                    out.add((node, edits))
                    continue
                after = [(children[node][b], edits)] if b in children[node] else []
                if node and not edits and deepest[node] >= FUZZY_FROM:
                    out.add((node, 1))
                    out.update((child, 1) for child in children[node].values())
                    after += [(children[c][b], 1) for c in children[node].values() if b in children[c]]
                for to, e in after:
                    out.add((to, e))
                    if to in stem_at and (not e or stem_at[to][1] >= FUZZY_FROM):
                        out.add((-1, stem_at[to][0] - MISSPELT * e))
            found = [w for n, w in out if n < 0]
            return frozenset({x for x in out if x[0] >= 0} | ({(-1, max(found))} if found else set()))

        def weight(state: frozenset) -> float:
            best = [0.0]
            for node, edits in state:
                if node < 0:
                    best.append(edits)
                    continue
                if node in word_at and (not edits or word_at[node][1] >= FUZZY_FROM):
                    best.append(word_at[node][0] - MISSPELT * edits)
                if node and not edits:
                    best += [word_at[c][0] - MISSPELT for c in children[node].values() if c in word_at and word_at[c][1] >= FUZZY_FROM]
            return max(best)

        first, numbers = frozenset({(0, 0)}), {frozenset(): 0}
        numbers[first] = 1
        rows, todo = {0: [0] * (len(letters) + 1)}, [first]
        while todo:
            state = todo.pop()
            row = []
            for b in [-1, *letters]:
                to = step(state, b)
                if to not in numbers:
                    numbers[to] = len(numbers)
                    todo.append(to)
                row.append(numbers[to])
            rows[numbers[state]] = row
        self.table = np.array([rows[i] for i in range(len(numbers))], dtype=np.int32)
        self.weight = np.array([weight(s) for s in numbers])

    def weights(self, data: np.ndarray, words: texts.Words) -> np.ndarray:
        """Each word's weight; 0 for words that match no term."""
        state = np.zeros(len(words.start), np.int32)
        live, at = np.arange(len(words.start)), 0
        current = np.ones(len(live), np.int32)
        while len(live):
            current = self.table[current, self.letter[data[words.start[live] + at]]]
            state[live] = current
            at += 1
            going = (current > 0) & (words.start[live] + at < words.end[live])
            live, current = live[going], current[going]
        return self.weight[state]


def _is_quoted(before: str, after: str) -> bool:
    """Whether the words around a term put it into somebody else's mouth."""
    if any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES):
        return True
    return any(w in REPORTING for w in re.findall(r"\w+", before.lower())[-2:])


def score(matcher: TermMatcher, prior: float, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, number of terms and number of quoted terms of each row."""
    words = texts.find_words(data, offsets, texts.ALPHANUMERIC)
    weights = matcher.weights(data, words)
    odds = np.full(len(offsets) - 1, prior - 1.0)
    terms, quoted = np.zeros(len(odds), np.int64), np.zeros(len(odds), np.int64)
    hits = np.flatnonzero(weights > 0)
    for i, row in zip(hits.tolist(), (np.searchsorted(words.rows, hits, side="right") - 1).tolist(), strict=True):
        a, b = max(i - CONTEXT, words.rows[row]), min(i + CONTEXT, words.rows[row + 1] - 1)
        before = data[max(words.start[a] - 3, offsets[row]) : words.start[i]].tobytes().decode(errors="ignore")
        after = data[words.end[i] : min(words.end[b] + 3, offsets[row + 1])].tobytes().decode(errors="ignore")
        aside = _is_quoted(before, after)
        odds[row] += weights[i] * (QUOTED if aside else 1.0)
        terms[row] += 1
        quoted[row] += aside
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), terms, quoted


def toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``n_terms`` and ``n_quoted`` to every row.

    Null and empty texts get the score of a text without terms. Repeated rows
    score alike; an empty table gives no rows. Existing columns with the added
    names are replaced.
    """
    rest = docs.drop("score", "n_terms", "n_quoted")
    known = texts.shared(docs.sparkSession, (TermMatcher(lexicon), lexicon.prior))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, prior = pickle.loads(known.value)
        for rows, data, offsets in texts.blocks(batches, text):
            for name, values in zip(("score", "n_terms", "n_quoted"), score(matcher, prior, data, offsets), strict=True):
                rows = rows.append_column(name, pa.array(values))
            yield rows

    schema = rest.withColumns({"score": F.lit(0.0), "n_terms": F.lit(0).cast("long"), "n_quoted": F.lit(0).cast("long")}).schema
    return rest.mapInArrow(judge, schema)


def learned_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Lexicon from the texts of at most ``sample`` labelled documents, picked by a hash of their id."""
    chosen = labels.where("toxic is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The chosen ids and labels are at most ``sample`` short rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select("text", "toxic")
    return learn([(r[0], r[1]) for r in rows.toLocalIterator()])


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base_dir, "labels")).where(~held_out)
    scored = toxicity(docs, learned_lexicon(docs, labels)).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_terms", "n_quoted")
