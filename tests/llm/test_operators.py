"""Each training-data operator against a plain Python version, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import subprocess
import sys
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import deduplicated
from eventide.llm import near_duplicates as near_duplicates_module
from eventide.llm import repeated_passages as repeated_passages_module
from eventide.llm import texts
from eventide.llm.components import components
from eventide.llm.decontamination import _NgramSet, find_passages, remove_passages
from eventide.llm.domain_scores import domain_scores
from eventide.llm.near_duplicates import near_duplicates, shingle_sets
from eventide.llm.packing import WINDOW, encoder, pack
from eventide.llm.personal_data import KINDS, find_personal_data, pattern_spans, train
from eventide.llm.quality_rules import judge
from eventide.llm.repeated_passages import common_prefixes, repeated_spans, shards, suffix_array
from eventide.llm.sharding import balanced_shards, byte_size
from eventide.llm.toxicity import TermMatcher, learn, toxicity
from eventide.llm.web_archives import CHUNK, read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, shard string, found string, measures string, personal string, score string"


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(n))


BASE = _prose(1, 300)
PASSAGE = _prose(2, 30)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    BASE,
    BASE,
    BASE + " tail",
    _prose(3, 120) + " " + PASSAGE + " " + _prose(4, 20),
    PASSAGE.encode().upper().decode(),  # only A-Z change case
    _prose(5, 40) + "\nsame line here\nsame line here\n" + "again and again and again and again " * 4,
    "call (415) 555-0132 or jo@mail.example.com, é 4111111111111111.",
    _prose(6, 30_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like those that the operators add."""
    rows = [(i, t, f"s{i % 3}" if i else None, *["x"] * 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE), (2, "two words"), (3, None), (4, ""), (None, PASSAGE)], "item_id long, text string")


def test_empty_tables_give_empty_results(spark, docs, benchmark):
    none = docs.where("doc_id < 0")
    assert balanced_shards(none.withColumn("size", byte_size(F.col("text"))), "doc_id", "size").count() == 0
    assert judge(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert find_passages(none, benchmark).count() == 0
    assert find_personal_data(none).count() == 0
    assert repeated_spans(none).count() == 0
    assert toxicity(none, learn([])).count() == 0
    assert pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert remove_passages(find_passages(docs, benchmark.where("item_id < 0"))).count() == len(TEXTS)


def test_shards_are_contiguous_and_balanced(docs):
    rows = docs.where("doc_id <> 11").withColumn("size", byte_size(F.col("text")))
    got = balanced_shards(rows.unionByName(rows), "doc_id", "size", shards=4).orderBy("shard", "slot").collect()
    assert len(got) == 2 * (len(TEXTS) - 1)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)


def test_quality_measures_equal_plain_counts(docs):
    for r in judge(docs).collect():
        text = r.text or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        at = defaultdict(list)
        for i in range(len(words) - 4):
            at[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(5)}
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_near_duplicates_keep_one_of_each_group(docs):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(got) == len(TEXTS)
    assert {i for i, r in got.items() if not r.kept} == {5, 6}
    assert got[6].component_id == got[5].component_id == 4
    assert got[0].n_shingles == got[2].n_shingles == 0 and got[3].n_shingles == 1


def test_shingles_ignore_case_of_ascii_letters_only():
    data = "A b C\x0bÉ d".encode() + "a B c é D".encode()
    first, second = shingle_sets(np.frombuffer(data, np.uint8), np.array([0, len("A b C\x0bÉ d".encode()), len(data)]), 2)
    assert len(np.intersect1d(first, second)) == 2


def test_passages_are_found_and_cut_in_one_pass_or_many(docs, benchmark):
    once = {r.doc_id: r for r in find_passages(docs, benchmark).collect()}
    often = {r.doc_id: r for r in find_passages(docs, benchmark, pass_windows=7).collect()}
    assert {i for i, r in once.items() if r.found["starts"]} == {7, 8}
    assert once[7].found["items"] == often[7].found["items"] == ["1"]
    assert sorted(once[7].found["starts"]) == sorted(often[7].found["starts"])
    cut = {r.doc_id: r.text for r in remove_passages(find_passages(docs, benchmark)).collect()}
    assert 8 not in cut and PASSAGE not in cut[7] and cut[4] == BASE and len(cut) == len(TEXTS) - 1


def test_personal_data_is_masked(docs):
    got = {r.doc_id: r.personal for r in find_personal_data(docs).collect()}
    assert got[10].masked == "call [phone] or [email], é [card]."
    assert [s.kind for s in got[10].base] == ["email", "card"] and [s.kind for s in got[10].added] == ["phone"]
    assert got[0].masked is None and got[1].masked == "" and got[4].masked == BASE


def test_every_token_lies_in_one_piece(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack(docs, path, mixture={"s1": 0.7, "s2": 0.3}).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids, at = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    fills = [sum(r.length for r in w) for w in windows.values()]
    assert max(fills) == WINDOW and sum(f < WINDOW for f in fills) <= 1


def test_pieces_fill_whole_windows_with_tokens(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    windows, texts = defaultdict(list), defaultdict(list)
    for r in sorted(pack(docs, path).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert len(windows[r.sequence_id]) == r.offset
        windows[r.sequence_id] += r.tokens
        texts[r.doc_id].append((r.start, r.tokens[: r.length]))
    assert {len(w) for w in windows.values()} == {WINDOW}
    for i, text in enumerate(TEXTS):
        assert [t for _, part in sorted(texts[i]) for t in part] == [*encoder(path).encode(text or "").tolist(), 0]


def test_suffixes_are_in_order():
    pick = random.Random(0)
    for letters in ("a", "ab", "abcdefgh"):
        for n in (2, 7, 300):
            text = "".join(pick.choices(letters, k=n)).encode()
            order = suffix_array(np.frombuffer(text, np.uint8), n + 1).tolist()
            assert order == sorted(range(n), key=lambda i: text[i:])


def test_common_prefixes_stop_at_the_limit():
    pick = random.Random(1)
    text = "".join(pick.choices("ab", k=400)) + "abcdefghij" * 12 + "".join(pick.choices("ab", k=60))
    for limit in (3, 8, 20):
        order = [i for i in sorted(range(len(text)), key=lambda i: (text[i : i + limit], pick.random())) if i <= len(text) - limit]
        got = common_prefixes(np.frombuffer(text.encode(), np.uint8), np.array(order), limit)
        for before, own in zip(order, order[1:]):
            assert got[own] == len(os.path.commonprefix([text[before : before + limit], text[own : own + limit]]))


def _repeated_bytes(rows: list[tuple[int, str]], length: int = 100) -> dict[int, set[int]]:
    """Bytes inside a string that also starts earlier, by a plain search."""
    seen, want = set(), {}
    for i, text in sorted(rows):
        raw, gone = text.encode(), set()
        for k in range(len(raw) - length + 1):
            if raw[k : k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(raw[k : k + length])
        if gone:
            want[i] = gone
    return want


def test_a_passage_of_most_texts_sends_few_rows_to_one_task(spark):
    """Copies met in one task leave it as spans; those met later are found by anchor."""
    rows = [(i, _prose(900 + i, 6 + i % 5) + " " + PASSAGE + ("" if i % 3 else " " + _prose(900 - i % 7, 25))) for i in range(240)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, text string").repartition(4)
    segments = repeated_passages_module._segments(docs, 100)
    assert segments.where("anchor is not null").groupBy("anchor", "segment").count().agg(F.max("count")).first()[0] <= 4
    for how in ({}, {"shard": 300}):
        got = {r["id"]: {b for s in r.spans for b in range(s.start, s.end)} for r in repeated_spans(docs, "id", **how).collect()}
        assert got == _repeated_bytes(rows)


def test_a_repeated_row_is_no_copy_of_itself(spark):
    rows = [(1, BASE), (1, BASE), (2, PASSAGE + BASE[:150]), (2, PASSAGE + BASE[:150])]
    for parts in (1, 4):
        for how in ({}, {"shard": 100}):
            found = repeated_spans(spark.createDataFrame(rows, "id long, text string").repartition(parts), "id", **how).collect()
            got = {r["id"]: {b for s in r.spans for b in range(s.start, s.end)} for r in found}
            assert got == _repeated_bytes([rows[0], rows[2]])


def test_repeated_bytes_equal_a_plain_search(docs):
    want = _repeated_bytes([(i, text or "") for i, text in enumerate(TEXTS[:-1])])
    got = {r.doc_id: {b for s in r.spans for b in range(s.start, s.end)} for r in repeated_spans(docs.where("doc_id <> 11")).collect()}
    assert got == want


def test_very_common_passages_are_dealt_out_by_window(docs):
    spans = [{r.doc_id: {b for s in r.spans for b in range(s.start, s.end)} for r in repeated_spans(docs, **how).collect()} for how in ({}, {"shard": 200})]
    assert spans[0] == spans[1] and 6 in spans[0] and 8 not in spans[0]


def test_a_small_anchor_does_not_hold_the_next_ones_in_memory():
    rows = [(1, 0, 0, b"x" * 10)] + [(2, i, 0, b"x" * 10) for i in range(9)] + [(3, i, 0, b"x" * 10) for i in range(4)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["anchor", "id", "start", "bytes"])
    got = list(shards(iter([batch]), 90))
    assert [sum(len(r[3]) for r in part) for part in got] == [10, 90, 40]
    assert [r for part in got for r in part] == rows


def test_misspelt_terms_count_and_quoted_ones_count_less(spark):
    rows = [(_prose(i, 60) + (" blockhead " if i % 4 == 0 else " ") + _prose(i + 900, 9), int(i % 4 == 0)) for i in range(200)]
    lexicon = learn(rows)
    assert set(lexicon.words) == {b"blockhead"}
    said = ["you blockhead", "you blokhead", 'the "blockhead" remark', "you friend", None, ""]
    got = [r.score for r in toxicity(spark.createDataFrame(enumerate(said), "i long, text string").coalesce(1), lexicon).orderBy("i").collect()]
    assert got[0] > got[1] > got[3] == got[4] == got[5] and got[0] > got[2]


def test_domain_scores_prefer_the_target(spark, docs):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(("red", "blue", "green") if i % 2 else ("iron", "tin", "zinc"), k=50))) for i in range(200)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    marks = corpus.select(F.col("doc_id").alias("id"), F.when(F.col("doc_id") < 150, F.col("doc_id") % 2 == 1).alias("target"))
    got = {r.doc_id: r.score for r in domain_scores(corpus, marks).where("doc_id >= 150").collect()}
    assert max(s for i, s in got.items() if i % 2) < min(s for i, s in got.items() if i % 2 == 0)
    assert domain_scores(docs, marks).where("doc_id < 3 and score = 0").count() == 3
    assert domain_scores(docs.where("doc_id < 0"), marks).count() == 0


def test_domain_losses_equal_plain_counts_of_many_words(spark):
    """More distinct words and pairs than a table of fixed size would keep apart."""
    pick = random.Random(8)
    said = [" ".join(f"w{pick.randrange(150_000)}" for _ in range(5000)) for _ in range(60)] + ["", None]
    rows = [(i if i % 7 else None, text) for i, text in enumerate(said)]
    words, pairs = (Counter(), Counter()), (Counter(), Counter())
    for i, text in rows:
        listed = (text or "").split()
        for k in (0, 1) if i is not None and i % 3 == 0 else (1,):
            words[k].update(listed)
            pairs[k].update(zip(listed, listed[1:]))
    totals = [w.total() + len(words[1]) + 1 for w in words]

    def loss(k: int, text: str | None) -> float:
        listed, total = (text or "").split(), 0.0
        for before, word in zip([None, *listed], listed):
            total -= math.log((pairs[k][before, word] + 50 * (words[k][word] + 1) / totals[k]) / (words[k][before] + 50))
        return total / max(len(listed), 1)

    marks = spark.createDataFrame([(i, True) for i in range(0, 62, 3)], "id long, target boolean")
    got = domain_scores(spark.createDataFrame(rows, "doc_id long, text string"), marks).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_words == len((r.text or "").split())
        assert (r.target_loss, r.background_loss) == pytest.approx((loss(0, r.text), loss(1, r.text)))


def test_archives_round_trip(spark, work_dir):
    long = "<p>é</p>" * (CHUNK // 4)
    pages = [(1, "http://a", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", long)]
    rows = read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), work_dir)).collect()
    whole = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.record_id, r.chunk)):
        whole[r.record_id] += bytes(r.data or b"")
        if r.record_type == "response":
            assert r.payload_digest == hashlib.sha1(whole[r.record_id]).hexdigest() and r.payload_bytes == len(whole[r.record_id])
            assert len(r.data) <= CHUNK
    last = {r.page_id: r for r in rows if r.last}
    assert len(last) == len(pages)
    assert last[1].record_type == "revisit" and last[1].refers_to == 2 and last[1].payload_bytes == len(long.encode())
    assert whole[last[2].record_id] == whole[last[None].record_id] == long.encode()
    assert last[5].record_type == last[6].record_type == "response"


def test_words_hash_alike_wherever_they_stand():
    data = np.frombuffer("alpha beta ALPHA".encode(), np.uint8)
    words = texts.hashed_words(data, np.array([0, len(data)]), texts.NOT_SPACE)
    assert words.hash[0] == words.hash[2] != words.hash[1]


def test_near_duplicates_are_found_around_a_common_passage(spark):
    """Unlike texts that share a passage meet in the same buckets; each still finds its own near copy."""
    common = " ".join(f"c{i}" for i in range(60))
    rows = []
    for i in range(40):
        own = [f"w{i}_{j}" for j in range(40)]
        rows.append((2 * i, f"{common} {' '.join(own)}"))
        rows.append((2 * i + 1, f"{common} {' '.join(own[:-3])} x{i}"))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i in range(80)}


def test_no_near_copy_is_lost_in_a_crowded_bucket(spark):
    """Texts that are mostly one passage share nearly all buckets; every pair of near copies is still found."""
    pick = random.Random(4)
    common = [f"c{i}" for i in range(200)]
    rows = []
    for i in range(60):
        own = [f"w{i}_{j}" for j in range(60)]
        rows.append((2 * i, " ".join(common + own)))
        rows.append((2 * i + 1, " ".join(common + own[: pick.randint(18, 26)] + [f"x{i}_{j}" for j in range(8)])))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    alike = {(a, b) for b in range(120) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert alike == {(i, i + 1) for i in range(0, 120, 2)}
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()}
    assert got == {i: i - i % 2 for i in range(120)}


def test_rows_that_share_an_id_are_kept_or_dropped_on_their_own(spark):
    other, third = _prose(21, 80), _prose(22, 80)
    rows = [(1, BASE), (2, BASE), (2, other), (3, third), (3, third), (None, third), (None, PASSAGE), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(map(tuple, deduplicated(spark, docs, "").collect()), key=str)
    assert left == sorted([(1, BASE), (2, other), (3, third), (None, PASSAGE), (None, None)], key=str)
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    want = [(1, 1, True), (2, 1, False), (2, 2, True), (3, 3, True), (3, 3, False), (None, 3, False), (None, None, True), (None, None, True)]
    assert got == sorted(want, key=str)


def test_no_link_is_lost_among_texts_around_one_passage(spark):
    """Most of these texts are unlike, and meet in the same buckets; links join some of them in chains."""
    pick = random.Random(9)
    common = [f"c{i}" for i in range(60)]
    made = [common + [f"x{i}-{j}" for j in range(pick.randint(8, 22))] for i in range(160)]
    for i in range(0, 160, 4):  # chains of small changes
        for step in range(1, 4):
            made[i + step] = [w if pick.random() > 0.04 else f"y{i}-{step}-{k}" for k, w in enumerate(made[i + step - 1])]
    sets = [{tuple(words[k : k + 2]) for k in range(len(words) - 1)} for words in made]
    component = list(range(len(made)))
    for a in range(len(made)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 5 < len(set(component)) < 120
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(made)], "doc_id long, text string")
    tile = near_duplicates_module.TILE
    try:
        for near_duplicates_module.TILE in (tile, 1500):
            got = {r["doc_id"]: r["component_id"] for r in near_duplicates(rows, size=2).collect()}
            assert got == dict(enumerate(component))
    finally:
        near_duplicates_module.TILE = tile


def test_recall_of_buckets_at_the_threshold():
    """Pairs of sets that share 80 % of their union meet in a bucket."""
    pick = np.random.default_rng(4)
    missed = 0
    for trial in range(600):
        n = int(pick.integers(1, 120))
        both, own = pick.integers(0, 1 << 63, 8 * n, dtype=np.uint64), pick.integers(0, 1 << 63, 2 * n, dtype=np.uint64)
        keys = [near_duplicates_module._bucket_keys(near_duplicates_module.signature(np.unique(np.concatenate([both, part])))) for part in (own[:n], own[n:])]
        missed += not len(np.intersect1d(*keys))
    assert missed == 0


def _plain_patterns(text: str) -> list[tuple[int, int, str]]:
    """Pattern matches of one text, by plain regular expressions."""
    found = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
            if kind == "ip":
                valid = all(int(p) <= 255 for p in m[0].split("."))
            elif kind == "card":
                valid = 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
            else:
                valid = kind == "email" or 10 <= len(digits) <= 15
            if valid:
                found.append((m.start(), m.end(), kind))
    return sorted(found)


def test_personal_data_patterns_equal_plain_ones():
    """Texts are made up of pieces that begin, break or join matches."""
    pick, pieces = random.Random(2), ["a@b.c", "_d@e.f", "@", "x.y@", "1.2.3.4", ".5", "300.1.1.1", "4111111111111111", "4111-1111 ", "+1 (415) 555-0132", "+", " ", "0", "007", "é", "-", "%", "a", "\n", "("]
    rows = ["".join(pick.choices(pieces, k=pick.randint(1, 9))) for _ in range(3000)]
    raw = [r.encode() for r in rows]
    offsets = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), np.uint8)
    at, got = texts.character_positions(data), defaultdict(list)
    for a, b, kind in pattern_spans(data, offsets):
        row = int(np.searchsorted(offsets, a, side="right")) - 1
        got[row].append((int(at[a] - at[offsets[row]]), int(at[b] - at[offsets[row]]), KINDS[kind]))
    for i, row in enumerate(rows):
        assert sorted(got[i]) == _plain_patterns(row), row


@pytest.mark.parametrize("run", ["7" * 1_000_000, "a@" * 300_000, "a" * 1_000_000 + "@", "0" * 5000 + "1.0.0.1", "1." * 400_000, "+1" + "(" * 500_000, "5 " * 400_000])
def test_personal_data_takes_long_runs_in_its_stride(run):
    data = np.frombuffer(run.encode(), np.uint8)
    begun = time.monotonic()
    found = pattern_spans(data, np.array([0, len(data)]))
    assert time.monotonic() - begun < 20
    assert [(a, KINDS[k]) for a, _, k in found[:1]] == ([(0, "ip")] if run.endswith("1.0.0.1") or run.startswith("1.") else [])


def test_names_of_special_tokens_are_encoded_by_the_tokenizer_itself():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact, mine = Tokenizer.from_file(path), encoder(path)
    for text in ["a<|endoftext|>b", "<|endoftext|>", "plain  text\n", "é" * 50 + " " * 9]:
        assert mine.encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_workers_do_not_need_the_package():
    """Objects sent to workers load where the package cannot be imported."""
    code = "import pickle, sys; print(type(pickle.load(sys.stdin.buffer)).__name__)"
    for value in (train(), TermMatcher(learn([("bad idiot", 1), ("good", 0)])), _NgramSet([])):
        raw = cloudpickle.dumps(value)
        done = subprocess.run([sys.executable, "-c", code], input=raw, capture_output=True, cwd="/", env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})
        assert done.stdout.decode().strip() == type(value).__name__, done.stderr.decode()


def test_pipeline_keeps_columns_with_clashing_names(spark, benchmark, tmp_path):
    prose = [" ".join(f"{w} {common}" for w, common in zip(_prose(50 + i, 60).split(), ["the", "of", "and", "to"] * 15)) for i in range(5)]
    rows = [(i, t, "s", 1, *[f"{i}"] * 7) for i, t in enumerate([*prose, prose[0] + " " + PASSAGE, "mail jo@mail.example.com " + prose[1] + _prose(70, 90)])]
    names = ["found", "kept", "row", "personal", "measures", "document", "failed_rules"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, " + ", ".join(f"{n} string" for n in names))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        rows = after.collect()
        assert rows, name
        for r in rows:
            assert {r[n] for n in names} == {str(r["doc_id"])}, name
            assert r["n_chars"] == len(r["text"]), name
    last = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in last.select("doc_id").collect()} <= set(range(7))
    assert last.count() > 0
    assert last.where("size(tokens) < length").count() == 0


def test_components_of_chains_rings_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 5), (5, 9), (9, 7), (3, 3), (2, 1), (1, 2), (60, 50), (60, 51), (60, 52)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {7: 5, 9: 5, 2: 1, 51: 50, 52: 50, 60: 50}
