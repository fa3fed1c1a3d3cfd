"""Source divergence, importance sampling and address rules against plain versions, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import importance_sampling, source_divergence, texts, url_rules
from eventide.llm.importance_sampling import feature_hashes, importance_sample
from eventide.llm.url_rules import judge_urls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choices("aBcÉ1 ", weights=[9, 5, 5, 1, 1, 1], k=pick.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    made = [(i, _text(pick, pick.choice([3, 19, 40, 300])), pick.choice(["en", "de", None, ""]), pick.choice(["a", "b", "é", None])) for i in range(150)]
    return [*made, (150, None, "en", "empty"), (151, "", "xx", "a"), (152, "1 2 3", "yy", "a"), (152, "1 2 3", "yy", "b"), (None, "word " * 30, "en", "a"), (153, "x" * 50_000 + " " + "y z " * 9000, "de", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, n long, rank string").repartition(5)


def plain_divergence(rows) -> set[tuple]:
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang or ""].add(source or "")
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def share(found, kept=kept):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        shares = {s: share(counts[lang, s]) for s in sources}
        every = share(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in shares.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, (p[t] - every[t]) ** 2 // every[t]) for t in kept if counts[lang, s][t] and p[t] > every[t]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 200)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:top]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("held, cells", [(250_000, 1 << 20), (10, 50)])
def test_source_divergence_equals_a_plain_version(docs, rows, monkeypatch, held, cells):
    monkeypatch.setattr(source_divergence, "HELD", held)
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    got = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(rows)


def test_shares_of_huge_counts_are_exact():
    counts, total = np.array([0, 7, 10**15 - 1]), np.array(3 * 10**15)
    assert source_divergence._shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(total) for c in counts]


def _words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.mark.parametrize("size", [1, 3])
def test_importance_sample_equals_a_plain_version(spark, docs, rows, size):
    target = ["word word éB", None, "", "abc a b c 1"]

    def buckets(text):
        words = _words(text)
        return Counter(zlib.crc32(" ".join(words[i : i + k]).encode()) % 500 for k in range(1, size + 1) for i in range(len(words) - k + 1))

    found, wanted = sum((buckets(r[1]) for r in rows), Counter()), sum(map(buckets, target), Counter())
    S, T = found.total(), wanted.total()
    plain = []
    for i, text, *_ in rows:
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * (S + 500) / ((found[b] + 1) * (T + 500)))) for b, n in buckets(text).items())
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        plain.append([i, buckets(text).total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(_words(text)) >= 20])
    able = sorted((r for r in plain if r[5]), key=lambda r: (-r[3], r[0] or -1))
    for place, row in enumerate(able[: len(able) * 30 // 100], 1):
        row[4] = place
    got = importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), size=size, buckets=500, percent=30, seed="7")
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[:5]) for r in plain)


def test_hashes_do_not_depend_on_how_a_text_is_cut(monkeypatch):
    text = ("ab é c1 " * 40).encode()
    whole = [sorted(h for k, hashes in feature_hashes(text, 4) if k == n for h in hashes) for n in range(1, 5)]
    monkeypatch.setattr(texts, "word_lists", lambda raw, table: ([w] for w in raw.translate(table).split()))
    assert whole == [sorted(h for k, hashes in feature_hashes(text, 4) if k == n for h in hashes) for n in range(1, 5)]


URLS = [
    None,
    "",
    "example.org/es/1",
    "https://example.org/es/1",
    "https://EXAMPLE.org/es/1?x=/fr/",
    "https://a.b.example.org/en/12#top",
    "https://notexample.org/es/1",
    "https://example.org",
    "http://x.com/fr/",
    "http://x.com/de",
    "http://x.com/de/ü",
    "http://com/de/\nx",
    "http:///de/",
    "http://user@x.com:80/de/",
    "https://É.org/",
    "ftp://x.net/" + "a/" * 5000,
    "see http://q.org/http://x.com/de/",
]


def plain_verdict(url, rules) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = host.translate(LOWER)
    fits = [(len(r), r, v) for r, v in rules for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts_equal_a_plain_version(spark):
    rules = [*url_rules.SECTION_RULES, ("example.org/es/", "allow"), ("net/a/a/a/", "block")]
    rows = [(i % 7 or None, url) for i, url in enumerate(URLS)] + [(1, URLS[3])] * 3
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, host string, rule string")
    got = judge_urls(pages, spark.createDataFrame([*rules, (None, "block")], "rule string, verdict string"))
    assert Counter(map(tuple, got.collect())) == Counter((i, *plain_verdict(url, rules)) for i, url in rows)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert source_divergence.source_divergence(none).count() == 0
    assert importance_sample(none, none).count() == 0
    assert importance_sampling.bucket_counts(none, 1, 5) == [0] * 5
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame(url_rules.SECTION_RULES, "rule string, verdict string")).count() == 0
    one = spark.createDataFrame([(1, "http://x.com/de/")], "page_id long, url string")
    assert judge_urls(one, spark.createDataFrame([], "rule string, verdict string")).first()["verdict"] == "allow"
