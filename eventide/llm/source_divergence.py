"""How the sources of each language differ in the terms they use.

Each partition folds its documents into stripes: for a term, the number of
documents that hold it and its occurrences in each source. A partition sends a
term once, however common it is, and again only when its table was full and had
to be emptied. Stripes of a term are merged, and the merged stripes give the
divergences: of every source from every other source of its language, and of
its terms from the language as a whole.

All arithmetic is on whole numbers, so results do not depend on the order of work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import texts
from eventide.session import stored
from eventide.sources.tables import table_path

LEAST_DOCUMENTS = 3  # documents of a language that a term must occur in
TOP_TERMS = 200  # terms listed for each source
HELD = 250_000  # terms and sources that a task counts before it sends them on
CELLS = 1 << 20  # counts of terms in sources that are compared at a time

_STRIPE = "array<struct<source: string, n: long, docs: long>>"


def _stripes(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """One row for each language and term, from the occurrences and documents counted for each source."""
    by_lang: dict[str, dict[bytes, list]] = {}
    for (lang, source), (occurrences, documents) in found.items():
        terms = by_lang.setdefault(lang, {})
        for term, n in occurrences.items():
            terms.setdefault(term, []).append((source, n, documents[term]))
    for lang, terms in by_lang.items():
        ends = np.cumsum([0, *map(len, terms.values())]).astype(np.int32)
        source, n, docs = zip(*(entry for stripe in terms.values() for entry in stripe), strict=True) if terms else ((), (), ())
        entries = pa.StructArray.from_arrays([pa.array(source, pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["source", "n", "docs"])
        names = pa.array(list(terms), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), names, pa.ListArray.from_arrays(pa.array(ends), entries)], ["lang", "term", "stripe"])


def term_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, stripe) of (lang, source, text) rows: merged over all documents, one row a term."""
    table = texts.word_table(texts.LETTERS)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                occurrences, documents = found.setdefault((lang, source), (Counter(), Counter()))
                before, distinct = len(occurrences), set()
                for words in texts.word_lists(text.as_py(), table):
                    occurrences.update(words)
                    distinct.update(words)
                documents.update(distinct)
                held += len(occurrences) - before
                if held > HELD:
                    yield from _stripes(found)
                    found, held = {}, 0
        yield from _stripes(found)

    partial = docs.select("lang", "source", "text").mapInArrow(fold, f"lang string, term string, stripe {_STRIPE}")
    # Both sums run where the stripes of a term meet; a merged stripe has one entry a source.
    entries = partial.repartition("lang", "term").select("lang", "term", F.inline("stripe"))
    summed = entries.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return summed.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n", "docs")).alias("stripe"))


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / total), by long division so that nothing overflows."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergences of one language over some of its terms: sums for pairs of sources, values for leading terms."""
    groups, terms = groups.sort_by("source"), terms.sort_by("term")
    names, items = groups.column("source").combine_chunks(), terms.column("term").combine_chunks()
    counts = np.zeros((len(names), len(items)), np.int64)
    if len(items):
        stripe = terms.column("stripe").combine_chunks()
        entries = stripe.flatten()
        at = np.repeat(np.arange(len(items)), stripe.value_lengths().to_numpy())
        counts[pc.index_in(entries.field("source"), names).to_numpy(), at] = entries.field("n").to_numpy()
    total, kept = groups.column("n").to_numpy(), groups.column("terms").to_numpy()
    shares = _shares(counts, (total + kept)[:, None])
    overall = _shares(counts.sum(axis=0), total.sum() + kept[:1])
    rows = []
    for i, name in enumerate(names):
        others = np.flatnonzero(np.arange(len(names)) != i)
        rows.append((name, "pair", names.take(pa.array(others)), _distance(shares[i], shares).sum(axis=1)[others]))
        typical = np.flatnonzero((counts[i] > 0) & (shares[i] > overall))
        values = _distance(shares[i, typical], overall[typical])
        first = np.argsort(-values, kind="stable")[:TOP_TERMS]  # terms are in order, so ties go to the smaller
        rows.append((name, "term", items.take(pa.array(typical[first])), values[first]))
    lang = groups.column("lang")[0]
    tables = [
        pa.table([pa.array([lang.as_py()] * len(item), pa.string()), pa.array([name.as_py()] * len(item), pa.string()), pa.array([part] * len(item), pa.string()), item, pa.array(value)], ["lang", "source", "part", "item", "value"])
        for name, part, item, value in rows
    ]
    return pa.concat_tables(tables)


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    A term is a run of letters, with all non-ASCII characters as letters and A-Z
    lower-cased. A language keeps the terms that occur in ``LEAST_DOCUMENTS`` of its
    documents or more. A term's share of a source is 10**9 times its smoothed part of
    all occurrences there, and the distance of shares p and q is (p - q)**2 / q,
    both rounded down. Part ``pair`` gives for each other source of the language the
    sum of distances over all kept terms. Part ``term`` lists the ``TOP_TERMS``
    terms that are more frequent in the source than in the language, by distance.
    Ranks count from 1, greatest value first, ties in the order of the items.

    Null languages, sources and texts are empty strings. A source without terms
    still has its pairs; an only source has none. Repeated rows count each time, a
    very long text is split piece by piece, other columns are not read, and an empty
    table gives no rows.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    kept = stored(term_stripes(named).where(F.aggregate("stripe", F.lit(0).cast("long"), lambda n, entry: n + entry["docs"]) >= LEAST_DOCUMENTS), "stripes")
    counts = kept.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stored(named.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0), "sources")
    cells = groups.groupBy("lang").agg(F.sum("terms").alias("cells")).agg(F.max("cells")).first()[0]
    parts = 1 + (cells or 0) // CELLS

    dealt = kept.withColumn("share", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    # Each part needs the totals of all sources of its language; there are as many as it has pairs to report for one source.
    spread = groups.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = dealt.groupBy("lang", "share").cogroup(spread.groupBy("lang", "share")).applyInArrow(_compare, "lang string, source string, part string, item string, value long")
    values = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where(f"part = 'pair' or rank <= {TOP_TERMS}")


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return source_divergence(spark.read.parquet(table_path(base_dir, "documents")))
