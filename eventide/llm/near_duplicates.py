"""Near-duplicate documents by one-permutation min-hashing.

One hash pass over a document's shingles fills all bins of its signature;
empty bins borrow from filled ones (optimal densification). Bands of the
signature are bucket keys. A bucket links its members to one centre at a time,
first the member that meets most others, so candidate pairs grow with the
bucket's size and not its square. Texts in buckets that this leaves in several
components are compared with all others around them, a tile of texts against a tile
at a time, and only links that join components leave a task. Every link is
confirmed on the full shingle sets.
Documents with equal shingle sets are one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import texts
from eventide.llm.components import components
from eventide.session import materialize, stored
from eventide.sources.tables import table_path

BANDS = 32
BAND_ROWS = 5
BINS = BANDS * BAND_ROWS
STAR = 1000  # members compared with one copy of their centre
TILE = 100_000  # shingles of the texts that are compared at a time with as many others, about
COLUMNS = 4096  # different shingles in a step of that comparison

_generator = np.random.default_rng(11)
# For each bin, the order in which it tries other bins when it is empty.
_BORROW = np.argsort(np.argsort(_generator.random((BINS, BINS)), axis=1), axis=1).astype(np.int16)
_MIXERS = _generator.integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes.

    A shingle is ``size`` consecutive words, A-Z lower-cased. A text with
    fewer words is one shingle; one without words has none.
    """
    words = texts.hashed_words(data, offsets, texts.NOT_SPACE)
    grams = texts.ngram_hashes(words.hash, size)
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(grams[a : b - size + 1])
        elif b > a:
            yield texts.ngram_hashes(words.hash[a:b], b - a)
        else:
            yield grams[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per bin: the smallest shingle of the bin, or of the bin it borrows from."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # shingles are sorted, and so are their bins
    filled = bins[first]
    values = np.empty(BINS, dtype=np.uint64)
    values[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        values[empty] = shingles[first[np.argmin(_BORROW[np.ix_(empty, filled)], axis=1)]]
    return values


def _bucket_keys(values: np.ndarray) -> np.ndarray:
    bands = texts.mix((texts.mix(values.reshape(BANDS, BAND_ROWS)) * _MIXERS).sum(axis=1, dtype=np.uint64))
    return texts.mix(bands + np.arange(BANDS, dtype=np.uint64))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, set fingerprint in two longs, bucket keys) of (id, text) rows."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches, "text"):
            n, prints, keys = [], np.zeros((rows.num_rows, 2), np.uint64), []
            for i, shingles in enumerate(shingle_sets(data, offsets, size)):
                n.append(len(shingles))
                prints[i] = shingles.sum(dtype=np.uint64), texts.mix(shingles ^ np.uint64(0x5BF0)).sum(dtype=np.uint64)
                keys.append(_bucket_keys(signature(shingles)).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
            signed = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n, pa.int64()), pa.array(signed[:, 0].copy()), pa.array(signed[:, 1].copy()), listed],
                ["id", "n_shingles", "print_a", "print_b", "keys"],
            )

    return docs.mapInArrow(sign, "id long, n_shingles long, print_a long, print_b long, keys array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets overlap by ``percent`` of their union or more.

    Texts meet at ``a``. A centre with many partners is copied once per
    ``STAR`` of them, so no group of texts grows with the table.
    """
    stars = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR).cast("int").alias("parts"))
    members = pairs.join(stars, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.col("b").alias("id"), F.lit(1).alias("role"))
    centres = stars.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("id"), F.lit(0).alias("role"))
    placed = members.unionByName(centres).join(docs, "id").repartition("a", "part").sortWithinPartitions("a", "part", "role")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for rows, data, offsets in texts.blocks(batches, "text"):
            roles, near = rows.column("role").to_numpy(), np.zeros(rows.num_rows, bool)
            for i, shingles in enumerate(shingle_sets(data, offsets, size)):
                if roles[i] == 0:
                    centre = shingles
                    continue
                both = len(np.intersect1d(centre, shingles, assume_unique=True))
                near[i] = both * 100 >= percent * (len(centre) + len(shingles) - both)
            yield rows.filter(pa.array(near)).select(["a", "id"]).rename_columns(["a", "b"])

    return placed.select("a", "id", "role", "text").mapInArrow(compare, "a long, b long")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)  # exact up to 2**24

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, each = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        known = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[known], kind="stable")
        return at[known][order], each[known][order]

    sides = [places(left), places(right)]
    for start in range(0, len(shared), COLUMNS):
        tables = []
        for (at, each), sets in zip(sides, (left, right), strict=True):
            a, b = np.searchsorted(at, [start, start + COLUMNS])
            table = np.zeros((len(sets), COLUMNS), np.float32)
            table[each[a:b], at[a:b] - start] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts


def _joining(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those links (a, b) that join what the links before them have not."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.get(x, x) != x:
            root[x] = root.get(root[x], root[x])
            x = root[x]
        return x

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if find(x) != find(y):
            root[find(x)] = find(y)
            yield x, y


def _searched(rows: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between components, from comparing all (id, component, crowd, n_shingles) rows of each crowd.

    A crowd is cut into tiles. Each pair of its tiles is one piece of work of bounded size, which
    returns fewer links than it has texts.
    """
    tiles = stored(rows.groupBy("crowd").agg(F.ceil(F.sum("n_shingles") / TILE).cast("int").alias("tiles")), "crowds")
    placed = rows.join(tiles, "crowd").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches, "text"):
            sets = list(shingle_sets(data, offsets, size))
            ends = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
            listed = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("component", "crowd", "tile", "tiles")), listed], ["component", "crowd", "tile", "tiles", "shingles"])

    sets = placed.join(docs, "id").select("component", "crowd", "tile", "tiles", "text")
    sets = sets.mapInArrow(split, "component long, crowd long, tile int, tiles int, shingles array<long>")
    each = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    work = ["crowd", "low", "high"]

    def compare(batch: pa.Table) -> pa.Table:
        tile, component = batch.column("tile").to_numpy(), batch.column("component").to_numpy()
        listed = batch.column("shingles").combine_chunks()
        values, ends = listed.flatten().to_numpy().view(np.uint64), np.cumsum(listed.value_lengths().to_numpy())
        found = np.split(values, ends[:-1])
        low, high = (np.flatnonzero(tile == batch.column(c)[0].as_py()) for c in ("low", "high"))
        if not len(low) or not len(high):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        both = _overlaps([found[i] for i in low], [found[i] for i in high])
        n = np.array([len(f) for f in found], np.float64)
        near = both * 100.0 >= percent * (n[low][:, None] + n[high][None, :] - both)
        a, b = np.nonzero(near & (component[low][:, None] != component[high][None, :]))
        links = np.array(list(_joining(component[low][a], component[high][b])), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return each.select(*work, "tile", "component", "shingles").groupBy(*work).applyInArrow(compare, "a long, b long")


def _settle(ids: DataFrame, reached: DataFrame) -> DataFrame:
    """Add to rows with an ``id`` the ``component`` it lies in so far."""
    return ids.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _linked(signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component) of all rows of ``signed`` (id, n_shingles, keys) that have a confirmed link.

    First every bucket compares its members with the one that meets most
    others. Buckets that then still hold several components, such as those of
    unlike texts around a common passage, make up crowds: components that share
    a bucket are in one crowd. All texts of a crowd are compared. So any two texts of a
    bucket are compared or in one component.
    """
    keyed = signed.select("id", F.explode("keys").alias("key"))
    buckets = materialize(keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    met = materialize(buckets.groupBy("id").agg((-F.sum("n")).alias("turn")))
    # Most texts meet no other; the rounds shuffle only those that do.
    docs = materialize(docs.join(met, "id", "left_semi"))
    members = materialize(buckets.join(met, "id").select("key", "id", "turn"))
    centres = members.groupBy("key").agg(F.min(F.struct("turn", "id")).alias("c")).select("key", F.col("c.id").alias("a"))
    others = materialize(members.join(centres, "key").where("id <> a").select("key", "id", "a"))
    links = confirmed(materialize(others.select("a", F.col("id").alias("b")).distinct()), docs, size, percent)
    reached = components(links)

    settled = materialize(_settle(others.select("key", "id"), reached))
    still = settled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    crowded = materialize(settled.join(still.select("key", "low"), "key"))
    if crowded.isEmpty():
        return reached
    crowds = components(crowded.select(F.col("component").alias("a"), F.col("low").alias("b"))).toDF("component", "crowd")
    texts_left = crowded.select("id", "component").distinct().join(crowds, "component", "left").withColumn("crowd", F.coalesce("crowd", "component"))
    more = materialize(_searched(materialize(texts_left.join(signed.select("id", "n_shingles"), "id")), docs, size, percent))
    if more.isEmpty():
        return reached
    return components(more.unionByName(reached.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def _unique(docs: DataFrame, id: str) -> bool:
    """Whether every row has an id that no other row has."""
    return docs.groupBy(F.col(id).alias("id")).agg(F.count("*").alias("n")).where("id is null or n > 1").isEmpty()


def numbered(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``row``, a number that no other row has and that is in the order of the ids, null ids last.

    Unique ids are such numbers. Otherwise the rows are stored, so that they keep theirs.
    """
    if _unique(docs, id):
        return docs.withColumn("row", F.col(id).cast("long"))
    return stored(docs.orderBy(F.col(id).asc_nulls_last(), F.xxhash64(text)).withColumn("row", F.monotonically_increasing_id()), "numbered")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when their sets of ``size``-word shingles share
    ``percent`` of their union or more. ``component_id`` is the smallest id
    reachable by links; ``kept`` marks one row with that id. Null and empty texts are
    linked with nothing. Rows that repeat an id or have none are documents of their
    own; use ``numbered`` to tell them apart in the result.
    """
    named = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if not _unique(named, "id"):
        rows = numbered(named, "id")
        names = rows.select("row", F.col("id").alias(id))
        firsts = rows.select(F.col("row").alias("first"), F.col("id").alias("component_id"))
        found = near_duplicates(rows, "row", "text", size, percent).withColumnRenamed("component_id", "first")
        return found.join(names, "row").join(firsts, "first").select(id, "n_shingles", "component_id", "kept")
    signed = materialize(signatures(named, size))
    classes = materialize(signed.where("n_shingles > 0").groupBy("n_shingles", "print_a", "print_b").agg(F.min("id").alias("class")))
    distinct = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi").select("id", "n_shingles", "keys")
    reached = _linked(distinct, named, size, percent)
    out = signed.join(classes, ["n_shingles", "print_a", "print_b"], "left").join(reached.withColumnRenamed("id", "class"), "class", "left")
    component = F.coalesce("component", "class", "id")
    return out.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on two-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")), size=2)
