"""Plugging user logic into the jobs: maps, flat maps, accumulators, window and co-group functions, sinks.

Built-in expressions are always the first choice. When logic must be
Python, these wrappers run it on Arrow batches (``mapInPandas``,
``applyInPandas``), never row by row through the JVM, and keep it off any
path that would gather an unbounded group: window aggregates go through a
mergeable accumulator, folded per task before one small merge per key and
window.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN_STATES = 10_000  # partial states or results that a task holds at a time
GROUPS_PER_BATCH = 1_000  # co-group results handed back to Spark together


# --- one row in, one row out ---------------------------------------------------


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df`` as a pandas DataFrame; works on streams too.

    ``fn`` must return one output row per input row (a vectorised map).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("a row map must return exactly one row per input row")
            yield out

    return df.mapInPandas(run, schema)


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType | str) -> DataFrame:
    """Apply a per-record function ``fn(dict) -> dict``, batched through Arrow.

    The convenience form of ``map_batches`` for logic that is easiest to
    write per record.
    """

    names = _names(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records = pdf.to_dict("records")
            yield pd.DataFrame([fn(r) for r in records], columns=names)

    return df.mapInPandas(run, schema)


def _names(schema: T.StructType | str) -> list[str]:
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return [f.name for f in schema.fields]


def _plain(column: pa.Array) -> list:
    """The column's plain Python values, as by ``to_pylist``, which is slow with times that have a zone."""
    if pa.types.is_struct(column.type):
        names = [f.name for f in column.type]
        rows = zip(*map(_plain, column.flatten()))
        return [dict(zip(names, row)) if valid else None for row, valid in zip(rows, column.is_valid().to_pylist())]
    if column.type == pa.timestamp("us", "UTC"):
        return [t and t.replace(tzinfo=dt.UTC) for t in column.to_numpy(zero_copy_only=False).tolist()]
    return column.to_pylist()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of plain Python values as an Arrow batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


# --- one row in, any number out ---------------------------------------------------


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str) -> DataFrame:
    """Turn each record into any number of rows with ``fn(dict) -> iterable of dicts``."""
    names = _names(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [row for r in pdf.to_dict("records") for row in fn(r)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


# --- mergeable accumulators ---------------------------------------------------------


class Accumulator(Protocol):
    """A mergeable aggregate: ``merge`` must be associative and ``create`` its identity."""

    def create(self) -> Any: ...

    def add(self, acc: Any, row: dict) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> dict: ...


def window_states(df: DataFrame, keys: list[str], time_col: str, size: str, accumulator: Accumulator) -> DataFrame:
    """Fold rows into partial accumulators: the keys, ``window_start``, ``window_end`` and the pickled ``_state``.

    Each task folds its rows into one accumulator per key and window (``create`` and
    ``add``) and passes the states on whenever it holds ``OPEN_STATES`` of them, so a
    key and window can have several. Records reach the accumulator as dicts of
    plain Python values, null as None.
    """
    windowed = df.withColumn("_w", F.window(time_col, size)).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *[c for c in df.columns if c not in keys]
    )
    group, names = [*keys, "window_start", "window_end"], windowed.columns
    schema = T.StructType([*[windowed.schema[c] for c in group], T.StructField("_state", T.BinaryType(), False)])
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}

        def partials() -> pa.RecordBatch:
            return _batch([(*k, pickle.dumps(v)) for k, v in states.items()], arrow)

        for batch in batches:
            for row in zip(*map(_plain, batch.columns)):
                k = row[: len(group)]
                states[k] = accumulator.add(states[k] if k in states else accumulator.create(), dict(zip(names, row)))
            if len(states) >= OPEN_STATES:
                yield partials()
                states.clear()
        yield partials()

    return windowed.mapInArrow(fold, schema)


def merge_states(states: DataFrame, accumulator: Accumulator, result_schema: str | None = None, merged: bool = False) -> DataFrame:
    """One row per key and window: its merged ``_state`` or, with a ``result_schema``, the accumulator's result.

    States are shuffled, sorted by key and window, and merged one group at a time.
    A hot key costs a few partial states per task, never its rows. Null keys form one group.
    States that are ``merged`` already, one per key and window, stay where they are.
    """
    group = [c for c in states.columns if c != "_state"]
    added = T._parse_datatype_string(result_schema).fields if result_schema else [states.schema["_state"]]
    schema = T.StructType([*[states.schema[c] for c in group], *added])
    arrow = states.sparkSession.createDataFrame([], schema).toArrow().schema

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(_plain, batch.columns)))

        def results() -> Iterator[tuple]:
            for k, partials in groupby(rows, key=itemgetter(slice(len(group)))):
                first, *others = [row[-1] for row in partials]
                if not others and not result_schema:
                    yield *k, first
                    continue
                acc = pickle.loads(first)
                for other in others:
                    acc = accumulator.merge(acc, pickle.loads(other))
                if result_schema:
                    result = accumulator.result(acc)
                    yield *k, *[result.get(f.name) for f in added]
                else:
                    yield *k, pickle.dumps(acc)

        done = results()
        while some := list(islice(done, OPEN_STATES)):
            yield _batch(some, arrow)

    if not merged:
        n = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        states = states.repartition(n, *group).sortWithinPartitions(*group)
    return states.mapInArrow(finish, schema)


def aggregate_windows(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: str,
    accumulator: Accumulator,
    result_schema: str,
) -> DataFrame:
    """Aggregate each key and tumbling window with a user accumulator.

    Output columns: the keys, ``window_start``, ``window_end`` and the fields of
    ``result_schema``, which ``result`` fills. See ``window_states`` and ``merge_states``.
    """
    return merge_states(window_states(df, keys, time_col, size, accumulator), accumulator, result_schema)


# --- functions of a key and window -------------------------------------------------


def apply_to_window_aggregates(
    aggregates: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Apply a user function to per key-and-window aggregates (one row each) with their bounds.

    The preferred form of a window function: aggregate first with built-in
    or accumulator aggregates, then shape the result. Rows are batched
    through Arrow; no group is ever gathered.
    """
    return map_batches(aggregates, fn, schema)


def apply_to_window_rows(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: str,
    fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn(key, start, end, rows)`` to all rows of each key and window.

    Every group is held by one task, so use it only where the rows of one
    key and window are bounded; prefer ``aggregate_windows`` otherwise.
    """
    windowed = df.withColumn("_w", F.window(time_col, size)).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = tuple(pdf[c].iloc[0] for c in keys)
        return fn(key, pdf["window_start"].iloc[0], pdf["window_end"].iloc[0], pdf)

    return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(run, schema)


# --- co-group -----------------------------------------------------------------------


def _sorted_groups(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of one group after the other, from batches sorted by ``group``."""
    held, current = [], None
    for pdf in batches:
        for key, rows in pdf.groupby(group, dropna=False, sort=False):
            key = tuple(None if pd.isna(k) else k for k in key)
            if held and key != current:
                yield pd.concat(held)
                held = []
            current = key
            held.append(rows)
    if held:
        yield pd.concat(held)


def _cogroup_records(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    size: str,
    fn: Callable[[list[dict], list[dict]], Iterable[dict]],
    schema: T.StructType | str,
) -> DataFrame:
    """``cogroup_apply`` for a function of plain records."""
    group = [key, "window_start", "window_end"]

    def tagged(df: DataFrame, side: str) -> DataFrame:
        row = F.struct(*[c for c in df.columns if c != key]).alias(side)
        return df.withColumn("_w", F.window(time_col, size)).select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), row)

    both = tagged(left, "_left").unionByName(tagged(right, "_right"), allowMissingColumns=True)
    arrow = left.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(_plain, batch.columns)))

        def results() -> Iterator[dict]:
            for k, members in groupby(rows, key=itemgetter(0, 1, 2)):
                shared, lefts, rights = dict(zip(group, k)), [], []
                for *_, l_row, r_row in members:
                    (rights if l_row is None else lefts).append({**shared, **(l_row or r_row)})
                yield from fn(lefts, rights)

        done = results()
        while some := list(islice(done, GROUPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(n, *group).sortWithinPartitions(*group).mapInArrow(run, schema)


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    size: str,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame] | Callable[[list[dict], list[dict]], Iterable[dict]],
    schema: T.StructType | str,
    frames: bool = True,
) -> DataFrame:
    """Apply ``fn(left_rows, right_rows)`` to both sides of every key and window.

    Both sides are tagged and unioned, hash-partitioned once by key and
    window and sorted by them, and each partition is handed to Python in one
    call that takes one group after the other. Either side's frame may be
    empty; both carry ``window_start`` and ``window_end``. Null keys form one
    group. A group is held by one task, so keys must have bounded rows per window.
    Tables only: on streams use ``eventide.operators.cogroup.window_cogroup``,
    which keeps its groups in Spark's state store across micro-batches.

    Making pandas frames takes milliseconds a group. With ``frames=False``, ``fn`` gets each
    side as a list of dicts of plain Python values, null as None, and returns its
    result rows as dicts: the form for many small groups.
    """
    if not frames:
        return _cogroup_records(left, right, key, time_col, size, fn, schema)

    def absent(kind: T.DataType) -> Column:
        # pandas turns whole numbers beside nulls into floats, which merges large ones; zeros keep them whole.
        return F.lit(0 if isinstance(kind, T.IntegralType) else None).cast(kind)

    def windowed(df: DataFrame) -> DataFrame:
        w = F.window(time_col, size)
        df = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
        return df.withColumn("_no_key", F.col(key).isNull()).withColumn(key, F.coalesce(key, absent(df.schema[key].dataType)))

    lw, rw = windowed(left), windowed(right)
    group = [key, "window_start", "window_end"]
    parts = ["_no_key", *group]
    l_cols = [c for c in lw.columns if c not in parts]
    r_cols = [c for c in rw.columns if c not in parts]
    l_types = {c: lw.schema[c].dataType for c in l_cols}
    r_types = {c: rw.schema[c].dataType for c in r_cols}
    tagged = lw.select(
        *parts,
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_l_{c}") for c in l_cols],
        *[absent(r_types[c]).alias(f"_r_{c}") for c in r_cols],
    ).unionByName(
        rw.select(
            *parts,
            F.lit(1).alias("_side"),
            *[absent(l_types[c]).alias(f"_l_{c}") for c in l_cols],
            *[F.col(c).alias(f"_r_{c}") for c in r_cols],
        )
    )
    out_names = _names(schema)

    def apply(g: pd.DataFrame) -> pd.DataFrame:
        if g["_no_key"].iloc[0]:
            g = g.assign(**{key: None})
        lg, rg = g[g["_side"] == 0], g[g["_side"] == 1]
        lf = lg[group + [f"_l_{c}" for c in l_cols]].rename(columns={f"_l_{c}": c for c in l_cols})
        rf = rg[group + [f"_r_{c}" for c in r_cols]].rename(columns={f"_r_{c}": c for c in r_cols})
        return fn(lf.reset_index(drop=True), rf.reset_index(drop=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        outs = (apply(g) for g in _sorted_groups(batches, parts))
        while some := list(islice(outs, GROUPS_PER_BATCH)):
            yield pd.concat(some, ignore_index=True)[out_names]

    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tagged.repartition(n, *parts).sortWithinPartitions(*parts).mapInPandas(run, schema)


# --- sinks ---------------------------------------------------------------------------


class PartitionSink(Protocol):
    """A user sink with the lifecycle of Spark's ``ForeachWriter``.

    ``open`` returns False to skip a partition (for example one already
    written for that epoch), ``process`` takes each row, ``close`` gets the
    error, if any.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool: ...

    def process(self, row) -> None: ...

    def close(self, error: BaseException | None) -> None: ...


def write_table_through(df: DataFrame, sink: PartitionSink, epoch_id: int = 0) -> None:
    """Send every row of a table through ``sink``, one open/process/close cycle per partition."""

    def run(rows) -> None:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        error = None
        if not sink.open(pid, epoch_id):
            return
        try:
            for row in rows:
                sink.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            sink.close(error)

    df.foreachPartition(run)


def write_stream_through(stream: DataFrame, sink: PartitionSink, checkpoint: str, trigger: dict | None = None):
    """Start a streaming query that sends every micro-batch through ``sink`` (at least once)."""
    writer = stream.writeStream.foreach(sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
