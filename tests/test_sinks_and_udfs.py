"""Table sinks (append by name, merge keeping the latest) and user-function hooks against built-in twins."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from eventide.operators import udfs
from eventide.plans import actions, custom, tokens
from eventide.sinks.tables import append_table, merge_latest, read_latest


def test_append_binds_by_name_and_keeps_repeats(spark, work_dir):
    cols = ["id", "amount", "note"]
    df = spark.createDataFrame([("a", 1, "x"), ("b", None, "é ")], "id string, amount int, note string")
    reordered = df.select("note", "id", "amount")
    table = os.path.join(work_dir, "pay")
    append_table(reordered, table, cols)
    append_table(df, table, cols)
    back = spark.read.parquet(table)
    assert back.columns == cols
    assert sorted(tuple(r) for r in back.collect()) == sorted([("a", 1, "x"), ("b", None, "é ")] * 2)
    with pytest.raises(ValueError):
        append_table(df.drop("note"), table, cols)
    assert spark.read.parquet(table).count() == 4


def test_merge_keeps_latest_version_in_any_order(spark, work_dir):
    t0 = dt.datetime(2026, 3, 2)
    newer = spark.createDataFrame([("p1", 5, t0 + dt.timedelta(hours=1)), (None, 1, t0)], "id string, amount int, modified timestamp")
    older = spark.createDataFrame([("p1", 3, t0), ("p2", 7, t0)], "id string, amount int, modified timestamp")
    table = os.path.join(work_dir, "latest")
    merge_latest(newer, table, ["id"], "modified")
    merge_latest(older, table, ["id"], "modified")
    first = sorted((r.id or "", r.amount) for r in read_latest(spark, table).collect())
    merge_latest(older.unionByName(newer), table, ["id"], "modified")
    again = sorted((r.id or "", r.amount) for r in read_latest(spark, table).collect())
    assert first == again == [("", 1), ("p1", 5), ("p2", 7)]


def _same(a, b) -> None:
    assert sorted(rows_of(a.collect()), key=repr) == sorted(rows_of(b.collect()), key=repr)


def test_user_flat_map_equals_builtin_tokenizer(spark, data_root):
    base = f"{data_root}/odd"
    mine = custom.udtf_flat_map(spark, base)
    builtin = tokens.tokenize_commas(spark, base).select("line_id", "position", "token")
    _same(mine, builtin)


def test_user_map_equals_builtin_expressions(spark, data_root):
    base = f"{data_root}/odd"
    mine = custom.udf_map(spark, base)
    builtin = actions.valid_lines(spark, base).select(
        "line_id", "name", "behavior", F.length("name").alias("name_length"), F.upper("behavior").alias("behavior_upper")
    )
    _same(mine, builtin)


def test_keyed_window_function_prints_tuple_lines(spark, data_root):
    base = f"{data_root}/sf0.001"
    from eventide.plans import feed

    mine = custom.udf_keyed_window(spark, base).select("line")
    builtin = feed.sink_tuple_text(spark, base)
    _same(mine, builtin)


def test_partition_sink_sees_every_row_once(spark, work_dir):
    # Defined here so that it travels to the Python workers by value.
    class _Collect:
        """A sink that records its lifecycle calls in files, to check open/process/close."""

        def __init__(self, folder):
            self.folder = folder

        def open(self, partition_id, epoch_id):
            os.makedirs(self.folder, exist_ok=True)
            self.rows = []
            self.pid = partition_id
            return True

        def process(self, row):
            self.rows.append(row.id)

        def close(self, error):
            with open(os.path.join(self.folder, f"p{self.pid}.txt"), "w") as fh:
                fh.write("\n".join(str(x) for x in self.rows))

    df = spark.range(0, 100).repartition(4)
    udfs.write_table_through(df, _Collect(work_dir))
    seen = []
    for name in os.listdir(work_dir):
        with open(os.path.join(work_dir, name)) as fh:
            seen += [int(x) for x in fh.read().split()]
    assert sorted(seen) == list(range(100))


def test_accumulator_takes_null_numbers_as_one_group(spark):
    t0 = dt.datetime(2020, 3, 2, 15)
    big = 2**53 + 1  # not a whole double
    rows = [(None, t0)] * 5 + [(big, t0)] * 2 + [(big - 1, t0)]
    df = spark.createDataFrame(rows, "user long, at timestamp").repartition(3)
    counted = udfs.aggregate_windows(df, ["user"], "at", "1 minute", custom.CountAccumulator(), "cnt long")
    assert {r.user: r.cnt for r in counted.collect()} == {None: 5, big: 2, big - 1: 1}
    assert counted.count() == 3


def test_accumulator_passes_states_on_when_it_holds_many(spark):
    n = 25_000
    df = spark.range(3 * n, numPartitions=2).select((F.col("id") % n).alias("user"), F.lit(dt.datetime(2020, 3, 2)).alias("at"))
    counted = udfs.aggregate_windows(df, ["user"], "at", "1 minute", custom.CountAccumulator(), "cnt long")
    assert [tuple(r) for r in counted.groupBy("cnt").count().collect()] == [(3, n)]


def test_cogroup_function_sees_each_group_once(spark):
    """Groups longer than an Arrow batch, many groups in a partition, and rows without a key."""
    t0 = dt.datetime(2020, 3, 2)
    key = F.when(F.col("id") < 12_000, F.lit(None)).otherwise(F.col("id") % 1_500).cast("long")
    left = spark.range(15_000).select(key.alias("k"), F.lit(t0).alias("at"), F.lit("x").alias("a"))
    right = spark.createDataFrame([(None, t0, 1), (7, t0, 2), (9_999, t0, 3)], "k long, at timestamp, b int")

    def sizes(lf, rf):
        import pandas as pd

        head = lf if len(lf) else rf
        return pd.DataFrame({"k": [head["k"].iloc[0]], "n_left": [len(lf)], "n_right": [len(rf)]})

    got = udfs.cogroup_apply(left, right, "k", "at", "1 minute", sizes, "k double, n_left int, n_right int").collect()
    counts = {None if r.k is None or r.k != r.k else int(r.k): (r.n_left, r.n_right) for r in got}
    assert len(got) == 1_502
    assert (counts[None], counts[7], counts[8], counts[9_999]) == ((12_000, 1), (2, 1), (2, 0), (0, 1))


def test_cogroup_function_keeps_large_whole_numbers_apart(spark):
    """Keys and values beyond 2**53, beside rows without a key."""
    t0, big = dt.datetime(2020, 3, 2), 2**53
    left = spark.createDataFrame([(big, t0, big + 1), (big + 1, t0, big + 3), (None, t0, 5)], "k long, at timestamp, a long").coalesce(1)
    right = spark.createDataFrame([(big + 1, t0, big + 5), (0, t0, 6)], "k long, at timestamp, b long").coalesce(1)

    def lines(lf, rf):
        import pandas as pd

        head = lf if len(lf) else rf
        return pd.DataFrame({"line": [f"{head['k'].iloc[0]} {list(map(int, lf['a']))} {list(map(int, rf['b']))}"]})

    got = {r.line for r in udfs.cogroup_apply(left, right, "k", "at", "1 minute", lines, "line string").collect()}
    assert got == {f"{big} [{big + 1}] []", f"{big + 1} [{big + 3}] [{big + 5}]", "None [5] []", "0 [] [6]"}


def test_cogroup_function_of_plain_records_takes_many_small_groups(spark):
    """Each group once, rows without a key included; whole numbers beside nulls stay whole, and times keep their zone."""
    t0, big = dt.datetime(2020, 3, 2), 2**53 + 1
    key = F.when(F.col("id") > 2, F.col("id") % 50_000)
    left = spark.range(60_000).select(key.alias("k"), F.lit(t0).alias("at"), F.when(F.col("id") % 2 == 0, F.lit(big)).alias("a"))
    right = spark.createDataFrame([(None, t0, 1), (7, t0, 2), (99_999, t0, 3)], "k long, at timestamp, b int")

    def sizes(lefts, rights):
        head = (lefts or rights)[0]
        assert head["window_start"] == head["at"] == t0.replace(tzinfo=dt.UTC)
        yield {"k": head["k"], "a": [r["a"] for r in lefts], "b": [r["b"] for r in rights]}

    rows = udfs.cogroup_apply(left, right, "k", "at", "1 minute", sizes, "k long, a array<long>, b array<int>", frames=False).collect()
    got = {r.k: (sorted(r.a, key=str), r.b) for r in rows}
    assert len(rows) == len(got) == 50_002
    assert (got[None], got[7], got[99_999], got[20_000]) == (([big, big, None], [1]), ([None, None], [2]), ([], [3]), ([big], []))
