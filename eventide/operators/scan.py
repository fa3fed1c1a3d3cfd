"""Running aggregates in one global order, without funnelling rows into one task.

An unpartitioned ``Window.orderBy`` moves every row into a single task. The
scan here keeps the work spread out in two levels:

1. The narrow input is checkpointed once; ``repartitionByRange`` then cuts
   it into ``n`` balanced, ordered buckets (sampled on the full order key,
   so one hot value cannot swamp a bucket), each sorted inside its task by
   Spark's external sort.
2. One Arrow pass per bucket computes the running value inside the bucket;
   the result is checkpointed so bucket ids stay fixed.
3. The per-bucket totals (``n`` rows, as many as the input has partitions)
   are scanned in order to give each
   bucket its carry-in, which is broadcast back and folded into every row.

Max and sum are supported; both are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import materialize

_BUCKET = "_scan_bucket"
_LOCAL_BEFORE = "_scan_local_before"
_LOCAL_THROUGH = "_scan_local_through"
_TOTAL = "_scan_total"
_CARRY = "_scan_carry"
_INT64_MIN = np.iinfo(np.int64).min


def _same_as_previous(batch: pa.RecordBatch, keys: list[str], last_key):
    """Boolean mask: row equals the row before it on ``keys`` (nulls equal)."""
    n = batch.num_rows
    same = np.ones(n, dtype=bool)
    if n == 0:
        return same
    for k in keys:
        arr = batch.column(k)
        if n > 1:
            cur, prev = arr.slice(1), arr.slice(0, n - 1)
            eq = pc.fill_null(pc.equal(cur, prev), False)
            both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
            same[1:] &= pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    first = tuple(batch.column(k)[0].as_py() for k in keys)
    same[0] = last_key is not None and first == last_key
    return same


def _scan_function(keys: list[str], value: str, how: str, distinct_order: bool):
    def scan(batches):
        state = _INT64_MIN if how == "max" else 0
        seen = 0
        last_key = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if distinct_order:
                dup = _same_as_previous(batch, keys, last_key)
                last_key = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
                if dup.any():
                    batch = batch.filter(pa.array(~dup))
                if batch.num_rows == 0:
                    continue
            col = batch.column(value)
            as_int = col.cast(pa.int64()) if pa.types.is_timestamp(col.type) else col.cast(pa.int64())
            valid = as_int.is_valid().to_numpy(zero_copy_only=False)
            if how == "max":
                filled = pc.fill_null(as_int, _INT64_MIN).to_numpy(zero_copy_only=False)
                through = np.maximum(np.maximum.accumulate(filled), state)
                before = np.empty_like(through)
                before[0] = state
                before[1:] = through[:-1]
                state = int(through[-1])
                through_mask = through == _INT64_MIN
                before_mask = before == _INT64_MIN
            else:
                filled = pc.fill_null(as_int, 0).to_numpy(zero_copy_only=False)
                through = np.cumsum(filled) + state
                before = through - filled
                state = int(through[-1])
                seen_through = np.cumsum(valid.astype(np.int64)) + seen
                seen_before = seen_through - valid
                seen = int(seen_through[-1])
                through_mask = seen_through == 0
                before_mask = seen_before == 0
            out_type = col.type
            through_arr = pa.array(through, mask=through_mask, type=pa.int64()).cast(out_type)
            before_arr = pa.array(before, mask=before_mask, type=pa.int64()).cast(out_type)
            cols = batch.columns + [before_arr, through_arr]
            names = batch.schema.names + [_LOCAL_BEFORE, _LOCAL_THROUGH]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return scan


def running_aggregate(
    df: DataFrame,
    order: list[str],
    value: str,
    how: str = "max",
    before: str | None = None,
    through: str | None = None,
    distinct_order: bool = False,
    num_buckets: int | None = None,
    checkpoint_input: bool = True,
) -> DataFrame:
    """Add running ``how`` (``max`` or ``sum``) of ``value`` in the order of ``order``.

    ``before`` names the aggregate over rows strictly earlier (null for the
    first row); ``through`` the aggregate over this row and all earlier ones.
    Order columns sort ascending with nulls first; strings compare by code
    point. With ``distinct_order`` rows that share the whole order key are
    copies of one record and only one is kept. ``num_buckets`` defaults to
    the input's partition count, so buckets keep their size as the input grows.
    Pass ``checkpoint_input=False`` for an input that is already
    materialized.
    """
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    order_exprs = [F.col(c).asc_nulls_first() for c in order]
    # Range partitioning samples its input in a separate pass; computing the
    # (narrow) input once keeps record parsing from running twice.
    source = materialize(df) if checkpoint_input else df
    # Spark sized the input's partitions from the data volume.
    n = num_buckets or max(1, source.rdd.getNumPartitions())
    ranged = (
        source.repartitionByRange(n, *order_exprs)
        .sortWithinPartitions(*order_exprs)
        .withColumn(_BUCKET, F.spark_partition_id())
    )
    vtype = df.schema[value].dataType
    if not isinstance(vtype, (T.TimestampType, T.LongType, T.IntegerType)):
        raise TypeError("running_aggregate needs a timestamp or integer value column")
    out_type = vtype if isinstance(vtype, T.TimestampType) else T.LongType()
    if isinstance(vtype, T.IntegerType):
        ranged = ranged.withColumn(value, F.col(value).cast("long"))
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField(_LOCAL_BEFORE, out_type, True), T.StructField(_LOCAL_THROUGH, out_type, True)]
    )
    local = materialize(ranged.mapInArrow(_scan_function(order, value, how, distinct_order), schema))

    agg = F.max if how == "max" else F.sum
    totals = local.groupBy(_BUCKET).agg(agg(value).alias(_TOTAL))
    carry = totals.select(
        _BUCKET,
        agg(_TOTAL).over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias(_CARRY),
    )
    joined = local.join(F.broadcast(carry), _BUCKET, "left")

    def combine(local_col: str):
        a, c = F.col(local_col), F.col(_CARRY)
        if how == "max":
            return F.greatest(a, c)
        return F.when(a.isNull() & c.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(c, F.lit(0)))

    out_cols = [F.col(c) for c in df.columns]
    if isinstance(vtype, T.IntegerType):
        out_cols = [F.col(c).cast("int").alias(c) if c == value else F.col(c) for c in df.columns]
    if before:
        out_cols.append(combine(_LOCAL_BEFORE).alias(before))
    if through:
        out_cols.append(combine(_LOCAL_THROUGH).alias(through))
    return joined.select(*out_cols)
