"""Approximate aggregates against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eventide.plans import feed


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    approx = {r.window_start: (r.records, r.users_approx) for r in feed.approx_distinct_users_per_window(spark, base).collect()}
    valid = feed.valid_feed(spark, base)
    exact = (
        valid.groupBy(F.window("event_ts", "30 minutes").start.alias("ws"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        records, users = approx[r.ws]
        assert records == r.n
        assert abs(users - r.u) <= (0.05 * r.u if r.u >= 100 else 0)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lag_quantiles_within_one_percent(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    got = {r.day: r for r in feed.arrival_lag_quantiles(spark, base).collect()}
    valid = feed.valid_feed(spark, base).select(
        F.to_date("log_ts").alias("day"),
        ((F.unix_micros("log_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)).alias("lag"),
    )
    lags: dict = {}
    for r in valid.collect():
        lags.setdefault(r.day, []).append(r.lag)
    assert set(lags) == set(got)
    for day, values in lags.items():
        values.sort()
        n = len(values)
        assert got[day].records == n
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99"), (0.999, "q999")):
            exact = values[max(math.ceil(q * n), 1) - 1]
            assert abs(got[day][name] - exact) <= 0.01 * abs(exact) + 1e-9, (day, name)
