"""Plan shape: built-in jobs stay in the JVM and scans read only the columns they need."""

from __future__ import annotations

import re

import pytest

from eventide.plans import actions, feed, members, payments, tokens

PYTHON_NODES = re.compile(r"MapInArrow|MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas")

# Jobs built only from Spark expressions: no Python anywhere in their plans.
JVM_ONLY = [
    feed.parse_user_behavior_json,
    feed.user_window_counts,
    feed.approx_distinct_users_per_window,
    feed.arrival_lag_quantiles,
    actions.keyed_window_sum,
    actions.late_drop_counts,
    actions.name_window_firings,
    actions.lateness_summary_per_hour,
    tokens.token_window_total,
    tokens.tokenize_commas,
    members.activity_profile_cogroup_job,
    members.cogroup_group_kinds,
    members.cogroup_matched_pairs,
    payments.card_payment_latest_by_id,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_builtin_jobs(spark, data_root, job):
    assert not PYTHON_NODES.search(_plan(job(spark, f"{data_root}/sf0.001")))


def test_scans_read_only_needed_columns(spark, data_root):
    base = f"{data_root}/sf0.001"
    plan = _plan(feed.user_window_counts(spark, base))
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert read == ["struct<value:binary>"]
    plan = _plan(payments.load_payments(spark, base).groupBy("id").count())
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<id:string>"]


def test_window_counts_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(actions.keyed_window_sum(spark, f"{data_root}/sf0.001"))
    assert "partial_sum" in plan or "partial_count" in plan
