"""Approximate queries stay inside their error bounds against exact values."""

from __future__ import annotations

import pytest

from funnelworks.plans import events, views
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_daily_unique_users_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = dict(duck(base).sql(
        "SELECT strptime(event_date, '%Y%m%d')::DATE, COUNT(DISTINCT user_pseudo_id) "
        "FROM app_events WHERE shard_kind = 'final' GROUP BY 1"
    ).fetchall())
    got = {r.date: r.unique_users for r in events.approx_daily_unique_users(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_property_counts_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {(d, k, v): n for d, k, v, n in duck(base).sql(
        "SELECT strptime(event_date, '%Y%m%d')::DATE, p.key, p.value.string_value, COUNT(DISTINCT user_pseudo_id) "
        "FROM app_events, UNNEST(user_properties) AS t(p) "
        "WHERE shard_kind = 'final' AND p.value.string_value IS NOT NULL AND p.value.string_value <> '' "
        "GROUP BY 1, 2, 3"
    ).fetchall()}
    got = {(r.date, r.property, r.value): r.user_count for r in events.approx_user_property_counts(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_watch_time_quantiles_within_rank_bound(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    values = {}
    for vid, s in duck(base).sql(
        "SELECT video_id, watched_seconds FROM video_views WHERE watched_seconds IS NOT NULL"
    ).fetchall():
        values.setdefault(vid, []).append(s)
    got = {r.video_id: r for r in views.approx_watch_time_quantiles_job(spark, base).collect()}
    assert set(got) == set(values)
    for vid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[vid].views == n
        for q, p in ((0.5, got[vid].p50_s), (0.9, got[vid].p90_s)):
            lo = sum(1 for v in vals if v < p)
            hi = sum(1 for v in vals if v <= p) - 1
            target = q * n
            nearest = min(max(target, lo), hi)
            assert hi >= lo and abs(nearest - target) <= 0.01 * n + 1


def test_large_groups_use_the_sketch_and_small_groups_are_exact(spark):
    from pyspark.sql import functions as F

    # Made-up rows: group "big" has 20,000 distinct values, group "small" 15, each repeated.
    big = spark.range(40_000).select(F.lit("big").alias("g"), (F.col("id") % 20_000).cast("string").alias("v"))
    small = spark.range(45).select(F.lit("small").alias("g"), (F.col("id") % 15).cast("string").alias("v"))
    got = {r.g: r._n for r in events.approx_distinct(big.unionByName(small), ["g"], "v").collect()}
    assert got["small"] == 15.0
    assert abs(got["big"] - 20_000) <= 0.05 * 20_000
