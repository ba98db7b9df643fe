"""Plans: filters reach the scan, no Python in any plan, results independent of partitioning."""

from __future__ import annotations

import pytest

from tests.helpers import rows_of
from funnelworks.plans import ads, dashboard, events, journey, social, store_reports, studio, video, views
from funnelworks.sources import read_landed

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_window_filter_reaches_the_scan(spark, sf001):
    df = events.event_counts(read_landed(spark, sf001, "app_events"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(shard_kind), IsNotNull(shard_date), EqualTo(shard_kind,final)" in plan
    assert "GreaterThanOrEqual(shard_date,2026-03-02)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(events.latest_event_shard(read_landed(spark, sf001, "app_events")))
    assert "ReadSchema: struct<shard_kind:string,shard_date:date>" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: events.user_behavior(read_landed(s, d, "app_events")),
        lambda s, d: events.signup_cohort_retention(read_landed(s, d, "app_events")),
        lambda s, d: journey.journey_classify(read_landed(s, d, "journey_users")),
        lambda s, d: studio.studio_video_stats(read_landed(s, d, "studio_exports")),
        lambda s, d: views.approx_watch_time_quantiles(read_landed(s, d, "video_views")),
        lambda s, d: video.video_window(read_landed(s, d, "video_reports"), read_landed(s, d, "video_items")),
        lambda s, d: store_reports.read_store_rows(s, d),
        lambda s, d: ads.cost_per_install_by_channel(read_landed(s, d, "ad_pages")),
        lambda s, d: social.social_posts(read_landed(s, d, "social_pages")),
        lambda s, d: dashboard.daily_summary_job(s, d),
    ],
)
def test_no_python_in_plans(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            e = read_landed(spark, sf001, "app_events")
            return rows_of(events.user_behavior(e).collect()), rows_of(ads.top_keywords_per_campaign(read_landed(spark, sf001, "ad_pages")).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(3) == run(13)


def test_unique_users_never_exceed_events(spark, sf001):
    df = events.all_event_counts(read_landed(spark, sf001, "app_events"))
    assert df.where("unique_users > event_count or event_count < 1").count() == 0


def test_behavior_slack_bounds_the_scan_and_keeps_results(spark, sf001):
    e = read_landed(spark, sf001, "app_events")
    bounded = events.user_behavior(e, shard_slack_days=2)
    assert "GreaterThanOrEqual(shard_date,2026-02-27)" in _plan(bounded)
    assert rows_of(bounded.collect()) == rows_of(events.user_behavior(e).collect())


def test_day_table_scan_kinds(spark):
    import datetime as dt

    d1, d2, d3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    rows = [("20260301", 1, "e", "u", ("c", "r", "x"), [], kind, day) for kind, day in
            [("final", d1), ("final", d2), ("intraday", d2), ("intraday", d3)]]
    from funnelworks.sources.schemas import APP_EVENTS

    df = spark.createDataFrame(rows, APP_EVENTS)
    kinds = lambda kind, **kw: sorted((r.shard_kind, r.shard_date.day) for r in events.event_shard_scan(df, kind, **kw).collect())
    assert kinds("final") == [("final", 1), ("final", 2)]
    assert kinds("intraday", start=d3) == [("intraday", 3)]
    assert kinds("best") == [("final", 1), ("final", 2), ("intraday", 3)]
    assert kinds("best", start=d2, end=d2) == [("final", 2)]
