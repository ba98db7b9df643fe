"""Runs for a date and for a range: windows, stored tables, and runs that stop half way."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelworks import tables
from funnelworks.operators.store import TableStore
from funnelworks.plans import ads, dashboard, target_run
from funnelworks.sources import read_landed
from funnelworks.sources.landed import landed_between

DAY = dt.date(2026, 3, 2)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_range_with_everything_landed_gives_the_daily_summary(spark, sf0001, scratch):
    found = target_run.backfill_range(spark, sf0001, "2025-01-01", "2027-01-01", scratch)
    assert _rows(found) == _rows(dashboard.daily_summary_job(spark, sf0001))


def test_a_range_counts_only_what_landed_in_it_and_resumes(spark, sf0001, scratch, monkeypatch):
    whole = _rows(target_run.backfill_range(spark, sf0001, "2026-02-01", "2026-02-28", f"{scratch}/whole"))
    assert whole and all(dt.date(2026, 2, 1) <= r[0] <= dt.date(2026, 2, 28) for r in whole)
    merge, merged = target_run.merge_step, []

    def stopping(store, step, stamp):
        if len(merged) == 3:
            raise RuntimeError("stopped")
        merged.append(step.job)
        return merge(store, step, stamp)

    monkeypatch.setattr(target_run, "merge_step", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        target_run.backfill_range(spark, sf0001, "2026-02-01", "2026-02-28", f"{scratch}/parts")

    def noting(store, step, stamp):
        merged.append(step.job)
        return merge(store, step, stamp)

    monkeypatch.setattr(target_run, "merge_step", noting)
    again = _rows(target_run.backfill_range(spark, sf0001, "2026-02-01", "2026-02-28", f"{scratch}/parts"))
    assert again == whole
    assert len(merged) == len(set(merged)) == 7
    # The run is complete, so the next one starts anew and changes nothing.
    assert _rows(target_run.backfill_range(spark, sf0001, "2026-02-01", "2026-02-28", f"{scratch}/parts")) == whole
    assert len(merged) == 14


def test_a_target_date_reads_its_windows_and_keeps_other_rows(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    old = spark.createDataFrame([(dt.date(2026, 1, 5), "kept", 7)], "date date, keyword string, impressions bigint")
    store.upsert(tables.SEARCH_KEYWORDS, old)
    first = _rows(target_run.target_date_run(spark, sf001, DAY, scratch))
    assert len(first) == 17
    pages = read_landed(spark, sf001, "ad_pages").where(f"report_date = date'{DAY}'")
    want = _rows(ads.search_ads_keywords(pages))
    stored = store.read(tables.SEARCH_KEYWORDS).select(*tables.SEARCH_KEYWORDS.data_columns)
    assert _rows(stored.where("keyword != 'kept'")) == want
    assert stored.where("keyword = 'kept'").first().impressions == 7
    found = {r[0]: r[1:] for r in first}
    assert found["search_ads_keywords_job"] == (len(want), DAY, DAY)
    # No community-site pages landed in these days; the job is skipped and the others still run.
    if not read_landed(spark, sf001, "ad_pages").where("source = 'reddit_ads'").count():
        assert found["reddit_ads_job"] == (0, None, None) and not store.exists(tables.REDDIT_CAMPAIGNS)


@pytest.mark.parametrize("name", ["ad_pages", "social_pages", "store_manifest", "video_reports", "app_events", "journey_users"])
def test_windows_reach_the_scan(spark, sf0001, name):
    plan = landed_between(spark, sf0001, name, DAY, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(" in plan and "GreaterThanOrEqual(" in plan
