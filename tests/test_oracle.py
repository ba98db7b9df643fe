"""Queries against their reference SQL over the landed tables (regular and odd data)."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from funnelworks.plans import ads, devices, events, landing, oracle, sessions, social, store_reports, video, views

JOBS = {
    "event_counts_job": events.event_counts_job,
    "session_event_counts": events.session_event_counts,
    "daily_sessions_devices": events.daily_sessions_devices_job,
    "latest_event_shard": events.latest_event_shard_job,
    "user_property_counts_job": events.user_property_counts_job,
    "user_behavior_job": events.user_behavior_job,
    "video_retention_curve": views.video_retention_curve_job,
    "audience_age_bands": views.audience_age_bands_job,
    "video_views_daily": views.video_views_daily_job,
    "country_user_breakdown": events.country_user_breakdown_job,
    "behavior_stage_funnel": events.behavior_stage_funnel_job,
    "signup_cohort_retention": events.signup_cohort_retention_job,
    "search_ads_keywords_job": ads.search_ads_keywords_job,
    "google_ads_job": ads.google_ads_job,
    "meta_ads_job": ads.meta_ads_job,
    "reddit_ads_job": ads.reddit_ads_job,
    "channel_daily_job": video.channel_daily_job,
    "store_header_layouts": store_reports.store_header_layouts_job,
    "store_lines_quarantine": store_reports.store_lines_quarantine_job,
    "meta_page_job": social.meta_page_job,
    "tiktok_account_job": social.tiktok_account_job,
    "ad_merge_gate": ads.ad_merge_gate_job,
    "rolling_active_devices": devices.rolling_active_devices_job,
    "weekly_device_flow": devices.weekly_device_flow_job,
    "store_lines_quarantine_summary": store_reports.store_lines_quarantine_summary_job,
    "device_sessions_job": sessions.device_sessions_job,
    "onboarding_timing": devices.onboarding_timing_job,
    "landing_gaps": landing.landing_gaps_job,
}


@pytest.mark.parametrize("name", sorted(oracle.STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(JOBS[name](spark, base), oracle.STATEMENTS[name], base)
