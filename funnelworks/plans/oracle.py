"""Reference SQL of queries whose result plain SQL can state, over the landed tables.

Each statement reads the landed tables as views under their own names and
returns the same rows as the matching job; tests compare the two.
"""

from __future__ import annotations

from funnelworks.plans import ad_gate, ads, devices, events, landing, sessions, social, store_reports, video, views

STATEMENTS: dict[str, str] = {
    "event_counts_job": events.EVENT_COUNTS_SQL,
    "session_event_counts": events.SESSION_EVENT_COUNTS_SQL,
    "daily_sessions_devices": events.DAILY_SESSIONS_DEVICES_SQL,
    "latest_event_shard": events.LATEST_EVENT_SHARD_SQL,
    "user_property_counts_job": events.USER_PROPERTY_COUNTS_SQL,
    "user_behavior_job": events.USER_BEHAVIOR_SQL,
    "video_retention_curve": views.VIDEO_RETENTION_CURVE_SQL,
    "audience_age_bands": views.AUDIENCE_AGE_BANDS_SQL,
    "video_views_daily": views.VIDEO_VIEWS_DAILY_SQL,
    "country_user_breakdown": events.COUNTRY_USER_BREAKDOWN_SQL,
    "behavior_stage_funnel": events.BEHAVIOR_STAGE_FUNNEL_SQL,
    "signup_cohort_retention": events.SIGNUP_COHORT_RETENTION_SQL,
    "search_ads_keywords_job": ads.SEARCH_ADS_KEYWORDS_SQL,
    "google_ads_job": ads.GOOGLE_ADS_SQL,
    "meta_ads_job": ads.META_ADS_SQL,
    "reddit_ads_job": ads.REDDIT_ADS_SQL,
    "channel_daily_job": video.CHANNEL_DAILY_SQL,
    "store_header_layouts": store_reports.STORE_HEADER_LAYOUTS_SQL,
    "store_lines_quarantine": store_reports.STORE_LINES_QUARANTINE_SQL,
    "meta_page_job": social.META_PAGE_DAILY_SQL,
    "tiktok_account_job": social.TIKTOK_ACCOUNT_DAILY_SQL,
    "ad_merge_gate": ad_gate.AD_MERGE_GATE_SQL,
    "rolling_active_devices": devices.ROLLING_ACTIVE_DEVICES_SQL,
    "weekly_device_flow": devices.WEEKLY_DEVICE_FLOW_SQL,
    "store_lines_quarantine_summary": store_reports.STORE_LINES_QUARANTINE_SUMMARY_SQL,
    "device_sessions_job": sessions.DEVICE_SESSIONS_SQL,
    "onboarding_timing": devices.ONBOARDING_TIMING_SQL,
    "landing_gaps": landing.LANDING_GAPS_SQL,
}
