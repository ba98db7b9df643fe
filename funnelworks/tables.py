"""Specs of the stored tables: columns, types, defaults, keys and partitions.

Counters are ``bigint`` with default 0, money and rates are decimals with the
declared scale (precision widened where sums can grow), and tables keyed by a
date are partitioned by it so a merge rewrites only the days it touches. Tables of
devices and users have no date in their key and lie in buckets of it instead.
"""

from __future__ import annotations

from funnelworks.operators.store import TableSpec

L = "bigint"
USER_BUCKETS = 32


def _counters(*names: str) -> tuple[tuple[str, str, object], ...]:
    return tuple((n, L, 0) for n in names)


EVENT_COUNTS = TableSpec(
    "firebase_events",
    (("date", "date", None), ("event_name", "string", None)) + _counters("event_count", "unique_users"),
    key=("date", "event_name"),
    partition_by="date",
)

USER_PROPERTY_COUNTS = TableSpec(
    "firebase_user_props",
    (("date", "date", None), ("property", "string", None), ("value", "string", None))
    + _counters("user_count"),
    key=("date", "property", "value"),
    partition_by="date",
)

BEHAVIOR_COUNTERS = (
    "total_sessions",
    "onboarding_events",
    "login_events",
    "otp_events",
    "health_profile_events",
    "today_tab_visits",
    "peak_flow_logs",
    "symptom_logs",
    "sleep_logs",
    "treatment_views",
    "progress_views",
)

USER_BEHAVIOR = TableSpec(
    "firebase_user_behavior",
    (
        ("user_pseudo_id", "string", None),
        ("city", "string", None),
        ("region", "string", None),
        ("country", "string", None),
        ("first_seen_date", "date", None),
        ("last_seen_date", "date", None),
    )
    + _counters("total_day_span", "days_actually_active", "total_events", "unique_features_used")
    + _counters(*BEHAVIOR_COUNTERS)
    + (("journey_stage", "string", None), ("current_status", "string", None)),
    key=("user_pseudo_id",),
    buckets=USER_BUCKETS,
)

DEVICE_SESSIONS = TableSpec(
    "device_sessions",
    (("user_pseudo_id", "string", None), ("session_start", "timestamp", None), ("session_end", "timestamp", None))
    + _counters("events", "screen_views", "distinct_events"),
    key=("user_pseudo_id", "session_start"),
    stamped=False,
    buckets=USER_BUCKETS,
)

JOURNEY_FLAGS = ("profile_about_you", "profile_symptoms", "profile_root_causes", "profile_medication")
JOURNEY_COUNTERS = (
    "inhalers",
    "medications",
    "supplements",
    "hd_food",
    "hd_hydration",
    "hd_sleep",
    "hd_activity",
    "hd_stress",
    "hi_symptoms",
    "hi_flareups",
    "hi_peak_flow",
    "hi_vitals",
    "hi_surveys",
    "mdric_meeps",
    "mdric_weekly",
    "mdric_monthly",
    "mdric_report",
    "mdric_memories",
)
JOURNEY_SESSION_TEXT = (
    "session_country",
    "city",
    "region",
    "auth_platform",
    "app_source",
    "device_type",
    "os_version",
    "app_version",
    "language",
    "device_country",
)

USER_JOURNEY = TableSpec(
    "firebase_user_journey",
    (("user_id", "string", None),)
    + tuple(
        (c, "timestamp", None)
        for c in ("signed_up_at", "first_log_at", "last_log_at", "last_meep_at", "last_login_at")
    )
    + tuple((c, "boolean", False) for c in JOURNEY_FLAGS)
    + (("has_session", "boolean", False),)
    + _counters(*JOURNEY_COUNTERS)
    + _counters("days_active", "total_logs")
    + tuple((c, "string", None) for c in JOURNEY_SESSION_TEXT)
    + (
        ("journey_stage", "string", None),
        ("current_status", "string", "inactive"),
        ("fetched_at", "timestamp", None),
    ),
    key=("user_id",),
    keeps_created=True,
    buckets=USER_BUCKETS,
)

STUDIO_TOTALS = TableSpec(
    "yt_totals",
    (("channel_id", "string", None), ("period", "string", None)) + _counters("engaged_views"),
    key=("channel_id", "period"),
)

STUDIO_CHART = TableSpec(
    "yt_chart_data",
    (
        ("channel_id", "string", None),
        ("period", "string", None),
        ("video_id", "string", None),
        ("video_title", "string", None),
        ("publish_time", "string", None),
        ("duration_seconds", L, None),
        ("engaged_views", L, 0),
    ),
    key=("channel_id", "period", "video_id"),
)

# Export statistics stay nullable: a blank cell is unknown, not zero.
STUDIO_VIDEO_STATS_COLUMNS = (
    ("video_id", "string"),
    ("video_title", "string"),
    ("publish_time", "string"),
    ("duration_seconds", L),
    ("engaged_views", L),
    ("avg_view_duration", "string"),
    ("avg_pct_viewed", "decimal(6,2)"),
    ("stayed_to_watch_pct", "decimal(6,2)"),
    ("unique_viewers", L),
    ("avg_views_per_viewer", "decimal(6,4)"),
    ("new_viewers", L),
    ("returning_viewers", L),
    ("casual_viewers", L),
    ("regular_viewers", L),
    ("subs_gained", L),
    ("likes", L),
    ("dislikes", L),
    ("likes_vs_dislikes_pct", "decimal(6,2)"),
    ("shares", L),
    ("comments_added", L),
    ("playlist_watch_time_hrs", "decimal(10,4)"),
    ("views_from_playlist", L),
    ("post_subscribers", L),
    ("views", L),
    ("watch_time_hours", "decimal(10,4)"),
    ("subscribers", L),
    ("impressions", L),
    ("impressions_ctr_pct", "decimal(6,2)"),
    ("channel_id", "string"),
)
STUDIO_VIDEO_STATS = TableSpec(
    "yt_video_stats",
    tuple((n, t, None) for n, t in STUDIO_VIDEO_STATS_COLUMNS),
    key=("channel_id", "video_id"),
)

META_PAGE_DAILY = TableSpec(
    "meta_page_daily",
    (("account_id", "string", None), ("date", "date", None))
    + _counters("reach", "impressions", "engaged_users", "page_views"),
    key=("account_id", "date"),
    partition_by="date",
)

POST_METRICS = (
    "impressions",
    "reach",
    "likes",
    "comments",
    "shares",
    "saves",
    "engagement",
    "clicks",
    "video_views",
    "video_view_time_ms",
    "video_complete_views",
    "reels_avg_watch_time_ms",
    "reels_total_watch_time_ms",
)
SOCIAL_POSTS = TableSpec(
    "meta_post_insights",
    (
        ("post_id", "string", None),
        ("date", "date", None),
        ("platform", "string", None),
        ("post_type", "string", None),
        ("message", "string", None),
    )
    + _counters(*POST_METRICS),
    key=("post_id",),
)

TIKTOK_ACCOUNT = TableSpec(
    "tiktok_account_daily",
    (("account_id", "string", None), ("date", "date", None))
    + _counters("followers", "total_likes", "video_count"),
    key=("account_id", "date"),
    partition_by="date",
)

TIKTOK_VIDEOS = TableSpec(
    "tiktok_video_insights",
    (("video_id", "string", None), ("date", "date", None), ("title", "string", None))
    + _counters("views", "likes", "comments", "shares", "play_count"),
    key=("video_id", "date"),
    partition_by="date",
)

CHANNEL_DAILY = TableSpec(
    "youtube_channel_daily",
    (
        ("channel_id", "string", None),
        ("date", "date", None),
        ("views", L, 0),
        ("impressions", L, 0),
        ("ctr", "decimal(6,2)", 0),
        ("watch_time_min", "decimal(12,1)", 0),
        ("subscribers", L, 0),
    ),
    key=("channel_id", "date"),
    partition_by="date",
)

TOP_VIDEOS = TableSpec(
    "youtube_videos",
    (
        ("video_id", "string", None),
        ("channel_id", "string", None),
        ("title", "string", None),
        ("views", L, 0),
        ("impressions", L, 0),
        ("ctr", "decimal(6,2)", 0),
        ("published_at", "timestamp", None),
    ),
    key=("video_id",),
)

VIDEO_WINDOW = TableSpec(
    "youtube_video_daily",
    (
        ("video_id", "string", None),
        ("date", "date", None),
        ("title", "string", None),
        ("views", L, 0),
        ("watch_time_min", "decimal(12,1)", 0),
        ("impressions", L, 0),
        ("ctr", "decimal(6,2)", 0),
        ("likes", L, 0),
        ("comments", L, 0),
        ("avg_view_duration", "decimal(8,1)", 0),
        ("avg_view_pct", "decimal(6,2)", 0),
    ),
    key=("video_id", "date"),
    partition_by="date",
)

STORE_DAILY = TableSpec(
    "app_store_daily",
    (("date", "date", None),)
    + _counters(
        "impressions", "impressions_unique", "page_views", "page_views_unique", "downloads", "redownloads"
    ),
    key=("date",),
    partition_by="date",
)

SEARCH_KEYWORDS = TableSpec(
    "apple_ads_keywords",
    (
        ("date", "date", None),
        ("keyword", "string", None),
        ("impressions", L, 0),
        ("taps", L, 0),
        ("installs", L, 0),
        ("spend", "decimal(10,2)", 0),
        ("cpt", "decimal(10,2)", 0),
    ),
    key=("date", "keyword"),
    partition_by="date",
)

GOOGLE_CAMPAIGNS = TableSpec(
    "google_ads_daily",
    (
        ("date", "date", None),
        ("campaign", "string", None),
        ("impressions", L, 0),
        ("clicks", L, 0),
        ("spend", "decimal(10,2)", 0),
        ("conversions", L, 0),
    ),
    key=("date", "campaign"),
    partition_by="date",
)

META_CAMPAIGNS = TableSpec(
    "meta_ads_daily",
    (
        ("date", "date", None),
        ("campaign", "string", None),
        ("impressions", L, 0),
        ("clicks", L, 0),
        ("spend", "decimal(10,2)", 0),
        ("reach", L, 0),
        ("cpm", "decimal(10,2)", 0),
    ),
    key=("date", "campaign"),
    partition_by="date",
)

REDDIT_CAMPAIGNS = TableSpec(
    "reddit_ads_daily",
    (
        ("date", "date", None),
        ("campaign_id", "string", None),
        ("campaign_name", "string", ""),
        ("impressions", L, 0),
        ("clicks", L, 0),
        ("spend_usd", "decimal(10,2)", 0),
        ("cpm", "decimal(10,4)", 0),
        ("cpc", "decimal(10,4)", 0),
    ),
    key=("date", "campaign_id"),
    partition_by="date",
)

CHANNEL_METRICS = TableSpec(
    "daily_channel_metrics",
    (
        ("date", "date", None),
        ("channel", "string", None),
        ("impressions", L, 0),
        ("clicks", L, 0),
        ("spend", "decimal(14,2)", 0),
        ("installs", L, None),
    ),
    key=("date", "channel"),
    partition_by="date",
)

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    (
        ("date", "date", None),
        ("store_impressions", "bigint", 0),
        ("store_page_views", "bigint", 0),
        ("store_downloads", "bigint", 0),
        ("yt_views", "bigint", 0),
        ("yt_impressions", "bigint", 0),
        ("yt_ctr", "decimal(6,2)", 0),
        ("sessions", "bigint", 0),
        ("meta_spend", "decimal(12,2)", 0),
        ("google_spend", "decimal(12,2)", 0),
    ),
    key=("date",),
    partition_by="date",
)
DASHBOARD_SERIES = TableSpec(
    "dashboard_series",
    (
        ("date", "date", None),
        ("store_impressions", "bigint", 0),
        ("store_page_views", "bigint", 0),
        ("store_downloads", "bigint", 0),
        ("sessions", "bigint", 0),
        ("active_devices", "bigint", 0),
        ("yt_views", "bigint", 0),
        ("impressions_scaled", "decimal(12,1)", 0),
    ),
    key=("date",),
    partition_by="date",
)

VIDEO_VIEWS_DAILY = TableSpec(
    "video_views_daily",
    (
        ("date", "date", None),
        ("views", L, 0),
        ("watch_time_min", "decimal(14,1)", 0),
        ("videos", L, 0),
    ),
    key=("date",),
    partition_by="date",
)
