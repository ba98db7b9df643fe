"""Declared schemas of the landed inputs.

Inputs are never inferred: a declared schema pins the types, keeps column
pruning exact and makes a drifted file fail loudly instead of silently changing
a column's type. Schemas are DDL strings, so the package imports without a
running Spark session.
"""

from __future__ import annotations

APP_EVENTS = (
    "event_date string, event_timestamp bigint, event_name string, "
    "user_pseudo_id string, geo struct<city: string, region: string, country: string>, "
    "user_properties array<struct<key: string, value: struct<string_value: string, "
    "int_value: bigint, set_timestamp_micros: bigint>>>, "
    "shard_kind string, shard_date date"
)

STORE_MANIFEST = (
    "segment_path string, report_id string, report_name string, instance_id string, "
    "granularity string, processing_date date, position int"
)

STORE_LINES = "segment_path string, line_no int, line string"

AD_PAGES = (
    "page_id bigint, source string, account_id string, report_date date, "
    "fetched_at timestamp, page_no int, body string"
)

SOCIAL_PAGES = (
    "page_id bigint, source string, account_id string, object_id string, "
    "report_date date, fetched_at timestamp, body string"
)

VIDEO_REPORTS = (
    "report_page_id bigint, channel_id string, report string, start_date date, "
    "end_date date, fetched_at timestamp, "
    "column_headers array<struct<name: string, column_type: string, data_type: string>>, "
    "rows array<array<string>>"
)

VIDEO_ITEMS = (
    "video_id string, channel_id string, title string, published_at string, "
    "fetched_at timestamp"
)

STUDIO_EXPORTS = (
    "export_path string, channel_id string, file_name string, exported_at timestamp, "
    "content string"
)

JOURNEY_USERS = (
    "user_id string, fetched_at timestamp, "
    "timing struct<signed_up: string, first_log: string, last_log: string, last_meep: string>, "
    "profile_setup map<string, boolean>, treatments map<string, bigint>, "
    "health_determinants map<string, bigint>, health_indicators map<string, bigint>, "
    "mdric map<string, bigint>, "
    "session struct<last_login_at: string, has_session: boolean, session_country: string, "
    "city: string, region: string, auth_platform: string, app_source: string, "
    "device_type: string, os_version: string, app_version: string, language: string, "
    "device_country: string>"
)

VIDEO_VIEWS = (
    "view_id bigint, video_id string, viewed_at timestamp, watched_seconds double, "
    "viewer_age int"
)

LANDED = {
    "app_events": APP_EVENTS,
    "store_manifest": STORE_MANIFEST,
    "store_lines": STORE_LINES,
    "ad_pages": AD_PAGES,
    "social_pages": SOCIAL_PAGES,
    "video_reports": VIDEO_REPORTS,
    "video_items": VIDEO_ITEMS,
    "studio_exports": STUDIO_EXPORTS,
    "journey_users": JOURNEY_USERS,
    "video_views": VIDEO_VIEWS,
}
