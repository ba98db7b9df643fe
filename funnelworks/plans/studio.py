"""Channel analytics CSV exports: totals, chart data and per-video statistics.

Each export is a folder of CSV files landed as one row per file. Exports
overlap in time, so for every key the latest export wins (ties: the largest
export path), and within one file the last record wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.numbers import decimal_from_text, strip_text, whole_from_text
from funnelworks.functions.text import blank_to_null
from funnelworks.operators.latest import latest_per_key
from funnelworks.operators.store import store_for
from funnelworks.sources import read_landed
from funnelworks.sources.delimited import cell, explode_csv

TOTALS_FILE = "Totals.csv"
CHART_FILE = "Chart data.csv"
TABLE_FILE = "Table data.csv"
TOTAL_ROW_ID = "_TOTAL_"

# Per-video export headers, in output column order, with each column's kind.
VIDEO_STATS_HEADERS = (
    ("Content", "video_id", "text"),
    ("Video title", "video_title", "text"),
    ("Video publish time", "publish_time", "text"),
    ("Duration", "duration_seconds", "int"),
    ("Engaged views", "engaged_views", "int"),
    ("Average view duration", "avg_view_duration", "text"),
    ("Average percentage viewed (%)", "avg_pct_viewed", "decimal(6,2)"),
    ("Stayed to watch (%)", "stayed_to_watch_pct", "decimal(6,2)"),
    ("Unique viewers", "unique_viewers", "int"),
    ("Average views per viewer", "avg_views_per_viewer", "decimal(6,4)"),
    ("New viewers", "new_viewers", "int"),
    ("Returning viewers", "returning_viewers", "int"),
    ("Casual viewers", "casual_viewers", "int"),
    ("Regular viewers", "regular_viewers", "int"),
    ("Subscribers gained", "subs_gained", "int"),
    ("Likes", "likes", "int"),
    ("Dislikes", "dislikes", "int"),
    ("Likes (vs dislikes) (%)", "likes_vs_dislikes_pct", "decimal(6,2)"),
    ("Shares", "shares", "int"),
    ("Comments added", "comments_added", "int"),
    ("Playlist watch time (hours)", "playlist_watch_time_hrs", "decimal(10,4)"),
    ("Views from playlist", "views_from_playlist", "int"),
    ("Post subscribers", "post_subscribers", "int"),
    ("Views", "views", "int"),
    ("Watch time (hours)", "watch_time_hours", "decimal(10,4)"),
    ("Subscribers", "subscribers", "int"),
    ("Impressions", "impressions", "int"),
    ("Impressions click-through rate (%)", "impressions_ctr_pct", "decimal(6,2)"),
)

_KEEP = ["export_path", "channel_id", "exported_at"]
_ORDER = ["exported_at", "export_path", "record_no"]


def _records(exports: DataFrame, file_name: str) -> DataFrame:
    files = exports.where(F.col("file_name") == file_name)
    return explode_csv(files, "content", _KEEP)


def studio_totals(exports: DataFrame) -> DataFrame:
    """Engaged views per channel and period from the totals files."""
    rows = _records(exports, TOTALS_FILE).select(
        *_KEEP,
        "record_no",
        strip_text(cell("Date")).alias("period"),
        F.coalesce(whole_from_text(cell("Engaged views")), F.lit(0)).alias("engaged_views"),
    ).where(F.col("period").isNotNull() & (F.col("period") != ""))
    latest = latest_per_key(rows, ["channel_id", "period"], _ORDER)
    return latest.select("channel_id", "period", "engaged_views")


def studio_chart(exports: DataFrame) -> DataFrame:
    """Engaged views per channel, period and video from the chart files."""
    rows = _records(exports, CHART_FILE).select(
        *_KEEP,
        "record_no",
        F.coalesce(strip_text(cell("Date")), F.lit("")).alias("period"),
        strip_text(cell("Content")).alias("video_id"),
        blank_to_null(cell("Video title")).alias("video_title"),
        blank_to_null(cell("Video publish time")).alias("publish_time"),
        whole_from_text(cell("Duration")).alias("duration_seconds"),
        F.coalesce(whole_from_text(cell("Engaged views")), F.lit(0)).alias("engaged_views"),
    ).where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    latest = latest_per_key(rows, ["channel_id", "period", "video_id"], _ORDER)
    return latest.select(*tables.STUDIO_CHART.data_columns)


def _typed(raw: F.Column, kind: str) -> F.Column:
    if kind == "text":
        return blank_to_null(raw)
    if kind == "int":
        return whole_from_text(raw)
    precision, scale = kind[len("decimal(") : -1].split(",")
    return decimal_from_text(raw, int(precision), int(scale))


def studio_video_stats(exports: DataFrame) -> DataFrame:
    """Typed, nullable per-video export statistics; the blank-Content row is the channel total."""
    # Pick the latest raw record per video first and type its cells after the
    # aggregation, which keeps each generated code stage small.
    raw = [cell(h).alias(name) for h, name, _ in VIDEO_STATS_HEADERS if name != "video_id"]
    rows = _records(exports, TABLE_FILE).select(
        *_KEEP,
        "record_no",
        F.coalesce(blank_to_null(cell("Content")), F.lit(TOTAL_ROW_ID)).alias("video_id"),
        *raw,
    )
    latest = latest_per_key(rows, ["channel_id", "video_id"], _ORDER)
    typed = [
        (F.col(name) if name == "video_id" else _typed(F.col(name), kind)).alias(name)
        for _, name, kind in VIDEO_STATS_HEADERS
    ]
    return latest.select(*typed, "channel_id").select(*tables.STUDIO_VIDEO_STATS.data_columns)


def studio_totals_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge export totals into the stored totals table; returns it."""
    batch = studio_totals(read_landed(spark, base_dir, "studio_exports"))
    stored = store_for(spark, warehouse).upsert(tables.STUDIO_TOTALS, batch)
    return stored.select(*tables.STUDIO_TOTALS.data_columns)


def studio_chart_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge export chart rows into the stored chart table; returns it."""
    batch = studio_chart(read_landed(spark, base_dir, "studio_exports"))
    stored = store_for(spark, warehouse).upsert(tables.STUDIO_CHART, batch)
    return stored.select(*tables.STUDIO_CHART.data_columns)


def studio_video_stats_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge per-video export statistics into the stored statistics table; returns it."""
    batch = studio_video_stats(read_landed(spark, base_dir, "studio_exports"))
    stored = store_for(spark, warehouse).upsert(tables.STUDIO_VIDEO_STATS, batch)
    return stored.select(*tables.STUDIO_VIDEO_STATS.data_columns)
