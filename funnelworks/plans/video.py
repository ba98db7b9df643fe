"""Video analytics: channel daily figures, top videos and per-video window totals.

Reports land as a header list plus positional rows per report page. A run is
one (channel, fetch time); each daily run re-reads a trailing 30-day window,
so windows overlap and later runs correct earlier ones. Rows are zipped with
their header names by position and typed; the latest run wins per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.numbers import decimal_from_text, whole_from_text
from funnelworks.functions.times import ISO_INSTANT_PATTERN, iso_date_prefix
from funnelworks.operators.latest import latest_per_key
from funnelworks.operators.store import store_for
from funnelworks.sources import read_landed


def run_reports(reports: DataFrame, kind: str) -> DataFrame:
    """Reports of one kind; a run holding two of that kind keeps the larger page id."""
    of_kind = reports.where(F.col("report") == kind)
    chosen = (
        of_kind.select("channel_id", "fetched_at", "report_page_id")
        .groupBy("channel_id", "fetched_at")
        .agg(F.max("report_page_id").alias("report_page_id"))
    )
    return of_kind.join(chosen.select("report_page_id"), "report_page_id", "left_semi")


def report_rows(reports: DataFrame, keep: list[str]) -> DataFrame:
    """One row per positional report row, with its header names as ``names``."""
    return reports.select(
        *keep,
        F.transform("column_headers", lambda h: h["name"]).alias("names"),
        F.posexplode("rows").alias("row_no", "values"),
    )


def value(name: str) -> Column:
    """The cell of an exploded report row under header ``name``; NULL when absent."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("values"), pos - 1))


_RUN = ["report_page_id", "channel_id", "fetched_at", "start_date", "end_date"]


def channel_daily(reports: DataFrame) -> DataFrame:
    """Per (channel, date), the latest run's daily views, watch time and net subscribers,
    with that run's impressions and click rate (0 when it has no row for the day)."""
    daily = report_rows(run_reports(reports, "channel_daily"), _RUN).select(
        "channel_id",
        "fetched_at",
        "report_page_id",
        "row_no",
        iso_date_prefix(value("day")).alias("date"),
        whole_from_text(value("views")).alias("views"),
        decimal_from_text(value("estimatedMinutesWatched"), 12, 1).alias("watch_time_min"),
        (
            F.coalesce(whole_from_text(value("subscribersGained")), F.lit(0))
            - F.coalesce(whole_from_text(value("subscribersLost")), F.lit(0))
        ).alias("subscribers"),
    ).where(F.col("date").isNotNull())
    latest = latest_per_key(daily, ["channel_id", "date"], ["fetched_at", "report_page_id", "row_no"])
    impressions = report_rows(run_reports(reports, "channel_impressions"), _RUN).where(
        F.array_contains("names", "day")
    ).select(
        "channel_id",
        "fetched_at",
        "row_no",
        iso_date_prefix(value("day")).alias("date"),
        whole_from_text(value("videoThumbnailImpressions")).alias("impressions"),
        (
            decimal_from_text(value("videoThumbnailImpressionsClickRate"), 38, 18) * F.lit(100)
        ).cast("decimal(6,2)").alias("ctr"),
    ).where(F.col("date").isNotNull())
    per_run_day = latest_per_key(impressions, ["channel_id", "fetched_at", "date"], ["row_no"]).drop("row_no")
    joined = latest.join(per_run_day, ["channel_id", "fetched_at", "date"], "left")
    return joined.select(
        "channel_id",
        "date",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("ctr", F.lit(0)).cast("decimal(6,2)").alias("ctr"),
        F.coalesce("watch_time_min", F.lit(0)).cast("decimal(12,1)").alias("watch_time_min"),
        F.col("subscribers").cast("bigint").alias("subscribers"),
    )


def channel_daily_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the runs' channel windows into the stored channel table; returns it.

    Merging the runs one by one in fetch order leaves, per (channel, date), the
    latest run that reported the day; the job merges that end state at once.
    """
    batch = channel_daily(read_landed(spark, base_dir, "video_reports"))
    stored = store_for(spark, warehouse).upsert(tables.CHANNEL_DAILY, batch)
    return stored.select(*tables.CHANNEL_DAILY.data_columns)


def video_metadata(items: DataFrame) -> DataFrame:
    """Each video's latest metadata fetch (ties: largest title), publish time parsed as UTC."""
    latest = latest_per_key(items, ["video_id"], ["fetched_at", "title"])
    published = F.col("published_at")
    return latest.select(
        "video_id",
        "title",
        F.when(published.rlike(ISO_INSTANT_PATTERN), published.try_cast("timestamp")).alias("published_at"),
    )


def _top_rows(reports: DataFrame) -> DataFrame:
    return report_rows(run_reports(reports, "top_videos"), _RUN).select(
        "channel_id",
        "fetched_at",
        "report_page_id",
        "row_no",
        value("video").alias("video_id"),
        whole_from_text(value("views")).alias("views"),
    ).where(F.col("video_id").isNotNull())


def top_videos(reports: DataFrame, items: DataFrame) -> DataFrame:
    """Each video's views from the latest run whose top list has it, with title and publish time."""
    latest = latest_per_key(_top_rows(reports), ["video_id"], ["fetched_at", "report_page_id", "row_no"])
    return latest.join(video_metadata(items), "video_id", "inner").select(
        "video_id",
        "channel_id",
        "title",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.lit(0).cast("bigint").alias("impressions"),
        F.lit(0).cast("decimal(6,2)").alias("ctr"),
        "published_at",
    )


def _video_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, base_dir, "video_reports"), read_landed(spark, base_dir, "video_items")


def top_videos_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-video rows computed from the landed reports below ``base_dir``."""
    return top_videos(*_video_inputs(spark, base_dir))


def top_videos_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge top videos into the stored video table; returns it."""
    batch = top_videos(*_video_inputs(spark, base_dir))
    stored = store_for(spark, warehouse).upsert(tables.TOP_VIDEOS, batch)
    return stored.select(*tables.TOP_VIDEOS.data_columns)


def video_window(reports: DataFrame, items: DataFrame) -> DataFrame:
    """Window totals per video dated at the window end; the later run wins per (channel, end date).

    Titles come from metadata only for videos in the same run's top list, else ''.
    """
    windows = run_reports(reports, "video_window")
    chosen = latest_per_key(
        windows.select("channel_id", "end_date", "fetched_at", "report_page_id"),
        ["channel_id", "end_date"],
        ["fetched_at", "report_page_id"],
    ).select("report_page_id")
    rows = report_rows(windows.join(chosen, "report_page_id", "left_semi"), _RUN).select(
        "channel_id",
        "fetched_at",
        "row_no",
        value("video").alias("video_id"),
        F.col("end_date").alias("date"),
        whole_from_text(value("views")).alias("views"),
        decimal_from_text(value("estimatedMinutesWatched"), 12, 1).alias("watch_time_min"),
        whole_from_text(value("likes")).alias("likes"),
        whole_from_text(value("comments")).alias("comments"),
        decimal_from_text(value("averageViewDuration"), 8, 1).alias("avg_view_duration"),
        decimal_from_text(value("averageViewPercentage"), 6, 2).alias("avg_view_pct"),
    ).where(F.col("video_id").isNotNull())
    rows = latest_per_key(rows, ["video_id", "date"], ["fetched_at", "row_no"])
    in_top = _top_rows(reports).select("channel_id", "fetched_at", "video_id").distinct()
    titled = in_top.join(video_metadata(items).select("video_id", "title"), "video_id")
    joined = rows.join(titled, ["channel_id", "fetched_at", "video_id"], "left")
    zero = F.lit(0)
    return joined.select(
        "video_id",
        "date",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("views", zero).cast("bigint").alias("views"),
        F.coalesce("watch_time_min", zero).cast("decimal(12,1)").alias("watch_time_min"),
        zero.cast("bigint").alias("impressions"),
        zero.cast("decimal(6,2)").alias("ctr"),
        F.coalesce("likes", zero).cast("bigint").alias("likes"),
        F.coalesce("comments", zero).cast("bigint").alias("comments"),
        F.coalesce("avg_view_duration", zero).cast("decimal(8,1)").alias("avg_view_duration"),
        F.coalesce("avg_view_pct", zero).cast("decimal(6,2)").alias("avg_view_pct"),
    )


def video_window_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video-window rows computed from the landed reports below ``base_dir``."""
    return video_window(*_video_inputs(spark, base_dir))


def video_window_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge per-video window totals into the stored video-window table; returns it."""
    batch = video_window(*_video_inputs(spark, base_dir))
    stored = store_for(spark, warehouse).upsert(tables.VIDEO_WINDOW, batch)
    return stored.select(*tables.VIDEO_WINDOW.data_columns)


def read_evolved(spark: SparkSession, root: str, spec=tables.VIDEO_WINDOW) -> DataFrame:
    """Read a stored table across schema changes: columns added later take their default."""
    return store_for(spark, root).read(spec).select(*spec.data_columns)


def video_leaderboard(top: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stored videos with the most views (ties: video id), ranked."""
    order = [F.col("views").desc(), F.col("video_id")]
    best = top.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int").alias("rank"),
        "video_id",
        "title",
        "views",
    )


def video_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most viewed stored videos."""
    return video_leaderboard(top_videos_rows(spark, base_dir))


def video_ctr_band(top: DataFrame) -> DataFrame:
    """Click-rate band (high at 5 and over, medium at 2 and over, else low) and a publish label like 'Feb 6'."""
    return top.select(
        "video_id",
        "ctr",
        F.when(F.col("ctr") >= 5, "high").when(F.col("ctr") >= 2, "medium").otherwise("low").alias("band"),
        F.date_format("published_at", "MMM d").alias("publish_label"),
    )


def video_ctr_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-rate bands of the stored videos."""
    return video_ctr_band(top_videos_rows(spark, base_dir))


def channel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel daily rows computed from the landed reports below ``base_dir``."""
    return channel_daily(read_landed(spark, base_dir, "video_reports"))


def first_channel(channel: DataFrame) -> DataFrame:
    """Rows of the channel with the smallest id (a one-row filter, broadcast)."""
    smallest = channel.agg(F.min("channel_id").alias("channel_id"))
    return channel.join(F.broadcast(smallest), "channel_id", "left_semi")


# -- reference SQL (DuckDB, landed tables as views) ---------------------------

CHANNEL_DAILY_SQL = """
WITH runs AS (
  SELECT MAX(report_page_id) AS report_page_id FROM video_reports GROUP BY channel_id, fetched_at, report
), rows AS (
  SELECT v.channel_id, v.fetched_at, v.report, v.report_page_id,
         list_transform(v.column_headers, lambda h: h.name) AS names,
         unnest(v.rows) AS vals, generate_subscripts(v.rows, 1) AS row_no
  FROM video_reports v JOIN runs USING (report_page_id)
), daily AS (
  SELECT channel_id, fetched_at, report_page_id, row_no,
         TRY_CAST(substr(vals[list_position(names, 'day')], 1, 10) AS DATE) AS date,
         CAST(trunc(TRY_CAST(vals[list_position(names, 'views')] AS DOUBLE)) AS BIGINT) AS views,
         TRY_CAST(vals[list_position(names, 'estimatedMinutesWatched')] AS DECIMAL(12,1)) AS watch_time_min,
         COALESCE(CAST(trunc(TRY_CAST(vals[list_position(names, 'subscribersGained')] AS DOUBLE)) AS BIGINT), 0)
           - COALESCE(CAST(trunc(TRY_CAST(vals[list_position(names, 'subscribersLost')] AS DOUBLE)) AS BIGINT), 0)
           AS subscribers
  FROM rows WHERE report = 'channel_daily'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, date
                                 ORDER BY fetched_at DESC, report_page_id DESC, row_no DESC) AS rn
    FROM daily WHERE date IS NOT NULL) WHERE rn = 1
), impressions AS (
  SELECT * FROM (
    SELECT channel_id, fetched_at, date, impressions, ctr,
           row_number() OVER (PARTITION BY channel_id, fetched_at, date ORDER BY row_no DESC) AS rn
    FROM (
      SELECT channel_id, fetched_at, row_no,
             TRY_CAST(substr(vals[list_position(names, 'day')], 1, 10) AS DATE) AS date,
             CAST(trunc(TRY_CAST(vals[list_position(names, 'videoThumbnailImpressions')] AS DOUBLE)) AS BIGINT)
               AS impressions,
             ROUND(TRY_CAST(vals[list_position(names, 'videoThumbnailImpressionsClickRate')] AS DECIMAL(38,18))
               * 100, 2) AS ctr
      FROM rows WHERE report = 'channel_impressions' AND list_contains(names, 'day'))
    WHERE date IS NOT NULL) WHERE rn = 1
)
SELECT l.channel_id, l.date, COALESCE(l.views, 0) AS views, COALESCE(i.impressions, 0) AS impressions,
       COALESCE(i.ctr, 0)::DECIMAL(6,2) AS ctr, COALESCE(l.watch_time_min, 0)::DECIMAL(12,1) AS watch_time_min,
       l.subscribers
FROM latest l LEFT JOIN impressions i
  ON i.channel_id = l.channel_id AND i.fetched_at = l.fetched_at AND i.date = l.date
"""
