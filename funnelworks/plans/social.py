"""Social platforms: page insights, post and media insights, short-video snapshots.

Each daily run re-lists recent posts and re-fetches their lifetime insights, so
a post appears on many days with growing totals; the latest fetch wins (ties:
the largest page id). Insight metrics are read straight from each page's
``data`` array with higher-order functions (the last item of a name wins), so
pivoting a page's metrics needs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.numbers import whole_from_text
from funnelworks.functions.text import cut, first_present
from funnelworks.functions.times import as_date, iso_date_prefix
from funnelworks.operators.latest import latest_per_key
from funnelworks.operators.store import store_for
from funnelworks.sources import read_landed

_METRICS_BODY = "data array<struct<name: string, value: string, values: array<struct<value: string>>>>"
_FB_POSTS_BODY = (
    "data array<struct<id: string, message: string, story: string, created_time: string, "
    "attachments: struct<data: array<struct<type: string>>>>>"
)
_IG_MEDIA_BODY = (
    "data array<struct<id: string, caption: string, media_type: string, timestamp: string, "
    "like_count: string, comments_count: string>>"
)
_TIKTOK_COUNTERS = "view_count: string, like_count: string, comment_count: string, share_count: string, play_count: string"
_TIKTOK_PROFILE_BODY = "data struct<user: struct<follower_count: string, likes_count: string, video_count: string>>"
_TIKTOK_VIDEOS_BODY = (
    f"data struct<videos: array<struct<id: string, title: string, video_description: string, "
    f"{_TIKTOK_COUNTERS}, statistics: struct<{_TIKTOK_COUNTERS}>>>>"
)

# Page metrics: vendor name -> column.
PAGE_METRICS = (
    ("page_media_view", "impressions"),
    ("page_total_media_view_unique", "reach"),
    ("page_post_engagements", "engaged_users"),
    ("page_views_total", "page_views"),
)
# Page-post metrics: vendor name -> column; the last three count for videos only.
FB_POST_METRICS = (
    ("post_impressions", "impressions"),
    ("post_reach", "reach"),
    ("post_shares", "shares"),
    ("post_clicks", "clicks"),
    ("post_engaged_users", "engagement"),
)
FB_VIDEO_METRICS = (
    ("post_video_views", "video_views"),
    ("post_video_view_time", "video_view_time_ms"),
    ("post_video_complete_video_views", "video_complete_views"),
)
FB_REACTIONS = "post_reactions_by_type_total"
# Media types whose reels watch times count.
REEL_TYPES = ("video", "reel", "reels")
POST_TEXT_LIMIT = 200

FB_COLUMNS = (
    "post_id", "date", "platform", "post_type", "message", "impressions", "reach", "likes", "comments",
    "shares", "saves", "engagement", "clicks", "video_views", "video_view_time_ms", "video_complete_views",
)
IG_COLUMNS = (
    "post_id", "date", "platform", "post_type", "message", "impressions", "reach", "likes", "comments",
    "shares", "saves", "engagement", "video_views", "reels_avg_watch_time_ms", "reels_total_watch_time_ms",
)


def latest_pages(pages: DataFrame, source: str, key: list[str]) -> DataFrame:
    """Per ``key``, the page of ``source`` with the latest fetch (ties: largest page id)."""
    of_source = pages.where(F.col("source") == source)
    chosen = latest_per_key(
        of_source.select(*key, "fetched_at", "page_id"), key, ["fetched_at", "page_id"]
    ).select("page_id")
    return of_source.join(chosen, "page_id", "left_semi")


def metric_raw(metrics: Column, name: str, values_only: bool = False) -> Column:
    """Raw value text of the last metric item called ``name``: ``value``, else ``values[0].value``."""
    last = F.try_element_at(F.filter(metrics, lambda m: m["name"] == name), F.lit(-1))
    first_value = F.get(last["values"], 0)["value"]
    return first_value if values_only else F.coalesce(last["value"], first_value)


def metric(metrics: Column, name: str, values_only: bool = False) -> Column:
    """A metric as a whole number, NULL when absent."""
    return whole_from_text(metric_raw(metrics, name, values_only))


def reaction_total(raw: Column) -> Column:
    """Sum of a reaction-count object's values (or the number itself)."""
    counts = F.from_json(raw, "map<string,string>")
    total = F.aggregate(
        F.map_values(counts),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(whole_from_text(x), F.lit(0).cast("bigint")),
    )
    return F.when(F.trim(raw).startswith("{"), total).otherwise(whole_from_text(raw))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


# -- page insights -------------------------------------------------------------


def meta_page_daily(pages: DataFrame) -> DataFrame:
    """Daily page reach, impressions, engagement and views; an empty response gives no row."""
    chosen = latest_pages(pages, "facebook_page_insights", ["account_id", "report_date"])
    parsed = chosen.select("account_id", "report_date", F.from_json("body", _METRICS_BODY)["data"].alias("m"))
    return parsed.where(F.size("m") > 0).select(
        "account_id",
        F.col("report_date").alias("date"),
        *[_zero(metric(F.col("m"), name, values_only=True)).alias(col) for name, col in PAGE_METRICS],
    ).select(*tables.META_PAGE_DAILY.data_columns)


def meta_page_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge daily page insights into the stored page table; returns it."""
    batch = meta_page_daily(read_landed(spark, base_dir, "social_pages"))
    stored = store_for(spark, warehouse).upsert(tables.META_PAGE_DAILY, batch)
    return stored.select(*tables.META_PAGE_DAILY.data_columns)


# -- posts ---------------------------------------------------------------------


def _latest_items(pages: DataFrame, source: str, body: str) -> DataFrame:
    items = pages.where(F.col("source") == source).select(
        "page_id", "fetched_at", F.explode(F.from_json("body", body)["data"]).alias("item")
    )
    items = items.select("page_id", "fetched_at", F.col("item.id").alias("post_id"), "item")
    return latest_per_key(items, ["post_id"], ["fetched_at", "page_id"])


def _latest_insights(pages: DataFrame, source: str) -> DataFrame:
    chosen = latest_pages(pages, source, ["object_id"])
    return chosen.select(
        F.col("object_id").alias("post_id"), F.from_json("body", _METRICS_BODY)["data"].alias("m")
    )


def post_type(attachments: Column) -> Column:
    """From the first attachment's type: video, else photo, else status."""
    t = F.get(attachments, 0)["type"]
    return F.when(t.contains("video"), "video").when(t.contains("photo"), "photo").otherwise("status")


def facebook_post_insights(pages: DataFrame) -> DataFrame:
    """Latest lifetime metrics of each page post with its type and text."""
    posts = _latest_items(pages, "facebook_posts", _FB_POSTS_BODY)
    insights = _latest_insights(pages, "facebook_post_insights")
    joined = posts.join(insights, "post_id", "left")
    i, m = F.col("item"), F.col("m")
    kind = post_type(i["attachments"]["data"])
    is_video = kind == "video"
    cols = [
        "post_id",
        iso_date_prefix(i["created_time"]).alias("date"),
        F.lit("facebook").alias("platform"),
        kind.alias("post_type"),
        cut(F.coalesce(first_present(i["message"], i["story"]), F.lit("")), POST_TEXT_LIMIT).alias("message"),
    ]
    metrics = {col: _zero(metric(m, name, values_only=True)) for name, col in FB_POST_METRICS}
    for name, col in FB_VIDEO_METRICS:
        metrics[col] = F.when(is_video, _zero(metric(m, name, values_only=True))).otherwise(F.lit(0).cast("bigint"))
    metrics["likes"] = _zero(reaction_total(metric_raw(m, FB_REACTIONS, values_only=True)))
    metrics["comments"] = F.lit(0).cast("bigint")
    metrics["saves"] = F.lit(0).cast("bigint")
    return joined.select(*cols, *[metrics[c].alias(c) for c in FB_COLUMNS[5:]])


def instagram_media_insights(pages: DataFrame) -> DataFrame:
    """Latest lifetime metrics of each photo-sharing post, insights overriding the media's own counts."""
    media = _latest_items(pages, "instagram_media", _IG_MEDIA_BODY)
    insights = _latest_insights(pages, "instagram_media_insights")
    joined = media.join(insights, "post_id", "left")
    i, m = F.col("item"), F.col("m")
    kind = F.coalesce(F.lower(i["media_type"]), F.lit("image"))
    reels = kind.isin(list(REEL_TYPES))
    likes = F.coalesce(metric(m, "likes"), _zero(whole_from_text(i["like_count"])))
    comments = F.coalesce(metric(m, "comments"), _zero(whole_from_text(i["comments_count"])))
    shares, saves = _zero(metric(m, "shares")), _zero(metric(m, "saved"))
    engagement = _zero(metric(m, "total_interactions"))
    views = _zero(metric(m, "views"))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "post_id",
        iso_date_prefix(i["timestamp"]).alias("date"),
        F.lit("instagram").alias("platform"),
        kind.alias("post_type"),
        cut(F.coalesce(i["caption"], F.lit("")), POST_TEXT_LIMIT).alias("message"),
        views.alias("impressions"),
        _zero(metric(m, "reach")).alias("reach"),
        likes.alias("likes"),
        comments.alias("comments"),
        shares.alias("shares"),
        saves.alias("saves"),
        F.when(engagement == 0, likes + comments + shares + saves).otherwise(engagement).alias("engagement"),
        views.alias("video_views"),
        F.when(reels, _zero(metric(m, "ig_reels_avg_watch_time"))).otherwise(zero).alias("reels_avg_watch_time_ms"),
        F.when(reels, _zero(metric(m, "ig_reels_video_view_total_time"))).otherwise(zero).alias(
            "reels_total_watch_time_ms"
        ),
    )


def social_posts(pages: DataFrame, target_date=None, window_days: int = 30) -> DataFrame:
    """Both platforms' posts in the post-insights table's 18 columns.

    With ``target_date``, only posts dated from ``target_date - window_days``
    on are refreshed, as a daily run re-lists them.
    """
    zero = F.lit(0).cast("bigint")
    fb = facebook_post_insights(pages).select(
        *FB_COLUMNS, zero.alias("reels_avg_watch_time_ms"), zero.alias("reels_total_watch_time_ms")
    )
    ig = instagram_media_insights(pages).select(
        *IG_COLUMNS, zero.alias("clicks"), zero.alias("video_view_time_ms"), zero.alias("video_complete_views")
    )
    posts = fb.unionByName(ig).select(*tables.SOCIAL_POSTS.data_columns)
    if target_date is not None:
        start = as_date(target_date) - dt.timedelta(days=window_days)
        posts = posts.where(F.col("date") >= F.lit(start))
    return posts


def content_type_performance(pages: DataFrame) -> DataFrame:
    """Posts, reach and engagement per platform and post type, each post with its lifetime totals.

    The engagement rate is that of the sums, and NULL when nobody was reached.
    """
    columns = ["platform", "post_type", "impressions", "reach", "engagement"]
    posts = facebook_post_insights(pages).select(columns).unionByName(instagram_media_insights(pages).select(columns))
    sums = posts.groupBy("platform", "post_type").agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(c).alias(c) for c in columns[2:]]
    )
    return sums.select(
        "platform", "post_type", "posts", "impressions", "reach", "engagement",
        F.when(F.col("reach") != 0, 100 * F.col("engagement") / F.col("reach")).alias("engagement_pct"),
        (F.col("engagement") / F.col("posts")).alias("engagement_per_post"),
    )


def content_type_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which kinds of post reach and engage people."""
    return content_type_performance(read_landed(spark, base_dir, "social_pages"))


def social_posts_job(
    spark: SparkSession, base_dir: str, target_date=None, window_days: int = 30, warehouse: str | None = None
) -> DataFrame:
    """Merge both platforms' post metrics into the stored post-insights table; returns it."""
    batch = social_posts(read_landed(spark, base_dir, "social_pages"), target_date, window_days)
    stored = store_for(spark, warehouse).upsert(tables.SOCIAL_POSTS, batch)
    return stored.select(*tables.SOCIAL_POSTS.data_columns)


def facebook_post_insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest metrics of each page post."""
    return facebook_post_insights(read_landed(spark, base_dir, "social_pages"))


def instagram_media_insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest metrics of each photo-sharing post."""
    return instagram_media_insights(read_landed(spark, base_dir, "social_pages"))


# -- short video -----------------------------------------------------------------


def tiktok_account_daily(pages: DataFrame) -> DataFrame:
    """Daily account snapshot: followers, total likes, video count (cumulative, never summed)."""
    chosen = latest_pages(pages, "tiktok_profile", ["account_id", "report_date"])
    user = F.from_json("body", _TIKTOK_PROFILE_BODY)["data"]["user"]
    return chosen.select(
        "account_id",
        F.col("report_date").alias("date"),
        _zero(whole_from_text(user["follower_count"])).alias("followers"),
        _zero(whole_from_text(user["likes_count"])).alias("total_likes"),
        _zero(whole_from_text(user["video_count"])).alias("video_count"),
    )


def tiktok_account_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge account snapshots into the stored account table; returns it."""
    batch = tiktok_account_daily(read_landed(spark, base_dir, "social_pages"))
    stored = store_for(spark, warehouse).upsert(tables.TIKTOK_ACCOUNT, batch)
    return stored.select(*tables.TIKTOK_ACCOUNT.data_columns)


def tiktok_videos(pages: DataFrame) -> DataFrame:
    """Each video's cumulative counters per run day, from ``statistics`` when there."""
    chosen = latest_pages(pages, "tiktok_videos", ["account_id", "report_date"])
    items = chosen.select(
        "page_id",
        "fetched_at",
        "report_date",
        F.posexplode(F.from_json("body", _TIKTOK_VIDEOS_BODY)["data"]["videos"]).alias("pos", "v"),
    )
    v = F.col("v")

    def counter(name: str) -> Column:
        return _zero(whole_from_text(F.coalesce(v["statistics"][name], v[name])))

    rows = items.select(
        "page_id",
        "fetched_at",
        "pos",
        v["id"].alias("video_id"),
        F.col("report_date").alias("date"),
        cut(F.coalesce(first_present(v["title"], v["video_description"]), F.lit("")), POST_TEXT_LIMIT).alias("title"),
        counter("view_count").alias("views"),
        counter("like_count").alias("likes"),
        counter("comment_count").alias("comments"),
        counter("share_count").alias("shares"),
        counter("play_count").alias("play_count"),
    )
    latest = latest_per_key(rows, ["video_id", "date"], ["fetched_at", "page_id", "pos"])
    return latest.select(*tables.TIKTOK_VIDEOS.data_columns)


def tiktok_videos_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge short-video snapshots into the stored video table; returns it."""
    batch = tiktok_videos(read_landed(spark, base_dir, "social_pages"))
    stored = store_for(spark, warehouse).upsert(tables.TIKTOK_VIDEOS, batch)
    return stored.select(*tables.TIKTOK_VIDEOS.data_columns)


def tiktok_daily_deltas(snapshots: DataFrame) -> DataFrame:
    """Changes since each video's previous snapshot (NULL for the first; negatives kept).

    The window is per video, whose snapshots are bounded by the number of run days.
    """
    w = Window.partitionBy("video_id").orderBy("date")
    return snapshots.select(
        "video_id",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("views") - F.lag("views").over(w)).alias("views_delta"),
        (F.col("likes") - F.lag("likes").over(w)).alias("likes_delta"),
        (F.col("play_count") - F.lag("play_count").over(w)).alias("play_delta"),
    )


def tiktok_daily_deltas_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily changes of the short-video counters."""
    return tiktok_daily_deltas(tiktok_videos(read_landed(spark, base_dir, "social_pages")))


# -- reference SQL (DuckDB, landed tables as views) ---------------------------

_LATEST_SOCIAL_PAGE_SQL = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, report_date ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM social_pages WHERE source = '{source}') WHERE rn = 1
)"""


def _page_metric_sql(name: str, column: str) -> str:
    return (
        f"COALESCE(arg_max(CAST(trunc(TRY_CAST(json_extract_string(it, '$.values[0].value') AS DOUBLE)) AS BIGINT), i) "
        f"FILTER (WHERE json_extract_string(it, '$.name') = '{name}'), 0)::BIGINT AS {column}"
    )


META_PAGE_DAILY_SQL = f"""
WITH {_LATEST_SOCIAL_PAGE_SQL.format(source="facebook_page_insights")},
arrays AS (SELECT account_id, report_date, CAST(json_extract(body, '$.data') AS JSON[]) AS arr FROM cur),
items AS (
  SELECT account_id, report_date, unnest(arr) AS it, generate_subscripts(arr, 1) AS i
  FROM arrays WHERE len(arr) > 0
)
SELECT account_id, report_date AS date,
       {_page_metric_sql("page_total_media_view_unique", "reach")},
       {_page_metric_sql("page_media_view", "impressions")},
       {_page_metric_sql("page_post_engagements", "engaged_users")},
       {_page_metric_sql("page_views_total", "page_views")}
FROM items GROUP BY 1, 2
"""

TIKTOK_ACCOUNT_DAILY_SQL = f"""
WITH {_LATEST_SOCIAL_PAGE_SQL.format(source="tiktok_profile")}
SELECT account_id, report_date AS date,
       COALESCE(CAST(trunc(TRY_CAST(json_extract_string(body, '$.data.user.follower_count') AS DOUBLE)) AS BIGINT), 0)
         AS followers,
       COALESCE(CAST(trunc(TRY_CAST(json_extract_string(body, '$.data.user.likes_count') AS DOUBLE)) AS BIGINT), 0)
         AS total_likes,
       COALESCE(CAST(trunc(TRY_CAST(json_extract_string(body, '$.data.user.video_count') AS DOUBLE)) AS BIGINT), 0)
         AS video_count
FROM cur
"""
