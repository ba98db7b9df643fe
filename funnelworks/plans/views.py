"""Audience reports from the view-level watch log: retention, age bands, watch-time quantiles.

All three are single grouped aggregates with map-side partial aggregation, so
an evergreen video holding a large share of views costs one partial row per map
task; the checkpoint and band lists are small fixed parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.sources import read_landed

# Seconds into a video at which retention is measured.
RETENTION_CHECKPOINTS = (0, 10, 30, 60, 120, 300, 600)

# Viewer age bands, inclusive: (label, lowest age, highest age or None for open-ended).
AGE_BANDS = (
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
)


def video_retention_curve(views: DataFrame, checkpoints: Sequence[int] = RETENTION_CHECKPOINTS) -> DataFrame:
    """Per video and checkpoint t: counted views and the percentage still watching at t."""
    counted = views.where(F.col("watched_seconds").isNotNull())
    per_video = counted.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("views"),
        *[
            F.count_if(F.col("watched_seconds") >= t).alias(f"_at_{i}")
            for i, t in enumerate(checkpoints)
        ],
    )
    points = F.array(
        *[
            F.struct(F.lit(t).cast("int").alias("checkpoint_s"), F.col(f"_at_{i}").alias("_n"))
            for i, t in enumerate(checkpoints)
        ]
    )
    return per_video.select("video_id", "views", F.inline(points)).select(
        "video_id",
        "checkpoint_s",
        "views",
        (F.lit(100.0) * F.col("_n") / F.col("views")).alias("pct_watching"),
    )


def video_retention_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention curve of every video in the watch log."""
    return video_retention_curve(read_landed(spark, base_dir, "video_views"))


def _band(age: F.Column) -> F.Column:
    band = F.lit(None).cast("string")
    for label, low, high in reversed(AGE_BANDS):
        cond = age >= low if high is None else age.between(low, high)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return band


def audience_age_bands(views: DataFrame) -> DataFrame:
    """Views per viewer age band and each band's share; all bands, unknown or under-18 ages left out."""
    spark = views.sparkSession
    banded = (
        views.where(F.col("viewer_age").isNotNull() & (F.col("viewer_age") >= 18))
        .groupBy(_band(F.col("viewer_age")).alias("age_band"))
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    bands = spark.createDataFrame([(i, b[0]) for i, b in enumerate(AGE_BANDS)], "_order int, age_band string")
    joined = bands.join(F.broadcast(banded), "age_band", "left").select(
        "_order", "age_band", F.coalesce("_views", F.lit(0)).cast("bigint").alias("views")
    )
    total = F.sum("views").over(Window.partitionBy(F.lit(1)))
    return joined.select(
        "_order",
        "age_band",
        "views",
        F.when(total > 0, F.lit(100.0) * F.col("views") / total).otherwise(F.lit(0.0)).alias("pct"),
    ).orderBy("_order").drop("_order")


def audience_age_bands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age-band split of all views in the watch log."""
    return audience_age_bands(read_landed(spark, base_dir, "video_views"))


def approx_watch_time_quantiles(views: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile watch time per video (rank error 1/accuracy)."""
    q = (
        views.where(F.col("watched_seconds").isNotNull())
        .groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.percentile_approx("watched_seconds", [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return q.select(
        "video_id",
        "views",
        F.col("_q")[0].cast("double").alias("p50_s"),
        F.col("_q")[1].cast("double").alias("p90_s"),
    )


def approx_watch_time_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch-time quantiles of every video in the watch log."""
    return approx_watch_time_quantiles(read_landed(spark, base_dir, "video_views"))


# -- reference SQL (DuckDB, landed tables as views) ---------------------------

VIDEO_RETENTION_CURVE_SQL = """
WITH v AS (SELECT video_id, watched_seconds FROM video_views WHERE watched_seconds IS NOT NULL),
t AS (SELECT unnest([0, 10, 30, 60, 120, 300, 600]) AS checkpoint_s)
SELECT v.video_id, t.checkpoint_s::INT AS checkpoint_s, COUNT(*)::BIGINT AS views,
       100.0 * COUNT(*) FILTER (WHERE v.watched_seconds >= t.checkpoint_s) / COUNT(*) AS pct_watching
FROM v, t GROUP BY 1, 2
"""

AUDIENCE_AGE_BANDS_SQL = """
WITH bands(age_band, lo, hi) AS (VALUES ('18-24', 18, 24), ('25-34', 25, 34), ('35-44', 35, 44),
                                       ('45-54', 45, 54), ('55-64', 55, 64), ('65+', 65, 1000000)),
counted AS (
  SELECT b.age_band, COUNT(v.view_id)::BIGINT AS views
  FROM bands b LEFT JOIN video_views v ON v.viewer_age BETWEEN b.lo AND b.hi
  GROUP BY 1
)
SELECT age_band, views,
       CASE WHEN SUM(views) OVER () > 0 THEN 100.0 * views / SUM(views) OVER () ELSE 0.0 END AS pct
FROM counted
"""


def video_views_daily(views: DataFrame) -> DataFrame:
    """Per UTC day of the watch log: views, watch time in minutes (1 place) and distinct videos watched.

    Views without a watch time count as views and add no watch time.
    """
    return (
        views.groupBy(F.to_date("viewed_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.coalesce(F.sum("watched_seconds"), F.lit(0.0)).alias("_seconds"),
            F.count_distinct("video_id").alias("videos"),
        )
        .select(
            "date",
            "views",
            (F.col("_seconds").cast("decimal(20,3)") / F.lit(60)).cast("decimal(14,1)").alias("watch_time_min"),
            "videos",
        )
    )


def video_views_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals of the watch log."""
    return video_views_daily(read_landed(spark, base_dir, "video_views"))

VIDEO_VIEWS_DAILY_SQL = """
SELECT CAST(viewed_at AS DATE) AS date, COUNT(*)::BIGINT AS views,
       CAST(CAST(COALESCE(SUM(watched_seconds), 0) AS DECIMAL(20,3)) / 60 AS DECIMAL(14,1)) AS watch_time_min,
       COUNT(DISTINCT video_id)::BIGINT AS videos
FROM video_views GROUP BY 1
"""
