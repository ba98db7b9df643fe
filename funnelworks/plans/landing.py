"""Days for which a feed never landed, so that they can be fetched again.

A feed is one source of one account, report or channel. Only the columns that name the feed
and the day are read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.functions.times import as_date
from funnelworks.sources import read_landed

DEFAULT_TARGET = "2026-03-31"

# Pages that exist only on days with posts, so a missing day is no fault.
OCCASIONAL_SOURCES = ("facebook_post_insights", "instagram_media_insights")


def _feeds() -> dict[str, tuple[Column | None, Column, Column, Column]]:
    """Per landed table: which rows count, source, owner and day."""
    final, daily = F.col("shard_kind") == "final", F.col("granularity") == "DAILY"
    return {
        "ad_pages": (None, F.col("source"), F.col("account_id"), F.col("report_date")),
        "social_pages": (
            ~F.col("source").isin(*OCCASIONAL_SOURCES), F.col("source"), F.col("account_id"), F.col("report_date")
        ),
        "store_manifest": (daily, F.lit("DAILY"), F.col("report_id"), F.col("processing_date")),
        "video_reports": (None, F.col("report"), F.col("channel_id"), F.col("end_date")),
        "app_events": (final, F.lit("final"), F.lit(""), F.col("shard_date")),
    }


def landed_feed_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's landed days: ``table_name``, ``source``, ``owner``, ``day``."""
    found = []
    for name, (counts, source, owner, day) in _feeds().items():
        rows = read_landed(spark, base_dir, name)
        rows = rows if counts is None else rows.where(counts)
        columns = [F.lit(name).alias("table_name"), source.alias("source"), owner.alias("owner"), day.alias("day")]
        found.append(rows.select(*columns).distinct())
    return reduce(DataFrame.unionByName, found)


def landing_gaps(days: DataFrame, target_date: str | dt.date = DEFAULT_TARGET) -> DataFrame:
    """Unbroken stretches of missing days between a feed's first day and ``target_date``.

    A feed that stopped early has a gap up to the target date. A window holds one feed's
    distinct days, so its size is bounded by the calendar.
    """
    target = as_date(target_date)
    feed = ["table_name", "source", "owner"]
    end = F.lit(target + dt.timedelta(days=1))
    following = F.lead("day").over(Window.partitionBy(*feed).orderBy("day"))
    spans = days.where(F.col("day") <= F.lit(target)).select(*feed, "day", F.coalesce(following, end).alias("next"))
    missing = F.datediff("next", "day") - 1
    return spans.where(missing > 0).select(
        *feed,
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        missing.cast("bigint").alias("days"),
    )


def landing_gaps_job(spark: SparkSession, base_dir: str, target_date: str | dt.date = DEFAULT_TARGET) -> DataFrame:
    """Missing days of every feed up to ``target_date``."""
    return landing_gaps(landed_feed_days(spark, base_dir), target_date)


# Reference SQL (DuckDB, landed tables as views), for the default target date.
LANDING_GAPS_SQL = f"""
WITH days AS (
  SELECT 'ad_pages' AS table_name, source, account_id AS owner, report_date AS day FROM ad_pages
  UNION SELECT 'social_pages', source, account_id, report_date FROM social_pages
        WHERE source NOT IN ('facebook_post_insights', 'instagram_media_insights')
  UNION SELECT 'store_manifest', 'DAILY', report_id, processing_date FROM store_manifest WHERE granularity = 'DAILY'
  UNION SELECT 'video_reports', report, channel_id, end_date FROM video_reports
  UNION SELECT 'app_events', 'final', '', shard_date FROM app_events WHERE shard_kind = 'final'
), missing AS (
  SELECT f.table_name, f.source, f.owner, CAST(g.day AS DATE) AS day
  FROM (SELECT table_name, source, owner, MIN(day) AS first_day FROM days GROUP BY ALL) f,
       generate_series(f.first_day, DATE '{DEFAULT_TARGET}', INTERVAL 1 DAY) g(day)
  EXCEPT SELECT * FROM days
), numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY table_name, source, owner ORDER BY day) AS INT) AS stretch
  FROM missing
)
SELECT table_name, source, owner, MIN(day), MAX(day), COUNT(*) FROM numbered GROUP BY table_name, source, owner, stretch
"""
