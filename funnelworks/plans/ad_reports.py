"""Reports for whoever plans the ad budget: campaigns side by side, and how far figures get revised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.plans import ads
from funnelworks.sources import read_landed

UNKNOWN = "(unknown)"


def _campaign_items(
    items: DataFrame, channel: str, campaign: str, clicks: str = "clicks", spend: str = "spend", results: str | None = None
) -> DataFrame:
    return items.select(
        F.lit(channel).alias("channel"),
        F.coalesce(F.col(campaign).cast("string"), F.lit(UNKNOWN)).alias("campaign"),
        "date",
        "impressions",
        F.col(clicks).alias("clicks"),
        F.col(spend).alias("spend"),
        (F.col(results) if results else F.lit(None)).cast("bigint").alias("results"),
    )


def _cost(per: str) -> Column:
    """Spend per ``per``, rounded once, NULL without any."""
    places = F.col("spend").cast("decimal(20,2)") / F.col(per).cast("decimal(20,0)")
    return F.when(F.col(per) != 0, places.cast("decimal(12,2)"))


def campaign_performance(pages: DataFrame) -> DataFrame:
    """Delivery, cost and results of every campaign of all ad platforms, over all dates.

    Results are installs of search ads in the app store and conversions of search-engine
    ads; the social platforms report none (NULL). Items without a campaign share ``(unknown)``.
    """
    sides = [
        _campaign_items(ads.search_ads_items(pages), "search_ads", "campaign_id", clicks="taps", results="installs"),
        _campaign_items(ads.google_ads_items(pages), "google_ads", "campaign", results="conversions"),
        _campaign_items(ads.meta_ads_items(pages), "meta_ads", "campaign"),
        _campaign_items(ads.reddit_ads_items(pages), "reddit_ads", "campaign_id", spend="spend_usd"),
    ]
    measures = ("impressions", "clicks", "spend", "results")
    # Summed per day first, so that a large campaign's days are counted without a second shuffle of its items.
    daily = reduce(DataFrame.unionByName, sides).groupBy("channel", "campaign", "date").agg(
        *[F.sum(c).alias(c) for c in measures]
    )
    sums = daily.groupBy("channel", "campaign").agg(
        *[F.sum(c).cast("decimal(14,2)" if c == "spend" else "bigint").alias(c) for c in measures],
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("days"),
    )
    return sums.select(
        "channel", "campaign", *measures, "first_date", "last_date", "days",
        F.when(F.col("impressions") != 0, 100 * F.col("clicks") / F.col("impressions")).alias("ctr_pct"),
        _cost("clicks").alias("cost_per_click"),
        _cost("results").alias("cost_per_result"),
    )


def campaign_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All campaigns side by side."""
    return campaign_performance(read_landed(spark, base_dir, "ad_pages"))


def ad_revisions(pages: DataFrame) -> DataFrame:
    """Each day's and channel's figures by the first fetch of its reports and by the latest.

    The changes show for how long platforms correct a day, and so for how long it has to be
    fetched again.
    """
    versions = {"first": "earliest", "latest": "latest"}
    rows = [
        ads.channel_items(pages, pick=pick).select("date", "channel", "impressions", "spend", F.lit(name).alias("version"))
        for name, pick in versions.items()
    ]
    sums = [
        F.coalesce(F.sum(F.when(F.col("version") == name, F.col(c))), F.lit(0)).cast(kind).alias(f"{c}_{name}")
        for c, kind in (("impressions", "bigint"), ("spend", "decimal(14,2)"))
        for name in versions
    ]
    change = (F.col("spend_latest") - F.col("spend_first")).cast("decimal(14,2)")
    share = 100 * change.cast("double") / F.col("spend_first").cast("double")
    return reduce(DataFrame.unionByName, rows).groupBy("date", "channel").agg(*sums).select(
        "*", change.alias("spend_change"), F.when(F.col("spend_first") != 0, share).alias("spend_change_pct")
    )


def ad_revisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far ad figures were revised after their first fetch."""
    return ad_revisions(read_landed(spark, base_dir, "ad_pages"))
