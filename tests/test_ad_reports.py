"""Campaigns side by side, revisions of ad figures, and content types."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelworks.plans import ad_reports, ads, social
from funnelworks.sources import read_landed
from funnelworks.sources.schemas import LANDED
from tests.helpers import rows_of


def _page(number, fetched, items):
    # Made-up report pages of one account and day.
    body = json.dumps({"data": [{"campaign_name": c, "impressions": n, "clicks": k, "spend": s} for c, n, k, s in items]})
    return (number, "meta_ads", "a", dt.date(2026, 1, 10), dt.datetime(2026, 1, fetched), 0, body)


def test_revisions_and_campaigns_of_a_day_fetched_twice(spark):
    first, second = [("a", "10", "0", "4.00")], [("a", "12", "3", "5.00"), (None, "1", "0", "0")]
    pages = spark.createDataFrame([_page(1, 11, first), _page(2, 12, second), _page(3, 12, second)], LANDED["ad_pages"])
    day = dt.date(2026, 1, 10)
    got = [tuple(r) for r in ad_reports.ad_revisions(pages).collect()]
    assert got == [(day, "meta_ads", 10, 13, Decimal("4.00"), Decimal("5.00"), Decimal("1.00"), 25.0)]
    got = sorted(tuple(r) for r in ad_reports.campaign_performance(pages).collect())
    assert got == [
        ("meta_ads", "(unknown)", 1, 0, Decimal(0), None, day, day, 1, 0.0, None, None),
        ("meta_ads", "a", 12, 3, Decimal(5), None, day, day, 1, 25.0, Decimal("1.67"), None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_add_up_to_channel_metrics(spark, data_root, folder):
    pages = read_landed(spark, f"{data_root}/{folder}", "ad_pages")
    unified = ads.unified_channel_metrics(pages).cache()
    sums = [F.sum(c) for c in ("impressions", "clicks", "spend")]
    campaigns = ad_reports.campaign_performance(pages)
    assert rows_of(campaigns.groupBy("channel").agg(*sums).collect()) == rows_of(unified.groupBy("channel").agg(*sums).collect())
    latest = ad_reports.ad_revisions(pages).where("impressions_latest > 0")
    want = unified.where("impressions > 0").select("date", "channel", "impressions", "spend")
    assert rows_of(latest.select("date", "channel", "impressions_latest", "spend_latest").collect()) == rows_of(want.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_content_types_equal_sums_over_posts(spark, data_root, folder):
    base, sums = f"{data_root}/{folder}", defaultdict(lambda: [0, 0, 0, 0])
    for job in (social.facebook_post_insights_job, social.instagram_media_insights_job):
        for r in job(spark, base).collect():
            own = sums[r.platform, r.post_type]
            own[:] = [a + b for a, b in zip(own, (1, r.impressions, r.reach, r.engagement))]
    want = [(*k, n, i, r, e, 100 * e / r if r else None, e / n) for k, (n, i, r, e) in sums.items()]
    assert rows_of(social.content_type_performance_job(spark, base).collect()) == rows_of(want)
