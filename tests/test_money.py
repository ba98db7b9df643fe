"""Amounts of any size are kept, and quotients are rounded once."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.operators.store import TableStore
from funnelworks.plans import ads, events

DAY, FETCHED = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
PAGES = "page_id bigint, source string, account_id string, report_date date, fetched_at timestamp, page_no int, body string"


def _meta_page(spark, *items):
    # Made-up campaign items of one report page.
    body = json.dumps({"data": [{"campaign_name": n, "impressions": i, "spend": s} for n, i, s in items]})
    return spark.createDataFrame([(1, "meta_ads", "a", DAY, FETCHED, 0, body)], PAGES)


def test_large_spend_reaches_the_reports(spark):
    pages = _meta_page(spark, ("a", "10", "123456789.00"))
    assert str(ads.unified_channel_metrics(pages).first().spend) == "123456789.00"
    assert str(ads.daily_ad_spend(pages).first().spend) == "123456789.00"
    assert [str(r.spend) for r in ads.spend_by_channel(pages).collect()] == ["0.00", "0.00", "123456789.00", "0.00"]
    assert str(ads.cost_per_install_by_channel(pages).collect()[2].spend) == "123456789.00"


def test_ratios_are_rounded_once(spark):
    # 200.11 over 20,001 impressions is 10.00499..., and 100 over 20,001 is 0.00499...
    pages = _meta_page(spark, ("a", "20000", "200.00"), ("a", "1", "0.11"))
    assert str(ads.meta_ads_campaigns(pages).first().cpm) == "10.00"
    ratio = spark.range(1).select(ads._ratio(F.lit(100).cast("decimal(18,2)"), F.lit(20_001), 2).alias("r"))
    assert str(ratio.first().r) == "0.00"
    top = spark.createDataFrame([(DAY, "a", 200_001), (DAY, "b", 100)], "date date, keyword string, impressions bigint")
    shares = {r.keyword: str(r.share_pct) for r in ads.keyword_share_of_max(top).collect()}
    assert shares == {"a": "100.0", "b": "0.0"}


def test_merging_a_null_key_part_again_leaves_one_row(spark, scratch):
    store = TableStore(spark, scratch)
    row = spark.createDataFrame([(DAY, None, 5)], "date date, campaign string, impressions bigint")
    for _ in range(3):
        store.upsert(tables.GOOGLE_CAMPAIGNS, row)
    assert store.read(tables.GOOGLE_CAMPAIGNS).count() == 1
    assert store._children(f"{scratch}/_pending/{tables.GOOGLE_CAMPAIGNS.name}") == []


def test_approximate_counts_keep_null_keys(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), ("x", None)], "g string, v string")
    assert {r.g: r._n for r in events.approx_distinct(rows, ["g"], "v").collect()} == {None: 2.0, "x": 0.0}
