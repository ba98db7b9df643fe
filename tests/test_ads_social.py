"""Paid-channel and social pages: current pages, summing, overrides and pivots."""

from __future__ import annotations

import datetime as dt
import json

from funnelworks.plans import ads, dashboard, social

R1 = dt.date(2026, 1, 1)
T0, T1 = dt.datetime(2026, 1, 2, 2, 0), dt.datetime(2026, 1, 5, 2, 0)
AD_SCHEMA = "page_id bigint, source string, account_id string, report_date date, fetched_at timestamp, page_no int, body string"
SOCIAL_SCHEMA = "page_id bigint, source string, account_id string, object_id string, report_date date, fetched_at timestamp, body string"


def _kw(text, impressions, taps, spend, cpt, kid=1, cid=7):
    meta = {"keywordId": kid, "campaignId": cid}
    if text is not None:
        meta["keywordText"] = text
    total = {"impressions": impressions, "taps": taps, "installs": 1,
             "localSpend": {"amount": spend}, "avgCPT": {"amount": cpt}}
    return {"metadata": meta, "total": total}


def _search_page(pid, fetched, page_no, rows):
    return (pid, "search_ads", "acct", R1, fetched, page_no,
            json.dumps({"data": {"reportingDataResponse": {"row": rows}}}))


def test_only_latest_fetch_and_largest_page_id_count(spark):
    # Made-up search-ad report pages: an early fetch, a later fetch with two pages, one landed twice.
    pages = spark.createDataFrame([
        _search_page(1, T0, 0, [_kw("a", 10, 1, "1.00", "1.00")]),
        _search_page(2, T0, 1, [_kw("b", 10, 1, "1.00", "1.00")]),
        _search_page(3, T1, 0, [_kw("a", 30, 3, "3.00", "1.00")]),
        _search_page(4, T1, 0, [_kw("a", 40, 4, "4.00", "1.00")]),
    ], AD_SCHEMA)
    got = {r.keyword: r.impressions for r in ads.search_ads_keywords(pages).collect()}
    assert got == {"a": 40}
    earliest = {r.keyword: r.impressions for r in ads.search_ads_keywords(pages, pick="earliest").collect()}
    assert earliest == {"a": 10, "b": 10}


def test_shared_keyword_sums_and_recomputes_cost_per_tap(spark):
    pages = spark.createDataFrame([
        _search_page(1, T0, 0, [_kw("a", 10, 3, "1.00", "0.33", cid=1), _kw("a", 5, 1, "2.00", "2.00", cid=2),
                                _kw("b", 5, 2, "2.50", "1.25"), _kw(None, 1, 0, "0", "0")]),
    ], AD_SCHEMA)
    got = {r.keyword: (r.impressions, r.taps, str(r.spend), str(r.cpt)) for r in ads.search_ads_keywords(pages).collect()}
    assert got == {"a": (15, 4, "3.00", "0.75"), "b": (5, 2, "2.50", "1.25"), "(unknown)": (1, 0, "0.00", "0.00")}
    violations = sorted((r.keyword or "", r.violation) for r in ads.constraint_check(pages).collect())
    assert violations == [("", "null_key"), ("a", "duplicate_key"), ("a", "duplicate_key")]


def test_quarantine_reasons(spark):
    pages = spark.createDataFrame([
        (1, "google_ads", "a", R1, T0, 0, "{not json"),
        (2, "google_ads", "a", R1, T0, 0, json.dumps({"results": []})),
        (3, "meta_ads", "a", R1, T0, 0, json.dumps({"data": {"x": 1}})),
        (4, "meta_ads", "a", R1, T0, 0, json.dumps({"data": [{"impressions": "1"}]})),
    ], AD_SCHEMA)
    got = sorted((r.page_id, r.reason) for r in ads.ad_pages_quarantine(pages).collect())
    assert got == [(1, "unparsable"), (2, "no_items"), (3, "no_items")]


def test_instagram_insights_override_media_counts(spark):
    media = {"data": [{"id": "m1", "timestamp": "2026-01-03T10:00:00+0000", "like_count": 7, "comments_count": 2,
                       "media_type": "IMAGE", "caption": "x" * 250}]}
    insights = {"data": [{"name": "likes", "value": 0}, {"name": "saved", "values": [{"value": 2}]}]}
    pages = spark.createDataFrame([
        (1, "instagram_media", "ig", None, R1, T0, json.dumps(media)),
        (2, "instagram_media_insights", "ig", "m1", R1, T0, json.dumps(insights)),
    ], SOCIAL_SCHEMA)
    r = social.instagram_media_insights(pages).collect()[0]
    assert (r.likes, r.comments, r.saves, r.engagement, r.post_type, len(r.message)) == (0, 2, 2, 4, "image", 200)


def test_facebook_reactions_and_video_only_metrics(spark):
    posts = {"data": [{"id": "p1", "created_time": "2026-01-21T05:43:27+0000", "message": "",
                       "story": "story text", "attachments": {"data": [{"type": "photo"}]}}]}
    insights = {"data": [
        {"name": "post_reactions_by_type_total", "values": [{"value": {"like": 3, "love": 1}}]},
        {"name": "post_video_views", "values": [{"value": 9}]},
        {"name": "post_impressions", "values": [{"value": "12"}]},
    ]}
    pages = spark.createDataFrame([
        (1, "facebook_posts", "fb", None, R1, T0, json.dumps(posts)),
        (2, "facebook_post_insights", "fb", "p1", R1, T0, json.dumps(insights)),
    ], SOCIAL_SCHEMA)
    r = social.facebook_post_insights(pages).collect()[0]
    assert (r.likes, r.video_views, r.impressions, r.post_type, r.message, r.date) == (
        4, 0, 12, "photo", "story text", dt.date(2026, 1, 21))


def test_paid_organic_clamps(spark):
    store = spark.createDataFrame([(dt.date(2026, 1, 1), 10), (dt.date(2026, 1, 2), 10)], "date date, impressions bigint")
    keywords = spark.createDataFrame([(dt.date(2026, 1, 1), 15)], "date date, impressions bigint")
    daily = dashboard.paid_organic_daily(store, keywords)
    assert sorted((r.date.day, r.paid, r.organic) for r in daily.collect()) == [(1, 15, 0), (2, 0, 10)]
    split = dashboard.impression_split(daily).collect()[0]
    assert (split.paid, split.organic) == (15, 5)
