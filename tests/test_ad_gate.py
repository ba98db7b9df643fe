"""Ad items that don't fit the stored tables are set aside, and the others are stored."""

from __future__ import annotations

import datetime as dt
import json

from funnelworks import tables
from funnelworks.operators.store import TableStore
from funnelworks.plans import ad_gate, ads

DAY, FETCHED = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
PAGES = "page_id bigint, source string, account_id string, report_date date, fetched_at timestamp, page_no int, body string"


def _pages(spark, source: str, items: list[dict], path: str = "data"):
    # Made-up campaign items of one report page.
    return spark.createDataFrame([(1, source, "a", DAY, FETCHED, 0, json.dumps({path: items}))], PAGES)


def _merged(spark, root: str, source: str, pages) -> tuple[dict, dict]:
    store, job = TableStore(spark, root), ads.AD_JOBS[source]
    stored = store.upsert(job.spec, ads.checked_batch(store, source, pages))
    aside = ad_gate.read_set_aside(spark, root).collect()
    return {r[job.key]: r for r in stored.collect()}, {r.item_key: r.faults for r in aside}


def test_a_large_amount_does_not_stop_the_others(spark, scratch):
    items = [
        {"campaign_name": "large", "impressions": "5", "spend": "123456789.00"},
        {"campaign_name": "edge", "impressions": "2147483647", "spend": "99999999.99"},
        {"campaign_name": "rounds up", "spend": "99999999.995"},
        {"campaign_name": "count", "impressions": 2147483648, "clicks": "x"},
        {"campaign_name": "absent"},
    ]
    pages = _pages(spark, "meta_ads", items)
    for _ in range(2):
        stored, aside = _merged(spark, scratch, "meta_ads", pages)
        assert set(stored) == {"edge", "absent"} and str(stored["edge"].spend) == "99999999.99"
        assert aside == {
            "large": ["spend=123456789.00"],
            "rounds up": ["spend=99999999.995"],
            "count": ["impressions=2147483648", "clicks=x"],
        }
        assert TableStore(spark, scratch).read(ad_gate.SET_ASIDE).count() == 3


def test_a_sum_that_outgrows_its_type_is_set_aside(spark, scratch):
    items = [{"campaign_name": n, "spend": s} for n, s in (("a", "60000000"), ("a", "60000000"), ("b", "1"))]
    stored, aside = _merged(spark, scratch, "meta_ads", _pages(spark, "meta_ads", items))
    assert set(stored) == {"b"} and aside == {"a": ["spend=120000000.00"]}


def test_faults_are_counted_per_batch(spark):
    items = [
        {"date": "2026-01-01", "campaign_id": "1", "ecpm": "999999.99994"},
        {"date": "2026-01-01", "campaign_id": "1", "ecpm": "999999.99995"},
        {"date": "2026-01-01", "campaign_id": "2", "clicks": "1e3"},
        {"date": "2026-01-01", "spend": ""},
        {"campaign_id": "3"},
    ]
    job = ads.AD_JOBS["reddit_ads"]
    rows = ad_gate.batch_faults({"reddit_ads": job.items(_pages(spark, "reddit_ads", items))}).collect()
    assert {r.date: tuple(r)[2:] for r in rows} == {DAY: (4, 1, 2, 2), None: (1, 1, 0, 0)}


def test_large_costs_in_millionths(spark, scratch):
    metrics = {"ok": "99999999990000", "large": "100000000000000", "beyond": "9" * 25}
    items = [
        {"campaign": {"name": n, "status": "ENABLED"}, "segments": {"date": "2026-01-01"}, "metrics": {"cost_micros": c}}
        for n, c in metrics.items()
    ]
    stored, aside = _merged(spark, scratch, "google_ads", _pages(spark, "google_ads", items, "results"))
    assert str(stored["ok"].spend) == "99999999.99" and set(aside) == {"large", "beyond"} and set(stored) == {"ok"}
    assert tables.GOOGLE_CAMPAIGNS.name == "google_ads_daily"
