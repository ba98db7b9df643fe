"""Streams converge on the batch results, also across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.helpers import rows_of
from funnelworks.operators.store import TableStore
from funnelworks.plans import ads, events, journey
from funnelworks.session import fresh_folder
from funnelworks.sources import read_landed
from funnelworks.sources.schemas import LANDED
from funnelworks.streaming import refresh


def _land_in_parts(spark, src_dir, name, landing, parts):
    """Split a landed table into ``parts`` files below ``landing/<name>.parquet``."""
    df = read_landed(spark, src_dir, name)
    df.repartition(parts).write.parquet(f"{landing}/{name}.parquet")


def test_event_counts_stream_equals_batch_after_restart(spark, sf0001):
    landing = fresh_folder(spark, "landing")
    full = read_landed(spark, sf0001, "app_events")
    first, second = full.randomSplit([0.6, 0.4], seed=7)
    first.repartition(2).write.parquet(f"{landing}/app_events.parquet")
    warehouse, checkpoint = fresh_folder(spark, "wh"), fresh_folder(spark, "ck")
    refresh.event_counts_stream(spark, landing, warehouse=warehouse, checkpoint=checkpoint)
    # More files arrive; the stream restarts from its checkpoint.
    second.repartition(2).write.mode("append").parquet(f"{landing}/app_events.parquet")
    got = refresh.event_counts_stream(spark, landing, warehouse=warehouse, checkpoint=checkpoint)
    want = events.all_event_counts(full)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_event_counts_stream_stopped_between_its_writes(spark, sf0001, monkeypatch):
    landing, warehouse, checkpoint = (fresh_folder(spark, x) for x in ("landing", "wh", "ck"))
    _land_in_parts(spark, sf0001, "app_events", landing, 3)
    upsert, calls = TableStore.upsert, []

    def stop_once(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("stopped for the test")
        return upsert(self, *args, **kwargs)

    monkeypatch.setattr(TableStore, "upsert", stop_once)
    with pytest.raises(Exception):
        refresh.event_counts_stream(spark, landing, warehouse, checkpoint)
    # The second batch runs again: its devices are kept already, its counts are not stored yet.
    got = refresh.event_counts_stream(spark, landing, warehouse, checkpoint)
    want = events.all_event_counts(read_landed(spark, sf0001, "app_events"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_ad_spend_stream_equals_unified_metrics(spark, sf001):
    landing = fresh_folder(spark, "landing")
    _land_in_parts(spark, sf001, "ad_pages", landing, 4)
    got = refresh.ad_spend_stream(spark, landing)
    want = ads.unified_channel_metrics(read_landed(spark, sf001, "ad_pages"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_journey_stream_equals_classification(spark, sf001):
    landing = fresh_folder(spark, "landing")
    _land_in_parts(spark, sf001, "journey_users", landing, 3)
    got = refresh.journey_latest_stream(spark, landing)
    want = journey.journey_classify(read_landed(spark, sf001, "journey_users"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_ad_spend_stream_stopped_between_its_writes(spark, monkeypatch):
    # Made-up pages: a later fetch moves a campaign item from the tenth to the ninth of January.
    def page(number, fetched, day):
        body = json.dumps({"data": [{"campaign_name": "a", "impressions": "1", "spend": "1.00", "date_start": day}]})
        return (number, "meta_ads", "a", dt.date(2026, 1, 10), dt.datetime(2026, 1, fetched), 0, body)

    schema = LANDED["ad_pages"]
    landing, warehouse, checkpoint = (fresh_folder(spark, x) for x in ("landing", "wh", "ck"))
    path = f"{landing}/ad_pages.parquet"
    spark.createDataFrame([page(1, 11, "2026-01-10")], schema).write.parquet(path)
    refresh.ad_spend_stream(spark, landing, warehouse, checkpoint)
    spark.createDataFrame([page(2, 12, "2026-01-09")], schema).write.mode("append").parquet(path)
    replace = TableStore.replace_partitions

    def stop(self, spec, *args, **kwargs):
        if spec is refresh.AD_CONTRIBUTIONS:
            raise OSError("stopped for the test")
        return replace(self, spec, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "replace_partitions", stop)
        with pytest.raises(Exception):
            refresh.ad_spend_stream(spark, landing, warehouse, checkpoint)
    got = refresh.ad_spend_stream(spark, landing, warehouse, checkpoint)
    assert rows_of(got.collect()) == rows_of(ads.unified_channel_metrics(read_landed(spark, landing, "ad_pages")).collect())


def _land(spark, name, rows, files):
    landing = fresh_folder(spark, "landing")
    spark.createDataFrame(rows, LANDED[name]).repartition(files).write.parquet(f"{landing}/{name}.parquet")
    return landing


def _batches(spark, checkpoint):
    return spark.read.format("binaryFile").load(f"{checkpoint}/commits").count()


def test_ad_spend_stream_takes_many_files_in_few_batches(spark):
    # Made-up pages: one campaign item a day, a file for every two pages.
    def page(n):
        day = dt.date(2026, 1, n)
        item = {"campaign_name": "a", "impressions": str(n), "spend": "1.00", "date_start": str(day)}
        return (n, "meta_ads", "a", day, dt.datetime(2026, 2, 1), 0, json.dumps({"data": [item]}))

    landing, checkpoint = _land(spark, "ad_pages", [page(n) for n in range(1, 13)], 6), fresh_folder(spark, "ck")
    got = refresh.ad_spend_stream(spark, landing, checkpoint=checkpoint)
    assert rows_of(got.collect()) == rows_of(ads.unified_channel_metrics(read_landed(spark, landing, "ad_pages")).collect())
    assert _batches(spark, checkpoint) <= refresh.BATCHES_PER_RUN


def test_event_counts_stream_takes_many_files_in_few_batches(spark):
    # Made-up events: each device comes back in other files on the same day, and some have no device.
    def event(n):
        device = f"device-{n % 5}" if n % 7 else None
        return ("20260110", n, "session_start", device, None, [], "final", dt.date(2026, 1, 10))

    landing, checkpoint = _land(spark, "app_events", [event(n) for n in range(40)], 6), fresh_folder(spark, "ck")
    got = refresh.event_counts_stream(spark, landing, checkpoint=checkpoint)
    assert [tuple(r) for r in got.collect()] == [(dt.date(2026, 1, 10), "session_start", 40, 5)]
    assert _batches(spark, checkpoint) <= refresh.BATCHES_PER_RUN


def test_journey_stream_takes_many_files_in_few_batches(spark):
    # Made-up records: three users, each fetched four times with a growing counter.
    def record(n):
        fetched = dt.datetime(2026, 1, 1 + n // 3)
        return (f"user-{n % 3}", fetched, None, {}, {}, {"hd_food": n}, {}, {}, None)

    landing, checkpoint = _land(spark, "journey_users", [record(n) for n in range(12)], 6), fresh_folder(spark, "ck")
    got = refresh.journey_latest_stream(spark, landing, checkpoint=checkpoint)
    assert sorted((r["user_id"], r["total_logs"]) for r in got.collect()) == [("user-0", 9), ("user-1", 10), ("user-2", 11)]
    assert _batches(spark, checkpoint) <= refresh.BATCHES_PER_RUN
