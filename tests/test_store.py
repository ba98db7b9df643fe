"""Keyed tables: idempotent merges, partial updates, replay after a stopped write, schema changes."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.operators.store import TableSpec, TableStore

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
SPEC = tables.EVENT_COUNTS


def _counts(spark, rows):
    return spark.createDataFrame(rows, "date date, event_name string, event_count bigint, unique_users bigint")


def _table(store, spec=SPEC):
    return sorted(tuple(r) for r in store.read(spec).select(*spec.data_columns).collect())


def test_upsert_inserts_overwrites_and_never_deletes(spark, scratch):
    store = TableStore(spark, scratch)
    store.upsert(SPEC, _counts(spark, [(D1, "a", 5, 2), (D2, "a", 7, 3)]))
    store.upsert(SPEC, _counts(spark, [(D2, "a", 9, 4), (D3, "b", 1, 1)]))
    assert _table(store) == [(D1, "a", 5, 2), (D2, "a", 9, 4), (D3, "b", 1, 1)]


def test_replay_and_empty_batch_change_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    batch = _counts(spark, [(D1, "a", 5, 2), (D2, "b", 7, 3)])
    store.upsert(SPEC, batch)
    once = _table(store)
    store.upsert(SPEC, batch)
    store.upsert(SPEC, _counts(spark, []))
    assert _table(store) == once


def test_stopped_write_is_finished_on_next_merge(spark, scratch):
    store = TableStore(spark, scratch)
    store.upsert(SPEC, _counts(spark, [(D1, "a", 5, 2)]))
    # Stage a merge without committing it, as a write that stopped half way would leave it.
    run = f"{scratch}/_pending/{SPEC.name}/00000000000000000001-stopped"
    staged = _counts(spark, [(D2, "a", 3, 1)]).withColumn("updated_at", F.current_timestamp())
    staged.write.parquet(f"{run}/merged")
    store.upsert(SPEC, _counts(spark, [(D3, "c", 2, 2)]))
    assert _table(store) == [(D1, "a", 5, 2), (D2, "a", 3, 1), (D3, "c", 2, 2)]


def test_partial_batch_keeps_stored_columns(spark, scratch):
    store = TableStore(spark, scratch)
    spec = tables.STORE_DAILY
    full = spark.createDataFrame(
        [(D1, 9, 8, 7, 6, 5, 0)],
        "date date, impressions bigint, impressions_unique bigint, page_views bigint, "
        "page_views_unique bigint, downloads bigint, redownloads bigint",
    )
    store.upsert(spec, full)
    store.upsert(spec, spark.createDataFrame([(D1, 11), (D2, 5)], "date date, downloads bigint"))
    assert _table(store, spec) == [(D1, 9, 8, 7, 6, 11, 0), (D2, 0, 0, 0, 0, 5, 0)]


def test_null_engagement_keeps_stored_values(spark, scratch):
    store = TableStore(spark, scratch)
    spec = tables.STORE_DAILY
    cols = "date date, impressions bigint, impressions_unique bigint, page_views bigint, page_views_unique bigint, downloads bigint"
    store.upsert(spec, spark.createDataFrame([(D1, 9, 8, 7, 6, 5)], cols))
    store.upsert(
        spec,
        spark.createDataFrame([(D1, None, None, None, None, 6)], cols),
        keep_when_null=["impressions", "impressions_unique", "page_views", "page_views_unique"],
    )
    assert _table(store, spec) == [(D1, 9, 8, 7, 6, 6, 0)]


def test_created_stamp_survives_updates(spark, scratch):
    store = TableStore(spark, scratch)
    spec = TableSpec("people", (("id", "string", None), ("n", "bigint", 0)), key=("id",), keeps_created=True)
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    store.upsert(spec, spark.createDataFrame([("u", 1)], "id string, n bigint"), stamp=t1)
    store.upsert(spec, spark.createDataFrame([("u", 2)], "id string, n bigint"), stamp=t2)
    row = store.read(spec).collect()[0]
    assert (row.n, row.created_at, row.updated_at) == (2, t1, t2)


def test_newer_rows_only_replace(spark, scratch):
    store = TableStore(spark, scratch)
    spec = TableSpec("latest", (("id", "string", None), ("v", "bigint", 0), ("at", "timestamp", None)), key=("id",))
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    schema = "id string, v bigint, at timestamp"
    store.upsert(spec, spark.createDataFrame([("u", 2, t2)], schema), newer="at")
    store.upsert(spec, spark.createDataFrame([("u", 1, t1), ("w", 3, t1)], schema), newer="at")
    assert sorted((r.id, r.v) for r in store.read(spec).collect()) == [("u", 2), ("w", 3)]


def test_old_files_read_new_columns_as_default(spark, scratch):
    store = TableStore(spark, scratch)
    spec = tables.VIDEO_WINDOW
    old = spark.createDataFrame([("v", D1, "t", 10)], "video_id string, date date, title string, views bigint")
    store.write_initial(spec.without("likes", "comments"), old)
    new = spark.createDataFrame([("v", D2, "t", 11, 4, 2)], "video_id string, date date, title string, views bigint, likes bigint, comments bigint")
    store.upsert(spec, new)
    got = sorted(tuple(r) for r in store.read(spec).select("video_id", "date", "views", "likes", "comments").collect())
    assert got == [("v", D1, 10, 0, 0), ("v", D2, 11, 4, 2)]


def test_key_violations_lists_null_and_repeated_keys(spark):
    from funnelworks.operators.store import key_violations

    df = _counts(spark, [(D1, "a", 1, 1), (D1, "a", 2, 1), (D1, None, 3, 1), (D2, "b", 4, 1)])
    got = sorted((r.event_name or "", r.event_count) for r in key_violations(df, ["date", "event_name"]).collect())
    assert got == [("", 3), ("a", 1), ("a", 2)]


def test_a_merge_of_one_user_rewrites_one_bucket(spark, scratch):
    store, spec = TableStore(spark, scratch), replace(tables.USER_BEHAVIOR, buckets=8)
    users = spark.range(200).select(F.concat(F.lit("u"), "id").alias("user_pseudo_id"), F.col("id").alias("total_events"))
    # The table was first written without buckets; the first merge lays it out anew.
    store.upsert(replace(spec, buckets=0), users)
    store.upsert(spec, users.where("id < 3"))

    def files():
        return {path for path in Path(scratch.removeprefix("file:"), spec.name).rglob("*.parquet")}

    before = files()
    assert {f.parent.name for f in before} == {f"bucket_of_8={k}" for k in range(8)}
    store.upsert(spec, spark.createDataFrame([("u7", 1000)], "user_pseudo_id string, total_events bigint"))
    assert len({f.parent for f in files() ^ before}) == 1
    got = {r.user_pseudo_id: r.total_events for r in store.read(spec).collect()}
    assert got == {f"u{k}": k for k in range(200)} | {"u7": 1000} and store.read(spec).count() == 200
