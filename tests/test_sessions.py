"""Stored visits when late events arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from funnelworks.plans import sessions
from funnelworks.session import fresh_folder
from funnelworks.sources.schemas import LANDED

MINUTE = 60_000_000
START = 1_767_225_600_000_000 - 45 * MINUTE  # A quarter past eleven on the last evening of 2025.


def _land(spark, path, minutes):
    # Made-up events of one device.
    rows = spark.createDataFrame([(START + m * MINUTE, f"e{m % 3}") for m in minutes], "event_timestamp bigint, event_name string")
    known = {"user_pseudo_id": F.lit("d"), "shard_kind": F.lit("final"), "shard_date": F.lit(dt.date(2026, 1, 1))}
    rows = rows.withColumns(known)
    empty = spark.createDataFrame([], LANDED["app_events"])
    empty.unionByName(rows, allowMissingColumns=True).write.mode("append").parquet(f"{path}/app_events.parquet")


def test_a_late_event_joins_two_stored_visits(spark, scratch):
    landing = fresh_folder(spark, "landing")
    # Exactly half an hour keeps a visit together, also over midnight; a minute more ends it.
    _land(spark, landing, [0, 30, 60, 91, 100, 500])

    def stored():
        table = sessions.device_sessions_job(spark, landing, warehouse=scratch).orderBy("session_start")
        first = F.unix_micros("session_start") - START
        last = F.unix_micros("session_end") - START
        return [tuple(r) for r in table.select((first / MINUTE).cast("int"), (last / MINUTE).cast("int"), "events", "distinct_events").collect()]

    apart = [(0, 60, 3, 1), (91, 100, 2, 1), (500, 500, 1, 1)]
    assert stored() == apart
    assert stored() == apart
    _land(spark, landing, [70, 70])
    assert stored() == [(0, 100, 6, 2), (500, 500, 1, 1)]
