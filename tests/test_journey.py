"""Journey classification: stages, activity status and days active at their boundaries."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelworks.plans import journey

AS_OF = "2026-04-01T00:00:00+00:00"
SCHEMA = (
    "user_id string, fetched_at timestamp, "
    "timing struct<signed_up: string, first_log: string, last_log: string, last_meep: string>, "
    "profile_setup map<string, boolean>, treatments map<string, bigint>, "
    "health_determinants map<string, bigint>, health_indicators map<string, bigint>, "
    "mdric map<string, bigint>, "
    "session struct<last_login_at: string, has_session: boolean, session_country: string, "
    "city: string, region: string, auth_platform: string, app_source: string, "
    "device_type: string, os_version: string, app_version: string, language: string, "
    "device_country: string>"
)
FLAGS = ["profile_about_you", "profile_symptoms", "profile_root_causes", "profile_medication"]
FETCHED = dt.datetime(2026, 3, 31)


def _user(uid, flags=4, logs=50, meeps=1, signed="2026-01-01T00:00:00Z", last_log="2026-03-30T00:00:00Z", last_meep=None, fetched=FETCHED):
    # Made-up journey records for the test.
    profile = {k: i < flags for i, k in enumerate(FLAGS)}
    return (
        uid, fetched, (signed, None, last_log, last_meep), profile, {}, {"hd_food": logs}, {}, {"mdric_meeps": meeps}, None,
    )


def _classify(spark, users):
    df = spark.createDataFrame(users, SCHEMA)
    return {r.user_id: r for r in journey.journey_classify(df, AS_OF).collect()}


def test_stage_ladder(spark):
    cases = {"a": (0, 50, 1), "b": (3, 50, 1), "c": (4, 0, 1), "d": (4, 9, 1), "e": (4, 10, 1), "f": (4, 10, 0)}
    got = _classify(spark, [_user(u, *c) for u, c in cases.items()])
    assert {u: got[u].journey_stage for u in cases} == {
        "a": "onboarding", "b": "setup", "c": "activated", "d": "early_logger", "e": "engaged_mdric", "f": "active_logger",
    }


def test_status_uses_whole_days_and_prefers_last_meep(spark):
    users = [
        _user("near", last_log=None, last_meep="2026-03-24T01:00:00Z"),  # 7 days 23 hours ago
        _user("far", last_log=None, last_meep="2026-03-24T00:00:00Z"),  # 8 days ago
        _user("old_meep", last_log="2026-03-31T00:00:00Z", last_meep="2026-01-01T00:00:00Z"),
        _user("none", last_log=None, last_meep=None),
    ]
    got = _classify(spark, users)
    assert {u: got[u].current_status for u in got} == {"near": "active", "far": "inactive", "old_meep": "inactive", "none": "inactive"}


def test_days_active_boundaries(spark):
    users = [
        _user("midnight", signed="2026-03-01T23:00:00Z", last_log="2026-03-02T01:00:00Z"),
        _user("before", signed="2026-03-01T23:00:00Z", last_log="2026-03-01T22:00:00Z"),
        _user("nolog", signed="2026-03-01T23:00:00Z", last_log=None, last_meep=None),
    ]
    got = _classify(spark, users)
    assert {u: got[u].days_active for u in got} == {"midnight": 1, "before": 0, "nolog": 0}


def test_latest_record_wins(spark):
    users = [_user("u", logs=1, fetched=dt.datetime(2026, 3, 1)), _user("u", logs=20, fetched=dt.datetime(2026, 3, 5))]
    got = _classify(spark, users)
    assert got["u"].total_logs == 20


@pytest.mark.parametrize(
    "text, instant",
    [
        ("2026-01-05T10:20:30Z", dt.datetime(2026, 1, 5, 10, 20, 30)),
        ("2026-01-05T10:20:30+02:00", dt.datetime(2026, 1, 5, 8, 20, 30)),
        ("2026-01-05T10:20:30", dt.datetime(2026, 1, 5, 10, 20, 30)),
        ("2026-01-05", dt.datetime(2026, 1, 5)),
        ("2026-01-05T10:20:30Z (58d ago)", dt.datetime(2026, 1, 5, 10, 20, 30)),
        ("(never)", None),
        ("", None),
        (None, None),
    ],
)
def test_activity_times(spark, text, instant):
    from funnelworks.functions import times

    row = spark.createDataFrame([(text,)], "t string").select(times.loose_timestamp("t").alias("t")).first()
    assert row.t == instant
