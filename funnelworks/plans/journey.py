"""User-journey records: flatten, classify and store each user's latest state.

The journey API returns one nested record per user and fetch: timing texts in
mixed formats, profile flags, four counter maps and the last session. Jobs keep
each user's latest fetch, parse the times, derive the journey stage, activity
status and days active, and merge the wide row into the stored journey table
(created stamps survive updates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.times import days_between, loose_timestamp, utc_instant
from funnelworks.operators.latest import latest_per_key
from funnelworks.operators.store import store_for
from funnelworks.sources import read_landed

DEFAULT_AS_OF = "2026-04-01T00:00:00+00:00"
ACTIVE_WITHIN_DAYS = 7

# Counter columns by the map that carries them.
TREATMENT_COUNTERS = ("inhalers", "medications", "supplements")
DETERMINANT_COUNTERS = ("hd_food", "hd_hydration", "hd_sleep", "hd_activity", "hd_stress")
INDICATOR_COUNTERS = ("hi_symptoms", "hi_flareups", "hi_peak_flow", "hi_vitals", "hi_surveys")
MDRIC_COUNTERS = ("mdric_meeps", "mdric_weekly", "mdric_monthly", "mdric_report", "mdric_memories")

CLASSIFY_COLUMNS = (
    "user_id",
    "signed_up_at",
    "last_log_at",
    "last_meep_at",
    "total_logs",
    "journey_stage",
    "current_status",
    "days_active",
)


def _map_sum(m: Column) -> Column:
    """Sum of all values of a counter map, unknown keys too; NULL values count 0."""
    return F.aggregate(
        F.coalesce(F.map_values(m), F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")),
    )


def _get(m: str, key: str) -> Column:
    return F.try_element_at(F.col(m), F.lit(key))


def journey_stage(flags: Column, total_logs: Column, meeps: Column) -> Column:
    """Onboarding, setup, activated, early logger, engaged with reports, or active logger."""
    return (
        F.when(flags == 0, "onboarding")
        .when(flags < 4, "setup")
        .when(total_logs == 0, "activated")
        .when(total_logs < 10, "early_logger")
        .when(meeps > 0, "engaged_mdric")
        .otherwise("active_logger")
    )


def _total_logs() -> Column:
    return _map_sum(F.col("health_determinants")) + _map_sum(F.col("health_indicators"))


def _flag_count() -> Column:
    flags = (F.coalesce(_get("profile_setup", k), F.lit(False)).cast("int") for k in tables.JOURNEY_FLAGS)
    return sum(flags, F.lit(0))


def flatten_journeys(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's latest record as the wide journey row."""
    as_of_ts = F.lit(utc_instant(as_of)).cast("timestamp")
    latest = latest_per_key(records, ["user_id"], ["fetched_at"])
    parsed = latest.select(
        "user_id",
        "fetched_at",
        loose_timestamp("timing.signed_up").alias("signed_up_at"),
        loose_timestamp("timing.first_log").alias("first_log_at"),
        loose_timestamp("timing.last_log").alias("last_log_at"),
        loose_timestamp("timing.last_meep").alias("last_meep_at"),
        loose_timestamp("session.last_login_at").alias("last_login_at"),
        *[F.coalesce(_get("profile_setup", k), F.lit(False)).alias(k) for k in tables.JOURNEY_FLAGS],
        F.coalesce(F.col("session.has_session"), F.lit(False)).alias("has_session"),
        *[F.coalesce(_get("treatments", k), F.lit(0)).alias(k) for k in TREATMENT_COUNTERS],
        *[F.coalesce(_get("health_determinants", k), F.lit(0)).alias(k) for k in DETERMINANT_COUNTERS],
        *[F.coalesce(_get("health_indicators", k), F.lit(0)).alias(k) for k in INDICATOR_COUNTERS],
        *[F.coalesce(_get("mdric", k), F.lit(0)).alias(k) for k in MDRIC_COUNTERS],
        _total_logs().alias("total_logs"),
        _flag_count().alias("_flags"),
        *[F.col(f"session.{c}").alias(c) for c in tables.JOURNEY_SESSION_TEXT],
    )
    recent = F.coalesce(F.col("last_meep_at"), F.col("last_log_at"))
    last_activity = F.coalesce(F.col("last_log_at"), F.col("last_meep_at"))
    since = days_between(as_of_ts, recent)
    span = days_between(last_activity, F.col("signed_up_at"))
    return parsed.select(
        "*",
        journey_stage(F.col("_flags"), F.col("total_logs"), F.col("mdric_meeps")).alias("journey_stage"),
        F.when(since <= ACTIVE_WITHIN_DAYS, "active").otherwise("inactive").alias("current_status"),
        F.when(span.isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), span + 1)).cast("bigint").alias("days_active"),
    ).select(*tables.USER_JOURNEY.data_columns)


def user_journey_job(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Merge each user's latest journey row into the stored journey table; returns it."""
    batch = flatten_journeys(read_landed(spark, base_dir, "journey_users"), as_of)
    stored = store_for(spark, warehouse).upsert(tables.USER_JOURNEY, batch, stamp=utc_instant(as_of))
    return stored.select(*tables.USER_JOURNEY.data_columns)


def journey_classify(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parsed activity times, total logs, stage, status and days active per user."""
    return flatten_journeys(records, as_of).select(*CLASSIFY_COLUMNS)


def journey_classify_job(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Classify users and keep the wide row in the stored journey table."""
    return user_journey_job(spark, base_dir, as_of, warehouse).select(*CLASSIFY_COLUMNS)


def journey_stage_distribution(classified: DataFrame) -> DataFrame:
    """Users per (journey_stage, current_status)."""
    return classified.groupBy("journey_stage", "current_status").agg(F.count(F.lit(1)).alias("users"))


def journey_stage_distribution_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stage and status distribution of the latest journey records."""
    return journey_stage_distribution(journey_classify(read_landed(spark, base_dir, "journey_users"), as_of))


def journey_stage_history(records: DataFrame) -> DataFrame:
    """Each user's stages as periods: ``valid_from``, ``valid_to`` (NULL for the open one), stage and records.

    Records equal in user and fetch time are copies. Neighbouring records with the same stage are
    one period, and a stage that comes back opens a new one. Only the record that opens a period
    is kept with its place among the user's records, from which the period's length follows.
    """
    stage = journey_stage(_flag_count(), _total_logs(), F.coalesce(_get("mdric", "mdric_meeps"), F.lit(0)))
    staged = records.select("user_id", "fetched_at", stage.alias("journey_stage")).groupBy("user_id", "fetched_at")
    staged = staged.agg(F.min("journey_stage").alias("journey_stage"))
    user = Window.partitionBy("user_id").orderBy("fetched_at")
    before = F.lag("journey_stage").over(user)
    numbered = staged.select(
        "*",
        (before.isNull() | (before != F.col("journey_stage"))).alias("_opens"),
        F.row_number().over(user).alias("_place"),
        F.count("*").over(Window.partitionBy("user_id")).alias("_all"),
    )
    opening = numbered.where("_opens")
    next_place = F.coalesce(F.lead("_place").over(user), F.col("_all") + 1)
    return opening.select(
        "user_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(user).alias("valid_to"),
        "journey_stage",
        (next_place - F.col("_place")).cast("bigint").alias("records"),
    )


def journey_stage_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage periods of every user, over all landed journey records."""
    return journey_stage_history(read_landed(spark, base_dir, "journey_users"))


def as_of_instant(as_of=DEFAULT_AS_OF) -> dt.datetime:
    return utc_instant(as_of)
