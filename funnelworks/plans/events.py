"""Product analytics over the raw app event export.

The export lands as day tables: a ``final`` table per day, and ``intraday``
tables for the newest days, which may repeat a day that also has a final
table. Jobs here count events and devices per day, count user-property values,
profile each device's activation and build cohort and funnel reports.

Scale notes: every aggregate is a ``groupBy`` whose partial aggregation runs
map-side, so a device or event name holding a large share of all rows moves one
partial row per map task. Distinct counts over small per-device sets use
``collect_set`` (bounded by days or event names per device) rather than several
``count_distinct``, which would expand the input once per distinct column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.times import as_date, micros_to_utc_date, yyyymmdd_to_date
from funnelworks.operators.store import store_for
from funnelworks.sources import read_landed

DEFAULT_TARGET = "2026-03-31"
DEFAULT_AS_OF = "2026-04-01"
WINDOW_DAYS = 30

# Session-level events counted by the session report.
SESSION_EVENTS = ("session_start", "app_open", "first_open", "user_engagement", "screen_view")

# Test traffic left out of the behaviour profiles: an in-house city, a placeholder
# country and the in-house test device.
EXCLUDED_CITIES = ("Harlow Junction",)
EXCLUDED_COUNTRIES = ("Antarctica",)
EXCLUDED_DEVICES = ("7E570000-0000-4000-8000-0000000000A1",)

# Event counters of the behaviour profile: (output column, event name).
BEHAVIOR_EVENT_COUNTERS = (
    ("total_sessions", "session_start"),
    ("onboarding_events", "onboarding"),
    ("login_events", "login"),
    ("otp_events", "otp"),
    ("health_profile_events", "health_profile"),
    ("today_tab_visits", "today_tab"),
    ("peak_flow_logs", "peak_flow_card"),
    ("symptom_logs", "symptoms_card"),
    ("sleep_logs", "sleep_card"),
    ("treatment_views", "treatment_sheet"),
    ("progress_views", "progress"),
)

# Activation ladder, highest step first: (counter that proves the step, stage name).
ACTIVATION_LADDER = (
    ("today_tab_visits", "Fully Activated"),
    ("health_profile_events", "Health Profile Done"),
    ("otp_events", "Reached OTP"),
    ("login_events", "Reached Login"),
    ("onboarding_events", "Onboarding Only"),
)
BOUNCED = "Bounced"
# The same stages as funnel steps 0..5, lowest first.
FUNNEL_STEPS = (
    "Bounced",
    "Onboarding Only",
    "Reached Login",
    "Reached OTP",
    "Health Profile Done",
    "Fully Activated",
)


# -- shard selection ---------------------------------------------------------


def final_rows(events: DataFrame) -> DataFrame:
    """Rows of final day tables only."""
    return events.where(F.col("shard_kind") == "final")


def window_shards(events: DataFrame, target: dt.date, days: int) -> DataFrame:
    """Final-table rows whose day table lies in ``[target - (days - 1), target]``.

    The filter is on the partition columns, so a partitioned export prunes the
    day tables outside the window at planning time.
    """
    start = target - dt.timedelta(days=days - 1)
    return final_rows(events).where(F.col("shard_date").between(F.lit(start), F.lit(target)))


def event_shard_scan(
    events: DataFrame,
    kind: str = "final",
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Rows of the day tables of one kind (``final``, ``intraday`` or ``best`` per day)
    whose day lies in the inclusive range ``[start, end]`` (open ends allowed).

    The range is on the partition column, so a partitioned export reads only
    the day tables in range.
    """
    if kind == "best":
        rows = best_shard_rows(events)
    else:
        rows = events.where(F.col("shard_kind") == kind)
    if start is not None:
        rows = rows.where(F.col("shard_date") >= F.lit(as_date(start)))
    if end is not None:
        rows = rows.where(F.col("shard_date") <= F.lit(as_date(end)))
    return rows


def best_shard_rows(events: DataFrame) -> DataFrame:
    """Per day table date, the final table's rows if it exists, else the intraday one's.

    The set of day tables is one row per date (bounded by the calendar, not by
    the data volume), so it is broadcast to the scan.
    """
    has_final = (
        events.select("shard_date", "shard_kind")
        .groupBy("shard_date")
        .agg(F.max((F.col("shard_kind") == "final").cast("int")).alias("_has_final"))
    )
    chosen = has_final.select(
        "shard_date",
        F.when(F.col("_has_final") == 1, F.lit("final")).otherwise(F.lit("intraday")).alias("shard_kind"),
    )
    return events.join(F.broadcast(chosen), ["shard_date", "shard_kind"], "left_semi")


def latest_event_shard(events: DataFrame, target: str | dt.date = DEFAULT_TARGET) -> DataFrame:
    """The newest day table in ``[target - 30, target]``; final beats intraday.

    One row (shard_date, shard_kind), or none when no table falls in range.
    The window start never moves. Only the two partition columns are read.
    """
    target = as_date(target)
    start = target - dt.timedelta(days=30)
    shards = (
        events.select("shard_date", "shard_kind")
        .where(F.col("shard_date").between(F.lit(start), F.lit(target)))
        .groupBy("shard_date")
        .agg(F.max((F.col("shard_kind") == "final").cast("int")).alias("_final"))
    )
    return (
        shards.orderBy(F.col("shard_date").desc())
        .limit(1)
        .select(
            "shard_date",
            F.when(F.col("_final") == 1, "final").otherwise("intraday").alias("shard_kind"),
        )
    )


# -- daily counts ------------------------------------------------------------


def _count_events(rows: DataFrame) -> DataFrame:
    return (
        rows.select(yyyymmdd_to_date("event_date").alias("date"), "event_name", "user_pseudo_id")
        .groupBy("date", "event_name")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("user_pseudo_id").alias("unique_users"),
        )
    )


def event_counts(
    events: DataFrame,
    target: str | dt.date = DEFAULT_TARGET,
    window_days: int = WINDOW_DAYS,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Events and distinct devices per event day and exact event name.

    Reads the final day tables of the trailing window. A late row counts under
    its own event day, even one before the window. Repeated rows count again;
    NULL device ids add to ``event_count`` only.
    """
    rows = window_shards(events, as_date(target), window_days)
    if names is not None:
        rows = rows.where(F.col("event_name").isin(list(names)))
    return _count_events(rows)


def all_event_counts(events: DataFrame) -> DataFrame:
    """:func:`event_counts` over every final day table, no window."""
    return _count_events(final_rows(events))


def event_counts_job(
    spark: SparkSession,
    base_dir: str,
    target_date: str | dt.date = DEFAULT_TARGET,
    window_days: int = WINDOW_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Daily trailing refresh of the stored event-count table.

    Recomputes the window's counts and merges them by (date, event_name): keys
    in the window take the new values, older days stay as they were, and a rerun
    with the same target leaves the table unchanged. A larger window is a
    backfill. Returns the stored table.
    """
    batch = event_counts(read_landed(spark, base_dir, "app_events"), target_date, window_days)
    store = store_for(spark, warehouse)
    stored = store.upsert(tables.EVENT_COUNTS, batch, stamp=as_date(target_date))
    return stored.select(*tables.EVENT_COUNTS.data_columns)


trailing_refresh = event_counts_job


def session_event_counts(
    spark: SparkSession,
    base_dir: str,
    target_date: str | dt.date = DEFAULT_TARGET,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Event counts of the five session-level events only."""
    events = read_landed(spark, base_dir, "app_events")
    return event_counts(events, target_date, window_days, names=SESSION_EVENTS)


def latest_event_shard_job(
    spark: SparkSession, base_dir: str, target_date: str | dt.date = DEFAULT_TARGET
) -> DataFrame:
    """The newest available day table at or before the target date."""
    return latest_event_shard(read_landed(spark, base_dir, "app_events"), target_date)


def daily_sessions_devices(events: DataFrame) -> DataFrame:
    """Sessions (``session_start`` rows) and active devices (distinct ``app_open`` devices) per day.

    Over all final day tables; a day appears when it has either event.
    """
    rows = final_rows(events).where(F.col("event_name").isin("session_start", "app_open"))
    return (
        rows.select(yyyymmdd_to_date("event_date").alias("date"), "event_name", "user_pseudo_id")
        .groupBy("date")
        .agg(
            F.count_if(F.col("event_name") == "session_start").cast("bigint").alias("sessions"),
            F.count_distinct(
                F.when(F.col("event_name") == "app_open", F.col("user_pseudo_id"))
            ).alias("active_devices"),
        )
    )


def daily_sessions_devices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and active devices per day from the event export."""
    return daily_sessions_devices(read_landed(spark, base_dir, "app_events"))


def approx_distinct(rows: DataFrame, keys: list[str], column: str, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct ``column`` values per ``keys`` (as ``_n``), in one pass.

    One HyperLogLog sketch per group, merged map-side. ``2 ** sketch_bits`` registers keep
    the relative standard error below 1%, and small groups are counted exactly by the
    sketch itself. Groups with NULL keys are kept.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits))
    return rows.groupBy(*keys).agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("_n"))


def approx_daily_unique_users(spark: SparkSession, base_dir: str, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct devices per event day over all final tables (see :func:`approx_distinct`)."""
    rows = final_rows(read_landed(spark, base_dir, "app_events")).select(
        yyyymmdd_to_date("event_date").alias("date"), "user_pseudo_id"
    )
    counted = approx_distinct(rows, ["date"], "user_pseudo_id", sketch_bits)
    return counted.select("date", F.col("_n").alias("unique_users"))


# -- user properties ---------------------------------------------------------


def property_items(rows: DataFrame) -> DataFrame:
    """One row per event and user property whose string value is not NULL."""
    return (
        rows.select(
            yyyymmdd_to_date("event_date").alias("date"),
            "user_pseudo_id",
            F.explode("user_properties").alias("p"),
        )
        .select(
            "date",
            "user_pseudo_id",
            F.col("p.key").alias("property"),
            F.col("p.value.string_value").alias("value"),
        )
        .where(F.col("value").isNotNull())
    )


def user_property_counts(
    events: DataFrame,
    target: str | dt.date = DEFAULT_TARGET,
    window_days: int = WINDOW_DAYS,
    limit: int = 1000,
) -> DataFrame:
    """Distinct devices per day, property and exact value; the ``limit`` largest kept.

    The cut is over the whole range, not per day (ties by date, property, value),
    and empty values are dropped after it.
    """
    items = property_items(window_shards(events, as_date(target), window_days))
    counts = items.groupBy("date", "property", "value").agg(
        F.count_distinct("user_pseudo_id").alias("user_count")
    )
    top = counts.orderBy(
        F.col("user_count").desc(), F.col("date"), F.col("property"), F.col("value")
    ).limit(limit)
    return top.where(F.col("value") != "")


def user_property_counts_job(
    spark: SparkSession,
    base_dir: str,
    target_date: str | dt.date = DEFAULT_TARGET,
    window_days: int = WINDOW_DAYS,
    limit: int = 1000,
    warehouse: str | None = None,
) -> DataFrame:
    """Top user-property value counts of the window, merged into the stored property table."""
    batch = user_property_counts(read_landed(spark, base_dir, "app_events"), target_date, window_days, limit)
    stored = store_for(spark, warehouse).upsert(tables.USER_PROPERTY_COUNTS, batch, stamp=as_date(target_date))
    return stored.select(*tables.USER_PROPERTY_COUNTS.data_columns)


def approx_user_property_counts(spark: SparkSession, base_dir: str, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct devices per day, property and non-empty value; no top-k cut."""
    items = property_items(final_rows(read_landed(spark, base_dir, "app_events"))).where(F.col("value") != "")
    counted = approx_distinct(items, ["date", "property", "value"], "user_pseudo_id", sketch_bits)
    return counted.select("date", "property", "value", F.col("_n").alias("user_count"))


# -- behaviour profiles ------------------------------------------------------


def activation_stage(prefix: str = "") -> F.Column:
    """The highest activation step proven by the profile's counters, in any order."""
    stage = F.lit(BOUNCED)
    for counter, name in reversed(ACTIVATION_LADDER):
        stage = F.when(F.col(prefix + counter) > 0, F.lit(name)).otherwise(stage)
    return stage


def user_behavior(
    events: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    window_days: int = WINDOW_DAYS,
    excluded_cities: Sequence[str] = EXCLUDED_CITIES,
    excluded_countries: Sequence[str] = EXCLUDED_COUNTRIES,
    excluded_devices: Sequence[str] = EXCLUDED_DEVICES,
    churn_days: int | None = None,
    shard_slack_days: int | None = None,
) -> DataFrame:
    """One behaviour profile per device over ``[as_of - (window + 1), as_of - 1]`` (UTC dates).

    The window is on the event time, not on the day tables, so by default every
    day table is read. ``shard_slack_days`` bounds the scan for large exports:
    only day tables from ``window start - shard_slack_days`` on are read, which
    is exact as long as no row lands in a day table more than that many days
    before its UTC event day.

    Rows come from the best day table per date. Test traffic is left out by
    city, country and device; rows with an unknown city, country or device are
    left out too. Location is that of the device's latest event (ties: smallest
    city, region, country). ``current_status`` is ``Active`` when the device was
    last seen on or after ``as_of - churn_days`` (default ``window + 1``).
    """
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=window_days + 1)
    churn_from = as_of - dt.timedelta(days=(window_days + 1) if churn_days is None else churn_days)
    if shard_slack_days is not None:
        events = events.where(F.col("shard_date") >= F.lit(start - dt.timedelta(days=shard_slack_days)))
    # On the raw column the window reaches the scan, which skips row groups outside it.
    first, last = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (start, as_of))
    first, last = (int(t.timestamp()) * 1_000_000 for t in (first, last))
    in_window = (F.col("event_timestamp") >= first) & (F.col("event_timestamp") < last)
    rows = best_shard_rows(events).where(in_window).select(
        "user_pseudo_id",
        "event_name",
        "event_timestamp",
        F.col("geo.city").alias("city"),
        F.col("geo.region").alias("region"),
        F.col("geo.country").alias("country"),
        micros_to_utc_date("event_timestamp").alias("day"),
    )
    rows = rows.where(
        F.col("city").isNotNull()
        & F.col("country").isNotNull()
        & F.col("user_pseudo_id").isNotNull()
        & ~F.col("city").isin(list(excluded_cities))
        & ~F.col("country").isin(list(excluded_countries))
        & ~F.col("user_pseudo_id").isin(list(excluded_devices))
    )
    counters = [
        F.count_if(F.col("event_name") == name).cast("bigint").alias(col)
        for col, name in BEHAVIOR_EVENT_COUNTERS
    ]
    prof = rows.groupBy("user_pseudo_id").agg(
        # Latest event first, then the smallest location.
        F.min(F.struct((-F.col("event_timestamp")).alias("neg_ts"), "city", "region", "country")).alias("_geo"),
        F.min("day").alias("first_seen_date"),
        F.max("day").alias("last_seen_date"),
        F.size(F.collect_set("day")).cast("bigint").alias("days_actually_active"),
        F.count(F.lit(1)).alias("total_events"),
        F.size(F.collect_set("event_name")).cast("bigint").alias("unique_features_used"),
        *counters,
    )
    return prof.select(
        "user_pseudo_id",
        F.col("_geo.city").alias("city"),
        F.col("_geo.region").alias("region"),
        F.col("_geo.country").alias("country"),
        "first_seen_date",
        "last_seen_date",
        F.datediff("last_seen_date", "first_seen_date").cast("bigint").alias("total_day_span"),
        "days_actually_active",
        "total_events",
        "unique_features_used",
        *[c for c, _ in BEHAVIOR_EVENT_COUNTERS],
        activation_stage().alias("journey_stage"),
        F.when(F.col("last_seen_date") >= F.lit(churn_from), "Active").otherwise("Churned").alias("current_status"),
    ).select(*tables.USER_BEHAVIOR.data_columns)


def user_behavior_job(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    window_days: int = WINDOW_DAYS,
    warehouse: str | None = None,
    excluded_cities: Sequence[str] = EXCLUDED_CITIES,
    excluded_countries: Sequence[str] = EXCLUDED_COUNTRIES,
    excluded_devices: Sequence[str] = EXCLUDED_DEVICES,
    churn_days: int | None = None,
) -> DataFrame:
    """Behaviour profiles of the window merged into the stored behaviour table.

    Devices absent from the window keep their old row. The exclusions and ``churn_days``
    are those of :func:`user_behavior`.
    """
    events = read_landed(spark, base_dir, "app_events")
    batch = user_behavior(
        events, as_of, window_days, excluded_cities, excluded_countries, excluded_devices, churn_days
    )
    stored = store_for(spark, warehouse).upsert(tables.USER_BEHAVIOR, batch, stamp=as_date(as_of))
    return stored.select(*tables.USER_BEHAVIOR.data_columns)


def behavior_stage_funnel(behavior: DataFrame) -> DataFrame:
    """Devices per activation step and devices at that step or beyond; all six steps."""
    spark = behavior.sparkSession
    per_stage = behavior.groupBy("journey_stage").agg(F.count(F.lit(1)).alias("devices"))
    steps = spark.createDataFrame(list(enumerate(FUNNEL_STEPS)), "step int, stage string")
    joined = steps.join(
        F.broadcast(per_stage), steps["stage"] == per_stage["journey_stage"], "left"
    ).select("step", "stage", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))
    beyond = Window.orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn("reached", F.sum("devices").over(beyond).cast("bigint")).orderBy("step")


def behavior_stage_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activation funnel from the window's behaviour profiles."""
    return behavior_stage_funnel(user_behavior(read_landed(spark, base_dir, "app_events")))


def country_user_breakdown(behavior: DataFrame) -> DataFrame:
    """Devices, events, fully activated devices and active days per country."""
    return behavior.groupBy("country").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("total_events").cast("bigint").alias("events"),
        F.count_if(F.col("journey_stage") == "Fully Activated").cast("bigint").alias("fully_activated"),
        F.sum("days_actually_active").cast("bigint").alias("active_days"),
    )


def country_user_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country breakdown of the window's behaviour profiles."""
    return country_user_breakdown(user_behavior(read_landed(spark, base_dir, "app_events")))


def signup_cohort_retention(events: DataFrame) -> DataFrame:
    """Weekly first-seen cohorts and devices retained in each later week.

    A device's week offset k covers ``[first + 7k, first + 7k + 6]`` from its
    own first UTC date; its cohort is the Monday on or before that date. Each
    device's distinct active days are gathered once (bounded by the calendar),
    so the only shuffles are by device and by (cohort, offset).
    """
    rows = best_shard_rows(events).where(F.col("user_pseudo_id").isNotNull())
    per_device = rows.groupBy("user_pseudo_id").agg(
        F.collect_set(micros_to_utc_date("event_timestamp")).alias("days")
    )
    first = F.array_min("days")
    offsets = F.array_distinct(
        F.transform("days", lambda d: F.floor(F.datediff(d, first) / 7).cast("int"))
    )
    weeks = per_device.select(
        F.date_trunc("week", first).cast("date").alias("cohort_week"),
        F.explode(offsets).alias("week_offset"),
    )
    counts = weeks.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("retained"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("retained"))).over(
        Window.partitionBy("cohort_week")
    )
    return counts.select(
        "cohort_week", "week_offset", size.cast("bigint").alias("cohort_size"), "retained"
    )


def signup_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention cohorts from the event export."""
    return signup_cohort_retention(read_landed(spark, base_dir, "app_events"))


# -- reference SQL (DuckDB, landed tables as views) ---------------------------

# Event counts of the default window: final day tables of 2026-03-02..2026-03-31.
EVENT_COUNTS_SQL = """
SELECT strptime(event_date, '%Y%m%d')::DATE AS date, event_name,
       COUNT(*)::BIGINT AS event_count, COUNT(DISTINCT user_pseudo_id)::BIGINT AS unique_users
FROM app_events
WHERE shard_kind = 'final' AND shard_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
GROUP BY 1, 2
"""

SESSION_EVENT_COUNTS_SQL = """
SELECT strptime(event_date, '%Y%m%d')::DATE AS date, event_name,
       COUNT(*)::BIGINT AS event_count, COUNT(DISTINCT user_pseudo_id)::BIGINT AS unique_users
FROM app_events
WHERE shard_kind = 'final' AND shard_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
  AND event_name IN ('session_start', 'app_open', 'first_open', 'user_engagement', 'screen_view')
GROUP BY 1, 2
"""

DAILY_SESSIONS_DEVICES_SQL = """
SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
       (COUNT(*) FILTER (WHERE event_name = 'session_start'))::BIGINT AS sessions,
       (COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'app_open'))::BIGINT AS active_devices
FROM app_events
WHERE shard_kind = 'final' AND event_name IN ('session_start', 'app_open')
GROUP BY 1
"""

LATEST_EVENT_SHARD_SQL = """
SELECT shard_date, CASE WHEN bool_or(shard_kind = 'final') THEN 'final' ELSE 'intraday' END AS shard_kind
FROM app_events
WHERE shard_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
GROUP BY shard_date
ORDER BY shard_date DESC
LIMIT 1
"""

USER_PROPERTY_COUNTS_SQL = """
WITH items AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id,
         p.key AS property, p.value.string_value AS value
  FROM app_events, UNNEST(user_properties) AS t(p)
  WHERE shard_kind = 'final' AND shard_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
    AND p.value.string_value IS NOT NULL
), counts AS (
  SELECT date, property, value, COUNT(DISTINCT user_pseudo_id)::BIGINT AS user_count
  FROM items GROUP BY ALL
), top AS (
  SELECT * FROM counts ORDER BY user_count DESC, date, property, value LIMIT 1000
)
SELECT date, property, value, user_count FROM top WHERE value <> ''
"""

USER_BEHAVIOR_SQL = """
WITH best AS (
  SELECT shard_date, CASE WHEN bool_or(shard_kind = 'final') THEN 'final' ELSE 'intraday' END AS kind
  FROM app_events GROUP BY 1
), rows AS (
  SELECT e.user_pseudo_id, e.event_name, e.event_timestamp,
         e.geo.city AS city, e.geo.region AS region, e.geo.country AS country,
         CAST(make_timestamp(e.event_timestamp) AS DATE) AS day
  FROM app_events e JOIN best b ON e.shard_date = b.shard_date AND e.shard_kind = b.kind
), f AS (
  SELECT * FROM rows
  WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
    AND city IS NOT NULL AND country IS NOT NULL AND user_pseudo_id IS NOT NULL
    AND city <> 'Harlow Junction' AND country <> 'Antarctica'
    AND user_pseudo_id <> '7E570000-0000-4000-8000-0000000000A1'
), geo AS (
  SELECT user_pseudo_id, city, region, country FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id
      ORDER BY event_timestamp DESC, city NULLS FIRST, region NULLS FIRST, country NULLS FIRST) AS rn
    FROM f) WHERE rn = 1
), agg AS (
  SELECT user_pseudo_id, MIN(day) AS first_seen_date, MAX(day) AS last_seen_date,
         COUNT(DISTINCT day)::BIGINT AS days_actually_active, COUNT(*)::BIGINT AS total_events,
         COUNT(DISTINCT event_name)::BIGINT AS unique_features_used,
         (COUNT(*) FILTER (WHERE event_name = 'session_start'))::BIGINT AS total_sessions,
         (COUNT(*) FILTER (WHERE event_name = 'onboarding'))::BIGINT AS onboarding_events,
         (COUNT(*) FILTER (WHERE event_name = 'login'))::BIGINT AS login_events,
         (COUNT(*) FILTER (WHERE event_name = 'otp'))::BIGINT AS otp_events,
         (COUNT(*) FILTER (WHERE event_name = 'health_profile'))::BIGINT AS health_profile_events,
         (COUNT(*) FILTER (WHERE event_name = 'today_tab'))::BIGINT AS today_tab_visits,
         (COUNT(*) FILTER (WHERE event_name = 'peak_flow_card'))::BIGINT AS peak_flow_logs,
         (COUNT(*) FILTER (WHERE event_name = 'symptoms_card'))::BIGINT AS symptom_logs,
         (COUNT(*) FILTER (WHERE event_name = 'sleep_card'))::BIGINT AS sleep_logs,
         (COUNT(*) FILTER (WHERE event_name = 'treatment_sheet'))::BIGINT AS treatment_views,
         (COUNT(*) FILTER (WHERE event_name = 'progress'))::BIGINT AS progress_views
  FROM f GROUP BY 1
)
SELECT a.user_pseudo_id, g.city, g.region, g.country, a.first_seen_date, a.last_seen_date,
       (a.last_seen_date - a.first_seen_date)::BIGINT AS total_day_span,
       a.days_actually_active, a.total_events, a.unique_features_used, a.total_sessions,
       a.onboarding_events, a.login_events, a.otp_events, a.health_profile_events, a.today_tab_visits,
       a.peak_flow_logs, a.symptom_logs, a.sleep_logs, a.treatment_views, a.progress_views,
       CASE WHEN a.today_tab_visits > 0 THEN 'Fully Activated'
            WHEN a.health_profile_events > 0 THEN 'Health Profile Done'
            WHEN a.otp_events > 0 THEN 'Reached OTP'
            WHEN a.login_events > 0 THEN 'Reached Login'
            WHEN a.onboarding_events > 0 THEN 'Onboarding Only'
            ELSE 'Bounced' END AS journey_stage,
       CASE WHEN a.last_seen_date >= DATE '2026-03-01' THEN 'Active' ELSE 'Churned' END AS current_status
FROM agg a JOIN geo g USING (user_pseudo_id)
"""

COUNTRY_USER_BREAKDOWN_SQL = f"""
WITH b AS ({USER_BEHAVIOR_SQL})
SELECT country, COUNT(*)::BIGINT AS devices, SUM(total_events)::BIGINT AS events,
       (COUNT(*) FILTER (WHERE journey_stage = 'Fully Activated'))::BIGINT AS fully_activated,
       SUM(days_actually_active)::BIGINT AS active_days
FROM b GROUP BY country
"""

BEHAVIOR_STAGE_FUNNEL_SQL = f"""
WITH b AS ({USER_BEHAVIOR_SQL}),
steps(step, stage) AS (VALUES (0, 'Bounced'), (1, 'Onboarding Only'), (2, 'Reached Login'),
                              (3, 'Reached OTP'), (4, 'Health Profile Done'), (5, 'Fully Activated')),
per AS (SELECT s.step, s.stage, COUNT(b.user_pseudo_id)::BIGINT AS devices
        FROM steps s LEFT JOIN b ON b.journey_stage = s.stage GROUP BY 1, 2)
SELECT step, stage, devices,
       (SUM(devices) OVER (ORDER BY step DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS reached
FROM per
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH best AS (
  SELECT shard_date, CASE WHEN bool_or(shard_kind = 'final') THEN 'final' ELSE 'intraday' END AS kind
  FROM app_events GROUP BY 1
), rows AS (
  SELECT e.user_pseudo_id AS u, CAST(make_timestamp(e.event_timestamp) AS DATE) AS d
  FROM app_events e JOIN best b ON e.shard_date = b.shard_date AND e.shard_kind = b.kind
  WHERE e.user_pseudo_id IS NOT NULL
), firsts AS (
  SELECT u, MIN(d) AS f FROM rows GROUP BY u
), offs AS (
  SELECT DISTINCT r.u, CAST(date_trunc('week', f.f) AS DATE) AS cw, CAST((r.d - f.f) // 7 AS INT) AS k
  FROM rows r JOIN firsts f USING (u)
), c AS (
  SELECT cw, k, COUNT(*) AS n FROM offs GROUP BY 1, 2
)
SELECT cw AS cohort_week, k AS week_offset,
       (MAX(n) FILTER (WHERE k = 0) OVER (PARTITION BY cw))::BIGINT AS cohort_size, n::BIGINT AS retained
FROM c
"""
