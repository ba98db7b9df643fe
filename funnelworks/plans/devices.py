"""Devices over time: how many are active in sliding windows, and how onboarding goes.

All figures are exact and come from the best day table per date. A test device that holds a
large share of all rows is reduced to its days, or to its earliest matching event, while
the rows are still spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.functions.times import micros_to_utc_date
from funnelworks.operators.medians import exact_medians
from funnelworks.plans.events import best_shard_rows
from funnelworks.sources import read_landed

# Trailing windows of the active-device report, in days.
ACTIVE_WINDOWS = (("dau", 1), ("wau", 7), ("mau", 30))

# Events that mark the activation steps, in order.
ONBOARDING_STEPS = ("onboarding", "login", "otp", "health_profile", "today_tab")

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _device_rows(events: DataFrame) -> DataFrame:
    return best_shard_rows(events).where(F.col("user_pseudo_id").isNotNull())


def rolling_active_devices(events: DataFrame) -> DataFrame:
    """Distinct devices on each day and in the 7 and 30 days up to it, and daily over monthly ones.

    An active day counts a device in for as many days as the window is long, or until its next
    active day takes over. So each active day adds one where it starts to count and takes one
    off where it stops, and the sums up to a day are that day's distinct devices. Nothing is
    copied for each day of a window.
    """
    days = _device_rows(events).select("user_pseudo_id", micros_to_utc_date("event_timestamp").alias("date")).distinct()
    following = F.lead("date").over(Window.partitionBy("user_pseudo_id").orderBy("date"))
    spans = days.withColumn("next", following)
    changes = [F.struct("date", *[F.lit(1).alias(name) for name, _ in ACTIVE_WINDOWS], F.lit(1).alias("active"))]
    for name, length in ACTIVE_WINDOWS:
        stop = F.least(F.date_add("date", length), F.col("next"))
        off = [F.lit(-1 if name == other else 0).alias(other) for other, _ in ACTIVE_WINDOWS]
        changes.append(F.struct(stop.alias("date"), *off, F.lit(0).alias("active")))
    names = [name for name, _ in ACTIVE_WINDOWS]
    steps = spans.select(F.explode(F.array(*changes)).alias("c")).select("c.*").groupBy("date")
    steps = steps.agg(*[F.sum(c).alias(c) for c in (*names, "active")])
    # One row per calendar day from here on.
    upto = Window.partitionBy(F.lit(1)).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    found = steps.select("date", "active", *[F.sum(c).over(upto).alias(c) for c in names]).where("active > 0")
    return found.select("date", *names, (F.col("dau") / F.col("mau")).alias("stickiness"))


def rolling_active_devices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active devices of every day with events."""
    return rolling_active_devices(read_landed(spark, base_dir, "app_events"))


def weekly_device_flow(events: DataFrame) -> DataFrame:
    """Devices per week (from Monday): active, new, kept from the week before, returned and lost.

    A device is first reduced to the weeks it was active in. Each of them counts once in its own
    week, and as lost in the following one if the device is missing there. Weeks without any
    device between the first and the last are given with zeros.
    """
    week = F.date_trunc("week", micros_to_utc_date("event_timestamp")).cast("date")
    weeks = _device_rows(events).select("user_pseudo_id", week.alias("week")).distinct()
    own = Window.partitionBy("user_pseudo_id").orderBy("week")
    weeks = weeks.select("week", F.lag("week").over(own).alias("before"), F.lead("week").over(own).alias("next"))
    gap = F.datediff("week", "before")
    names = ("active", "new", "kept", "returned", "lost")

    def counted(day, *flags):
        return F.struct(day.alias("week"), *[F.coalesce(f.cast("int"), F.lit(0)).alias(n) for f, n in zip(flags, names)])

    yes, no = F.lit(True), F.lit(False)
    here = counted(F.col("week"), yes, F.col("before").isNull(), gap == 7, gap > 7, no)
    after = counted(F.date_add("week", 7), no, no, no, no, F.coalesce(F.datediff("next", "week") > 7, yes))
    steps = weeks.select(F.explode(F.array(here, after)).alias("c")).select("c.*").groupBy("week")
    # One row per week from here on.
    steps = steps.agg(*[F.sum(n).alias(n) for n in names])
    every = Window.partitionBy(F.lit(1))
    until = F.coalesce(F.date_sub(F.lead("week").over(every.orderBy("week")), 7), F.col("week"))
    last = F.max(F.when(F.col("active") > 0, F.col("week"))).over(every)
    filled = steps.withColumns({"until": until, "last": last}).withColumn(
        "week_start", F.explode(F.sequence("week", "until", F.expr("interval 7 days")))
    )
    counts = [F.when(F.col("week_start") == F.col("week"), F.col(n)).otherwise(0).alias(n) for n in names]
    return filled.where(F.col("week_start") <= F.col("last")).select("week_start", *counts)


def weekly_device_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, kept, returned and lost devices of every week."""
    return weekly_device_flow(read_landed(spark, base_dir, "app_events"))


def onboarding_times(events: DataFrame) -> DataFrame:
    """When each device reached each activation step: ``user_pseudo_id``, ``step``, ``reached``, ``took``.

    A step is reached at its earliest event at or after the time of the step before, so steps
    done out of order don't count. Times are in microseconds; ``took`` is NULL for the first step.
    """
    rows = _device_rows(events).select("user_pseudo_id", "event_name", "event_timestamp")
    reached, found = None, []
    for step, name in enumerate(ONBOARDING_STEPS, 1):
        own = rows.where(F.col("event_name") == name).drop("event_name")
        if reached is None:
            before = F.lit(None).cast("bigint")
        else:
            earlier = reached.select("user_pseudo_id", F.col("reached").alias("_before"))
            own = own.join(earlier, "user_pseudo_id").where(F.col("event_timestamp") >= F.col("_before"))
            before = F.min("_before")
        reached = own.groupBy("user_pseudo_id").agg(F.min("event_timestamp").alias("reached"), before.alias("_from"))
        reached = reached.select(
            "user_pseudo_id", F.lit(step).alias("step"), "reached", (F.col("reached") - F.col("_from")).alias("took")
        )
        found.append(reached)
    return reduce(DataFrame.unionByName, found)


def onboarding_timing(events: DataFrame) -> DataFrame:
    """Devices per activation step, their share of the step before and the median hours in between."""
    timed = exact_medians(
        onboarding_times(events).withColumn("took", F.coalesce("took", F.lit(0))), "step", "took", MICROS_PER_MINUTE
    )
    names = events.sparkSession.createDataFrame(list(enumerate(ONBOARDING_STEPS, 1)), "step int, event_name string")
    steps = names.join(timed, "step", "left").withColumn("devices", F.coalesce("n", F.lit(0)).cast("bigint"))
    before = F.lag("devices").over(Window.partitionBy(F.lit(1)).orderBy("step"))
    return steps.select(
        "step",
        "event_name",
        "devices",
        F.when(before > 0, 100.0 * F.col("devices") / before).alias("conversion_pct"),
        F.when(F.col("step") > 1, F.col("median") / MICROS_PER_HOUR).alias("median_hours"),
    ).orderBy("step")


def onboarding_timing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How devices pass the activation steps, over all landed events."""
    return onboarding_timing(read_landed(spark, base_dir, "app_events"))


# -- reference SQL (DuckDB, landed tables as views) ---------------------------

_BEST_ROWS_SQL = """
best AS (
  SELECT user_pseudo_id, event_name, event_timestamp FROM app_events JOIN (
    SELECT shard_date, CASE WHEN bool_or(shard_kind = 'final') THEN 'final' ELSE 'intraday' END AS shard_kind
    FROM app_events GROUP BY 1) USING (shard_date, shard_kind)
  WHERE user_pseudo_id IS NOT NULL
)"""

WEEKLY_DEVICE_FLOW_SQL = f"""
WITH {_BEST_ROWS_SQL}, active AS (
  SELECT DISTINCT user_pseudo_id AS device, CAST(date_trunc('week', make_timestamp(event_timestamp)) AS DATE) AS week
  FROM best
), firsts AS (
  SELECT device, MIN(week) AS first_week FROM active GROUP BY 1
), weeks AS (
  SELECT CAST(g.week AS DATE) AS week
  FROM (SELECT MIN(week) AS a, MAX(week) AS b FROM active) r, generate_series(r.a, r.b, INTERVAL 7 DAY) g(week)
), joined AS (
  SELECT w.week, f.first_week, a.device IS NOT NULL AS here, b.device IS NOT NULL AS before
  FROM weeks w CROSS JOIN firsts f
  LEFT JOIN active a ON a.device = f.device AND a.week = w.week
  LEFT JOIN active b ON b.device = f.device AND b.week = w.week - 7
)
SELECT week, COUNT(*) FILTER (here), COUNT(*) FILTER (here AND first_week = week), COUNT(*) FILTER (here AND before),
       COUNT(*) FILTER (here AND NOT before AND first_week < week), COUNT(*) FILTER (before AND NOT here)
FROM joined GROUP BY week
"""

ROLLING_ACTIVE_DEVICES_SQL = f"""
WITH {_BEST_ROWS_SQL}, days AS (
  SELECT DISTINCT user_pseudo_id, CAST(make_timestamp(event_timestamp) AS DATE) AS date FROM best
), dates AS (SELECT DISTINCT date FROM days), counts AS (
  SELECT t.date, COUNT(DISTINCT CASE WHEN d.date = t.date THEN d.user_pseudo_id END) AS dau,
         COUNT(DISTINCT CASE WHEN d.date > t.date - 7 THEN d.user_pseudo_id END) AS wau,
         COUNT(DISTINCT d.user_pseudo_id) AS mau
  FROM dates t JOIN days d ON d.date BETWEEN t.date - 29 AND t.date GROUP BY 1
)
SELECT date, dau, wau, mau, dau / mau AS stickiness FROM counts
"""


def _onboarding_sql() -> str:
    parts = [_BEST_ROWS_SQL.strip()]
    for step, name in enumerate(ONBOARDING_STEPS, 1):
        if step == 1:
            parts.append(f"s1 AS (SELECT user_pseudo_id, MIN(event_timestamp) AS t, NULL AS took FROM best "
                         f"WHERE event_name = '{name}' GROUP BY 1)")
        else:
            parts.append(f"s{step} AS (SELECT b.user_pseudo_id, MIN(b.event_timestamp) AS t, "
                         f"MIN(b.event_timestamp) - MIN(p.t) AS took FROM best b JOIN s{step - 1} p USING (user_pseudo_id) "
                         f"WHERE b.event_name = '{name}' AND b.event_timestamp >= p.t GROUP BY 1)")
    rows = " UNION ALL ".join(
        f"SELECT {step} AS step, '{name}' AS event_name, COUNT(*) AS devices, MEDIAN(took) / 3.6e9 AS h FROM s{step}"
        for step, name in enumerate(ONBOARDING_STEPS, 1)
    )
    return (
        f"WITH {', '.join(parts)}, r AS ({rows}) SELECT step, event_name, devices, "
        "100.0 * devices / NULLIF(LAG(devices) OVER (ORDER BY step), 0) AS conversion_pct, h AS median_hours FROM r"
    )


ONBOARDING_TIMING_SQL = _onboarding_sql()
