"""Visits: each device's events split where it was silent for more than half an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.operators.store import store_for
from funnelworks.plans.events import best_shard_rows
from funnelworks.sources import read_landed

GAP_MINUTES = 30
_GAP = GAP_MINUTES * 60_000_000


def device_sessions(events: DataFrame) -> DataFrame:
    """One row per visit: its device, first and last event, and numbers of events, screens and event names.

    An event landed more than once counts once. Events in the same half hour of the clock are
    never further apart than a visit allows, so they are summed up first, and only these sums
    are put in order. A device has 48 of them a day at most, however many events it sends.
    """
    rows = best_shard_rows(events).where(F.col("user_pseudo_id").isNotNull())
    single = rows.select("user_pseudo_id", F.col("event_timestamp").alias("at"), "event_name").distinct()
    slots = single.groupBy("user_pseudo_id", F.floor(F.col("at") / _GAP).alias("slot")).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "screen_view").alias("screen_views"),
        F.collect_set("event_name").alias("names"),
    )
    own = Window.partitionBy("user_pseudo_id").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(own) > _GAP, F.lit(True)).cast("int")
    numbered = slots.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(own))
    return numbered.groupBy("user_pseudo_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("screen_views").alias("screen_views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("names")))).cast("bigint").alias("distinct_events"),
    ).drop("visit")


def without_replaced(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The ``stored`` visits that don't begin within a ``fresh`` one of their device.

    Visits are compared day by day, and a device has 48 a day at most.
    """
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    spans = fresh.select(
        F.col("user_pseudo_id").alias("device"), F.explode(days).alias("day"),
        F.col("session_start").alias("begin"), F.col("session_end").alias("end"),
    )
    start = F.col("session_start")
    within = (F.col("user_pseudo_id") == F.col("device")) & (F.to_date(start) == F.col("day")) & start.between(F.col("begin"), F.col("end"))
    return stored.join(spans, within, "left_anti")


def device_sessions_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the stored visits up to date with the landed events; returns the stored table.

    A visit takes the place of all stored ones that begin within it, so a late event that joins
    two of them leaves one. Stored visits of days that are no longer landed stay. The landed
    day tables must hold whole visits.
    """
    store, spec = store_for(spark, warehouse), tables.DEVICE_SESSIONS
    fresh = device_sessions(read_landed(spark, base_dir, "app_events"))
    store.recover(spec)
    if store.exists(spec):
        fresh = without_replaced(store.read(spec), fresh).unionByName(fresh)
    return store.replace_partitions(spec, fresh)


# Reference SQL (DuckDB, landed tables as views).
DEVICE_SESSIONS_SQL = f"""
WITH single AS (
  SELECT DISTINCT user_pseudo_id, event_timestamp AS ts, event_name FROM app_events
  WHERE user_pseudo_id IS NOT NULL AND (shard_kind = 'final'
    OR shard_date NOT IN (SELECT shard_date FROM app_events WHERE shard_kind = 'final'))
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_pseudo_id ORDER BY ts) > {_GAP}, true) AS opens FROM single
), numbered AS (
  SELECT *, SUM(CAST(opens AS INT)) OVER (PARTITION BY user_pseudo_id ORDER BY ts) AS visit FROM marked
)
SELECT user_pseudo_id, make_timestamp(MIN(ts)), make_timestamp(MAX(ts)), COUNT(*),
       COUNT(*) FILTER (event_name = 'screen_view'), COUNT(DISTINCT event_name)
FROM numbered GROUP BY user_pseudo_id, visit
"""
