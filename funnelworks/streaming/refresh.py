"""Keep stored tables current as landed files arrive (Structured Streaming).

Each stream reads a landing folder incrementally (``trigger(availableNow)``, a few
micro-batches however many files have landed) and, in ``foreachBatch``, merges what
the batch changes into the stored table. What later batches need of earlier ones is
kept in tables below the stream's checkpoint, partitioned by day: events per day, event
name and device, and the current ad pages per report day. A micro-batch reads only
the days it touches of these, never the landing folder.

A restarted stream resumes from its checkpoint, and replaying a micro-batch gives the
same tables, so nothing is lost or counted twice. A stream with a new checkpoint starts
with nothing kept and reads every landed file again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.times import yyyymmdd_to_date
from funnelworks.operators.latest import current_pages
from funnelworks.operators.store import TableSpec, TableStore, store_for
from funnelworks.plans import ads, events, journey
from funnelworks.session import fresh_folder, prepare
from funnelworks.sources import landed_path
from funnelworks.sources.pages import AD_PAGE_GROUP
from funnelworks.sources.schemas import LANDED

# Events per day, event name and device that each micro-batch brought, in a folder per day and batch.
DEVICE_EVENTS = TableSpec(
    "device_events_by_batch",
    (
        ("date", "date", None),
        ("event_name", "string", None),
        ("user_pseudo_id", "string", None),
        ("events", "bigint", 0),
        ("batch", "bigint", None),
    ),
    key=("date", "batch", "event_name", "user_pseudo_id"),
    partition_by="date",
    stamped=False,
)
# The landed pages that count so far.
CURRENT_AD_PAGES = TableSpec(
    "current_ad_pages",
    (
        ("page_id", "bigint", None),
        ("source", "string", None),
        ("account_id", "string", None),
        ("report_date", "date", None),
        ("fetched_at", "timestamp", None),
        ("page_no", "int", None),
        ("body", "string", None),
    ),
    key=("report_date", "page_id"),
    partition_by="report_date",
    stamped=False,
)
# Per report day, the ad metrics each (source, account) contributed, by item date.
AD_CONTRIBUTIONS = TableSpec(
    "ad_report_contributions",
    (
        ("report_date", "date", None),
        ("source", "string", None),
        ("account_id", "string", None),
        ("date", "date", None),
        ("channel", "string", None),
        ("impressions", "bigint", 0),
        ("clicks", "bigint", 0),
        ("spend", "decimal(14,2)", 0),
        ("installs", "bigint", None),
    ),
    key=("report_date", "source", "account_id", "date", "channel"),
    partition_by="report_date",
)

# A run takes the files that have landed in so many micro-batches at most. Each one goes through all rows
# kept of the days or users it touches, so batches of a fixed size would make a backlog cost its square.
BATCHES_PER_RUN = 2


def stream_landed(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over landed table ``name``: its folder, or its single file in ``base_dir``.

    Without ``files_per_batch`` the micro-batches grow with the number of landed files.
    """
    prepare(spark)
    path = landed_path(base_dir, name)
    if files_per_batch is None:
        files = spark.read.schema(LANDED[name]).parquet(path).inputFiles()
        files_per_batch = max(1, math.ceil(len(files) / BATCHES_PER_RUN))
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(LANDED[name]).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(base_dir)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def event_counts_stream(
    spark: SparkSession,
    base_dir: str,
    warehouse: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the event-count table from arriving event files; returns the stored table.

    Distinct devices can't be added up over micro-batches, so the devices of each day and
    event are kept, and a batch recounts the days it has events of.
    """
    store = store_for(spark, warehouse)
    checkpoint = checkpoint or fresh_folder(spark, "event-counts-stream")
    kept = TableStore(spark, f"{checkpoint}/kept")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = events.final_rows(batch).select(
            yyyymmdd_to_date("event_date").alias("date"), "event_name", "user_pseudo_id"
        )
        days = [r[0] for r in fresh.select("date").distinct().collect()]
        if not days:
            return
        # Only what the batch brings is written. A batch that runs again overwrites its own folders.
        added = fresh.groupBy("date", "event_name", "user_pseudo_id").agg(F.count(F.lit(1)).alias("events"))
        rows = added.withColumn("batch", F.lit(epoch_id)).hint("rebalance", F.col("date")).write.mode("overwrite")
        rows.option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(kept.path(DEVICE_EVENTS))
        counts = kept.read_partitions(DEVICE_EVENTS, days).groupBy("date", "event_name").agg(
            F.sum("events").alias("event_count"),
            F.count_distinct("user_pseudo_id").alias("unique_users"),
        )
        store.upsert(tables.EVENT_COUNTS, counts)

    _run(stream_landed(spark, base_dir, "app_events", files_per_batch), handle, checkpoint)
    return store.read(tables.EVENT_COUNTS).select(*tables.EVENT_COUNTS.data_columns)


def ad_spend_stream(
    spark: SparkSession,
    base_dir: str,
    warehouse: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the per-day, per-channel ad metrics table from arriving ad pages; returns it.

    A micro-batch names the report days it touches. Their current pages (latest
    fetch, so a later fetch replaces an earlier one whenever it arrives, and a
    page landed twice counts once) are chosen from those kept so far and the new ones.
    Their contributions replace those report days, after the item dates whose totals
    can have changed are re-summed.
    """
    store = store_for(spark, warehouse)
    checkpoint = checkpoint or fresh_folder(spark, "ad-spend-stream")
    kept = TableStore(spark, f"{checkpoint}/kept")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        report_days = [r[0] for r in batch.select("report_date").distinct().collect() if r[0] is not None]
        if not report_days:
            return
        kept.recover(CURRENT_AD_PAGES)
        known = kept.read_partitions(CURRENT_AD_PAGES, report_days)
        landed = known.unionByName(batch.where(F.col("report_date").isNotNull())).dropDuplicates(["page_id"])
        kept.replace_partitions(CURRENT_AD_PAGES, current_pages(landed, AD_PAGE_GROUP))
        pages = kept.read_partitions(CURRENT_AD_PAGES, report_days)
        # Item dates the replaced report days contributed to before this batch.
        before = {
            r[0]
            for r in _rows(store.read(AD_CONTRIBUTIONS))
            .where(F.col("report_date").isin(report_days))
            .select("date")
            .distinct()
            .collect()
        }
        # Written out for the three steps below, so that the page bodies are parsed once.
        items = ads.sum_channel_metrics(ads.channel_items(pages), [*AD_PAGE_GROUP, "date", "channel"])
        run = store.new_run(AD_CONTRIBUTIONS)
        items.write.parquet(f"{run}/batch")
        fresh = spark.read.schema(items.schema).parquet(f"{run}/batch")
        after = {r[0] for r in fresh.select("date").distinct().collect()}
        touched = [d for d in before | after if d is not None]
        # Totals go first. If the stream stops before the contributions are replaced, the replay
        # still finds the dates they had and sums those again.
        if touched:
            others = _rows(store.read(AD_CONTRIBUTIONS)).where(~F.col("report_date").isin(report_days))
            rows = others.select(*fresh.columns).unionByName(fresh).where(F.col("date").isin(touched))
            totals = ads.sum_channel_metrics(rows, ["date", "channel"])
            store.replace_partitions(tables.CHANNEL_METRICS, _with_markers(totals, "date", touched))
        store.replace_partitions(AD_CONTRIBUTIONS, _with_markers(fresh, "report_date", report_days))
        store.discard(run)

    _run(stream_landed(spark, base_dir, "ad_pages", files_per_batch), handle, checkpoint)
    return _rows(store.read(tables.CHANNEL_METRICS)).select(*tables.CHANNEL_METRICS.data_columns)


def _with_markers(rows: DataFrame, part: str, values: list) -> DataFrame:
    """Add an empty marker row for each partition value that has no rows, so a
    partition rewrite also empties it; readers drop marker rows."""
    spark = rows.sparkSession
    wanted = spark.createDataFrame([(v,) for v in values], f"{part} date")
    empty = wanted.join(rows.select(part).distinct(), part, "left_anti")
    return rows.unionByName(empty, allowMissingColumns=True)


def _rows(stored: DataFrame) -> DataFrame:
    """Stored rows without partition markers."""
    return stored.where(F.col("channel").isNotNull())


def journey_latest_stream(
    spark: SparkSession,
    base_dir: str,
    as_of=journey.DEFAULT_AS_OF,
    warehouse: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each user's journey classification current as records arrive; returns it.

    A record replaces the stored row of its user only when its fetch time is
    later, so records may arrive in any order and exact repeats change nothing.
    """
    store = store_for(spark, warehouse)
    checkpoint = checkpoint or fresh_folder(spark, "journey-stream")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = journey.flatten_journeys(batch, as_of)
        store.upsert(tables.USER_JOURNEY, rows, stamp=journey.as_of_instant(as_of), newer="fetched_at")

    _run(stream_landed(spark, base_dir, "journey_users", files_per_batch), handle, checkpoint)
    return store.read(tables.USER_JOURNEY).select(*journey.CLASSIFY_COLUMNS)
