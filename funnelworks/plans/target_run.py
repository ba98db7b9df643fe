"""Runs over what landed for a date or a range, merged into the stored tables step by step.

A run is a list of steps. Each reads only its source's window, and its rows are merged into
its own table, so rows outside the window keep their stored values. A step whose source has
no data is skipped alone. Finished steps are noted beside the tables: a run that stopped is
taken up where it ended, and a run that was complete starts anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.times import as_date
from funnelworks.operators.store import TableSpec, TableStore, store_for
from funnelworks.plans import ads, dashboard, events, journey, social, store_reports, video
from funnelworks.session import fresh_folder
from funnelworks.sources import read_landed
from funnelworks.sources.landed import landed_between

DEFAULT_TARGET = "2026-03-02"
DEFAULT_RANGE = ("2026-02-01", "2026-02-28")

REDDIT_DAYS = 7  # Community-site reports are read again for a week.
POST_DAYS = 30
JOURNEY_DAYS = 90

_NOTES = "run string, attempt int, job string, row_count bigint, first_date date, last_date date"


@dataclass(frozen=True)
class Step:
    """One job of a run: the rows it merges, computed when the step runs, and their table."""

    job: str
    spec: TableSpec
    rows: Callable[[], DataFrame]
    keep_when_null: tuple[str, ...] = ()


def merge_step(store: TableStore, step: Step, stamp: dt.date) -> tuple:
    """Merge a step's rows; returns their number and first and last date. No rows, no merge."""
    path = fresh_folder(store.spark, "step")
    rows = step.rows()
    rows.write.parquet(path)
    written = store.spark.read.schema(rows.schema).parquet(path)
    day = F.col("date") if "date" in written.columns else F.lit(None).cast("date")
    found = written.agg(F.count(F.lit(1)), F.min(day), F.max(day)).first()
    if found[0]:
        store.upsert(step.spec, written, stamp=stamp, keep_when_null=step.keep_when_null)
    store.discard(path)
    return tuple(found)


def run_steps(store: TableStore, run: str, steps: list[Step], stamp: dt.date) -> list[tuple]:
    """Run the steps that the last attempt of ``run`` didn't finish; returns a row per step."""
    path = f"{store.root}/_runs/{run}"
    noted = store.spark.read.schema(_NOTES).parquet(path).collect() if store.has_rows(path) else []
    attempt = max((n.attempt for n in noted), default=1)
    done = {n.job: tuple(n)[2:] for n in noted if n.attempt == attempt}
    if all(step.job in done for step in steps):
        attempt, done = attempt + 1, {}
    for step in steps:
        if step.job not in done:
            done[step.job] = (step.job, *merge_step(store, step, stamp))
            note = store.spark.createDataFrame([(run, attempt, *done[step.job])], _NOTES)
            note.coalesce(1).write.mode("append").parquet(path)
    return [done[step.job] for step in steps]


def ad_steps(store: TableStore, pages: Callable[[str], DataFrame]) -> list[Step]:
    """The four ad jobs over the pages that ``pages`` gives for a source."""
    return [
        Step(job.name, job.spec, lambda source=source: ads.checked_batch(store, source, pages(source)))
        for source, job in ads.AD_JOBS.items()
    ]


def target_steps(store: TableStore, base_dir: str, target: dt.date) -> list[Step]:
    """Every source job with its window for ``target``."""
    landed = partial(landed_between, store.spark, base_dir)
    whole = partial(read_landed, store.spark, base_dir)

    def back(days: int) -> dt.date:
        return target - dt.timedelta(days=days)

    def recent(posts: DataFrame) -> DataFrame:
        return posts.where(F.col("date") >= F.lit(back(POST_DAYS)))

    def ad_pages(source: str) -> DataFrame:
        return landed("ad_pages", back(REDDIT_DAYS - 1) if source == "reddit_ads" else target, target)

    as_of = target + dt.timedelta(days=1)
    pages = landed("social_pages", target, target)
    reports, items = landed("video_reports", target, target), whole("video_items")
    manifest = landed("store_manifest", target, target)
    records = landed("journey_users", back(JOURNEY_DAYS - 1), as_of)
    return [
        *ad_steps(store, ad_pages),
        Step("meta_page_job", tables.META_PAGE_DAILY, lambda: social.meta_page_daily(pages)),
        Step("tiktok_account_job", tables.TIKTOK_ACCOUNT, lambda: social.tiktok_account_daily(pages)),
        Step("tiktok_videos_job", tables.TIKTOK_VIDEOS, lambda: social.tiktok_videos(pages)),
        Step("facebook_post_insights", tables.SOCIAL_POSTS, lambda: recent(social.facebook_post_insights(pages))),
        Step("instagram_media_insights", tables.SOCIAL_POSTS, lambda: recent(social.instagram_media_insights(pages))),
        _store_step(manifest, whole("store_lines")),
        Step("channel_daily_job", tables.CHANNEL_DAILY, lambda: video.channel_daily(reports)),
        Step("top_videos_job", tables.TOP_VIDEOS, lambda: video.top_videos(reports, items)),
        Step("video_window_job", tables.VIDEO_WINDOW, lambda: video.video_window(reports, items)),
        Step("event_counts_job", tables.EVENT_COUNTS, lambda: events.event_counts(whole("app_events"), target)),
        Step(
            "user_property_counts_job",
            tables.USER_PROPERTY_COUNTS,
            lambda: events.user_property_counts(whole("app_events"), target),
        ),
        Step("user_behavior_job", tables.USER_BEHAVIOR, lambda: events.user_behavior(whole("app_events"), as_of)),
        Step("journey_classify", tables.USER_JOURNEY, lambda: journey.flatten_journeys(records, as_of)),
    ]


def _store_step(manifest: DataFrame, lines: DataFrame) -> Step:
    return Step(
        "store_daily_job",
        tables.STORE_DAILY,
        lambda: store_reports.store_daily(manifest, lines),
        tuple(store_reports.ENGAGEMENT_COLUMNS),
    )


def target_date_run(
    spark: SparkSession, base_dir: str, target_date: str | dt.date = DEFAULT_TARGET, warehouse: str | None = None
) -> DataFrame:
    """Run every source job for one date; returns the rows merged per job and their dates."""
    target, store = as_date(target_date), store_for(spark, warehouse)
    rows = run_steps(store, f"target-{target}", target_steps(store, base_dir, target), target)
    return spark.createDataFrame(rows, "job string, row_count bigint, first_date date, last_date date")


def backfill_steps(store: TableStore, base_dir: str, start: dt.date, end: dt.date) -> list[Step]:
    """The jobs that the daily summary needs, over what landed from ``start`` to ``end``."""
    landed = partial(landed_between, store.spark, base_dir)
    lines = read_landed(store.spark, base_dir, "store_lines")
    return [
        Step(
            "event_counts_job", tables.EVENT_COUNTS, lambda: events.all_event_counts(landed("app_events", start, end))
        ),
        _store_step(landed("store_manifest", start, end), lines),
        Step(
            "channel_daily_job", tables.CHANNEL_DAILY, lambda: video.channel_daily(landed("video_reports", start, end))
        ),
        *ad_steps(store, lambda source: landed("ad_pages", start, end)),
    ]


def backfill_range(
    spark: SparkSession,
    base_dir: str,
    start: str | dt.date = DEFAULT_RANGE[0],
    end: str | dt.date = DEFAULT_RANGE[1],
    warehouse: str | None = None,
) -> DataFrame:
    """Merge what landed from ``start`` to ``end`` and rebuild those days of the stored daily summary.

    The summary is computed from the stored tables alone, so data that landed outside the range
    counts only if an earlier run has stored it. Returns the summary's days in the range.
    """
    start, end = as_date(start), as_date(end)
    store = store_for(spark, warehouse or fresh_folder(spark, "backfill"))
    run_steps(store, f"backfill-{start}-{end}", backfill_steps(store, base_dir, start, end), end)
    inside = F.col("date").between(F.lit(start), F.lit(end))
    stored = store.upsert(tables.DAILY_SUMMARY, dashboard.stored_daily_summary(store).where(inside), stamp=end)
    return stored.where(inside).select(*tables.DAILY_SUMMARY.data_columns)
