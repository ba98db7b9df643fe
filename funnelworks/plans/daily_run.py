"""The daily run: every source job for one target date, then the reports over the stored tables.

Jobs run in order into one warehouse (the session's ``funnelworks.warehouse`` or a fresh
folder), each over its own window: the paid channels, social pages, short video, the app
store, video analytics, product events and user journeys, then channel exports and the watch
log. The daily summary and the dashboard series are computed from the stored tables alone, so
they hold every day that some run has stored. The result lists every stored table with its row
count, so a scheduler can check the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.times import as_date
from funnelworks.operators.store import TableStore, store_for
from funnelworks.plans import dashboard, events, studio, views
from funnelworks.plans.target_run import Step, run_steps, target_steps
from funnelworks.session import warehouse_root
from funnelworks.sources import read_landed


def _whole_steps(store: TableStore, base_dir: str) -> list[Step]:
    """Jobs over inputs that land whole each time: channel exports and the watch log."""
    exports = read_landed(store.spark, base_dir, "studio_exports")
    watched = read_landed(store.spark, base_dir, "video_views")
    return [
        Step("studio_totals_job", tables.STUDIO_TOTALS, lambda: studio.studio_totals(exports)),
        Step("studio_chart_job", tables.STUDIO_CHART, lambda: studio.studio_chart(exports)),
        Step("studio_video_stats_job", tables.STUDIO_VIDEO_STATS, lambda: studio.studio_video_stats(exports)),
        Step("video_views_daily", tables.VIDEO_VIEWS_DAILY, lambda: views.video_views_daily(watched)),
    ]


def daily_run_all(
    spark: SparkSession,
    base_dir: str,
    target_date: str | dt.date = events.DEFAULT_TARGET,
    warehouse: str | None = None,
) -> DataFrame:
    """Run every job for ``target_date`` into one warehouse; one row per stored table."""
    target = as_date(target_date)
    store = store_for(spark, warehouse or warehouse_root(spark))
    steps = [*target_steps(store, base_dir, target), *_whole_steps(store, base_dir)]
    run_steps(store, f"daily-{target}", steps, target)
    store.upsert(tables.DAILY_SUMMARY, dashboard.stored_daily_summary(store), stamp=target)
    store.upsert(tables.DASHBOARD_SERIES, dashboard.stored_dashboard_series(store), stamp=target)
    specs = list(dict.fromkeys([*(s.spec for s in steps), tables.DAILY_SUMMARY, tables.DASHBOARD_SERIES]))
    counts = [
        store.read(spec).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(number).alias("step"), F.lit(spec.name).alias("table"), "rows"
        )
        for number, spec in enumerate(specs, 1)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
