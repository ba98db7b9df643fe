"""Cross-channel dashboard figures, all computed from the tables.

Every input here is a per-day aggregate (one row per date or per date and
channel), so each join below is between pre-aggregated sides with no fan-out,
and adaptive execution broadcasts the small per-day sides at run time. Scalars
such as an anchor date or a flight range are one-row aggregates joined on a
constant key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.operators.store import TableStore
from funnelworks.plans import ads, events, store_reports, video
from funnelworks.sources import read_landed

DEFAULT_APP_ID = store_reports.DEFAULT_APP_ID


def _with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, constant key)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def _zero(c: str, dtype: str = "bigint") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


class Inputs:
    """Lazily built per-day inputs of the dashboard, from the landed tables below a folder."""

    def __init__(
        self, spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID, channel_id: str | None = None
    ):
        self.spark, self.base_dir, self.app_id, self.channel_id = spark, base_dir, app_id, channel_id

    def store(self) -> DataFrame:
        return store_reports.read_store_rows(self.spark, self.base_dir, self.app_id)

    def events(self) -> DataFrame:
        return read_landed(self.spark, self.base_dir, "app_events")

    def sessions(self) -> DataFrame:
        return events.daily_sessions_devices(self.events())

    def pages(self) -> DataFrame:
        return read_landed(self.spark, self.base_dir, "ad_pages")

    def keywords(self) -> DataFrame:
        return ads.search_ads_keywords(self.pages())

    def channel(self) -> DataFrame:
        rows = video.channel_rows(self.spark, self.base_dir)
        if self.channel_id is not None:
            return rows.where(F.col("channel_id") == self.channel_id)
        return video.first_channel(rows)


def daily_summary(store: DataFrame, channel: DataFrame, sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """One row per active day: store, video, session and ad-spend measures, zero-filled.

    Active days are store days, video-channel days and days with sessions;
    days with only ad spend are absent, and only social and search-engine
    spend are included. ``spend`` has a row per date and channel.
    """
    sources = [
        store.select("date", *[F.col(c).alias(f"store_{c}") for c in ("impressions", "page_views", "downloads")]),
        channel.select("date", *[F.col(c).alias(f"yt_{c}") for c in ("views", "impressions", "ctr")]),
        sessions.where(F.col("sessions") > 0).select("date", "sessions"),
    ]
    rows = [s.withColumn("active", F.lit(True)) for s in sources]
    for name in ("meta", "google"):
        rows.append(spend.where(F.col("channel") == f"{name}_ads").select("date", F.col("spend").alias(f"{name}_spend")))
    # Each source has one row per date, so one grouping lines them up without joins.
    lined_up = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    measures = [c for c in lined_up.columns if c not in ("date", "active")]
    summed = lined_up.groupBy("date").agg(F.max("active").alias("active"), *[F.max(c).alias(c) for c in measures])
    return summed.where("active").select(
        "date",
        _zero("store_impressions"),
        _zero("store_page_views"),
        _zero("store_downloads"),
        _zero("yt_views"),
        _zero("yt_impressions"),
        _zero("yt_ctr", "decimal(6,2)"),
        _zero("sessions"),
        _zero("meta_spend", "decimal(12,2)"),
        _zero("google_spend", "decimal(12,2)"),
    )


def daily_summary_job(
    spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID, channel_id: str | None = None
) -> DataFrame:
    """The daily summary from the landed tables. The video channel is by default the one with the smallest id."""
    i = Inputs(spark, base_dir, app_id, channel_id)
    return daily_summary(i.store(), i.channel(), i.sessions(), ads.daily_ad_spend(i.pages()))


def _stored_channel(store: TableStore) -> DataFrame:
    return video.first_channel(store.read(tables.CHANNEL_DAILY))


def _stored_sessions(store: TableStore) -> DataFrame:
    """Sessions and active devices per day, from the stored event counts."""
    counts = store.read(tables.EVENT_COUNTS).where(F.col("event_name").isin("session_start", "app_open"))
    is_session = F.col("event_name") == "session_start"
    return counts.groupBy("date").agg(
        F.sum(F.when(is_session, F.col("event_count")).otherwise(0)).alias("sessions"),
        F.sum(F.when(is_session, 0).otherwise(F.col("unique_users"))).alias("active_devices"),
    )


def stored_daily_summary(store: TableStore) -> DataFrame:
    """The daily summary of what the stored tables hold; nothing landed is read."""
    specs = {"meta_ads": tables.META_CAMPAIGNS, "google_ads": tables.GOOGLE_CAMPAIGNS}
    rows = [store.read(spec).select("date", F.lit(channel).alias("channel"), "spend") for channel, spec in specs.items()]
    spend = reduce(DataFrame.unionByName, rows).groupBy("date", "channel").agg(F.sum("spend").alias("spend"))
    return daily_summary(store.read(tables.STORE_DAILY), _stored_channel(store), _stored_sessions(store), spend)


def stored_dashboard_series(store: TableStore) -> DataFrame:
    """The dashboard's store-aligned series of what the stored tables hold."""
    return dashboard_series(store.read(tables.STORE_DAILY), _stored_sessions(store), _stored_channel(store))


def dashboard_series(store: DataFrame, sessions: DataFrame, channel: DataFrame) -> DataFrame:
    """Time series aligned to store dates only, plus impressions / 50 to 1 place."""
    joined = (
        store.select(
            "date",
            F.col("impressions").alias("store_impressions"),
            F.col("page_views").alias("store_page_views"),
            F.col("downloads").alias("store_downloads"),
        )
        .join(sessions.select("date", "sessions", "active_devices"), "date", "left")
        .join(channel.select("date", F.col("views").alias("yt_views")), "date", "left")
    )
    return joined.select(
        "date",
        "store_impressions",
        "store_page_views",
        "store_downloads",
        _zero("sessions"),
        _zero("active_devices"),
        _zero("yt_views"),
        (F.col("store_impressions").cast("decimal(20,0)") / F.lit(50)).cast("decimal(12,1)").alias("impressions_scaled"),
    )


def dashboard_series_job(
    spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID, channel_id: str | None = None
) -> DataFrame:
    """The dashboard's store-aligned series from the landed tables. The video channel is by default the one with the smallest id."""
    i = Inputs(spark, base_dir, app_id, channel_id)
    return dashboard_series(i.store(), i.sessions(), i.channel())


def series_window(store: DataFrame, n: int = 90, newest: bool = False) -> DataFrame:
    """The ``n`` oldest store days (or newest, with ``newest``)."""
    order = F.col("date").desc() if newest else F.col("date").asc()
    return store.orderBy(order).limit(n).select("date", "impressions", "page_views", "downloads")


def series_window_job(
    spark: SparkSession, base_dir: str, n: int = 90, newest: bool = False, app_id: str = DEFAULT_APP_ID
) -> DataFrame:
    """The store series window the dashboard reads."""
    return series_window(Inputs(spark, base_dir, app_id).store(), n, newest)


def data_freshness(store: DataFrame) -> DataFrame:
    """The last store date, or no row when there is none."""
    return store.agg(F.max("date").alias("last_date")).where(F.col("last_date").isNotNull())


def data_freshness_job(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """When the store series was last updated."""
    return data_freshness(Inputs(spark, base_dir, app_id).store())


def paid_per_date(keywords: DataFrame, measure: str = "impressions") -> DataFrame:
    return keywords.groupBy("date").agg(F.sum(measure).cast("bigint").alias("paid"))


def paid_organic_daily(store: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per store day: paid search impressions and the organic rest, clamped at 0."""
    joined = store.select("date", F.col("impressions").alias("store_impressions")).join(
        paid_per_date(keywords), "date", "left"
    )
    return joined.select(
        "date",
        "store_impressions",
        _zero("paid"),
        F.greatest(F.lit(0), F.col("store_impressions") - F.coalesce("paid", F.lit(0))).cast("bigint").alias("organic"),
    )


def paid_organic_daily_job(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Daily paid and organic store impressions."""
    i = Inputs(spark, base_dir, app_id)
    return paid_organic_daily(i.store(), i.keywords())


def impression_split(daily: DataFrame) -> DataFrame:
    """Period paid and organic impressions; organic is clamped on the totals."""
    totals = daily.agg(
        F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("paid"),
        F.coalesce(F.sum("store_impressions"), F.lit(0)).cast("bigint").alias("_store"),
    )
    return totals.select("paid", F.greatest(F.lit(0), F.col("_store") - F.col("paid")).cast("bigint").alias("organic"))


def impression_split_job(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Period totals of paid and organic store impressions."""
    i = Inputs(spark, base_dir, app_id)
    return impression_split(paid_organic_daily(i.store(), i.keywords()))


def download_attribution(store: DataFrame, keywords: DataFrame, video_installs: int = 0) -> DataFrame:
    """Period downloads split into paid search, video and organic buckets."""
    store_dates = store.select("date")
    ad = keywords.join(store_dates, "date", "left_semi").agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("bigint").alias("ad")
    )
    dl = store.agg(F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("downloads"))
    both = _with_scalar(dl, ad)
    v = F.lit(video_installs).cast("bigint")
    buckets = F.array(
        F.struct(F.lit(0).alias("_o"), F.lit("paid_search").alias("bucket"), F.col("ad").alias("installs")),
        F.struct(F.lit(1).alias("_o"), F.lit("video").alias("bucket"), v.alias("installs")),
        F.struct(
            F.lit(2).alias("_o"),
            F.lit("organic").alias("bucket"),
            F.greatest(F.lit(0), F.col("downloads") - F.col("ad") - v).cast("bigint").alias("installs"),
        ),
    )
    return both.select(F.inline(buckets)).orderBy("_o").drop("_o")


def download_attribution_job(
    spark: SparkSession, base_dir: str, video_installs: int = 0, app_id: str = DEFAULT_APP_ID
) -> DataFrame:
    """Period download attribution."""
    i = Inputs(spark, base_dir, app_id)
    return download_attribution(i.store(), i.keywords(), video_installs)


def weekly_rollup(store: DataFrame, sessions: DataFrame, anchor=None) -> DataFrame:
    """Downloads and sessions per 7-day bucket from ``anchor`` (default the first store date)."""
    daily = store.select("date", F.col("downloads"), F.lit(None).cast("bigint").alias("sessions")).unionByName(
        sessions.select("date", F.lit(None).cast("bigint").alias("downloads"), "sessions")
    )
    if anchor is None:
        anchor_row = store.agg(F.min("date").alias("_anchor"))
    else:
        anchor_row = daily.sparkSession.range(1).select(F.lit(anchor).cast("date").alias("_anchor"))
    dated = _with_scalar(daily, anchor_row).where(F.col("date") >= F.col("_anchor"))
    week = F.date_add(F.col("_anchor"), (F.floor(F.datediff("date", "_anchor") / 7) * 7).cast("int"))
    return dated.groupBy(week.alias("week_start")).agg(
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("downloads"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.count_distinct("date").alias("days"),
    )


def weekly_rollup_job(spark: SparkSession, base_dir: str, anchor=None, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Weekly downloads and sessions."""
    i = Inputs(spark, base_dir, app_id)
    return weekly_rollup(i.store(), i.sessions(), anchor)


def acquisition_funnel(store: DataFrame, sessions: DataFrame, pages: DataFrame, behavior: DataFrame) -> DataFrame:
    """Six independent totals in funnel order, from ad impressions to devices active a week or more."""

    def step(n: int, name: str, total: Column, df: DataFrame) -> DataFrame:
        return df.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("total")).select(
            F.lit(n).alias("step"), F.lit(name).alias("stage"), "total"
        )

    # The store's three sums come from one pass over its rows.
    store_steps = [("store_impressions", "impressions"), ("page_views", "page_views"), ("downloads", "downloads")]
    sums = [
        F.struct(F.lit(n).alias("step"), F.lit(name).alias("stage"), F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("total"))
        for n, (name, c) in enumerate(store_steps, 2)
    ]
    parts = [
        step(1, "ad_impressions", F.sum("impressions"), ads.channel_rows(pages)),
        store.agg(F.array(*sums).alias("steps")).select(F.explode("steps").alias("s")).select("s.*"),
        step(5, "sessions", F.sum("sessions"), sessions),
        step(6, "active_d7", F.count_if(F.col("total_day_span") >= 7), behavior),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("step")


def acquisition_funnel_job(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """The acquisition funnel from the landed tables."""
    i = Inputs(spark, base_dir, app_id)
    return acquisition_funnel(i.store(), i.sessions(), i.pages(), events.user_behavior(i.events()))


def campaign_flight_detail(keywords: DataFrame, store: DataFrame) -> DataFrame:
    """Every day of the search campaign's flight: paid impressions against store downloads."""
    flight = keywords.where(F.col("impressions") > 0).agg(F.min("date").alias("_a"), F.max("date").alias("_b"))
    days = flight.where(F.col("_a").isNotNull()).select(
        F.explode(F.sequence("_a", "_b", F.expr("interval 1 day"))).alias("date")
    )
    return (
        days.join(paid_per_date(keywords), "date", "left")
        .join(store.select("date", "downloads"), "date", "left")
        .select("date", _zero("paid").alias("paid_impressions"), _zero("downloads"))
    )


def campaign_flight_detail_job(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Flight-day detail of the search campaign."""
    i = Inputs(spark, base_dir, app_id)
    return campaign_flight_detail(i.keywords(), i.store())
