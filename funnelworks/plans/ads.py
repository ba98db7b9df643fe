"""Paid channels: search-ad keywords, search-engine, social and community-site campaigns.

Each vendor lands report pages per (account, report day); a report may be
fetched again days later with higher figures, and a page may land twice. Only
the current pages count (latest fetch, largest page id per page number). Items
are flattened with declared schemas, typed, summed per table key and merged
into the stored tables. Cross-channel reports align the four tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.numbers import decimal_from_text, whole_from_text
from funnelworks.functions.text import blank_to_null, first_present
from funnelworks.functions.times import iso_date_prefix
from funnelworks.operators.store import TableSpec, TableStore, conform, store_for
from funnelworks.operators.topk import top_k_per_group
from funnelworks.plans import ad_gate
from funnelworks.plans.ad_gate import count_fault, faults, money_fault
from funnelworks.sources import read_landed
from funnelworks.sources.pages import (
    AD_ITEM_PATHS,
    GOOGLE_ADS_BODY,
    META_ADS_BODY,
    REDDIT_ADS_BODY,
    SEARCH_ADS_BODY,
    explode_items,
    source_pages,
)

UNKNOWN_KEYWORD = "(unknown)"
UNKNOWN_CAMPAIGN = "(unknown)"
CHANNELS = ("search_ads", "google_ads", "meta_ads", "reddit_ads")
_KEEP = ["page_id", "account_id", "report_date"]


def _whole(c: Column) -> Column:
    return F.coalesce(whole_from_text(c), F.lit(0).cast("bigint"))


def _money(c: Column, scale: int = 2, precision: int = 18) -> Column:
    return F.coalesce(decimal_from_text(c, precision, scale), F.lit(0).cast(f"decimal({precision},{scale})"))


def _quotient(num: Column, den: Column) -> Column:
    """``num / den`` with 18 decimal places or more, so that rounding it once is exact.

    Spark cuts a quotient's places when its operands are wide, and a second rounding
    could then go up where the true value is below one half.
    """
    return num.cast("decimal(20,2)") / den.cast("decimal(20,0)")


def _ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``num / den * factor`` rounded half-up, 0 when ``den`` is 0."""
    value = _quotient(num * F.lit(factor), den).cast(f"decimal(18,{scale})")
    return F.when(den > 0, value).otherwise(F.lit(0).cast(f"decimal(18,{scale})"))


# -- search ads --------------------------------------------------------------


def search_ads_items(pages: DataFrame, pick: str = "latest") -> DataFrame:
    """One row per keyword item of the current search-ad pages, dated at the report day."""
    items = explode_items(
        source_pages(pages, "search_ads", pick), SEARCH_ADS_BODY, "data.reportingDataResponse.row", _KEEP
    )
    m, t = F.col("item.metadata"), F.col("item.total")
    return items.select(
        "page_id",
        "account_id",
        F.col("report_date").alias("date"),
        whole_from_text(m["campaignId"]).alias("campaign_id"),
        whole_from_text(m["keywordId"]).alias("keyword_id"),
        m["keywordText"].alias("keyword_text"),
        F.coalesce(m["keywordText"], F.lit(UNKNOWN_KEYWORD)).alias("keyword"),
        "report_date",
        "item_no",
        m["keywordText"].alias("item_key"),
        faults(
            *[count_fault(c, t[c]) for c in ("impressions", "taps", "installs")],
            money_fault("localSpend", t["localSpend"]["amount"], 2),
            money_fault("avgCPT", t["avgCPT"]["amount"], 2),
        ),
        _whole(t["impressions"]).alias("impressions"),
        _whole(t["taps"]).alias("taps"),
        _whole(t["installs"]).alias("installs"),
        _money(t["localSpend"]["amount"]).alias("spend"),
        _money(t["avgCPT"]["amount"]).alias("cpt"),
    )


def search_ads_keywords(pages: DataFrame, pick: str = "latest") -> DataFrame:
    """Keyword metrics per (date, keyword).

    Items sharing a key (one keyword in several campaigns or accounts) are
    summed and their cost per tap recomputed; a key with one item keeps its own.
    """
    return conform(_search_totals(search_ads_items(pages, pick)), tables.SEARCH_KEYWORDS)


def _search_totals(items: DataFrame) -> DataFrame:
    agg = items.groupBy("date", "keyword").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("impressions").alias("impressions"),
        F.sum("taps").alias("taps"),
        F.sum("installs").alias("installs"),
        F.sum("spend").alias("spend"),
        F.max("cpt").alias("_cpt"),
    )
    cpt = F.when(F.col("_n") == 1, F.col("_cpt")).otherwise(_ratio(F.col("spend"), F.col("taps"), 2))
    return agg.select(
        "date",
        "keyword",
        "impressions",
        "taps",
        "installs",
        "spend",
        cpt.alias("cpt"),
    )


def search_ads_keywords_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge keyword metrics into the stored keyword table; returns it.

    Keys shared by several items are listed by :func:`constraint_check`.
    """
    return _job(spark, base_dir, warehouse, "search_ads")


def keyed_upsert(
    spark: SparkSession, target_root: str, batch: DataFrame
) -> DataFrame:
    """Merge a keyword batch into the keyword table stored below ``target_root``."""
    stored = store_for(spark, target_root).upsert(tables.SEARCH_KEYWORDS, batch)
    return stored.select(*tables.SEARCH_KEYWORDS.data_columns)


def constraint_check(pages: DataFrame, on_violation: str = "quarantine") -> DataFrame:
    """Keyword items that would break the keyword table's key or not-null rules.

    ``null_key``: the trimmed keyword text is empty or absent. ``duplicate_key``:
    another item has the same date and exactly the same text. With
    ``on_violation='fail'`` any violation raises instead of being returned.
    """
    items = search_ads_items(pages).select(
        "date", "campaign_id", "keyword_id", "keyword_text", blank_to_null(F.col("keyword_text")).alias("keyword")
    )
    repeats = (
        items.where(F.col("keyword_text").isNotNull())
        .groupBy("date", "keyword_text")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    flagged = items.join(repeats, ["date", "keyword_text"], "left").select(
        "date",
        "campaign_id",
        "keyword_id",
        "keyword",
        F.when(F.col("keyword").isNull(), "null_key")
        .when(F.col("_n").isNotNull(), "duplicate_key")
        .alias("violation"),
    )
    bad = flagged.where(F.col("violation").isNotNull())
    if on_violation == "fail" and not bad.isEmpty():
        raise ValueError("keyword batch breaks the keyword table's key rules")
    return bad


def constraint_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and not-null violations of the current keyword items."""
    return constraint_check(read_landed(spark, base_dir, "ad_pages"))


# -- campaigns ---------------------------------------------------------------


def google_ads_items(pages: DataFrame, pick: str = "latest") -> DataFrame:
    """Items of enabled campaigns dated on their report day, from the current pages."""
    items = explode_items(source_pages(pages, "google_ads", pick), GOOGLE_ADS_BODY, "results", _KEEP)
    i = F.col("item")
    cost = i["metrics"]["cost_micros"]
    spend = (whole_from_text(cost).cast("decimal(38,6)") / F.lit(1_000_000)).try_cast("decimal(10,2)")
    return items.select(
        "page_id",
        "item_no",
        i["campaign"]["name"].alias("item_key"),
        faults(
            *[count_fault(c, i["metrics"][c]) for c in ("impressions", "clicks", "conversions")],
            money_fault("cost_micros", cost, 2, spend),
        ),
        "account_id",
        "report_date",
        iso_date_prefix(i["segments"]["date"]).alias("date"),
        i["campaign"]["status"].alias("_status"),
        i["campaign"]["name"].alias("campaign"),
        _whole(i["metrics"]["impressions"]).alias("impressions"),
        _whole(i["metrics"]["clicks"]).alias("clicks"),
        F.coalesce(
            (whole_from_text(i["metrics"]["cost_micros"]).cast("decimal(38,6)") / F.lit(1_000_000)).cast(
                "decimal(18,2)"
            ),
            F.lit(0).cast("decimal(18,2)"),
        ).alias("spend"),
        _whole(i["metrics"]["conversions"]).alias("conversions"),
    ).where((F.col("_status") == "ENABLED") & (F.col("date") == F.col("report_date"))).drop("_status")


def google_ads_campaigns(pages: DataFrame) -> DataFrame:
    """Enabled campaigns on their report day, per (date, campaign); same-named campaigns summed."""
    return conform(_google_totals(google_ads_items(pages)), tables.GOOGLE_CAMPAIGNS)


def _google_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("date", "campaign").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum("conversions").alias("conversions"),
    )


def meta_ads_items(pages: DataFrame, pick: str = "latest") -> DataFrame:
    """Social-ad campaign items over every current page of a report."""
    items = explode_items(source_pages(pages, "meta_ads", pick), META_ADS_BODY, "data", _KEEP)
    i = F.col("item")
    return items.select(
        "page_id",
        "item_no",
        i["campaign_name"].alias("item_key"),
        faults(
            *[count_fault(c, i[c]) for c in ("impressions", "clicks", "reach")],
            *[money_fault(c, i[c], 2) for c in ("spend", "cpm")],
        ),
        "account_id",
        "report_date",
        F.coalesce(iso_date_prefix(i["date_start"]), F.col("report_date")).alias("date"),
        F.coalesce(i["campaign_name"], F.lit(UNKNOWN_CAMPAIGN)).alias("campaign"),
        _whole(i["impressions"]).alias("impressions"),
        _whole(i["clicks"]).alias("clicks"),
        _money(i["spend"]).alias("spend"),
        _whole(i["reach"]).alias("reach"),
        _money(i["cpm"]).alias("cpm"),
    )


def meta_ads_campaigns(pages: DataFrame) -> DataFrame:
    """Social-ad campaign delivery per (date, campaign), over every page of a report."""
    return conform(_meta_totals(meta_ads_items(pages)), tables.META_CAMPAIGNS)


def _meta_totals(items: DataFrame) -> DataFrame:
    agg = items.groupBy("date", "campaign").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"),
        F.sum("reach").alias("reach"),
        F.max("cpm").alias("_cpm"),
    )
    cpm = F.when(F.col("_n") == 1, F.col("_cpm")).otherwise(
        _ratio(F.col("spend"), F.col("impressions"), 2, factor=1000)
    )
    return agg.select(
        "date",
        "campaign",
        "impressions",
        "clicks",
        "spend",
        "reach",
        cpm.alias("cpm"),
    )


def reddit_ads_items(pages: DataFrame, pick: str = "latest") -> DataFrame:
    """Community-site campaign items of accounts with an id; fields from ``attributes`` when present."""
    current = source_pages(pages, "reddit_ads", pick).where(blank_to_null(F.col("account_id")).isNotNull())
    items = explode_items(current, REDDIT_ADS_BODY, "data", _KEEP)
    i = F.col("item")
    has_attr = i["attributes"].isNotNull()

    def field(name: str) -> Column:
        return F.when(has_attr, i["attributes"][name]).otherwise(i[name])

    return items.select(
        "page_id",
        "item_no",
        field("campaign_id").alias("item_key"),
        faults(
            *[count_fault(c, field(c)) for c in ("impressions", "clicks")],
            money_fault("spend", field("spend"), 2),
            *[money_fault(c, field(c), 4) for c in ("ecpm", "ecpc")],
        ),
        "account_id",
        "report_date",
        iso_date_prefix(first_present(field("date"), field("date_start"))).alias("date"),
        field("campaign_id").alias("campaign_id"),
        F.coalesce(field("campaign_name"), F.lit("")).alias("campaign_name"),
        _whole(field("impressions")).alias("impressions"),
        _whole(field("clicks")).alias("clicks"),
        _money(field("spend")).alias("spend_usd"),
        _money(field("ecpm"), 4).alias("cpm"),
        _money(field("ecpc"), 4).alias("cpc"),
    )


def reddit_ads_campaigns(pages: DataFrame) -> DataFrame:
    """Community-site campaign metrics per (date, campaign_id), all report days."""
    return conform(_reddit_totals(reddit_ads_items(pages)), tables.REDDIT_CAMPAIGNS)


def _reddit_totals(items: DataFrame) -> DataFrame:
    agg = items.groupBy("date", "campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend_usd").alias("spend_usd"),
        F.max_by(F.struct("campaign_name", "cpm", "cpc"), F.struct("campaign_name", "cpm", "cpc")).alias("_last"),
    )
    return agg.select(
        "date",
        "campaign_id",
        F.col("_last.campaign_name").alias("campaign_name"),
        "impressions",
        "clicks",
        "spend_usd",
        F.col("_last.cpm").alias("cpm"),
        F.col("_last.cpc").alias("cpc"),
    )


@dataclass(frozen=True)
class AdJob:
    """How one source's items become the rows of its stored table."""

    name: str
    spec: TableSpec
    items: Callable[[DataFrame], DataFrame]
    totals: Callable[[DataFrame], DataFrame]
    key: str


AD_JOBS = {
    "search_ads": AdJob(
        "search_ads_keywords_job", tables.SEARCH_KEYWORDS, search_ads_items, _search_totals, "keyword"
    ),
    "google_ads": AdJob("google_ads_job", tables.GOOGLE_CAMPAIGNS, google_ads_items, _google_totals, "campaign"),
    "meta_ads": AdJob("meta_ads_job", tables.META_CAMPAIGNS, meta_ads_items, _meta_totals, "campaign"),
    "reddit_ads": AdJob("reddit_ads_job", tables.REDDIT_CAMPAIGNS, reddit_ads_items, _reddit_totals, "campaign_id"),
}


def checked_batch(store: TableStore, source: str, pages: DataFrame) -> DataFrame:
    """The rows of one source that can be merged; items that can't be stored are set aside first."""
    job = AD_JOBS[source]
    items = job.items(pages)
    totals = job.totals(ad_gate.storable(items))
    return conform(ad_gate.checked_totals(store, job.spec, source, items, totals, job.key), job.spec)


def _job(spark: SparkSession, base_dir: str, warehouse: str | None, source: str) -> DataFrame:
    store, spec = store_for(spark, warehouse), AD_JOBS[source].spec
    batch = checked_batch(store, source, read_landed(spark, base_dir, "ad_pages"))
    return store.upsert(spec, batch).select(*spec.data_columns)


def google_ads_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge enabled search-engine campaigns into the stored campaign table; returns it."""
    return _job(spark, base_dir, warehouse, "google_ads")


def meta_ads_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge social-ad campaign delivery into the stored table; returns it."""
    return _job(spark, base_dir, warehouse, "meta_ads")


def reddit_ads_job(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge community-site campaign metrics into the stored table; returns it."""
    return _job(spark, base_dir, warehouse, "reddit_ads")


def ad_merge_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the check before the ad merges finds, per source and day."""
    pages = read_landed(spark, base_dir, "ad_pages")
    return ad_gate.batch_faults({source: job.items(pages) for source, job in AD_JOBS.items()})


# -- quarantine --------------------------------------------------------------


def ad_pages_quarantine(pages: DataFrame) -> DataFrame:
    """Pages whose body is not JSON (``unparsable``) or holds no items (``no_items``).

    Items are looked up at the source's item path; an absent path, a value that
    is not an array, or an empty array all count as no items.
    """
    v = F.try_parse_json("body")
    checked = pages.where(F.col("source").isin(list(AD_ITEM_PATHS))).select(
        "page_id", "source", v.isNull().alias("_bad"), _item_count(v, F.col("source")).alias("_n")
    )
    reason = F.when(F.col("_bad"), "unparsable").when(F.coalesce(F.col("_n"), F.lit(0)) == 0, "no_items")
    return checked.select("page_id", "source", reason.alias("reason")).where(F.col("reason").isNotNull())


def _item_count(v: Column, source: Column) -> Column:
    count = F.lit(None).cast("int")
    for s, p in AD_ITEM_PATHS.items():
        items = F.try_variant_get(v, p, "array<variant>")
        count = F.when(source == s, F.size(items)).otherwise(count)
    return count


def ad_pages_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed ad pages set aside as unreadable or empty."""
    return ad_pages_quarantine(read_landed(spark, base_dir, "ad_pages"))


# -- keyword reports ----------------------------------------------------------


def top_keywords(keywords: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` keyword-days with the most impressions (ties: date, keyword), ranked."""
    order = [F.col("impressions").desc(), F.col("date"), F.col("keyword")]
    top = keywords.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order))).select(
        "date", "keyword", "impressions", "taps", "installs", "spend", "cpt", "rank"
    )


def keyword_share_of_max(top: DataFrame) -> DataFrame:
    """Each top keyword-day's impressions as a percentage of the largest, to 1 place."""
    largest = F.max("impressions").over(Window.partitionBy(F.lit(1)))
    share = _quotient(F.col("impressions") * 100, largest).cast("decimal(5,1)")
    return top.select("date", "keyword", "impressions", F.when(largest > 0, share).alias("share_pct"))


def keyword_outcome(keywords: DataFrame) -> DataFrame:
    """Install, taps only or no taps per keyword-day; zero money values hidden."""
    return keywords.select(
        "date",
        "keyword",
        F.when(F.col("installs") > 0, "Install").when(F.col("taps") > 0, "Taps only").otherwise("No taps").alias(
            "outcome"
        ),
        F.when(F.col("spend") != 0, F.col("spend")).alias("spend_shown"),
        F.when(F.col("cpt") != 0, F.col("cpt")).alias("cpt_shown"),
    )


def keyword_totals(keywords: DataFrame) -> DataFrame:
    """Whole-period totals per keyword with cost per tap recomputed."""
    agg = keywords.groupBy("keyword").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("taps").alias("taps"),
        F.sum("installs").alias("installs"),
        F.sum("spend").cast("decimal(12,2)").alias("spend"),
        F.count_distinct("date").alias("days"),
    )
    return agg.select(
        "keyword",
        "impressions",
        "taps",
        "installs",
        "spend",
        _ratio(F.col("spend"), F.col("taps"), 2).cast("decimal(10,2)").alias("cpt"),
        "days",
    )


def top_keywords_per_campaign(pages: DataFrame, k: int = 1000) -> DataFrame:
    """Per campaign and day the ``k`` keywords with the most impressions among items with any metric."""
    items = search_ads_items(pages).where(
        (F.col("impressions") != 0) | (F.col("taps") != 0) | (F.col("installs") != 0) | (F.col("spend") != 0)
    )
    ranked = top_k_per_group(
        items.select("campaign_id", "date", "keyword_id", "keyword", "impressions"),
        ["campaign_id", "date"],
        [F.col("impressions").desc(), F.col("keyword_id").asc()],
        k,
    )
    return ranked.select(
        "campaign_id", "date", F.col("rank").cast("int").alias("rank"), "keyword_id", "keyword", "impressions"
    )


def _keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_ads_keywords(read_landed(spark, base_dir, "ad_pages"))


def top_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 keyword-days for the keyword chart."""
    return top_keywords(_keywords(spark, base_dir))


def keyword_share_of_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the largest impressions among the top keyword-days."""
    return keyword_share_of_max(top_keywords(_keywords(spark, base_dir)))


def keyword_outcome_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome label of every keyword-day."""
    return keyword_outcome(_keywords(spark, base_dir))


def keyword_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-period keyword totals."""
    return keyword_totals(_keywords(spark, base_dir))


def top_keywords_per_campaign_job(spark: SparkSession, base_dir: str, k: int = 1000) -> DataFrame:
    """Top keywords per campaign and day."""
    return top_keywords_per_campaign(read_landed(spark, base_dir, "ad_pages"), k)


# -- cross-channel -------------------------------------------------------------


def channel_items(pages: DataFrame, channels: tuple[str, ...] = CHANNELS, pick: str = "latest") -> DataFrame:
    """Item-level rows of the ad tables of ``channels`` aligned to one shape.

    They come from each report's latest fetch, or from its ``earliest``.
    Columns: source, account_id, report_date, date, channel, impressions,
    clicks (taps for search ads), spend, installs (NULL where a channel has none).
    """
    no_installs = F.lit(None).cast("bigint")
    search = search_ads_items(pages, pick).select(
        "account_id",
        F.col("date").alias("report_date"),
        "date",
        F.lit("search_ads").alias("channel"),
        "impressions",
        F.col("taps").alias("clicks"),
        "spend",
        "installs",
    )
    google = google_ads_items(pages, pick).select(
        "account_id", "report_date", "date", F.lit("google_ads").alias("channel"), "impressions", "clicks",
        "spend", no_installs.alias("installs"),
    )
    meta = meta_ads_items(pages, pick).select(
        "account_id", "report_date", "date", F.lit("meta_ads").alias("channel"), "impressions", "clicks",
        "spend", no_installs.alias("installs"),
    )
    reddit = reddit_ads_items(pages, pick).select(
        "account_id", "report_date", "date", F.lit("reddit_ads").alias("channel"), "impressions", "clicks",
        F.col("spend_usd").alias("spend"), no_installs.alias("installs"),
    )
    sides = {"search_ads": search, "google_ads": google, "meta_ads": meta, "reddit_ads": reddit}
    rows = reduce(DataFrame.unionByName, [sides[c] for c in channels])
    return rows.withColumn("source", F.col("channel"))


def channel_rows(pages: DataFrame, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """(date, channel, impressions, clicks, spend, installs) rows of the four ad tables."""
    return channel_items(pages, channels).select("date", "channel", "impressions", "clicks", "spend", "installs")


def sum_channel_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum impressions, clicks, spend and installs per ``keys``."""
    return rows.groupBy(*keys).agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend").cast("decimal(14,2)").alias("spend"),
        F.sum("installs").cast("bigint").alias("installs"),
    )


def unified_channel_metrics(pages: DataFrame) -> DataFrame:
    """One row per (date, channel) with summed impressions, clicks, spend and installs."""
    return sum_channel_metrics(channel_rows(pages), ["date", "channel"])


def unified_channel_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day, per-channel ad metrics across the four ad tables."""
    return unified_channel_metrics(read_landed(spark, base_dir, "ad_pages"))


def daily_ad_spend(pages: DataFrame) -> DataFrame:
    """Spend per (date, channel) for the social and search-engine ad channels."""
    return (
        channel_rows(pages, ("google_ads", "meta_ads"))
        .groupBy("date", "channel")
        .agg(F.sum("spend").cast("decimal(14,2)").alias("spend"))
    )


def daily_ad_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily social and search-engine ad spend."""
    return daily_ad_spend(read_landed(spark, base_dir, "ad_pages"))


def _channel_ladder(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(CHANNELS)], "_order int, channel string")


def spend_by_channel(pages: DataFrame) -> DataFrame:
    """Total spend per channel (all four) and its share of all paid spend."""
    spark = pages.sparkSession
    totals = channel_rows(pages).groupBy("channel").agg(F.sum("spend").alias("_spend"))
    joined = _channel_ladder(spark).join(F.broadcast(totals), "channel", "left").select(
        "_order", "channel", F.coalesce("_spend", F.lit(0)).cast("decimal(14,2)").alias("spend")
    )
    total = F.sum("spend").over(Window.partitionBy(F.lit(1)))
    return joined.select(
        "_order",
        "channel",
        "spend",
        F.when(total != 0, F.col("spend").cast("double") * 100.0 / total.cast("double")).alias("share_pct"),
    ).orderBy("_order").drop("_order")


def spend_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid spend split by channel."""
    return spend_by_channel(read_landed(spark, base_dir, "ad_pages"))


def cost_per_install_by_channel(pages: DataFrame) -> DataFrame:
    """Whole-period spend, installs (conversions for search-engine ads) and cost per install."""
    spark = pages.sparkSession
    no_installs = F.lit(None).cast("bigint")
    rows = (
        search_ads_items(pages)
        .select(F.lit("search_ads").alias("channel"), "spend", "installs")
        .unionByName(
            google_ads_items(pages).select(
                F.lit("google_ads").alias("channel"), "spend", F.col("conversions").alias("installs")
            )
        )
        .unionByName(meta_ads_items(pages).select(F.lit("meta_ads").alias("channel"), "spend", no_installs.alias("installs")))
        .unionByName(
            reddit_ads_items(pages).select(
                F.lit("reddit_ads").alias("channel"), F.col("spend_usd").alias("spend"), no_installs.alias("installs")
            )
        )
    )
    totals = rows.groupBy("channel").agg(F.sum("spend").alias("_spend"), F.sum("installs").alias("_installs"))
    reports_installs = F.col("channel").isin("search_ads", "google_ads")
    joined = _channel_ladder(spark).join(F.broadcast(totals), "channel", "left").select(
        "_order",
        "channel",
        F.coalesce("_spend", F.lit(0)).cast("decimal(14,2)").alias("spend"),
        F.when(reports_installs, F.coalesce("_installs", F.lit(0))).cast("bigint").alias("installs"),
    )
    cpi = _quotient(F.col("spend"), F.col("installs")).cast("decimal(12,2)")
    return joined.select(
        "_order", "channel", "spend", "installs", F.when(F.col("installs") > 0, cpi).alias("cost_per_install")
    ).orderBy("_order").drop("_order")


def cost_per_install_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per install of the channels that report installs."""
    return cost_per_install_by_channel(read_landed(spark, base_dir, "ad_pages"))


def keyword_weekly_trend(keywords: DataFrame) -> DataFrame:
    """Per week (starting Monday) and keyword: summed metrics and cost per tap recomputed."""
    weekly = keywords.groupBy(F.date_trunc("week", "date").cast("date").alias("week_start"), "keyword").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("taps").alias("taps"),
        F.sum("installs").alias("installs"),
        F.sum("spend").cast("decimal(12,2)").alias("spend"),
        F.count(F.lit(1)).alias("days"),
    )
    return weekly.select(
        "week_start",
        "keyword",
        "impressions",
        "taps",
        "installs",
        "spend",
        _ratio(F.col("spend"), F.col("taps"), 2).cast("decimal(10,2)").alias("cpt"),
        "days",
    )


def keyword_weekly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly keyword trend from the current search-ad pages."""
    return keyword_weekly_trend(_keywords(spark, base_dir))


# -- reference SQL (DuckDB, landed tables as views) ---------------------------

# Current pages of one source: the latest fetch per (account, report day) and,
# per page number, the largest page id.
_CURRENT_PAGES_SQL = """
p AS (SELECT * FROM ad_pages WHERE source = '{source}'),
latest AS (SELECT account_id, report_date, MAX(fetched_at) AS f FROM p GROUP BY 1, 2),
cur AS (
  SELECT MAX(p.page_id) AS page_id FROM p
  JOIN latest l ON p.account_id = l.account_id AND p.report_date = l.report_date AND p.fetched_at = l.f
  GROUP BY p.account_id, p.report_date, p.fetched_at, p.page_no
),
items AS (
  SELECT p.account_id, p.report_date, unnest(CAST(json_extract(p.body, '{path}') AS JSON[])) AS it
  FROM p JOIN cur USING (page_id)
)"""


def _whole_sql(path: str, item: str = "it") -> str:
    return f"COALESCE(CAST(trunc(TRY_CAST(trim(json_extract_string({item}, '{path}')) AS DOUBLE)) AS BIGINT), 0)"


def _money_sql(path: str, scale: int = 2, item: str = "it") -> str:
    return f"COALESCE(TRY_CAST(trim(json_extract_string({item}, '{path}')) AS DECIMAL(18,{scale})), 0)"


def _day_sql(path: str, item: str = "it") -> str:
    return f"TRY_CAST(substr(json_extract_string({item}, '{path}'), 1, 10) AS DATE)"


SEARCH_ADS_KEYWORDS_SQL = f"""
WITH {_CURRENT_PAGES_SQL.format(source="search_ads", path="$.data.reportingDataResponse.row")},
typed AS (
  SELECT report_date AS date,
         COALESCE(json_extract_string(it, '$.metadata.keywordText'), '(unknown)') AS keyword,
         {_whole_sql("$.total.impressions")} AS impressions, {_whole_sql("$.total.taps")} AS taps,
         {_whole_sql("$.total.installs")} AS installs,
         {_money_sql("$.total.localSpend.amount")} AS spend, {_money_sql("$.total.avgCPT.amount")} AS cpt
  FROM items
)
SELECT date, keyword, SUM(impressions)::BIGINT AS impressions, SUM(taps)::BIGINT AS taps,
       SUM(installs)::BIGINT AS installs, SUM(spend)::DECIMAL(10,2) AS spend,
       CASE WHEN COUNT(*) = 1 THEN MAX(cpt)
            WHEN SUM(taps) > 0 THEN ROUND(SUM(spend) / SUM(taps), 2)
            ELSE 0 END::DECIMAL(10,2) AS cpt
FROM typed GROUP BY 1, 2
"""

GOOGLE_ADS_SQL = f"""
WITH {_CURRENT_PAGES_SQL.format(source="google_ads", path="$.results")},
typed AS (
  SELECT report_date, {_day_sql("$.segments.date")} AS date,
         json_extract_string(it, '$.campaign.status') AS status,
         json_extract_string(it, '$.campaign.name') AS campaign,
         {_whole_sql("$.metrics.impressions")} AS impressions, {_whole_sql("$.metrics.clicks")} AS clicks,
         ROUND(CAST({_whole_sql("$.metrics.cost_micros")} AS DECIMAL(38,6)) / 1000000, 2) AS spend,
         {_whole_sql("$.metrics.conversions")} AS conversions
  FROM items
)
SELECT date, campaign, SUM(impressions)::BIGINT AS impressions, SUM(clicks)::BIGINT AS clicks,
       SUM(spend)::DECIMAL(10,2) AS spend, SUM(conversions)::BIGINT AS conversions
FROM typed WHERE status = 'ENABLED' AND date = report_date
GROUP BY 1, 2
"""

META_ADS_SQL = f"""
WITH {_CURRENT_PAGES_SQL.format(source="meta_ads", path="$.data")},
typed AS (
  SELECT COALESCE({_day_sql("$.date_start")}, report_date) AS date,
         COALESCE(json_extract_string(it, '$.campaign_name'), '(unknown)') AS campaign,
         {_whole_sql("$.impressions")} AS impressions, {_whole_sql("$.clicks")} AS clicks,
         {_money_sql("$.spend")} AS spend, {_whole_sql("$.reach")} AS reach, {_money_sql("$.cpm")} AS cpm
  FROM items
)
SELECT date, campaign, SUM(impressions)::BIGINT AS impressions, SUM(clicks)::BIGINT AS clicks,
       SUM(spend)::DECIMAL(10,2) AS spend, SUM(reach)::BIGINT AS reach,
       CASE WHEN COUNT(*) = 1 THEN MAX(cpm)
            WHEN SUM(impressions) > 0 THEN ROUND(SUM(spend) * 1000 / SUM(impressions), 2)
            ELSE 0 END::DECIMAL(10,2) AS cpm
FROM typed GROUP BY 1, 2
"""

REDDIT_ADS_SQL = f"""
WITH {_CURRENT_PAGES_SQL.format(source="reddit_ads", path="$.data")},
flat AS (
  SELECT CASE WHEN json_extract(it, '$.attributes') IS NOT NULL
                   AND json_type(json_extract(it, '$.attributes')) <> 'NULL'
              THEN json_extract(it, '$.attributes') ELSE it END AS f
  FROM items WHERE trim(account_id) <> ''
),
typed AS (
  SELECT {_day_sql("$.date", "f")} AS d1, NULLIF(json_extract_string(f, '$.date'), '') AS t1,
         {_day_sql("$.date_start", "f")} AS d2,
         json_extract_string(f, '$.campaign_id') AS campaign_id,
         COALESCE(json_extract_string(f, '$.campaign_name'), '') AS campaign_name,
         {_whole_sql("$.impressions", "f")} AS impressions, {_whole_sql("$.clicks", "f")} AS clicks,
         {_money_sql("$.spend", 2, "f")} AS spend_usd,
         {_money_sql("$.ecpm", 4, "f")} AS cpm, {_money_sql("$.ecpc", 4, "f")} AS cpc
  FROM flat
)
SELECT CASE WHEN t1 IS NOT NULL THEN d1 ELSE d2 END AS date, campaign_id,
       arg_max(campaign_name, campaign_name) AS campaign_name,
       SUM(impressions)::BIGINT AS impressions, SUM(clicks)::BIGINT AS clicks,
       SUM(spend_usd)::DECIMAL(10,2) AS spend_usd,
       arg_max(cpm, campaign_name)::DECIMAL(10,4) AS cpm, arg_max(cpc, campaign_name)::DECIMAL(10,4) AS cpc
FROM typed GROUP BY 1, 2
"""
