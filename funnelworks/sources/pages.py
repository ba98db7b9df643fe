"""Landed JSON report pages: declared payload schemas and item extraction.

Pages are parsed with ``from_json`` against declared schemas. Numbers are
declared as strings: vendors send ``1937`` and ``"1937"`` alike, and a string
field keeps the raw text of any JSON value, which the number readers then cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.latest import current_pages

AD_PAGE_GROUP = ["source", "account_id", "report_date"]

SEARCH_ADS_BODY = (
    "data struct<reportingDataResponse: struct<row: array<struct<"
    "metadata: struct<keywordId: string, keywordText: string, campaignId: string>, "
    "total: struct<impressions: string, taps: string, installs: string, "
    "localSpend: struct<amount: string>, avgCPT: struct<amount: string>>>>>>"
)
GOOGLE_ADS_BODY = (
    "results array<struct<campaign: struct<name: string, status: string>, "
    "segments: struct<date: string>, "
    "metrics: struct<impressions: string, clicks: string, cost_micros: string, conversions: string>>>"
)
META_ADS_BODY = (
    "data array<struct<date_start: string, campaign_name: string, impressions: string, "
    "clicks: string, spend: string, reach: string, cpm: string>>, paging struct<next: string>"
)
_REDDIT_FIELDS = (
    "date: string, date_start: string, campaign_id: string, campaign_name: string, "
    "impressions: string, clicks: string, spend: string, ecpm: string, ecpc: string"
)
REDDIT_ADS_BODY = f"data array<struct<attributes: struct<{_REDDIT_FIELDS}>, {_REDDIT_FIELDS}>>"

# Where each ad source keeps its item array.
AD_ITEM_PATHS = {
    "search_ads": "$.data.reportingDataResponse.row",
    "google_ads": "$.results",
    "meta_ads": "$.data",
    "reddit_ads": "$.data",
}


def source_pages(pages: DataFrame, source: str, pick: str = "latest") -> DataFrame:
    """The pages of one ad source that count (see :func:`current_pages`)."""
    return current_pages(pages.where(F.col("source") == source), AD_PAGE_GROUP, pick)


def explode_items(pages: DataFrame, body_schema: str, items: str, keep: list[str]) -> DataFrame:
    """One row per element of the item array at ``items`` in each page body, as ``item_no`` and ``item``."""
    parsed = pages.select(*keep, F.from_json("body", body_schema).alias("_b"))
    return parsed.select(*keep, F.posexplode(F.col(f"_b.{items}")).alias("item_no", "item"))


def insight_value(metric: Column) -> Column:
    """A metric's value: ``value``, else ``values[0].value`` (raw JSON text)."""
    return F.coalesce(metric["value"], F.get(metric["values"], 0)["value"])
