"""Read a landed table with its declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.session import prepare
from funnelworks.sources.schemas import LANDED


def landed_path(base_dir: str, name: str) -> str:
    """Where a landed table lives below ``base_dir``: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` below ``base_dir`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(LANDED[name]).parquet(landed_path(base_dir, name))


# The day on which a row of each landed table arrived.
DAY_COLUMNS = {
    "ad_pages": "report_date",
    "social_pages": "report_date",
    "store_manifest": "processing_date",
    "video_reports": "end_date",
    "app_events": "shard_date",
    "journey_users": "fetched_at",
}


def landed_between(spark: SparkSession, base_dir: str, name: str, start: dt.date, end: dt.date) -> DataFrame:
    """What landed from ``start`` to ``end``, both included (UTC). The range reaches the scan."""
    day, rows = F.col(DAY_COLUMNS[name]), read_landed(spark, base_dir, name)
    if dict(rows.dtypes)[DAY_COLUMNS[name]] == "date":
        return rows.where(day.between(F.lit(start), F.lit(end)))
    first, after = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (start, end + dt.timedelta(days=1)))
    return rows.where((day >= F.lit(first)) & (day < F.lit(after)))
