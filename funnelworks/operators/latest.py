"""Pick the latest version of keyed records.

Landed inputs repeat: a report fetched again, a user record re-read with
grown counters, a page landed twice. These helpers keep one version per key
with grouped aggregates (``max_by`` over an ordering struct), which Spark
combines map-side before the shuffle, so a key holding a third of all rows
still moves only one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    ``order`` lists the ordering columns, most significant first (for example
    ``fetched_at`` then ``page_id`` as the tie-break). The result keeps the
    input's columns and order.
    """
    payload = [c for c in df.columns if c not in key]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), order_struct).alias("_row")
    )
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def current_pages(pages: DataFrame, group: Sequence[str], pick: str = "latest") -> DataFrame:
    """The pages of each report that count.

    Per ``group`` (for example source, account and report date) only pages of
    the latest ``fetched_at`` count (``pick='earliest'`` takes the first fetch
    instead); of pages equal in group, fetch time and ``page_no`` the largest
    ``page_id`` counts. The work runs on page metadata only; bodies join back by
    the unique ``page_id``, so no body is shuffled by report key.
    """
    meta = pages.select(*group, "fetched_at", "page_no", "page_id")
    pick_fetch = F.max("fetched_at") if pick == "latest" else F.min("fetched_at")
    fetch = meta.groupBy(*group).agg(pick_fetch.alias("_fetch"))
    per_page = meta.groupBy(*group, "fetched_at", "page_no").agg(F.max("page_id").alias("page_id"))
    chosen = per_page.join(
        fetch.withColumnRenamed("_fetch", "fetched_at"), [*group, "fetched_at"], "left_semi"
    ).select("page_id")
    return pages.join(chosen, "page_id", "left_semi")
