"""The gate between parsed ad items and the stored ad tables.

Stored counters are 32-bit and money has ten digits. One item beyond that would stop the
merge of its whole batch, or end up as 0. So every merge first splits its items: those that
fit go on to be summed and stored, the others are kept in a table of their own with the
values that were refused. Sums that outgrow the table's types are set aside the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from funnelworks import tables
from funnelworks.functions.numbers import decimal_from_text, whole_from_text
from funnelworks.operators.store import TableSpec, TableStore

LARGEST_COUNT = 2**31 - 1
MONEY_DIGITS = 10

SET_ASIDE = TableSpec(
    "ad_items_set_aside",
    (
        ("report_date", "date", None),
        ("source", "string", None),
        ("page_id", "bigint", None),
        ("item_no", "int", None),
        ("date", "date", None),
        ("item_key", "string", None),
        ("faults", "array<string>", None),
    ),
    key=("report_date", "source", "page_id", "item_no", "date", "item_key"),
    partition_by="report_date",
)


def count_fault(name: str, text: Column) -> Column:
    """``name=text`` if the text is no number or outside 32 bits, else NULL. An absent number is fine."""
    fits = whole_from_text(text).between(-LARGEST_COUNT - 1, LARGEST_COUNT)
    return F.when(text.isNotNull() & ~F.coalesce(fits, F.lit(False)), F.concat(F.lit(f"{name}="), text))


def money_fault(name: str, text: Column, scale: int, value: Column | None = None) -> Column:
    """``name=text`` if the amount is no number or has more than ten digits once rounded, else NULL."""
    value = decimal_from_text(text, MONEY_DIGITS, scale) if value is None else value
    return F.when(text.isNotNull() & value.isNull(), F.concat(F.lit(f"{name}="), text))


def faults(*each: Column) -> Column:
    """The faults an item has, as a list; empty for an item that can be stored."""
    return F.array_compact(F.array(*each)).alias("faults")


def storable(items: DataFrame) -> DataFrame:
    """Items whose numbers all fit the stored table."""
    return items.where(F.size("faults") == 0)


def refused(items: DataFrame, source: str) -> DataFrame:
    """Items that don't fit, as rows of the set-aside table."""
    out = items.where(F.size("faults") > 0).withColumn("source", F.lit(source))
    return out.select(*SET_ASIDE.data_columns)


def batch_faults(items: dict[str, DataFrame]) -> DataFrame:
    """One row per (source, date): items, and how many have no key, a shared key or a bad number.

    Items are counted per key first, so a key or a day with very many items is summed before
    it is shuffled.
    """
    rows = [
        df.select(F.lit(source).alias("source"), "date", "item_key", (F.size("faults") > 0).cast("int").alias("bad"))
        for source, df in items.items()
    ]
    per_key = reduce(DataFrame.unionByName, rows).groupBy("source", "date", "item_key").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad")
    )
    no_key = F.col("item_key").isNull() | F.col("date").isNull()
    shared = F.col("item_key").isNotNull() & (F.col("n") > 1)

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_key.groupBy("source", "date").agg(
        total(F.col("n")).alias("items"),
        total(F.when(no_key, F.col("n"))).alias("null_keys"),
        total(F.when(shared, F.col("n"))).alias("duplicate_keys"),
        total(F.col("bad")).alias("out_of_range"),
    )


def _misfits(totals: DataFrame, spec: TableSpec) -> Column:
    """The summed values of a row that its table's types can't hold."""
    found = []
    for field in spec.schema:
        if field.name in totals.columns and isinstance(field.dataType, (DecimalType, LongType)):
            value = F.col(field.name)
            lost = value.isNotNull() & value.try_cast(field.dataType).isNull()
            found.append(F.when(lost, F.concat(F.lit(f"{field.name}="), value.cast("string"))))
    return faults(*found)


def checked_totals(
    store: TableStore, spec: TableSpec, source: str, items: DataFrame, totals: DataFrame, key: str
) -> DataFrame:
    """The totals of an ad batch that ``spec`` can hold; other totals and refused items are set aside.

    ``totals`` are summed from the storable ``items``; ``key`` is their column beside the date.
    """
    checked = totals.withColumn("faults", _misfits(totals, spec))
    sums = checked.select(
        F.col("date").alias("report_date"), "date", F.col(key).alias("item_key"), "faults",
        F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("int").alias("item_no"),
    )
    aside = refused(items, source).unionByName(refused(sums, source))
    if not aside.isEmpty():
        store.upsert(SET_ASIDE, aside)
    return storable(checked).drop("faults")


def read_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """What the merges into the warehouse at ``root`` have set aside."""
    return TableStore(spark, root).read(SET_ASIDE).select(*SET_ASIDE.data_columns)


# Reference SQL (DuckDB, landed tables as views). Items are read as the ad jobs read them.
AD_MERGE_GATE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY source, account_id, report_date) AS last_fetch,
           row_number() OVER (PARTITION BY source, account_id, report_date, fetched_at, page_no
                              ORDER BY page_id DESC) AS copy
    FROM ad_pages)
  WHERE copy = 1 AND fetched_at = last_fetch
), raw AS (
  SELECT source, account_id, report_date, unnest(CAST(json_extract(body, CASE source
           WHEN 'search_ads' THEN '$.data.reportingDataResponse.row'
           WHEN 'google_ads' THEN '$.results' ELSE '$.data' END) AS JSON[])) AS i
  FROM latest WHERE json_valid(body)
), fields AS (
  SELECT source, account_id, report_date,
         CASE WHEN source = 'reddit_ads' AND json_type(i, '$.attributes') = 'OBJECT' THEN i->'$.attributes' ELSE i END AS i
  FROM raw
), items AS (
  SELECT source, report_date AS date, i->>'$.metadata.keywordText' AS k,
         [i->>'$.total.impressions', i->>'$.total.taps', i->>'$.total.installs'] AS counts,
         [i->>'$.total.localSpend.amount', i->>'$.total.avgCPT.amount'] AS money2, []::VARCHAR[] AS money4
  FROM fields WHERE source = 'search_ads'
  UNION ALL
  SELECT source, report_date, i->>'$.campaign.name',
         [i->>'$.metrics.impressions', i->>'$.metrics.clicks', i->>'$.metrics.conversions'],
         [CASE WHEN i->>'$.metrics.cost_micros' IS NULL THEN NULL ELSE
           coalesce(CAST(TRY_CAST(i->>'$.metrics.cost_micros' AS DECIMAL(38,6)) / 1000000 AS VARCHAR), 'bad') END], []
  FROM fields WHERE source = 'google_ads' AND i->>'$.campaign.status' = 'ENABLED'
    AND TRY_CAST(substr(i->>'$.segments.date', 1, 10) AS DATE) = report_date
  UNION ALL
  SELECT source, coalesce(TRY_CAST(substr(i->>'$.date_start', 1, 10) AS DATE), report_date), i->>'$.campaign_name',
         [i->>'$.impressions', i->>'$.clicks', i->>'$.reach'], [i->>'$.spend', i->>'$.cpm'], []
  FROM fields WHERE source = 'meta_ads'
  UNION ALL
  SELECT source, TRY_CAST(substr(coalesce(nullif(i->>'$.date', ''), nullif(i->>'$.date_start', '')), 1, 10) AS DATE),
         i->>'$.campaign_id', [i->>'$.impressions', i->>'$.clicks'], [i->>'$.spend'], [i->>'$.ecpm', i->>'$.ecpc']
  FROM fields WHERE source = 'reddit_ads' AND trim(account_id) <> ''
), judged AS (
  SELECT source, date, k,
         len(list_filter(counts, lambda x: x IS NOT NULL AND
               NOT coalesce(abs(trunc(TRY_CAST(x AS DOUBLE)) + 0.5) < 2147483648, false)))
         + len(list_filter(money2, lambda x: x IS NOT NULL AND
               NOT coalesce(abs(round(TRY_CAST(x AS DECIMAL(38,18)), 2)) < 100000000, false)))
         + len(list_filter(money4, lambda x: x IS NOT NULL AND
               NOT coalesce(abs(round(TRY_CAST(x AS DECIMAL(38,18)), 4)) < 1000000, false))) > 0 AS bad,
         count(*) OVER (PARTITION BY source, date, k) AS sharers
  FROM items
)
SELECT source, date, count(*) AS items, count(*) FILTER (WHERE k IS NULL OR date IS NULL) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND sharers > 1) AS duplicate_keys,
       count(*) FILTER (WHERE bad) AS out_of_range
FROM judged GROUP BY 1, 2
"""
