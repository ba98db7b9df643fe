"""Exact medians of large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, group: str, value: str, bucket_width: int) -> DataFrame:
    """``group``, ``median`` (double) and ``n`` of a whole-number column, nulls left out.

    An even number of values has the mean of the middle two. Values are first counted in
    buckets of ``bucket_width``, which tells in which bucket the middle lies; only that
    bucket's values are then put in order. The buckets of a group have to fit one task, so
    the width should give some thousands of them over the range of the values.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    counted = counted.withColumn("_bucket", F.floor(F.col("_v") / bucket_width))
    buckets = counted.groupBy(group, "_bucket").agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy(group)
    upto = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    placed = buckets.select(
        group, "_bucket", F.sum("_n").over(whole).alias("n"), (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), "_n"
    )
    # The middle values have these places, counted from 1; for an odd number they are the same.
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = placed.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).drop("_n")
    # One or two buckets per group.
    inside = counted.join(F.broadcast(middle), [group, "_bucket"])
    order = Window.partitionBy(group, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("_n").over(order)
    ranked = inside.select(group, "n", "_v", last.alias("_last"), (last - F.col("_n")).alias("_first"))

    def at(place) -> F.Column:
        return F.max(F.when((F.col("_first") < place) & (F.col("_last") >= place), F.col("_v")))

    return ranked.groupBy(group, "n").agg(((at(low) + at(high)) / 2.0).alias("median")).select(group, "median", "n")
