"""Connected components of a large edge list, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.session import checkpoint_root


ONE_TASK_EDGES = 200_000  # 3 MB; below this, dealing out the edges costs more than the work.


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def compacted(edges: DataFrame) -> DataFrame:
    """``checkpointed``, and in one partition if the list is short: what follows then needs no shuffles."""
    edges = checkpointed(edges)
    return edges.coalesce(1) if edges.count() <= ONE_TASK_EDGES else edges


def components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``root``. Each pass links the neighbours of every node to
    the smallest of them, first those above the node, then those below it, which
    shortens paths until only stars around the roots remain. Minima are taken by
    partial aggregation and joined back, so a node with many neighbours stays
    spread over tasks. A short edge list stays in one task and is never shuffled.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = compacted(edges.filter("a != b").select(low.alias("a"), high.alias("b")).distinct())
    while True:
        ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = links.select(F.explode(ways).alias("way")).select("way.*")
        lowest = both.groupBy("a").agg(F.min("b").alias("least"))
        lowest = lowest.select("a", F.least("a", "least").alias("least"))
        upper = both.filter("b > a").join(lowest, "a").select(F.col("least").alias("a"), "b").distinct()
        under = upper.groupBy("b").agg(F.min("a").alias("least"))
        lower = upper.join(under, "b").select(F.col("least").alias("l"), "a", "b")
        pairs = F.explode(F.array(F.struct("l", F.col("a").alias("r")), F.struct("l", F.col("b").alias("r"))))
        after = lower.select(pairs.alias("p")).select(F.col("p.l").alias("a"), F.col("p.r").alias("b"))
        after = checkpointed(after.filter("a != b").distinct())
        # Stars have no node that is both a root and a member.
        roots, members = after.select("a").distinct(), after.select(F.col("b").alias("a"))
        single = after.groupBy("b").count().filter("count > 1").isEmpty()
        if single and members.join(roots, "a", "left_semi").isEmpty():
            return after.select(F.col("b").alias("node"), F.col("a").alias("root"))
        links = after
