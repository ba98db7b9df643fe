"""Top-k rows per group that stay balanced when one group is huge.

A plain ``row_number() over (partition by g order by v)`` sends each group to
one task. Here every group is first split by a salt drawn from the row's own
columns; each (group, salt) slice keeps its own top k, and a second window
ranks the at most ``k * salts`` survivors per group. The result is exact: any
row of the global top k is in the top k of its slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salts: int = 16,
) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (with a deterministic tie-break).

    ``order`` must make the ranking total, so the result does not depend on
    partitioning.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).drop("_salt", "_r")
