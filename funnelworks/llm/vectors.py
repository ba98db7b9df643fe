"""Top-k search over sharded vector indexes: the parts that all index kinds share.

Vectors are split by a hash of their key into shards of bounded size, and each shard
is indexed once. Queries are split into blocks. Every block visits every shard, and
the best rows per query are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024


def usable_vectors(rows: DataFrame, component: Callable[[Column], Column]) -> DataFrame:
    """``vec_id`` and ``vector`` of rows with a key and only finite components.

    ``component`` is applied to each component as a double.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & whole)
    return vectors.select("vec_id", F.transform("vector", component).alias("vector"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """List column to rows of a matrix; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max()) if len(sizes) else 0), flat.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad the narrower of two matrices with zero columns."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int,
    build: Callable[[np.ndarray, np.ndarray], object],
    search: Callable[[object, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score_type: str,
) -> DataFrame:
    """The ``k`` best rows of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``build`` makes the index of a shard from its keys and vectors. ``search`` takes an
    index, query keys, query vectors and ``k``, and returns query places, keys and scores.
    Ties go to the smaller key. Without usable vectors the result is empty.
    """
    shards = vectors.count() // shard_rows + 1
    blocks = queries.count() // QUERY_BLOCK + 1

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def index(table: pa.Table) -> pa.Table:
        made = build(table.column("vec_id").to_numpy(), matrix(table.column("vector")))
        return pa.table({"shard": table.column("shard")[:1], "content": [cloudpickle.dumps(made)]})

    def best(indexes: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(indexes) and len(asked):
            made = cloudpickle.loads(indexes.column("content")[0].as_py())
            keys = asked.column("vec_id").to_numpy()
            place, found, scores = search(made, keys, matrix(asked.column("vector")), k)
            parts = [keys[place], found, scores]
        kind = pa.int64() if score_type == "bigint" else pa.float64()
        return pa.table([pa.array(parts[0]), pa.array(parts[1]), pa.array(parts[2]).cast(kind)], names=["query_id", "vec_id", "score"])

    indexed = vectors.withColumn("shard", part(shards)).groupBy("shard").applyInArrow(index, "shard int, content binary")
    # One copy of an index per block of queries, and one of a query per shard.
    indexed = indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", part(blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = found.applyInArrow(best, f"query_id bigint, vec_id bigint, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
