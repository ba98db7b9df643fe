"""Near-duplicate documents by MinHash and an LSH forest.

Every distinct set of word shingles gets a signature of minima under many hash
functions. A tree of the forest is a sorted order of the signatures, each order by
hash functions of its own. Documents that stand close together in an order share a long
prefix there; how long it has to be follows from how crowded the region is, so no
depth is fixed. Neighbours whose sketches agree well enough are candidates, and every
link is confirmed on the full shingle sets. Documents near a group, but linked with none of
its documents that they met, are also compared with the group's centre.

Scale notes: copies with the same set are one node, so a group of copies costs no more
than one document. Each node has a fixed number of neighbours in each order, and the
orders are range-partitioned with a tie-break, so a crowded region is cut into as many
tasks as it needs. Two neighbours may fall on either side of a cut; they meet in the
other orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.llm.components import checkpointed, compacted, components
from funnelworks.llm.shingles import shingle_sets
from funnelworks.llm.textarrays import mixed, small_batches

SHINGLE_WORDS = 5
PERCENT = 85  # Least intersection, in percent of the union.
TREES = 32
DEPTH = 8  # Minima that an order compares; ties beyond them are broken by hash.
NEIGHBOURS = 4  # Following documents in each order that a document is compared with.
SKETCH_BITS = 256
# At 85% similarity 237 of 256 sketch bits agree on average, and fewer than this in one case of a million.
LEAST_AGREEMENT = 216
_SKETCH = [f"sketch_{k}" for k in range(SKETCH_BITS // 64)]
BEST = 4  # Candidates of a document that are read first.
BROADCAST_ROWS = 1_000_000  # 16 MB of keys.

_SEEDS = np.random.default_rng(7).integers(1 << 62, size=TREES * DEPTH).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _set_hashes(hashes: np.ndarray, bounds: np.ndarray, filled: np.ndarray) -> np.ndarray:
    return mixed(np.add.reduceat(mixed(hashes), bounds[:-1][filled])).view(np.int64)


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (hash of the shingle set) and ``minima`` (16 bits each).

    Texts without words have no node and no minima.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, bounds in shingle_sets(batch.column("text"), shingle_words):
                counts = np.diff(bounds)
                filled = counts > 0
                node = np.zeros(end - first, np.int64)
                minima = np.zeros((end - first, len(_SEEDS)), np.uint16)
                if filled.any():
                    node[filled] = _set_hashes(hashes, bounds, filled)
                    starts = bounds[:-1][filled]
                    for k, seed in enumerate(_SEEDS):
                        minima[filled, k] = np.minimum.reduceat(hashes * seed, starts).astype(np.uint16)
                packed = [row.tobytes() if full else None for row, full in zip(minima, filled)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(counts, pa.int64()),
                        pa.array(node, mask=~filled),
                        pa.array(packed, pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "node", "minima"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id bigint, n_shingles bigint, node bigint, minima binary"
    return small_batches(texts).mapInArrow(marks, schema)


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node once per tree: its place in the order as two longs, and its sketch."""
    for batch in batches:
        node = batch.column("node").to_numpy()
        if not len(node):
            continue
        minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint16).reshape(len(node), -1)
        low = (minima[:, :SKETCH_BITS] >> 9 & 1).astype(np.uint8)
        sketch = np.packbits(low, axis=1).view(np.int64)
        wide = minima.astype(np.uint64)
        for tree in range(TREES):
            own = wide[:, tree * DEPTH : (tree + 1) * DEPTH]
            # The tree's number takes 8 bits and the first four minima 14 bits each.
            upper = np.full(len(node), tree, np.uint64)
            for k in range(4):
                upper = upper << np.uint64(14) | own[:, k] >> np.uint64(2)
            lower = np.zeros(len(node), np.uint64)
            for k in range(4, DEPTH):
                lower = lower << np.uint64(16) | own[:, k]
            columns = [upper.view(np.int64), lower.view(np.int64), node, *sketch.T.copy()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["upper", "lower", "node", *_SKETCH])


def _near_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that stand close together and whose sketches agree."""
    before = np.zeros((2 + len(_SKETCH), 0), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("upper", "node", *_SKETCH)])
        rows = np.concatenate([before, rows], axis=1)
        fresh = before.shape[1]
        found = []
        for ahead in range(1, NEIGHBOURS + 1):
            b = np.arange(max(fresh, ahead), rows.shape[1])
            a = b - ahead
            # A common prefix has at least the first minimum.
            differ = np.bitwise_count((rows[2:, a] ^ rows[2:, b]).view(np.uint64)).sum(axis=0, dtype=np.int64)
            near = (rows[0, a] >> 42 == rows[0, b] >> 42) & (differ <= SKETCH_BITS - LEAST_AGREEMENT)
            ends = np.sort(np.stack([rows[1, a[near]], rows[1, b[near]]]), axis=0)
            found.append(np.concatenate([ends, SKETCH_BITS - differ[None, near]]))
        before = rows[:, -NEIGHBOURS:]
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in pairs], names=["a", "b", "agree"])


def candidates(sets: DataFrame) -> DataFrame:
    """Pairs of nodes (``a`` < ``b``) close together in some order, with their sketches' agreement."""
    schema = ", ".join(f"{c} bigint" for c in ("upper", "lower", "node", *_SKETCH))
    placed = sets.select("node", "minima").mapInArrow(_tree_rows, schema)
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["upper", "lower", F.xxhash64("node", "upper")]
    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ordered.mapInArrow(_near_in_order, "a bigint, b bigint, agree bigint").distinct()


def _with_links(percent: int, shingle_words: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column("a").to_numpy(), batch.column("b").to_numpy()]
            nodes, at = np.unique(np.concatenate(sides), return_index=True)
            texts = pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]).take(pa.array(at))
            own: list[np.ndarray] = []
            for _, _, hashes, bounds in shingle_sets(texts, shingle_words):
                own += np.split(hashes, bounds[1:-1])
            linked = []
            for a, b in zip(*(np.searchsorted(nodes, side).tolist() for side in sides)):
                x, y = own[a], own[b]
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            keep = pa.array(linked, pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return links


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The checkpointed ``pairs`` whose full shingle sets are similar enough; ``texts`` has one text per node.

    A text is sent once per pair that it comes first in. Few pairs go to the texts, so that a
    short list doesn't set all texts moving.
    """
    few = pairs.count() <= BROADCAST_ROWS
    pairs = pairs.select("a", "b")
    seconds = pairs.select("b").distinct()
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    first = first.join(F.broadcast(pairs) if few else pairs, "a")
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    second = second.join(F.broadcast(seconds) if few else seconds, "b", "left_semi")
    whole = first.join(second, "b").select("a", "b", "text_a", "text_b")
    return whole.mapInArrow(_with_links(percent, shingle_words), "a bigint, b bigint")


def _nodes(pairs: DataFrame) -> DataFrame:
    """Each node once per pair that names it."""
    return pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b"))


def _texts_of(docs: DataFrame, sets: DataFrame, pairs: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``text`` of every node that some pair names."""
    named = checkpointed(_nodes(pairs).distinct())
    keys = checkpointed(sets.join(named, "node").select("doc_id").distinct())
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, bounds in shingle_sets(batch.column("text"), shingle_words):
                filled = np.diff(bounds) > 0
                if filled.any():
                    text = batch.column("text").slice(first, end - first).filter(pa.array(filled))
                    node = pa.array(_set_hashes(hashes, bounds, filled))
                    yield pa.RecordBatch.from_arrays([node, text], names=["node", "text"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("key"), F.col("text").cast("binary").alias("text"))
    texts = texts.join(keys, F.col("key").eqNullSafe(F.col("doc_id")), "left_semi").select("text")
    # Rows that repeat a key, or lack one, may bring a text that is not the node's or bring it twice.
    found = small_batches(texts).mapInArrow(nodes, "node bigint, text binary")
    return found.join(named, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))


def _across(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose ends are in different groups so far."""
    for end in ("a", "b"):
        root = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        pairs = pairs.join(root, end, "left")
    return pairs.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _to_centres(pairs: DataFrame, roots: DataFrame, links: DataFrame) -> DataFrame:
    """Pair each document near a group with the group's centre, its node with the most links.

    Copies that were each edited on their own may be similar to their source only, which a
    crowded order hides behind the other copies.
    """
    degree = _nodes(links).groupBy("node").count()
    centres = degree.join(roots, "node").groupBy("root").agg(F.max(F.struct("count", "node")).alias("top"))
    members = roots.join(centres, "root").select("node", "root", F.col("top.node").alias("centre"))
    proposed = None
    for near, far in (("a", "b"), ("b", "a")):
        beside = pairs.join(members.withColumnRenamed("node", far), far)
        own = roots.select(F.col("node").alias(near), F.col("root").alias("own"))
        beside = beside.select(near, "root", "centre").distinct().join(own, near, "left")
        ends = beside.filter(F.coalesce("own", near) != F.col("root"))
        ends = ends.select(F.least(near, "centre").alias("a"), F.greatest(near, "centre").alias("b"))
        proposed = ends if proposed is None else proposed.unionByName(ends)
    return proposed.distinct()


def similar_documents(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's ``n_shingles``, its group's smallest key as ``component_id``, and ``kept``.

    Documents are linked if their shingle sets' intersection is at least ``percent`` of
    their union, and linked documents form a group; ``kept`` marks the one whose key is
    the group's. Letters A to Z count as lower case and ASCII white space separates words.
    A text with fewer words than a shingle is one shingle. Texts that are null or have no
    words are linked with nothing, and their group is their own key. Rows that repeat a key
    are marked alike if their texts are. A null key is never a group's unless all keys are.
    """
    marked = checkpointed(signatures(docs, shingle_words))
    sets = marked.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("minima").alias("minima")
    )
    sets = checkpointed(sets)
    pairs = compacted(candidates(sets))
    texts = checkpointed(_texts_of(docs, sets, pairs, shingle_words))
    # Each document's best candidates join most groups; only pairs across groups remain to be read.
    ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "agree"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("agree"), "b"))
    best = ends.withColumn("place", place).filter(F.col("place") <= BEST)
    best = compacted(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = compacted(confirmed(best, texts, percent, shingle_words))
    pairs = pairs.select("a", "b").join(best, ["a", "b"], "left_anti")
    pairs = compacted(_across(pairs, components(links)))
    links = compacted(links.unionByName(confirmed(pairs, texts, percent, shingle_words)))
    tried = best.unionByName(pairs)
    while True:
        roots = components(links)
        tests = compacted(_to_centres(pairs, roots, links).join(tried, ["a", "b"], "left_anti"))
        found = compacted(confirmed(tests, texts, percent, shingle_words))
        if found.isEmpty():
            break
        tried, links = tried.unionByName(tests), links.unionByName(found)
    named = sets.select("node", "doc_id").join(roots, "node", "left")
    named = named.select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "root").select("node", "component_id")
    found = marked.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
