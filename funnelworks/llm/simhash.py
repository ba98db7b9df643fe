"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit for each bit position that is set in more
than half of its shingles' hashes. Documents whose fingerprints differ in at
most two bits are linked, and linked documents form groups.

Links are found without comparing pairs. Two fingerprints that differ in two bits agree
in at least three of five segments, so tables over each three segments tell which
fingerprints have any neighbour at all. For those alone, Hamming balls are enumerated: in
each half all values within one bit, while the other half stays as it is. Two fingerprints
at distance two or less share such a key. Distinct fingerprints under one key number at
most 65, so no key is hot however many copies there are. Each match is verified on the
complete fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.components import checkpointed, components
from funnelworks.llm.textarrays import small_batches

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    half = len(hashes) / 2
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts > half, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], names=["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return small_batches(texts).mapInArrow(marks, "doc_id bigint, bits bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def with_neighbours(values: DataFrame) -> DataFrame:
    """The distinct fingerprints that agree with another one in three of five segments."""
    segments = [sum(1 << bit for bit in range(k * 64 // 5, (k + 1) * 64 // 5)) for k in range(5)]
    masks = [_signed(sum(three)) for three in combinations(segments, 3)]
    keys = F.array(*[F.struct(F.lit(k).alias("table"), F.col("bits").bitwiseAND(m).alias("key")) for k, m in enumerate(masks)])
    placed = values.select("bits", F.explode(keys).alias("place")).select("bits", "place.*")
    shared = placed.groupBy("table", "key").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
    shared = checkpointed(shared.filter("low != high").select("table", "key"))
    return placed.join(shared, ["table", "key"], "left_semi").select("bits").distinct()


def links(values: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that connect the distinct fingerprints at distance two or less.

    Under each key only links to the smallest fingerprint are returned; all that
    share a key are within two bits of each other, so none loses its group.
    """
    segments = [range(0, 32), range(32, 64)]
    balls = [0, *(1 << bit for segment in segments for bit in segment)]
    masks = F.array(*[F.lit(_signed(m)).cast("bigint") for m in balls])
    near = checkpointed(with_neighbours(values))
    # Each row grows 65-fold, so they are dealt out before, not after.
    near = near.repartition(int(near.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = near.select("bits", F.explode(masks).alias("mask"))
    keyed = keyed.select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("key"))
    # Most keys have a single fingerprint; these go before any list is built.
    shared = keyed.groupBy("key").agg(
        F.min("bits").alias("a"), F.max("bits").alias("top"), F.count("*").alias("n")
    ).filter("n > 1")
    two = shared.filter("n = 2").select("a", F.col("top").alias("b"))
    more = keyed.join(shared.filter("n > 2").select("key", "a"), "key").select("a", F.col("bits").alias("b"))
    found = two.unionByName(more).filter("a != b").distinct()
    return found.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's ``fingerprint`` (hex) and ``component_id``, its group's smallest key.

    Letters A to Z count as lower case. Words are separated by ASCII white space;
    a text with fewer words than a shingle is one shingle, and a text without
    words (or null) has fingerprint zero. Equal texts share a fingerprint and so a
    group. Null keys are never a group's id unless all its keys are null.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    values = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    rooted = components(links(values.select("bits")))
    named = values.join(rooted.withColumnRenamed("node", "bits"), "bits", "left")
    named = named.select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.select("bits", "root").join(smallest, "root").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return marked.join(groups, "bits").select("doc_id", digits, "component_id")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents whose key is their group's smallest, with all their columns.

    Rows without a key can't be told apart, so they all stay. Rows that repeat a
    key are kept or dropped together.
    """
    groups = near_duplicates(docs)
    spare = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
