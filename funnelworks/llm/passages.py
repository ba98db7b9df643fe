"""Removal of repeated passages across documents, by prefix-free parsing and suffix arrays.

Every byte covered by a passage of ``PASSAGE`` bytes that also starts in a document
with a smaller key is removed. Comparing all passages would move many times the
corpus, so texts are parsed first:

1. A rolling hash over short grams triggers phrase ends: each passage belongs to the
   smallest gram hash inside it, and a phrase is a run of passages with the same
   trigger. Equal passages have equal triggers wherever they stand, so phrases of
   different documents line up.
2. Each block of documents builds the dictionary of its distinct phrases. Only
   triggers and phrase hashes are shuffled. They tell which phrases an earlier
   document has too, and which triggers occur in several documents at all.
3. The phrases that share a trigger but differ, as at the edges of a copied passage,
   go into a suffix array of the block's dictionary. Its order puts equal passages
   side by side, and one fingerprint of each is compared across blocks.
4. The parse of each document carries both answers back to byte positions.

Blocks are hash groups of documents of about ``BLOCK_BYTES``. All steps group by
block or by a hash, and a block sends each phrase and passage once, so copies and
common lines never gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from funnelworks.llm.textarrays import hash_sums, mixed, span_hashes, text_chunks

PASSAGE = 50
GRAM = 24
BLOCK_BYTES = 4 << 20
_SORT_BYTES = 1 << 19

_ASK = "bucket int, block int, step int, groups binary, hashes binary, docs binary"
_ANSWER = "block int, step int, bucket int, flags binary"


@dataclass
class Parse:
    """The phrases of a block: where their passages start and end, and their hashes."""

    data: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def parse(table: pa.Table) -> Parse:
    """Cut the texts of a block, sorted by key, into phrases."""
    parts = []
    base = 0
    columns = []
    for first, end, data, offsets in text_chunks(table.column("text")):
        columns.append((data, offsets[1:] + base))
        n = len(data)
        if n >= PASSAGE:
            sums = hash_sums(data)
            at = np.arange(n - GRAM + 1)
            keys = _sliding_minimum(span_hashes(sums, at, at + GRAM), PASSAGE - GRAM + 1)
            # Passages that would cross the end of a document don't exist.
            inside = np.zeros(n + 1, np.int32)
            long = np.diff(offsets) >= PASSAGE
            np.add.at(inside, offsets[:-1][long], 1)
            np.add.at(inside, offsets[1:][long] - PASSAGE + 1, -1)
            inside = np.cumsum(inside[: len(keys)]) > 0
            edge = np.ones(len(keys) + 1, bool)
            edge[1:-1] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
            edge[offsets[offsets < len(keys)]] = True
            start = np.flatnonzero(edge[:-1] & inside)
            stop = np.flatnonzero(edge[1:] & inside) + 1
            row = np.searchsorted(offsets, start, side="right") - 1 + first
            phrase = span_hashes(sums, start, stop + PASSAGE - 1)
            parts.append((row, start + base, stop + base, keys[start], phrase))
        base += n
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
    joined = [np.concatenate([np.zeros(0, t), *(p[k] for p in parts)]).astype(t) for k, t in enumerate(kinds)]
    data = np.concatenate([np.zeros(0, np.uint8), *(c[0] for c in columns)])
    offsets = np.concatenate([np.zeros(1, np.int64), *(c[1] for c in columns)])
    # A null key ranks after all others.
    ids = table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
    return Parse(data, offsets, ids, *joined)


def _ordered(table: pa.Table) -> pa.Table:
    """The block's rows in an order that every step finds again."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _first_seen(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first of each distinct value, and each value's place among them."""
    _, first, group = np.unique(values, return_index=True, return_inverse=True)
    return first, group


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Order by bucket, and (bucket, begin, end) of each that isn't empty."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return order, [(b, edges[b], edges[b + 1]) for b in range(buckets) if edges[b] < edges[b + 1]]


def _asked(block: int, step: int, spread, groups, hashes, docs, buckets: int) -> pa.Table:
    """Questions about whole ``hashes`` and the ``groups`` they are in, dealt by ``spread``."""
    order, parts = _by_bucket(spread, buckets)
    groups, hashes, docs = groups[order].astype(np.uint32), hashes[order], docs[order]
    rows = {
        "bucket": [b for b, _, _ in parts],
        "block": [block] * len(parts),
        "step": [step] * len(parts),
        "groups": [groups[i:j].tobytes() for _, i, j in parts],
        "hashes": [hashes[i:j].tobytes() for _, i, j in parts],
        # Differences of sorted keys are small numbers, which compress well.
        "docs": [np.diff(docs[i:j], prepend=0).tobytes() for _, i, j in parts],
    }
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(v, t) for v, t in zip(rows.values(), kinds)], names=list(rows))


def _answered(table: pa.Table) -> pa.Table:
    """For each hash asked about: 1 if a smaller document has it in the same group;
    2 if it is the first such, but the group has other hashes in other documents."""
    parts = [
        [np.frombuffer(x.as_buffer(), t) for x in table.column(name)]
        for name, t in (("groups", np.uint32), ("hashes", np.uint64), ("docs", np.int64))
    ]
    sizes = [len(x) for x in parts[0]]
    groups, hashes = np.concatenate(parts[0]), np.concatenate(parts[1])
    docs = np.concatenate([np.cumsum(x) for x in parts[2]])
    order = np.lexsort((docs, hashes, groups))
    g, h, d = groups[order], hashes[order], docs[order]
    new_group = np.concatenate(([True], g[1:] != g[:-1]))
    new_both = new_group | np.concatenate(([True], h[1:] != h[:-1]))
    begins, begins_both = np.flatnonzero(new_group), np.flatnonzero(new_both)
    least = d[begins_both][np.cumsum(new_both) - 1]
    group = np.cumsum(new_group) - 1
    several = (np.minimum.reduceat(d, begins) < np.maximum.reduceat(d, begins))[group]
    several &= np.add.reduceat(new_both.astype(np.int64), begins)[group] > 1
    flags = np.zeros(len(h), np.uint8)
    flags[order] = np.where(least < d, 1, np.where(several, 2, 0))
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    answers = [flags[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
    out = table.select(["block", "step", "bucket"])
    return out.append_column("flags", pa.array(answers, pa.binary()))


def _flags(answers: pa.Table, step: int, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The answers to one step's questions, in the order of ``hashes``."""
    order, parts = _by_bucket(hashes, buckets)
    flags = np.zeros(len(hashes), np.uint8)
    rows = zip(answers.column("step").to_pylist(), answers.column("bucket").to_pylist(), answers.column("flags"))
    found = {bucket: np.frombuffer(f.as_buffer(), np.uint8) for s, bucket, f in rows if s == step}
    for bucket, i, j in parts:
        flags[order[i:j]] = found[bucket]
    return flags


def _passage_ranks(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for the passage at each of ``places``, in the order of their suffix array.

    Ranks of 8 bytes are doubled to 16 and 32; two overlapping ones give the passage.
    """
    value = np.concatenate((data, np.zeros(PASSAGE + 32, np.uint8))).astype(np.uint64)
    for bits in (8, 16, 32):
        value = (value[: -bits // 8] << np.uint64(bits)) | value[bits // 8 :]
    rank = np.unique(value, return_inverse=True)[1].astype(np.int32)
    for length in (8, 16):
        pair = rank[:-length].astype(np.int64) * (len(value) + 1) + rank[length:]
        rank = np.unique(pair, return_inverse=True)[1].astype(np.int32)
    rest = PASSAGE - 32
    return rank[places].astype(np.int64) * (len(value) + 1) + rank[places + rest]


@dataclass
class Edges:
    """Passages of differing phrases with a shared trigger: one entry per distinct passage."""

    hashes: np.ndarray
    checks: np.ndarray
    docs: np.ndarray
    phrase: np.ndarray
    place: np.ndarray
    group: np.ndarray


def _edge_passages(parsed: Parse, chosen: np.ndarray, sort: bool) -> Edges:
    """The distinct passages of the ``chosen`` phrases.

    Equal passages have equal triggers, so phrases are compared by trigger, about
    ``_SORT_BYTES`` at a time. With ``sort``, equal passages are found by the suffix array of
    the phrases. Once each has its fingerprint, later steps find them again by that.
    """
    order = np.argsort(parsed.trigger[chosen], kind="stable")
    trigger = parsed.trigger[chosen[order]]
    size = (parsed.end - parsed.start)[chosen[order]] + PASSAGE - 1
    share = (np.cumsum(size) // _SORT_BYTES)[np.searchsorted(trigger, trigger)]
    cuts = np.flatnonzero(np.diff(share, prepend=-1, append=-1)).tolist() if len(chosen) else [0, 0]
    parts, known = [], 0
    for i, j in zip(cuts[:-1], cuts[1:]):
        members = np.sort(order[i:j])
        part = _compared(parsed, chosen[members], sort)
        part.phrase = members[part.phrase].astype(np.int32)
        part.group = (part.group + known).astype(np.int32)
        known += len(part.hashes)
        parts.append(part)
    return Edges(*[np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Edges)])


def _compared(parsed: Parse, chosen: np.ndarray, sort: bool) -> Edges:
    """The distinct passages of phrases that fit into one comparison, by their first places."""
    start, count = parsed.start[chosen], parsed.end[chosen] - parsed.start[chosen]
    size = count + PASSAGE - 1
    begin = np.cumsum(size) - size
    spread = np.arange(size.sum()) - np.repeat(begin - start, size)
    text = parsed.data[spread]
    phrase = np.repeat(np.arange(len(chosen)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = begin[phrase] + place
    sums = hash_sums(text)
    marks = _passage_ranks(text, at) if sort else span_hashes(sums, at, at + PASSAGE)
    first, group = _first_seen(marks)
    order = np.argsort(first)
    place_of = np.empty(len(first), np.int64)
    place_of[order] = np.arange(len(first))
    first, group = first[order], place_of[group]
    hashes = span_hashes(sums, at[first], at[first] + PASSAGE)
    halves = span_hashes(sums, at[first], at[first] + PASSAGE // 2)
    docs = parsed.keys[parsed.row[chosen]][phrase]
    checks = (mixed(halves + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
    return Edges(hashes, checks, docs[first], phrase, place.astype(np.int32), group)


def _steps(buckets: int) -> tuple[Callable, Callable, Callable]:
    """The three functions that run on a block: ask about phrases, then edges, then remove."""

    def ask_phrases(table: pa.Table) -> pa.Table:
        parsed = parse(_ordered(table))
        first, _ = _first_seen(parsed.phrase)
        first = np.sort(first)
        docs = parsed.keys[parsed.row[first]]
        block = table.column("block")[0].as_py()
        trigger = parsed.trigger[first]
        # Phrases are told apart by their whole hash. 32 bits of the trigger do beside the bucket:
        # two triggers taken for one only have their passages compared in vain.
        groups = trigger // np.uint64(buckets) & np.uint64(0xFFFFFFFF)
        return _asked(block, 1, trigger, groups, parsed.phrase[first], docs, buckets)

    def differing(parsed: Parse, answers: pa.Table):
        first, group = _first_seen(parsed.phrase)
        order = np.argsort(first)
        flags = np.empty(len(first), np.uint8)
        flags[order] = _flags(answers, 1, parsed.trigger[first[order]], buckets)
        return first, group, flags

    def ask_edges(table: pa.Table, answers: pa.Table) -> pa.Table:
        parsed = parse(_ordered(table))
        first, _, flags = differing(parsed, answers)
        edges = _edge_passages(parsed, np.sort(first[flags == 2]), sort=True)
        block = table.column("block")[0].as_py()
        return _asked(block, 2, edges.hashes, edges.checks, edges.hashes, edges.docs, buckets)

    def removed(table: pa.Table, answers: pa.Table) -> tuple[pa.Table, Parse, np.ndarray]:
        table = _ordered(table)
        parsed = parse(table)
        first, group, flags = differing(parsed, answers)
        own, other = parsed.keys[parsed.row], parsed.keys[parsed.row[first]][group]
        whole = (own > other) | (flags[group] == 1)
        cover = np.zeros(len(parsed.data) + 1, np.int64)
        np.add.at(cover, parsed.start[whole], 1)
        np.add.at(cover, parsed.end[whole] + PASSAGE - 1, -1)
        chosen = np.sort(first[flags == 2])
        if len(chosen):
            edges = _edge_passages(parsed, chosen, sort=False)
            seen = _flags(answers, 2, edges.hashes, buckets) == 1
            docs = parsed.keys[parsed.row[chosen]][edges.phrase]
            gone = seen[edges.group] | (docs > edges.docs[edges.group])
            # The same phrase again in the same document loses the same passages.
            slot = np.full(len(first), -1)
            slot[group[chosen]] = np.arange(len(chosen))
            again = np.flatnonzero((slot[group] >= 0) & ~whole)
            counts = np.bincount(edges.phrase[gone], minlength=len(chosen))
            begins = np.cumsum(counts) - counts
            places = edges.place[gone][np.argsort(edges.phrase[gone], kind="stable")]
            which = slot[group[again]]
            n = counts[which]
            take = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[which], n)
            at = np.repeat(parsed.start[again], n) + places[take]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + PASSAGE, -1)
        return table, parsed, np.cumsum(cover[:-1]) > 0

    return ask_phrases, ask_edges, removed


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove passages that an earlier document has too.

    Returns the columns of ``docs`` as the struct ``doc`` (without ``text``), ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    Removal may cut through a character; ``whole_characters`` drops what is left of it.

    A null text is an empty one. Rows that repeat a key don't remove each other's text.
    Rows with a null key count as later than all others. An empty table stays empty.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("binary")))).first()[0] or 0
    buckets = int(size // BLOCK_BYTES) + 1
    ask_phrases, ask_edges, removed = _steps(buckets)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("block"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.struct(*rest).alias("doc"),
    )

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, parsed, gone = removed(table, answers)
        kept, counts, spans = [], [], []
        for i, j in zip(parsed.offsets[:-1], parsed.offsets[1:]):
            own = gone[i:j]
            counts.append(int(own.sum()))
            spans.append(int((own[1:] & ~own[:-1]).sum() + own[:1].sum()))
            kept.append(parsed.data[i:j][~own].tobytes())
            if whole_characters and counts[-1]:
                kept[-1] = kept[-1].decode("utf-8", "ignore").encode()
        return pa.table(
            [table.column("doc"), pa.array(kept, pa.binary()), pa.array(np.diff(parsed.offsets)),
             pa.array(counts, pa.int64()), pa.array(spans, pa.int64())],
            names=["doc", "kept", "n_bytes", "n_removed", "n_spans"],
        )

    grouped = blocks.groupBy("block")
    phrases = grouped.applyInArrow(ask_phrases, _ASK).groupBy("bucket").applyInArrow(_answered, _ANSWER)
    asked = grouped.cogroup(phrases.groupBy("block")).applyInArrow(ask_edges, _ASK)
    edges = asked.groupBy("bucket").applyInArrow(_answered, _ANSWER)
    schema = blocks.select("doc", F.lit(b"").alias("kept")).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    answers = phrases.unionByName(edges)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with their remaining text; ``n_chars``, if there, is counted anew."""
    found = without_repeats(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    own = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return found.select(*[own[c].alias(c) if c in own else F.col(f"doc.`{c}`") for c in docs.columns])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: its size, the bytes and runs removed, and a SHA-256 of what is left."""
    found = without_repeats(docs.select("doc_id", "text"))
    kept = F.sha2("kept", 256).alias("kept_sha256")
    return found.select(F.col("doc.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", kept)


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
