"""Passages that repeat themselves word for word: maximal periodic runs, and texts without them.

A run is a stretch of words in which each word equals the one a period later, at least
three periods long. Short periods are found by comparing the text with itself at each
lag. Longer ones are found scale by scale: the smallest hash in each window of word
grams marks a place, and inside a run the windows, and so the marks, repeat one period
later. Marks with equal grams are seeds, which are extended word by word.

A gram is at least as long as any period of its scale, so in a run the next equal gram
stands exactly one period on, and three periods hold a whole window twice. No run is
missed, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.textarrays import (
    hash_sums,
    mixed,
    small_batches,
    span_hashes,
    text_chunks,
    word_spans,
    word_table,
)

LEAST_WORDS = 24
LEAST_PERIODS = 3
SHORT_PERIODS = 32  # Periods up to this are found by comparison at each lag.

_KINDS = word_table(bytes(c for c in range(256) if c not in b" \t\n\x0b\f\r"))
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _laid_out(word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words in one array with a value of its own behind each text, and each text's start."""
    starts = np.concatenate([[0], np.cumsum(counts + 1)[:-1]])
    line = mixed(~np.arange(len(word) + len(counts), dtype=np.uint64))
    line[np.arange(len(word)) + np.repeat(np.arange(len(counts)), counts)] = word
    return line, starts


def _stretches(line: np.ndarray, lag: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all maximal stretches of at least ``least`` words with period ``lag``."""
    breaks = np.flatnonzero(line[lag:] != line[:-lag])
    breaks = np.concatenate([[-1], breaks, [len(line) - lag]])
    length = np.diff(breaks) - 1 + lag
    long = np.flatnonzero(length >= least)
    return breaks[long] + 1, length[long]


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The places that hold the first smallest hash of some window of ``width`` places."""
    at, span = np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        a, b = at[:-step], at[step:]
        at = np.where(hashes[b] < hashes[a], b, a)
        span += step
    return np.unique(at)


def _equal_words(line: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` > ``a`` on are equal, forwards or backwards."""
    room = len(line) - b if step > 0 else a + 1
    found, size = 0, 64
    while found < room:
        size = min(size * 2, room - found)
        x, y = (line[p + found * step :: step][:size] for p in (a, b))
        differ = np.flatnonzero(x != y)
        if len(differ):
            return found + int(differ[0])
        found += size
    return found


def _seeded(line: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, lag) with a period above ``scale`` and up to one and a half times as long."""
    gram = scale * 3 // 2
    if len(line) < 2 * gram:
        return
    at = np.arange(len(line) - gram + 1)
    hashes = span_hashes(hash_sums(line), at, at + gram)
    marks = _window_minima(hashes, 2 * (scale + 1) - gram + 1)
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    lag = np.diff(marks)
    seeds = (hashes[marks[1:]] == hashes[marks[:-1]]) & (lag > scale) & (lag <= gram)
    done = (0, 0)
    for period, place in sorted(zip(lag[seeds].tolist(), marks[:-1][seeds].tolist())):
        if done[0] == period and place < done[1]:
            continue
        start = place + 1 - _equal_words(line, place, place + period, -1)
        end = place + _equal_words(line, place, place + period, 1)
        done = (period, end)
        if end - start + period >= LEAST_PERIODS * period:
            yield start, end - start + period, period


def runs_of(word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of the texts whose words stand in ``word``, ``counts`` to a text.

    Returns text number, start, length and period, ordered by text, start and period.
    """
    texts = np.arange(len(counts))
    line, starts = _laid_out(word, counts)
    found = [np.zeros((4, 0), np.int64)]

    def add(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> None:
        text = np.searchsorted(starts, start, side="right") - 1
        found.append(np.stack([texts[text], start - starts[text], length, period]))

    for lag in range(1, min(SHORT_PERIODS, len(line) - 1) + 1):
        start, length = _stretches(line, lag, max(LEAST_WORDS, LEAST_PERIODS * lag))
        add(start, length, np.full(len(start), lag))
    scale = SHORT_PERIODS
    while True:
        # Only texts that have room for three periods go on to the next scale.
        room = counts > LEAST_PERIODS * scale
        if not room.any():
            break
        if not room.all():
            word, texts, counts = word[np.repeat(room, counts)], texts[room], counts[room]
            line, starts = _laid_out(word, counts)
        seeded = np.array(list(_seeded(line, scale)), np.int64).reshape(-1, 3).T
        add(*seeded)
        scale = scale * 3 // 2
    text, start, length, period = np.concatenate(found, axis=1)
    # The same stretch is also found at multiples of its smallest period.
    order = np.lexsort((period, length, start, text))
    text, start, length, period = (c[order] for c in (text, start, length, period))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    text, start, length, period = (c[new] for c in (text, start, length, period))
    order = np.lexsort((period, start, text))
    return tuple(c[order] for c in (text, start, length, period))


def _kept_words(counts: np.ndarray, runs: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which words stay if each run keeps its first period only."""
    text, start, length, period = runs
    first = np.concatenate([[0], np.cumsum(counts)])[text]
    change = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(change, first + start + period, 1)
    np.add.at(change, first + start + length, -1)
    return np.cumsum(change)[:-1] == 0


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[kept]
    starts, ends = starts[kept], ends[kept]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    # Behind each word but a text's last one stands at least one blank, which becomes the space.
    stops = ends + ~last
    change = np.zeros(len(data) + 2, np.int8)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    data = np.append(data, np.uint8(0))
    data[ends[~last]] = 32
    size = np.bincount(text, weights=stops - starts, minlength=len(firsts) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)])
    out = data[np.cumsum(change)[:-1] > 0]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(out.tobytes())]
    return pa.StringArray.from_buffers(len(size), buffers[1], buffers[2])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's ``runs`` (start, length and period in words) and its ``collapsed`` text.

    ASCII white space separates words, which are compared as they are. A run has at least 24
    words and three periods, its period is the smallest, and no word beside it continues it.
    Runs may overlap; they are ordered by start and period. The collapsed text has one space
    between words and lacks those that some run holds after its first period. A null text is
    an empty one, without runs. Rows with equal or null keys are treated one by one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                starts, ends, firsts = word_spans(_KINDS[data], offsets)
                counts = np.diff(firsts)
                runs = runs_of(span_hashes(hash_sums(data), starts, ends), counts)
                bounds = np.searchsorted(runs[0], np.arange(end - first + 1))
                spans = pa.StructArray.from_arrays([pa.array(c) for c in runs[1:]], fields=list(_SPAN))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
                        _joined(data, starts, ends, firsts, _kept_words(counts, runs)),
                    ],
                    names=["doc_id", "runs", "collapsed"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return small_batches(texts).mapInArrow(search, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; ties go to the smallest start, then to the smallest period."""
    ranked = F.transform(
        runs, lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"])
    )
    return F.array_min(ranked)


def run_report(docs: DataFrame) -> DataFrame:
    """A row per document to compare two passes over a corpus by: its strongest run, and digests.

    ``runs_sha256`` is the digest of every run's ``start,length,period`` and a line feed,
    ``collapsed_sha256`` that of the collapsed text. A document without runs has four nulls.
    """
    found = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
