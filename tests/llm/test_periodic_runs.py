"""Periodic runs against a search of every period. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelworks.llm import periods


def _expected(text: str | None) -> tuple[list[tuple], str]:
    words = (text or "").encode().split()
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(24, 3 * period):
                found.setdefault((at, length), period)
            at = end + 1
    runs = sorted((start, period, length) for (start, length), period in found.items())
    gone = {k for start, period, length in runs for k in range(start + period, start + length)}
    kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
    return [(start, length, period) for start, period, length in runs], kept.decode()


def _texts() -> list[str | None]:
    chosen = random.Random(11)
    texts: list[str | None] = [None, "", "  \n", "word", "a " * 24, "a " * 23, " a b" * 12 + "\x00", "é\x1c" * 3 + " é" * 40]
    for period in (1, 2, 7, 8, 9, 31, 32, 33, 47, 48, 49, 50, 71, 73, 100, 160, 333):
        unit = [chosen.choice("abc") for _ in range(period)]
        for length in (3 * period - 1, 3 * period, 3 * period + 1, 5 * period + 2):
            before, after = ([chosen.choice("abcdef") for _ in range(chosen.randint(0, 40))] for _ in range(2))
            whole = [*before, *(unit * 6)[:length], *after]
            texts.append(chosen.choice([" ", "\t", " \n"]).join(whole))
    # Runs inside runs, and two runs that overlap.
    inner = ("x " * 30 + "y z ") * 4
    return [*texts, inner, inner + "x " * 90, "a b c " * 12 + "a b " * 20, " ".join(chosen.choice("ab") for _ in range(3000))]


def test_runs_and_collapsed_texts_equal_a_search_of_every_period(spark):
    texts = _texts()
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[4]), (4, texts[5])], "doc_id bigint, text string")
    docs = docs.repartition(2).select("*", *[F.lit(1).alias(c) for c in ("runs", "start", "collapsed")])
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periods.periodic_runs(docs).collect()]
    want = [(k, *_expected(t)) for k, t in [*enumerate(texts), (None, texts[4]), (4, texts[5])]]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(bool(runs) for _, runs, _ in want) > 50


@pytest.mark.parametrize("letters", [2, 3])
def test_every_run_of_random_words_is_found(letters):
    numbers = np.random.default_rng(letters)
    for _ in range(200):
        counts = numbers.integers(0, 400, size=4)
        period = int(numbers.integers(33, 120))
        words = [np.resize(numbers.integers(letters, size=period), n).astype(np.uint64) for n in counts]
        got = periods.runs_of(np.concatenate(words), counts)
        for k, text in enumerate(words):
            found = sorted(zip(*(c[got[0] == k].tolist() for c in got[1:])))
            assert found == sorted(_expected(" ".join(map(str, text)))[0])


def test_strongest_run_breaks_ties_by_place(spark):
    docs = spark.createDataFrame([(1, "a " * 24 + "x " + "b " * 24), (2, "plain text")], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in periods.run_report(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 24, 1, 24000)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
