"""The trie of conversation beginnings against plain dictionaries. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from funnelworks.llm import prefixes


def _expected(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, keys in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(keys) - 1) * len(prefix[-1][1].split()) if prefix else 0
    return [
        (
            keys[0], len(p), members[p[:-1]][0] if p else None, len(keys), children[p], leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),
        )
        for p, keys in members.items()
    ]


@pytest.mark.parametrize("batch_turns,list_bytes", [(200_000, 1 << 18), (10, 40)])
def test_trie_equals_plain_dictionaries(spark, monkeypatch, batch_turns, list_bytes):
    monkeypatch.setattr(prefixes, "BATCH_TURNS", batch_turns)
    monkeypatch.setattr(prefixes, "LIST_BYTES", list_bytes)
    chosen = random.Random(3)
    said = [("user", "hello there"), ("assistant", "hello"), ("user", ""), ("user", "a b  c"), ("", "hello")]
    conversations = {k: [chosen.choice(said[:3]) for _ in range(chosen.randint(1, 9))] for k in range(150)}
    conversations |= {k: said * 2 for k in range(200, 260)}
    conversations |= {300: said * 70, 301: said * 70 + said[:1], 302: said * 40}
    rows = [(k, t, r or None, x or None) for k, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows = [(k, None if t == 0 else t, r, x) for k, t, r, x in rows]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], "conv_id bigint, turn bigint, role string, text string")
    turns = turns.repartition(5).select("*", *[F.lit(1).alias(c) for c in ("depth", "prefix", "words", "last")])
    ids = spark.createDataFrame([(7,), (400,), (401,), (401,)], "conv_id bigint")
    got = [tuple(r) for r in prefixes.prefix_report(turns, ids).collect()]
    assert sorted(got, key=str) == sorted(_expected(conversations | {400: [], 401: []}), key=str)


def test_equal_turn_numbers_are_ordered_by_role_and_text(spark):
    rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "x"), (2, 0, "a", "x"), (2, 1, "a", "y"), (2, 2, "b", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert {r.n_convs for r in prefixes.prefix_report(turns).collect()} == {2}


def test_without_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefixes.prefix_report(empty).count() == 0
