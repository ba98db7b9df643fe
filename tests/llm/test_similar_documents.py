"""Groups of similar documents against a comparison of all pairs. The texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from funnelworks.llm import forest

WORDS = [a + b for a in "ba ce di fo gu ha ke li".split() for b in "lam ner sit ron dup".split()]


def _edited(text: str, edits: int, chosen: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[chosen.randrange(len(words))] = chosen.choice(WORDS)
    return " ".join(words)


def _texts() -> list[tuple]:
    chosen = random.Random(5)
    prose = [" ".join(chosen.choice(WORDS) for _ in range(chosen.randint(40, 300))) for _ in range(40)]
    texts = [*prose, *prose[:5], *(_edited(t, k, chosen) for t in prose[:12] for k in (1, 2, 4))]
    # Many copies of one text, each edited on its own, so that most are only similar to the first.
    texts += [_edited(prose[20], 3, chosen) for _ in range(150)]
    texts += [None, "", " \t\n", "one", "One", "one two", "one two three four five", "x" * 50_000, prose[0].upper()]
    rows = list(enumerate(texts, 100))
    return [*rows, rows[3], (None, texts[3]), (None, None)]


def _expected(rows: list[tuple], percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(key, len(s), least[g], key is not None and key == least[g]) for (key, _), s, g in zip(rows, sets, group)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    docs = docs.select("*", *[F.lit(1).alias(c) for c in ("node", "a", "key", "minima", "component_id")])
    got = [tuple(r) for r in forest.similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(_expected(rows, 85), key=str)


def test_without_documents(spark):
    assert forest.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
