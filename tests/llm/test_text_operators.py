"""Text operators against brute-force versions, exact round trips and held-out accuracy.

The texts are made up for the tests, insults and copies included.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from funnelworks.llm import licenses, mixing, passages, pieces, quality, simhash, toxicity

SCHEMA = "doc_id bigint, text string, lang string"
WORDS = "river stone amber cloud north garden pepper silver winter candle forest marble".split()
ODD = [None, "", " ", "a", "\n\n", "é" * 30, "tail  of  blanks   ", "x" * 20_000]


def _prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "s", "ly"]) for _ in range(words))


def _texts() -> list[tuple]:
    texts = [_prose(k, 60) for k in range(20)]
    texts += [texts[0], texts[1] + " changed", texts[2][:150] + " new " + texts[2][150:], texts[3][40:200]]
    rows = [(k * 3, t, "en") for k, t in enumerate([*texts, *ODD])]
    return [*rows, rows[5], (None, texts[4], None)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names that the operators use themselves.
    extra = [F.lit(1).alias(c) for c in ("block", "row", "score", "doc", "n_bytes")]
    return spark.createDataFrame(_texts(), SCHEMA).select("*", *extra).repartition(3)


def test_repeated_passages_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 5_000)
    rows = sorted(((2**63 - 1 if k is None else k), (t or "").encode()) for k, t, _ in _texts())
    first: dict[bytes, int] = {}
    for key, text in rows:
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], key)
    want = []
    for key, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < key:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.append((key, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = [(2**63 - 1 if r[0] is None else r[0], *r[1:]) for r in passages.repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)
    again = passages.documents_without_repeats(docs)
    assert again.columns == docs.columns and again.count() == docs.count()


def test_a_final_nul_is_part_of_a_text(spark):
    # Two texts that differ in their last byte only, and a word with a NUL beside the same word without.
    text = _prose(1, 30)
    rows = [(1, "start " + text, "en"), (2, text[-60:] + "\0", "en")]
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    assert (found[2].n_bytes, found[2].n_removed) == (61, 60)
    words = np.frombuffer(b"stonestone\0", np.uint8)
    hashes = passages.span_hashes(passages.hash_sums(words), np.array([0, 5, 5]), np.array([5, 10, 11]))
    assert hashes[0] == hashes[1] != hashes[2]


def test_edge_passages_do_not_depend_on_the_size_of_a_comparison(monkeypatch):
    texts = [t.encode() for _, t, _ in _texts() if t]
    parsed = passages.parse(pa.table({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.binary())}))
    chosen = np.arange(len(parsed.start))
    found = []
    for size in (1 << 30, 500):
        monkeypatch.setattr(passages, "_SORT_BYTES", size)
        edges = passages._edge_passages(parsed, chosen, sort=True)
        places = zip(edges.phrase, edges.place, edges.hashes[edges.group], edges.docs[edges.group])
        found.append((len(edges.hashes), sorted(places)))
    assert found[0] == found[1]


def test_phrases_that_differ_in_the_low_half_of_their_hash_are_told_apart(monkeypatch):
    whole = passages.span_hashes
    monkeypatch.setattr(passages, "span_hashes", lambda *spans: whole(*spans) & np.uint64(0xFFFFFFFF))
    texts = [(_prose(k, 20) + _prose(50, 30) + _prose(k + 9, 20)).encode() for k in (1, 2)]
    ask_phrases, ask_edges, removed = passages._steps(1)
    blocks = [pa.table({"block": [k], "doc_id": [k], "text": pa.array([t], pa.binary())}) for k, t in enumerate(texts)]
    phrases = passages._answered(pa.concat_tables([ask_phrases(b) for b in blocks]))
    assert all(2 in flags for flags in phrases.column("flags").to_pylist())
    asked = [ask_edges(b, phrases.slice(k, 1)) for k, b in enumerate(blocks)]
    edges = passages._answered(pa.concat_tables(asked))
    gone = removed(blocks[1], pa.concat_tables([phrases.slice(1, 1), edges.slice(1, 1)]))[2]
    want = np.zeros(len(texts[1]), bool)
    for i in range(len(want) - 49):
        want[i : i + 50] |= texts[1][i : i + 50] in texts[0]
    assert want.any() and gone.tolist() == want.tolist()


def _fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs):
    rows = [(k, _fingerprint(t)) for k, t, _ in _texts()]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 2)
    smallest = {g: min(k for (k, _), h in zip(rows, group) if h == g and k is not None) for g in set(group)}
    want = sorted((str(k), f"{v:016x}", smallest[g]) for (k, v), g in zip(rows, group))
    assert sorted((str(r[0]), r[1], r[2]) for r in simhash.near_duplicates(docs).collect()) == want


def test_links_cover_every_pair_within_two_bits(spark):
    chosen = random.Random(3)
    base = [chosen.getrandbits(64) for _ in range(5)]
    values = {b ^ (1 << i) ^ (1 << j) for b in base for i, j in ((0, 0), (1, 2), (2, 40), (40, 63), (5, 6), (1, 40))}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "bits bigint")
    edges = [(r.a, r.b) for r in simhash.links(frame).collect()]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    assert all(near(a, b) for a, b in edges)

    def reach(pairs):
        root = {v: v for v in signed}
        for _ in signed:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert reach(edges) == reach([(a, b) for a in signed for b in signed if near(a, b)])


def test_license_notices_equal_brute_force(spark):
    texts = [
        "CC BY, cc-by\nLicensed under CC BY-NC 4.0.", "All rights reserved. All  RIGHTS reserved", "acc by", "cc byé",
        "Licensed under the Apache License, Version 2.0.", "GNU General Public License", *ODD,
    ]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in licenses.license_notices(frame).collect()}
    for key, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [i for p in licenses.PHRASES for i in range(len(words)) if words[i:][: len(p.split())] == p.split()]
        ends = (min(places, default=None), max(places, default=None))
        assert (got[key].n_words, got[key].n_base, got[key].first_word, got[key].last_word) == (len(words), len(places), *ends)
    assert got[0].base_labels == "cc-by" and got[0].labels == "cc-by,cc-by-nc-4.0"
    assert got[4].labels == "apache-2.0" and got[4].score == 1.0 and got[3].labels == ""


def test_wrapped_license_notices(spark):
    texts = [
        "# Licensed under the Apache\n# License, Version 2.0.\nimport os", "Released under\nthe MIT License",
        "x\nReleased under the MIT License\ny", "Released under\n\nx\nthe MIT License",
        "import os\n# Licensed under\n# the Apache License,\n#\n# Version\n# 2.0.\nimport os\n", "\n#" * 20_000 + "\nMIT",
        "\n".join("this work is licensed under the gnu general public license version 3".split()),
    ]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in licenses.license_notices(frame).collect()}
    assert got == {0: ["apache-2.0"], 1: ["mit"], 2: ["mit"], 3: [], 4: ["apache-2.0"], 5: [], 6: ["gpl-3.0"]}


def test_toxic_spans_and_scores(spark):
    rude = [(1, f"{_prose(k, 20)} {random.Random(k).choice(['blorgface', 'grumpfoot'])} {_prose(k + 500, 20)}".encode()) for k in range(150)]
    model = toxicity.fit_toxicity(rude + [(0, _prose(k, 40).encode()) for k in range(1000, 1300)])
    texts = [f"river {w} stone {_prose(k, 9)}" for k, w in enumerate(["blorgface", "amber", "grumpfoot", "cloud"])]
    frame = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*texts, *ODD])], SCHEMA)
    got = {r.doc_id: r for r in toxicity.toxicity_scores(frame, model).collect()}
    assert [got[k].predicted for k in range(len(got))] == [1, 0, 1, 0] + [0] * len(ODD)
    assert [tuple(s) for s in got[0].spans] == [(6, 15)]
    assert toxicity.without_toxic(frame, model).count() == len(got) - 2
    assert toxicity.fit_toxicity([]).document[0] == float("-inf")


@pytest.mark.parametrize("job, label, accuracy", [(toxicity.toxicity_job, "toxic", 0.95), (quality.quality_job, "quality", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, accuracy):
    base = f"{data_root}/sf0.1"
    scored = job(spark, base).filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= accuracy


def test_pieces_equal_the_reference_tokenizer_and_decode(spark):
    chosen = random.Random(5)
    texts = ["".join(chosen.choice("abcdeghilnorst étß語\n   ") for _ in range(chosen.randrange(80))) for _ in range(400)]
    texts = [t or "" for t in [*ODD, *texts, "   three blanks", "int main() {\n        return 0;\n}", "a\x00b\U0001f642"]]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    model = pieces.load_pieces(pieces.model_path())
    encoded = pieces.encode_texts(frame, model)
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    assert [r.pieces for r in encoded.orderBy("doc_id").collect()] == library.encode(texts)
    assert [r.text for r in pieces.decode_texts(encoded, model).orderBy("doc_id").collect()] == texts


def test_pieces_of_all_documents_are_decoded(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = [(str(r.doc_id), r.text) for r in pieces.pieces_job(spark, scratch).collect()]
    assert sorted(got) == sorted((str(k), t or "") for k, t, _ in _texts())


def test_mixing_reaches_the_targets(spark):
    rows = [(k, "the thing with the other thing " * 5, "en") for k in range(60)]
    rows += [(k, "die Schule und die Prüfung über der Straße " * 5, "de") for k in range(100, 120)]
    rows += [(200, None, None), (201, "the Prüfung", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    rated = mixing.mixing_rates(frame, {"en": 0.5, "de": 0.5}, least_rate=1.0).collect()
    totals = [sum(r.tokens * r.rate * r.posterior[d] for r in rated) for d in ("en", "de")]
    assert totals[0] == pytest.approx(totals[1], rel=0.01) and min(r.rate for r in rated) >= 1
    assert mixing.mixed_documents(frame).columns == frame.columns


def test_mixing_reaches_the_targets_without_leaving_out_documents(spark):
    words = {"en": "the river that", "de": "schule zeitung", "es": "canción otro", "fr": "été deux"}
    langs = ["en"] * 14 + ["de", "es", "fr"] * 2
    # Every fifth text has words of a second language too.
    second = [" " + words[langs[k * 7 % 20]] if k % 5 == 0 else "" for k in range(2000)]
    rows = [(k, words[langs[k % 20]] + more, langs[k % 20]) for k, more in enumerate(second)]
    rates = mixing.mixing_rates(spark.createDataFrame(rows, SCHEMA), mixing.TARGETS, least_rate=1.0)
    mass = {d: F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[d]).alias(d) for d in mixing.TARGETS}
    got = rates.agg(*mass.values(), F.min("rate").alias("least")).first()
    assert got.least >= 1.0
    total = sum(got[d] for d in mass)
    assert {d: got[d] / total for d in mass} == pytest.approx(mixing.TARGETS, rel=3e-4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = quality.learn_quality(empty, spark.createDataFrame([], "doc_id bigint, quality int"), F.lit(True))
    results = [
        passages.repeated_passages(empty), simhash.near_duplicates(empty), licenses.license_notices(empty),
        mixing.mixing_rates(empty, mixing.TARGETS), quality.quality_scores(empty, model),
    ]
    assert [r.count() for r in results] == [0] * 5
