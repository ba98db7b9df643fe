"""All stages of the corpus pipeline over documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from funnelworks.llm import pieces

WORDS = "river stone amber cloud north garden pepper silver winter candle forest marble".split()


def _prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "s", "ly"]) for _ in range(words))


def test_pipeline_keeps_clean_documents_and_drops_planted_ones(spark, scratch):
    clean = {k: _prose(k, 60) for k in range(300)}
    # Made-up insults, the only trait of the documents labelled toxic.
    rude = {k: f"{_prose(k, 20)} {('blorgface', 'grumpfoot')[k % 2]} {_prose(k + 500, 20)}" for k in range(1000, 1150)}
    passage = clean[7][40:240]
    texts = clean | rude | {2000: clean[5], 2001: f"{_prose(2001, 50)} {passage} {_prose(2002, 50)}", 2002: None, 2003: None}
    rows = [(k, text, "en" if k % 3 else "de", "web") for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k in rude), 1) for k in clean | rude]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")

    encoded = corpus_pipeline.run(spark, scratch)
    model = pieces.load_pieces(pieces.model_path())
    decoded = {r.doc_id: r.text for r in pieces.decode_texts(encoded, model).collect()}
    # Textless documents are copies of each other.
    assert set(decoded) == set(clean) | {2001, 2002}
    assert decoded[5] == clean[5] and decoded[7] == clean[7]
    assert passage not in decoded[2001] and decoded[2001].startswith(_prose(2001, 50)[:100])
