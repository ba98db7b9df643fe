"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Every word is tagged clean or toxic. Its features are the hashes of the word
and of its first bytes, so that unseen words built on a known stem still count.
The chain's transitions let neighbouring words support each other. Forward and
backward passes give each word's probability of being toxic; a document's score
comes from the expected number and the largest of these probabilities.

The field learns from labelled words. Labels exist for whole documents only, so
a word is labelled toxic if it stands in a toxic document and its features are
far more frequent in toxic documents than in clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.labelled import crc_remainder, labelled_texts
from funnelworks.llm.textarrays import (
    hash_sums,
    mixed,
    small_batches,
    span_hashes,
    text_chunks,
    word_spans,
    word_table,
)

SLOT_BITS = 20
STEM_BYTES = 4
PER_CLASS = 1500
#: Likelihood ratio from which a word or stem is tied to toxic documents. It is high
#: enough that none of a million unrelated words passes by chance.
TIED = 27.0
_STEP = 256

_LETTERS = word_table(bytes([*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ToxicityModel:
    """Weights of the features tied to toxicity, chain odds and document-level weights.

    All other features share ``bias``. ``slots`` finds a feature's place from the
    first bits of its hash; ``keys`` confirm the whole hash.
    """

    slots: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    enter: float
    document: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place among ``keys``; 0 for unknown features."""
        found = self.slots[hashes >> np.uint64(64 - SLOT_BITS)]
        return np.where(self.keys[found] == hashes, found, 0)

    def word_scores(self, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        return self.weights[self.places(words)] + self.weights[self.places(stems)] + self.bias


def _model(keys: np.ndarray) -> ToxicityModel:
    slots = np.zeros(1 << SLOT_BITS, np.int32)
    slots[keys >> np.uint64(64 - SLOT_BITS)] = np.arange(1, len(keys) + 1)
    known = np.concatenate((np.zeros(1, np.uint64), keys))
    return ToxicityModel(slots, known, np.zeros(len(known)), -4.0, 0.05, 0.01, np.array([-np.inf, 0.0, 0.0]))


def _features(data: np.ndarray, offsets: np.ndarray):
    starts, ends, bounds = word_spans(_LETTERS[data], offsets)
    sums = hash_sums(_LOWER[data])
    words = span_hashes(sums, starts, ends)
    stems = ~span_hashes(sums, starts, np.minimum(ends, starts + STEM_BYTES))
    return words, stems, starts, ends, bounds


def _chain(gains: np.ndarray, first: np.ndarray, first_odds: float, move: np.ndarray) -> np.ndarray:
    """Odds of the toxic state after each word, given all words before it in the chain.

    The words are cut into lanes that advance together. A lane starts from the
    end of the lane before it; passes repeat until these starts no longer change,
    so the result is that of one pass over the whole sequence.
    """
    n = len(gains)
    lanes = -(-n // _STEP)
    shape = (lanes, _STEP)
    padded = np.ones(lanes * _STEP)
    padded[:n] = gains
    begins = np.ones(lanes * _STEP, bool)
    begins[:n] = first
    gains, begins = np.ascontiguousarray(padded.reshape(shape).T), np.ascontiguousarray(begins.reshape(shape).T)
    out = np.empty((_STEP, lanes))
    carried = np.full(lanes, first_odds)
    while True:
        odds = carried
        for t in range(_STEP):
            odds = (move[0, 1] + move[1, 1] * odds) / (move[0, 0] + move[1, 0] * odds)
            odds = np.where(begins[t], first_odds, odds) * gains[t]
            out[t] = odds
        following = np.concatenate(([first_odds], odds[:-1]))
        if np.allclose(following, carried, rtol=1e-9, atol=0):
            return out.T.ravel()[:n]
        carried = following


def _marginals(scores: np.ndarray, bounds: np.ndarray, stay: float, enter: float) -> np.ndarray:
    """Each word's probability of being toxic, from forward and backward odds."""
    if not len(scores):
        return scores
    gains = np.exp(np.clip(scores, -30, 30))
    first = np.zeros(len(scores), bool)
    first[bounds[:-1][bounds[:-1] < len(scores)]] = True
    last = np.zeros(len(scores), bool)
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    move = np.array([[1.0, enter], [1.0, stay]])
    forward = _chain(gains, first, enter, move)
    backward = _chain(gains[::-1], last[::-1], 1.0, move.T)[::-1]
    odds = forward * backward / gains
    return odds / (1 + odds)


def _pooled(chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: a constant, the log of the expected toxic words, the largest chance."""
    counts = np.diff(bounds)
    out = np.zeros((len(counts), 3))
    out[:, 0] = 1
    full = counts > 0
    if full.any():
        out[full, 1] = np.log1p(np.add.reduceat(chances, bounds[:-1][full]))
        out[full, 2] = np.maximum.reduceat(chances, bounds[:-1][full])
    return out


def _ties(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Which features stand in toxic documents far more often than their share explains."""
    both = np.maximum(clean + toxic, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(toxic * np.log(toxic / (both * share)))
        ratio += np.nan_to_num(clean * np.log(clean / (both * (1 - share))))
    return (2 * ratio > TIED) & (toxic > 5 * clean * share / (1 - share))


def fit_toxicity(rows: list[tuple[int, bytes]], clean_share: float | None = None) -> ToxicityModel:
    """Fit the field and the document weights on (label, text) rows.

    ``clean_share`` is the share of clean documents where the model will be used;
    by default that of the rows. Without rows of both classes every score is 0.
    """
    labels = np.array([label for label, _ in rows], np.int64)
    if len(set(labels.tolist())) < 2:
        return _model(np.zeros(0, np.uint64))
    parts = []
    for _, _, data, offsets in text_chunks(pa.array([text for _, text in rows], pa.binary())):
        words, stems, _, _, bounds = _features(data, offsets)
        parts.append((words, stems, np.diff(bounds)))
    words, stems = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    bounds = np.concatenate(([0], np.cumsum(np.concatenate([p[2] for p in parts]))))
    owner = np.repeat(np.arange(len(labels)), np.diff(bounds))
    toxic, clean = int(labels.sum()), int((1 - labels).sum())
    # Copies of a toxic document would tie all its words to toxicity, so a word counts
    # once for each different word before it.
    before = np.roll(words, 1) * np.uint64(2) | labels[owner].astype(np.uint64)
    share = float(labels[owner].mean()) if len(owner) else 0.5
    tied = []
    for feature in (words, stems):
        keys, place = np.unique(feature, return_inverse=True)
        _, once = np.unique(mixed(feature) + before, return_index=True)
        place, kind = place[once], labels[owner[once]]
        seen = [np.bincount(place[kind == k], minlength=len(keys)) for k in (0, 1)]
        tied.append(keys[_ties(seen[0], seen[1], share)])
    model = _model(np.concatenate(tied))
    words, stems = model.places(words), model.places(stems)
    tagged = (labels[owner] == 1) & (words + stems > 0)
    # Transition odds follow the tagged pairs, smoothed by one pair of each kind.
    after, now = tagged[:-1], tagged[1:]
    model.stay = float((1 + (after & now).sum()) / (1 + (after & ~now).sum()))
    model.enter = float((1 + (~after & now).sum()) / (1 + (~after & ~now).sum()))
    size = len(model.keys)
    often = np.bincount(words, minlength=size) + np.bincount(stems, minlength=size) + 1.0
    hits = np.bincount(words[tagged], minlength=size) + np.bincount(stems[tagged], minlength=size)
    for _ in range(12):
        chances = _marginals(model.weights[words] + model.weights[stems] + model.bias, bounds, model.stay, model.enter)
        expected = np.bincount(words, chances, size) + np.bincount(stems, chances, size)
        model.weights = np.clip(model.weights + 6 * (hits - expected) / often, -12, 12)
        model.weights[0] = 0
        model.bias += 0.5 * float(np.log(tagged.sum() + 1) - np.log(chances.sum() + 1))
    scores = model.weights[words] + model.weights[stems] + model.bias
    pooled = _pooled(_marginals(scores, bounds, model.stay, model.enter), bounds)
    share = clean / len(labels) if clean_share is None else min(max(clean_share, 0.01), 0.99)
    importance = np.where(labels == 1, (1 - share) / toxic, share / clean)
    document = np.zeros(3)
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(pooled @ document, -30, 30)))
        slope = pooled.T @ (importance * (labels - guess)) - 1e-4 * document
        bend = (pooled * (importance * guess * (1 - guess))[:, None]).T @ pooled + 1e-4 * np.eye(3)
        document = document + np.clip(np.linalg.solve(bend, slope), -3, 3)
    model.document = document
    return model


def _scored(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[np.ndarray, list]]:
    """Scores of the documents of a column, with the toxic spans of each chunk."""
    for _, _, data, offsets in text_chunks(column):
        words, stems, starts, ends, bounds = _features(data, offsets)
        chances = _marginals(model.word_scores(words, stems), bounds, model.stay, model.enter)
        total = _pooled(chances, bounds)
        with np.errstate(invalid="ignore", over="ignore"):
            result = 1 / (1 + np.exp(-(total @ model.document))) if np.isfinite(model.document[0]) else np.zeros(len(total))
        hot = np.flatnonzero(chances > 0.5)
        row = np.searchsorted(bounds, hot, side="right") - 1
        spans = [[] for _ in range(len(total))]
        for k, at in zip(row.tolist(), hot.tolist()):
            begin, end = int(starts[at] - offsets[k]), int(ends[at] - offsets[k])
            if spans[k] and at == spans[k][-1]["word"] + 1:
                spans[k][-1] |= {"end": end, "word": at}
            else:
                spans[k].append({"start": begin, "end": end, "word": at})
        yield result, [[{"start": s["start"], "end": s["end"]} for s in x] for x in spans]


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``spans``.

    ``spans`` are the byte ranges of runs of toxic words in the UTF-8 text. A null
    text is an empty one. Rows with equal or null keys are scored one by one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_scored(model, batch.column("text")))
            scores = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0)
            spans = [s for p in parts for s in p[1]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(scores, pa.float64()),
                    pa.array((scores >= 0.5).astype(np.int32)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                names=["doc_id", "score", "predicted", "spans"],
            )

    schema = "doc_id bigint, score double, predicted int, spans array<struct<start int, end int>>"
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return small_batches(texts).mapInArrow(score, schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class among the rows ``learn`` allows."""
    shares = labels.filter(learn).agg(F.avg(1 - F.col("toxic"))).first()[0]
    return fit_toxicity(labelled_texts(docs, labels, "toxic", learn, per_class), shares)


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the keys is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    model = learn_toxicity(docs, labels, ~held_out)
    scored = toxicity_scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents scored below one half, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [p[0] for p in _scored(model, batch.column("text"))]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts) < 0.5))

    return small_batches(docs).mapInArrow(keep, docs.schema)
