"""Document quality from random-indexing word vectors and a small neural network.

Every word bucket has a fixed sparse random index vector. A word's own vector is
the sum of the index vectors of the words around it, over the whole corpus.
Words used alike get alike vectors, and symbol runs, shouting and word lists have
vectors far from prose. A document is the mean of its words' vectors, beside the
mean product of neighbours' vectors (high where words repeat). A two-layer network
scores it; a temperature fitted on unseen rows makes the scores probabilities.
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

#: Size of the word-vector table. It bounds what tasks send and the driver holds (2 MB).
WORD_BUCKETS = 1 << 14
DIMENSIONS = 32
WINDOW = 2
PER_CLASS = 3000
_SLICES = 64
_HIDDEN = 24

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_KINDS = word_table(bytes([*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]), _UPPER, _SYMBOLS)
# Capitals and digits keep only the length of their run.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[list(_UPPER)] = ord("A")
_SHAPE[48:58] = ord("0")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = word_spans(_KINDS[data], offsets)
    hashes = span_hashes(hash_sums(_SHAPE[data]), starts, ends)
    return (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), bounds


def _context_sums(column: pa.Array, sums: np.ndarray) -> None:
    """Add to ``sums`` (flat) the index vectors of each word's neighbours."""
    codes = mixed(np.arange(1, WORD_BUCKETS + 1, dtype=np.uint64))
    places = [((codes >> np.uint64(s)) % np.uint64(DIMENSIONS)).astype(np.int64) for s in (8, 24)]
    for _, _, data, offsets in text_chunks(column):
        words, bounds = _words(data, offsets)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for step in range(1, WINDOW + 1):
            same = owner[step:] == owner[:-step]
            left, right = words[:-step][same], words[step:][same]
            for a, b in ((left, right), (right, left)):
                sums += np.bincount(a * DIMENSIONS + places[0][b], minlength=len(sums))
                sums -= np.bincount(a * DIMENSIONS + places[1][b], minlength=len(sums))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word-vector table, learnt from all documents.

    Each task sends one partial table in slices; slices are summed in two steps, so
    that no task adds up more than a few hundred at once.
    """
    width = WORD_BUCKETS * DIMENSIONS // _SLICES

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(WORD_BUCKETS * DIMENSIONS, np.float64)
        for batch in batches:
            _context_sums(batch.column("text"), sums)
        parts = [part.astype(np.float32).tobytes() for part in sums.reshape(_SLICES, width)]
        yield pa.RecordBatch.from_pydict({"slice": list(range(_SLICES)), "sums": parts})

    def added(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.float64)
        for part in table.column("sums"):
            total += np.frombuffer(part.as_buffer(), np.float32)
        return pa.table({"slice": table.column("slice")[:1], "sums": [total.astype(np.float32).tobytes()]})

    schema = "slice bigint, sums binary"
    parts = small_batches(docs.select("text")).mapInArrow(partial, schema)
    some = F.floor(F.spark_partition_id() / 256)
    parts = parts.groupBy("slice", some).applyInArrow(added_by_group(added), schema)
    rows = parts.groupBy("slice").applyInArrow(added, schema).collect()
    table = np.zeros((_SLICES, width), np.float32)
    for row in rows:
        table[row["slice"]] = np.frombuffer(row["sums"], np.float32)
    table = table.reshape(WORD_BUCKETS, DIMENSIONS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def added_by_group(added):
    """``added`` for a group with a two-part key."""
    return lambda key, table: added(table)


def document_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pooled features of each text; an empty text has zeros."""
    out = [np.zeros((0, 2 * DIMENSIONS + 1))]
    for _, _, data, offsets in text_chunks(column):
        words, bounds = _words(data, offsets)
        counts = np.diff(bounds)
        full = counts > 0
        features = np.zeros((len(counts), 2 * DIMENSIONS + 1))
        if full.any():
            own = vectors[words]
            beside = own * np.concatenate((own[1:], own[:1]))
            beside[bounds[1:][full] - 1] = 0
            firsts, n = bounds[:-1][full], counts[full][:, None]
            features[full, :DIMENSIONS] = np.add.reduceat(own, firsts) / n
            features[full, DIMENSIONS:-1] = np.add.reduceat(beside, firsts) / n
            features[full, -1] = np.log(counts[full]) / 10
        out.append(features)
    return np.concatenate(out)


@dataclass
class QualityModel:
    """Word vectors, feature scaling, the two layers, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_output(self.layers, (features - self.centre) / self.spread) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _output(layers: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.tanh(x @ layers[0] + layers[1]) @ layers[2] + layers[3]


def fit_quality(labels: np.ndarray, features: np.ndarray, vectors: np.ndarray, good_share: float) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows and the temperature on the rest.

    Rows are weighted so that good rows make up ``good_share``. Without rows of both
    classes every score is ``good_share``.
    """
    width = features.shape[1]
    good_share = min(max(good_share, 0.01), 0.99)
    if len(set(labels.tolist())) < 2:
        flat = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(good_share / (1 - good_share))]
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat, 1.0)
    centre, spread = features.mean(0), features.std(0) + 1e-6
    x = (features - centre) / spread
    weights = np.where(labels == 1, good_share / labels.mean(), (1 - good_share) / (1 - labels.mean()))
    random = np.random.default_rng(7)
    order = random.permutation(len(x))
    unseen, seen = order[: len(x) // 5], order[len(x) // 5 :]
    layers = [random.normal(0, width**-0.5, (width, _HIDDEN)), np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for turn in range(1, 1501):
        rows = random.choice(seen, min(256, len(seen)))
        hidden = np.tanh(x[rows] @ layers[0] + layers[1])
        wrong = weights[rows] * (_sigmoid(hidden @ layers[2] + layers[3]) - labels[rows]) / len(rows)
        back = np.outer(wrong, layers[2]) * (1 - hidden**2)
        slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ wrong + 1e-4 * layers[2], wrong.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            step = first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
            layers[k] = layers[k] - 0.005 * step
    temperature = 1.0
    if len(unseen):
        raw = _output(layers, x[unseen])
        tried = np.geomspace(0.3, 10, 40)
        sign = np.where(labels[unseen] == 1, 1, -1)
        losses = [(weights[unseen] * np.logaddexp(0, -sign * raw / t)).sum() for t in tried]
        temperature = float(tried[int(np.argmin(losses))])
    return QualityModel(vectors, centre, spread, layers, temperature)


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = PER_CLASS) -> QualityModel:
    """Word vectors of all ``docs``, and a network fitted on at most ``per_class`` rows of each class."""
    vectors = word_vectors(docs)
    rows = labelled_texts(docs, labels, "quality", learn, per_class)
    features = document_vectors(pa.array([text for _, text in rows], pa.binary()), vectors)
    share = labels.filter(learn).agg(F.avg("quality")).first()[0]
    return fit_quality(np.array([label for label, _ in rows]), features, vectors, 0.5 if share is None else share)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` of every document.

    A null text is an empty one, scored from zero features. Rows with equal or null
    keys are scored one by one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(document_vectors(batch.column("text"), model.vectors))
            predicted = pa.array((scores >= 0.5).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), predicted], names=["doc_id", "score", "predicted"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return small_batches(texts).mapInArrow(score, "doc_id bigint, score double, predicted int")


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a third of the keys is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    scored = quality_scores(docs, learn_quality(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
