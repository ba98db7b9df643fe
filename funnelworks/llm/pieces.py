"""SentencePiece encoding and decoding of whole corpora.

Texts fall into words that no piece crosses, and each distinct word is encoded
once per task. The distinct words are joined into one text and indexed by a suffix
array; a binary search for every piece gives the range of suffixes that begin with
it, and so all places where it occurs. These occurrences are edges from one
position of a word to a later one. Sorted by position, they are relaxed from the
left: of the edges that end at a position exactly one continues the path before it
the way pair merging would, and that one is kept.

The result equals that of the reference tokenizer for a pair-merging model with byte
fallback and without text normalisation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.textarrays import hash_sums, mixed, small_batches, span_hashes, text_chunks

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"
_CHUNK_BYTES = 2 << 20
#: New words are indexed about so many bytes at a time, as every byte starts several pieces.
_INDEX_BYTES = 1 << 17
_KNOWN_WORDS = 1 << 20
_ATOM = 0


@dataclass
class Pieces:
    """The model as arrays over piece numbers; the last number stands for an unknown character.

    ``made`` orders the merges (0 for single characters), ``left`` and ``right`` are the
    parts a piece is merged from, and ``merges`` maps pairs of parts to their merge.
    """

    text: list[bytes]
    usable: np.ndarray
    made: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_made: np.ndarray
    blanks: dict[int, int]
    first_byte: int


def load_pieces(path: str) -> Pieces:
    """Read a model file and find out how each piece is merged from two others."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = len(model)
    names = [model.id_to_piece(i) for i in range(size)]
    number = {n: i for i, n in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    score = [model.get_score(i) for i in range(size)]
    blanks = {len(n): i for n, i in number.items() if set(n) == {_MARK}}
    merged = [i for n, i in number.items() if len(n) > 1 and i not in blanks.values()]
    made = np.zeros(size + 1, np.int64)
    made[sorted(merged, key=lambda i: -score[i])] = np.arange(1, len(merged) + 1)
    left, right = np.arange(size + 1), np.arange(size + 1)
    usable = np.zeros(size + 1, bool)
    pairs = {}
    for name, i in number.items():
        parts = [number.get(c, size) for c in name]
        usable[i] = len(name) == 1
        while len(parts) > 1 and i not in blanks.values():
            options = [(made[k], at, k) for at in range(len(parts) - 1)
                       if (k := number.get(_joined(names, parts, at, size))) is not None and made[k]]
            if not options:
                break
            _, at, k = min(options)
            if len(parts) == 2 and k == i:
                left[i], right[i], usable[i] = parts[0], parts[1], True
                pairs[parts[0] * (size + 1) + parts[1]] = made[i]
            parts[at : at + 2] = [k]
    keys = np.array(sorted(pairs), np.int64)
    texts = [_piece_bytes(model, i, n) for i, n in enumerate(names)]
    first_byte = next(i for i in range(size) if model.is_byte(i))
    pair_made = np.array([pairs[k] for k in keys.tolist()], np.int64)
    return Pieces(texts, usable, made, left, right, keys, pair_made, blanks, first_byte)


def _joined(names: list[str], parts: list[int], at: int, unknown: int) -> str | None:
    return None if unknown in parts[at : at + 2] else names[parts[at]] + names[parts[at + 1]]


def _piece_bytes(model, number: int, name: str) -> bytes:
    if model.is_byte(number):
        return bytes([int(name[1:-1], 16)])
    return b"" if model.is_control(number) or model.is_unknown(number) else name.replace(_MARK, " ").encode()


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each place, the next eight bytes as a number that sorts like them."""
    value = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for bits in (8, 16, 32):
        value = (value[: -bits // 8] << np.uint64(bits)) | value[bits // 8 :]
    return value[: len(data)]


def _bisect(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of each wanted value within its own range of ``values``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        there = values[np.minimum(middle, len(values) - 1)]
        below = ((there <= wanted) if right else (there < wanted)) & open_
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


class Encoder:
    """Encodes words for one task, and remembers them up to a fixed number."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.unknown = len(pieces.text)
        numbers = np.flatnonzero(pieces.usable)
        texts = [pieces.text[i] for i in numbers]
        lengths = np.array([len(t) for t in texts])
        self.numbers, self.lengths = numbers, lengths
        width = -(-int(lengths.max()) // 8) * 8
        flat = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), ">u8").reshape(len(texts), -1)
        last = np.frombuffer(b"".join(t.ljust(width, b"\xff") for t in texts), ">u8").reshape(len(texts), -1)
        self.lowest, self.highest = flat.astype(np.uint64), last.astype(np.uint64)
        self.checked = np.full(1 << 21, -1, np.int64)
        self.answers = np.zeros(1 << 21, bool)
        self.forget()

    def forget(self) -> None:
        self.hashes = self.sorted = np.zeros(0, np.uint64)
        self.begins = np.zeros(1, np.int64)
        self.numbers_of = np.zeros(0, np.int32)

    def _occurrences(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (start, end, piece) at which a piece stands in ``data``."""
        heads = _eight_bytes(data)
        tails = np.concatenate((heads[8:], np.zeros(min(8, len(heads)), np.uint64)))
        order = np.lexsort((tails, heads))
        levels = [heads[order], tails[order]]
        low, high = np.zeros(len(self.numbers), np.int64), np.full(len(self.numbers), len(data))
        for k, level in enumerate(levels):
            here = self.lengths > 8 * k
            begin = _bisect(level, self.lowest[here, k], low[here], high[here], False)
            high[here] = _bisect(level, self.highest[here, k], low[here], high[here], True)
            low[here] = begin
        count = high - low
        which = np.repeat(np.arange(len(count)), count)
        start = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
        long = np.flatnonzero(self.lengths[which] > 16)
        right = np.ones(len(which), bool)
        for at in long.tolist():  # the suffix array tells sixteen bytes apart
            piece = self.pieces.text[self.numbers[which[at]]]
            right[at] = data[start[at] : start[at] + len(piece)].tobytes() == piece
        return start[right], (start + self.lengths[which])[right], self.numbers[which][right]

    def _follows(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``before`` and ``piece`` side by side; answers are kept."""
        keys = before * (self.unknown + 1) + piece
        slots = (mixed(keys.astype(np.uint64)) & np.uint64(len(self.checked) - 1)).astype(np.int64)
        new = np.flatnonzero(self.checked[slots] != keys)
        out = self.answers[slots]
        if len(new):
            distinct, place = np.unique(keys[new], return_inverse=True)
            found = self._apart(distinct // (self.unknown + 1), distinct % (self.unknown + 1))
            out[new] = found[place]
            self.checked[slots[new]] = keys[new]
            # Of several new pairs for one slot the last is kept, with its own answer.
            self.answers[slots[new]] = np.where(self.checked[slots[new]] == keys[new], out[new], False)
            clash = self.checked[slots[new]] != keys[new]
            if clash.any():
                self.checked[slots[new[clash]]] = -1
        return out

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges of both pieces, latest first, and look for a merge across the border
        that would have come before the one undone."""
        p = self.pieces
        a, b = a.copy(), b.copy()
        out = np.ones(len(a), bool)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            keys = x * (self.unknown + 1) + y
            at = np.minimum(np.searchsorted(p.pair_keys, keys), len(p.pair_keys) - 1)
            crossed = (p.pair_keys[at] == keys) & (p.pair_made[at] < limit[live])
            out[live[crossed]] = False
            more = ~crossed & ((p.made[x] > _ATOM) | (p.made[y] > _ATOM))
            live, x, y = live[more], x[more], y[more]
            first = p.made[x] > p.made[y]
            # On equal merges the left one comes first.
            limit[live] = np.where(first, p.made[x], p.made[y] + 1)
            a[live] = np.where(first, p.right[x], x)
            b[live] = np.where(first, y, p.left[y])
        return out

    def _encode(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the words that start at ``begins``: all numbers, and counts per word."""
        start, end, piece = self._occurrences(data)
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        covered = np.zeros(len(data), bool)
        covered[start[self.pieces.made[piece] == _ATOM]] = True
        strange = characters[~covered[characters]]
        after = np.append(characters[1:], len(data))
        start = np.concatenate((start, strange))
        end = np.concatenate((end, after[~covered[characters]]))
        piece = np.concatenate((piece, np.full(len(strange), self.unknown)))
        word = np.searchsorted(begins, start, side="right") - 1
        limits = np.append(begins[1:], len(data))
        inside = end <= limits[word]
        start, end, piece, word = start[inside], end[inside], piece[inside], word[inside]
        reach = (end - begins[word]).astype(np.int32)
        order = np.argsort(reach, kind="stable")
        start, end, piece, opening = start[order], end[order], piece[order], (start == begins[word])[order]
        best = np.full(len(data) + 1, -1, np.int64)
        back = np.zeros(len(data) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(reach[order], prepend=-1, append=-1))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            s, e, k, right = start[i:j], end[i:j], piece[i:j], opening[i:j].copy()
            rest = np.flatnonzero(~right)
            if len(rest):
                right[rest] = self._follows(best[s[rest]], k[rest])
            best[e[right]], back[e[right]] = k[right], s[right]
        places, numbers, owner = [], [], []
        live, at = np.arange(len(begins)), limits.copy()
        while len(live):
            places.append(at)
            numbers.append(best[at])
            owner.append(live)
            at = back[at]
            on = at > begins[live]
            live, at = live[on], at[on]
        places, numbers, owner = (np.concatenate(x) for x in (places, numbers, owner))
        order = np.argsort(places, kind="stable")
        return self._with_bytes(numbers[order], places[order], back, data, owner[order], len(begins))

    def _with_bytes(self, numbers, places, back, data, owner, words):
        """Spell unknown characters in bytes."""
        size = np.where(numbers == self.unknown, places - back[places], 1)
        out = np.repeat(numbers, size)
        inner = np.arange(len(out)) - np.repeat(np.cumsum(size) - size, size)
        strange = out == self.unknown
        out[strange] = data[(np.repeat(back[places], size) + inner)[strange]] + self.pieces.first_byte
        return out, np.bincount(np.repeat(owner, size), minlength=words)

    def _blank_run(self, length: int) -> list[int]:
        out = []
        while length:
            step = max(k for k in self.pieces.blanks if k <= length)
            out.append(self.pieces.blanks[step])
            length -= step
        return out

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words that may begin with blanks: all numbers, and counts per word."""
        # Blanks before a word merge last, so only the one next to it takes part in its merges.
        bare = [w.lstrip(b" ") for w in words]
        extra = np.array([len(w) - len(b) for w, b in zip(words, bare)])
        texts = [(b" " if n else b"") + b if b else b"" for n, b in zip(extra.tolist(), bare)]
        full = np.array([bool(t) for t in texts])
        counts, flat = np.zeros(len(words), np.int64), np.zeros(0, np.int64)
        if full.any():
            own = [t for t in texts if t]
            sizes = np.array([len(t) for t in own])
            flat, found = self._encode(np.frombuffer(b"".join(own), np.uint8), np.cumsum(sizes) - sizes)
            counts[full] = found
        odd = np.flatnonzero((extra > 1) | ~full)
        if len(odd):
            parts = np.split(flat, np.cumsum(counts)[:-1])
            for k in odd.tolist():
                own = parts[k].tolist()
                alone = bool(own) and own[0] == self.pieces.blanks[1]
                run = int(extra[k]) - (1 if own and not alone else 0)
                parts[k] = np.array(self._blank_run(run) + own[alone:], np.int64)
                counts[k] = len(parts[k])
            flat = np.concatenate(parts)
        return flat.astype(np.int32), counts

    def learn(self, words: list[bytes], hashes: np.ndarray) -> None:
        """Encode new words and add them to the known ones."""
        share = np.cumsum([len(w) for w in words]) // _INDEX_BYTES
        cuts = np.flatnonzero(np.diff(share, prepend=-1, append=-1)).tolist()
        found = [self._encode_words(words[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
        if len(self.hashes) + len(hashes) > _KNOWN_WORDS:
            self.forget()
        counts = np.concatenate([c for _, c in found])
        self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(counts)))
        self.numbers_of = np.concatenate((self.numbers_of, *(n for n, _ in found)))
        self.hashes = np.concatenate((self.hashes, hashes))
        self.order = np.argsort(self.hashes)
        self.sorted = self.hashes[self.order]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Piece numbers and per-row offsets for each run of rows."""
        for _, _, data, offsets in text_chunks(column, _CHUNK_BYTES):
            full = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][full], 32)
            offsets = offsets + np.concatenate(([0], np.cumsum(full)))
            blank, line = data == 32, data == 10
            edge = np.ones(len(data) + 1, bool)
            edge[1:-1] = (blank[1:] & ~blank[:-1]) | (line[1:] != line[:-1])
            edge[offsets] = True
            cuts = np.flatnonzero(edge)
            starts, ends = cuts[:-1], cuts[1:]
            if not len(data):
                yield np.zeros(0, np.int32), offsets
                continue
            distinct, first, place = np.unique(
                span_hashes(hash_sums(data), starts, ends), return_index=True, return_inverse=True
            )
            near = np.minimum(np.searchsorted(self.sorted, distinct), len(self.sorted) - 1)
            new = self.sorted[near] != distinct if len(self.sorted) else np.ones(len(distinct), bool)
            if len(self.hashes) + new.sum() > _KNOWN_WORDS:
                self.forget()
                new[:] = True
            if new.any():
                text, at = data.tobytes(), first[new]
                self.learn([text[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist())], distinct[new])
            known = self.order[np.searchsorted(self.sorted, distinct)][place]
            counts = np.diff(self.begins)[known]
            total = np.concatenate(([0], np.cumsum(counts)))
            take = np.arange(total[-1]) + np.repeat(self.begins[known] - total[:-1], counts)
            yield self.numbers_of[take], total[np.searchsorted(starts, offsets)]


def decoded(numbers: np.ndarray, offsets: np.ndarray, texts: list[bytes]) -> list[bytes]:
    """The texts that piece numbers spell; the blank put before a text is dropped."""
    sizes = np.array([len(t) for t in texts])
    flat = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum(sizes) - sizes
    own = sizes[numbers]
    total = np.concatenate(([0], np.cumsum(own)))
    take = np.arange(total[-1]) + np.repeat(begins[numbers] - total[:-1], own)
    data, cuts = flat[take].tobytes(), total[offsets].tolist()
    return [data[i + (data[i : i + 1] == b" ") : j] for i, j in zip(cuts[:-1], cuts[1:])]


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``pieces`` (piece numbers) of every document; none for an empty or null text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in batches:
            row = 0
            for numbers, offsets in encoder.encode(batch.column("text")):
                keys = batch.column("doc_id").slice(row, len(offsets) - 1)
                row += len(offsets) - 1
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(numbers, pa.int32()))
                yield pa.RecordBatch.from_arrays([keys, lists], names=["doc_id", "pieces"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return small_batches(texts).mapInArrow(encode, "doc_id bigint, pieces array<int>")


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with the ``text`` that its pieces spell; null pieces give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces").fill_null([])
            offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            texts = decoded(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), offsets, pieces.text)
            column = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
            columns = [batch.column("doc_id"), batch.column("pieces"), column]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id bigint, pieces array<int>, text string")


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def pieces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece numbers of every document, and the text decoded from them."""
    pieces = load_pieces(model_path())
    return decode_texts(encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), pieces), pieces)
