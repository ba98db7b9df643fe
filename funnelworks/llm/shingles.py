"""Word shingles of whole texts as 64-bit hashes, many documents at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from funnelworks.llm.textarrays import hash_sums, mixed, span_hashes, text_chunks, word_spans, word_table

_BLANK = b" \t\n\x0b\f\r"
_KINDS = word_table(bytes(c for c in range(256) if c not in _BLANK))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, hashes, bounds) for runs of rows of a text column.

    Row ``i`` of a run has the distinct shingles ``hashes[bounds[i]:bounds[i + 1]]``, in
    ascending order. Letters A to Z count as lower case and ASCII white space separates
    words. A text with fewer words than a shingle is one shingle; one without words has none.
    """
    for first, end, data, offsets in text_chunks(column):
        data = _LOWER[data]
        starts, ends, firsts = word_spans(_KINDS[data], offsets)
        word = span_hashes(hash_sums(data), starts, ends)
        count = np.diff(firsts)
        # For each word, the end and the start of its text, in words.
        stop, start = np.repeat(firsts[1:], count), np.repeat(firsts[:-1], count)
        at = np.arange(len(word))
        hashes = word.copy()
        for ahead in range(1, words):
            inside = np.flatnonzero(at + ahead < stop)
            hashes[inside] = mixed(hashes[inside] * _STEP + word[inside + ahead])
        kept = (at + words <= stop) | (at == start)
        hashes = hashes[kept]
        bounds = np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - words + 1, 1), 0))])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[bounds[:-1][np.diff(bounds) > 0]] = True
        yield first, end, hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]
