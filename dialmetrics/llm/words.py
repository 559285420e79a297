"""Hashes of all words of a batch of texts, computed on whole arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z. The hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which bounds the arrays; a longer text makes a run of its own.
RUN_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
#: A random value per byte, equal for both cases of A-Z.
_VALUE = mixed((_LOWER + np.uint64(1)) * np.uint64(BASE))
_GAP = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(BASE), of(INVERSE)


@dataclass
class Words:
    """The words of consecutive texts: ``first[d]:first[d + 1]`` are those of text ``d``."""

    first: np.ndarray
    hashes: np.ndarray
    _start: np.ndarray
    _end: np.ndarray
    _sums: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes, apart from those of whole words."""
        return _hashes(self._sums, self._start, np.minimum(self._end, self._start + size)) ^ np.uint64(size)


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    inverse = _powers(_room(len(sums)))[1]
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def _room(size: int) -> int:
    return max(2 * RUN_BYTES, 1 << int(size).bit_length())


def _run(data: np.ndarray, offsets: np.ndarray) -> Words:
    """``offsets`` bound the texts within ``data``."""
    gap = _GAP[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    ends = ~gap
    ends[:-1] &= gap[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # of texts that aren't empty
    begins[edges] = ~gap[edges]
    ends[edges[1:] - 1] = ~gap[edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * _powers(_room(len(sums)))[0][: len(data)], out=sums[1:])
    return Words(np.searchsorted(start, offsets), _hashes(sums, start, end), start, end, sums)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Runs of texts as ``(from, to, words)``, in order and without gaps; a null text has no words."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, side="right")) - 1)
        yield at, to, _run(whole[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    odd = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for at, to, words in hashed_words(texts):
        h = words.hashes
        all_windows = sum((h[k : max(k, len(h) - size + 1 + k)] * odd[k] for k in range(size)), np.uint64(0))
        all_windows = mixed(np.atleast_1d(all_windows))
        for d in range(to - at):
            a, b = int(words.first[d]), int(words.first[d + 1])
            if b - a >= size:
                yield np.unique(all_windows[a : b - size + 1])
            elif b > a:
                yield mixed(np.array([(h[a:b] * odd[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
