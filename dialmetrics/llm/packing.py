"""Packing of tokenized documents into training sequences, in order, by dynamic programming.

The tokens of all documents of a partition form one stream, which is cut into
windows of at most ``window`` tokens. A cut costs nothing after a document,
little after a sentence and more elsewhere; an unused place of a window costs
one. A queue of candidates with increasing costs finds the best cuts in time
proportional to the number of places where a cut is considered.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.llm.byte_bpe import SPLIT
from dialmetrics.llm.common import slices

#: Most tokens in a sequence.
WINDOW = 2048
#: The id that ends every document.
END_OF_DOCUMENT = 1
#: Costs of a cut after a sentence and within one, in unused places.
AFTER_SENTENCE, WITHIN_SENTENCE = 2, 8
#: Within a sentence, cuts are considered at every so many tokens of the stream.
GRID = 32
#: Tokens that are cut at once; what the last window holds is carried over.
BLOCK = 1 << 20

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def window_cuts(places: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """The cheapest cuts of a stream from 0 to ``places[-1]``.

    ``places`` ascend, at most ``window`` apart from each other and from 0;
    ``costs`` are those of a cut there. Returns the chosen places, the last
    included.
    """
    at = [0, *places.tolist()]
    paid = [0, *costs.tolist()]
    total = [0] * len(at)  # cost up to here, less what the place itself adds to padding later
    best = [0] * len(at)
    queue: deque[int] = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > window:
            queue.popleft()
        i = queue[0]
        best[j] = i
        # padding is window - (here - at[i]); total holds the cost plus at[i]
        value = total[i] + window + paid[j]
        total[j] = value
        while queue and total[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = best[j]
    return cuts[::-1]


@lru_cache(maxsize=2)
def _encoding(ranks: tuple) -> tuple[tiktoken.Encoding, np.ndarray]:
    known = dict(ranks)
    closes = np.zeros(max(known.values()) + 2, dtype=bool)
    for token, i in known.items():
        closes[i] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?") or b"\n" in token
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=known, special_tokens={}), closes


class _Stream:
    """Documents waiting to be cut, and the sequences made so far."""

    def __init__(self, closes: np.ndarray, window: int, first_id: int):
        self.closes, self.window, self.next_id = closes, window, first_id
        self.docs: list[tuple[object, int, int, np.ndarray]] = []  # id, tokens before, tokens of the document, rest
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def cut(self, last: bool) -> pa.RecordBatch:
        """The pieces of all windows but the last one, or of all."""
        stream = np.concatenate([d[3] for d in self.docs])
        ends = np.cumsum([len(d[3]) for d in self.docs])
        cost = np.full(len(stream) + 1, -1, dtype=np.int64)
        cost[GRID::GRID] = WITHIN_SENTENCE
        cost[np.flatnonzero(self.closes[stream]) + 1] = AFTER_SENTENCE
        cost[ends] = 0
        places = np.flatnonzero(cost[1:] >= 0) + 1
        cuts = window_cuts(places, cost[places], self.window)
        done = cuts if last else cuts[:-1]
        rows, k, at = [], 0, 0  # k: the document, at: the place in the stream
        begin = np.concatenate([[0], ends])
        for to in done:
            start = at
            while at < to:
                doc_id, before, tokens, ids = self.docs[k]
                upto = min(to, int(ends[k]))
                a, b = at - int(begin[k]), upto - int(begin[k])
                rows.append((doc_id, before + a, b - a, tokens, self.next_id, at - start, ids[a:b].tobytes()))
                at = upto
                k += at == ends[k]
            self.next_id += 1
        self.docs = self.docs[k:]
        if self.docs:
            doc_id, before, tokens, ids = self.docs[0]
            a = at - int(begin[k])
            self.docs[0] = (doc_id, before + a, tokens, ids[a:])
        self.size = len(stream) - at
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [f.split()[0] for f in PIECES.split(", ")]
        columns = zip(*rows) if rows else [[]] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def pack(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """The pieces of all documents: which tokens lie where in which sequence.

    A document is its token ids, without special tokens, then
    :data:`END_OF_DOCUMENT`; a null text is empty, so it has that id alone.
    Every id lies in one piece. ``start`` counts the document's ids before the
    piece, ``offset`` the sequence's; ``ids`` are packed little-endian unsigned
    32-bit integers. The rows of a partition are packed in their order; only
    its last sequence can be far from full. Repeated rows are documents of
    their own; columns other than ``doc_id`` and ``text`` are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, closes = _encoding(known.value)
        end = np.array([END_OF_DOCUMENT], dtype="<u4")
        stream = _Stream(closes, window, TaskContext.get().partitionId() << 36)
        for batch in slices(batches):
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array(encoding.encode_ordinary(value or ""), dtype="<u4")
                stream.add(name, np.concatenate([ids, end]))
                if stream.size >= BLOCK:
                    yield stream.cut(last=False)
        if stream.docs:
            yield stream.cut(last=True)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, PIECES)
