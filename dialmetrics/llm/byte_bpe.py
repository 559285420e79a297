"""Byte-level BPE: every distinct word is encoded once by folding ranked merges over its bytes.

A text is cut into words by the vocabulary's split pattern. A word starts as
single bytes; the adjacent pair of lowest rank is merged until no pair is in
the rank map. Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.llm.common import free_name, slices

#: How the vocabularies with byte-level ranks split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of encoded words that a worker keeps; it starts afresh beyond that, which bounds its memory.
KEPT_BYTES = 64 << 20
#: Bytes that a kept word takes beside its own and those of its ids.
ENTRY_BYTES = 180
#: Words of up to this many bytes are scanned for the next merge, longer ones keep their pairs in a heap
#: and are encoded anew in each text.
SHORT = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank map of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def ranks_of_json(path: str) -> dict[bytes, int]:
    """The rank map of a byte-level BPE in the ``tokenizers`` format, whose ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"] for t in described.get("added_tokens", ())}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    return {bytes(byte_of[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}


class Coder:
    """Encodes and decodes with one rank map."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {rank: token for token, rank in ranks.items()}
        self.words: dict[str, bytes] = {}
        self.kept_bytes = 0
        self.split = regex.compile(SPLIT).findall

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = self.split(text)
        known, long = self.words, []
        for word in set(words).difference(known):
            ids = self.merged(word.encode("utf-8"))
            known[word] = pack(f"<{len(ids)}I", *ids)
            if len(word) > SHORT:
                long.append(word)
            else:
                self.kept_bytes += ENTRY_BYTES + len(word) + len(known[word])
        ids = b"".join(map(known.__getitem__, words))
        for word in long:
            del known[word]
        if self.kept_bytes > KEPT_BYTES:
            known.clear()
            self.kept_bytes = 0
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        if len(word) > SHORT:
            return self._merged_long(word)
        rank, none = ranks.get, len(ranks)
        parts = [word[i : i + 1] for i in range(len(word))]
        pairs = [rank(word[i : i + 2], none) for i in range(len(word) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        return [ranks[p] for p in parts]

    def _merged_long(self, word: bytes) -> list[int]:
        """The same merges, with the pairs in a heap by rank and place: the time grows as n log n."""
        ranks, size = self.ranks, len(word)
        end = list(range(1, size + 1))  # of the part that starts here; 0 once it is part of another
        before = list(range(-1, size - 1))

        def pair(i: int) -> tuple[int, int, int] | None:
            j = end[i]
            rank = ranks.get(word[i : end[j]]) if j < size else None
            return None if rank is None else (rank, i, end[j])

        heap = [p for p in map(pair, range(size)) if p]
        heapify(heap)
        while heap:
            _, i, to = heappop(heap)
            if not end[i] or end[i] >= size or end[end[i]] != to:
                continue
            end[end[i]], end[i] = 0, to
            if to < size:
                before[to] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heappush(heap, p)
        starts, i = [], 0
        while i < size:
            starts.append(ranks[word[i : end[i]]])
            i = end[i]
        return starts


@lru_cache(maxsize=2)
def _coder(file: bytes) -> Coder:
    """One coder per worker process and vocabulary, so its words serve all tasks."""
    return Coder({base64.b64decode(t): int(r) for t, r in (line.split() for line in file.splitlines() if line)})


def _as_file(ranks: dict[bytes, int]) -> bytes:
    return b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in ranks.items())


def _mapped(docs: DataFrame, ranks: dict[bytes, int], source: str, into: str, decode: bool) -> DataFrame:
    file = docs.sparkSession.sparkContext.broadcast(_as_file(ranks))  # as large as the vocabulary
    base = docs.drop(into) if source.lower() != into.lower() else docs
    held = free_name(base, "_source")
    rows = base.withColumn(held, F.col(source))
    names = base.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(file.value)
        for batch in slices(batches):
            values = batch.column(len(names)).to_pylist()
            change = coder.decode if decode else coder.encode
            empty = b"" if decode else ""
            made = pa.array([change(v or empty) for v in values], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], made], [*names, into])

    schema = base.schema.add(into, "binary")
    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of its texts in ``into``: packed little-endian unsigned 32-bit integers.

    Null texts count as empty and have no ids. No text is taken for a special
    token. A column already called ``into`` is replaced; others pass unchanged.
    """
    return _mapped(docs, ranks, text, into, decode=False)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that its packed ids stand for in ``into``; empty for null."""
    return _mapped(docs, ranks, ids, into, decode=True)
