"""Byte-level BPE: texts to token ids and back.

Long stretches of text are encoded as a tree. Halves are encoded on their own; where two meet,
a window around the seam is encoded again and grows until its outer tokens stand. A token
sequence is the encoding of its bytes exactly if each two neighbours are the encoding of theirs,
so only the pairs at the window's edges have to be looked at.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarrylake.llm.storage import boxed, quoted, unboxed

#: The split pattern of the vocabulary files; tokens never cross its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space, which Python's ``\s`` exceeds by four control characters.
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Bytes of a leaf of the tree, stretches whose ids are remembered, and ids decoded at a time.
LEAF, WORDS, IDS = 128, 500_000, 4096
#: Bytes of text that are returned at a time, and more than any rank.
BYTES, NEVER = 1 << 20, 1 << 40


class BytePairs:
    """Encoder and decoder of one vocabulary: token bytes and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        # a stretch ends where white space follows a word; no match of the pattern crosses that
        self.stretches = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
        self.known: dict[str, bytes] = {}
        self.fits = lru_cache(maxsize=100_000)(self._fits)

    @classmethod
    def from_file(cls, path: str) -> "BytePairs":
        """Reads lines of a token in base64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, text: bytes) -> list[int]:
        """Tokens left when neighbours are joined by lowest rank, the first of equals first."""
        return self._merge_few(text) if len(text) <= LEAF else self._merge_many(text)

    def _merge_few(self, text: bytes) -> list[int]:
        get, ends = self.ranks.get, list(range(len(text) + 1))
        pairs = [get(text[i:i + 2], NEVER) for i in range(len(text) - 1)]
        while pairs and (least := min(pairs)) < NEVER:
            i = pairs.index(least)
            del ends[i + 1], pairs[i]
            if i:
                pairs[i - 1] = get(text[ends[i - 1]:ends[i + 1]], NEVER)
            if i < len(pairs):
                pairs[i] = get(text[ends[i]:ends[i + 2]], NEVER)
        return [self.ranks[text[a:b]] for a, b in zip(ends, ends[1:])]

    def _merge_many(self, text: bytes) -> list[int]:
        """The same with a queue, so that the time is not quadratic."""
        ranks, size = self.ranks, len(text)
        # where the part that begins at a place ends, and where the part before it begins
        end, before = list(range(1, size + 1)), list(range(-1, size))
        queue = [(ranks[text[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if text[i:i + 2] in ranks]
        heapify(queue)
        while queue:
            _, a, b, c = heappop(queue)
            if end[a] != b or end[b] != c:
                continue  # one of the two has been joined to another
            end[a], end[b], before[c] = c, 0, a
            if a and (rank := ranks.get(text[before[a]:c])) is not None:
                heappush(queue, (rank, before[a], a, c))
            if c < size and (rank := ranks.get(text[a:end[c]])) is not None:
                heappush(queue, (rank, a, c, end[c]))
        out, a = [], 0
        while a < size:
            out.append(ranks[text[a:end[a]]])
            a = end[a]
        return out

    def _fits(self, left: int, right: int) -> bool:
        return self.merge(self.bytes[left] + self.bytes[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the bytes of both, from the tokens of each."""
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self.merge(b"".join(map(self.bytes.__getitem__, left[len(left) - a:] + right[:b])))
            stands = a == len(left) or self.fits(left[-a - 1], window[0])
            follows = b == len(right) or self.fits(window[-1], right[b])
            if stands and follows:
                return left[:len(left) - a] + window + right[b:]
            a, b = a if stands else 2 * a, b if follows else 2 * b

    def tree(self, text: bytes) -> list[int]:
        """Tokens of bytes that the pattern doesn't split."""
        if len(text) <= LEAF:
            return self.merge(text)
        half = len(text) // 2
        return self.join(self.tree(text[:half]), self.tree(text[half:]))

    def _ids(self, part: str) -> bytes:
        """Ids of one match of the pattern."""
        text = part.encode()
        rank = self.ranks.get(text)
        return array("I", self.tree(text) if rank is None else (rank,)).tobytes()

    def _remembered(self, text: str, ids: bytes) -> bytes:
        if len(text) <= LEAF:
            if len(self.known) >= WORDS:
                self.known.clear()
            self.known[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        known, out = self.known.get, []
        for stretch in self.stretches.findall(text):
            ids = known(stretch)
            if ids is None:
                parts = self.split.findall(stretch)
                ids = b"".join([known(p) or self._remembered(p, self._ids(p)) for p in parts])
                if len(parts) > 1:
                    self._remembered(stretch, ids)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """Bytes of ids in the form that :meth:`encode` gives."""
        if len(ids) <= 4 * IDS:
            return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("I")))
        half = len(ids) // 8 * 4
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> BytePairs:
    return BytePairs.from_file(path)


def _coder(ranks: str):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(ranks)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            a = 0
            while a < len(ends):
                b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + BYTES)))
                ids = [own.encode(text.as_py()) for text in batch.column(1)[a:b]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())],
                    ["row", "ids", "decoded"])
                a = b
    return code


def encode_documents(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """All columns but the text, then its ``ids`` and the bytes to which these ``decoded``.

    Ids are little-endian unsigned 32-bit numbers in one binary value. ``ranks`` is a vocabulary file
    that the executors can read: a token in base64 and its rank a line, all single bytes among
    them. A null or empty text has no ids. Special tokens are plain text. Repeated rows are
    encoded each; an empty table gives no rows. Columns named like a result are replaced.
    """
    texts = boxed(docs, text=F.coalesce(F.col(quoted(text_col)), F.lit("")))
    texts = texts.withColumn("row", F.col("row").withField(quoted(text_col), F.lit(None).cast("string")))
    coded = texts.mapInArrow(_coder(ranks), StructType([texts.schema["row"]]).add("ids", "binary").add("decoded", "binary"))
    return unboxed(coded, ids=F.col("ids"), decoded=F.col("decoded")).drop(text_col)


def decode_ids(ids: Column, ranks: str) -> Column:
    """Bytes of the text whose ids :func:`encode_documents` gave; null ids have none."""
    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(_vocabulary(ranks).decode)
    return decode(F.coalesce(ids, F.lit(b"")))
