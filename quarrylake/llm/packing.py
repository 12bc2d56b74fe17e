"""Packing tokenized documents into sequences of a fixed length, in their order.

Documents of a partition form one stream of tokens. Dynamic programming chooses where to cut
it: each sequence costs its padding, and a cut inside a document costs a penalty, a small one at
the end of a sentence and a larger one elsewhere. A monotone queue holds the cuts that a
sequence may start from, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Padding tokens that a cut at a sentence's end, or elsewhere in a document, may save at least.
SENTENCE, ELSEWHERE = 2, 24
#: Without a sentence's end, a cut is possible after so many tokens.
STRIDE = 256
#: Tokens and bytes of text that are worked on at once, and words whose tokens are remembered.
TOKENS, BYTES, WORDS = 1 << 19, 1 << 20, 400_000
PIECES = pa.schema([("n", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids", pa.binary())])


class WordTokens:
    """Token ids of texts by a tokenizer whose tokens never cross white space.

    The ids of each distinct word are looked up once and remembered.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        # bytes that the byte-level alphabet writes as other characters, in their order
        odd = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.alphabet = {b: 256 + i for i, b in enumerate(odd)}
        self.stops = np.array([i for i in map(self.tokenizer.token_to_id, (".</w>", "!</w>", "?</w>")) if i])
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begin = array("I"), array("q", [0])

    def _number(self, word: str) -> int:
        """Place of a word's ids in ``begin``."""
        found = self.known.get(word)
        if found is None:
            self.ids.extend(self._word(word) if word else ())
            self.known[word] = found = len(self.begin) - 1
            self.begin.append(len(self.ids))
        return found

    def _known(self, word: str) -> array:
        place = self._number(word)
        return self.ids[self.begin[place]:self.begin[place + 1]]

    def _word(self, word: str) -> array | list[int]:
        stem, end = (word[:-1], word[-1]) if word[-1] in {".", ",", "!", "?"} else (word, "")
        if not stem.isalpha() or max(stem) >= "İ":
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if (lower := stem.lower()) != word:
            return self._known(lower) + self._known(end)
        # letters below U+0130 need neither composing nor splitting
        text = word if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet)
        return [t.id for t in self.model.tokenize(text)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        flat = words.flatten().dictionary_encode()
        if len(self.known) > WORDS:
            self.clear()
        codes = np.fromiter(map(self._number, flat.dictionary.to_pylist()), np.int64, len(flat.dictionary))
        begin, ids = np.array(self.begin), np.array(self.ids, dtype=np.uint32)
        at = codes[flat.indices.to_numpy(zero_copy_only=False)]
        count = begin[at + 1] - begin[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        out = ids[np.repeat(begin[at] - ends[:-1], count) + np.arange(ends[-1])]
        return out, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


@lru_cache(maxsize=1)
def _tokens_of(file: str) -> WordTokens:
    return WordTokens(file)


def choose_cuts(size: int, places: list[int], costs: list[int]) -> list[int]:
    """Cuts among ``places`` from the first to the last, at most ``size`` apart, that cost least.

    A stretch costs its padding, ``size`` less its length, and each cut its own cost. ``places``
    ascend with steps of at most ``size``.
    """
    # total[j]: least cost up to place j, plus the place itself, which makes the padding of all
    # stretches ending at j comparable
    total, back, queue, head = [places[0]], [0], [0], 0
    for j in range(1, len(places)):
        least = places[j] - size
        while places[queue[head]] < least:
            head += 1
        i = queue[head]
        now = total[i] + size + costs[j]
        total.append(now)
        back.append(i)
        while len(queue) > head and total[queue[-1]] >= now:
            queue.pop()
        queue.append(j)
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = back[j]
        cuts.append(places[j])
    return cuts[::-1]


def binary_cuts(start: int, end: int) -> list[int]:
    """Cuts of a rest into powers of two, largest first, none of which needs padding."""
    cuts, left = [], end - start
    while left:
        start += 1 << (left.bit_length() - 1)
        left = end - start
        cuts.append(start)
    return cuts


class Stream:
    """Tokens of documents that wait to be packed."""

    def __init__(self, size: int, stops: np.ndarray, sequence: int):
        self.size, self.stops, self.sequence = size, stops, sequence
        self.ids, self.docs = np.empty(0, np.uint32), np.empty((0, 4), np.int64)

    def add(self, ids: np.ndarray, docs: np.ndarray) -> None:
        """``docs``: for each document its row, tokens, and begin and end in ``ids``."""
        self.docs = np.concatenate([self.docs, docs + [0, 0, len(self.ids), len(self.ids)]])
        self.ids = np.concatenate([self.ids, ids])

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of all sequences that later documents cannot change; of all, at the end."""
        ends = self.docs[:, 3]
        stops = np.flatnonzero(np.isin(self.ids, self.stops)) + 1
        strides = np.arange(0, len(self.ids), STRIDE)
        cost = np.full(len(self.ids) + 1, -1, np.int64)
        cost[strides], cost[stops], cost[ends], cost[0] = ELSEWHERE, SENTENCE, 0, 0
        places = np.flatnonzero(cost >= 0)
        cuts = choose_cuts(self.size, places.tolist(), cost[places].tolist())
        if last:
            rest = cuts[-2] if len(cuts) > 1 else 0
            if self.size - (cuts[-1] - rest) > ELSEWHERE * (cuts[-1] - rest).bit_count():
                cuts[-1:] = binary_cuts(rest, cuts[-1])
        else:
            cuts = cuts[:-2]
        return self._emit(np.array(cuts))

    def _emit(self, cuts: np.ndarray) -> pa.RecordBatch:
        bounds = np.unique(np.concatenate([cuts, self.docs[:, 2], self.docs[:, 3]]))
        bounds = bounds[bounds <= cuts[-1]]
        begin, end = bounds[:-1], bounds[1:]
        doc = self.docs[np.searchsorted(self.docs[:, 3], begin, side="right")]
        window = np.searchsorted(cuts, begin, side="right") - 1
        data = self.ids[:cuts[-1]].astype("<u4").tobytes()
        ids = pa.Array.from_buffers(pa.binary(), len(begin), [
            None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(data)])
        # a document's start lies before the stream's first token if a part of it is packed
        out = [doc[:, 0], begin - (doc[:, 3] - doc[:, 1]), end - begin, doc[:, 1],
               self.sequence + window, begin - cuts[window]]
        self.sequence += len(cuts) - 1
        self.ids = self.ids[cuts[-1]:]
        left = self.docs[self.docs[:, 3] > cuts[-1]] - [0, 0, cuts[-1], cuts[-1]]
        left[:, 2] = np.maximum(left[:, 2], 0)
        self.docs = left
        return pa.RecordBatch.from_arrays([*map(pa.array, out), ids], schema=PIECES)


def _packer(file: str, size: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens_of(file)
        stream = Stream(size, tokens.stops, TaskContext.get().partitionId() << 33)
        for batch in batches:
            rows, texts = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
            a = 0
            while a < len(texts):
                b = max(a + 1, int(np.searchsorted(lengths, lengths[a] + BYTES)))
                ids, ends = tokens.encode(texts[a:b])
                count = np.diff(ends) + 1
                last = np.cumsum(count)
                stream.add(np.insert(ids, ends[1:], end_id).astype(np.uint32),
                           np.stack([rows[a:b], count, last - count, last], axis=1))
                a = b
                if len(stream.ids) >= TOKENS:
                    yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)
        pa.default_memory_pool().release_unused()  # other steps follow in this process
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``size`` tokens.

    ``tokenizer`` is a file that the executors can read, of a tokenizer that splits at white
    space. A document is its token ids and then ``end_id``; a null text has ``end_id`` alone.
    One row comes back a piece: the id, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``, little-endian 32-bit
    numbers. Sequences hold documents in the order of the input partition. What is left at a
    partition's end is cut into powers of two if that saves padding. Ids are whole numbers; rows
    with a null id are packed too, and repeated rows are documents of their own. An empty table
    gives no rows.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63))
    pieces = docs.select(key.alias("n"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(_packer(tokenizer, size, end_id),
                    "n long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return pieces.select(F.when(F.col("n") != F.lit(-1 << 63), F.col("n")).alias(id_col),
                         *pieces.columns[1:])
