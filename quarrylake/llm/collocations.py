"""Phrases whose words keep company more often than chance would have it.

Texts are cut into chunks at words that their own bytes select, so a passage that many documents
share gives the same chunks in each of them. Every chunk also holds the first words of the next
one. Word sequences are counted once in each distinct chunk, times the chunk's frequency, and
belong to the chunk in which they begin, so none is counted twice where chunks overlap.

Longer sequences are counted only if both shorter ones inside them are frequent. Whether one may
be is read from a bit array of fixed size; a wrong yes only costs time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarrylake.llm.storage import stored

#: One word in so many begins a new chunk.
APART = 32
#: Bytes of text that are worked on at once.
BYTES = 4 << 20
#: Bits that tell which phrases are frequent.
BITS = 1 << 26
#: The token between two pieces of a text, which no phrase crosses.
BREAK = "\n"
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[9] = 32
LETTERS[[*b".,;:!?\n\x0b\x0c\r"]] = 10


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``BYTES`` of text, their second column, or one longer text."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
        a = 0
        while a < len(ends):
            begin = ends[a - 1] if a else 0
            b = max(a + 1, int(np.searchsorted(ends, begin + BYTES - size, side="right")))
            held.append(batch.slice(a, b - a))
            size += int(ends[b - 1] - begin)
            a = b
            if size >= BYTES or a < len(ends):
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _ranges(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from each ``begin`` on, ``count`` of them, in a row, and where each range starts."""
    at = np.concatenate([[0], np.cumsum(count)])
    return np.repeat(begin - at[:-1], count) + np.arange(at[-1]), at


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.int64, len(words))


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words and breaks of all texts in a row, and the first token of each text.

    Every text ends with a break.
    """
    size = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    begin = np.concatenate([[0], np.cumsum(size)])
    whole = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), BREAK)[0].as_buffer()
    data = LETTERS[np.concatenate([np.frombuffer(whole, np.uint8), [10]])]
    word = (data != 32) & (data != 10)
    first = data == 10
    first[1:] |= word[1:] & ~word[:-1]
    first[0] |= word[0]
    places, filled = np.flatnonzero(first), data != 32
    offsets = np.append(np.flatnonzero(first[filled]), filled.sum()).astype(np.int32)
    tokens = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(data[filled]))
    return tokens, np.searchsorted(places, begin)


def _chunker(overlap: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in _steps(batches):
            tokens, text_at = _tokens(step.column(1))
            coded = tokens.dictionary_encode()
            starts = (_hashes(coded.dictionary) % APART == 0)[coded.indices.to_numpy()]
            starts[text_at[:-1]] = True
            begin = np.flatnonzero(starts)
            own = np.diff(np.append(begin, len(tokens)))
            text = np.searchsorted(text_at, begin, side="right") - 1
            held = np.minimum(own + overlap, text_at[text + 1] - begin)
            index, at = _ranges(begin, held)
            words = pa.ListArray.from_arrays(pa.array(at, pa.int32()), tokens.take(pa.array(index)))
            yield pa.RecordBatch.from_arrays(
                [step.column(0).take(pa.array(text)), pc.binary_join(words, " "), pa.array(own, pa.int32())],
                ["lang", "chunk", "own"])
    return chunks


def _numbers(columns: list[np.ndarray], size: int) -> np.ndarray:
    """One number for each row of columns of numbers below ``size``; equal rows have equal ones."""
    key, most = columns[0], size
    for column in columns[1:]:
        if most * size >= 1 << 63:
            key, most = np.unique(key, return_inverse=True)[1], len(key)
        key, most = key * size + column, most * size
    return key


def _counter(length: int, frequent):
    """Counts phrases of ``length`` words; ``frequent`` has the bits of those one word shorter."""
    def phrases(step: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = pc.split_pattern(step.column(1), " ")
        flat = lists.flatten().dictionary_encode()
        codes, words = flat.indices.to_numpy().astype(np.int64), flat.dictionary
        end = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        begin, own = end[:-1], step.column(2).to_numpy().astype(np.int64)
        at, _ = _ranges(begin, np.minimum(own, np.diff(end) - length + 1).clip(0))
        chunk = np.searchsorted(end, at, side="right") - 1
        inside = codes != pc.index(words, BREAK).as_py()
        fits = np.logical_and.reduce([inside[at + k] for k in range(length)])
        if length > 1:
            bits, hashes = frequent.value, _hashes(words)
            value = np.zeros(max(0, len(codes) - length + 2), np.int64)
            for k in range(length - 1):
                value = (value * 31 + hashes[codes[k:k + len(value)]]) % BITS
            known = (bits[value >> 6] >> (value & 63)) & 1 == 1
            fits &= known[at] & known[at + 1]
        at, chunk = at[fits], chunk[fits]
        times, langs = step.column(3).to_numpy()[chunk], step.column(0).dictionary_encode()
        lang = langs.indices.to_numpy()[chunk]
        for i, name in enumerate(langs.dictionary):
            own_at, weight = at[lang == i], times[lang == i]
            if not len(own_at):
                continue
            key = _numbers([codes[own_at + k] for k in range(length)], len(words))
            order = np.argsort(key)
            fresh = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            place = own_at[order[fresh]]
            parts = [words.take(pa.array(codes[place + k])) for k in range(length)]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(name, len(fresh)), pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0],
                 pa.array(np.add.reduceat(weight[order], fresh))], ["lang", "phrase", "f"])

    return lambda batches: (out for step in _steps(batches) for out in phrases(step))


def _frequent_bits(phrases: DataFrame):
    """Bits of all phrases by the hashes of their words, sent to every executor; 8 MB at any size."""
    value = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"),
                        lambda h, w: (h * 31 + F.crc32(w.cast("binary"))) % BITS)
    slots = phrases.select(value.alias("h")).groupBy(F.shiftright("h", 6).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(BITS >> 6, np.int64)
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bits)


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns (lang, phrase, words, f) and (lang, n), the number of all words of each language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = stored(texts.mapInArrow(_chunker(longest - 1), "lang string, chunk string, own int")
                    .groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times")), "chunks") \
        .select("lang", "chunk", "own", "times")
    found, frequent, total = [], None, None
    for length in range(1, longest + 1):
        counts = chunks.mapInArrow(_counter(length, frequent), "lang string, phrase string, f long") \
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
        if length == 1:
            counts = stored(counts, "words")
            total = counts.groupBy("lang").agg(F.sum("f").alias("n"))
        level = stored(counts.where(F.col("f") >= least), "phrases")
        found.append(level.select("lang", "phrase", F.lit(length).alias("words"), "f"))
        if length < longest:
            frequent = _frequent_bits(level)
    every = found[0]
    for level in found[1:]:
        every = every.unionByName(level)
    return every, total


def _part(words: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words that belong together most.

    A phrase that occurs a times, at least ``least``, is cut in two wherever that joins it least:
    its parts occur l and r times, and its score is a * a / (l * r) in millionths, rounded down. A
    phrase is left out if a longer one around it occurs in ``inside`` percent of its places or
    more. Returns (lang, rank, phrase, a, l, r, n, score), n being the words of the language; ties
    go to the more frequent phrase, then to the first in byte order.

    A-Z count as a-z. Phrases don't cross ``.,;:!?`` or line ends. A null language is ``und``, a
    null text has no words; every repeated row counts. An empty table gives no rows.
    """
    counts, total = count_phrases(docs, longest, least, text_col, lang_col)
    words = F.split("phrase", " ")
    held = counts.where("words > 1")
    cut = held.select("lang", "phrase", F.col("f").alias("a"), "words",
                      F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .withColumns({"left": _part(words, 1, F.col("k")), "right": _part(words, F.col("k") + 1, F.col("words"))})
    side = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    scored = cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]) \
        .withColumns({"above": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"),
                      "below": exact("l") * exact("r")}) \
        .withColumn("score", F.expr("above div below"))
    loosest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    within = held.where("words > 2").select(
        "lang", "f", "words", words.alias("w"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")) \
        .select("lang", "f", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at")) \
        .groupBy("lang", _part(F.col("w"), F.col("at"), F.col("size")).alias("phrase")).agg(F.max("f").alias("around"))
    free = loosest.join(within, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside * F.col("a")))
    ranked = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    for groups in (4096, 64, 1):  # the best of each group first, so that no task orders a whole language
        best = Window.partitionBy("lang", F.crc32("phrase") % groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             "n", "score")
