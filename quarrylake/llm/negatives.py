"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Vectors are whole numbers and a score is their inner product, so results are exact. Anchors and
candidates meet in blocks, whose scores are one matrix product by Strassen's recursion. Each
block keeps the best few of every anchor, and Spark merges those of all blocks. Positives come
first; they say in which window of scores an anchor's negatives may lie.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrylake.llm.storage import stored

#: Rows that a block of candidates, and a block of anchors, should hold.
ROWS = 16_384
#: Rows of both sides that are multiplied at once.
TILE = 2048
#: Matrices with a side of this or less are multiplied directly.
LEAF = 32
#: Largest square of a vector's length, so that 100 times any score fits 64 bits.
LARGEST = 2.0 ** 56


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit whole numbers, exact if the result fits 64 bits.

    Sides are padded with zeros to even lengths. Sums inside may wrap around, which cancels out.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, n, p = (side // 2 for side in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:m, :n], a[:m, n:], a[m:, :n], a[m:, n:]
    b11, b12, b21, b22 = b[:n, :p], b[:n, p:], b[n:, :p], b[n:, p:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * p), np.int64)
    out[:m, :p] = p1 + p4 - p5 + p7
    out[:m, p:] = p3 + p5
    out[m:, :p] = p2 + p4
    out[m:, p:] = p1 - p2 + p3 + p6
    return out[:rows, :columns]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product by doubles where these hold every sum exactly, else by whole numbers."""
    size = lambda x: max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0))))
    if a.shape[1] * size(a) * size(b) < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class Best:
    """A heap of the ``k`` highest scores, ties by the smaller id; ids must come in ascending order."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        if len(self.heap) == self.k:
            allowed = allowed & (scores > self.heap[0][0])
        at = np.flatnonzero(allowed)
        if len(at) > self.k:
            least = np.partition(scores[at], -self.k)[-self.k]
            at = at[scores[at] >= least]
            at = at[np.argsort(-scores[at], kind="stable")[:self.k]]
        for score, own in zip(scores[at].tolist(), ids[at].tolist()):
            heappush(self.heap, (score, -own)) if len(self.heap) < self.k else heappushpop(self.heap, (score, -own))


class Block:
    """Anchors and candidates that meet in one task, each in the order of their ids."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        asked = rows["anchor"].to_numpy()
        ids, kinds = rows["id"].to_numpy(), rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        self.anchors, self.kinds, self.queries = ids[asked], kinds[asked], vectors[asked]
        self.ids, self.others, self.held = ids[~asked], kinds[~asked], np.ascontiguousarray(vectors[~asked].T)
        self.positives = rows.filter(rows["anchor"])["positives"].to_pylist()

    def scores(self):
        """Of each anchor with successive candidates: its number, the candidates' ids and labels, the scores."""
        for a in range(0, len(self.anchors), TILE):
            for b in range(0, len(self.ids), TILE):
                tile = product(self.queries[a:a + TILE], self.held[:, b:b + TILE])
                for i, scores in enumerate(tile, start=a):
                    yield i, self.ids[b:b + TILE], self.others[b:b + TILE], scores


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names)


def _positives(k: int):
    def search(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        best = [Best(k) for _ in block.anchors]
        for i, ids, kinds, scores in block.scores():
            best[i].add(scores, ids, (kinds == block.kinds[i]) & (ids != block.anchors[i]))
        return _table([(anchor, -i, score) for anchor, own in zip(block.anchors.tolist(), best) for score, i in own.heap],
                      ["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(k: int, low: int, high: int):
    def search(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        best = [[(p["positive_id"], p["positive_score"], Best(k)) for p in own] for own in block.positives]
        for i, ids, kinds, scores in block.scores():
            other, hundred = kinds != block.kinds[i], 100 * scores
            for _, near, heap in best[i]:
                heap.add(scores, ids, other & (hundred >= low * near) & (hundred <= high * near))
        return _table([(anchor, positive, -i, near, score) for anchor, own in zip(block.anchors.tolist(), best)
                       for positive, near, heap in own for score, i in heap.heap],
                      ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return search


def whole_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector): components times ``scale``, rounded down; rows that take no part are left out."""
    vector = F.transform(F.col(vector_col), lambda x: F.floor(scale * x.cast("double")))
    fine = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0 ** 52 / scale))
    length = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    own = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0)).where(fine) \
        .where(length < LARGEST)
    # of several rows with one id the least counts
    return own.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("string").alias("label"), vector.alias("vector"))).alias("v")) \
        .select("id", "v.label", "v.vector")


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the best ``negatives`` in a window of scores.

    A score is the inner product of two vectors times ``scale``, rounded down. An anchor's
    positives are the other rows of its label with the highest scores; its negatives are rows of
    other labels that score from ``low`` to ``high`` percent of the positive. Equal scores go to
    the smaller id. ``anchors`` is a table like ``rows``, whose ids say which rows are anchors.

    Returns (anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).
    Rows with a null id, label or vector, an empty vector, or a null or non-finite component take no part,
    nor do vectors longer than a million, whose scores might not fit 64 bits. Ids are whole numbers; a
    repeated row counts once. All vectors have one length. Empty tables give an empty table.
    """
    held = stored(whole_vectors(rows, scale, id_col, vector_col, label_col), "whole-vectors")
    asked = held.join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    blocks, groups = (-(-df.count() // ROWS) or 1 for df in (held, asked))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    window = "array<struct<positive_id: bigint, positive_score: bigint>>"

    def meet(queries: DataFrame, search, schema: str) -> DataFrame:
        """``search`` over each block of anchors with each block of candidates."""
        both = held.select("*", F.lit(False).alias("anchor"), F.lit(None).cast(window).alias("positives"),
                           place(blocks).alias("i")).withColumn("j", every(groups)).unionByName(
            queries.select("id", "label", "vector", F.lit(True).alias("anchor"), "positives",
                           place(groups).alias("j")).withColumn("i", every(blocks)))
        return both.groupBy("i", "j").applyInArrow(search, schema)

    def first(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = first(meet(asked.withColumn("positives", F.lit(None).cast(window)), _positives(positives),
                      "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", positives)
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(stored(asked.join(windows, "id"), "anchors"), _negatives(negatives, low, high),
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
