"""Nearest neighbours by counting collisions of random projections.

Each block of vectors keeps its values on a number of random lines in sorted arrays. A query
opens a window around its own value on every line and widens all windows step by step. Vectors
that share enough windows with the query are verified, until its nearest ones lie within the
radius that the windows stand for.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrylake.llm.storage import stored
from quarrylake.llm.vectors import matrix, unit, usable

#: Rows that a block of vectors, and a block of queries, should hold.
ROWS, QUERIES = 16_384, 2048
LINES, WIDTH, GROWTH, FIRST = 32, 1.0, 1.25, 0.35
#: More than rounding can change a cosine.
ROUNDING = 1e-9


def least_collisions(lines: int, width: float, miss: float = 2.0) -> int:
    """Windows that a vector at the radius shares with the query in all but few cases: ``miss``
    standard deviations below the mean. Windows reach ``width`` radii to either side."""
    chance = erf(width / sqrt(2))
    return max(1, int(lines * chance - miss * sqrt(lines * chance * (1 - chance))))


class ProjectedBlock:
    """Sorted arrays of a block's values on random lines."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, seed: int = 0):
        self.ids, self.rows = ids, unit(rows)
        self.lines = np.random.default_rng(seed).normal(size=(rows.shape[1], LINES))
        values = self.rows @ self.lines
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        self.least = least_collisions(LINES, WIDTH)
        self.first = FIRST

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest rows found, other than ``own``; ties by id.

        The first windows are a step smaller than the last ones of the query before, whose
        neighbours are likely about as far away.
        """
        at, radius = query @ self.lines, self.first
        hits = np.zeros(len(self.ids), np.int64)
        left = right = np.array([np.searchsorted(v, a) for v, a in zip(self.values, at)])
        score = np.full(len(self.ids), -np.inf)
        seen = self.ids == own
        wanted = min(k, int((~seen).sum()))
        while wanted:
            reach = radius * WIDTH
            low = [int(np.searchsorted(v, a - reach)) for v, a in zip(self.values, at)]
            high = [int(np.searchsorted(v, a + reach, side="right")) for v, a in zip(self.values, at)]
            fresh = [o[x:y] for o, a, b, c, d in zip(self.order, low, left, right, high) for x, y in ((a, b), (c, d))]
            hits += np.bincount(np.concatenate(fresh), minlength=len(hits))
            left, right = low, high
            new = np.flatnonzero((hits >= self.least) & ~seen)
            seen[new] = True
            score[new] = self.rows[new] @ query
            found = np.partition(score, len(score) - wanted)[len(score) - wanted]
            # unit vectors at this distance have this cosine; beyond 2 there are none
            if found >= 1 - radius ** 2 / 2 or radius > 2 and seen.all():
                break
            radius *= GROWTH
        if not wanted:
            return self.ids[:0], score[:0]
        self.first = max(FIRST, radius / GROWTH)
        best = np.flatnonzero(score >= found - ROUNDING)
        # summed row by row, so that equal vectors have equal cosines wherever they lie
        exact = (self.rows[best] * query).sum(axis=1)
        order = np.lexsort((self.ids[best], -exact))[:k]
        return self.ids[best[order]], exact[order]


def _search(k: int):
    def search(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        asked, held, rows = tile[tile["query"]], tile[~tile["query"]], []
        if len(asked) and len(held):
            block = ProjectedBlock(held.id.to_numpy(), matrix(held.vector))
            for own, query in zip(asked.id, unit(matrix(asked.vector))):
                ids, scores = block.nearest(own, query, k)
                rows.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest by cosine to each query, other than rows of the query's own id.

    Returns (query_id, rank from 1, vec_id, score), nearest first, ties by the smaller id; fewer
    rows than ``k`` give fewer results. At least nine in ten of the true ones are expected.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows
    with a null id. Ids are whole numbers; an exact repeat of a row counts once. All vectors
    have one length. Empty tables give an empty table.
    """
    named = lambda df, q: df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.lit(q).alias("query")).distinct()
    held, asked = named(rows, False), named(queries, True)
    blocks, groups = (-(-df.count() // size) or 1 for df, size in ((held, ROWS), (asked, QUERIES)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = held.withColumn("i", place(blocks)).withColumn("j", every(groups)).unionByName(
        asked.withColumn("i", every(blocks)).withColumn("j", place(groups)))
    found = stored(tiles.groupBy("i", "j").applyInPandas(_search(k), "query_id long, vec_id long, score double"), "found")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score"))
