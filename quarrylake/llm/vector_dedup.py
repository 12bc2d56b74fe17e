"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of codes form a grid of cells
that is much finer than either codebook. A vector visits the cells nearest to it, in the order
of a multi-sequence traversal, until the target recall, and is compared with what lies there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrylake.llm.graph import components
from quarrylake.llm.storage import stored
from quarrylake.llm.vectors import matrix, unit, usable

#: Vectors from which the codebooks are learned at most, and vectors that are compared at once.
SAMPLE, BLOCK = 10_000, 2048


def learn_codebook(points: np.ndarray, size: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by Lloyd's algorithm."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]]
    for _ in range(rounds):
        own = distances(points, centres).argmin(axis=1)
        order = np.argsort(own, kind="stable")
        codes, begin = np.unique(own[order], return_index=True)
        centres[codes] = np.add.reduceat(points[order], begin) / np.diff(np.append(begin, len(points)))[:, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, short of each point's own square."""
    return (centres * centres).sum(axis=1) - 2 * points @ centres.T


class MultiIndex:
    """Codebooks of both halves, and the number of cells that a search visits."""

    def __init__(self, sample: np.ndarray, codes: int, cosine: float, recall: float, seed: int = 0):
        half = sample.shape[1] // 2
        self.halves = [slice(0, half), slice(half, None)]
        self.books = [learn_codebook(sample[:, h], codes, seed + i) for i, h in enumerate(self.halves)]
        # how far the traversal must go is measured on neighbours made at the very threshold
        noise = np.random.default_rng(seed).normal(size=sample.shape)
        noise = unit(noise - (noise * sample).sum(axis=1, keepdims=True) * sample)
        near = cosine * sample + (1 - cosine ** 2) ** 0.5 * noise
        self.visits = len(self.books[0]) * len(self.books[1])
        reach = min(self.visits, 64)
        hit = (self.cells(sample, reach) == self.cells(near, 1)).cumsum(axis=1).mean(axis=0)
        self.visits = int(np.searchsorted(hit, recall) + 1) if hit[-1] >= recall else self.visits

    def cells(self, points: np.ndarray, count: int | None = None) -> np.ndarray:
        """The cells nearest to each point, nearest first."""
        count = min(count or self.visits, len(self.books[0]) * len(self.books[1]))
        far = [distances(points[:, h], b) for h, b in zip(self.halves, self.books)]
        order = [np.argsort(d, axis=1, kind="stable")[:, :count] for d in far]
        far = [np.take_along_axis(d, o, axis=1) for d, o in zip(far, order)]
        # the pair of the i-th and j-th nearest codes has i * j pairs before it
        i, j = np.divmod(np.arange(far[0].shape[1] * far[1].shape[1]), far[1].shape[1])
        i, j = (x[(i + 1) * (j + 1) <= count] for x in (i, j))
        first = np.argsort(far[0][:, i] + far[1][:, j], axis=1, kind="stable")[:, :count]
        cell = order[0][:, i] * len(self.books[1]) + order[1][:, j]
        return np.take_along_axis(cell, first, axis=1)


def _placed(index: MultiIndex):
    def place(frames):
        for frame in frames:
            if len(frame):
                visits = index.cells(unit(matrix(frame.vector)))
                yield frame.assign(home=visits[:, 0], visits=list(visits))
    return place


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest position reachable from each position by pairs (a, b)."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(cosine: float):
    def link(tile: pd.DataFrame) -> pd.DataFrame:
        """Links of visitors to the vectors at home in a cell: weight by vector, and a forest."""
        guest, home = tile[tile.guest], tile[~tile.guest]
        if not len(guest) or not len(home):
            return pd.DataFrame({"doc": [], "links": [], "root": []}, dtype="int64")
        i, j = np.nonzero(unit(matrix(guest.vector)) @ unit(matrix(home.vector)).T >= cosine)
        use = guest.doc.to_numpy()[i] != home.doc.to_numpy()[j]
        i, j = i[use], j[use]
        # where the one at home visits the guest's cell too, that tile counts the other end
        back = (matrix(home.visits)[j] == guest.home.to_numpy()[i][:, None]).any(axis=1) if len(i) else i > 0
        docs = np.concatenate([guest.doc, home.doc])
        links = np.bincount(i, home.n.to_numpy()[j], len(docs))
        links += np.bincount(j[~back] + len(guest), guest.n.to_numpy()[i[~back]], len(docs))
        root = _roots(i, j + len(guest), len(docs))
        named = np.unique(np.concatenate([i, j + len(guest)]))
        return pd.DataFrame({"doc": docs[named], "links": links[named].astype("int64"), "root": docs[root[named]]})
    return link


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98, recall: float = 0.99) -> DataFrame:
    """Links and components of vectors of one label whose cosine is at least ``cosine``.

    Returns (id, n_links, component): the number of vectors linked with this one and the
    smallest id reachable by links. Every link stated is right; at least ``recall`` of links
    are expected to be found. Vectors that are null, zero, or hold null or non-finite
    components, and rows without a label, link with nothing. Copies are compared once and count
    as linked. Ids are whole numbers, rows with a null id are left out, and vectors have one
    length. An empty table gives an empty table.
    """
    vector = F.col(vector_col)
    rows = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"),
        F.when(usable(vector) & F.col(label_col).isNotNull(), F.xxhash64(vector)).alias("f"),
        F.xxhash64(F.lit(1), vector).alias("g"))
    classes = stored(rows.where("f is not null").groupBy("label", "f", "g").agg(
        F.min("doc").alias("doc"), F.count("*").alias("n"), F.min_by("vector", "doc").alias("vector")), "classes")
    sample = classes.orderBy(F.xxhash64("doc"), "label").limit(SAMPLE).select("vector").toPandas()
    count = classes.count()
    members = rows.join(classes.select("label", "f", "g", "n", F.col("doc").alias("first")), ["label", "f", "g"], "left")
    if count < 2:
        return members.select("doc", F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_links"),
                              F.coalesce("first", "doc").alias("component"))
    index = MultiIndex(unit(matrix(sample.vector)), min(256, max(4, round(count ** 0.25))), cosine, recall)
    kind = classes.schema["vector"].dataType.simpleString()
    placed = stored(classes.select("doc", "label", "n", "vector").mapInPandas(
        _placed(index), f"doc long, label string, n long, vector {kind}, home long, visits array<long>"), "placed")
    home = placed.select("*", F.lit(False).alias("guest"), F.col("home").alias("cell"))
    guests = placed.select("*", F.lit(True).alias("guest"), F.explode("visits").alias("cell"))
    every = home.unionByName(guests)
    # a crowded cell is compared in blocks, each of a bounded number of rows
    crowd = every.groupBy("label", "cell").agg(
        F.ceil(F.count_if("guest") / BLOCK).alias("guests"), F.ceil(F.count_if(~F.col("guest")) / BLOCK).alias("homes"))
    own, across = (F.when(F.col("guest"), F.col(a)).otherwise(F.col(b)) for a, b in (("guests", "homes"), ("homes", "guests")))
    dealt = (every.join(crowd.where("guests > 0 and homes > 0"), ["label", "cell"])
             .withColumn("block", F.pmod(F.xxhash64("doc"), own))
             .withColumn("peer", F.explode(F.sequence(F.lit(0), across - 1)))
             .withColumn("i", F.when(F.col("guest"), F.col("block")).otherwise(F.col("peer")))
             .withColumn("j", F.when(F.col("guest"), F.col("peer")).otherwise(F.col("block"))))
    found = stored(dealt.select("label", "cell", "i", "j", "guest", "doc", "n", "vector", "home", "visits")
                   .groupBy("label", "cell", "i", "j")
                   .applyInPandas(_linked(cosine), "doc long, links long, root long"), "found")
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    named = members.join(links.withColumnRenamed("doc", "first"), "first", "left") \
        .join(components(found.select("doc", "root")).withColumnRenamed("node", "first"), "first", "left")
    return named.select("doc", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).alias("n_links"),
                        F.coalesce("component", "first", "doc").alias("component"))
