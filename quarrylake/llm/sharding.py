"""Uniform shuffle of a table into shards of exact sizes.

The number of rows that each part of the input sends to each place is drawn first, from the
multivariate hypergeometric law that a uniform shuffle follows. Then every part permutes its
rows and deals them out by those counts, and every place permutes what it received. Sizes and
offsets of all places are known before any row moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrylake.llm.storage import boxed, quoted, unboxed

#: Bounds of the number of parts of the input and of places, and the rows that each should hold.
FEWEST, MOST, ROWS = 64, 1024, 50_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good ones among ``drawn`` of ``good + bad``, for any sizes, by inversion.

    Only values within 14 standard deviations of the mean are weighed; the rest together are
    less likely than a double can tell from nothing.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    share = good / (good + bad)
    mean, reach = drawn * share, 14 * (drawn * share * (1 - share)) ** 0.5 + 14
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    odds = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(odds)])
    total = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def even_sizes(rows: int, among: int) -> list[int]:
    """Sizes that sum to ``rows`` and are at most one apart."""
    return [rows // among + (i < rows % among) for i in range(among)]


def communication_matrix(sent: list[int], received: list[int], seed: int) -> np.ndarray:
    """Rows that each part sends to each place, drawn as a uniform shuffle would."""
    rng, free = np.random.default_rng(seed), list(received)
    matrix = np.zeros((len(sent), len(received)), dtype=np.int64)
    for i, left in enumerate(sent):
        others = sum(free)
        for j, room in enumerate(free):
            others -= room
            matrix[i, j] = n = hypergeometric(rng, room, others, left) if left else 0
            free[j] -= n
            left -= n
    return matrix


def shard_rows(docs: DataFrame, id_col: str = "doc_id", shards: int = 16, seed: int = 0) -> DataFrame:
    """All rows with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Every assignment of rows to slots is as likely as any other, and shard sizes are at most
    one apart. Null ids and repeated rows are rows like any other; an empty table gives an
    empty table. Reruns over the same rows agree, however they are partitioned. The driver
    holds only the matrix of counts, at most ``MOST`` by ``MOST`` numbers.
    """
    named = [F.col("row")[c] for c in (id_col,)]
    rows = boxed(docs, content=F.xxhash64(*map(quoted, docs.columns)))
    count = docs.count()
    parts = min(MOST, max(FEWEST, count // ROWS))
    pieces = min(max(1, MOST // shards), max(FEWEST // shards, count // shards // ROWS, 1))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), *named, "content"), F.lit(parts)).cast("int"))
    sent = dict(rows.groupBy("part").count().collect())
    sizes = [n for whole in even_sizes(count, shards) for n in even_sizes(whole, pieces)]
    matrix = communication_matrix([sent.get(i, 0) for i in range(parts)], sizes, seed)
    # last rank of each place within its part, counted on over all parts
    ends, begins = np.cumsum(matrix.ravel()), np.concatenate([[0], np.cumsum(matrix.sum(axis=1))])

    @F.pandas_udf("int")
    def place_of(part: pd.Series, rank: pd.Series) -> pd.Series:
        at = begins[part.to_numpy()] + rank.to_numpy()
        return pd.Series(np.searchsorted(ends, at, side="right") % len(sizes), dtype="int32")

    offsets = F.array(*[F.lit(int(sum(sizes[j - j % pieces:j]))) for j in range(len(sizes))])
    shuffled = lambda by, salt: Window.partitionBy(by).orderBy(
        F.xxhash64(F.lit(seed + salt), *named, "content"), "content")
    dealt = rows.withColumn("rank", F.row_number().over(shuffled("part", 1)) - 1) \
        .withColumn("place", place_of("part", "rank"))
    settled = dealt.withColumn("rank", F.row_number().over(shuffled("place", 2)) - 1)
    return unboxed(settled, shard=F.floor(F.col("place") / pieces).cast("int"),
                   slot=(F.element_at(offsets, F.col("place") + 1) + F.col("rank")).cast("long"))
