"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrylake.llm.storage import stored


def _least(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))


def _step(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = _least(both, "a", "b").select("node", F.least("node", "least").alias("least"))
    large = (both.where("b > a").join(centre, F.col("a") == F.col("node"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    lowest = _least(large, "a", "b")
    small = (large.join(lowest, F.col("a") == F.col("node")).where("b <> least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return small.unionByName(lowest.select(F.col("node").alias("a"), F.col("least").alias("b"))) \
        .distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that a link names.

    ``links`` has two columns of one orderable type; direction, repeats and self links do not
    matter, and links with a null end are ignored. Returns (node, component). Each step is
    written to the shared folder; the steps grow with the logarithm of the longest chain. A
    node with very many links only meets partial aggregates and joins that Spark can split.
    """
    one, two = [F.col(c) for c in links.columns[:2]]
    now = stored(links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
                 .where(one.isNotNull() & two.isNotNull() & (one != two)).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before, now = mark, stored(_step(now), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
