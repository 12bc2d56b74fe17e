"""Version resolution over append-only staging tables.

Every load appends rows; rows that share a natural key are versions of one
record. The current row of a key has the greatest ``version``, then the latest
``ingested_at``; any tie left goes to the row greatest in the remaining columns
in table order (NULL lowest, NaN above every number), which also collapses exact
repeats. The earliest row uses the mirror order.

Plan shape: rows are first dealt out by key, then sorted and limited to one per key
inside each shuffle partition, so only one shuffle and one sort of the table's rows
are paid. Without the explicit exchange Spark would also sort every input split before
it, to drop repeats early; repeats within a split are few, while a split of a well
compressed file holds many millions of rows, whose sort fills the task's memory and
spills. Keys are never filtered on non-key columns before the choice, so a superseded
row cannot come back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ORDER = ("version", "ingested_at")


def _ordering(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              newest: bool) -> list[Column]:
    rest = [c for c in df.columns if c not in keys and c not in order]
    cols = list(order) + rest
    if newest:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = DEFAULT_ORDER,
                   together: Sequence[Column] = (), mark: str | None = None) -> DataFrame:
    """Keep the whole current row of every key.

    ``together`` lists expressions of the key's columns. Rows equal in them then share a partition,
    so grouping the result by them, or by them and more, needs no further shuffle. With ``mark`` the
    other rows stay too, and the column of that name tells which are current.
    """
    w = Window.partitionBy(*together, *keys).orderBy(*_ordering(df, keys, order, newest=True))
    ranked = df.repartition(*(together or keys)).withColumn("_rn", F.row_number().over(w))
    if mark:
        return ranked.withColumn(mark, F.col("_rn") == 1).drop("_rn")
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def earliest_per_key(df: DataFrame, keys: Sequence[str],
                     order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Keep the whole first row of every key (mirror order of ``latest_per_key``)."""
    w = Window.partitionBy(*keys).orderBy(*_ordering(df, keys, order, newest=False))
    return (df.repartition(*keys).withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def first_and_latest(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
                     order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per key: number of distinct versions plus the first and the current row.

    One aggregation over one exchange: ``min``/``max`` of a struct whose leading
    fields are the ordering columns pick the first and the current row (struct
    ordering puts NULL lowest and NaN highest, as the version rules require).
    Returns ``keys``, ``versions`` and structs ``first`` and ``current`` holding
    ``fields``.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    packed = F.struct(*[F.col(c) for c in ordered])
    agg = (df.groupBy(*keys)
             .agg(F.size(F.collect_set("version")).alias("versions"),
                  F.min(packed).alias("_first"),
                  F.max(packed).alias("_current")))
    return agg.select(
        *keys, "versions",
        F.struct(*[F.col(f"_first.{f}").alias(f) for f in fields]).alias("first"),
        F.struct(*[F.col(f"_current.{f}").alias(f) for f in fields]).alias("current"),
    )


def dedup_rows(df: DataFrame, key: Sequence[str] | None) -> DataFrame:
    """Deduplicate on a chosen key (current row wins) or, with no key, on whole rows."""
    if not key:
        return df.dropDuplicates()
    if "version" in df.columns:
        return latest_per_key(df, key)
    return latest_per_key(df, key, order=())
