"""History of a source table from its successive full snapshots, deletions included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.sources.sinks import PARTITION_COL, finish_write, in_partitions, read_stored, replace_partitions, \
    table_exists

#: Partition of rows that the last snapshot still held; others lie in the month in which they ended.
OPEN = 0


def record_snapshot(spark: SparkSession, path: str, snapshot: DataFrame, day: dt.date, keys: list[str]) -> None:
    """Bring the history at ``path`` up to a full snapshot taken on ``day``.

    The history holds each key's values from ``valid_from`` until ``valid_to``, with NULL for what still
    holds. ``end_reason`` says whether the row then ``changed`` or was ``deleted``. A key that returns
    opens a new row. Snapshots come in the order of their days, with one row per key; recording one
    twice changes nothing. Only open rows are read and rewritten, and a month's ended ones.
    """
    finish_write(spark, path)
    values = [c for c in snapshot.columns if c not in keys]
    new, month = snapshot.select(*keys, F.struct(*values).alias("new")), day.year * 100 + day.month
    if stored := table_exists(spark, path):
        history = read_stored(spark, path)
        old = history.where(in_partitions([OPEN])).select(*keys, "valid_from", F.struct(*values).alias("old"))
    else:
        old = new.limit(0).select(*keys, F.lit(None).cast("date").alias("valid_from"), F.col("new").alias("old"))
    held, begun = F.col("old").eqNullSafe(F.col("new")), F.lit(day).cast("date")
    row = lambda since, until, reason, what: F.struct(
        since.alias("valid_from"), until.cast("date").alias("valid_to"), reason.cast("string").alias("end_reason"),
        what.alias("values"))
    ended = F.when(F.col("old").isNotNull() & ~held, row(
        F.col("valid_from"), begun, F.when(F.col("new").isNull(), "deleted").otherwise("changed"), F.col("old")))
    open_ = F.when(F.col("new").isNotNull(), row(
        F.when(held, F.col("valid_from")).otherwise(begun), F.lit(None), F.lit(None),
        F.when(held, F.col("old")).otherwise(F.col("new"))))
    rows = old.join(new, keys, "full_outer").select(*keys, F.explode(F.array(ended, open_)).alias("row")) \
        .where(F.col("row").isNotNull()).select(*keys, "row.valid_from", "row.valid_to", "row.end_reason", "row.values.*")
    if stored:  # rows that ended earlier in this month share its partition
        rows = rows.unionByName(history.where(in_partitions([month])).drop(PARTITION_COL))
    part = F.coalesce(F.year("valid_to") * 100 + F.month("valid_to"), F.lit(OPEN)).cast("int")
    replace_partitions(spark, path, [*keys, "valid_from"], part, rows, [OPEN, month])
