"""Joins, gap filling, gap detection, last-known values and labelled unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def enrich_dimension(fact: DataFrame, dim: DataFrame, key: str | Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """Left join dimension columns onto facts, keeping facts with no dimension row.

    ``dim`` must be unique on ``key`` (a current-state view is); the join then
    never repeats a fact. Join strategy is left to AQE: a dimension that turns
    out small at run time is broadcast, a large one is sort-merge joined with
    skewed partitions split.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return fact.join(dim.select(*keys, *columns), keys, "left")


def align_on_spine(spine: DataFrame, key: str | Sequence[str], *others: DataFrame) -> DataFrame:
    """Attach each frame's columns to every spine row; unmatched columns are NULL."""
    out = spine
    for other in others:
        out = out.join(other, key, "left")
    return out


def missing_keys(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has no row in ``right`` (a true anti join)."""
    keys = [key] if isinstance(key, str) else list(key)
    return left.join(right.select(*keys).distinct(), keys, "left_anti")


def forward_fill(df: DataFrame, partition: Sequence[str], order: str, col: str,
                 out: str | None = None) -> DataFrame:
    """Replace a NULL by the partition's latest earlier non-NULL value; add no rows.

    Gaps of any length are filled; leading NULLs stay NULL. The window is over
    one row per partition key and day, so a partition holds at most one row per
    calendar day whatever the raw volume behind it.
    """
    w = (Window.partitionBy(*partition).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(out or col, F.coalesce(F.col(col), F.last(col, ignorenulls=True).over(w)))


def date_gaps(df: DataFrame, date_col: str, partition: Sequence[str] = (),
              unique: bool = False) -> DataFrame:
    """Maximal runs of missing days strictly between each partition's first and last date.

    Returns ``partition..., gap_start, gap_end, days``. Each input row is compared
    with the partition's previous date (``lag``), so a gap is found from its two
    neighbours alone. With ``unique`` the input is already one row per partition
    and date, and the deduplicating shuffle is skipped.
    """
    dates = df.select(*partition, date_col).where(F.col(date_col).isNotNull())
    if not unique:
        dates = dates.distinct()
    w = Window.partitionBy(*partition).orderBy(date_col) if partition else Window.orderBy(date_col)
    prev = F.lag(date_col).over(w)
    with_prev = dates.withColumn("_prev", prev)
    gaps = with_prev.where(F.datediff(F.col(date_col), F.col("_prev")) > 1)
    return gaps.select(
        *partition,
        F.date_add(F.col("_prev"), 1).alias("gap_start"),
        F.date_sub(F.col(date_col), 1).alias("gap_end"),
        (F.datediff(F.col(date_col), F.col("_prev")) - 1).cast("int").alias("days"),
    )


def last_known_value(df: DataFrame, series: Sequence[str], ds: str, col: str) -> DataFrame:
    """Per series, the latest ``ds`` whose ``col`` is known, and that value.

    ``max_by`` over the date of known rows is an ordinary aggregate (partial
    before the exchange), never a sort of the whole series.
    """
    known = F.when(F.col(col).isNotNull(), F.col(ds))
    agg = [F.max(known).alias("last_ds"), F.max_by(F.col(col), known).alias(col)]
    if series:
        return df.groupBy(*series).agg(*agg)
    return df.agg(*agg)


def tail_rows(df: DataFrame, series: Sequence[str], ds: str, n: int) -> DataFrame:
    """The last ``n`` rows of each series by ``ds``."""
    w = Window.partitionBy(*series).orderBy(F.col(ds).desc()) if series \
        else Window.orderBy(F.col(ds).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def labelled_union(frames: Sequence[tuple[str, DataFrame]], label_col: str = "label") -> DataFrame:
    """Stack frames by column name, labelling each; absent columns become NULL."""
    out = None
    for label, frame in frames:
        frame = frame.withColumn(label_col, F.lit(label))
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    return out
