"""Minimal keys of a table, found in its rows alone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.session import cut_lineage

#: Size of the sketches whose counts rule column sets out (under 2% error), and the share of rows below which they do.
LG_K, TOO_FEW = 12, 0.9
#: Repeated values of a column set whose rows are compared at once.
COMPARED = 100


def minimal_keys(table: DataFrame) -> list[list[str]]:
    """All smallest column sets in which no two different rows agree, in the table's column order.

    NULL equals NULL, NaN equals NaN, and text is compared exactly. Sets are tried by size, without those
    that hold a key already. One pass estimates the distinct values of all sets of a size; sets with
    clearly too few are out, the others are proved by counting their values. Where that finds two rows that agree, no set
    of columns in which these two agree is tried again. A table with fewer than two different rows has
    no key. The number of sets doubles with each column, so leave payload columns out.
    """
    return keys_of_distinct(cut_lineage(table.distinct()))


def agreeing_rows(rows: DataFrame, own: Sequence[str]) -> list[set[str]]:
    """Column sets in which two different rows agree that agree in ``own``; none if ``own`` is a key.

    ``rows`` are different from each other. Only a hash of each row's values is shuffled. Equal values have equal
    hashes, so values are compared just for hashes that come twice.
    """
    columns = [F.col(c) for c in rows.columns]

    def pairs(some: DataFrame) -> list[set[str]]:
        two = some.groupBy(*own).agg(F.min(F.struct(*columns)).alias("_a"), F.max(F.struct(*columns)).alias("_b")) \
            .where(~F.col("_a").eqNullSafe(F.col("_b")))
        same = two.select(*[F.col("_a")[c].eqNullSafe(F.col("_b")[c]).alias(c) for c in rows.columns]).limit(COMPARED)
        return [{c for c in rows.columns if row[c]} for row in same.distinct().collect()]

    repeated = rows.groupBy(value_hash(own).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("_hash").head(COMPARED)
    if not repeated:
        return []
    found = pairs(rows.where(value_hash(own).isin([row[0] for row in repeated])))
    # different values with one hash are no agreement; there may be more hashes than were compared
    return found if found or len(repeated) < COMPARED else pairs(rows)


def value_hash(columns: Sequence[str]) -> Column:
    """Hash of a row's values; a plain one skips NULLs, so their places are hashed too."""
    return F.xxhash64(*[F.col(c).isNull() for c in columns], *[F.col(c) for c in columns])


def keys_of_distinct(rows: DataFrame) -> list[list[str]]:
    """:func:`minimal_keys` of stored rows that are different from each other."""
    count, keys, agreeing = rows.count(), [], []
    if count < 2:
        return []
    for size in range(1, len(rows.columns) + 1):
        sets = [c for c in combinations(rows.columns, size)
                if not any(set(k) <= set(c) for k in keys) and not any(set(c) <= a for a in agreeing)]
        if not sets:
            continue
        seen = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(value_hash(c), LG_K)).alias(str(i)) for i, c in enumerate(sets)]).first()
        for own, distinct in zip(sets, seen):
            if distinct < TOO_FEW * count or any(set(own) <= a for a in agreeing):
                continue
            if same := agreeing_rows(rows, own):
                agreeing += same
            else:
                keys.append(list(own))
    return keys


def find_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and minimal key: ``key_columns`` joined by commas, and whether one holds a NULL."""
    found = []
    for name, table in tables.items():
        rows = cut_lineage(table.distinct())
        if keys := keys_of_distinct(rows):
            nulls = rows.agg(*[F.max(F.col(c).isNull()).alias(c) for c in rows.columns]).first()
            found += [(name, ",".join(key), any(nulls[c] for c in key)) for key in keys]
    return spark.createDataFrame(found, "table_name string, key_columns string, has_nulls boolean")
