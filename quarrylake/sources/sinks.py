"""Writers: versioned staging appends, keyed upserts, full replaces and views.

Tables are Parquet folders. Keyed models are partitioned by a coarse calendar
column derived from their key (month of a date key, year of a month key), so an
upsert rewrites only the partitions its new rows touch, through Spark's dynamic
partition overwrite. Failures raise; nothing is swallowed.

A stored table has one writer at a time. New content is first written in full to the
shared checkpoint folder and noted beside the table; only then are the table's files
replaced. Until they are, readers take the new content from that copy, and the table's next
write completes a replacement that stopped halfway (:func:`finish_write`). So a read that
starts at any moment finds the old or the new table whole. One that was already running when
its files were replaced fails and can be repeated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quarrylake.session import shared_checkpoint_dir

PARTITION_COL = "part"
#: How stored tables and the copies from which they are replaced are compressed: each of their
#: rows is written twice, and readings take a quarter less than with Parquet's default.
COMPRESSION = "zstd"
#: Hidden folder beside a stored table's data holding its schema, so a table whose
#: result was empty (a partitioned write of no rows leaves no data files) can
#: still be read. Spark's file listing skips names starting with "_".
SCHEMA_DIR = "_schema"
#: Folder name that Spark gives the partition of rows without a partition value.
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: A write whose new content is complete: its copy, the table's schema and sort keys, and the
#: partition folders left without rows (null: the write replaces the whole table).
PENDING_WRITE = "copy string, schema string, keys array<string>, emptied array<string>"


class SchemaDriftError(ValueError):
    """Raised when rows to append do not match the stored table's columns and types."""


def _schema_of(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/{SCHEMA_DIR}").schema
    except AnalysisException:
        return None


def table_exists(spark: SparkSession, path: str) -> bool:
    if _schema_of(spark, path) is not None or pending_writes(spark, path):
        return True
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with its partition column, empty tables included."""
    for write in pending_writes(spark, path):
        return _with_pending(spark, path, write)
    schema = _schema_of(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _record_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(
        f"{path.rstrip('/')}/{SCHEMA_DIR}")


_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def widens(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` is stored exactly as ``dst``."""
    if src == dst:
        return True
    if type(src) in _INTEGRAL_DIGITS:
        if type(dst) in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[type(dst)] >= _INTEGRAL_DIGITS[type(src)]
        if isinstance(dst, T.DecimalType):
            return dst.precision - dst.scale >= _INTEGRAL_DIGITS[type(src)]
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    return False


def _check_schema(incoming: T.StructType, stored: T.StructType, table: str) -> None:
    """Same column names; each incoming type equal to or safely widened into the stored one."""
    want = {f.name: f.dataType for f in stored.fields}
    got = {f.name: f.dataType for f in incoming.fields}
    if set(want) != set(got):
        raise SchemaDriftError(
            f"{table}: columns {sorted(got)} do not match stored {sorted(want)}")
    wrong = [n for n in want if not widens(got[n], want[n])]
    if wrong:
        detail = [(n, got[n].simpleString(), want[n].simpleString()) for n in wrong]
        raise SchemaDriftError(f"{table}: types drift for {detail}")


def append_staging(spark: SparkSession, df: DataFrame, path: str, table: str,
                   schema: T.StructType | None = None, version: int | None = None) -> int:
    """Append rows to a versioned staging table by column name; return rows appended.

    The table is created when absent. Incoming columns must match the stored
    table (or ``schema`` for a new one) exactly, else :class:`SchemaDriftError`.
    With ``version`` given, rows that the table already holds for that version are
    left out, so rerunning a load stages each of its rows once, also after a load
    that stopped part-way, while another load of the same second lands in full.
    """
    finish_write(spark, path)
    exists = table_exists(spark, path)
    target = spark.read.parquet(path).schema if exists else (schema or df.schema)
    _check_schema(df.schema, target, table)
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    if exists and version is not None:
        staged = spark.read.parquet(path).where(F.col("version") == F.lit(version))
        if not staged.isEmpty():
            rows = rows.exceptAll(staged.select(*rows.columns))
    appended = Observation()
    rows.observe(appended, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return appended.get["rows"]


def replace_staging(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Make ``df`` the whole content of a staging table, which stays as it is until ``df`` is computed."""
    copy = _scratch(spark, "staging-write")
    df.write.parquet(copy, compression=COMPRESSION)
    _note_pending(spark, path, [(copy, df.schema.json(), [], None)])
    finish_write(spark, path)


def partition_expr(key_col: str, kind: str) -> Column:
    """Partition value of a key: month (yyyymm) of a date key, year of a yyyymm key."""
    if kind == "date":
        return (F.year(key_col) * 100 + F.month(key_col)).cast("int")
    if kind == "month":
        return (F.col(key_col) / 100).cast("int")
    raise ValueError(f"unknown partition kind {kind}")


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], partition: Column) -> None:
    """Write a new folder partitioned by ``partition``, each as files of successive key ranges.

    Rows are dealt out by ranges of partition and key, so a partition with a large
    share of all rows is written by many tasks.
    """
    (df.withColumn(PARTITION_COL, partition)
       .repartitionByRange(PARTITION_COL, *keys)
       .sortWithinPartitions(PARTITION_COL, *keys)
       .write.partitionBy(PARTITION_COL).parquet(path, compression=COMPRESSION))


def in_partitions(values: Sequence) -> Column:
    """True for rows of the listed partitions; None lists that of keys without a calendar value."""
    known = F.col(PARTITION_COL).isin([v for v in values if v is not None])
    return known | F.col(PARTITION_COL).isNull() if None in values else known


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}-pending"


def _note_pending(spark: SparkSession, path: str, writes: list[tuple]) -> None:
    spark.createDataFrame(writes, PENDING_WRITE).coalesce(1) \
        .write.mode("overwrite").parquet(_pending(path))


def pending_writes(spark: SparkSession, path: str) -> list[Row]:
    """The table's last write, if its files aren't all replaced yet."""
    try:
        return spark.read.schema(PENDING_WRITE).parquet(_pending(path)).collect()
    except AnalysisException:  # nothing was ever written here
        return []


def _with_pending(spark: SparkSession, path: str, write: Row) -> DataFrame:
    """The table as it is once ``write`` has replaced its files; only files that it leaves alone are read."""
    schema = T.StructType.fromJson(json.loads(write["schema"]))
    new = spark.read.schema(schema).parquet(write["copy"])
    if write["emptied"] is None:
        return new
    emptied = [folder.partition("=")[2] for folder in write["emptied"]]
    replaced = partition_values(new) + [None if v == NO_PARTITION else int(v) for v in emptied]
    kept = spark.read.schema(schema).parquet(path).where(~F.coalesce(in_partitions(replaced), F.lit(False)))
    return kept.unionByName(new)


def finish_write(spark: SparkSession, path: str) -> None:
    """Complete the table's last write if it stopped while replacing files.

    Only the table's writer may call this. Repeating a write that had replaced all or some of
    its files gives the same table.
    """
    for write in pending_writes(spark, path):
        _replace_files(spark, path, write["copy"], T.StructType.fromJson(json.loads(write["schema"])),
                       write["keys"], write["emptied"])
        _note_pending(spark, path, [])


def _replace_files(spark: SparkSession, path: str, copy: str, schema: T.StructType, keys: list[str],
                   emptied: list[str] | None) -> None:
    """Replace the partitions that ``copy`` holds and empty those listed; the whole table if None."""
    if PARTITION_COL not in schema.names:  # a staging table
        spark.read.schema(schema).parquet(copy).write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return
    overwrite = "static" if emptied is None else "dynamic"
    (spark.read.schema(schema).parquet(copy)
          .sortWithinPartitions(PARTITION_COL, *keys)
          .write.mode("overwrite").option("partitionOverwriteMode", overwrite)
          .partitionBy(PARTITION_COL).parquet(path, compression=COMPRESSION))
    columns = T.StructType([f for f in schema.fields if f.name != PARTITION_COL])
    for folder in emptied or []:
        # a partitioned write leaves partitions without new rows alone
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    _record_schema(spark, schema, path)


def _write_safely(df: DataFrame, path: str, keys: Sequence[str], partition: Column,
                  touched: Sequence | None = None) -> None:
    """Make ``df`` the content of the ``touched`` partitions, or of the whole table if None."""
    copy = _scratch(df.sparkSession, "table-write")
    write_sorted(df, copy, keys, partition)
    put_in_place(df.sparkSession, path, keys, copy, df.withColumn(PARTITION_COL, partition).schema, touched)


def put_in_place(spark: SparkSession, path: str, keys: Sequence[str], copy: str, schema: T.StructType,
                 touched: Sequence | None = None) -> None:
    """Make the rows in the folder ``copy`` the content of the ``touched`` partitions, or of the whole table if None.

    ``copy`` is partitioned like the table and must stay as it is.
    """
    emptied = None
    if touched is not None:
        filled = partition_values(spark.read.schema(schema).parquet(copy))
        emptied = [f"{PARTITION_COL}={NO_PARTITION if v is None else v}" for v in set(touched) - set(filled)]
    _note_pending(spark, path, [(copy, schema.json(), list(keys), emptied)])
    finish_write(spark, path)


def replace_partitions(spark: SparkSession, path: str, keys: Sequence[str], part: Column, rows: DataFrame,
                       touched: Sequence) -> None:
    """Make ``rows`` the content of the ``touched`` partitions, in which all of them lie.

    ``rows`` are computed once and written as they are dealt out, without a further shuffle.
    """
    copy, rows = _scratch(spark, "table-write"), rows.withColumn(PARTITION_COL, part)
    rows.sortWithinPartitions(PARTITION_COL, *keys).write.partitionBy(PARTITION_COL).parquet(copy, compression=COMPRESSION)
    put_in_place(spark, path, keys, copy, rows.schema, touched if table_exists(spark, path) else None)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """A stored model without its partition column."""
    df = read_stored(spark, path)
    return df.drop(PARTITION_COL) if PARTITION_COL in df.columns else df


def _scratch(spark: SparkSession, label: str) -> str:
    base = shared_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def replace_table(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
                  key_col: str, kind: str) -> None:
    """Rebuild a table in full (every partition replaced, stale ones removed).

    The old table stays as it is until ``df`` is computed.
    """
    _write_safely(df, path, keys, partition_expr(key_col, kind))


def upsert_by_key(spark: SparkSession, new: DataFrame, path: str, keys: Sequence[str],
                  key_col: str, kind: str) -> None:
    """Replace stored rows whose key ``new`` holds; keep every other stored row.

    ``new`` is computed once. The partition follows from the key (month of a date key,
    year of a month key), so only the partitions the new rows name are read and rewritten.
    """
    part = partition_expr(key_col, kind)
    copy = _scratch(spark, "upsert")
    new.write.parquet(copy)
    rows = spark.read.schema(new.schema).parquet(copy)
    replace_key_set(spark, path, keys, part, rows.select(*keys, part.alias(PARTITION_COL)), rows)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query as a named session view."""
    df.createOrReplaceTempView(name)
    return df


def partition_values(df: DataFrame) -> list:
    """Distinct partition values of ``df`` (one per touched month or key range)."""
    return [r[0] for r in df.select(PARTITION_COL).distinct().collect()]


def replace_key_set(spark: SparkSession, path: str, keys: Sequence[str], part: Column,
                    affected: DataFrame, rows: DataFrame) -> None:
    """Make the stored rows of the ``affected`` keys equal ``rows``; keep all others.

    ``affected`` holds key columns plus ``part`` (the partitions those keys were
    or are stored in); ``rows`` holds the new content of those keys (a key absent
    from ``rows`` is deleted). Both are read more than once, so pass stored rows.
    Only touched partitions are read and rewritten: their values are listed first
    and applied as a static partition filter.
    """
    finish_write(spark, path)
    if not table_exists(spark, path):
        _write_safely(rows, path, keys, part)
        return
    touched = partition_values(affected.select(PARTITION_COL)
                               .unionByName(rows.select(part.alias(PARTITION_COL))))
    if not touched:
        return
    kept = (read_stored(spark, path).where(in_partitions(touched))
            .join(affected.select(*keys), list(keys), "left_anti"))
    _write_safely(rows.unionByName(kept.select(*rows.columns)), path, keys, part, touched)
