"""Reading staging tables and published models from a warehouse folder.

A warehouse folder holds one Parquet dataset per table (``<root>/<name>.parquet``
or ``<root>/<name>``). Reads are lazy: projections and filters written after the
read reach the Parquet scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarrylake.schemas import STAGING_SCHEMAS
from quarrylake.sources.sinks import pending_writes


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``, for reading and for writing.

    That is ``<root>/<name>.parquet``, unless a local root already holds the table
    without the suffix.
    """
    plain, with_suffix = (os.path.join(root, n) for n in (name, f"{name}.parquet"))
    return plain if os.path.exists(plain) and not os.path.exists(with_suffix) else with_suffix


def read_settled(spark: SparkSession, path: str) -> DataFrame:
    """An unpartitioned table; while its files are being replaced, its new content."""
    for write in pending_writes(spark, path):
        path = write["copy"]
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a named table, whole or by column.

    Known staging tables are read with their declared schema, so a file whose
    columns drift from it fails at read time instead of producing wrong rows.
    """
    path = table_path(root, name)
    schema = STAGING_SCHEMAS.get(name)
    df = read_settled(spark, path)
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} at {path} lacks columns {missing}")
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if columns is not None:
        df = df.select(*columns)
    return df


class Warehouse:
    """Named tables under one root folder (staging tables and models alike)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
