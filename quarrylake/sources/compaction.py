"""Compaction: staging tables cut down to the current row of every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarrylake.operators.dedup import latest_per_key
from quarrylake.schemas import NATURAL_KEYS
from quarrylake.sources.sinks import finish_write, replace_staging
from quarrylake.sources.tables import table_path

#: Tables that grow by a whole snapshot or a correction with every load.
COMPACTED = ("mines", "production_logs", "equipment_sensors", "weather", "equipment_assignments")


def compact_staging(spark: SparkSession, staging: str, tables: Sequence[str] = COMPACTED) -> DataFrame:
    """Rewrite each table with only its current rows; return its rows before and after.

    Views and models built from the tables stay the same; audits of older versions lose them. A
    compaction that stopped while it replaced files is completed by the next one, or by the next
    load into that table.
    """
    counts = []
    for table in tables:
        path = table_path(staging, table)
        finish_write(spark, path)
        staged = spark.read.parquet(path)
        before = staged.count()
        replace_staging(spark, latest_per_key(staged, NATURAL_KEYS[table]), path)
        counts.append((table, before, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")
