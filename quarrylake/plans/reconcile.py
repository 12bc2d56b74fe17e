"""Where every staged row went: an account of the refreshed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.plans.models import ModelSet, sensor_day
from quarrylake.session import RunContext


def account(table: str, staged: DataFrame, current: DataFrame, weather_days: DataFrame) -> DataFrame:
    """One row for ``table``: its staged rows by what became of them.

    ``current`` holds the ``date`` of each current row. Rows are counted by day before the days
    are looked up, so the join sees one row a day.
    """
    by_day = current.groupBy("date").count().join(weather_days.withColumn("known", F.lit(True)), "date", "left")
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    found = by_day.agg(
        F.lit(0).cast("long").alias("staged_rows"),
        rows(F.col("date").isNull()).alias("undated_rows"),
        rows(F.col("date").isNotNull() & F.col("known").isNull()).alias("without_weather_rows"),
        rows(F.col("known")).alias("in_gold_rows"))
    total = staged.agg(F.count(F.lit(1)).alias("staged_rows"))
    counts = ["staged_rows", "undated_rows", "without_weather_rows", "in_gold_rows"]
    both = total.unionByName(found, allowMissingColumns=True).agg(*[F.sum(c).alias(c) for c in counts])
    superseded = F.col("staged_rows") - F.col("undated_rows") - F.col("without_weather_rows") - F.col("in_gold_rows")
    return both.select(F.lit(table).alias("table_name"), "staged_rows", superseded.alias("superseded_rows"), *counts[1:])


def reconcile_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per staging table: rows superseded, without a readable day, without weather, and in the daily table."""
    m = ModelSet(spark, root, RunContext.at())
    days = m.current_weather.select(F.try_to_date(F.substring("time", 1, 10)).alias("date"))
    weather_days = days.where(F.col("date").isNotNull()).distinct()
    current = {
        "production_logs": m.current_production_logs.select("date"),
        "equipment_sensors": m.current_equipment_sensors.select(sensor_day().alias("date")),
        "weather": days,
    }
    return reduce(DataFrame.unionByName,
                  [account(name, m.staging(name), rows, weather_days) for name, rows in current.items()])
