"""Approximate aggregates over current sensor readings.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary) that aggregate partially before the shuffle, so a machine that sends a
large share of all readings is summarised in every task instead of being
gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.functions.scalar import month_key
from quarrylake.plans.models import ACTIVE_STATUS, ModelSet, sensor_day
from quarrylake.session import RunContext

#: Relative standard deviation of the distinct-count sketch (well inside 5% error).
DISTINCT_RSD = 0.01
#: Quantile sketch accuracy: rank error at most n / accuracy, ten times inside the
#: 1% of n the report allows, while keeping each group's summary small.
QUANTILE_ACCURACY = 1_000


def approx_daily_active_machines(spark: SparkSession, root: str) -> DataFrame:
    """Per day: estimated distinct machines with at least one exactly-'active' reading."""
    cur = ModelSet(spark, root, RunContext.at()).current_equipment_sensors
    active = cur.where(F.col("status") == F.lit(ACTIVE_STATUS)).select(
        sensor_day().alias("date"), "equipment_id").where(F.col("date").isNotNull())
    return (active.groupBy("date")
                  .agg(F.approx_count_distinct("equipment_id", rsd=DISTINCT_RSD)
                       .cast("double").alias("active_machines")))


def approx_fuel_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and month: reading count, approximate median and 90th percentile of fuel."""
    cur = ModelSet(spark, root, RunContext.at()).current_equipment_sensors
    fuel = F.col("fuel_consumption")
    rows = cur.where(fuel.isNotNull() & ~F.isnan(fuel)).select(
        "equipment_id", month_key(sensor_day()).alias("month"), "fuel_consumption")
    q = F.percentile_approx("fuel_consumption", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = (rows.where(F.col("month").isNotNull())
               .groupBy("equipment_id", "month")
               .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")))
    return agg.select("equipment_id", "month", "readings",
                      F.col("_q")[0].alias("fuel_p50"), F.col("_q")[1].alias("fuel_p90"))
