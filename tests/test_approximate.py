"""Sketch-based aggregates against their exact forms on the whole test tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarrylake.functions.scalar import month_key
from quarrylake.plans import approximate as AP
from quarrylake.plans import warehouse_queries as W
from quarrylake.plans.models import sensor_day


def test_active_machines_within_five_percent(spark, sf001):
    approx = AP.approx_daily_active_machines(spark, sf001)
    cur = W.current_equipment_sensors(spark, sf001)
    exact = (cur.where(F.col("status") == "active")
             .groupBy(sensor_day().alias("date"))
             .agg(F.count_distinct("equipment_id").alias("exact")))
    joined = exact.join(approx, "date", "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("active_machines").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("active_machines") - F.col("exact"))
                                / F.col("exact")).alias("w")).first()["w"]
    assert worst <= 0.05


def test_fuel_quantiles_are_readings_with_ranks_near_the_target(spark, sf001):
    approx = AP.approx_fuel_quantiles(spark, sf001)
    cur = W.current_equipment_sensors(spark, sf001)
    fuel = F.col("fuel_consumption")
    rows = cur.where(fuel.isNotNull() & ~F.isnan(fuel)).select(
        "equipment_id", month_key(sensor_day()).alias("month"), fuel.alias("v"))
    group = Window.partitionBy("equipment_id", "month")
    ranked = (rows.withColumn("n", F.count(F.lit(1)).over(group))
                  .withColumn("lo", F.rank().over(group.orderBy("v")))
                  .withColumn("hi", F.count(F.lit(1)).over(
                      group.orderBy("v").rangeBetween(Window.unboundedPreceding, 0))))
    counts = rows.groupBy("equipment_id", "month").count()
    assert approx.join(counts, ["equipment_id", "month"]).where("readings <> count").count() == 0
    assert approx.count() == counts.count()
    for col, q in (("fuel_p50", 0.5), ("fuel_p90", 0.9)):
        picked = approx.select("equipment_id", "month", F.col(col).alias("v"))
        hit = picked.join(ranked, ["equipment_id", "month", "v"], "left")
        # the picked value must be a reading whose rank span comes within 1% of n of q*n
        ok = hit.where(F.col("n").isNotNull()
                       & (F.col("lo") - 1 <= F.lit(q) * F.col("n") + 0.01 * F.col("n"))
                       & (F.col("hi") >= F.lit(q) * F.col("n") - 0.01 * F.col("n")))
        assert ok.select("equipment_id", "month").distinct().count() == picked.count(), col
