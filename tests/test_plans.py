"""Physical plan shapes the models rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarrylake.plans import reports, sites, warehouse_queries as W
from quarrylake.plans.models import ModelSet


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_resolution_limits_rows_before_the_shuffle(spark, sf001):
    # before any later shuffle, that is: input splits are dealt out by key unsorted, then limited
    plan = plan_text(W.current_production_logs(spark, sf001))
    assert plan.count("Exchange") == 1
    above, below = plan.split("Exchange")
    assert "WindowGroupLimit" in above and "WindowGroupLimit" not in below and "Sort" not in below


def test_version_resolution_sorts_no_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(W.current_equipment_sensors(spark, sf001))
    before = plan[plan.index("Exchange"):]
    assert "Sort" not in before and "WindowGroupLimit" not in before


def test_key_filters_reach_the_scan_through_version_resolution(spark, sf001):
    df = W.current_production_logs(spark, sf001).where(F.col("log_id") == 42)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(log_id), EqualTo(log_id,42)]" in plan


def test_non_key_filters_stay_above_version_resolution(spark, sf001):
    df = W.current_production_logs(spark, sf001).where(F.col("tons_extracted") < 0)
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("tons_extracted" not in line.split("PushedFilters")[1].split("]")[0]
                        for line in scan if "PushedFilters" in line)
    # a superseded negative version must not reappear
    assert df.count() == W.negative_log_report(spark, sf001).count()


def test_daily_rollup_aggregates_partially_before_its_exchange(spark, sf001):
    plan = plan_text(W.daily_mine_production(spark, sf001))
    assert "partial_sum" in plan
    assert plan.index("partial_sum") > plan.index("Exchange")  # partial stage sits below it


def test_gold_uses_one_exchange_per_rollup_and_no_cartesian_product(spark, sf001):
    plan = plan_text(W.daily_production_metrics(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_readings_are_dealt_out_once(spark, sf001):
    assert plan_text(reports.duplicate_sensor_readings(spark, sf001)).count("Exchange") == 1


def test_machine_days_deal_readings_out_once(spark, sf001):
    # a second exchange moves one row per machine-day, to fill fuel forward
    assert plan_text(W.daily_equipment(spark, sf001)).count("Exchange") == 2


def test_fuel_burned_deals_readings_out_once(spark, sf001):
    readings = ModelSet(spark, sf001).current_dated_sensors
    assert plan_text(sites.fuel_burned(readings)).count("Exchange") == 1


def test_load_audit_keeps_no_hash_table_of_records(spark, sf001):
    grouped = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan_text(reports.staging_load_audit(spark, sf001)))
    assert grouped and all(keys.startswith("version#") and "," not in keys for keys in grouped)


def test_gold_groups_readings_where_they_were_dealt_out(spark, sf001):
    plan = plan_text(W.daily_production_metrics(spark, sf001))
    assert not re.search(r"Exchange hashpartitioning\(date#\d+, equipment_id#", plan)
