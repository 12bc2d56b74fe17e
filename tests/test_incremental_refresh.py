"""The incremental daily run equals a full rebuild after loads split at any instant."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarrylake.plans import warehouse_queries as W
from quarrylake.plans.refresh import IncrementalRefresh
from quarrylake.session import RunContext
from quarrylake.sources.tables import read_table
from tests.frames import assert_same_rows, spark_rows


def test_two_loads_equal_one_rebuild(spark, data_dir_small):
    root = data_dir_small
    run = RunContext.at("2026-01-01T00:00:00+00:00")
    logs = read_table(spark, root, "production_logs")
    sensors = read_table(spark, root, "equipment_sensors")
    weather = read_table(spark, root, "weather")
    mines = read_table(spark, root, "mines")
    cut = logs.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    before = F.unix_micros("ingested_at") <= F.lit(cut)
    job = IncrementalRefresh(spark, tempfile.mkdtemp(prefix="quarrylake-inc-", dir="/tmp"),
                             mines, run)
    job.apply(logs.where(before), sensors.where(before), weather.where(before))
    job.apply(logs.where(~before), sensors.where(~before), weather.where(~before))
    gold = W.daily_production_metrics(spark, root, run_ts=run.run_ts).drop("version")
    cols = [c for c in gold.columns]
    assert_same_rows(spark_rows(job.daily_production_metrics(), cols)[1],
                     spark_rows(gold, cols)[1], "gold")
    monthly = W.monthly_rainy_metrics(spark, root, run_ts=run.run_ts)
    assert_same_rows(spark_rows(job.monthly_rainy_metrics(), monthly.columns)[1],
                     spark_rows(monthly, monthly.columns)[1], "monthly")
