"""Staging appends, keyed upserts and the laws the version rules promise."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarrylake.operators.dedup import latest_per_key
from quarrylake.operators.relational import forward_fill
from quarrylake.plans import models as M
from quarrylake.schemas import PRODUCTION_LOGS
from quarrylake.sources.sinks import (
    SchemaDriftError, append_staging, partition_expr, read_model, replace_table, upsert_by_key,
)
from quarrylake.sources.tables import read_table
from tests.frames import assert_same_rows, spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="quarrylake-test-", dir="/tmp")


def test_loading_twice_equals_loading_once(spark, sf001):
    logs = read_table(spark, sf001, "production_logs")
    once = M.current_production_logs(logs)
    twice = M.current_production_logs(logs.unionByName(logs))
    shuffled = M.current_production_logs(logs.repartition(7, "mine_id").sortWithinPartitions("shift"))
    _, a = spark_rows(once)
    _, b = spark_rows(twice)
    _, c = spark_rows(shuffled)
    assert_same_rows(b, a, "twice")
    assert_same_rows(c, a, "reordered")


def test_correction_wins_and_ties_use_other_columns(spark):
    t = dt.datetime(2024, 1, 1)
    # made-up versions of one log
    rows = [(1, dt.date(2024, 1, 1), 1, "Day", None, None, t, 5),
            (1, dt.date(2024, 1, 3), 2, "Day", None, None, t, 9),
            (1, dt.date(2024, 1, 2), 2, "Day", None, None, t, 9),
            (2, dt.date(2024, 1, 1), 1, "Day", None, None, t, 3),
            (2, dt.date(2024, 1, 1), 1, "Day", None, None, t + dt.timedelta(seconds=1), 3)]
    df = spark.createDataFrame(rows, PRODUCTION_LOGS)
    got = {r["log_id"]: r for r in latest_per_key(df, ["log_id"]).collect()}
    assert got[1]["date"] == dt.date(2024, 1, 3)
    assert got[2]["ingested_at"] == t + dt.timedelta(seconds=1)


def test_forward_fill_never_alters_a_known_value(spark, sf001):
    de = M.daily_equipment_counts(M.current_equipment_sensors(
        read_table(spark, sf001, "equipment_sensors")))
    filled = forward_fill(de, ["equipment_id"], "date", "raw_avg_fuel", out="filled")
    assert filled.where(F.col("raw_avg_fuel").isNotNull()
                        & ~F.col("raw_avg_fuel").eqNullSafe(F.col("filled"))).count() == 0
    assert filled.count() == de.count()


def test_append_is_once_per_version_and_drift_fails(spark):
    path = os.path.join(scratch(), "logs")
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1, "Day", None, None, t, 7)],
                                 PRODUCTION_LOGS)
    assert append_staging(spark, rows, path, "production_logs", PRODUCTION_LOGS, 7) == 1
    assert append_staging(spark, rows, path, "production_logs", PRODUCTION_LOGS, 7) == 0
    assert spark.read.parquet(path).count() == 1
    drifted = rows.withColumn("extra", F.lit(1))
    with pytest.raises(SchemaDriftError):
        append_staging(spark, drifted, path, "production_logs", PRODUCTION_LOGS, 8)
    narrowed = rows.withColumn("log_id", F.col("log_id").cast("string"))
    with pytest.raises(SchemaDriftError):
        append_staging(spark, narrowed, path, "production_logs", PRODUCTION_LOGS, 8)


def test_upsert_replaces_keys_and_keeps_stale_rows(spark):
    path = os.path.join(scratch(), "daily")
    schema = "date date, mine_id long, tons double"
    stored = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 1.0), (dt.date(2024, 1, 2), 1, 2.0),
                                    (dt.date(2024, 2, 1), 1, 3.0)], schema)
    replace_table(spark, stored, path, ["date", "mine_id"], "date", "date")
    new = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 10.0), (dt.date(2024, 3, 1), 1, 4.0)],
                                schema)
    upsert_by_key(spark, new, path, ["date", "mine_id"], "date", "date")
    got = sorted((r["date"], r["tons"]) for r in read_model(spark, path).collect())
    assert got == [(dt.date(2024, 1, 1), 10.0), (dt.date(2024, 1, 2), 2.0),
                   (dt.date(2024, 2, 1), 3.0), (dt.date(2024, 3, 1), 4.0)]
    replace_table(spark, new, path, ["date", "mine_id"], "date", "date")
    assert read_model(spark, path).count() == 2


def test_partition_of_keys():
    assert partition_expr("d", "date") is not None
    with pytest.raises(ValueError):
        partition_expr("d", "week")
