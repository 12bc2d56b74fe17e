"""Compaction, incremental updates, inferred CSV columns and weather windows on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarrylake.plans import forecasting, refresh
from quarrylake.plans.models import ModelSet
from quarrylake.schemas import EQUIPMENT_SENSORS, MINES, PRODUCTION_LOGS, WEATHER
from quarrylake.session import RunContext, shared_checkpoint_dir
from quarrylake.sources.compaction import compact_staging
from quarrylake.sources.inferred_csv import infer_types, load_inferred_csv
from quarrylake.sources.sinks import SchemaDriftError
from quarrylake.sources.tables import table_path
from tests.frames import assert_same_rows, spark_rows

RUN = RunContext.at("2025-03-01T00:00:00+00:00")
CUT = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
MODELS = ("daily_mine_production", "daily_equipment", "daily_weather", "daily_production_metrics",
          "monthly_rainy_metrics")


def loaded(day: int):
    at = dt.datetime(2025, 1, day, 1, tzinfo=dt.timezone.utc)
    return at, int(at.timestamp())


@pytest.fixture()
def staging(spark):
    """Made-up tables in which late rows move a log, revise rain and change a later fuel fill."""
    root = f"{shared_checkpoint_dir(spark)}/upkeep-{uuid.uuid4().hex}"
    early, late = loaded(5), loaded(20)
    day = lambda month, d: dt.date(2024, month, d)
    log = lambda i, d, mine, tons, load: (i, d, mine, "day", Decimal(tons), Decimal("2.0"), *load)
    tables = {
        "mines": (MINES, [(1, "A", "Alpha", "x", "open", *early)]),
        "production_logs": (PRODUCTION_LOGS, [
            log(1, day(11, 1), 1, 100, early), log(2, day(11, 1), 1, 50, early), log(3, day(12, 1), 1, 70, early),
            log(4, day(10, 1), 1, 30, early), log(1, day(12, 1), 1, 100, late), log(4, day(10, 1), 1, 30, early)]),
        "equipment_sensors": (EQUIPMENT_SENSORS, [
            ("2024-11-01 05:00:00", "M", "active", 10.0, *early), ("2024-12-01 05:00:00", "M", "idle", None, *early),
            ("2024-11-01 05:00:00", "M", "active", 30.0, *late)]),
        "weather": (WEATHER, [("2024-10-01", 20.0, 0.0, *early), ("2024-11-01", 20.0, 0.0, *early),
                              ("2024-12-01", 20.0, 5.0, *early), ("2024-11-01", 20.0, 3.0, *late)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))
    return root


def model_rows(df):
    cols = [c for c in df.columns if c != "version"]
    return spark_rows(df, cols)[1]


def files_of(spark, path, partition):
    return {f for f in spark.read.parquet(path).inputFiles() if partition in f}


def test_updated_tables_equal_a_full_rebuild(spark, staging):
    warehouse, full = f"{staging}/updated", f"{staging}/full"
    refresh.rebuild_all(spark, staging, warehouse, RUN, refresh.models_before(spark, staging, CUT, RUN))
    october = files_of(spark, f"{warehouse}/daily_production_metrics", "part=202410")
    changes = {(str(r.date), r.measure): (r.old_value, r.new_value)
               for r in refresh.update_models(spark, staging, warehouse, RUN).collect()}
    refresh.rebuild_all(spark, staging, full, RUN)
    for name in MODELS:
        got, want = (refresh.read_published(spark, w, name) for w in (warehouse, full))
        assert_same_rows(model_rows(got), model_rows(want), name)
    assert changes[("2024-11-01", "total_production_daily")] == (150.0, 50.0)
    assert changes[("2024-12-01", "total_production_daily")] == (70.0, 170.0)
    assert changes[("2024-12-01", "equipment_avg_fuel_consumption")] == (10.0, 30.0)
    assert changes[("2024-11-01", "precipitation_sum")] == (0.0, 3.0)
    assert not [k for k in changes if k[0] == "2024-10-01"]
    assert october and files_of(spark, f"{warehouse}/daily_production_metrics", "part=202410") == october
    assert refresh.update_models(spark, staging, warehouse, RUN).count() == 0


def test_compaction_keeps_every_model(spark, staging):
    before = {n: model_rows(getattr(ModelSet(spark, staging, RUN), n)) for n in MODELS}
    tables = ("mines", "production_logs", "equipment_sensors", "weather")
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in compact_staging(spark, staging, tables).collect()}
    assert counts == {"mines": (1, 1), "production_logs": (6, 4), "equipment_sensors": (3, 2), "weather": (4, 3)}
    for name, rows in before.items():
        assert_same_rows(model_rows(getattr(ModelSet(spark, staging, RUN), name)), rows, name)
    again = compact_staging(spark, staging, tables).where("rows_before <> rows_after")
    assert again.count() == 0


def test_types_follow_from_every_field(spark):
    fields = spark.createDataFrame(
        [("1", "1.5", "true", "x", None, "1", "99999999999999999999", "1\n"),
         ("-2", None, "FALSE", "1", None, None, "1", "2")],
        "a string, b string, c string, d string, e string, f string, g string, `h.i` string")
    assert [(n, k, filled) for n, k, _, filled in infer_types(fields)] == [
        ("a", "bigint", 2), ("b", "double", 1), ("c", "boolean", 2), ("d", "string", 2), ("e", "double", 0),
        ("f", "double", 1), ("g", "double", 2), ("h.i", "string", 2)]


def test_inferred_csv_is_staged_once_and_drift_fails(spark, tmp_path):
    source, path = tmp_path / "a.csv", str(tmp_path / "staged")
    source.write_text('id,note\n1,"a, ""b""\nc"\n2,\n')
    for _ in range(2):
        load_inferred_csv(spark, str(source), "notes", path, RUN)
    assert sorted((r.id, r.note) for r in spark.read.parquet(path).collect()) == [(1, 'a, "b"\nc'), (2, None)]
    source.write_text("id,note\nx,y\n")
    with pytest.raises(SchemaDriftError):
        load_inferred_csv(spark, str(source), "notes", path, RUN)


def test_rain_scenarios_differ_by_one_factor_a_millimetre(spark, data_dir_small):
    rows = forecasting.forecast_rain_scenarios(spark, data_dir_small)
    held = rows.where("scenario = 'last_value'").select(
        "date", F.col("precipitation_sum").alias("mm"), F.col("total_production_daily").alias("tons"))
    factor = (F.col("total_production_daily") - F.col("tons")) / (F.col("precipitation_sum") - F.col("mm"))
    low, high = rows.join(held, "date").where("precipitation_sum <> mm").agg(F.min(factor), F.max(factor)).first()
    assert low == pytest.approx(high, rel=1e-6)
    assert {r["count"] for r in rows.groupBy("scenario").count().collect()} == {365}
