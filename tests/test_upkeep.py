"""Models kept by differences equal a rebuild, whatever the loads correct, move, take back or interrupt."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from quarrylake.plans import upkeep
from quarrylake.plans.models import ModelSet
from quarrylake.plans.upkeep import SOURCES, Upkeep
from quarrylake.schemas import EQUIPMENT_SENSORS, MINES, PRODUCTION_LOGS, WEATHER
from quarrylake.session import RunContext, shared_checkpoint_dir
from quarrylake.sources.tables import table_path
from tests.frames import assert_same_rows, spark_rows

RUN = RunContext.at("2025-03-01T00:00:00+00:00")
MODELS = ("daily_mine_production", "daily_equipment", "daily_weather", "daily_production_metrics",
          "monthly_rainy_metrics")


def folder(spark):
    return f"{shared_checkpoint_dir(spark)}/upkeep-{uuid.uuid4().hex}"


def made_up_rows(seed: int):
    """Staged rows of three loads: corrections, moved logs, repeats, silent months and renamed mines."""
    from decimal import Decimal
    rng, out = random.Random(seed), {name: [] for name in SOURCES}
    days = [dt.date(2024, m, d) for m in range(1, 8) for d in (1, 15, 28)]
    for n in range(3):
        at = dt.datetime(2024, 9, 1 + n, tzinfo=dt.timezone.utc)
        load = (at, int(at.timestamp()))
        out["mines"] += [(i, f"c{i}", f"n{i}{n if i == 2 else ''}", "x", "open", *load) for i in range(3 if n else 2)]
        out["production_logs"] += [
            (rng.randrange(40), rng.choice(days), rng.randrange(4), "day", rng.choice([None, Decimal("-3.5"), Decimal(0), Decimal("7.25"), Decimal(40)]),
             rng.choice([None, Decimal("4.5"), Decimal("3.1")]), *load) for _ in range(25)]
        out["equipment_sensors"] += [
            (f"{rng.choice(days)} 0{rng.randrange(3)}:00:00", rng.choice("ABC"), rng.choice(["active", "Active", None]),
             rng.choice([None, None, float("nan"), 5.0, 9.5]), *load) for _ in range(25)]
        out["weather"] += [(str(rng.choice(days)), 20.0, rng.choice([None, 0.0, 4.0, float("nan")]), *load) for _ in range(12)]
    return {name: rows + rows[:3] for name, rows in out.items()}


def frames(spark, rows, keep=lambda version: True):
    schemas = dict(zip(SOURCES, (MINES, PRODUCTION_LOGS, EQUIPMENT_SENSORS, WEATHER)))
    return {name: spark.createDataFrame([r for r in own if keep(r[-1])], schemas[name]) for name, own in rows.items()}


def check(spark, job, staged, label):
    models = ModelSet(spark, "", RUN, staging=staged)
    for name in MODELS:
        want = getattr(models, name)
        columns = [c for c in want.columns if c != "version"]
        assert_same_rows(spark_rows(job.read(name), columns)[1], spark_rows(want, columns)[1], f"{name} {label}")


def test_loads_and_a_withdrawal_equal_a_rebuild(spark):
    rows = made_up_rows(1)
    versions = sorted({r[-1] for r in rows["mines"]})
    job = Upkeep(spark, folder(spark), RUN)
    job.apply(frames(spark, rows, lambda v: v < versions[2]))
    # only the load itself is handed over: nothing staged before it can be read
    job.apply(frames(spark, rows, lambda v: v == versions[2]))
    check(spark, job, frames(spark, rows), "after all loads")
    staging = folder(spark)
    for name, df in frames(spark, rows).items():
        df.write.parquet(table_path(staging, name))
    assert job.withdraw(staging, versions[1]).count() > 0
    check(spark, job, frames(spark, rows, lambda v: v != versions[1]), "after taking one back")


def test_a_stopped_run_is_completed_with_the_same_list(spark, monkeypatch):
    rows = made_up_rows(3)
    first, *_, last = sorted({r[-1] for r in rows["mines"]})
    whole, stopped = Upkeep(spark, folder(spark), RUN), Upkeep(spark, folder(spark), RUN)
    for job in (whole, stopped):
        job.apply(frames(spark, rows, lambda v: v < last))
    loads = frames(spark, rows, lambda v: v == last)
    want = sorted(map(tuple, whole.apply(loads, "x").collect()), key=str)
    write, left = Upkeep._write, iter([True])

    def failing(self, name, at):
        if name == "daily_production_metrics" and next(left, False):
            raise OSError("made up for the test")
        write(self, name, at)

    monkeypatch.setattr(Upkeep, "_write", failing)
    with pytest.raises(OSError):
        stopped.apply(loads, "x")
    for _ in range(2):
        assert sorted(map(tuple, stopped.apply(loads, "x").collect()), key=str) == want and want
    check(spark, stopped, frames(spark, rows), "after a stop")


def test_a_load_is_resolved_once(spark, monkeypatch):
    calls, resolve = [], upkeep.latest_per_key
    monkeypatch.setattr(upkeep, "latest_per_key", lambda *args, **more: calls.append(args) or resolve(*args, **more))
    load = {"weather": frames(spark, made_up_rows(2))["weather"]}
    job = Upkeep(spark, folder(spark), RUN)
    job.apply(load)
    assert len(calls) == 1 and job.read("current/weather").count() == load["weather"].select("time").distinct().count()


def test_current_rows_are_not_dealt_out_again_to_be_stored(spark, monkeypatch):
    written, replace = [], upkeep.replace_key_set
    monkeypatch.setattr(upkeep, "replace_key_set", lambda session, path, *rest: written.append(path) or replace(session, path, *rest))
    rows, staging = made_up_rows(4), folder(spark)
    staged = frames(spark, rows)
    for name, df in staged.items():
        df.write.parquet(table_path(staging, name))
    job, last = Upkeep(spark, folder(spark), RUN), max(r[-1] for r in rows["mines"])
    job.apply(staged)
    job.withdraw(staging, last)
    assert written and not [path for path in written if "/current/" in path]
    assert job.read("current/production_logs").where(F.col("version") == last).isEmpty()
