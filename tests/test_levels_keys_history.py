"""Level shifts, table keys, snapshot history, period usage and lookup files against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarrylake.operators.levels import best_cuts
from quarrylake.plans.forecasting import REGRESSOR
from quarrylake.plans.refresh import run_folder
from quarrylake.sources import lookup_layout, snapshots
from quarrylake.sources.key_search import agreeing_rows, minimal_keys
from quarrylake.sources.lookup_layout import files_to_open, write_for_lookups
from quarrylake.sources.sinks import read_model
from quarrylake.sources.snapshots import record_snapshot


def all_cuts(values, shortest):
    """Every way to cut the series, the cheapest first found by fewer, then earlier cuts."""
    n, noise = len(values), np.mean(np.diff(values) ** 2) / 2
    best = None
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * noise * math.log(n) * k
                if best is None or cost < best[0] - 1e-9 * abs(best[0]):
                    best = cost, list(cuts)
    return best[1]


def test_cuts_equal_trying_all():
    rng, found = np.random.default_rng(4), 0
    for n in range(2, 22):
        for shortest in (2, 3, 7):
            values = np.round(rng.normal(size=n) + np.where(np.arange(n) > n * 0.6, 4, 0), 1)
            if n >= 2 * shortest:
                assert best_cuts(values, shortest) == all_cuts(values, shortest)
                found += bool(best_cuts(values, shortest))
    assert found > 10 and best_cuts(np.full(50, 3.0)) == [] and best_cuts(np.arange(5.0)) == []


def test_keys_equal_trying_all(spark):
    rng, nan = random.Random(3), float("nan")
    rows = [(rng.randrange(6), rng.choice(["a", "A", "a ", None]), rng.choice([nan, 1.0, None]), rng.randrange(5), i // 2)
            for i in range(40)]
    table = spark.createDataFrame(rows + rows[:5], "a int, b string, c double, d int, e int")
    plain, keys = {tuple("nan" if x != x else x for x in r) for r in rows}, []
    for size in range(1, 6):
        keys += [list(c) for c in combinations(range(5), size) if not any(set(k) <= set(c) for k in keys)
                 and len({tuple(r[i] for i in c) for r in plain}) == len(plain)]
    assert minimal_keys(table) == [["abcde"[i] for i in k] for k in keys]
    assert minimal_keys(table.limit(1)) == minimal_keys(table.limit(0)) == []


def test_proof_of_a_key_compares_several_agreeing_rows(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, "x", 2.0), (2, "x", 3.0), (2, "y", 3.0), (3, "z", 4.0)], "a int, b string, c double")
    assert sorted(map(sorted, agreeing_rows(rows, ["a"]))) == [["a", "b"], ["a", "c"]]
    assert agreeing_rows(rows, ["b", "c"]) == []


def test_history_of_snapshots(spark):
    """A made-up log that changes, vanishes, and returns."""
    path, day = f"{run_folder(spark, 'test-history')}/logs", lambda m: dt.date(2024, m, 1)
    for month, rows in ((1, [(1, "x"), (2, None)]), (2, [(1, "y"), (2, None)]), (3, [(1, "y")]), (4, [(1, "y"), (2, None)]),
                        (4, [(1, "y"), (2, None)])):
        record_snapshot(spark, path, spark.createDataFrame(rows, "id int, value string"), day(month), ["id"])
    got = read_model(spark, path).select("id", "value", "valid_from", "valid_to", "end_reason").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, "x", day(1), day(2), "changed"), (1, "y", day(2), None, None),
        (2, None, day(1), day(3), "deleted"), (2, None, day(4), None, None)]


def test_snapshot_and_open_rows_are_dealt_out_once(spark, monkeypatch):
    path, plans, replace = f"{run_folder(spark, 'test-history')}/logs", [], snapshots.replace_partitions

    def noted(session, at, keys, part, rows, touched):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(session, at, keys, part, rows, touched)

    monkeypatch.setattr(snapshots, "replace_partitions", noted)
    for month in (1, 2):
        record_snapshot(spark, path, spark.createDataFrame([(1, "x"), (2, str(month))], "id int, value string"),
                        dt.date(2024, month, 1), ["id"])
    assert plans[1].count("Exchange ") == 2 and read_model(spark, path).count() == 3


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(8)
    rows = [(f"2024-{rng.randrange(1, 13):02d}-{rng.randrange(1, 28):02d} 0{rng.randrange(9)}:00:00", f"M{rng.randrange(40):02d}",
             rng.choice(["active", "Active", None]), rng.choice([None, float("nan"), rng.random()])) for _ in range(6000)]
    return spark.createDataFrame(rows, "timestamp string, equipment_id string, status string, fuel_consumption double")


def test_lookups_open_few_files(spark, readings):
    path = f"{run_folder(spark, 'test-lookups')}/readings"
    write_for_lookups(readings, path, ("timestamp", "equipment_id"))
    table = spark.read.parquet(path).withColumn("day", F.substring("timestamp", 1, 10))
    spans = table.groupBy(F.input_file_name()).agg(F.min("day"), F.max("day"), F.min("equipment_id"), F.max("equipment_id")).collect()
    got = files_to_open(table, {"day": "day", "machine": "equipment_id"}).collect()
    assert table.count() == 6000 == sum(r["rows"] for r in got) / 2 and len(spans) >= 16
    for r in got:
        low, high = (1, 2) if r["lookup"] == "day" else (3, 4)
        assert r["files"] == len(spans) and r["files_read"] == sum(s[low] <= r["value"] <= s[high] for s in spans)
    for kind in ("day", "machine"):
        own = [r["files_read"] for r in got if r["lookup"] == kind]
        assert sum(own) / len(own) <= len(spans) / 4


def test_layout_reads_stored_current_readings(spark, sf001, monkeypatch):
    """The layout reads its rows several times, so their current versions must be chosen before."""
    plans, write = [], lookup_layout.write_for_lookups

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *rest)

    monkeypatch.setattr(lookup_layout, "write_for_lookups", noted)
    report = lookup_layout.sensor_lookup_layout(spark, sf001)
    assert len(plans) == 1 and "Exchange" not in plans[0] and report.count() > 0
