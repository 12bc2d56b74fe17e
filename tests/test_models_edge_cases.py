"""The daily and monthly models on a small hand-worked set of edge cases.

All rows here are made up for the test: a superseded log, unequal weights, a
mine-day whose only log is negative, a NULL grade, an unknown mine, NULL tons,
unknown rainfall and a day with no weather.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from quarrylake.plans import models as M
from quarrylake.schemas import EQUIPMENT_SENSORS, MINES, PRODUCTION_LOGS, WEATHER
from quarrylake.session import RunContext

RUN = RunContext.at("2024-03-01T00:00:00+00:00")
T0 = dt.datetime(2024, 2, 10, 1, 0, 0)
NAN = float("nan")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    mines = spark.createDataFrame([
        (1, "M1", "North", "Site A", "Active", T0, 1),
        (2, "M2", "South", "Site B", "Active", T0, 1),
    ], MINES)
    logs = spark.createDataFrame([
        (1, d("2024-01-30"), 1, "Day", Decimal("999"), Decimal("1.0"), T0, 1),
        (1, d("2024-01-30"), 1, "Day", Decimal("100"), Decimal("4.0"), T0, 2),
        (2, d("2024-01-30"), 1, "Night", Decimal("300"), Decimal("6.0"), T0, 1),
        (3, d("2024-01-30"), 2, "Day", Decimal("-50"), Decimal("5.0"), T0, 1),
        (4, d("2024-01-31"), 1, "Day", Decimal("200"), None, T0, 1),
        (5, d("2024-01-31"), 1, "Night", Decimal("200"), Decimal("5.0"), T0, 1),
        (6, d("2024-01-31"), 9, "Day", Decimal("100"), Decimal("3.0"), T0, 1),
        (7, d("2024-02-01"), 2, "Day", None, Decimal("4.0"), T0, 1),
        (8, d("2024-02-02"), 1, "Day", Decimal("60"), Decimal("4.0"), T0, 1),
        (9, d("2024-02-03"), 1, "Day", Decimal("80"), Decimal("5.0"), T0, 1),
    ], PRODUCTION_LOGS)
    sensors = spark.createDataFrame([
        ("2024-01-30 00:00:00", "E1", "active", 2.0, T0, 1),
        ("2024-01-30 23:59:59", "E1", "idle", 4.0, T0, 1),
        ("2024-01-30 00:00:00", "E2", "active", None, T0, 1),
        ("2024-01-31 00:00:00", "E1", "active", None, T0, 1),
        ("2024-01-31 00:00:00", "E2", "idle", 8.0, T0, 1),
        ("2024-02-02 00:00:00", "E1", "idle", NAN, T0, 1),
    ], EQUIPMENT_SENSORS)
    weather = spark.createDataFrame([
        ("2024-01-30", 26.0, 0.1, T0, 1),
        ("2024-01-31", 27.0, 0.0, T0, 1),
        ("2024-02-01", 25.0, 5.0, T0, 1),
        ("2024-02-02", 26.0, NAN, T0, 1),
    ], WEATHER)
    cur_logs = M.current_production_logs(logs)
    cur_mines = M.current_mines(mines)
    dmp = M.daily_mine_production(cur_logs, cur_mines, RUN)
    de = M.daily_equipment(M.current_equipment_sensors(sensors), RUN)
    dw = M.daily_weather(M.current_weather(weather), RUN)
    dpm = M.daily_production_metrics(dw, dmp, de, RUN)
    return {"dmp": dmp, "de": de, "dw": dw, "dpm": dpm,
            "monthly": M.monthly_rainy_metrics(dpm, RUN)}


def by_key(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


def test_daily_mine_production(tables):
    got = by_key(tables["dmp"], ["date", "mine_id"])
    want = {
        (d("2024-01-30"), 1): (400, False, 5.5),
        (d("2024-01-30"), 2): (0, True, None),
        (d("2024-01-31"), 1): (400, False, 2.5),
        (d("2024-01-31"), 9): (100, False, 3.0),
        (d("2024-02-01"), 2): (None, None, None),
        (d("2024-02-02"), 1): (60, False, 4.0),
        (d("2024-02-03"), 1): (80, False, 5.0),
    }
    assert set(got) == set(want)
    for key, (tons, anomaly, quality) in want.items():
        row = got[key]
        assert close(row["total_tons_extracted"], tons), key
        assert row["has_anomaly"] == anomaly, key
        assert close(row["avg_quality_grade"], quality), key
        assert row["version"] == RUN.version
    assert got[(d("2024-01-31"), 9)]["mine_code"] is None
    assert got[(d("2024-01-30"), 1)]["mine_name"] == "North"


def test_daily_equipment_fills_across_gaps(tables):
    got = by_key(tables["de"], ["date", "equipment_id"])
    want = {
        (d("2024-01-30"), "E1"): (1, 2, 0.5, 3.0),
        (d("2024-01-30"), "E2"): (1, 1, 1.0, None),
        (d("2024-01-31"), "E1"): (1, 1, 1.0, 3.0),
        (d("2024-01-31"), "E2"): (0, 1, 0.0, 8.0),
        (d("2024-02-02"), "E1"): (0, 1, 0.0, 3.0),
    }
    assert set(got) == set(want)
    for key, (active, total, rate, fuel) in want.items():
        row = got[key]
        assert (row["active_count"], row["total_count"]) == (active, total), key
        assert close(row["active_rate"], rate), key
        assert close(row["avg_fuel_consumption"], fuel), key


def test_daily_production_metrics_is_on_the_weather_spine(tables):
    got = by_key(tables["dpm"], ["date"])
    want = {
        (d("2024-01-30"),): (0.1, 0.75, 3.0, 400, 5.5, True),
        (d("2024-01-31"),): (0.0, 0.5, 5.5, 500, 2.6, False),
        (d("2024-02-01"),): (5.0, None, None, None, None, None),
        (d("2024-02-02"),): (None, 0.0, 3.0, 60, 4.0, False),
    }
    assert set(got) == set(want)
    for key, (p, util, fuel, tons, quality, anomaly) in want.items():
        row = got[key]
        assert close(row["precipitation_sum"], p), key
        assert close(row["equipment_utilization"], util), key
        assert close(row["equipment_avg_fuel_consumption"], fuel), key
        assert close(row["total_production_daily"], tons), key
        assert close(row["average_quality_grade"], quality), key
        assert row["has_anomaly"] == anomaly, key


def test_monthly_rainy_metrics_counts_exactly_point_one_as_rain(tables):
    got = by_key(tables["monthly"], ["month"])
    assert set(got) == {(202401,), (202402,)}
    assert close(got[(202401,)]["rainy_days_production"], 400)
    assert close(got[(202401,)]["non_rainy_days_production"], 500)
    assert got[(202402,)]["rainy_days_production"] is None
    assert got[(202402,)]["non_rainy_days_production"] is None
