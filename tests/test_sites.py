"""Weather filled from the nearest site, and least squares, against plain versions on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from quarrylake.operators.nearest import angle, fill_from_nearest, nearest
from quarrylake.operators.regression import linear_effects, solve
from quarrylake.plans.sites import fuel_burned

DRIVERS = ["a", "b", "c"]


def test_nearest_equals_a_full_search():
    rng = np.random.default_rng(1)
    for count in (1, 5, 400):
        lats = np.sort(np.radians(rng.uniform(-90, 90, count).round(0)))
        lons, sites = np.radians(rng.uniform(-180, 180, count).round(-1)), rng.permutation(count)
        for lat, lon in np.radians(rng.uniform((-90, -180), (90, 180), (50, 2))):
            far = angle(lat, lon, lats, lons)
            ties = np.flatnonzero(far <= far.min() * (1 + 1e-12))
            assert nearest(lat, lon, lats, lons, sites) == min(ties, key=lambda i: sites[i])


def test_values_come_from_the_same_day_and_are_not_passed_on(spark):
    rows = [(1, "d1", 0.0, 0.0, 5.0), (2, "d1", 0.0, 1.0, None), (3, "d1", 0.0, 2.0, 7.0), (4, "d1", None, None, None),
            (1, "d2", 0.0, 0.0, None), (2, "d2", 0.0, 1.0, None)]
    table = spark.createDataFrame(rows, "site long, day string, latitude double, longitude double, rain double")
    got = {(r.day, r.site): (r.rain, r.origin) for r in
           fill_from_nearest(table, "day", "site", [("rain", "origin")]).collect()}
    assert got == {("d1", 1): (5.0, 1), ("d1", 2): (5.0, 1), ("d1", 3): (7.0, 3), ("d1", 4): (None, None),
                   ("d2", 1): (None, None), ("d2", 2): (None, None)}
    assert fill_from_nearest(table.limit(0), "day", "site", [("rain", "origin")]).count() == 0


def test_least_squares_equal_the_normal_equations():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 3)) * [1, 50, 0.1] + [3, 20, 0.5]
    y = 40 + x @ [2.0, -0.3, 90.0] + rng.normal(size=60)
    full = np.column_stack([np.ones(60), x])
    inverse = np.linalg.inv(full.T @ full)
    want = inverse @ full.T @ y
    rest = y - full @ want
    effects, errors, share = solve(y, x)
    assert effects == pytest.approx(want[1:])
    assert errors == pytest.approx(np.sqrt(rest @ rest / 56 * np.diag(inverse))[1:])
    assert share == pytest.approx(1 - rest @ rest / ((y - y.mean()) ** 2).sum())


def test_series_without_a_unique_fit_keep_their_rows(spark):
    exact = [(1, float(10 + 2 * a + 3 * b - c), float(a), float(b), float(c))
             for a, b, c in ((0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1))]
    constant = [(2, float(i), 0.1, float(i % 3), float(i * i)) for i in range(9)]
    alike = [(3, float(i), float(i), float(i * i), 2.0 * i + 0.3) for i in range(9)]
    level = [(4, 0.7, float(i), float(i % 3), float(i * i)) for i in range(9)]
    unknown = [(5, None, 1.0, 2.0, 3.0)]
    table = spark.createDataFrame(exact + constant + alike + level + unknown, "mine long, y double, a double, b double, c double")
    got = {(r.mine, r.driver): tuple(r)[2:] for r in linear_effects(table, ["mine"], "y", DRIVERS).collect()}
    assert len(got) == 15
    assert [got[1, d][1] for d in DRIVERS] == pytest.approx([2, 3, -1])
    assert all(got[1, d][0] == 4 and got[1, d][2] is None and got[1, d][3] == pytest.approx(1) for d in DRIVERS)
    assert all(got[m, d] == (n, None, None, None) for m, n in ((2, 9), (3, 9), (5, 0)) for d in DRIVERS)
    assert all(got[4, d] == (9, 0.0, 0.0, None) for d in DRIVERS)


def test_readings_of_one_instant_burn_at_their_mean_rate(spark):
    # made-up readings: two of 06:00, one written in another form of the same instant
    rows = [("2024-01-01 00:00:00", "a", 10.0), ("2024-01-01 06:00:00", "a", 20.0), ("2024-01-01 06:00:00.000", "a", 40.0),
            ("2024-01-01 18:00:00", "a", None), ("2024-01-02 12:00:00", "a", float("nan")), ("2024-01-01 12:00:00", "b", 5.0)]
    readings = spark.createDataFrame(rows, "timestamp string, equipment_id string, fuel_consumption double")
    got = {(r.equipment_id, r.date.day): r.litres for r in fuel_burned(readings).collect()}
    assert got == {("a", 1): 10.0 * 6 + 30.0 * 12, ("a", 2): None, ("b", 1): 60.0}
