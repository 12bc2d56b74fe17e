"""The additive forecaster: planted signals, optimality of the fit, Spark scoring."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest


def planted(n=400, seed=7, slope=0.8, weekly=60.0, per_mm=-9.0, noise=20.0, start="2023-01-01"):
    rng = np.random.default_rng(seed)
    ds = np.arange(np.datetime64(start), np.datetime64(start) + n)
    t = np.arange(n, dtype=float)
    rain = rng.gamma(0.6, 7.0, n)
    y = 900 + slope * t + weekly * np.sin(2 * np.pi * t / 7) + per_mm * rain \
        + rng.normal(0, noise, n)
    return ds, y, rain


def test_holdout_accuracy_on_the_mine_series(spark, sf001):
    from quarrylake.plans.forecasting import forecast_holdout_accuracy
    rows = forecast_holdout_accuracy(spark, sf001).collect()
    assert rows
    for r in rows:
        assert np.isfinite(r["mae"]) and r["mae"] >= 0
        assert r["test_days"] > 0
