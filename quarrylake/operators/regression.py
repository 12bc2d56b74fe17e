"""Ordinary least squares of one measure on several others, for many series in parallel."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Drivers whose directions differ by less than this can't be told apart.
ALIKE = 1e-10


def solve(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray | None, float | None] | None:
    """Coefficients, their standard errors and the share of variance explained; a constant is fitted too.

    None if the rows don't determine all coefficients. Errors need a row more than coefficients,
    the share a ``y`` that varies.
    """
    rows, drivers = x.shape
    if rows <= drivers:
        return None
    # taking off the first row before the mean leaves columns of one value at exactly zero
    y, x = y - y[0], x - x[0]
    y, x = y - y.mean(), x - x.mean(axis=0)
    scale = np.sqrt((x ** 2).sum(axis=0))
    if not scale.all():
        return None
    left, sizes, right = np.linalg.svd(x / scale, full_matrices=False)
    if sizes[-1] <= ALIKE:
        return None
    coefficients = right.T @ (left.T @ y / sizes) / scale
    unexplained, total = ((y - x @ coefficients) ** 2).sum(), (y ** 2).sum()
    freedom = rows - drivers - 1
    errors = np.sqrt(unexplained / freedom * ((right.T / sizes) ** 2).sum(axis=1)) / scale if freedom else None
    return coefficients, errors, 1 - unexplained / total if total else None


def linear_effects(days: DataFrame, series: Sequence[str], target: str, drivers: Sequence[str]) -> DataFrame:
    """Per series and driver: ``days`` used, ``effect`` of one unit, its ``std_error``, and the fit's ``r_squared``.

    Days on which any measure is missing aren't used. A series without a unique fit keeps its rows,
    with NULL figures. A series is one row per day and is fitted in one task.
    """
    schema = T.StructType([*[days.schema[k] for k in series], T.StructField("driver", T.StringType()),
                           T.StructField("days", T.LongType()), T.StructField("effect", T.DoubleType()),
                           T.StructField("std_error", T.DoubleType()), T.StructField("r_squared", T.DoubleType())])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[[target, *drivers]].dropna().to_numpy(float)
        effects, errors, share = solve(known[:, 0], known[:, 1:]) or (None, None, None)
        out = pd.DataFrame({"driver": list(drivers), "days": len(known), "effect": effects, "std_error": errors,
                            "r_squared": share})
        for key in series:
            out[key] = rows[key].iloc[0]
        return out[schema.names]

    return days.select(*series, target, *drivers).groupBy(*series).applyInPandas(fit, schema)
