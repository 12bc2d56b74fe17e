"""Dates on which a series moved to a new lasting level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Fewest values of a stretch, and the relative difference up to which two costs tie.
SHORTEST, TIE = 7, 1e-9


def best_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Places that cut ``values`` into level stretches at the least cost.

    The cost is the squared deviation from each stretch's mean, plus a penalty per cut that grows with
    the noise between neighbours. Ties go to fewer, then to earlier cuts. Starts that can no longer be
    best are given up on the way, so the work on series with cuts stays far below quadratic.
    """
    n = len(values)
    if n < 2 * shortest or not (noise := np.mean(np.diff(values) ** 2) / 2):
        return []
    penalty = 2 * noise * np.log(n)
    centred = values - values.mean()
    total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))

    def spread(begin, end):
        return np.maximum(square[end] - square[begin] - (total[end] - total[begin]) ** 2 / (end - begin), 0)

    cost, cuts = np.full(n + 1, np.inf), {0: []}
    cost[0], starts = -penalty, np.array([0])
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            fresh = end - shortest  # the newest place at which the last stretch may begin
            alive = cost[starts] + spread(starts, fresh) <= cost[fresh] + TIE * abs(cost[fresh])
            starts = np.append(starts[alive], fresh)
        sums = cost[starts] + spread(starts, end) + penalty
        least = sums.min()
        ties = starts[sums <= least + TIE * abs(least)]
        found = min(([*cuts[i], i] if i else [] for i in ties.tolist()), key=lambda c: (len(c), c))
        cost[end], cuts[end] = least, found
    return cuts[n]


def level_shifts(daily: DataFrame, series: Sequence[str], day: str = "date", value: str = "value") -> DataFrame:
    """Per series and cut: ``shift_date``, the first day after it, and the levels on either side.

    A series is one row per day; days without a value are skipped. A series is fitted in one task, its
    size being bounded by the calendar.
    """
    keys = [daily.schema[k] for k in series]
    schema = T.StructType([*keys, T.StructField("shift_date", T.DateType()), T.StructField("level_before", T.DoubleType()),
                           T.StructField("level_after", T.DoubleType())])

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(day)
        values = rows[value].to_numpy(float)
        cuts = np.array(best_cuts(values), int)
        levels = [part.mean() for part in np.split(values, cuts)]
        out = pd.DataFrame({"shift_date": rows[day].to_numpy()[cuts], "level_before": levels[:-1], "level_after": levels[1:]})
        for key in series:
            out[key] = rows[key].iloc[0]
        return out[schema.names]

    known = daily.select(*series, day, value).where(daily[value].isNotNull() & daily[day].isNotNull())
    return known.groupBy(*series).applyInPandas(shifts, schema)
