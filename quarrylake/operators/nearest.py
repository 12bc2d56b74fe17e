"""Missing values of a site taken from the nearest site that has one on the same day."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Neighbours by latitude that are tried first, and the relative difference up to which two distances tie.
FIRST, TIE = 32, 1e-12


def angle(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distance in radians from one point to others, all given in radians."""
    half = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def nearest(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray, sites: np.ndarray) -> int:
    """Place of the nearest point, of equally near ones that with the lowest site. ``lats`` ascend.

    No point is nearer than its latitude is, so the best of a few neighbours by latitude bounds the search.
    """
    at = np.searchsorted(lats, lat)
    begin = max(0, at - FIRST)
    reach = angle(lat, lon, lats[begin:at + FIRST], lons[begin:at + FIRST]).min() * (1 + 1e-9) + 1e-12
    begin, end = np.searchsorted(lats, lat - reach), np.searchsorted(lats, lat + reach, side="right")
    far = angle(lat, lon, lats[begin:end], lons[begin:end])
    ties = begin + np.flatnonzero(far <= far.min() * (1 + TIE))
    return int(ties[sites[ties].argmin()])


def fill_from_nearest(rows: DataFrame, day: str, site: str, values: Sequence[tuple[str, str]]) -> DataFrame:
    """``rows`` with missing values filled, each with the site that it came from.

    ``rows`` holds ``latitude`` and ``longitude`` in degrees; ``values`` names each value column and the column
    for its origin. Only values of the same day are taken, never filled ones. A site without a place neither
    gives nor takes. A day is filled in one task, which holds one row per site.
    """
    schema = T.StructType([*rows.schema.fields, *[T.StructField(origin, T.LongType()) for _, origin in values]])

    def fill(today: pd.DataFrame) -> pd.DataFrame:
        today = today.sort_values("latitude", ignore_index=True)
        lat, lon = (np.radians(today[c].to_numpy(float)) for c in ("latitude", "longitude"))
        placed, sites = ~np.isnan(lat + lon), today[site].to_numpy()
        for value, origin in values:
            own = today[value].to_numpy(float)
            source = np.where(np.isnan(own), -1, np.arange(len(own)))
            giving = np.flatnonzero(~np.isnan(own) & placed)
            if len(giving):
                for i in np.flatnonzero(np.isnan(own) & placed):
                    source[i] = giving[nearest(lat[i], lon[i], lat[giving], lon[giving], sites[giving])]
            today[value] = np.where(source >= 0, own[source], np.nan)
            today[origin] = pd.Series(sites[source], dtype="Int64").where(source >= 0)
        return today[schema.names]

    return rows.groupBy(day).applyInPandas(fill, schema)
