"""Order-free comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, decimal.Decimal):
        return _canon(float(v), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _canon(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_canon(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x) and not (isinstance(x, float) and math.isnan(x)))
                                 else x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, cols: list[str] | None = None, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cols = cols or df.columns
    records = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    canon = [tuple(_canon(x, digits) for x in rec) for rec in records]
    return cols, sorted(canon, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(con, sql: str, cols: list[str], digits: int = 9) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    canon = [tuple(_canon(rec[i], digits) for i in idx) for rec in cur.fetchall()]
    return sorted(canon, key=lambda r: tuple((x is None, str(x)) for x in r))


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), \
            f"{label}: first difference\n  got      {a}\n  expected {e}"
