"""Version resolution and gap filling against brute-force Python on random rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarrylake.operators.dedup import latest_per_key
from quarrylake.operators.relational import forward_fill

T0 = dt.datetime(2024, 1, 1)

values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 2.5, 7.0]))
rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 2), values,
                          st.sampled_from([None, "a", "b"])), min_size=1, max_size=25)


def order_value(v):
    # NULL lowest, NaN above every number
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


def brute_latest(data):
    best = {}
    for key, version, seconds, value, text in data:
        rank = (version, seconds, order_value(value), (0, "") if text is None else (1, text))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (key, version, seconds, value, text))
    return best


def canon(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_latest_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(
        [(k, v, T0 + dt.timedelta(seconds=s), x, t) for k, v, s, x, t in data],
        "key long, version long, ingested_at timestamp, value double, label string")
    got = {r["key"]: (r["key"], r["version"], int((r["ingested_at"] - T0).total_seconds()),
                      r["value"], r["label"])
           for r in latest_per_key(df.repartition(3), ["key"]).collect()}
    want = {k: row for k, (_, row) in brute_latest(data).items()}
    assert set(got) == set(want)
    for k in want:
        assert tuple(map(canon, got[k])) == tuple(map(canon, want[k]))


series = st.lists(st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0])), min_size=1, max_size=20)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(series, st.lists(st.integers(1, 3), min_size=20, max_size=20))
def test_forward_fill_matches_brute_force(spark, vals, gaps):
    day = dt.date(2024, 1, 1)
    data, dates = [], []
    for v, g in zip(vals, gaps):
        day = day + dt.timedelta(days=g)
        data.append(("m", day, v))
        dates.append(day)
    df = spark.createDataFrame(data, "machine string, date date, v double")
    got = {r["date"]: r["f"] for r in forward_fill(df, ["machine"], "date", "v", out="f").collect()}
    last = None
    for d, v in zip(dates, vals):
        assert got[d] == (v if v is not None else last)
        if v is not None:
            last = v


keyed = st.lists(st.tuples(st.integers(0, 40), st.integers(1, 3), st.sampled_from([1.0, 2.0, None])),
                 min_size=0, max_size=15)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(keyed, keyed)
def test_upsert_matches_brute_force_merge(spark, stored_rows, new_rows):
    import os
    import tempfile

    from quarrylake.sources.sinks import read_model, replace_table, upsert_by_key

    def frame(rows):
        dedup = {}
        for day, mine, value in rows:
            dedup[(dt.date(2024, 1, 1) + dt.timedelta(days=day), mine)] = value
        data = [(d, m, v) for (d, m), v in dedup.items()]
        return dedup, spark.createDataFrame(data, "date date, mine_id long, v double")

    old, old_df = frame(stored_rows)
    new, new_df = frame(new_rows)
    path = os.path.join(tempfile.mkdtemp(prefix="quarrylake-upsert-", dir="/tmp"), "t")
    replace_table(spark, old_df, path, ["date", "mine_id"], "date", "date")
    upsert_by_key(spark, new_df, path, ["date", "mine_id"], "date", "date")
    got = {(r["date"], r["mine_id"]): r["v"] for r in read_model(spark, path).collect()}
    want = dict(old)
    want.update(new)
    assert got == want
