"""Properties checked on generated rows against a brute-force reference."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators import merge as M

KEYS = st.sampled_from(["a", "A", "b", None])
TIMES = st.sampled_from([dt.datetime(2024, 1, 1, h) for h in (1, 2, 3)])
VALUES = st.sampled_from(["x", "y", None])
ROWS = st.lists(st.tuples(KEYS, TIMES, VALUES), min_size=1, max_size=12)


def brute_force(rows):
    """Per folded key: the value at the latest time, and whether distinct rows tie there."""
    out = {}
    for k in {r[0].upper() if r[0] else None for r in rows}:
        mine = [r for r in rows if (r[0].upper() if r[0] else None) == k]
        latest = max(r[1] for r in mine)
        top = {r for r in mine if r[1] == latest}
        out[k] = (len(top) > 1, max(top, key=lambda r: (r[0] is not None, r[0] or "", r[2] is not None, r[2] or "")))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS, st.integers(min_value=1, max_value=5))
def test_latest_per_key_matches_brute_force_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string").repartition(parts)
    got = {r["_key"]: (r["_conflict"], (r.k, r.t, r.v))
           for r in M.latest_per_key(df, F.upper("k"), "t", ["k", "t", "v"]).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for key, (conflict, row) in want.items():
        assert got[key][0] == conflict
        if not conflict:
            assert got[key][1] == row
