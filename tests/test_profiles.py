"""Profiles on built rows: sketch cardinality within its bound, empty text counted, NULL not."""

from __future__ import annotations

import datetime as dt

from gainwood.operators.profile import approx_cardinality, repeated_ids


def test_approx_cardinality_counts_empty_text_and_skips_null(spark):
    rows = [(i, f"v{i % 700}" if i % 5 else "", None if i % 11 == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "k bigint, s string, t timestamp")
    got = {r["feature"]: r["approx_distinct"] for r in approx_cardinality(df, df.columns).collect()}
    exact = {"k": 5000, "s": len({r[1] for r in rows}), "t": len({r[2] for r in rows if r[2] is not None})}
    for c, e in exact.items():
        assert abs(got[c] - e) <= 0.05 * e
    tiny = spark.createDataFrame([("",), ("a",), (None,)], "s string")
    assert approx_cardinality(tiny, ["s"]).first()["approx_distinct"] == 2.0


def test_repeated_ids_tell_repeats_from_corrections(spark):
    t1, t2 = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)
    rows = [(1, "a", t1), (1, "a", t1), (2, "a", t1), (2, "b", t2), (3, None, t1), (3, None, t1), (4, "x", t1)]
    df = spark.createDataFrame(rows, "id bigint, v string, received_at timestamp")
    got = {r["id"]: (r["n_rows"], r["n_versions"], r["first_received"], r["last_received"])
           for r in repeated_ids(df, "id", "received_at").collect()}
    assert got == {1: (2, 1, t1, t1), 2: (2, 2, t1, t2), 3: (2, 1, t1, t1)}
