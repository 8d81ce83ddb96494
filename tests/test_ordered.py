"""previous_in_order equals a brute-force predecessor search, hot keys included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from rostersync.operators.ordered import previous_by_window, previous_in_order

SCHEMA = T.StructType([
    T.StructField("k", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("id", T.LongType(), False),
    T.StructField("v", T.StringType()),
])


def _rows(seed: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        # A third of the rows on key 7, some null keys, the rest spread out.
        k = 7 if r < 0.34 else (None if r < 0.40 else rnd.randrange(50))
        t = None if rnd.random() < 0.05 else rnd.randrange(20)
        v = None if rnd.random() < 0.1 else rnd.choice("ab")
        rows.append((k, t, i, v))
    return rows


def _brute(rows: list[tuple]) -> dict[int, tuple]:
    """For each id: (previous id, previous v) among rows of the same key, by (t, id), nulls first."""
    def order(r):
        return (r[1] is not None, r[1] if r[1] is not None else 0, r[2])
    out = {}
    for r in rows:
        earlier = [s for s in rows if s[0] == r[0] and order(s) < order(r)]
        p = max(earlier, key=order) if earlier else None
        out[r[2]] = (p[2], p[3]) if p else (None, None)
    return out


@pytest.mark.parametrize("seed,n,parts", [(1, 300, 7), (2, 40, 16), (3, 1, 4), (4, 500, 3)])
def test_matches_brute_force(spark, seed, n, parts):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_in_order(df, ["k"], ["t", "id"], ["id", "v"], partitions=parts)
    assert got.columns == ["k", "t", "id", "v", "previous_id", "previous_v"]
    result = {r["id"]: (r["previous_id"], r["previous_v"]) for r in got.collect()}
    assert result == _brute(rows)


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert previous_in_order(df, ["k"], ["t", "id"], ["id"], partitions=4).count() == 0


def test_hot_key_spreads_over_tasks(spark):
    """A key holding most rows is cut by range bounds rather than hashed into one partition."""
    rows = [(1, i, i, "x") for i in range(2000)] + [(2, 0, 5000, "y")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_in_order(df, ["k"], ["t", "id"], ["id"], partitions=8)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # The lag runs over range partitions, never over a window partitioned by the key.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_part" in line for line in windows)
    parts = (df.repartitionByRange(8, "k", "t", "id").rdd.glom().map(len).collect())
    assert max(parts) < 1000
    prev = {r["id"]: r["previous_id"] for r in got.collect()}
    assert prev[0] is None and prev[1999] == 1998 and prev[5000] is None


def test_previous_by_window_gives_the_same_answer(spark):
    """The per-key window used without a checkpoint folder matches the brute force too."""
    rows = _rows(5, 200)
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_by_window(df, ["k"], ["t", "id"], ["id", "v"], "previous_")
    result = {r["id"]: (r["previous_id"], r["previous_v"]) for r in got.collect()}
    assert result == _brute(rows)
