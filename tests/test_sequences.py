"""Per-key sequences split by month agree with plain per-key windows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.operators import sequences as sq


def _history(spark, n=400, seed=5):
    rnd = random.Random(seed)
    rows = []
    start = dt.datetime(2023, 1, 1)
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 8)  # key 1 is hot
        at = start + dt.timedelta(days=rnd.randint(0, 400), hours=rnd.choice([0, 0, 5]))
        rows.append((key, i, at, rnd.choice([None, "A", "B", "C"]), rnd.randint(-5, 50)))
    return spark.createDataFrame(rows, "k bigint, seq bigint, at timestamp_ntz, attr string, amt int")


@pytest.mark.parametrize("cut", [{"bucket": sq.time_bucket}, {"tasks": 1}, {"tasks": 4}, {"tasks": 40}])
def test_along_keys_equals_plain_windows(spark, cut):
    df = _history(spark)
    cut = {"bucket": cut["bucket"]("at", "month")} if "bucket" in cut else cut
    out = sq.along_keys(
        df, ["k"], ["at", "seq"], prev=["attr"], nxt=["at"], ffill=["attr"], sums=["amt"], count=True, **cut
    )
    w = Window.partitionBy("k").orderBy("at", "seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "seq",
        F.lag("attr").over(w).alias("prev_attr"),
        F.lead("at").over(w).alias("next_at"),
        F.last("attr", ignorenulls=True).over(upto).alias("ffill_attr"),
        F.sum("amt").over(upto).alias("run_amt"),
        F.count(F.lit(1)).over(upto).alias("run_count"),
    )
    got = out.select("seq", "prev_attr", "next_at", "ffill_attr", "run_amt", "run_count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_latest_picks_greatest_order(spark):
    df = _history(spark, 200, 9)
    got = {r["k"]: r["seq"] for r in sq.latest(df, ["k"], ["at", "seq"], ["seq"]).collect()}
    want = {}
    for r in df.collect():
        if r["k"] not in want or (r["at"], r["seq"]) > want[r["k"]]:
            want[r["k"]] = (r["at"], r["seq"])
    assert got == {k: v[1] for k, v in want.items()}


def test_a_key_with_half_the_rows_is_cut_into_even_slices(spark):
    start = dt.datetime(2024, 1, 1)
    # Most of key 1 falls on a few days.
    rows = [(1, start + dt.timedelta(seconds=i if i < 9_000 else 1_000 * i)) for i in range(10_000)]
    rows += [(i, start) for i in range(2, 10_002)]
    df = spark.createDataFrame(rows, "k bigint, at timestamp_ntz")
    (cuts,) = sq.even_slices(df, ["k"], "at", tasks=20).collect()
    bounds = [start, *cuts["_tk_bounds"], dt.datetime.max]
    sizes = [sum(a <= at < b for k, at in rows if k == 1) for a, b in zip(bounds, bounds[1:])]
    assert cuts["k"] == 1 and len(sizes) >= 20 and max(sizes) <= 600
    assert sq.even_slices(df.where("k > 1"), ["k"], "at", tasks=20) is None
