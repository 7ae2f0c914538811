"""Join operators against brute force, and the physical method each picks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tablekit.operators import joins as jn


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(1)
    # Made-up rows: key 7 holds a third of the probe side; key 99 has no match.
    left = [(rnd.choice([7, 7, 7, 1, 2, 3, 99, None]), i) for i in range(600)]
    left += left[:20]  # repeated rows stay repeated
    right = [(k, f"name{k}") for k in [1, 2, 3, 7, 8]]
    l = spark.createDataFrame(left, "k bigint, v bigint")
    r = spark.createDataFrame(right, "k bigint, name string")
    for how in ["inner", "left"]:
        got = sorted(map(tuple, jn.salted_join(l, r, ["k"], how, salts=8, share=0.1).select("k", "v", "name").collect()), key=repr)
        want = sorted(map(tuple, l.join(r, "k", how).select("k", "v", "name").collect()), key=repr)
        assert got == want


def test_band_join_equals_theta_join(spark):
    rnd = random.Random(2)
    t0 = dt.datetime(2024, 1, 1)
    left = [(rnd.randint(1, 3), i, t0 + dt.timedelta(hours=rnd.randint(0, 24 * 20))) for i in range(150)]
    left.append((1, 999, None))
    right = [(rnd.randint(1, 3), j, t0 + dt.timedelta(hours=rnd.randint(-24, 24 * 20))) for j in range(200)]
    l = spark.createDataFrame(left, "g int, i int, t timestamp_ntz")
    r = spark.createDataFrame(right, "g int, j int, p timestamp_ntz")
    for copied, days in (("left", 1), ("right", 1), ("right", 11)):
        # With 11 days the longest interval is found by the join; the others are shorter.
        length = F.make_dt_interval(F.col("i") % days + 1)
        got = jn.band_join(l, r, ["g"], F.col("t") - length, F.col("t"), "p", copied=copied)
        got = sorted((x["i"], x["j"]) for x in got.select("i", "j").collect())
        want = sorted(
            (a[1], b[1]) for a in left for b in right
            if a[0] == b[0] and a[2] is not None and a[2] - dt.timedelta(days=a[1] % days + 1) <= b[2] < a[2]
        )
        assert got == want


def test_asof_join_reads_its_input_once(spark, scratch):
    spark.range(1_000).selectExpr("id % 7 AS k", "timestamp_seconds(id * 9000) AS t").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    out = jn.asof_join(rows, rows.withColumnRenamed("t", "at"), ["k"], "t", "at", [])
    assert out.where("t = asof_at").count() == 1_000
    assert "FileScan" not in _plan(out)


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    hist = [(rnd.choice([1, 1, 2, 3]), j, t0 + dt.timedelta(days=rnd.randint(0, 60), hours=rnd.choice([0, 12])),
             rnd.choice([None, "x", "y"])) for j in range(120)]
    left = [(rnd.choice([1, 2, 3, 4, None]), i, t0 + dt.timedelta(days=rnd.randint(0, 70), hours=rnd.randint(0, 23)))
            for i in range(200)]
    h = spark.createDataFrame(hist, "k int, j int, at timestamp_ntz, attr string")
    l = spark.createDataFrame(left, "k int, i int, t timestamp_ntz")
    out = jn.asof_join(l, h, ["k"], "t", "at", ["j", "attr"], tiebreak=[F.col("j")], tolerance="10 DAYS")
    got = {r["i"]: (r["asof_j"], r["asof_attr"]) for r in out.collect()}
    for k, i, t in left:
        cands = [x for x in hist if x[0] == k and k is not None and t - dt.timedelta(days=10) <= x[2] <= t]
        best = max(cands, key=lambda x: (x[2], x[1])) if cands else None
        assert got[i] == ((best[1], best[3]) if best else (None, None))


def test_join_methods_pick_their_physical_operator(spark):
    a = spark.range(2000).withColumn("k", F.col("id") % 100)
    b = spark.range(100).withColumnRenamed("id", "k")
    assert "SortMergeJoin" in _plan(jn.join(a, b, "k", "inner", "merge"))
    assert "ShuffledHashJoin" in _plan(jn.join(a, b, "k", "inner", "hash"))
    bands = spark.createDataFrame([(0, 10), (5, 50)], "lo long, hi long")
    theta = a.join(jn.broadcast_if_small(bands, 100), (a["id"] >= bands["lo"]) & (a["id"] < bands["hi"]))
    assert "BroadcastNestedLoopJoin" in _plan(theta)


def test_scalar_lookup_fails_on_two_matches(spark):
    import pytest

    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1, 5), (1, 6)], "k int, v int")
    with pytest.raises(Exception):
        jn.scalar_lookup(left, right, "k", F.col("v"), "v").collect()


def test_comparison_with_own_group_splits_large_groups_off(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([7, 7, 7, *range(20), None]), i, rnd.randint(0, 9)) for i in range(900)]
    df = spark.createDataFrame(rows, "k int, i int, v int")
    for tasks in (2, 50, 10_000):
        found = jn.filter_vs_group(df, ["k"], F.avg("v"), "mean", lambda mean: F.col("v") > mean, tasks)
        groups = {}
        for k, _, v in rows:
            groups.setdefault(k, []).append(v)
        want = sorted(i for k, i, v in rows if k is not None and v > sum(groups[k]) / len(groups[k]))
        assert sorted(r["i"] for r in found.collect()) == want
    assert jn.filter_vs_group(df.limit(0), ["k"], F.avg("v"), "mean", lambda mean: F.col("v") > mean).count() == 0
