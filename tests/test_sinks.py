"""Writers: appends, file caps, staged publishing, partition changes and
recovery of a publish that stopped part way."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablekit.operators import partitions as pt
from tablekit.sources import sinks


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def test_append_keeps_existing_files(spark, scratch):
    target = f"{scratch}/t"
    df = spark.range(100)
    sinks.append(df.where("id < 50"), target)
    first = _files(target)
    sinks.append(df.where("id >= 50"), target)
    after = _files(target)
    assert all(after.get(p) == m for p, m in first.items())
    assert spark.read.parquet(target).count() == 100


def test_write_parallel_caps_rows_per_file(spark, scratch):
    target = f"{scratch}/t"
    sinks.write_parallel(spark.range(1000), target, 3, 170)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in _files(target)]
    assert sum(counts) == 1000 and max(counts) <= 170


def test_publish_table_may_read_its_own_target(spark, scratch):
    target = f"{scratch}/t"
    sinks.publish_table(spark, spark.range(10), target)
    sinks.publish_table(spark, spark.read.parquet(target).withColumn("id", F.col("id") + 100), target)
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == list(range(100, 110))


def test_recover_finishes_a_stopped_partition_publish(spark, scratch):
    target = f"{scratch}/t"
    df = spark.range(30).withColumn("p", F.col("id") % 3)
    df.write.partitionBy("p").parquet(target)
    staging = target + "._staging"
    df.where("p = 1").withColumn("id", F.col("id") + 1000).write.partitionBy("p").parquet(staging)
    # A publish that stopped after writing its manifest: p=1 replaced, p=2 removed.
    with open(target + "._publish.json", "w") as fh:
        json.dump({"kind": "partitions", "staging": staging, "replace": ["p=1"], "remove": ["p=2"]}, fh)
    sinks.recover(spark, target)
    rows = spark.read.parquet(target)
    assert sorted(r["p"] for r in rows.select("p").distinct().collect()) == [0, 1]
    assert rows.where("p = 1").agg(F.min("id")).first()[0] >= 1000
    assert not os.path.exists(target + "._publish.json")
    sinks.recover(spark, target)
    assert rows.count() == 20


def test_update_partitions_touches_only_affected_partitions(spark, scratch):
    target = f"{scratch}/t"
    rows = [(i, ["NEW", "OLD", "DONE"][i % 3]) for i in range(60)]
    pt.write_partitioned(spark.createDataFrame(rows, "id long, state string"), target, "state", keys=["id"])
    before = {p: m for p, m in _files(target).items() if "state=DONE" in p}
    pred = (F.col("state") == "NEW") & (F.col("id") < 30)
    pt.update_partitions(spark, target, "state", pred, {"state": F.lit("OLD")})
    after = _files(target)
    assert all(after.get(p) == m for p, m in before.items())
    got = {r["id"]: r["state"] for r in spark.read.parquet(target).collect()}
    want = {i: ("OLD" if s == "NEW" and i < 30 else s) for i, s in rows}
    assert got == want
    pt.update_partitions(spark, target, "state", pred, {"state": F.lit("OLD")})
    assert {r["id"]: r["state"] for r in spark.read.parquet(target).collect()} == want


def test_delete_partitions_drops_emptied_and_rewrites_partial(spark, scratch):
    target = f"{scratch}/t"
    df = spark.range(100).withColumn("m", (F.col("id") / 10).cast("int"))
    pt.write_partitioned(df, target, "m", keys=["id"])
    untouched = {p: t for p, t in _files(target).items() if "m=9" in p}
    pt.delete_partitions(spark, target, "m", F.col("id") < 35)
    dirs = sorted(d for d in os.listdir(target) if d.startswith("m="))
    assert dirs == [f"m={i}" for i in range(3, 10)]
    assert sorted(r[0] for r in spark.read.parquet(target).select("id").collect()) == list(range(35, 100))
    assert all(_files(target).get(p) == t for p, t in untouched.items())


def test_replace_partitions_twice_equals_once(spark, scratch):
    target = f"{scratch}/t"
    df = spark.range(40).withColumn("d", F.col("id") % 4)
    pt.write_partitioned(df, target, "d", keys=["id"])
    batch = spark.createDataFrame([(1000, 1)], "id long, d long")
    for _ in range(2):
        pt.load_partitions(spark, batch, target, "d", mode="replace", replace=[1, 2])
    got = sorted(map(tuple, spark.read.parquet(target).select("id", "d").collect()))
    want = sorted([(i, i % 4) for i in range(40) if i % 4 in (0, 3)] + [(1000, 1)])
    assert got == want


def test_update_from_fails_on_a_repeated_source_key(spark):
    import pytest

    from tablekit.operators import dml

    target = spark.createDataFrame([(1, True), (2, True)], "k long, active boolean")
    ok = dml.update_from(target, spark.createDataFrame([(2,)], "k long"), ["k"], {"active": F.lit(False)})
    assert sorted(map(tuple, ok.collect())) == [(1, True), (2, False)]
    twice = spark.createDataFrame([(2,), (2,)], "k long")
    with pytest.raises(Exception):
        dml.update_from(target, twice, ["k"], {"active": F.lit(False)}).collect()


def test_merge_branches_and_repeat_guard(spark):
    import pytest

    from tablekit.operators import dml

    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], "k long, v string, ver int")
    source = spark.createDataFrame([(2, "B", False), (3, None, True), (4, "D", False), (5, "E", True)], "k long, v string, gone boolean")
    out = dml.merge(
        target, source, ["k"],
        {"v": F.coalesce(F.col("src.v"), F.col("tgt.v")), "ver": F.col("tgt.ver") + 1},
        F.col("src.gone"),
        {"v": F.col("src.v"), "ver": F.lit(1)},
    )
    assert sorted(map(tuple, out.collect())) == [(1, "a", 1), (2, "B", 2), (4, "D", 1)]
    with pytest.raises(Exception):
        dml.merge(target, source.unionByName(source), ["k"], {}, None, {}).collect()
