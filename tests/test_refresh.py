"""Stored copies and dimensions that follow their source without a rebuild."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablekit.operators.layout import refresh_sorted, write_sorted
from tablekit.plans.history import scd2_versions
from tablekit.sources.sinks import publish_table
from tablekit.sources.tables import declared_schema
from tablekit.streaming.member_dimension import VERSION_COLUMNS, MemberDimension, run_member_stream

LINES = "k int, n int, note string"


def stored_files(path):
    return {f for f in os.listdir(path) if f.endswith(".parquet")}


def content_of(spark, path):
    return [tuple(r) for r in spark.read.parquet(path).collect()]


def content(spark, path):
    return sorted(content_of(spark, path))


def test_refresh_rewrites_only_files_that_change(spark, scratch):
    path = f"{scratch}/copy"
    rows = [(k, n, "x") for k in range(40) for n in range(5)]
    write_sorted(spark.createDataFrame(rows, LINES), path, ["k", "n"], files=8)
    before = stored_files(path)
    new = [(3, 9, None), (3, 9, None), (3, 1, "x"), (-5, 0, "first"), (90, 0, "last")]
    gone = spark.createDataFrame([(20,), (500,)], "k int")
    wanted = sorted([r for r in rows if r[0] != 20] + new[:2] + new[3:], key=str)
    for _ in range(2):
        refresh_sorted(spark, path, ["k", "n"], spark.createDataFrame(new, LINES), gone)
        assert sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=str) == wanted
        after = stored_files(path)
        assert len(before & after) >= 5
        ranges = [
            (r["low"], r["high"])
            for r in spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(
                F.min(F.struct("k", "n")).alias("low"), F.max(F.struct("k", "n")).alias("high")
            ).orderBy("low").collect()
        ]
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    first = stored_files(path)
    refresh_sorted(spark, path, ["k", "n"], spark.createDataFrame(new, LINES), gone)
    assert stored_files(path) == first


def test_refresh_works_out_new_and_removed_rows_once(spark, scratch):
    path, schema = f"{scratch}/copy", LINES
    rows = [(k, n, "x") for k in [*range(20), None] for n in [0, 1, 1, None]]
    write_sorted(spark.createDataFrame(rows, schema), path, ["k", "n"], files=4)
    seen = spark.sparkContext.accumulator(0)

    def note(k):
        seen.add(1)
        return k

    once = lambda values, schema: spark.createDataFrame(values, schema).withColumn("k", F.udf(note, "int").asNondeterministic()("k"))
    new = [(None, 1, "x"), (3, None, "y"), (3, 1, "x"), (3, 1, "x"), (3, 1, "x"), (12, None, None)]
    refresh_sorted(spark, path, ["k", "n"], once(new, schema), once([(7,), (7,), (50,)], "k int"))
    assert seen.value == len(new) + 3
    wanted = [r for r in rows if r[0] != 7] + [(3, None, "y"), (3, 1, "x"), (12, None, None)]
    assert sorted(content_of(spark, path), key=str) == sorted(wanted, key=str)
    last = lambda r: [(v is None, v or 0) for v in r[:2]]
    for name in stored_files(path):
        stored = [tuple(r) for r in spark.read.parquet(f"{path}/{name}").collect()]
        assert stored == sorted(stored, key=last)
    refresh_sorted(spark, path, ["k", "n"], spark.createDataFrame([], schema), spark.createDataFrame([(None,)], "k int"))
    assert sorted(content_of(spark, path), key=str) == sorted((r for r in wanted if r[0] is not None), key=str)


def test_refresh_of_an_empty_copy(spark, scratch):
    path = f"{scratch}/copy"
    write_sorted(spark.createDataFrame([], LINES), path, ["k", "n"], files=2)
    refresh_sorted(spark, path, ["k", "n"], spark.createDataFrame([(1, 1, "a")], LINES), spark.createDataFrame([], "k int"))
    assert content(spark, path) == [(1, 1, "a")]


def test_replaced_tables_of_others_are_kept(spark, scratch):
    path = f"{scratch}/table"
    spark.range(3).write.parquet(path)
    publish_table(spark, spark.range(5), path)
    (kept,) = os.listdir(f"{path}._replaced")
    assert spark.read.parquet(f"{path}._replaced/{kept}/table").count() == 3
    publish_table(spark, spark.range(7), path)
    assert os.listdir(f"{path}._replaced") == [kept]
    assert spark.read.parquet(path).count() == 7


def test_member_dimension_does_not_depend_on_arrival(spark, scratch):
    schema = declared_schema("member_history")

    def change(change_id, member, day, grade, status):
        at = dt.datetime(2024, 1, day)
        known = {"change_id": change_id, "member_id": member, "changed_at": at, "grade": grade, "status": status,
                 "source": "test", "loaded_at": at}
        return tuple(known.get(f.name) for f in schema.fields)

    rows = [change(1, 7, 1, "GOLD", "ACTIVE"), change(2, 7, 9, None, "LEFT"), change(3, 7, 5, "VIP", None), change(4, 8, 2, None, None)]
    frame = lambda *picked: spark.createDataFrame([rows[i] for i in picked], schema)
    dimension = MemberDimension(spark, f"{scratch}/dimension", buckets=4)
    for batch in ([1, 3], [0, 1], [2], [2], []):  # late, delivered again, replayed and empty
        dimension.apply_batch(frame(*batch))
    key = lambda r: r["change_id"]
    expected = sorted(scd2_versions(frame(0, 1, 2, 3)).select(VERSION_COLUMNS).collect(), key=key)
    assert sorted(dimension.current().collect(), key=key) == expected
    assert [r["grade"] for r in expected] == ["GOLD", "VIP", "VIP", None]


def test_waiting_history_files_make_one_batch(spark, scratch):
    schema = declared_schema("member_history")
    folders = [f"{scratch}/{name}" for name in ("landing", "dimension", "checkpoint")]

    def arrive(ids, files):
        known = lambda i: {"change_id": i, "member_id": i % 3, "changed_at": dt.datetime(2024, 1, 1 + i), "grade": f"G{i}",
                           "source": "test", "loaded_at": dt.datetime(2024, 3, 1)}
        rows = [tuple(known(i).get(f.name) for f in schema.fields) for i in ids]
        spark.createDataFrame(rows, schema).repartition(files).write.mode("append").parquet(folders[0])
        return sorted(r["change_id"] for r in run_member_stream(spark, *folders).collect())

    batches = lambda: sorted(f for f in os.listdir(f"{folders[2]}/commits") if f.isdigit())
    assert arrive([1, 2, 5, 6, 6, 8], files=4) == [1, 2, 5, 6, 8]
    assert batches() == ["0"]
    assert arrive([3, 4, 6], files=2) == [1, 2, 3, 4, 5, 6, 8]  # change 6 is delivered again
    assert batches() == ["0", "1"]
