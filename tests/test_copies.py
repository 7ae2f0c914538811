"""Copies of the orders follow the change feed file by file and bucket by bucket."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tablekit.operators import layout as lo
from tablekit.plans import copies, layouts
from tablekit.sources.storage import shared_dir
from feed import CHANGES, change

AT = dt.datetime(2024, 1, 1)


def files(path):
    return {f for f in os.listdir(path) if f.endswith(".parquet")}


def rows(table):
    return sorted((tuple(r) for r in table.select(copies.COPY_COLUMNS).collect()), key=lambda r: r[2])


@pytest.fixture()
def stored(spark, scratch):
    """Orders made up for the test: 200 members with five each, 100 guest orders."""
    made = [(m, AT + dt.timedelta(hours=n), 5 * m + n, "PAID", 10) for m in range(200) for n in range(5)]
    made += [(None, AT, 2_000 + n, "PAID", None) for n in range(100)]
    orders = spark.createDataFrame(made, "member_id long, ordered_at timestamp_ntz, order_id long, status string, total_amount int")
    orders = orders.select("member_id", "ordered_at", "order_id", "status", F.col("total_amount").cast("decimal(18,2)"))
    lo.write_sorted(orders, f"{scratch}/covering", copies.COPY_KEYS, files=10)
    lo.write_buckets(orders, f"{scratch}/bucketed", ["member_id"], 16)
    lo.write_buckets(copies.totals_of(orders), f"{scratch}/totals", ["member_id"], 16)
    return scratch


FEED = [
    change(1, 51, "U", member=150), change(2, 52, "D"), change(3, 53, "D"), change(4, 53, "I", member=10, status="NEW"),
    change(5, 2_001, "U", status="LOST"), change(6, 9_000, "I", amount="7.50"),
]


def test_only_touched_files_and_buckets_change(spark, stored):
    covering, bucketed = f"{stored}/covering", f"{stored}/bucketed"
    before = files(covering), files(bucketed)
    refresh = lambda: copies.refresh_orders(spark, covering, bucketed, spark.createDataFrame(FEED, CHANGES), 16)
    refresh()
    read = lambda path: spark.read.schema(copies.copy_schema()).parquet(path)
    found = {r[2]: r for r in rows(read(covering))}
    assert rows(read(covering)) == rows(read(bucketed)) and len(found) == 1_100
    assert found[51][0] == 150 and found[51][1] == AT + dt.timedelta(hours=1) and 52 not in found
    assert found[53] == (10, None, 53, "NEW", None) and found[2_001][3] == "LOST"
    assert found[9_000][:4] == (None, None, 9_000, None) and str(found[9_000][4]) == "7.50"
    # Members 10 and 150 and the guests: at most three buckets and as many ranges of the sorted copy, one of them twice.
    assert len(before[1] - files(bucketed)) <= 3 and len(before[0] & files(covering)) >= 5
    after = files(covering), files(bucketed)
    refresh()
    assert (files(covering), files(bucketed)) == after
    held = lambda name: {int(re.search(r"_(\d+)\.", f).group(1)) for f in files(bucketed) if f == name}
    table = lo.open_buckets(spark, bucketed, copies.copy_schema(), ["member_id"], 16)
    placed = table.select(F.substring_index("_metadata.file_path", "/", -1).alias("file"), lo.bucket_of(["member_id"], 16).alias("b")).distinct()
    assert all(held(r["file"]) == {r["b"]} for r in placed.collect())


def test_changes_are_worked_out_once_for_all_copies(spark, stored):
    seen = spark.sparkContext.accumulator(0)

    def note(order):
        seen.add(1)
        return order

    feed = spark.createDataFrame(FEED, CHANGES).withColumn("order_id", F.udf(note, "long").asNondeterministic()("order_id"))
    copies.refresh_orders(spark, f"{stored}/covering", f"{stored}/bucketed", feed, 16)
    assert seen.value == len(FEED)
    read = lambda name: rows(spark.read.schema(copies.copy_schema()).parquet(f"{stored}/{name}"))
    assert read("covering") == read("bucketed") and len(read("covering")) == 1_100


def test_a_changed_order_that_was_stored_twice_is_kept_once(spark, scratch):
    made = [(m, AT, order, "PAID", None) for m, order in ((1, 10), (1, 10), (None, 11), (None, 11), (2, None))]
    orders = spark.createDataFrame(made, copies.copy_schema())
    lo.write_sorted(orders, f"{scratch}/covering", copies.COPY_KEYS, files=2)
    lo.write_buckets(orders, f"{scratch}/bucketed", ["member_id"], 4)
    feed = spark.createDataFrame([change(1, 10, "U", status="LOST"), change(2, None, "I", member=3)], CHANGES)
    copies.refresh_orders(spark, f"{scratch}/covering", f"{scratch}/bucketed", feed, 4)
    wanted = [(1, AT, 10, "LOST", None), (2, AT, None, "PAID", None), (None, AT, 11, "PAID", None), (None, AT, 11, "PAID", None)]
    for name in ("covering", "bucketed"):
        found = spark.read.schema(copies.copy_schema()).parquet(f"{scratch}/{name}").collect()
        assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_buckets_join_and_group_in_place_after_a_refresh(spark, stored):
    bucketed = f"{stored}/bucketed"
    copies.refresh_orders(spark, f"{stored}/covering", bucketed, spark.createDataFrame(FEED, CHANGES), 16)
    orders = lo.open_buckets(spark, bucketed, copies.copy_schema(), ["member_id"], 16)
    totals = spark.read.schema(copies.TOTALS_SCHEMA).parquet(f"{stored}/totals").schema
    totals = lo.open_buckets(spark, f"{stored}/totals", totals, ["member_id"], 16)
    for query in (orders.groupBy("member_id").count(), orders.join(totals.hint("merge"), "member_id")):
        assert query.count() > 0
        assert "Exchange" not in query._jdf.queryExecution().executedPlan().toString()


def test_totals_catch_up_after_a_stop_between_both_tables(spark, stored, monkeypatch):
    changes = spark.createDataFrame(FEED, CHANGES)
    run = lambda: copies.refresh_totals(spark, f"{stored}/totals", f"{stored}/bucketed", changes, 16)
    real = lo.refresh_buckets

    def stop(path, *rest):
        if path.endswith("bucketed"):
            raise RuntimeError("stopped")
        real(path, *rest)

    monkeypatch.setattr(lo, "refresh_buckets", stop)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(lo, "refresh_buckets", real)
    run()
    orders = spark.read.schema(copies.copy_schema()).parquet(f"{stored}/bucketed")
    totals = spark.read.schema(copies.TOTALS_SCHEMA).parquet(f"{stored}/totals")
    assert sorted(totals.collect(), key=str) == sorted(copies.totals_of(orders).collect(), key=str)
    before = files(f"{stored}/totals"), files(f"{stored}/bucketed")
    run()
    assert (files(f"{stored}/totals"), files(f"{stored}/bucketed")) == before


def test_one_hot_key_gets_several_writers(spark, scratch):
    hot = spark.range(1_000).select(F.lit(7).cast("long").alias("k"), "id")
    lo.write_buckets(hot, f"{scratch}/hot", ["k"], 4, rows_per_file=100)
    assert len(files(f"{scratch}/hot")) >= 5
    table = lo.open_buckets(spark, f"{scratch}/hot", hot.schema, ["k"], 4)
    assert table.groupBy("k").count().collect() == [(7, 1_000)]


def test_bucketed_orders_are_written_once(spark, tiny):
    first = layouts.member_totals_bucketed(spark, tiny)
    folder = shared_dir(spark)
    listed = lambda: {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}
    layouts.layout_cocluster_orders(spark, tiny).count()
    before = listed()
    assert before
    again = layouts.member_totals_bucketed(spark, tiny)
    joined = layouts.layout_cocluster_orders(spark, tiny)
    assert sorted(again.collect(), key=str) == sorted(first.collect(), key=str) and joined.count() > 0
    assert listed() == before
    for query in (again, joined):
        assert "Exchange" not in query._jdf.queryExecution().executedPlan().toString()
