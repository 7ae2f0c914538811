"""The nightly load, compaction of appended files, and layout advice."""

import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablekit.operators.partitions import compact_partitions
from tablekit.plans import nightly
from tablekit.plans.maintenance import LoadRejected
from tablekit.sources.storage import Files

FEED = (
    "change_seq bigint, order_id bigint, op string, changed_at timestamp_ntz, status string, member_id bigint, "
    "amount_text string, expected_version int, ext_ref string, batch_id int, arrived_at timestamp_ntz"
)


def change(seq, order_id, op, status, amount="5", ext_ref=None):
    at = dt.datetime(2024, 1, seq)
    return (seq, order_id, op, at, status, 7, amount, None, ext_ref, seq, at)


@pytest.fixture()
def tables(spark):
    """Two orders and their surroundings, made up for the tests."""
    return SimpleNamespace(
        purchases=spark.createDataFrame([(1, 7, "ORDERED", 1), (2, 7, "ORDERED", 1)], "order_id bigint, member_id bigint, status string, shop_id int")
        .withColumn("total_amount", F.lit(3).cast("decimal(18,2)")),
        purchase_lines=spark.createDataFrame([(1, 1, 1)], "order_id bigint, line_no int, qty int"),
        members=spark.createDataFrame([(7,)], "member_id bigint"),
        shops=spark.createDataFrame([(1,)], "shop_id int"),
    )


def test_a_feed_loaded_twice_adds_nothing(spark, scratch, tables):
    nightly.start_orders(spark, tables.purchases, scratch)
    feed = spark.createDataFrame(
        [
            change(1, 1, "U", "PAID"),
            change(2, 2, "D", None, None),
            change(3, None, "I", "ORDERED", ext_ref="a"),
            change(3, None, "I", "ORDERED", ext_ref="a"),
            change(4, None, "i ", "PAID", ext_ref="b"),
            change(5, None, "I", "PAID"),
            change(6, 1, "X", "PAID"),
        ],
        FEED,
    )
    expected = [(1, None, "PAID", 1), (3, "a", "ORDERED", 3), (4, "b", "PAID", 4)]
    for _ in range(2):
        orders = nightly.load_feed(spark, scratch, feed, tables)
        assert sorted(tuple(r) for r in orders.select("order_id", "ext_ref", "status", "last_change_seq").collect()) == expected
    refused = spark.read.parquet(f"{scratch}/quarantine").select("change_seq", "error").collect()
    assert sorted(map(tuple, refused)) == [(5, "no_reference"), (6, "bad_op")]
    later = spark.createDataFrame([change(7, 3, "U", "SHIPPED"), change(8, None, "I", "PAID", ext_ref="c")], FEED)
    orders = nightly.load_feed(spark, scratch, later, tables)
    assert sorted(tuple(r) for r in orders.select("order_id", "ext_ref", "status").collect()) == [
        (1, None, "PAID"), (3, "a", "SHIPPED"), (4, "b", "PAID"), (5, "c", "PAID")
    ]


def test_rejected_rows_of_every_feed_are_kept(spark, scratch, tables):
    nightly.start_orders(spark, tables.purchases, scratch)
    for seq in (1, 2, 2):
        nightly.load_feed(spark, scratch, spark.createDataFrame([change(seq, 1, "X", "PAID")], FEED), tables)
    assert sorted(r["change_seq"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [1, 2]


def test_repeated_order_ids_are_not_published(spark, scratch, tables):
    tables.purchases = tables.purchases.unionAll(tables.purchases.where("order_id = 2"))
    nightly.start_orders(spark, tables.purchases, scratch)
    with pytest.raises(LoadRejected):
        nightly.load_feed(spark, scratch, spark.createDataFrame([change(1, 1, "U", "PAID")], FEED), tables)
    stored = spark.read.parquet(f"{scratch}/orders")
    assert {r["status"] for r in stored.collect()} == {"ORDERED"}


def test_compaction_merges_small_files_only_where_needed(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.range(0, 1_000).select("id", F.when(F.col("id") % 10 > 0, F.concat(F.lit("p "), F.col("id") % 3)).alias("p"))
    rows.repartition(6).write.partitionBy("p").parquet(path)
    files = lambda: {f for f, _, _ in Files(spark, path).list_files(path)}
    content = lambda: sorted(((r["id"], r["p"]) for r in spark.read.parquet(path).collect()), key=str)
    before = content()
    compact_partitions(spark, path, "p", rows_per_file=120)
    assert content() == before
    compact = files()
    for r in rows.groupBy("p").count().collect():
        folder = "__HIVE_DEFAULT_PARTITION__" if r["p"] is None else r["p"]
        own = [f for f in compact if f"/p={folder}/" in f]
        assert 1 <= len(own) <= math.ceil(r["count"] / 120)
    compact_partitions(spark, path, "p", rows_per_file=120)
    assert files() == compact
    spark.createDataFrame([(1_000, "p 1")], rows.schema).coalesce(1).write.mode("append").partitionBy("p").parquet(path)
    compact_partitions(spark, path, "p", rows_per_file=1_000)
    assert {f for f in compact if "/p=__HIVE" not in f} & files() == set()
    assert len(content()) == 1_001
