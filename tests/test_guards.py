"""Jobs refuse inputs that break their rules instead of returning rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablekit.operators import partitions
from tablekit.plans import lookups, maintenance
from tablekit.plans.common import Tables
from tablekit.sources.sinks import publish_table
from tablekit.sources.tables import SchemaMismatch, declared_schema, read_declared

PURCHASES = (
    "order_id bigint, member_id bigint, shop_id int, ordered_at timestamp_ntz, order_date date, status string, "
    "channel string, pay_method string, total_amount decimal(18,2), coupon_code string, memo string, "
    "loaded_at timestamp_ntz, row_version int"
)


def _order(order_id, member_id=1, shop_id=1, amount="10.00"):
    at = dt.datetime(2024, 5, 1, 10)
    return (order_id, member_id, shop_id, at, at.date(), "PAID", "WEB", "CARD", Decimal(amount), None, None, at, 1)


def test_declared_read_fails_on_a_type_mismatch(spark, scratch):
    path = f"{scratch}/p"
    spark.createDataFrame([_order(1)], PURCHASES).withColumn("shop_id", F.col("shop_id").cast("bigint")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, declared_schema("purchases"))
    good = f"{scratch}/q"
    spark.createDataFrame([_order(1)], PURCHASES).write.parquet(good)
    assert read_declared(spark, good, declared_schema("purchases")).count() == 1


def test_declared_read_checks_every_file(spark, scratch):
    path = f"{scratch}/p"
    whole = spark.createDataFrame([_order(1)], PURCHASES)
    whole.write.parquet(path)
    whole.write.mode("append").parquet(path)
    assert read_declared(spark, path, PURCHASES).count() == 2
    whole.drop("memo").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, PURCHASES)


def test_declared_read_of_a_partitioned_table(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, part string")
    rows.write.partitionBy("part").parquet(f"{scratch}/t")
    assert read_declared(spark, f"{scratch}/t", "id bigint, part string").count() == 2


def test_empty_text_is_refused_as_a_partition_value(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, part string")
    bad = rows.unionAll(spark.createDataFrame([(3, "")], rows.schema))
    path = f"{scratch}/t"
    partitions.write_partitioned(rows, path, "part")
    for write in (
        lambda: partitions.write_partitioned(bad, f"{scratch}/other", "part"),
        lambda: partitions.load_partitions(spark, bad, path, "part"),
        lambda: partitions.load_partitions(spark, bad, path, "part", "replace"),
        lambda: publish_table(spark, bad, path, partition_by="part"),
    ):
        with pytest.raises(Exception, match="empty text"):
            write()
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, rows.collect()))


def test_point_lookup_fails_on_two_matches(spark):
    # Made-up orders: key 7 appears twice.
    df = spark.createDataFrame([_order(7), _order(7), _order(8)], PURCHASES)
    assert lookups.lookup(df, {"order_id": 8}).count() == 1
    assert lookups.lookup(df, {"order_id": 9}).count() == 0
    with pytest.raises(Exception):
        lookups.lookup(df, {"order_id": 7}).collect()


def _tables(spark, folder, orders):
    spark.createDataFrame(orders, PURCHASES).write.parquet(f"{folder}/purchases.parquet")
    spark.createDataFrame(
        [(1, 1, 100, 1, Decimal("10.00"), None, Decimal("10.00"), "NORMAL", None),
         (1, 1, 100, 0, Decimal("10.00"), None, Decimal("10.00"), "NORMAL", None),
         (99, 1, 100, 1, Decimal("1.00"), None, Decimal("1.00"), "NORMAL", None)],
        "order_id bigint, line_no int, goods_id bigint, qty int, unit_price decimal(12,2), discount_rate double, "
        "line_amount decimal(18,2), line_status string, shipped_at timestamp_ntz",
    ).write.parquet(f"{folder}/purchase_lines.parquet")
    spark.createDataFrame([(1,)], "member_id bigint").write.parquet(f"{folder}/members.parquet")
    spark.createDataFrame([(1,)], "shop_id int").write.parquet(f"{folder}/shops.parquet")
    return Tables(spark, folder)


def test_validation_lists_each_rule_and_rejects_repeated_orders(spark, scratch):
    # Made-up load: a negative amount, an unknown member and shop, a repeated
    # line key, a line without an order and a zero quantity.
    t = _tables(spark, f"{scratch}/ok", [_order(1), _order(2, member_id=5, shop_id=9, amount="-3.00")])
    out = {(r["rule"], r["row_key"]): r["n_rows"] for r in maintenance.validate_load(spark, t, f"{scratch}/v1").collect()}
    assert out == {
        ("order_amount_check", "2"): 1,
        ("order_member_ref", "5"): 1,
        ("order_shop_ref", "9"): 1,
        ("line_unique", "1|1"): 2,
        ("line_order_ref", "99"): 1,
        ("line_qty_check", "1|1"): 1,
    }
    dup = _tables(spark, f"{scratch}/dup", [_order(1), _order(1)])
    with pytest.raises(maintenance.LoadRejected):
        maintenance.validate_load(spark, dup, f"{scratch}/v2")
