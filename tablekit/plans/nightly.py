"""The nightly load: one run takes the order table from yesterday to today.

A folder holds what the load keeps: ``orders`` (the published table), ``keys``
(order ids given to inserts that came without one), ``quarantine`` (feed rows
that cannot be applied) and ``violations`` (rule breaks of the new table).
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.changes import (
    APPLY_PURCHASE_CHANGES_SQL,
    ASSIGN_ORDER_KEYS_SQL,
    CONFORM_SQL_BODY,
    applicable,
    apply_summary,
    assign_keys,
    conform,
    initial_state,
    summarize,
)
from tablekit.plans.common import Tables
from tablekit.plans.maintenance import validate_load
from tablekit.sources.sinks import publish_table, recover
from tablekit.sources.storage import Files, job_dir

KEYS = "ext_ref string, change_seq bigint, new_order_id bigint"
ORDERS = ["order_id", "ext_ref", "member_id", "status", "total_amount", "last_change_seq"]


def start_orders(spark: SparkSession, purchases: DataFrame, folder: str) -> None:
    """Begin an order table from stored order headers."""
    publish_table(spark, initial_state(purchases).withColumn("ext_ref", F.lit(None).cast("string")).select(ORDERS), f"{folder}/orders")
    publish_table(spark, spark.createDataFrame([], KEYS), f"{folder}/keys")


def load_feed(spark: SparkSession, folder: str, feed: DataFrame, tables) -> DataFrame:
    """Apply a raw change feed to the order table in ``folder``.

    Keys are published before the orders that use them, so a run that stops in
    between, or a feed that is loaded twice, finds the same keys again.  The
    table is replaced only if no order id occurs twice; otherwise the load
    raises ``LoadRejected`` and leaves the violations behind.  Feeds must be
    loaded in the order in which they arrived.
    """
    for name in ("orders", "keys", "quarantine"):
        recover(spark, f"{folder}/{name}")
    rows = conform(feed).distinct()
    unnamed = F.col("order_id").isNull() & F.col("ext_ref").isNull()
    reason = F.coalesce("error", F.when(unnamed, F.lit("no_reference")))
    rejected, quarantine = rows.withColumn("error", reason).where("error is not null"), f"{folder}/quarantine"
    if Files(spark, quarantine).exists(quarantine):
        # Rows of earlier feeds stay; a feed that is loaded again adds none.
        rejected = spark.read.schema(rejected.schema).parquet(quarantine).unionByName(rejected).distinct()
    publish_table(spark, rejected, quarantine)

    current = spark.read.parquet(f"{folder}/orders")
    known = spark.read.schema(KEYS).parquet(f"{folder}/keys")
    taken = current.select("order_id").unionAll(known.select("new_order_id"))
    unseen = feed.join(known, ["ext_ref", "change_seq"], "left_anti")
    publish_table(spark, known.unionByName(assign_keys(spark, taken, unseen)), f"{folder}/keys")
    keys = spark.read.schema(KEYS).parquet(f"{folder}/keys")

    inserted = (
        rows.where(F.col("error").isNull() & (F.col("op_code") == "I") & F.col("order_id").isNull())
        .drop("order_id")
        .join(keys.withColumnRenamed("new_order_id", "order_id"), ["ext_ref", "change_seq"])
        .select("order_id", "member_id", "status", F.col("amount").alias("total_amount"), F.col("change_seq").alias("last_change_seq"))
        .join(current.select("order_id"), "order_id", "left_anti")
    )
    state = apply_summary(current, summarize(applicable(rows))).unionByName(inserted)
    names = keys.select(F.col("new_order_id").alias("order_id"), "ext_ref")
    following = state.join(names, "order_id", "left").select(ORDERS)

    def check(written: DataFrame) -> None:
        shops = tables.purchases.groupBy("order_id").agg(F.first("shop_id").alias("shop_id"))
        new = SimpleNamespace(
            purchases=written.join(shops, "order_id", "left"),
            purchase_lines=tables.purchase_lines,
            members=tables.members,
            shops=tables.shops,
        )
        validate_load(spark, new, f"{folder}/violations")

    publish_table(spark, following, f"{folder}/orders", check=check)
    return spark.read.parquet(f"{folder}/orders")


def nightly_order_load(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    folder = job_dir(spark, "nightly_orders")
    start_orders(spark, t.purchases, folder)
    return load_feed(spark, folder, t.purchase_changes, t)


NIGHTLY_ORDER_LOAD_SQL = f"""
SELECT order_id, CAST(NULL AS VARCHAR) AS ext_ref, member_id, status, total_amount, last_change_seq
FROM ({APPLY_PURCHASE_CHANGES_SQL})
UNION ALL
SELECT a.new_order_id, a.ext_ref, c.member_id, c.status, c.amount, a.change_seq
FROM ({ASSIGN_ORDER_KEYS_SQL}) a
JOIN ({CONFORM_SQL_BODY}
SELECT DISTINCT * FROM conformed WHERE error IS NULL AND op_code = 'I' AND order_id IS NULL) c
ON c.change_seq = a.change_seq AND c.ext_ref = a.ext_ref
"""
