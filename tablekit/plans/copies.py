"""Stored copies of the order table that follow its changes.

Searches by member read a narrow copy sorted on (member_id, ordered_at); joins
and totals per member read a copy in buckets of member_id; dashboards read the
totals themselves.  When orders change, each of them works out what differs
from its own content, so a run that stops half way is finished by the next one,
and a refresh without news writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.operators import layout as lo
from tablekit.plans.changes import APPLY_PURCHASE_CHANGES_SQL, CONFORM_SQL_BODY, applicable, apply_summary, conform, summarize
from tablekit.plans.common import Tables, money_sum
from tablekit.sources.sinks import recover
from tablekit.sources.storage import job_dir, write_once
from tablekit.sources.tables import declared_schema

COPY_COLUMNS = ["member_id", "ordered_at", "order_id", "status", "total_amount"]
COPY_KEYS = ["member_id", "ordered_at", "order_id"]
TOTALS_SCHEMA = (
    "member_id bigint, n_orders bigint, n_cancelled bigint, spend decimal(28,2), largest_amount decimal(18,2)"
)
BUCKETS = 64


def copy_schema() -> StructType:
    declared = declared_schema("purchases")
    return StructType([declared[c] for c in COPY_COLUMNS])


def _difference(old: DataFrame, new: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows to take out of a stored table and rows to put in.

    They are written first, because the table they come from is about to change.
    """
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    sides = both.groupBy(old.columns).agg(F.min("_new").alias("_new"), F.max("_new").alias("_any_new"))
    differing = write_once(sides.where("_new = _any_new").drop("_any_new"), f"{folder}/difference")
    return differing.where("not _new").drop("_new"), differing.where("_new").drop("_new")


def change_summary(spark: SparkSession, changes: DataFrame) -> DataFrame:
    """What raw ``changes`` do to each order, stored for all joins with it."""
    return write_once(summarize(applicable(conform(changes))), job_dir(spark, "change_summary"))


def changed_orders(copy: DataFrame, summary: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The orders of ``copy`` that ``summary`` may change, before and after.

    ``ordered_at`` stays, but an order that is new or was deleted in between has none.
    """
    before = copy.join(summary.select("order_id"), "order_id", "left_semi").select(COPY_COLUMNS)
    before = write_once(before, f"{folder}/before")
    after = apply_summary(before.withColumn("last_change_seq", F.lit(None).cast("bigint")), summary)
    kept = before.join(summary.where("last_d is null"), "order_id", "left_semi").select("order_id", "ordered_at")
    return before, after.join(kept, "order_id", "left").select(COPY_COLUMNS)


def order_changes(spark: SparkSession, path: str, summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that ``summary`` takes out of the copy at ``path`` and those it puts in."""
    recover(spark, path)
    stored, folder = spark.read.schema(copy_schema()).parquet(path), job_dir(spark, "order_changes")
    return _difference(*changed_orders(stored, summary, folder), folder)


def refresh_orders(spark: SparkSession, covering: str, bucketed: str, changes: DataFrame, buckets: int = BUCKETS) -> None:
    """Apply raw ``changes`` to the copy sorted by member at ``covering`` and to that in buckets at ``bucketed``."""
    summary = change_summary(spark, changes)
    gone, arriving = order_changes(spark, covering, summary)
    lo.refresh_sorted(spark, covering, COPY_KEYS, arriving, gone)
    refresh_bucketed(spark, bucketed, summary, buckets)


def refresh_bucketed(spark: SparkSession, path: str, summary: DataFrame, buckets: int) -> None:
    gone, arriving = order_changes(spark, path, summary)
    lo.refresh_buckets(path, ["member_id"], buckets, arriving, gone)


def refresh_order_layouts(spark: SparkSession, base: str) -> DataFrame:
    """Orders by member and time, kept current from the change feed without rebuilding the copy."""
    t, folder = Tables(spark, base), job_dir(spark, "order_copies")
    orders = t.purchases.select(COPY_COLUMNS)
    lo.write_sorted(orders, f"{folder}/covering", COPY_KEYS)
    lo.write_buckets(orders, f"{folder}/bucketed", ["member_id"], BUCKETS)
    refresh_orders(spark, f"{folder}/covering", f"{folder}/bucketed", t.purchase_changes)
    return spark.read.schema(copy_schema()).parquet(f"{folder}/covering")


REFRESH_ORDER_LAYOUTS_SQL = f"""
SELECT a.member_id, p.ordered_at, a.order_id, a.status, a.total_amount
FROM ({APPLY_PURCHASE_CHANGES_SQL}) a
LEFT JOIN purchases p ON p.order_id = a.order_id
 AND p.order_id NOT IN ({CONFORM_SQL_BODY} SELECT order_id FROM conformed WHERE error IS NULL AND op_code = 'D')
"""


def totals_of(orders: DataFrame) -> DataFrame:
    """Orders, cancelled orders, spend and largest order per member; guests form one row."""
    return orders.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("status") == "CANCELLED").alias("n_cancelled"),
        F.coalesce(money_sum("total_amount"), F.lit(0).cast("decimal(28,2)")).alias("spend"),
        F.max("total_amount").alias("largest_amount"),
    )


def refresh_totals(spark: SparkSession, totals: str, orders: str, changes: DataFrame, buckets: int = BUCKETS) -> None:
    """Apply raw ``changes`` to the bucketed ``orders`` and to their ``totals``.

    Only members who have or had a changed order are added up again.  The totals
    are published first: until the orders follow, another run finds the same members.
    """
    recover(spark, totals)
    gone, arriving = order_changes(spark, orders, change_summary(spark, changes))
    stored = spark.read.schema(copy_schema()).parquet(orders)
    members = gone.unionByName(arriving).select("member_id").distinct()
    theirs = lo.match_rows(stored, members, "left_semi")
    new = totals_of(lo.match_rows(theirs, gone).unionByName(arriving))
    known = lo.match_rows(spark.read.schema(TOTALS_SCHEMA).parquet(totals), members, "left_semi")
    old_totals, new_totals = _difference(known, new, job_dir(spark, "total_changes"))
    lo.refresh_buckets(totals, ["member_id"], buckets, new_totals, old_totals)
    lo.refresh_buckets(orders, ["member_id"], buckets, arriving, gone)


def refresh_member_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order totals per member, kept current from the change feed."""
    t, folder = Tables(spark, base), job_dir(spark, "member_totals")
    orders = t.purchases.select(COPY_COLUMNS)
    lo.write_buckets(orders, f"{folder}/orders", ["member_id"], BUCKETS)
    lo.write_buckets(totals_of(orders), f"{folder}/totals", ["member_id"], BUCKETS)
    refresh_totals(spark, f"{folder}/totals", f"{folder}/orders", t.purchase_changes)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{folder}/totals")


REFRESH_MEMBER_TOTALS_SQL = f"""
SELECT member_id, count(*) AS n_orders, count(*) FILTER (WHERE status = 'CANCELLED') AS n_cancelled,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS spend, max(total_amount) AS largest_amount
FROM ({APPLY_PURCHASE_CHANGES_SQL}) GROUP BY member_id
"""
