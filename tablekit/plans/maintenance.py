"""Bulk DML and data-quality jobs on members, goods, orders and lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.names import with_name_key
from tablekit.operators import dml
from tablekit.operators import sequences as sq
from tablekit.plans.common import LINE_COLUMNS, Tables
from tablekit.sources.sinks import publish_table
from tablekit.sources.storage import job_dir


def insert_unknown_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Placeholder members for buyer ids that orders reference but members lack."""
    t = Tables(spark, base)
    buyers = t.purchases.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    unknown = buyers.join(t.members.select("member_id"), "member_id", "left_anti").select(
        "member_id", F.lit("UNKNOWN").alias("status"), F.lit(1).alias("row_version")
    )
    return dml.insert(t.members, unknown).select("member_id", "login_id", "status", "row_version")


INSERT_UNKNOWN_BUYERS_SQL = """
SELECT member_id, login_id, status, row_version FROM members
UNION ALL
SELECT DISTINCT member_id, NULL, 'UNKNOWN', 1 FROM purchases
WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
"""


def reprice_coupon_orders(spark: SparkSession, base: str) -> DataFrame:
    """10% off orders with coupon SALE10%, version raised; all other rows unchanged."""
    p = Tables(spark, base).purchases
    out = dml.update(
        p,
        F.col("coupon_code") == "SALE10%",
        {
            "total_amount": F.round(F.col("total_amount") * F.lit(Decimal("0.9")), 2),
            "row_version": F.col("row_version") + 1,
        },
    )
    return out.select("order_id", "coupon_code", "total_amount", "row_version")


REPRICE_COUPON_ORDERS_SQL = """
SELECT order_id, coupon_code,
       CASE WHEN coupon_code = 'SALE10%' THEN CAST(round(total_amount * 0.9, 2) AS DECIMAL(18,2)) ELSE total_amount END AS total_amount,
       CASE WHEN coupon_code = 'SALE10%' THEN row_version + 1 ELSE row_version END AS row_version
FROM purchases
"""


def delete_old_cancelled(spark: SparkSession, base: str) -> DataFrame:
    """Cancelled orders from before July 2023 removed; a NULL predicate keeps the row."""
    p = Tables(spark, base).purchases
    out = dml.delete(p, (F.col("status") == "CANCELLED") & (F.col("order_date") < F.lit(dt.date(2023, 7, 1))))
    return out.select("order_id", "status", "order_date")


DELETE_OLD_CANCELLED_SQL = """
SELECT order_id, status, order_date FROM purchases
WHERE NOT coalesce(status = 'CANCELLED' AND order_date < DATE '2023-07-01', false)
"""


def deactivate_unpriced_goods(spark: SparkSession, base: str) -> DataFrame:
    """Goods whose price was withdrawn become inactive with no list price."""
    t = Tables(spark, base)
    source = t.goods_prices.where(F.col("price").isNull()).select("goods_id").distinct()
    out = dml.update_from(t.goods, source, ["goods_id"], {"is_active": F.lit(False), "list_price": F.lit(None)})
    return out.select("goods_id", "is_active", "list_price")


DEACTIVATE_UNPRICED_GOODS_SQL = """
SELECT goods_id,
       CASE WHEN goods_id IN (SELECT goods_id FROM goods_prices WHERE price IS NULL) THEN false ELSE is_active END AS is_active,
       CASE WHEN goods_id IN (SELECT goods_id FROM goods_prices WHERE price IS NULL) THEN NULL ELSE list_price END AS list_price
FROM goods
"""


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line row once with its number of copies (NULLs equal)."""
    return lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_redelivered_lines(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated order lines, written as a table and read back."""
    target = job_dir(spark, "lines_deduplicated")
    publish_table(spark, dedupe_lines(Tables(spark, base).purchase_lines), target)
    return spark.read.parquet(target).select(*LINE_COLUMNS, "copies")


DEDUPE_REDELIVERED_LINES_SQL = f"""
SELECT {', '.join(LINE_COLUMNS)}, count(*) AS copies FROM purchase_lines GROUP BY ALL
"""


def purchase_violations(t: Tables) -> DataFrame:
    p, lines = t.purchases, t.purchase_lines
    return dml.validate(
        [
            ("order_unique", dml.unique_violations(p, ["order_id"])),
            ("order_amount_check", dml.check_violations(p, F.col("total_amount") >= 0, ["order_id"])),
            ("order_member_ref", dml.reference_violations(p, "member_id", t.members, "member_id")),
            ("order_shop_ref", dml.reference_violations(p, "shop_id", t.shops, "shop_id")),
            ("line_unique", dml.unique_violations(lines, ["order_id", "line_no"])),
            ("line_order_ref", dml.reference_violations(lines, "order_id", p, "order_id")),
            ("line_qty_check", dml.check_violations(lines, F.col("qty") > 0, ["order_id", "line_no"])),
        ]
    )


class LoadRejected(RuntimeError):
    """The load breaks a rule that must hold before it is published."""


def validate_load(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write the violations table; fail the load when order keys repeat."""
    publish_table(spark, purchase_violations(t), target)
    out = spark.read.parquet(target)
    dupes = out.where(F.col("rule") == "order_unique").limit(1).count()
    if dupes:
        raise LoadRejected("order_id appears on more than one order row")
    return out


def validate_purchase_load(spark: SparkSession, base: str) -> DataFrame:
    return validate_load(spark, Tables(spark, base), job_dir(spark, "load_violations"))


VALIDATE_PURCHASE_LOAD_SQL = """
SELECT 'order_unique' AS rule, CAST(order_id AS VARCHAR) AS row_key, count(*) AS n_rows FROM purchases
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_amount_check', CAST(order_id AS VARCHAR), count(*) FROM purchases WHERE total_amount < 0 GROUP BY order_id
UNION ALL
SELECT 'order_member_ref', CAST(member_id AS VARCHAR), count(*) FROM purchases
WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members) GROUP BY member_id
UNION ALL
SELECT 'order_shop_ref', CAST(shop_id AS VARCHAR), count(*) FROM purchases
WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shops) GROUP BY shop_id
UNION ALL
SELECT 'line_unique', CAST(order_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR), count(*) FROM purchase_lines
WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no HAVING count(*) > 1
UNION ALL
SELECT 'line_order_ref', CAST(order_id AS VARCHAR), count(*) FROM purchase_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases) GROUP BY order_id
UNION ALL
SELECT 'line_qty_check', CAST(order_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR), count(*) FROM purchase_lines
WHERE qty <= 0 GROUP BY order_id, line_no
"""

MEMBER_ATTRIBUTES = ["grade", "status", "region_code"]


def member_merge(members: DataFrame, history: DataFrame) -> DataFrame:
    """Members merged with each member's latest known attributes."""
    source = sq.latest_non_null(history.distinct(), ["member_id"], ["changed_at", "change_id"], MEMBER_ATTRIBUTES)
    target = members.select("member_id", "login_id", *MEMBER_ATTRIBUTES, "row_version")
    update = {c: F.coalesce(F.col(f"src.{c}"), F.col(f"tgt.{c}")) for c in MEMBER_ATTRIBUTES}
    update["row_version"] = F.col("tgt.row_version") + 1
    insert = {c: F.col(f"src.{c}") for c in MEMBER_ATTRIBUTES}
    insert["row_version"] = F.lit(1)
    return dml.merge(target, source, ["member_id"], update, F.col("src.status") == "WITHDRAWN", insert)


def merge_member_history(spark: SparkSession, base: str) -> DataFrame:
    """Member table after merging the change history, written to a new location and published."""
    t = Tables(spark, base)
    target = job_dir(spark, "members_merged")
    publish_table(spark, member_merge(t.members, t.member_history), target)
    return spark.read.parquet(target)


MERGE_MEMBER_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT * FROM member_history),
s AS (
  SELECT member_id,
         arg_max(grade, (changed_at, change_id)) FILTER (WHERE grade IS NOT NULL) AS grade,
         arg_max(status, (changed_at, change_id)) FILTER (WHERE status IS NOT NULL) AS status,
         arg_max(region_code, (changed_at, change_id)) FILTER (WHERE region_code IS NOT NULL) AS region_code
  FROM h GROUP BY member_id
)
SELECT m.member_id, m.login_id, coalesce(s.grade, m.grade) AS grade, coalesce(s.status, m.status) AS status,
       coalesce(s.region_code, m.region_code) AS region_code, m.row_version + 1 AS row_version
FROM members m JOIN s ON s.member_id = m.member_id WHERE s.status IS DISTINCT FROM 'WITHDRAWN'
UNION ALL
SELECT m.member_id, m.login_id, m.grade, m.status, m.region_code, m.row_version
FROM members m WHERE m.member_id NOT IN (SELECT member_id FROM s)
UNION ALL
SELECT s.member_id, NULL, s.grade, s.status, s.region_code, 1
FROM s WHERE s.member_id NOT IN (SELECT member_id FROM members) AND s.status IS DISTINCT FROM 'WITHDRAWN'
"""


def normalize_goods_names_once(spark: SparkSession, base: str) -> DataFrame:
    """Goods with a normalised name key, computed once per distinct name."""
    g = Tables(spark, base).goods.select("goods_id", "goods_name")
    return with_name_key(g).select("goods_id", "goods_name", "name_key")
