"""Lookups, filters, sorts, pages and set operations over orders and goods.

Filters stay on bare columns so they reach the Parquet scan as pushed
filters; top-N and pages are planned as bounded top-k; numbering the whole
table uses range-partitioned positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import ordering as od
from tablekit.operators import predicates as pr
from tablekit.plans.common import Tables, ts, year_range


def purchases_in_month(spark: SparkSession, base: str) -> DataFrame:
    """Orders of February 2024, as a half-open range on the bare order date."""
    p = Tables(spark, base).purchases
    return p.where(pr.in_period("order_date", "month", dt.date(2024, 2, 1))).select("order_id", "order_date", "total_amount")


PURCHASES_IN_MONTH_SQL = """
SELECT order_id, order_date, total_amount FROM purchases
WHERE year(order_date) = 2024 AND month(order_date) = 2
"""


def status_period_filter(spark: SparkSession, base: str) -> DataFrame:
    """Delivered app orders of June 2024: equality on two columns, a range on a third."""
    p = Tables(spark, base).purchases
    hit = pr.filter_composite(
        p, {"status": "DELIVERED", "channel": "APP"}, {"order_date": (dt.date(2024, 6, 1), dt.date(2024, 6, 30))}
    )
    return hit.select("order_id", "status", "channel", "order_date", "member_id")


STATUS_PERIOD_FILTER_SQL = """
SELECT order_id, status, channel, order_date, member_id FROM purchases
WHERE status = 'DELIVERED' AND channel = 'APP' AND order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


def goods_price_between(spark: SparkSession, base: str) -> DataFrame:
    """Goods with 10,000.00 <= list price <= 30,000.00."""
    g = Tables(spark, base).goods
    return g.where(pr.between("list_price", 10000, 30000)).select("goods_id", "goods_name", "list_price")


GOODS_PRICE_BETWEEN_SQL = """
SELECT goods_id, goods_name, list_price FROM goods WHERE list_price BETWEEN 10000.00 AND 30000.00
"""


def goods_name_like(spark: SparkSession, base: str) -> DataFrame:
    """Goods names matching a prefix, a suffix and an infix pattern (case-sensitive)."""
    g = Tables(spark, base).goods.select("goods_id", "goods_name")
    out = None
    for label, pattern in (("prefix", "NORVA%"), ("suffix", "%Mug"), ("infix", "%Slim%")):
        part = g.where(pr.like("goods_name", pattern)).select(F.lit(label).alias("pattern"), "goods_id", "goods_name")
        out = part if out is None else out.unionByName(part)
    return out


GOODS_NAME_LIKE_SQL = """
SELECT 'prefix' AS pattern, goods_id, goods_name FROM goods WHERE goods_name LIKE 'NORVA%'
UNION ALL SELECT 'suffix', goods_id, goods_name FROM goods WHERE goods_name LIKE '%Mug'
UNION ALL SELECT 'infix', goods_id, goods_name FROM goods WHERE goods_name LIKE '%Slim%'
"""


def coupon_like_escaped(spark: SparkSession, base: str) -> DataFrame:
    """Coupon codes containing a literal ``%`` or ``_``, matched with an escape character."""
    p = Tables(spark, base).purchases.select("order_id", "coupon_code")
    out = None
    for label, ch in (("percent", "%"), ("underscore", "_")):
        pattern = "%" + pr.escape_like(ch, "!") + "%"
        part = p.where(pr.like("coupon_code", pattern, "!")).select(F.lit(label).alias("pattern"), "order_id", "coupon_code")
        out = part if out is None else out.unionByName(part)
    return out


COUPON_LIKE_ESCAPED_SQL = """
SELECT 'percent' AS pattern, order_id, coupon_code FROM purchases WHERE coupon_code LIKE '%!%%' ESCAPE '!'
UNION ALL
SELECT 'underscore', order_id, coupon_code FROM purchases WHERE coupon_code LIKE '%!_%' ESCAPE '!'
"""


def purchases_status_in_list(spark: SparkSession, base: str, statuses=("CANCELLED", "RETURNED", "CANCELLED")) -> DataFrame:
    """Orders whose status is in a list; repeats in the list do not repeat rows."""
    p = Tables(spark, base).purchases
    return p.where(pr.in_list("status", statuses)).select("order_id", "status")


PURCHASES_STATUS_IN_LIST_SQL = """
SELECT order_id, status FROM purchases WHERE status IN ('CANCELLED', 'RETURNED', 'CANCELLED')
"""


def shops_range_as_list(spark: SparkSession, base: str) -> DataFrame:
    """Orders of shops 5 to 12, as membership in the known shop ids of that range."""
    t = Tables(spark, base)
    return pr.range_as_list(t.purchases, "shop_id", t.shops, "shop_id", 5, 12).select("order_id", "shop_id")


SHOPS_RANGE_AS_LIST_SQL = """
SELECT order_id, shop_id FROM purchases
WHERE shop_id BETWEEN 5 AND 12 AND shop_id IN (SELECT shop_id FROM shops)
"""


def optional_search_filters(spark: SparkSession, base: str) -> DataFrame:
    """Row count and amount for every on/off combination of three optional
    conditions, computed in one pass with conditional aggregates."""
    p = Tables(spark, base).purchases
    conds = {
        "A": F.col("member_id") == 1,
        "B": F.col("channel") == "WEB",
        "C": F.col("order_date").between(F.lit(dt.date(2024, 12, 1)), F.lit(dt.date(2024, 12, 31))),
    }
    combos = ["", "A", "B", "C", "AB", "AC", "BC", "ABC"]
    aggs, rows = [], []
    for i, combo in enumerate(combos):
        cond = pr.optional_condition({k: (conds[k] if k in combo else None) for k in "ABC"})
        aggs += [
            F.count_if(cond).alias(f"n{i}"),
            F.sum(F.when(cond, F.col("total_amount"))).cast("decimal(28,2)").alias(f"s{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(combo).alias("combo"),
                F.col(f"n{i}").cast("bigint").alias("n_rows"),
                F.col(f"s{i}").alias("sum_amount"),
            )
        )
    return p.agg(*aggs).select(F.inline(F.array(*rows)))


OPTIONAL_SEARCH_FILTERS_SQL = """
WITH c AS (
  SELECT total_amount, coalesce(member_id = 1, false) AS a, coalesce(channel = 'WEB', false) AS b,
         coalesce(order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31', false) AS c
  FROM purchases
)
SELECT '' AS combo, count(*) AS n_rows, CAST(sum(total_amount) AS DECIMAL(28,2)) AS sum_amount FROM c
UNION ALL SELECT 'A', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM c WHERE a
UNION ALL SELECT 'B', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM c WHERE b
UNION ALL SELECT 'C', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM c WHERE c
UNION ALL SELECT 'AB', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM c WHERE a AND b
UNION ALL SELECT 'AC', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM c WHERE a AND c
UNION ALL SELECT 'BC', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM c WHERE b AND c
UNION ALL SELECT 'ABC', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM c WHERE a AND b AND c
"""


def line_net_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Gross, discount and net amount, ship month and a problem flag per line."""
    lines = Tables(spark, base).purchase_lines
    gross = (F.col("qty").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(23,2)")
    rate = F.coalesce(F.col("discount_rate").cast("decimal(7,4)"), F.lit(0).cast("decimal(7,4)"))
    net = F.round(gross * (F.lit(1) - rate), 2).cast("decimal(23,2)")
    return lines.select(
        "order_id",
        "line_no",
        gross.alias("gross"),
        (gross - net).cast("decimal(23,2)").alias("discount"),
        net.alias("net"),
        F.trunc(F.to_date("shipped_at"), "month").alias("ship_month"),
        F.coalesce(F.col("line_status").isin("RETURNED", "CANCELLED"), F.lit(False)).alias("is_problem"),
    )


LINE_NET_AMOUNTS_SQL = """
WITH x AS (
  SELECT order_id, line_no, CAST(qty * unit_price AS DECIMAL(23,2)) AS gross,
         CAST(coalesce(CAST(discount_rate AS DECIMAL(7,4)), 0) AS DECIMAL(7,4)) AS rate,
         shipped_at, line_status
  FROM purchase_lines
), y AS (
  SELECT *, CAST(round(gross * (1 - rate), 2) AS DECIMAL(23,2)) AS net FROM x
)
SELECT order_id, line_no, gross, CAST(gross - net AS DECIMAL(23,2)) AS discount, net,
       CAST(date_trunc('month', shipped_at) AS DATE) AS ship_month,
       coalesce(line_status IN ('RETURNED', 'CANCELLED'), false) AS is_problem
FROM y
"""


def purchases_in_range(spark: SparkSession, base: str, lo: str | None = "2024-02-01 00:00:00", hi: str | None = "2024-03-01 00:00:00") -> DataFrame:
    """Orders with lo <= ordered_at < hi; an absent bound is no limit."""
    p = Tables(spark, base).purchases
    cond = F.col("ordered_at").isNotNull()
    if lo is not None:
        cond = cond & (F.col("ordered_at") >= ts(lo))
    if hi is not None:
        cond = cond & (F.col("ordered_at") < ts(hi))
    return p.where(cond).select("order_id", "member_id", "ordered_at", "status", "total_amount")


PURCHASES_IN_RANGE_SQL = """
SELECT order_id, member_id, ordered_at, status, total_amount FROM purchases
WHERE ordered_at >= TIMESTAMP '2024-02-01 00:00:00' AND ordered_at < TIMESTAMP '2024-03-01 00:00:00'
"""


def latest_purchases_desc(spark: SparkSession, base: str) -> DataFrame:
    """The 20 newest orders of 2024, newest first."""
    p = Tables(spark, base).purchases.where(
        (F.col("ordered_at") >= ts("2024-01-01 00:00:00")) & (F.col("ordered_at") < ts("2025-01-01 00:00:00"))
    )
    order = [("ordered_at", "desc"), ("order_id", "desc")]
    top = od.top_n(p.select("order_id", "ordered_at", "member_id", "total_amount"), order, 20)
    return od.number_rows(top, order).select("pos", "order_id", "ordered_at", "member_id", "total_amount")


LATEST_PURCHASES_DESC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordered_at DESC, order_id DESC) AS INT) AS pos,
       order_id, ordered_at, member_id, total_amount
FROM purchases
WHERE ordered_at >= TIMESTAMP '2024-01-01 00:00:00' AND ordered_at < TIMESTAMP '2025-01-01 00:00:00'
ORDER BY ordered_at DESC, order_id DESC LIMIT 20
"""


def lookup(df: DataFrame, key_values: dict) -> DataFrame:
    """Point lookup on a full key; fails instead of returning two rows."""
    cond = F.lit(True)
    for c, v in key_values.items():
        cond = cond & (F.col(c) == F.lit(v))
    hits = df.where(cond)
    guard = hits.groupBy(*key_values.keys()).agg(F.count(F.lit(1)).alias("_tk_n")).where(
        F.when(F.col("_tk_n") > 1, F.raise_error(F.lit("lookup key matches more than one row"))).otherwise(F.lit(True))
    )
    return hits.join(guard.drop("_tk_n"), list(key_values.keys()), "left_semi")


def purchase_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The order with the smallest order_id, looked up by its full key."""
    p = Tables(spark, base).purchases
    smallest = p.agg(F.min("order_id")).first()[0]
    if smallest is None:
        return p.limit(0)
    return lookup(p, {"order_id": smallest})


PURCHASE_BY_KEY_SQL = """
SELECT * FROM purchases WHERE order_id = (SELECT min(order_id) FROM purchases)
"""


def member_order_keys_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Every (member_id, order_id) pair numbered in key order, NULL members last."""
    p = Tables(spark, base).purchases.select("member_id", "order_id")
    return od.global_positions(p, ["member_id", "order_id"]).select("pos", "member_id", "order_id")


MEMBER_ORDER_KEYS_ORDERED_SQL = """
SELECT row_number() OVER (ORDER BY member_id ASC NULLS LAST, order_id) AS pos, member_id, order_id FROM purchases
"""


def purchases_sorted_nulls_last(spark: SparkSession, base: str) -> DataFrame:
    """All orders numbered by channel asc, member desc, order asc, NULLs last."""
    p = Tables(spark, base).purchases.select("channel", "member_id", "order_id")
    order = ["channel", ("member_id", "desc"), "order_id"]
    return od.global_positions(p, order).select("pos", "channel", "member_id", "order_id")


PURCHASES_SORTED_NULLS_LAST_SQL = """
SELECT row_number() OVER (ORDER BY channel ASC NULLS LAST, member_id DESC NULLS LAST, order_id ASC NULLS LAST) AS pos,
       channel, member_id, order_id
FROM purchases
"""


def any_n_cancelled(spark: SparkSession, base: str) -> DataFrame:
    """Any 50 cancelled orders; the scan stops once they are found."""
    p = Tables(spark, base).purchases
    return od.first_n(p.where(F.col("status") == "CANCELLED").select("order_id", "status"), 50)


def top10_purchases(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest orders."""
    p = Tables(spark, base).purchases.select("order_id", "member_id", "total_amount")
    order = [("total_amount", "desc"), "order_id"]
    return od.number_rows(od.top_n(p, order, 10), order).select("pos", "order_id", "member_id", "total_amount")


TOP10_PURCHASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS INT) AS pos,
       order_id, member_id, total_amount
FROM purchases ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 10
"""


def purchase_page_offset(spark: SparkSession, base: str, page_no: int = 3, size: int = 20) -> DataFrame:
    """Page three (twenty rows) of orders by date descending, then order descending."""
    p = Tables(spark, base).purchases.select("order_id", "order_date", "total_amount")
    order = [("order_date", "desc"), ("order_id", "desc")]
    return od.page(p, order, page_no, size).select(F.col("pos").cast("bigint"), "order_id", "order_date", "total_amount")


PURCHASE_PAGE_OFFSET_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id DESC) AS pos, order_id, order_date, total_amount
  FROM purchases
) WHERE pos BETWEEN 41 AND 60
"""


def purchase_page_after_cursor(spark: SparkSession, base: str, cursor_at: int = 100, size: int = 20) -> DataFrame:
    """The twenty orders after the 100th in (member_id NULLS LAST, order_id) order,
    found by a keyset predicate instead of counting the rows before it."""
    p = Tables(spark, base).purchases.select("member_id", "order_id")
    order = ["member_id", "order_id"]
    head = od.top_n(p, order, cursor_at).collect()
    if len(head) < cursor_at:
        return od.number_rows(p.limit(0), order, "n")
    last = head[-1]
    cursor = {"member_id": last["member_id"], "order_id": last["order_id"]}
    return od.page_after(p, order, cursor, size, "n").select("n", "member_id", "order_id")


PURCHASE_PAGE_AFTER_CURSOR_SQL = """
SELECT CAST(pos - 100 AS INT) AS n, member_id, order_id FROM (
  SELECT row_number() OVER (ORDER BY member_id ASC NULLS LAST, order_id) AS pos, member_id, order_id FROM purchases
) WHERE pos BETWEEN 101 AND 120
"""


def longest_goods_descriptions(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The twenty longest descriptions: ranked on (id, length) alone, then only
    the winners' wide text is fetched."""
    g = Tables(spark, base).goods
    narrow = g.where(F.col("description").isNotNull()).select("goods_id", F.length("description").alias("desc_length"))
    order = [("desc_length", "desc"), "goods_id"]
    winners = od.number_rows(od.top_n(narrow, order, n), order)
    # At most n rows: safe to broadcast.
    wide = g.select("goods_id", "description").join(F.broadcast(winners), "goods_id")
    return wide.select("pos", "goods_id", F.col("desc_length").cast("int"), "description")


LONGEST_GOODS_DESCRIPTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY length(description) DESC, goods_id) AS INT) AS pos,
       goods_id, CAST(length(description) AS INT) AS desc_length, description
FROM goods WHERE description IS NOT NULL
ORDER BY length(description) DESC, goods_id LIMIT 20
"""


def _coupon_and_large(spark: SparkSession, base: str):
    p = Tables(spark, base).purchases
    a = p.where(F.col("coupon_code").isNotNull()).select("order_id", "member_id")
    b = p.where(F.col("total_amount") >= 1000000).select("order_id", "member_id")
    return a, b


def union_all_coupon_or_large(spark: SparkSession, base: str) -> DataFrame:
    """Coupon orders followed by large orders; orders in both appear twice."""
    a, b = _coupon_and_large(spark, base)
    return a.unionByName(b)


UNION_ALL_COUPON_OR_LARGE_SQL = """
SELECT order_id, member_id FROM purchases WHERE coupon_code IS NOT NULL
UNION ALL
SELECT order_id, member_id FROM purchases WHERE total_amount >= 1000000
"""


def union_distinct_coupon_or_large(spark: SparkSession, base: str) -> DataFrame:
    """Coupon orders and large orders, each distinct row once."""
    a, b = _coupon_and_large(spark, base)
    return a.unionByName(b).distinct()


UNION_DISTINCT_COUPON_OR_LARGE_SQL = """
SELECT order_id, member_id FROM purchases WHERE coupon_code IS NOT NULL
UNION
SELECT order_id, member_id FROM purchases WHERE total_amount >= 1000000
"""


def members_active_both_years(spark: SparkSession, base: str) -> DataFrame:
    """Buyers of both 2023 and 2024 (intersect) and of 2023 only (except); NULL is a value."""
    p = Tables(spark, base).purchases
    y23 = p.where(year_range("order_date", 2023)).select("member_id")
    y24 = p.where(year_range("order_date", 2024)).select("member_id")
    both = y23.intersect(y24).select(F.lit("both").alias("kind"), "member_id")
    only = y23.subtract(y24).select(F.lit("only_2023").alias("kind"), "member_id")
    return both.unionByName(only)


MEMBERS_ACTIVE_BOTH_YEARS_SQL = """
(SELECT 'both' AS kind, member_id FROM (
   SELECT member_id FROM purchases WHERE year(order_date) = 2023
   INTERSECT SELECT member_id FROM purchases WHERE year(order_date) = 2024))
UNION ALL
(SELECT 'only_2023', member_id FROM (
   SELECT member_id FROM purchases WHERE year(order_date) = 2023
   EXCEPT SELECT member_id FROM purchases WHERE year(order_date) = 2024))
"""

# SQL text with bound values; the table name is bound too.
BOUND_SEARCH_TEXT = """
SELECT order_id, order_date, status, coupon_code
FROM IDENTIFIER(:tbl)
WHERE status = :status
  AND order_date BETWEEN CAST(:date_from AS DATE) AND CAST(:date_to AS DATE)
  AND coupon_code = :coupon
"""


def query(spark: SparkSession, text: str, params: dict) -> DataFrame:
    """Run one SQL text with named bound values (never spliced into the text)."""
    return spark.sql(text, args=params)


def bound_sql_search(spark: SparkSession, base: str) -> DataFrame:
    """Delivered 2024 orders with one coupon, through SQL with bound values."""
    view = "purchases"
    Tables(spark, base).purchases.createOrReplaceTempView(view)
    return query(
        spark,
        BOUND_SEARCH_TEXT,
        {"tbl": view, "status": "DELIVERED", "date_from": "2024-01-01", "date_to": "2024-12-31", "coupon": "VIP'S_DAY"},
    )


BOUND_SQL_SEARCH_SQL = """
SELECT order_id, order_date, status, coupon_code FROM purchases
WHERE status = 'DELIVERED' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND coupon_code = 'VIP''S_DAY'
"""


def member_order_page(spark: SparkSession, base: str, member_id: int = 1, page_no: int = 2, size: int = 20) -> DataFrame:
    """One page of a member's orders, newest first, with line count and a
    returned-line flag; the line lookups run only for the page's orders."""
    t = Tables(spark, base)
    mine = t.purchases.where(F.col("member_id") == member_id).select("order_id", "ordered_at", "status", "total_amount")
    order = [("ordered_at", "desc"), ("order_id", "desc")]
    pg = od.page(mine, order, page_no, size)
    # The page holds at most ``size`` orders.
    lines = t.purchase_lines.join(F.broadcast(pg.select("order_id")), "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max(F.col("line_status") == "RETURNED").alias("has_return")
    )
    return pg.join(lines, "order_id", "left").select(
        F.col("pos").cast("int"),
        "order_id",
        "ordered_at",
        "status",
        "total_amount",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("has_return", F.lit(False)).alias("has_return"),
    )


MEMBER_ORDER_PAGE_SQL = """
WITH pg AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY ordered_at DESC NULLS LAST, order_id DESC) AS pos, order_id, ordered_at, status, total_amount
    FROM purchases WHERE member_id = 1
  ) WHERE pos BETWEEN 21 AND 40
)
SELECT CAST(pg.pos AS INT) AS pos, pg.order_id, pg.ordered_at, pg.status, pg.total_amount,
       count(l.order_id) AS n_lines, coalesce(bool_or(l.line_status = 'RETURNED'), false) AS has_return
FROM pg LEFT JOIN purchase_lines l ON l.order_id = pg.order_id
GROUP BY pg.pos, pg.order_id, pg.ordered_at, pg.status, pg.total_amount
"""
