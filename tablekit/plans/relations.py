"""Joins and subqueries over orders, lines, members, goods and prices.

Each job names the join method it wants (merge, hash, broadcast, nested
loop) or the skew handling it needs (salting, binning, bucketed as-of).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import joins as jn
from tablekit.operators.ordering import sort_keys
from tablekit.plans.common import Tables, money_avg, money_sum, year_range
from tablekit.plans.sqltext import avg6


def purchases_amount_bands(spark: SparkSession, base: str) -> DataFrame:
    """Theta join of orders to the band table on lo <= amount < hi.

    The band table is broadcast after its size is checked; the join is a
    nested loop over the broadcast bands."""
    t = Tables(spark, base)
    bands = jn.broadcast_if_small(t.amount_bands, 10_000)
    p = t.purchases.select("order_id", "total_amount")
    cond = (p["total_amount"] >= bands["lo_amount"]) & (p["total_amount"] < bands["hi_amount"])
    return p.join(bands, cond, "inner").select("order_id", "total_amount", "band_name")


PURCHASES_AMOUNT_BANDS_SQL = """
SELECT p.order_id, p.total_amount, b.band_name
FROM purchases p JOIN amount_bands b ON p.total_amount >= b.lo_amount AND p.total_amount < b.hi_amount
"""


def fetch_orders_for_members(spark: SparkSession, base: str) -> DataFrame:
    """Withdrawn members fetch all their orders; the driving set is broadcast
    when its checked size allows, otherwise both sides are shuffled."""
    t = Tables(spark, base)
    driving = jn.broadcast_if_small(t.members.where(F.col("status") == "WITHDRAWN").select("member_id", "login_id"))
    return t.purchases.join(driving, "member_id").select("member_id", "login_id", "order_id", "ordered_at", "total_amount")


FETCH_ORDERS_FOR_MEMBERS_SQL = """
SELECT m.member_id, m.login_id, p.order_id, p.ordered_at, p.total_amount
FROM members m JOIN purchases p ON p.member_id = m.member_id WHERE m.status = 'WITHDRAWN'
"""


def purchases_lines_merge_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders with their lines by a sort-merge join on order_id."""
    t = Tables(spark, base)
    p = t.purchases.select("order_id", "order_date", "member_id")
    lines = t.purchase_lines.select("order_id", "line_no", "goods_id", "line_amount")
    return jn.join(p, lines, "order_id", "inner", "merge").select(
        "order_id", "order_date", "member_id", "line_no", "goods_id", "line_amount"
    )


PURCHASES_LINES_MERGE_JOIN_SQL = """
SELECT p.order_id, p.order_date, p.member_id, l.line_no, l.goods_id, l.line_amount
FROM purchases p JOIN purchase_lines l ON l.order_id = p.order_id
"""


def members_purchases_hash_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders probing a hash table built on members (shuffled hash join)."""
    t = Tables(spark, base)
    members = t.members.select("member_id", "grade", "region_code")
    p = t.purchases.select("order_id", "member_id", "total_amount")
    return jn.join(p, members, "member_id", "inner", "hash").select(
        "order_id", "member_id", "grade", "region_code", "total_amount"
    )


MEMBERS_PURCHASES_HASH_JOIN_SQL = """
SELECT p.order_id, p.member_id, m.grade, m.region_code, p.total_amount
FROM purchases p JOIN members m ON m.member_id = p.member_id
"""


def lines_price_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Each line with every price row of its goods valid in the day before the
    order time.  Binning by day turns the band into an equi-join and splits
    the best-selling goods across many tasks."""
    t = Tables(spark, base)
    lines = t.purchase_lines.select("order_id", "line_no", "goods_id").join(
        t.purchases.select("order_id", "ordered_at"), "order_id"
    )
    prices = t.goods_prices.select("goods_id", "valid_from", "price", "price_type")
    pairs = jn.band_join(
        lines, prices, ["goods_id"], F.col("ordered_at") - F.expr("INTERVAL 1 DAY"), F.col("ordered_at"), "valid_from",
        longest_days=1, copied="right",
    )
    return pairs.select(
        "order_id", "line_no", lines["goods_id"], "ordered_at", "valid_from", "price", "price_type"
    )


LINES_PRICE_INTERVAL_JOIN_SQL = """
SELECT l.order_id, l.line_no, l.goods_id, p.ordered_at, g.valid_from, g.price, g.price_type
FROM purchase_lines l JOIN purchases p ON p.order_id = l.order_id
JOIN goods_prices g ON g.goods_id = l.goods_id
 AND g.valid_from >= p.ordered_at - INTERVAL 1 DAY AND g.valid_from < p.ordered_at
"""


def hot_goods_skew_join(spark: SparkSession, base: str) -> DataFrame:
    """Every line with its goods row.  The best sellers' lines are spread over
    several tasks each, with a copy of the goods row for every one."""
    t = Tables(spark, base)
    lines = t.purchase_lines.select("order_id", "line_no", "goods_id", "qty")
    goods = t.goods.select("goods_id", "goods_name", "brand", "category_id")
    return jn.salted_join(lines, goods, ["goods_id"], "inner").select(
        "order_id", "line_no", "goods_id", "qty", "goods_name", "brand", "category_id"
    )


HOT_GOODS_SKEW_JOIN_SQL = """
SELECT l.order_id, l.line_no, l.goods_id, l.qty, g.goods_name, g.brand, g.category_id
FROM purchase_lines l JOIN goods g ON g.goods_id = l.goods_id
"""


def members_history_full_outer(spark: SparkSession, base: str) -> DataFrame:
    """Members full-outer-joined with their change counts."""
    t = Tables(spark, base)
    counts = t.member_history.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    m = t.members.select("member_id", "login_id", F.lit(True).alias("_in"))
    j = m.join(counts, "member_id", "full_outer")
    return j.select(
        "member_id",
        "login_id",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_members"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_changes"),
    )


MEMBERS_HISTORY_FULL_OUTER_SQL = """
SELECT coalesce(m.member_id, h.member_id) AS member_id, m.login_id, m.member_id IS NOT NULL AS in_members,
       coalesce(h.n, 0) AS n_changes
FROM members m FULL OUTER JOIN (SELECT member_id, count(*) AS n FROM member_history GROUP BY member_id) h
  ON h.member_id = m.member_id
"""


def purchases_with_returned_line(spark: SparkSession, base: str) -> DataFrame:
    """Orders with at least one returned line, each once (semi join)."""
    t = Tables(spark, base)
    returned = t.purchase_lines.where(F.col("line_status") == "RETURNED").select("order_id")
    return jn.semi(t.purchases, returned, "order_id").select("order_id", "member_id", "total_amount")


PURCHASES_WITH_RETURNED_LINE_SQL = """
SELECT order_id, member_id, total_amount FROM purchases p
WHERE EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = p.order_id AND l.line_status = 'RETURNED')
"""


def purchases_without_lines(spark: SparkSession, base: str) -> DataFrame:
    """Orders without lines, and line order ids without an order (anti joins)."""
    t = Tables(spark, base)
    line_orders = t.purchase_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_rows"))
    no_lines = jn.anti(t.purchases.select("order_id"), line_orders, "order_id").select(
        F.lit("order_no_lines").alias("kind"), "order_id", F.lit(None).cast("bigint").alias("n_rows")
    )
    orphans = jn.anti(line_orders, t.purchases.select("order_id"), "order_id").select(
        F.lit("line_no_order").alias("kind"), "order_id", F.col("n_rows").cast("bigint")
    )
    return no_lines.unionByName(orphans)


PURCHASES_WITHOUT_LINES_SQL = """
SELECT 'order_no_lines' AS kind, order_id, CAST(NULL AS BIGINT) AS n_rows FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = p.order_id)
UNION ALL
SELECT 'line_no_order', order_id, count(*) FROM purchase_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id)
GROUP BY order_id
"""


def members_not_in_buyers(spark: SparkSession, base: str) -> DataFrame:
    """IN, NOT IN and NOT IN over non-NULL values, against call-channel buyer
    ids that hold NULLs, under three-valued logic.

    NOT IN is rewritten explicitly: a NULL anywhere in the subquery makes it
    unknown for every row; otherwise it is an anti join (a NULL outer key is
    unknown unless the subquery is empty)."""
    t = Tables(spark, base)
    sub = t.purchases.where(F.col("channel") == "CALL").select(F.col("member_id").alias("s"))
    stats = sub.agg(F.count(F.lit(1)).alias("n_sub"), F.count_if(F.col("s").isNull()).alias("n_null"))
    values = sub.where(F.col("s").isNotNull()).distinct()
    m = t.members.select("member_id")
    flagged = m.join(values, m["member_id"] == values["s"], "left").select(
        "member_id", F.col("s").isNotNull().alias("hit")
    )
    counts = flagged.agg(
        F.count_if("hit").alias("n_in"),
        F.count_if(~F.col("hit") & F.col("member_id").isNotNull()).alias("n_miss"),
        F.count_if(F.col("member_id").isNull()).alias("n_null_key"),
        F.count(F.lit(1)).alias("n_all"),
    ).crossJoin(stats)
    not_in = (
        F.when(F.col("n_sub") == 0, F.col("n_all"))
        .when(F.col("n_null") > 0, F.lit(0))
        .otherwise(F.col("n_miss"))
    )
    not_in_nn = F.when(F.col("n_sub") - F.col("n_null") == 0, F.col("n_all")).otherwise(F.col("n_miss"))
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("in").alias("label"), F.col("n_in").cast("bigint").alias("n_members")),
                F.struct(F.lit("not_in").alias("label"), not_in.cast("bigint").alias("n_members")),
                F.struct(F.lit("not_in_non_null").alias("label"), not_in_nn.cast("bigint").alias("n_members")),
            )
        )
    )


MEMBERS_NOT_IN_BUYERS_SQL = """
SELECT 'in' AS label, count(*) AS n_members FROM members
WHERE member_id IN (SELECT member_id FROM purchases WHERE channel = 'CALL')
UNION ALL
SELECT 'not_in', count(*) FROM members
WHERE member_id NOT IN (SELECT member_id FROM purchases WHERE channel = 'CALL')
UNION ALL
SELECT 'not_in_non_null', count(*) FROM members
WHERE member_id NOT IN (SELECT member_id FROM purchases WHERE channel = 'CALL' AND member_id IS NOT NULL)
"""


def purchases_above_member_average(spark: SparkSession, base: str) -> DataFrame:
    """Orders above their member's mean amount: the mean is aggregated
    map-side per member and joined back, so a hot member is never held in
    one window partition."""
    p = Tables(spark, base).purchases.where(F.col("member_id").isNotNull())
    hits = jn.filter_vs_group(
        p, ["member_id"], money_avg("total_amount"), "member_avg", lambda avg: F.col("total_amount") > avg
    )
    return hits.select("order_id", "member_id", "total_amount", "member_avg")


PURCHASES_ABOVE_MEMBER_AVERAGE_SQL = f"""
WITH a AS (SELECT member_id, {avg6('total_amount')} AS member_avg FROM purchases WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT p.order_id, p.member_id, p.total_amount, a.member_avg
FROM purchases p JOIN a ON a.member_id = p.member_id WHERE p.total_amount > a.member_avg
"""


def members_with_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """VIP members left-joined to an aggregated view of their 2024 orders."""
    t = Tables(spark, base)
    view = (
        t.purchases.where(year_range("order_date", 2024))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), money_sum("total_amount").alias("spend"))
    )
    vip = t.members.where(F.col("grade") == "VIP").select("member_id", "login_id")
    return vip.join(view, "member_id", "left").select(
        "member_id", "login_id", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"), "spend"
    )


MEMBERS_WITH_YEAR_TOTALS_SQL = """
SELECT m.member_id, m.login_id, coalesce(v.n_orders, 0) AS n_orders, v.spend
FROM members m LEFT JOIN (
  SELECT member_id, count(*) AS n_orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS spend FROM purchases
  WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' GROUP BY member_id
) v ON v.member_id = m.member_id
WHERE m.grade = 'VIP'
"""


def _largest_per_member(p: DataFrame, n: int) -> DataFrame:
    order = [("total_amount", "desc"), "order_id"]
    return jn.rank_within(
        p.where(F.col("member_id").isNotNull()).select("member_id", "order_id", "total_amount"), ["member_id"], order, n
    )


def top3_purchases_per_member(spark: SparkSession, base: str) -> DataFrame:
    """At most three largest orders per member (a per-group limit that Spark
    applies before and after the shuffle)."""
    top = _largest_per_member(Tables(spark, base).purchases, 3)
    return top.select("member_id", F.col("rn").cast("int"), "order_id", "total_amount")


TOP3_PURCHASES_PER_MEMBER_SQL = """
SELECT member_id, CAST(rn AS INT) AS rn, order_id, total_amount FROM (
  SELECT member_id, order_id, total_amount,
         row_number() OVER (PARTITION BY member_id ORDER BY total_amount DESC NULLS LAST, order_id) AS rn
  FROM purchases WHERE member_id IS NOT NULL
) WHERE rn <= 3
"""


def two_largest_purchases_per_member(spark: SparkSession, base: str) -> DataFrame:
    """For each member row, its two largest orders.  The lateral view is
    decorrelated into a per-member limit joined to the members."""
    t = Tables(spark, base)
    top = _largest_per_member(t.purchases, 2)
    return top.join(t.members.select("member_id"), "member_id").select(
        "member_id", F.col("rn").cast("int"), "order_id", "total_amount"
    )


TWO_LARGEST_PURCHASES_PER_MEMBER_SQL = """
SELECT m.member_id, CAST(x.rn AS INT) AS rn, x.order_id, x.total_amount
FROM members m, LATERAL (
  SELECT order_id, total_amount, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS rn
  FROM purchases p WHERE p.member_id = m.member_id
  ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 2
) x
"""


def top_goods_per_category_ties(spark: SparkSession, base: str) -> DataFrame:
    """Most expensive goods per category keeping ties: rank and dense rank."""
    from pyspark.sql import Window

    g = Tables(spark, base).goods.select("category_id", "goods_id", "list_price")
    w = Window.partitionBy("category_id").orderBy(*sort_keys([("list_price", "desc")]))
    ranked = g.select("*", F.rank().over(w).alias("rnk"), F.dense_rank().over(w).alias("drnk"))
    # The dense rank never exceeds the rank, so one condition covers both and
    # lets Spark drop lower rows before the shuffle.
    return ranked.where(F.col("drnk") <= 2).select(
        "category_id", "goods_id", "list_price", F.col("rnk").cast("int"), F.col("drnk").cast("int")
    )


TOP_GOODS_PER_CATEGORY_TIES_SQL = """
SELECT category_id, goods_id, list_price, CAST(rnk AS INT) AS rnk, CAST(drnk AS INT) AS drnk FROM (
  SELECT category_id, goods_id, list_price,
         rank() OVER (PARTITION BY category_id ORDER BY list_price DESC NULLS LAST) AS rnk,
         dense_rank() OVER (PARTITION BY category_id ORDER BY list_price DESC NULLS LAST) AS drnk
  FROM goods
) WHERE rnk <= 2 OR drnk <= 2
"""


def purchase_line_scalar(spark: SparkSession, base: str) -> DataFrame:
    """Per order, line count and top unit price as scalar subquery values
    (decorrelated into one aggregate and a left join)."""
    t = Tables(spark, base)
    per = t.purchase_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("unit_price").alias("max_unit_price")
    )
    return t.purchases.select("order_id").join(per, "order_id", "left").select(
        "order_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_lines"), "max_unit_price"
    )


PURCHASE_LINE_SCALAR_SQL = """
SELECT p.order_id,
       (SELECT count(*) FROM purchase_lines l WHERE l.order_id = p.order_id) AS n_lines,
       (SELECT max(unit_price) FROM purchase_lines l WHERE l.order_id = p.order_id) AS max_unit_price
FROM purchases p
"""


def lines_with_price_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each line with the list price of its goods in force at the order time."""
    t = Tables(spark, base)
    lines = t.purchase_lines.select("order_id", "line_no", "goods_id", "unit_price").join(
        t.purchases.select("order_id", "ordered_at"), "order_id"
    )
    prices = t.goods_prices.where(F.col("price_type") == "LIST").select("goods_id", "valid_from", "price")
    out = jn.asof_join(lines, prices, ["goods_id"], "ordered_at", "valid_from", ["price"], tiebreak=[F.col("price")])
    return out.select(
        "order_id", "line_no", "goods_id", "ordered_at", "unit_price",
        F.col("asof_valid_from"), F.col("asof_price"),
    )


LINES_WITH_PRICE_ASOF_SQL = """
WITH l AS (
  SELECT l.order_id, l.line_no, l.goods_id, p.ordered_at, l.unit_price FROM purchase_lines l JOIN purchases p ON p.order_id = l.order_id
), c AS (
  SELECT l.*, g.valid_from, g.price,
         row_number() OVER (PARTITION BY l.order_id, l.line_no, l.goods_id, l.ordered_at, l.unit_price, l.rid
                            ORDER BY g.valid_from DESC, g.price DESC NULLS LAST) AS k
  FROM (SELECT *, row_number() OVER () AS rid FROM l) l
  LEFT JOIN goods_prices g ON g.goods_id = l.goods_id AND g.price_type = 'LIST' AND g.valid_from <= l.ordered_at
)
SELECT order_id, line_no, goods_id, ordered_at, unit_price, valid_from AS asof_valid_from, price AS asof_price
FROM c WHERE k = 1
"""


def purchases_with_grade_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its member's latest history row at or before the order
    time and within 365 days."""
    t = Tables(spark, base)
    p = t.purchases.select("order_id", "member_id", "ordered_at")
    h = t.member_history.select("member_id", "changed_at", "change_id", "grade", "status")
    out = jn.asof_join(
        p, h, ["member_id"], "ordered_at", "changed_at", ["change_id", "grade", "status"],
        tiebreak=[F.col("change_id")], tolerance="365 DAYS",
    )
    return out.select(
        "order_id", "member_id", "ordered_at",
        F.col("asof_change_id").alias("hist_change_id"),
        F.col("asof_grade").alias("hist_grade"),
        F.col("asof_status").alias("hist_status"),
    )


PURCHASES_WITH_GRADE_ASOF_SQL = """
WITH c AS (
  SELECT p.order_id, p.member_id, p.ordered_at, h.change_id, h.grade, h.status,
         row_number() OVER (PARTITION BY p.order_id ORDER BY h.changed_at DESC NULLS LAST, h.change_id DESC NULLS LAST) AS k
  FROM purchases p LEFT JOIN member_history h
    ON h.member_id = p.member_id AND h.changed_at <= p.ordered_at AND h.changed_at >= p.ordered_at - INTERVAL 365 DAY
)
SELECT order_id, member_id, ordered_at, change_id AS hist_change_id, grade AS hist_grade, status AS hist_status
FROM c WHERE k = 1
"""
