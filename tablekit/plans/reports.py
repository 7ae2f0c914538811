"""Reporting jobs over orders, lines, members and shops.

Each job takes a Spark session and the folder of the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL over
the tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.conform import strip_space
from tablekit.operators.joins import broadcast_if_small, rank_within
from tablekit.operators.ordering import global_positions, ntile_of_position
from tablekit.plans.common import Tables, money_avg, money_sum, month_start, top_category_map, year_range
from tablekit.plans.sqltext import avg6
from tablekit.sources.storage import ensure_checkpoint_dir

# --- top spenders per grade -------------------------------------------------


def flagship_top_members(spark: SparkSession, base: str) -> DataFrame:
    """The three members of each grade who spent most in 2024 on orders that
    have at least one returned line (grade compared trimmed and upper-cased)."""
    t = Tables(spark, base)
    orders = t.purchases.where(year_range("order_date", 2024) & F.col("member_id").isNotNull())
    returned = t.purchase_lines.where(F.col("line_status") == "RETURNED").select("order_id")
    spend = (
        orders.join(returned, "order_id", "left_semi")
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), money_sum("total_amount").alias("total_spend"))
    )
    members = t.members.select("member_id", F.upper(strip_space("grade")).alias("grade"))
    top = rank_within(spend.join(members, "member_id"), ["grade"], [("total_spend", "desc"), "member_id"], 3)
    return top.select("grade", "member_id", "n_orders", "total_spend", F.col("rn").cast("int"))


FLAGSHIP_TOP_MEMBERS_SQL = """
WITH o AS (
  SELECT p.order_id, p.member_id, p.total_amount FROM purchases p
  WHERE p.order_date >= DATE '2024-01-01' AND p.order_date < DATE '2025-01-01'
    AND p.member_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = p.order_id AND l.line_status = 'RETURNED')
), s AS (
  SELECT member_id, count(*) AS n_orders, sum(total_amount) AS total_spend FROM o GROUP BY member_id
), r AS (
  SELECT upper(trim(m.grade)) AS grade, s.member_id, s.n_orders, s.total_spend,
         row_number() OVER (PARTITION BY upper(trim(m.grade)) ORDER BY s.total_spend DESC, s.member_id) AS rn
  FROM s JOIN members m ON m.member_id = s.member_id
)
SELECT grade, member_id, n_orders, CAST(total_spend AS DECIMAL(28,2)) AS total_spend, CAST(rn AS INT) AS rn
FROM r WHERE rn <= 3
"""

# --- daily summaries ---------------------------------------------------------


def daily_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, exact sum, mean, min and max of order amounts per day and status."""
    p = Tables(spark, base).purchases
    return p.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        money_sum("total_amount").alias("sum_amount"),
        money_avg("total_amount").alias("avg_amount"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
    )


DAILY_STATUS_SUMMARY_SQL = f"""
SELECT order_date, status, count(*) AS n_orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS sum_amount,
       {avg6('total_amount')} AS avg_amount,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM purchases GROUP BY order_date, status
"""


def order_date_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest order time overall and for member 1, in one pass."""
    p = Tables(spark, base).purchases
    hot = F.col("member_id") == 1
    one = p.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.min("ordered_at").alias("min_all"),
        F.max("ordered_at").alias("max_all"),
        F.count_if(hot).alias("n_hot"),
        F.min(F.when(hot, F.col("ordered_at"))).alias("min_hot"),
        F.max(F.when(hot, F.col("ordered_at"))).alias("max_hot"),
    )
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("all").alias("scope"), F.col("n_all").cast("bigint").alias("n_rows"),
                         F.col("min_all").alias("min_ordered_at"), F.col("max_all").alias("max_ordered_at")),
                F.struct(F.lit("hot_member").alias("scope"), F.col("n_hot").cast("bigint").alias("n_rows"),
                         F.col("min_hot").alias("min_ordered_at"), F.col("max_hot").alias("max_ordered_at")),
            )
        )
    )


ORDER_DATE_BOUNDS_SQL = """
SELECT 'all' AS scope, count(*) AS n_rows, min(ordered_at) AS min_ordered_at, max(ordered_at) AS max_ordered_at FROM purchases
UNION ALL
SELECT 'hot_member', count(*), min(ordered_at), max(ordered_at) FROM purchases WHERE member_id = 1
"""


def distinct_buyers_per_channel(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct buyers and (buyer, shop) pairs per channel.

    Rows are first reduced to distinct (channel, member, shop) triples with a
    map-side combine, so the distinct counts work on a small input."""
    p = Tables(spark, base).purchases
    triples = p.groupBy("channel", "member_id", "shop_id").agg(F.count(F.lit(1)).alias("n"))
    return triples.groupBy("channel").agg(
        F.sum("n").cast("bigint").alias("n_orders"),
        F.count_distinct("member_id").alias("n_buyers"),
        F.count(F.when(F.col("member_id").isNotNull() & F.col("shop_id").isNotNull(), F.lit(1))).cast("bigint").alias("n_buyer_shops"),
    )


DISTINCT_BUYERS_PER_CHANNEL_SQL = """
SELECT channel, count(*) AS n_orders, count(DISTINCT member_id) AS n_buyers,
       count(DISTINCT CASE WHEN member_id IS NOT NULL AND shop_id IS NOT NULL THEN (member_id, shop_id) END) AS n_buyer_shops
FROM purchases GROUP BY channel
"""


def moving_7day_shop_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per shop and day, and over the seven calendar days ending on it.

    The window runs over the daily totals (one row per shop and day), not
    over orders."""
    p = Tables(spark, base).purchases.where(F.col("shop_id").isNotNull() & F.col("order_date").isNotNull())
    daily = p.groupBy("shop_id", "order_date").agg(money_sum("total_amount").alias("day_amount"))
    day_no = F.unix_date(F.col("order_date"))
    w = Window.partitionBy("shop_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "shop_id", "order_date", "day_amount", F.sum("day_amount").over(w).cast("decimal(28,2)").alias("moving_7d")
    )


MOVING_7DAY_SHOP_REVENUE_SQL = """
WITH d AS (
  SELECT shop_id, order_date, sum(total_amount) AS day_amount FROM purchases
  WHERE shop_id IS NOT NULL AND order_date IS NOT NULL GROUP BY shop_id, order_date
)
SELECT a.shop_id, a.order_date, CAST(a.day_amount AS DECIMAL(28,2)) AS day_amount,
       CAST(sum(b.day_amount) AS DECIMAL(28,2)) AS moving_7d
FROM d a JOIN d b ON a.shop_id = b.shop_id AND b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY a.shop_id, a.order_date, a.day_amount
"""


def revenue_by_region_category(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue of 2024 by member region, shop type and top goods category.

    Lines are reduced to (order, top category) totals before meeting the
    order headers; shops and categories are fixed-size dimensions and are
    broadcast after a size check."""
    t = Tables(spark, base)
    lines = t.purchase_lines.where(F.col("line_status") == "NORMAL").select("order_id", "goods_id", "line_amount")
    cats = top_category_map(t.goods, broadcast_if_small(t.categories, 10_000))
    per_order = (
        lines.join(cats, "goods_id")
        .groupBy("order_id", "top_category")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("line_amount").alias("amt"))
    )
    orders = t.purchases.where(year_range("order_date", 2024)).select("order_id", "member_id", "shop_id")
    shops = broadcast_if_small(t.shops.select("shop_id", "shop_type"), 100_000)
    members = t.members.select("member_id", "region_code")
    joined = per_order.join(orders, "order_id").join(members, "member_id").join(shops, "shop_id")
    return joined.groupBy("region_code", "shop_type", "top_category").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.sum("amt").cast("decimal(28,2)").alias("revenue")
    )


REVENUE_BY_REGION_CATEGORY_SQL = """
SELECT m.region_code, s.shop_type, tc.category_name AS top_category,
       count(*) AS n_lines, CAST(sum(l.line_amount) AS DECIMAL(28,2)) AS revenue
FROM purchase_lines l
JOIN purchases p ON p.order_id = l.order_id
JOIN members m ON m.member_id = p.member_id
JOIN shops s ON s.shop_id = p.shop_id
JOIN goods g ON g.goods_id = l.goods_id
JOIN categories c ON c.category_id = g.category_id
JOIN categories tc ON tc.category_id = coalesce(c.parent_id, c.category_id)
WHERE p.order_date >= DATE '2024-01-01' AND p.order_date < DATE '2025-01-01' AND l.line_status = 'NORMAL'
GROUP BY m.region_code, s.shop_type, tc.category_name
"""


def monthly_top_goods_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Per month of 2024 and top category, the five goods sold in the largest quantity."""
    t = Tables(spark, base)
    lines = t.purchase_lines.where(F.col("line_status") == "NORMAL").select("order_id", "goods_id", "qty")
    orders = t.purchases.where(year_range("order_date", 2024)).select("order_id", month_start("order_date").alias("month"))
    cats = top_category_map(t.goods, broadcast_if_small(t.categories, 10_000))
    sold = (
        lines.join(orders, "order_id")
        .join(cats, "goods_id")
        .groupBy("month", "top_category", "goods_id")
        .agg(F.sum("qty").cast("bigint").alias("qty_sold"))
    )
    top = rank_within(sold, ["month", "top_category"], [("qty_sold", "desc"), "goods_id"], 5)
    return top.select("month", "top_category", F.col("rn").cast("int"), "goods_id", "qty_sold")


MONTHLY_TOP_GOODS_PER_CATEGORY_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, tc.category_name AS top_category,
         l.goods_id, CAST(sum(l.qty) AS BIGINT) AS qty_sold
  FROM purchase_lines l
  JOIN purchases p ON p.order_id = l.order_id
  JOIN goods g ON g.goods_id = l.goods_id
  JOIN categories c ON c.category_id = g.category_id
  JOIN categories tc ON tc.category_id = coalesce(c.parent_id, c.category_id)
  WHERE l.line_status = 'NORMAL' AND p.order_date >= DATE '2024-01-01' AND p.order_date < DATE '2025-01-01'
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month, top_category ORDER BY qty_sold DESC, goods_id) AS rn FROM s
)
SELECT month, top_category, CAST(rn AS INT) AS rn, goods_id, qty_sold FROM r WHERE rn <= 5
"""


def shop_return_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Lines sold, lines returned and the return rate per shop and month."""
    t = Tables(spark, base)
    lines = t.purchase_lines.select("order_id", (F.col("line_status") == "RETURNED").alias("ret"))
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("ret").alias("r"))
    orders = t.purchases.select("order_id", "shop_id", month_start("order_date").alias("month"))
    shops = broadcast_if_small(t.shops.select("shop_id", "shop_name"), 100_000)
    agg = (
        per_order.join(orders, "order_id")
        .groupBy("shop_id", "month")
        .agg(F.sum("n").cast("bigint").alias("n_lines"), F.sum("r").cast("bigint").alias("n_returned"))
        .join(shops, "shop_id")
    )
    return agg.select(
        "shop_id", "shop_name", "month", "n_lines", "n_returned",
        (F.col("n_returned") / F.col("n_lines")).cast("double").alias("return_rate"),
    )


SHOP_RETURN_RATE_MONTHLY_SQL = """
SELECT p.shop_id, s.shop_name, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
       count(*) AS n_lines, count(*) FILTER (WHERE l.line_status = 'RETURNED') AS n_returned,
       CAST(count(*) FILTER (WHERE l.line_status = 'RETURNED') AS DOUBLE) / count(*) AS return_rate
FROM purchase_lines l JOIN purchases p ON p.order_id = l.order_id JOIN shops s ON s.shop_id = p.shop_id
GROUP BY p.shop_id, s.shop_name, 3
"""


def member_rfm_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and spend per member at the end of 2024, with
    quintile scores (5 best).  Scores come from positions over the whole
    member set, computed with range-partitioned numbering rather than one
    unpartitioned window."""
    t = Tables(spark, base)
    orders = t.purchases.where(F.col("member_id").isNotNull() & (F.col("status") != "CANCELLED"))
    per = orders.groupBy("member_id").agg(
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("total_amount").alias("monetary"),
    )
    per = per.join(t.members.select("member_id"), "member_id", "left_semi").select(
        "member_id",
        F.datediff(F.lit(dt.date(2025, 1, 1)), F.col("last_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    # Five reads follow; the orders are aggregated for the first one only.
    ensure_checkpoint_dir(spark)
    per = per.checkpoint()
    total = per.agg(F.count(F.lit(1)).alias("_n"))
    scored = per
    for name, order in (
        ("r_score", ["recency_days", "member_id"]),
        ("f_score", [("frequency", "desc"), "member_id"]),
        ("m_score", [("monetary", "desc"), "member_id"]),
    ):
        pos = global_positions(per, order, "_pos")
        grp = pos.crossJoin(F.broadcast(total)).select(
            "member_id", (F.lit(6) - ntile_of_position(F.col("_pos"), F.col("_n"), 5)).cast("int").alias(name)
        )
        scored = scored.join(grp, "member_id")
    return scored.select("member_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


MEMBER_RFM_SNAPSHOT_SQL = """
WITH per AS (
  SELECT p.member_id, CAST(DATE '2025-01-01' - max(p.order_date) AS INT) AS recency_days,
         count(*) AS frequency, CAST(sum(p.total_amount) AS DECIMAL(28,2)) AS monetary
  FROM purchases p
  WHERE p.member_id IS NOT NULL AND p.status <> 'CANCELLED'
    AND p.member_id IN (SELECT member_id FROM members)
  GROUP BY p.member_id
)
SELECT member_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days, member_id) AS INT) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, member_id) AS INT) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, member_id) AS INT) AS m_score
FROM per
"""


def join_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Members by join month and how many of them ordered in each later month."""
    t = Tables(spark, base)
    members = t.members.select("member_id", F.trunc(F.to_date("joined_at"), "month").alias("cohort")).where(
        F.col("cohort") >= F.lit(dt.date(2023, 1, 1))
    )
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = t.purchases.where(F.col("order_date") >= F.lit(dt.date(2023, 1, 1))).select(
        "member_id", month_start("order_date").alias("om")
    ).distinct()
    active = (
        months.join(members, "member_id")
        .select(
            "cohort",
            "member_id",
            ((F.year("om") - F.year("cohort")) * 12 + F.month("om") - F.month("cohort")).cast("int").alias("month_offset"),
        )
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort", "month_offset")
        .agg(F.count_distinct("member_id").alias("active_members"))
    )
    return active.join(sizes, "cohort").select("cohort", "month_offset", "cohort_size", "active_members")


JOIN_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT member_id, CAST(date_trunc('month', joined_at) AS DATE) AS cohort FROM members
  WHERE CAST(date_trunc('month', joined_at) AS DATE) >= DATE '2023-01-01'
), a AS (
  SELECT m.cohort, CAST(date_diff('month', m.cohort, CAST(date_trunc('month', p.order_date) AS DATE)) AS INT) AS month_offset,
         p.member_id
  FROM purchases p JOIN m ON m.member_id = p.member_id
  WHERE p.order_date >= DATE '2023-01-01'
)
SELECT a.cohort, a.month_offset, s.cohort_size, count(DISTINCT a.member_id) AS active_members
FROM a JOIN (SELECT cohort, count(*) AS cohort_size FROM m GROUP BY cohort) s ON s.cohort = a.cohort
WHERE a.month_offset >= 0
GROUP BY a.cohort, a.month_offset, s.cohort_size
"""


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per table and load day: rows loaded, rows more than 24 hours late and
    the largest delay in whole hours."""
    t = Tables(spark, base)
    feeds = (
        t.purchases.select(F.lit("purchases").alias("table_name"), F.col("loaded_at").alias("load_ts"), F.col("ordered_at").alias("ev_ts"))
        .unionByName(t.member_history.select(F.lit("member_history").alias("table_name"), F.col("loaded_at").alias("load_ts"), F.col("changed_at").alias("ev_ts")))
        .unionByName(t.purchase_changes.select(F.lit("purchase_changes").alias("table_name"), F.col("arrived_at").alias("load_ts"), F.col("changed_at").alias("ev_ts")))
    )
    late = F.col("load_ts") > F.col("ev_ts") + F.expr("INTERVAL 24 HOURS")
    hours = F.floor(F.expr("timestampdiff(MICROSECOND, ev_ts, load_ts)") / F.lit(3_600_000_000))
    return feeds.groupBy("table_name", F.to_date("load_ts").alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, hours)).cast("bigint").alias("max_delay_hours"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (
  SELECT 'purchases' AS table_name, loaded_at AS load_ts, ordered_at AS ev_ts FROM purchases
  UNION ALL SELECT 'member_history', loaded_at, changed_at FROM member_history
  UNION ALL SELECT 'purchase_changes', arrived_at, changed_at FROM purchase_changes
)
SELECT table_name, CAST(load_ts AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (WHERE load_ts > ev_ts + INTERVAL 24 HOUR) AS n_late,
       CAST(max(CASE WHEN load_ts > ev_ts + INTERVAL 24 HOUR
                     THEN floor(date_diff('microsecond', ev_ts, load_ts) / 3600000000.0) END) AS BIGINT) AS max_delay_hours
FROM f GROUP BY table_name, CAST(load_ts AS DATE)
"""


def partition_key_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per order day: rows and bounds of order_id and ordered_at."""
    p = Tables(spark, base).purchases
    return p.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.min("ordered_at").alias("min_ordered_at"),
        F.max("ordered_at").alias("max_ordered_at"),
    )


PARTITION_KEY_BOUNDS_SQL = """
SELECT order_date, count(*) AS n_rows, min(order_id) AS min_order_id, max(order_id) AS max_order_id,
       min(ordered_at) AS min_ordered_at, max(ordered_at) AS max_ordered_at
FROM purchases GROUP BY order_date
"""
