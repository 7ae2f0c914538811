"""What members do over time, what goods are bought with, and checks of prices
and of bulk changes before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.conform import strip_space
from tablekit.operators.joins import asof_join
from tablekit.operators.partitions import hash_bucket, task_count
from tablekit.plans.changes import APPLY_PURCHASE_CHANGES_SQL, apply_purchase_changes
from tablekit.plans.common import Tables, month_start
from tablekit.sources.storage import job_dir

# --- activity of members per day ----------------------------------------------


def daily_member_activity(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines and spend per member and day, stored as the base table of
    reports on member behaviour."""
    t = Tables(spark, base)
    lines = t.purchase_lines.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    orders = t.purchases.where("member_id is not null").select("order_id", "member_id", "order_date", "status", "total_amount")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    cancelled = F.col("status") == "CANCELLED"
    daily = (
        orders.join(lines, "order_id", "left")
        .groupBy("member_id", F.col("order_date").alias("activity_date"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("n_lines"),
            money("total_amount").alias("spend"),
            F.count_if(cancelled).alias("n_cancelled"),
            money(F.when(cancelled, F.col("total_amount"))).alias("cancelled_spend"),
        )
    )
    folder = job_dir(spark, "daily_member_activity")
    daily.write.parquet(folder)
    return spark.read.parquet(folder)


DAILY_MEMBER_ACTIVITY_SQL = """
WITH l AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY order_id)
SELECT p.member_id, p.order_date AS activity_date, count(*) AS n_orders, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS spend,
       count(*) FILTER (WHERE status = 'CANCELLED') AS n_cancelled,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'CANCELLED'), 0) AS DECIMAL(28,2)) AS cancelled_spend
FROM purchases p LEFT JOIN l ON l.order_id = p.order_id WHERE p.member_id IS NOT NULL
GROUP BY p.member_id, p.order_date
"""

# --- prices charged against the price list -------------------------------------


def goods_price_at_order_audit(spark: SparkSession, base: str) -> DataFrame:
    """Goods and months in which lines were not sold at the list price in force;
    the differing lines themselves are stored for review."""
    t = Tables(spark, base)
    lines = t.purchase_lines.distinct().join(t.purchases.select("order_id", "ordered_at", "order_date"), "order_id")
    prices = t.goods_prices.where("price_type = 'LIST'").select("goods_id", "valid_from", "price")
    folder = job_dir(spark, "price_audit")
    lines = lines.select("order_id", "line_no", "goods_id", "qty", "unit_price", "ordered_at", "order_date")
    asof_join(lines, prices, ["goods_id"], "ordered_at", "valid_from", ["price"], tiebreak=[F.col("price")]).write.parquet(
        f"{folder}/priced"
    )
    priced = spark.read.parquet(f"{folder}/priced").withColumnRenamed("asof_price", "list_price")
    priced.where("unit_price <> list_price").write.parquet(f"{folder}/differing")
    above, below = F.col("unit_price") > F.col("list_price"), F.col("unit_price") < F.col("list_price")
    off = F.when(above | below, F.col("qty") * (F.col("unit_price") - F.col("list_price")))
    return (
        priced.groupBy("goods_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("list_price").isNull()).alias("n_unpriced"),
            F.count_if(above).alias("n_above"),
            F.count_if(below).alias("n_below"),
            F.sum(off).cast("decimal(28,2)").alias("difference"),
        )
        .where("n_above + n_below > 0")
    )


GOODS_PRICE_AT_ORDER_AUDIT_SQL = """
WITH l AS (
  SELECT l.*, p.ordered_at, p.order_date, row_number() OVER () AS rid
  FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN purchases p ON p.order_id = l.order_id
), c AS (
  SELECT l.*, g.price, row_number() OVER (PARTITION BY rid ORDER BY g.valid_from DESC NULLS LAST, g.price DESC NULLS LAST) AS k
  FROM l LEFT JOIN goods_prices g ON g.goods_id = l.goods_id AND g.price_type = 'LIST' AND g.valid_from <= l.ordered_at
)
SELECT goods_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE price IS NULL) AS n_unpriced, count(*) FILTER (WHERE unit_price > price) AS n_above,
       count(*) FILTER (WHERE unit_price < price) AS n_below,
       CAST(sum(qty * (unit_price - price)) FILTER (WHERE unit_price <> price) AS DECIMAL(28,2)) AS difference
FROM c WHERE k = 1 GROUP BY ALL HAVING count(*) FILTER (WHERE unit_price <> price) > 0
"""

# --- moves between grades -------------------------------------------------------


def monthly_grade_migration(spark: SparkSession, base: str, first_year: int = 2023, months: int = 24) -> DataFrame:
    """Members that went from one grade to another, or stayed, in each month."""
    history = Tables(spark, base).member_history.where("grade is not null and member_id is not null")
    since = (F.year("changed_at") - first_year) * 12 + F.month("changed_at") - 1
    # All changes before the first month count as one, so a member has at most
    # one grade a month, found map-side however many changes there are.
    last = (
        history.where(since < months)
        .groupBy("member_id", F.greatest(since, F.lit(-1)).alias("m"))
        .agg(F.max_by(F.upper(strip_space("grade")), F.struct("changed_at", "change_id")).alias("grade"))
    )
    grades = last.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("m", "grade"))).alias("g"))
    # The grade at the start of month m is the last one set before it.
    at = lambda m: F.try_element_at(F.filter("g", lambda x: x["m"] < m), F.lit(-1))["grade"]
    moves = grades.select(F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("m"), "g").select(
        F.add_months(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.col("m")).alias("month"),
        at(F.col("m")).alias("from_grade"),
        at(F.col("m") + 1).alias("to_grade"),
    )
    return moves.where("to_grade is not null").groupBy("month", "from_grade", "to_grade").agg(F.count(F.lit(1)).alias("n_members"))


MONTHLY_GRADE_MIGRATION_SQL = """
WITH t AS (SELECT CAST(m AS DATE) AS month FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) s(m)),
g AS (
  SELECT t.month, h.member_id, arg_max(upper(regexp_replace(h.grade, '^\\s+|\\s+$', '', 'g')), (h.changed_at, h.change_id)) AS grade
  FROM t JOIN member_history h ON h.changed_at < t.month AND h.grade IS NOT NULL AND h.member_id IS NOT NULL
  GROUP BY t.month, h.member_id
)
SELECT CAST(b.month - INTERVAL 1 MONTH AS DATE) AS month, a.grade AS from_grade, b.grade AS to_grade, count(*) AS n_members
FROM g b LEFT JOIN g a ON a.member_id = b.member_id AND a.month = b.month - INTERVAL 1 MONTH
WHERE b.month > DATE '2023-01-01' GROUP BY ALL
"""

# --- goods bought in the same order ----------------------------------------------


def goods_bought_together(spark: SparkSession, base: str, companions: int = 5) -> DataFrame:
    """The goods most often found in the same order as each goods item."""
    lines = Tables(spark, base).purchase_lines.select("order_id", "goods_id")
    tasks = task_count(lines)
    # Four slices for each task, so that tasks get about equally many orders.
    sliced = lines.withColumn("slice", hash_bucket(["order_id"], 4 * tasks)).repartition(tasks, "slice")
    baskets = sliced.groupBy("slice", "order_id").agg(F.collect_set("goods_id").alias("goods"))
    orders = baskets.select(F.explode("goods").alias("goods_id")).groupBy("goods_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count("order_id").alias("n_orders"))
    # Pairs arise within one order only and are counted in its slice before they are moved.
    # Each pair is counted once and serves both of its goods.
    later = F.filter("goods", lambda g: (g > F.col("goods_id")) & F.col("order_id").isNotNull())
    once = baskets.select("slice", "order_id", "goods", F.explode("goods").alias("goods_id")).select("slice", "goods_id", F.explode(later).alias("companion_id"))
    once = once.groupBy("slice", "goods_id", "companion_id").agg(F.count(F.lit(1)).alias("n_together"))
    pairs = once.select(
        F.explode(
            F.array(F.struct("goods_id", "companion_id"), F.struct(F.col("companion_id").alias("goods_id"), F.col("goods_id").alias("companion_id")))
        ).alias("p"),
        "n_together",
    ).select("p.*", "n_together")
    # A goods item has its companions in up to four tasks; each passes on only its best.
    pairs = pairs.withColumn("part", hash_bucket(["companion_id"], 4)).repartition(2 * tasks, "goods_id", "part")
    pairs = pairs.groupBy("goods_id", "part", "companion_id").agg(F.sum("n_together").alias("n_together")).drop("part")
    best = Window.partitionBy("goods_id").orderBy(F.desc("n_together"), "companion_id")
    top = pairs.withColumn("rn", F.row_number().over(best)).where(F.col("rn") <= companions)
    share = F.col("n_together") / F.col("n")
    return (
        top.join(orders, "goods_id")
        .join(orders.select(F.col("goods_id").alias("companion_id"), F.col("n").alias("n_companion")), "companion_id")
        .crossJoin(F.broadcast(total))
        .select("goods_id", "rn", "companion_id", "n_together", share.alias("share"), (share / (F.col("n_companion") / F.col("n_orders"))).alias("lift"))
    )


GOODS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, goods_id FROM purchase_lines),
n AS (SELECT goods_id, count(*) AS n FROM b GROUP BY goods_id),
p AS (SELECT a.goods_id, c.goods_id AS companion_id, count(*) AS n_together FROM b a JOIN b c ON a.order_id = c.order_id AND a.goods_id <> c.goods_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY n_together DESC, companion_id) AS rn FROM p)
SELECT r.goods_id, CAST(rn AS INT) AS rn, companion_id, n_together, n_together / x.n AS share,
       (n_together / x.n) / (y.n / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN n x ON x.goods_id = r.goods_id JOIN n y ON y.goods_id = companion_id WHERE rn <= 5
"""

# --- review of a bulk change --------------------------------------------------------


def diff_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every order added or removed and every value altered, old beside new."""
    columns = ["member_id", "status", "total_amount"]
    side = lambda df, name: df.select("order_id", F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias(name))
    both = side(before, "old").join(side(after, "new"), "order_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in columns])
    rows = both.select("order_id", change.alias("change"), F.explode(values).alias("v")).select("order_id", "change", "v.*")
    differs = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return rows.where((F.col("change") != "changed") | differs).select("order_id", "column_name", "change", "old_value", "new_value")


def diff_orders_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """What applying the change feed would do to the order table."""
    return diff_orders(Tables(spark, base).purchases, apply_purchase_changes(spark, base))


DIFF_ORDERS_AFTER_CHANGES_SQL = f"""
WITH a AS (SELECT order_id, TRUE AS here, CAST(member_id AS VARCHAR) AS m, status AS s, CAST(total_amount AS VARCHAR) AS t FROM ({APPLY_PURCHASE_CHANGES_SQL})),
b AS (SELECT order_id, TRUE AS here, CAST(member_id AS VARCHAR) AS m, status AS s, CAST(total_amount AS VARCHAR) AS t FROM purchases),
j AS (
  SELECT coalesce(a.order_id, b.order_id) AS order_id, CASE WHEN b.here IS NULL THEN 'added' WHEN a.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
         unnest([{{'c': 'member_id', 'o': b.m, 'n': a.m}}, {{'c': 'status', 'o': b.s, 'n': a.s}}, {{'c': 'total_amount', 'o': b.t, 'n': a.t}}]) AS v
  FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
)
SELECT order_id, v.c AS column_name, change, v.o AS old_value, v.n AS new_value FROM j
WHERE change <> 'changed' OR v.o IS DISTINCT FROM v.n
"""
