"""History jobs: current and as-of state, validity intervals, type-2
dimensions, price change logs and running totals.

Per-key sequences go through ``tablekit.operators.sequences``, which spreads
one very active member or goods item over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import sequences as sq
from tablekit.plans.common import Tables, ts
from tablekit.sources.sinks import publish_table
from tablekit.sources.storage import job_dir

HISTORY_COLUMNS = ["change_id", "changed_at", "grade", "status", "region_code", "credit_limit", "source", "loaded_at"]
HISTORY_ORDER = ["changed_at", "change_id"]


def member_current_state(spark: SparkSession, base: str) -> DataFrame:
    """The latest history row of every member (greatest changed_at, change_id)."""
    h = Tables(spark, base).member_history
    return sq.latest(h, ["member_id"], HISTORY_ORDER, HISTORY_COLUMNS).select("member_id", *HISTORY_COLUMNS)


MEMBER_CURRENT_STATE_SQL = """
SELECT member_id, change_id, changed_at, grade, status, region_code, credit_limit, source, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS k FROM member_history
) WHERE k = 1
"""


def member_state_at(spark: SparkSession, base: str, at: str = "2024-01-15 00:00:00") -> DataFrame:
    """Each member's history row in force at ``at`` (inclusive)."""
    h = Tables(spark, base).member_history
    cols = ["change_id", "changed_at", "grade", "status", "region_code"]
    return sq.latest(h.where(F.col("changed_at") <= ts(at)), ["member_id"], HISTORY_ORDER, cols).select("member_id", *cols)


MEMBER_STATE_AT_SQL = """
SELECT member_id, change_id, changed_at, grade, status, region_code FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS k
  FROM member_history WHERE changed_at <= TIMESTAMP '2024-01-15 00:00:00'
) WHERE k = 1
"""


def member_state_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct change with its previous grade and its half-open span."""
    h = Tables(spark, base).member_history.distinct()
    seq = sq.along_keys(h, ["member_id"], HISTORY_ORDER, prev=["grade"], nxt=["changed_at"])
    return seq.select(
        "member_id", "change_id", "grade",
        F.col("prev_grade"),
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
    )


MEMBER_STATE_INTERVALS_SQL = """
WITH h AS (SELECT DISTINCT * FROM member_history)
SELECT member_id, change_id, grade,
       lag(grade) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) AS prev_grade,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) AS valid_to
FROM h
"""


CARRIED = ["grade", "status", "region_code"]


def scd2_versions(history: DataFrame, recorded: bool = False) -> DataFrame:
    """Type-2 versions: one per distinct change, attributes carried forward.

    ``recorded`` adds what each change itself recorded, as ``own_<attribute>``,
    from which versions can be derived again when a late change arrives."""
    seq = sq.along_keys(history, ["member_id"], HISTORY_ORDER, nxt=HISTORY_ORDER, ffill=CARRIED)
    # Copies of a change follow each other; the last one stays.
    seq = seq.where(F.col("next_change_id").isNull() | (F.col("next_change_id") != F.col("change_id")))
    return seq.select(
        "member_id", "change_id",
        *[F.col(f"ffill_{c}").alias(c) for c in CARRIED],
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_changed_at").isNull().alias("is_current"),
        *[F.col(c).alias(f"own_{c}") for c in CARRIED if recorded],
    )


def build_member_scd2_at(spark: SparkSession, history: DataFrame, target: str) -> DataFrame:
    """Rebuild the dimension at ``target`` from the whole history and return it read back.

    The build is a pure function of the history, so rebuilding after new
    history arrives gives old changes the same versions (only the spans of
    each member's previously last version close)."""
    publish_table(spark, scd2_versions(history), target)
    return spark.read.parquet(target)


def build_member_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 member dimension, written as a table and read back."""
    h = Tables(spark, base).member_history
    return build_member_scd2_at(spark, h, job_dir(spark, "member_scd2"))


BUILD_MEMBER_SCD2_SQL = """
WITH h AS (SELECT DISTINCT * FROM member_history)
SELECT member_id, change_id,
       last_value(grade IGNORE NULLS) OVER w AS grade,
       last_value(status IGNORE NULLS) OVER w AS status,
       last_value(region_code IGNORE NULLS) OVER w AS region_code,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) IS NULL AS is_current
FROM h
WINDOW w AS (PARTITION BY member_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def goods_price_change_log(spark: SparkSession, base: str) -> DataFrame:
    """List-price history as a change log: only real changes, with old and new
    price and the span each price held."""
    g = Tables(spark, base).goods_prices
    prices = g.where((F.col("price_type") == "LIST") & F.col("price").isNotNull()).select(
        "goods_id", "valid_from", "price"
    ).distinct()
    order = ["valid_from", "price"]
    step1 = sq.along_keys(prices, ["goods_id"], order, prev=["price"])
    kept = step1.where(F.col("prev_price").isNull() | (F.col("prev_price") != F.col("price"))).select(
        "goods_id", "valid_from", "price"
    )
    step2 = sq.along_keys(kept, ["goods_id"], order, prev=["price"], nxt=["valid_from"])
    return step2.select(
        "goods_id", "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


GOODS_PRICE_CHANGE_LOG_SQL = """
WITH p AS (SELECT DISTINCT goods_id, valid_from, price FROM goods_prices WHERE price_type = 'LIST' AND price IS NOT NULL),
k AS (
  SELECT * FROM (
    SELECT *, lag(price) OVER (PARTITION BY goods_id ORDER BY valid_from, price) AS pp FROM p
  ) WHERE pp IS NULL OR pp <> price
)
SELECT goods_id, valid_from,
       lead(valid_from) OVER (PARTITION BY goods_id ORDER BY valid_from, price) AS valid_to,
       lag(price) OVER (PARTITION BY goods_id ORDER BY valid_from, price) AS old_price,
       price AS new_price
FROM k
"""


def running_spend_per_member(spark: SparkSession, base: str) -> DataFrame:
    """Running spend and order count of each member in order time."""
    p = Tables(spark, base).purchases.where(F.col("member_id").isNotNull()).select(
        "member_id", "order_id", "ordered_at", "total_amount"
    )
    seq = sq.along_keys(p, ["member_id"], ["ordered_at", "order_id"], sums=["total_amount"], count=True)
    return seq.select(
        "member_id", "order_id", "ordered_at",
        F.col("run_count").cast("bigint").alias("running_orders"),
        F.col("run_total_amount").cast("decimal(28,2)").alias("running_spend"),
    )


RUNNING_SPEND_PER_MEMBER_SQL = """
SELECT member_id, order_id, ordered_at,
       count(*) OVER w AS running_orders,
       CAST(sum(total_amount) OVER w AS DECIMAL(28,2)) AS running_spend
FROM purchases WHERE member_id IS NOT NULL
WINDOW w AS (PARTITION BY member_id ORDER BY ordered_at, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
