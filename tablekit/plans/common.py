"""Shared pieces of the retail jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.tables import read_table

PURCHASE_COLUMNS = [
    "order_id", "member_id", "shop_id", "ordered_at", "order_date", "status", "channel",
    "pay_method", "total_amount", "coupon_code", "memo", "loaded_at", "row_version",
]

LINE_COLUMNS = [
    "order_id", "line_no", "goods_id", "qty", "unit_price", "discount_rate",
    "line_amount", "line_status", "shipped_at",
]


class Tables:
    """Lazy access to the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def money_sum(col: str) -> Column:
    """Exact sum of a decimal(18,2) or decimal(12,2) amount, as decimal(28,2)."""
    return F.sum(F.col(col)).cast("decimal(28,2)")


def money_avg(col: str) -> Column:
    """Mean of an amount, rounded half up to 6 decimals."""
    return F.round(F.sum(F.col(col)) / F.count(F.col(col)), 6).cast("decimal(22,6)")


def year_range(col: str, year: int) -> Column:
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def ts(text: str) -> Column:
    """A timestamp without time zone from ISO text (independent of the session zone)."""
    return F.lit(text).cast("timestamp_ntz")


def month_start(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def top_category_map(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """goods_id -> name of its top category (the parent, or itself at top level)."""
    cat = categories.select("category_id", "parent_id", "category_name")
    top = cat.select(F.col("category_id").alias("top_id"), F.col("category_name").alias("top_category"))
    leaf = cat.select(
        "category_id", F.coalesce(F.col("parent_id"), F.col("category_id")).alias("top_id")
    ).join(top, "top_id")
    return goods.select("goods_id", "category_id").join(leaf, "category_id").select(
        "goods_id", "top_category"
    )
