"""Orders, top-N, paging and positions over a whole table.

An order is a list of items, each a column name (ascending) or a tuple
``(column, "asc" | "desc")``; NULLs sort last in both directions.  Orders
that select rows end in a unique tiebreaker.

Numbering every row of a table (``global_positions``) or comparing each row
with the one before it in a global order (``global_previous``) must not run
as one unpartitioned window: that funnels the table through a single task.
Instead rows are range-partitioned on the full order, sorted inside each
range, and materialised once with a reliable checkpoint so that the ranges
stay fixed; the per-range row counts (one row per range) then give each range
its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.sources.storage import ensure_checkpoint_dir

_B = "_tk_range"
_I = "_tk_index"


def _item(item):
    if isinstance(item, tuple):
        return item[0], item[1].lower()
    return item, "asc"


def sort_keys(order) -> list[Column]:
    keys = []
    for item in order:
        col, direction = _item(item)
        c = F.col(col) if isinstance(col, str) else col
        keys.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return keys


def sort(df: DataFrame, order) -> DataFrame:
    return df.orderBy(*sort_keys(order))


def top_n(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows of ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*sort_keys(order)).limit(n)


def first_n(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows; stops reading once they are found."""
    return df.limit(n)


def number_rows(small: DataFrame, order, name: str = "pos", start: int = 1) -> DataFrame:
    """Number the rows of an already bounded result (a top-k or a page)."""
    w = Window.orderBy(*sort_keys(order))
    return small.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def page(df: DataFrame, order, page_no: int, size: int, name: str = "pos") -> DataFrame:
    """Page ``page_no`` (from 1) of ``size`` rows; ``name`` is the position in the whole order."""
    skip = (page_no - 1) * size
    rows = df.orderBy(*sort_keys(order)).offset(skip).limit(size)
    return number_rows(rows, order, name, start=skip + 1)


def after_cursor(order, cursor: dict) -> Column:
    """Rows strictly after ``cursor`` in ``order`` (NULLs last in every key)."""
    cond = F.lit(False)
    equal_so_far = F.lit(True)
    for item in order:
        col, direction = _item(item)
        c = F.col(col)
        v = cursor[col]
        if v is None:
            after = F.lit(False)
            same = c.isNull()
        else:
            after = (c > F.lit(v) if direction == "asc" else c < F.lit(v)) | c.isNull()
            same = c == F.lit(v)
        cond = cond | (equal_so_far & after)
        equal_so_far = equal_so_far & same
    return cond


def page_after(df: DataFrame, order, cursor: dict | None, size: int, name: str = "n") -> DataFrame:
    """The ``size`` rows following ``cursor``; cost does not grow with page depth."""
    rows = df if cursor is None else df.where(after_cursor(order, cursor))
    return number_rows(top_n(rows, order, size), order, name)


def _ranged(df: DataFrame, order, ranges: int | None) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = sort_keys(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_B, F.spark_partition_id())
        .withColumn(_I, F.monotonically_increasing_id() - F.col(_B).cast("long") * F.lit(1 << 33))
    )
    # Fix the sampled range bounds: both uses below must see the same ranges.
    return ranged.checkpoint(eager=True)


def global_positions(df: DataFrame, order, name: str = "pos", ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole table."""
    ranged = _ranged(df, order, ranges)
    counts = ranged.groupBy(_B).agg(F.count(F.lit(1)).alias("_tk_n"))
    offsets = counts.select(
        _B,
        F.coalesce(
            F.sum("_tk_n").over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_tk_off"),
    )
    # One row per range: bounded by the number of ranges.
    out = ranged.join(F.broadcast(offsets), _B)
    return out.withColumn(name, F.col("_tk_off") + F.col(_I) + 1).drop(_B, _I, "_tk_off")


def global_previous(df: DataFrame, order, cols: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the preceding row of ``order``."""
    ranged = _ranged(df, order, ranges)
    w = Window.partitionBy(_B).orderBy(_I)
    inner = ranged.select("*", *[F.lag(c).over(w).alias(f"_tk_p_{c}") for c in cols])
    last = ranged.groupBy(_B).agg(F.max_by(F.struct(*cols), F.col(_I)).alias("_tk_last"))
    carry = last.select(_B, F.lag("_tk_last").over(Window.orderBy(_B)).alias("_tk_carry"))
    out = inner.join(F.broadcast(carry), _B)
    for c in cols:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col(_I) == 0, F.col(f"_tk_carry.{c}")).otherwise(F.col(f"_tk_p_{c}")),
        )
    return out.drop(_B, _I, "_tk_carry", *[f"_tk_p_{c}" for c in cols])


def ntile_of_position(pos: Column, total: Column, groups: int) -> Column:
    """1-based group of ``pos`` among ``total`` rows cut into ``groups`` groups of
    equal size as far as possible, the first groups one larger."""
    q = F.floor(total / groups)
    r = total - q * groups
    big = r * (q + 1)
    return (
        F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - 1 - big) / q) + 1)
        .cast("int")
    )
