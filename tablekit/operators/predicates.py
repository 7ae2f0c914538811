"""Predicates written so that Parquet scans can use them.

A condition on a bare column (``col >= start AND col < next_start``) is
pushed to the scan and skips row groups; the same condition written as
``year(col) = y`` is not.  All helpers here keep the column bare.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_range(df: DataFrame, key: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= key < hi``; an absent bound is no limit."""
    cond = F.col(key).isNotNull()
    if lo is not None:
        cond = cond & (F.col(key) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(key) < F.lit(hi))
    return df.where(cond)


def _next_start(start: _dt.date, unit: str) -> _dt.date:
    if unit == "day":
        return start + _dt.timedelta(days=1)
    if unit == "month":
        return _dt.date(start.year + start.month // 12, start.month % 12 + 1, 1)
    if unit == "year":
        return _dt.date(start.year + 1, 1, 1)
    raise ValueError(unit)


def in_period(col: str, unit: str, start: _dt.date) -> Column:
    """``col`` falls in the ``unit`` (day, month, year) starting at ``start``,
    as a half-open range on the bare column."""
    end = _next_start(start, unit)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def between(col: str, lo, hi) -> Column:
    """Both ends included; NULL never qualifies."""
    return F.col(col).between(F.lit(lo), F.lit(hi))


def like(col: str, pattern: str, escape: str | None = None) -> Column:
    """SQL LIKE with ``%`` and ``_``; ``escape`` makes the next character literal."""
    if escape is None:
        return F.col(col).like(pattern)
    return F.like(F.col(col), F.lit(pattern), F.lit(escape))


def escape_like(text: str, escape: str = "!") -> str:
    """Quote ``%``, ``_`` and the escape character for a literal match."""
    return "".join(escape + ch if ch in ("%", "_", escape) else ch for ch in text)


def in_list(col: str, values) -> Column:
    """Membership; repeated values change nothing and an empty list matches nothing."""
    distinct = list(dict.fromkeys(values))
    if not distinct:
        return F.lit(False)
    return F.col(col).isin(distinct)


def filter_composite(df: DataFrame, equals: dict, ranges: dict | None = None) -> DataFrame:
    """Equality on some columns and ``(lo, hi)`` inclusive ranges on others."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, (lo, hi) in (ranges or {}).items():
        cond = cond & F.col(c).between(F.lit(lo), F.lit(hi))
    return df.where(cond)


def range_as_list(df: DataFrame, col: str, domain: DataFrame, domain_col: str, lo, hi) -> DataFrame:
    """Turn a range on ``col`` into membership in the domain's keys within it.

    The domain keys are unique integers, so the filtered domain holds at most
    ``hi - lo + 1`` rows and is broadcast.
    """
    keys = domain.where(F.col(domain_col).between(F.lit(lo), F.lit(hi))).select(F.col(domain_col).alias(col))
    return df.join(F.broadcast(keys.distinct()), col, "left_semi")


def optional_condition(conditions: dict[str, Column | None]) -> Column:
    """Conjunction of the supplied conditions; absent ones filter nothing.

    A supplied condition that is NULL fails the row.
    """
    cond = F.lit(True)
    for c in conditions.values():
        if c is not None:
            cond = cond & F.coalesce(c, F.lit(False))
    return cond
