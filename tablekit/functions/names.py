"""Goods-name normalisation.

``name_key`` folds the ways one name is written: Unicode NFKC, underscores
as spaces, runs of white space as one space, no surrounding space, lower
case.  It runs as an Arrow-batched pandas UDF on distinct names only.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def name_key(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).replace("_", " ")
    return _SPACES.sub(" ", folded).strip().lower()


@F.pandas_udf(StringType())
def name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key, na_action="ignore")


def map_distinct(df: DataFrame, col: str, fn, out: str) -> DataFrame:
    """Apply a costly deterministic column function once per distinct value of
    ``col`` and join the results back (NULL-safe)."""
    values = df.select(F.col(col).alias("_tk_v")).distinct()
    mapped = values.select("_tk_v", fn(F.col("_tk_v")).alias(out))
    joined = df.join(mapped, df[col].eqNullSafe(mapped["_tk_v"]), "left")
    return joined.drop("_tk_v")


def with_name_key(df: DataFrame, col: str = "goods_name", out: str = "name_key") -> DataFrame:
    return map_distinct(df, col, lambda c: name_key_udf(c), out)


def name_key_column(col: str) -> Column:
    return name_key_udf(F.col(col))
