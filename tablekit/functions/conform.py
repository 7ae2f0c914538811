"""Typed reading of raw change-feed text.

The amount grammar: an optional minus, then ASCII digits either without
separators or as one to three digits followed by comma-separated groups of
exactly three, then optionally a point and one or two digits.  Anything else
(empty text, 'n/a', '-', exponents, full-width digits) is not an amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted amount text, after surrounding white space is removed.
AMOUNT_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?$"

# Operation codes of the change feed: insert, update, delete.
OP_CODES = ["I", "U", "D"]


def strip_space(col: str) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def op_code(col: str) -> Column:
    """Trimmed, upper-cased operation code; NULL unless it is I, U or D."""
    code = F.upper(strip_space(col))
    return F.when(code.isin(OP_CODES), code)


def parse_amount(col: str, dtype: str = "decimal(18,2)") -> Column:
    """Amount text as a decimal; NULL when the text does not follow the grammar."""
    text = strip_space(col)
    return F.when(
        text.rlike(AMOUNT_PATTERN), F.regexp_replace(text, ",", "").try_cast(dtype)
    )
