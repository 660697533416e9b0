"""Missing-value tokens of pandas-style CSV readers, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a pandas CSV reader turns into a missing value (the empty
# string included).  Matching is exact: case-sensitive and untrimmed.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is null or one of the missing tokens; never null."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """Negation of :func:`is_missing`; never null."""
    return ~is_missing(c)


def null_if_missing(c: Column | str) -> Column:
    """The text, or null when it is missing."""
    c = _col(c)
    return F.when(present(c), c)
