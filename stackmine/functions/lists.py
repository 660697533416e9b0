"""Decoding of list text such as ``['a', "b"]`` into ``array<string>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ITEM = r"""(?:'[^']*+'|"[^"]*+")"""
# A bracketed, comma-separated list of single- or double-quoted items.  Possessive
# quantifiers keep the match from recursing once per item, so long lists decode too.
LIST_PATTERN = rf"\A\[\s*+(?:{_ITEM}\s*+(?:,\s*+{_ITEM}\s*+)*+)?+\]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_list(c: Column | str) -> Column:
    """Items of well-formed list text in their given order; null otherwise.

    ``[]`` and ``[ ]`` give an empty array.  Items keep their inner text as is
    (no trimming, no escape processing).
    """
    c = _col(c)
    items = F.transform(F.regexp_extract_all(c, F.lit(_ITEM), 0),
                        lambda x: F.substring(x, 2, F.length(x) - 2))
    return F.when(c.rlike(LIST_PATTERN), items)


def trimmed_items(c: Column | str) -> Column:
    """Decoded items with outer white space removed; null when undecodable."""
    return F.transform(decode_list(c), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def nonempty_list_flag(c: Column | str) -> Column:
    """True when the raw text is present and not exactly ``[]``; never null.

    This compares the text, not the decoded list, so ``[ ]`` and malformed
    text count as non-empty.
    """
    c = _col(c)
    return c.isNotNull() & (c != "[]")
