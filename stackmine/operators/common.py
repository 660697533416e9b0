"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar_row(df: DataFrame) -> dict:
    """The single row of a global aggregate, as a dict (bounded: one row)."""
    row = df.first()
    return row.asDict() if row is not None else {}


def keyed(df: DataFrame) -> DataFrame:
    """``df`` as a side of joins that deal both sides by key, never copying one to every machine.

    Spark judges a table by the size of its compressed files.  Short repeated texts take very many
    times that in memory, so a table that grows with the corpus can look small enough to copy.
    """
    return df.hint("merge")


def latest_by_key(df: DataFrame, keys: list[str], order: list, payload: list[str] | None = None
                  ) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` columns, then by the
    payload columns in the given order (nulls lowest), so ties resolve
    deterministically.

    ``order`` holds column names or ``(name, Column)`` pairs of derived sort keys.
    Runs as a single aggregation on ``keys`` with map-side partial combine.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    order_fields = []
    for i, o in enumerate(order):
        if isinstance(o, tuple):
            order_fields.append(o[1].alias(f"_o{i}"))
        else:
            order_fields.append(F.col(o).alias(f"_o{i}"))
    packed = F.struct(*order_fields, *[F.col(c).alias(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
