"""Two-key count matrices kept in long form, with observed labels only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stackmine.functions.numeric import percent


def pair_counts(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Rows per observed (row, col) pair; rows with a null key are dropped."""
    return (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
            .groupBy(row, col).agg(F.count(F.lit(1)).alias(name)))


def filled_matrix(counts: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Every observed row label times every observed column label, 0 where empty.

    The column labels are gathered into one value, a scalar subquery; ``explode`` then
    makes the cells of every row label.
    """
    labels = counts.agg(F.sort_array(F.collect_set(col))).scalar()
    grid = counts.select(row).distinct().select(row, F.explode(labels).alias(col))
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


def with_row_totals(matrix: DataFrame, row: str, name: str = "n", total: str = "total"
                    ) -> DataFrame:
    """Adds each row label's sum of counts."""
    return matrix.withColumn(total, F.sum(name).over(Window.partitionBy(row)).cast("bigint"))


def matrix_density(counts: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Non-zero cells, all cells (observed rows times observed columns) and their share."""
    nz = F.count_if(F.col(name) > 0)
    cells = F.count_distinct(row) * F.count_distinct(col)
    return counts.agg(nz.cast("bigint").alias("nonzero_cells"),
                      cells.cast("bigint").alias("total_cells"),
                      percent(nz, cells).alias("pct_nonzero"))


def to_wide(counts: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """The filled matrix in wide form: one column per observed column label, in
    sorted order, 0 where empty.  Meant as the last, display-side step; keep
    the long form for further work."""
    wide = counts.groupBy(row).pivot(col).agg(F.sum(name))
    return wide.fillna(0, subset=[c for c in wide.columns if c != row])
