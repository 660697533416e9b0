"""Counting, share, rate, quantile and histogram operators.

Grouping drops null keys (as pandas does) and shares divide by all rows, null
keys included.  Every aggregate is a single Spark aggregation with partial
(map-side) combine, so a skewed key costs one pre-aggregated row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.functions.numeric import clip_upper, percent, percent_round
from stackmine.operators.common import scalar_row


def value_counts(df: DataFrame, key: str | Column, name: str = "n") -> DataFrame:
    """Rows per distinct non-null value of ``key``, most frequent first, ties by key."""
    k = F.col(key) if isinstance(key, str) else key
    out = df.where(k.isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias(name))
    return out.orderBy(F.desc(name), out.columns[0])


def share_of_total(df: DataFrame, key: str | Column, name: str = "n", pct: str = "pct"
                   ) -> DataFrame:
    """Counts per non-null key and their percentage of all rows (null keys included).

    The total is a one-row count of the (column-pruned) input, fetched first.
    """
    k = F.col(key) if isinstance(key, str) else key
    total = scalar_row(df.agg(F.count(F.lit(1)).alias("t"))).get("t") or 0
    grouped = df.groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias(name))
    out = grouped.where(F.col("_k").isNotNull()).select(
        "_k", name, percent(F.col(name), F.lit(total)).alias(pct))
    return out.withColumnRenamed("_k", key if isinstance(key, str) else "key")


def group_flag_rate(df: DataFrame, key: str, flag: Column, tested: str = "tested",
                    total: str = "total", pct: str = "pct_tested", digits: int | None = 1
                    ) -> DataFrame:
    """Per non-null key: rows with the flag, all rows and the percentage.

    ``digits`` rounds the percentage half to even; ``None`` leaves it unrounded.
    """
    out = (df.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.count_if(flag).alias(tested), F.count(F.lit(1)).alias(total)))
    rate = (percent_round(F.col(tested), F.col(total), digits) if digits is not None
            else percent(F.col(tested), F.col(total)))
    return out.withColumn(pct, rate)


def exact_quantile(c: str | Column, q: float) -> Column:
    """Exact quantile with linear interpolation between order statistics, nulls skipped.

    Spark's ``percentile`` keeps a count per distinct value, which suits
    low-cardinality columns such as counts.
    """
    return F.percentile(F.col(c) if isinstance(c, str) else c, F.lit(q))


def exact_quantile_value(df: DataFrame, col: str, q: float, accuracy: int = 10_000
                         ) -> float | None:
    """Exact, linearly interpolated ``q`` quantile of a column, with bounded memory.

    ``percentile`` over the whole column keeps one count per distinct value in a
    single final buffer.  Here a quantile sketch first brackets the two order
    statistics the interpolation needs (rank error at most n / accuracy); the
    rows below the bracket are counted, and ``percentile`` runs only over the
    rows inside it, at the fraction that lands on the same ranks.  If the
    bracket misses (it cannot, within the sketch's guarantee), the whole column
    is used.
    """
    x = F.col(col).cast("double")
    vals = df.where(F.col(col).isNotNull()).select(x.alias("x"))
    eps = 2.0 / accuracy
    probs = F.array(F.lit(max(0.0, q - eps)), F.lit(min(1.0, q + eps)))
    stats = scalar_row(vals.agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx("x", probs, accuracy).alias("b")))
    n = stats.get("n") or 0
    if n == 0:
        return None
    lo, hi = stats["b"]
    h = (n - 1) * q
    k1, k2 = math.floor(h), math.ceil(h)
    inner = vals.where((F.col("x") >= lo) & (F.col("x") <= hi))
    counts = scalar_row(vals.agg(F.count_if(F.col("x") < lo).alias("below"),
                                 F.count_if((F.col("x") >= lo) & (F.col("x") <= hi)).alias("m")))
    below, m = counts["below"], counts["m"]
    if below <= k1 and below + m - 1 >= k2:
        frac = 0.0 if m == 1 else (h - below) / (m - 1)
        return scalar_row(inner.agg(F.percentile("x", F.lit(min(max(frac, 0.0), 1.0)))
                                    .alias("v")))["v"]
    return scalar_row(vals.agg(F.percentile("x", F.lit(q)).alias("v")))["v"]


def histogram_edges(lo: float | None, hi: float | None, n: int) -> tuple[float, float]:
    """Range of the bins: the observed range, widened by 0.5 each way when empty."""
    if lo is None or hi is None:
        return (0.0, 1.0)
    lo, hi = float(lo), float(hi)
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_index(x: Column, lo: float, hi: float, n: int) -> Column:
    """Equal-width bin of ``x`` over [lo, hi]; the last bin is closed.

    The first guess ``floor((x - lo) / (hi - lo) * n)`` is corrected against
    the exact edges ``lo + i * (hi - lo) / n`` so values on an edge land in the
    bin that starts there.
    """
    step = (hi - lo) / n
    xd = x.cast("double")
    guess = F.least(F.floor((xd - F.lit(lo)) * F.lit(n / (hi - lo))).cast("int"), F.lit(n - 1))
    guess = F.greatest(guess, F.lit(0))
    edge = guess.cast("double") * F.lit(step) + F.lit(lo)
    nxt = (guess + 1).cast("double") * F.lit(step) + F.lit(lo)
    return (F.when(xd < edge, guess - 1)
            .when((guess < n - 1) & (xd >= nxt), guess + 1)
            .otherwise(guess))


def histogram(spark: SparkSession, values: DataFrame, col: str, n: int,
              lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Counts in ``n`` equal-width bins over [lo, hi] (default: observed range).

    Nulls are dropped; empty bins appear with ``n`` 0.  Output: ``bin, lo, hi, n``.
    The range is a bounded one-row aggregate computed first.
    """
    x = F.col(col)
    vals = values.where(x.isNotNull()).select(x.cast("double").alias("x"))
    if lo is None or hi is None:
        stats = scalar_row(vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
        lo = stats.get("lo") if lo is None else lo
        hi = stats.get("hi") if hi is None else hi
    lo, hi = histogram_edges(lo, hi, n)
    step = (hi - lo) / n
    counts = vals.groupBy(bin_index(F.col("x"), lo, hi, n).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    bins = spark.range(n).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.col("bin").cast("double") * F.lit(step) + F.lit(lo)).alias("lo"),
                    F.when(F.col("bin") == n - 1, F.lit(hi))
                    .otherwise((F.col("bin") + 1).cast("double") * F.lit(step) + F.lit(lo))
                    .alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def clipped_histogram(spark: SparkSession, values: DataFrame, col: str, n: int,
                      cap: float | None = None, cap_quantile: float | None = None
                      ) -> DataFrame:
    """Histogram after capping values at ``cap`` or at the column's own quantile.

    The cap and the clipped range come from one aggregate pass; binning is a
    second pass.
    """
    x = F.col(col)
    vals = values.where(x.isNotNull()).select(x.alias(col))
    stats = scalar_row(vals.agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    if cap_quantile is not None:
        cap = exact_quantile_value(vals, col, cap_quantile)
    if stats.get("lo") is None:
        return histogram(spark, vals, col, n)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if cap is not None:
        lo, hi = min(lo, float(cap)), min(hi, float(cap))
        clipped = vals.select(clip_upper(F.col(col).cast("double"), F.lit(float(cap))).alias(col))
    else:
        clipped = vals
    return histogram(spark, clipped, col, n, lo, hi)


def group_sizes(df: DataFrame, key: str, name: str = "size") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_size_summary(sizes: DataFrame, size: str = "size") -> DataFrame:
    """Median, mean, max and single-member share of group sizes, in one row.

    The median is the bracketed exact quantile, fetched first."""
    s = F.col(size)
    n = F.count(F.lit(1))
    median = exact_quantile_value(sizes, size, 0.5)
    return sizes.agg(
        n.alias("n_repositories"),
        F.lit(median).cast("double").alias("median"),
        F.avg(s).alias("mean"),
        F.max(s).cast("bigint").alias("max"),
        F.count_if(s == 1).alias("n_single"),
        percent(F.count_if(s == 1), n).alias("pct_single"),
    )


def period_counts(df: DataFrame, period: Column, name: str = "n") -> DataFrame:
    """Rows per non-null period value, in period order."""
    out = df.select(period.alias("period")).where(F.col("period").isNotNull()).groupBy(
        "period").agg(F.count(F.lit(1)).alias(name))
    return out.orderBy("period")
