"""How well a score ranks marked rows above others, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackmine.operators.common import scalar_row
from stackmine.session import run_dir
from stackmine.sources.sinks import write_table


def ranking_quality(rows: DataFrame, group: str, marked: str, score: str) -> DataFrame:
    """``(group, n_marked, n_other, auc)``.

    ``auc`` is the share of all pairs of a marked and another row in which the marked one scores
    higher; ties count half.  It is null if a side is empty.  Null groups form one group.

    Rows are counted per distinct score first.  The scores are cut into ranges at approximate
    quantiles, each range is ranked on its own, and the rows of all lower ranges are added as one
    number, so a group that holds most rows is still ranked by many tasks.
    """
    spark = rows.sparkSession
    counts = spark.read.parquet(write_table(
        rows.groupBy(group, score).agg(F.count_if(marked).alias("marked"), F.count_if(~F.col(marked)).alias("other")),
        run_dir(spark, "ranking_quality")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = scalar_row(counts.agg(F.percentile_approx(score, [i / parts for i in range(1, parts)] or [0.5]).alias("b")))["b"] or []
    part = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<double>"), lambda b: b < F.col(score)))
    inside, earlier = Window.partitionBy(group, "part").orderBy(score), Window.partitionBy(group).orderBy("part")
    below = F.sum("other").over(inside) - F.col("other") / 2.0
    ranges = counts.withColumn("part", part).withColumn("below", below).groupBy(group, "part").agg(
        F.sum("marked").alias("marked"), F.sum("other").alias("other"), F.sum(F.col("marked") * F.col("below")).alias("wins"))
    won = F.col("wins") + F.col("marked") * (F.sum("other").over(earlier) - F.col("other"))
    return ranges.withColumn("won", won).groupBy(group).agg(
        F.sum("marked").alias("n_marked"), F.sum("other").alias("n_other"), F.sum("won").alias("won")).select(
        group, "n_marked", "n_other", F.try_divide("won", F.col("n_marked").cast("double") * F.col("n_other")).alias("auc"))
