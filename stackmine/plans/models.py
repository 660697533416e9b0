"""Models over programs: a testing-adoption classifier and program clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.plans.mining import basket_table
from stackmine.sources.tables import read_table


def _feature_stages() -> list:
    return [
        StringIndexer(inputCols=["solution_f", "language_f"], outputCols=["s_idx", "l_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["s_idx", "l_idx"], outputCols=["s_vec", "l_vec"],
                      handleInvalid="keep"),
        CountVectorizer(inputCol="basket", outputCol="b_vec", binary=True, minDF=1.0),
        VectorAssembler(inputCols=["s_vec", "l_vec", "b_vec"], outputCol="features"),
    ]


def _prepared(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "program", "basket", "tested",
        F.coalesce("solution", F.lit("(missing)")).alias("solution_f"),
        F.coalesce("language", F.lit("(missing)")).alias("language_f"))


def testing_predictor(baskets: DataFrame, holdout: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Logistic regression of "has tests" on solution, language and resource basket.

    Programs are split deterministically by a hash of their ID; the model is fit
    on the training part and every program is scored.  Output: program, split,
    tested (the label), probability and predicted flag.
    """
    data = _prepared(baskets).withColumn(
        "split", F.when(F.pmod(F.xxhash64("program"), F.lit(1000)) < int(holdout * 1000),
                        F.lit("holdout")).otherwise(F.lit("train"))).withColumn(
        "label", F.col("tested").cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    model = Pipeline(stages=[*_feature_stages(), lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("program", "split", "tested",
                         vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1.0).alias("predicted"))


def cluster_programs(baskets: DataFrame, k: int = 8, seed: int = 5) -> DataFrame:
    """k-means domains of programs over basket, solution and language indicators,
    with the most common resource types of each cluster."""
    data = _prepared(baskets)
    feats = Pipeline(stages=_feature_stages()).fit(data).transform(data).cache()
    n = feats.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=50).fit(feats)
    assigned = model.transform(feats).select(
        "program", "solution_f", "language_f", "basket",
        F.col("prediction").cast("int").alias("cluster"))
    top = (assigned.select("cluster", F.explode("basket").alias("t"))
           .groupBy("cluster", "t").agg(F.count(F.lit(1)).alias("c"))
           .groupBy("cluster").agg(F.slice(F.transform(
               F.array_sort(F.collect_list(F.struct((-F.col("c")).alias("nc"), F.col("t")))),
               lambda x: x["t"]), 1, 5).alias("cluster_top_types")))
    return assigned.join(top, "cluster", "left").select(
        "program", F.col("solution_f").alias("solution"), F.col("language_f").alias("language"),
        "cluster", F.coalesce("cluster_top_types", F.array().cast("array<string>")).alias(
            "cluster_top_types"))


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    return basket_table(read_table(spark, folder, "source_files"),
                        read_table(spark, folder, "programs"),
                        read_table(spark, folder, "resource_aliases"))


def testing_predictor_job(spark: SparkSession, folder: str) -> DataFrame:
    return testing_predictor(_baskets(spark, folder))


def cluster_programs_job(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_programs(_baskets(spark, folder))
