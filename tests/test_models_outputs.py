"""Approximate aggregates within their bounds, models that learn something,
and jobs that write tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from stackmine.plans import corpus, curation, exploration, graphs, mining, models, reports
from stackmine.sources.tables import read_table
from tests.conftest import data_dir


def test_approx_fork_quantiles_rank_bound(spark):
    repos = read_table(spark, data_dir("sf0.01"), "repositories")
    forks = np.sort(np.array([r.forks for r in repos.collect() if r.forks is not None]))
    n = len(forks)
    for r in reports.approx_fork_quantiles(repos).collect():
        lo = np.searchsorted(forks, r.value, "left")
        hi = np.searchsorted(forks, r.value, "right")
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "forks bigint")
    found = reports.approx_fork_quantiles(df).collect()
    assert [(r.q, r.value) for r in found] == [(0.5, None), (0.9, None), (0.99, None), (0.999, None)]


def test_approx_distinct_within_five_percent(spark):
    d = data_dir("sf0.01")
    b = mining.basket_table(read_table(spark, d, "source_files"), read_table(spark, d, "programs"),
                            read_table(spark, d, "resource_aliases"))
    exact = {(r.solution, r.resource_type): r.n_programs
             for r in mining.resource_type_frequency(b).collect()}
    approx = {(r.solution, r.resource_type): r.n_programs_approx
              for r in mining.approx_distinct_resource_types(b).collect()}
    assert set(exact) == set(approx)
    ok = [abs(approx[k] - v) <= 0.05 * v for k, v in exact.items()]
    assert sum(ok) >= 0.95 * len(ok)


def test_predictor_beats_base_rate_on_held_out_programs(spark):
    d = data_dir("sf0.01")
    b = mining.basket_table(read_table(spark, d, "source_files"), read_table(spark, d, "programs"),
                            read_table(spark, d, "resource_aliases"))
    scored = models.testing_predictor(b).where(F.col("split") == "holdout").collect()
    assert len(scored) > 50
    y = np.array([r.tested for r in scored])
    p = np.array([r.probability for r in scored])
    # Rank-based AUC: a useful model orders tested programs above untested ones.
    pos, neg = p[y], p[~y]
    auc = np.mean([(a > n_) + 0.5 * (a == n_) for a in pos for n_ in neg])
    assert auc > 0.6


def test_cluster_jobs_cover_every_program(spark):
    d = data_dir("odd")
    b = mining.basket_table(read_table(spark, d, "source_files"), read_table(spark, d, "programs"),
                            read_table(spark, d, "resource_aliases"))
    c = models.cluster_programs(b).collect()
    assert len(c) == b.count() and {r.cluster for r in c} <= set(range(8))
    g = graphs.graph_feature_clusters(graphs.graph_features(
        read_table(spark, d, "dependency_edges"))).collect()
    assert len({r.program for r in g}) == len(g) and len({r.cluster for r in g}) > 1


def test_curated_tables_and_quarantine(spark, scratch):
    d = data_dir("odd")
    out = os.path.join(scratch, "programs")
    cur = curation.curate_programs_job(spark, d, out=out)
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.count() == cur.where(~F.col("repository_known")).count() > 0
    assert cur.count() == read_table(spark, d, "programs").distinct().count()
    rep = curation.curate_repositories_job(spark, d, out=os.path.join(scratch, "repos"))
    assert rep.count() == rep.select("ID").distinct().count()
    fails = spark.read.parquet(os.path.join(scratch, "repos", "parse_failures"))
    assert {r.column_name for r in fails.collect()} == {"created", "updated", "pushed",
                                                        "licenses", "programs"}


def test_redistributable_subset_is_partitioned_by_repository(spark, scratch):
    d = data_dir("sf0.001")
    out = os.path.join(scratch, "subset")
    kept = corpus.redistributable_subset_job(spark, d, out=out)
    dirs = [p for p in os.listdir(os.path.join(out, "files")) if p.startswith("repository=")]
    assert len(dirs) == kept.select("repository").distinct().count() > 0
    counts = spark.read.parquet(os.path.join(out, "counts")).first()
    assert counts.n_files == kept.count() and counts.n_repositories == len(dirs)


def test_redistributable_rows_are_not_read_from_a_file_per_repository(spark, scratch):
    ids = spark.range(60).select(F.col("id").alias("ID"))
    ids.withColumn("redistributable", F.col("ID") < 50).write.parquet(f"{scratch}/repositories.parquet")
    ids.select(F.col("ID").alias("repository")).write.parquet(f"{scratch}/programs.parquet")
    ids.select(F.col("ID").alias("repository"), F.lit("a.ts").alias("path"), F.lit("x").alias("content"),
               F.lit(1).alias("crawled_at")).write.parquet(f"{scratch}/source_files.parquet")
    kept = corpus.redistributable_subset_job(spark, scratch, out=f"{scratch}/out")
    assert {r.repository for r in kept.collect()} == set(range(50)) and len(kept.inputFiles()) < 50
    written = spark.read.parquet(f"{scratch}/out/files")
    assert written.select("repository", "path", "content").exceptAll(kept).count() == 0 and written.count() == 50


def test_exploration_report_writes_every_report(spark, scratch):
    index = exploration.exploration_report_job(spark, data_dir("sf0.001"),
                                               out=os.path.join(scratch, "report")).collect()
    assert len(index) == 14 and all(r.n_rows > 0 for r in index)
    assert all(os.path.isdir(r.path) for r in index)
