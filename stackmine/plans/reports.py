"""The exploration reports over programs and repositories.

Counting drops missing keys, shares divide by all rows, matrices hold observed
labels only with zeros filled, histograms keep empty bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.functions import sqltext as sq
from stackmine.functions.lists import nonempty_list_flag
from stackmine.functions.missing import null_if_missing
from stackmine.functions.numeric import percent
from stackmine.functions.times import parse_utc_time, quarter_label, quarter_start
from stackmine.operators.aggregates import (clipped_histogram, exact_quantile_value, group_flag_rate,
                                            group_size_summary, group_sizes, share_of_total)
from stackmine.operators.matrix import filled_matrix, matrix_density, pair_counts, with_row_totals
from stackmine.sources.tables import read_table


def programs_by_solution(programs: DataFrame) -> DataFrame:
    """Programs per non-missing solution and their share of all program rows."""
    out = share_of_total(programs.select(null_if_missing("solution").alias("solution")),
                         "solution", "n", "pct")
    return out.select("solution", "n", "pct").orderBy(F.desc("n"), "solution")


def _solution_language(programs: DataFrame) -> DataFrame:
    return programs.select(null_if_missing("solution").alias("solution"),
                           null_if_missing("language").alias("language"))


def language_by_solution(programs: DataFrame) -> DataFrame:
    """Filled language x solution matrix in long form with each language's total."""
    counts = pair_counts(_solution_language(programs), "language", "solution")
    full = filled_matrix(counts, "language", "solution")
    return with_row_totals(full, "language", "n", "language_total").select(
        "language", "solution", "n", "language_total").orderBy(
        F.desc("language_total"), "language", "solution")


def solution_language_crosstab(programs: DataFrame) -> DataFrame:
    """Filled solution x language matrix in long form."""
    counts = pair_counts(_solution_language(programs), "solution", "language")
    return filled_matrix(counts, "solution", "language").select("solution", "language", "n")


def solution_language_density(programs: DataFrame) -> DataFrame:
    """Share of observed solution-language cells that hold a program."""
    counts = pair_counts(_solution_language(programs), "solution", "language")
    return matrix_density(counts, "solution", "language")


def testing_adoption(programs: DataFrame) -> DataFrame:
    """Per solution: tested programs, all programs, tested percentage (one decimal)."""
    df = programs.select(null_if_missing("solution").alias("solution"),
                         nonempty_list_flag("testing").alias("has_tests"))
    return group_flag_rate(df, "solution", F.col("has_tests")).select(
        "solution", "tested", "total", "pct_tested")


def fork_histogram(spark: SparkSession, repositories: DataFrame, bins: int = 50,
                   q: float = 0.99) -> DataFrame:
    """Fork counts capped at their exact ``q`` quantile, in equal-width bins."""
    return clipped_histogram(spark, repositories.select("forks"), "forks", bins, cap_quantile=q)


def fork_summary(repositories: DataFrame) -> DataFrame:
    """Median, mean and zero-fork count of unclipped forks.

    The median is the bracketed exact quantile; the rest is one aggregate."""
    forks = F.col("forks")
    n_zero = F.count_if(forks == 0)
    n_rows = F.count(F.lit(1))
    median = exact_quantile_value(repositories, "forks", 0.5)
    return repositories.agg(F.lit(median).cast("double").alias("median"),
                            F.avg(forks).alias("mean"),
                            n_zero.alias("n_zero"),
                            percent(n_zero, n_rows).alias("pct_zero"),
                            n_rows.alias("n_rows"))


def approx_fork_quantiles(repositories: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate fork quantiles in one pass with bounded memory.

    Spark's quantile summaries guarantee a rank error of at most
    ``n / accuracy`` (0.01% of the rows by default), far inside a 1% bound,
    whatever the table size.
    """
    probs = F.array(*[F.lit(float(q)) for q in qs])
    est = repositories.agg(F.percentile_approx(F.col("forks"), probs, accuracy).alias("v"))
    return est.select("v", F.posexplode(probs).alias("i", "q")).select(
        "q", F.get("v", F.col("i")).cast("bigint").alias("value"))


def creation_trend(repositories: DataFrame) -> DataFrame:
    """Repositories created per calendar quarter (UTC); unparsable times are skipped."""
    qs = quarter_start(parse_utc_time("created"))
    return (repositories.select(qs.alias("quarter_start")).where(F.col("quarter_start").isNotNull())
            .groupBy("quarter_start").agg(F.count(F.lit(1)).alias("n"))
            .select("quarter_start", quarter_label("quarter_start").alias("quarter"), "n")
            .orderBy("quarter_start"))


def programs_per_repository_summary(programs: DataFrame) -> DataFrame:
    """How many program rows each repository holds, summarised in one row."""
    return group_size_summary(group_sizes(programs, "repository"))


def programs_per_repository_histogram(spark: SparkSession, programs: DataFrame, bins: int = 20,
                                      cap: float = 20.0) -> DataFrame:
    """Programs per repository, capped at ``cap``, in equal-width bins."""
    return clipped_histogram(spark, group_sizes(programs, "repository"), "size", bins, cap=cap)


def _programs(spark, folder):
    return read_table(spark, folder, "programs")


def _repositories(spark, folder):
    return read_table(spark, folder, "repositories")


def programs_by_solution_job(spark: SparkSession, folder: str) -> DataFrame:
    return programs_by_solution(_programs(spark, folder))


def language_by_solution_job(spark: SparkSession, folder: str) -> DataFrame:
    return language_by_solution(_programs(spark, folder))


def solution_language_crosstab_job(spark: SparkSession, folder: str) -> DataFrame:
    return solution_language_crosstab(_programs(spark, folder))


def solution_language_density_job(spark: SparkSession, folder: str) -> DataFrame:
    return solution_language_density(_programs(spark, folder))


def testing_adoption_job(spark: SparkSession, folder: str) -> DataFrame:
    return testing_adoption(_programs(spark, folder))


def fork_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return fork_histogram(spark, _repositories(spark, folder))


def fork_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return fork_summary(_repositories(spark, folder))


def approx_fork_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_fork_quantiles(_repositories(spark, folder))


def creation_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return creation_trend(_repositories(spark, folder))


def programs_per_repository_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return programs_per_repository_summary(_programs(spark, folder))


def programs_per_repository_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return programs_per_repository_histogram(spark, _programs(spark, folder))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each report returns; the tests run
# it in DuckDB and compare it with the Spark job.

_P = f"""p AS (SELECT {sq.null_if_missing('solution')} AS solution,
                      {sq.null_if_missing('language')} AS language FROM programs),
pp AS (SELECT * FROM p WHERE solution IS NOT NULL AND language IS NOT NULL)"""

PROGRAMS_BY_SOLUTION_SQL = f"""
WITH {_P}
SELECT solution, CAST(count(*) AS BIGINT) AS n,
       count(*) * 100.0 / (SELECT count(*) FROM programs) AS pct
FROM p WHERE solution IS NOT NULL GROUP BY solution"""

LANGUAGE_BY_SOLUTION_SQL = f"""
WITH {_P},
c AS (SELECT language, solution, count(*) AS n FROM pp GROUP BY ALL),
g AS (SELECT l.language, s.solution FROM (SELECT DISTINCT language FROM pp) l,
                                         (SELECT DISTINCT solution FROM pp) s)
SELECT g.language, g.solution, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.language) AS BIGINT) AS language_total
FROM g LEFT JOIN c ON c.language = g.language AND c.solution = g.solution"""

SOLUTION_LANGUAGE_CROSSTAB_SQL = f"""
WITH {_P},
c AS (SELECT solution, language, count(*) AS n FROM pp GROUP BY ALL),
g AS (SELECT s.solution, l.language FROM (SELECT DISTINCT solution FROM pp) s,
                                         (SELECT DISTINCT language FROM pp) l)
SELECT g.solution, g.language, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON c.language = g.language AND c.solution = g.solution"""

SOLUTION_LANGUAGE_DENSITY_SQL = f"""
WITH {_P},
c AS (SELECT DISTINCT solution, language FROM pp),
t AS (SELECT count(DISTINCT solution) * count(DISTINCT language) AS total FROM pp)
SELECT CAST((SELECT count(*) FROM c) AS BIGINT) AS nonzero_cells,
       CAST(total AS BIGINT) AS total_cells,
       CASE WHEN total = 0 THEN NULL ELSE (SELECT count(*) FROM c) * 100.0 / total END
         AS pct_nonzero
FROM t"""

TESTING_ADOPTION_SQL = f"""
SELECT solution, tested, total, round_even(tested * 100.0 / total * 10, 0) / 10 AS pct_tested
FROM (SELECT {sq.null_if_missing('solution')} AS solution,
             CAST(count(*) FILTER (WHERE {sq.nonempty_list('testing')}) AS BIGINT) AS tested,
             CAST(count(*) AS BIGINT) AS total
      FROM programs GROUP BY 1) WHERE solution IS NOT NULL"""


def _histogram_sql(values: str, bins: int) -> str:
    return f"""
WITH v AS ({values}),
r0 AS (SELECT min(x) AS a, max(x) AS b FROM v),
r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
             CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM r0),
g0 AS (SELECT x, lo, hi, (hi - lo) / {bins} AS w,
              least(CAST(floor((x - lo) / ((hi - lo) / {bins})) AS BIGINT), {bins - 1}) AS i
       FROM v, r),
g AS (SELECT CASE WHEN x < lo + i * w THEN i - 1
                  WHEN i < {bins - 1} AND x >= lo + (i + 1) * w THEN i + 1 ELSE i END AS bin
      FROM g0),
c AS (SELECT bin, count(*) AS n FROM g GROUP BY bin)
SELECT CAST(k.bin AS INTEGER) AS bin, lo + k.bin * (hi - lo) / {bins} AS lo,
       CASE WHEN k.bin = {bins - 1} THEN hi ELSE lo + (k.bin + 1) * (hi - lo) / {bins} END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT range AS bin FROM range({bins})) k CROSS JOIN r LEFT JOIN c ON c.bin = k.bin"""


FORK_HISTOGRAM_SQL = _histogram_sql(
    """SELECT CASE WHEN x > cap THEN cap ELSE x END AS x
       FROM (SELECT CAST(forks AS DOUBLE) AS x FROM repositories WHERE forks IS NOT NULL),
            (SELECT quantile_cont(CAST(forks AS DOUBLE), 0.99) AS cap FROM repositories)""", 50)

PROGRAMS_PER_REPOSITORY_HISTOGRAM_SQL = _histogram_sql(
    """SELECT CAST(least(count(*), 20) AS DOUBLE) AS x FROM programs
       WHERE repository IS NOT NULL GROUP BY repository""", 20)

FORK_SUMMARY_SQL = """
SELECT CAST(median(forks) AS DOUBLE) AS median, avg(forks) AS mean,
       CAST(count(*) FILTER (WHERE forks = 0) AS BIGINT) AS n_zero,
       count(*) FILTER (WHERE forks = 0) * 100.0 / count(*) AS pct_zero,
       CAST(count(*) AS BIGINT) AS n_rows
FROM repositories"""

CREATION_TREND_SQL = f"""
SELECT CAST(date_trunc('quarter', ts) AS DATE) AS quarter_start,
       CAST(year(ts) AS VARCHAR) || 'Q' || CAST(quarter(ts) AS VARCHAR) AS quarter,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT {sq.parse_time('created')} AS ts FROM repositories) WHERE ts IS NOT NULL
GROUP BY ALL"""

PROGRAMS_PER_REPOSITORY_SUMMARY_SQL = """
WITH s AS (SELECT repository, count(*) AS size FROM programs
           WHERE repository IS NOT NULL GROUP BY repository)
SELECT CAST(count(*) AS BIGINT) AS n_repositories, CAST(median(size) AS DOUBLE) AS median,
       avg(size) AS mean, CAST(max(size) AS BIGINT) AS max,
       CAST(count(*) FILTER (WHERE size = 1) AS BIGINT) AS n_single,
       count(*) FILTER (WHERE size = 1) * 100.0 / count(*) AS pct_single
FROM s"""
