"""The whole exploration profile in one run: every report written to a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.plans import profile, reports
from stackmine.session import ensure_checkpoint_dir
from stackmine.sources.sinks import output_dir, write_table
from stackmine.sources.tables import read_table


def exploration_reports(spark: SparkSession, programs: DataFrame, repositories: DataFrame,
                        testing_files: DataFrame) -> dict[str, DataFrame]:
    """Every report of the profile, by name."""
    tables = {"programs": programs, "repositories": repositories, "testing_files": testing_files}
    return {
        "dataset_overview": profile.dataset_overview(tables),
        "schema_profile": profile.schema_profile(spark, tables),
        "missing_values": profile.missing_values(
            {"programs": programs, "repositories": repositories}),
        "programs_preview": profile.preview(programs, "ID", 3),
        "programs_by_solution": reports.programs_by_solution(programs),
        "language_by_solution": reports.language_by_solution(programs),
        "testing_adoption": reports.testing_adoption(programs),
        "fork_histogram": reports.fork_histogram(spark, repositories),
        "fork_summary": reports.fork_summary(repositories),
        "creation_trend": reports.creation_trend(repositories),
        "programs_per_repository_summary": reports.programs_per_repository_summary(programs),
        "programs_per_repository_histogram": reports.programs_per_repository_histogram(
            spark, programs),
        "solution_language_crosstab": reports.solution_language_crosstab(programs),
        "solution_language_density": reports.solution_language_density(programs),
    }


def exploration_report_job(spark: SparkSession, folder: str, out: str | None = None
                           ) -> DataFrame:
    """Load the three metadata tables, write every report under ``out`` (one Parquet
    table each) and return an index ``(report, path, n_rows)``."""
    base = output_dir(spark, "exploration_report", out)
    ensure_checkpoint_dir(spark)
    programs = read_table(spark, folder, "programs").cache()
    repositories = read_table(spark, folder, "repositories").cache()
    testing_files = read_table(spark, folder, "testing_files")
    written = []
    for name, df in exploration_reports(spark, programs, repositories, testing_files).items():
        path = write_table(df.coalesce(1), f"{base}/{name}")
        written.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows"))
    index = reduce(DataFrame.unionByName, written).checkpoint()
    programs.unpersist()
    repositories.unpersist()
    return index
