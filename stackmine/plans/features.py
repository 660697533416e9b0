"""One table of facts per program, as common input for clustering and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.functions import sqltext as sq
from stackmine.functions.lists import nonempty_list_flag
from stackmine.functions.missing import null_if_missing
from stackmine.plans.corpus import INSECURE_MARKERS
from stackmine.plans.curation import CURATE_REPOSITORIES_SQL, latest_repositories
from stackmine.plans.graphs import GRAPH_FEATURES_SQL, graph_features
from stackmine.plans.mining import program_findings, resource_matches
from stackmine.sources.sinks import output_dir, write_table
from stackmine.sources.tables import read_table

COUNTS = ("n_files", "n_bytes", "n_nodes", "n_edges", "n_changes")
LISTS = ("basket", "markers")


def program_feature_table(programs: DataFrame, repositories: DataFrame, findings: DataFrame, aliases: DataFrame,
                          edges: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per program: resources, graph size, tests, insecure settings, history, popularity.

    Each source is reduced to one row per program first, keyed by the program alone, so all joins
    share one partitioning.  A source without rows for a program gives 0 or an empty list.
    """
    base = programs.select(F.col("ID").alias("program"), "repository", null_if_missing("solution").alias("solution"),
                           null_if_missing("language").alias("language"), nonempty_list_flag("testing").alias("tested")).distinct()
    files = findings.groupBy("program").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    _, matches = resource_matches(findings, aliases)
    baskets = matches.groupBy("program").agg(F.array_sort(F.collect_set("resource_type")).alias("basket"))
    markers = findings.select("program", F.explode("markers").alias("marker")).groupBy("program").agg(
        F.array_sort(F.collect_set("marker")).alias("markers"))
    graphs = graph_features(edges).select("program", "n_nodes", "n_edges")
    history = changes.select("program", "change_id").distinct().groupBy("program").agg(F.count(F.lit(1)).alias("n_changes"))
    table = base
    for facts in (files, baskets, markers, graphs, history):
        table = table.join(facts, "program", "left")
    forks = latest_repositories(repositories).select(F.col("ID").alias("repository"), "forks")
    table = table.join(forks, "repository", "left")
    filled = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in COUNTS} | {
        c: F.coalesce(c, F.array().cast("array<string>")) for c in LISTS}
    return table.withColumns(filled).select("program", "solution", "language", "tested", "forks", "n_files", "n_bytes", "basket",
                                            "n_nodes", "n_edges", "markers", "n_changes")


def program_feature_table_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the feature table below ``out`` and return it."""
    programs, aliases = read_table(spark, folder, "programs"), read_table(spark, folder, "resource_aliases")
    findings = program_findings(read_table(spark, folder, "source_files"), programs, aliases)
    table = program_feature_table(programs, read_table(spark, folder, "repositories"), findings, aliases,
                                  read_table(spark, folder, "dependency_edges"), read_table(spark, folder, "program_changes"))
    path = write_table(table, f"{output_dir(spark, 'program_feature_table', out)}/features")
    return spark.read.schema(table.schema).parquet(path)


# ---------------------------------------------------------------- reference SQL

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in INSECURE_MARKERS)

PROGRAM_FEATURE_TABLE_SQL = f"""
WITH {sq.BASKETS},
p AS (SELECT DISTINCT ID AS program, repository, {sq.null_if_missing('solution')} AS solution,
             {sq.null_if_missing('language')} AS language, {sq.nonempty_list('testing')} AS tested FROM programs),
f AS (SELECT program, count(*) AS n_files, sum(strlen(content)) AS n_bytes FROM program_files GROUP BY program),
m AS (SELECT program, list_sort(list(DISTINCT marker)) AS markers
      FROM program_files, (SELECT unnest([{_MARKERS}]) AS marker) WHERE contains(content, marker) GROUP BY program),
r AS (SELECT ID, forks FROM ({CURATE_REPOSITORIES_SQL})),
g AS ({GRAPH_FEATURES_SQL}),
c AS (SELECT program, count(DISTINCT change_id) AS n_changes FROM program_changes GROUP BY program)
SELECT p.program, p.solution, p.language, p.tested, r.forks, CAST(coalesce(f.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(f.n_bytes, 0) AS BIGINT) AS n_bytes, coalesce(b.basket, []::VARCHAR[]) AS basket,
       CAST(coalesce(g.n_nodes, 0) AS BIGINT) AS n_nodes, CAST(coalesce(g.n_edges, 0) AS BIGINT) AS n_edges,
       coalesce(m.markers, []::VARCHAR[]) AS markers, CAST(coalesce(c.n_changes, 0) AS BIGINT) AS n_changes
FROM p LEFT JOIN f USING (program) LEFT JOIN m ON m.program = p.program LEFT JOIN baskets b ON b.program = p.program LEFT JOIN r ON r.ID = p.repository
       LEFT JOIN g ON g.program = p.program LEFT JOIN c ON c.program = p.program"""
