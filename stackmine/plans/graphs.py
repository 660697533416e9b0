"""Resource dependency graphs: per-program features, typed two-step motifs,
connected components and clusters of graph features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.functions import sqltext as sq
from stackmine.functions.lists import nonempty_list_flag
from stackmine.functions.missing import null_if_missing
from stackmine.operators.common import keyed, scalar_row
from stackmine.operators.designs import design_keys
from stackmine.session import ensure_checkpoint_dir
from stackmine.sources.tables import read_table


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(program, src, dst)`` edges without self loops."""
    return edges.where(F.col("src") != F.col("dst")).select("program", "src", "dst").distinct()


def graph_features(edges: DataFrame) -> DataFrame:
    """Nodes, edges, largest in- and out-degree, mean degree and edge kinds per program."""
    e = distinct_edges(edges)
    out_deg = e.groupBy("program", "src").agg(F.count(F.lit(1)).alias("d")).groupBy(
        "program").agg(F.max("d").alias("max_out_degree"), F.count(F.lit(1)).alias("_srcs"))
    in_deg = e.groupBy("program", "dst").agg(F.count(F.lit(1)).alias("d")).groupBy(
        "program").agg(F.max("d").alias("max_in_degree"))
    nodes = (e.select("program", F.explode(F.array("src", "dst")).alias("node")).distinct()
             .groupBy("program").agg(F.count(F.lit(1)).alias("n_nodes")))
    n_edges = e.groupBy("program").agg(F.count(F.lit(1)).alias("n_edges"))
    kinds = edges.where(F.col("src") != F.col("dst")).groupBy("program").agg(
        F.count_distinct("kind").alias("n_kinds"))
    return (nodes.join(keyed(n_edges), "program").join(keyed(out_deg), "program").join(keyed(in_deg), "program")
            .join(keyed(kinds), "program")
            .select("program", "n_nodes", "n_edges", F.col("max_out_degree").cast("bigint"),
                    F.col("max_in_degree").cast("bigint"),
                    (F.lit(2.0) * F.col("n_edges") / F.col("n_nodes")).alias("mean_degree"),
                    F.col("n_kinds").cast("bigint")))


def _endpoints(edges: DataFrame, with_type: bool = False) -> DataFrame:
    """``(program, node[, type])`` for both ends of every row, from one scan."""
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("src_type").alias("type")),
        F.struct(F.col("dst").alias("node"), F.col("dst_type").alias("type")))).alias("e")
    out = edges.select("program", ends).select("program", "e.node", "e.type")
    return out if with_type else out.select("program", "node")


def node_types(edges: DataFrame) -> DataFrame:
    """``(program, node, type)``: the smallest non-null type given for the node."""
    return _endpoints(edges, True).groupBy("program", "node").agg(F.min("type").alias("type"))


def program_motifs(edges: DataFrame) -> DataFrame:
    """Typed paths ``x -> y -> z`` (pairwise different nodes) per program and type triple.

    Paths are counted, not listed: for every middle node the in-neighbours and
    out-neighbours are first counted per type, and the product of those counts
    gives the paths through it; two-cycles ``x -> y -> x`` are subtracted.  A
    hub with d in- and out-edges costs at most types² rows, not d² paths.
    """
    e = distinct_edges(edges)
    types = keyed(node_types(edges))
    tx = types.select("program", F.col("node").alias("src"), F.col("type").alias("tx"))
    tz = types.select("program", F.col("node").alias("dst"), F.col("type").alias("tz"))
    ty = types.select("program", F.col("node").alias("y"), F.col("type").alias("ty"))
    ins = (e.join(tx, ["program", "src"]).where(F.col("tx").isNotNull())
           .groupBy("program", F.col("dst").alias("y"), "tx").agg(F.count(F.lit(1)).alias("cin")))
    outs = (e.join(tz, ["program", "dst"]).where(F.col("tz").isNotNull())
            .groupBy("program", F.col("src").alias("y"), "tz").agg(F.count(F.lit(1)).alias("cout")))
    through = (ins.join(keyed(outs), ["program", "y"]).join(ty, ["program", "y"])
               .where(F.col("ty").isNotNull())
               .select("program", "tx", "ty", "tz", (F.col("cin") * F.col("cout")).alias("n")))
    back = e.select("program", F.col("dst").alias("src"), F.col("src").alias("dst"))
    cycles = e.join(keyed(back), ["program", "src", "dst"]).select(
        "program", F.col("src").alias("x"), F.col("dst").alias("y"))
    cyc = (cycles.join(tx.withColumnRenamed("src", "x"), ["program", "x"])
           .join(ty, ["program", "y"])
           .where(F.col("tx").isNotNull() & F.col("ty").isNotNull())
           .select("program", "tx", "ty", F.col("tx").alias("tz"), F.lit(-1).cast("bigint").alias("n")))
    return through.unionByName(cyc).groupBy(
        "program", F.col("tx").alias("type_x"), F.col("ty").alias("type_y"),
        F.col("tz").alias("type_z")).agg(F.sum("n").alias("n")).where(F.col("n") > 0)


def two_hop_motifs(edges: DataFrame) -> DataFrame:
    """Typed two-step paths over all programs: how many, and in how many programs."""
    return program_motifs(edges).groupBy("type_x", "type_y", "type_z").agg(
        F.sum("n").cast("bigint").alias("n_paths"), F.count(F.lit(1)).alias("n_programs"))


def cross_solution_motifs(edges: DataFrame, programs: DataFrame) -> DataFrame:
    """Two-step patterns found in programs of at least two solutions.

    ``min_support`` is the smallest share, over those solutions, of a solution's programs
    (among those with a dependency edge) that hold the pattern, so a large solution does
    not outweigh a small one.
    """
    solution = null_if_missing("solution")
    owners = (programs.select(F.col("ID").alias("program"), solution.alias("solution"))
              .where(F.col("solution").isNotNull()).distinct()
              .join(keyed(distinct_edges(edges).select("program").distinct()), "program"))
    sizes = owners.groupBy("solution").agg(F.count(F.lit(1)).alias("size"))
    found = (program_motifs(edges).join(keyed(owners), "program")
             .groupBy("type_x", "type_y", "type_z", "solution").agg(F.count(F.lit(1)).alias("n")))
    return (found.join(sizes, "solution").groupBy("type_x", "type_y", "type_z")
            .agg(F.array_sort(F.collect_set("solution")).alias("solutions"),
                 F.sum("n").cast("bigint").alias("n_programs"),
                 F.min(F.col("n") / F.col("size")).alias("min_support"))
            .where(F.size("solutions") >= 2))


def graph_programs(edges: DataFrame, programs: DataFrame, *columns: F.Column) -> DataFrame:
    """Distinct ``(program, *columns)`` of the programs that have an edge between two resources."""
    return programs.select(F.col("ID").alias("program"), *columns).distinct().join(
        keyed(distinct_edges(edges).select("program").distinct()), "program", "left_semi")


def production_fingerprint(edges: DataFrame, programs: DataFrame) -> DataFrame:
    """Two-step patterns with their share among tested and untested programs, and Pearson's
    chi-square (without continuity correction) of having the pattern against being tested.

    The statistic of every pattern comes from its two counts and the two cohort sizes, so all
    patterns are tested in one aggregation.
    """
    cohort = graph_programs(edges, programs, nonempty_list_flag("testing").alias("tested"))
    sizes = scalar_row(cohort.agg(F.count_if("tested").alias("t"), F.count_if(~F.col("tested")).alias("u")))
    t, u = F.lit(float(sizes["t"])), F.lit(float(sizes["u"]))
    counts = program_motifs(edges).join(keyed(cohort), "program").groupBy("type_x", "type_y", "type_z").agg(
        F.count_if("tested").alias("n_tested"), F.count_if(~F.col("tested")).alias("n_untested"))
    a, c = F.col("n_tested").cast("double"), F.col("n_untested").cast("double")
    spread = a * (u - c) - (t - a) * c
    return counts.select("*", F.try_divide(a, t).alias("share_tested"), F.try_divide(c, u).alias("share_untested"),
                         F.try_divide((t + u) * spread * spread, t * u * (a + c) * (t + u - a - c)).alias("chi_square"))


def graph_structure_by_solution(spark: SparkSession, edges: DataFrame, programs: DataFrame) -> DataFrame:
    """Size, connections and separate parts of dependency graphs, per solution and language.

    Missing solutions and languages form their own groups.  A median holds one count per distinct
    graph size and group, not one value per program.
    """
    named = graph_programs(edges, programs, null_if_missing("solution").alias("solution"),
                           null_if_missing("language").alias("language"))
    parts = graph_components(spark, edges).groupBy("program").agg(F.count_distinct("component").alias("parts"))
    return (graph_features(edges).join(keyed(named), "program").join(keyed(parts), "program").groupBy("solution", "language").agg(
        F.count(F.lit(1)).alias("n_programs"), F.median("n_nodes").alias("median_nodes"),
        F.median("n_edges").alias("median_edges"), F.avg("mean_degree").alias("mean_degree"),
        F.avg("parts").alias("mean_components")))


def graph_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components per program by iterative minimum-label propagation.

    Each round gives every node the smallest label among itself and its
    neighbours, then jumps each label to its own label's label (pointer
    jumping), which shortens long chains quickly.  Each round is checkpointed to
    the shared folder to cut the lineage; the loop ends when no label changes,
    which must happen because labels only fall.
    """
    ensure_checkpoint_dir(spark)
    both_ways = F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                  F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))
    und = (edges.select("program", both_ways.alias("e")).select("program", "e.a", "e.b")
           .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = (_endpoints(edges).distinct().withColumn("label", F.col("node")).checkpoint())
    changed = 1
    while changed:
        nb = und.join(keyed(labels).select("program", F.col("node").alias("b"), F.col("label").alias("l")),
                      ["program", "b"]).groupBy("program", F.col("a").alias("node")).agg(
            F.min("l").alias("nl"))
        step = labels.join(keyed(nb), ["program", "node"], "left").select(
            "program", "node", "label",
            F.least("label", F.coalesce("nl", F.col("label"))).alias("new"))
        jump = step.alias("s").join(
            keyed(labels).select("program", F.col("node").alias("new"), F.col("label").alias("jl")),
            ["program", "new"], "left").select(
            "program", "node", "label", F.least("new", F.coalesce("jl", F.col("new"))).alias("new"))
        jump = jump.checkpoint()
        changed = jump.where(F.col("new") != F.col("label")).limit(1).count()
        labels = jump.select("program", "node", F.col("new").alias("label"))
    sizes = labels.groupBy("program", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(keyed(sizes), ["program", "label"]).select(
        "program", "node", F.col("label").alias("component"), "component_size")


def recurring_architectures(spark: SparkSession, edges: DataFrame, programs: DataFrame) -> DataFrame:
    """Programs whose resource graphs have the same design, whatever the names or the tool.

    Two programs share a design when their resources can be paired so that all types and all
    directed edges agree.  A design that only one program has also gives a row.
    """
    links = distinct_edges(edges).withColumnRenamed("program", "graph").checkpoint()
    nodes = (node_types(edges).withColumnRenamed("program", "graph").join(
        keyed(links.select("graph", F.explode(F.array("src", "dst")).alias("node")).distinct()), ["graph", "node"]).checkpoint())
    designs = design_keys(spark, nodes, links, graph_components)
    solutions = programs.select(F.col("ID").alias("graph"), null_if_missing("solution").alias("solution")).groupBy(
        "graph").agg(F.min("solution").alias("solution"))
    return (designs.join(keyed(solutions), "graph", "left").groupBy("n_nodes", "n_edges", "design")
            .agg(F.min("graph").alias("architecture"), F.count(F.lit(1)).alias("n_programs"),
                 F.array_sort(F.collect_set("solution")).alias("solutions"))
            .select("architecture", "n_nodes", "n_edges", "n_programs", "solutions"))


def graph_feature_clusters(features: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """k-means clusters of programs over standardised graph features."""
    cols = ["n_nodes", "n_edges", "max_out_degree", "max_in_degree", "mean_degree", "n_kinds"]
    data = VectorAssembler(inputCols=cols, outputCol="raw").transform(
        features.select("program", *[F.col(c).cast("double") for c in cols]))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(data).transform(data).cache()
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=50).fit(scaled)
    return model.transform(scaled).select("program", *cols,
                                          F.col("prediction").cast("int").alias("cluster"))


def _edges(spark, folder):
    return read_table(spark, folder, "dependency_edges")


def graph_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph_features(_edges(spark, folder))


def cross_solution_motifs_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_solution_motifs(_edges(spark, folder), read_table(spark, folder, "programs"))


def production_fingerprint_job(spark: SparkSession, folder: str) -> DataFrame:
    return production_fingerprint(_edges(spark, folder), read_table(spark, folder, "programs"))


def graph_structure_by_solution_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph_structure_by_solution(spark, _edges(spark, folder), read_table(spark, folder, "programs"))


def recurring_architectures_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return recurring_architectures(spark, _edges(spark, folder), read_table(spark, folder, "programs"))


def two_hop_motifs_job(spark: SparkSession, folder: str) -> DataFrame:
    return two_hop_motifs(_edges(spark, folder))


def graph_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph_components(spark, _edges(spark, folder))


def graph_feature_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph_feature_clusters(graph_features(_edges(spark, folder)))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each job returns; the tests run it
# in DuckDB and compare it with the Spark job.  Paths are enumerated here.

_EDGES = "e AS (SELECT DISTINCT program, src, dst FROM dependency_edges WHERE src <> dst)"

GRAPH_FEATURES_SQL = f"""
WITH {_EDGES},
nodes AS (SELECT program, count(*) AS n_nodes FROM
          (SELECT program, src AS node FROM e UNION SELECT program, dst FROM e) GROUP BY 1),
od AS (SELECT program, max(d) AS m FROM (SELECT program, src, count(*) AS d FROM e GROUP BY ALL)
       GROUP BY 1),
id AS (SELECT program, max(d) AS m FROM (SELECT program, dst, count(*) AS d FROM e GROUP BY ALL)
       GROUP BY 1),
ne AS (SELECT program, count(*) AS n FROM e GROUP BY 1),
k AS (SELECT program, count(DISTINCT kind) AS n FROM dependency_edges WHERE src <> dst GROUP BY 1)
SELECT program, CAST(n_nodes AS BIGINT) AS n_nodes, CAST(ne.n AS BIGINT) AS n_edges,
       CAST(od.m AS BIGINT) AS max_out_degree, CAST(id.m AS BIGINT) AS max_in_degree,
       2.0 * ne.n / n_nodes AS mean_degree, CAST(k.n AS BIGINT) AS n_kinds
FROM nodes JOIN ne USING (program) JOIN od USING (program) JOIN id USING (program)
     JOIN k USING (program)"""

TWO_HOP_MOTIFS_SQL = f"""
WITH {_EDGES},
t AS (SELECT program, node, min(type) AS type FROM (
        SELECT program, src AS node, src_type AS type FROM dependency_edges
        UNION ALL SELECT program, dst, dst_type FROM dependency_edges) GROUP BY ALL),
p AS (SELECT a.program, a.src AS x, a.dst AS y, b.dst AS z
      FROM e a JOIN e b ON a.program = b.program AND a.dst = b.src WHERE a.src <> b.dst)
SELECT tx.type AS type_x, ty.type AS type_y, tz.type AS type_z,
       CAST(count(*) AS BIGINT) AS n_paths, CAST(count(DISTINCT p.program) AS BIGINT) AS n_programs
FROM p JOIN t tx ON tx.program = p.program AND tx.node = p.x
       JOIN t ty ON ty.program = p.program AND ty.node = p.y
       JOIN t tz ON tz.program = p.program AND tz.node = p.z
WHERE tx.type IS NOT NULL AND ty.type IS NOT NULL AND tz.type IS NOT NULL
GROUP BY ALL"""

CROSS_SOLUTION_MOTIFS_SQL = f"""
WITH {_EDGES},
t AS (SELECT program, node, min(type) AS type FROM (
        SELECT program, src AS node, src_type AS type FROM dependency_edges
        UNION ALL SELECT program, dst, dst_type FROM dependency_edges) GROUP BY ALL),
o AS (SELECT DISTINCT ID AS program, {sq.null_if_missing('solution')} AS solution FROM programs
      WHERE NOT {sq.missing('solution')} AND ID IN (SELECT program FROM e)),
n AS (SELECT solution, count(*) AS size FROM o GROUP BY 1),
h AS (SELECT DISTINCT a.program, tx.type AS type_x, ty.type AS type_y, tz.type AS type_z
      FROM e a JOIN e b ON a.program = b.program AND a.dst = b.src AND a.src <> b.dst
      JOIN t tx ON tx.program = a.program AND tx.node = a.src
      JOIN t ty ON ty.program = a.program AND ty.node = a.dst
      JOIN t tz ON tz.program = a.program AND tz.node = b.dst
      WHERE tx.type IS NOT NULL AND ty.type IS NOT NULL AND tz.type IS NOT NULL),
s AS (SELECT type_x, type_y, type_z, solution, count(*) AS k FROM h JOIN o USING (program) GROUP BY ALL)
SELECT type_x, type_y, type_z, list_sort(list(solution)) AS solutions, CAST(sum(k) AS BIGINT) AS n_programs,
       min(k / size) AS min_support
FROM s JOIN n USING (solution) GROUP BY ALL HAVING count(*) >= 2"""


_TYPES = """t AS (SELECT program, node, min(type) AS type FROM (
        SELECT program, src AS node, src_type AS type FROM dependency_edges
        UNION ALL SELECT program, dst, dst_type FROM dependency_edges) GROUP BY ALL)"""

PRODUCTION_FINGERPRINT_SQL = f"""
WITH {_EDGES}, {_TYPES},
o AS (SELECT DISTINCT ID AS program, {sq.nonempty_list('testing')} AS tested FROM programs
      WHERE ID IN (SELECT program FROM e)),
s AS (SELECT count(*) FILTER (WHERE tested) AS t, count(*) FILTER (WHERE NOT tested) AS u FROM o),
h AS (SELECT DISTINCT a.program, tx.type AS type_x, ty.type AS type_y, tz.type AS type_z
      FROM e a JOIN e b ON a.program = b.program AND a.dst = b.src AND a.src <> b.dst
      JOIN t tx ON tx.program = a.program AND tx.node = a.src
      JOIN t ty ON ty.program = a.program AND ty.node = a.dst
      JOIN t tz ON tz.program = a.program AND tz.node = b.dst
      WHERE tx.type IS NOT NULL AND ty.type IS NOT NULL AND tz.type IS NOT NULL),
n AS (SELECT type_x, type_y, type_z, count(*) FILTER (WHERE tested) AS a, count(*) FILTER (WHERE NOT tested) AS c
      FROM h JOIN o USING (program) GROUP BY ALL),
-- Observed and expected programs in the four cells of each table.
x AS (SELECT n.*, s.t, s.u, unnest([a, t - a, c, u - c]) AS seen,
             unnest([t * (a + c) / (t + u), t * (t + u - a - c) / (t + u), u * (a + c) / (t + u),
                     u * (t + u - a - c) / (t + u)]) AS expected FROM n, s)
SELECT type_x, type_y, type_z, CAST(a AS BIGINT) AS n_tested, CAST(c AS BIGINT) AS n_untested,
       CASE WHEN t > 0 THEN a / t END AS share_tested, CASE WHEN u > 0 THEN c / u END AS share_untested,
       CASE WHEN min(expected) > 0 THEN sum((seen - expected) ** 2 / expected) END AS chi_square
FROM x GROUP BY type_x, type_y, type_z, a, c, t, u"""

GRAPH_STRUCTURE_BY_SOLUTION_SQL = f"""
WITH RECURSIVE ends AS (SELECT program, src AS a, dst AS b FROM dependency_edges
                        UNION SELECT program, dst, src FROM dependency_edges),
reach(program, a, b) AS (SELECT program, a, a FROM ends UNION
                         SELECT r.program, r.a, e.b FROM reach r JOIN ends e ON e.program = r.program AND e.a = r.b),
parts AS (SELECT program, count(DISTINCT low) AS parts FROM
          (SELECT program, a, min(b) AS low FROM reach GROUP BY ALL) GROUP BY program),
f AS ({GRAPH_FEATURES_SQL}),
o AS (SELECT DISTINCT ID AS program, {sq.null_if_missing('solution')} AS solution,
             {sq.null_if_missing('language')} AS language FROM programs)
SELECT solution, language, CAST(count(*) AS BIGINT) AS n_programs, median(n_nodes) AS median_nodes,
       median(n_edges) AS median_edges, avg(mean_degree) AS mean_degree, avg(parts) AS mean_components
FROM f JOIN o USING (program) JOIN parts USING (program) GROUP BY solution, language"""
