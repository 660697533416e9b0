"""Mining of resource baskets: the tool-neutral resource types each program declares.

A program's basket holds every resource type whose raw declaration text (for
the program's solution and language, from the alias table) occurs literally in
one of the program's files.  Frequencies, co-occurrence, itemsets, rules,
cohort contrasts and rarity scores are computed from the baskets.

Baskets are bounded by the alias vocabulary (a fixed table of a few hundred
raw types), so work that is quadratic in a basket's size stays bounded.
"""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.functions import sqltext as sq
from stackmine.functions.lists import nonempty_list_flag
from stackmine.functions.missing import null_if_missing
from stackmine.functions.times import parse_utc_time, quarter_start
from stackmine.functions.paths import is_vendored
from stackmine.functions.search import words_in
from stackmine.operators.common import scalar_row
from stackmine.operators.files import assign_files, latest_file_facts
from stackmine.operators.ranks import ranking_quality
from stackmine.plans.corpus import INSECURE_MARKERS
from stackmine.plans.curation import latest_repositories
from stackmine.session import run_dir
from stackmine.sources.sinks import write_table
from stackmine.sources.tables import read_table

def _empty() -> F.Column:
    return F.array().cast("array<string>")


def _program_meta() -> list:
    return [null_if_missing("solution").alias("solution"),
            null_if_missing("language").alias("language"),
            nonempty_list_flag("testing").alias("tested")]


def program_findings(source_files: DataFrame, programs: DataFrame, aliases: DataFrame) -> DataFrame:
    """What the latest version of every program file holds: ``(program, repository, solution,
    language, tested, raw_types, markers, n_bytes)``, one row per file.

    Each file is searched once, where it is read, for all raw types of the alias table (a fixed
    vocabulary of hundreds) and all insecure markers.  The findings are written to the shared
    folder, so that whatever is computed from them never touches file text again.
    """
    spark = source_files.sparkSession
    raw_types = [r.raw_type for r in aliases.select("raw_type").distinct().collect()]
    facts = latest_file_facts(source_files.where(~is_vendored("path")), {
        "raw_types": words_in("content", raw_types), "markers": words_in("content", list(INSECURE_MARKERS)),
        "n_bytes": F.octet_length("content").cast("bigint")})
    owned = facts.join(assign_files(facts, programs, _program_meta()), ["repository", "path"]).select(
        "program", "repository", "solution", "language", "tested", "raw_types", "markers", "n_bytes")
    return spark.read.schema(owned.schema).parquet(write_table(owned, run_dir(spark, "program_findings")))


def resource_matches(findings: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(owners, matches)``.

    ``owners``: ``(program, repository, solution, language, tested)`` of every program with at
    least one belonging file.  ``matches``: distinct ``(program, resource_type,
    provider)`` found in its files.
    """
    owners = findings.select("program", "repository", "solution", "language", "tested").distinct()
    alias = aliases.select("solution", "language", "raw_type", "resource_type", "provider").distinct()
    matches = (findings.select("program", "solution", "language", F.explode("raw_types").alias("raw_type")).distinct()
               .join(alias, ["solution", "language", "raw_type"])
               .select("program", "resource_type", "provider").distinct())
    return owners, matches


def basket_table(source_files: DataFrame, programs: DataFrame, aliases: DataFrame,
                 item: str = "resource_type") -> DataFrame:
    """``(program, repository, solution, language, tested, basket)``; the basket is the
    sorted distinct ``item`` values (resource types or providers), possibly empty."""
    return baskets_of(program_findings(source_files, programs, aliases), aliases, item)


def baskets_of(findings: DataFrame, aliases: DataFrame, item: str = "resource_type") -> DataFrame:
    """The baskets of :func:`basket_table`, from findings that were gathered before."""
    owners, matches = resource_matches(findings, aliases)
    per_prog = matches.groupBy("program").agg(F.array_sort(F.collect_set(item)).alias("basket"))
    return owners.join(per_prog, "program", "left").select(
        "program", "repository", "solution", "language", "tested",
        F.coalesce("basket", _empty()).alias("basket"))


def resource_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select("program", "basket", F.size("basket").alias("n_types"))


def _items(baskets: DataFrame, *cols: str) -> DataFrame:
    return baskets.select(*cols, F.explode("basket").alias("resource_type"))


def resource_type_frequency(baskets: DataFrame) -> DataFrame:
    """Baskets per (solution, type), and their share of the solution's baskets."""
    b = baskets.where(F.col("solution").isNotNull())
    sizes = b.groupBy("solution").agg(F.count(F.lit(1)).alias("_n"))
    counts = _items(b, "solution").groupBy("solution", "resource_type").agg(
        F.count(F.lit(1)).alias("n_programs"))
    return counts.join(sizes, "solution").select(
        "solution", "resource_type", "n_programs",
        (F.col("n_programs") / F.col("_n")).alias("support"))


def provider_mix(provider_baskets: DataFrame) -> DataFrame:
    """Programs per (solution, sorted distinct providers of their resources)."""
    return (provider_baskets.where(F.col("solution").isNotNull())
            .groupBy("solution", F.col("basket").alias("providers"))
            .agg(F.count(F.lit(1)).alias("n_programs")))


def _pairs(baskets: DataFrame) -> DataFrame:
    """``(program, type_a, type_b)`` with ``type_a < type_b`` for each basket.

    Baskets are sorted, so pairs come from index pairs i < j of the array."""
    b = baskets.where(F.size("basket") >= 2)
    idx = F.explode(F.sequence(F.lit(1), F.size("basket") - 1)).alias("i")
    firsts = b.select("program", "basket", idx)
    return firsts.select(
        "program", F.element_at("basket", F.col("i")).alias("type_a"),
        F.explode(F.slice("basket", F.col("i") + 1, F.size("basket"))).alias("type_b"))


def resource_cooccurrence(baskets: DataFrame, min_count: int = 5) -> DataFrame:
    """Type pairs found together in at least ``min_count`` baskets, with support and lift.

    Types held by fewer than ``min_count`` baskets cannot be in such a pair, so
    they are dropped from the baskets before the pairs are formed.
    """
    n = scalar_row(baskets.agg(F.count(F.lit(1)).alias("n"))).get("n", 0)
    freq = _items(baskets, "program").groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("n_t")).where(F.col("n_t") >= min_count)
    kept = (_items(baskets, "program").join(freq, "resource_type", "left_semi")
            .groupBy("program").agg(F.array_sort(F.collect_set("resource_type")).alias("basket")))
    pairs = _pairs(kept).groupBy("type_a", "type_b").agg(F.count(F.lit(1)).alias("n_both")) \
        .where(F.col("n_both") >= min_count)
    fa = freq.select(F.col("resource_type").alias("type_a"), F.col("n_t").alias("n_a"))
    fb = freq.select(F.col("resource_type").alias("type_b"), F.col("n_t").alias("n_b"))
    return pairs.join(fa, "type_a").join(fb, "type_b").select(
        "type_a", "type_b", "n_both",
        (F.col("n_both") / F.lit(float(n))).alias("support"),
        (F.col("n_both") * F.lit(float(n)) / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def cooccurrence_density(baskets: DataFrame) -> DataFrame:
    """Distinct types, possible pairs, pairs seen together, and their share."""
    n_types = _items(baskets, "program").agg(
        F.count_distinct("resource_type").cast("bigint").alias("n_types"))
    nonzero = _pairs(baskets).select("type_a", "type_b").distinct().agg(
        F.count(F.lit(1)).alias("nonzero_pairs"))
    t = scalar_row(n_types).get("n_types", 0) or 0
    total = t * (t - 1) // 2
    return nonzero.select(F.lit(t).cast("bigint").alias("n_types"),
                          F.lit(total).cast("bigint").alias("total_pairs"),
                          F.col("nonzero_pairs").cast("bigint").alias("nonzero_pairs"),
                          F.try_divide(F.col("nonzero_pairs") * F.lit(100.0),
                                       F.lit(total).cast("double")).alias("pct_nonzero"))


def _fpgrowth(baskets: DataFrame, min_support: float, min_confidence: float = 0.5):
    return FPGrowth(itemsCol="basket", minSupport=min_support,
                    minConfidence=min_confidence).fit(baskets.select("basket"))


def frequent_resource_itemsets(baskets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Every type set held by at least ceil(min_support * N) baskets (empty ones count in N).

    Parallel FP-growth: the frequent-item pass and the conditional trees are
    distributed by MLlib.
    """
    model = _fpgrowth(baskets, min_support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def resource_association_rules(baskets: DataFrame, min_support: float = 0.02,
                               min_confidence: float = 0.5) -> DataFrame:
    """Rules ``antecedent -> consequent`` among frequent itemsets with their
    confidence, lift and support."""
    model = _fpgrowth(baskets, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.col("confidence").cast("double"), F.col("lift").cast("double"),
        F.col("support").cast("double"))


def cohort_contrast(baskets: DataFrame) -> DataFrame:
    """Support of each type among tested and untested programs, and the difference."""
    sizes = scalar_row(baskets.agg(F.count_if("tested").alias("t"),
                                   F.count_if(~F.col("tested")).alias("u")))
    nt, nu = float(sizes.get("t") or 0), float(sizes.get("u") or 0)
    counts = _items(baskets, "tested").groupBy("resource_type").agg(
        F.count_if("tested").alias("n_tested"), F.count_if(~F.col("tested")).alias("n_untested"))
    st = F.try_divide(F.col("n_tested").cast("double"), F.lit(nt))
    su = F.try_divide(F.col("n_untested").cast("double"), F.lit(nu))
    return counts.select("resource_type", "n_tested", "n_untested",
                         st.alias("support_tested"), su.alias("support_untested"),
                         (st - su).alias("diff"))


def anomaly_scores(baskets: DataFrame) -> DataFrame:
    """Mean rarity ``-ln p(t)`` of each basket's types against the tested baskets,
    with ``p(t) = (tested baskets holding t + 1) / (tested baskets + 2)``."""
    b = scalar_row(baskets.agg(F.count_if("tested").alias("b"))).get("b") or 0
    tested_freq = _items(baskets.where("tested"), "program").groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("k"))
    items = _items(baskets, "program").join(tested_freq, "resource_type", "left")
    rarity = -F.log((F.coalesce("k", F.lit(0)) + F.lit(1)) / F.lit(float(b + 2)))
    scores = items.groupBy("program").agg(F.avg(rarity).alias("score"))
    return baskets.join(scores, "program", "left").select(
        "program", "score", F.size("basket").alias("n_types"), "tested")


def cross_solution_resource_types(baskets: DataFrame) -> DataFrame:
    """Types and the sorted distinct solutions whose baskets use them."""
    return (_items(baskets.where(F.col("solution").isNotNull()), "program", "solution")
            .groupBy("resource_type")
            .agg(F.array_sort(F.collect_set("solution")).alias("solutions"),
                 F.count(F.lit(1)).alias("n_programs"))
            .select("resource_type", "solutions", F.size("solutions").alias("n_solutions"),
                    "n_programs"))


def approx_distinct_resource_types(baskets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct programs per (solution, type)."""
    return (_items(baskets.where(F.col("solution").isNotNull()), "program", "solution")
            .groupBy("solution", "resource_type")
            .agg(F.approx_count_distinct("program", rsd).cast("bigint").alias(
                "n_programs_approx")))


def anomaly_insecurity_ranking(findings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per solution: how well the rarity scores rank programs with insecure settings above the rest.

    Scores are compared after rounding to nine decimals.  Programs without a score, which have
    no resource type, are left out.
    """
    baskets = baskets_of(findings, aliases)
    insecure = findings.where(F.size("markers") > 0).select("program").distinct().withColumn("insecure", F.lit(True))
    scored = (anomaly_scores(baskets).where(F.col("score").isNotNull()).select("program", F.round("score", 9).alias("score"))
              .join(baskets.select("program", "solution"), "program").join(insecure, "program", "left")
              .select("solution", "score", F.coalesce("insecure", F.lit(False)).alias("insecure")))
    return ranking_quality(scored, "solution", "insecure", "score").withColumnRenamed("n_marked", "n_insecure")


def corpus_coverage_gaps(baskets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Programs per (solution, language, resource type) that the alias table names, also where
    there are none, and their share of all baskets of that solution and language."""
    known = aliases.select("solution", "language", "resource_type").distinct()
    sizes = baskets.groupBy("solution", "language").agg(F.count(F.lit(1)).alias("size"))
    counts = _items(baskets, "solution", "language").groupBy("solution", "language", "resource_type").agg(
        F.count(F.lit(1)).alias("n"))
    n, size = F.coalesce("n", F.lit(0)), F.coalesce("size", F.lit(0))
    return (known.join(sizes, ["solution", "language"], "left").join(counts, ["solution", "language", "resource_type"], "left")
            .select("solution", "language", "resource_type", n.alias("n_programs"), size.alias("n_group"),
                    F.try_divide(n.cast("double"), size).alias("share")))


def missing_companions(baskets: DataFrame) -> DataFrame:
    """Resource types that a program lacks although tested programs with the same resources
    mostly have them.

    One type calls for another when at least 2% of the tested programs hold both, and at least
    half of those that hold the first.  ``companion`` is the program's type that calls for the
    missing one with the greatest confidence.
    """
    tested = baskets.where("tested")
    n = scalar_row(tested.agg(F.count(F.lit(1)).alias("n"))).get("n", 0)
    sizes = _items(tested, "program").groupBy(F.col("resource_type").alias("companion")).agg(F.count(F.lit(1)).alias("n_a"))
    pairs = _pairs(tested).groupBy("type_a", "type_b").agg(F.count(F.lit(1)).alias("n_both")).where(
        F.col("n_both") * 50 >= n)
    both_ways = F.explode(F.array(F.struct(F.col("type_a").alias("companion"), F.col("type_b").alias("missing_type")),
                                  F.struct(F.col("type_b").alias("companion"), F.col("type_a").alias("missing_type"))))
    rules = (pairs.select("n_both", both_ways.alias("r")).select("n_both", "r.*").join(sizes, "companion")
             .where(F.col("n_both") * 2 >= F.col("n_a"))
             .select("companion", "missing_type", (F.col("n_both") / F.col("n_a")).alias("confidence")))
    held = baskets.select("program", "tested", "basket", F.explode("basket").alias("companion"))
    best = F.min(F.struct((-F.col("confidence")).alias("least"), "companion", "confidence")).alias("best")
    return (held.join(rules, "companion").where(~F.array_contains("basket", F.col("missing_type")))
            .groupBy("program", "missing_type", "tested").agg(best)
            .select("program", "missing_type", "best.companion", "best.confidence", "tested"))


def resource_type_trend_by_quarter(baskets: DataFrame, repositories: DataFrame) -> DataFrame:
    """Share of baskets holding each resource type, by the creation quarter of the
    program's repository (repositories deduplicated by latest ``updated`` text).

    Baskets are counted per repository before the join, so the join sees one row
    per (repository, type) and a repository with many programs is no hot key.
    """
    repos = latest_repositories(repositories, by_parsed_time=False, with_forks=False).select(
        F.col("ID").alias("repository"),
        quarter_start(parse_utc_time("created")).alias("quarter_start")).where(
        F.col("quarter_start").isNotNull())
    per_repo_type = _items(baskets, "repository").groupBy("repository", "resource_type").agg(
        F.count(F.lit(1)).alias("_n"))
    per_repo = baskets.groupBy("repository").agg(F.count(F.lit(1)).alias("_b"))
    totals = per_repo.join(repos, "repository").groupBy("quarter_start").agg(
        F.sum("_b").alias("n_baskets"))
    counts = per_repo_type.join(repos, "repository").groupBy("quarter_start", "resource_type").agg(
        F.sum("_n").cast("bigint").alias("n_programs"))
    return counts.join(totals, "quarter_start").select(
        "quarter_start", "resource_type", "n_programs",
        (F.col("n_programs") / F.col("n_baskets")).alias("share"))


# ---------------------------------------------------------------- jobs

def _baskets(spark: SparkSession, folder: str, item: str = "resource_type") -> DataFrame:
    return basket_table(read_table(spark, folder, "source_files"),
                        read_table(spark, folder, "programs"),
                        read_table(spark, folder, "resource_aliases"), item)


def resource_baskets_job(spark: SparkSession, folder: str) -> DataFrame:
    return resource_baskets(_baskets(spark, folder))


def resource_type_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return resource_type_frequency(_baskets(spark, folder))


def provider_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return provider_mix(_baskets(spark, folder, "provider"))


def resource_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    return resource_cooccurrence(_baskets(spark, folder))


def cooccurrence_density_job(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence_density(_baskets(spark, folder))


def frequent_resource_itemsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_resource_itemsets(_baskets(spark, folder))


def resource_association_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return resource_association_rules(_baskets(spark, folder))


def cohort_contrast_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_contrast(_baskets(spark, folder))


def anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_scores(_baskets(spark, folder))


def cross_solution_resource_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_solution_resource_types(_baskets(spark, folder))


def resource_type_trend_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return resource_type_trend_by_quarter(_baskets(spark, folder),
                                          read_table(spark, folder, "repositories"))


def anomaly_insecurity_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    aliases = read_table(spark, folder, "resource_aliases")
    return anomaly_insecurity_ranking(program_findings(
        read_table(spark, folder, "source_files"), read_table(spark, folder, "programs"), aliases), aliases)


def corpus_coverage_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_coverage_gaps(_baskets(spark, folder), read_table(spark, folder, "resource_aliases"))


def missing_companions_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_companions(_baskets(spark, folder))


def approx_distinct_resource_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_resource_types(_baskets(spark, folder))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each job returns; the tests run it
# in DuckDB and compare it with the Spark job.

RESOURCE_BASKETS_SQL = f"""
WITH {sq.BASKETS}
SELECT program, basket, CAST(len(basket) AS INTEGER) AS n_types FROM baskets"""

_ITEMS = "items AS (SELECT program, solution, tested, unnest(basket) AS resource_type FROM baskets)"

RESOURCE_TYPE_FREQUENCY_SQL = f"""
WITH {sq.BASKETS}, {_ITEMS},
sizes AS (SELECT solution, count(*) AS n FROM baskets WHERE solution IS NOT NULL GROUP BY 1)
SELECT i.solution, i.resource_type, CAST(count(*) AS BIGINT) AS n_programs,
       count(*) * 1.0 / any_value(s.n) AS support
FROM items i JOIN sizes s USING (solution) GROUP BY i.solution, i.resource_type"""

PROVIDER_MIX_SQL = f"""
WITH {sq.BASKETS},
prov AS (SELECT o.program, o.solution,
                coalesce(list_sort(list(DISTINCT h.provider) FILTER (WHERE h.provider IS NOT NULL)),
                         []::VARCHAR[]) AS providers
         FROM owners o LEFT JOIN hits h ON h.program = o.program GROUP BY o.program, o.solution)
SELECT solution, providers, CAST(count(*) AS BIGINT) AS n_programs
FROM prov WHERE solution IS NOT NULL GROUP BY ALL"""

_PAIRS = """pairs AS (SELECT DISTINCT a.program, a.resource_type AS type_a, b.resource_type AS type_b
                  FROM items a JOIN items b ON a.program = b.program
                   AND a.resource_type < b.resource_type)"""

RESOURCE_COOCCURRENCE_SQL = f"""
WITH {sq.BASKETS}, {_ITEMS}, {_PAIRS},
freq AS (SELECT resource_type, count(*) AS n FROM items GROUP BY 1),
nb AS (SELECT count(*) AS n FROM baskets),
pc AS (SELECT type_a, type_b, count(*) AS n_both FROM pairs GROUP BY ALL HAVING count(*) >= 5)
SELECT pc.type_a, pc.type_b, CAST(pc.n_both AS BIGINT) AS n_both,
       pc.n_both * 1.0 / nb.n AS support, pc.n_both * 1.0 * nb.n / (fa.n * fb.n) AS lift
FROM pc JOIN freq fa ON fa.resource_type = pc.type_a JOIN freq fb ON fb.resource_type = pc.type_b,
     nb"""

COOCCURRENCE_DENSITY_SQL = f"""
WITH {sq.BASKETS}, {_ITEMS}, {_PAIRS},
t AS (SELECT count(DISTINCT resource_type) AS n FROM items),
z AS (SELECT count(*) AS n FROM (SELECT DISTINCT type_a, type_b FROM pairs))
SELECT CAST(t.n AS BIGINT) AS n_types, CAST(t.n * (t.n - 1) / 2 AS BIGINT) AS total_pairs,
       CAST(z.n AS BIGINT) AS nonzero_pairs,
       CASE WHEN t.n * (t.n - 1) / 2 = 0 THEN NULL ELSE z.n * 100.0 / (t.n * (t.n - 1) / 2) END
         AS pct_nonzero
FROM t, z"""

COHORT_CONTRAST_SQL = f"""
WITH {sq.BASKETS}, {_ITEMS},
c AS (SELECT count(*) FILTER (WHERE tested) AS t, count(*) FILTER (WHERE NOT tested) AS u
      FROM baskets),
n AS (SELECT resource_type, count(*) FILTER (WHERE tested) AS n_tested,
             count(*) FILTER (WHERE NOT tested) AS n_untested FROM items GROUP BY 1)
SELECT resource_type, CAST(n_tested AS BIGINT) AS n_tested, CAST(n_untested AS BIGINT) AS n_untested,
       CASE WHEN c.t = 0 THEN NULL ELSE n_tested * 1.0 / c.t END AS support_tested,
       CASE WHEN c.u = 0 THEN NULL ELSE n_untested * 1.0 / c.u END AS support_untested,
       (CASE WHEN c.t = 0 THEN NULL ELSE n_tested * 1.0 / c.t END)
         - (CASE WHEN c.u = 0 THEN NULL ELSE n_untested * 1.0 / c.u END) AS diff
FROM n, c"""

ANOMALY_SCORES_SQL = f"""
WITH {sq.BASKETS}, {_ITEMS},
b AS (SELECT count(*) FILTER (WHERE tested) AS b FROM baskets),
k AS (SELECT resource_type, count(*) AS k FROM items WHERE tested GROUP BY 1),
s AS (SELECT i.program, avg(-ln((coalesce(k.k, 0) + 1) * 1.0 / (b.b + 2))) AS score
      FROM items i LEFT JOIN k USING (resource_type), b GROUP BY i.program)
SELECT bs.program, s.score, CAST(len(bs.basket) AS INTEGER) AS n_types, bs.tested
FROM baskets bs LEFT JOIN s USING (program)"""

_MARKER_FOUND = " OR ".join("contains(content, '" + m.replace("'", "''") + "')" for m in INSECURE_MARKERS)

ANOMALY_INSECURITY_RANKING_SQL = f"""
WITH scores AS ({ANOMALY_SCORES_SQL}), {sq.PROGRAM_FILES},
flags AS (SELECT program, any_value(solution) AS solution, bool_or({_MARKER_FOUND}) AS insecure
          FROM program_files GROUP BY program),
r AS (SELECT f.solution, f.insecure, round(s.score, 9) AS score FROM scores s JOIN flags f USING (program)
      WHERE s.score IS NOT NULL),
n AS (SELECT solution, count(*) FILTER (WHERE insecure) AS n_insecure, count(*) FILTER (WHERE NOT insecure) AS n_other
      FROM r GROUP BY solution),
w AS (SELECT a.solution, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS auc
      FROM r a JOIN r b ON a.solution IS NOT DISTINCT FROM b.solution AND a.insecure AND NOT b.insecure
      GROUP BY a.solution)
SELECT n.solution, CAST(n_insecure AS BIGINT) AS n_insecure, CAST(n_other AS BIGINT) AS n_other, w.auc
FROM n LEFT JOIN w ON n.solution IS NOT DISTINCT FROM w.solution"""

CORPUS_COVERAGE_GAPS_SQL = f"""
WITH {sq.BASKETS},
a AS (SELECT DISTINCT solution, language, resource_type FROM resource_aliases)
SELECT a.solution, a.language, a.resource_type,
       CAST(count(b.program) FILTER (WHERE list_contains(b.basket, a.resource_type)) AS BIGINT) AS n_programs,
       CAST(count(b.program) AS BIGINT) AS n_group,
       CASE WHEN count(b.program) > 0
            THEN count(b.program) FILTER (WHERE list_contains(b.basket, a.resource_type)) / count(b.program) END AS share
FROM a LEFT JOIN baskets b ON a.solution = b.solution AND a.language = b.language GROUP BY ALL"""

MISSING_COMPANIONS_SQL = f"""
WITH {sq.BASKETS}, {_ITEMS},
t AS (SELECT * FROM items WHERE tested),
sizes AS (SELECT resource_type, count(*) AS n FROM t GROUP BY 1),
rules AS (SELECT a.resource_type AS companion, b.resource_type AS missing_type, count(*) / any_value(s.n) AS confidence
          FROM t a JOIN t b ON a.program = b.program AND a.resource_type <> b.resource_type
          JOIN sizes s ON s.resource_type = a.resource_type GROUP BY a.resource_type, b.resource_type
          HAVING count(*) >= (SELECT ceil(0.02 * count(*)) FROM baskets WHERE tested)),
lacking AS (SELECT b.program, r.missing_type, r.companion, r.confidence, b.tested,
                   row_number() OVER (PARTITION BY b.program, r.missing_type ORDER BY r.confidence DESC, r.companion) AS rn
            FROM baskets b JOIN rules r ON list_contains(b.basket, r.companion) AND NOT list_contains(b.basket, r.missing_type)
            WHERE r.confidence >= 0.5)
SELECT program, missing_type, companion, confidence, tested FROM lacking WHERE rn = 1"""

CROSS_SOLUTION_RESOURCE_TYPES_SQL = f"""
WITH {sq.BASKETS}, {_ITEMS}
SELECT resource_type, list_sort(list(DISTINCT solution)) AS solutions,
       CAST(count(DISTINCT solution) AS INTEGER) AS n_solutions,
       CAST(count(*) AS BIGINT) AS n_programs
FROM items WHERE solution IS NOT NULL GROUP BY resource_type"""

RESOURCE_TYPE_TREND_BY_QUARTER_SQL = f"""
WITH {sq.BASKETS},
repos AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID
                           ORDER BY updated DESC NULLS LAST, url DESC NULLS LAST) AS rn
                         FROM repositories) WHERE rn = 1),
bq AS (SELECT b.program, b.basket, CAST(date_trunc('quarter', {sq.parse_time('r.created')}) AS DATE)
                AS quarter_start
       FROM baskets b JOIN (SELECT DISTINCT program, repository FROM program_files) pf USING (program)
       JOIN repos r ON r.ID = pf.repository),
tot AS (SELECT quarter_start, count(*) AS n FROM bq WHERE quarter_start IS NOT NULL GROUP BY 1),
c AS (SELECT quarter_start, unnest(basket) AS resource_type FROM bq WHERE quarter_start IS NOT NULL)
SELECT c.quarter_start, c.resource_type, CAST(count(*) AS BIGINT) AS n_programs,
       count(*) * 1.0 / any_value(tot.n) AS share
FROM c JOIN tot USING (quarter_start) GROUP BY c.quarter_start, c.resource_type"""
