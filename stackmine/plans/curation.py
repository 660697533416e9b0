"""Curation of the raw metadata tables and the quality and coverage reports on them.

Raw rows arrive as a crawl delivers them: repeats, re-crawls with later
``updated`` values, missing tokens, list text and mixed time formats.  The
curated tables hold typed, deduplicated rows; the reports count what the rules
catch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackmine.functions import sqltext as sq
from stackmine.functions.lists import decode_list, nonempty_list_flag, trimmed_items
from stackmine.functions.missing import is_missing, null_if_missing, present
from stackmine.functions.numeric import percent, percent_round
from stackmine.functions.text import is_blank, strip_ws
from stackmine.functions.times import parse_utc_time, quarter_start
from stackmine.operators.common import latest_by_key, scalar_row
from stackmine.sources.schemas import (PROGRAM_LANGUAGES, PROGRAMS, REPOSITORIES, SOLUTIONS,
                                       TEST_LANGUAGES, TESTING_FILES)
from stackmine.sources.sinks import output_dir, write_table
from stackmine.sources.tables import read_table, table_path


def _in_domain(c: str, domain) -> Column:
    return F.when(present(c) & F.col(c).isin(*domain), F.col(c))


# ---------------------------------------------------------------- deduplication

def latest_repositories(repositories: DataFrame, by_parsed_time: bool = True,
                        with_forks: bool = True) -> DataFrame:
    """One raw row per repository ID.

    The kept row has the latest ``updated`` (parsed as a UTC time, or compared as
    text when ``by_parsed_time`` is false; null lowest), then the larger forks
    when ``with_forks`` (null lowest), then the larger url; remaining columns
    break any leftover tie so the choice is deterministic.
    """
    order = [("updated", parse_utc_time("updated") if by_parsed_time else F.col("updated"))]
    if with_forks:
        order.append("forks")
    order.append("url")
    return latest_by_key(repositories, ["ID"], order).select(*repositories.columns)


def distinct_programs(programs: DataFrame) -> DataFrame:
    """Programs with exact repeats removed."""
    return programs.distinct()


# ---------------------------------------------------------------- curated tables

def curate_repositories(repositories: DataFrame) -> DataFrame:
    """Typed, deduplicated repositories: one row per ID."""
    latest = latest_repositories(repositories)
    return latest.select(
        "ID", "url", "downloaded", "name",
        null_if_missing("description").alias("description"),
        decode_list("licenses").alias("licenses"),
        "redistributable",
        parse_utc_time("created").alias("created"),
        parse_utc_time("updated").alias("updated"),
        parse_utc_time("pushed").alias("pushed"),
        "fork", "forks", "archive",
        decode_list("programs").alias("programs"))


def repository_parse_failures(repositories: DataFrame) -> DataFrame:
    """Raw rows whose present time or list text failed to parse, per column."""
    checks = {c: present(c) & parse_utc_time(c).isNull() for c in ("created", "updated", "pushed")}
    checks.update({c: present(c) & decode_list(c).isNull() for c in ("licenses", "programs")})
    wide = repositories.agg(*[F.count_if(v).alias(k) for k, v in checks.items()])
    stack = ", ".join(f"'{c}', `{c}`" for c in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (column_name, n_failed)")


def curate_programs(programs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Typed programs without exact repeats, with enum checks and a parent flag.

    The parent check joins against the distinct repository IDs; a program-heavy
    repository is a skewed key on one side only, which adaptive execution splits.
    """
    known = repositories.select(F.col("ID").alias("_rid")).distinct().withColumn("_k", F.lit(True))
    progs = distinct_programs(programs)
    return (progs.join(known, progs["repository"] == known["_rid"], "left")
            .select("ID", "repository", "directory",
                    _in_domain("solution", SOLUTIONS).alias("solution"),
                    _in_domain("language", PROGRAM_LANGUAGES).alias("language"),
                    "name",
                    null_if_missing("description").alias("description"),
                    null_if_missing("runtime").alias("runtime"),
                    decode_list("testing").alias("testing"),
                    decode_list("tests").alias("tests"),
                    nonempty_list_flag("testing").alias("has_tests"),
                    F.coalesce(F.col("_k"), F.lit(False)).alias("repository_known")))


def curate_testing_files(testing_files: DataFrame, programs: DataFrame) -> DataFrame:
    """Typed test files without exact repeats, with decoded lists and a parent flag."""
    known = programs.select(F.col("ID").alias("_pid")).distinct().withColumn("_k", F.lit(True))
    files = testing_files.distinct()
    return (files.join(known, files["program"] == known["_pid"], "left")
            .select("file",
                    _in_domain("language", TEST_LANGUAGES).alias("language"),
                    decode_list("techniques").alias("techniques"),
                    decode_list("keywords").alias("keywords"),
                    "program",
                    F.coalesce(F.col("_k"), F.lit(False)).alias("program_known")))


def curate_repositories_job(spark: SparkSession, folder: str, out: str | None = None
                            ) -> DataFrame:
    """Read raw repositories with the declared schema, write the curated table and
    a table of parse-failure counts next to it; return the curated table."""
    raw = spark.read.schema(REPOSITORIES).parquet(table_path(folder, "repositories"))
    base = output_dir(spark, "curate_repositories", out)
    write_table(repository_parse_failures(raw), f"{base}/parse_failures")
    return spark.read.parquet(write_table(curate_repositories(raw), f"{base}/repositories"))


def curate_programs_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write curated programs, with rows of absent repositories also quarantined in a
    side table; return the curated table."""
    raw = spark.read.schema(PROGRAMS).parquet(table_path(folder, "programs"))
    base = output_dir(spark, "curate_programs", out)
    path = write_table(curate_programs(raw, read_table(spark, folder, "repositories")),
                       f"{base}/programs")
    curated = spark.read.parquet(path)
    write_table(curated.where(~F.col("repository_known")), f"{base}/quarantine")
    return curated


def curate_testing_files_job(spark: SparkSession, folder: str, out: str | None = None
                             ) -> DataFrame:
    """Write curated test files, quarantining orphans in a side table; return the
    curated table."""
    raw = spark.read.schema(TESTING_FILES).parquet(table_path(folder, "testing_files"))
    base = output_dir(spark, "curate_testing_files", out)
    path = write_table(curate_testing_files(raw, read_table(spark, folder, "programs")),
                       f"{base}/testing_files")
    curated = spark.read.parquet(path)
    write_table(curated.where(~F.col("program_known")), f"{base}/quarantine")
    return curated


# ---------------------------------------------------------------- quality reports

def _key_counts(df: DataFrame, key: str, extra: dict[str, Column]) -> DataFrame:
    """Per key: rows, and per rule the rows that break it (one pre-aggregation)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"),
                               *[F.count_if(v).alias(k) for k, v in extra.items()])


def metadata_validation_report(repositories: DataFrame, programs: DataFrame,
                               testing_files: DataFrame) -> DataFrame:
    """Rows breaking each documented rule, per table; every rule appears.

    Each table is aggregated once: per key first (so duplicate checks see one
    row per key), then to one row of rule counts that is unpivoted.  Parent
    checks count child keys first, so the anti-join sees one row per distinct
    key.
    """
    repo_ids = repositories.select(F.col("ID").alias("_pid")).distinct()
    prog_ids = programs.select(F.col("ID").alias("_pid")).distinct()

    def rule_rows(table: str, per_key: DataFrame, rules: list[str]) -> DataFrame:
        sums = per_key.agg(
            F.sum("_c").alias("n_rows"),
            F.sum(F.when(F.col("_c") > 1, F.col("_c"))).alias("duplicate"),
            *[F.sum(r).alias(r) for r in rules if r != "duplicate"])
        stack = ", ".join(f"'{name}', `{col}`" for name, col in
                          [(("duplicate_file" if table == "testing_files" else "duplicate_id")
                            if r == "duplicate" else r, r) for r in rules])
        return sums.selectExpr(f"'{table}' as table_name", "n_rows",
                               f"stack({len(rules)}, {stack}) as (rule, n_bad)")

    def orphan_row(table: str, rule: str, child: DataFrame, col: str, parents: DataFrame
                   ) -> DataFrame:
        per = child.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        return per.join(parents, per["_v"] == parents["_pid"], "left_anti").agg(
            F.sum("_n").alias("n_bad")).select(
            F.lit(table).alias("table_name"), F.lit(None).cast("bigint").alias("n_rows"),
            F.lit(rule).alias("rule"), "n_bad")

    rows = reduce(DataFrame.unionByName, [
        rule_rows("repositories", _key_counts(repositories, "ID", {
            "bad_created": present("created") & parse_utc_time("created").isNull(),
            "null_forks": F.col("forks").isNull()}), ["duplicate", "bad_created", "null_forks"]),
        rule_rows("programs", _key_counts(programs, "ID", {
            "bad_solution": ~(present("solution") & F.col("solution").isin(*SOLUTIONS)),
            "bad_language": ~(present("language") & F.col("language").isin(*PROGRAM_LANGUAGES)),
            "bad_testing": present("testing") & decode_list("testing").isNull()}),
            ["duplicate", "bad_solution", "bad_language", "bad_testing"]),
        orphan_row("programs", "orphan_repository", programs, "repository", repo_ids),
        rule_rows("testing_files", _key_counts(testing_files, "file", {}), ["duplicate"]),
        orphan_row("testing_files", "orphan_program", testing_files, "program", prog_ids),
    ])
    n_rows = F.max("n_rows").over(Window.partitionBy("table_name"))
    return rows.select("table_name", "rule",
                       F.coalesce(F.col("n_bad"), F.lit(0)).cast("bigint").alias("n_bad"),
                       F.coalesce(n_rows, F.lit(0)).cast("bigint").alias("n_rows"))


def orphan_references(repositories: DataFrame, programs: DataFrame, testing_files: DataFrame,
                      source_files: DataFrame) -> DataFrame:
    """Child key values without a parent row, with the child rows holding each.

    Children are counted per key first (partial aggregation), so the anti-join
    handles one row per distinct child value, however large the child table.
    """
    repo_ids = repositories.select(F.col("ID").alias("_pid")).distinct()
    prog_ids = programs.select(F.col("ID").alias("_pid")).distinct()

    def orphans(child: DataFrame, name: str, col: str, parents: DataFrame) -> DataFrame:
        counts = child.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("n_rows"))
        return counts.join(parents, counts["_v"] == parents["_pid"], "left_anti").select(
            F.lit(name).alias("child_table"), F.col("_v").cast("string").alias("parent_key"),
            "n_rows")

    return reduce(DataFrame.unionByName, [
        orphans(programs, "programs", "repository", repo_ids),
        orphans(testing_files, "testing_files", "program", prog_ids),
        orphans(source_files, "source_files", "repository", repo_ids),
    ])


# ---------------------------------------------------------------- coverage reports

def description_coverage(programs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Rows with a missing or blank description, per solution and for repositories."""
    def cov(df: DataFrame, name: str, grp: Column) -> DataFrame:
        miss = is_missing("description") | is_blank("description")
        n = F.count(F.lit(1))
        return df.groupBy(grp.alias("grp")).agg(n.alias("n_rows"),
                                                F.count_if(miss).alias("n_missing")).select(
            F.lit(name).alias("table_name"), "grp", "n_rows", "n_missing",
            percent(F.col("n_missing"), F.col("n_rows")).alias("pct_missing"))

    return cov(programs, "programs", null_if_missing("solution")).unionByName(
        cov(repositories, "repositories", F.lit(None).cast("string")))


def license_counts(repositories: DataFrame) -> DataFrame:
    """Repositories per licence, and one row (licence null) for those without any."""
    latest = latest_repositories(repositories, by_parsed_time=False, with_forks=False)
    lic = latest.select("ID", decode_list("licenses").alias("lics"),
                        null_if_missing("licenses").isNull().alias("absent"))
    per_licence = lic.select("ID", F.explode(F.array_distinct("lics")).alias("licence")) \
        .groupBy("licence").agg(F.count(F.lit(1)).alias("n_repositories"))
    none = lic.where(F.col("absent") | (F.size("lics") == 0)).agg(
        F.count(F.lit(1)).alias("n_repositories")).select(
        F.lit(None).cast("string").alias("licence"), "n_repositories")
    total = scalar_row(lic.agg(F.count(F.lit(1)).alias("t"))).get("t", 0)
    both = per_licence.unionByName(none).where(F.col("n_repositories") > 0)
    return both.select("licence", "n_repositories",
                       percent(F.col("n_repositories"), F.lit(total)).alias("pct"))


def keyword_counts(testing_files: DataFrame) -> DataFrame:
    """Test files per (language, literal keyword), each keyword once per file."""
    files = testing_files.distinct()
    return (files.select(null_if_missing("language").alias("language"),
                         F.explode(F.array_distinct(decode_list("keywords"))).alias("keyword"))
            .groupBy("language", "keyword").agg(F.count(F.lit(1)).alias("n_files")))


def technique_counts(programs: DataFrame) -> DataFrame:
    """Programs per (solution, testing technique); a null technique row per solution
    counts present but undecodable lists."""
    df = programs.select(null_if_missing("solution").alias("solution"),
                         trimmed_items("testing").alias("items"),
                         (present("testing") & decode_list("testing").isNull()).alias("bad"))
    per_item = (df.select("solution", F.explode(F.array_distinct("items")).alias("technique"))
                .groupBy("solution", "technique").agg(F.count(F.lit(1)).alias("n_programs")))
    bad = (df.where("bad").groupBy("solution").agg(F.count(F.lit(1)).alias("n_programs"))
           .select("solution", F.lit(None).cast("string").alias("technique"), "n_programs"))
    return per_item.unionByName(bad)


def runtime_name(solution: Column, runtime: Column) -> Column:
    """Normalised runtime: Pulumi runtimes lower-cased (the ``name`` of dict-like text),
    other solutions the first word, lower-cased; null or empty gives null."""
    trimmed = strip_ws(runtime)
    dict_name = F.regexp_extract(runtime, r"'name'\s*:\s*'([^']*)'", 1)
    has_dict = runtime.rlike(r"'name'\s*:\s*'[^']*'")
    pulumi = F.when(has_dict, F.lower(dict_name)).otherwise(F.lower(trimmed))
    other = F.lower(F.split(trimmed, r"\s+").getItem(0))
    name = F.when(solution == "Pulumi", pulumi).otherwise(other)
    return F.when(runtime.isNotNull() & (trimmed != ""), name)


def runtime_counts(programs: DataFrame) -> DataFrame:
    """Program rows per (solution, normalised runtime name)."""
    return (programs.select(null_if_missing("solution").alias("solution"),
                            runtime_name(F.col("solution"), null_if_missing("runtime")).alias("runtime_name"))
            .groupBy("solution", "runtime_name").agg(F.count(F.lit(1)).alias("n")))


def activity_trend(repositories: DataFrame) -> DataFrame:
    """Repositories per quarter of creation and of last push (deduplicated by ID)."""
    latest = latest_repositories(repositories, with_forks=False)
    kinds = F.explode(F.array(
        F.struct(F.lit("created").alias("kind"), quarter_start(parse_utc_time("created")).alias("q")),
        F.struct(F.lit("pushed").alias("kind"), quarter_start(parse_utc_time("pushed")).alias("q"))))
    return (latest.select(kinds.alias("k")).select("k.kind", F.col("k.q").alias("quarter_start"))
            .where(F.col("quarter_start").isNotNull())
            .groupBy("kind", "quarter_start").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- programs by repository traits

def _programs_with_repository(programs: DataFrame, repositories: DataFrame, group: list[Column],
                              repo_cols: list[Column]) -> DataFrame:
    """Distinct programs, pre-aggregated per (repository, group, tested), joined to
    the deduplicated repositories.

    Pre-aggregating first means the join sees at most a few rows per
    repository, so a repository with very many programs is no hot key.
    """
    progs = distinct_programs(programs)
    keyed = progs.select("repository", *group, nonempty_list_flag("testing").alias("t"))
    names = keyed.columns[1:-1]
    per_repo = keyed.groupBy("repository", *names, "t").agg(F.count(F.lit(1)).alias("_n"))
    repos = latest_repositories(repositories, by_parsed_time=False, with_forks=False).select(
        F.col("ID").alias("repository"), *repo_cols)
    return per_repo.join(repos, "repository")


def testing_by_repository_traits(programs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Testing adoption per (solution, fork, archive, licensed) of the repository."""
    lics = decode_list("licenses")
    joined = _programs_with_repository(
        programs, repositories, [null_if_missing("solution").alias("solution")],
        ["fork", "archive", F.when(lics.isNotNull(), F.size(lics) > 0).alias("licensed")])
    out = (joined.where(F.col("solution").isNotNull())
           .groupBy("solution", "fork", "archive", "licensed")
           .agg(F.sum(F.when(F.col("t"), F.col("_n")).otherwise(0)).cast("bigint").alias("tested"),
                F.sum("_n").cast("bigint").alias("total")))
    return out.withColumn("pct_tested", percent_round(F.col("tested"), F.col("total"), 1))


def testing_trend_by_quarter(programs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Testing adoption per solution by the creation quarter of the repository."""
    joined = _programs_with_repository(
        programs, repositories, [null_if_missing("solution").alias("solution")],
        [quarter_start(parse_utc_time("created")).alias("quarter_start")])
    out = (joined.where(F.col("solution").isNotNull() & F.col("quarter_start").isNotNull())
           .groupBy("quarter_start", "solution")
           .agg(F.sum(F.when(F.col("t"), F.col("_n")).otherwise(0)).cast("bigint").alias("tested"),
                F.sum("_n").cast("bigint").alias("total")))
    return out.withColumn("pct_tested", percent(F.col("tested"), F.col("total")))


def language_trend_by_quarter(programs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Programs per language by the creation quarter of the repository, with each
    language's share of the quarter."""
    joined = _programs_with_repository(
        programs, repositories, [null_if_missing("language").alias("language")],
        [quarter_start(parse_utc_time("created")).alias("quarter_start")])
    out = (joined.where(F.col("language").isNotNull() & F.col("quarter_start").isNotNull())
           .groupBy("quarter_start", "language").agg(F.sum("_n").cast("bigint").alias("n_programs")))
    quarter_total = F.sum("n_programs").over(Window.partitionBy("quarter_start"))
    return out.withColumn("share", F.col("n_programs") / quarter_total)


# ---------------------------------------------------------------- jobs

def _t(spark, folder, name):
    return read_table(spark, folder, name)


def metadata_validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return metadata_validation_report(_t(spark, folder, "repositories"),
                                      _t(spark, folder, "programs"),
                                      _t(spark, folder, "testing_files"))


def orphan_references_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_references(_t(spark, folder, "repositories"), _t(spark, folder, "programs"),
                             _t(spark, folder, "testing_files"), _t(spark, folder, "source_files"))


def description_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return description_coverage(_t(spark, folder, "programs"), _t(spark, folder, "repositories"))


def license_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return license_counts(_t(spark, folder, "repositories"))


def keyword_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_counts(_t(spark, folder, "testing_files"))


def technique_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return technique_counts(_t(spark, folder, "programs"))


def runtime_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_counts(_t(spark, folder, "programs"))


def activity_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_trend(_t(spark, folder, "repositories"))


def testing_by_repository_traits_job(spark: SparkSession, folder: str) -> DataFrame:
    return testing_by_repository_traits(_t(spark, folder, "programs"),
                                        _t(spark, folder, "repositories"))


def testing_trend_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return testing_trend_by_quarter(_t(spark, folder, "programs"), _t(spark, folder, "repositories"))


def language_trend_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return language_trend_by_quarter(_t(spark, folder, "programs"),
                                     _t(spark, folder, "repositories"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each job returns; the tests run it
# in DuckDB and compare it with the Spark job.

_REPOS_BY_TEXT = """repos AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID
                   ORDER BY updated DESC NULLS LAST, url DESC NULLS LAST) AS rn
                 FROM repositories) WHERE rn = 1)"""

_REPOS_BY_TIME = f"""repos AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID
                   ORDER BY {sq.parse_time('updated')} DESC NULLS LAST, url DESC NULLS LAST) AS rn
                 FROM repositories) WHERE rn = 1)"""

DESCRIPTION_COVERAGE_SQL = f"""
SELECT 'programs' AS table_name, {sq.null_if_missing('solution')} AS grp,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {sq.missing('description')}
                             OR regexp_matches(description, '^\\s*$')) AS BIGINT) AS n_missing,
       count(*) FILTER (WHERE {sq.missing('description')}
                        OR regexp_matches(description, '^\\s*$')) * 100.0 / count(*) AS pct_missing
FROM programs GROUP BY 2
UNION ALL
SELECT 'repositories', NULL, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE {sq.missing('description')}
                             OR regexp_matches(description, '^\\s*$')) AS BIGINT),
       count(*) FILTER (WHERE {sq.missing('description')}
                        OR regexp_matches(description, '^\\s*$')) * 100.0 / count(*)
FROM repositories"""

LICENSE_COUNTS_SQL = f"""
WITH {_REPOS_BY_TEXT},
l AS (SELECT ID, {sq.decode_list('licenses')} AS lics, {sq.missing('licenses')} AS absent FROM repos),
per AS (SELECT licence, count(*) AS n FROM (SELECT DISTINCT ID, unnest(lics) AS licence FROM l)
        GROUP BY licence
        UNION ALL
        SELECT NULL, count(*) FROM l WHERE absent OR len(lics) = 0)
SELECT licence, CAST(n AS BIGINT) AS n_repositories, n * 100.0 / (SELECT count(*) FROM l) AS pct
FROM per WHERE n > 0"""

KEYWORD_COUNTS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM testing_files),
k AS (SELECT file, {sq.null_if_missing('language')} AS language,
             unnest(list_distinct({sq.decode_list('keywords')})) AS keyword FROM f)
SELECT language, keyword, CAST(count(*) AS BIGINT) AS n_files FROM k GROUP BY ALL"""

TECHNIQUE_COUNTS_SQL = f"""
WITH p AS (SELECT {sq.null_if_missing('solution')} AS solution,
                  list_transform({sq.decode_list('testing')}, lambda x: trim(x)) AS items,
                  NOT {sq.missing('testing')} AND {sq.decode_list('testing')} IS NULL AS bad
           FROM programs)
SELECT solution, technique, CAST(count(*) AS BIGINT) AS n_programs
FROM (SELECT solution, unnest(list_distinct(items)) AS technique FROM p) GROUP BY ALL
UNION ALL
SELECT solution, NULL, CAST(count(*) AS BIGINT) FROM p WHERE bad GROUP BY solution"""

RUNTIME_COUNTS_SQL = f"""
SELECT solution, runtime_name, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT {sq.null_if_missing('solution')} AS solution,
         CASE WHEN {sq.missing('runtime')} OR trim(runtime) = '' THEN NULL
              WHEN solution = 'Pulumi' THEN
                CASE WHEN regexp_matches(runtime, '''name''\\s*:\\s*''[^'']*''')
                     THEN lower(regexp_extract(runtime, '''name''\\s*:\\s*''([^'']*)''', 1))
                     ELSE lower(trim(runtime)) END
              ELSE lower(string_split_regex(trim(runtime), '\\s+')[1]) END AS runtime_name
  FROM programs) GROUP BY ALL"""

ACTIVITY_TREND_SQL = f"""
WITH {_REPOS_BY_TIME},
k AS (SELECT 'created' AS kind, {sq.parse_time('created')} AS ts FROM repos
      UNION ALL SELECT 'pushed', {sq.parse_time('pushed')} FROM repos)
SELECT kind, CAST(date_trunc('quarter', ts) AS DATE) AS quarter_start,
       CAST(count(*) AS BIGINT) AS n
FROM k WHERE ts IS NOT NULL GROUP BY ALL"""

_JOINED = f"""{_REPOS_BY_TEXT},
progs AS (SELECT DISTINCT * FROM programs),
j AS (SELECT {sq.null_if_missing('p.solution')} AS solution,
             {sq.null_if_missing('p.language')} AS language,
             {sq.nonempty_list('p.testing')} AS tested, r.fork, r.archive,
             CASE WHEN {sq.decode_list('r.licenses')} IS NULL THEN NULL
                  ELSE len({sq.decode_list('r.licenses')}) > 0 END AS licensed,
             CAST(date_trunc('quarter', {sq.parse_time('r.created')}) AS DATE) AS quarter_start
      FROM progs p JOIN repos r ON r.ID = p.repository)"""

TESTING_BY_REPOSITORY_TRAITS_SQL = f"""
WITH {_JOINED}
SELECT solution, fork, archive, licensed,
       CAST(count(*) FILTER (WHERE tested) AS BIGINT) AS tested,
       CAST(count(*) AS BIGINT) AS total,
       round_even(count(*) FILTER (WHERE tested) * 100.0 / count(*) * 10, 0) / 10 AS pct_tested
FROM j WHERE solution IS NOT NULL GROUP BY ALL"""

TESTING_TREND_BY_QUARTER_SQL = f"""
WITH {_JOINED}
SELECT quarter_start, solution, CAST(count(*) FILTER (WHERE tested) AS BIGINT) AS tested,
       CAST(count(*) AS BIGINT) AS total,
       count(*) FILTER (WHERE tested) * 100.0 / count(*) AS pct_tested
FROM j WHERE solution IS NOT NULL AND quarter_start IS NOT NULL GROUP BY ALL"""

LANGUAGE_TREND_BY_QUARTER_SQL = f"""
WITH {_JOINED},
c AS (SELECT quarter_start, language, count(*) AS n FROM j
      WHERE language IS NOT NULL AND quarter_start IS NOT NULL GROUP BY ALL)
SELECT quarter_start, language, CAST(n AS BIGINT) AS n_programs,
       n * 1.0 / sum(n) OVER (PARTITION BY quarter_start) AS share
FROM c"""

ORPHAN_REFERENCES_SQL = """
SELECT 'programs' AS child_table, CAST(repository AS VARCHAR) AS parent_key,
       CAST(count(*) AS BIGINT) AS n_rows
FROM programs WHERE repository NOT IN (SELECT ID FROM repositories WHERE ID IS NOT NULL)
GROUP BY repository
UNION ALL
SELECT 'testing_files', program, CAST(count(*) AS BIGINT) FROM testing_files
WHERE program NOT IN (SELECT ID FROM programs WHERE ID IS NOT NULL) GROUP BY program
UNION ALL
SELECT 'source_files', CAST(repository AS VARCHAR), CAST(count(*) AS BIGINT) FROM source_files
WHERE repository NOT IN (SELECT ID FROM repositories WHERE ID IS NOT NULL) GROUP BY repository"""

_SOL = ", ".join(f"'{s}'" for s in SOLUTIONS)
_LANG = ", ".join(f"'{s}'" for s in PROGRAM_LANGUAGES)

METADATA_VALIDATION_REPORT_SQL = f"""
WITH rd AS (SELECT ID, count(*) AS c FROM repositories GROUP BY ID),
pd AS (SELECT ID, count(*) AS c FROM programs GROUP BY ID),
td AS (SELECT file, count(*) AS c FROM testing_files GROUP BY file),
rules AS (
  SELECT 'repositories' AS table_name, 'duplicate_id' AS rule,
         (SELECT coalesce(sum(c), 0) FROM rd WHERE c > 1) AS n_bad
  UNION ALL SELECT 'repositories', 'bad_created',
         (SELECT count(*) FROM repositories
          WHERE NOT {sq.missing('created')} AND {sq.parse_time('created')} IS NULL)
  UNION ALL SELECT 'repositories', 'null_forks',
         (SELECT count(*) FROM repositories WHERE forks IS NULL)
  UNION ALL SELECT 'programs', 'duplicate_id', (SELECT coalesce(sum(c), 0) FROM pd WHERE c > 1)
  UNION ALL SELECT 'programs', 'bad_solution',
         (SELECT count(*) FROM programs WHERE {sq.missing('solution')}
                                           OR solution NOT IN ({_SOL}))
  UNION ALL SELECT 'programs', 'bad_language',
         (SELECT count(*) FROM programs WHERE {sq.missing('language')}
                                           OR language NOT IN ({_LANG}))
  UNION ALL SELECT 'programs', 'orphan_repository',
         (SELECT count(*) FROM programs
          WHERE repository NOT IN (SELECT ID FROM repositories WHERE ID IS NOT NULL))
  UNION ALL SELECT 'programs', 'bad_testing',
         (SELECT count(*) FROM programs
          WHERE NOT {sq.missing('testing')} AND {sq.decode_list('testing')} IS NULL)
  UNION ALL SELECT 'testing_files', 'duplicate_file',
         (SELECT coalesce(sum(c), 0) FROM td WHERE c > 1)
  UNION ALL SELECT 'testing_files', 'orphan_program',
         (SELECT count(*) FROM testing_files
          WHERE program NOT IN (SELECT ID FROM programs WHERE ID IS NOT NULL))),
sizes AS (SELECT 'repositories' AS table_name, count(*) AS n_rows FROM repositories
          UNION ALL SELECT 'programs', count(*) FROM programs
          UNION ALL SELECT 'testing_files', count(*) FROM testing_files)
SELECT r.table_name, r.rule, CAST(r.n_bad AS BIGINT) AS n_bad, CAST(s.n_rows AS BIGINT) AS n_rows
FROM rules r JOIN sizes s USING (table_name)"""

CURATE_PROGRAMS_SQL = f"""
SELECT ID, repository, directory,
       CASE WHEN solution IN ({_SOL}) THEN solution END AS solution,
       CASE WHEN language IN ({_LANG}) THEN language END AS language,
       name, {sq.null_if_missing('description')} AS description,
       {sq.null_if_missing('runtime')} AS runtime,
       {sq.decode_list('testing')} AS testing, {sq.decode_list('tests')} AS tests,
       {sq.nonempty_list('testing')} AS has_tests,
       repository IN (SELECT ID FROM repositories WHERE ID IS NOT NULL) AS repository_known
FROM (SELECT DISTINCT * FROM programs)"""

_TLANG = ", ".join(f"'{s}'" for s in TEST_LANGUAGES)

CURATE_TESTING_FILES_SQL = f"""
SELECT file, CASE WHEN language IN ({_TLANG}) THEN language END AS language,
       {sq.decode_list('techniques')} AS techniques, {sq.decode_list('keywords')} AS keywords,
       program, program IN (SELECT ID FROM programs WHERE ID IS NOT NULL) AS program_known
FROM (SELECT DISTINCT * FROM testing_files)"""

CURATE_REPOSITORIES_SQL = f"""
WITH {_REPOS_BY_TIME.replace("url DESC NULLS LAST", "forks DESC NULLS LAST, url DESC NULLS LAST, downloaded DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, licenses DESC NULLS LAST, redistributable DESC NULLS LAST, created DESC NULLS LAST, pushed DESC NULLS LAST, fork DESC NULLS LAST, archive DESC NULLS LAST, programs DESC NULLS LAST")}
SELECT ID, url, downloaded, name, {sq.null_if_missing('description')} AS description,
       {sq.decode_list('licenses')} AS licenses, redistributable,
       {sq.parse_time('created')} AS created, {sq.parse_time('updated')} AS updated,
       {sq.parse_time('pushed')} AS pushed, fork, forks, archive,
       {sq.decode_list('programs')} AS programs
FROM repos"""
