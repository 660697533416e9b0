"""Corpus preparation over the crawled source files.

Finds programs by their project files, assigns files to programs, tags test
files with keyword rules, rolls testing up per program, selects the
redistributable subset and profiles the crawl (duplicates, file types,
insecure settings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.functions import sqltext as sq
from stackmine.functions.lists import nonempty_list_flag, trimmed_items
from stackmine.functions.missing import null_if_missing
from stackmine.functions.paths import extension, is_vendored, last_segment, parent_dir
from stackmine.operators.files import assign_files, latest_file_facts, latest_files
from stackmine.session import run_dir
from stackmine.sources.sinks import output_dir, write_table
from stackmine.sources.tables import read_table

# Project file names that mark an IaC program, and the solution each one means.
PROJECT_FILES = {
    "Pulumi.yaml": "Pulumi",
    "Pulumi.yml": "Pulumi",
    "cdk.json": "AWS CDK",
    "cdktf.json": "CDKTF",
}

# File extensions of test sources and the language each one means.
TEST_EXTENSIONS = {
    "ts": "typescript",
    "js": "javascript",
    "py": "python",
    "go": "go",
    "java": "java",
    "cs": "csharp",
}

# Literal markers of insecure settings in IaC sources.
INSECURE_MARKERS = (
    "publicReadAccess: true",
    "0.0.0.0/0",
    "actions: ['*']",
    "encrypted: false",
)


def _mapping(mapping: dict[str, str], key) -> F.Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), key)


def discover_programs(source_files: DataFrame) -> DataFrame:
    """One program per distinct project file outside vendored folders."""
    seg = last_segment("path")
    files = (source_files.select("repository", "path")
             .where(seg.isin(*PROJECT_FILES) & ~is_vendored("path")).distinct())
    rid = F.col("repository").cast("string")
    parent = parent_dir("path")
    return files.select(
        F.concat(rid, F.lit("/"), F.col("path")).alias("program_id"),
        "repository",
        F.when(parent == "", rid).otherwise(F.concat(rid, F.lit("/"), parent)).alias("directory"),
        _mapping(PROJECT_FILES, seg).alias("solution"))


def program_file_assignment(source_files: DataFrame, programs: DataFrame) -> DataFrame:
    """The owning program and byte size of every latest file that has one."""
    facts = latest_file_facts(source_files, {"n_bytes": F.octet_length("content").cast("bigint")})
    owners = assign_files(facts, programs)
    return facts.join(owners, ["repository", "path"]).select(
        "repository", "path", "program", "n_bytes")


def tag_test_files(source_files: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Test keywords of each latest test source, and the techniques they indicate.

    The rules are gathered into one array per language and joined on the language,
    so the substring tests run at the scan and only the matched (keyword,
    technique) pairs, never file contents, are shuffled to pick each path's latest
    version.
    """
    rules = keyword_rules.groupBy(F.col("language").alias("_language")).agg(
        F.collect_set(F.struct("keyword", "technique")).alias("_rules"))
    language = _mapping(TEST_EXTENSIONS, extension("path"))
    files = source_files.where(~is_vendored("path")).withColumn("_language", language).join(
        rules, "_language")
    hits = F.filter("_rules", lambda r: F.col("content").contains(r["keyword"]))
    facts = latest_file_facts(files, {"hits": hits})
    return facts.where(F.size("hits") > 0).select(
        "repository", "path", language.alias("language"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["keyword"])))
        .alias("keywords"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["technique"])))
        .alias("techniques"))


def rollup_testing(programs: DataFrame, testing_files: DataFrame) -> DataFrame:
    """Per distinct program: sorted test file paths and distinct techniques."""
    ids = programs.select(F.col("ID").alias("program")).distinct()
    per_prog = testing_files.groupBy("program").agg(
        F.array_sort(F.collect_set("file")).alias("test_files"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(
            F.coalesce(trimmed_items("techniques"), F.array().cast("array<string>"))))))
        .alias("techniques"))
    empty = F.array().cast("array<string>")
    return ids.join(per_prog, "program", "left").select(
        "program",
        F.coalesce("test_files", empty).alias("test_files"),
        F.coalesce("techniques", empty).alias("techniques"),
        F.size(F.coalesce("test_files", empty)).alias("n_test_files"))


def testing_consistency(programs: DataFrame, testing_files: DataFrame) -> DataFrame:
    """Programs whose declared techniques differ from those found in their test files."""
    empty = F.array().cast("array<string>")
    declared = programs.select(
        F.col("ID").alias("program"),
        F.array_distinct(F.coalesce(trimmed_items("testing"), empty)).alias("declared")
    ).dropDuplicates(["program"])
    found = rollup_testing(programs, testing_files).select("program", "techniques")
    both = declared.join(found, "program")
    return both.select(
        "program",
        F.array_sort(F.array_except("declared", "techniques")).alias("only_declared"),
        F.array_sort(F.array_except("techniques", "declared")).alias("only_found"),
    ).where((F.size("only_declared") > 0) | (F.size("only_found") > 0))


def redistributable_files(source_files: DataFrame, repositories: DataFrame, programs: DataFrame
                          ) -> DataFrame:
    """Latest non-vendored files of redistributable repositories holding a program."""
    redistributable = repositories.where(F.col("redistributable")).select(
        F.col("ID").alias("repository")).distinct()
    with_program = programs.select("repository").distinct()
    latest = latest_files(source_files).where(~is_vendored("path"))
    return (latest.join(redistributable, "repository", "left_semi")
            .join(with_program, "repository", "left_semi")
            .select("repository", "path", "content"))


def redistributable_subset_job(spark: SparkSession, folder: str, out: str | None = None
                               ) -> DataFrame:
    """Write the redistributable files partitioned by repository, plus a one-row
    count of kept repositories and files; return the kept files.

    The kept files are first written as one plain table in the shared folder.  The counts and
    the returned rows come from there, so no folder per repository is listed and opened again.
    The rebalance hint lets adaptive execution split a very large repository
    across several writers and merge small ones before the partitioned write.
    """
    base = output_dir(spark, "redistributable_subset", out)
    found = redistributable_files(read_table(spark, folder, "source_files"),
                                  read_table(spark, folder, "repositories"),
                                  read_table(spark, folder, "programs"))
    kept = spark.read.schema(found.schema).parquet(
        write_table(found, f"{run_dir(spark, 'redistributable_files')}/files"))
    write_table(kept.hint("rebalance", "repository"), f"{base}/files", partition_by=["repository"])
    write_table(kept.agg(F.count_distinct("repository").alias("n_repositories"),
                         F.count(F.lit(1)).alias("n_files")), f"{base}/counts")
    return kept.select(F.col("repository").cast("bigint").alias("repository"), "path", "content")


def duplicate_file_contents(source_files: DataFrame) -> DataFrame:
    """Contents held by at least two latest paths, keyed by their SHA-256.

    The hash is computed at the scan, so only 64-character digests are shuffled.
    """
    facts = latest_file_facts(source_files, {"content_sha256": F.sha2(F.col("content"), 256)})
    return (facts.groupBy("content_sha256")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_distinct("repository").alias("n_repositories"))
            .where(F.col("n_files") >= 2))


def file_type_profile(source_files: DataFrame) -> DataFrame:
    """Latest files per (extension, vendored): count, total and largest byte size."""
    facts = latest_file_facts(source_files, {"n_bytes": F.octet_length("content").cast("bigint")})
    return (facts.groupBy(extension("path").alias("extension"),
                          is_vendored("path").alias("vendored"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("n_bytes").cast("bigint").alias("total_bytes"),
                 F.max("n_bytes").cast("bigint").alias("max_bytes")))


def insecure_setting_scan(source_files: DataFrame, programs: DataFrame) -> DataFrame:
    """Per program and insecure-setting marker: belonging files that contain it.

    Markers are found at the scan; only the matched marker lists travel
    through the latest-version aggregate and the assignment join.
    """
    markers = F.array(*[F.lit(m) for m in INSECURE_MARKERS])
    facts = latest_file_facts(source_files, {
        "markers": F.filter(markers, lambda m: F.col("content").contains(m))})
    found = facts.where(F.size("markers") > 0)
    owners = assign_files(found, programs)
    return (found.join(owners, ["repository", "path"])
            .select("program", F.explode("markers").alias("marker"))
            .groupBy("program", "marker").agg(F.count(F.lit(1)).alias("n_files")))


def insecure_settings_by_solution(source_files: DataFrame, programs: DataFrame) -> DataFrame:
    """Share of programs with each insecure setting, per solution and tested flag.

    Every combination of solution and tested flag has a row for every marker, with 0
    programs where the marker never occurs.
    """
    owners = program_file_assignment(source_files, programs).select("program").distinct()
    traits = programs.select(F.col("ID").alias("program"), null_if_missing("solution").alias("solution"),
                             nonempty_list_flag("testing").alias("tested")).distinct().join(owners, "program")
    sizes = traits.groupBy("solution", "tested").agg(F.count(F.lit(1)).alias("n_programs")).withColumn(
        "marker", F.explode(F.array(*[F.lit(m) for m in INSECURE_MARKERS])))
    found = (insecure_setting_scan(source_files, programs).select("program", "marker").join(traits, "program")
             .groupBy("solution", "tested", "marker").agg(F.count(F.lit(1)).alias("n"))
             .select(F.col("solution").alias("s"), F.col("tested").alias("t"), F.col("marker").alias("m"), "n"))
    same = F.col("solution").eqNullSafe(F.col("s")) & (F.col("tested") == F.col("t")) & (F.col("marker") == F.col("m"))
    n = F.coalesce("n", F.lit(0))
    return sizes.join(found, same, "left").select(
        "solution", "tested", "marker", n.cast("bigint").alias("n_insecure"), "n_programs",
        (n / F.col("n_programs") * 100).alias("pct_insecure"))


def test_keyword_precision(source_files: DataFrame, keyword_rules: DataFrame, programs: DataFrame) -> DataFrame:
    """Per technique: files tagged with it, and those whose program declares it."""
    tagged = tag_test_files(source_files, keyword_rules)
    owners = assign_files(tagged.select("repository", "path"), programs)
    declared = (programs.select(F.col("ID").alias("program"), F.explode(trimmed_items("testing")).alias("technique"))
                .distinct().withColumn("declared", F.lit(1)))
    return (tagged.join(owners, ["repository", "path"]).select("program", F.explode("techniques").alias("technique"))
            .join(declared, ["program", "technique"], "left").groupBy("technique")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count("declared").alias("n_agree"))
            .withColumn("share", F.col("n_agree") / F.col("n_files")))


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def discover_programs_job(spark: SparkSession, folder: str) -> DataFrame:
    return discover_programs(_t(spark, folder, "source_files"))


def program_file_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    return program_file_assignment(_t(spark, folder, "source_files"), _t(spark, folder, "programs"))


def tag_test_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_test_files(_t(spark, folder, "source_files"), _t(spark, folder, "keyword_rules"))


def rollup_testing_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollup_testing(_t(spark, folder, "programs"), _t(spark, folder, "testing_files"))


def testing_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    return testing_consistency(_t(spark, folder, "programs"), _t(spark, folder, "testing_files"))


def duplicate_file_contents_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_file_contents(_t(spark, folder, "source_files"))


def file_type_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_type_profile(_t(spark, folder, "source_files"))


def insecure_setting_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return insecure_setting_scan(_t(spark, folder, "source_files"), _t(spark, folder, "programs"))


def insecure_settings_by_solution_job(spark: SparkSession, folder: str) -> DataFrame:
    return insecure_settings_by_solution(_t(spark, folder, "source_files"), _t(spark, folder, "programs"))


def test_keyword_precision_job(spark: SparkSession, folder: str) -> DataFrame:
    return test_keyword_precision(_t(spark, folder, "source_files"), _t(spark, folder, "keyword_rules"),
                                  _t(spark, folder, "programs"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each job returns; the tests run it
# in DuckDB and compare it with the Spark job.  Files are assigned to programs
# here with a direct prefix join, the plain statement of the rule.

DISCOVER_PROGRAMS_SQL = f"""
SELECT DISTINCT CAST(repository AS VARCHAR) || '/' || path AS program_id, repository,
       CASE WHEN strpos(path, '/') = 0 THEN CAST(repository AS VARCHAR)
            ELSE CAST(repository AS VARCHAR) || '/' || regexp_extract(path, '^(.*)/[^/]*$', 1)
       END AS directory,
       CASE seg WHEN 'Pulumi.yaml' THEN 'Pulumi' WHEN 'Pulumi.yml' THEN 'Pulumi'
                WHEN 'cdk.json' THEN 'AWS CDK' WHEN 'cdktf.json' THEN 'CDKTF' END AS solution
FROM (SELECT repository, path, regexp_extract(path, '[^/]*$') AS seg FROM source_files)
WHERE seg IN ('Pulumi.yaml', 'Pulumi.yml', 'cdk.json', 'cdktf.json')
  AND NOT {sq.vendored('path')}"""

PROGRAM_FILE_ASSIGNMENT_SQL = f"""
WITH {sq.PROGRAM_FILES}
SELECT repository, path, program, CAST(strlen(content) AS BIGINT) AS n_bytes FROM program_files"""

DUPLICATE_FILE_CONTENTS_SQL = f"""
WITH {sq.LATEST_FILES}
SELECT sha256(content) AS content_sha256, CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(DISTINCT repository) AS BIGINT) AS n_repositories
FROM latest_files GROUP BY 1 HAVING count(*) >= 2"""

FILE_TYPE_PROFILE_SQL = f"""
WITH {sq.LATEST_FILES},
f AS (SELECT regexp_extract(path, '[^/]*$') AS seg, {sq.vendored('path')} AS vendored,
             strlen(content) AS n_bytes FROM latest_files)
SELECT CASE WHEN strpos(seg, '.') = 0 OR length(seg) - strpos(reverse(seg), '.') + 1 <= 1
            THEN NULL ELSE lower(regexp_extract(seg, '[^.]*$')) END AS extension,
       vendored, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(n_bytes) AS BIGINT) AS total_bytes,
       CAST(max(n_bytes) AS BIGINT) AS max_bytes
FROM f GROUP BY ALL"""

TAG_TEST_FILES_SQL = f"""
WITH {sq.LATEST_FILES},
f AS (SELECT repository, path, content,
             CASE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\\.([^.]*)$', 1))
               WHEN 'ts' THEN 'typescript' WHEN 'js' THEN 'javascript' WHEN 'py' THEN 'python'
               WHEN 'go' THEN 'go' WHEN 'java' THEN 'java' WHEN 'cs' THEN 'csharp' END AS language
      FROM latest_files WHERE NOT {sq.vendored('path')}),
hits AS (SELECT f.repository, f.path, f.language, r.keyword, r.technique
         FROM f JOIN (SELECT DISTINCT keyword, technique, language FROM keyword_rules) r
           ON r.language = f.language AND contains(f.content, r.keyword))
SELECT repository, path, language, list_sort(list(DISTINCT keyword)) AS keywords,
       list_sort(list(DISTINCT technique)) AS techniques
FROM hits GROUP BY ALL"""

ROLLUP_TESTING_SQL = f"""
WITH ids AS (SELECT DISTINCT ID AS program FROM programs),
t AS (SELECT program, file,
             list_transform({sq.decode_list('techniques')}, lambda x: trim(x)) AS techs
      FROM testing_files),
per AS (SELECT program, list_sort(list(DISTINCT file)) AS test_files,
               list_sort(list_distinct(flatten(list(coalesce(techs, []::VARCHAR[]))))) AS techniques
        FROM t GROUP BY program)
SELECT ids.program, coalesce(per.test_files, []::VARCHAR[]) AS test_files,
       coalesce(per.techniques, []::VARCHAR[]) AS techniques,
       CAST(len(coalesce(per.test_files, []::VARCHAR[])) AS INTEGER) AS n_test_files
FROM ids LEFT JOIN per USING (program)"""

TESTING_CONSISTENCY_SQL = f"""
WITH r AS ({ROLLUP_TESTING_SQL}),
d AS (SELECT DISTINCT ID AS program,
             list_distinct(coalesce(list_transform({sq.decode_list('testing')},
                                                   lambda x: trim(x)), []::VARCHAR[])) AS declared
      FROM programs),
x AS (SELECT d.program,
             list_sort(list_filter(d.declared, lambda t: NOT list_contains(r.techniques, t)))
               AS only_declared,
             list_sort(list_filter(r.techniques, lambda t: NOT list_contains(d.declared, t)))
               AS only_found
      FROM d JOIN r USING (program))
SELECT program, list_sort(list_distinct(only_declared)) AS only_declared,
       list_sort(list_distinct(only_found)) AS only_found
FROM x WHERE len(only_declared) > 0 OR len(only_found) > 0"""

INSECURE_SETTING_SCAN_SQL = f"""
WITH {sq.PROGRAM_FILES},
m AS (SELECT unnest(['publicReadAccess: true', '0.0.0.0/0', 'actions: [''*'']',
                     'encrypted: false']) AS marker)
SELECT f.program, m.marker, CAST(count(*) AS BIGINT) AS n_files
FROM program_files f JOIN m ON contains(f.content, m.marker) GROUP BY ALL"""

REDISTRIBUTABLE_SUBSET_SQL = f"""
WITH {sq.LATEST_FILES}
SELECT repository, path, content FROM latest_files
WHERE repository IN (SELECT ID FROM repositories WHERE redistributable)
  AND repository IN (SELECT repository FROM programs)
  AND NOT {sq.vendored('path')}"""

INSECURE_SETTINGS_BY_SOLUTION_SQL = f"""
WITH {sq.PROGRAM_FILES},
m AS (SELECT unnest(['publicReadAccess: true', '0.0.0.0/0', 'actions: [''*'']',
                     'encrypted: false']) AS marker),
p AS (SELECT DISTINCT program, solution, tested FROM program_files),
h AS (SELECT DISTINCT f.program, m.marker FROM program_files f JOIN m ON contains(f.content, m.marker))
SELECT p.solution, p.tested, m.marker, CAST(count(h.program) AS BIGINT) AS n_insecure,
       CAST(count(*) AS BIGINT) AS n_programs, count(h.program) / count(*) * 100 AS pct_insecure
FROM p CROSS JOIN m LEFT JOIN h ON h.program = p.program AND h.marker = m.marker GROUP BY ALL"""

TEST_KEYWORD_PRECISION_SQL = f"""
WITH tagged AS ({TAG_TEST_FILES_SQL}),
owned AS ({PROGRAM_FILE_ASSIGNMENT_SQL}),
f AS (SELECT o.program, unnest(t.techniques) AS technique FROM tagged t JOIN owned o USING (repository, path)),
d AS (SELECT DISTINCT ID AS program, unnest(list_transform({sq.decode_list('testing')}, lambda x: trim(x))) AS technique
      FROM programs)
SELECT f.technique, CAST(count(*) AS BIGINT) AS n_files, CAST(count(d.program) AS BIGINT) AS n_agree,
       count(d.program) / count(*) AS share
FROM f LEFT JOIN d ON d.program = f.program AND d.technique = f.technique GROUP BY ALL"""
