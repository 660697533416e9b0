"""Tables that are published from a crawl: program metadata rebuilt from the files, updates of
an earlier release, and pairs of intent and code.

Programs are those that the crawl itself shows through their project files.  A file belongs to
the program with the longest folder above it, and to the smallest program ID of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.functions import sqltext as sq
from stackmine.functions.missing import null_if_missing
from stackmine.functions.text import is_blank
from stackmine.operators.files import assign_files, latest_file_facts, program_directories
from stackmine.plans.corpus import (DISCOVER_PROGRAMS_SQL, REDISTRIBUTABLE_SUBSET_SQL, TAG_TEST_FILES_SQL,
                                    discover_programs, redistributable_files, tag_test_files)
from stackmine.sources.sinks import output_dir, write_table
from stackmine.sources.tables import read_table

# Everything crawled before this moment is in the first release of the corpus.
FIRST_RELEASE_END = "2022-09-01 00:00:00"

# Name endings of the files that count as a program's code.
CODE_ENDINGS = ("ts", "js", "py", "go", "java", "cs", "hs", "yaml", "yml")


def crawled_programs(source_files: DataFrame) -> DataFrame:
    """The programs found in the files, with the column names of the programs table."""
    return discover_programs(source_files).withColumnRenamed("program_id", "ID")


def rebuild_program_metadata(source_files: DataFrame, keyword_rules: DataFrame, programs: DataFrame) -> DataFrame:
    """Each program that the crawl shows, with its test files, their techniques, and whether
    the published programs hold it."""
    found = crawled_programs(source_files)
    tagged = tag_test_files(source_files, keyword_rules)
    file = F.concat(F.col("repository").cast("string"), F.lit("/"), F.col("path"))
    tests = (tagged.join(assign_files(tagged, found), ["repository", "path"])
             .select(F.col("program").alias("ID"), file.alias("file"), F.explode("techniques").alias("technique"))
             .groupBy("ID").agg(F.array_sort(F.collect_set("file")).alias("tests"),
                                F.array_sort(F.collect_set("technique")).alias("testing")))
    published = programs.select("ID").distinct().withColumn("published", F.lit(True))
    none = F.array().cast("array<string>")
    return found.join(tests, "ID", "left").join(published, "ID", "left").select(
        F.col("ID").alias("program"), "repository", "directory", "solution", F.coalesce("tests", none).alias("tests"),
        F.coalesce("testing", none).alias("testing"), F.coalesce("published", F.lit(False)).alias("published"))


def rebuild_program_metadata_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the rebuilt table (``programs``) and the published programs that the crawl does not
    hold (``not_crawled``); return the rebuilt table."""
    base = output_dir(spark, "rebuild_program_metadata", out)
    programs = read_table(spark, folder, "programs")
    rebuilt = rebuild_program_metadata(read_table(spark, folder, "source_files"),
                                       read_table(spark, folder, "keyword_rules"), programs)
    written = spark.read.schema(rebuilt.schema).parquet(write_table(rebuilt, f"{base}/programs"))
    write_table(programs.join(written.select(F.col("program").alias("ID")), "ID", "left_anti")
                .select(*programs.columns).distinct(), f"{base}/not_crawled")
    return written


def owned_files(files: DataFrame) -> DataFrame:
    """``(program, repository, path, crawled_at, digest)`` of the latest version of every file
    that belongs to a program of the crawl."""
    facts = latest_file_facts(files, {"digest": F.sha2("content", 256)})
    return assign_files(facts, crawled_programs(files)).join(facts, ["repository", "path"]).select(
        "program", "repository", "path", "crawled_at", "digest")


def release_changes(files: DataFrame, end: str = FIRST_RELEASE_END) -> tuple[DataFrame, DataFrame]:
    """``(changes, owned)``: what became of each program since the release that ended at ``end``
    (UTC), and the files that programs own now.

    Texts are compared by digests taken at the scan, so no file text is shuffled.  Versions of a
    path that were crawled at the same moment are taken as copies of each other.
    """
    before = files.where(F.col("crawled_at") < F.to_timestamp(F.lit(end)))
    owned = owned_files(files)
    side = lambda rows, old, new: rows.select("program", "repository", "path", old.alias("old"), new.alias("new"))
    nothing = F.lit(None).cast("string")
    paths = (side(owned_files(before), F.col("digest"), nothing).unionByName(side(owned, nothing, F.col("digest")))
             .groupBy("program", "repository", "path").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    counts = paths.groupBy("program").agg(
        F.count_if(F.col("old").isNull()).alias("n_new"), F.count_if(F.col("old") != F.col("new")).alias("n_changed"),
        F.count_if(F.col("new").isNull()).alias("n_gone"))
    known = crawled_programs(before).select(F.col("ID").alias("program"), F.lit(True).alias("known"))
    n = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_new", "n_changed", "n_gone")}
    status = (F.when(F.col("known").isNull(), "added")
              .when(n["n_new"] + n["n_changed"] + n["n_gone"] > 0, "changed").otherwise("unchanged"))
    return (crawled_programs(files).select(F.col("ID").alias("program")).join(known, "program", "left")
            .join(counts, "program", "left").select("program", status.alias("status"), *[v.alias(k) for k, v in n.items()]), owned)


def corpus_release_update_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compare the first release with all crawls since; write the comparison (``programs``) and
    all present files of added and changed programs (``files``); return the comparison."""
    base = output_dir(spark, "corpus_release_update", out)
    columns = ["repository", "path", "crawled_at", "content"]
    files = read_table(spark, folder, "source_files").select(*columns).unionByName(
        read_table(spark, folder, "late_files").select(*columns))
    changes, owned = release_changes(files)
    written = spark.read.schema(changes.schema).parquet(write_table(changes, f"{base}/programs"))
    wanted = owned.join(written.where("status <> 'unchanged'").select("program"), "program", "left_semi")
    same = ["repository", "path", "crawled_at", "digest"]
    write_table(files.withColumn("digest", F.sha2("content", 256)).join(wanted, same)
                .select("program", "repository", "path", "content").dropDuplicates(["repository", "path"]), f"{base}/files")
    return written


def intent_code_pairs(source_files: DataFrame, repositories: DataFrame, programs: DataFrame) -> DataFrame:
    """What each redistributable program is meant to build, with its code.

    The intent is the program's description, or else the README.md in its folder.  The code joins
    the program's code files in order of their paths.  All texts stay as they are.  A program
    without an intent or without code gives no row.
    """
    kept = redistributable_files(source_files, repositories, programs)
    usable = lambda text: F.when(~is_blank(text), null_if_missing(text))
    code_files = kept.where(F.col("path").rlike(rf"\.({'|'.join(CODE_ENDINGS)})\z"))
    code = (code_files.join(assign_files(code_files, programs), ["repository", "path"])
            .groupBy("program").agg(F.array_sort(F.collect_list(F.struct("path", "content"))).alias("files"))
            .select("program", F.array_join("files.content", "\n").alias("code"), F.size("files").cast("bigint").alias("n_files")))
    readmes = kept.where(F.col("path").rlike(r"(\A|/)README\.md\z")).select(
        "repository", F.expr("substring(path, 1, greatest(length(path) - 10, 0))").alias("folder"), usable("content").alias("readme"))
    intents = (program_directories(programs, [usable("description").alias("description")])
               .join(readmes, ["repository", "folder"], "left")
               .select("program", F.coalesce("description", "readme").alias("intent"),
                       F.when(F.col("description").isNotNull(), "description").otherwise("readme").alias("intent_source"))
               .where(F.col("intent").isNotNull()))
    return intents.join(code, "program").select("program", "intent", "intent_source", "code", "n_files")


def intent_code_pairs_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the pairs of intent and code, and return them."""
    pairs = intent_code_pairs(*[read_table(spark, folder, t) for t in ("source_files", "repositories", "programs")])
    return spark.read.schema(pairs.schema).parquet(
        write_table(pairs, f"{output_dir(spark, 'intent_code_pairs', out)}/pairs"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each job returns; the tests run it in DuckDB and
# compare it with the Spark job.  Files are assigned to programs with a direct prefix join.

REBUILD_PROGRAM_METADATA_SQL = f"""
WITH found AS ({DISCOVER_PROGRAMS_SQL}),
tagged AS ({TAG_TEST_FILES_SQL}),
owned AS (SELECT f.program_id, t.repository || '/' || t.path AS file, t.techniques,
                 row_number() OVER (PARTITION BY t.repository, t.path ORDER BY length(f.directory) DESC, f.program_id) AS rn
          FROM tagged t JOIN found f
            ON f.repository = t.repository AND starts_with(t.repository || '/' || t.path, f.directory || '/')),
tests AS (SELECT program_id, list_sort(list(DISTINCT file)) AS tests,
                 list_sort(list_distinct(flatten(list(techniques)))) AS testing
          FROM owned WHERE rn = 1 GROUP BY program_id),
published AS (SELECT DISTINCT ID FROM programs)
SELECT f.program_id AS program, f.repository, f.directory, f.solution, coalesce(t.tests, []::VARCHAR[]) AS tests,
       coalesce(t.testing, []::VARCHAR[]) AS testing, p.ID IS NOT NULL AS published
FROM found f LEFT JOIN tests t USING (program_id) LEFT JOIN published p ON p.ID = f.program_id"""


def _release_sql(name: str, condition: str) -> str:
    """The programs (``<name>_programs``) and their files (``<name>_owned``) of one release."""
    found = DISCOVER_PROGRAMS_SQL.replace("FROM source_files", f"FROM {name}_files")
    return f"""{name}_files AS (SELECT * FROM all_files WHERE {condition}),
{name}_programs AS ({found}),
{name}_latest AS (SELECT repository, path, unnest(max(struct_pack(crawled_at := crawled_at, content := content)))
                  FROM {name}_files GROUP BY repository, path),
{name}_owned AS (SELECT program_id, path, content FROM (
    SELECT p.program_id, l.path, l.content,
           row_number() OVER (PARTITION BY l.repository, l.path ORDER BY length(p.directory) DESC, p.program_id) AS rn
    FROM {name}_latest l JOIN {name}_programs p
      ON p.repository = l.repository AND starts_with(l.repository || '/' || l.path, p.directory || '/')
    WHERE NOT {sq.vendored('l.path')}) WHERE rn = 1)"""


CORPUS_RELEASE_UPDATE_SQL = f"""
WITH all_files AS (SELECT repository, path, crawled_at, content FROM source_files
                   UNION ALL SELECT repository, path, crawled_at, content FROM late_files),
{_release_sql('old', f"crawled_at < TIMESTAMP '{FIRST_RELEASE_END}'")},
{_release_sql('new', 'true')},
counts AS (SELECT program_id, count(*) FILTER (WHERE o.content IS NULL) AS n_new,
                  count(*) FILTER (WHERE o.content <> n.content) AS n_changed,
                  count(*) FILTER (WHERE n.content IS NULL) AS n_gone
           FROM old_owned o FULL JOIN new_owned n USING (program_id, path) GROUP BY program_id)
SELECT p.program_id AS program,
       CASE WHEN p.program_id NOT IN (SELECT program_id FROM old_programs) THEN 'added'
            WHEN n_new + n_changed + n_gone > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CAST(coalesce(n_new, 0) AS BIGINT) AS n_new, CAST(coalesce(n_changed, 0) AS BIGINT) AS n_changed,
       CAST(coalesce(n_gone, 0) AS BIGINT) AS n_gone
FROM new_programs p LEFT JOIN counts USING (program_id)"""

INTENT_CODE_PAIRS_SQL = f"""
WITH kept AS ({REDISTRIBUTABLE_SUBSET_SQL}),
{sq.PROGRAM_FOLDERS},
owned AS (SELECT k.path, k.content, p.program,
                 row_number() OVER (PARTITION BY k.repository, k.path ORDER BY length(p.folder) DESC, p.program) AS rn
          FROM kept k JOIN program_folders p
            ON p.repository = k.repository AND (p.folder = '' OR starts_with(k.path, p.folder || '/'))),
code AS (SELECT program, string_agg(content, chr(10) ORDER BY path) AS code, count(*) AS n_files FROM owned
         WHERE rn = 1 AND list_contains({list(CODE_ENDINGS)}, regexp_extract(path, '\\.([^./]*)$', 1)) GROUP BY program),
said AS (SELECT DISTINCT ID AS program, CASE WHEN NOT regexp_matches(description, '^\\s*$') THEN
                {sq.null_if_missing('description')} END AS description FROM programs),
readmes AS (SELECT p.program, CASE WHEN NOT regexp_matches(k.content, '^\\s*$') THEN
                   {sq.null_if_missing('k.content')} END AS readme
            FROM program_folders p JOIN kept k
              ON k.repository = p.repository AND k.path = CASE p.folder WHEN '' THEN '' ELSE p.folder || '/' END || 'README.md')
SELECT program, coalesce(description, readme) AS intent,
       CASE WHEN description IS NOT NULL THEN 'description' ELSE 'readme' END AS intent_source,
       code, CAST(n_files AS BIGINT) AS n_files
FROM code JOIN said USING (program) LEFT JOIN readmes USING (program) WHERE coalesce(description, readme) IS NOT NULL"""
