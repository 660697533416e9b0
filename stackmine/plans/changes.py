"""Change feed audits, ordered change patterns and template edit diffs."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackmine.functions.times import ntz_as_utc, quarter_start
from stackmine.sources.tables import read_table

_MICROS_PER_HOUR = 3_600_000_000


def _as_utc(df: DataFrame, c: str) -> F.Column:
    dtype = df.schema[c].dataType.simpleString()
    return ntz_as_utc(c) if dtype == "timestamp_ntz" else F.col(c)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redeliveries are exact repeats)."""
    return changes.dropDuplicates(["change_id"])


def late_change_report(changes: DataFrame, days: int = 7) -> DataFrame:
    """Changes received more than ``days`` days after their commit, with the delay."""
    c = distinct_changes(changes).select(
        "change_id", "program", _as_utc(changes, "committed_at").alias("committed_at"),
        _as_utc(changes, "received_at").alias("received_at"))
    delay = F.unix_micros("received_at") - F.unix_micros("committed_at")
    return c.where(delay > F.lit(days * 24 * _MICROS_PER_HOUR)).select(
        "change_id", "program", "committed_at", "received_at",
        (delay / F.lit(float(_MICROS_PER_HOUR))).alias("delay_hours"))


def sequence_patterns(changes: DataFrame, min_support: float = 0.05, max_length: int = 3
                      ) -> DataFrame:
    """Ordered patterns of ``action:resource_type`` items (gaps allowed) found in at
    least ``ceil(min_support * sequences)`` program histories.

    Histories are built per program ordered by commit time then change id;
    MLlib's PrefixSpan mines them with its distributed projected databases.
    """
    c = distinct_changes(changes).where(F.col("resource_type").isNotNull())
    item = F.concat_ws(":", "action", "resource_type")
    seqs = c.groupBy("program").agg(F.array_sort(F.collect_list(
        F.struct("committed_at", "change_id", item.alias("item")))).alias("s")).select(
        F.transform("s", lambda x: F.array(x["item"])).alias("sequence"))
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_length,
                    maxLocalProjDBSize=32_000_000, sequenceCol="sequence")
    found = ps.findFrequentSequentialPatterns(seqs)
    return found.select(F.flatten("sequence").alias("pattern"),
                        F.col("freq").cast("bigint").alias("n_sequences"))


def _lines(c: str) -> F.Column:
    parts = F.transform(F.split(F.col(c), "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    return F.filter(parts, lambda x: x != "")


def template_diff(edits: DataFrame) -> DataFrame:
    """Per edit: Levenshtein distance of the templates and the distinct lines added
    and removed (line ends normalised, empty lines ignored)."""
    e = edits.where(F.col("expected_template").isNotNull())
    before, after = _lines("initial_template"), _lines("expected_template")
    return e.select(
        "edit_id", "iac_format",
        F.levenshtein("initial_template", "expected_template").cast("int").alias("edit_distance"),
        F.array_sort(F.array_except(after, before)).alias("added_lines"),
        F.array_sort(F.array_except(before, after)).alias("removed_lines"))


def template_diff_summary(edits: DataFrame) -> DataFrame:
    """Per IaC format: edits, mean distance, mean lines added and removed, and edits
    without an expected template."""
    diffs = template_diff(edits).groupBy("iac_format").agg(
        F.count(F.lit(1)).alias("n_edits"),
        F.avg("edit_distance").alias("mean_edit_distance"),
        F.avg(F.size("added_lines")).alias("mean_added"),
        F.avg(F.size("removed_lines")).alias("mean_removed"))
    missing = edits.groupBy("iac_format").agg(
        F.count_if(F.col("expected_template").isNull()).alias("n_missing_expected"))
    return missing.join(diffs, "iac_format", "left").select(
        "iac_format", F.coalesce("n_edits", F.lit(0)).cast("bigint").alias("n_edits"),
        "mean_edit_distance", "mean_added", "mean_removed", "n_missing_expected")


def resource_inventory_by_quarter(changes: DataFrame) -> DataFrame:
    """Programs that held each resource type at the end of every quarter, from the change log.

    A program holds a type while its latest change of that type is no removal.  The last change
    of each quarter becomes a step of +1, -1 or 0, and the running sum of all steps is the
    inventory.  Each type has a row per quarter from its first change to the last change of any.
    """
    known = changes.where(F.col("resource_type").isNotNull())
    quarter = quarter_start("committed_at", changes.schema["committed_at"].dataType)
    # Redelivered changes are copies, which don't move a maximum.
    last = known.groupBy("program", "resource_type", quarter.alias("quarter_start")).agg(
        F.max(F.struct("committed_at", "change_id", "action"))["action"].alias("action"))
    held = (F.col("action") != "remove").cast("int")
    before = F.lag(held).over(Window.partitionBy("program", "resource_type").orderBy("quarter_start"))
    steps = last.withColumn("step", held - F.coalesce(before, F.lit(0))).groupBy("resource_type", "quarter_start").agg(
        F.sum("step").alias("step"))
    by_type = Window.partitionBy("resource_type").orderBy("quarter_start")
    # A total holds until the quarter before the next step, or until the end of the log.
    until = F.coalesce(F.add_months(F.lead("quarter_start").over(by_type), -3), known.agg(F.max(quarter)).scalar())
    totals = steps.select("resource_type", "quarter_start", F.sum("step").over(by_type).alias("n_programs"), until.alias("until"))
    return totals.select(F.explode(F.sequence("quarter_start", "until", F.expr("interval 3 months"))).alias("quarter_start"),
                         "resource_type", "n_programs")


def request_term_effects(edits: DataFrame) -> DataFrame:
    """Per IaC format and word of a change request: edits with that word, and their mean size.

    Words are runs of Unicode letters, combining marks and decimal digits in lower case, so
    accents written as marks of their own stay in their word.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("request"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0))
    asked = edits.select("edit_id", F.explode(words).alias("term"))
    sizes = template_diff(edits).select("edit_id", "iac_format", "edit_distance", F.size("added_lines").alias("added"),
                                        F.size("removed_lines").alias("removed"))
    return asked.join(sizes, "edit_id").groupBy("iac_format", "term").agg(
        F.count(F.lit(1)).alias("n_edits"), F.avg("edit_distance").alias("mean_edit_distance"),
        F.avg("added").alias("mean_added"), F.avg("removed").alias("mean_removed"))


def resource_inventory_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return resource_inventory_by_quarter(read_table(spark, folder, "program_changes"))


def request_term_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_term_effects(read_table(spark, folder, "template_edits"))


def late_change_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_change_report(read_table(spark, folder, "program_changes"))


def sequence_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequence_patterns(read_table(spark, folder, "program_changes"))


def template_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return template_diff(read_table(spark, folder, "template_edits"))


def template_diff_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return template_diff_summary(read_table(spark, folder, "template_edits"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each job returns; the tests run it
# in DuckDB and compare it with the Spark job.

LATE_CHANGE_REPORT_SQL = """
SELECT DISTINCT change_id, program, committed_at, received_at,
       (epoch_us(received_at) - epoch_us(committed_at)) / 3600000000.0 AS delay_hours
FROM program_changes
WHERE epoch_us(received_at) - epoch_us(committed_at) > 7 * 24 * 3600000000"""

RESOURCE_INVENTORY_BY_QUARTER_SQL = """
WITH c AS (SELECT DISTINCT change_id, program, resource_type, action, committed_at,
                  CAST(date_trunc('quarter', committed_at) AS DATE) AS q
           FROM program_changes WHERE resource_type IS NOT NULL),
calendar AS (SELECT resource_type, CAST(unnest(generate_series(min(q), (SELECT max(q) FROM c), INTERVAL 3 MONTH)) AS DATE)
                      AS quarter_start FROM c GROUP BY resource_type),
ends AS (SELECT k.quarter_start, k.resource_type, c.program, arg_max(c.action, (c.committed_at, c.change_id)) AS action
         FROM calendar k JOIN c ON c.resource_type = k.resource_type AND c.q <= k.quarter_start GROUP BY ALL)
SELECT quarter_start, resource_type, CAST(count(*) FILTER (WHERE action <> 'remove') AS BIGINT) AS n_programs
FROM ends GROUP BY ALL"""

_DIFF = """d AS (
  SELECT edit_id, iac_format, initial_template, expected_template,
         list_filter(list_transform(string_split(initial_template, chr(10)),
                                    lambda x: regexp_replace(x, '\\r$', '')), lambda x: x <> '') AS b,
         list_filter(list_transform(string_split(expected_template, chr(10)),
                                    lambda x: regexp_replace(x, '\\r$', '')), lambda x: x <> '') AS a
  FROM template_edits WHERE expected_template IS NOT NULL)"""

TEMPLATE_DIFF_SQL = f"""
WITH {_DIFF}
SELECT edit_id, iac_format,
       CAST(levenshtein(initial_template, expected_template) AS INTEGER) AS edit_distance,
       list_sort(list_distinct(list_filter(a, lambda x: NOT list_contains(b, x)))) AS added_lines,
       list_sort(list_distinct(list_filter(b, lambda x: NOT list_contains(a, x)))) AS removed_lines
FROM d"""

TEMPLATE_DIFF_SUMMARY_SQL = f"""
WITH t AS ({TEMPLATE_DIFF_SQL}),
s AS (SELECT iac_format, count(*) AS n_edits, avg(edit_distance) AS mean_edit_distance,
             avg(len(added_lines)) AS mean_added, avg(len(removed_lines)) AS mean_removed
      FROM t GROUP BY 1),
m AS (SELECT iac_format, count(*) FILTER (WHERE expected_template IS NULL) AS n_missing
      FROM template_edits GROUP BY 1)
SELECT m.iac_format, CAST(coalesce(s.n_edits, 0) AS BIGINT) AS n_edits, s.mean_edit_distance,
       s.mean_added, s.mean_removed, CAST(m.n_missing AS BIGINT) AS n_missing_expected
FROM m LEFT JOIN s USING (iac_format)"""


REQUEST_TERM_EFFECTS_SQL = f"""
WITH t AS ({TEMPLATE_DIFF_SQL}),
w AS (SELECT DISTINCT edit_id, unnest(regexp_extract_all(lower(request), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS term
      FROM template_edits)
SELECT t.iac_format, w.term, CAST(count(*) AS BIGINT) AS n_edits, avg(t.edit_distance) AS mean_edit_distance,
       avg(len(t.added_lines)) AS mean_added, avg(len(t.removed_lines)) AS mean_removed
FROM w JOIN t USING (edit_id) GROUP BY ALL"""
