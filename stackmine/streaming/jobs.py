"""Streaming ingestion jobs over the corpus tables.

Each job reads its table as a file stream with a declared schema, keeps its
running state in the checkpoint folder, and upserts every micro-batch into a
``KeyedTable``.  Run again with the same ``out`` folder, a job resumes from its
checkpoint and processes only files it has not seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from stackmine.functions.times import ntz_as_utc, parse_utc_time, quarter_start
from stackmine.operators.common import latest_by_key
from stackmine.sources.schemas import REPOSITORIES
from stackmine.sources.sinks import output_dir
from stackmine.streaming.keyed_table import KeyedTable

SOURCE_FILES = StructType([
    StructField("repository", LongType()), StructField("path", StringType()),
    StructField("content", StringType()), StructField("crawled_at", TimestampNTZType()),
])

PROGRAM_CHANGES = StructType([
    StructField("change_id", LongType()), StructField("repository", LongType()),
    StructField("program", StringType()), StructField("committed_at", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()), StructField("action", StringType()),
    StructField("resource_type", StringType()),
])


def read_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """File stream of a table: a folder of Parquet files ``folder/name.parquet/``, or
    a single file ``folder/name.parquet`` watched inside ``folder``."""
    base = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(base)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str
         ) -> None:
    q = (stream.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def upsert(table: KeyedTable, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: rows of the batch replace the table's rows with equal keys."""

    def merged(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch if current is None else current.join(
            batch.select(*keys), keys, "left_anti").unionByName(batch)

    return lambda batch, batch_id: table.merge(batch, batch_id, merged)


# ---------------------------------------------------------------- latest file contents

def source_file_stream_ingest(spark: SparkSession, folder: str, out: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Latest content of every (repository, path), with the number of distinct versions.

    Redelivered versions are dropped by a streaming deduplication on the path,
    crawl time and content hash (only the hash is kept in state).  A streaming
    aggregate keeps, per path, the greatest (crawled_at, content) and the
    version count; updated paths are upserted into the keyed table.
    """
    base = output_dir(spark, "source_file_stream_ingest", out)
    table = KeyedTable(spark, f"{base}/table", ["repository", "path"])
    files = read_stream(spark, folder, "source_files", SOURCE_FILES, files_per_batch)
    versions = files.withColumn("h", F.sha2("content", 256)).dropDuplicates(
        ["repository", "path", "crawled_at", "h"])
    latest = versions.groupBy("repository", "path").agg(
        F.max(F.struct("crawled_at", "content")).alias("v"),
        F.count(F.lit(1)).alias("n_versions")).select(
        "repository", "path", F.col("v.content").alias("content"),
        F.col("v.crawled_at").alias("crawled_at"), "n_versions")
    _run(latest, "update", upsert(table, ["repository", "path"]), f"{base}/checkpoint")
    result = table.read()
    if result is None:
        return spark.createDataFrame([], "repository bigint, path string, content string, "
                                         "crawled_at timestamp, n_versions bigint")
    return result.select("repository", "path", "content",
                         ntz_as_utc("crawled_at").alias("crawled_at"), "n_versions")


# ---------------------------------------------------------------- change feed

def change_stream_quarterly(spark: SparkSession, folder: str, out: str | None = None,
                            files_per_batch: int | None = None, late_days: int = 1
                            ) -> DataFrame:
    """Changes per commit quarter and action, from the deduplicated change feed.

    Redeliveries are removed by a streaming deduplication on change_id; no
    watermark drops late arrivals, so every change counts.  The stream keeps
    counts per (quarter, action, program) and upserts them; the final counts
    add those up, so distinct programs need no distinct-count state.
    """
    base = output_dir(spark, "change_stream_quarterly", out)
    keys = ["quarter_start", "action", "program"]
    table = KeyedTable(spark, f"{base}/table", keys)
    changes = read_stream(spark, folder, "program_changes", PROGRAM_CHANGES, files_per_batch)
    late = (F.unix_micros(ntz_as_utc("received_at")) - F.unix_micros(ntz_as_utc("committed_at"))
            > F.lit(late_days * 86_400_000_000))
    counts = (changes.dropDuplicates(["change_id"])
              .select(quarter_start("committed_at", TimestampNTZType()).alias("quarter_start"),
                      "action", "program", late.alias("late"))
              .groupBy("quarter_start", "action", "program")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late")))
    _run(counts, "update", upsert(table, keys), f"{base}/checkpoint")
    per_program = table.read()
    if per_program is None:
        return spark.createDataFrame([], "quarter_start date, action string, n_changes bigint, "
                                         "n_programs bigint, n_late bigint")
    return per_program.groupBy("quarter_start", "action").agg(
        F.sum("n").cast("bigint").alias("n_changes"),
        F.count(F.lit(1)).alias("n_programs"),
        F.sum("n_late").cast("bigint").alias("n_late"))


# ---------------------------------------------------------------- repository snapshot

SNAPSHOT_COLUMNS = ["ID", "url", "updated", "forks", "created", "pushed", "programs"]


def merge_snapshot(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One raw row per ID: latest parsed ``updated`` (null lowest), then larger
    forks, url and created text; the remaining columns settle any other tie.

    The choice is a maximum, so merging is commutative, associative and
    idempotent: any order or grouping of batches, and any replay, gives the same
    table.
    """
    rows = batch.select(*SNAPSHOT_COLUMNS)
    if current is not None:
        rows = current.select(*SNAPSHOT_COLUMNS).unionByName(rows)
    return latest_by_key(rows, ["ID"],
                         [("updated", parse_utc_time("updated")), "forks", "url", "created"],
                         payload=SNAPSHOT_COLUMNS[1:]).select(*SNAPSHOT_COLUMNS)


def upsert_repository_snapshot(spark: SparkSession, folder: str, out: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Merge every crawl batch of repository rows into the keyed snapshot table."""
    base = output_dir(spark, "upsert_repository_snapshot", out)
    table = KeyedTable(spark, f"{base}/table", ["ID"])
    rows = read_stream(spark, folder, "repositories", REPOSITORIES, files_per_batch)

    _run(rows, "append", lambda batch, batch_id: table.merge(batch, batch_id, merge_snapshot), f"{base}/checkpoint")
    result = table.read()
    if result is None:
        return spark.createDataFrame([], ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in REPOSITORIES.fields
            if f.name in SNAPSHOT_COLUMNS))
    return result


def source_file_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_file_stream_ingest(spark, folder)


def change_stream_quarterly_job(spark: SparkSession, folder: str) -> DataFrame:
    return change_stream_quarterly(spark, folder)


def upsert_repository_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_repository_snapshot(spark, folder)


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the whole table stating the final state the streams reach; the
# tests run it in DuckDB and compare it with the streaming jobs.

SOURCE_FILE_STREAM_INGEST_SQL = """
WITH v AS (SELECT repository, path, count(DISTINCT (crawled_at, content)) AS n_versions
           FROM source_files GROUP BY ALL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repository, path
                       ORDER BY crawled_at DESC, content DESC) AS rn FROM source_files)
      WHERE rn = 1)
SELECT l.repository, l.path, l.content, l.crawled_at, CAST(v.n_versions AS BIGINT) AS n_versions
FROM l JOIN v USING (repository, path)"""

CHANGE_STREAM_QUARTERLY_SQL = """
WITH c AS (SELECT DISTINCT * FROM program_changes)
SELECT CAST(date_trunc('quarter', committed_at) AS DATE) AS quarter_start, action,
       CAST(count(DISTINCT change_id) AS BIGINT) AS n_changes,
       CAST(count(DISTINCT program) AS BIGINT) AS n_programs,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(committed_at)
                                   > 86400000000) AS BIGINT) AS n_late
FROM c GROUP BY ALL"""

_T = ("(CASE WHEN regexp_matches(updated, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}"
      "(Z|\\+00:00)?$') THEN try_strptime(substr(updated, 1, 10) || ' ' || substr(updated, 12, 8),"
      " '%Y-%m-%d %H:%M:%S') END)")

UPSERT_REPOSITORY_SNAPSHOT_SQL = f"""
SELECT ID, url, updated, forks, created, pushed, programs FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY {_T} DESC NULLS LAST,
                               forks DESC NULLS LAST, url DESC NULLS LAST,
                               created DESC NULLS LAST, pushed DESC NULLS LAST,
                               programs DESC NULLS LAST) AS rn
  FROM repositories) WHERE rn = 1"""
