"""Writing job outputs as Parquet tables under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackmine.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        # Many partition folders: let each task commit its own files instead of
        # the driver moving every file one by one at the end.  The target is a
        # fresh folder per run, so a failed run leaves nothing a reader trusts.
        writer = writer.partitionBy(*partition_by).option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.parquet(path)
    return path


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder for this run below the shared folder."""
    return out.rstrip("/") if out else run_dir(spark, job)
