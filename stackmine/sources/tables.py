"""Reading the corpus tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a crawled IaC corpus, one Parquet file (or folder) each.
TABLES = (
    "repositories", "programs", "testing_files", "source_files", "dependency_edges",
    "program_changes", "program_embeddings", "template_edits", "keyword_rules",
    "resource_aliases", "late_repositories", "late_files",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan ``folder/name.parquet``; filters and projections push down."""
    return spark.read.parquet(table_path(folder, name))
