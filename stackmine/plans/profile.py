"""Shape, schema, missing-value and preview profiles of the metadata tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stackmine.functions import sqltext as sq
from stackmine.functions.missing import is_missing
from stackmine.sources.schemas import RAW_SCHEMAS
from stackmine.sources.tables import read_table

METADATA_TABLES = ("programs", "repositories", "testing_files")


def _metadata(spark: SparkSession, folder: str, names=METADATA_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def dataset_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table; one scan per table, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def schema_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Position, name and Spark SQL type of every column as read (driver-side metadata)."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column in one aggregate, unpivoted to long form.

    Text columns count null and the missing tokens; other columns count null.
    """
    aggs = []
    for f in df.schema.fields:
        miss = is_missing(F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(
            f.name).isNull()
        aggs.append(F.count_if(miss).cast("bigint").alias(f.name))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, n_missing)") \
        .select(F.lit(table_name).alias("table_name"), "column_name", "n_missing")


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_profile(df, n) for n, df in tables.items()])


def preview(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a top-k, not a full sort."""
    return df.orderBy(F.col(key).asc()).limit(n)


def dataset_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_overview(_metadata(spark, folder))


def schema_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_profile(spark, _metadata(spark, folder))


def missing_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_values(_metadata(spark, folder, ("programs", "repositories")))


def programs_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return preview(read_table(spark, folder, "programs"), "ID", 3)


# ---------------------------------------------------------------- reference SQL

DATASET_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')
            AS INTEGER) AS n_columns FROM {t}""" for t in METADATA_TABLES)


def _missing_sql() -> str:
    parts = []
    for table in ("programs", "repositories"):
        for f in RAW_SCHEMAS[table].fields:
            pred = sq.missing(f'"{f.name}"') if isinstance(f.dataType, StringType) \
                else f'"{f.name}" IS NULL'
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS n_missing "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUES_SQL = _missing_sql()

PROGRAMS_PREVIEW_SQL = "SELECT * FROM programs ORDER BY ID LIMIT 3"

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = '{t}'""" for t in METADATA_TABLES)
