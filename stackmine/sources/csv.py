"""Headed CSV input with pandas-compatible missing tokens and quoting.

Files may hold quoted newlines and doubled quotes, so they are read with
``multiLine``; such files cannot be split, which makes every file one task.
Convert them to Parquet once (:func:`csv_to_parquet`) before repeated use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from stackmine.functions.missing import null_if_missing
from stackmine.sources.schemas import RAW_SCHEMAS
from stackmine.sources.sinks import output_dir, write_table

_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
            "mode": "PERMISSIVE"}


def _read_text(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    reader = spark.read.options(**_OPTIONS)
    if names is not None:
        reader = reader.schema(StructType([StructField(n, StringType()) for n in names]))
    return reader.csv(path)


def _typed(c: str, dtype) -> F.Column:
    text = null_if_missing(F.col(c))
    if isinstance(dtype, BooleanType):
        return (F.when(text.isin("True", "true", "TRUE"), F.lit(True))
                .when(text.isin("False", "false", "FALSE"), F.lit(False))).alias(c)
    if isinstance(dtype, StringType):
        return text.alias(c)
    return text.try_cast(dtype).alias(c)


def read_metadata_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the metadata CSV files with its declared schema.

    Every column is read as text first; missing tokens become null, then typed
    columns are cast with ``try_cast``.
    """
    schema = RAW_SCHEMAS[table]
    raw = _read_text(spark, path, [f.name for f in schema.fields])
    return raw.select(*[_typed(f.name, f.dataType) for f in schema.fields])


_CANDIDATES = (("boolean", BooleanType()), ("bigint", LongType()), ("double", DoubleType()),
               ("timestamp", TimestampType()))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read any headed CSV and infer each column's type after nulling missing tokens.

    A column takes the first of boolean, bigint, double, timestamp for which
    every present value converts; otherwise it stays text.  Inference is one
    aggregate job over the file.
    """
    raw = _read_text(spark, path)
    checks = []
    for c in raw.columns:
        text = null_if_missing(F.col(c))
        for name, dtype in _CANDIDATES:
            if name == "boolean":
                ok = text.isNull() | text.isin("True", "False", "true", "false", "TRUE", "FALSE")
            else:
                ok = text.isNull() | text.try_cast(dtype).isNotNull()
            checks.append(F.bool_and(ok).alias(f"{c}\u0000{name}"))
    verdict = raw.agg(*checks).first().asDict() if checks else {}
    cols = []
    for c in raw.columns:
        chosen = next((d for n, d in _CANDIDATES if verdict.get(f"{c}\u0000{n}")), StringType())
        cols.append(_typed(c, chosen))
    return raw.select(*cols)


def csv_to_parquet(spark: SparkSession, path: str, table: str, out: str) -> None:
    """Convert a metadata CSV file to Parquet once, so later scans split and prune."""
    read_metadata_csv(spark, path, table).write.mode("errorifexists").parquet(out)


def import_metadata(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, DataFrame]:
    """Load ``<table>.csv`` of every metadata table from ``folder`` and write it as a table.

    Each may be one file or a folder of files, which are read in parallel.  Text keeps its
    white space, quotes and line breaks; only missing tokens become null.
    """
    base = output_dir(spark, "import_metadata", out)
    return {table: spark.read.schema(schema).parquet(
        write_table(read_metadata_csv(spark, f"{folder.rstrip('/')}/{table}.csv", table), f"{base}/{table}.parquet"))
        for table, schema in RAW_SCHEMAS.items()}
