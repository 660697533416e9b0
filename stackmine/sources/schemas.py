"""Declared schemas of the three metadata tables, as their CSV files hold them."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


REPOSITORIES = _schema(
    ("ID", LongType()), ("url", StringType()), ("downloaded", BooleanType()),
    ("name", StringType()), ("description", StringType()), ("licenses", StringType()),
    ("redistributable", BooleanType()), ("created", StringType()), ("updated", StringType()),
    ("pushed", StringType()), ("fork", BooleanType()), ("forks", LongType()),
    ("archive", BooleanType()), ("programs", StringType()),
)

PROGRAMS = _schema(
    ("ID", StringType()), ("repository", LongType()), ("directory", StringType()),
    ("solution", StringType()), ("language", StringType()), ("name", StringType()),
    ("description", StringType()), ("runtime", StringType()), ("testing", StringType()),
    ("tests", StringType()),
)

TESTING_FILES = _schema(
    ("file", StringType()), ("language", StringType()), ("techniques", StringType()),
    ("keywords", StringType()), ("program", StringType()),
)

RAW_SCHEMAS = {
    "repositories": REPOSITORIES,
    "programs": PROGRAMS,
    "testing_files": TESTING_FILES,
}

# Documented value domains (exact, case-sensitive).
SOLUTIONS = ("AWS CDK", "CDKTF", "Pulumi")
PROGRAM_LANGUAGES = ("csharp", "go", "haskell", "java", "javascript", "python",
                     "typescript", "yaml")
TEST_LANGUAGES = ("csharp", "go", "java", "javascript", "python", "typescript")
