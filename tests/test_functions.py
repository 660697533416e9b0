"""Column expressions on small rows, including malformed ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackmine.functions.lists import decode_list, nonempty_list_flag
from stackmine.functions.missing import MISSING_TOKENS, is_missing
from stackmine.functions.paths import ancestor_dirs, extension, is_vendored, parent_dir
from stackmine.functions.times import parse_utc_time, quarter_start
from stackmine.operators.aggregates import histogram


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("text,items", [
    ("[]", []), ("[ ]", []), ("['a', 'b']", ["a", "b"]), ('["a", \'b\']', ["a", "b"]),
    ("['BSD \"New\" License']", ['BSD "New" License']), ("['a, b']", ["a, b"]),
    ("[ 'x' ,'y' ]", ["x", "y"]), ("['a'", None), ("a, b", None), ("['a' 'b']", None),
    ("None", None), (None, None), ("['']", [""]),
])
def test_decode_list(spark, text, items):
    assert one(spark, decode_list, text) == items


@pytest.mark.parametrize("text,flag", [("[]", False), ("[ ]", True), (None, False),
                                       ("junk", True), ("['a']", True)])
def test_nonempty_list_flag(spark, text, flag):
    assert one(spark, nonempty_list_flag, text) is flag


def test_missing_tokens_are_exact(spark):
    rows = [(t,) for t in MISSING_TOKENS] + [(" NA",), ("na",), ("value",), (None,)]
    got = [r.m for r in spark.createDataFrame(rows, "v string").select(
        is_missing("v").alias("m")).collect()]
    assert got == [True] * len(MISSING_TOKENS) + [False, False, False, True]


@pytest.mark.parametrize("text,iso", [
    ("2019-05-03T12:34:56Z", "2019-05-03T12:34:56"), ("2019-05-03 12:34:56", "2019-05-03T12:34:56"),
    ("2019-05-03T12:34:56+00:00", "2019-05-03T12:34:56"), ("2019-02-30T00:00:00Z", None),
    ("2019-05-03", None), ("not a date", None), ("2019-05-03T12:34:56+01:00", None), (None, None),
])
def test_parse_utc_time(spark, text, iso):
    out = spark.createDataFrame([(text,)], "v string").select(
        F.date_format(parse_utc_time("v"), "yyyy-MM-dd'T'HH:mm:ss").alias("o")).first().o
    assert out == iso


def test_quarter_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.createDataFrame([("2020-03-31T23:30:00Z",)], "v string").select(
            quarter_start(parse_utc_time("v")).alias("q")).first().q
        assert got.isoformat() == "2020-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("path,ext", [("a/b.TS", "ts"), ("a/.gitignore", None), ("Makefile", None),
                                      ("a/.eslintrc.json", "json"), ("a.b/c", None), ("x.", "")])
def test_extension(spark, path, ext):
    assert one(spark, extension, path) == ext


def test_paths(spark):
    assert one(spark, ancestor_dirs, "a/b/c.ts") == ["", "a", "a/b"]
    assert one(spark, ancestor_dirs, "c.ts") == [""]
    assert one(spark, parent_dir, "a/b/c.ts") == "a/b"
    assert one(spark, parent_dir, "c.ts") == ""
    assert one(spark, is_vendored, "x/node_modules/y.js") is True
    assert one(spark, is_vendored, "x/node_modules_old/y.js") is False
    assert one(spark, is_vendored, ".git/config") is True


@pytest.mark.parametrize("seed", range(6))
def test_histogram_matches_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    n_bins = int(rng.integers(1, 60))
    kind = seed % 3
    x = (rng.normal(size=300) if kind == 0 else
         rng.integers(0, 9, 300).astype(float) if kind == 1 else np.round(rng.exponential(3, 300), 1))
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    got = [r.n for r in histogram(spark, df, "x", n_bins).orderBy("bin").collect()]
    want, _ = np.histogram(x, bins=n_bins)
    assert got == list(want)


@pytest.mark.parametrize("seed", range(4))
def test_bracketed_quantile_is_exact(spark, seed):
    from stackmine.operators.aggregates import exact_quantile_value
    rng = np.random.default_rng(seed)
    x = (rng.integers(0, 5000, 3000) if seed % 2 else np.round(rng.exponential(50, 3000), 2))
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    for q in (0.0, 0.5, 0.9, 0.99, 1.0):
        assert exact_quantile_value(df, "x", q, accuracy=100) == pytest.approx(
            float(np.quantile(x, q)), rel=1e-12)


def test_folder_and_ancestors(spark):
    from stackmine.functions.paths import folder_and_ancestors
    assert one(spark, folder_and_ancestors, "a/b") == ["", "a", "a/b"]
    assert one(spark, folder_and_ancestors, "") == [""]


def test_long_lists_decode_and_trailing_newlines_do_not(spark):
    # Made-up list and time text, with a newline that a crawl never writes.
    long = "[" + ", ".join(["'a'"] * 50_000) + "]"
    df = spark.createDataFrame([(long, "2019-05-03T12:34:56Z"), ("['a']\n", "2019-05-03T12:34:56Z\n")], "l string, t string")
    rows = df.select(F.size(decode_list("l")).alias("n"), parse_utc_time("t").alias("t")).collect()
    assert rows[0].n == 50_000 and rows[0].t is not None
    assert rows[1].n in (None, -1) and rows[1].t is None
