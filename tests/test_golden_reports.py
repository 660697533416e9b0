"""The exploration reports on a small hand-written corpus, read from CSV text.

The rows carry the awkward cases: a quoted multi-line description with doubled
quotes, NA-style tokens, a missing solution, a missing language, ``[ ]`` as
testing text, an unparsable date and a missing fork count.
"""

from __future__ import annotations

import os

import pytest

from stackmine.plans import profile, reports
from stackmine.sources.csv import read_csv_inferred, read_metadata_csv

PROGRAMS_CSV = '''ID,repository,directory,solution,language,name,description,runtime,testing,tests
1/a/cdk.json,1,1/a,AWS CDK,typescript,a,"two
lines, ""quoted""",node,"['awscdk', 'awscdk_assert']",[]
1/b/cdk.json,1,1/b,AWS CDK,typescript,b,,node,[],[]
1/c/cdk.json,1,1/c,AWS CDK,python,c,NA,python,,[]
2/Pulumi.yaml,2,2,Pulumi,typescript,d,site,nodejs,[],[]
2/x/Pulumi.yml,2,2/x,Pulumi,go,e,None,go,['pulumi_unit'],[]
3/cdktf.json,3,3,CDKTF,,f,network,node,[ ],[]
4/cdk.json,4,4,AWS CDK,python,g,,python,[],[]
5/other,5,5,,go,h,,go,[],[]
'''

REPOSITORIES_CSV = '''ID,url,downloaded,name,description,licenses,redistributable,created,updated,pushed,fork,forks,archive,programs
1,u1,True,r1,,[],False,2020-03-31T23:59:59Z,2021-01-01T00:00:00Z,2021-01-01T00:00:00Z,False,0,False,[]
2,u2,True,r2,,[],False,2020-04-01T00:00:00Z,2021-01-01T00:00:00Z,2021-01-01T00:00:00Z,False,0,False,[]
3,u3,True,r3,,[],False,2020-06-30T12:00:00Z,2021-01-01T00:00:00Z,2021-01-01T00:00:00Z,False,1,False,[]
4,u4,True,r4,,[],False,not a date,2021-01-01T00:00:00Z,2021-01-01T00:00:00Z,False,3,False,[]
5,u5,True,r5,,[],False,2021-01-01T00:00:00Z,2021-01-01T00:00:00Z,2021-01-01T00:00:00Z,False,100,False,[]
6,u6,True,r6,,[],False,,2021-01-01T00:00:00Z,2021-01-01T00:00:00Z,False,,False,[]
'''


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("csv")
    (d / "programs.csv").write_text(PROGRAMS_CSV)
    (d / "repositories.csv").write_text(REPOSITORIES_CSV)
    return {"programs": read_metadata_csv(spark, str(d / "programs.csv"), "programs"),
            "repositories": read_metadata_csv(spark, str(d / "repositories.csv"), "repositories"),
            "dir": str(d)}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_multiline_csv_reads_eight_programs(tables):
    p = tables["programs"]
    assert p.count() == 8
    assert p.where("ID = '1/a/cdk.json'").first()["description"] == 'two\nlines, "quoted"'


def test_missing_values(tables):
    got = {(r.table_name, r.column_name): r.n_missing
           for r in profile.missing_values({"programs": tables["programs"],
                                            "repositories": tables["repositories"]}).collect()}
    assert got[("programs", "solution")] == 1
    assert got[("programs", "language")] == 1
    assert got[("programs", "description")] == 5
    assert got[("programs", "testing")] == 1
    assert got[("repositories", "created")] == 1
    assert got[("repositories", "forks")] == 1
    assert got[("programs", "ID")] == 0


def test_programs_by_solution(tables):
    got = rows(reports.programs_by_solution(tables["programs"]), "solution", "n", "pct")
    assert got == [("AWS CDK", 4, 50.0), ("CDKTF", 1, 12.5), ("Pulumi", 2, 25.0)]


def test_language_by_solution_fills_zeros(tables):
    got = rows(reports.language_by_solution(tables["programs"]), "language", "solution", "n",
               "language_total")
    assert got == [("go", "AWS CDK", 0, 1), ("go", "Pulumi", 1, 1),
                   ("python", "AWS CDK", 2, 2), ("python", "Pulumi", 0, 2),
                   ("typescript", "AWS CDK", 2, 3), ("typescript", "Pulumi", 1, 3)]


def test_testing_adoption_counts_bracket_space_as_tested(tables):
    got = rows(reports.testing_adoption(tables["programs"]), "solution", "tested", "total",
               "pct_tested")
    assert got == [("AWS CDK", 1, 4, 25.0), ("CDKTF", 1, 1, 100.0), ("Pulumi", 1, 2, 50.0)]


def test_fork_histogram_and_summary(spark, tables):
    h = {r.bin: r for r in reports.fork_histogram(spark, tables["repositories"]).collect()}
    assert len(h) == 50
    assert h[0].lo == 0.0 and h[49].hi == pytest.approx(96.12)
    assert (h[0].n, h[1].n, h[49].n) == (3, 1, 1)
    assert sum(r.n for r in h.values()) == 5
    s = reports.fork_summary(tables["repositories"]).first()
    assert (s.median, s.n_zero, s.n_rows) == (1.0, 2, 6)
    assert s.mean == pytest.approx(20.8) and s.pct_zero == pytest.approx(100 / 3)


def test_creation_trend(tables):
    got = rows(reports.creation_trend(tables["repositories"]), "quarter", "n")
    assert got == [("2020Q1", 1), ("2020Q2", 2), ("2021Q1", 1)]


def test_programs_per_repository(spark, tables):
    s = reports.programs_per_repository_summary(tables["programs"]).first()
    assert (s.median, s.max, s.n_single) == (1.0, 3, 3)
    assert s.mean == pytest.approx(1.6) and s.pct_single == pytest.approx(60.0)
    h = {r.bin: r.n for r in reports.programs_per_repository_histogram(
        spark, tables["programs"]).collect()}
    assert (h[0], h[10], h[19]) == (3, 1, 1) and sum(h.values()) == 5


def test_crosstab_density(tables):
    d = reports.solution_language_density(tables["programs"]).first()
    assert (d.nonzero_cells, d.total_cells) == (4, 6)


def test_half_even_rounding(spark):
    # 1 tested out of 16 is 6.25%, which rounds half to even to 6.2.
    df = spark.createDataFrame([("S", "[]")] * 15 + [("S", "['x']")], "solution string, testing string")
    assert reports.testing_adoption(df).first().pct_tested == 6.2


def test_constant_column_histogram_spans_half_unit(spark):
    df = spark.createDataFrame([(7,), (7,), (None,)], "forks bigint")
    h = reports.fork_histogram(spark, df).collect()
    assert h[0].lo == 6.5 and h[-1].hi == 7.5 and sum(r.n for r in h) == 2


def test_empty_input(spark):
    df = spark.createDataFrame([], "forks bigint")
    s = reports.fork_summary(df).first()
    assert s.n_rows == 0 and s.median is None and s.pct_zero is None


def test_inferred_csv_types(spark, tables):
    df = read_csv_inferred(spark, os.path.join(tables["dir"], "repositories.csv"))
    types = dict(df.dtypes)
    assert types["ID"] == "bigint" and types["forks"] == "bigint" and types["fork"] == "boolean"
    assert types["url"] == "string"


def test_wide_matrix(spark, tables):
    from stackmine.operators.matrix import pair_counts, to_wide
    p = tables["programs"].where("solution IS NOT NULL AND language IS NOT NULL")
    wide = to_wide(pair_counts(p, "language", "solution"), "language", "solution")
    assert wide.columns == ["language", "AWS CDK", "Pulumi"]
    got = {r.language: tuple(r)[1:] for r in wide.collect()}
    assert got == {"typescript": (2, 1), "python": (2, 0), "go": (0, 1)}
