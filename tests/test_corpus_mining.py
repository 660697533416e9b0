"""File assignment and basket mining on hand-made rows, and MLlib miners checked
against brute-force enumeration on the test tables."""

from __future__ import annotations

import itertools
import math
from datetime import datetime

import pytest

from stackmine.operators.files import assign_files, latest_files
from stackmine.plans import changes, mining
from stackmine.sources.tables import read_table
from tests.conftest import data_dir

FILES = "repository bigint, path string, content string, crawled_at timestamp_ntz"
PROGS = "ID string, repository bigint, directory string, solution string, language string, testing string"


def t(day):
    return datetime(2022, 8, day)


@pytest.fixture()
def corpus(spark):
    files = spark.createDataFrame([
        (1, "cdk.json", "{}", t(1)),
        (1, "lib/stack.ts", "new s3.Bucket(this)", t(1)),
        (1, "lib/stack.ts", "new s3.Bucket(this); new sqs.Queue(this)", t(3)),   # re-crawl
        (1, "lib/stack.ts", "new s3.Bucket(this); new sqs.Queue(this)", t(3)),   # exact repeat
        (1, "svc/api/cdk.json", "{}", t(1)),
        (1, "svc/api/app.ts", "lambda.Function(", t(1)),
        (1, "svc/apix/app.ts", "x", t(1)),                                      # not under svc/api
        (1, "svc/api/node_modules/p/i.js", "s3.Bucket(", t(1)),                 # vendored
        (2, "deep/a/b/Pulumi.yaml", "name: x", t(1)),
        (2, "deep/a/b/index.ts", "aws.s3.Bucket(", t(1)),
        (2, "README.md", "no program here", t(1)),
        (3, "main.py", "nothing", t(1)),                                         # no program
    ], FILES)
    programs = spark.createDataFrame([
        ("1/cdk.json", 1, "1", "AWS CDK", "typescript", "[]"),
        ("1/svc/api/cdk.json", 1, "1/svc/api", "AWS CDK", "typescript", "['awscdk']"),
        ("1/svc/api/cdk.json", 1, "1/svc/api", "AWS CDK", "typescript", "['awscdk']"),  # copy
        ("2/deep/a/b/Pulumi.yaml", 2, "2/deep/a/b", "Pulumi", "typescript", None),
    ], PROGS)
    aliases = spark.createDataFrame([
        ("AWS CDK", "typescript", "s3.Bucket(", "object_storage", "aws"),
        ("AWS CDK", "typescript", "sqs.Queue(", "queue", "aws"),
        ("AWS CDK", "typescript", "lambda.Function(", "function", "aws"),
        ("Pulumi", "typescript", "aws.s3.Bucket(", "object_storage", "aws"),
    ], "solution string, language string, raw_type string, resource_type string, provider string")
    return files, programs, aliases


def test_latest_version_wins(corpus):
    files, _, _ = corpus
    latest = {(r.repository, r.path): r.content for r in latest_files(files).collect()}
    assert latest[(1, "lib/stack.ts")].endswith("sqs.Queue(this)")
    assert len(latest) == 10


def test_assignment_longest_folder_prefix(corpus):
    files, programs, _ = corpus
    got = {(r.repository, r.path): r.program for r in assign_files(files, programs).collect()}
    assert got[(1, "lib/stack.ts")] == "1/cdk.json"
    assert got[(1, "svc/api/app.ts")] == "1/svc/api/cdk.json"
    assert got[(1, "svc/apix/app.ts")] == "1/cdk.json"
    assert got[(2, "deep/a/b/index.ts")] == "2/deep/a/b/Pulumi.yaml"
    assert (1, "svc/api/node_modules/p/i.js") not in got
    assert (2, "README.md") not in got and (3, "main.py") not in got


def test_baskets(corpus):
    files, programs, aliases = corpus
    b = {r.program: (r.basket, r.tested) for r in
         mining.basket_table(files, programs, aliases).collect()}
    assert b["1/cdk.json"] == (["object_storage", "queue"], False)
    assert b["1/svc/api/cdk.json"] == (["function"], True)
    assert b["2/deep/a/b/Pulumi.yaml"] == (["object_storage"], False)


@pytest.fixture(scope="module")
def sf_baskets(spark):
    d = data_dir("sf0.01")
    b = mining.basket_table(read_table(spark, d, "source_files"), read_table(spark, d, "programs"),
                            read_table(spark, d, "resource_aliases")).cache()
    return b, [set(r.basket) for r in b.collect()]


def brute_itemsets(baskets: list[set], min_count: int) -> dict:
    freq, level = {}, [frozenset([i]) for i in sorted(set().union(*baskets))]
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        keep = {s: c for s, c in counts.items() if c >= min_count}
        freq.update(keep)
        items = sorted(set().union(*keep)) if keep else []
        nxt = {a | frozenset([i]) for a in keep for i in items if i not in a}
        level = [s for s in nxt if all(s - {x} in keep for x in s)]
    return freq


def test_frequent_itemsets_match_enumeration(sf_baskets):
    df, baskets = sf_baskets
    min_count = math.ceil(0.02 * len(baskets))
    want = {tuple(sorted(s)): c for s, c in brute_itemsets(baskets, min_count).items()}
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_resource_itemsets(df).collect()}
    assert got == want


def test_association_rules_match_enumeration(sf_baskets):
    df, baskets = sf_baskets
    n = len(baskets)
    freq = brute_itemsets(baskets, math.ceil(0.02 * n))
    want = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for cons in s:
            ante = s - {cons}
            conf = c / freq[ante]
            if conf >= 0.5:
                want[(tuple(sorted(ante)), cons)] = (conf, conf / (freq[frozenset([cons])] / n), c / n)
    got = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support)
           for r in mining.resource_association_rules(df).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_sequence_patterns_match_enumeration(spark):
    d = data_dir("sf0.01")
    ch = read_table(spark, d, "program_changes")
    rows = ch.dropDuplicates(["change_id"]).where("resource_type IS NOT NULL").collect()
    seqs = {}
    for r in sorted(rows, key=lambda r: (r.program, r.committed_at, r.change_id)):
        seqs.setdefault(r.program, []).append(f"{r.action}:{r.resource_type}")
    counts = {}
    for s in seqs.values():
        found = set()
        for k in (1, 2, 3):
            for idx in itertools.combinations(range(len(s)), k):
                found.add(tuple(s[i] for i in idx))
        for p in found:
            counts[p] = counts.get(p, 0) + 1
    min_count = math.ceil(0.05 * len(seqs))
    want = {p: c for p, c in counts.items() if c >= min_count}
    got = {tuple(r.pattern): r.n_sequences for r in changes.sequence_patterns(ch).collect()}
    assert got == want


def test_cooccurrence_skips_rare_types_without_losing_pairs(spark):
    rows = [("p1", ["a", "b", "c"]), ("p2", ["a", "b"]), ("p3", ["a", "b"]), ("p4", ["c"])]
    b = spark.createDataFrame(rows, "program string, basket array<string>")
    got = {(r.type_a, r.type_b): r.n_both for r in mining.resource_cooccurrence(b, 2).collect()}
    assert got == {("a", "b"): 3}
