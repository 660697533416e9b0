"""Inventories, rankings and fingerprints on small tables with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from stackmine.functions.search import shared_stems, words_in
from stackmine.operators.ranks import ranking_quality
from stackmine.plans import changes, curation, graphs


def test_inventory_follows_additions_and_removals(spark):
    rows = [(1, "p", datetime(2020, 1, 5), "add", "bucket"), (1, "p", datetime(2020, 1, 5), "add", "bucket"),
            (2, "q", datetime(2020, 3, 31, 23, 59), "modify", "bucket"), (3, "p", datetime(2020, 7, 1), "remove", "bucket"),
            (5, "q", datetime(2020, 8, 1), "add", "bucket"), (4, "q", datetime(2020, 8, 1), "remove", "bucket"),
            (6, "p", datetime(2020, 8, 2), "remove", "queue"), (7, "p", datetime(2021, 1, 1), "add", "queue"),
            (8, "p", datetime(2023, 1, 1), "add", None)]
    found = changes.resource_inventory_by_quarter(spark.createDataFrame(
        rows, "change_id long, program string, committed_at timestamp, action string, resource_type string")).collect()
    assert {(r.quarter_start, r.resource_type): r.n_programs for r in found} == {
        (date(2020, 1, 1), "bucket"): 2, (date(2020, 4, 1), "bucket"): 2, (date(2020, 7, 1), "bucket"): 1,
        (date(2020, 10, 1), "bucket"): 1, (date(2021, 1, 1), "bucket"): 1,
        (date(2020, 7, 1), "queue"): 0, (date(2020, 10, 1), "queue"): 0, (date(2021, 1, 1), "queue"): 1}


def test_ranking_quality_equals_a_count_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = [(["a", "b", None][i % 3], bool(rng.random() < 0.3), float(rng.integers(0, 40)) / 7) for i in range(600)]
    rows += [("only marked", True, 1.0), ("tied", True, 2.0), ("tied", False, 2.0)]
    found = ranking_quality(spark.createDataFrame(rows, "g string, m boolean, s double"), "g", "m", "s").collect()
    for r in found:
        up, down = ([s for g, m, s in rows if g == r.g and m == side] for side in (True, False))
        assert (r.n_marked, r.n_other) == (len(up), len(down))
        wins = [1.0 if a > b else 0.5 if a == b else 0.0 for a in up for b in down]
        assert r.auc == (pytest.approx(sum(wins) / len(wins)) if wins else None)
    assert len(found) == 5


def test_fingerprint_of_one_pattern(spark):
    chain = lambda p: [(p, "a", "b", "topic", "function", "ref"), (p, "b", "c", "function", "role", "ref")]
    edges = [e for p in ("t1", "t2", "t3", "u1") for e in chain(p)] + [("u2", "a", "b", "topic", "function", "ref")]
    edges += chain("unknown") + [("loop", "a", "a", "topic", "topic", "ref")]
    programs = [("t1", "['x']"), ("t1", "['x']"), ("t2", "[ ]"), ("t3", "['y']"), ("u1", "[]"), ("u2", None), ("loop", "['x']")]
    found = graphs.production_fingerprint(
        spark.createDataFrame(edges, "program string, src string, dst string, src_type string, dst_type string, kind string"),
        spark.createDataFrame(programs, "ID string, testing string")).collect()
    # Three of three tested programs have it, and one of two untested: 5 * (3 * 1)^2 / (3 * 2 * 4 * 1).
    assert [tuple(r) for r in found] == [("topic", "function", "role", 3, 1, 1.0, 0.5, pytest.approx(45 / 24))]


def test_terms_keep_combining_marks(spark):
    edits = [(1, "f", "a", "Füge Café hinzu, füge!", "a\nb"), (2, "f", "a", "cafe", "abc"), (3, "g", "a", "café", None)]
    found = changes.request_term_effects(spark.createDataFrame(
        edits, "edit_id long, iac_format string, initial_template string, request string, expected_template string")).collect()
    assert {r.term: tuple(r)[2:] for r in found} == {
        "füge": (1, 2.0, 1.0, 0.0), "café": (1, 2.0, 1.0, 0.0), "hinzu": (1, 2.0, 1.0, 0.0), "cafe": (1, 2.0, 1.0, 1.0)}


def test_many_words_are_found_like_one_by_one(spark):
    rng = np.random.default_rng(2)
    words = sorted({"".join(rng.choice(list("abc. ("), rng.integers(1, 9))) for _ in range(150)} | {"é(", "abc", "abcabc"})
    texts = ["".join(rng.choice(list("abc. (é"), rng.integers(0, 60))) for _ in range(200)] + [None, ""]
    assert sorted(w for group in shared_stems(words).values() for w in group) == words
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in rows.select("t", words_in("t", words).alias("found"), words_in("t", []).alias("none")).collect():
        assert sorted(r.found) == [w for w in words if w in (r.t or "")] and r.none == []


def test_missing_runtimes_have_no_name(spark):
    rows = [("Pulumi", r) for r in ("NA", "None", None, "  ", "NodeJS ")] + [("AWS CDK", r) for r in ("nan", "Python app.py")]
    found = curation.runtime_counts(spark.createDataFrame(rows, "solution string, runtime string")).collect()
    assert {tuple(r) for r in found} == {("Pulumi", None, 4), ("Pulumi", "nodejs", 1), ("AWS CDK", None, 1), ("AWS CDK", "python", 1)}
