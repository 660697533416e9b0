"""Published tables, companions and graph designs on small tables worked out by hand or by brute force."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import permutations

import numpy as np

from stackmine.plans import graphs, mining, releases
from stackmine.sources.csv import import_metadata

EDGES = "program string, src string, dst string, src_type string, dst_type string, kind string"
FILES = "repository long, path string, crawled_at timestamp, content string"


def architectures(spark, graphs_by_name, programs=()):
    """Rows of the designs of graphs given as {name: (types by node, edges)}."""
    rows = [(g, a, b, types[a], types[b], "ref") for g, (types, edges) in graphs_by_name.items() for a, b in edges]
    return graphs.recurring_architectures(spark, spark.createDataFrame(rows, EDGES),
                                          spark.createDataFrame(list(programs), "ID string, solution string")).collect()


def same_design(left, right) -> bool:
    """Tries every way to pair the nodes."""
    nodes = [sorted({v for e in g[1] for v in e}) for g in (left, right)]
    if len(nodes[0]) != len(nodes[1]) or len(left[1]) != len(right[1]):
        return False
    return any(all(left[0][a] == right[0][b] for a, b in pair.items()) and {(pair[a], pair[b]) for a, b in left[1]} == right[1]
               for pair in (dict(zip(nodes[0], p)) for p in permutations(nodes[1])))


def test_designs_equal_a_search_of_all_pairings(spark):
    rng, found = np.random.default_rng(4), {}
    for i in range(120):
        size = int(rng.integers(2, 6))
        types = {str(v): [None, "bucket"][int(rng.random() < 0.7)] for v in range(size)}
        edges = {(str(a), str(b)) for a in range(size) for b in range(size) if a != b and rng.random() < 0.35}
        found[f"p{i:03}"] = (types, edges or {("0", "1")})
    expected = {}
    for name, graph in found.items():
        home = next((first for first in expected if same_design(found[first], graph)), name)
        expected[home] = expected.get(home, 0) + 1
    assert {r.architecture: r.n_programs for r in architectures(spark, found)} == expected


def test_designs_that_look_alike_around_every_node_differ(spark):
    ring = lambda *names: {(a, b) for a, b in zip(names, names[1:] + names[:1])}
    both = lambda edges: edges | {(b, a) for a, b in edges}
    types = dict.fromkeys("abcdefgh", "queue")
    cube = both({(a, b) for a in "abcdefgh" for b in "abcdefgh" if ("abcdefgh".index(a) ^ "abcdefgh".index(b)) in (1, 2, 4)})
    found = architectures(spark, {
        "hexagon": (types, ring(*"abcdef")), "hexagon again": (types, ring(*"fbdace")), "triangles": (types, ring(*"abc") | ring(*"def")),
        "cube": (types, cube), "ladder": (types, both(ring(*"abcdefgh") | {("a", "e"), ("b", "f"), ("c", "g"), ("d", "h")})),
        "hub": (types | {"a": "topic"}, {("a", v) for v in "bcdefgh"}), "hub again": (types | {"h": "topic"}, {("h", v) for v in "abcdefg"}),
    }, [("hexagon", "Pulumi"), ("hexagon", "Pulumi"), ("hexagon again", "AWS CDK"), ("cube", "NA")])
    assert {r.architecture: (r.n_nodes, r.n_edges, r.n_programs, r.solutions) for r in found} == {
        "hexagon": (6, 6, 2, ["AWS CDK", "Pulumi"]), "triangles": (6, 6, 1, []), "cube": (8, 24, 1, []),
        "ladder": (8, 24, 1, []), "hub": (8, 7, 2, [])}


def test_no_edges_give_no_architecture(spark):
    assert architectures(spark, {"loop": ({"a": "x"}, {("a", "a")})}) == []


def test_companions_of_tested_programs(spark):
    baskets = [("t1", True, ["a", "b"]), ("t2", True, ["a", "b", "c"]), ("t3", True, ["a"]), ("t4", True, ["c"]),
               ("u1", False, ["a"]), ("u2", False, ["d"]), ("u3", False, []), ("u4", False, ["b", "c"])]
    found = mining.missing_companions(spark.createDataFrame(baskets, "program string, tested boolean, basket array<string>"))
    # b always comes with a; a with b in 2 of 3; c with a or b in 1 of 2; b with c in 1 of 2.
    assert {tuple(r) for r in found.collect()} == {
        ("t1", "c", "b", 0.5, True), ("t3", "b", "a", 2 / 3, True), ("t4", "a", "c", 0.5, True), ("t4", "b", "c", 0.5, True),
        ("u1", "b", "a", 2 / 3, False), ("u4", "a", "b", 1.0, False)}


def test_update_of_a_release(spark):
    old, new = datetime(2022, 8, 31, 23, 59, 59), datetime(2022, 9, 1)
    files = spark.createDataFrame(
        [(1, "cdk.json", old, "{}"), (1, "a.ts", old, "x"), (1, "a.ts", new, "y"), (1, "a.ts", new, "y"), (1, "in/b.ts", old, "b"),
         (1, "in/Pulumi.yaml", new, ""), (1, "node_modules/m.js", new, "m"), (2, "Pulumi.yml", old, "n"), (2, "Pulumi.yml", new, "n")], FILES)
    changes, owned = releases.release_changes(files)
    assert {tuple(r) for r in changes.collect()} == {
        ("1/cdk.json", "changed", 0, 1, 1), ("1/in/Pulumi.yaml", "added", 2, 0, 0), ("2/Pulumi.yml", "unchanged", 0, 0, 0)}
    assert owned.count() == 5


def test_pairs_keep_texts_and_order(spark):
    now = datetime(2022, 8, 1)
    files = [(1, "cdk.json", now, "{}"), (1, "b.ts", now, " b\r\n"), (1, "B.ts", now, "B"), (1, "x.TS", now, "no"), (1, "README.md", now, "unused"),
             (1, "sub/cdk.json", now, "{}"), (1, "sub/main.py", now, ""), (1, "sub/README.md", now, " Build it \n"),
             (1, "blank/a.go", now, "go"), (1, "blank/README.md", now, " \n"), (2, "a.go", now, "closed")]
    programs = [("1/cdk.json", 1, "1", "A site"), ("1/sub/cdk.json", 1, "1/sub", "NA"), ("1/blank/cdk.json", 1, "1/blank", None), ("2/cdk.json", 2, "2", "x")]
    found = releases.intent_code_pairs(
        spark.createDataFrame(files, FILES), spark.createDataFrame([(1, True), (2, False)], "ID long, redistributable boolean"),
        spark.createDataFrame(programs, "ID string, repository long, directory string, description string"))
    assert {tuple(r) for r in found.collect()} == {
        ("1/cdk.json", "A site", "description", "B\n b\r\n", 2), ("1/sub/cdk.json", " Build it \n", "readme", "", 1)}


def test_csv_import_keeps_every_character(spark, scratch):
    texts = [" lead", "trail ", "a\r\nb", "a\rb", "\n", "\\", 'a\\"b', '"', "a,b\\", " NA", "\ttab", "é", "#x", "[ ]"]
    quoted = lambda t: '"' + t.replace('"', '""') + '"'
    lines = [f"id{i},7,{quoted(t)},Pulumi,go,n,{quoted(t)},,[],{quoted(t)}" for i, t in enumerate(texts)] + ['gone,,NA,"None",,,"","nan",[ ],']
    tables = {"programs": ["ID,repository,directory,solution,language,name,description,runtime,testing,tests", *lines, lines[0]],
              "repositories": ["ID,url,downloaded,name,description,licenses,redistributable,created,updated,pushed,fork,forks,archive,programs",
                               "5,u,True,n,,[],False,2020-01-01T00:00:00Z,,,True,3,False,[]"],
              "testing_files": ["file,language,techniques,keywords,program", "f,go,[],[],p"]}
    for name, rows in tables.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(rows) + "\n")
    loaded = import_metadata(spark, scratch, os.path.join(scratch, "out"))
    rows = loaded["programs"].collect()
    assert len(rows) == len(texts) + 2
    assert {r.ID: (r.repository, r.directory, r.description, r.tests) for r in rows} == {
        **{f"id{i}": (7, t, t, t) for i, t in enumerate(texts)}, "gone": (None, None, None, None)}
    assert tuple(loaded["repositories"].first())[:8] == (5, "u", True, "n", None, "[]", False, "2020-01-01T00:00:00Z")
    assert loaded["testing_files"].count() == 1
