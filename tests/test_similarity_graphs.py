"""Neighbours, clusters, near duplicates and components checked against NumPy and
plain-Python references on the test tables and on planted data."""

from __future__ import annotations

import inspect
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackmine.operators import cells
from stackmine.operators.cells import cell_neighbours
from stackmine.plans import graphs
from stackmine.sources.tables import read_table
from tests.conftest import data_dir


def exact_top5(keys, mat):
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    s = unit @ unit.T
    np.fill_diagonal(s, -np.inf)
    order = np.lexsort((keys[None, :].repeat(len(keys), 0), -s), axis=1)
    return {keys[i]: [keys[j] for j in order[i, :5]] for i in range(len(keys))}


def test_identical_vectors_are_neighbours_of_each_other(spark):
    rng = np.random.default_rng(4)
    hot, others = rng.normal(size=8), rng.normal(size=(60, 8))
    rows = [(f"h{i:03}", hot.tolist()) for i in range(700)] + [(f"o{i:02}", v.tolist()) for i, v in enumerate(others)]
    rows += [("near", (hot + 1e-3).tolist())]
    got = {}
    for r in cell_neighbours(spark.createDataFrame(rows, "name string, vector array<double>"), "name", k=3).collect():
        got.setdefault(r.name, []).append((r.neighbour, round(r.similarity, 9)))
    assert set(got) == {name for name, _ in rows} and {len(n) for n in got.values()} == {3}
    assert sorted(got["h500"]) == [("h000", 1.0), ("h001", 1.0), ("h002", 1.0)]
    assert sorted(n for n, _ in got["h001"]) == ["h000", "h002", "h003"]
    assert sorted(n for n, _ in got["near"]) == ["h000", "h001", "h002"]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_neighbours_of_very_few_vectors(spark, count):
    rows = [(i, [1.0, float(i)]) for i in range(count)]
    found = cell_neighbours(spark.createDataFrame(rows, "id long, vector array<float>"), "id").collect()
    assert [(r.id, r.neighbour) for r in sorted(found)] == ([(0, 1), (1, 0)] if count == 2 else [])


def test_crowded_cells_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(cells, "DATABASE_BLOCK", 16)
    monkeypatch.setattr(cells, "QUERY_BLOCK", 32)
    vectors = np.random.default_rng(5).normal(size=(400, 6))
    keys = np.array([f"{i:03}" for i in range(400)], dtype=object)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in zip(keys, vectors)], "id string, vector array<double>")
    want, hits = exact_top5(keys, vectors), 0
    for r in cell_neighbours(table, "id").collect():
        hits += r.neighbour in want[r.id]
    assert hits >= 0.9 * 5 * 400


def test_components_match_union_find(spark):
    edges = read_table(spark, data_dir("sf0.01"), "dependency_edges")
    rows = edges.select("program", "src", "dst").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find((r.program, r.src)), find((r.program, r.dst))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {}
    for group in members.values():
        label = min(n[1].encode() for n in group).decode()
        for n in group:
            want[n] = (label, len(group))
    got = {(r.program, r.node): (r.component, r.component_size)
           for r in graphs.graph_components(spark, edges).collect()}
    assert got == want


def test_chain_converges(spark):
    edges = spark.createDataFrame(
        [("p", f"n{i:03d}", f"n{i + 1:03d}", "t", "t", "ref") for i in range(60)],
        "program string, src string, dst string, src_type string, dst_type string, kind string")
    got = graphs.graph_components(spark, edges).collect()
    assert len(got) == 61 and {r.component for r in got} == {"n000"}


@pytest.mark.parametrize("job", [
    "two_hop_motifs",
    "recurring_architectures",
    "graph_structure_by_solution",
    "graph_components",
    "production_fingerprint",
    "cross_solution_motifs",
])
def test_graph_tables_are_dealt_by_program(spark, job):
    edges = spark.createDataFrame([(f"p{i % 3}", f"a{i}", f"a{i + 3}", "vm", "disk", "ref") for i in range(12)],
                                  "program string, src string, dst string, src_type string, dst_type string, kind string")
    programs = spark.createDataFrame([("p0", "CDKTF", "go", "[]"), ("p1", "Pulumi", "go", "['a.go']")],
                                     "ID string, solution string, language string, testing string")
    given = {"spark": spark, "edges": edges, "programs": programs}
    build = getattr(graphs, job)
    found = build(*[given[name] for name in inspect.signature(build).parameters])
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[(program|graph)", plan)


def test_probing_many_cells_takes_little_memory():
    rng = np.random.default_rng(2)
    index = cells.Cells(cells.unit(rng.standard_normal((2_048, 16)).astype(np.float32)), 8)
    vectors = rng.standard_normal((10_000, 16)).astype(np.float32)
    tracemalloc.start()
    near = index.nearest(vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert near.shape == (10_000, 8) and (near[:, 0] == (vectors @ index.centres.T).argmax(axis=1)).mean() > 0.999
    assert peak < 100e6, peak
