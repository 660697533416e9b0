"""The Merkle manifest against a recursive one in plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from stackmine.llm import merkle_manifest as mm

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place long, digest binary"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes, fan_out):
    """The root, and each leaf's proof as (before, after) per level."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), fan_out):
            run = nodes[at:at + fan_out]
            for slot in range(len(run)):
                for i in groups[at + slot]:
                    proofs[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            parents.append(h(*run))
            merged.append(sum(groups[at:at + fan_out], []))
        nodes, groups = parents, merged
    return nodes[0], proofs


def by_hand(rows, fan_out=16):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r[0], r[3], r[2], r[4], r[1]) for r in sorted(rows) if r[3] == s] for s in sources}
    grown = {s: tree(leaves[s], fan_out) for s in sources}
    root, above = tree([grown[s][0] for s in sources], fan_out)
    found = {}
    for s, top in zip(sources, above):
        for r, own, proof in zip((r for r in sorted(rows) if r[3] == s), leaves[s], grown[s][1]):
            proof = proof + top
            changed = own
            if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[1] is not None:
                changed = leaf(r[0], r[3], r[2], r[4], "".join(c.lower() if c.isascii() else c for c in r[1]))
            for before, after in proof:
                changed = h(before, changed, after)
            found[r[0]] = (own, grown[s][0], root, h(*[b + a for b, a in proof]), changed, changed == root)
    return found


@pytest.mark.parametrize("rows", [
    [(i, ["Some Text", "lower", "", None, "É Ü x"][i % 5], None if i % 7 == 0 else "en", [None, "", "b", "ä", "B"][i % 9 % 5], i)
     for i in range(700)],
    [(i * 3, f"Text {i}", "en", "one", None) for i in range(17)],
    [(5, "Only", None, None, 4)],
    [(i, "X", "en", f"s{i}", 1) for i in range(40)]])
def test_manifest_equals_one_by_hand(spark, scratch, rows):
    docs = spark.createDataFrame([(*r, "clash", 1, b"x") for r in rows], SCHEMA)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    found = mm.merkle_manifest_job(spark, scratch, os.path.join(scratch, "out"))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == by_hand(rows)


def test_pairs_repeated_rows_and_empty_tables(spark, scratch):
    rows = [("a", i // 2) for i in range(9)] + [("b", None)] * 3
    leaves = spark.createDataFrame(rows, "source string, id int").withColumn("digest", mm.leaf_digest(mm.F.col("id")))
    found = mm.merkle_manifest(leaves, ["id"], os.path.join(scratch, "m"), fan_out=2).withColumn(
        "folded", mm.fold(mm.F.col("digest"), mm.F.col("proof"))).collect()
    roots = {bytes(r.root).hex() for r in found}
    assert len(found) == 12 and {r.folded for r in found} == roots and len(roots) == 1
    assert sorted(len(r.proof) for r in found) == [3] * 3 + [5] * 9
    assert mm.merkle_manifest(leaves.limit(0), ["id"], os.path.join(scratch, "e")).count() == 0
