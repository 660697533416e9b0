"""Merkle manifest of a document table: digests that prove which rows a dataset holds.

Every row is a leaf.  The leaves of one source form a tree, and the roots of all sources form
one more tree, whose root names the whole table.  Whoever knows that root can check a single
row with the row's proof, the digests of its siblings on every level.

A level grows by a self-join.  The node in slot zero of each run of siblings computes the places
of the others (place XOR 1 for pairs, place plus slot offset for longer runs), fetches their
digests by an equi-join and emits the parent.  Keys are (tree, place), which are unique, so a
source that holds most rows spreads over all tasks.  Proofs are then handed down from the roots,
once per run, never per pair of siblings.

A null source is a tree of its own and comes first.  Null fields have a digest of their own.
Rows without an id come first in their tree, and rows with equal ids follow the order of their
digests, so repeated rows give repeated leaves.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackmine.llm.components import written
from stackmine.llm.texts import in_fold
from stackmine.session import run_dir
from stackmine.sources.tables import read_table

FAN_OUT = 16
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(text: Column) -> Column:
    """SHA-256 of a text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def text_of(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def joined(digests: Column) -> Column:
    """An array of digests as one binary value."""
    return F.aggregate(digests, F.lit(b""), lambda before, one: F.concat(before, one))


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Adds each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are range-partitioned and numbered within their partition; the rows of a tree in
    earlier partitions are counted once per partition, so no tree has to fit into one task.
    """
    ordered = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                      .withColumn("_at", F.monotonically_increasing_id())
                      .withColumn("_part", F.shiftright("_at", 33)), path)
    tree = Window.partitionBy("tree")
    parts = ordered.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    starts = parts.select("tree", "_part", F.sum("_rows").over(tree).alias("size"), (
        F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return (ordered.join(starts, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def grow(nodes: DataFrame, fan_out: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """Every level's runs of siblings, and the root of each tree.

    ``nodes`` are the leaves (tree, place, size, digest).  A run is one row (tree, place and size
    on the level above, members).  Roots are (tree, height, digest).
    """
    def root(height: int) -> DataFrame:
        return nodes.where("size = 1").select("tree", F.lit(height).alias("height"), "digest")

    runs, roots = [], root(0)
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        shift = F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("shift")
        place, shifted = F.col("place"), F.col("shift")
        sibling = place.bitwiseXOR(shifted) if fan_out == 2 else place + shifted
        asked = nodes.where((F.col("size") > 1) & (place % fan_out == 0)).select("tree", "place", "size", shift)
        met = asked.withColumn("sibling", sibling).join(
            nodes.select("tree", place.alias("sibling"), "digest"), ["tree", "sibling"])
        runs.append(written(
            met.groupBy("tree", "place", "size").agg(F.sort_array(F.collect_list(F.struct("sibling", "digest"))).alias("run"))
            .select("tree", F.floor(place / fan_out).alias("place"), F.ceil(F.col("size") / fan_out).alias("size"),
                    F.col("run.digest").alias("members")), f"{path}/{len(runs)}"))
        nodes = runs[-1].select("tree", "place", "size", digest(text_of(joined(F.col("members")))).alias("digest"))
        roots, size = roots.union(root(len(runs))), -(-size // fan_out)
    return runs, roots


def step(members: Column, slot: Column) -> Column:
    """The siblings before and after one slot of a run."""
    return F.struct(joined(F.slice(members, F.lit(1), slot)).alias("before"),
                    joined(F.slice(members, slot + 2, F.size(members))).alias("after"))


def proofs(leaves: DataFrame, runs: list[DataFrame], roots: DataFrame, fan_out: int) -> DataFrame:
    """Adds to each leaf its ``proof``, from its own siblings up, and what its root carries.

    ``roots`` hold (tree, height, proof) and more columns; their proof is what lies above them.
    """
    carried = [c for c in roots.columns if c not in ("tree", "height", "proof")]
    known = roots.where("height = 0").select("tree", F.lit(0).cast("long").alias("place"), "proof", *carried,
                                             F.lit(None).cast("array<binary>").alias("members"))
    above = None
    for height in range(len(runs), 0, -1):
        tops = roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "proof", *carried)
        nodes = above.union(tops) if above else tops
        level = runs[height - 1].select("tree", "place", "members").join(nodes, ["tree", "place"])
        above = level.select("*", F.posexplode("members").alias("slot", "_")).select(
            "tree", (F.col("place") * fan_out + F.col("slot")).alias("place"),
            F.concat(F.array(step(F.col("members"), F.col("slot"))), "proof").alias("proof"), *carried)
    if runs:
        known = known.unionByName(level)
    slot = (F.col("leaf_place") % fan_out).cast("int")
    own = F.when(F.col("members").isNull(), F.col("proof")).otherwise(
        F.concat(F.array(step(F.col("members"), slot)), "proof"))
    return (leaves.withColumnRenamed("place", "leaf_place").withColumn("place", F.floor(F.col("leaf_place") / fan_out))
            .join(known, ["tree", "place"]).withColumn("proof", own).drop("members", "place", "leaf_place", "size"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to, as text."""
    return F.aggregate(proof, text_of(leaf), lambda own, s: F.sha2(F.concat(text_of(s["before"]), own, text_of(s["after"])), 256))


def merkle_manifest(leaves: DataFrame, order: list[str], path: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Adds ``subroot``, ``root`` (digests) and ``proof`` to rows with a ``source`` and a ``digest``.

    The leaves of a source follow the columns ``order`` and then their digests; more columns are
    kept.  Intermediate tables go below ``path``, a new folder that all executors share.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    placed = written(numbered(leaves.withColumn("tree", tree).drop("source"), [*order, "digest"], f"{path}/order"), f"{path}/leaves")
    runs, subroots = grow(placed.select("tree", "place", "size", "digest"), fan_out, f"{path}/sources")
    sources = written(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "height", "digest"),
                               ["name"], f"{path}/source_order"), f"{path}/subroots")
    top_runs, tops = grow(sources.select("tree", "place", "size", "digest"), fan_out, f"{path}/top")
    nothing_above = F.array().cast("array<struct<before: binary, after: binary>>")
    tops = tops.select("tree", "height", F.col("digest").alias("root"), nothing_above.alias("proof"))
    named = proofs(sources.withColumnRenamed("height", "tree_height"), top_runs, tops, fan_out)
    roots = written(named.select(F.col("name").alias("tree"), F.col("tree_height").alias("height"),
                                 F.col("digest").alias("subroot"), "root", "proof"), f"{path}/roots")
    return proofs(placed, runs, roots, fan_out).drop("tree")


def merkle_manifest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Manifest of all documents, and a drill: a fifth of them come back with their text in lower
    case, and each presented row is checked against the root by its proof."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(in_fold(F.col("doc_id"), 5, 0), leaf_digest(*fields, F.translate("text", CAPITALS, CAPITALS.lower())))
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, F.col("text")).alias("digest"), altered.alias("altered"))
    manifest = merkle_manifest(leaves, ["doc_id"], out or run_dir(spark, "merkle_manifest"))
    siblings = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    return manifest.select(
        "doc_id", text_of(F.col("digest")).alias("leaf"), text_of(F.col("subroot")).alias("subroot"),
        text_of(F.col("root")).alias("root"), F.sha2(text_of(joined(siblings)), 256).alias("proof_sha256"),
        fold(F.coalesce("altered", "digest"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
