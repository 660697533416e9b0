"""Near-duplicate vectors of one label, with 8-bit tile products and exact checks.

Vectors are scaled to length 1 and rounded to signed 8-bit numbers.  What rounding took off
a vector bounds the error of every product with it, so a pair whose rounded cosine lies
further below the threshold than its bound cannot link.  Only the remaining pairs are
recomputed in double precision.  Equal vectors of a label are compared once and counted.

Each label's vectors are dealt into tiles of bounded size, and every pair of tiles is one
group for Spark, so a label that holds most vectors becomes many groups.

Vectors link if their labels are equal and their cosine is at least the threshold.  Null
labels, and vectors that are null, empty, zero or hold a null or non-finite number, link with
nothing.  Vectors of different length do not link.  Repeated rows count as separate vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.llm.components import connected_components, written
from stackmine.session import run_dir
from stackmine.sources.tables import read_table

TILE_ROWS = 2_048


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, and the length of the rounding error of each row."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a cosine of at least ``threshold``."""
    norms = [np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (left, right)]
    (a, a_scale, a_error), (b, b_scale, b_error) = (quantise(x / n[:, None]) for x, n in zip((left, right), norms))
    # Sums of products of 8-bit values are exact in this type.
    exact = np.float32 if left.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
    found = [[], []]
    for start in range(0, len(a), 256):
        part = slice(start, start + 256)
        rough = (a[part].astype(exact) @ b.T.astype(exact)) * a_scale[part, None] * b_scale
        # |xy - x'y'| <= |dx| |y| + |x'| |dy|, where |y| = 1 and |x'| <= 1 + |dx|.
        bound = a_error[part, None] + (1 + a_error[part, None]) * b_error + 1e-6
        i, j = np.nonzero(rough + bound >= threshold)
        for at in range(0, len(i), 65_536):
            u, v = i[at:at + 65_536] + start, j[at:at + 65_536]
            sure = np.einsum("ij,ij->i", left[u], right[v]) / (norms[0][u] * norms[1][v]) >= threshold
            found[0].append(u[sure])
            found[1].append(v[sure])
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in found)


def spanning_edges(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the lowest position it reaches over the pairs."""
    label = np.arange(len(nodes))
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def compare_tiles(threshold: float):
    def compare(rows: pa.Table) -> pa.Table:
        """Links between a pair of tiles: for each vector their number, and one edge."""
        rows = rows.combine_chunks()
        node, copies, tile = (rows[c].to_numpy() for c in ("node", "copies", "tile"))
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        first = np.flatnonzero(tile == tile.min())
        second = np.flatnonzero(tile != tile.min())
        if rows["low"][0].as_py() == rows["high"][0].as_py():
            i, j = linked_pairs(vectors, vectors, threshold)
            i, j = i[i < j], j[i < j]
        elif len(second):
            i, j = linked_pairs(vectors[first], vectors[second], threshold)
            i, j = first[i], second[j]
        else:
            i = j = first[:0]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "links": links[some].astype(np.int64),
                         "edge": node[spanning_edges(node, i, j)][some]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, path: str, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for rows (vec_id, embedding, label).

    Intermediate tables go below ``path``, a new folder that all executors share.
    """
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "node", F.when(sound, F.xxhash64("label", "embedding")))
    classes = written(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), f"{path}/classes")
    group = ("label", F.size("embedding").alias("size"))
    tiles = classes.groupBy(*group).agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    dealt = (classes.select("node", "copies", "embedding", *group).join(tiles, ["label", "size"])
             .withColumn("tile", F.pmod(F.col("node"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    links = written(dealt.select("node", "copies", "embedding", "label", "size", "tile", "low", "high")
                    .groupBy("label", "size", "low", "high")
                    .applyInArrow(compare_tiles(threshold), "node long, links long, edge long"), f"{path}/links")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("edge").alias("b")), f"{path}/components")
    member = (classes.select("node", "copies", "first_id").join(counted, "node", "left").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(lowest, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Link and group the near-duplicates among all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), out or run_dir(spark, "near_duplicate_vectors"))
