"""Nearest neighbours by cosine through an inverted file of cells.

k-means on a sample gives about one cell per square root of the rows, up to ``MAX_CELLS``.
Every vector lies in the cell of its nearest centre and looks for neighbours in several cells
near it.  How many is measured on the sample: as few as give the wanted recall there.

Equal vectors are searched once.  Each such class carries its first few keys, which is all that
any other vector needs of it, so thousands of identical vectors cost as much as one.  Cells with
many rows are split into blocks, so no task has to hold a whole cell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackmine.session import run_dir
from stackmine.sources.sinks import write_table

MAX_CELLS = 2_048
SAMPLE_PER_CELL = 64
DATABASE_BLOCK, QUERY_BLOCK = 4_096, 16_384


@dataclass
class Cells:
    """Cell centres (unit vectors) and the number of cells in which a query looks."""

    centres: np.ndarray
    probes: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The cells that each vector probes, its own first."""
        parts = [self._nearest(vectors[start:start + 1_024]) for start in range(0, len(vectors), 1_024)]
        return np.concatenate(parts) if parts else np.zeros((0, self.probes), int)

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        scores = unit(vectors) @ self.centres.T
        near = np.argpartition(-scores, self.probes - 1, axis=1)[:, :self.probes]
        return np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, 1), axis=1, kind="stable"), 1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, k: int, recall: float, rounds: int = 10, seed: int = 7) -> Cells:
    """Centres by k-means on distinct sample vectors, and the probes that reach ``recall``.

    A centre with too few vectors is given up, so every cell holds more than ``k`` of the
    sample, and a query always finds ``k`` others.
    """
    sample, rng = unit(sample.astype(np.float32)), np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    while True:
        owner = (sample @ centres.T).argmax(axis=1)
        size = np.bincount(owner, minlength=len(centres))
        if rounds > 0:
            order = np.argsort(owner, kind="stable")
            used = np.flatnonzero(size)
            sums = np.add.reduceat(sample[order], np.cumsum(size[used]) - size[used])
            centres, rounds = unit(sums + 1e-12), rounds - 1
        elif len(centres) > 1 and size.min() <= k:
            centres = np.delete(centres, size.argmin(), axis=0)
        else:
            break
    queries = rng.choice(len(sample), min(512, len(sample)), replace=False)
    scores = sample[queries] @ sample.T
    scores[np.arange(len(queries)), queries] = -2
    wanted = owner[np.argpartition(-scores, min(k, len(sample) - 1) - 1, axis=1)[:, :k]] if len(sample) > 1 else owner[:0, None]
    places = np.argsort(np.argsort(-(sample[queries] @ centres.T), axis=1), axis=1)
    reached = np.take_along_axis(places, wanted, 1).ravel() if len(wanted) else np.zeros(1, int)
    return Cells(centres, int(np.quantile(reached, recall, method="higher")) + 1)


def best_of_block(k: int):
    def search(rows: pa.Table) -> pa.Table:
        """The ``k`` classes of a database block most similar to each query of a query block."""
        rows = rows.combine_chunks()
        asks = rows["asks"].to_numpy(zero_copy_only=False)
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
        node = rows["node"].to_numpy()
        queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = [(np.zeros(0, int), np.zeros(0, int))]
        base, count = unit(vectors[others]), min(k + 1, len(others))  # one may be the query itself
        for start in range(0, len(queries) if count else 0, 1_024):
            part = queries[start:start + 1_024]
            near = np.argpartition(-(unit(vectors[part]) @ base.T), count - 1, axis=1)[:, :count]
            found.append((np.repeat(part, count), others[near].ravel()))
        a, b = map(np.concatenate, zip(*found))
        a, b = a[keep := node[a] != node[b]], b[keep]
        scores = np.zeros(len(a))
        for start in range(0, len(a), 65_536):
            x, y = (vectors[i[start:start + 65_536]].astype(np.float64) for i in (a, b))
            scores[start:start + 65_536] = np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
        members = rows["members"].take(pa.array(b))
        return pa.table({"node": node[a], "score": scores,
                         "members": members.cast(pa.list_(pa.field("element", members.type.value_type)))})

    return search


def cell_neighbours(vectors: DataFrame, key: str, k: int = 5, recall: float = 0.97) -> DataFrame:
    """(key, neighbour, similarity): up to ``k`` near neighbours of each ``key`` by its ``vector``.

    Vectors must have one length, and none may be all zero.  Ties go to the smaller key.
    """
    rows = vectors.select(F.col(key).alias("key"), "vector", F.xxhash64("vector").alias("node"))
    n = rows.count()
    cells = int(np.clip(round(n ** 0.5), 1, MAX_CELLS))
    share = min(cells * SAMPLE_PER_CELL / max(n, 1), 1.0)
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()["vector"]
    if not len(sample):
        return rows.select(F.col("key").alias(key), F.col("key").alias("neighbour"), F.lit(0.0).alias("similarity")).limit(0)
    index = fit_cells(np.unique(np.stack(sample.to_numpy()), axis=0), cells, k, recall)

    @F.pandas_udf("array<int>")
    def probed(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest(np.stack(vectors).astype(np.float32))) if len(vectors) else [])

    place = F.row_number().over(Window.partitionBy("node").orderBy("key"))
    classes = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("node").agg(
        F.first("vector").alias("vector"), F.sort_array(F.collect_list("key")).alias("members"))
    spark = vectors.sparkSession
    placed = spark.read.parquet(write_table(classes.withColumn("cells", probed("vector")), run_dir(spark, "cell_neighbours")))
    blocks = np.ones((2, len(index.centres)), int)
    for r in placed.select(F.posexplode("cells").alias("at", "cell")).groupBy("cell").agg(
            F.count_if(F.col("at") == 0).alias("inside"), F.count("*").alias("asking")).collect():
        blocks[:, r.cell] = -(-r.asking // QUERY_BLOCK), max(1, -(-r.inside // DATABASE_BLOCK))
    query_blocks, database_blocks = (F.expr(f"array({', '.join(map(str, side))})") for side in blocks)

    def dealt(cell: F.Column, asks: bool) -> DataFrame:
        """Queries meet every database block of a cell, and database rows every query block."""
        own, other = (query_blocks, database_blocks) if asks else (database_blocks, query_blocks)
        named = placed.select("node", "vector", "members", cell.alias("cell"))
        return named.select("node", "vector", F.when(F.lit(not asks), F.col("members")).alias("members"), "cell",
                            F.lit(asks).alias("asks"), F.pmod("node", F.get(own, F.col("cell"))).cast("int").alias("own"),
                            F.explode(F.sequence(F.lit(0), F.get(other, F.col("cell")) - 1)).alias("other"))

    asked, stored = dealt(F.explode("cells"), True), dealt(F.get("cells", F.lit(0)), False)
    pairs = asked.withColumnsRenamed({"own": "q", "other": "d"}).unionByName(stored.withColumnsRenamed({"own": "d", "other": "q"}))
    kind = placed.schema["members"].dataType.simpleString()
    found = pairs.groupBy("cell", "q", "d").applyInArrow(best_of_block(k), f"node long, score double, members {kind}")
    same = placed.where(F.size("members") > 1).select("node", F.lit(1.0).alias("score"), "members")
    near = found.unionByName(same).select("node", F.explode("members").alias("neighbour"), "score")
    best = near.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "neighbour"))), 1, k + 1).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["neighbour"] != F.col("key")), 1, k)
    return rows.select("key", "node").join(best, "node").select("key", F.explode(others).alias("b")).select(
        F.col("key").alias(key), F.col("b.neighbour").alias("neighbour"), (-F.col("b.far")).alias("similarity"))
