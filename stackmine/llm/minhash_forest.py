"""Near-duplicate documents through a forest of sorted MinHash signatures.

A document's set holds its distinct runs of five words, lower-cased from A to Z; a shorter
text is one run.  Documents with equal sets form one class, and only classes are compared.
Each class has 64 minimum hashes.  They are sorted in sixteen orders that start at different
hashes, so similar sets stand near each other in some order.  A class looks back through the
sorted rows for those with enough equal hashes.  It must share the first three hashes with
them, and more as the distance grows, so the search goes deeper where many sets are alike.
Both numbers follow from the similarity asked for, so that a pair at the threshold is hardly
ever missed.  All pairs found are then compared on their full sets.

The search runs twice.  At first a class stops at three partners in an order, which joins
large families of similar texts without listing all their pairs.  The second search has no
such limit, but passes over rows of the class's own component, so it finds every link
that can still join two components.

Documents link if 100 * intersection >= percent * union.  Null texts and texts without words have
an empty set and link with nothing.  Rows without ``doc_id`` take part, but name a component
only if no other member does.  Rows that share a ``doc_id`` are judged by their own texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from stackmine.llm.components import connected_components, written
from stackmine.llm.texts import text_slices, unused
from stackmine.llm.words import kept_in_worker
from stackmine.session import run_dir
from stackmine.sources.tables import read_table

RUN = 5
HASHES = 64
TREES = 16
SHIFT = 4
LEAST_DEPTH = 3
PARTNERS = 3
SEARCHED = 1_024
MULTIPLIERS = np.random.default_rng(5).integers(1, 2**31, (2, HASHES), np.uint32) * np.uint32(2) + np.uint32(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct run hashes of each text."""
    known = kept_in_worker("word hashes", WordHashes)
    if len(known) > 400_000:
        known.clear()
    out = []
    for text in texts:
        words = text.encode().lower().split()
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        runs, size = np.zeros(max(len(words) - RUN + 1, min(len(words), 1)), np.uint64), min(len(words), RUN)
        for i in range(size):
            runs = mix(runs + hashes[i:i + len(runs)] + np.uint64(size))
        out.append(np.unique(runs))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """HASHES minima of each non-empty set, cut to one byte.

    Every class is shipped once for each order, so short signatures matter.  Unequal minima share
    a byte once in 256 times, which adds candidates for the exact comparison.
    """
    data = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    short = (data >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), HASHES), np.uint32)
    for i, (salt, factor) in enumerate(MULTIPLIERS.T):
        out[:, i] = np.minimum.reduceat((short ^ salt) * factor, starts)
    return (out ^ out >> np.uint32(16)).astype(np.uint8)


@arrow_udf(StructType().add("n_shingles", LongType()).add("set_key", LongType()).add("signature", BinaryType()))
def describe(texts: pa.Array) -> pa.Array:
    """Size, hash and signature of each text's set; key and signature are null if it is empty."""
    sizes, keys, found = [], [], []
    for part in text_slices(texts, 1 << 18):
        sets = shingle_sets(part)
        sizes += map(len, sets)
        filled = [s for s in sets if len(s)]
        rows = iter(signatures(filled) if filled else ())
        for s in sets:
            keys.append(int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None)
            found.append(next(rows).tobytes() if len(s) else None)
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(found, pa.binary())],
                                      names=["n_shingles", "set_key", "signature"])


@arrow_udf(StructType().add("set_key", LongType()).add("shingles", ArrayType(LongType())))
def full_sets(texts: pa.Array) -> pa.Array:
    """Hash and members of each text's set."""
    sets = [s for part in text_slices(texts, 1 << 18) for s in shingle_sets(part)]
    keys = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets]
    bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    data = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(data))],
                                      names=["set_key", "shingles"])


def least_equal(percent: int) -> int:
    """How many hashes two sets must share: 4.3 standard deviations below the mean of sets
    that are just similar enough, which leaves out about one such pair in 100,000."""
    share = percent / 100
    return int(HASHES * share - 4.3 * math.sqrt(HASHES * share * (1 - share)))


def least_depth(distance: np.ndarray, percent: int) -> np.ndarray:
    """How many first hashes two rows must share at this distance in an order.

    At 85 percent it is one more whenever the distance grows fourfold.  Less similar sets share
    shorter beginnings, so there it grows more slowly.
    """
    slower = math.log(0.85) / math.log(percent / 100) if percent < 85 else 1.0
    return LEAST_DEPTH + ((np.frexp(distance)[1] - 1) * slower // 2).astype(np.int64)


def shared_depth(equal: np.ndarray) -> np.ndarray:
    """The number of leading true values in each row."""
    return np.where(equal.all(axis=1), equal.shape[1], equal.argmin(axis=1))


def likely_pairs(batches: Iterator[pa.RecordBatch], percent: int,
                 partners: int | None = None) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Row numbers of likely pairs of different components, with the table they point into.

    The batches hold sorted rows (tree, order, component, n_shingles, ...).  A row stops after
    ``partners`` pairs; None sets no limit.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*kept, batch]).combine_chunks()
        order = np.frombuffer(b"".join(rows["order"].to_pylist()), np.uint8).reshape(-1, HASHES)
        trees, sizes, components = (rows[c].to_numpy() for c in ("tree", "n_shingles", "component"))
        # The first row of each run of rows that belong to one component.
        opens = np.concatenate([[True], components[1:] != components[:-1]])
        run = np.maximum.accumulate(np.where(opens, np.arange(len(rows)), 0))
        found = np.zeros(len(rows), np.int64)
        for first in range(len(rows) - batch.num_rows, len(rows), SEARCHED):
            row = np.arange(first, min(first + SEARCHED, len(rows)))
            at, left, right = row - 1, [row[:0]], [row[:0]]
            while len(row):
                at = np.where((at >= 0) & (components[at] == components[row]), run[at] - 1, at)
                row, at = row[at >= 0], at[at >= 0]
                equal = order[row] == order[at]
                near = (trees[row] == trees[at]) & (shared_depth(equal) >= least_depth(row - at, percent))
                row, at, equal = row[near], at[near], equal[near]
                small, large = np.minimum(sizes[row], sizes[at]), np.maximum(sizes[row], sizes[at])
                alike = (equal.sum(axis=1) >= least_equal(percent)) & (small * 100 >= large * percent)
                left.append(row[alike])
                right.append(at[alike])
                if partners is not None:
                    found[row[alike]] += 1
                    row, at = row[found[row] < partners], at[found[row] < partners]
                at = at - 1
            yield rows, np.concatenate(left), np.concatenate(right)
        # A later row shares no more hashes with a row than the last one does.
        open_ = (trees == trees[-1]) & (shared_depth(order == order[-1]) >= least_depth(np.arange(len(rows), 0, -1), percent))
        kept = rows.slice(len(rows) - int(open_.sum())).to_batches()


def nearest_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each class with its nearest likely partners, as pairs (a, b)."""
    for rows, left, right in likely_pairs(batches, percent, PARTNERS):
        keys = rows["set_key"].to_numpy()
        a, b = keys[left], keys[right]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def open_classes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Classes that are in a likely pair, by order."""
    for rows, left, right in likely_pairs(batches, percent):
        members = np.unique(np.concatenate([left, right]))
        yield pa.RecordBatch.from_arrays([rows[c].to_numpy()[members] for c in ("tree", "set_key")], names=["tree", "set_key"])


def linked_components(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of components with a link between them; the rows hold the full sets.

    All comparisons stay in the task, so many similar texts without links send no rows.
    """
    table = None
    for rows, left, right in likely_pairs(batches, percent):
        if rows is not table:
            table, sets, components = rows, rows["shingles"].chunk(0), rows["component"].to_numpy()
            bounds = sets.offsets.to_numpy().astype(np.int64)
            members = np.unique(sets.values.to_numpy()[bounds[0]:bounds[-1]], return_inverse=True)[1]
            bounds -= bounds[0]
            sizes, marked = np.diff(bounds), np.zeros(members.max() + 1, bool)
        found = set()
        by_row = np.argsort(left, kind="stable")
        for group in np.split(by_row, np.flatnonzero(np.diff(left[by_row])) + 1) if len(left) else ():
            row = left[group[0]]
            own = members[bounds[row]:bounds[row + 1]]
            marked[own] = True
            for start in range(0, len(group), SEARCHED):
                at = right[group[start:start + SEARCHED]]
                ends = np.cumsum(sizes[at])
                starts = ends - sizes[at]
                both = np.add.reduceat(marked[members[np.repeat(bounds[at] - starts, sizes[at]) + np.arange(ends[-1])]],
                                       starts, dtype=np.int64)
                linked = both * 100 >= (sizes[at] + len(own) - both) * percent
                found.update((int(components[row]), int(c)) for c in np.unique(components[at[linked]]))
            marked[own] = False
        yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def in_orders(classes: DataFrame) -> DataFrame:
    """Each class (set_key, signature, ...) once for each order, with its hashes in that order."""
    return (classes.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "*")
            .withColumn("order", F.concat(F.expr(f"substring(signature, tree * {SHIFT} + 1)"),
                                          F.expr(f"substring(signature, 1, tree * {SHIFT})"))).drop("signature"))


def search(rows: DataFrame, step, percent: int, schema: str) -> DataFrame:
    """Sort the rows of all orders and run a search step over them."""
    return (rows.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order", "component")
            .mapInArrow(partial(step, percent=percent), schema).distinct())


def sets_of(texts: DataFrame, classes: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """(set_key, shingles) of the classes in ``keys``, each from one of its texts."""
    wanted = (keys.distinct().join(classes.select("set_key", "sample"), "set_key").select("sample.*")
              .select(F.col("doc_id").alias("wanted_id"), F.col("text_key").alias("wanted_key")))
    return written(
        texts.join(wanted, texts["doc_id"].eqNullSafe(F.col("wanted_id")) & (F.xxhash64("text") == F.col("wanted_key")), "left_semi")
        .select(full_sets("text").alias("s")).select("s.*").dropDuplicates(["set_key"]), path)


def grouped(docs: DataFrame, path: str, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, first) for each document (doc_id, text).

    ``first`` is the member (nameless, doc_id, text_key) to keep of the document's component:
    the one with the lowest ``doc_id``, or one without if no member has any.  It is null for
    texts without words.
    """
    texts = docs.select("doc_id", "text")
    described = written(texts.select("doc_id", F.xxhash64("text").alias("text_key"), describe("text").alias("s"))
                        .select("doc_id", "text_key", "s.*"), f"{path}/described")
    classes = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("sample"),
        F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    signed = classes.select("set_key", "signature", "n_shingles")
    pairs = written(search(in_orders(signed.withColumn("component", F.col("set_key"))), nearest_pairs, percent, "a long, b long"), f"{path}/pairs")
    sets = sets_of(texts, classes, pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")), f"{path}/sets")
    both = F.size(F.array_intersect("left", "right"))
    links = (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left")), "a")
             .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right")), "b")
             .where(both * 100 >= (F.size("left") + F.size("right") - both) * percent).select("a", "b"))
    families = connected_components(links, f"{path}/families")
    joined = in_orders(signed.join(families.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")))
    undecided = written(search(joined, open_classes, percent, "tree int, set_key long"), f"{path}/undecided")
    sets = sets_of(texts, classes, undecided.select("set_key"), f"{path}/more_sets")
    links = search(joined.join(undecided, ["tree", "set_key"]).join(sets, "set_key"), linked_components, percent, "a long, b long").union(families)
    groups = connected_components(links, f"{path}/components").select(F.col("node").alias("set_key"), "component")
    member = classes.select("set_key", "sample").join(groups, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    lowest = member.groupBy("component").agg(F.min("sample").alias("first"))
    named = member.join(lowest, "component").select("set_key", "first")
    return described.join(named, "set_key", "left").select("doc_id", "text_key", "n_shingles", "first")


def near_duplicates(docs: DataFrame, path: str, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document (doc_id, text).

    Documents link from a similarity of ``percent`` on.  Intermediate tables go below ``path``,
    a new folder that all executors share.
    """
    return grouped(docs, path, percent).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, path: str, percent: int) -> DataFrame:
    """One document of each group of near-duplicates, that with the lowest ``doc_id``.

    All columns stay.  Rows without a ``doc_id`` and rows that share one are judged by their
    own texts; of rows with the same ``doc_id`` and text one stays.
    """
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    dropped = grouped(docs, path, percent).where(F.col("first").isNotNull() & ~same).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key")).distinct()
    key = unused(docs.columns, "_text_key")
    rows = docs.withColumn(key, F.xxhash64("text"))
    return (rows.join(dropped, rows["doc_id"].eqNullSafe(dropped["dropped_id"]) & (rows[key] == dropped["dropped_key"]), "left_anti")
            .dropDuplicates(["doc_id", key]).select(*docs.columns))


def near_duplicates_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Group the near-duplicates of all documents and mark the one to keep of each group."""
    return near_duplicates(read_table(spark, folder, "documents"), out or run_dir(spark, "near_duplicates"), 85)
